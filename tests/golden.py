"""Small hand-built feeds for the tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from fleetstream import schemas

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
STATUS = {"S": "STOPPED_AT", "T": "IN_TRANSIT_TO", "I": "INCOMING_AT"}


def resource(vid: str, status: str) -> dict:
    return {"id": vid, "type": "vehicle", "links": {"self": f"/vehicles/{vid}"},
            "attributes": {"bearing": 90.0, "current_status": STATUS[status], "current_stop_sequence": 4,
                           "label": "101", "latitude": 42.35, "longitude": -71.06, "speed": None,
                           "updated_at": "2024-01-01T23:30:00-05:00"},
            "relationships": {"route": {"data": {"id": "r1"}}, "stop": {"data": None},
                              "trip": {"data": {"id": "t1"}}}}


def envelope(event: str, data) -> bytes:
    return json.dumps({"event": event, "data": data}).encode()


# offset, seconds after T0, value
GOLDEN_FEED = [
    (0, 0, envelope("reset", [resource("A", "S"), resource("B", "T"), resource("C", "I")])),
    (1, 10, envelope("update", resource("A", "T"))),
    (2, 15, envelope("update", resource("B", "S"))),
    (3, 20, envelope("add", resource("D", "S"))),
    (4, 31, envelope("remove", {"id": "B", "type": "vehicle"})),
    (5, 40, envelope("update", resource("A", "S"))),
    (6, 41, b"{bad"),
    (7, 50, envelope("reset", [resource("A", "T")])),
    (8, 55, envelope("reset", [])),
]


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def secs(ts: dt.datetime) -> int:
    """Whole seconds after T0 of a collected timestamp (naive means UTC)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int((ts - T0).total_seconds())


CODE = {v: k for k, v in STATUS.items()}


def messages(spark: SparkSession, rows=GOLDEN_FEED, partition: int = 0) -> DataFrame:
    data = [(str(int(at(t).timestamp())).encode(), v, partition, o, at(t)) for o, t, v in rows]
    return spark.createDataFrame(data, schemas.FEED_MESSAGES)


def empty_snapshot(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.VEHICLE_STATE)


# line_no, text: the framing example (made up for the test)
GOLDEN_LINES = [
    (1, 'data: {"id":"X"}'),
    (2, "event: reset"),
    (3, 'data: [{"id":"A"}]'),
    (4, ""),
    (5, ": keep-alive"),
    (6, "event: update"),
    (7, 'data: {"id":"A"}'),
    (8, 'data: {"id":"é"}'),
    (9, "data: {bad"),
]


def lines(spark: SparkSession, rows=GOLDEN_LINES, capture: str = "c1") -> DataFrame:
    data = [(capture, n, at(n), text) for n, text in rows]
    return spark.createDataFrame(data, schemas.FEED_LINES)
