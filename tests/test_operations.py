"""Operations jobs against reference SQL and plain versions. Rows in the tests are made up."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

import golden
from conftest import assert_same_rows, duck_rows, rows_of, spark_rows
from fleetstream import schemas
from fleetstream.operators import decode, delivery, geofence, gtfs, nearby, service, timetable
from fleetstream.plans import operations
from fleetstream.sources import tables

TOPIC = "feed_messages"
CASES = [
    (operations.service_periods, operations.SERVICE_PERIODS_SQL, [TOPIC]),
    (operations.zone_visits, operations.ZONE_VISITS_SQL, [TOPIC, "zones"]),
    (operations.nearest_vehicle_on_route, operations.NEAREST_VEHICLE_ON_ROUTE_SQL, [TOPIC, "vehicle_snapshot"]),
    (operations.watermark_tradeoff, operations.WATERMARK_TRADEOFF_SQL, [TOPIC, "broker_log"]),
    (operations.live_board_shortfall, operations.LIVE_BOARD_SHORTFALL_SQL, [TOPIC, "broker_log", "publish_ticks"]),
    (operations.scheduled_stop_arrivals, operations.SCHEDULED_STOP_ARRIVALS_SQL, [TOPIC, "stop_schedule"]),
    (operations.route_punctuality, operations.ROUTE_PUNCTUALITY_SQL, [TOPIC, "stop_schedule"]),
    (operations.next_arrivals, operations.NEXT_ARRIVALS_SQL, [TOPIC, "stop_schedule"]),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql,names", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, request, folder, job, sql, names):
    d = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(sql, d, names))


def events(spark, rows):
    """Reports (second, vehicle, event, latitude, longitude, route) in feed order."""
    start = dt.datetime(2024, 3, 5, 7, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(0, i, 0, start + dt.timedelta(seconds=s), v, e, lat, lon, r) for i, (s, v, e, lat, lon, r) in enumerate(rows)],
        "partition int, offset long, pos int, timestamp timestamp, _id string, event string, latitude double, "
        "longitude double, route string")


def test_periods_end_by_gap_removal_or_not_at_all(spark):
    seen = [(0, "A", "update"), (300, "A", "reset"), (601, "A", "update"), (2000, "A", "remove"), (2001, "A", "remove"),
            (2002, "A", "update"), (5, "B", "remove"), (9, None, "update")]
    got = service.service_periods(events(spark, [(*s, None, None, None) for s in seen]))
    assert sorted((r["_id"], r.period_no, golden.secs(r.last_report_at) - golden.secs(r.started_at), r.reports, r.ended_by)
                  for r in got.collect()) == [
        ("A", 1, 300, 2, "silence"), ("A", 2, 0, 1, "removed"), ("A", 3, 0, 1, "open")]


def inside(ring, x, y):
    crossed = 0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > y) != (y2 > y) and x1 + (y - y1) / (y2 - y1) * (x2 - x1) > x:
            crossed += 1
    return crossed % 2 == 1


def test_cells_find_the_zones_of_random_points(spark):
    rnd = random.Random(4)
    rings = {i: [(rnd.uniform(-2, 2) * s, rnd.uniform(-2, 2) * s) for _ in range(rnd.randint(3, 9))]
             for i, s in enumerate([0.01, 0.3, 1, 1, 1, 20])}  # crossing outlines, very different sizes
    rings[90], rings[91] = [(0.0, 0.0), (1.0, 1.0)], [(1.0, 1.0)] * 3
    zones = [(i, "z", r) for i, r in rings.items()] + [(92, "z", [(0.0, 0.0), (None, 1.0), (1.0, 0.0)]), (93, "z", None)]
    points = [(0, "P", "update", rnd.gauss(0, 1) * s, rnd.gauss(0, 1) * s, None) for s in (0.01, 1, 20) for _ in range(300)]
    reports = events(spark, points)
    got = {(r.offset, r.zone_id) for r in geofence.zones_of_reports(reports, spark.createDataFrame(zones, schemas.ZONES)).collect()}
    assert got == {(i, z) for i, p in enumerate(points) for z, ring in rings.items() if z < 91 and inside(ring, p[4], p[3])}
    cells = geofence.zone_cells(spark.createDataFrame(zones, schemas.ZONES))
    assert cells.where("edges is null").count() > 50  # inner cells that need no test


def test_nearest_across_the_date_line_and_at_the_pole(spark):
    places = {"A": (10.0, 179.99), "B": (10.0, -179.99), "C": (10.0, 179.0), "D": (89.99, 0.0), "E": (89.99, 180.0),
              "F": (10.0, 179.0), "G": (10.0, 179.0)}
    rows = [(0, v, "update", lat, lon, "r") for v, (lat, lon) in places.items()]
    rows += [(0, "X", "update", 1.0, 1.0, "alone"), (0, "Y", "update", 0.0, 0.0, "r"), (0, "Z", "update", 1.0, 1.0, None)]
    got = {r["_id"]: r.nearest_id for r in nearby.nearest_on_route(events(spark, rows)).collect()}
    assert got == {"A": "B", "B": "A", "C": "F", "F": "C", "G": "C", "D": "E", "E": "D"}


@pytest.mark.parametrize("part_records", [1, 7, 1000])
def test_high_marks_over_parts_of_the_arrival_order(spark, monkeypatch, part_records):
    monkeypatch.setattr(delivery, "PART_RECORDS", part_records)
    rnd, start = random.Random(part_records), dt.datetime(2024, 3, 5, 7, tzinfo=dt.timezone.utc)
    rows = [(i, start + dt.timedelta(seconds=rnd.randint(0, 99)), start + dt.timedelta(seconds=rnd.randint(0, 30))) for i in range(80)]
    got = delivery.high_marks(spark.createDataFrame(rows, "id int, timestamp timestamp, appended_at timestamp"))
    want = [(i, t, a, max((x for _, x, b in rows if b < a), default=None)) for i, t, a in rows]
    assert_same_rows(spark_rows(got.select("id", "timestamp", "appended_at", "high")), rows_of(want))


def plain_gtfs(polls):
    """GTFS reports with Python's own JSON reader."""
    def text(x):
        return x if isinstance(x, str) else None

    def number(x):
        return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None

    def moment(x):
        if isinstance(x, str) and x.isdigit() or number(x) is not None:
            return dt.datetime.fromtimestamp(float(x), dt.timezone.utc)
        return None

    def member(x, *path):
        for p in path:
            x = x.get(p) if isinstance(x, dict) else None
        return x

    first = {}
    for poll_id, body in sorted(polls):
        try:
            feed = json.loads(body or "")
        except ValueError:
            continue
        entities = member(feed, "entity")
        for e in entities if isinstance(entities, list) else []:
            v = member(e, "vehicle")
            name = text(member(v, "vehicle", "id")) if text(member(v, "vehicle", "id")) is not None else text(member(e, "id"))
            if not isinstance(v, dict) or name is None:
                continue
            at = moment(v.get("timestamp")) or moment(member(feed, "header", "timestamp"))
            lat, lon = number(member(v, "position", "latitude")), number(member(v, "position", "longitude"))
            seq = number(v.get("currentStopSequence"))
            first.setdefault((name, at), (
                poll_id, number(member(v, "position", "bearing")), text(v.get("currentStatus")) or "IN_TRANSIT_TO",
                None if seq is None else int(seq), text(member(v, "vehicle", "label")), lat, lon, [lon, lat],
                number(member(v, "position", "speed")), text(member(v, "trip", "routeId")), text(v.get("stopId")),
                text(member(v, "trip", "tripId"))))
    return rows_of([(*k, *r) for k, r in first.items()])


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_gtfs_reports_match_a_plain_reader(spark, request, folder):
    d = request.getfixturevalue(folder)
    polls = [(r.poll_id, r.body) for r in tables.gtfs_polls(spark, d).collect()]
    want = plain_gtfs(polls)
    assert want
    assert_same_rows(spark_rows(operations.gtfs_vehicle_reports(spark, d)), want)


def test_gtfs_members_of_the_wrong_type_are_missing(spark):
    full = {"vehicle": {"id": "V1", "label": 7}, "timestamp": 1709622000, "position": {"latitude": "45.1", "longitude": -75.5},
            "currentStatus": None, "currentStopSequence": "3", "stopId": "s1", "trip": "t"}
    entities = [{"id": "E0", "vehicle": full}, {"id": "E1", "vehicle": {"vehicle": {"id": 5}}}, {"id": "E2", "alert": {}}, 7,
                {"id": "E3", "vehicle": []}, {"vehicle": {}}, {"id": "E0", "vehicle": {**full, "stopId": "s2"}}]
    bodies = [json.dumps({"header": {"timestamp": "1709622001"}, "entity": entities}), '{"entity": []} x', None, "[]",
              '{"entity": {"id": "E", "vehicle": {}}}']
    polls = [(i, None, b) for i, b in enumerate(bodies)]
    got = spark_rows(gtfs.vehicle_reports(spark.createDataFrame(polls, schemas.GTFS_POLLS)))
    assert_same_rows(got, plain_gtfs([(i, b) for i, _, b in polls]))
    assert [r[0] for r in got] == ["E1", "V1"]


def test_a_late_trip_moves_its_next_stops(spark):
    t = dt.datetime(2024, 3, 5, 8, tzinfo=dt.timezone.utc)

    def at(minutes):
        return None if minutes is None else t + dt.timedelta(minutes=minutes)

    rows = [(1, "a", 1, -9, -4), (2, "a", 2, -3, None), (3, "a", 3, 1, None), (4, "b", 3, 2, None), (5, "b", 2, -1, None),
            (6, "c", 1, -5, 3), (7, "c", 2, 8, None), (8, "a", 4, None, None)]
    arrivals = spark.createDataFrame(
        [(i, trip, seq, "r", "s", at(plan), None, at(came), None) for i, trip, seq, plan, came in rows],
        "schedule_id long, trip string, stop_sequence int, route string, stop string, planned_at timestamp, _id string, "
        "arrived_at timestamp, delay_s double")
    got = timetable.next_arrivals(arrivals, "2024-03-05 08:00:00", 4).orderBy("rank").collect()
    assert [(r.schedule_id, r.delay_s, r.live) for r in got] == [(2, 300.0, True), (4, 0.0, False), (3, 300.0, True), (7, 0.0, False)]


def test_every_report_is_in_a_period(spark, odd):
    reports = decode.vehicle_events(tables.messages(spark, odd)).where("_id is not null and event != 'remove'")
    assert operations.service_periods(spark, odd).agg(F.sum("reports")).first()[0] == reports.count()


def test_watermark_tradeoff_sends_no_table_of_records_to_every_task(spark, sf001, capsys):
    operations.watermark_tradeoff(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [partition" in plan and "BroadcastHashJoin [partition" not in plan
