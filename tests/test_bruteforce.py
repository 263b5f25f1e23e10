"""Jobs without a SQL statement, checked against plain-Python versions or
held-out quality."""

import json
import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetstream.operators import learn
from fleetstream.plans import decoding, framing, movement
from fleetstream.sources import tables


def _lines(folder):
    rows = pq.read_table(tables.table_path(folder, "feed_lines")).to_pylist()
    return sorted(rows, key=lambda r: (r["capture_id"], r["line_no"]))


def _frame(folder):
    """Per-line framing in plain Python: envelopes by (capture, line)."""
    out, event = {}, {}
    for r in _lines(folder):
        line = r["line"]
        if not line:
            continue
        cap = r["capture_id"]
        if line.startswith("event:"):
            event[cap] = line[len("event:"):].strip()
            continue
        if line.startswith("data:") and cap in event:
            try:
                data = json.loads(line[len("data:"):].strip())
            except ValueError:
                continue
            out[(cap, r["line_no"])] = (r["received_at"], {"event": event[cap], "data": data})
    return out


def test_feed_envelopes_match_plain_framing(spark, sf01):
    want = _frame(sf01)
    got = {(r.capture_id, r.line_no): json.loads(r.value) for r in framing.feed_envelopes(spark, sf01).collect()}
    assert set(got) == set(want)
    for k, v in got.items():
        assert v == want[k][1]


def test_message_text_replaces_invalid_bytes(spark, odd):
    raw = {(r["partition"], r["offset"]): r["value"]
           for r in pq.read_table(tables.table_path(odd, "feed_messages")).to_pylist()}
    got = {(r.partition, r.offset): r.value for r in decoding.message_text(spark, odd).collect()}
    assert set(got) == set(raw)
    for k, v in got.items():
        assert v == (None if raw[k] is None else raw[k].decode("utf-8", "replace"))


def test_captures_to_live_vehicles_match_plain_replay(spark, sf01):
    state = {}
    for (cap, line_no), (at, env) in _frame(sf01).items():
        if env["event"] not in ("reset", "update", "remove"):
            continue
        items = env["data"] if env["event"] == "reset" else [env["data"]]
        if env["event"] == "reset" and not isinstance(env["data"], list):
            items = [env["data"]]
        for pos, res in enumerate(items):
            if not isinstance(res, dict) or not isinstance(res.get("id"), str):
                continue
            key = (at, cap, line_no, pos)
            if res["id"] not in state or state[res["id"]][0] < key:
                status = (res.get("attributes") or {}).get("current_status") if env["event"] != "remove" else None
                state[res["id"]] = (key, env["event"], status)
    want = {vid: (k[1], k[2], s) for vid, (k, ev, s) in state.items() if ev != "remove"}
    got = {r["_id"]: (r.capture_id, r.line_no, r.current_status)
           for r in framing.captures_to_live_vehicles(spark, sf01).collect()}
    assert got == want


def test_stop_graph_components_match_union_find(spark, sf01):
    seg = movement.stop_segments(spark, sf01).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for r in seg:
        a, b = find(r.from_stop), find(r.to_stop)
        if a != b:
            parent[max(a, b)] = min(a, b)
    want = {s: find(s) for s in list(parent)}
    got = {r.stop: (r.component, r.size) for r in movement.stop_graph_components(spark, sf01).collect()}
    assert {s: c for s, (c, _) in got.items()} == want
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(size == sizes[c] for c, size in got.values())


def test_hotspot_clusters_cover_every_position(spark, sf01):
    clusters = movement.position_hotspot_clusters(spark, sf01, k=4).collect()
    ev = decoding.vehicle_events(spark, sf01)
    valid = learn._valid_positions(ev).count()
    assert len(clusters) == 4
    assert sum(r.reports for r in clusters) == valid
    assert all(-90 <= r.center_latitude <= 90 for r in clusters)


def test_status_classifier_beats_majority_on_held_out(spark, sf01):
    rows = {r.status: r for r in movement.status_from_motion_classifier(spark, sf01).collect()}
    overall = rows.pop("ALL")
    majority = max(r.reports for r in rows.values()) / overall.reports
    assert overall.recall > majority


def test_arrival_predictor_beats_mean_on_held_out(spark, sf01):
    events = decoding.vehicle_events(spark, sf01)
    ex = learn.segment_examples(events).withColumn("is_test", learn.held_out(F.col("trip")))
    mean = ex.where(~F.col("is_test")).agg(F.avg("travel_s")).first()[0]
    pred = movement.arrival_time_predictor(spark, sf01)
    stats = pred.agg(F.avg("abs_error_s").alias("mae"),
                     F.avg(F.abs(F.col("travel_s") - F.lit(mean))).alias("base")).first()
    assert pred.count() > 0 and not math.isnan(stats.mae)
    assert stats.mae < stats.base
