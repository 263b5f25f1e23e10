"""Laws the jobs must keep, and ordered scans against brute force."""

import math
import random

import pandas as pd
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of, spark_rows
from fleetstream.functions import scan
from fleetstream.operators import decode, health, state, windows
from fleetstream.plans import decoding, state as state_plans, status as status_plans
from fleetstream.sources import tables


def test_window_counts_sum_to_twice_the_reports(spark, sf01):
    ev = decode.vehicle_events(tables.messages(spark, sf01))
    reports = ev.where("event <> 'remove'").count()
    total = windows.status_window_counts(ev).agg(F.sum("count")).first()[0]
    assert total == 2 * reports


def test_state_does_not_depend_on_row_order(spark, odd):
    m = tables.messages(spark, odd)
    a = spark_rows(state.latest_vehicles(decode.decode_reports(m)))
    shuffled = m.orderBy(F.rand(seed=3)).repartition(5)
    b = spark_rows(state.latest_vehicles(decode.decode_reports(shuffled)))
    assert_same_rows(a, b)


def test_change_feed_replays_to_current_state(spark, odd):
    snap = tables.snapshot(spark, odd)
    ev = decode.vehicle_events(tables.messages(spark, odd))
    changes = state.vehicle_change_feed(snap, ev)
    replayed = state.apply_changes(snap.where("event <> 'remove'"), changes)
    current = state.snapshot_plus_changes(snap, ev).select("_id", "current_status", "latitude", "longitude")
    assert_same_rows(spark_rows(replayed), spark_rows(current))


def test_state_as_of_after_the_feed_is_current_state(spark, odd):
    a = state_plans.state_as_of(spark, odd, "2030-01-01 00:00:00")
    b = state_plans.snapshot_plus_changes(spark, odd).select(*a.columns)
    assert_same_rows(spark_rows(a), spark_rows(b))


def test_compaction_is_idempotent_and_keeps_tombstones(spark, odd):
    snap = tables.snapshot(spark, odd)
    reports = decode.decode_reports(tables.messages(spark, odd))
    once = state.state_compaction(snap, reports)
    twice = state.state_compaction(once, reports)
    assert_same_rows(spark_rows(once), spark_rows(twice))
    live = once.where("event <> 'remove'")
    current = state.snapshot_plus_changes(snap, reports).select(*live.columns)
    assert_same_rows(spark_rows(live), spark_rows(current))
    assert once.where("event = 'remove'").where(F.col("current_status").isNotNull()).count() == 0


def test_board_publication_is_rerunnable(spark, sf01, tmp_path):
    published = status_plans.stats_at_ticks(spark, sf01)
    first = spark_rows(status_plans.publish_board(published, str(tmp_path / "board")))
    again = spark_rows(status_plans.publish_board(published.where("tick_id > 400"), str(tmp_path / "board")))
    assert first == again


def _random_series(n_keys=4, n=400, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = f"k{rnd.randrange(n_keys)}"
        rows.append((k, rnd.randrange(0, 200), i, rnd.choice([None, "a", "b"]), float(rnd.randrange(10))))
    return rows


def test_bucketed_scans_match_brute_force(spark):
    rows = _random_series()
    df = spark.createDataFrame(rows, "k string, t long, i long, v string, x double")
    bucket = scan.number_bucket(F.col("t"), 7)  # small buckets: most carries cross them
    order = ["t", "i"]
    prev = scan.previous_row(df, ["k"], order, ["v", "i"], bucket)
    nxt = scan.next_row(df, ["k"], order, ["i"], bucket)
    carried = scan.carry_forward(df, ["k"], order, "v", bucket, "c")
    total = scan.running_total(df, ["k"], order, "x", bucket, "s")
    hi = scan.running_total(df, ["k"], order, "x", bucket, "m", how="max", include_current=False)
    pdf = pd.DataFrame(rows, columns=["k", "t", "i", "v", "x"]).sort_values(["k", "t", "i"])
    want = {}
    for k, g in pdf.groupby("k"):
        recs = list(g.itertuples(index=False))
        last_v, run, best = None, 0.0, None
        for j, r in enumerate(recs):
            if r.v is not None:
                last_v = r.v
            run += r.x
            want[r.i] = dict(prev=recs[j - 1].i if j else None, nxt=recs[j + 1].i if j + 1 < len(recs) else None,
                             c=last_v, s=run, m=best)
            best = r.x if best is None else max(best, r.x)
    for r in prev.collect():
        assert (r.prev.i if r.prev else None) == want[r.i]["prev"]
    for r in nxt.collect():
        assert (r.next.i if r.next else None) == want[r.i]["nxt"]
    for r in carried.collect():
        assert r.c == want[r.i]["c"]
    for r in total.collect():
        assert math.isclose(r.s, want[r.i]["s"])
    for r in hi.collect():
        assert r.m == want[r.i]["m"]


def test_approx_top_vehicles_within_bounds(spark, sf01):
    ev = decode.vehicle_events(tables.messages(spark, sf01))
    exact = {r["_id"]: r.reports for r in health.vehicle_report_counts(ev).collect()}
    n = sum(exact.values())
    approx = {r["_id"]: r.approx_reports for r in health.approx_top_vehicles(ev.repartition(6), 5).collect()}
    assert len(approx) <= 5
    for vid, est in approx.items():
        assert abs(est - exact[vid]) <= 0.001 * n
    kth = sorted(exact.values(), reverse=True)[4]
    for vid, c in exact.items():
        if c > kth + 0.002 * n:
            assert vid in approx


def test_approx_distinct_vehicles_within_bounds(spark, sf01):
    exact = {(r["_id"], r.window_start): r.vehicles
             for r in status_plans.distinct_vehicles_per_status_window(spark, sf01).collect()}
    got = {(r["_id"], r.window_start): r.approx_vehicles
           for r in status_plans.approx_distinct_vehicles_per_window(spark, sf01).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert got[k] >= 1
        assert abs(got[k] - e) <= (1 if e < 20 else 0.05 * e)


def test_lag_quantiles_within_rank_bounds(spark, sf01):
    ev = decode.vehicle_events(tables.messages(spark, sf01)).where("event <> 'remove'")
    lags = {}
    for r in ev.where("timestamp IS NOT NULL AND updated_at IS NOT NULL").collect():
        lags.setdefault(r.route, []).append((r.timestamp - r.updated_at).total_seconds())
    for r in status_plans.report_lag_quantiles(spark, sf01).collect():
        xs = sorted(lags[r.route])
        n = len(xs)
        assert r.reports == n and math.isclose(r.max_lag_s, xs[-1], abs_tol=1e-6)
        for q, v in ((0.5, r.p50_s), (0.95, r.p95_s)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if math.isclose(x, v, abs_tol=1e-6)]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_union_events_keeps_every_part(spark, odd):
    u = decoding.union_events(spark, odd)
    ev = decode.vehicle_events(tables.messages(spark, odd))
    assert u.count() == ev.count()
    assert rows_of(u.groupBy("event").count().collect()) == rows_of(ev.groupBy("event").count().collect())
