"""Whole jobs: what they write on the way, and reruns."""

import pyarrow.parquet as pq

from conftest import assert_same_rows, spark_rows
from fleetstream.operators import state as state_ops
from fleetstream.plans import decoding, framing, pipelines, state, status
from fleetstream.sources import sinks


def test_framing_rerun_writes_no_duplicates(spark, sf01, tmp_path):
    out = str(tmp_path / "framing")
    first = spark_rows(framing.frame_capture_to_topic(spark, sf01, out))
    again = spark_rows(framing.frame_capture_to_topic(spark, sf01, out))
    assert first == again
    assert len(again) == framing.message_records(spark, sf01).count()
    rejects = spark.read.parquet(f"{out}/quarantine")
    assert rejects.count() == framing.feed_rejects(spark, sf01).count()


def test_dashboard_writes_every_dataset(spark, sf01, tmp_path):
    out = str(tmp_path / "dash")
    result = pipelines.feed_to_dashboard(spark, sf01, out_dir=out)
    assert result.count() == state.map_points(spark, sf01).count()
    vehicles = spark.read.parquet(f"{out}/vehicles").select(*state_ops.STATE_COLUMNS)
    assert_same_rows(spark_rows(vehicles), spark_rows(state.snapshot_plus_changes(spark, sf01)))
    board = spark.read.parquet(f"{out}/board_table")
    assert_same_rows(spark_rows(board), spark_rows(status.latest_status_stats(spark, sf01)))
    points = spark.read.parquet(f"{out}/map_points")
    assert_same_rows(spark_rows(points), spark_rows(state.map_points(spark, sf01)))
    chart = spark.read.parquet(f"{out}/chart_series")
    assert_same_rows(spark_rows(chart), spark_rows(status.status_chart_series(spark, sf01)))
    events = pq.read_table(f"{out}/events")
    assert "event_date" in events.column_names


def test_append_new_keeps_stored_rows_and_adds_only_new_keys(spark, tmp_path):
    path, key = str(tmp_path / "feed"), ["tick", "_id"]
    schema = "tick long, _id string, n long"
    first = spark.createDataFrame([(1, None, 1), (1, "a", 2)], schema)
    second = spark.createDataFrame([(1, None, 9), (1, "a", 9), (2, "a", 3)], schema)
    sinks.append_new(first, path, key)
    stored = sinks.append_new(second, path, key)
    assert sorted((r.tick, r["_id"] or "", r.n) for r in stored.collect()) == [(1, "", 1), (1, "a", 2), (2, "a", 3)]


def test_closed_windows_read_only_records_before_the_instant(spark, sf001, capsys):
    status.closed_windows(spark, sf001).explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert len(scans) == 1 and "LessThan(timestamp" in scans[0]


def test_resources_come_from_one_scan(spark, sf001, capsys):
    for job in (decoding.flatten_resource, decoding.parse_attributes, decoding.union_events):
        job(spark, sf001).explain("formatted")
        assert capsys.readouterr().out.count("ReadSchema") == 1
