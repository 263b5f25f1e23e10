"""Change feeds that grow between runs, and their relay to viewers. All reports are made up for the test."""

import pytest
from pyspark.sql import functions as F

import golden
from conftest import assert_same_rows, spark_rows
from fleetstream import schemas
from fleetstream.plans import state, status, streams
from fleetstream.sources import sinks, tables
from fleetstream.streaming import relay


def feed_folder(spark, folder, parts):
    """Tables with a topic that holds the given parts of (offset, second, event, resource), and the ticks until then."""
    rows = [(o, t, golden.envelope(e, r)) for part in parts for o, t, e, r in part]
    golden.messages(spark, rows).write.mode("overwrite").parquet(f"{folder}/feed_messages.parquet")
    ticks = [(i, golden.at(15 * i + 1)) for i in range(1, 5 if len(parts) == 1 else 30)]
    spark.createDataFrame(ticks, schemas.PUBLISH_TICKS).write.mode("overwrite").parquet(f"{folder}/publish_ticks.parquet")
    stored = spark.createDataFrame([("S", golden.at(-60), "update"), ("T", golden.at(-60), "remove")], "_id string, timestamp timestamp, event string")
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.VEHICLE_STATE if f.name not in stored.columns]
    stored.select("*", *empty).write.mode("overwrite").parquet(f"{folder}/vehicle_snapshot.parquet")
    return str(folder)


FIRST = [(0, 10, "update", golden.resource("A", "S")), (1, 20, "update", golden.resource("B", "S")),
         (2, 40, "update", golden.resource("A", "T")), (3, 50, "remove", {"id": "B", "type": "vehicle"})]
#: a late report of A, one of B that revives it, and a new vehicle
SECOND = [(4, 15, "update", golden.resource("A", "S")), (5, 90, "update", golden.resource("B", "T")),
          (6, 95, "update", golden.resource("C", "S"))]


def test_a_feed_that_grows_keeps_its_keys_unique(spark, tmp_path):
    out = str(tmp_path / "feed")
    before = state.vehicle_change_feed(spark, feed_folder(spark, tmp_path / "t", [FIRST]), out).collect()
    after = state.vehicle_change_feed(spark, feed_folder(spark, tmp_path / "t", [FIRST, SECOND]), out).collect()
    assert set(before) <= set(after)
    assert sorted((r["_id"], r.change_no, r.offset) for r in after) == [
        ("A", 1, 0), ("A", 2, 2), ("A", 3, 4), ("B", 1, 1), ("B", 2, 3), ("B", 3, 5), ("C", 1, 6)]


def test_each_change_is_forwarded_once_across_runs(spark, tmp_path):
    root = str(tmp_path / "relay")
    streams.relay_to_viewers(spark, feed_folder(spark, tmp_path / "t", [FIRST]), root)
    folder = feed_folder(spark, tmp_path / "t", [FIRST, SECOND])
    grown = spark_rows(streams.relay_to_viewers(spark, folder, root))
    assert_same_rows(grown, spark_rows(streams.relay_to_viewers(spark, folder)))
    assert_same_rows(grown, spark_rows(streams.relay_to_viewers(spark, folder, root)))  # nothing new
    assert [(r[0], r[2], r[4]) for r in grown] == [("A", "IN_TRANSIT_TO", 3), ("B", "IN_TRANSIT_TO", 3), ("C", "STOPPED_AT", 1), ("S", None, 0)]
    sent = relay.read_outgoing(spark, f"{root}/vehicles", relay.VEHICLE_CHANGES)
    assert sent.count() == sent.select("_id", "change_no").distinct().count() == 7
    board = relay.read_cache(spark, f"{root}/board", relay.STATUS_CHANGES, relay.STATUS_ORDER)
    assert_same_rows(spark_rows(relay.board_for_viewers(board)), spark_rows(status.latest_status_stats(spark, folder)))


@pytest.mark.parametrize("files", [1, None])
def test_batches_and_folds_do_not_matter(spark, odd, tmp_path, monkeypatch, files):
    plain = sinks.write_log
    monkeypatch.setattr(sinks, "write_log", lambda *a: plain(*a, every=2))
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    changes = state.vehicle_change_feed(spark, odd, str(tmp_path / "whole"))
    changes.repartition(5).write.parquet(feed)
    relay.follow(spark, feed, relay.VEHICLE_CHANGES, relay.VEHICLE_ORDER, out, str(tmp_path / "chk"), files).awaitTermination()
    assert len(sinks._folds(spark, f"{out}/cache")) == (2 if files else 0)
    cache = relay.read_cache(spark, out, relay.VEHICLE_CHANGES, relay.VEHICLE_ORDER)
    shown = relay.vehicles_for_viewers(cache, tables.snapshot(spark, odd))
    want = state.snapshot_plus_changes(spark, odd).select("_id", "timestamp", "current_status", F.array("longitude", "latitude"))
    assert_same_rows(spark_rows(shown.drop("changes")), spark_rows(want))
    assert shown.where("changes > 0").agg(F.sum("changes")).first()[0] <= changes.count()
