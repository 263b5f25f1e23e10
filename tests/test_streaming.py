"""Streams equal batch, across restarts from the checkpoint and replays."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

import golden
from conftest import assert_same_rows, spark_rows
from fleetstream import schemas
from fleetstream.operators import decode, framing, health, state, windows
from fleetstream.plans import streams
from fleetstream.sources import tables
from fleetstream.streaming import jobs


def _halves(spark, folder):
    m = tables.read_feed_messages(spark, tables.table_path(folder, "feed_messages"))
    hi = m.agg(F.max("offset")).first()[0]
    lo = m.agg(F.min("offset")).first()[0]
    mid = (lo + hi) // 2
    # the second half also repeats some records of the first (topic copies)
    return m.where(F.col("offset") <= mid), m.where((F.col("offset") > mid) | (F.col("offset") % 50 == 0))


def test_topic_stream_restart_and_replay(spark, odd, tmp_path):
    first, second = _halves(spark, odd)
    topic, events, store, chk = (str(tmp_path / n) for n in ("topic", "events", "store", "chk"))
    first.repartition(3).write.parquet(topic)
    jobs.topic_to_tables(spark, topic, chk, events_dir=events, store_dir=store,
                         max_files_per_trigger=1).awaitTermination()
    second.repartition(3).write.mode("append").parquet(topic)
    jobs.topic_to_tables(spark, topic, chk, events_dir=events, store_dir=store,
                         max_files_per_trigger=1).awaitTermination()
    batch = decode.vehicle_events(tables.messages(spark, odd))
    stored = jobs.read_events_table(spark, events).select(*schemas.VEHICLE_EVENT_COLUMNS)
    assert_same_rows(spark_rows(stored), spark_rows(batch))
    snap = tables.snapshot(spark, odd)
    current = jobs.read_vehicle_store(spark, store, snap)
    assert_same_rows(spark_rows(current), spark_rows(state.snapshot_plus_changes(snap, batch)))
    # replaying a batch id that already committed changes nothing
    again = decode.vehicle_events(first)
    jobs.write_events_batch(again, events, 0)
    jobs.write_vehicle_batch(again, store, 0)
    assert_same_rows(spark_rows(jobs.read_events_table(spark, events).select(*schemas.VEHICLE_EVENT_COLUMNS)),
                     spark_rows(batch))
    assert_same_rows(spark_rows(jobs.read_vehicle_store(spark, store, snap)), spark_rows(current))


def test_live_counts_survive_a_batch_that_failed_before_its_marker(spark, odd, tmp_path, monkeypatch):
    first, second = _halves(spark, odd)
    topic, events, counts, chk = (str(tmp_path / n) for n in ("topic", "events", "counts", "chk"))

    def run():
        jobs.topic_to_tables(spark, topic, chk, events_dir=events, counts_dir=counts).awaitTermination()

    def fail(*_):
        raise RuntimeError("stopped before the marker")

    first.write.parquet(topic)
    with monkeypatch.context() as m:
        m.setattr(jobs, "_mark", fail)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    live = jobs.live_status_counts(spark, counts, "live_counts")
    assert_same_rows(spark_rows(live), spark_rows(windows.status_window_counts(decode.vehicle_events(first))))
    second.write.mode("append").parquet(topic)
    run()
    want = windows.status_window_counts(decode.vehicle_events(tables.messages(spark, odd)))
    assert_same_rows(spark_rows(spark.table("live_counts")), spark_rows(want))


def test_watermarked_counts_miss_only_late_reports_and_open_windows(spark, sf01):
    got = {(r["_id"], r.window_start): r["count"] for r in streams.status_counts_watermarked(spark, sf01).collect()}
    messages = tables.messages(spark, sf01)
    reports = decode.vehicle_events(messages).where("event != 'remove'")
    closed = messages.agg(F.max("timestamp") - F.expr("INTERVAL 10 SECONDS")).first()[0]
    late = health.late_messages(messages).select("partition", "offset")
    on_time = windows.status_window_counts(reports.join(late, ["partition", "offset"], "left_anti"))
    every = {(r["_id"], r.window_start): r["count"]
             for r in windows.status_window_counts(reports).where(F.col("window_end") <= closed).collect()}
    least = {(r["_id"], r.window_start): r["count"]
             for r in on_time.where(F.col("window_end") <= closed).collect()}
    assert set(least) <= set(got) <= set(every)
    assert all(least.get(k, 0) <= n <= every[k] for k, n in got.items())


def test_frame_captures_stream_restart(spark, tmp_path):
    # two made-up captures for the test, arriving as separate files
    t = dt.datetime(2024, 3, 5, 7, tzinfo=dt.timezone.utc)
    caps = {
        "c1": ["event: reset", 'data: [{"id":"A"}]', "", "event: update", 'data: {"id":"A"}', "data: {bad"],
        "c2": ['data: {"id":"X"}', "event:remove", 'data: {"id":"A"}', ": keep-alive"],
    }
    lines_dir, topic, chk = str(tmp_path / "lines"), str(tmp_path / "topic"), str(tmp_path / "chk")
    for cap, texts in caps.items():
        rows = [(cap, i + 1, t + dt.timedelta(seconds=i), x) for i, x in enumerate(texts)]
        spark.createDataFrame(rows, schemas.FEED_LINES).coalesce(1).write.mode("append").parquet(lines_dir)
        jobs.frame_captures(spark, lines_dir, topic, chk).awaitTermination()
    jobs.frame_captures(spark, lines_dir, topic, chk).awaitTermination()
    got = jobs.read_topic_folder(spark, topic)
    all_lines = spark.read.schema(schemas.FEED_LINES).parquet(lines_dir)
    want = framing.message_records(framing.feed_envelopes(framing.feed_carry_event(all_lines)))
    assert sorted((r.capture_id, r.line_no, bytes(r.key)) for r in got.collect()) == \
        sorted((r.capture_id, r.line_no, bytes(r.key)) for r in want.collect())
    assert got.count() == 3


def test_watermark_drops_too_late_rows(spark, tmp_path):
    topic, out, chk = (str(tmp_path / n) for n in ("topic", "out", "chk"))
    # made-up reports that arrive in four parts, one of them twice and the last one late
    parts = [[(0, 5, "S"), (1, 20, "T"), (1, 20, "T")], [(2, 100, "S")], [(3, 130, "S")], [(4, 6, "T")]]
    for part in parts:
        feed = [(o, t, golden.envelope("update", golden.resource("A", s))) for o, t, s in part]
        golden.messages(spark, feed).write.mode("append").parquet(topic)
        jobs.status_counts_watermarked(spark, topic, out, chk).awaitTermination()
    got = spark.read.parquet(out).where("_id = 'IN_TRANSIT_TO'").collect()
    assert sorted((golden.secs(r.window_start), r["count"]) for r in got) == [(0, 1), (15, 1)]


def test_every_firing_publishes_the_latest_closed_window(spark, odd, tmp_path):
    counts = windows.status_window_counts(decode.vehicle_events(tables.messages(spark, odd))).checkpoint()
    board = str(tmp_path / "board")
    jobs.stop_after(jobs.publish_board(spark, lambda: counts, board, str(tmp_path / "chk"), "2 seconds"), 2)
    log = spark.read.schema(jobs.BOARD_LOG).parquet(f"{board}/log")
    want = sorted(spark_rows(windows.latest_window_counts(counts, dt.datetime.now(dt.timezone.utc))), key=str)
    for firing in (0, 1):
        got = log.where(F.col("tick_id") == firing).select("_id", "window_start", "window_end", "count")
        assert sorted(spark_rows(got), key=str) == want
    ticks = [r.tick_at for r in log.select("tick_id", "tick_at").distinct().orderBy("tick_id").collect()]
    assert ticks[0] < ticks[1]
    assert jobs.read_board(spark, board).select("tick_id").distinct().count() == 1


def test_records_arrive_without_being_dealt_by_topic_partition(spark, sf001, capsys):
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, "-1")  # as for a large topic
    try:
        streams.with_arrival(tables.stored_messages(spark, sf001)).explain()
    finally:
        spark.conf.set(size, before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def _arrived_files(spark, tmp_path):
    """Offsets in each file of a topic that was stored in one file and has arrived."""
    # made-up updates, one a second
    feed = [(o, o, golden.envelope("update", golden.resource("A", "S"))) for o in range(80)]
    golden.messages(spark, feed).coalesce(1).write.parquet(tables.table_path(str(tmp_path), "feed_messages"))
    topics = []

    def start(topic):
        topics.append(topic)
        return SimpleNamespace(awaitTermination=lambda: None)

    streams.replay_topic(spark, str(tmp_path), str(tmp_path / "root"), start)
    files = spark.read.parquet(topics[-1]).groupBy(F.input_file_name()).agg(F.sort_array(F.collect_list("offset")).alias("offsets"))
    return sorted(r.offsets for r in files.collect())


def test_a_part_that_one_task_holds_arrives_in_files_for_many(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "FILE_RECORDS", 3, raising=False)
    files = _arrived_files(spark, tmp_path)
    assert sorted(o for offsets in files for o in offsets) == list(range(80))
    assert max(map(len, files)) <= 3


def test_payloads_are_not_moved_between_tasks_on_arrival(spark, tmp_path):
    assert all(offsets == list(range(offsets[0], offsets[-1] + 1)) for offsets in _arrived_files(spark, tmp_path))


def test_a_part_is_read_from_the_payloads_near_it(spark, sf001, capsys):
    messages = tables.stored_messages(spark, sf001)
    parts = streams.arriving_parts(messages)
    assert sum(part.count() for part in parts) == messages.count()
    capsys.readouterr()
    for part in parts:
        part.explain("formatted")
        assert "GreaterThanOrEqual(offset" in capsys.readouterr().out


def test_reports_are_stored_by_the_tasks_that_decoded_them(spark, tmp_path):
    topic, events = str(tmp_path / "topic"), str(tmp_path / "events")
    halves = [list(range(40)), list(range(40, 80))]
    for offsets in halves:  # made-up updates, one a second
        feed = [(o, o, golden.envelope("update", golden.resource("A", "S"))) for o in offsets]
        golden.messages(spark, feed).coalesce(1).write.mode("append").parquet(topic)
    jobs.topic_to_tables(spark, topic, str(tmp_path / "chk"), events_dir=events).awaitTermination()
    files = jobs.read_events_table(spark, events).groupBy(F.input_file_name()).agg(F.sort_array(F.collect_list("offset")).alias("offsets"))
    assert sorted(r.offsets for r in files.collect()) == halves


def test_statuses_are_those_of_whole_reports(spark, odd):
    messages = tables.stored_messages(spark, odd)
    reports = decode.decode_reports(messages).where("event != 'remove'")
    assert_same_rows(spark_rows(decode.decode_statuses(messages)),
                     spark_rows(reports.select(*decode.REPORT_KEY, "timestamp", "current_status")))
