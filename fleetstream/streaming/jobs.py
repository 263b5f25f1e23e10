"""Structured Streaming jobs.

``topic_to_tables``
    Reads the message topic as a stream with a fixed schema and decodes each
    micro-batch once. The decoded reports go to the stored events table,
    partitioned by UTC date, each report exactly once; the same decoded batch
    updates the vehicle store and adds its own counts per status and sliding
    window. All writes are idempotent per batch id, so a batch replayed after
    a failure changes nothing.

``live_status_counts``
    The sum of all batches' counts as a named table. There is no watermark:
    late reports always count.

``status_counts_watermarked``
    Bounded-state variant, straight from the topic: a watermark closes
    windows, which are appended once final; later reports are dropped.

``publish_board``
    Every 15 seconds by the clock, publishes the latest closed window's counts
    to the status board (an upsert table keyed by status).

``frame_captures``
    Frames captured lines arriving as files, each capture whole in one file,
    into message records on a topic folder.

Every query takes a checkpoint location; a restart resumes from it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetstream import schemas
from fleetstream.functions.text import utc_date
from fleetstream.operators import decode, framing, state, windows
from fleetstream.sources import sinks
from fleetstream.sources.topic import read_topic_stream

EVENT_COLUMNS = schemas.VEHICLE_EVENT_COLUMNS
_TYPES = {f.name: f.dataType for f in list(schemas.FEED_MESSAGES.fields) + list(schemas.VEHICLE_STATE.fields)}
_TYPES["pos"] = T.IntegerType()
# Stored layout of the events table: the vehicle-event columns, then the
# partition columns event_date and batch_id (folders event_date=D/batch_id=N).
EVENTS_STORED = T.StructType(
    [T.StructField(c, _TYPES[c]) for c in EVENT_COLUMNS]
    + [T.StructField("event_date", T.DateType()), T.StructField("batch_id", T.LongType())])

VEHICLE_LOG = T.StructType(
    list(schemas.VEHICLE_STATE.fields)
    + [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
       T.StructField("pos", T.IntegerType())])


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def _mark(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(p, True).close()


# --- topic -> events table and vehicle store ------------------------------

@contextmanager
def _held(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` in memory for a while. They are counted first: Spark then knows
    how few they are, and sends them to the reports instead of shuffling the reports."""
    rows = rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def stored_positions(reports: DataFrame, events_dir: str, batch_id: int, dates: list[dt.date]) -> DataFrame:
    """Topic positions of this batch that an earlier batch has stored.

    Copies of a record (same partition and offset, hence the same time) can
    arrive in different micro-batches. Only stored keys that could collide
    are read: the date folders of this batch's records, and within them the
    offset range this batch covers in each topic partition."""
    ranges = reports.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    covered = ranges.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    stored = (read_events_table(reports.sparkSession, events_dir)
              .where((F.col("batch_id") != batch_id) & F.col("event_date").isin(dates)
                     & F.col("offset").between(covered.lo, covered.hi))  # stored files outside it are skipped
              .select("partition", "offset"))
    r = F.broadcast(ranges.alias("r"))  # one row per topic partition
    return (stored.alias("s")
            .join(r, (F.col("s.partition") == F.col("r.partition"))
                  & F.col("s.offset").between(F.col("r.lo"), F.col("r.hi")), "left_semi")
            .distinct())


def write_events_batch(reports: DataFrame, events_dir: str, batch_id: int,
                       counts_dir: str | None = None) -> None:
    """Store one batch of decoded reports, partitioned by UTC date, and with
    ``counts_dir`` the status counts of what was stored. Copies, in the batch
    or of what is stored, are left out. The folders of this batch id are
    overwritten, never appended to."""
    spark = reports.sparkSession
    marker = f"{events_dir}/_batches/{int(batch_id)}"
    if sinks.path_exists(spark, marker):
        return
    dates = [r.event_date for r in reports.select(utc_date(F.col("timestamp")).alias("event_date")).distinct().collect()]
    with ExitStack() as held:
        fresh = decode.keep_one_copy(reports, held.enter_context(_held(decode.repeated_reports(reports))))
        if dates and sinks.path_exists(spark, events_dir):
            stored = held.enter_context(_held(stored_positions(reports, events_dir, batch_id, dates)))
            fresh = fresh.join(stored, decode.RECORD_KEY, "left_anti")
        out = (fresh.select(*EVENT_COLUMNS)
               .withColumn("event_date", utc_date(F.col("timestamp")))
               .withColumn("batch_id", F.lit(int(batch_id)).cast("long")))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date", "batch_id").parquet(events_dir))
    if counts_dir:
        written = read_events_table(spark, events_dir).where(
            (F.col("batch_id") == int(batch_id)) & F.col("event_date").isin(dates))
        sinks.write_batch(windows.status_window_counts(written), counts_dir, batch_id)
    _mark(spark, marker)


def write_vehicle_batch(reports: DataFrame, store_dir: str, batch_id: int) -> None:
    """Upsert one batch into the vehicle store: the batch's latest row per
    vehicle (tombstones included) is added to the store's log, which is folded
    now and then."""
    def last_rows(rows: DataFrame) -> DataFrame:
        return sinks.read_upserted(rows, ["_id"], F.struct(*state.FEED_ORDER)).select(*VEHICLE_LOG.names)

    sinks.write_log(last_rows(reports.where(F.col("_id").isNotNull()).select(*VEHICLE_LOG.names)), store_dir, batch_id, last_rows)


def read_events_table(spark: SparkSession, events_dir: str) -> DataFrame:
    """The stored events table (batch reads; partition filters prune by date)."""
    return spark.read.schema(EVENTS_STORED).parquet(events_dir)


def read_vehicle_store(spark: SparkSession, store_dir: str, base: DataFrame) -> DataFrame:
    """Vehicles in service: the base snapshot with every logged batch
    applied; a row never replaces one that ranks above it, tombstones
    delete. Returns the state columns plus ``from_snapshot``."""
    return state.snapshot_plus_changes(base, sinks.read_log(spark, store_dir, VEHICLE_LOG))


def topic_to_tables(spark: SparkSession, topic_dir: str | None, checkpoint: str,
                    events_dir: str | None = None, store_dir: str | None = None,
                    counts_dir: str | None = None,
                    max_files_per_trigger: int | None = None,
                    available_now: bool = True, processing_time: str | None = None,
                    kafka: dict[str, str] | None = None):
    """Start the topic stream (a topic folder, or Kafka with ``kafka``
    options); returns the running query. ``counts_dir`` needs ``events_dir``,
    which knows the reports that earlier batches counted.

    Each micro-batch is decoded once, kept in memory for its writes, and
    released. Its reports stay in the tasks that decoded them."""
    if counts_dir and not events_dir:
        raise ValueError("counts_dir needs events_dir")
    topic = read_topic_stream(spark, topic_dir, kafka, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        reports = decode.decode_reports(batch).select(*EVENT_COLUMNS).persist()
        try:
            if events_dir:
                write_events_batch(reports, events_dir, batch_id, counts_dir)
            if store_dir:
                write_vehicle_batch(reports, store_dir, batch_id)
        finally:
            reports.unpersist()

    w = topic.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


# --- status counts --------------------------------------------------------

def live_status_counts(spark: SparkSession, counts_dir: str, name: str) -> DataFrame:
    """Register the status counts of all batches so far as table ``name``.

    Every query of the table reads the batches stored by then. It can be
    registered once the first batch is stored."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS "
              "SELECT _id, window_start, window_end, sum(count) AS count "
              f"FROM parquet.`{counts_dir}` GROUP BY _id, window_start, window_end")
    return spark.table(name)


def status_counts_watermarked(spark: SparkSession, topic_dir: str | None, out_dir: str, checkpoint: str,
                              delay: str = "10 seconds", available_now: bool = True,
                              processing_time: str | None = None, kafka: dict[str, str] | None = None):
    """Counts per status and window, appended to ``out_dir`` once the
    watermark (latest record time minus ``delay``) passes a window's end;
    state for closed windows is dropped, and so are later reports.

    The watermark follows the topic's own order, so nothing is late that
    the topic delivered in time."""
    topic = read_topic_stream(spark, topic_dir, kafka).withWatermark("timestamp", delay)
    reports = decode.decode_statuses(topic).dropDuplicatesWithinWatermark(decode.REPORT_KEY)
    w = F.window("timestamp", windows.WINDOW, windows.SLIDE)
    counts = (reports.groupBy(F.col("current_status").alias("_id"), w.alias("w"))
              .agg(F.count(F.lit(1)).alias("count"))
              .select("_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "count"))
    q = (counts.writeStream.outputMode("append").format("parquet")
         .option("path", out_dir).option("checkpointLocation", checkpoint))
    return _trigger(q, available_now, processing_time).start()


# --- board publication ----------------------------------------------------

BOARD_LOG = ("tick_id bigint, tick_at timestamp, _id string, window_start timestamp, window_end timestamp, "
             "count bigint, batch_id bigint")


def publish_board(spark: SparkSession, counts: Callable[[], DataFrame], board_dir: str, checkpoint: str,
                  every: str = "15 seconds"):
    """Publish the latest window closed by now to the board, ``every`` so often.

    A ``rate`` source gives the processing-time trigger something to fire on;
    its rows aren't used. ``counts`` returns the current status counts (for
    example the table of :func:`live_status_counts`). Every firing is one
    batch with a folder of its own, so a batch that is run again replaces
    what it published."""
    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def each_batch(_: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        tick = spark.range(1).select(F.lit(int(batch_id)).cast("long").alias("tick_id"),
                                     windows.instant(now).alias("tick_at"))
        sinks.write_batch(windows.stats_at_ticks(counts(), tick), f"{board_dir}/log", batch_id)

    w = clock.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(w, False, every).start()


def stop_after(query: StreamingQuery, batches: int) -> None:
    """Let a stream finish ``batches`` batches, then stop it."""
    while not query.awaitTermination(1):
        done = query.lastProgress
        if done and done["batchId"] >= batches - 1:
            query.stop()


def read_board(spark: SparkSession, board_dir: str) -> DataFrame:
    """The status board: the latest published row per status."""
    rows = spark.read.schema(BOARD_LOG).parquet(f"{board_dir}/log")
    return windows.latest_status_stats(rows.drop("batch_id"))


# --- framing captured lines ----------------------------------------------

def frame_captures(spark: SparkSession, lines_dir: str, topic_dir: str, checkpoint: str,
                   quarantine_dir: str | None = None, max_files_per_trigger: int | None = 1,
                   available_now: bool = True):
    """Frame capture files into message records. Every file holds whole
    captures, so each micro-batch frames complete captures; its records go
    to the batch's own topic folder, overwritten on replay."""
    src = spark.readStream.schema(schemas.FEED_LINES)
    if max_files_per_trigger:
        src = src.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = src.parquet(lines_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        records, rejects = framing.frame(batch)
        sinks.write_batch(records, topic_dir, batch_id)
        if quarantine_dir:
            sinks.write_batch(rejects, quarantine_dir, batch_id)

    w = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, None).start()


def read_topic_folder(spark: SparkSession, topic_dir: str) -> DataFrame:
    """Message records written by :func:`frame_captures`."""
    return (spark.read.schema("capture_id string, line_no long, key binary, value binary, batch_id long")
            .parquet(topic_dir).drop("batch_id"))
