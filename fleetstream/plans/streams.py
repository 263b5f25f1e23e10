"""Streaming jobs run over the stored tables.

The stored topic arrives in parts, one after the other; after each part the
job runs to the end of what has arrived and stops, and goes on from its
checkpoint with the next. Live deployments point the same streaming
functions at the topic or capture folders and use a processing-time trigger.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetstream.plans.decoding import VEHICLE_EVENTS_SQL
from fleetstream.plans.state import SNAPSHOT_PLUS_CHANGES_SQL, VEHICLE_CHANGE_FEED_SQL, vehicle_change_feed
from fleetstream.plans.status import STATUS_WINDOW_COUNTS_SQL, status_change_feed
from fleetstream.session import new_work_dir
from fleetstream.sources import tables
from fleetstream.sources.topic import TOPIC_COLUMNS
from fleetstream.streaming import jobs, relay

#: parts in which a stored topic arrives
ARRIVALS = 4
#: records in a file of an arriving topic; a stream's tasks divide the files among themselves
FILE_RECORDS = 20_000


def with_arrival(messages: DataFrame, parts: int = ARRIVALS) -> DataFrame:
    """Add ``arrival``, the part (from 0) in which a stored record arrives.

    The topic's time span is cut into equal steps. A topic partition reaches
    a step at its first offset with a record time past it, and all higher
    offsets arrive after that: offsets keep their order, partitions advance
    together, and a late record arrives late. The steps of each partition, one
    row, are sent to the records, which stay where they are stored."""
    span = messages.agg(F.min(F.unix_micros("timestamp")).alias("lo"),
                        F.max(F.unix_micros("timestamp")).alias("hi")).first()
    if span.lo is None:
        return messages.withColumn("arrival", F.lit(0))
    steps = [span.lo + (span.hi - span.lo) * i // parts for i in range(1, parts)]
    reached = (messages.groupBy(F.col("partition").alias("__partition"))
               .agg(F.array(*[F.min(F.when(F.unix_micros("timestamp") > t, F.col("offset"))) for t in steps])
                    .alias("__reached")))
    passed = F.size(F.filter("__reached", lambda first: first <= F.col("offset")))
    return (messages.join(F.broadcast(reached), F.col("partition").eqNullSafe(F.col("__partition")))
            .withColumn("arrival", passed).drop("__partition", "__reached"))


def arriving_parts(messages: DataFrame, parts: int = ARRIVALS) -> list[DataFrame]:
    """The stored records of each part, in the order of arrival.

    The offsets of the parts are looked up first, so that a part is read from
    the stored payloads near it and not from the whole topic."""
    arriving = with_arrival(messages, parts)
    spans = arriving.groupBy("arrival").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    offsets = {r.arrival: (r.lo, r.hi) for r in spans}
    return [arriving.where((F.col("arrival") == part) & F.col("offset").between(*offsets.get(part, (0, -1))))
            .select(*TOPIC_COLUMNS) for part in range(parts)]


def replay_topic(spark: SparkSession, tables_dir: str, root: str,
                 start: Callable[[str], StreamingQuery]) -> None:
    """Let the stored topic arrive in a folder, part by part, and run the
    stream that ``start`` starts on that folder after each part.

    Records are written where they are read. A part is a stretch of time, so a
    few tasks may hold all of it; they write many small files, which all tasks
    then decode."""
    topic = f"{root}/topic"
    for part in arriving_parts(tables.stored_messages(spark, tables_dir)):
        part.write.mode("append").option("maxRecordsPerFile", FILE_RECORDS).parquet(topic)
        start(topic).awaitTermination()


def _topic_tables(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Events table, vehicle store and status counts of the stored topic, decoded once."""
    replay_topic(spark, tables_dir, root, lambda topic: jobs.topic_to_tables(
        spark, topic, f"{root}/chk/topic", events_dir=f"{root}/events", store_dir=f"{root}/vehicles",
        counts_dir=f"{root}/counts"))


def vehicle_events_table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the topic once, as a stream, into the events table."""
    root = new_work_dir(spark, "streams/events_table")
    _topic_tables(spark, tables_dir, root)
    return jobs.read_events_table(spark, f"{root}/events").select(
        "partition", "offset", "pos", "event_date", "timestamp", "event", "_id", "current_status",
        "latitude", "longitude", "route", "stop", "trip")


def vehicle_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the stored vehicle table current from the topic stream."""
    root = new_work_dir(spark, "streams/vehicles")
    _topic_tables(spark, tables_dir, root)
    current = jobs.read_vehicle_store(spark, f"{root}/vehicles", tables.snapshot(spark, tables_dir))
    return current.select("_id", "timestamp", "event", "current_status", "latitude", "longitude",
                          "coordinates", "route", "stop", "trip")


def _live_counts(spark: SparkSession, tables_dir: str, root: str) -> str:
    _topic_tables(spark, tables_dir, root)
    name = f"status_counts_{uuid.uuid4().hex[:12]}"
    jobs.live_status_counts(spark, f"{root}/counts", name)
    return name


def status_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live status counts, as a named table, kept by the job that decodes the topic."""
    root = new_work_dir(spark, "streams/status_counts")
    return spark.table(_live_counts(spark, tables_dir, root))


def status_counts_watermarked(spark: SparkSession, tables_dir: str, delay: str = "10 seconds") -> DataFrame:
    """Counts of windows closed by a watermark, appended once final."""
    root = new_work_dir(spark, "streams/status_counts_watermarked")
    out = f"{root}/counts"
    replay_topic(spark, tables_dir, root, lambda topic: jobs.status_counts_watermarked(
        spark, topic, out, f"{root}/chk/counts", delay))
    return spark.read.schema("_id string, window_start timestamp, window_end timestamp, count bigint") \
        .parquet(out)


def publish_status_board_stream(spark: SparkSession, tables_dir: str, every: str = "15 seconds",
                                firings: int = 2) -> DataFrame:
    """Publish the status board by the clock: the job decodes the topic, then
    the board is published ``every`` so often and stops after some firings."""
    root = new_work_dir(spark, "streams/board")
    name = _live_counts(spark, tables_dir, root)
    jobs.stop_after(jobs.publish_board(spark, lambda: spark.table(name), f"{root}/board", f"{root}/chk/board", every),
                    firings)
    return jobs.read_board(spark, f"{root}/board")


def frame_captures_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame capture files arriving as a stream into topic records."""
    root = new_work_dir(spark, "streams/framing")
    lines = tables.lines(spark, tables_dir)
    captures = f"{root}/captures"
    # One capture is never split across files: partition the write by capture.
    lines.repartition("capture_id").write.parquet(captures)
    q = jobs.frame_captures(spark, captures, f"{root}/topic", f"{root}/chk/framing",
                            quarantine_dir=f"{root}/quarantine", max_files_per_trigger=None)
    q.awaitTermination()
    return jobs.read_topic_folder(spark, f"{root}/topic").select("capture_id", "line_no", "key", "value")


def relay_to_viewers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Follow the vehicle and status change feeds and return the vehicles that a new viewer is shown.

    Below ``root`` lie the feeds, which a later run with the same ``root`` adds to, every forwarded change
    (``vehicles/outgoing``, ``board/outgoing``), the caches and the checkpoints. Such a run forwards only what is new."""
    root = root or new_work_dir(spark, "streams/relay")
    vehicle_change_feed(spark, tables_dir, f"{root}/vehicle_changes")
    status_change_feed(spark, tables_dir, f"{root}/status_changes")
    followed = [relay.follow(spark, f"{root}/{feed}", schema, order, f"{root}/{out}", f"{root}/chk/{out}")
                for feed, schema, order, out in (("vehicle_changes", relay.VEHICLE_CHANGES, relay.VEHICLE_ORDER, "vehicles"),
                                                 ("status_changes", relay.STATUS_CHANGES, relay.STATUS_ORDER, "board"))]
    for query in followed:
        query.awaitTermination()
    cache = relay.read_cache(spark, f"{root}/vehicles", relay.VEHICLE_CHANGES, relay.VEHICLE_ORDER)
    return relay.vehicles_for_viewers(cache, tables.snapshot(spark, tables_dir))


# --- reference SQL (DuckDB) ----------------------------------------------
# A stream replayed to the end equals the batch job over the whole table.

VEHICLE_EVENTS_TABLE_STREAM_SQL = f"""
SELECT "partition", "offset", pos, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, "timestamp",
       event, _id, current_status, latitude, longitude, route, stop, trip
FROM ({VEHICLE_EVENTS_SQL})
"""

VEHICLE_UPSERT_STREAM_SQL = f"""
SELECT _id, "timestamp", event, current_status, latitude, longitude, coordinates, route, stop, trip
FROM ({SNAPSHOT_PLUS_CHANGES_SQL})
"""

STATUS_COUNTS_STREAM_SQL = STATUS_WINDOW_COUNTS_SQL

RELAY_TO_VIEWERS_SQL = f"""
SELECT _id, "timestamp", current_status, [longitude, latitude] AS coordinates, coalesce(changes, 0) AS changes
FROM ({SNAPSHOT_PLUS_CHANGES_SQL})
     LEFT JOIN (SELECT _id, count(*) AS changes FROM ({VEHICLE_CHANGE_FEED_SQL}) GROUP BY _id) USING (_id)
"""
