"""Relaying change feeds to viewers.

A change feed is a table that only grows. :func:`follow` reads it as a stream, forwards every change once to an
outgoing table, and keeps a cache of the last change per key, from which new viewers start. Everything is
written per batch and replaced if the batch runs again, so a restart neither loses nor repeats a change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetstream.operators.state import FEED_ORDER
from fleetstream.sources import sinks

VEHICLE_CHANGES = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("change_no", T.LongType()), T.StructField("op", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("current_status", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType())])

STATUS_CHANGES = T.StructType([
    T.StructField("tick_id", T.LongType()), T.StructField("_id", T.StringType()), T.StructField("op", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("count", T.LongType()), T.StructField("tick_at", T.TimestampType())])

#: what puts the changes of one key in order, whenever they arrive
VEHICLE_ORDER, STATUS_ORDER = tuple(FEED_ORDER), ("tick_at", "tick_id")


def _last_changes(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per ``_id`` (null is one) its last change and, as ``changes``, how many there were."""
    others = [c for c in rows.columns if c not in ("_id", "changes")]
    last = F.max_by(F.struct(*others), F.struct(*order))
    return rows.groupBy("_id").agg(last.alias("r"), F.sum("changes").alias("changes")).select("_id", "r.*", "changes")


def follow(spark: SparkSession, feed_dir: str, schema: T.StructType, order: Sequence[str], out_dir: str, checkpoint: str,
           max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start relaying the feed in ``feed_dir`` to ``out_dir``, from where the checkpoint stopped to what has
    arrived, or on and on with ``processing_time``."""
    source = spark.readStream.schema(schema)
    if max_files_per_trigger:
        source = source.option("maxFilesPerTrigger", max_files_per_trigger)

    def each_batch(changes: DataFrame, batch_id: int) -> None:
        sinks.write_batch(changes, f"{out_dir}/outgoing", batch_id)
        last = _last_changes(changes.withColumn("changes", F.lit(1).cast("long")), order)
        sinks.write_log(last, f"{out_dir}/cache", batch_id, lambda rows: _last_changes(rows, order).select(*last.columns))

    writer = source.parquet(feed_dir).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def read_outgoing(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Every change forwarded so far, with the batch that forwarded it."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(f"{out_dir}/outgoing")


def read_cache(spark: SparkSession, out_dir: str, schema: T.StructType, order: Sequence[str]) -> DataFrame:
    """The last change of every key, deletes included, and the number of its ``changes``."""
    stored = ["_id", *[c for c in schema.names if c != "_id"]]
    fields = [*[schema[c] for c in stored], T.StructField("changes", T.LongType())]
    return _last_changes(sinks.read_log(spark, f"{out_dir}/cache", T.StructType(fields)), order)


def vehicles_for_viewers(cache: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The vehicles that a new viewer is shown: the stored snapshot with the cached changes applied."""
    columns = ["_id", "timestamp", "current_status", "latitude", "longitude"]
    known = snapshot.where("event != 'remove'").select(*columns, F.lit("insert").alias("op"), F.lit(0).cast("long").alias("changes"),
                                                       F.lit(0).alias("rank"))
    rows = known.unionByName(cache.select(*columns, "op", "changes", F.lit(1).alias("rank")))
    shown = rows.groupBy("_id").agg(F.max_by(F.struct(*columns[1:], "op"), "rank").alias("r"), F.sum("changes").alias("changes"))
    return shown.where("r.op != 'delete'").select(
        "_id", "r.timestamp", "r.current_status", F.array("r.longitude", "r.latitude").alias("coordinates"), "changes")


def board_for_viewers(cache: DataFrame) -> DataFrame:
    """The status board that a new viewer is shown."""
    return cache.select("_id", "window_start", "window_end", "count", "tick_id")
