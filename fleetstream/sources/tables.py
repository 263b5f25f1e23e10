"""Readers for the stored tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_feed_messages(spark: SparkSession, path: str) -> DataFrame:
    """The message topic as stored: key, value, partition, offset, timestamp."""
    return spark.read.schema(schemas.FEED_MESSAGES).parquet(path)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Captured event-stream lines: capture_id, line_no, received_at, line."""
    return spark.read.schema(schemas.FEED_LINES).parquet(path)


def read_vehicle_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Stored vehicle state, one row per vehicle id (tombstones included)."""
    return spark.read.schema(schemas.VEHICLE_STATE).parquet(path)


def read_publish_ticks(spark: SparkSession, path: str) -> DataFrame:
    """Firings of the status-board timer."""
    return spark.read.schema(schemas.PUBLISH_TICKS).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that has fewer splits than the cluster has cores.

    A table stored as a few large row groups would otherwise be decoded by
    a few tasks while the other cores idle. A large table already has far
    more splits than cores, and is returned unchanged (no shuffle). Column
    pruning and filters still pass through to the scan."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def stored_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as its files are split, for jobs that must not move payloads."""
    return read_feed_messages(spark, table_path(tables_dir, "feed_messages"))


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(stored_messages(spark, tables_dir))


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_lines(spark, table_path(tables_dir, "feed_lines"))


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_vehicle_snapshot(spark, table_path(tables_dir, "vehicle_snapshot"))


def ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_publish_ticks(spark, table_path(tables_dir, "publish_ticks"))


def broker_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the broker stored each record of the topic."""
    return spark.read.schema(schemas.BROKER_LOG).parquet(table_path(tables_dir, "broker_log"))


def stop_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timetable: one row per planned stop of a trip."""
    return spark.read.schema(schemas.STOP_SCHEDULE).parquet(table_path(tables_dir, "stop_schedule"))


def gtfs_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls of another agency's GTFS-Realtime feed."""
    return spark.read.schema(schemas.GTFS_POLLS).parquet(table_path(tables_dir, "gtfs_polls"))


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City zones with their outlines."""
    return spark.read.schema(schemas.ZONES).parquet(table_path(tables_dir, "zones"))
