"""The message topic as a stream, from Kafka or from a folder of files.

Both give the same five columns (key, value, partition, offset, timestamp),
so every job downstream is the same. The Kafka paths need Spark's Kafka
connector on the classpath; folders work with Spark alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream import schemas

TOPIC_COLUMNS = [f.name for f in schemas.FEED_MESSAGES.fields]


def read_topic_stream(spark: SparkSession, folder: str | None = None,
                      kafka: dict[str, str] | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the topic: ``kafka`` options (for example
    ``{"kafka.bootstrap.servers": ..., "subscribe": ...}``) or a folder of
    Parquet files with the topic's columns, read with a fixed schema."""
    if kafka:
        src = spark.readStream.format("kafka")
        for k, v in kafka.items():
            src = src.option(k, v)
        return src.load().select(*TOPIC_COLUMNS)
    src = spark.readStream.schema(schemas.FEED_MESSAGES)
    if max_files_per_trigger:
        src = src.option("maxFilesPerTrigger", max_files_per_trigger)
    return src.parquet(folder)
