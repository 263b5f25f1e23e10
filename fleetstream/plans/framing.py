"""Jobs over captured event-stream lines: the feed client's framing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.operators import decode, framing
from fleetstream.session import new_work_dir
from fleetstream.sources import tables


def nonempty_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return framing.nonempty_feed_lines(tables.lines(spark, tables_dir))


def feed_carry_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return framing.feed_carry_event(tables.lines(spark, tables_dir)).select(
        "capture_id", "line_no", "line", "event")


def feed_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return framing.feed_envelopes(framing.feed_carry_event(tables.lines(spark, tables_dir)))


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return framing.feed_rejects(tables.lines(spark, tables_dir))


def feed_running_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return framing.feed_running_volume(tables.lines(spark, tables_dir))


def message_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return framing.message_records(feed_envelopes(spark, tables_dir))


def capture_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return framing.capture_volume(tables.lines(spark, tables_dir))


def write_topic(records: DataFrame, topic_dir: str) -> DataFrame:
    """Write message records to a topic folder, one folder per capture.

    Each capture's folder is replaced as a whole when it is framed again,
    so rerunning over the same captures writes the same messages."""
    (records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("capture_id").parquet(topic_dir))
    spark = records.sparkSession
    return (spark.read.schema("line_no long, key binary, value binary, capture_id string")
            .parquet(topic_dir).select("capture_id", "line_no", "key", "value"))


def frame_capture_to_topic(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole client job: frame captured lines into keyed envelope messages
    on the topic folder and set rejected lines aside with their reason. Both
    have a folder per capture; framing a capture again replaces only its own."""
    root = out_dir or new_work_dir(spark, "framing")
    records, rejects = framing.frame(tables.lines(spark, tables_dir))
    (rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("capture_id").parquet(f"{root}/quarantine"))
    return write_topic(records, f"{root}/topic")


def captures_to_live_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame, decode and keep the last report per vehicle, from lines alone.

    Envelopes are decoded like topic values, with the receive time as record
    time and (capture_id, line_no) as the record position; reports rank by
    (received_at, capture_id, line_no, pos)."""
    env = feed_envelopes(spark, tables_dir).select(
        "capture_id", "line_no", F.col("received_at").alias("timestamp"),
        F.col("value").cast("binary").alias("value"))
    reports = decode.decode_reports(env, position=["capture_id", "line_no"])
    order = F.struct("timestamp", "capture_id", "line_no", "pos")
    keep = ["event", "timestamp", "current_status", "latitude", "longitude", "route", "stop",
            "trip", "capture_id", "line_no"]
    top = (reports.where(F.col("_id").isNotNull()).groupBy("_id")
           .agg(F.max_by(F.struct(*keep), order).alias("r"))
           .select("_id", *[F.col(f"r.{c}").alias(c) for c in keep]))
    return top.where(F.col("event") != "remove").drop("event")


# --- reference SQL (DuckDB) ----------------------------------------------

_LINES_SQL = """
SELECT capture_id, line_no, received_at, line,
       starts_with(line, 'event:') AS is_event,
       starts_with(line, 'data:') AS is_data,
       CASE WHEN starts_with(line, 'event:')
            THEN regexp_replace(substr(line, 7), '^\\s+|\\s+$', '', 'g') END AS name,
       regexp_replace(substr(line, 6), '^\\s+|\\s+$', '', 'g') AS payload
FROM feed_lines WHERE length(line) > 0
"""

NONEMPTY_FEED_LINES_SQL = "SELECT capture_id, line_no, received_at, line FROM feed_lines WHERE length(line) > 0"

FEED_CARRY_EVENT_SQL = f"""
SELECT capture_id, line_no, line,
       last_value(name IGNORE NULLS) OVER (PARTITION BY capture_id ORDER BY line_no
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event
FROM ({_LINES_SQL})
"""

_TAGGED_SQL = f"""
SELECT l.*, c.event FROM ({_LINES_SQL}) l JOIN ({FEED_CARRY_EVENT_SQL}) c USING (capture_id, line_no)
"""

FEED_REJECTS_SQL = f"""
SELECT capture_id, line_no, line,
       CASE WHEN NOT is_data THEN 'not_data' WHEN event IS NULL THEN 'no_event'
            WHEN NOT json_valid(payload) THEN 'bad_json' END AS reason
FROM ({_TAGGED_SQL})
WHERE NOT is_event AND (NOT is_data OR event IS NULL OR NOT json_valid(payload))
"""

FEED_RUNNING_VOLUME_SQL = """
SELECT capture_id, line_no,
       CAST(sum(length(line)) OVER (PARTITION BY capture_id ORDER BY line_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_chars
FROM feed_lines WHERE length(line) > 0
"""

CAPTURE_VOLUME_SQL = f"""
WITH t AS ({_TAGGED_SQL}),
per AS (SELECT capture_id,
               count(*) FILTER (WHERE is_data AND event IS NOT NULL AND json_valid(payload)) AS envelopes,
               count(*) FILTER (WHERE NOT is_event AND (NOT is_data OR event IS NULL
                                                        OR NOT json_valid(payload))) AS rejects
        FROM t GROUP BY capture_id)
SELECT f.capture_id, count(*) AS lines, count(*) FILTER (WHERE starts_with(line, 'event:')) AS event_lines,
       coalesce(max(per.envelopes), 0) AS envelopes, coalesce(max(per.rejects), 0) AS rejects,
       CAST(coalesce(sum(length(line)), 0) AS BIGINT) AS total_chars,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM feed_lines f LEFT JOIN per USING (capture_id) GROUP BY f.capture_id
"""
