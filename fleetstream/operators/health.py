"""Feed health: copies and redeliveries, late records, key spread,
quarantines, and per-vehicle report volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.functions import scan
from fleetstream.functions.text import is_utf8, sha256_hex, utf8_text
from fleetstream.operators import decode

STATUSES = ("STOPPED_AT", "IN_TRANSIT_TO", "INCOMING_AT")


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset); redeliveries at other offsets stay."""
    return decode.without_copies(messages).select("partition", "offset", "key", "value", "timestamp")


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Payloads stored at two or more topic positions.

    Records are grouped by the SHA-256 of the value, computed before the
    shuffle, so a 1 MB snapshot moves as 64 hex characters. Copies at the
    same position are collapsed by a first aggregation on (hash, partition,
    offset)."""
    h = (messages.where(F.col("value").isNotNull())
         .select(sha256_hex(F.col("value")).alias("value_hash"), "partition", "offset", "timestamp"))
    per_record = (h.groupBy("value_hash", "partition", "offset")
                  .agg(F.min("timestamp").alias("timestamp")))
    per_part = (per_record.groupBy("value_hash", "partition")
                .agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                     F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")))
    return (per_part.groupBy("value_hash")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("partitions"),
                 F.min("lo").alias("first_offset"), F.max("hi").alias("last_offset"),
                 F.min("t0").alias("first_at"), F.max("t1").alias("last_at"))
            .where(F.col("copies") >= 2)
            .select("value_hash", F.col("copies").cast("long"), F.col("partitions").cast("long"),
                    "first_offset", "last_offset", "first_at", "last_at"))


def _report_count(event: F.Column, data: F.Column) -> F.Column:
    """Number of vehicle reports a record yields, without exploding it."""
    arr = decode.resource_array(event, data, decode.schemas.RESOURCE)
    n_obj = F.size(F.filter(arr, lambda x: x.isNotNull()))
    return (F.when(event == "reset", F.coalesce(F.when(arr.isNotNull(), n_obj), F.lit(0)))
             .when(event.isin("update", "remove"), F.lit(1)).otherwise(F.lit(0)))


def event_kind_counts(messages: DataFrame) -> DataFrame:
    """Records, decoded reports and value bytes per event name, unknown and
    missing names included."""
    env = decode.with_envelope(messages.select("partition", "offset", "value"))
    per_record = (env.select("partition", "offset", "event",
                             _report_count(F.col("event"), F.col("data")).alias("reports"),
                             F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes"))
                  .dropDuplicates(decode.RECORD_KEY))
    return (per_record.groupBy("event")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("reports").cast("long").alias("reports"),
                 F.sum("bytes").cast("long").alias("bytes")))


def late_messages(messages: DataFrame, delay_s: float = 10.0,
                  offset_bucket: int = 1 << 16) -> DataFrame:
    """Records whose time is more than ``delay_s`` behind the highest record
    time already seen at lower offsets of their partition.

    The high mark is a running maximum along offsets, computed per bucket of
    offsets and carried across buckets, so one large partition is not one
    task."""
    m = messages.select("partition", "offset", "timestamp").dropDuplicates(decode.RECORD_KEY)
    m = m.withColumn("__t", F.unix_micros("timestamp"))
    m = scan.running_total(m, ["partition"], ["offset"], "__t",
                           scan.number_bucket(F.col("offset"), offset_bucket), "__hm",
                           how="max", include_current=False)
    m = m.withColumn("high_mark", F.timestamp_micros("__hm"))
    late = F.col("__t") < F.col("__hm") - F.lit(int(delay_s * 1_000_000))
    return (m.where(late)
            .select("partition", "offset", "timestamp", "high_mark",
                    ((F.col("__hm") - F.col("__t")) / F.lit(1_000_000.0)).alias("lateness_s")))


def messages_per_key(messages: DataFrame) -> DataFrame:
    """Records, partitions, null values and value bytes per message key."""
    per_record = (messages.select("partition", "offset", "key",
                                  F.col("value").isNull().cast("int").alias("null_value"),
                                  F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes"))
                  .dropDuplicates(decode.RECORD_KEY))
    per_part = (per_record.groupBy("key", "partition")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("null_value").alias("nv"),
                     F.sum("bytes").alias("b")))
    return (per_part.groupBy("key")
            .agg(F.sum("n").cast("long").alias("records"), F.count(F.lit(1)).alias("partitions"),
                 F.sum("nv").cast("long").alias("null_values"), F.sum("b").cast("long").alias("bytes"))
            .select(utf8_text(F.col("key")).alias("key_text"), "records",
                    F.col("partitions").cast("long"), "null_values", "bytes"))


def malformed_message_quarantine(messages: DataFrame) -> DataFrame:
    """Every record that yields no vehicle report, with the first reason that
    applies and its raw bytes."""
    env = decode.with_envelope(messages.select("partition", "offset", "timestamp", "value"))
    n = _report_count(F.col("event"), F.col("data"))
    raw_event = F.col("event")
    reason = (F.when(F.col("value").isNull(), "null_value")
               .when(~is_utf8(F.col("value")), "bad_utf8")
               .when(~F.col("_env_ok"), "bad_json")
               .when(raw_event.isNull(), "no_event")
               .when(~raw_event.isin(*decode.EVENT_KINDS), "unknown_event")
               .when(n == 0, "empty_reset"))
    q = env.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return (q.select("partition", "offset", "timestamp", "reason",
                     F.when(F.col("reason") == "unknown_event", raw_event).alias("event"), "value")
            .dropDuplicates(decode.RECORD_KEY))


def position_validation(events: DataFrame) -> DataFrame:
    """Reports whose position, status or id cannot be placed on the map,
    with the sorted list of problems; nothing is dropped from the feed."""
    lat, lon, st = F.col("latitude"), F.col("longitude"), F.col("current_status")
    checks = [
        ("no_position", lat.isNull() | lon.isNull()),
        ("zero_position", (lat == 0) & (lon == 0)),
        ("out_of_range", (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)),
        ("unknown_status", st.isNotNull() & ~st.isin(*STATUSES)),
        ("no_status", st.isNull()),
        ("no_id", F.col("_id").isNull()),
    ]
    problems = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name))
                                         for name, c in checks]))
    r = events.where(F.col("event") != "remove").withColumn("problems", F.array_sort(problems))
    return r.where(F.size("problems") > 0).select("partition", "offset", "pos", "_id", "problems")


def vehicle_report_counts(events: DataFrame) -> DataFrame:
    """Reports per vehicle by kind, distinct records, first and last time.

    Two-level: per (vehicle, record) first, hashed on the record so a hot
    vehicle spreads over tasks, then per vehicle after map-side combine."""
    r = events.where(F.col("_id").isNotNull())

    def kind(name: str) -> F.Column:
        return F.count(F.when(F.col("event") == name, 1))

    # fixed-width buffers only, so both levels are hash aggregations
    per_record = (r.groupBy("_id", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("n"), kind("reset").alias("nr"), kind("update").alias("nu"),
                       kind("remove").alias("nx"),
                       F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")))
    return (per_record.groupBy("_id")
            .agg(F.sum("n").cast("long").alias("reports"), F.sum("nr").cast("long").alias("from_resets"),
                 F.sum("nu").cast("long").alias("updates"), F.sum("nx").cast("long").alias("removes"),
                 F.count(F.lit(1)).cast("long").alias("records"),
                 F.min("t0").alias("first_at"), F.max("t1").alias("last_at")))


def top_chatty_vehicles(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vehicles with most reports, ties by id; a top-k report, so
    Spark keeps ``k`` rows per task and merges them."""
    top = counts.orderBy(F.col("reports").desc(), F.col("_id").asc()).limit(k)
    w = Window.orderBy(F.col("reports").desc(), F.col("_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "_id", "reports")


def approx_top_vehicles(events: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """Estimate the ``k`` most reporting vehicles in one pass: every task keeps
    a frequent-items sketch of ``tracked`` vehicles and the sketches are
    merged. With 10,000 tracked vehicles an estimate is off by at most 0.03%
    of the number of reports."""
    top = events.where(F.col("_id").isNotNull()).agg(
        F.call_function("approx_top_k", F.col("_id"), F.lit(k), F.lit(tracked)).alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("_id"), F.col("count").alias("approx_reports"))


def topic_lag_per_partition(messages: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Producer clock drift: per topic partition and minute of record time,
    how far the record time lies after the whole second in the message key
    (the producer's clock when it sent). Records are counted once per
    topic position; keys that are not a whole number are left out."""
    m = messages.select("partition", "offset", "timestamp", "key").dropDuplicates(decode.RECORD_KEY)
    key_s = utf8_text(F.col("key")).try_cast("long")
    lag = F.unix_micros("timestamp") / F.lit(1_000_000.0) - key_s
    r = m.select("partition", "timestamp", lag.alias("lag_s")).where(F.col("lag_s").isNotNull())
    return (r.groupBy("partition", F.window("timestamp", bucket).alias("w"))
            .agg(F.count(F.lit(1)).alias("records"), F.avg("lag_s").alias("avg_lag_s"),
                 F.min("lag_s").alias("min_lag_s"), F.max("lag_s").alias("max_lag_s"))
            .select("partition", F.col("w.start").alias("minute"), "records", "avg_lag_s",
                    "min_lag_s", "max_lag_s"))
