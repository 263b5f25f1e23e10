"""Fleet use: the periods in which each vehicle was in service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import scan
from fleetstream.operators.movement import ORDER


def service_periods(events: DataFrame, max_gap_s: float = 300, bucket_seconds: int = 60) -> DataFrame:
    """Runs of reports of one vehicle, each at most ``max_gap_s`` after the one before.

    A removal ends a run (``ended_by`` is ``removed``), and so does a longer gap
    (``silence``); the last run of a vehicle that is still reporting is ``open``.

    Every row gets the number of the run that began last. The report that
    begins a run after a gap also tells the run before it that it fell silent, so the runs
    are put together by one aggregation, and no task needs all rows of a vehicle."""
    rows = events.where(F.col("_id").isNotNull()).select("_id", *ORDER, (F.col("event") != "remove").alias("report"))
    bucket = scan.time_bucket(F.col("timestamp"), bucket_seconds)
    rows = scan.previous_row(rows, ["_id"], ORDER, ["timestamp", "report"], bucket, out="prev")
    after_report = F.coalesce(F.col("prev.report"), F.lit(False))
    gap = F.unix_micros("timestamp") - F.unix_micros("prev.timestamp") > F.lit(int(max_gap_s * 1_000_000))
    rows = rows.withColumn("silent", F.col("report") & after_report & F.coalesce(gap, F.lit(False)))
    rows = rows.withColumn("begins", (F.col("report") & (~after_report | F.col("silent"))).cast("int")).drop("prev")
    rows = scan.running_total(rows, ["_id"], ORDER, "begins", bucket, "no")
    no = F.col("no").cast("long")
    own = F.struct(no.alias("period_no"), F.lit(False).alias("ends_before"))
    before = F.struct((no - 1).alias("period_no"), F.lit(True).alias("ends_before"))
    rows = rows.where("no > 0").withColumn("p", F.explode(F.when(F.col("silent"), F.array(own, before)).otherwise(F.array(own))))
    reported = F.when(F.col("report") & ~F.col("p.ends_before"), F.col("timestamp"))
    ended = (F.when(F.max(~F.col("report")), "removed").when(F.max("p.ends_before"), "silence").otherwise("open"))
    return rows.groupBy("_id", "p.period_no").agg(
        F.min(reported).alias("started_at"), F.max(reported).alias("last_report_at"),
        F.count(reported).alias("reports"), ended.alias("ended_by"))
