"""What late delivery costs: record times beside the times at which the broker stored the records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.operators import windows
from fleetstream.operators.decode import RECORD_KEY
from fleetstream.sources.sinks import materialize

#: records that one part of the arrival order holds on average
PART_RECORDS = 1 << 16


def high_marks(arrivals: DataFrame) -> DataFrame:
    """Add ``high``: the greatest ``timestamp`` among all rows with a strictly earlier
    ``appended_at``, null for the first ones.

    The order of arrival is cut into stretches of time whose number follows the rows'. Each is
    scanned by itself, and what came before it is the maximum of the earlier stretches."""
    span = arrivals.agg(F.count(F.lit(1)).alias("n"), F.min(F.unix_micros("appended_at")).alias("lo"),
                        F.max(F.unix_micros("appended_at")).alias("hi")).first()
    width = max(1, ((span.hi or 0) - (span.lo or 0)) // max(1, span.n // PART_RECORDS) + 1)
    at = F.unix_micros("appended_at")
    part = F.floor((at - F.lit(span.lo or 0)) / width).cast("long")
    rows = arrivals.withColumn("part", part)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("part").agg(F.max("timestamp").alias("top")).select("part", F.max("top").over(before).alias("carried"))
    within = Window.partitionBy("part").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("within", F.max("timestamp").over(within)).join(carried, "part")
            .withColumn("high", F.greatest("within", "carried")).drop("part", "within", "carried"))


def watermark_tradeoff(messages: DataFrame, events: DataFrame, broker_log: DataFrame,
                       delays: Sequence[int] = (0, 10, 30, 60, 120, 300, 600)) -> DataFrame:
    """For every allowed delay in seconds, how many records and vehicle reports come later.

    A record is late when its time lies more than the delay before the greatest record time that
    the broker had stored earlier. ``events`` are the decoded reports without topic copies."""
    # every side of these joins has a row per record, too many to send to each task
    records = messages.select(*RECORD_KEY, "timestamp").dropDuplicates(RECORD_KEY)
    arrived = materialize(records.join(broker_log.hint("merge"), RECORD_KEY), "arrived_records")
    reports = events.where("event != 'remove'").groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("reports"))
    marked = high_marks(arrived).withColumn("behind", F.unix_micros("high") - F.unix_micros("timestamp"))
    rows = marked.join(reports.hint("merge"), RECORD_KEY, "left")
    late = [F.col("behind") > F.lit(int(d) * 1_000_000) for d in delays]
    per_delay = [F.struct(F.lit(int(d)).cast("long").alias("delay_s"), F.count(F.lit(1)).alias("records"),
                          F.count(F.when(x, 1)).alias("late_records"),
                          F.coalesce(F.sum(F.when(x, F.col("reports"))), F.lit(0)).alias("late_reports"))
                 for d, x in zip(delays, late)]
    return rows.agg(F.array(*per_delay).alias("d")).select(F.explode("d").alias("d")).select("d.*").withColumn(
        "late_share", F.try_divide("late_records", "records"))


def _shown_windows(reports: DataFrame, ticks: DataFrame) -> DataFrame:
    """For every tick, the latest window that had ended and held an arrived report.

    Windows and ticks are merged into one time line. Both follow the time that is covered, not the number
    of reports, so its one ordered pass stays small."""
    first = reports.groupBy("window").agg(F.min("appended_at").alias("first")).where(F.col("first").isNotNull())
    # a window can be shown after its end, or from the arrival of its first report on if that is later
    late = F.col("first") > F.col("window.end")
    known = first.select(F.when(late, F.col("first")).otherwise(F.col("window.end")).alias("t"),
                         F.when(late, 0).otherwise(2).alias("kind"), "window",
                         F.lit(None).cast("long").alias("tick_id"))
    asked = ticks.select(F.col("tick_at").alias("t"), F.lit(1).alias("kind"),
                         F.lit(None).cast(reports.schema["window"].dataType).alias("window"), "tick_id")
    order = Window.orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = known.unionByName(asked).withColumn("shown", F.max("window").over(order))
    return line.where((F.col("kind") == 1) & F.col("shown").isNotNull()).select(
        "tick_id", F.col("t").alias("tick_at"), F.col("shown").alias("window"))


def live_board_shortfall(events: DataFrame, broker_log: DataFrame, ticks: DataFrame) -> DataFrame:
    """The board as it stood live at every tick, beside the final counts of the same window.

    ``live_count`` counts the reports that the broker had stored by the tick, ``final_count`` all of
    them. A report without an entry in the log never arrives."""
    reports = events.where("event != 'remove'").select(*RECORD_KEY, "timestamp", "current_status")
    reports = reports.join(broker_log.select(*RECORD_KEY, "appended_at"), RECORD_KEY, "left").select(
        "current_status", "appended_at", F.window("timestamp", windows.WINDOW, windows.SLIDE).alias("window"))
    reports = materialize(reports, "arrived_reports")
    arrived = F.when(F.col("appended_at") <= F.col("tick_at"), 1)
    return (reports.join(_shown_windows(reports, ticks), "window")
            .groupBy("tick_id", F.col("current_status").alias("_id"), "window")
            .agg(F.count(arrived).alias("live_count"), F.count(F.lit(1)).alias("final_count"))
            .select("tick_id", "_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "live_count", "final_count"))
