"""The timetable beside what vehicles did: arrivals, punctuality, and what comes next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.operators.windows import instant


def _delay_us(arrived: Column | str = "arrived_at") -> Column:
    return F.unix_micros(arrived) - F.unix_micros("planned_at")


def scheduled_stop_arrivals(schedule: DataFrame, dwells: DataFrame) -> DataFrame:
    """Every planned stop with the first vehicle that served it, nulls if none did.

    A stop visit serves the planned stops of the same trip and stop. The visits are first reduced to one
    per trip and stop, so a busy trip never meets a busy timetable row by row. ``delay_s`` is
    negative for early arrivals."""
    served = dwells.where("trip is not null and stop is not null").groupBy("trip", "stop").agg(
        F.min(F.struct("arrived_at", "_id")).alias("first"))
    return schedule.join(served, ["trip", "stop"], "left").select(
        "schedule_id", "trip", "stop_sequence", "route", "stop", "planned_at", "first._id", "first.arrived_at",
        (_delay_us("first.arrived_at") / F.lit(1_000_000.0)).alias("delay_s"))


def route_punctuality(arrivals: DataFrame, early_s: float = 60, late_s: float = 300) -> DataFrame:
    """Planned stops per route and hour: unseen, early, on time and late ones, and the mean delay."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("planned_at") / 3600) * 3600)
    delay = F.col("delay_s")

    def number(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    return arrivals.where("planned_at is not null").groupBy("route", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("planned"), number(delay.isNull()).alias("unseen"), number(delay < -early_s).alias("early"),
        number((delay >= -early_s) & (delay <= late_s)).alias("on_time"), number(delay > late_s).alias("late"),
        F.avg("delay_s").alias("avg_delay_s"))


def next_arrivals(arrivals: DataFrame, as_of, k: int = 3) -> DataFrame:
    """The next ``k`` vehicles expected at every stop as of an instant.

    A trip is expected as late as it was at its last call, or on time (``live`` is false) if it
    made none. Stops at or before the last call are past. Spark keeps at most ``k`` rows a
    stop in every task before it shuffles them."""
    now = instant(as_of)
    rows = arrivals.withColumn("called", F.coalesce(F.col("arrived_at") <= now, F.lit(False)))
    call = F.struct("arrived_at", "stop_sequence", "schedule_id", _delay_us().alias("delay"))
    last = rows.where("called and planned_at is not null").groupBy("trip").agg(F.max(call).alias("last"))
    ahead = rows.where("not called and planned_at is not null").join(last, "trip", "left").where(
        F.col("last").isNull() | (F.col("stop_sequence") > F.col("last.stop_sequence")))
    delay = F.coalesce("last.delay", F.lit(0))
    ahead = ahead.select("stop", "schedule_id", "route", "trip", "planned_at",
                         F.timestamp_micros(F.unix_micros("planned_at") + delay).alias("expected_at"),
                         (delay / F.lit(1_000_000.0)).alias("delay_s"), F.col("last").isNotNull().alias("live"))
    board = Window.partitionBy("stop").orderBy("expected_at", "schedule_id")
    return (ahead.where(F.col("expected_at") >= now).withColumn("rank", F.row_number().over(board)).where(F.col("rank") <= k)
            .select("stop", "rank", "schedule_id", "route", "trip", "planned_at", "expected_at", "delay_s", "live"))
