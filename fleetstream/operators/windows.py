"""Status counts over sliding windows, the latest closed window, and the
status board published from it.

Windows are half-open ``[start, start + size)`` with ``start`` a multiple of
``slide`` since the epoch, so with the 30 s / 15 s defaults every report
falls in exactly two windows. The time column is the record time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = "30 seconds"
SLIDE = "15 seconds"


def instant(value) -> F.Column:
    """An instant as a column; text and naive datetimes are read as UTC,
    whatever the session time zone."""
    if isinstance(value, F.Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def window_counts(reports: DataFrame, keys: list[str] | None = None,
                  size: str = WINDOW, slide: str = SLIDE,
                  time_col: str = "timestamp") -> DataFrame:
    """Report counts per (keys..., status, window); the status is renamed
    ``_id``. Counts rows, not vehicles; a null status is its own group.

    Aggregation is partial per task before the shuffle, so a hot status or
    vehicle never concentrates raw rows in one task.
    """
    keys = keys or []
    w = F.window(time_col, size, slide)
    return (reports.groupBy(*keys, F.col("current_status").alias("_id"), w.alias("w"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(*keys, "_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "count"))


def status_window_counts(reports: DataFrame, size: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Counts per status and window over non-tombstone reports."""
    return window_counts(reports.where(F.col("event") != "remove"), size=size, slide=slide)


def closed_windows(counts: DataFrame, as_of) -> DataFrame:
    """Rows whose window ended strictly before ``as_of``."""
    return counts.where(F.col("window_end") < instant(as_of))


def latest_window(counts: DataFrame, as_of) -> DataFrame:
    """One row: the greatest start (and its end) among closed windows; nulls
    when none has closed."""
    return (closed_windows(counts, as_of)
            .agg(F.max_by(F.struct("window_start", "window_end"), F.col("window_start")).alias("w"))
            .select("w.window_start", "w.window_end"))


def latest_window_counts(counts: DataFrame, as_of) -> DataFrame:
    """Every status row of the latest closed non-empty window.

    The latest window is a single-row aggregate, so broadcasting it is safe
    whatever the data size.
    """
    closed = closed_windows(counts, as_of)
    latest = closed.agg(F.max("window_start").alias("window_start"))
    return closed.join(F.broadcast(latest), "window_start").select(
        "_id", "window_start", "window_end", "count")


def window_for_ticks(counts: DataFrame, ticks: DataFrame) -> DataFrame:
    """For every tick, the start of the latest window that ended strictly
    before it (null when none had).

    The distinct windows and the ticks are merged into one time line and the
    last window start is carried forward. Both inputs are bounded by the
    covered time span divided by the slide (or the timer period), not by the
    data volume, so the single ordered pass over them stays small.
    """
    wins = (counts.select("window_start", "window_end").distinct()
            .select(F.col("window_end").alias("t"), F.lit(0).alias("kind"),
                    F.col("window_start").alias("ws"),
                    F.lit(None).cast("long").alias("tick_id"),
                    F.lit(None).cast("timestamp").alias("tick_at")))
    tk = ticks.select(F.col("tick_at").alias("t"), F.lit(1).alias("kind"),
                      F.lit(None).cast("timestamp").alias("ws"), "tick_id", "tick_at")
    # kind 0 before 1 at equal times would close a window ending exactly at
    # the tick; ordering ticks first keeps the comparison strict.
    line = wins.unionByName(tk)
    w = (Window.orderBy("t", F.col("kind").desc(), "tick_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    line = line.withColumn("latest_start", F.max("ws").over(w))
    return line.where(F.col("kind") == 1).select("tick_id", "tick_at", "latest_start")


def stats_at_ticks(counts: DataFrame, ticks: DataFrame) -> DataFrame:
    """The latest closed window's rows as of every tick, from final counts."""
    per_tick = window_for_ticks(counts, ticks).where(F.col("latest_start").isNotNull())
    return (per_tick.join(counts, per_tick["latest_start"] == counts["window_start"])
            .select("tick_id", "tick_at", "_id", "window_start", "window_end", "count"))


def latest_status_stats(published: DataFrame) -> DataFrame:
    """The board: per status, the row of the latest tick that published it
    (greatest tick_at, then tick_id). A status missing from later windows
    keeps its older row."""
    row = F.struct("window_start", "window_end", "count", "tick_id")
    return (published.groupBy("_id")
            .agg(F.max_by(row, F.struct("tick_at", "tick_id")).alias("r"))
            .select("_id", "r.window_start", "r.window_end", "r.count", "r.tick_id"))


def board_history(published: DataFrame, ticks: DataFrame) -> DataFrame:
    """The board as it stood after every tick: per status the row published
    last, and the tick (``set_by``) that published it.

    Ticks are numbered in order, and a published row is repeated for every tick
    up to the status's next one. The numbering is a single ordered pass over
    the ticks, whose number follows the covered time, not the data volume."""
    order = Window.orderBy("tick_at", "tick_id")
    numbered = ticks.select("tick_id", "tick_at", F.row_number().over(order).alias("n"),
                            F.count(F.lit(1)).over(order.rowsBetween(Window.unboundedPreceding,
                                                                     Window.unboundedFollowing)).alias("last"))
    until = F.coalesce(F.lead("n").over(Window.partitionBy("_id").orderBy("n")) - 1, F.col("last"))
    rows = (published.drop("tick_at").join(numbered, "tick_id").withColumn("until", until)
            .select(F.col("tick_id").alias("set_by"), "_id", "window_start", "window_end", "count",
                    F.explode(F.sequence(F.col("n").cast("long"), F.col("until").cast("long"))).alias("n")))
    return (rows.join(numbered.select("tick_id", "tick_at", F.col("n").cast("long").alias("n")), "n")
            .select("tick_id", "tick_at", "_id", "window_start", "window_end", "count", "set_by"))


def status_change_feed(published: DataFrame) -> DataFrame:
    """One change per published board row: insert for a status's first row,
    replace afterwards. The board holds one row per status, so each status's
    history is bounded by the number of ticks."""
    w = Window.partitionBy("_id").orderBy("tick_at", "tick_id")
    return (published.withColumn("n", F.row_number().over(w))
            .select("tick_id", "_id",
                    F.when(F.col("n") == 1, "insert").otherwise("replace").alias("op"),
                    "window_start", "window_end", "count", "tick_at"))


def status_chart_series(board: DataFrame) -> DataFrame:
    """Bar values of the chart: x is the status, y its count."""
    return board.select(F.col("_id").alias("x"), F.col("count").alias("y"))


def board_mixed_windows(board: DataFrame) -> DataFrame:
    """Board rows whose window ends before the newest window on the board."""
    newest = board.agg(F.max("window_end").alias("newest_end")).withColumn("__k", F.lit(1))
    # The newest end is a single-row aggregate: broadcast it on a constant key.
    b = board.withColumn("__k", F.lit(1)).join(F.broadcast(newest), "__k")
    return (b.where(F.col("window_end") < F.col("newest_end"))
            .select("_id", "window_end", "count",
                    (F.unix_seconds("newest_end") - F.unix_seconds("window_end")).alias("behind_s")))


def distinct_vehicles_per_window(reports: DataFrame, size: str = WINDOW,
                                 slide: str = SLIDE) -> DataFrame:
    """Distinct vehicles and reports per status and window.

    Two-level aggregation: first per (status, window, vehicle), which spreads
    a chatty vehicle's rows over many tasks by hash, then per (status,
    window). Plain ``count(distinct)`` would funnel every distinct pair of a
    hot group through one task.
    """
    r = reports.where((F.col("event") != "remove") & F.col("_id").isNotNull())
    w = F.window("timestamp", size, slide)
    per_vehicle = (r.groupBy(F.col("current_status").alias("status"), w.alias("w"), "_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    return (per_vehicle.groupBy("status", "w")
            .agg(F.count(F.lit(1)).alias("vehicles"), F.sum("n").alias("reports"))
            .select(F.col("status").alias("_id"), F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "vehicles", "reports"))


def approx_distinct_vehicles_per_window(reports: DataFrame, size: str = WINDOW,
                                        slide: str = SLIDE, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per status and window;
    the sketch is merged map-side, so state per group stays a few KB."""
    r = reports.where((F.col("event") != "remove") & F.col("_id").isNotNull())
    w = F.window("timestamp", size, slide)
    return (r.groupBy(F.col("current_status").alias("_id"), w.alias("w"))
            .agg(F.approx_count_distinct("_id", rsd).alias("approx_vehicles"),
                 F.count(F.lit(1)).alias("reports"))
            .select("_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.greatest(F.col("approx_vehicles"), F.lit(1)).cast("long").alias("approx_vehicles"),
                    "reports"))


def speed_stats_by_route_window(reports: DataFrame, size: str = "300 seconds") -> DataFrame:
    """Per route and tumbling window: reports, speed reports, mean and top
    speed, and reports stopped at a stop."""
    r = reports.where(F.col("event") != "remove")
    return (r.groupBy("route", F.window("timestamp", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("reports"), F.count("speed").alias("speed_reports"),
                 F.avg("speed").alias("avg_speed"), F.max("speed").alias("max_speed"),
                 F.count(F.when(F.col("current_status") == "STOPPED_AT", 1)).alias("stopped"))
            .select("route", F.col("w.start").alias("window_start"), "reports", "speed_reports",
                    "avg_speed", "max_speed", "stopped"))


def report_lag_quantiles(reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per route, how far record time trails the vehicle's own report time:
    exact count and maximum, approximate median and 95th percentile
    (Greenwald-Khanna sketch, merged map-side)."""
    lag = (F.unix_micros("timestamp") - F.unix_micros("updated_at")) / F.lit(1_000_000.0)
    r = (reports.where(F.col("event") != "remove")
         .where(F.col("timestamp").isNotNull() & F.col("updated_at").isNotNull())
         .withColumn("lag_s", lag))
    return (r.groupBy("route")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.percentile_approx("lag_s", [0.5, 0.95], accuracy).alias("q"),
                 F.max("lag_s").alias("max_lag_s"))
            .select("route", "reports", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"),
                    "max_lag_s"))
