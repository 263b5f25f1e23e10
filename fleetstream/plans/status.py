"""Jobs for status counts, the status board and the chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.operators import decode, windows
from fleetstream.plans.decoding import VEHICLE_EVENTS_SQL
from fleetstream.session import new_work_dir, work_root
from fleetstream.sources import sinks, tables

AS_OF = "2024-03-05 08:00:00"


def _counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Window counts; with ``as_of``, complete for windows closed by then only.
    Such windows hold no later record, so the scan skips those."""
    msgs = tables.messages(spark, tables_dir)
    if as_of is not None:
        msgs = msgs.where(F.col("timestamp") < windows.instant(as_of))
    return windows.status_window_counts(decode.vehicle_events(msgs))


def _stored_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Window counts stored once, for jobs that read them in several
    branches (latest window, ticks). The counts are small: statuses times
    windows of the covered time span."""
    return sinks.materialize(_counts(spark, tables_dir, as_of), "status_window_counts")


def status_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per status in 30 s windows sliding by 15 s."""
    return _counts(spark, tables_dir)


def status_window_counts_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window counts over the legacy decoder's reports (updates counted twice)."""
    return windows.window_counts(decode.vehicle_events_compat(tables.messages(spark, tables_dir)))


def status_window_counts_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = decode.vehicle_events(tables.messages(spark, tables_dir)).where(F.col("event") != "remove")
    return windows.window_counts(ev, keys=["route"])


def distinct_vehicles_per_status_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.distinct_vehicles_per_window(
        decode.vehicle_events(tables.messages(spark, tables_dir)))


def approx_distinct_vehicles_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.approx_distinct_vehicles_per_window(
        decode.vehicle_events(tables.messages(spark, tables_dir)))


def speed_stats_by_route_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.speed_stats_by_route_window(
        decode.vehicle_events(tables.messages(spark, tables_dir)))


def report_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.report_lag_quantiles(decode.vehicle_events(tables.messages(spark, tables_dir)))


def closed_windows(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return windows.closed_windows(_counts(spark, tables_dir, as_of), as_of)


def latest_window(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return windows.latest_window(_counts(spark, tables_dir, as_of), as_of)


def latest_window_counts(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return windows.latest_window_counts(_stored_counts(spark, tables_dir, as_of), as_of)


def stats_at_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest closed window's counts as of every timer firing."""
    return windows.stats_at_ticks(_stored_counts(spark, tables_dir), tables.ticks(spark, tables_dir))


def latest_status_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.latest_status_stats(stats_at_ticks(spark, tables_dir))


def board_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The board as it stood after every tick, for replaying the chart."""
    return windows.board_history(stats_at_ticks(spark, tables_dir), tables.ticks(spark, tables_dir))


def _board(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sinks.materialize(latest_status_stats(spark, tables_dir), "board")


def status_change_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Board change events, written as an append-only table: a later run into
    the same ``out_dir`` adds the changes of new ticks."""
    feed = windows.status_change_feed(stats_at_ticks(spark, tables_dir))
    return sinks.append_new(feed, out_dir or new_work_dir(spark, "status_changes"), ["tick_id", "_id"]).drop("tick_at")


def status_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.status_chart_series(latest_status_stats(spark, tables_dir))


def board_mixed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.board_mixed_windows(_board(spark, tables_dir))


_BOARD_LOG = ("tick_id bigint, tick_at timestamp, _id string, window_start timestamp, "
              "window_end timestamp, count bigint, tick_hour string")


def publish_board(published: DataFrame, board_dir: str) -> DataFrame:
    """Upsert each tick's rows into the board stored at ``board_dir``.

    Publications are logged in one folder per hour of tick time
    (``tick_hour=...``). Writing ticks merges them into their hours: rows of
    a tick published again replace that tick's earlier rows, other ticks of
    the hour are kept, and only the touched hours are rewritten. So
    rerunning any set of ticks writes the same board. The board is the
    latest row per status (null is one key) by (tick_at, tick_id)."""
    spark = published.sparkSession
    log = f"{board_dir}/log"
    hour = F.date_format(F.date_trunc("hour", "tick_at"), "yyyyMMddHH").alias("tick_hour")
    new = published.select("tick_id", "tick_at", "_id", "window_start", "window_end", "count", hour)
    if sinks.path_exists(spark, log):
        kept = (spark.read.schema(_BOARD_LOG).parquet(log)
                .join(new.select("tick_hour").distinct(), "tick_hour", "left_semi")
                .join(new.select("tick_id").distinct(), "tick_id", "left_anti"))
        work_root(spark)
        # the merged hours are read from the log and written back to it
        new = new.unionByName(kept.select(*new.columns)).checkpoint(eager=True)
    (new.repartition("tick_hour")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("tick_hour").parquet(log))
    rows = spark.read.schema(_BOARD_LOG).parquet(log)
    board = sinks.read_upserted(rows.drop("tick_hour"), ["_id"], F.struct("tick_at", "tick_id"))
    return board.select("_id", "window_start", "window_end", "count", "tick_id")


def publish_status_board(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole board publication job: every tick's latest closed window
    replaces the board rows of its statuses."""
    return publish_board(stats_at_ticks(spark, tables_dir), out_dir or new_work_dir(spark, "board"))


# --- reference SQL (DuckDB) ----------------------------------------------
# Statements of what the jobs above return, over the stored tables; tests
# compare the Spark jobs with them. Windows are computed from epoch
# microseconds: a report at t falls in the windows starting at
# floor(t / 15 s) * 15 s and 15 s before that.


_US = 15_000_000


def _window_counts_sql(source: str, keys: str = "", weight: str = "1") -> str:
    k = f"{keys}, " if keys else ""
    return f"""
WITH r AS ({source}),
w AS (SELECT {k}current_status, epoch_us("timestamp") AS us, {weight} AS wt
      FROM r WHERE "timestamp" IS NOT NULL),
s AS (SELECT {k}current_status, (us // {_US}) * {_US} AS s0, wt FROM w
      UNION ALL
      SELECT {k}current_status, (us // {_US}) * {_US} - {_US}, wt FROM w)
SELECT {k}current_status AS _id, to_timestamp(s0 // 1000000) AS window_start,
       to_timestamp(s0 // 1000000 + 30) AS window_end, CAST(sum(wt) AS BIGINT) AS "count"
FROM s GROUP BY {k}current_status, s0 HAVING sum(wt) > 0
"""


_LIVE_REPORTS = f"SELECT * FROM ({VEHICLE_EVENTS_SQL}) WHERE event <> 'remove'"

STATUS_WINDOW_COUNTS_SQL = _window_counts_sql(_LIVE_REPORTS)

STATUS_WINDOW_COUNTS_COMPAT_SQL = _window_counts_sql(
    _LIVE_REPORTS, weight="CASE WHEN event = 'update' THEN 2 ELSE 1 END")

STATUS_WINDOW_COUNTS_BY_ROUTE_SQL = _window_counts_sql(_LIVE_REPORTS, keys="route")

DISTINCT_VEHICLES_PER_STATUS_WINDOW_SQL = f"""
WITH r AS (SELECT * FROM ({_LIVE_REPORTS}) WHERE _id IS NOT NULL AND "timestamp" IS NOT NULL),
w AS (SELECT _id, current_status, epoch_us("timestamp") AS us FROM r),
s AS (SELECT _id, current_status, (us // {_US}) * {_US} AS s0 FROM w
      UNION ALL SELECT _id, current_status, (us // {_US}) * {_US} - {_US} FROM w)
SELECT current_status AS _id, to_timestamp(s0 // 1000000) AS window_start,
       to_timestamp(s0 // 1000000 + 30) AS window_end,
       count(DISTINCT _id) AS vehicles, count(*) AS reports
FROM s GROUP BY current_status, s0
"""

SPEED_STATS_BY_ROUTE_WINDOW_SQL = f"""
WITH r AS (SELECT *, (epoch_us("timestamp") // 300000000) * 300 AS s0 FROM ({_LIVE_REPORTS})
           WHERE "timestamp" IS NOT NULL)
SELECT route, to_timestamp(s0) AS window_start, count(*) AS reports, count(speed) AS speed_reports,
       avg(speed) AS avg_speed, max(speed) AS max_speed,
       count(*) FILTER (WHERE current_status = 'STOPPED_AT') AS stopped
FROM r GROUP BY route, s0
"""

_AS_OF_SQL = "TIMESTAMPTZ '2024-03-05 08:00:00+00'"

CLOSED_WINDOWS_SQL = f"SELECT * FROM ({STATUS_WINDOW_COUNTS_SQL}) WHERE window_end < {_AS_OF_SQL}"

LATEST_WINDOW_SQL = f"""
SELECT max(window_start) AS window_start, max(window_start) + INTERVAL 30 SECOND AS window_end
FROM ({CLOSED_WINDOWS_SQL})
"""

LATEST_WINDOW_COUNTS_SQL = f"""
WITH c AS ({CLOSED_WINDOWS_SQL})
SELECT * FROM c WHERE window_start = (SELECT max(window_start) FROM c)
"""

STATS_AT_TICKS_SQL = f"""
WITH c AS ({STATUS_WINDOW_COUNTS_SQL}),
wins AS (SELECT DISTINCT window_start, window_end FROM c),
t AS (SELECT tick_id, tick_at,
             (SELECT max(window_start) FROM wins WHERE window_end < p.tick_at) AS ws
      FROM publish_ticks p)
SELECT t.tick_id, t.tick_at, c._id, c.window_start, c.window_end, c."count"
FROM t JOIN c ON c.window_start = t.ws
"""

LATEST_STATUS_STATS_SQL = f"""
SELECT _id, window_start, window_end, "count", tick_id FROM ({STATS_AT_TICKS_SQL})
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY tick_at DESC, tick_id DESC) = 1
"""

BOARD_HISTORY_SQL = f"""
WITH t AS (SELECT tick_id, tick_at, row_number() OVER (ORDER BY tick_at, tick_id) AS n FROM publish_ticks),
s AS (SELECT p.*, t.n FROM ({STATS_AT_TICKS_SQL}) p JOIN t USING (tick_id))
SELECT t.tick_id, t.tick_at, s._id, s.window_start, s.window_end, s."count", s.tick_id AS set_by
FROM t JOIN s ON s.n <= t.n
QUALIFY row_number() OVER (PARTITION BY t.tick_id, s._id ORDER BY s.n DESC) = 1
"""

PUBLISH_STATUS_BOARD_SQL = LATEST_STATUS_STATS_SQL

STATUS_CHART_SERIES_SQL = f'SELECT _id AS x, "count" AS y FROM ({LATEST_STATUS_STATS_SQL})'

BOARD_MIXED_WINDOWS_SQL = f"""
WITH b AS ({LATEST_STATUS_STATS_SQL})
SELECT _id, window_end, "count",
       CAST(epoch((SELECT max(window_end) FROM b)) - epoch(window_end) AS BIGINT) AS behind_s
FROM b WHERE window_end < (SELECT max(window_end) FROM b)
"""

STATUS_CHANGE_FEED_SQL = f"""
SELECT tick_id, _id,
       CASE WHEN row_number() OVER (PARTITION BY _id ORDER BY tick_at, tick_id) = 1
            THEN 'insert' ELSE 'replace' END AS op,
       window_start, window_end, "count"
FROM ({STATS_AT_TICKS_SQL})
"""
