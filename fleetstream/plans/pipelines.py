"""End-to-end batch flow from the topic to the dashboard datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.functions.text import utc_date
from fleetstream.operators import dashboard, decode, state, windows
from fleetstream.plans.state import HIGHLIGHT_STATUS_SQL
from fleetstream.plans.status import LATEST_STATUS_STATS_SQL, publish_board
from fleetstream.session import new_work_dir
from fleetstream.sources import sinks, tables


def feed_to_dashboard(spark: SparkSession, tables_dir: str, status: str | None = dashboard.STOPPED,
                      out_dir: str | None = None) -> DataFrame:
    """Decode the topic once into a stored events table (partitioned by
    date), then derive from it the vehicle table, the status board, the map
    and the chart datasets, each written on the way. Returns the highlighted
    map points with the chart bar of their status."""
    root = out_dir or new_work_dir(spark, "dashboard")
    ev = decode.vehicle_events(tables.messages(spark, tables_dir)).withColumn(
        "event_date", utc_date(F.col("timestamp")))
    events = sinks.write_and_read(ev, f"{root}/events", ["event_date"])
    vehicles = sinks.write_and_read(
        state.snapshot_plus_changes(tables.snapshot(spark, tables_dir), events).select(*state.STATE_COLUMNS),
        f"{root}/vehicles")
    published = windows.stats_at_ticks(windows.status_window_counts(events), tables.ticks(spark, tables_dir))
    board = sinks.write_and_read(publish_board(published, f"{root}/board"), f"{root}/board_table")
    points = sinks.write_and_read(dashboard.map_points(vehicles), f"{root}/map_points")
    sinks.write_table(windows.status_chart_series(board), f"{root}/chart_series")
    return dashboard.with_bar_count(dashboard.highlight_status(points, status), board)




# --- reference SQL (DuckDB) ----------------------------------------------

FEED_TO_DASHBOARD_SQL = f"""
SELECT h._id, h.current_status, h.highlighted, h.fill_color, b."count" AS bar_count
FROM ({HIGHLIGHT_STATUS_SQL}) h
LEFT JOIN ({LATEST_STATUS_STATS_SQL}) b ON h.current_status IS NOT DISTINCT FROM b._id
"""
