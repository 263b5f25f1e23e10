"""Datasets behind the live map and the status chart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Point fill colours (RGB): chosen status, and every other point.
HIGHLIGHT_COLOR = [80, 80, 255]
DEFAULT_COLOR = [255, 140, 0]
STOPPED = "STOPPED_AT"


def map_points(state: DataFrame) -> DataFrame:
    """One point per vehicle in service; positions are kept even when null."""
    c = F.col("coordinates")
    return state.select("_id", F.try_element_at(c, F.lit(1)).alias("longitude"),
                        F.try_element_at(c, F.lit(2)).alias("latitude"),
                        "current_status", "route")


def highlight_status(points: DataFrame, status: str | None = STOPPED) -> DataFrame:
    """Flag points whose status equals ``status`` exactly; no choice (None)
    flags nothing. Every point is kept and given its fill colour."""
    hit = F.coalesce(F.col("current_status") == F.lit(status), F.lit(False)) if status is not None \
        else F.lit(False)
    color = F.when(hit, F.array(*[F.lit(v) for v in HIGHLIGHT_COLOR])).otherwise(
        F.array(*[F.lit(v) for v in DEFAULT_COLOR]))
    return points.select("_id", "current_status", hit.alias("highlighted"), color.alias("fill_color"))


def with_bar_count(highlighted: DataFrame, board: DataFrame) -> DataFrame:
    """Attach the chart bar of each point's status (null-safe match).

    The board has one row per status, so it is broadcast behind the
    planner's size check rather than forced."""
    b = board.select(F.col("_id").alias("__status"), F.col("count").alias("bar_count"))
    j = highlighted.join(b, highlighted["current_status"].eqNullSafe(b["__status"]), "left")
    return j.select("_id", "current_status", "highlighted", "fill_color", "bar_count")


def route_status_counts(state: DataFrame) -> DataFrame:
    """Vehicles in service per (route, status); nulls are their own values."""
    return state.groupBy("route", "current_status").agg(F.count(F.lit(1)).alias("vehicles"))


def position_grid_counts(state: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Vehicles in service per grid cell of 1/cells_per_degree degree."""
    s = state.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    k = F.lit(float(cells_per_degree))
    return (s.groupBy(F.floor(F.col("latitude") * k).cast("int").alias("cell_lat"),
                      F.floor(F.col("longitude") * k).cast("int").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("vehicles"),
                 F.count(F.when(F.col("current_status") == STOPPED, 1)).alias("stopped")))
