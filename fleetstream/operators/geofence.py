"""Geofencing: when vehicles entered and left city zones.

Zones are covered by square cells, of a size that suits each zone. A cell wholly inside a zone needs no
test; a cell on its border carries the outline's edges that can matter there, and only reports in such
cells are tested exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import scan
from fleetstream.operators.decode import REPORT_KEY
from fleetstream.operators.movement import ORDER

#: cells along the longer side of a zone, at most
CELLS = 32


def _crossings(edges: Column, lon: Column, lat: Column) -> Column:
    """How many edges a line from the point towards greater longitude crosses."""
    def crossed(e: Column) -> Column:
        share = (lat - e["lat1"]) / (e["lat2"] - e["lat1"])
        return F.when((e["lat1"] > lat) != (e["lat2"] > lat), e["lon1"] + share * (e["lon2"] - e["lon1"]) > lon).otherwise(False)
    return F.size(F.filter(edges, crossed))


def _meets(e: Column, west: Column, south: Column, size: Column) -> Column:
    """Whether an edge may touch a cell: their extents overlap, and the cell's corners aren't all on one side."""
    east, north = west + size, south + size
    overlap = ((F.least(e["lon1"], e["lon2"]) <= east) & (F.greatest(e["lon1"], e["lon2"]) >= west)
               & (F.least(e["lat1"], e["lat2"]) <= north) & (F.greatest(e["lat1"], e["lat2"]) >= south))
    sides = [(e["lon2"] - e["lon1"]) * (y - e["lat1"]) - (e["lat2"] - e["lat1"]) * (x - e["lon1"])
             for x in (west, east) for y in (south, north)]
    near = 1e-12  # rounding must not take a border cell for an inner one
    return overlap & (F.least(*sides) <= near) & (F.greatest(*sides) >= -near)


def zone_cells(zones: DataFrame) -> DataFrame:
    """Cells that touch a zone: ``zone_id``, ``level`` (a cell's edge is 2 to this power, in degrees), ``x``, ``y``,
    and ``edges``, null for cells wholly inside. A ring with a null in it or under three corners has none."""
    corner = F.forall("ring", lambda c: c["longitude"].isNotNull() & c["latitude"].isNotNull())
    z = zones.where(F.col("ring").isNotNull() & (F.size("ring") >= 3) & corner)

    def edge(a: Column, i: Column) -> Column:
        b = F.element_at("ring", F.when(i + 1 == F.size("ring"), 1).otherwise((i + 2).cast("int")))
        return F.struct(a["longitude"].alias("lon1"), a["latitude"].alias("lat1"),
                        b["longitude"].alias("lon2"), b["latitude"].alias("lat2"))

    def extreme(pick, member: str) -> Column:
        return pick(F.transform("ring", lambda c: c[member]))

    z = z.select("zone_id", F.transform("ring", edge).alias("edges"),
                 extreme(F.array_min, "longitude").alias("west"), extreme(F.array_max, "longitude").alias("east"),
                 extreme(F.array_min, "latitude").alias("south"), extreme(F.array_max, "latitude").alias("north"))
    extent = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"), F.lit(1e-6))
    z = z.withColumn("level", F.ceil(F.log2(extent / CELLS)).cast("int")).withColumn("size", F.pow(F.lit(2.0), "level"))

    def places(low: str, high: str) -> Column:
        return F.explode(F.sequence(*[F.floor(F.col(c) / F.col("size")).cast("long") for c in (low, high)]))

    cells = z.withColumn("x", places("west", "east")).withColumn("y", places("south", "north"))
    west, south, size = F.col("x") * F.col("size"), F.col("y") * F.col("size"), F.col("size")
    border = F.exists("edges", lambda e: _meets(e, west, south, size))
    inside = _crossings(F.col("edges"), west + size / 2, south + size / 2) % 2 == 1
    beside = F.filter("edges", lambda e: (F.least(e["lat1"], e["lat2"]) <= south + size)
                      & (F.greatest(e["lat1"], e["lat2"]) >= south))
    return cells.withColumn("border", border).where(F.col("border") | inside).select(
        "zone_id", "level", "x", "y", F.when(F.col("border"), beside).alias("edges"))


def zones_of_reports(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Pairs of report (REPORT_KEY) and ``zone_id`` for every zone that a report's position is in."""
    cells = zone_cells(zones)
    levels = [r["level"] for r in cells.select("level").distinct().collect()]  # one per doubling of size
    if not levels:
        return reports.select(*REPORT_KEY, F.lit(None).cast("long").alias("zone_id")).where(F.lit(False))
    at = F.explode(F.array(*[F.struct(F.lit(v).alias("level"), F.floor(F.col("longitude") / 2.0 ** v).cast("long").alias("x"),
                                      F.floor(F.col("latitude") / 2.0 ** v).cast("long").alias("y")) for v in levels]))
    placed = reports.select(*REPORT_KEY, "longitude", "latitude", at.alias("c")).select(*REPORT_KEY, "longitude", "latitude", "c.*")
    hit = F.col("edges").isNull() | (_crossings(F.col("edges"), F.col("longitude"), F.col("latitude")) % 2 == 1)
    return placed.join(cells, ["level", "x", "y"]).where(hit).select(*REPORT_KEY, "zone_id")


def zone_visits(events: DataFrame, zones: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Runs of consecutive reports of a vehicle inside one zone, and when the next report or removal
    ended them (``left_at``, null while the vehicle is inside).

    Reports without a position, or at exactly 0, 0, are skipped; ``events`` hold every report once.
    Each row knows the zones of the row before it: a zone new to the row begins a visit, and one that it lacks has been left."""
    nowhere = "(latitude is null or longitude is null or (latitude = 0 and longitude = 0))"
    rows = events.where(f"_id is not null and (event = 'remove' or not {nowhere})").select(
        "_id", *ORDER, "event", "latitude", "longitude")
    inside = zones_of_reports(rows.where("event != 'remove'"), zones).groupBy(*REPORT_KEY).agg(
        F.collect_set("zone_id").alias("zones"))
    none = F.array().cast("array<long>")
    rows = rows.join(inside, REPORT_KEY, "left").select("_id", *ORDER, F.coalesce("zones", none).alias("zones"))
    bucket = scan.time_bucket(F.col("timestamp"), bucket_seconds)
    rows = scan.previous_row(rows, ["_id"], ORDER, ["zones"], bucket, out="prev")
    before = F.coalesce("prev.zones", none)
    steps = F.concat(
        F.transform("zones", lambda z: F.struct(z.alias("zone_id"), F.lit(True).alias("inside"),
                                                (~F.array_contains(before, z)).cast("int").alias("enters"))),
        F.transform(F.array_except(before, "zones"), lambda z: F.struct(z.alias("zone_id"), F.lit(False).alias("inside"),
                                                                        F.lit(0).alias("enters"))))
    steps = rows.select("_id", *ORDER, F.explode(steps).alias("s")).select("_id", *ORDER, "s.*")
    steps = scan.running_total(steps, ["_id", "zone_id"], ORDER, "enters", bucket, "visit_no")
    here = F.when(F.col("inside"), F.col("timestamp"))
    return steps.groupBy("_id", "zone_id", F.col("visit_no").cast("long").alias("visit_no")).agg(
        F.min(here).alias("entered_at"), F.max(here).alias("last_inside_at"),
        F.min(F.when(~F.col("inside"), F.col("timestamp"))).alias("left_at"), F.count(here).alias("reports"))
