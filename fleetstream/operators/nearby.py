"""The closest other vehicle on the same route, for spotting vehicles that run bunched."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.functions.geo import EARTH_RADIUS_M, haversine_m
from fleetstream.sources.sinks import materialize

#: edge of the first cells in Earth radii (about 100 m), and by how much cells grow
FIRST_CELL, GROWTH = 2.0 ** -16, 8
PLACE = ["route", "latitude", "longitude"]


def _cell(size: float) -> list[Column]:
    """Cube of a grid through the Earth in which a position lies. Cubes have no poles and no date line."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(x / size).cast("long").alias(name) for x, name in zip(point, ("x", "y", "z"))]


def _neighbours() -> Column:
    """A cube and the 26 around it."""
    steps = range(-1, 2)
    return F.explode(F.array(*[F.struct((F.col("x") + i).alias("x"), (F.col("y") + j).alias("y"), (F.col("z") + k).alias("z"))
                               for i in steps for j in steps for k in steps]))


def nearest_on_route(vehicles: DataFrame) -> DataFrame:
    """For each vehicle the other one of its route at the least great-circle distance; of equally
    near ones the least ``_id``. Vehicles without a route or position, at exactly 0, 0, or alone on their
    route are left out.

    Vehicles at one position have each other. The rest look for the nearest other position in their own and the
    neighbouring cells. What lies outside is at least a cell's edge away, so a closer find is final;
    vehicles without one look again in larger cells. Only positions that share a neighbourhood are compared."""
    known = vehicles.where("route is not null and latitude is not null and longitude is not null "
                           "and not (latitude = 0 and longitude = 0)").select("_id", *PLACE)
    known = materialize(known, "placed_vehicles")
    two = known.withColumn("n", F.row_number().over(Window.partitionBy(*PLACE).orderBy("_id"))).where("n <= 2")
    places = two.groupBy(*PLACE).agg(F.min("_id").alias("first"), F.when(F.count("_id") == 2, F.max("_id")).alias("second"))
    several = places.groupBy("route").count().where("count > 1").select("route")
    places = materialize(places, "vehicle_places")
    together = known.join(places.where("second is not null"), PLACE).select(
        "_id", "route", F.when(F.col("_id") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("nearest_id"),
        F.lit(0.0).alias("distance_m"))
    waiting = places.where("second is null").join(several, "route", "left_semi")
    found, size = [together], FIRST_CELL
    while not waiting.isEmpty():
        others = places.select(F.col("route"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                               F.col("first").alias("nearest_id"), *_cell(size))
        asked = waiting.select(*PLACE, F.col("first").alias("_id"), *_cell(size))
        asked = asked.withColumn("c", _neighbours()).select("_id", *PLACE, "c.*")
        distance = haversine_m(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
        pairs = asked.join(others, ["route", "x", "y", "z"]).where(F.col("_id") != F.col("nearest_id"))
        best = pairs.groupBy("_id", "route").agg(F.min(F.struct(distance.alias("distance_m"), "nearest_id")).alias("b"))
        # no two positions are more than 2 radii apart; the margin covers rounding
        sure = best.where(F.lit(size > 2) | (F.col("b.distance_m") < size * EARTH_RADIUS_M * (1 - 1e-6)))
        done = materialize(sure.select("_id", "route", "b.nearest_id", "b.distance_m"), "nearest_vehicles")
        found.append(done)
        waiting = materialize(waiting.join(done.select(F.col("_id").alias("first")), "first", "left_anti").select(
            *PLACE, "first", "second"), "waiting_vehicles")
        size *= GROWTH
    return reduce(DataFrame.unionByName, found)
