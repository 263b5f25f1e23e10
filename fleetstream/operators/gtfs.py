"""Vehicle reports from polls of a GTFS-Realtime feed in its JSON form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.functions.json_text import is_json, string_value

#: the standard's value for a vehicle that gives no status
DEFAULT_STATUS = "IN_TRANSIT_TO"
COLUMNS = ["bearing", "current_status", "current_stop_sequence", "label", "latitude", "longitude", "coordinates", "speed",
           "route", "stop", "trip"]


def _member(value: Column, *path: str) -> Column:
    """A member of a variant, null where a level is missing or no object."""
    return F.try_variant_get(value, "$" + "".join(f".{p}" for p in path), "variant")


def _number(value: Column, type_: str = "double") -> Column:
    """A JSON number; null for any other type, also for quoted numbers."""
    numeric = F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    return F.when(numeric, F.try_variant_get(value, "$", type_))


def _instant(value: Column) -> Column:
    """Epoch seconds, as a number or as digits in quotes."""
    text = string_value(value)
    digits = F.when(text.rlike("^[0-9]{1,12}$"), text.cast("decimal(20,6)"))
    seconds = F.coalesce(_number(value, "decimal(20,6)"), digits)
    return F.timestamp_micros((seconds * 1_000_000).cast("long"))


def _whole(value: Column) -> Column:
    """A whole number in the range of an int."""
    number = _number(value)
    return F.when((number == F.floor(number)) & (F.abs(number) < 2 ** 31), number.cast("int"))


def vehicle_reports(polls: DataFrame) -> DataFrame:
    """One row per vehicle and report time, from the first poll that holds the report.

    Every entity with a ``vehicle`` object is a report. Its id is the vehicle's, else the entity's; reports with
    neither are left out. The time is the vehicle's, else the feed's. Members of the wrong type count as missing.
    Polls that are null or no JSON give nothing."""
    feed = polls.where(is_json(F.col("body"))).select("poll_id", F.try_parse_json("body").alias("feed"))
    entities = feed.select("poll_id", _member(F.col("feed"), "header", "timestamp").alias("fed_at"),
                           F.posexplode(F.try_variant_get("feed", "$.entity", "array<variant>")).alias("at", "entity"))
    rows = entities.withColumn("v", _member(F.col("entity"), "vehicle")).where(F.schema_of_variant("v").startswith("OBJECT"))
    v = F.col("v")

    def text(*path: str) -> Column:
        return string_value(_member(v, *path))

    lat, lon = _number(_member(v, "position", "latitude")), _number(_member(v, "position", "longitude"))
    reports = rows.select(
        "poll_id", "at", F.coalesce(text("vehicle", "id"), string_value(_member(F.col("entity"), "id"))).alias("_id"),
        F.coalesce(_instant(_member(v, "timestamp")), _instant(F.col("fed_at"))).alias("timestamp"),
        _number(_member(v, "position", "bearing")).alias("bearing"),
        F.coalesce(text("currentStatus"), F.lit(DEFAULT_STATUS)).alias("current_status"),
        _whole(_member(v, "currentStopSequence")).alias("current_stop_sequence"), text("vehicle", "label").alias("label"),
        lat.alias("latitude"), lon.alias("longitude"), F.array(lon, lat).alias("coordinates"),
        _number(_member(v, "position", "speed")).alias("speed"), text("trip", "routeId").alias("route"),
        text("stopId").alias("stop"), text("trip", "tripId").alias("trip")).where("_id is not null")
    first = F.min_by(F.struct("poll_id", *COLUMNS), F.struct("poll_id", "at"))
    return reports.groupBy("_id", "timestamp").agg(first.alias("r")).select(
        "_id", "timestamp", "r.poll_id", *[f"r.{c}" for c in COLUMNS])
