"""Movement analytics per vehicle: tracks, stop visits, headways, stop-to-
stop travel, GPS glitches and distance covered.

All of them walk each vehicle's reports in feed order. They use the
bucketed scans of :mod:`fleetstream.functions.scan`, so a vehicle holding a
large share of the feed is split into time buckets across tasks instead of
being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import scan
from fleetstream.functions.geo import haversine_m

ORDER = ["timestamp", "partition", "offset", "pos"]
STOPPED = "STOPPED_AT"
# A position change is a glitch above this speed (m/s), or above this
# distance (m) when no time passed.
MAX_SPEED_MPS = 50.0
MAX_JUMP_AT_SAME_TIME_M = 100.0


def _seconds(later: F.Column, earlier: F.Column) -> F.Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def vehicle_tracks(events: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Every vehicle's positions in feed order as one array.

    Points are gathered and sorted per (vehicle, time bucket) in parallel;
    the sorted pieces are then concatenated in bucket order. The final
    row of a vehicle is as long as its track, which the result requires."""
    r = events.where((F.col("event") != "remove") & F.col("_id").isNotNull()
                     & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    point = F.struct(F.struct(*ORDER).alias("o"),
                     F.struct("timestamp", "longitude", "latitude").alias("p"))
    pieces = (r.groupBy("_id", scan.time_bucket(F.col("timestamp"), bucket_seconds).alias("b"))
              .agg(F.array_sort(F.collect_list(point)).alias("pts"))
              .select("_id", "b", F.transform("pts", lambda x: x["p"]).alias("pts")))
    return (pieces.groupBy("_id")
            .agg(F.array_sort(F.collect_list(F.struct("b", "pts"))).alias("pieces"))
            .select("_id", F.flatten(F.transform("pieces", lambda x: x["pts"])).alias("points"))
            .withColumn("n_points", F.size("points").cast("long")))


def stop_dwell_times(events: DataFrame, bucket_seconds: int = 60,
                     first_values: tuple[str, ...] = ()) -> DataFrame:
    """Stop visits: maximal runs of consecutive reports stopped at the same
    non-null stop. Any other report, a removal included, ends a run.
    ``first_values`` names extra columns to take from a visit's first report."""
    r = events.where(F.col("_id").isNotNull()).select(
        "_id", *ORDER, "event", "current_status", "stop", "route", "trip", *first_values)
    r = r.withColumn("in_run", F.coalesce((F.col("current_status") == STOPPED)
                                          & F.col("stop").isNotNull()
                                          & (F.col("event") != "remove"), F.lit(False)))
    bucket = scan.time_bucket(F.col("timestamp"), bucket_seconds)
    r = scan.previous_row(r, ["_id"], ORDER, ["in_run", "stop"], bucket, out="prev")
    continues = F.coalesce(F.col("prev.in_run") & (F.col("prev.stop") == F.col("stop")), F.lit(False))
    r = r.withColumn("__start", F.when(F.col("in_run") & ~continues, F.struct(*ORDER)))
    r = scan.carry_forward(r.where("in_run"), ["_id"], ORDER, "__start", bucket, "run")
    first = F.struct("stop", "route", "trip", *first_values)
    dwells = (r.groupBy("_id", "run")
              .agg(F.min_by(first, F.struct(*ORDER)).alias("f"),
                   F.min("timestamp").alias("arrived_at"), F.max("timestamp").alias("departed_at"),
                   F.count(F.lit(1)).alias("reports")))
    return dwells.select("_id", "arrived_at", F.col("f.stop").alias("stop"),
                         F.col("f.route").alias("route"), F.col("f.trip").alias("trip"),
                         "departed_at", _seconds(F.col("departed_at"), F.col("arrived_at")).alias("dwell_s"),
                         F.col("reports").cast("long"),
                         *[F.col(f"f.{c}").alias(c) for c in first_values])


def stop_headways(dwells: DataFrame, bucket_seconds: int = 900) -> DataFrame:
    """Seconds between successive arrivals at each (route, stop)."""
    a = dwells.where(F.col("route").isNotNull()).select("route", "stop", "arrived_at", "_id")
    a = scan.previous_row(a, ["route", "stop"], ["arrived_at", "_id"], ["arrived_at"],
                          scan.time_bucket(F.col("arrived_at"), bucket_seconds), out="prev")
    return a.select("route", "stop", "arrived_at", "_id",
                    _seconds(F.col("arrived_at"), F.col("prev.arrived_at")).alias("headway_s"))


def stop_segments(dwells: DataFrame, bucket_seconds: int = 900) -> DataFrame:
    """Travel time between consecutive stop visits of one trip, summarised
    per (route, from stop, to stop)."""
    d = dwells.select("_id", "arrived_at", "departed_at", "stop", "route", "trip")
    d = scan.next_row(d, ["_id"], ["arrived_at", "stop"], ["arrived_at", "stop", "trip"],
                      scan.time_bucket(F.col("arrived_at"), bucket_seconds), out="nxt")
    seg = d.where(F.col("trip").isNotNull() & (F.col("nxt.trip") == F.col("trip"))
                  & (F.col("nxt.stop") != F.col("stop")))
    seg = seg.select("route", F.col("stop").alias("from_stop"), F.col("nxt.stop").alias("to_stop"), "_id",
                     _seconds(F.col("nxt.arrived_at"), F.col("departed_at")).alias("travel_s"))
    per_vehicle = (seg.groupBy("route", "from_stop", "to_stop", "_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("travel_s").alias("s"),
                        F.min("travel_s").alias("lo"), F.max("travel_s").alias("hi")))
    return (per_vehicle.groupBy("route", "from_stop", "to_stop")
            .agg(F.sum("n").cast("long").alias("segments"), F.count(F.lit(1)).cast("long").alias("vehicles"),
                 (F.sum("s") / F.sum("n")).alias("avg_travel_s"),
                 F.min("lo").alias("min_travel_s"), F.max("hi").alias("max_travel_s")))


def _position_pairs(events: DataFrame, drop_zero: bool, bucket_seconds: int) -> DataFrame:
    r = events.where((F.col("event") != "remove") & F.col("_id").isNotNull()
                     & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if drop_zero:
        r = r.where(~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    r = r.select("_id", *ORDER, "latitude", "longitude")
    r = scan.previous_row(r, ["_id"], ORDER, ["timestamp", "latitude", "longitude"],
                          scan.time_bucket(F.col("timestamp"), bucket_seconds), out="prev")
    dist = haversine_m(F.col("prev.latitude"), F.col("prev.longitude"), F.col("latitude"), F.col("longitude"))
    dt = _seconds(F.col("timestamp"), F.col("prev.timestamp"))
    flagged = ((dt > 0) & (dist / dt > MAX_SPEED_MPS)) | ((dt == 0) & (dist > MAX_JUMP_AT_SAME_TIME_M))
    return (r.withColumn("distance_m", dist).withColumn("dt_s", dt)
            .withColumn("flagged", F.coalesce(flagged, F.lit(False))))


def implausible_jumps(events: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Position reports implying an impossible speed since the previous
    report of the same vehicle."""
    p = _position_pairs(events, drop_zero=False, bucket_seconds=bucket_seconds)
    return p.where("flagged").select(
        "_id", "partition", "offset", "pos", "distance_m", "dt_s",
        F.when(F.col("dt_s") > 0, F.col("distance_m") / F.col("dt_s")).alias("speed_mps"))


def vehicle_distance_travelled(events: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Distance per vehicle over consecutive positions, glitches skipped and
    positions at exactly 0, 0 left out."""
    p = _position_pairs(events, drop_zero=True, bucket_seconds=bucket_seconds)
    ok = F.col("prev").isNotNull() & ~F.col("flagged")
    return (p.groupBy("_id")
            .agg(F.count(F.when(ok, 1)).cast("long").alias("segments"),
                 F.coalesce(F.sum(F.when(ok, F.col("distance_m"))), F.lit(0.0)).alias("distance_m")))


def stop_positions(events: DataFrame) -> DataFrame:
    """Where each stop is, from the reports of vehicles stopped at it: mean
    position, reports and distinct vehicles (two-level, so a vehicle parked
    at one stop spreads over tasks). Reports without a position, or at
    exactly 0, 0, are left out."""
    r = events.where((F.col("event") != "remove") & (F.col("current_status") == STOPPED)
                     & F.col("stop").isNotNull() & F.col("latitude").isNotNull()
                     & F.col("longitude").isNotNull()
                     & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    per_vehicle = (r.groupBy("stop", "_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("latitude").alias("slat"),
                        F.sum("longitude").alias("slon")))
    return (per_vehicle.groupBy("stop")
            .agg(F.sum("n").cast("long").alias("reports"), F.count("_id").cast("long").alias("vehicles"),
                 (F.sum("slat") / F.sum("n")).alias("latitude"),
                 (F.sum("slon") / F.sum("n")).alias("longitude")))


def route_status_transitions(events: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """How vehicles move between statuses: for consecutive reports of the
    same vehicle (feed order, removals and reports without an id left out),
    the number of changes from one status to another per route of the later
    report. Unchanged statuses are not counted; null statuses are values."""
    r = (events.where((F.col("event") != "remove") & F.col("_id").isNotNull())
         .select("_id", *ORDER, "route", "current_status"))
    r = scan.previous_row(r, ["_id"], ORDER, ["current_status"],
                          scan.time_bucket(F.col("timestamp"), bucket_seconds), out="prev")
    moved = r.where(F.col("prev").isNotNull()
                    & ~F.col("prev.current_status").eqNullSafe(F.col("current_status")))
    per_vehicle = (moved.groupBy("route", F.col("prev.current_status").alias("from_status"),
                                 F.col("current_status").alias("to_status"), "_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    return (per_vehicle.groupBy("route", "from_status", "to_status")
            .agg(F.sum("n").cast("long").alias("transitions"), F.count(F.lit(1)).cast("long").alias("vehicles")))
