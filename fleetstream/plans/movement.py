"""Jobs for movement analytics: tracks, stop visits and travel, glitches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.operators import decode, learn, movement, network
from fleetstream.plans.decoding import VEHICLE_EVENTS_SQL
from fleetstream.sources import sinks, tables


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded reports stored once: every movement job walks them through
    several ordered scans, each of which would otherwise decode again."""
    return sinks.materialize(decode.vehicle_events(tables.messages(spark, tables_dir)), "events")


def vehicle_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.vehicle_tracks(_events(spark, tables_dir))


def stop_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.stop_dwell_times(_events(spark, tables_dir))


def stop_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.stop_headways(stop_dwell_times(spark, tables_dir))


def stop_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.stop_segments(stop_dwell_times(spark, tables_dir))


def implausible_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.implausible_jumps(_events(spark, tables_dir))


def vehicle_distance_travelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.vehicle_distance_travelled(_events(spark, tables_dir))


# --- reference SQL (DuckDB) ----------------------------------------------


_ORDER = '"timestamp", "partition", "offset", pos'

STOP_DWELL_TIMES_SQL = f"""
WITH r AS (
  SELECT *, coalesce(current_status = 'STOPPED_AT' AND stop IS NOT NULL AND event <> 'remove', FALSE) AS in_run
  FROM ({VEHICLE_EVENTS_SQL}) WHERE _id IS NOT NULL),
p AS (
  SELECT *, lag(in_run) OVER w AS prev_in, lag(stop) OVER w AS prev_stop
  FROM r WINDOW w AS (PARTITION BY _id ORDER BY {_ORDER})),
s AS (
  SELECT *, CASE WHEN in_run AND NOT coalesce(prev_in AND prev_stop = stop, FALSE) THEN 1 ELSE 0 END AS start
  FROM p),
g AS (
  SELECT *, sum(start) OVER (PARTITION BY _id ORDER BY {_ORDER}
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM s WHERE in_run OR start = 1)
SELECT _id, min("timestamp") AS arrived_at,
       arg_min(stop, ("timestamp", "partition", "offset", pos)) AS stop,
       arg_min(route, ("timestamp", "partition", "offset", pos)) AS route,
       arg_min(trip, ("timestamp", "partition", "offset", pos)) AS trip,
       max("timestamp") AS departed_at,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS dwell_s,
       count(*) AS reports
FROM g WHERE in_run GROUP BY _id, run
"""

STOP_HEADWAYS_SQL = f"""
SELECT route, stop, arrived_at, _id,
       (epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER (PARTITION BY route, stop ORDER BY arrived_at, _id)))
         / 1e6 AS headway_s
FROM ({STOP_DWELL_TIMES_SQL}) WHERE route IS NOT NULL
"""

STOP_SEGMENTS_SQL = f"""
WITH d AS (
  SELECT *, lead(arrived_at) OVER w AS n_arr, lead(stop) OVER w AS n_stop, lead(trip) OVER w AS n_trip
  FROM ({STOP_DWELL_TIMES_SQL}) WINDOW w AS (PARTITION BY _id ORDER BY arrived_at, stop)),
s AS (
  SELECT route, stop AS from_stop, n_stop AS to_stop, _id,
         (epoch_us(n_arr) - epoch_us(departed_at)) / 1e6 AS travel_s
  FROM d WHERE trip IS NOT NULL AND n_trip = trip AND n_stop <> stop)
SELECT route, from_stop, to_stop, count(*) AS segments, count(DISTINCT _id) AS vehicles,
       avg(travel_s) AS avg_travel_s, min(travel_s) AS min_travel_s, max(travel_s) AS max_travel_s
FROM s GROUP BY route, from_stop, to_stop
"""


def _pairs_sql(drop_zero: bool) -> str:
    zero = "AND NOT (latitude = 0 AND longitude = 0)" if drop_zero else ""
    return f"""
WITH r AS (
  SELECT * FROM ({VEHICLE_EVENTS_SQL})
  WHERE event <> 'remove' AND _id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL {zero}),
p AS (
  SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, lag("timestamp") OVER w AS pts
  FROM r WINDOW w AS (PARTITION BY _id ORDER BY {_ORDER})),
d AS (
  SELECT *,
    2 * 6371008.8 * asin(least(1.0, sqrt(
        pow(sin((radians(latitude) - radians(plat)) / 2), 2)
        + cos(radians(plat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(plon)) / 2), 2)
    ))) AS distance_m,
    (epoch_us("timestamp") - epoch_us(pts)) / 1e6 AS dt_s
  FROM p)
SELECT *, coalesce((dt_s > 0 AND distance_m / dt_s > 50) OR (dt_s = 0 AND distance_m > 100), FALSE) AS flagged
FROM d
"""


IMPLAUSIBLE_JUMPS_SQL = f"""
SELECT _id, "partition", "offset", pos, distance_m, dt_s,
       CASE WHEN dt_s > 0 THEN distance_m / dt_s END AS speed_mps
FROM ({_pairs_sql(False)}) WHERE flagged
"""

VEHICLE_DISTANCE_TRAVELLED_SQL = f"""
SELECT _id, count(*) FILTER (WHERE pts IS NOT NULL AND NOT flagged) AS segments,
       coalesce(sum(distance_m) FILTER (WHERE pts IS NOT NULL AND NOT flagged), 0.0) AS distance_m
FROM ({_pairs_sql(True)}) GROUP BY _id
"""

VEHICLE_TRACKS_SQL = f"""
SELECT _id,
       list({{'timestamp': "timestamp", 'longitude': longitude, 'latitude': latitude}}
            ORDER BY {_ORDER}) AS points,
       count(*) AS n_points
FROM ({VEHICLE_EVENTS_SQL})
WHERE event <> 'remove' AND _id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY _id
"""


def stop_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops grouped into networks joined by observed stop-to-stop travel."""
    return network.stop_graph_components(stop_segments(spark, tables_dir))


def stop_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.stop_positions(decode.vehicle_events(tables.messages(spark, tables_dir)))


def route_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.route_status_transitions(_events(spark, tables_dir))


def position_hotspot_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    return learn.position_hotspot_clusters(_events(spark, tables_dir), k)


def status_from_motion_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.status_from_motion_classifier(_events(spark, tables_dir))


def arrival_time_predictor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.arrival_time_predictor(_events(spark, tables_dir))

STOP_POSITIONS_SQL = f"""
SELECT stop, count(*) AS reports, count(DISTINCT _id) AS vehicles,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM ({VEHICLE_EVENTS_SQL})
WHERE event <> 'remove' AND current_status = 'STOPPED_AT' AND stop IS NOT NULL
  AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
GROUP BY stop
"""

ROUTE_STATUS_TRANSITIONS_SQL = f"""
WITH r AS (
  SELECT _id, route, current_status,
         lag(current_status) OVER w AS prev_status, row_number() OVER w AS n
  FROM ({VEHICLE_EVENTS_SQL}) WHERE event <> 'remove' AND _id IS NOT NULL
  WINDOW w AS (PARTITION BY _id ORDER BY {_ORDER}))
SELECT route, prev_status AS from_status, current_status AS to_status,
       count(*) AS transitions, count(DISTINCT _id) AS vehicles
FROM r WHERE n > 1 AND prev_status IS DISTINCT FROM current_status
GROUP BY route, prev_status, current_status
"""
