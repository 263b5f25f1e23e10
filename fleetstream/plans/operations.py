"""Jobs for running the service: fleet use, zones, bunching, punctuality and late delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.operators import decode, delivery, geofence, gtfs, movement, nearby, service, timetable
from fleetstream.plans.decoding import VEHICLE_EVENTS_SQL
from fleetstream.plans.movement import STOP_DWELL_TIMES_SQL
from fleetstream.plans.state import SNAPSHOT_PLUS_CHANGES_SQL, snapshot_plus_changes
from fleetstream.plans.status import AS_OF
from fleetstream.sources import sinks, tables


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sinks.materialize(decode.vehicle_events(tables.messages(spark, tables_dir)), "events")


def service_periods(spark: SparkSession, tables_dir: str, max_gap_s: float = 300) -> DataFrame:
    """The periods each vehicle was in service, and how each ended."""
    return service.service_periods(decode.vehicle_events(tables.messages(spark, tables_dir)), max_gap_s)


def zone_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each vehicle entered and left each zone."""
    return geofence.zone_visits(_events(spark, tables_dir), tables.zones(spark, tables_dir))


def nearest_vehicle_on_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each vehicle in service, the closest other one on its route."""
    return nearby.nearest_on_route(snapshot_plus_changes(spark, tables_dir))


def watermark_tradeoff(spark: SparkSession, tables_dir: str,
                       delays: tuple[int, ...] = (0, 10, 30, 60, 120, 300, 600)) -> DataFrame:
    """How many records and reports each allowed delay would lose."""
    messages = tables.messages(spark, tables_dir)
    return delivery.watermark_tradeoff(messages, decode.vehicle_events(messages), tables.broker_log(spark, tables_dir), delays)


def live_board_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status board as viewers saw it live, beside its final counts."""
    events = decode.vehicle_events(tables.messages(spark, tables_dir))
    return delivery.live_board_shortfall(events, tables.broker_log(spark, tables_dir), tables.ticks(spark, tables_dir))


def gtfs_vehicle_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle reports of an agency that publishes GTFS-Realtime, each once."""
    return gtfs.vehicle_reports(tables.gtfs_polls(spark, tables_dir))


def scheduled_stop_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each planned stop with the vehicle that served it, and when."""
    return timetable.scheduled_stop_arrivals(tables.stop_schedule(spark, tables_dir),
                                             movement.stop_dwell_times(_events(spark, tables_dir)))


def route_punctuality(spark: SparkSession, tables_dir: str, early_s: float = 60, late_s: float = 300) -> DataFrame:
    """Early, punctual, late and unseen stops per route and hour."""
    return timetable.route_punctuality(scheduled_stop_arrivals(spark, tables_dir), early_s, late_s)


def next_arrivals(spark: SparkSession, tables_dir: str, as_of=AS_OF, k: int = 3) -> DataFrame:
    """The next vehicles expected at every stop."""
    return timetable.next_arrivals(sinks.materialize(scheduled_stop_arrivals(spark, tables_dir), "arrivals"), as_of, k)


# --- reference SQL (DuckDB) ----------------------------------------------

SERVICE_PERIODS_SQL = f"""
WITH r AS (
  SELECT *, event <> 'remove' AS report,
         lag(event <> 'remove') OVER w AS prev_report, lag("timestamp") OVER w AS prev_at,
         lead(event <> 'remove') OVER w AS next_report
  FROM ({VEHICLE_EVENTS_SQL}) WHERE _id IS NOT NULL
  WINDOW w AS (PARTITION BY _id ORDER BY "timestamp", "partition", "offset", pos)),
s AS (
  SELECT *, sum(CASE WHEN report AND (prev_report IS NOT TRUE OR "timestamp" - prev_at > INTERVAL 5 MINUTE)
                     THEN 1 ELSE 0 END)
            OVER (PARTITION BY _id ORDER BY "timestamp", "partition", "offset", pos) AS no
  FROM r)
SELECT _id, CAST(no AS BIGINT) AS period_no, min("timestamp") AS started_at, max("timestamp") AS last_report_at,
       count(*) AS reports,
       CASE arg_max(CASE WHEN next_report IS NULL THEN 0 WHEN next_report THEN 1 ELSE 2 END,
                    ("timestamp", "partition", "offset", pos))
         WHEN 0 THEN 'open' WHEN 1 THEN 'silence' ELSE 'removed' END AS ended_by
FROM s WHERE report GROUP BY _id, no
"""

ZONE_VISITS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY "timestamp", "partition", "offset", pos) AS n,
         lead("timestamp") OVER (PARTITION BY _id ORDER BY "timestamp", "partition", "offset", pos) AS next_at
  FROM ({VEHICLE_EVENTS_SQL})
  WHERE _id IS NOT NULL AND (event = 'remove' OR (latitude IS NOT NULL AND longitude IS NOT NULL
                                                  AND NOT (latitude = 0 AND longitude = 0)))),
e AS (
  SELECT zone_id, ring[i].longitude AS x1, ring[i].latitude AS y1,
         ring[i % len(ring) + 1].longitude AS x2, ring[i % len(ring) + 1].latitude AS y2
  FROM (SELECT *, unnest(range(1, len(ring) + 1)) AS i FROM zones WHERE len(ring) >= 3
          AND len(list_filter(ring, lambda c: c.longitude IS NULL OR c.latitude IS NULL)) = 0)),
p AS (
  SELECT r._id, e.zone_id, r.n, r."timestamp", r.next_at
  FROM r JOIN e ON r.event <> 'remove' AND (e.y1 > r.latitude) <> (e.y2 > r.latitude)
    AND e.x1 + (r.latitude - e.y1) / (e.y2 - e.y1) * (e.x2 - e.x1) > r.longitude
  GROUP BY ALL HAVING count(*) % 2 = 1),
g AS (SELECT *, n - row_number() OVER (PARTITION BY _id, zone_id ORDER BY n) AS run FROM p)
SELECT _id, zone_id, row_number() OVER (PARTITION BY _id, zone_id ORDER BY run) AS visit_no,
       min("timestamp") AS entered_at, max("timestamp") AS last_inside_at, arg_max_null(next_at, n) AS left_at,
       count(*) AS reports
FROM g GROUP BY _id, zone_id, run
"""

NEAREST_VEHICLE_ON_ROUTE_SQL = f"""
WITH v AS (
  SELECT _id, route, latitude AS lat, longitude AS lon FROM ({SNAPSHOT_PLUS_CHANGES_SQL})
  WHERE route IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)),
d AS (
  SELECT a._id, a.route, b._id AS nearest_id,
         2 * 6371008.8 * asin(least(1.0, sqrt(
           pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS distance_m
  FROM v a JOIN v b ON a.route = b.route AND a._id <> b._id)
SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY _id ORDER BY distance_m, nearest_id) = 1
"""

WATERMARK_TRADEOFF_SQL = f"""
WITH m AS (
  SELECT DISTINCT "partition", "offset", "timestamp", appended_at
  FROM (SELECT DISTINCT "partition", "offset", "timestamp" FROM feed_messages) JOIN broker_log USING ("partition", "offset")),
h AS (
  SELECT *, max("timestamp") OVER (ORDER BY epoch_us(appended_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM m),
e AS (SELECT "partition", "offset", count(*) AS reports FROM ({VEHICLE_EVENTS_SQL}) WHERE event <> 'remove' GROUP BY ALL)
SELECT delay_s, count("offset") AS records,
       count(*) FILTER (epoch_us(high) - epoch_us("timestamp") > delay_s * 1000000) AS late_records,
       CAST(coalesce(sum(reports) FILTER (epoch_us(high) - epoch_us("timestamp") > delay_s * 1000000), 0) AS BIGINT) AS late_reports,
       late_records / nullif(records, 0) AS late_share
FROM (SELECT CAST(unnest([0, 10, 30, 60, 120, 300, 600]) AS BIGINT) AS delay_s)
     LEFT JOIN (h LEFT JOIN e USING ("partition", "offset")) ON TRUE
GROUP BY delay_s
"""

LIVE_BOARD_SHORTFALL_SQL = f"""
WITH r AS (
  SELECT current_status, appended_at, epoch_us("timestamp") // 15000000 - unnest([0, 1]) AS slot
  FROM ({VEHICLE_EVENTS_SQL}) LEFT JOIN broker_log USING ("partition", "offset") WHERE event <> 'remove'),
f AS (SELECT slot, min(appended_at) AS first_at FROM r GROUP BY slot),
t AS (
  SELECT tick_id, tick_at, max(slot) AS slot
  FROM publish_ticks JOIN f ON first_at <= tick_at AND (slot + 2) * 15000000 < epoch_us(tick_at) GROUP BY ALL)
SELECT tick_id, current_status AS _id, make_timestamptz(slot * 15000000) AS window_start,
       make_timestamptz((slot + 2) * 15000000) AS window_end,
       count(*) FILTER (appended_at <= tick_at) AS live_count, count(*) AS final_count
FROM t JOIN r USING (slot) GROUP BY ALL
"""

SCHEDULED_STOP_ARRIVALS_SQL = f"""
WITH d AS (
  SELECT trip, stop, arrived_at, _id FROM ({STOP_DWELL_TIMES_SQL})
  QUALIFY row_number() OVER (PARTITION BY trip, stop ORDER BY arrived_at, _id) = 1)
SELECT schedule_id, s.trip, stop_sequence, route, s.stop, planned_at, _id, arrived_at,
       (epoch_us(arrived_at) - epoch_us(planned_at)) / 1e6 AS delay_s
FROM stop_schedule s LEFT JOIN d ON s.trip = d.trip AND s.stop = d.stop
"""

ROUTE_PUNCTUALITY_SQL = f"""
SELECT route, date_trunc('hour', planned_at) AS hour_start, count(*) AS planned,
       count(*) FILTER (delay_s IS NULL) AS unseen, count(*) FILTER (delay_s < -60) AS early,
       count(*) FILTER (delay_s BETWEEN -60 AND 300) AS on_time, count(*) FILTER (delay_s > 300) AS late,
       avg(delay_s) AS avg_delay_s
FROM ({SCHEDULED_STOP_ARRIVALS_SQL}) WHERE planned_at IS NOT NULL GROUP BY ALL
"""

NEXT_ARRIVALS_SQL = f"""
WITH a AS (SELECT *, coalesce(arrived_at <= TIMESTAMPTZ '{AS_OF}+00', FALSE) AS called FROM ({SCHEDULED_STOP_ARRIVALS_SQL})),
l AS (
  SELECT trip, stop_sequence AS last_sequence, arrived_at - planned_at AS delay FROM a
  WHERE called AND planned_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip ORDER BY arrived_at DESC, stop_sequence DESC, schedule_id DESC) = 1),
c AS (
  SELECT stop, schedule_id, route, a.trip, planned_at, planned_at + coalesce(delay, INTERVAL 0 SECOND) AS expected_at,
         coalesce(epoch_us(delay), 0) / 1e6 AS delay_s, last_sequence IS NOT NULL AS live
  FROM a LEFT JOIN l ON a.trip = l.trip
  WHERE NOT called AND planned_at IS NOT NULL AND (last_sequence IS NULL OR stop_sequence > last_sequence))
SELECT stop, CAST(row_number() OVER (PARTITION BY stop ORDER BY expected_at, schedule_id) AS INTEGER) AS rank,
       schedule_id, route, trip, planned_at, expected_at, delay_s, live
FROM c WHERE expected_at >= TIMESTAMPTZ '{AS_OF}+00' QUALIFY rank <= 3
"""
