"""Jobs for vehicle state and the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.operators import dashboard, decode, state
from fleetstream.plans.decoding import ENVELOPES_SQL, VEHICLE_EVENTS_SQL
from fleetstream.session import new_work_dir
from fleetstream.sources import sinks, tables

AS_OF = "2024-03-05 08:00:00"
STALE_AS_OF = "2024-03-05 09:00:00"


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded reports with topic copies kept: the state operators pick one
    row per vehicle by maximum, which copies cannot change."""
    return decode.decode_reports(tables.messages(spark, tables_dir)).drop("updated_at_text")


def latest_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state.latest_vehicles(_reports(spark, tables_dir))


def live_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state.live_vehicles(latest_vehicles(spark, tables_dir)).select(
        "_id", "timestamp", "event", "current_status", "latitude", "longitude", "coordinates",
        "route", "stop", "trip", "updated_at")


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state.snapshot_plus_changes(tables.snapshot(spark, tables_dir), _reports(spark, tables_dir))


def snapshot_plus_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _current(spark, tables_dir).select(*state.STATE_COLUMNS)


def state_as_of(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    s = state.state_as_of(tables.snapshot(spark, tables_dir), _reports(spark, tables_dir), as_of)
    return s.select("_id", "timestamp", "event", "current_status", "latitude", "longitude",
                    "route", "stop", "trip")


def stale_vehicles(spark: SparkSession, tables_dir: str, as_of=STALE_AS_OF,
                   max_age_s: int = 600) -> DataFrame:
    return state.stale_vehicles(_current(spark, tables_dir), as_of, max_age_s)


def zombie_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state.zombie_vehicles(_reports(spark, tables_dir))


def state_compaction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold the feed into a new snapshot version that keeps tombstones."""
    snap = state.state_compaction(tables.snapshot(spark, tables_dir), _reports(spark, tables_dir))
    cols = ["_id", "timestamp", "event", "type", "current_status", "latitude", "longitude",
            "coordinates", "updated_at", "route", "stop", "trip"]
    full = sinks.write_and_read(snap, out_dir or new_work_dir(spark, "vehicle_snapshot"))
    return full.select(*cols)


def vehicle_change_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every change the vehicle table undergoes, written append-only: a later
    run into the same ``out_dir`` adds the changes of new reports, numbered after the stored ones."""
    events = decode.vehicle_events(tables.messages(spark, tables_dir))
    feed = state.vehicle_change_feed(tables.snapshot(spark, tables_dir), events)
    return sinks.append_new(feed, out_dir or new_work_dir(spark, "vehicle_changes"), decode.REPORT_KEY,
                            state.number_after)


def reset_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles in service before each snapshot record that it does not list."""
    msgs = tables.messages(spark, tables_dir)
    resets = sinks.materialize(decode.parse_envelope(msgs).where(F.col("event") == "reset")
                               .select("partition", "offset", "timestamp"), "resets")
    events = sinks.materialize(decode.vehicle_events(msgs), "events")
    return state.reset_survivors(tables.snapshot(spark, tables_dir), events, resets)


def dropped_adds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles whose ``add`` events the decoder ignores, and whether the map
    would differ if it read them."""
    reports = decode.decode_reports(tables.messages(spark, tables_dir), (*decode.EVENT_KINDS, "add"))
    return state.dropped_adds(tables.snapshot(spark, tables_dir), decode.drop_record_copies(reports))


def map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.map_points(_current(spark, tables_dir))


def highlight_status(spark: SparkSession, tables_dir: str,
                     status: str | None = dashboard.STOPPED) -> DataFrame:
    return dashboard.highlight_status(map_points(spark, tables_dir), status)


def route_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.route_status_counts(_current(spark, tables_dir))


def position_grid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.position_grid_counts(_current(spark, tables_dir))



# --- reference SQL (DuckDB) ----------------------------------------------

_STATE_COLS = ", ".join(f'"{c}"' for c in state.STATE_COLUMNS)
_FEED_ORDER_DESC = '"timestamp" DESC, "partition" DESC, "offset" DESC, pos DESC'

LATEST_VEHICLES_SQL = f"""
SELECT _id, "partition", "offset", pos, "timestamp", event, type, bearing, current_status,
       current_stop_sequence, label, latitude, longitude, coordinates, speed, updated_at,
       route, stop, trip
FROM ({VEHICLE_EVENTS_SQL}) WHERE _id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY {_FEED_ORDER_DESC}) = 1
"""

LIVE_VEHICLES_SQL = f"""
SELECT _id, "timestamp", event, current_status, latitude, longitude, coordinates, route, stop,
       trip, updated_at
FROM ({LATEST_VEHICLES_SQL}) WHERE event <> 'remove'
"""


def _winners_sql(feed_filter: str = "TRUE") -> str:
    return f"""
WITH cand AS (
  SELECT {_STATE_COLS}, 0 AS _rank, NULL::INTEGER AS "partition", NULL::BIGINT AS "offset",
         NULL::INTEGER AS pos
  FROM vehicle_snapshot
  UNION ALL
  SELECT {_STATE_COLS}, 1, "partition", "offset", pos
  FROM ({VEHICLE_EVENTS_SQL}) WHERE _id IS NOT NULL AND {feed_filter}
)
SELECT * FROM cand
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY _rank DESC, {_FEED_ORDER_DESC}) = 1
"""


SNAPSHOT_PLUS_CHANGES_SQL = f"SELECT {_STATE_COLS} FROM ({_winners_sql()}) WHERE event <> 'remove'"

DROPPED_ADDS_SQL = f"""
WITH a AS (
  SELECT json_extract_string(data, '$.id') AS _id, "timestamp", "partition", "offset"
  FROM ({ENVELOPES_SQL}) WHERE event = 'add' AND json_type(data, '$.id') = 'VARCHAR'
),
n AS (SELECT _id, count(*) AS adds FROM a GROUP BY _id),
last_add AS (
  SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY _id ORDER BY "timestamp" DESC, "partition" DESC,
                                             "offset" DESC) = 1
)
SELECT _id, n.adds, a."timestamp" AS last_add_at, s."timestamp" AS shown_at,
       l._id IS NULL OR a."timestamp" > l."timestamp"
       OR (a."timestamp" = l."timestamp" AND (a."partition" > l."partition"
           OR (a."partition" = l."partition" AND a."offset" > l."offset"))) AS changes_map
FROM last_add a JOIN n USING (_id) LEFT JOIN ({LATEST_VEHICLES_SQL}) l USING (_id)
LEFT JOIN ({SNAPSHOT_PLUS_CHANGES_SQL}) s USING (_id)
"""

STATE_AS_OF_SQL = f"""
SELECT _id, "timestamp", event, current_status, latitude, longitude, route, stop, trip
FROM ({_winners_sql('"timestamp" <= TIMESTAMPTZ \'2024-03-05 08:00:00+00\'')}) WHERE event <> 'remove'
"""

STALE_VEHICLES_SQL = f"""
SELECT _id, "timestamp",
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-03-05 09:00:00+00') - epoch_us("timestamp")) / 1000000)
            AS BIGINT) AS age_s,
       _rank = 0 AS from_snapshot, route, current_status
FROM ({_winners_sql()})
WHERE event <> 'remove' AND "timestamp" < TIMESTAMPTZ '2024-03-05 08:50:00+00'
"""

STATE_COMPACTION_SQL = f"""
SELECT _id, "timestamp", event, type,
       CASE WHEN event <> 'remove' THEN current_status END AS current_status,
       CASE WHEN event <> 'remove' THEN latitude END AS latitude,
       CASE WHEN event <> 'remove' THEN longitude END AS longitude,
       CASE WHEN event <> 'remove' THEN coordinates END AS coordinates,
       CASE WHEN event <> 'remove' THEN updated_at END AS updated_at,
       CASE WHEN event <> 'remove' THEN route END AS route,
       CASE WHEN event <> 'remove' THEN stop END AS stop,
       CASE WHEN event <> 'remove' THEN trip END AS trip
FROM ({_winners_sql()})
"""

ZOMBIE_VEHICLES_SQL = f"""
WITH r AS (SELECT * FROM ({VEHICLE_EVENTS_SQL}) WHERE _id IS NOT NULL),
coded AS (SELECT _id, current_status FROM r WHERE event <> 'remove'
          QUALIFY row_number() OVER (PARTITION BY _id ORDER BY {_FEED_ORDER_DESC}) = 1),
last AS (SELECT _id, event, "timestamp" FROM r
         QUALIFY row_number() OVER (PARTITION BY _id ORDER BY {_FEED_ORDER_DESC}) = 1)
SELECT coded._id, last."timestamp" AS removed_at, coded.current_status AS last_status
FROM coded JOIN last USING (_id) WHERE last.event = 'remove'
"""

MAP_POINTS_SQL = f"""
SELECT _id, coordinates[1] AS longitude, coordinates[2] AS latitude, current_status, route
FROM ({SNAPSHOT_PLUS_CHANGES_SQL})
"""

HIGHLIGHT_STATUS_SQL = f"""
SELECT _id, current_status, coalesce(current_status = 'STOPPED_AT', FALSE) AS highlighted,
       CASE WHEN coalesce(current_status = 'STOPPED_AT', FALSE) THEN [80, 80, 255]
            ELSE [255, 140, 0] END AS fill_color
FROM ({MAP_POINTS_SQL})
"""

ROUTE_STATUS_COUNTS_SQL = f"""
SELECT route, current_status, count(*) AS vehicles FROM ({SNAPSHOT_PLUS_CHANGES_SQL})
GROUP BY route, current_status
"""

POSITION_GRID_COUNTS_SQL = f"""
SELECT CAST(floor(latitude * 100.0) AS INTEGER) AS cell_lat,
       CAST(floor(longitude * 100.0) AS INTEGER) AS cell_lon,
       count(*) AS vehicles, count(*) FILTER (WHERE current_status = 'STOPPED_AT') AS stopped
FROM ({SNAPSHOT_PLUS_CHANGES_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2
"""

VEHICLE_CHANGE_FEED_SQL = f"""
WITH snap AS (SELECT _id FROM vehicle_snapshot WHERE event <> 'remove'),
r AS (
  SELECT r._id, "timestamp", "partition", "offset", pos, event, current_status, latitude, longitude,
         lag(event) OVER (PARTITION BY r._id ORDER BY "timestamp", "partition", "offset", pos) AS prev_event,
         row_number() OVER (PARTITION BY r._id ORDER BY "timestamp", "partition", "offset", pos) AS n,
         snap._id IS NOT NULL AS in_snapshot
  FROM ({VEHICLE_EVENTS_SQL}) r LEFT JOIN snap ON snap._id = r._id
  WHERE r._id IS NOT NULL
),
c AS (
  SELECT *, CASE WHEN n = 1 THEN in_snapshot ELSE prev_event <> 'remove' END AS before FROM r
),
o AS (
  SELECT *, CASE WHEN event = 'remove' THEN CASE WHEN before THEN 'delete' END
                 WHEN before THEN 'replace' ELSE 'insert' END AS op
  FROM c
)
SELECT _id, row_number() OVER (PARTITION BY _id ORDER BY "timestamp", "partition", "offset", pos) AS change_no,
       op, "timestamp", "partition", "offset", pos,
       CASE WHEN op <> 'delete' THEN current_status END AS current_status,
       CASE WHEN op <> 'delete' THEN latitude END AS latitude,
       CASE WHEN op <> 'delete' THEN longitude END AS longitude
FROM o WHERE op IS NOT NULL
"""

RESET_SURVIVORS_SQL = f"""
WITH resets AS (
  SELECT "partition", "offset", "timestamp" FROM ({ENVELOPES_SQL}) WHERE event = 'reset'),
cand AS (
  SELECT _id, "timestamp", event, 0 AS _rank, NULL::INTEGER AS "partition", NULL::BIGINT AS "offset",
         NULL::INTEGER AS pos FROM vehicle_snapshot
  UNION ALL
  SELECT _id, "timestamp", event, 1, "partition", "offset", pos
  FROM ({VEHICLE_EVENTS_SQL}) WHERE _id IS NOT NULL),
before AS (
  SELECT r."partition" AS rp, r."offset" AS ro, r."timestamp" AS reset_at, c.*
  FROM resets r JOIN cand c
    ON c._rank = 0 OR (c."timestamp", c."partition", c."offset") < (r."timestamp", r."partition", r."offset")
  QUALIFY row_number() OVER (PARTITION BY r."partition", r."offset", c._id
                             ORDER BY c._rank DESC, c."timestamp" DESC, c."partition" DESC,
                                      c."offset" DESC, c.pos DESC) = 1),
listed AS (
  SELECT DISTINCT "partition", "offset", _id FROM ({VEHICLE_EVENTS_SQL})
  WHERE event = 'reset' AND _id IS NOT NULL)
SELECT b.rp AS "partition", b.ro AS "offset", b.reset_at, b._id, b."timestamp" AS last_seen
FROM before b
WHERE b.event <> 'remove'
  AND NOT EXISTS (SELECT 1 FROM listed l WHERE l."partition" = b.rp AND l."offset" = b.ro AND l._id = b._id)
"""
