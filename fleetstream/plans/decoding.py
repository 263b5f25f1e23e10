"""Jobs over the message topic: decoding, its stages, and feed health.

Each function takes a session and the folder holding the stored tables
(``<name>.parquet``) and returns the job's result as a DataFrame. Jobs that
must persist their output write it below the session's work root (or an
explicit ``out_dir``) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.operators import decode, health
from fleetstream.session import new_work_dir
from fleetstream.sources import sinks, tables


def vehicle_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record decoded into flat typed vehicle reports."""
    return decode.vehicle_events(tables.messages(spark, tables_dir))


def vehicle_events_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports as the legacy decoder produced them (updates twice, no removals)."""
    return decode.vehicle_events_compat(tables.messages(spark, tables_dir))


def message_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.message_text(tables.stored_messages(spark, tables_dir))


def parse_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.parse_envelope(tables.stored_messages(spark, tables_dir))


def route_events(spark: SparkSession, tables_dir: str,
                 kinds: tuple[str, ...] = decode.EVENT_KINDS) -> DataFrame:
    return decode.route_events(decode.parse_envelope(tables.stored_messages(spark, tables_dir)), kinds)


def explode_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.explode_reset(decode.parse_envelope(tables.stored_messages(spark, tables_dir)))


def parse_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.parse_update(decode.parse_envelope(tables.stored_messages(spark, tables_dir)))


def removal_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.removal_tombstones(decode.parse_envelope(tables.stored_messages(spark, tables_dir)))


def _resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = tables.messages(spark, tables_dir).select("partition", "offset", "timestamp", "value")
    return decode.flatten_resource(decode.with_envelope(msgs))


# For the results below, record copies are dropped last, when only the result's own columns are left to shuffle.


def flatten_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.drop_record_copies(_resources(spark, tables_dir))


def parse_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.drop_record_copies(decode.parse_attributes(_resources(spark, tables_dir)))


def relationship_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.drop_record_copies(decode.relationship_ids(_resources(spark, tables_dir)))


def vehicle_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.drop_record_copies(
        decode.vehicle_coordinates(decode.parse_attributes(_resources(spark, tables_dir))))


def union_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot, update and removal reports together, duplicates kept.

    One decode yields all three kinds, so nothing needs to be concatenated;
    :func:`decode.union_events` joins report sets that were decoded apart."""
    return decode.vehicle_events(tables.messages(spark, tables_dir)).select(
        "partition", "offset", "pos", "timestamp", "event", "_id", "current_status", "latitude", "longitude")


def malformed_message_quarantine(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Records that yield no report, written to their own table."""
    q = health.malformed_message_quarantine(tables.messages(spark, tables_dir))
    return sinks.write_and_read(q, out_dir or new_work_dir(spark, "quarantine/messages"))


def position_validation(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Reports that cannot be placed on the map, written to a quarantine."""
    q = health.position_validation(decode.vehicle_events(tables.messages(spark, tables_dir)))
    return sinks.write_and_read(q, out_dir or new_work_dir(spark, "quarantine/positions"))


def dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.dedup_messages(tables.stored_messages(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.duplicate_deliveries(tables.messages(spark, tables_dir))


def event_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.event_kind_counts(tables.messages(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str, delay_s: float = 10.0) -> DataFrame:
    return health.late_messages(tables.messages(spark, tables_dir), delay_s)


def messages_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.messages_per_key(tables.messages(spark, tables_dir))


def topic_lag_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.topic_lag_per_partition(tables.messages(spark, tables_dir))


def vehicle_report_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.vehicle_report_counts(decode.vehicle_events(tables.messages(spark, tables_dir)))


def top_chatty_vehicles(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return health.top_chatty_vehicles(vehicle_report_counts(spark, tables_dir), k)


def approx_top_vehicles(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return health.approx_top_vehicles(decode.vehicle_events(tables.messages(spark, tables_dir)), k)


# --- reference SQL (DuckDB) ----------------------------------------------
# An independent statement of the decoder over the stored topic, computed
# with DuckDB's JSON functions; tests compare the Spark jobs with it.

def _num(path: str, types: str = "'BIGINT','UBIGINT','DOUBLE'", cast: str = "DOUBLE") -> str:
    return (f"CASE WHEN json_type(res, '{path}') IN ({types}) "
            f"THEN TRY_CAST(json_extract_string(res, '{path}') AS {cast}) END")


def _str(path: str) -> str:
    return f"CASE WHEN json_type(res, '{path}') = 'VARCHAR' THEN json_extract_string(res, '{path}') END"


MESSAGES_ONCE_SQL = """
SELECT * FROM feed_messages
QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") = 1
"""

ENVELOPES_SQL = f"""
WITH t AS (SELECT "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt
           FROM ({MESSAGES_ONCE_SQL}))
SELECT "partition", "offset", "timestamp", value, txt, env_ok,
       CASE WHEN env_ok AND json_type(txt, '$.event') = 'VARCHAR'
            THEN json_extract_string(txt, '$.event') END AS event,
       CASE WHEN env_ok THEN json_extract(txt, '$.data') END AS data
FROM (SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, FALSE) AS env_ok
      FROM t)
"""

VEHICLE_EVENTS_SQL = f"""
WITH e AS ({ENVELOPES_SQL}),
x AS (
  SELECT "partition", "offset", "timestamp", event, data,
         unnest(range(CASE WHEN event = 'reset' AND json_type(data) = 'ARRAY'
                           THEN CAST(json_array_length(data) AS BIGINT) ELSE 0 END)) AS i
  FROM e
),
r AS (
  SELECT "partition", "offset", "timestamp", event, CAST(i AS INTEGER) AS pos,
         json_extract(data, '$[' || i || ']') AS res
  FROM x WHERE json_type(json_extract(data, '$[' || i || ']')) = 'OBJECT'
  UNION ALL
  SELECT "partition", "offset", "timestamp", event, 0, data FROM e WHERE event IN ('update', 'remove')
),
f AS (
  SELECT "partition", "offset", pos, "timestamp", event,
    {_str('$.id')} AS _id, {_str('$.type')} AS type,
    {_num('$.attributes.bearing')} AS bearing,
    {_str('$.attributes.current_status')} AS current_status,
    {_num('$.attributes.current_stop_sequence', "'BIGINT','UBIGINT'", 'INTEGER')} AS current_stop_sequence,
    {_str('$.attributes.label')} AS label,
    {_num('$.attributes.latitude')} AS latitude,
    {_num('$.attributes.longitude')} AS longitude,
    {_num('$.attributes.speed')} AS speed,
    TRY_CAST({_str('$.attributes.updated_at')} AS TIMESTAMPTZ) AS updated_at,
    {_str('$.relationships.route.data.id')} AS route,
    {_str('$.relationships.stop.data.id')} AS stop,
    {_str('$.relationships.trip.data.id')} AS trip
  FROM r
)
SELECT "partition", "offset", pos, "timestamp", event, _id, type,
  CASE WHEN event <> 'remove' THEN bearing END AS bearing,
  CASE WHEN event <> 'remove' THEN current_status END AS current_status,
  CASE WHEN event <> 'remove' THEN current_stop_sequence END AS current_stop_sequence,
  CASE WHEN event <> 'remove' THEN label END AS label,
  CASE WHEN event <> 'remove' THEN latitude END AS latitude,
  CASE WHEN event <> 'remove' THEN longitude END AS longitude,
  [CASE WHEN event <> 'remove' THEN longitude END, CASE WHEN event <> 'remove' THEN latitude END] AS coordinates,
  CASE WHEN event <> 'remove' THEN speed END AS speed,
  CASE WHEN event <> 'remove' THEN updated_at END AS updated_at,
  CASE WHEN event <> 'remove' THEN route END AS route,
  CASE WHEN event <> 'remove' THEN stop END AS stop,
  CASE WHEN event <> 'remove' THEN trip END AS trip
FROM f
"""

def _member(name: str) -> str:
    return (f"CASE WHEN event <> 'remove' AND json_type(res, '$.{name}') <> 'NULL' "
            f"THEN CAST(json_extract(res, '$.{name}') AS VARCHAR) END AS {name}")


FLATTEN_RESOURCE_SQL = f"""
WITH e AS ({ENVELOPES_SQL}),
r AS (
  SELECT "partition", "offset", CAST(i AS INTEGER) AS pos, "timestamp", event,
         json_extract(data, '$[' || i || ']') AS res
  FROM (SELECT *, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS i
        FROM e WHERE event = 'reset' AND json_type(data) = 'ARRAY')
  UNION ALL
  SELECT "partition", "offset", 0, "timestamp", event, data FROM e WHERE event IN ('update', 'remove')
)
SELECT "partition", "offset", pos, "timestamp", event, {_str('$.id')} AS _id, {_str('$.type')} AS type,
       {_member('attributes')}, {_member('links')}, {_member('relationships')}
FROM r WHERE event <> 'reset' OR json_type(res) = 'OBJECT'
"""

_EV = f"({VEHICLE_EVENTS_SQL})"

VEHICLE_EVENTS_COMPAT_SQL = f"""
WITH e AS ({ENVELOPES_SQL}),
x AS (SELECT "partition", "offset", event, data,
             unnest(range(CASE WHEN event = 'reset' AND json_type(data) = 'ARRAY'
                               THEN CAST(json_array_length(data) AS BIGINT) ELSE 0 END)) AS i FROM e),
raw AS (SELECT "partition", "offset", CAST(i AS INTEGER) AS pos,
               json_extract(data, '$[' || i || ']') AS res FROM x
        UNION ALL SELECT "partition", "offset", 0, data FROM e WHERE event = 'update'),
d AS (SELECT "partition", "offset", pos,
             TRY_CAST(left({_str('$.attributes.updated_at')}, 10) AS DATE) AS day FROM raw),
c AS (SELECT *, unnest(CASE WHEN event = 'update' THEN [0, 1] ELSE [0] END) AS copy
      FROM {_EV} WHERE event <> 'remove')
SELECT c."partition", c."offset", c.pos, CAST(c.copy AS INTEGER) AS copy, "timestamp", event, _id, type,
       bearing, current_status, current_stop_sequence, label, latitude, longitude, coordinates, speed,
       d.day AS updated_at, route, stop, trip
FROM c JOIN d USING ("partition", "offset", pos)
"""

UNION_EVENTS_SQL = f"""
SELECT "partition", "offset", pos, "timestamp", event, _id, current_status, latitude, longitude FROM {_EV}
"""

REMOVAL_TOMBSTONES_SQL = f"""
SELECT "partition", "offset", "timestamp", event, _id, type FROM {_EV} WHERE event = 'remove'
"""

PARSE_ATTRIBUTES_SQL = f"""
SELECT "partition", "offset", pos, bearing, current_status, current_stop_sequence, label, latitude,
       longitude, speed, updated_at FROM {_EV}
"""

RELATIONSHIP_IDS_SQL = f'SELECT "partition", "offset", pos, route, stop, trip FROM {_EV}'

VEHICLE_COORDINATES_SQL = f'SELECT "partition", "offset", pos, coordinates FROM {_EV}'

DEDUP_MESSAGES_SQL = f"""
SELECT "partition", "offset", key, value, "timestamp" FROM ({MESSAGES_ONCE_SQL})
"""

DUPLICATE_DELIVERIES_SQL = f"""
SELECT sha256(value) AS value_hash, count(*) AS copies, count(DISTINCT "partition") AS partitions,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_at, max("timestamp") AS last_at
FROM ({MESSAGES_ONCE_SQL}) WHERE value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
"""

EVENT_KIND_COUNTS_SQL = f"""
WITH e AS ({ENVELOPES_SQL}),
n AS (SELECT "partition", "offset", count(*) AS reports FROM {_EV} GROUP BY 1, 2)
SELECT e.event, count(*) AS records, CAST(coalesce(sum(n.reports), 0) AS BIGINT) AS reports,
       CAST(coalesce(sum(octet_length(e.value)), 0) AS BIGINT) AS bytes
FROM e LEFT JOIN n USING ("partition", "offset") GROUP BY e.event
"""

LATE_MESSAGES_SQL = f"""
WITH m AS (
  SELECT "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
  FROM ({MESSAGES_ONCE_SQL}))
SELECT "partition", "offset", "timestamp", high_mark,
       (epoch_us(high_mark) - epoch_us("timestamp")) / 1e6 AS lateness_s
FROM m WHERE "timestamp" < high_mark - INTERVAL 10 SECOND
"""

MESSAGES_PER_KEY_SQL = f"""
SELECT TRY(decode(key)) AS key_text, count(*) AS records, count(DISTINCT "partition") AS partitions,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM ({MESSAGES_ONCE_SQL}) GROUP BY key
"""

VEHICLE_REPORT_COUNTS_SQL = f"""
SELECT _id, count(*) AS reports, count(*) FILTER (WHERE event = 'reset') AS from_resets,
       count(*) FILTER (WHERE event = 'update') AS updates,
       count(*) FILTER (WHERE event = 'remove') AS removes,
       count(DISTINCT ("partition", "offset")) AS records,
       min("timestamp") AS first_at, max("timestamp") AS last_at
FROM {_EV} WHERE _id IS NOT NULL GROUP BY _id
"""

TOP_CHATTY_VEHICLES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY reports DESC, _id) AS INTEGER) AS rank, _id, reports
FROM ({VEHICLE_REPORT_COUNTS_SQL}) ORDER BY reports DESC, _id LIMIT 20
"""

MALFORMED_MESSAGE_QUARANTINE_SQL = f"""
WITH e AS ({ENVELOPES_SQL}),
n AS (SELECT "partition", "offset", count(*) AS reports FROM {_EV} GROUP BY 1, 2),
q AS (
  SELECT e.*, CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN txt IS NULL THEN 'bad_utf8'
    WHEN NOT env_ok THEN 'bad_json'
    WHEN event IS NULL THEN 'no_event'
    WHEN event NOT IN ('reset', 'update', 'remove') THEN 'unknown_event'
    WHEN coalesce(n.reports, 0) = 0 THEN 'empty_reset' END AS reason
  FROM e LEFT JOIN n USING ("partition", "offset"))
SELECT "partition", "offset", "timestamp", reason,
       CASE WHEN reason = 'unknown_event' THEN event END AS event, value
FROM q WHERE reason IS NOT NULL
"""

POSITION_VALIDATION_SQL = f"""
WITH p AS (
  SELECT "partition", "offset", pos, _id, list_sort(list_filter([
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position' END,
    CASE WHEN latitude = 0 AND longitude = 0 THEN 'zero_position' END,
    CASE WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'out_of_range' END,
    CASE WHEN current_status IS NOT NULL
          AND current_status NOT IN ('STOPPED_AT', 'IN_TRANSIT_TO', 'INCOMING_AT') THEN 'unknown_status' END,
    CASE WHEN current_status IS NULL THEN 'no_status' END,
    CASE WHEN _id IS NULL THEN 'no_id' END], lambda x: x IS NOT NULL)) AS problems
  FROM {_EV} WHERE event <> 'remove')
SELECT * FROM p WHERE len(problems) > 0
"""

TOPIC_LAG_PER_PARTITION_SQL = f"""
WITH m AS (
  SELECT "partition", "timestamp",
         epoch_us("timestamp") / 1e6 - TRY_CAST(TRY(decode(key)) AS BIGINT) AS lag_s
  FROM ({MESSAGES_ONCE_SQL}))
SELECT "partition", to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS minute,
       count(*) AS records, avg(lag_s) AS avg_lag_s, min(lag_s) AS min_lag_s, max(lag_s) AS max_lag_s
FROM m WHERE lag_s IS NOT NULL
GROUP BY "partition", epoch_us("timestamp") // 60000000
"""
