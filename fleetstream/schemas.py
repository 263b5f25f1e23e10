"""Declared schemas. Every read and every JSON parse uses one of these;
nothing is inferred."""

from pyspark.sql import types as T

# --- stored tables -------------------------------------------------------

FEED_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

FEED_LINES = T.StructType([
    T.StructField("capture_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

VEHICLE_STATE = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("bearing", T.DoubleType()),
    T.StructField("current_status", T.StringType()),
    T.StructField("current_stop_sequence", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    T.StructField("speed", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("stop", T.StringType()),
    T.StructField("trip", T.StringType()),
])

PUBLISH_TICKS = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("tick_at", T.TimestampType()),
])

BROKER_LOG = T.StructType([
    T.StructField("partition", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("appended_at", T.TimestampType()),
])

STOP_SCHEDULE = T.StructType([
    T.StructField("schedule_id", T.LongType()),
    T.StructField("trip", T.StringType()),
    T.StructField("stop_sequence", T.IntegerType()),
    T.StructField("route", T.StringType()),
    T.StructField("stop", T.StringType()),
    T.StructField("planned_at", T.TimestampType()),
])

GTFS_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ZONES = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("ring", T.ArrayType(T.StructType([
        T.StructField("longitude", T.DoubleType()), T.StructField("latitude", T.DoubleType())]))),
])

# --- JSON payloads -------------------------------------------------------

# Members that must be JSON strings are variants here: a string column would
# also take numbers and objects, as their text.

# The envelope {"event": ..., "data": ...}; data is kept as JSON text.
ENVELOPE = T.StructType([
    T.StructField("event", T.VariantType()),
    T.StructField("data", T.StringType()),
])

# Vehicle attributes; updated_at stays text so it can be read as an
# instant or, for the as-coded mode, as a calendar date.
ATTRIBUTES = T.StructType([
    T.StructField("bearing", T.DoubleType()),
    T.StructField("current_status", T.VariantType()),
    T.StructField("current_stop_sequence", T.IntegerType()),
    T.StructField("label", T.VariantType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("updated_at", T.VariantType()),
])

_REL_DATA = T.StructType([T.StructField("data", T.StructType([
    T.StructField("id", T.VariantType())]))])

RELATIONSHIPS = T.StructType([
    T.StructField("route", _REL_DATA),
    T.StructField("stop", _REL_DATA),
    T.StructField("trip", _REL_DATA),
])

# A resource decoded in one pass, nested members typed.
RESOURCE = T.StructType([
    T.StructField("id", T.VariantType()),
    T.StructField("type", T.VariantType()),
    T.StructField("attributes", ATTRIBUTES),
    T.StructField("relationships", RELATIONSHIPS),
])

# A resource with its members kept as JSON text, for step-by-step views.
RESOURCE_TEXT = T.StructType([
    T.StructField("id", T.VariantType()),
    T.StructField("type", T.VariantType()),
    T.StructField("attributes", T.StringType()),
    T.StructField("links", T.StringType()),
    T.StructField("relationships", T.StringType()),
])

# --- derived tables ------------------------------------------------------

VEHICLE_EVENT_COLUMNS = [
    "partition", "offset", "pos", "timestamp", "event", "_id", "type",
    "bearing", "current_status", "current_stop_sequence", "label",
    "latitude", "longitude", "coordinates", "speed", "updated_at",
    "route", "stop", "trip",
]

WINDOW_COUNT_COLUMNS = ["_id", "window_start", "window_end", "count"]
