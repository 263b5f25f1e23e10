"""Decoding the message topic into typed vehicle reports.

A message value is a UTF-8 JSON envelope ``{"event": ..., "data": ...}``.
``reset`` carries an array of vehicle resources (a full snapshot),
``update`` one resource and ``remove`` a tombstone ``{"id", "type"}``.

:func:`decode_reports` is the single-pass decoder: one scan, one envelope
parse and one payload parse per record, a ``posexplode`` for snapshots and
a flat projection - no shuffle and no Python. :func:`vehicle_events` adds
the removal of topic copies (the same partition and offset stored twice).

The ``*_step`` functions expose each stage on its own (envelope, routing,
snapshot explode, update parse, tombstones, attributes, relationships) so
that every stage can be inspected and tested separately.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream import schemas
from fleetstream.functions.json_text import STRICT, json_object, string_value
from fleetstream.functions.text import is_utf8, utf8_text
from fleetstream.sources.sinks import materialize

# The event names the decoder turns into reports by default; others are dropped.
EVENT_KINDS = ("reset", "update", "remove")

RECORD_KEY = ["partition", "offset"]
REPORT_KEY = ["partition", "offset", "pos"]

# The part of a vehicle resource that status counts need.
STATUS_ONLY = T.StructType([T.StructField("attributes", T.StructType([schemas.ATTRIBUTES["current_status"]]))])


# --- envelope ------------------------------------------------------------

def _envelope(value: Column) -> Column:
    """Parsed envelope struct; null unless the value is one JSON object in UTF-8."""
    return F.when(is_utf8(value), json_object(value.cast("string"), schemas.ENVELOPE))


def _data_text(value: Column, data: Column) -> Column:
    """JSON text of the ``data`` member. Parsing gives a JSON string without its quotes, so where the
    value names ``data`` with a quote after it, the member's type is looked up."""
    text = value.cast("string")
    member = F.try_variant_get(F.try_parse_json(text), "$.data", "variant")
    # nested, so that only these values are parsed again
    quoted = F.when(F.schema_of_variant(member) == "STRING", F.to_json(member)).otherwise(data)
    return F.when(text.rlike(r'"data"\s*:\s*"'), quoted).otherwise(data)


def _instant(text: Column) -> Column:
    """Instant of an ISO date with a time; null for other texts, such as a time alone."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), F.try_to_timestamp(text))


def with_envelope(messages: DataFrame) -> DataFrame:
    """Add ``event`` and ``data`` (JSON text) from each record's value.

    Both are null when the value is null, not UTF-8 or not a JSON object;
    an event that is not a JSON string is null. Also adds ``_env_ok``: true when the value is a JSON object.
    """
    # The parse is produced by a one-element generator. Catalyst pushes
    # filters through projections by inlining their expressions, which
    # would repeat the JSON parse once per reference; it cannot push a
    # filter on generator output below the generator, so every record is
    # parsed exactly once, while filters on stored columns (time, offset)
    # still reach the scan.
    parsed = F.transform(F.array(_envelope(F.col("value"))), lambda e: F.when(
        e.isNotNull(), F.struct(e["event"].alias("event"), _data_text(F.col("value"), e["data"]).alias("data"))))
    env = messages.select("*", F.explode(parsed).alias("__env"))
    return (env.withColumn("_env_ok", F.col("__env").isNotNull())
            .withColumn("event", string_value(F.col("__env.event")))
            .withColumn("data", F.col("__env.data"))
            .drop("__env"))


# --- resources -----------------------------------------------------------

def _object_elements(data: Column, element: T.StructType) -> Column:
    """The elements of a JSON array parsed with ``element``; elements that are
    not JSON objects become null so that positions are kept. Null when
    ``data`` is not an array.

    The typed parse of the whole array is tried first; only arrays that
    hold a non-object element (which nulls that parse) are parsed again
    element by element.
    """
    whole = F.from_json(data, T.ArrayType(element), STRICT)
    texts = F.from_json(data, T.ArrayType(T.StringType()), STRICT)
    types = F.transform(F.from_json(data, T.ArrayType(T.VariantType()), STRICT), F.schema_of_variant)
    # the text of a string may look like an object
    per_element = F.zip_with(texts, types, lambda x, t: F.when(t.startswith("OBJECT"), F.from_json(x, element, STRICT)))
    return F.when(data.startswith("["), F.coalesce(whole, per_element))


def _one_object(data: Column, element: T.StructType) -> Column:
    return F.when(data.startswith("{"), F.from_json(data, element, STRICT))


def resource_array(event: Column, data: Column, element: T.StructType,
               kinds: Iterable[str] = EVENT_KINDS) -> Column:
    """Array of resources for one record: a snapshot's elements, or the one
    resource of an update or removal; null for events not among ``kinds``."""
    single = sorted(set(kinds) - {"reset"})
    out = F.when(F.lit("reset" in kinds) & (event == "reset"), _object_elements(data, element))
    if single:
        out = out.when(event.isin(*single), F.array(_one_object(data, element)))
    return out


def _exploded(envelopes: DataFrame, element: T.StructType,
              kinds: Iterable[str] = EVENT_KINDS) -> DataFrame:
    """One row per report: snapshot elements that are objects, and every
    update and removal record.

    Routing by event happens inside the generator rather than in a filter
    in front of it, so the filter cannot be pushed below the envelope parse
    (which would evaluate the parse once per reference)."""
    res = resource_array(F.col("event"), F.col("data"), element, kinds)
    return (envelopes.select("*", F.posexplode(res).alias("pos", "__r"))
            .where((F.col("event") != "reset") | F.col("__r").isNotNull()))


def decode_reports(messages: DataFrame, kinds: Iterable[str] = EVENT_KINDS,
                   position: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Decode records into flat typed reports, one pass, copies kept.

    Output columns: the vehicle-event columns plus ``updated_at_text`` (the
    raw text, for the as-coded date). ``position`` names the columns that
    locate a record (the topic partition and offset by default) and are
    carried through in place of ``partition, offset``. Repeated copies of
    one record give repeated rows; use :func:`vehicle_events` to drop them.

    ``kinds`` names the events to decode. A name other than ``reset`` and
    ``remove`` is decoded like an update, so ``(*EVENT_KINDS, "add")`` also
    reads vehicles that a feed announces with ``add``.
    """
    position = list(position)
    env = with_envelope(messages.select(*position, "timestamp", "value"))
    r = _exploded(env, schemas.RESOURCE, kinds)
    live = F.col("event") != "remove"
    a = F.when(live, F.col("__r.attributes"))
    rel = F.when(live, F.col("__r.relationships"))
    lat, lon = a["latitude"], a["longitude"]
    updated = string_value(a["updated_at"])
    return r.select(
        *position, F.col("pos").cast("int").alias("pos"), "timestamp", "event",
        string_value(F.col("__r.id")).alias("_id"),
        string_value(F.col("__r.type")).alias("type"),
        a["bearing"].alias("bearing"),
        string_value(a["current_status"]).alias("current_status"),
        a["current_stop_sequence"].alias("current_stop_sequence"),
        string_value(a["label"]).alias("label"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        F.array(lon, lat).alias("coordinates"),
        a["speed"].alias("speed"),
        _instant(updated).alias("updated_at"),
        string_value(rel["route"]["data"]["id"]).alias("route"),
        string_value(rel["stop"]["data"]["id"]).alias("stop"),
        string_value(rel["trip"]["data"]["id"]).alias("trip"),
        updated.alias("updated_at_text"),
    )


def decode_statuses(messages: DataFrame) -> DataFrame:
    """Position, record time and status of every report but removals, for jobs
    that only count: no other member of a payload is parsed. Copies are kept."""
    env = with_envelope(messages.select(*RECORD_KEY, "timestamp", "value"))
    return _exploded(env, STATUS_ONLY).where(F.col("event") != "remove").select(
        *RECORD_KEY, F.col("pos").cast("int").alias("pos"), "timestamp",
        string_value(F.col("__r.attributes.current_status")).alias("current_status"))


def drop_record_copies(reports: DataFrame) -> DataFrame:
    """Keep one row per (partition, offset, pos).

    Copies of a record carry identical content, so any copy will do. The
    dedup runs on decoded, column-pruned rows rather than on raw values,
    which keeps the shuffle narrow.
    """
    return reports.dropDuplicates(REPORT_KEY)


def repeated_reports(reports: DataFrame) -> DataFrame:
    """Keys of the reports that are there more than once."""
    return reports.groupBy(*REPORT_KEY).count().where("count > 1").select(*REPORT_KEY)


def keep_one_copy(reports: DataFrame, repeated: DataFrame) -> DataFrame:
    """:func:`drop_record_copies` for reports whose ``repeated`` keys are known:
    only those reports are shuffled."""
    keys = repeated.select(*[F.col(k).alias(f"__{k}") for k in REPORT_KEY])
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in REPORT_KEY]
    copies = drop_record_copies(reports.join(keys, same, "left_semi"))
    return reports.join(keys, same, "left_anti").unionByName(copies)


def vehicle_events(messages: DataFrame) -> DataFrame:
    """Flat typed vehicle reports: one row per object in a snapshot, per
    update and per removal tombstone; topic copies counted once."""
    return drop_record_copies(decode_reports(messages)).select(*schemas.VEHICLE_EVENT_COLUMNS)


def as_coded_reports(reports: DataFrame) -> DataFrame:
    """Reports as the legacy decoder produced them, from decoded rows, so
    its stored results can be compared with ours.

    Each update appears twice (``copy`` 0 and 1), because the legacy decoder
    read the update branch a second time where it meant to read removals;
    removals give no rows; ``updated_at`` is the calendar date in the first
    ten characters of its text.
    """
    copies = F.when(F.col("event") == "update", F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    out = (reports.where(F.col("event") != "remove")
           .withColumn("copy", F.explode(copies))
           .withColumn("updated_at",
                       F.try_to_date(F.substring("updated_at_text", 1, 10), "yyyy-MM-dd")))
    cols = list(schemas.VEHICLE_EVENT_COLUMNS)
    cols.insert(3, "copy")
    return out.select(*cols)


def vehicle_events_compat(messages: DataFrame) -> DataFrame:
    """:func:`vehicle_events` reproduced as the legacy decoder computed it."""
    return as_coded_reports(drop_record_copies(decode_reports(messages)))


# --- step by step --------------------------------------------------------

def without_copies(messages: DataFrame) -> DataFrame:
    """Every record once, with its payload left in place.

    The repeated positions are found first, from the two columns that name them, and stored. Few records are
    repeated, so Spark can usually send the list to every task; only those records are shuffled."""
    repeated = materialize(messages.groupBy(*RECORD_KEY).count().where("count > 1").select(*RECORD_KEY), "repeated_positions")
    copies = messages.join(repeated, RECORD_KEY, "left_semi").dropDuplicates(RECORD_KEY)
    return messages.join(repeated, RECORD_KEY, "left_anti").unionByName(copies)


def message_text(messages: DataFrame) -> DataFrame:
    """Record time and position with the value read as UTF-8 text."""
    return (without_copies(messages.select(*RECORD_KEY, "timestamp", "value"))
            .select("partition", "offset", "timestamp", utf8_text(F.col("value")).alias("value")))


def parse_envelope(messages: DataFrame) -> DataFrame:
    """Event name and payload JSON text of every record (nulls when the value
    is null, not UTF-8 or not a JSON object)."""
    return (with_envelope(without_copies(messages.select("partition", "offset", "timestamp", "value")))
            .select("partition", "offset", "timestamp", "event", "data"))


def route_events(envelopes: DataFrame, kinds: Iterable[str] = EVENT_KINDS) -> DataFrame:
    """Envelopes whose event equals one of ``kinds`` exactly."""
    return envelopes.where(F.col("event").isin(*list(kinds)))


def _text_resource_cols(r: str = "__r") -> list[Column]:
    return [string_value(F.col(f"{r}.id")).alias("_id"), string_value(F.col(f"{r}.type")).alias("type"),
            F.col(f"{r}.attributes").alias("attributes"),
            F.col(f"{r}.links").alias("links"),
            F.col(f"{r}.relationships").alias("relationships")]


def explode_reset(envelopes: DataFrame) -> DataFrame:
    """One resource row per object element of each snapshot's data array."""
    r = _exploded(envelopes, schemas.RESOURCE_TEXT, ["reset"])
    return r.select("partition", "offset", F.col("pos").cast("int").alias("pos"),
                    "timestamp", *_text_resource_cols())


def parse_update(envelopes: DataFrame) -> DataFrame:
    """One resource row per update record, members as JSON text."""
    ups = route_events(envelopes, ["update"])
    return ups.select("partition", "offset", "timestamp",
                      _one_object(F.col("data"), schemas.RESOURCE_TEXT).alias("__r")
                      ).select("partition", "offset", "timestamp", *_text_resource_cols())


def removal_tombstones(envelopes: DataFrame) -> DataFrame:
    """One tombstone row per remove record."""
    rem = route_events(envelopes, ["remove"])
    r = _one_object(F.col("data"), schemas.RESOURCE_TEXT)
    return rem.select("partition", "offset", "timestamp", F.lit("remove").alias("event"),
                      string_value(r["id"]).alias("_id"), string_value(r["type"]).alias("type"))


def flatten_resource(envelopes: DataFrame) -> DataFrame:
    """Resource rows of snapshots, updates and removals together, members as
    JSON text (null for tombstones). One pass: every record's resources come
    from a single explode. Copies of a record give repeated rows."""
    live = F.col("event") != "remove"
    rid, rtype, *members = _text_resource_cols()
    names = ("attributes", "links", "relationships")
    return _exploded(envelopes, schemas.RESOURCE_TEXT).select(
        "partition", "offset", F.col("pos").cast("int").alias("pos"), "timestamp", "event", rid, rtype,
        *[F.when(live, m).alias(n) for m, n in zip(members, names)])


def parse_attributes(resources: DataFrame) -> DataFrame:
    """The eight typed attributes of each resource; a member of the wrong
    JSON type is null without affecting its siblings."""
    a = F.from_json("attributes", schemas.ATTRIBUTES, STRICT)
    return resources.select(
        "partition", "offset", "pos",
        a["bearing"].alias("bearing"), string_value(a["current_status"]).alias("current_status"),
        a["current_stop_sequence"].alias("current_stop_sequence"), string_value(a["label"]).alias("label"),
        a["latitude"].alias("latitude"), a["longitude"].alias("longitude"),
        a["speed"].alias("speed"), _instant(string_value(a["updated_at"])).alias("updated_at"))


def relationship_ids(resources: DataFrame) -> DataFrame:
    """Route, stop and trip ids of each resource; a missing level gives null."""
    rel = F.from_json("relationships", schemas.RELATIONSHIPS, STRICT)
    return resources.select(
        "partition", "offset", "pos",
        string_value(rel["route"]["data"]["id"]).alias("route"),
        string_value(rel["stop"]["data"]["id"]).alias("stop"),
        string_value(rel["trip"]["data"]["id"]).alias("trip"))


def vehicle_coordinates(attributes: DataFrame) -> DataFrame:
    """Map point of each report: [longitude, latitude], no range checks."""
    return attributes.select("partition", "offset", "pos",
                             F.array("longitude", "latitude").alias("coordinates"))


def union_events(resets: DataFrame, updates: DataFrame, removals: DataFrame) -> DataFrame:
    """Concatenate report sets by column name, keeping every duplicate."""
    return resets.unionByName(updates).unionByName(removals)
