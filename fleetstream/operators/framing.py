"""Framing captured server-sent-event lines into topic messages.

A capture is one connection's lines in arrival order (``line_no``). An
``event:`` line names the payload of the ``data:`` lines after it, until
the next ``event:`` line; empty lines separate events; other lines
(comments such as ``: keep-alive``, ``retry:``) carry nothing. Each usable
data line becomes one envelope ``{"event": name, "data": payload}``.

Which event a data line belongs to depends on line order, so the name is
carried forward per capture with a bucketed scan over ``line_no``: a long
capture spreads over tasks rather than being sorted whole in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import scan
from fleetstream.functions.json_text import is_json
from fleetstream.functions.text import epoch_second_key, strip_ws

EVENT_PREFIX = "event:"
DATA_PREFIX = "data:"
LINE_BUCKET = 1 << 14


def nonempty_feed_lines(lines: DataFrame) -> DataFrame:
    """Drop lines of zero characters; lines of only spaces stay."""
    return lines.where(F.length("line") > 0).select("capture_id", "line_no", "received_at", "line")


def _is_event(line: F.Column) -> F.Column:
    return line.startswith(EVENT_PREFIX)


def _is_data(line: F.Column) -> F.Column:
    return line.startswith(DATA_PREFIX)


def event_name(line: F.Column) -> F.Column:
    """Name announced by an event line (surrounding white space removed)."""
    return F.when(_is_event(line), strip_ws(F.substr(line, F.lit(len(EVENT_PREFIX) + 1))))


def payload(line: F.Column) -> F.Column:
    """Text after the leading ``data:`` with surrounding white space removed."""
    return strip_ws(F.substr(line, F.lit(len(DATA_PREFIX) + 1)))


def feed_carry_event(lines: DataFrame, bucket: int = LINE_BUCKET) -> DataFrame:
    """Tag each non-empty line with the latest event name at or before it in
    its capture (null before the capture's first event line)."""
    ne = nonempty_feed_lines(lines).withColumn("__name", event_name(F.col("line")))
    out = scan.carry_forward(ne, ["capture_id"], ["line_no"], "__name",
                             scan.number_bucket(F.col("line_no"), bucket), "event")
    return out.drop("__name")


def feed_envelopes(tagged: DataFrame) -> DataFrame:
    """One envelope per data line with a carried event and a payload that
    is valid JSON. ``value`` holds ``{"event", "data"}`` with the payload
    embedded as it came, not as a quoted string."""
    data = payload(F.col("line"))
    named = F.regexp_replace(F.to_json(F.struct("event")), r"\}$", "")
    return (tagged.where(_is_data(F.col("line")) & F.col("event").isNotNull() & is_json(data))
            .select("capture_id", "line_no", "received_at", "event",
                    F.concat(named, F.lit(',"data":'), data, F.lit("}")).alias("value")))


def reject_reason(line: F.Column, has_event: F.Column, json_ok: F.Column) -> F.Column:
    """Why a non-event line yields no envelope, or null when it does."""
    return (F.when(~_is_data(line), F.lit("not_data"))
             .when(~has_event, F.lit("no_event"))
             .when(~json_ok, F.lit("bad_json")))


def feed_rejects(lines: DataFrame) -> DataFrame:
    """Non-empty, non-event lines that yield no envelope, with the reason.

    Only whether some event line precedes a line matters here, which is the
    capture's first event line number: an aggregate, not an ordered scan."""
    ne = nonempty_feed_lines(lines)
    first_event = (ne.where(_is_event(F.col("line")))
                   .groupBy("capture_id").agg(F.min("line_no").alias("__first_event")))
    c = ne.where(~_is_event(F.col("line"))).join(first_event, "capture_id", "left")
    has_event = F.coalesce(F.col("__first_event") < F.col("line_no"), F.lit(False))
    json_ok = is_json(payload(F.col("line")))
    reason = reject_reason(F.col("line"), has_event, json_ok)
    return (c.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("capture_id", "line_no", "line", "reason"))


def feed_running_volume(lines: DataFrame, bucket: int = LINE_BUCKET) -> DataFrame:
    """Running total of characters (not bytes) per capture along line_no."""
    ne = nonempty_feed_lines(lines).select("capture_id", "line_no", F.char_length("line").cast("long").alias("__len"))
    out = scan.running_total(ne, ["capture_id"], ["line_no"], "__len",
                             scan.number_bucket(F.col("line_no"), bucket), "total_chars")
    return out.select("capture_id", "line_no", F.col("total_chars").cast("long"))


def message_records(envelopes: DataFrame) -> DataFrame:
    """Envelopes as topic records: key is the whole epoch second received,
    value the envelope JSON, both UTF-8 bytes."""
    return envelopes.select("capture_id", "line_no",
                            epoch_second_key(F.col("received_at")).alias("key"),
                            F.col("value").cast("binary").alias("value"))


def capture_volume(lines: DataFrame) -> DataFrame:
    """Per capture: lines (empty ones too), event lines, envelopes, rejects,
    characters and the time span. One pass plus a join to each capture's
    first event line; no ordered scan is needed for any of them."""
    first_event = (lines.where(_is_event(F.col("line")))
                   .groupBy("capture_id").agg(F.min("line_no").alias("__first_event")))
    c = lines.join(first_event, "capture_id", "left")
    line = F.col("line")
    nonempty = F.length(line) > 0
    has_event = F.coalesce(F.col("__first_event") < F.col("line_no"), F.lit(False))
    json_ok = F.when(_is_data(line), is_json(payload(line)))
    envelope = nonempty & _is_data(line) & has_event & F.coalesce(json_ok, F.lit(False))
    reject = nonempty & ~_is_event(line) & ~envelope
    return (c.groupBy("capture_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(_is_event(line), 1)).alias("event_lines"),
                 F.count(F.when(envelope, 1)).alias("envelopes"),
                 F.count(F.when(reject, 1)).alias("rejects"),
                 F.coalesce(F.sum(F.char_length(line)), F.lit(0)).cast("long").alias("total_chars"),
                 F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
            .select("capture_id", *[F.col(c).cast("long") for c in
                                    ["lines", "event_lines", "envelopes", "rejects", "total_chars"]],
                    "first_at", "last_at"))


def frame(lines: DataFrame, bucket: int = LINE_BUCKET) -> tuple[DataFrame, DataFrame]:
    """Whole framing of captured lines: (message records, rejected lines)."""
    records = message_records(feed_envelopes(feed_carry_event(lines, bucket)))
    return records, feed_rejects(lines)
