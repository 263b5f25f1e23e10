"""Text and byte expressions shared by the decoders and the framer."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column) -> Column:
    """Bytes read as UTF-8 text; each maximal invalid subpart becomes U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def is_utf8(col: Column) -> Column:
    """True when the bytes are valid UTF-8 (null for null input)."""
    return F.is_valid_utf8(col.cast("string"))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def epoch_second_key(ts: Column) -> Column:
    """Decimal text of the whole epoch second of ``ts`` (rounded down), as
    UTF-8 bytes: the message key the feed producer writes."""
    secs = F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")
    return secs.cast("string").cast("binary")


def sha256_hex(col: Column) -> Column:
    """Lower-case hex SHA-256 of a binary column."""
    return F.sha2(col, 256)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))
