"""Ordered scans per key that stay parallel when one key is huge.

Carrying a value forward, taking the previous row or keeping a running
total along an order normally needs every row of a key in one task. One
vehicle or one capture can hold a large share of all rows, so these helpers
split each key's order into buckets (ranges of time or of a sequence
number). Each bucket is scanned by its own window; the last (or first) row
of every bucket forms a small summary that is scanned across buckets and
joined back. The largest single task then holds one bucket of one key, not
the whole key.

The scanned rows are stored once in the shared work folder. The summary and the
result both read that copy, so the input is read, shuffled and sorted once, and
a lost executor costs no new scan. Calling a helper therefore starts a job.

Keys must be non-null (filter or coalesce them first). ``bucket`` is a
column expression that must be non-decreasing along the order within a key,
such as :func:`time_bucket` or :func:`number_bucket`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.sources.sinks import materialize

_B = "__bucket"


def time_bucket(ts: Column, seconds: int) -> Column:
    """Bucket number of a timestamp for buckets ``seconds`` wide."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def number_bucket(n: Column, width: int) -> Column:
    """Bucket number of an integer sequence for buckets ``width`` wide."""
    return F.floor(n / F.lit(width)).cast("long")


def _windowed(df: DataFrame, keys: list[str], order: list[str], bucket: Column):
    d = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    return d, w


def _carry(summary: DataFrame, keys: list[str], col: Column, name: str) -> DataFrame:
    return summary.select(*keys, _B, col.alias(name))


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 values: Sequence[str], bucket: Column, out: str = "prev") -> DataFrame:
    """Add struct column ``out`` holding ``values`` of the preceding row of the
    same key in ``order`` (null for the first row of a key)."""
    keys, order = list(keys), list(order)
    payload = F.struct(*[F.col(v) for v in values])
    d, w = _windowed(df, keys, order, bucket)
    d = (d.withColumn("__lag", F.lag(payload).over(w))
          .withColumn("__is_last", F.lead(F.lit(1)).over(w).isNull()))
    d = materialize(d, "ordered_scan")
    wb = Window.partitionBy(*keys).orderBy(_B)
    summary = d.where("__is_last").select(*keys, _B, payload.alias("__last"))
    carry = _carry(summary, keys, F.lag("__last").over(wb), "__carry")
    d = d.join(carry, [*keys, _B], "left")
    return (d.withColumn(out, F.coalesce("__lag", "__carry"))
             .drop("__lag", "__carry", "__is_last", _B))


def next_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             values: Sequence[str], bucket: Column, out: str = "next") -> DataFrame:
    """Add struct column ``out`` holding ``values`` of the following row of the
    same key in ``order`` (null for the last row of a key)."""
    keys, order = list(keys), list(order)
    payload = F.struct(*[F.col(v) for v in values])
    d, w = _windowed(df, keys, order, bucket)
    d = (d.withColumn("__lead", F.lead(payload).over(w))
          .withColumn("__is_first", F.lag(F.lit(1)).over(w).isNull()))
    d = materialize(d, "ordered_scan")
    wb = Window.partitionBy(*keys).orderBy(_B)
    summary = d.where("__is_first").select(*keys, _B, payload.alias("__first"))
    carry = _carry(summary, keys, F.lead("__first").over(wb), "__carry")
    d = d.join(carry, [*keys, _B], "left")
    return (d.withColumn(out, F.coalesce("__lead", "__carry"))
             .drop("__lead", "__carry", "__is_first", _B))


def carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  value: str, bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row of its key."""
    keys, order = list(keys), list(order)
    d, w = _windowed(df, keys, order, bucket)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = (d.withColumn("__within", F.last(value, ignorenulls=True).over(upto))
          .withColumn("__is_last", F.lead(F.lit(1)).over(w).isNull()))
    d = materialize(d, "ordered_scan")
    wb = (Window.partitionBy(*keys).orderBy(_B)
          .rowsBetween(Window.unboundedPreceding, -1))
    summary = d.where("__is_last").select(*keys, _B, F.col("__within").alias("__last"))
    carry = _carry(summary, keys, F.last("__last", ignorenulls=True).over(wb), "__carry")
    d = d.join(carry, [*keys, _B], "left")
    return (d.withColumn(out, F.coalesce("__within", "__carry"))
             .drop("__within", "__carry", "__is_last", _B))


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  value: str, bucket: Column, out: str, how: str = "sum",
                  include_current: bool = True) -> DataFrame:
    """Add ``out``: the running ``sum`` or ``max`` of ``value`` along the key's
    order, over the rows up to and including the current one, or
    (``include_current=False``) only the rows before it. Null when no
    non-null value has been seen."""
    keys, order = list(keys), list(order)
    agg = {"sum": F.sum, "max": F.max}[how]
    d, w = _windowed(df, keys, order, bucket)
    incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = w.rowsBetween(Window.unboundedPreceding, -1)
    d = (d.withColumn("__incl", agg(value).over(incl))
          .withColumn("__within", agg(value).over(incl if include_current else excl))
          .withColumn("__is_last", F.lead(F.lit(1)).over(w).isNull()))
    d = materialize(d, "ordered_scan")
    wb = (Window.partitionBy(*keys).orderBy(_B)
          .rowsBetween(Window.unboundedPreceding, -1))
    summary = d.where("__is_last").select(*keys, _B, F.col("__incl").alias("__b"))
    carry = _carry(summary, keys, agg("__b").over(wb), "__carry")
    d = d.join(carry, [*keys, _B], "left")
    if how == "sum":
        total = F.when(F.col("__within").isNull() & F.col("__carry").isNull(), None).otherwise(
            F.coalesce(F.col("__within"), F.lit(0)) + F.coalesce(F.col("__carry"), F.lit(0)))
    else:
        total = F.greatest("__within", "__carry")
    return d.withColumn(out, total).drop("__incl", "__within", "__carry", "__is_last", _B)
