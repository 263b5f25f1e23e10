"""Exact deduplication in two passes over a Bloom filter.

The first pass counts how often each position of a fixed-size filter is hit
and keeps the positions hit more than once, as bitmaps. In the second pass a
row whose positions are not all among them is certainly unique and passes
straight through; only the rest are shuffled and grouped. The filter never
misses a copy; a full filter only lets more rows into the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.stages import stored

#: positions of the filter; its bitmaps take at most 2 ** FILTER_BITS / 8 bytes (16 MB)
FILTER_BITS = 27
#: positions per row
PROBES = 2


def _position(digest: str, probe: int) -> Column:
    """Position 1 .. 2 ** FILTER_BITS of a hex digest, a new one for each probe."""
    part = F.conv(F.substring(digest, 1 + 8 * probe, 8), 16, 10).cast("long")
    return F.shiftrightunsigned(part, 32 - FILTER_BITS) + 1


def repeated_positions(rows: DataFrame, digest: str) -> DataFrame:
    """Bitmaps (``bucket``, ``bits``) of the positions hit more than once."""
    hits = rows.select(F.explode(F.array(*[_position(digest, k) for k in range(PROBES)])).alias("at"))
    return (hits.groupBy("at").count().where("count > 1")
            .groupBy(F.bitmap_bucket_number("at").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")))


def _is_set(bits: Column, at: Column) -> Column:
    bit = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substring(bits, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(byte, F.lit(0)).bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0


def possibly_repeated(rows: DataFrame, digest: str) -> DataFrame:
    """Add boolean ``possible``: false only for rows whose digest is unique."""
    bitmaps = stored(repeated_positions(rows, digest), "repeated_positions")
    possible = F.lit(True)
    for k in range(PROBES):
        # bounded by FILTER_BITS whatever the input
        probe = F.broadcast(bitmaps.select(F.col("bucket").alias(f"_bucket{k}"), F.col("bits").alias(f"_bits{k}")))
        rows = rows.join(probe, F.bitmap_bucket_number(_position(digest, k)) == F.col(f"_bucket{k}"), "left")
        possible = possible & _is_set(F.col(f"_bits{k}"), _position(digest, k))
    return rows.withColumn("possible", possible).drop(
        *[f"_{part}{k}" for k in range(PROBES) for part in ("bucket", "bits")])


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical; null counts as empty. Of equal
    texts the row with the largest id stays (a null id is smaller than any
    other; of rows that repeat the same id and text one stays). An empty table
    gives no rows; other columns are ignored."""
    digests = stored(docs.select(
        F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
        F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256).alias("text_sha256")), "text_digests")
    rows = possibly_repeated(digests, "text_sha256")
    unique = rows.where(~F.col("possible")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    candidates = stored(rows.where("possible").drop("possible"), "repeat_candidates")
    # written before it is joined, so that Spark can split a group that holds many of the rows
    groups = stored(candidates.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")), "repeat_groups")
    grouped = candidates.join(groups, "text_sha256").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")
    return unique.unionByName(grouped)


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that :func:`exact_groups` keeps, with all their columns.

    Documents that the filter knows to be unique stay where they are; only the texts of the others can be shuffled."""
    gone = stored(exact_groups(docs, doc_id, text).where("not kept"), "exact_copies")
    digest = F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)
    rows = possibly_repeated(docs.select(F.struct(*docs.columns).alias("_doc"), digest.alias("_digest")), "_digest")
    unique, docs = (rows.where(c).select("_doc.*", "_digest") for c in (~F.col("possible"), F.col("possible")))

    def listed(which: DataFrame) -> Column:
        return docs[doc_id].eqNullSafe(which["doc_id"]) & (docs["_digest"] == which["text_sha256"])

    others = gone.where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
    same_row = gone.where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    left = docs.join(others, listed(others), "left_anti")
    if not same_row.isEmpty():
        # rows that repeat both id and text can't be told apart by a join
        once = docs.join(same_row, listed(same_row), "left_semi").dropDuplicates([doc_id, text])
        left = left.join(same_row, listed(same_row), "left_anti").unionByName(once)
    return unique.unionByName(left).drop("_digest")
