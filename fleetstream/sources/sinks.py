"""Writers: plain tables, idempotent per-batch folders, and upsert tables
on plain Parquet.

Upsert table. Parquet has no in-place update, so a keyed table is kept as
a log: every batch of rows is written to its own ``batch_id=N`` folder
(overwritten if the same batch runs again, so a replay changes nothing),
and reading the table keeps the top-ranked row per key. A base snapshot can
sit beside the batches. :func:`read_upserted` is the read side; compaction
folds the batches into a new base.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path``."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` and return the stored rows, read back with the same
    schema (lineage is cut at the write)."""
    spark = df.sparkSession
    schema = df.schema
    write_table(df, path, partition_by)
    out = spark.read.schema(_with_partitions(schema, partition_by)).parquet(path)
    return out.select(*[c.name for c in schema.fields])


def append_new(df: DataFrame, path: str, key: Sequence[str],
               adapt: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` (nulls are equal) the table at
    ``path`` doesn't hold yet, and return the whole table. Stored rows never
    change, so a reader can follow the table from where it stopped.
    ``adapt`` can fit the new rows to the stored ones before they are added."""
    spark, schema = df.sparkSession, df.schema
    if path_exists(spark, path):
        table = spark.read.schema(schema).parquet(path)
        stored = table.select(*[F.col(k).alias(f"__stored_{k}") for k in key])
        same = [F.col(k).eqNullSafe(F.col(f"__stored_{k}")) for k in key]
        df = df.join(stored, same, "left_anti")
        if adapt:
            df = adapt(df, table).select(*schema.names)
    df.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` once as Parquet below the work root and return it read
    back.

    Used where a job reads one expensive intermediate (typically the
    decoded topic) in several branches: Spark would otherwise recompute it
    per branch, since branches that need different columns cannot share a
    shuffle. The stored copy is columnar, so each branch reads only its
    columns and filters still reach the scan."""
    from fleetstream.session import new_work_dir
    return write_and_read(df, new_work_dir(df.sparkSession, f"stage/{name}"))


def _with_partitions(schema: T.StructType, partition_by: Sequence[str]) -> T.StructType:
    data = [f for f in schema.fields if f.name not in partition_by]
    parts = [f for f in schema.fields if f.name in partition_by]
    return T.StructType(data + parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int,
                partition_by: Sequence[str] = ()) -> str:
    """Write one batch to its own folder, replacing an earlier attempt of
    the same batch: running a batch id twice leaves the same rows."""
    return write_table(df, batch_path(root, batch_id), partition_by, mode="overwrite")


def _folds(spark: SparkSession, root: str) -> list[int]:
    """Last batches of the finished folds of a log."""
    if not path_exists(spark, f"{root}/folded"):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/folded")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    return sorted(int(n.removeprefix("upto=")) for n in names if path_exists(spark, f"{root}/folded/{n}/_SUCCESS"))


def read_log(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of a folded log: its last fold (of those that end before batch ``before``) and the batches since."""
    folds = [n for n in _folds(spark, root) if before is None or n < before]
    if not path_exists(spark, f"{root}/log"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(f"{root}/log")
    if not folds:
        return rows.drop("batch_id")
    folded = spark.read.schema(schema).parquet(f"{root}/folded/upto={folds[-1]}")
    return folded.unionByName(rows.where(F.col("batch_id") > folds[-1]).drop("batch_id"))


def write_log(df: DataFrame, root: str, batch_id: int, fold: Callable[[DataFrame], DataFrame], every: int = 20) -> None:
    """Add a batch to a log that is read through ``fold``, such as the last row per key.

    Every so many batches all rows so far are folded into a table of their own, so reading the log never
    takes longer than the state and a few batches. A batch that runs again replaces its rows and finds its fold done."""
    spark, batch_id = df.sparkSession, int(batch_id)
    write_batch(df, f"{root}/log", batch_id)
    if (batch_id + 1) % every == 0 and batch_id not in _folds(spark, root):
        rows = read_log(spark, root, df.schema, before=batch_id)
        write_table(fold(rows), f"{root}/folded/upto={batch_id}")


def read_upserted(rows: DataFrame, key: Sequence[str], order: Column,
                  deleted: Column | None = None) -> DataFrame:
    """The table state of an upsert log: per key (nulls are one key) the row
    with the greatest ``order``; rows matching ``deleted`` are tombstones and
    hide their key. Aggregated partially per task, so hot keys are cheap."""
    cols = [c for c in rows.columns if c not in key]
    top = (rows.groupBy(*key).agg(F.max_by(F.struct(*cols), order).alias("__r"))
           .select(*key, *[F.col(f"__r.{c}").alias(c) for c in cols]))
    if deleted is not None:
        top = top.where(~F.coalesce(deleted, F.lit(False)))
    return top
