"""Session helpers: a UTC session for local runs and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "fleetstream",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Timestamps are handled in UTC throughout, AQE re-plans joins and
    shuffle partition counts at runtime, and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_work_root(spark: SparkSession, default: str) -> str:
    """Use ``default`` as the work root only when the session names none
    (for local runs and tests); a configured shared folder always wins."""
    if not (spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()):
        spark.conf.set(CHECKPOINT_CONF, default)
    return work_root(spark)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, checkpoints and stream state below it, so it
    must be storage every executor can reach. The setting is read from the
    session; when it is unset, jobs that need it fail. The RDD checkpoint
    directory is aligned with it so that ``DataFrame.checkpoint`` writes
    there as well.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at shared storage reachable from every executor")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the work root for one run of a job."""
    return f"{work_root(spark)}/fleetstream/{name}/{uuid.uuid4().hex}"
