"""Vehicle state: the latest report per vehicle and the changes that lead
to it.

Ordering. A report ranks by ``(timestamp, partition, offset, pos)``; rows of
a stored snapshot rank below every feed report. The winner per vehicle is
found with ``max_by`` over that order, which Spark aggregates partially in
every task before the shuffle: a vehicle sending a large share of all
reports adds one row per task to the shuffle, not all its rows, and the
result does not depend on row order or on how rows are split into batches.
Topic copies (same partition and offset) are identical, so they cannot
change a maximum; the state operators therefore skip the dedup shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream import schemas
from fleetstream.functions import scan
from fleetstream.operators.windows import instant

STATE_COLUMNS = [f.name for f in schemas.VEHICLE_STATE]
_PAYLOAD = [c for c in STATE_COLUMNS if c != "_id"]
FEED_ORDER = ["timestamp", "partition", "offset", "pos"]


def _order(rank: str | None = None) -> F.Column:
    cols = ([rank] if rank else []) + FEED_ORDER
    return F.struct(*[F.col(c) for c in cols])


def latest_vehicles(reports: DataFrame) -> DataFrame:
    """The whole last report of every vehicle (tombstones can win)."""
    cols = [c for c in schemas.VEHICLE_EVENT_COLUMNS if c != "_id"]
    r = reports.where(F.col("_id").isNotNull())
    return (r.groupBy("_id").agg(F.max_by(F.struct(*cols), _order()).alias("r"))
            .select("_id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def live_vehicles(latest: DataFrame) -> DataFrame:
    """Vehicles whose last report is not a removal."""
    return latest.where(F.col("event") != "remove")


def candidates(snapshot: DataFrame, reports: DataFrame) -> DataFrame:
    """Snapshot rows (``_rank`` 0) and feed reports with an id (``_rank`` 1)
    in the state columns plus the feed position."""
    snap = snapshot.select(*STATE_COLUMNS, F.lit(0).alias("_rank"),
                           F.lit(None).cast("int").alias("partition"),
                           F.lit(None).cast("long").alias("offset"),
                           F.lit(None).cast("int").alias("pos"))
    feed = (reports.where(F.col("_id").isNotNull())
            .select(*STATE_COLUMNS, F.lit(1).alias("_rank"), "partition", "offset", "pos"))
    return snap.unionByName(feed)


def winners(cands: DataFrame) -> DataFrame:
    """Top-ranked candidate per vehicle, tombstones included, with
    ``from_snapshot`` telling where the row came from."""
    keep = _PAYLOAD + ["_rank", "partition", "offset", "pos"]
    return (cands.groupBy("_id")
            .agg(F.max_by(F.struct(*keep), _order("_rank")).alias("w"))
            .select("_id", *[F.col(f"w.{c}").alias(c) for c in keep])
            .withColumn("from_snapshot", F.col("_rank") == 0)
            .drop("_rank"))


def snapshot_plus_changes(snapshot: DataFrame, reports: DataFrame) -> DataFrame:
    """Vehicles in service: the stored state with every later feed report
    applied by id; removals delete, a later report revives."""
    return winners(candidates(snapshot, reports)).where(F.col("event") != "remove")


def state_as_of(snapshot: DataFrame, reports: DataFrame, as_of) -> DataFrame:
    """Vehicles in service as they stood at ``as_of``: only feed reports
    with a record time at or before it take part. The filter is on a stored
    column, so it reaches the Parquet scan of the topic."""
    return snapshot_plus_changes(snapshot, reports.where(F.col("timestamp") <= instant(as_of)))


def state_compaction(snapshot: DataFrame, reports: DataFrame) -> DataFrame:
    """A new snapshot: one row per vehicle whatever wins; a winning removal
    stays as a tombstone carrying only id, time, event and type, so replays
    of older reports cannot revive the vehicle."""
    w = winners(candidates(snapshot, reports))
    tomb = F.col("event") == "remove"
    keep = {"_id", "timestamp", "event", "type"}
    return w.select(*[F.col(c) if c in keep else F.when(~tomb, F.col(c)).alias(c)
                      for c in STATE_COLUMNS])


def stale_vehicles(state: DataFrame, as_of, max_age_s: int = 600) -> DataFrame:
    """Vehicles in service whose last report is older than ``max_age_s``
    before ``as_of``; ``age_s`` in whole seconds, rounded down."""
    t = instant(as_of)
    age_us = F.unix_micros(t) - F.unix_micros("timestamp")
    return (state.where(F.col("timestamp") < t - F.expr(f"INTERVAL {int(max_age_s)} SECONDS"))
            .select("_id", "timestamp", F.floor(age_us / F.lit(1_000_000)).cast("long").alias("age_s"),
                    "from_snapshot", "route", "current_status"))


def dropped_adds(snapshot: DataFrame, reports: DataFrame) -> DataFrame:
    """What ignoring ``add`` events costs: per vehicle with add reports, their
    number and last time, when the row that the map shows was reported, and
    whether the last add would replace that row if it acted as an update.

    ``reports`` are decoded with ``add`` among the event kinds and hold every
    record once. One aggregation per vehicle, partial in every task."""
    rows = candidates(snapshot, reports)
    added = (F.col("_rank") == 1) & (F.col("event") == "add")
    order = _order("_rank")
    per_vehicle = rows.groupBy("_id").agg(
        F.count(F.when(added, 1)).alias("adds"),
        F.max(F.when(added, order)).alias("add"),
        F.max(F.when(~added, order)).alias("shown"),
        F.max_by(F.struct("event", "timestamp"), F.when(~added, order)).alias("top"))
    return per_vehicle.where("adds > 0").select(
        "_id", "adds", F.col("add.timestamp").alias("last_add_at"),
        F.when(F.col("top.event") != "remove", F.col("top.timestamp")).alias("shown_at"),
        (F.col("shown").isNull() | (F.col("add") > F.col("shown"))).alias("changes_map"))


def zombie_vehicles(reports: DataFrame) -> DataFrame:
    """Vehicles the as-coded job would still show although the feed removed
    them. Its state is the last non-removal report of each vehicle (it
    never applied removals); ours is the last report of any kind. One
    aggregation computes both."""
    r = reports.where(F.col("_id").isNotNull())
    order = _order()
    not_removed = F.when(F.col("event") != "remove", order)
    return (r.groupBy("_id")
            .agg(F.max_by(F.struct("event", "timestamp"), order).alias("last"),
                 F.max_by(F.col("current_status"), not_removed).alias("last_status"),
                 F.max(not_removed).alias("as_coded"))
            .where(F.col("as_coded").isNotNull() & (F.col("last.event") == "remove"))
            .select("_id", F.col("last.timestamp").alias("removed_at"), "last_status"))


def _ranked_bucket(bucket_seconds: int) -> F.Column:
    """Scan bucket for snapshot-then-feed candidates: snapshot rows (rank 0)
    come first whatever their time, so they get a bucket of their own."""
    return (F.when(F.col("_rank") == 0, F.lit(-(1 << 62)))
             .otherwise(scan.time_bucket(F.col("timestamp"), bucket_seconds)))


def vehicle_change_feed(snapshot: DataFrame, events: DataFrame,
                        bucket_seconds: int = 60) -> DataFrame:
    """Every insert, replace and delete applied to the vehicle table.

    The state starts as the snapshot's non-tombstone rows. Feed reports are
    applied per vehicle in feed order: a report for an absent vehicle is an
    insert, for a present one a replace; a removal of a present vehicle is a
    delete and one of an absent vehicle does nothing. ``events`` must be
    free of topic copies.

    Presence before a report is the kind of the row before it, the
    vehicle's snapshot row ranking first, found with a bucketed scan: a hot
    vehicle spreads over tasks and nothing is shuffled by vehicle alone.
    """
    cols = ["_id", *FEED_ORDER, "event", "current_status", "latitude", "longitude"]
    snap = snapshot.select("_id", "timestamp", "event", F.lit(0).alias("_rank"),
                           F.lit(None).cast("int").alias("partition"),
                           F.lit(None).cast("long").alias("offset"), F.lit(None).cast("int").alias("pos"),
                           F.lit(None).cast("string").alias("current_status"),
                           F.lit(None).cast("double").alias("latitude"),
                           F.lit(None).cast("double").alias("longitude"))
    feed = events.where(F.col("_id").isNotNull()).select(*cols, F.lit(1).alias("_rank"))
    rows = snap.unionByName(feed)
    rows = scan.previous_row(rows, ["_id"], ["_rank", *FEED_ORDER], ["event"],
                             _ranked_bucket(bucket_seconds), out="prev")
    rows = rows.where(F.col("_rank") == 1)
    before = F.coalesce(F.col("prev.event") != "remove", F.lit(False))
    op = (F.when(F.col("event") == "remove", F.when(before, F.lit("delete")))
           .otherwise(F.when(before, F.lit("replace")).otherwise(F.lit("insert"))))
    changes = rows.withColumn("op", op).where(F.col("op").isNotNull()).withColumn("__one", F.lit(1))
    changes = scan.running_total(changes, ["_id"], FEED_ORDER, "__one",
                                 scan.time_bucket(F.col("timestamp"), bucket_seconds), "change_no")
    is_del = F.col("op") == "delete"
    return changes.select(
        "_id", F.col("change_no").cast("long").alias("change_no"), "op", "timestamp",
        "partition", "offset", "pos",
        F.when(~is_del, F.col("current_status")).alias("current_status"),
        F.when(~is_del, F.col("latitude")).alias("latitude"),
        F.when(~is_del, F.col("longitude")).alias("longitude"))


def number_after(new: DataFrame, stored: DataFrame, bucket_width: int = 4096) -> DataFrame:
    """Number changes found later after those that a vehicle's stored feed already holds.

    A late report belongs between stored changes, whose numbers are given out; its place in the
    vehicle's history stays readable from the record time and position."""
    last = stored.groupBy("_id").agg(F.max("change_no").alias("__last"))
    rows = scan.running_total(new.withColumn("__one", F.lit(1)), ["_id"], ["change_no"], "__one",
                              scan.number_bucket(F.col("change_no"), bucket_width), "__no")
    return rows.join(last, "_id", "left").withColumn(
        "change_no", (F.col("__no") + F.coalesce("__last", F.lit(0))).cast("long"))


def apply_changes(initial: DataFrame, changes: DataFrame) -> DataFrame:
    """Replay a change feed onto an initial state: the last change per
    vehicle decides; a delete removes it. Vehicles without changes keep
    their initial row. Returns ``_id, current_status, latitude, longitude``."""
    last = (changes.groupBy("_id")
            .agg(F.max_by(F.struct("op", "current_status", "latitude", "longitude"),
                          F.col("change_no")).alias("c")))
    init = initial.select("_id", "current_status", "latitude", "longitude")
    joined = init.join(last, "_id", "full_outer")
    return (joined.where(F.col("c").isNull() | (F.col("c.op") != "delete"))
            .select("_id",
                    F.when(F.col("c").isNull(), init["current_status"]).otherwise(F.col("c.current_status")).alias("current_status"),
                    F.when(F.col("c").isNull(), init["latitude"]).otherwise(F.col("c.latitude")).alias("latitude"),
                    F.when(F.col("c").isNull(), init["longitude"]).otherwise(F.col("c.longitude")).alias("longitude")))



def reset_survivors(snapshot: DataFrame, events: DataFrame, resets: DataFrame,
                    bucket_seconds: int = 1) -> DataFrame:
    """For every snapshot (reset) record, the vehicles in service just before
    it that it does not list.

    A record's place in the feed is ``rec = (timestamp, partition, offset)``.
    For each vehicle, consecutive reports a, b (snapshot rows first) form an
    interval; the vehicle survives exactly the resets with
    ``rec(a) < rec(R) < rec(b)`` when a is not a removal (a reset listing the
    vehicle is b's own record). Resets are numbered along the feed by one
    prefix count, so each interval's survivors are a range of reset numbers:
    exploding that range yields only result rows, never candidate pairs.

    ``events`` must be free of topic copies; ``resets`` holds one row per
    reset record (partition, offset, timestamp).
    """
    rec = ["timestamp", "partition", "offset"]
    feed = events.where(F.col("_id").isNotNull())
    report_recs = feed.select(*rec).distinct()
    # kind 0: "resets before this record", 1: a reset, 2: "resets up to it".
    points = (report_recs.withColumn("kind", F.lit(0))
              .unionByName(resets.select(*rec).withColumn("kind", F.lit(1)))
              .unionByName(report_recs.withColumn("kind", F.lit(2)))
              .withColumn("__g", F.lit(0))
              .withColumn("__r", (F.col("kind") == 1).cast("long")))
    bucket = F.struct(scan.time_bucket(F.col("timestamp"), bucket_seconds).alias("t"),
                      F.col("partition").alias("p"))
    counted = scan.running_total(points, ["__g"], rec + ["kind"], "__r", bucket, "n")
    numbered = counted.select(*rec, "kind", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    reset_no = numbered.where("kind = 1").select("partition", "offset", F.col("timestamp").alias("reset_at"),
                                                 F.col("n").alias("reset_no"))
    below = numbered.where("kind = 0").select(*rec, F.col("n").alias("resets_before"))
    upto = numbered.where("kind = 2").select(*rec, F.col("n").alias("resets_upto"))
    total = resets.agg(F.count(F.lit(1)).alias("total"))

    cands = (snapshot.select("_id", "timestamp", "event", F.lit(0).alias("_rank"),
                             F.lit(None).cast("int").alias("partition"),
                             F.lit(None).cast("long").alias("offset"), F.lit(None).cast("int").alias("pos"))
             .unionByName(feed.select("_id", "timestamp", "event", F.lit(1).alias("_rank"),
                                      "partition", "offset", "pos")))
    order = ["_rank", *FEED_ORDER]
    cands = scan.next_row(cands, ["_id"], order, ["_rank", *rec], _ranked_bucket(60), out="nxt")
    starts = cands.where(F.col("event") != "remove")
    # resets numbered at or before a, and before b
    starts = starts.join(upto, rec, "left")
    nb = F.col("nxt")
    starts = (starts.withColumn("__bt", nb["timestamp"]).withColumn("__bp", nb["partition"])
              .withColumn("__bo", nb["offset"]))
    below_b = below.select(F.col("timestamp").alias("__bt"), F.col("partition").alias("__bp"),
                           F.col("offset").alias("__bo"), "resets_before")
    starts = starts.join(below_b, ["__bt", "__bp", "__bo"], "left")
    # The total is a single-row aggregate: broadcast it on a constant key.
    starts = (starts.withColumn("__k", F.lit(1))
              .join(F.broadcast(total.withColumn("__k", F.lit(1))), "__k"))
    lo = F.when(F.col("_rank") == 0, F.lit(0)).otherwise(F.col("resets_upto"))
    hi = F.when(nb.isNull(), F.col("total")).otherwise(F.col("resets_before"))
    spans = (starts.select("_id", F.col("timestamp").alias("last_seen"), lo.alias("lo"), hi.alias("hi"))
             .where(F.col("hi") > F.col("lo")))
    hits = spans.select("_id", "last_seen",
                        F.explode(F.sequence(F.col("lo") + 1, F.col("hi"))).alias("reset_no"))
    return (hits.join(reset_no, "reset_no")
            .select("partition", "offset", "reset_at", "_id", "last_seen"))
