"""Models learned from the feed with Spark ML (distributed training).

Held-out rows are chosen by a hash of a key (vehicle or trip), so splits
are deterministic and no vehicle's rows leak between training and test.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import scan
from fleetstream.functions.geo import haversine_m
from fleetstream.operators import movement
from fleetstream.session import work_root

STATUSES = ["STOPPED_AT", "IN_TRANSIT_TO", "INCOMING_AT"]
ORDER = movement.ORDER


def held_out(key: F.Column, folds: int = 5) -> F.Column:
    """True for about one row in ``folds``, chosen by a hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(folds)) == 0


def _valid_positions(events: DataFrame) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    return events.where((F.col("event") != "remove") & lat.isNotNull() & lon.isNotNull()
                        & ~((lat == 0) & (lon == 0)) & lat.between(-90, 90) & lon.between(-180, 180))


def position_hotspot_clusters(events: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster report positions into ``k`` hotspots with k-means (k-means||
    initialisation, Lloyd iterations run as Spark jobs).

    Positions are projected to an equal-distance plane around the feed's
    mean latitude, so clusters are round on the ground. One row per
    cluster: centre, reports and distinct vehicles."""
    work_root(events.sparkSession)
    # Training iterates over its input many times: checkpoint the features
    # once instead of decoding the topic on every pass.
    pts = _valid_positions(events).select("_id", "latitude", "longitude").checkpoint(eager=True)
    mean_lat = pts.agg(F.avg("latitude")).first()[0] or 0.0
    kx = math.cos(math.radians(mean_lat))
    feats = pts.withColumn("x", F.col("longitude") * F.lit(kx)).withColumn("y", F.col("latitude"))
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    assigned = model.transform(vec).select("_id", "cluster", "latitude", "longitude")
    per_vehicle = assigned.groupBy("cluster", "_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("latitude").alias("slat"), F.sum("longitude").alias("slon"))
    return (per_vehicle.groupBy("cluster")
            .agg(F.sum("n").cast("long").alias("reports"), F.count("_id").cast("long").alias("vehicles"),
                 (F.sum("slat") / F.sum("n")).alias("center_latitude"),
                 (F.sum("slon") / F.sum("n")).alias("center_longitude"))
            .select(F.col("cluster").cast("int"), "center_latitude", "center_longitude",
                    "reports", "vehicles"))


def motion_features(events: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per report: speed, bearing and the change from the vehicle's previous
    report (distance, time, implied speed, bearing change)."""
    r = _valid_positions(events).where(F.col("_id").isNotNull()).select(
        "_id", *ORDER, "current_status", "speed", "bearing", "latitude", "longitude")
    r = scan.previous_row(r, ["_id"], ORDER, ["timestamp", "latitude", "longitude", "bearing"],
                          scan.time_bucket(F.col("timestamp"), bucket_seconds), out="prev")
    dist = haversine_m(F.col("prev.latitude"), F.col("prev.longitude"), F.col("latitude"), F.col("longitude"))
    dt = (F.unix_micros("timestamp") - F.unix_micros("prev.timestamp")) / F.lit(1e6)
    turn = F.abs(((F.col("bearing") - F.col("prev.bearing") + 540) % 360) - 180)
    return r.select(
        "_id", *ORDER, "current_status",
        F.coalesce("speed", F.lit(-1.0)).alias("speed_f"),
        F.coalesce("bearing", F.lit(-1.0)).alias("bearing_f"),
        F.coalesce(dist, F.lit(-1.0)).alias("moved_m"),
        F.coalesce(dt, F.lit(-1.0)).alias("dt_s"),
        F.coalesce(F.when(dt > 0, dist / dt), F.lit(-1.0)).alias("implied_mps"),
        F.coalesce(turn, F.lit(-1.0)).alias("turn_deg"))


MOTION_INPUTS = ["speed_f", "bearing_f", "moved_m", "dt_s", "implied_mps", "turn_deg"]


def status_from_motion_classifier(events: DataFrame, trees: int = 40, seed: int = 7) -> DataFrame:
    """Train a random forest to predict a report's status from motion, with
    the reported status as label, holding out one vehicle in five.

    Returns per status on the held-out reports: reports, correctly
    predicted, recall and precision, plus an ``ALL`` row with accuracy."""
    data = motion_features(events).where(F.col("current_status").isin(*STATUSES))
    work_root(events.sparkSession)
    data = data.withColumn("is_test", held_out(F.col("_id"))).checkpoint(eager=True)
    indexer = StringIndexer(inputCol="current_status", outputCol="label", stringOrderType="alphabetAsc")
    asm = VectorAssembler(inputCols=MOTION_INPUTS, outputCol="features")
    rf = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed, labelCol="label")
    model = Pipeline(stages=[indexer, asm, rf]).fit(data.where(~F.col("is_test")))
    labels = model.stages[0].labels
    pred = model.transform(data.where("is_test"))
    name = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    pred = pred.withColumn("predicted", name)
    actual = pred.groupBy(F.col("current_status").alias("status")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("predicted") == F.col("current_status"), 1)).alias("correct"))
    predicted = pred.groupBy(F.col("predicted").alias("status")).agg(F.count(F.lit(1)).alias("predicted"))
    per = actual.join(predicted, "status", "full_outer").fillna(0, ["reports", "correct", "predicted"])
    overall = pred.agg(F.lit("ALL").alias("status"), F.count(F.lit(1)).alias("reports"),
                       F.count(F.when(F.col("predicted") == F.col("current_status"), 1)).alias("correct"),
                       F.count(F.lit(1)).alias("predicted"))
    out = per.unionByName(overall)
    return out.select("status", F.col("reports").cast("long"), F.col("correct").cast("long"),
                      (F.col("correct") / F.col("reports")).alias("recall"),
                      (F.col("correct") / F.col("predicted")).alias("precision"))


def segment_examples(events: DataFrame) -> DataFrame:
    """Observed stop-to-stop legs of one trip with features known at
    departure: straight-line distance between the stops, route, hour of
    day, the dwell just completed; target ``travel_s``."""
    dwells = movement.stop_dwell_times(events, first_values=("latitude", "longitude"))
    d = scan.next_row(dwells, ["_id"], ["arrived_at", "stop"],
                      ["arrived_at", "stop", "trip", "latitude", "longitude"],
                      scan.time_bucket(F.col("arrived_at"), 900), out="nxt")
    seg = d.where(F.col("trip").isNotNull() & (F.col("nxt.trip") == F.col("trip"))
                  & (F.col("nxt.stop") != F.col("stop")))
    return seg.select(
        "_id", "trip", F.coalesce("route", F.lit("")).alias("route"), F.col("stop").alias("from_stop"),
        F.col("nxt.stop").alias("to_stop"), "departed_at",
        F.coalesce(haversine_m("latitude", "longitude", "nxt.latitude", "nxt.longitude"),
                   F.lit(-1.0)).alias("gap_m"),
        F.hour("departed_at").cast("double").alias("hour"), "dwell_s",
        ((F.unix_micros("nxt.arrived_at") - F.unix_micros("departed_at")) / F.lit(1e6)).alias("travel_s"))


def arrival_time_predictor(events: DataFrame, seed: int = 7) -> DataFrame:
    """Predict when a vehicle leaving a stop reaches the next stop of its
    trip: gradient-boosted trees with absolute-error loss on the observed
    legs, one trip in five held out.

    The route enters as its mean travel time over the training legs (a
    per-route aggregate joined back), so the model does not need one tree
    bin per route however many routes there are. Returns the held-out legs
    with predicted and actual arrival and the absolute error."""
    work_root(events.sparkSession)
    ex = segment_examples(events).withColumn("is_test", held_out(F.col("trip"))).checkpoint(eager=True)
    train = ex.where(~F.col("is_test"))
    overall = train.agg(F.avg("travel_s")).first()[0] or 0.0
    by_route = train.groupBy("route").agg(F.avg("travel_s").alias("route_mean_s"))
    ex = (ex.join(by_route, "route", "left")
          .withColumn("route_mean_s", F.coalesce("route_mean_s", F.lit(overall))))
    asm = VectorAssembler(inputCols=["gap_m", "hour", "dwell_s", "route_mean_s"], outputCol="features")
    gbt = GBTRegressor(labelCol="travel_s", lossType="absolute", maxDepth=3, maxIter=40,
                       minInstancesPerNode=20, seed=seed)
    model = Pipeline(stages=[asm, gbt]).fit(ex.where(~F.col("is_test")))
    pred = model.transform(ex.where("is_test"))

    def arrive(seconds: str) -> F.Column:
        return F.timestamp_micros((F.unix_micros("departed_at") + F.col(seconds) * F.lit(1e6)).cast("long"))

    return pred.select(
        "_id", "trip", "route", "from_stop", "to_stop", "departed_at",
        arrive("prediction").alias("predicted_arrival"), arrive("travel_s").alias("actual_arrival"),
        F.col("prediction").alias("predicted_travel_s"), "travel_s",
        F.abs(F.col("prediction") - F.col("travel_s")).alias("abs_error_s"))
