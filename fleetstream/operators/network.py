"""Connected components, and the stop network they are found in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.session import work_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour
    (or itself)."""
    d = _both_ways(edges)
    m = d.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (d.where(F.col("b") > F.col("a")).join(m, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    d = _both_ways(edges).where(F.col("b") <= F.col("a"))
    m = d.groupBy("a").agg(F.min("b").alias("m"))
    nbrs = d.join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    selves = m.select("a", F.col("m").alias("b"))
    return nbrs.unionByName(selves)


def _canon(edges: DataFrame) -> DataFrame:
    """Undirected edges as (larger, smaller) pairs without loops or repeats."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or none, and no such
    neighbour has a smaller one itself."""
    twice = edges.groupBy("a").count().where("count > 1").select("a")
    chained = edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi").select("a")
    return twice.unionByName(chained).isEmpty()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of the undirected ``links``: the
    component is named by its least node.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    shrink every component into a star around its least node in a
    logarithmic number of rounds. Each round is a few aggregations and joins
    over the edge list, checkpointed to the shared folder so the plan stays
    flat; the loop ends when only stars are left.
    """
    work_root(links.sparkSession)
    e = (links.select(F.col(a).alias("a"), F.col(b).alias("b"))
         .where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    edges = _canon(e).checkpoint(eager=True)
    while not _is_stars(edges):
        edges = _canon(_small_star(_canon(_large_star(edges)))).checkpoint(eager=True)
    # every other node now points straight at its component's least node
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    loops = e.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component")).distinct()
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
    return found.unionByName(loops.join(found, "node", "left_anti"))


def stop_graph_components(segments: DataFrame) -> DataFrame:
    """Connected components of the undirected stop graph whose edges are the
    (from_stop, to_stop) pairs of ``segments``. The component id is the least
    stop id (binary order); ``size`` counts its stops.
    """
    label = connected_components(segments, "from_stop", "to_stop").withColumnRenamed("node", "stop")
    sizes = label.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return label.join(sizes, "component").select("stop", "component", "size")
