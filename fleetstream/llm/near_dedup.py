"""Near-duplicate detection: MinHash tables with tensored banding.

A table key needs several minhashes of a set to agree. Instead of computing
fresh minhashes for every table, two small collections of half-keys are
computed, and every pair of a half-key from each makes one table: HALF_KEYS
squared tables cost 2 * HALF_KEYS half-keys.

Finding the links of a table bucket must not emit all its pairs, for a bucket
may hold thousands of copies. So each document is first compared with one
document it shares buckets with, its leader, which joins copies into
components. While a large bucket still holds several, its documents are compared
with another leader. What is left is dealt into parts of bounded size, and every
two parts of a bucket are compared apart from all others, which names the groups of
documents that may have more links. Two groups are compared at once: the sizes of
all intersections are one matrix product, and only confirmed links leave the task. Every pair of a bucket is thereby either
compared or already connected, and every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.stages import stored
from fleetstream.llm.words import each_text, mix, shingles
from fleetstream.operators.network import connected_components

#: half-keys of each of the two collections; their pairs make 144 tables
HALF_KEYS = 12
#: minhashes that must agree in a half-key. Two sets of similarity 0.8 share no
#: table with a probability of 2 * (1 - 0.8 ** 3) ** 12 = 0.0004, at 0.9 of 1e-6.
HALF_ROWS = 3
#: one-bit minhashes; sets of similarity s differ in about SKETCH_BITS * (1 - s) / 2 of them
SKETCH_BITS = 128
#: of two sets of similarity 0.8, more bits than this differ with a probability under 1e-7
SKETCH_DIFFER = 32
#: shingles hashed at once
BLOCK = 512
#: rows of a bucket that are held at once; larger buckets are compared part by part
PART_ROWS = 2048
#: least share of comparisons with a new leader that must find a link for another one to be tried
LEADER_GAIN = 0.1
#: documents of a group, which are compared at once, and shingles in one matrix product
BLOCK_SETS = 128
BLOCK_COLUMNS = 8192

_rng = np.random.default_rng(11)
_HASHES = 2 * HALF_KEYS * HALF_ROWS
_FACTORS = _rng.integers(1, 2**63, (_HASHES + SKETCH_BITS, 1), dtype=np.uint64) | np.uint64(1)
_SET_FIELDS = "n_shingles long, set_a long, set_b long, sketch_a long, sketch_b long, half_keys binary"


def minhashes(members: np.ndarray) -> np.ndarray:
    """For each hash function, the least value over a set's members."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(members), BLOCK):
        values = members[None, k:k + BLOCK] * _FACTORS
        np.minimum(least, values.min(axis=1), out=least)
    return mix(least)


def describe(text_words: np.ndarray, shingle_words: int) -> tuple:
    """A text's set: size, 128-bit identity, sketch, and half-keys."""
    members = shingles(text_words, shingle_words)
    if not len(members):
        return 0, 0, 0, 0, 0, b""
    m = minhashes(members)
    halves = m[:_HASHES].reshape(2 * HALF_KEYS, HALF_ROWS)
    keys = np.arange(2 * HALF_KEYS, dtype=np.uint64)
    for k in range(HALF_ROWS):
        keys = mix(keys * np.uint64(3) + halves[:, k])
    sketch = np.packbits((m[_HASHES:] & np.uint64(1)).astype(bool)).view(np.int64)
    identity = np.array([mix(members).sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(members + np.uint64(1)))])
    return len(members), *identity.view(np.int64).tolist(), *sketch.tolist(), keys.tobytes()


def _described(docs: DataFrame, shingle_words: int) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [f.split()[0] for f in _SET_FIELDS.split(", ")]
        for pdf in batches:
            found = pd.DataFrame([describe(w, shingle_words) for w in each_text(pdf["text"])], columns=columns)
            found.insert(0, "doc_id", pdf["doc_id"].to_numpy())
            yield found

    return docs.mapInPandas(rows, f"doc_id long, {_SET_FIELDS}")


def _table_rows(sets: DataFrame) -> DataFrame:
    """``key, node`` for every table of every set."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = np.arange(HALF_KEYS**2, dtype=np.uint64).reshape(HALF_KEYS, HALF_KEYS)
        for pdf in batches:
            if len(pdf):
                halves = np.frombuffer(b"".join(pdf["half_keys"]), np.uint64).reshape(-1, 2, HALF_KEYS)
                keys = mix(halves[:, 0, :, None] * np.uint64(5) + halves[:, 1, None, :] + tables)
                yield pd.DataFrame({"key": keys.ravel().view(np.int64),
                                    "node": np.repeat(pdf["node"].to_numpy(), HALF_KEYS**2)})

    return sets.select("node", "half_keys").mapInPandas(rows, "key long, node long")


def _shared_buckets(table_rows: DataFrame) -> DataFrame:
    """``key, node, leader`` of buckets with several nodes; the leader is the least
    node. Sorted buckets are read as a stream, so none is held as a whole."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # key, leader, whether the leader is still alone
        for pdf in batches:
            if not len(pdf):
                continue
            key, node = pdf["key"].to_numpy(), pdf["node"].to_numpy()
            new = np.append(True if last is None else key[0] != last[0], key[1:] != key[:-1])
            at = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            leader = np.where(at >= 0, node[at], last[1] if last else 0)
            alone_before = np.append(bool(last and last[2]), new[:-1])
            second = ~new & alone_before
            last = (key[-1], leader[-1], new[-1])
            yield pd.DataFrame({"key": np.append(key[~new], key[second]),
                                "node": np.append(node[~new], leader[second]),
                                "leader": np.append(leader[~new], leader[second])})

    return (table_rows.repartition("key").sortWithinPartitions("key", "node")
            .mapInPandas(rows, "key long, node long, leader long"))


def _confirmed(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets have 100 * intersection >= percent * union."""
    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keep = []
            for x, y in zip(pdf["set_a"], pdf["set_b"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pdf.loc[np.asarray(keep, bool), ["a", "b"]]

    a = members.select(F.col("node").alias("a"), F.col("members").alias("set_a"))
    b = members.select(F.col("node").alias("b"), F.col("members").alias("set_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "set_a", "set_b").mapInPandas(test, "a long, b long")


def _member_sets(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """``node, members``: the full shingle sets of the given documents."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"node": pdf["doc_id"],
                                "members": [shingles(w, shingle_words).tobytes() for w in each_text(pdf["text"])]})

    wanted = nodes.select(F.col("node").alias("doc_id")).distinct()
    return (docs.join(wanted, "doc_id", "left_semi").mapInPandas(rows, "node long, members binary")
            .dropDuplicates(["node"]))


def _most_shared(rows: DataFrame) -> DataFrame:
    """``node, leader``: of the leaders in a node's ``rows`` the most frequent one."""
    return (rows.groupBy("node", "leader").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("node").agg(F.max_by("leader", "n").alias("leader")))


def _other_leaders(rows: DataFrame, turn: int) -> DataFrame:
    """``node, leader`` of different components that share a bucket. Each ``turn`` has
    leaders of its own, the same ones in all buckets that hold them."""
    first = rows.groupBy("key").agg(F.min_by(F.struct("node", "component"), F.xxhash64("node", F.lit(turn))).alias("first"))
    return _most_shared(rows.join(first, "key").where(F.col("component") != F.col("first.component"))
                        .select("node", F.col("first.node").alias("leader")))


def _part_pairs(rows: DataFrame) -> DataFrame:
    """Deal buckets of ``n`` rows into parts of about PART_ROWS. Each row is repeated
    for every part that its own must meet, as ``low, high`` with its own ``part``."""
    parts = F.ceil(F.col("n") / PART_ROWS)
    return (rows.withColumn("part", F.pmod(F.xxhash64("node"), parts))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other", "n"))


def _near_groups(rows: DataFrame) -> DataFrame:
    """Pairs ``g, h`` of groups with documents that share a bucket, belong to different
    components and have close sketches. ``rows`` holds ``key, n, node, component, grp``
    and the sketches; ``n`` is the number of the bucket's rows."""
    def near(pdf: pd.DataFrame) -> np.ndarray:
        """Group pairs between the two parts that the rows belong to, or in their only one."""
        part, low, high = (pdf[c].to_numpy() for c in ("part", "low", "high"))
        component, group = pdf["component"].to_numpy(), pdf["grp"].to_numpy()
        sketch = pdf[["sketch_a", "sketch_b"]].to_numpy().view(np.uint64)
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        found = [np.empty((0, 2), np.int64)]
        for k in range(0, len(left), BLOCK):
            a = left[k:k + BLOCK]
            differ = np.bitwise_count(sketch[a, None] ^ sketch[None, right]).sum(axis=2, dtype=np.uint16)
            x, y = np.nonzero((differ <= SKETCH_DIFFER) & (component[a, None] != component[None, right]))
            found.append(np.unique(np.sort(np.stack([group[a[x]], group[right[y]]], axis=1), axis=1), axis=0))
        return np.concatenate(found)

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for pdf in batches:
            pdf = pdf if held is None else pd.concat([held, pdf], ignore_index=True)
            if not len(pdf):
                continue
            key = pdf[["key", "low", "high"]].to_numpy()
            cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1)]
            held = pdf.iloc[cuts[-1]:]
            if len(cuts) > 1:
                found = np.concatenate([near(pdf.iloc[i:j]) for i, j in zip(cuts, cuts[1:])])
                yield pd.DataFrame(np.unique(found, axis=0), columns=["g", "h"])
        if held is not None:
            yield pd.DataFrame(near(held), columns=["g", "h"])

    at = ["key", "low", "high"]
    return (_part_pairs(rows).repartition(*at).sortWithinPartitions(*at)
            .mapInPandas(pairs, "g long, h long").distinct())


def intersections(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets of ``a`` with all of ``b``."""
    shared = np.intersect1d(np.concatenate(a), np.concatenate(b))
    total = np.zeros((len(a), len(b)), np.float32)
    places = [[np.searchsorted(shared, s[np.isin(s, shared, assume_unique=True)]) for s in side] for side in (a, b)]
    for k in range(0, len(shared), BLOCK_COLUMNS):
        sides = []
        for side in places:
            m = np.zeros((len(side), min(BLOCK_COLUMNS, len(shared) - k)), np.float32)
            for row, at in zip(m, side):
                row[at[np.searchsorted(at, k):np.searchsorted(at, k + BLOCK_COLUMNS)] - k] = 1
            sides.append(m)
        total += sides[0] @ sides[1].T
    return total


def new_joins(pairs: np.ndarray, roots: dict[int, int]) -> np.ndarray:
    """Whether each pair of components joins two that ``roots``, which maps a component to
    one that it is joined with, doesn't connect yet. The pairs are added to ``roots``."""
    def root(c: int) -> int:
        while (up := roots.get(c, c)) != c:
            roots[c] = roots.get(up, up)
            c = up
        return c

    joins = np.zeros(len(pairs), bool)
    for k, (a, b) in enumerate(pairs.tolist()):
        a, b = root(a), root(b)
        if a != b:
            roots[max(a, b)] = min(a, b)
            joins[k] = True
    return joins


def _links_between(groups: DataFrame, placed: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``a, b`` that join all linked components in the pairs of groups.
    ``placed`` holds ``node, component, grp``. Every two documents are compared, but a task
    returns fewer links than it sees components, however many of these are linked."""
    blocks = stored(placed.join(members, "node").groupBy("grp").agg(
        F.collect_list(F.struct("node", "component", "members")).alias("docs")), "set_blocks")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        roots = {}
        for pdf in batches:
            for a, b in zip(pdf["docs_a"], pdf["docs_b"]):
                sets = [[np.frombuffer(d["members"], np.uint64) for d in side] for side in (a, b)]
                n = [np.array([len(s) for s in side]) for side in sets]
                node, component = ([np.array([d[f] for d in side]) for side in (a, b)] for f in ("node", "component"))
                both = intersections(*sets)
                x, y = np.nonzero((100 * both >= percent * (n[0][:, None] + n[1][None, :] - both))
                                  & (component[0][:, None] != component[1][None, :]))
                # one link joins two components; more of them add nothing, nor do links that close a circle
                pairs, one = np.unique(np.stack([component[0][x], component[1][y]]), axis=1, return_index=True)
                one = one[new_joins(pairs.T, roots)]
                yield pd.DataFrame({"a": node[0][x[one]], "b": node[1][y[one]]})

    left = blocks.select(F.col("grp").alias("g"), F.col("docs").alias("docs_a"))
    right = blocks.select(F.col("grp").alias("h"), F.col("docs").alias("docs_b"))
    return groups.join(left, "g").join(right, "h").select("docs_a", "docs_b").mapInPandas(compare, "a long, b long")


def components(docs: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``node, component`` of the distinct sets that have a link."""
    buckets = stored(_shared_buckets(_table_rows(sets)), "minhash_buckets")
    members = stored(_member_sets(docs, buckets, shingle_words), "shingle_sets")
    leaders = stored(_most_shared(buckets.where("node <> leader")), "leaders")
    links = stored(_confirmed(leaders.select(F.col("node").alias("a"), F.col("leader").alias("b")), members, percent),
                   "leader_links")
    led = members.select("node").join(leaders, "node", "left").select("node", F.coalesce("leader", "node").alias("leader"))
    sizes = led.groupBy("leader").agg(F.count(F.lit(1)).alias("n"))
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK_SETS))
    groups_of = stored(led.join(sizes, "leader").select("node", F.xxhash64("leader", part).alias("grp")), "set_groups")
    turn, gains = 0, True
    while True:
        joined = connected_components(links, "a", "b")
        placed = stored(groups_of.join(joined, "node", "left").select(
            "node", F.coalesce("component", "node").alias("component"), "grp"), "placed_sets")
        rows = buckets.select("key", "node").join(placed, "node")
        mixed = stored(rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                               F.count(F.lit(1)).alias("n")).where("low <> high").select("key", "n"),
                       "mixed_buckets")
        large = mixed.where(F.col("n") > PART_ROWS)
        if not gains or large.isEmpty():
            break
        turn += 1
        tried = stored(_other_leaders(rows.join(large, "key"), turn), "other_leaders")
        found = stored(_confirmed(tried.select(F.col("node").alias("a"), F.col("leader").alias("b")), members, percent),
                       "other_leader_links")
        gains = found.count() >= LEADER_GAIN * tried.count()
        links = links.unionByName(found)
    rows = rows.join(sets.select("node", "sketch_a", "sketch_b"), "node").join(mixed, "key")
    groups = stored(_near_groups(rows), "near_groups")
    more = stored(_links_between(groups, placed, members, percent), "group_links")
    return connected_components(links.unionByName(more), "a", "b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when the sets of their ``shingle_words``-word shingles
    have a Jaccard similarity of at least ``percent`` / 100; ``component_id`` is
    the least id that links lead to, and the document of that id is kept. A text
    with fewer words is one shingle; a text that is null or has no word has an
    empty set, is linked with nothing and is kept. Documents without an id are
    linked with nothing, have no component and are kept. Rows that repeat an id
    have the component of that id's texts. Other columns are ignored."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = stored(_described(docs, shingle_words), "shingle_sketches")
    full = described.where("n_shingles > 0 and doc_id is not null")
    # equal sets are one node, so that exact copies meet here and not in every table
    sets = stored(full.groupBy("set_a", "set_b").agg(F.min_by(
        F.struct("doc_id", "sketch_a", "sketch_b", "half_keys"), "doc_id").alias("s"))
        .select("set_a", "set_b", F.col("s.doc_id").alias("node"), "s.sketch_a", "s.sketch_b", "s.half_keys"),
        "distinct_sets")
    found = components(docs, sets, shingle_words, percent)
    by_set = stored(sets.select("set_a", "set_b", "node").join(found, "node", "left")
                    .select("set_a", "set_b", F.coalesce("component", "node").alias("component_id")),
                    "near_duplicate_sets")
    has_set = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    linked = described.where(has_set).join(by_set, ["set_a", "set_b"])
    alone = described.where(~has_set).withColumn("component_id", F.col("doc_id"))
    return (linked.select("doc_id", "n_shingles", "component_id")
            .unionByName(alone.select("doc_id", "n_shingles", "component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that :func:`near_duplicates` keeps, with all their columns."""
    gone = stored(near_duplicates(docs, doc_id, text).where("not kept").select(
        F.col("doc_id").alias("_gone")).distinct(), "near_copies")
    return docs.join(gone, docs[doc_id] == gone["_gone"], "left_anti")
