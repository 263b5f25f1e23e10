"""Exact and near copies against brute-force versions. All texts are made up."""

import hashlib
import random
import re

import numpy as np
import pytest

from fleetstream.llm import exact_dedup, near_dedup

SCHEMA = "doc_id long, text string, lang string, row string, possible string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "r", "p", "k") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Copies in groups of different sizes, near copies, short, odd and long texts."""
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(4000)]
    rows = []
    for size, length in ((1, 30), (1, 120), (1, 400), (2, 60), (3, 120), (40, 200)):
        base = rnd.choices(words, k=length)
        for _ in range(size):
            copy = list(base)
            for _ in range(rnd.choice([0, 0, 1, 1, 2, 5])):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            rows.append(" ".join(copy))
    shared = rnd.choices(words, k=60)
    rows += [" ".join(shared + rnd.choices(words, k=rnd.choice([8, 25, 60]))) for _ in range(30)]
    rows += ["", None, "  \n\t", "one", "ONE", "one two three", "One two\nthree", "é É", "É é", " ", "a b",
             " ".join(rnd.choices(words, k=20_000))]
    rows += rows[:6] + ["", None]
    rnd.shuffle(rows)
    return [(i * 7 + 1, t) for i, t in enumerate(rows)]


def test_exact_groups_match_a_dictionary(spark, texts):
    groups = {}
    for i, t in texts:
        groups.setdefault(t or "", []).append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for i in g}
    got = exact_dedup.exact_groups(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in got} == want
    assert len(got) == len(texts)


def test_exact_odd_rows(spark):
    """Repeated rows, repeated ids and null ids: one row of each text stays."""
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "b"), (None, "c"), (None, "c"), (2, None), (3, "")]
    docs = documents(spark, rows)
    assert exact_dedup.exact_groups(docs).count() == len(rows)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [(0, "c"), (1, "a"), (1, "b"), (3, "")]
    assert exact_dedup.exact_groups(documents(spark, [])).count() == 0


def test_only_possible_copies_are_shuffled(spark):
    rows = spark.range(5000).selectExpr("id", "sha2(string(if(id < 40, id % 20, id)), 256) digest")
    flagged = exact_dedup.possibly_repeated(rows, "digest")
    assert flagged.where("id < 40 and possible").count() == 40
    assert flagged.where("id >= 40 and possible").count() < 5


def brute_force_components(rows, size, percent):
    def members(text):
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()}

    sets = {i: members(t) for i, t in rows}
    component = {i: i for i in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return {i: (len(sets[i]), component[i], component[i] == i) for i in ids}


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_match_all_pairs(spark, texts, size):
    got = near_dedup.near_duplicates(documents(spark, texts), shingle_words=size).collect()
    want = brute_force_components(texts, size, 80)
    assert len({c for _, c, _ in want.values()}) < len(want) - 30
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == want
    assert len(got) == len(texts)


def test_large_buckets_are_compared_in_parts(spark, texts, monkeypatch):
    monkeypatch.setattr(near_dedup, "PART_ROWS", 4)
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 4)
    got = near_dedup.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == brute_force_components(texts, 5, 80)


def test_no_task_holds_a_large_bucket(spark):
    """All pairs of a bucket's documents meet, a bounded number of rows at a time."""
    n = 20_000
    rows = spark.range(n).selectExpr("id node", "7L key", f"{n}L n")
    met = near_dedup._part_pairs(rows).groupBy("key", "low", "high").count().collect()
    parts = -(-n // near_dedup.PART_ROWS)
    assert {(r["low"], r["high"]) for r in met} == {(i, j) for i in range(parts) for j in range(i, parts)}
    assert max(r["count"] for r in met) < 2.5 * near_dedup.PART_ROWS


def test_near_duplicates_odd_rows(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, "a b"), (None, None), (2, "A  b"), (3, None)])
    got = sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in near_dedup.near_duplicates(docs).collect())
    assert got == [(0, None, True), (0, None, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns
    assert near_dedup.near_duplicates(documents(spark, [])).count() == 0


def test_a_group_of_near_copies_gives_fewer_links_than_documents(spark):
    # 90 sets that share 95 of their 96 members, in three groups
    shared = list(range(95))
    rows = [(i, i, i % 3, np.array([*shared, 100 + i], np.uint64).tobytes()) for i in range(90)]
    sets = spark.createDataFrame(rows, "node long, component long, grp long, members binary").coalesce(1)
    groups = spark.createDataFrame([(g, h) for g in range(3) for h in range(g, 3)], "g long, h long").coalesce(1)
    found = near_dedup._links_between(groups, sets.drop("members"), sets.select("node", "members"), 80)
    links = spark.createDataFrame(found.toPandas())
    joined = near_dedup.connected_components(links, "a", "b")
    assert {(r.node, r.component) for r in joined.collect()} == {(i, 0) for i in range(90)}
    assert links.count() < 3 * 90
