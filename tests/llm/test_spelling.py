"""Spelling variants against a plain comparison of all words. The words are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from fleetstream.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(words: dict[str, int], ratio: float) -> set[tuple]:
    form, near = {}, {}
    for w in words:
        others = [v for v in words if one_apart(w, v)]
        near[w] = len(others)
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, n, near[w], form[w], words[form[w]] if form[w] else None, root(w)) for w, n in words.items()}


@pytest.mark.parametrize("small_groups", [False, True])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, small_groups):
    if small_groups:  # groups of one half are cut into parts
        monkeypatch.setattr(spelling, "GROUP_WORDS", 300)
        monkeypatch.setattr(spelling, "MAX_GROUP_WORDS", 60)
    rnd = random.Random(3)
    words = {"".join(rnd.choices("abé", k=rnd.randint(2, 7))): rnd.choice([1, 2, 2, 20, 300]) for _ in range(250)}
    words |= {"x" * 3000: 1, "x" * 3001: 40}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    got = spelling.spelling_variants(table).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert {tuple(r) for r in got} == plain(words, 10)
    assert len(got) == len(words)


def test_occurrences_and_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, "Lettered LETTERED x1lettered, short ÀÉabcde", "w"), (2, None, "w"), (3, "", "w"), (4, "--", None)],
        "doc_id int, text string, word string")
    got = [tuple(r) for r in spelling.occurrences(docs, 7).collect()]
    assert sorted(got) == [(1, "lettered")] * 3 + [(1, "ÀÉabcde")]
    counted = spelling.vocabulary(spelling.occurrences(docs, 7)).collect()
    assert [tuple(r) for r in counted] == [("lettered", 3)]


def test_empty_vocabulary(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_variants(none).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(none, ratio=1)


def test_every_document_counts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    total = spelling.vocabulary(spelling.occurrences(docs), min_count=1).agg(F.sum("n")).first()[0]
    assert total == docs.select(F.size(F.regexp_extract_all("text", F.lit("[A-Za-zÀ-ÿ]{7,}"), F.lit(0))).alias("n")).where(
        "n > 0").agg(F.sum("n")).first()[0]
