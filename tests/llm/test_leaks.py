"""Benchmark search against known copies. All texts are made up."""

import random

import numpy as np

from fleetstream.llm import decontamination, latent_space


def common_subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_common_subsequence_matches_the_table_method():
    rnd = random.Random(2)
    for _ in range(200):
        a, b = ([rnd.randrange(6) for _ in range(rnd.randrange(1, 40))] for _ in range(2))
        assert decontamination.common_subsequence(np.array(a), np.array(b)) == common_subsequence(a, b)


def test_copies_and_paraphrases_are_found(spark):
    rnd = random.Random(4)
    words = [f"word{i}" for i in range(3000)]
    items = [rnd.choices(words, k=n) for n in (20, 35, 60, 90)]
    rows, want = [], set()
    for i in range(200):
        text = rnd.choices(words, k=rnd.choice([5, 80, 700]))
        if i % 10 == 0:
            k = i // 10 % len(items)
            copy = list(items[k])
            if i % 20 == 0:  # exchange some words, but none of the answer
                for at in rnd.sample(range(len(copy) - 8), len(copy) // 6):
                    copy[at] = rnd.choice(words)
            at = rnd.randrange(len(text))
            text[at:at] = copy
            want.add((i, k))
        rows.append((i, " ".join(text), "x"))
    rows += [(500, None, "x"), (501, "", "x"), (None, "word1", "x"), rows[10], rows[10]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)] + [(9, None), (8, ""), (None, " ")],
                                      "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want
    assert found.count() == len(want)
    assert decontamination.drop_leaking(docs, benchmark).columns == docs.columns
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0


def test_no_copy_is_lost_to_a_large_benchmark(spark):
    rnd = random.Random(6)
    words = [f"word{i}" for i in range(8000)]
    items = [rnd.choices(words, k=rnd.choice([20, 35, 60])) for _ in range(1200)]
    rows = []
    for i, item in enumerate(items):
        text = rnd.choices(words, k=60)
        at = rnd.randrange(len(text))
        rows.append((i, " ".join(text[:at] + item + text[at:])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(len(items))}


def test_changed_copies_are_found_with_fewer_dimensions_than_passages(spark):
    rnd = random.Random(8)
    words = [f"word{i}" for i in range(4000)]
    items = [rnd.choices(words, k=rnd.choice([20, 35, 60])) for _ in range(600)]
    rows = []
    for i, item in enumerate(items):
        copy, host = list(item), rnd.choices(words, k=60)
        for at in rnd.sample(range(len(copy) - 8), len(copy) // 6):
            copy[at] = rnd.choice(words)
        rows.append((i, " ".join(host[:i % 60] + copy + host[i % 60:])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert sum(len(decontamination.passage_starts(len(t))) for t in items) > 2 * latent_space.DIMENSIONS
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found <= {(i, i) for i in range(len(items))}
    assert len(found) >= 0.95 * len(items)


def test_the_latent_space_is_that_of_an_exact_decomposition(spark):
    rnd = random.Random(9)
    n_buckets, weights = 1 << decontamination.BUCKET_BITS, np.ones(1 << decontamination.BUCKET_BITS, np.float32)
    texts = [" ".join(rnd.choices([f"w{i}" for i in range(40)], k=20)) for _ in range(12)]
    rows = spark.createDataFrame([(t,) for t in [*texts, None, "", " "]], "text string").repartition(4)

    def passages(words):
        return decontamination._passage_rows(words, weights)

    matrix = np.zeros((len(texts), n_buckets))
    for line, words in zip(matrix, decontamination.each_text(texts)):
        for at, values in passages(words):
            line[at] = values
    for dimensions in (5, 50):
        space = latent_space.fit(rows, passages, n_buckets, dimensions)
        left, _, _ = np.linalg.svd(matrix, full_matrices=False)
        placed = matrix @ space.places[space.row]
        kept = left[:, :min(dimensions, len(texts))]
        assert np.allclose(placed @ placed.T, kept @ kept.T, atol=1e-3)
    assert latent_space.fit(rows.limit(0), passages, n_buckets).places.shape == (1, 0)
