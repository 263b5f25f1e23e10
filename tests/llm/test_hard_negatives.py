"""Hard negatives against all inner products. The vectors are made up for the test."""

import numpy as np
import pytest

from fleetstream.llm import hard_negatives as hn
from fleetstream.llm.threshold_join import ThresholdIndex, tail_norms

SCHEMA = "id long, label int, vector array<double>, extra string"


def plain(rows: list[tuple], k: int, low: int, high: int) -> set[tuple]:
    rows = [(i, lab, v) for i, lab, v in rows]

    def score(a, b):
        return int(sum(x * y for x, y in zip(a[2], b[2])))

    out = set()
    for a in (r for r in rows if r[0] % 4 == 0):
        others = sorted((-score(a, r), r[0], r[1]) for r in rows if r[0] != a[0])
        for minus, pos, _ in [o for o in others if o[2] == a[1]][:k]:
            fit = [o for o in others if o[2] != a[1] and low * -minus <= -100 * o[0] <= high * -minus][:k]
            out |= {(a[0], pos, rank + 1, o[1], -minus, -o[0]) for rank, o in enumerate(fit)}
    return out


@pytest.mark.parametrize("spread", [3, 200])
def test_equal_to_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 40)  # several blocks of rows and of anchors
    rnd = np.random.default_rng(spread)
    rows = [(i, int(rnd.integers(3)), rnd.integers(-spread, spread + 1, 11).tolist()) for i in range(180)]
    rows += [(i, 1, rows[0][2]) for i in range(180, 240)]  # one vector in many rows
    rows += [(240, 2, [0] * 11), (244, 2, []), (248, 0, [spread])]
    typed = [(i, lab, [float(x) for x in v], "x") for i, lab, v in rows]
    odd = [(1000, None, [1.0] * 11, "x"), (1004, 1, None, "x"), (1008, 1, [float("nan")] * 11, "x"),
           (1012, 1, [float("inf")], "x"), (1016, 1, [None], "x"), typed[0], typed[3]]
    vectors = spark.createDataFrame(typed + odd, SCHEMA)
    got = hn.hard_negatives(vectors, vectors.where("id % 4 = 0"), 4, 4, 80, 100).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()
    want = plain(rows, 4, 80, 100)
    assert want and {tuple(r) for r in got} == want
    assert len(got) == len(want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, 1, [1.0], "x")], SCHEMA)
    assert hn.hard_negatives(none, none).count() == 0
    assert hn.hard_negatives(some, none).count() == 0
    assert hn.hard_negatives(some, some).count() == 0


def test_lists_leave_out_what_norms_cover():
    rnd = np.random.default_rng(1)
    rows = rnd.normal(size=(300, 64)) * np.linspace(2, 0.1, 64)
    queries = rnd.normal(size=(20, 64))
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    index = ThresholdIndex(rows, tail_norms(rows), 4.0)
    assert sum(part.size for part in index.lists) < 0.6 * rows.size
    found = {(q, r) for a, b, s in index.search(queries, tail_norms(queries), np.full(20, 4.0))
             for q, r, x in zip(a, b, s) if np.isfinite(x)}
    assert found == set(zip(*np.nonzero(queries @ rows.T >= 4.0)))
