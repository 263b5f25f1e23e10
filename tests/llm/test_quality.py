"""Quality scores on documents that no label was learned from."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetstream.llm import quality
from fleetstream.llm.queries import document_quality


def test_held_out_documents_are_told_apart(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    got = document_quality(spark, sf01)
    assert got.count() == spark.read.parquet(f"{sf01}/documents.parquet").count()
    rows = got.where("held_out").join(labels, "doc_id").select("quality", "score", "predicted").toPandas()
    good, bad = rows[rows.quality == 1].score.to_numpy(), rows[rows.quality == 0].score.to_numpy()
    assert len(bad) > 5
    assert (good[:, None] > bad).mean() > 0.95
    assert (rows.predicted == rows.quality).mean() > 0.9


def test_gradients_match_small_changes():
    rnd = np.random.default_rng(2)
    x, first = rnd.normal(size=(9, 6)), np.array([0, 2, 3, 8])
    label, weight = np.array([1, 0, 1, 0]), np.array([1.0, 2.0, 1.0, 1.0])
    model = quality.QualityModel(rnd.normal(size=(6, 4)), rnd.normal(size=(4, 2)), rnd.normal(size=(4, 2)),
                                 rnd.normal(size=2), rnd.normal(size=5))

    def loss() -> float:
        p = quality._forward(model, x, first)[0]
        return float(-(weight * np.where(label == 1, np.log(p), np.log(1 - p))).sum() / weight.sum())

    found = quality._gradients(model, x, first, label, weight)
    for name in ("enc", "tanh", "gate", "att", "out"):
        values, grad = getattr(model, name).reshape(-1), getattr(found, name).reshape(-1)
        for i in range(len(values)):
            old = values[i]
            values[i] = old + 1e-5
            up = loss()
            values[i] = old - 1e-5
            down = loss()
            values[i] = old
            assert grad[i] == pytest.approx((up - down) / 2e-5, abs=1e-6)


def test_odd_texts_and_tables(spark):
    docs = spark.createDataFrame(
        [(i, t, 7.0) for i, t in enumerate([None, "", " ", "a", "good words here " * 3, "bad!! " * 60000])],
        "doc_id long, text string, score double")
    labels = spark.createDataFrame([(4, 1), (5, 0), (5, 9), (None, 1), (99, 1), (1, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    got = {r["doc_id"]: r["score"] for r in quality.with_quality(docs, model).collect()}
    assert len(got) == 6 and all(0 <= s <= 1 for s in got.values())
    assert got[0] == got[1] and got[4] > got[5]
    assert quality.with_quality(docs.where(F.lit(False)), model).count() == 0
    none = quality.with_quality(docs, quality.fit(docs, labels.where("doc_id = 99")))
    assert {r["score"] for r in none.collect()} == {0.5}
