"""Document quality by attention-based multiple-instance learning.

Only whole documents are labelled, though a few passages may decide. Every passage is encoded
(letters and signs, and how much it repeats), a gated attention layer learns from the
documents' labels how much each passage counts, and the document is scored from the
weighted mean of its passages' encodings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: code points of a passage; the last one of a text may be shorter
PASSAGE_CHARS = 512
#: hashed pairs of neighbouring characters
BUCKETS = 1 << 10
#: letters taken as one when copies are looked for, and how close a copy counts as a stutter
GRAM, NEAR = 5, 40
#: code points encoded at once, to bound memory
BLOCK_CHARS = 1 << 19
_SIGNS = 8


@dataclass
class QualityModel:
    """Weights of the encoder (``enc``), of the gated attention (``tanh``, ``gate``, ``att``) and of the score."""

    enc: np.ndarray
    tanh: np.ndarray
    gate: np.ndarray
    att: np.ndarray
    out: np.ndarray


def _codes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)


def _copied(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which characters begin a copy of something shortly before, and a long copy of anything before."""
    n = max(len(codes) - GRAM + 1, 0)
    close, long = np.zeros(len(codes), np.float32), np.zeros(len(codes), np.float32)
    if n > 1:
        h = np.zeros(n, np.uint64)
        for i in range(GRAM):
            h = (h ^ codes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        order = np.argsort(h, kind="stable")
        same = h[order[1:]] == h[order[:-1]]
        gap = np.zeros(n, np.int64)
        gap[order[1:][same]] = (order[1:] - order[:-1])[same]
        close[:n] = (gap > 0) & (gap <= NEAR)
        m = max(n - 3 * GRAM, 0)  # the same distance further on: all that lies between is copied
        long[:m] = (gap[:m] > 0) & (gap[:m] == gap[GRAM:m + GRAM]) & (gap[:m] == gap[3 * GRAM:m + 3 * GRAM])
    return close, long


def _features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Encodable passages of texts, one row each, and where each text's passages begin.
    An empty text is one passage without anything in it."""
    codes = [_codes(t) for t in texts]
    count = [max(1, -(-len(c) // PASSAGE_CHARS)) for c in codes]
    first = np.cumsum([0, *count])
    out = np.zeros((first[-1], BUCKETS + _SIGNS), np.float32)
    passage = np.concatenate([at + np.arange(len(c)) // PASSAGE_CHARS for at, c in zip(first, codes)])
    size = np.maximum(np.bincount(passage, minlength=len(out)), 1)
    c = np.concatenate(codes)
    after = np.append(c, np.uint32(0))[1:]
    pair = (c * np.uint32(0x9E3779B1)) ^ (after * np.uint32(0x85EBCA6B))
    pair = (pair ^ (pair >> np.uint32(15))) * np.uint32(0xC2B2AE35) >> np.uint32(22)
    share = np.bincount(passage * BUCKETS + pair, minlength=len(out) * BUCKETS).reshape(-1, BUCKETS) / size[:, None]
    out[:, :BUCKETS] = np.sqrt(share)
    copied = [np.concatenate(part) for part in zip(*(_copied(x) for x in codes))]
    letter = ((c | 32) >= 97) & ((c | 32) <= 122) | (c >= 192)
    space = (c == 32) | ((c >= 9) & (c <= 13))
    signs = [*copied, letter, (c >= 65) & (c <= 90), (c >= 48) & (c <= 57), space, ~letter & ~space & (c > 57)]
    for i, sign in enumerate(signs):
        out[:, BUCKETS + i] = np.bincount(passage, weights=sign, minlength=len(out)) / size
    out[:, -1] = 1
    return out, first[:-1]


def _forward(m: QualityModel, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    e = np.tanh(x @ m.enc)
    t, g = np.tanh(e @ m.tanh), 1 / (1 + np.exp(-(e @ m.gate)))
    a = (t * g) @ m.att
    counts = np.diff(first, append=len(x))
    a = np.exp(a - np.repeat(np.maximum.reduceat(a, first), counts))
    a /= np.repeat(np.add.reduceat(a, first), counts)
    z = np.add.reduceat(a[:, None] * e, first, axis=0)
    p = 1 / (1 + np.exp(-np.clip(z @ m.out[:-1] + m.out[-1], -30, 30)))
    return p, z, a, t, g, e, counts


def _gradients(m: QualityModel, x: np.ndarray, first: np.ndarray, label: np.ndarray, weight: np.ndarray) -> QualityModel:
    p, z, a, t, g, e, counts = _forward(m, x, first)
    d = (p - label) * weight / weight.sum()
    dz = np.repeat(d[:, None] * m.out[:-1], counts, axis=0)
    inner = (dz * e).sum(axis=1)
    da = a * (inner - np.repeat(np.add.reduceat(a * inner, first), counts))
    dt, dg = da[:, None] * m.att * g * (1 - t ** 2), da[:, None] * m.att * t * g * (1 - g)
    de = (a[:, None] * dz + dt @ m.tanh.T + dg @ m.gate.T) * (1 - e ** 2)
    return QualityModel(x.T @ de, e.T @ dt, e.T @ dg, (t * g).T @ da, np.append(z.T @ d, d.sum()))


def _learn(x: np.ndarray, first: np.ndarray, label: np.ndarray, weight: np.ndarray,
           width: int = 16, steps: int = 600, rate: float = 0.01, seed: int = 5) -> QualityModel:
    """Adam over random parts of the documents."""
    rnd = np.random.default_rng(seed)

    def start(*shape: int) -> np.ndarray:
        return rnd.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    model = QualityModel(start(x.shape[1], width), start(width, width // 2), start(width, width // 2),
                         start(width // 2), np.zeros(width + 1, np.float32))
    model.out[:-1] = start(width)
    names = [f.name for f in fields(model)]
    mean, square = {n: 0.0 for n in names}, {n: 0.0 for n in names}
    counts = np.diff(first, append=len(x))
    for step in range(1, steps + 1):
        docs = np.sort(rnd.choice(len(first), min(256, len(first)), replace=False))
        begin = np.cumsum(counts[docs]) - counts[docs]
        rows = np.arange(counts[docs].sum()) + np.repeat(first[docs] - begin, counts[docs])
        found = _gradients(model, x[rows], begin, label[docs], weight[docs])
        for n in names:
            grad = getattr(found, n) + 1e-5 * getattr(model, n)
            mean[n] = 0.9 * mean[n] + 0.1 * grad
            square[n] = 0.99 * square[n] + 0.01 * grad ** 2
            change = mean[n] / (1 - 0.9 ** step) / (np.sqrt(square[n] / (1 - 0.99 ** step)) + 1e-8)
            setattr(model, n, (getattr(model, n) - rate * (1 - step / (steps + 1)) * change).astype(np.float32))
    return model


def _blocks(texts: pd.Series) -> Iterator[list[str | None]]:
    held, size = [], 0
    for t in texts:
        held.append(t)
        size += len(t or "")
        if size >= BLOCK_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
        max_rows: int = 4000, max_passages: int = 12) -> QualityModel | None:
    """Learn from about ``max_rows`` labelled documents at most, half of them of either label as far as there are,
    chosen by a hash of the id. Of each, ``max_passages`` passages spread over the whole text are used.

    ``labels`` holds ids and labels of 0 or 1; rows with another label or without a document teach nothing. With no
    usable row the result is null."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = {k: min(1.0, max_rows / 2 / n) for k, n in sizes.items()}
    if not share:
        return None
    place = F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = known.where(place < F.when(F.col("label") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0)))
    # about max_rows short rows, whatever the input
    sample = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "_id")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for t, y in zip(pdf["text"], pdf["label"]):
                x, _ = _features([t])
                kept = np.unique(np.linspace(0, len(x) - 1, max_passages).astype(int))
                yield pd.DataFrame({"label": [y], "n": [len(kept)], "x": [x[kept].astype(np.float16).tobytes()]})

    rows = sample.mapInPandas(encode, "label int, n int, x binary").toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["label", "x"])  # the order of the tasks must not matter
    x = np.frombuffer(b"".join(rows["x"]), np.float16).reshape(-1, BUCKETS + _SIGNS).astype(np.float32)
    n, y = rows["n"].to_numpy(), rows["label"].to_numpy()
    weight = np.where(y == 1, 1 / share.get(1, 1.0), 1 / share.get(0, 1.0)).astype(np.float32)
    return _learn(x, np.cumsum(n) - n, y, weight)


def with_quality(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """Add ``score``, 0 to 1, from all passages of each whole text: higher for documents like those of label 1.

    A null text counts as empty; empty texts get the score that was learned for them. Without a model every score is 0.5.
    A column named ``score`` is replaced, all others are kept; an empty table stays empty."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(np.full(len(texts), 0.5))
        return pd.Series(np.concatenate([_forward(model, *_features(b))[0] for b in _blocks(texts)] or [np.empty(0)]))

    return docs.withColumn("score", scored(F.col(text)).cast("double"))
