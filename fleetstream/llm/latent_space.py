"""Randomised singular value decomposition of TF-IDF passages, in two passes of Spark.

The matrix has a row per passage and a column per bucket of words, and is never
built: tasks add up what it sends random vectors to, and then how passages lie in
the few directions that this sketch spans. The driver holds only sums whose size
follows from the number of buckets and dimensions, not from the passages.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from fleetstream.llm.words import each_text

#: dimensions of the latent space
DIMENSIONS = 256
#: further random vectors, which make the kept dimensions more exact
EXTRA = 16
#: directions weaker than this share of the strongest are rounding errors
MIN_STRENGTH = 1e-3

#: the passages of a text, from its words' hashes: buckets and TF-IDF values of each
Passages = Callable[[np.ndarray], list[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class LatentSpace:
    """``places[row[bucket]]`` is a bucket's place; row 0 is for buckets that no
    passage has. Directions are scaled to equal strength, so that topics which
    many passages share don't outweigh what tells them apart."""

    row: np.ndarray
    places: np.ndarray

    def place(self, buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
        """A passage's place, of length one (zero if it has none of the buckets)."""
        at = values @ self.places[self.row[buckets]]
        return at / max(float(np.linalg.norm(at)), 1e-9)


def _added_up(texts: DataFrame, part: Callable[[list[np.ndarray]], tuple[np.ndarray, np.ndarray]]) \
        -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and rows of the sum of all parts of a matrix; ``part`` gives those of some texts."""
    schema = "at int, row binary"

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            at, rows = part([words for words in each_text(pdf["text"]) if len(words)])
            yield pd.DataFrame({"at": at.astype("int32"), "row": [r.astype(np.float32).tobytes() for r in rows]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for pdf in batches:
            for at, row in zip(pdf["at"], pdf["row"]):
                sums[at] = sums.get(at, 0) + np.frombuffer(row, np.float32)
        yield pd.DataFrame({"at": np.array(list(sums), "int32"), "row": [r.tobytes() for r in sums.values()]})

    found = texts.select("text").mapInPandas(parts, schema).repartition("at").mapInPandas(add, schema).toPandas()
    found = found.sort_values("at")
    return found["at"].to_numpy(), np.array([np.frombuffer(r, np.float32) for r in found["row"]])


def fit(texts: DataFrame, passages: Passages, n_buckets: int, dimensions: int = DIMENSIONS) -> LatentSpace:
    """The latent space of all passages of column ``text``.

    Null, empty and wordless texts have no passages; without any passage the space has no dimensions."""
    width = dimensions + EXTRA

    def sketch(batch: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rows = [(at, values, zlib.crc32(words.tobytes()), k)
                for words in batch for k, (at, values) in enumerate(passages(words))]
        hit = np.unique(np.concatenate([np.empty(0, np.int32), *[r[0] for r in rows]]))
        sums = np.zeros((len(hit), width), np.float32)
        for at, values, seed, k in rows:
            # the same numbers when a lost task runs again
            sums[np.searchsorted(hit, at)] += values[:, None] * np.random.default_rng([seed, k]).standard_normal(width)
        return hit, sums

    hit, sums = _added_up(texts, sketch)
    row = np.zeros(n_buckets, np.int32)
    row[hit] = np.arange(1, len(hit) + 1)
    if not len(hit):
        return LatentSpace(row, np.zeros((1, 0), np.float32))
    basis = np.linalg.qr(sums)[0]
    sent = texts.sparkSession.sparkContext.broadcast((hit, basis))

    def products(batch: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        hit, basis = sent.value
        lying = np.array([values @ basis[np.searchsorted(hit, at)] for words in batch for at, values in passages(words)])
        lying = lying.reshape(-1, basis.shape[1]).astype(np.float64)
        return np.arange(basis.shape[1]), lying.T @ lying

    _, squares = _added_up(texts, products)
    sent.destroy()
    strength, turned = np.linalg.eigh(squares.astype(np.float64))
    strength, turned = np.sqrt(np.maximum(strength[::-1], 0))[:dimensions], turned[:, ::-1][:, :dimensions]
    kept = strength > MIN_STRENGTH * strength[0]
    places = basis @ (turned[:, kept] / strength[kept])
    return LatentSpace(row, np.vstack([np.zeros(places.shape[1]), places]).astype(np.float32))
