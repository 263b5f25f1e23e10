"""Language identification: multinomial naive Bayes over hashed character
n-grams.

The model is one small matrix of log-probabilities (buckets by languages),
sent to every task. A batch of texts is scored at once: the hashed n-grams
of all its texts are the sparse rows of a document-by-bucket matrix, which
numpy multiplies with the log-probabilities by gathering and summing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 15
NGRAMS = (2, 3)
#: scored at once, to bound memory
BLOCK_CHARS = 1 << 20
LETTER = re.compile(r"[^\W\d_]")
NOT_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"
#: how far a text's mean log-probability per n-gram may lie below its language's own: so
#: many standard errors, which matter in short texts, and a constant for subject and style
KNOWN_ERRORS = 5.0
KNOWN_MARGIN = 2.5


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, language]`` are log-probabilities of an n-gram,
    ``priors`` those of a language. ``usual`` and ``spread`` are mean and standard
    deviation of the log-probabilities of a language's own n-grams."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray
    usual: np.ndarray
    spread: np.ndarray


def hashed_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of lower-cased letters (other characters count as
    one space), and where each text's n-grams begin."""
    codes, starts, at = [], [], 0
    for t in texts:
        c = np.frombuffer((" " + NOT_LETTERS.sub(" ", t.lower()) + " ").encode("utf-32-le", "surrogatepass"),
                          dtype=np.uint32)
        codes.append(c)
        starts.append(at)
        at += len(c)
    c = np.concatenate(codes)
    # n-grams that would run over a text's end are hashed too: one padding space
    # on either side keeps them the same for every neighbour
    padded = np.concatenate([c, np.full(max(NGRAMS), 32, np.uint32)])
    grams = np.empty((len(c), len(NGRAMS)), np.uint32)
    for k, n in enumerate(NGRAMS):
        h = np.full(len(c), n, np.uint32)
        for i in range(n):
            h = (h ^ padded[i:i + len(c)]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        grams[:, k] = h >> np.uint32(32 - BUCKET_BITS)
    ends = np.append(starts[1:], len(c)).astype(np.int64)
    for k, n in enumerate(NGRAMS):  # at a text's end the next text must not matter
        for i in range(1, n):
            grams[np.maximum(ends - i, 0), k] = 0
    return grams, np.asarray(starts, np.int64)


def has_letter(text: str | None) -> bool:
    """Whether a text holds a Unicode letter; ``\\w`` also takes fractions and raised digits."""
    return any(m[0].isalpha() for m in LETTER.finditer(text or ""))


def blocks(texts: pd.Series) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Positions and texts of those with a letter, in blocks of bounded size."""
    at, held, size = [], [], 0
    for i, t in enumerate(texts):
        if not has_letter(t):
            continue
        at.append(i)
        held.append(t)
        size += len(t)
        if size >= BLOCK_CHARS:
            yield np.asarray(at), held
            at, held, size = [], [], 0
    if at:
        yield np.asarray(at), held


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang",
        max_rows: int = 20_000, smoothing: float = 0.1) -> LanguageModel:
    """Learn from at most about ``max_rows`` rows of ``labelled``, chosen by a
    hash of the text. Rows with a null language or text teach nothing."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    total = rows.select("lang").count()
    if total > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(max_rows / total * 1_000_000))

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for pdf in batches:
            for name, part in pdf.groupby("lang")["text"]:
                total = found.setdefault(name, np.zeros(1 << BUCKET_BITS, np.int64))
                for _, texts in blocks(part):
                    grams, _ = hashed_ngrams(texts)
                    total += np.bincount(grams.ravel(), minlength=len(total))
        for name, total in found.items():
            hit = np.flatnonzero(total)
            yield pd.DataFrame({"lang": name, "bucket": hit.astype("int32"), "n": total[hit]})

    table = (rows.mapInPandas(counts, "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(table["lang"].unique())
    n = np.zeros((1 << BUCKET_BITS, len(languages)))
    n[table["bucket"], np.searchsorted(languages, table["lang"])] = table["n"]
    totals = n.sum(axis=0)
    weights = np.log(n + smoothing) - np.log(totals + smoothing * len(n))
    priors = np.full(len(languages), -np.log(max(len(languages), 1)))
    own = n / np.maximum(totals, 1)
    usual = (own * weights).sum(axis=0)
    spread = np.sqrt((own * (weights - usual) ** 2).sum(axis=0))
    return LanguageModel(languages, weights.astype(np.float32), priors.astype(np.float32), usual, spread)


def score(model: LanguageModel, texts: pd.Series, known_only: bool = False) -> pd.DataFrame:
    """Most probable language and its probability, per text. With ``known_only``, a text
    whose n-grams are too rare in that language counts as one without a letter."""
    lang = np.full(len(texts), UNKNOWN, object)
    best = np.zeros(len(texts))
    for at, held in blocks(texts) if model.languages else ():
        grams, starts = hashed_ngrams(held)
        per_char = model.weights[grams[:, 0]]
        for k in range(1, grams.shape[1]):
            per_char += model.weights[grams[:, k]]
        sums = np.add.reduceat(per_char, starts, axis=0, dtype=np.float64)
        log_p = sums + model.priors
        log_p -= log_p.max(axis=1, keepdims=True)
        p = np.exp(log_p)
        p /= p.sum(axis=1, keepdims=True)
        top = p.argmax(axis=1)
        if known_only:
            n = np.diff(starts, append=len(grams)) * grams.shape[1]
            least = model.usual[top] - KNOWN_MARGIN - KNOWN_ERRORS * model.spread[top] / np.sqrt(n)
            known = sums[np.arange(len(at)), top] / n >= least
            at, p, top = at[known], p[known], top[known]
        lang[at] = np.asarray(model.languages, object)[top]
        best[at] = p[np.arange(len(at)), top]
    return pd.DataFrame({"lang_pred": lang, "score": np.clip(best, 0, 1)})


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", known_only: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from each whole text alone.

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text if the model knows no language; with ``known_only`` also a text that is in
    none of the model's languages. Columns of these names are replaced,
    all others are kept."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return score(sent.value, texts, known_only)

    found = "_language_found"
    return (docs.withColumn(found, predict(F.col(text)))
            .withColumns({"lang_pred": F.col(f"{found}.lang_pred"), "score": F.col(f"{found}.score")})
            .drop(found))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
