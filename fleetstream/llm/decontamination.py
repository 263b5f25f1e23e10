"""Benchmark decontamination by latent semantic retrieval.

Benchmark texts and documents are cut into passages of WINDOW words. A
randomised singular value decomposition of all benchmark passages' TF-IDF
matrix, with frequencies counted over all documents, gives a latent space of few
dimensions in which a passage is a short vector, even when words were exchanged
or moved.
Document passages whose cosine with a benchmark passage is high are
candidates. A candidate is confirmed on the words themselves: by the longest
common subsequence with the whole benchmark text, and for looser matches also
by whether the benchmark text's end, where its answer stands, is there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.llm import latent_space
from fleetstream.llm.stages import stored
from fleetstream.llm.words import each_text, word_hashes

WINDOW = 32
STRIDE = 16
BUCKET_BITS = 16
MIN_COSINE = 0.45
#: least cosine of the TF-IDF passages themselves; it rules out those that are
#: near each other only because the latent space has few dimensions
MIN_FULL_COSINE = 0.2
#: share of the benchmark text's words, in order, that proves a copy
COPY_SHARE = 0.8
#: share that with the answer proves a paraphrase
PARAPHRASE_SHARE = 0.6
#: last words of a benchmark text, taken for its answer, and the share of them to be found
ANSWER_WORDS = 8
ANSWER_SHARE = 0.75
#: benchmark texts, and bytes of them, searched in one pass over the documents, to bound what is broadcast
BLOCK_ITEMS = 1 << 14
BLOCK_BYTES = 1 << 23


@dataclass(frozen=True)
class SearchSpace:
    """``weights`` are inverse document frequencies by bucket, ``items`` the ids and word
    hashes of benchmark texts, and ``places[row[bucket]]`` is a weighted bucket's place in the
    latent space. Benchmark passage ``i`` belongs to text number ``owner[i]``,
    lies at ``passages[i]`` in the latent space, and has the words ``words[i]`` (filled up
    with -1) and the length ``lengths[i]``."""

    weights: np.ndarray
    row: np.ndarray
    places: np.ndarray
    items: list[tuple[int, np.ndarray]]
    owner: np.ndarray
    passages: np.ndarray
    words: np.ndarray
    lengths: np.ndarray


def buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def passage_starts(n_words: int) -> list[int]:
    """Where the passages of a text begin; the last one ends with the text."""
    starts = list(range(0, max(n_words - WINDOW, 0) + 1, STRIDE))
    if n_words > WINDOW and starts[-1] != n_words - WINDOW:
        starts.append(n_words - WINDOW)
    return starts if n_words else []


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each bucket occurs, and how many have words."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(1 << BUCKET_BITS, np.int64), 0
        for pdf in batches:
            for _, words, ends in word_hashes(pdf["text"]):
                counts = np.diff(ends, prepend=0)
                owner = np.repeat(np.arange(len(ends), dtype=np.int64), counts)
                pairs = np.unique(owner << BUCKET_BITS | buckets(words))
                total += np.bincount(pairs & ((1 << BUCKET_BITS) - 1), minlength=len(total))
                n += int((counts > 0).sum())
        hit = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": np.append(hit, -1).astype("int32"), "n": np.append(total[hit], n)})

    found = docs.mapInPandas(rows, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(1 << BUCKET_BITS, np.int64)
    real = found["bucket"] >= 0
    frequencies[found["bucket"][real]] = found["n"][real]
    return frequencies, int(found["n"][~real].sum())


def _passage_rows(words: np.ndarray, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """A text's rows of the TF-IDF matrix, of length one: buckets and values."""
    b, out = buckets(words), []
    for s in passage_starts(len(b)):
        hit, tf = np.unique(b[s:s + WINDOW], return_counts=True)
        v = tf * weights[hit]
        out.append((hit, v / max(float(np.linalg.norm(v)), 1e-9)))
    return out


def search_space(benchmark: DataFrame, latent: latent_space.LatentSpace, weights: np.ndarray) -> SearchSpace:
    """One block of benchmark texts, placed in the latent space of all."""
    rows = benchmark.collect()
    items = [(r["item_id"], words.copy()) for r in rows for words in each_text([r["text"]]) if len(words)]
    owner = np.array([k for k, (_, words) in enumerate(items) for _ in passage_starts(len(words))], np.int64)
    places = np.zeros((len(owner), latent.places.shape[1]), np.float32)
    of_passage = np.full((len(owner), WINDOW), -1, np.int32)
    i = 0
    for _, words in items:
        for s, (at, values) in zip(passage_starts(len(words)), _passage_rows(words, weights)):
            places[i] = latent.place(at, values)
            b = buckets(words[s:s + WINDOW])
            of_passage[i, :len(b)] = b
            i += 1
    lengths = np.sqrt((np.where(of_passage < 0, 0, weights[of_passage]) ** 2).sum(axis=1))
    weighted = latent.places * np.append(np.float32(0), weights[np.flatnonzero(latent.row)])[:, None]
    return SearchSpace(weights, latent.row, weighted, items, owner, places, of_passage, np.maximum(lengths, 1e-9))


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a bit of an integer per element of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    open_ = full
    for x in b.tolist():
        if m := places.get(x):
            u = open_ & m
            open_ = ((open_ + u) | (open_ - u)) & full
    return len(a) - open_.bit_count()


def compare(item: np.ndarray, region: np.ndarray) -> tuple[float, float, bool]:
    """Shares of a benchmark text and of its answer found in ``region``, and
    whether they prove a leak."""
    share = common_subsequence(item, region) / len(item)
    answer = item[-ANSWER_WORDS:]
    answered = common_subsequence(answer, region) / len(answer)
    return share, answered, share >= COPY_SHARE or (share >= PARAPHRASE_SHARE and answered >= ANSWER_SHARE)


def _candidates(space: SearchSpace, b: np.ndarray, starts: np.ndarray, stops: np.ndarray,
                length: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Document passage, benchmark passage and latent cosine of those that are near each
    other. ``b`` are the buckets of all words, ``length`` the passages' lengths."""
    row = space.row[b]
    for k in range(0, len(starts), 512):  # small enough to stay in the processor's cache
        at, end = starts[k:k + 512], stops[k:k + 512]
        inside = np.arange(WINDOW) + at[:, None]
        inside = np.where(inside < end[:, None], inside, -1)
        passages = np.zeros((len(at), space.places.shape[1]), np.float32)
        for column in inside.T:
            passages += space.places[np.where(column < 0, 0, row[column])]
        passages /= np.maximum(np.linalg.norm(passages, axis=1), 1e-9)[:, None]
        cosines = passages @ space.passages.T
        near, items = np.nonzero(cosines >= MIN_COSINE)
        for c in range(0, len(near), 4096):
            p, i = near[c:c + 4096], items[c:c + 4096]
            words = np.where(inside[p] < 0, -2, b[inside[p]])
            shared = (words[:, :, None] == space.words[i][:, None, :]).any(axis=2)
            full = (np.where(shared, space.weights[words], 0) ** 2).sum(axis=1) / (length[k + p] * space.lengths[i])
            for j in np.flatnonzero(full >= MIN_FULL_COSINE).tolist():
                yield k + int(p[j]), int(i[j]), float(cosines[p[j], i[j]])


def _leaks(space: SearchSpace, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple]:
    """``text, item_id, cosine, copied_share, answer_share`` for the texts of a block."""
    b = buckets(words)
    begin = np.append(0, ends[:-1])
    starts = [s + at for at, end in zip(begin.tolist(), ends.tolist()) for s in passage_starts(end - at)]
    if not starts:
        return
    starts = np.asarray(starts)
    text = np.searchsorted(ends, starts, side="right")
    stops = np.minimum(starts + WINDOW, ends[text])
    squares = np.append(0, np.cumsum(space.weights[b].astype(np.float64) ** 2))
    length = np.maximum(np.sqrt(squares[stops] - squares[starts]), 1e-9)
    best: dict[tuple[int, int], tuple] = {}
    present = np.zeros(1 << BUCKET_BITS, bool)
    for p, i, cosine in _candidates(space, b, starts, stops, length):
        n, item = int(text[p]), int(space.owner[i])
        words_of = space.items[item][1]
        around = len(words_of)
        region = slice(max(starts[p] - around, begin[n]), min(stops[p] + around, ends[n]))
        present[b[region]] = True
        possible = np.count_nonzero(present[buckets(words_of)])
        present[b[region]] = False
        if possible < PARAPHRASE_SHARE * around:  # no order of the words can prove a leak
            continue
        copied, answered, leak = compare(words_of, words[region])
        if leak and copied > best.get((n, item), (0,) * 5)[3]:
            best[n, item] = (n, space.items[item][0], cosine, copied, answered)
    yield from best.values()


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark texts found in documents, one row for each document and item:
    ``doc_id, item_id, cosine, copied_share, answer_share``.

    Whole texts are searched. Null, empty and wordless texts match nothing on
    either side; rows that repeat an id count as one document; other columns are
    ignored; an empty table on either side gives no rows."""
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = stored(benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text"))
                   .where("text is not null"), "benchmark_items")
    schema = "doc_id long, item_id long, cosine double, copied_share double, answer_share double"
    size = items.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("b")).first()
    n_blocks = max(-(-size["n"] // BLOCK_ITEMS), -(-size["b"] // BLOCK_BYTES))
    found = spark.createDataFrame([], schema)
    if not n_blocks:
        return found
    frequencies, n_docs = document_frequencies(docs.select("text"))
    weights = np.log((1 + n_docs) / (1 + frequencies)).astype(np.float32)
    latent = latent_space.fit(items, lambda words: _passage_rows(words, weights), 1 << BUCKET_BITS)
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block)
        sent = spark.sparkContext.broadcast(search_space(part, latent, weights))

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            columns = [f.split()[0] for f in schema.split(", ")]
            for pdf in batches:
                ids = pdf["doc_id"]
                for first, words, ends in word_hashes(pdf["text"]):
                    rows = list(_leaks(sent.value, words, ends))
                    if rows:
                        out = pd.DataFrame(rows, columns=columns)
                        out["doc_id"] = ids.iloc[first + out["doc_id"].to_numpy()].to_numpy()
                        yield out

        found = found.unionByName(docs.mapInPandas(search, schema))
    return found.groupBy("doc_id", "item_id").agg(F.max(F.struct("copied_share", "answer_share", "cosine")).alias("m")) \
        .select("doc_id", "item_id", "m.cosine", "m.copied_share", "m.answer_share")


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which :func:`find_leaks` finds no benchmark text."""
    leaks = stored(find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leak")).distinct(), "leaking_documents")
    return docs.join(leaks, docs["doc_id"] == leaks["_leak"], "left_anti")
