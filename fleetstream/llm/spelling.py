"""Spelling variants: words that differ by one letter, and the form they stand for.

Two words one letter apart share their first or their second half exactly. Words
are therefore sent to the groups named by their halves; within a group a
bidirectional FM-index matches one half exactly and goes on across the other with
one error. No two words meet unless they share a half.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.fm_index import WordIndex
from fleetstream.llm.stages import stored

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: words that one index holds on average, and at most
GROUP_WORDS = 8192
MAX_GROUP_WORDS = 4 * GROUP_WORDS


def occurrences(docs: DataFrame, min_length: int = 7, text: str = "text") -> DataFrame:
    """One row per word of every whole text, with all columns but the text: maximal
    runs of at least ``min_length`` letters, A to Z in lower case. Null and empty
    texts have none. A column named ``word`` is replaced."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{int(min_length)},}}"), F.lit(0))
    others = [F.col(c) for c in docs.columns if c not in (text, "word")]
    return docs.select(*others, F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def vocabulary(words: DataFrame, min_count: int = 2) -> DataFrame:
    """Distinct non-null values of ``word`` and how often each occurs (``n``)."""
    return (words.where(F.col("word").isNotNull()).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def _entries(words: DataFrame) -> DataFrame:
    """Every word under the halves by which words one letter apart can find it, as
    it is and reversed. ``searched`` marks its own half."""
    length = F.char_length("word")

    def side(mirrored: bool) -> Column:
        own = F.floor((length + int(mirrored)) / 2).cast("int")
        # a word one letter longer or shorter is cut at most one letter further on
        halves = F.array_distinct(F.array(*[F.floor((length + int(mirrored) + d) / 2).cast("int") for d in (-1, 0, 1)]))
        text = F.reverse("word") if mirrored else F.col("word")
        return F.transform(halves, lambda h: F.struct(
            F.lit(mirrored).alias("mirrored"), text.alias("text"), h.alias("half"), (h == own).alias("searched")))

    rows = words.select("n", F.explode(F.concat(side(False), side(True))).alias("e"))
    return rows.select("e.*", "n")


def _in_groups(entries: DataFrame, n_words: int) -> DataFrame:
    """Groups of entries that share a half. A group of more than MAX_GROUP_WORDS
    entries is cut into parts; every part is searched for the words of every part."""
    groups = max(1, -(-4 * n_words // GROUP_WORDS))
    key = F.xxhash64("mirrored", F.expr("substring(text, 1, half)"))
    entries = entries.withColumn("group", F.pmod(key, F.lit(groups)))
    sizes = entries.groupBy("group").count().where(F.col("count") > MAX_GROUP_WORDS).select(
        "group", F.ceil(F.col("count") / MAX_GROUP_WORDS).cast("int").alias("parts"))
    entries = entries.join(sizes, "group", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    entries = entries.withColumn("part", F.pmod(F.hash("text"), F.col("parts")))
    parts = F.sequence(F.lit(0), F.col("parts") - 1)
    as_indexed = F.transform(parts, lambda p: F.struct(F.col("part").alias("held"), p.alias("asked")))
    as_query = F.transform(parts, lambda p: F.struct(p.alias("held"), F.col("part").alias("asked")))
    cells = F.when(F.col("searched"), F.array_union(as_indexed, as_query)).otherwise(as_indexed)
    return entries.withColumn("cell", F.explode(cells)).select(
        "mirrored", "group", "cell", "text", "half", "n", (F.col("cell.held") == F.col("part")).alias("indexed"),
        (F.col("searched") & (F.col("cell.asked") == F.col("part"))).alias("searched"))


def _search(group: pd.DataFrame) -> pd.DataFrame:
    """For every searched word of a group: its near words' number, and the most frequent one."""
    mirrored = bool(group["mirrored"].iloc[0])
    place, words = pd.factorize(group["text"], sort=True)
    index = WordIndex(list(words))
    n, indexed = np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    n[place] = group["n"]
    indexed[place[group["indexed"].to_numpy()]] = True
    searched = group["searched"].to_numpy()
    asked = place[searched]
    word, near = index.one_error(asked, group["half"].to_numpy()[searched].astype(np.int64))
    kept = indexed[near]
    if mirrored:  # a pair that shares the first half too was found there
        kept &= np.array([not words[v].endswith(words[w][-(len(words[w]) // 2):]) for w, v in zip(word, near)], bool)
    word, near = word[kept], near[kept]
    names = np.array([w[::-1] for w in words] if mirrored else list(words), object)
    rank = np.empty(len(names), np.int64)
    rank[np.argsort(names)] = np.arange(len(names))
    order = np.lexsort((rank[near], -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    best = np.full(len(words), -1)
    best[word[first]] = near[first]
    top = best[asked]
    return pd.DataFrame({
        "word": names[asked], "n": n[asked], "n_near": np.bincount(word, minlength=len(words))[asked],
        "near": np.where(top >= 0, names[top], None), "near_n": np.where(top >= 0, n[top], 0)})


def near_words(words: DataFrame) -> DataFrame:
    """For each word of a :func:`vocabulary`: ``n_near``, how many others differ from it by
    exactly one inserted, deleted or replaced letter, and the most frequent of them (``near``,
    ``near_n``; of equally frequent ones the first in code point order), null if there is none.

    Words have two letters or more and are distinct. An empty table gives no rows."""
    words = stored(words.select("word", "n"), "vocabulary")
    groups = _in_groups(_entries(words), words.count())
    found = groups.groupBy("mirrored", "group", "cell").applyInPandas(
        _search, "word string, n long, n_near long, near string, near_n long")
    best = F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min(best).alias("b")).select(
        "word", "n", "n_near", F.col("b.word").alias("near"), (-F.col("b.n")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` to the end (``root``); every round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(further, "root", "left"), "spelling_roots")
        if step.where("next is not null").isEmpty():
            return roots
        roots = step.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, ratio: float = 10) -> DataFrame:
    """Group the words of a :func:`vocabulary` by the spelling they stand for.

    A word's ``form`` is the most frequent word one letter away, if that is at least
    ``ratio`` (over 1) times as frequent, else null; ``form_n`` is its frequency. ``root`` is
    the word where following the forms ends, the word itself if it has none. ``n_near`` counts all
    words one letter away."""
    if ratio <= 1:
        raise ValueError("ratio must be over 1, or forms could follow one another in a circle")
    found = stored(near_words(words), "near_words")
    known = F.col("near_n") >= F.col("n") * ratio
    found = found.select("word", "n", "n_near", F.when(known, F.col("near")).alias("form"),
                         F.when(known, F.col("near_n")).alias("form_n"))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
