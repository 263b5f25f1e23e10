"""Hard negatives for contrastive training: rows of another label that are almost as
close to an anchor as its positives, the closest rows of its own label.

Rows are spread over blocks, and every block is searched for all anchors with a
threshold join (:mod:`fleetstream.llm.threshold_join`). Thresholds start high and fall
until each anchor has as many rows as it can need from the block, so most pairs are never
scored in full. Two joins do it: the first finds the positives, whose scores then
bound the second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.stages import stored
from fleetstream.llm.threshold_join import ThresholdIndex, tail_norms

#: most rows, and most anchors, that one task holds
BLOCK_ROWS = 1 << 16
#: thresholds of the search for positives, as shares of the greatest possible score
LEVELS = (0.6, 0.4, 0.3, 0.2, 0.1, 0.0)
#: those of the search for negatives, as shares of the way from the lowest allowed score up to the positive's
WINDOW_SHARES = (0.75, 0.5, 0.25, 0.0)
#: sums of whole numbers up to here are exact
EXACT = 2.0 ** 53


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with a label and a vector of finite numbers."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)


def _spread(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int):
    """Blocks of rows paired with blocks of anchors. Copies of a row share a block."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(-(-n_rows // BLOCK_ROWS), cores)
    anchor_blocks = max(-(-n_anchors // BLOCK_ROWS), 1)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = rows.select(F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int").alias("rows_no"),
                       every(anchor_blocks).alias("anchors_no"), "*")
    right = anchors.select(every(row_blocks).alias("rows_no"),
                           F.pmod(F.hash("id"), F.lit(anchor_blocks)).alias("anchors_no"), "*")
    keys = ("rows_no", "anchors_no")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _unpack(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors in order of the ids. Of rows that repeat an id the one with
    the greatest label and vector stays."""
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    vectors = _matrix(table["vector"], width)
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.append(np.diff(ids[order]) != 0, True)]
    return ids[order], labels[order], vectors[order]


def _width(*tables: pa.Table) -> int:
    return max(int(np.diff(c.offsets.to_numpy()).max(initial=1)) for t in tables for c in t["vector"].chunks)


def _first(group: np.ndarray, k: int) -> np.ndarray:
    """Which rows are among the first ``k`` of their group; equal groups are neighbours."""
    begin = np.flatnonzero(np.diff(group, prepend=-1))
    return np.arange(len(group)) - np.repeat(begin, np.diff(begin, append=len(group))) < k


class _Block:
    """The rows and anchors of one task."""

    def __init__(self, rows: pa.Table, anchors: pa.Table):
        width = _width(rows, anchors)
        self.ids, self.labels, self.rows = _unpack(rows, width)
        self.anchor_ids, self.anchor_labels, self.anchors = _unpack(anchors, width)
        self.row_tails, self.anchor_tails = tail_norms(self.rows), tail_norms(self.anchors)
        self.greatest = self.anchor_tails[:, 0] * self.row_tails[:, 0].max()
        if self.greatest.max() >= EXACT:
            raise ValueError("vectors are too long for exact scores")

    def search(self, which: np.ndarray, thresholds: np.ndarray, keep) -> Iterator[tuple[np.ndarray, ...]]:
        """For parts of the anchors ``which``: anchor, row and score of all pairs that reach the threshold
        and that ``keep`` accepts, by anchor and best first."""
        norms = np.maximum(self.anchor_tails[which, 0], 1e-300)
        index = ThresholdIndex(self.rows, self.row_tails, float((thresholds / norms).min()))
        for query, row, score in index.search(self.anchors[which], self.anchor_tails[which], thresholds):
            anchor = which[query]
            ok = np.isfinite(score) & keep(anchor, row)
            anchor, row, score = anchor[ok], row[ok], score[ok]
            order = np.lexsort((row, -score, anchor))
            yield anchor[order], row[order], score[order].astype(np.int64)


def _table(columns: tuple[str, ...], parts: list[tuple[np.ndarray, ...]]) -> pa.Table:
    arrays = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * len(columns)
    return pa.table(dict(zip(columns, arrays)))


def _positives(rows: pa.Table, anchors: pa.Table, k: int) -> pa.Table:
    """The best ``k`` rows of each anchor's label in one block; scores below 0 are left out."""
    out = []
    if rows.num_rows and anchors.num_rows:
        b = _Block(rows, anchors)

        def same(a: np.ndarray, r: np.ndarray) -> np.ndarray:
            return (b.labels[r] == b.anchor_labels[a]) & (b.ids[r] != b.anchor_ids[a])

        waiting = np.ones(len(b.anchors), bool)
        for level in LEVELS:
            which = np.flatnonzero(waiting)
            if not len(which):
                break
            for a, r, s in b.search(which, b.greatest[which] * level, same):
                full = np.bincount(a, minlength=len(waiting)) >= k
                chosen = _first(a, k) & (full[a] | (level == 0))
                out.append((b.anchor_ids[a[chosen]], b.ids[r[chosen]], s[chosen]))
                waiting &= ~full
    return _table(("anchor_id", "positive_id", "positive_score"), out)


def _negatives(rows: pa.Table, anchors: pa.Table, k: int, low: int, high: int) -> pa.Table:
    """For each positive, the best ``k`` rows of one block that have another label than the
    anchor and a score between ``low`` and ``high`` percent of the positive's."""
    out = []
    if rows.num_rows and anchors.num_rows:
        b = _Block(rows, anchors)

        def other(a: np.ndarray, r: np.ndarray) -> np.ndarray:
            return b.labels[r] != b.anchor_labels[a]

        lists = anchors["positives"].combine_chunks()
        owner = np.searchsorted(b.anchor_ids, np.repeat(anchors["id"].to_numpy(), np.diff(lists.offsets.to_numpy())))
        order = np.argsort(owner, kind="stable")
        owner = owner[order]
        ids, scores = (lists.flatten().field(c).to_numpy()[order] for c in ("positive_id", "positive_score"))
        top, floor = high * scores // 100, -(-low * scores // 100)
        waiting = np.ones(len(owner), bool)
        for share in WINDOW_SHARES:
            p = np.flatnonzero(waiting)
            if not len(p):
                break
            # an anchor's rows are searched down to the lowest threshold of its waiting positives
            t = np.full(len(b.anchors), np.inf)
            np.minimum.at(t, owner[p], floor[p] + np.floor(share * (scores[p] - floor[p])))
            which = np.flatnonzero(np.isfinite(t))
            for a, r, s in b.search(which, t[which], other):
                for i in p[np.isin(owner[p], a)]:
                    begin, end = np.searchsorted(a, [owner[i], owner[i] + 1])
                    first, last = begin + np.searchsorted(-s[begin:end], [-top[i], -floor[i] + 1])
                    last = min(last, first + k)
                    if last - first >= k or share == 0:
                        n = max(last - first, 0)
                        out.append((np.full(n, b.anchor_ids[owner[i]]), np.full(n, ids[i]), np.full(n, scores[i]),
                                    b.ids[r[first:first + n]], s[first:first + n]))
                        waiting[i] = False
    return _table(("anchor_id", "positive_id", "positive_score", "id", "score"), out)


def _top(rows: DataFrame, keys: list[str], id_: str, score: str, k: int) -> DataFrame:
    """The best ``k`` of each key's few rows as an array ``best`` of (score, id)."""
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col(score)).alias("minus"), F.col(id_).alias("id")))), 1, k)
    return rows.groupBy(*keys).agg(best.alias("best"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   low: int = 80, high: int = 100) -> DataFrame:
    """Hard negatives of every anchor and positive, best first (``rank`` from 1).

    ``vectors`` has the columns ``id`` and ``label`` (whole numbers) and ``vector`` (an array of
    whole numbers); ``anchors`` holds those of its rows that are anchors. The score of two rows is
    their inner product; of equal scores the smaller id comes first. An anchor's positives are
    its best ``positives`` other rows of the same label. A positive's negatives are the best ``negatives``
    rows of other labels whose score is between ``low`` and ``high`` percent of the positive's, so
    positives with a score below 0 have none.

    Rows with a null label, or with a null or non-finite number in the vector, take no part. Of rows that repeat an
    id, the one with the greatest label and vector does. Shorter vectors end in zeros. Empty tables and anchors
    without positives or negatives give no rows; other columns are ignored."""
    def typed(df: DataFrame) -> DataFrame:
        return usable(df).select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))

    rows = typed(vectors)
    asked = stored(typed(anchors).groupBy("id").agg(F.max(F.struct("label", "vector")).alias("r"))
                   .select("id", "r.label", "r.vector"), "anchors")
    n_rows, n_anchors = rows.select("id").count(), asked.count()
    near = _spread(rows, asked, n_rows, n_anchors).applyInArrow(
        lambda left, right: _positives(left, right, positives), "anchor_id long, positive_id long, positive_score long")
    near = _top(near, ["anchor_id"], "positive_id", "positive_score", positives).select(
        F.col("anchor_id").alias("id"),
        F.transform("best", lambda b: F.struct(b["id"].alias("positive_id"), (-b["minus"]).alias("positive_score"))).alias("positives"))
    asked = stored(asked.join(near, "id"), "anchors_with_positives")
    found = _spread(rows, asked, n_rows, n_anchors).applyInArrow(
        lambda left, right: _negatives(left, right, negatives, low, high),
        "anchor_id long, positive_id long, positive_score long, id long, score long")
    best = _top(found, ["anchor_id", "positive_id", "positive_score"], "id", "score", negatives)
    return best.select("anchor_id", "positive_id", "positive_score", F.posexplode("best").alias("at", "b")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("b.id").alias("negative_id"),
        "positive_score", (-F.col("b.minus")).alias("negative_score"))
