"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

A vector's components are integers here, and the score of two vectors is their
inner product. For each anchor, the positives are the best-scored rows of its
own label; the hard negatives of a positive are the best-scored rows of other
labels within a window of scores below the positive's.

Candidates are dealt to blocks of bounded size. A block keeps, for every
dimension, its rows sorted by their component. An anchor reads all lists from
the end that its component's sign favours, scores each row that turns up by
looking up the whole vector, and stops once the threshold, the score of a row
that had the current component of every list, lies strictly below what each
window still needs. No unseen row can then belong to the result, ties included.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadfacts.llm.storage import stored

#: Candidates in a block, and anchors that meet it in one task.
BLOCK_ROWS = 4096
#: So many entries of each list are read before the threshold is first looked at; after that, twice as many each time.
STEP = 128
SCALE = 256

_NO_BOUND = 1 << 62


class SortedLists:
    """Rows with one sorted list per dimension."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self._rising = np.argsort(vectors, axis=0, kind="stable")

    def best(self, anchor: np.ndarray, windows: np.ndarray, k: int, barred: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window ``(low, high)`` of scores, its ``k`` best rows and their scores, ties to smaller ids.

        ``barred`` marks rows that are no candidates.
        """
        used = np.flatnonzero(anchor)
        falls = anchor[used] > 0
        seen, scores = barred.copy(), np.zeros(len(self.ids), np.int64)
        found = np.zeros(0, np.int64)
        needed = windows[:, 0].copy()
        start, end = 0, STEP
        while start < len(self.ids):
            depth = np.arange(start, min(end, len(self.ids)))
            start, end = end, 3 * end - 2 * start
            rows = self._rising[np.where(falls, len(self.ids) - 1 - depth[:, None], depth[:, None]), used]
            new = np.zeros(len(seen), bool)
            new[rows] = True
            new = np.flatnonzero(new & ~seen) if len(used) else np.flatnonzero(~seen)
            seen[new] = True
            scores[new] = self.vectors[new] @ anchor
            found = np.concatenate([found, new])
            known = scores[found]
            for i, (low, high) in enumerate(windows):
                within = known[(known >= low) & (known <= high)]
                if len(within) >= k:
                    needed[i] = np.partition(within, len(within) - k)[len(within) - k]
            threshold = self.vectors[rows[-1], used] @ anchor[used]
            if threshold < needed.min() or len(found) == len(seen) - barred.sum():
                break
        out = []
        for (low, high), least in zip(windows, needed, strict=True):
            rows = found[(scores[found] >= max(low, least)) & (scores[found] <= high)]
            rows = rows[np.lexsort((self.ids[rows], -scores[rows]))[:k]]
            out.append((rows, scores[rows]))
        return out


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _dealt(anchors: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], result: str) -> DataFrame:
    """Let every part of the anchors meet every block of the rows, both of bounded size."""
    parts, blocks = (F.lit(max(1, -(-df.count() // BLOCK_ROWS))) for df in (anchors, rows))

    def own(count: Column) -> Column:
        return F.pmod(F.xxhash64("id"), count)

    def every(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), count.cast("long") - 1))

    asked = anchors.withColumn("part", own(parts)).withColumn("block", every(blocks))
    held = rows.withColumn("block", own(blocks)).withColumn("part", every(parts))
    return asked.groupBy("part", "block").cogroup(held.groupBy("part", "block")).applyInArrow(search, result)


def _found(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    """One table from columns of many small results."""
    columns = [np.concatenate([np.zeros(0, np.int64), *[np.atleast_1d(r[i]) for r in rows]]) for i in range(len(names))]
    return pa.table(dict(zip(names, columns, strict=True)))


def _positives(anchors: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """The best rows of a block that have an anchor's label, for every anchor."""
    out = []
    if len(anchors) and len(block):
        labels, ids, vectors = block["label"].to_numpy(), block["id"].to_numpy(), _matrix(block["vector"])
        any_score = np.array([[-_NO_BOUND, _NO_BOUND]])
        own_labels, own_ids, own = anchors["label"].to_numpy(), anchors["id"].to_numpy(), _matrix(anchors["vector"])
        for label in np.unique(own_labels):
            lists = SortedLists(vectors[labels == label], ids[labels == label])
            for i in np.flatnonzero(own_labels == label):
                rows, scores = lists.best(own[i], any_score, k, lists.ids == own_ids[i])[0]
                out.append((np.full(len(rows), own_ids[i]), lists.ids[rows], scores))
    return _found(out, ("id", "positive_id", "positive_score"))


def _negatives(anchors: pa.Table, block: pa.Table, k: int, low_percent: int, high_percent: int) -> pa.Table:
    """The best rows of a block with another label than the anchor's, for every positive's window of scores."""
    out = []
    if len(anchors) and len(block):
        labels, lists = block["label"].to_numpy(), SortedLists(_matrix(block["vector"]), block["id"].to_numpy())
        own = _matrix(anchors["vector"])
        for i, (anchor, label, positives) in enumerate(zip(*(anchors[c].to_pylist() for c in ("id", "label", "positives")))):
            scores = np.array([p["positive_score"] for p in positives])
            windows = np.stack([-(-scores * low_percent // 100), scores * high_percent // 100], axis=1)
            best = lists.best(own[i], windows, k, labels == label)
            for positive, (rows, found) in zip(positives, best, strict=True):
                same = [np.full(len(rows), x) for x in (anchor, positive["positive_id"], positive["positive_score"])]
                out.append((*same, lists.ids[rows], found))
    return _found(out, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Mine hard negatives: ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Components are multiplied by ``SCALE`` and rounded down. Each row where
    ``is_anchor`` holds has up to ``positives`` positives, and each of these up
    to ``negatives`` negatives, whose scores are between ``low_percent`` and
    ``high_percent`` hundredths of the positive's. Higher scores come first, ties
    go to the smaller id. A positive whose score is below zero has no negatives.

    Rows without an id or a label, and vectors that are null or empty, hold null
    or infinite components or have another length than most, take no part;
    zero vectors do. An exactly repeated row counts once; otherwise ids must not
    repeat. Components must be below a million in size. Other columns are ignored.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (
        vectors.where(finite & (F.size(vector) > 0) & F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .select(
            F.col(id_column).cast("long").alias("id"),
            F.col(label_column).cast("long").alias("label"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        )
        .distinct()
    )
    rows = stored(rows, "vectors")
    most = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (most["n"] if most else 0))
    anchors, rows = rows.where("asks").drop("asks"), rows.drop("asks")

    near = _dealt(
        anchors, rows, lambda a, b: _positives(a, b, positives), "id long, positive_id long, positive_score long"
    )
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id"))
    chosen = near.withColumn("place", place).where((F.col("place") <= positives) & (F.col("positive_score") >= 0))
    windows = chosen.groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    hard = _dealt(
        stored(anchors.join(windows, "id"), "anchors"),
        rows,
        lambda a, b: _negatives(a, b, negatives, low_percent, high_percent),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return (
        hard.withColumn("rank", rank)
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
