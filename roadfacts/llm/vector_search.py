"""Nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample; then every vector goes to a leaf. A
query visits leaves best bin first: a priority queue holds the nodes seen so far
by the distance of their centres, and the nearest is opened next. How many
leaves are visited is calibrated on the sample, widening until the wanted recall
is reached. Distances are then computed exactly, leaf by leaf.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadfacts.llm.storage import spread, stored

#: The tree is fitted on so many vectors at most, chosen by a hash of their ids.
SAMPLE = 16_384
BRANCHES = 8
#: A node with more sample vectors than this is split.
LEAF_SAMPLE = 64
CALIBRATION_QUERIES = 256
RECALL = 0.97
#: Leaves are searched in blocks of about so many vectors, for about as many queries at a time.
BLOCK_ROWS = 4096


@dataclass
class Node:
    """``leaf`` is its number, or -1 for a node with children."""

    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


class Tree:
    def __init__(self, sample: np.ndarray):
        self.leaves = 0
        self._random = np.random.default_rng(7)
        self.root = self._grown(sample)

    def _grown(self, rows: np.ndarray) -> Node:
        if len(rows) > LEAF_SAMPLE:
            centres, nearest = self._means(rows)
            kinds = np.unique(nearest)
            if len(kinds) > 1:
                return Node(centres[kinds], [self._grown(rows[nearest == k]) for k in kinds])
        self.leaves += 1
        return Node(leaf=self.leaves - 1)

    def _means(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centres = rows[self._random.choice(len(rows), BRANCHES, replace=False)]
        for _ in range(12):
            nearest = _squares(rows, centres).argmin(axis=1)
            centres = np.stack([rows[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
        return centres, _squares(rows, centres).argmin(axis=1)

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each vector, by the nearest centre on every level."""
        out = np.zeros(len(rows), np.int64)
        todo = [(self.root, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if node.leaf >= 0:
                out[at] = node.leaf
            elif len(at):
                nearest = _squares(rows[at], node.centres).argmin(axis=1)
                todo += [(child, at[nearest == k]) for k, child in enumerate(node.children)]
        return out

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0, self.root)]
        count = 0
        while queue:
            _, _, node = heapq.heappop(queue)
            if node.leaf >= 0:
                yield node.leaf
                continue
            for distance, child in zip(_squares(query[None], node.centres)[0].tolist(), node.children, strict=True):
                count += 1
                heapq.heappush(queue, (distance, count, child))

    def calibrated_visits(self, sample: np.ndarray, neighbours: int) -> int:
        """The fewest leaf visits that find ``RECALL`` of the sample's neighbours within the sample."""
        leaves, needed = self.assign(sample), []
        for i in self._random.permutation(len(sample))[:CALIBRATION_QUERIES]:
            order = np.empty(self.leaves, np.int64)
            order[list(self.visit(sample[i]))] = np.arange(1, self.leaves + 1)
            distances = _squares(sample[i][None], sample)[0]
            distances[i] = np.inf
            nearest = np.argsort(distances, kind="stable")[: min(neighbours, len(sample) - 1)]
            needed.append(order[leaves[nearest]])
        needed = np.sort(np.concatenate(needed)) if needed else np.zeros(0, np.int64)
        return int(needed[min(int(len(needed) * RECALL), len(needed) - 1)]) if len(needed) else 1


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances, up to rounding, of all rows of ``a`` to those of ``b``."""
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and not all are zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def dealt(routed: DataFrame, index: DataFrame, sizes: dict[int, int]) -> tuple[DataFrame, DataFrame]:
    """Queries and vectors by ``leaf, block, part``, so that no group is large on either side.

    The vectors of a leaf are cut into blocks and the queries that visit it into
    parts; each block meets each part. ``sizes`` has the number of vectors by leaf.
    """
    visits = routed.select("id", "vector", F.explode("leaves").alias("leaf"))
    asking = {r["leaf"]: r["count"] for r in visits.groupBy("leaf").count().collect()}  # one row per leaf of the tree
    cuts = [(leaf, -(-n // BLOCK_ROWS), -(-asking[leaf] // BLOCK_ROWS)) for leaf, n in sizes.items() if leaf in asking]
    cuts = F.broadcast(routed.sparkSession.createDataFrame(cuts, "leaf long, blocks long, parts long"))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    asked = visits.join(cuts, "leaf").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    held = index.join(cuts, "leaf").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    return (
        asked.select("id", "vector", "leaf", every("blocks").alias("block"), "part"),
        held.select("id", "vector", "leaf", "block", every("parts").alias("part")),
    )


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, neighbours: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Find near rows for every row where ``is_query`` holds: ``(query_id, rank, id, score)``.

    The score is the Euclidean distance in double precision; ties go to the
    smaller id. A query is no candidate of its own, equal vectors are. Null and
    zero vectors and those with null or infinite components take no part, nor do
    vectors of another length than most. Ids must not repeat; other columns are
    ignored. With fewer candidates than ``neighbours``, all are returned.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column)
    rows = vectors.where(usable(vector)).select(
        F.col(id_column).alias("id"), vector.cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    most = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (most["n"] if most else 0))
    sample = rows.select("vector", F.xxhash64("id").alias("order")).orderBy("order").limit(SAMPLE).toArrow()
    sample = _matrix(sample.column("vector").combine_chunks()) if len(sample) else np.zeros((0, 1))
    tree = Tree(sample)
    visits = tree.calibrated_visits(sample, neighbours)
    shared = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = pa.array(shared.value.assign(_matrix(batch.column("vector"))))
                yield pa.record_batch([*batch.columns, leaves], names=["id", "vector", "asks", "leaf"])

    index = stored(rows.mapInArrow(place, "id long, vector array<double>, asks boolean, leaf long"), "vectors")
    sizes = {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().collect()}  # one row per leaf of the tree

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for query in _matrix(batch.column("vector")) if batch.num_rows else ():
                met, leaves = 0, []
                for visited, leaf in enumerate(shared.value.visit(query)):
                    if visited >= visits and met > neighbours:
                        break
                    met += sizes.get(leaf, 0)
                    leaves.append(leaf)
                out.append(leaves)
            yield pa.record_batch([*batch.columns, pa.array(out, pa.list_(pa.int64()))], names=["id", "vector", "leaves"])

    routed = spread(index.where("asks").select("id", "vector"), "id").mapInArrow(
        route, "id long, vector array<double>, leaves array<long>"
    )
    asked, held = dealt(stored(routed, "routes"), index, sizes)

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(block):
            ids, own = block["id"].to_numpy(), _matrix(block["vector"].combine_chunks())
            for query_id, query in zip(queries["id"].to_numpy(), _matrix(queries["vector"].combine_chunks()), strict=True):
                scores = np.sqrt(((own - query) ** 2).sum(axis=1))
                scores[ids == query_id] = np.inf
                # Only rows as near as the last of the nearest have to be sorted.
                last = np.partition(scores, neighbours - 1)[neighbours - 1] if len(scores) > neighbours else np.inf
                best = np.flatnonzero((scores <= last) & (ids != query_id))
                best = best[np.lexsort((ids[best], scores[best]))[:neighbours]]
                found.append((np.full(len(best), query_id), ids[best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        return pa.table(dict(zip(("query_id", "id", "score"), columns, strict=True)))

    found = (
        asked.groupBy("leaf", "block", "part")
        .cogroup(held.groupBy("leaf", "block", "part"))
        .applyInArrow(search, "query_id long, id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.select("query_id", rank.alias("rank"), F.col("id").alias(id_column), "score").where(
        F.col("rank") <= neighbours
    )
