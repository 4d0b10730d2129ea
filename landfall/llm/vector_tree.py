"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under a leaf.
A query walks the tree best bin first: a priority queue holds the branches not
yet taken, and the nearest goes next.  How many leaves it visits is calibrated
on sample queries, widening until they find the wanted share of their true
neighbours.  The visited leaves are searched in full.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.staging import staged, table

SAMPLE_ROWS = 20_000  # most vectors that the tree is fitted on
BRANCHES, LEAF_ROWS = 8, 64  # children of a node; sample rows below which a node stays whole
CALIBRATION_QUERIES = 200
WANTED_RECALL = 0.97
BLOCK_ROWS = 20_000  # vectors of one leaf that a task holds


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest part first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class KMeansTree:
    """Nodes as arrays: ``centres[node]`` are the directions of its children."""

    def __init__(self, sample: np.ndarray, branches: int = BRANCHES, leaf_rows: int = LEAF_ROWS, seed: int = 7) -> None:
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []  # a child below zero is the leaf -1 - child
        self.leaves = 0
        self._grow(sample, branches, leaf_rows, np.random.default_rng(seed))

    def _grow(self, rows: np.ndarray, branches: int, leaf_rows: int, rng: np.random.Generator) -> int:
        node = len(self.centres)
        centres = rows[rng.choice(len(rows), min(branches, len(rows)), replace=False)]
        for _ in range(12):
            own = (rows @ centres.T).argmax(axis=1)
            sums = np.stack([rows[own == c].sum(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        own = (rows @ centres.T).argmax(axis=1)
        self.centres.append(centres)
        self.children.append([])
        for c in range(len(centres)):
            below = rows[own == c]
            if leaf_rows < len(below) < len(rows):
                child = self._grow(below, branches, leaf_rows, rng)
            else:
                child, self.leaves = -1 - self.leaves, self.leaves + 1
            self.children[node].append(child)
        return node

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf under which each vector is filed."""
        out, todo = np.zeros(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            own = (rows[at] @ self.centres[node].T).argmax(axis=1)
            for c, child in enumerate(self.children[node]):
                below = at[own == c]
                if child < 0:
                    out[below] = -1 - child
                elif len(below):
                    todo.append((child, below))
        return out

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
                continue
            for score, child in zip(self.centres[node] @ query, self.children[node]):
                heapq.heappush(queue, (-float(score), child))


def leaf_visits(tree: KMeansTree, sample: np.ndarray, k: int, recall: float = WANTED_RECALL) -> int:
    """Visits after which sample queries have found ``recall`` of their ``k`` true neighbours."""
    queries = sample[:CALIBRATION_QUERIES]
    scores = queries @ sample.T
    scores[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :k]
    leaf = tree.leaf_of(sample)
    needed = []
    for q, found in zip(queries, true):
        turn = {leaf: i + 1 for i, leaf in enumerate(tree.nearest_leaves(q))}
        needed += [turn[x] for x in leaf[found]]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
    sample_rows: int = SAMPLE_ROWS, recall: float = WANTED_RECALL,
) -> DataFrame:
    """The ``k`` nearest other rows, by cosine, of every row for which ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``, ties to the smaller id, and all
    others if there are fewer than ``k``.  Rows without an id, and vectors that are
    null, zero, of an uncommon length or hold null or non-finite components take
    no part.  Rows that repeat an id count once.  Extra columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.where(F.col("vec_id").isNotNull() & finite)
    common = rows.groupBy(F.size("v").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], schema)
    dim = common.dim
    rows = rows.where(F.size("v") == dim)

    # Of equal vectors only the k + 1 least ids can be among anyone's k nearest.
    least = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    index = staged(rows.dropDuplicates(["vec_id"]).withColumn("n", least).where(F.col("n") <= k + 1).drop("n", "asks"), "vectors")
    sample = index.select("v").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
    sample = _unit(_matrix(sample.column("v"), dim))
    tree = KMeansTree(sample)
    visits = leaf_visits(tree, sample, k, recall)
    shared = spark.sparkContext.broadcast(tree)  # its size follows the sample

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = shared.value.leaf_of(_unit(_matrix(batch.column(1), dim)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["vec_id", "v", "leaf"])

    filed = staged(index.mapInArrow(file, "vec_id long, v array<double>, leaf long"), "filed-vectors")
    sizes = {r.leaf: r["count"] for r in filed.groupBy("leaf").count().collect()}  # one row a leaf of the tree

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, at = [], []
            for i, query in enumerate(_unit(_matrix(batch.column(1), dim)) if batch.num_rows else []):
                seen = taken = 0
                for leaf in shared.value.nearest_leaves(query):
                    if taken >= visits and seen > k:
                        break
                    taken, seen = taken + 1, seen + sizes.get(leaf, 0)
                    if leaf in sizes:
                        found.append(leaf)
                        at.append(i)
            picked = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(found, pa.int64())], ["vec_id", "v", "leaf"])

    asked = rows.where("asks").dropDuplicates(["vec_id"]).select("vec_id", "v").mapInArrow(visit, "vec_id long, v array<double>, leaf long")
    # A crowded leaf is dealt out as several blocks, and each query goes to all of them.
    blocks = F.element_at(F.create_map(*[F.lit(x) for leaf, n in sizes.items() for x in (leaf, -(-n // BLOCK_ROWS))]), F.col("leaf"))
    stored = filed.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks)).withColumn("asks", F.lit(False))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1).cast("array<long>"))).withColumn("asks", F.lit(True))

    def search(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy()
        ids, v = group.column("vec_id").to_numpy(), _matrix(group.column("v"), dim)
        unit = _unit(v)
        own, other = np.flatnonzero(asks), np.flatnonzero(~asks)
        out: list[tuple[int, int, float]] = []
        if len(other):
            for i in own:
                rough = np.where(ids[other] == ids[i], -np.inf, unit[other] @ unit[i])
                cut = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
                near = other[(rough >= cut - 1e-12) & (rough > -np.inf)]
                # Row by row, so that equal vectors get equal scores wherever they stand.
                scores = np.clip((unit[near] * unit[i]).sum(axis=1), -1.0, 1.0)
                best = np.lexsort((ids[near], -scores))[:k]
                out += zip([int(ids[i])] * len(best), ids[near][best].tolist(), scores[best].tolist())
        q, n, s = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(n, pa.int64()), "score": pa.array(s, pa.float64())})

    found = stored.unionByName(asked).groupBy("leaf", "block").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
