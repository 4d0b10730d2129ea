"""Ranked lexical search: the best documents for each query, exactly.

The documents are ordered by a code that similar ones share, and every run of
neighbours is a block.  Each term's posting list is cut at these borders.  A block
keeps, for every term, the greatest score that the term has in one of its
documents.  The sum of these over a query's terms bounds the score of every
document in the block, so the block is skipped if the sum can't reach the query's
worst result so far, and only then.

A term's weight is ``floor(1000 * ln((2N + 2) / (2 df + 1)))``.  It is multiplied by
``10^9 tf div (1000 tf + 20 m)``, where ``m`` is ``50 + 50 n N div L`` for a document of
``n`` terms; ``N`` documents have ``L`` terms in all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.staging import staged, table

BLOCK = 128  # documents
CODE_BITS = 32
QUERY_BYTES = 4_000_000  # texts of the queries searched at a time
# Letters A-Z become small, digits and bytes beyond ASCII stay, all else parts terms.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, repeats included."""
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class Queries:
    """Queries searched together: their ids, and the numbers of their distinct terms in one array."""

    ids: list[int]
    vocabulary: dict[bytes, int]
    terms: np.ndarray
    starts: np.ndarray

    @staticmethod
    def read(items: list[tuple[int, bytes | None]]) -> Queries:
        """Queries without terms are left out."""
        vocabulary: dict[bytes, int] = {}
        found = [(i, {vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(text)}) for i, text in items]
        found = [(i, sorted(own)) for i, own in found if own]
        starts = np.cumsum([0, *[len(own) for _, own in found]])
        return Queries([i for i, _ in found], vocabulary, np.array([t for _, own in found for t in own], dtype=np.int64), starts)


def query_blocks(queries: DataFrame, item_id: str, text: str) -> Iterator[Queries]:
    """The queries, in blocks of bounded size."""
    held, size = [], 0
    for row in queries.select(F.col(item_id).cast("long"), F.col(text).cast("binary")).toLocalIterator():
        held.append((row[0], None if row[1] is None else bytes(row[1])))
        size += len(row[1] or b"") + 1
        if size >= QUERY_BYTES:
            yield Queries.read(held)
            held, size = [], 0
    if held:
        yield Queries.read(held)


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """Count the query terms of every document.

    Returns ``(doc_id, n, code, terms, counts)`` with the number of all terms in ``n``.
    ``code`` has the signs of random projections of the document's terms.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)  # bounded by QUERY_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        sides = np.random.default_rng(7).choice([-1, 1], (len(number) + 1, CODE_BITS)).astype(np.float32)
        for batch in batches:
            sizes, codes, terms, counts = [], [], [], []
            for value in batch.column(1):
                words = terms_of(value.as_py())
                sizes.append(len(words))
                own = np.array([number[w] for w in words if w in number], dtype=np.int32)
                own, times = np.unique(own, return_counts=True)
                side = np.log1p(times).astype(np.float32) @ sides[own] > 0
                codes.append(int(np.packbits(side).view(">u4")[0]))
                terms.append(own)
                counts.append(times)
            ends = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), t)) for x, t in ((terms, pa.int32()), (counts, pa.int64()))]
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(codes, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "code", "terms", "counts"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, code long, terms array<int>, counts array<long>")


def term_weights(index: DataFrame, size: int) -> tuple[np.ndarray, int, int]:
    """The weight of each query term, the number of documents with terms and that of all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, dtype=np.int64)
        for batch in batches:
            total[:size] += np.bincount(batch.column(1).flatten().to_numpy(zero_copy_only=False), minlength=size)
            n = batch.column(0).to_numpy()
            total[size:] += np.count_nonzero(n), n.sum()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "n"])

    sums = index.select("n", "terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = np.zeros(size + 2, dtype=np.int64)
    for row in sums.collect():  # one row a query term
        found[row["term"]] = row["n"]
    documents, length = int(found[size]), int(found[size + 1])
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in found[:size].tolist()]
    return np.array(weights, dtype=np.int64), documents, length


class Results:
    """The best documents of each query so far, within one task."""

    def __init__(self, queries: Queries, top: int) -> None:
        self.queries, self.top = queries, top
        self.worst = np.ones(len(queries.ids), dtype=np.int64)  # a result has a score above 0
        self.best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in queries.ids]
        self.skipped = 0

    def search_block(self, doc_ids: np.ndarray, column: np.ndarray, terms: np.ndarray, scores: np.ndarray) -> None:
        """Search documents that are given by postings: place in ``doc_ids``, term and score."""
        held, row = np.unique(terms, return_inverse=True)
        lists = np.zeros((len(held) + 1, len(doc_ids)), dtype=np.int64)
        lists[row, column] = scores
        place = np.full(len(self.queries.vocabulary), len(held))  # the last row stands for terms not held
        place[held] = np.arange(len(held))
        rows, starts = place[self.queries.terms], self.queries.starts
        bounds = np.add.reduceat(lists.max(axis=1)[rows], starts[:-1])
        reached = np.flatnonzero(bounds >= self.worst)
        self.skipped += len(bounds) - len(reached)
        for q in reached.tolist():
            found = lists[rows[starts[q] : starts[q + 1]]].sum(axis=0)
            good = np.flatnonzero(found >= self.worst[q])
            if len(good):
                score = np.concatenate([self.best[q][0], found[good]])
                ids = np.concatenate([self.best[q][1], doc_ids[good]])
                order = np.lexsort((ids, -score))[: self.top]
                self.best[q] = score[order], ids[order]
                if len(order) == self.top:
                    self.worst[q] = score[order[-1]]


def _search(index: DataFrame, queries: Queries, top: int) -> DataFrame:
    """``(query, item_id, doc_id, score)``: the best documents of each task, for every query."""
    weights, documents, length = term_weights(index, len(queries.vocabulary))
    shared = index.sparkSession.sparkContext.broadcast((queries, weights))  # bounded by QUERY_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        results = Results(queries, top)
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                ids, n, terms, counts = whole.slice(at, BLOCK).columns
                sizes = np.diff(terms.offsets.to_numpy())
                terms, tf = (x.flatten().to_numpy() for x in (terms, counts))
                m = np.repeat(50 + 50 * n.to_numpy() * documents // max(length, 1), sizes)
                scores = weights[terms] * (10**9 * tf // (1000 * tf + 20 * m))
                results.search_block(ids.to_numpy(), np.repeat(np.arange(len(sizes)), sizes), terms, scores)
        for q, (score, ids) in enumerate(results.best):
            if len(ids):
                columns = [np.full(len(ids), q), np.full(len(ids), queries.ids[q] or 0), ids, score]
                arrays = [pa.array(c, pa.int64()) for c in columns]
                if queries.ids[q] is None:
                    arrays[1] = pa.nulls(len(ids), pa.int64())
                yield pa.RecordBatch.from_arrays(arrays, ["query", "item_id", "doc_id", "score"])

    # The id in the key spreads copies, which have one code, over tasks.
    placed = index.where("doc_id is not null and size(terms) > 0").repartitionByRange("code", "doc_id").sortWithinPartitions("code", "doc_id")
    return placed.select("doc_id", "n", "terms", "counts").mapInArrow(run, "query long, item_id long, doc_id long, score long")


def rank_documents(
    queries: DataFrame, docs: DataFrame, top: int = 50, item_id: str = "item_id", query_text: str = "text",
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """The ``top`` documents of every query, from whole texts.

    Returns ``(item_id, rank, doc_id, score)``, the highest score first and equal ones
    by ascending id.  Only scores above 0 count, so queries without terms, or without
    a document that shares one, have no rows.  Null and empty documents have no
    terms.  Documents without an id count in the statistics and are never returned.
    Repeated documents and queries are ranked each by itself; other columns are ignored.
    """
    found = None
    for block in query_blocks(queries, item_id, query_text):
        if not block.ids:
            continue
        index = staged(index_documents(docs, block.vocabulary, doc_id, text), "term-counts")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        best = _search(index, block, top).withColumn("rank", rank).where(F.col("rank") <= top)
        best = staged(best.select("item_id", "rank", "doc_id", "score"), "search-results")
        found = best if found is None else found.union(best)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(table(spark, folder, "benchmark"), table(spark, folder, "documents"))
