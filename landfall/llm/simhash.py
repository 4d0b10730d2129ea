"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per bit position of the shingle hashes, set where
more than half of the hashes have it set.  Two documents are linked when their
fingerprints differ in few bits.

Candidates come from a generalised pigeonhole search.  The 64 bits are split
into groups, correlated bits together, and every group gets a threshold of its
own (-1 leaves the group out).  If the thresholds plus one sum to the largest
distance plus one, then two linked fingerprints are within the threshold in at
least one group.  Dynamic programming picks the thresholds with the fewest
estimated candidates.  Candidates are verified through meeting points: each
emits the values within half the distance of itself, and two fingerprints are
linked exactly when they share such a value.  Few fingerprints can surround
one value, so no group of near copies, however large, is compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.components import connected_components
from landfall.llm.staging import staged, table

BITS = 64
CHUNK = 1 << 16  # shingles hashed at a time, which bounds memory for long texts


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, CHUNK):
        spans = zip(starts[i : i + CHUNK], ends[i : i + CHUNK])
        hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row, whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _bit_counts(values: DataFrame) -> np.ndarray:
    """How many fingerprints have each pair of bits set: a 64 x 64 matrix over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            raw = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False)).view(np.uint8)
            bits = np.unpackbits(raw, bitorder="little").reshape(-1, BITS).astype(np.float32)
            total += bits.T @ bits
        cells = total.astype(np.int64).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(range(cells.size), pa.int32()), pa.array(cells)], ["cell", "n"])

    sums = values.select("fingerprint").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(BITS * BITS)
    for row in sums.collect():  # always 64 x 64 cells
        out[row.cell] = row.n
    return out.reshape(BITS, BITS)


def bit_groups(pairs: np.ndarray, groups: int) -> list[list[int]]:
    """Split the bits into groups of nearly equal width, correlated bits together."""
    n = max(pairs.diagonal().max(), 1.0)
    p = pairs.diagonal() / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    tied = np.abs(pairs / n - np.outer(p, p)) / np.outer(spread, spread)
    left, out = list(range(BITS)), []
    for g in range(groups):
        width = -(-len(left) // (groups - g))
        own = [max(left, key=lambda b: tied[b, left].sum())]
        left.remove(own[0])
        while len(own) < width:
            own.append(max(left, key=lambda b: tied[b, own].sum()))
            left.remove(own[-1])
        out.append(sorted(own))
    return out


def thresholds(ones: np.ndarray, n: float, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """The estimated cost and the threshold of each group, by dynamic programming.

    ``ones`` is the share of fingerprints with each bit set.  A group's candidates
    at threshold t are estimated from the chance that two fingerprints differ in
    at most t of its bits.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        differ = np.array([1.0])
        for p in ones[group]:
            d = 2 * p * (1 - p)
            differ = np.convolve(differ, [1 - d, d])
        step: dict[int, tuple[float, list[int]]] = {}
        for t in range(-1, distance + 1):
            probes = sum(comb(len(group), k) for k in range(t + 1))
            found = n * min(1.0, n * differ[: t + 1].sum())
            cost = n * probes + found * (BITS + 1)
            for spent, (so_far, chosen) in best.items():
                if (total := spent + t + 1) <= distance + 1 and (total not in step or so_far + cost < step[total][0]):
                    step[total] = (so_far + cost, [*chosen, t])
        best = step
    return best[distance + 1]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _flips(bits: list[int], radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of the bits, the empty mask first."""
    return [_signed(sum(1 << b for b in own)) for r in range(radius + 1) for own in combinations(bits, r)]


def fingerprint_links(values: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``distance`` bits of each other.

    ``values`` has distinct fingerprints.  Not every near pair gets a row of its
    own, but each is joined by a path of rows, and no row joins fingerprints
    further apart than ``distance``.
    """
    pairs = _bit_counts(values)
    n = float(values.count())
    share = pairs.diagonal() / max(n, 1.0)
    _, chosen, groups = min(
        (*thresholds(share, n, own, distance), own) for m in range(1, distance + 3) if (own := bit_groups(pairs, m))
    )
    value = F.col("fingerprint")
    probes = None
    for g, (bits, limit) in enumerate(zip(groups, chosen)):
        if limit < 0:
            continue
        flips = F.explode(F.array(*[F.lit(x).cast("long") for x in _flips(bits, limit)]))
        mask = F.lit(_signed(sum(1 << b for b in bits))).cast("long")
        own = values.select("fingerprint", flips.alias("flip")).select(
            F.lit(g).alias("part"), value.bitwiseAND(mask).bitwiseXOR(F.col("flip")).alias("key"), "fingerprint",
            (F.col("flip") == 0).alias("indexed"),
        )
        probes = own if probes is None else probes.union(own)
    buckets = (
        probes.groupBy("part", "key")
        .agg(
            F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"), F.max("indexed").alias("indexed"),
            F.count("*").alias("n"),
        )
        .where("indexed and low < high")
        # Most buckets of two hold strangers, which can be told at once.
        .where((F.col("n") > 2) | (F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= distance))
        .select(F.col("part").alias("p"), F.bitwise_not("key").alias("k"))
    )
    hit = (F.col("part") == F.col("p")) & (F.bitwise_not("key") == F.col("k"))
    candidates = probes.join(buckets, hit, "left_semi").select("fingerprint").distinct()

    near, far = distance // 2, -(-distance // 2)
    flips = F.explode(F.array(*[F.lit(x).cast("long") for x in _flips(list(range(BITS)), far)]))
    points = candidates.select("fingerprint", flips.alias("flip")).select(
        value.bitwiseXOR(F.col("flip")).alias("point"), "fingerprint",
        F.when(F.bit_count("flip") <= near, value).alias("centre"),
    )
    met = points.groupBy("point").agg(F.min("centre").alias("a"), F.collect_list("fingerprint").alias("all"))
    return met.where("a is not null and size(all) > 1").select("a", F.explode("all").alias("b")).where("a != b").distinct()


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Fingerprint every document and name the group of near duplicates it belongs to.

    Returns ``(doc_id, fingerprint, component_id)``, one row per input row, where
    ``component_id`` is the least doc_id that links can reach, the own one included.
    Null and empty texts have fingerprint 0 and are linked like any other.  Rows
    with a null id take part; their group is null if no member has an id.  Repeated
    rows stay; other columns are ignored.
    """
    rows = staged(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    values = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprint-values")
    roots = connected_components(fingerprint_links(values, distance))
    rooted = values.join(roots, values.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = staged(rooted, "fingerprint-roots")
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    least = least.select(F.bitwise_not("root").alias("r"), "component_id")
    groups = rooted.join(least, F.bitwise_not("root") == F.col("r")).select(F.col("fingerprint").alias("f"), "component_id")
    return rows.join(groups, rows.fingerprint == groups.f).select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, the one with the least id.

    Returns the columns of ``docs``.  Rows that repeat both id and text are left once.
    Rows without an id all stay, as no id tells them apart.
    """
    first = near_duplicates(docs, doc_id, text).where("doc_id = component_id").select(F.col("doc_id").alias("__id")).distinct()
    # What is joined grows with the corpus, so the texts are dealt out by key at every size.
    kept = docs.join(staged(first, "first-documents").hint("merge"), F.col(doc_id) == F.col("__id")).drop("__id").dropDuplicates([doc_id, text])
    return kept.unionByName(docs.where(F.col(doc_id).isNull()))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
