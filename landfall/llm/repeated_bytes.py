"""Remove long byte strings that also occur earlier in the corpus.

The strings are windows of ``length`` bytes.  Suffixes are put into buckets by
their first half window (the q-gram) and buckets are refined by the bucket
identifiers found at later offsets, so that a name made at one step serves the
next.  Identifiers are 64-bit hashes, which every task can make for itself.

Only anchors are bucketed: the least q-gram of every window, which equal windows
have at the same place.  The windows of one anchor are settled together where
their joint text occurred in an earlier document.  Where the q-gram occurred
but the joint text didn't, they are refined: first in blocks of eight windows,
then one by one.  Counts that combine before the shuffle decide all of it, so
no frequent passage has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.staging import staged, table

LENGTH = 100
BLOCK = 8  # windows refined together before single ones
CHUNK = 1 << 21  # bytes handled at a time
BASE = 0x9E3779B97F4A7C15
PART_FIELDS = "core long, name long, doc long, base int, at int, n int, anchor int"
PART_NAMES = [f.split()[0] for f in PART_FIELDS.split(", ")]
_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(29))) * _U(0xBF58476D1CE4E5B9)
    return x ^ (x >> _U(32))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte value, and the powers of the base and of its inverse."""
    size = 2 * CHUNK
    letters = _mix(np.arange(1, 257, dtype=_U) * _U(BASE))
    powers = [np.full(size, b, _U) for b in (BASE, pow(BASE, -1, 1 << 64))]
    for p in powers:
        p[0] = 1
    return letters, *(np.cumprod(p, dtype=_U) for p in powers)


def gram_ids(data: np.ndarray, q: int) -> np.ndarray:
    """The bucket identifier of the q-gram at every offset."""
    letters, up, down = _tables()
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(letters[data] * up[: len(data)], out=sums[1:])
    return _mix((sums[q:] - sums[:-q]) * down[: len(data) - q + 1])


def span_names(ids: np.ndarray, start: np.ndarray, stop: np.ndarray, q: int) -> np.ndarray:
    """Names of the texts ``[start, stop)`` from the bucket identifiers at offsets q apart."""
    name = _mix(ids[start] + (stop - start).astype(_U))
    for step in range(1, -(-int((stop - start).max(initial=0)) // q)):
        name = _mix(name * _U(BASE) + ids[np.minimum(start + step * q, stop - q)])
    return name


def least_grams(ids: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` offsets, where its least identifier stands, the first if tied."""
    low, at, k = ids, np.arange(len(ids), dtype=np.int32), 1

    def join(gap: int) -> tuple[np.ndarray, np.ndarray]:
        later = low[gap:] < low[: len(low) - gap]
        return np.where(later, low[gap:], low[: len(low) - gap]), np.where(later, at[gap:], at[: len(at) - gap])

    while 2 * k <= width:
        (low, at), k = join(k), 2 * k
    return join(width - k)[1] if width > k else at


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum([0, *map(len, texts)])
    return np.frombuffer(b"".join(texts), np.uint8), ends


def anchored_parts(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Windows with the same anchor, for texts of at least ``length`` bytes each.

    Returns ``core, name, text, at, n, anchor``: the anchor's bucket, the name of the
    joint text, which text it is in, the first of the ``n`` windows and the anchor.
    """
    q = length // 2
    data, ends = _joined(texts)
    ids = gram_ids(data, q)
    anchor = least_grams(ids, length - q + 1)
    begins = np.ones(len(anchor), bool)
    begins[1:] = anchor[1:] != anchor[:-1]
    begins[ends[1:-1]] = True  # a new text
    last = ends[1:] - length  # the last window of each text
    begins[last[:-1] + 1] = True
    first = np.flatnonzero(begins)
    n = np.diff(np.append(first, len(anchor)))
    text = np.searchsorted(ends, first, side="right") - 1
    first, n, text = (x[first <= last[text]] for x in (first, n, text))
    names = span_names(ids, first, first + n - 1 + length, q)
    return ids[anchor[first]], names, text, first - ends[text], n, anchor[first] - ends[text]


def block_parts(texts: list[bytes], anchors: np.ndarray, length: int, block: int) -> tuple[np.ndarray, ...]:
    """The windows of pieces in blocks, laid out from the anchor; the same columns as ``anchored_parts``.

    All windows of a block share its core, so equal windows are in blocks of equal core.
    """
    q = length // 2
    data, ends = _joined(texts)
    ids = gram_ids(data, q)
    windows = np.diff(ends) - length + 1
    text = np.repeat(np.arange(len(texts)), windows)
    at = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    turn = (anchors[text] - at) // block  # a window's block, by how far the anchor is into it
    begins = np.ones(len(text), bool)
    begins[1:] = (turn[1:] != turn[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(begins)
    n = np.diff(np.append(first, len(text)))
    text, at, turn = text[first], at[first], turn[first]
    start = ends[text] + at
    names = span_names(ids, start, start + n - 1 + length, q)
    latest = ends[text] + anchors[text] - turn * block
    cores = span_names(ids, latest, latest - block + 1 + length, q)
    return cores, names, text, at, n, anchors[text]


def _parts(pieces: DataFrame, length: int, block: int | None) -> DataFrame:
    """Parts of all pieces ``(doc, base, anchor, text)``; no ``block`` means by anchor."""

    def cut(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        docs, bases, anchors, texts = zip(*rows)
        inside = np.array(anchors) - np.array(bases)
        found = anchored_parts(texts, length) if block is None else block_parts(texts, inside, length, block)
        core, name, text, at, n, anchor = found
        doc, base = np.array(docs, np.int64)[text], np.array(bases)[text]
        columns = [core.view(np.int64), name.view(np.int64), doc, base, base + at, n, base + anchor]
        kinds = [pa.int64()] * 3 + [pa.int32()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], PART_NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc, base, anchor, text in zip(*(c for c in batch.columns)):
                text = text.as_py()
                # Long texts go in chunks that overlap by all but one byte of a window.
                for at in range(0, max(1, len(text) - length + 1), CHUNK // 2):
                    chunk = text[at : at + CHUNK // 2 + length - 1]
                    if held and size + len(chunk) > CHUNK:
                        yield from cut(held)
                        held, size = [], 0
                    held.append((doc.as_py(), base.as_py() + at, anchor.as_py(), chunk))
                    size += len(chunk)
        if held:
            yield from cut(held)

    return pieces.select("doc", "base", "anchor", "text").mapInArrow(run, PART_FIELDS)


def _settle(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sort parts into ``(repeated, open)``.

    Repeated parts have a name that occurs earlier.  Open ones are the first of
    their name, but their core has other names too, so some of their windows may
    occur elsewhere.  Parts whose core occurs once are neither.
    """
    cores = parts.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select(F.bitwise_not("core").alias("c"))
    shared = staged(parts.join(cores, F.bitwise_not("core") == F.col("c"), "left_semi"), "shared-parts")
    place = F.struct("doc", "at")
    first = shared.groupBy(F.col("name").alias("f")).agg(F.min(place).alias("first"))
    mixed = shared.groupBy(F.col("core").alias("c")).agg((F.min("name") < F.max("name")).alias("mixed"))
    judged = shared.join(staged(first, "first-places"), F.col("name") == F.col("f")).join(staged(mixed, "mixed-cores"), F.col("core") == F.col("c"))
    judged = staged(judged.withColumn("repeated", place > F.col("first")).where("repeated or mixed").select(
        "doc", "base", "at", "n", "anchor", "repeated"
    ), "judged-parts")
    return judged.where("repeated"), judged.where("not repeated")


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """The bytes to remove: ``(doc, spans)`` with spans ``(start, stop)`` that may overlap."""
    whole = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    whole = whole.where(F.col("doc").isNotNull() & (F.octet_length("text") >= length))
    pieces = whole.select("doc", F.lit(0).alias("base"), F.lit(0).alias("anchor"), "text")
    found = []
    for block in (None, BLOCK, 1):
        repeated, open_ = _settle(_parts(pieces, length, block))
        found.append(repeated.select("doc", F.struct(F.col("at").alias("start"), (F.col("at") + F.col("n") - 1 + length).alias("stop")).alias("span")))
        if block != 1:
            # Parts of a long text name the chunk they were found in, but pieces are whole texts at first.
            base = F.lit(0) if block is None else F.col("base")
            wanted = open_.select(F.col("doc").alias("d"), base.alias("b"), F.struct("at", "n", "anchor").alias("x"))
            wanted = wanted.groupBy("d", "b").agg(F.collect_set("x").alias("wanted"))
            cut = pieces.select("doc", "base", "text").join(wanted, (F.col("doc") == F.col("d")) & (F.col("base") == F.col("b")))
            cut = cut.select("doc", "base", "text", F.explode("wanted").alias("x"))
            part = F.substring("text", F.col("x.at") - F.col("base") + 1, F.col("x.n") - 1 + length)
            pieces = staged(cut.select("doc", F.col("x.at").alias("base"), "x.anchor", part.alias("text")), "open-pieces")
    return reduce(DataFrame.union, found).groupBy("doc").agg(F.collect_set("span").alias("spans"))


RESULT_FIELDS = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, keep_text: bool = True
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same one;
    strings are judged on the input.  Returns ``doc_id, n_bytes, n_removed, n_spans,
    kept`` (the bytes left, unless ``keep_text`` is false) and ``kept_sha256``, one row
    per input row.  Null texts are empty.  Rows without an id keep their text and
    count for no other.  Ids name documents: rows that repeat one must have the same
    text, and get the same result.  Other columns are ignored.
    """
    spans = staged(repeated_spans(docs, doc_id, text, length), "repeated-spans").withColumnRenamed("doc", "d")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, data, found in zip(*batch.columns):
                data = data.as_py() or b""
                left, at, removed, n = [], 0, 0, 0
                reach = -1
                for start, stop in sorted((x["start"], x["stop"]) for x in found.as_py() or []):
                    if start > reach:
                        n += 1
                        left.append(data[at:start])
                    removed += max(0, stop - max(start, reach))
                    at = reach = max(reach, stop)
                left = b"".join([*left, data[at:]])
                digest = hashlib.sha256(left).hexdigest()
                rows.append((doc.as_py(), len(data), removed, n, left if keep_text else None, digest))
            kinds = [*[pa.int64()] * 4, pa.binary(), pa.string()]
            columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 6, kinds)]
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in RESULT_FIELDS.split(", ")])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    joined = rows.join(spans, F.col("doc_id") == F.col("d"), "left").select("doc_id", "text", "spans")
    made = joined.mapInArrow(run, RESULT_FIELDS)
    return made if keep_text else made.drop("kept")


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without repeated strings of 100 bytes."""
    return remove_repeats(table(spark, folder, "documents"), keep_text=False)
