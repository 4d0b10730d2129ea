"""Recognise near copies of a text, so that they count as one document.

The pairs of neighbouring words of a text are dealt into a few parts by their
hashes, and the smallest hashes of each part make one mark.  An edited word
changes four pairs at most, so most marks of a text outlive it.  Texts that
share a passage only differ in every part and hence in every mark.

A text with too few words for marks is a document of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.staging import staged

PARTS = 8  # marks of a text; a power of two
PART_PAIRS = 8  # smallest hashes that make a mark
LEAST_PAIRS = 4  # a part with fewer has no mark


def once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once a row however often it is used."""
    return F.transform(F.array(value), use)[0]


def copy_marks(words: Column) -> Column:
    """The marks of a text, from its words; near copies have some in common."""

    def pairs(own: Column) -> Column:
        first = F.slice(own, 1, F.greatest(F.size(own) - 1, F.lit(0)))
        hashes = F.sort_array(F.transform(first, lambda w, i: F.xxhash64(w, F.get(own, i + 1))))
        # Twice as many as needed, as parts differ in size.
        return F.slice(F.array_distinct(hashes), 1, 2 * PARTS * PART_PAIRS)

    def mark(hashes: Column, part: int) -> Column:
        own = F.slice(F.filter(hashes, lambda h: h.bitwiseAND(F.lit(PARTS - 1)) == part), 1, PART_PAIRS)
        return once(own, lambda x: F.when(F.size(x) >= LEAST_PAIRS, F.xxhash64(x)))

    return once(once(words, pairs), lambda x: F.array_compact(F.array(*[mark(x, k) for k in range(PARTS)])))


def copy_groups(texts: DataFrame) -> DataFrame:
    """Group near copies, from ``(text_hash, marks)``.

    Returns ``(copy_hash, copies)``: the hash of each text that has near copies, and
    a value that these share.  Other texts have no row.
    """
    pairs = staged(texts.select("text_hash", F.explode("marks").alias("mark")).distinct(), "copy-marks")
    shared = pairs.groupBy("mark").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    near = staged(pairs.join(shared, "mark"), "shared-marks")
    # A text goes by its most frequent mark.  If an edit took that one, another mark leads to it.
    top = near.groupBy("text_hash").agg(F.max(F.struct("n", "mark")).alias("top"))
    leading = near.join(top, "text_hash").groupBy("mark").agg(F.max("top").alias("leading"))
    groups = near.join(leading, "mark").groupBy("text_hash").agg(F.max("leading").alias("leading"))
    return groups.select(F.col("text_hash").alias("copy_hash"), F.col("leading.mark").alias("copies"))
