"""Mix sources to target weights by systematic sampling.

Each document of a source expects the same number of copies, the source's
target over its size.  Documents stand in order of size; their expected copies
are summed up from the first, one random offset is added, and a document is
emitted once for each whole number that its own share crosses.  As neighbours
are of similar size, the words taken stay close to the target; a few very long
documents can still move them, so the best of a few random offsets is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.staging import SPACE, staged, table

MOST_COPIES = 3
DRAWS = 16  # random offsets of which the one that comes nearest to the target is used


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``.

    Sources in code point order, null last, take the weights in turn and share
    the sum of all sizes.  No target exceeds ``most`` times its source's size;
    the excess goes to the others by weight.  A source reaches its limit in order
    of limit over weight, so running sums find the share per weight at which the
    rest stay below theirs.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    room = F.col("source_size") * most / F.col("weight")
    rows = sizes.withColumn("weight", weight).withColumn("room", room)
    order = Window.orderBy("room", F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    used = F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0))
    others = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", (F.sum("source_size").over(every) - used) / others)
    # The first source with room for its share sets the share of all that follow.
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(every)["level"]
    return rows.select(
        "source", "source_size", F.least(F.col("source_size") * float(most), F.col("weight") * level).alias("target")
    )


def mix_sources(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[int, ...] = (1, 2, 3), seed: int = 7,
) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns ``doc_id, source, size, source_size, target, copies, taken``, one row
    per input row.  ``size`` counts words, 0 for null and empty texts.  A null
    source is a source of its own.  Rows that repeat or lack an id count each for
    themselves.  Reruns give the same copies.

    Positions come from one range sort over all sources: the place inside a sorted
    partition plus what earlier partitions hold of the source.  A source may fill
    any number of partitions.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    order = ["source", "size", F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    places = staged(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        "mix-order",
    )
    places = places.withColumn("part", F.shiftright("place", 33))
    runs = places.groupBy("source", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"), F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first"))
    sizes = runs.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights).withColumnRenamed("source", "s")
    runs = runs.join(targets, F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("s"), F.col("part").alias("p"), "before", "source_size", "target"
    )
    found = places.join(runs, (F.col("part") == F.col("p")) & F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("place") + F.col("before")).alias("index")
    )

    def copies(offset: Column) -> Column:
        each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        return F.floor(each * (F.col("index") + 1) + offset) - F.floor(each * F.col("index") + offset)

    # Multiples of 2^-16, so that adding one to a long sum loses nothing.
    offsets = [F.pmod(F.xxhash64(F.lit(seed + k), "source"), F.lit(1 << 16)) / float(1 << 16) for k in range(DRAWS)]
    totals = found.groupBy("source").agg(
        F.first("target").alias("t"), *[F.sum(copies(o) * F.col("size")).alias(f"taken{k}") for k, o in enumerate(offsets)]
    )
    misses = [F.struct(F.abs(F.col(f"taken{k}") - F.col("t")), o.alias("offset")) for k, o in enumerate(offsets)]
    drawn = totals.select(F.col("source").alias("s"), F.array_min(F.array(*misses))["offset"].alias("offset"))
    mixed = found.join(drawn, F.col("source").eqNullSafe(F.col("s"))).withColumn("copies", copies(F.col("offset")))
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def take_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the mix takes it.

    Rows that share an id, or lack one, are taken equally often.
    """
    mixed = mix_sources(docs, doc_id, text, source).groupBy("doc_id").agg(F.max("copies").alias("__copies"))
    mixed = staged(mixed.where(F.col("__copies") > 0).withColumnRenamed("doc_id", "__id"), "mix-copies")
    # What is joined grows with the corpus, so the texts are dealt out by key at every size.
    taken = docs.join(mixed.hint("merge"), F.col(doc_id).eqNullSafe(F.col("__id")))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))).drop("__id", "__copies", "__copy")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: sources weigh 1, 2, 3 in turn and repeat a document at most 3 times."""
    return mix_sources(table(spark, folder, "documents"))
