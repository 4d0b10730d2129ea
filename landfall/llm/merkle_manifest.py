"""A Merkle tree over a table, with an inclusion proof for every row.

Rows are leaves.  Per group they are ordered, and every eight consecutive nodes
become the digest of the eight, until one is left.  The groups' roots are joined
the same way into one root.

The nodes are stored by content: each digest with the digests that it was made
of.  Proofs come from a descent through these records.  From the root, the digits
of a leaf's rank (in base eight) name the child to follow; the other children go
into the proof.  Leaves below one node share the way to it, so it is walked once.
A proof lists the way back from the leaf, so its segments are reversed at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.staging import staged

FAN = 8


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the concatenated texts."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value with its length in bytes, so that no two rows look alike."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return digest(*[part(c) for c in columns])


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a proof; another leaf leads elsewhere."""
    return F.aggregate(path, leaf, lambda own, s: digest(s["before"], own, s["after"]))


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``rank`` (from 0) within the group, and ``n``, the group's size.

    Rows are dealt out by range, so a group may span many tasks.  The numbers that
    Spark gives to the sorted rows rise without a gap inside a task; the counts of
    tasks before it, one row for each task and group, make them ranks.
    """
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = staged(placed.withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    task = F.shiftright("at", 33)
    cells = placed.groupBy(F.col(group).alias("of"), task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("size"))
    # A group has one cell a task at most.
    own = Window.partitionBy("of")
    before = F.coalesce(F.sum("size").over(own.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = cells.select("of", "task", (before - F.col("first")).alias("shift"), F.sum("size").over(own).alias("n"))
    here = F.col(group).eqNullSafe(F.col("of")) & (task == F.col("task"))
    return placed.join(offsets, here).withColumn("rank", F.col("at") + F.col("shift")).drop("of", "task", "at", "shift")


def grow(nodes: DataFrame) -> list[DataFrame]:
    """Join nodes ``(g, rank, n, digest)`` upwards until each group ``g`` has one.

    Returns the records of every level, from the lowest: ``(g, rank, n, digest,
    children)``.  ``n`` is the number of nodes of the group on that level.
    """
    levels = []
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        children = F.transform(F.sort_array(F.collect_list(F.struct("rank", "digest"))), lambda x: x["digest"])
        made = nodes.where("n > 1").groupBy("g", F.shiftright("rank", 3).alias("rank"), F.ceil(F.col("n") / FAN).alias("n")).agg(
            children.alias("children")
        )
        nodes = staged(made.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "tree-level")
        levels.append(nodes)
        most = -(-most // FAN)
    return levels


def step(children: Column, digit: Column) -> Column:
    """The siblings of one child, those before it and those after it."""
    join = lambda start, n: F.array_join(F.slice(children, start, n), "")
    return F.struct(join(F.lit(1), digit).alias("before"), join(digit + 2, F.lit(FAN)).alias("after"))


def look_up(front: DataFrame, level: DataFrame) -> DataFrame:
    """Add the children of each node, by its digest; equal nodes have one record."""
    records = level.select(F.col("digest").alias("d"), "children").dropDuplicates(["d"])
    return front.join(records, F.col("digest") == F.col("d")).drop("d")


def descend(roots: DataFrame, levels: list[DataFrame], floor: int = 0) -> DataFrame:
    """Walk from the roots ``(g, rank, digest, height, path, ...)`` down to the nodes at height ``floor``.

    ``height`` is the number of levels below a node.  Returns the rows reached, and
    roots that are lower; the way to each, from the root, is in ``path``.
    """
    carried = [c for c in roots.columns if c not in ("g", "rank", "digest", "height", "path")]
    reached = roots.where(F.col("height") <= floor)
    front = None
    for height in range(len(levels), floor, -1):
        starts = roots.where(F.col("height") == height)
        front = look_up(starts if front is None else front.unionByName(starts), levels[height - 1])
        front = front.select("g", "rank", "path", "children", *carried, F.posexplode("children").alias("digit", "child")).select(
            "g", (F.col("rank") * FAN + F.col("digit")).alias("rank"), F.col("child").alias("digest"),
            F.lit(height - 1).alias("height"), F.array_append("path", step(F.col("children"), F.col("digit"))).alias("path"), *carried,
        )
        front = staged(front, "tree-paths")
    return reached if front is None else reached.unionByName(front)


def prove(leaves: DataFrame, group: str = "lang", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Build the tree over ``leaves`` and prove each one.

    Groups are ordered bytewise and leaves by ``order``, null first in both; rows
    that agree in it go by their digest, so the root doesn't depend on the order of
    the input.  Returns the columns of ``leaves`` with ``subroot`` (the group's root),
    ``root`` and ``path``: for each level from leaf to root, the siblings ``before`` and
    ``after``, concatenated.  Columns of the input with these names are replaced.  A group
    of one row has its leaf as its root.  Repeated rows are leaves of their own.  An empty
    table gives no rows.
    """
    names = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    packed = leaves.select(
        F.col(group).alias("g"), F.col(order).alias("o"), F.col(leaf).alias("digest"), F.struct(*names).alias("row")
    )
    # Written first, as dealing out by range reads its input twice.
    rows = staged(ranked(staged(packed, "leaves"), "g", ["o", "digest"]), "ranked-leaves")
    levels = grow(rows.select("g", "rank", "n", "digest"))

    tops = rows.where("n = 1").select("g", "digest", F.lit(0).alias("height"))
    for height, level in enumerate(levels, 1):
        tops = tops.union(level.where("n = 1").select("g", "digest", F.lit(height)))
    # Groups are numbered like leaves; the upper tree has a single group.
    tops = staged(ranked(tops.select(F.lit(0).alias("all"), "*"), "all", ["g"]), "group-roots")
    upper = grow(tops.select(F.lit(0).alias("g"), "rank", "n", "digest"))
    if upper:
        top = upper[-1].select("digest").first()[0]
    else:
        top = next((r[0] for r in tops.select("digest").collect()), None)  # one group at most

    start = leaves.sparkSession.createDataFrame(
        [(0, 0, top, len(upper), [])],
        "g int, rank long, digest string, height int, path array<struct<before string, after string>>",
    )
    reached = descend(start, upper).select(F.col("rank").alias("r"), "path")
    roots = tops.join(reached, F.col("rank") == F.col("r")).select(
        "g", F.lit(0).cast("long").alias("rank"), "digest", "height", "path", F.col("digest").alias("subroot")
    )
    # The last step is taken where the leaves are, so that eight of them share one way to their parent.
    parents = descend(roots, levels, 1)
    lone = parents.where("height = 0").withColumn("children", F.lit(None).cast("array<string>"))
    parents = look_up(parents.where("height = 1"), levels[0]).unionByName(lone) if levels else lone
    parents = parents.select(F.col("g").alias("pg"), F.col("rank").alias("pr"), "subroot", "path", "children")
    found = rows.join(parents, F.col("g").eqNullSafe(F.col("pg")) & (F.shiftright("rank", 3) == F.col("pr")))
    last = step(F.col("children"), (F.col("rank") % FAN).cast("int"))
    path = F.when(F.col("children").isNull(), F.col("path")).otherwise(F.array_append("path", last))
    return found.select("row.*", "subroot", F.lit(top).alias("root"), F.reverse(path).alias("path"))


def document_leaf(text: Column) -> Column:
    """The leaf of a row of ``documents``, with ``text`` as its text."""
    return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
