"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.staging import staged


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Each link of ``(a, b)`` with ``low``, the least of ``a`` and all its partners.

    The join uses the complement of the node, so that Spark deals both sides
    out anew and adaptive execution can split a node with very many links.
    """
    low = links.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    return links.join(low, F.bitwise_not("a") == F.bitwise_not("node")).select("a", "b", "low")


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the least node it can reach.

    ``links`` has two columns of long ids.  Alternates large-star and small-star
    steps: each node hands its larger, then its smaller partners to the least
    one, until every component is a star.  The number of rounds grows with the
    logarithm of the longest chain.  Returns ``(node, root)`` for all nodes with
    a partner, roots excluded; null ends and links of a node to itself are ignored.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    now = staged(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        both = now.union(now.select("b", "a"))
        large = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _least_neighbour(large)
        now = staged(
            small.select("a", F.col("low").alias("b")).union(small.where("b > low").select("b", "low")).distinct(), "links"
        )
