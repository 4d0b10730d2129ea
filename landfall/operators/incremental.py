"""Raw to trans: the increment past a watermark, latest version per key, cleaning and upsert.

A version is ranked by ``load_timestamp``, then ``source_file_name``, then the
entity's raw business columns in schema order, all descending with NULLs
lowest.  The ranking is applied as ``max`` over a struct, an aggregate that
combines map-side: a key delivered millions of times collapses to one row per
partition before the shuffle, where a window would sort all its rows in one
task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.entities import Entity
from landfall.functions import standardize_text


def rank_columns(entity: Entity) -> list[str]:
    return ["load_timestamp", "source_file_name", *entity.business_columns]


def incremental_rows(raw: DataFrame, mark: _dt.datetime | Column | None) -> DataFrame:
    """Raw rows loaded strictly after ``mark``; nothing when there is no mark.

    A matching ``load_date`` bound lets the scan skip older partitions.
    """
    if mark is None:
        return raw.limit(0)
    m = F.lit(mark) if not isinstance(mark, Column) else mark
    return raw.filter((F.col("load_date") >= F.to_date(m)) & (F.col("load_timestamp") > m))


def latest_per_key(raw: DataFrame, entity: Entity, parts: int | None = None) -> DataFrame:
    """The winning raw row of each non-null key (see the module docstring).

    With ``parts``, rows are first dealt out to that many tasks by a hash of their key.
    Each then sorts its own share once, where otherwise a task sorts all rows that it reads
    before it combines them.  A key's versions meet in one task, whose sort can spill.
    """
    by = [entity.key]
    order = rank_columns(entity)
    rest = [c for c in raw.columns if c not in order and c != entity.key]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    raw = raw.filter(F.col(entity.key).isNotNull())
    if parts is not None:
        part = F.pmod(F.xxhash64(entity.key), F.lit(parts)).cast("int")
        raw, by = raw.withColumn("_part", part).repartitionById(parts, "_part"), ["_part", entity.key]
    return (
        raw.groupBy(*by)
        .agg(F.max(packed).alias("w"))
        .select(entity.key, "w.*")
    )


def clean(latest: DataFrame, entity: Entity, now: _dt.datetime | Column) -> DataFrame:
    """Trans-layer row from the winning raw row.

    Text columns are standardised; orders get year and month of the order
    date; customers and products are marked active.  The raw load time is
    kept as ``raw_load_timestamp`` and ``now`` stamps the run.
    """
    now_col = now if isinstance(now, Column) else F.lit(now)
    cols = {}
    for c in entity.data_columns:
        cols[c] = standardize_text(c) if c in entity.text_columns else F.col(c)
    if entity.name == "orders":
        cols["order_year"] = F.year("order_date").cast("long")
        cols["order_month"] = F.month("order_date").cast("long")
    elif "is_active" in entity.trans_schema.names:
        cols["is_active"] = F.lit("Y")
    cols["source_file_name"] = F.col("source_file_name")
    cols["raw_load_timestamp"] = F.col("load_timestamp")
    cols["transformation_timestamp"] = now_col.cast("timestamp")
    return latest.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in entity.trans_schema.fields])


def trans_rank(entity: Entity) -> Column:
    """Rank of a trans row, comparable with the raw ranking of its source row.

    Text columns are standardised in trans, so the raw text is no longer
    there; the load time and file name decide between versions of different
    loads, which is all a merge of increments has to settle.
    """
    return F.struct(F.col("raw_load_timestamp"), F.col("source_file_name"))


def upsert(target: DataFrame, source: DataFrame, entity: Entity) -> DataFrame:
    """Merge ``source`` into ``target`` on the entity key.

    Keys only in the target stay, keys only in the source are inserted, and a
    matched key takes the source row in full, NULLs included, unless the
    target row comes from a later load (a late-delivered older file cannot
    roll a key back).  Nothing is deleted.  Both sides are unique on the key.

    The target is only joined to the source's keys, so with a small source it
    is neither shuffled nor sorted.
    """
    key = entity.key
    held = target.select(key, trans_rank(entity).alias("_held"))
    offered = source.select(key, trans_rank(entity).alias("_offered"))
    outdated = held.join(offered, key).filter(F.col("_held") > F.col("_offered")).select(key)
    winners = source.join(outdated, key, "left_anti")
    kept = target.join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners).select(*target.columns)


def increment_stats(increment: DataFrame) -> DataFrame:
    """Pending row count and latest load time of an increment, in one pass."""
    return increment.agg(
        F.count(F.lit(1)).alias("pending_rows"),
        F.max("load_timestamp").alias("max_load_timestamp"),
    )
