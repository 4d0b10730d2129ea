"""Trans to curated: surrogate keys, type-1 dimensions and the sales fact.

Dense keys.  A new member's key is the largest existing key plus its rank
among the new business ids, in ascending order.  A global ``row_number``
would pull every id into one task, so ids are cut into ranges at approximate
quantiles instead: each range is numbered on its own, and a small table of
per-range counts (one row per range) supplies the offsets.  The result equals
the global numbering exactly; only the range boundaries are approximate.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from landfall.functions import OPEN_END, ts_literal

# Ids numbered by one task at most; the range count follows from it.
IDS_PER_RANGE = 2_000_000
# Relative error of the quantile sketch used for range boundaries.
QUANTILE_ERROR = 0.001


def dense_rank_ids(
    ids: DataFrame,
    id_col: str,
    base: int | Column = 0,
    out_col: str = "key",
    group_col: str | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> DataFrame:
    """Number rows ``base + 1 .. base + n`` by ascending ``(group_col, id_col)``.

    ``ids`` must be unique on ``(group_col, id_col)`` and ``id_col`` numeric
    and non-null.  Each group is cut into ranges of about ``ids_per_range``
    ids at approximate per-group quantiles (the boundaries are a small
    literal array per group); rows are numbered within their range and
    shifted by the sizes of all earlier (group, range) cells.  The offsets
    table has one row per cell, so it is bounded by groups x ranges.
    """
    spark = ids.sparkSession
    group = F.col(group_col) if group_col else F.lit(0)
    cells = ids.select(group.alias("_group"), F.col(id_col)).filter(F.col(id_col).isNotNull())
    base_col = base if isinstance(base, Column) else F.lit(base)
    sizes = cells.groupBy("_group").count()
    largest = sizes.agg(F.max("count")).collect()[0][0]
    if not largest:
        return ids.select(id_col, F.lit(None).cast("long").alias(out_col)).limit(0)
    ranges = max(1, math.ceil(largest / ids_per_range))
    if ranges == 1:
        ranged = cells.withColumn("_range", F.lit(0))
    else:
        probs = [i / ranges for i in range(1, ranges)]
        accuracy = max(10_000, int(1 / QUANTILE_ERROR))
        bounds = cells.groupBy("_group").agg(
            F.array_distinct(F.percentile_approx(id_col, probs, accuracy)).alias("_bounds")
        )
        # Range index = number of boundaries strictly below the id.
        ranged = cells.join(F.broadcast(bounds), "_group").withColumn(
            "_range", F.size(F.filter("_bounds", lambda b: b < F.col(id_col)))
        ).drop("_bounds")
    counts = ranged.groupBy("_group", "_range").count()
    # One row per (group, range) cell: a tiny table, numbered in one task.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("count").over(
                Window.orderBy("_group", "_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("count")
    offsets = spark.createDataFrame(offsets.collect(), "_group " + _ddl(cells, "_group") + ", _range int, _offset long")
    numbered = ranged.join(F.broadcast(offsets), ["_group", "_range"]).withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_group", "_range").orderBy(id_col))
    )
    keyed = numbered.select(
        "_group", id_col, (base_col + F.col("_offset") + F.col("_pos")).cast("long").alias(out_col)
    )
    if group_col:
        return keyed.withColumnRenamed("_group", group_col)
    return keyed.drop("_group")


def _ddl(df: DataFrame, col: str) -> str:
    return df.schema[col].dataType.simpleString()


def load_dimension(
    dim: DataFrame,
    trans: DataFrame,
    business_key: str,
    surrogate_key: str,
    attributes: list[str],
    now: _dt.datetime | Column,
) -> DataFrame:
    """Type-1 dimension load.

    Existing members keep their surrogate key and ``effective_from`` and take
    the trans attributes in full, NULLs included, with ``current_flag = 'Y'``.
    New members get dense keys after the current maximum, ``effective_from =
    now``, the open-ended ``effective_to`` and ``current_flag = 'Y'``.
    """
    now_col = now if isinstance(now, Column) else F.lit(now)
    src = trans.select(business_key, *attributes)
    kept = dim.select(surrogate_key, business_key, "effective_from", "effective_to")
    updated = kept.join(src, business_key, "inner").select(
        surrogate_key,
        business_key,
        *attributes,
        "effective_from",
        "effective_to",
        F.lit("Y").alias("current_flag"),
    )
    untouched = dim.join(src.select(business_key), business_key, "left_anti").select(*dim.columns)
    new_members = src.join(dim.select(business_key), business_key, "left_anti")
    max_key = dim.agg(F.max(surrogate_key)).collect()[0][0] or 0
    keys = dense_rank_ids(new_members.select(business_key), business_key, int(max_key), surrogate_key)
    inserted = new_members.join(keys, business_key).select(
        surrogate_key,
        business_key,
        *attributes,
        now_col.cast("timestamp").alias("effective_from"),
        ts_literal(OPEN_END).alias("effective_to"),
        F.lit("Y").alias("current_flag"),
    )
    out_cols = [surrogate_key, business_key, *attributes, "effective_from", "effective_to", "current_flag"]
    return untouched.select(*out_cols).unionByName(updated.select(*out_cols)).unionByName(inserted.select(*out_cols))


CUSTOMER_ATTRIBUTES = ["customer_name", "city", "created_date", "is_active"]
PRODUCT_ATTRIBUTES = ["product_name", "category", "unit_price", "is_active"]


def load_dim_customer(dim: DataFrame, customers_trans: DataFrame, now) -> DataFrame:
    return load_dimension(dim, customers_trans, "customer_id", "customer_key", CUSTOMER_ATTRIBUTES, now)


def load_dim_product(dim: DataFrame, products_trans: DataFrame, now) -> DataFrame:
    return load_dimension(dim, products_trans, "product_id", "product_key", PRODUCT_ATTRIBUTES, now)


def resolve_fact(orders_trans: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, now) -> DataFrame:
    """Fact rows of every order whose customer and product resolve to keys.

    Plain inner equi-joins: a NULL or unknown id drops the order.  The guest
    customer holds a large share of orders, so the customer join is left to
    AQE's skew handling, which splits the hot partition of the order side.
    """
    now_col = now if isinstance(now, Column) else F.lit(now)
    dc = dim_customer.select("customer_id", "customer_key")
    dp = dim_product.select("product_id", "product_key")
    return (
        orders_trans.join(dc, "customer_id")
        .join(dp, "product_id")
        .select(
            "order_id",
            "customer_key",
            "product_key",
            "quantity",
            "order_amount",
            "order_date",
            "order_year",
            "order_month",
            "order_status",
            now_col.cast("timestamp").alias("load_timestamp"),
        )
    )


def merge_fact(fact: DataFrame, resolved: DataFrame) -> DataFrame:
    """Upsert resolved rows on ``order_id``: matched rows overwritten, none deleted."""
    kept = fact.join(resolved.select("order_id"), "order_id", "left_anti")
    return kept.select(*resolved.columns).unionByName(resolved)
