"""Cheap estimates: distinct customers, amount percentiles and heavy hitters.

The first two use Spark's sketches (HyperLogLog++ and the Greenwald-Khanna
percentile summary), which merge map-side.  Heavy hitters use Misra-Gries
summaries, one per partition with a fixed number of counters, merged by key;
memory per task is bounded whatever the number of distinct customers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.star import build

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the percentile summary: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
# Misra-Gries counters per partition: undercount at most rows / (counters + 1).
HEAVY_HITTER_COUNTERS = 4_000


def distinct_customers_by_month(orders_trans: DataFrame) -> DataFrame:
    return orders_trans.groupBy("order_year", "order_month").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers")
    )


def approx_distinct_customers_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per order month."""
    return distinct_customers_by_month(build(spark, landing_dir).trans("orders"))


def amount_quantiles_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    j = fact.filter(F.col("order_amount").isNotNull()).join(dim_product.select("product_key", "category"), "product_key")
    q = F.percentile_approx("order_amount", [0.5, 0.9], PERCENTILE_ACCURACY)
    return j.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "category",
        "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


def approx_amount_quantiles_by_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated median and 90th percentile order amount per product category."""
    s = build(spark, landing_dir)
    return amount_quantiles_by_category(s.fact_sales, s.dim_product)


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary over Arrow batches of ids."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            ids = batch["customer_id"].dropna().astype("int64")
            if ids.empty:
                continue
            summary = summary.add(ids.value_counts(), fill_value=0).astype("int64")
            if len(summary) > counters:
                # Subtract the (counters+1)-th largest count from every counter.
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"customer_id": summary.index.astype("int64"), "count": summary.values.astype("int64")})

    return summarize


def heavy_hitters(orders_raw: DataFrame, min_share: float = 0.01, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Customers whose share of raw order rows is estimated at ``min_share`` or more.

    Each partition keeps at most ``counters`` counters; summing the
    partitions' counters undercounts any customer by at most
    ``total / (counters + 1)``.  Half that bound is added back, so the
    estimate is within half the bound either way, and the cut is lowered by
    the same half so no customer at the threshold is missed.
    """
    total = orders_raw.count()
    summaries = orders_raw.select("customer_id").mapInPandas(_misra_gries(counters), "customer_id long, count long")
    merged = summaries.groupBy("customer_id").agg(F.sum("count").alias("lower"))
    slack = total / (counters + 1) / 2.0
    est = F.col("lower") + F.lit(slack)
    return merged.filter(est >= F.lit(min_share * total - slack)).select(
        "customer_id",
        est.cast("double").alias("approx_rows"),
        (est / F.lit(float(max(total, 1)))).cast("double").alias("approx_share"),
    )


def approx_top_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Heavy-hitter customers of the raw order rows, by bounded-memory counting."""
    return heavy_hitters(build(spark, landing_dir).raw("orders"))
