"""Analyses of the append-only raw history.

The raw layer keeps every delivered version, so it can answer questions the
current-state tables cannot: how an order moved through its statuses, when a
price changed, which customers moved city, and what the state was at a past
load time.  Per-key summaries are aggregates (combined map-side before the
shuffle); only the change-tracking queries, which must compare each version
with the previous one, use a window per key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.entities import CUSTOMERS, ORDERS, PRODUCTS
from landfall.functions import OPEN_END, standardize_text, ts_literal
from landfall.operators import incremental
from landfall.plans.star import build, passing_files
from landfall.session import utc_now

UTC = _dt.timezone.utc


def order_versions(orders_raw: DataFrame) -> DataFrame:
    """Per order: raw rows, distinct standardised statuses, load span and files."""
    return (
        orders_raw.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.array_sort(F.collect_set(standardize_text("order_status"))).alias("statuses"),
            F.min("load_timestamp").alias("first_loaded"),
            F.max("load_timestamp").alias("last_loaded"),
            F.countDistinct("source_file_name").alias("file_count"),
        )
    )


def order_version_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Version history summary of every order in the raw layer."""
    return order_versions(build(spark, landing_dir).raw("orders"))


def price_changes(products_raw: DataFrame) -> DataFrame:
    """Every row where a product's price differs from its previous priced row."""
    rows = products_raw.filter(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
    w = Window.partitionBy("product_id").orderBy("load_timestamp", "source_file_name", "unit_price")
    with_prev = rows.withColumn("previous_price", F.lag("unit_price").over(w))
    changed = F.col("previous_price").isNull() | (F.col("previous_price") != F.col("unit_price"))
    return with_prev.filter(changed).select(
        "product_id", "load_timestamp", "source_file_name", "previous_price", "unit_price"
    )


def product_price_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every price change of every product, in load order."""
    return price_changes(build(spark, landing_dir).raw("products"))


def city_changes(customers_raw: DataFrame, customers_trans: DataFrame) -> DataFrame:
    """Customers seen with two or more standardised cities, and their current city."""
    cities = (
        customers_raw.filter(F.col("customer_id").isNotNull())
        .select("customer_id", standardize_text("city").alias("city"))
        .filter(F.col("city").isNotNull())
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("city")).alias("cities"))
        .filter(F.size("cities") >= 2)
    )
    return cities.join(customers_trans.select("customer_id", F.col("city").alias("current_city")), "customer_id", "left").select(
        "customer_id", F.size("cities").cast("long").alias("city_count"), "cities", "current_city"
    )


def customer_attribute_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers whose city changed across deliveries."""
    s = build(spark, landing_dir)
    return city_changes(s.raw("customers", keep=True), s.trans("customers"))


def stale_winners(orders_raw: DataFrame, orders_trans: DataFrame) -> DataFrame:
    """Orders whose current row carries an older update date than another loaded version."""
    newest = orders_raw.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("last_updated_date").alias("newest_last_updated")
    )
    cur = orders_trans.select(
        "order_id",
        F.col("order_status").alias("current_status"),
        F.col("last_updated_date").alias("current_last_updated"),
        F.col("raw_load_timestamp").alias("current_load_timestamp"),
    )
    j = cur.join(newest, "order_id").filter(
        F.col("current_last_updated").isNotNull() & (F.col("current_last_updated") < F.col("newest_last_updated"))
    )
    return j.select(
        "order_id",
        "current_status",
        "current_last_updated",
        "newest_last_updated",
        F.datediff("newest_last_updated", "current_last_updated").cast("int").alias("days_behind"),
        "current_load_timestamp",
    )


def late_version_overwrites(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders whose current state came from a late, older version."""
    s = build(spark, landing_dir)
    return stale_winners(s.raw("orders", keep=True), s.trans("orders"))


def customer_versions(customers_raw: DataFrame) -> DataFrame:
    """Type-2 history of customers: a new version whenever an attribute changes.

    Rows of a customer are taken in load order (within one load, in the
    order the trans ranking uses, its pick last); a version starts where the
    standardised (name, city, created date) differs from the previous row.
    """
    rows = customers_raw.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "load_timestamp",
        "source_file_name",
        F.col("customer_name").alias("_raw_name"),
        F.col("city").alias("_raw_city"),
        "created_date",
        standardize_text("customer_name").alias("customer_name"),
        standardize_text("city").alias("city"),
    )
    order = [
        F.col("load_timestamp").asc(),
        F.col("source_file_name").asc(),
        F.col("_raw_name").asc_nulls_first(),
        F.col("_raw_city").asc_nulls_first(),
        F.col("created_date").asc_nulls_first(),
    ]
    w = Window.partitionBy("customer_id").orderBy(*order)
    attrs = F.struct("customer_name", "city", "created_date")
    prev = F.lag(attrs).over(w)
    starts = rows.withColumn("_prev", prev).filter(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(attrs)
    )
    wv = Window.partitionBy("customer_id").orderBy(*order)
    numbered = starts.withColumn("version", F.row_number().over(wv).cast("int")).withColumn(
        "_next", F.lead("load_timestamp").over(wv)
    )
    return numbered.select(
        "customer_id",
        "version",
        "customer_name",
        "city",
        "created_date",
        F.col("load_timestamp").alias("valid_from"),
        F.coalesce(F.col("_next"), ts_literal(OPEN_END)).alias("valid_to"),
        F.when(F.col("_next").isNull(), F.lit("Y")).otherwise(F.lit("N")).alias("is_current"),
    )


def customer_history_type2(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer history with validity intervals, one row per attribute version."""
    return customer_versions(build(spark, landing_dir).raw("customers"))


def state_as_of(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Cleaned current state of every order as it stood at ``as_of``."""
    upto = raw.filter((F.col("load_date") <= F.to_date(F.lit(as_of))) & (F.col("load_timestamp") <= F.lit(as_of)))
    latest = incremental.latest_per_key(upto, ORDERS)
    return incremental.clean(latest, ORDERS, utc_now()).drop("transformation_timestamp")


# Past load time the as-of report reconstructs by default.
DEFAULT_AS_OF = _dt.datetime(2026, 5, 15, 0, 0, 0, tzinfo=UTC)


def orders_state_as_of(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders as they stood at the default as-of time."""
    return state_as_of(build(spark, landing_dir).raw("orders"), DEFAULT_AS_OF)


def customer_shares(orders_raw: DataFrame, min_share: float) -> DataFrame:
    """Customers holding at least ``min_share`` of the raw order rows."""
    total = orders_raw.count()
    per = orders_raw.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.countDistinct("order_id").alias("distinct_orders")
    )
    return per.filter(F.col("raw_rows") >= F.lit(min_share * total)).select(
        "customer_id",
        "raw_rows",
        (F.col("raw_rows") / F.lit(float(total))).alias("share"),
        "distinct_orders",
    )


def hot_customer_share(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers with at least 1% of all raw order rows."""
    return customer_shares(build(spark, landing_dir).raw("orders", keep=True), 0.01)


def delivery_times(orders_raw: DataFrame, orders_trans: DataFrame) -> DataFrame:
    """Days from order date to first delivery, per order month.

    The percentiles are exact nearest-rank values, read from the number of
    orders per month and day count, so no task holds the orders of a month.
    """
    delivered = (
        orders_raw.filter((standardize_text("order_status") == "DELIVERED") & F.col("last_updated_date").isNotNull())
        .groupBy("order_id")
        .agg(F.min("last_updated_date").alias("delivery_date"))
    )
    per_days = (
        orders_trans.join(delivered, "order_id", "left")
        .groupBy("order_year", "order_month", F.datediff("delivery_date", "order_date").alias("days"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count("delivery_date").alias("delivered"))
    )
    month = Window.partitionBy("order_year", "order_month")
    timed = F.when(F.col("days").isNotNull(), F.col("orders")).otherwise(0)
    ranked = per_days.withColumn(
        "_upto", F.sum(timed).over(month.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_all", F.sum(timed).over(month))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * percent, F.col("days")))

    return ranked.groupBy("order_year", "order_month").agg(
        F.sum("orders").alias("orders"),
        F.sum("delivered").alias("delivered"),
        percentile(50).alias("p50_days"),
        percentile(90).alias("p90_days"),
    )


def order_delivery_times(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How many days orders take to be delivered, per order month."""
    s = build(spark, landing_dir)
    return delivery_times(s.raw("orders", keep=True), s.trans("orders"))


def row_fates(
    landing_files: DataFrame, order_rows: DataFrame, loaded: DataFrame, orders_trans: DataFrame, fact_sales: DataFrame
) -> DataFrame:
    """What became of the order rows of every delivered file version.

    ``loaded`` holds the generations of the order files that were loaded.
    Rows of a later upload are skipped and rows of a failed file rejected.
    Rows of a loaded file are sold (current row of an order in the fact
    table), orphans (current row of an order outside it) or replaced.
    """
    totals = order_rows.groupBy("generation").agg(F.count(F.lit(1)).alias("total_rows"))
    versions = landing_files.select("file_name", "generation").distinct()
    first = versions.groupBy("file_name").agg(F.min("generation").alias("first_generation"))
    current = (
        orders_trans.select("order_id", "source_file_name")
        .join(fact_sales.select("order_id", F.lit(1).alias("_sold")), "order_id", "left")
        .groupBy(F.col("source_file_name").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("_current"), F.count("_sold").alias("_sold"))
    )
    j = (
        versions.join(totals, "generation")
        .join(first, "file_name")
        .join(loaded.select("generation", F.lit(True).alias("_loaded")), "generation", "left")
        .join(current, "file_name", "left")
    )
    total, zero = F.col("total_rows"), F.lit(0).cast("long")
    is_first = F.col("generation") == F.col("first_generation")
    is_loaded = is_first & F.col("_loaded").isNotNull()
    now_current, sold = F.coalesce("_current", zero), F.coalesce("_sold", zero)
    return j.select(
        "generation",
        "file_name",
        "total_rows",
        F.when(~is_first, total).otherwise(zero).alias("skipped_rows"),
        F.when(is_first & F.col("_loaded").isNull(), total).otherwise(zero).alias("rejected_rows"),
        F.when(is_loaded, total - now_current).otherwise(zero).alias("replaced_rows"),
        F.when(is_loaded, now_current - sold).otherwise(zero).alias("orphan_rows"),
        F.when(is_loaded, sold).otherwise(zero).alias("sold_rows"),
    )


def trace_order_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Account for every delivered order row, file by file."""
    s = build(spark, landing_dir)
    return row_fates(
        s.landing.landing_files, s.landing.rows("orders"), passing_files(s.verdicts, ORDERS), s.trans("orders"), s.fact_sales
    )
