"""What each day's load changed in the sales report by category and year.

A load replaces the fact rows of changed orders, adds orders whose customer or product
has arrived at last, and moves all earlier orders of a product that changes its category.
Each of these is written as signed amounts: the old values leave their group, the new
ones enter theirs.  The changes of a day are one partition of a stored table, so loading
the day again replaces them by themselves, and the report itself is their sum.

Orders are summed per product, year and day before they meet the categories.  A category
change therefore moves a product's totals, not its orders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.entities import ORDERS, PRODUCTS
from landfall.functions import standardize_text
from landfall.operators.incremental import rank_columns
from landfall.plans.reports import MONEY
from landfall.plans.star import build
from landfall.session import new_run_folder

MEASURES = {"order_change": "long", "quantity_change": "long", "amount_change": MONEY}


def _daily_versions(raw: DataFrame, entity) -> DataFrame:
    """The version of each key that is current at the end of each day that delivered it."""
    best = F.max(F.struct(*rank_columns(entity))).alias("v")
    return raw.filter(F.col(entity.key).isNotNull()).groupBy(entity.key, "load_date").agg(best)


def _first_days(raw: DataFrame, key: str, name: str) -> DataFrame:
    return raw.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("load_date").alias(name))


def product_sales_changes(orders_raw: DataFrame, customers_raw: DataFrame, products_raw: DataFrame) -> DataFrame:
    """Signed changes of the fact table's totals per product, order year and landing day.

    A version of an order enters the fact table once its customer and product are both
    known, unless a newer version has replaced it by then.  It leaves when the next one
    enters: an order whose newest version has no known customer keeps its fact row.
    """
    versions = _daily_versions(orders_raw, ORDERS).select(
        "order_id", "load_date", F.col("v.customer_id").alias("customer_id"), F.col("v.product_id").alias("product_id"),
        F.year("v.order_date").cast("long").alias("order_year"),
        F.col("v.quantity").cast("long").alias("quantity"), F.col("v.order_amount").cast(MONEY).alias("amount"),
        F.lead("load_date").over(Window.partitionBy("order_id").orderBy("load_date")).alias("replaced"),
    )
    entered = (
        versions.join(_first_days(customers_raw, "customer_id", "customer_since"), "customer_id")
        .join(_first_days(products_raw, "product_id", "product_since"), "product_id")
        .withColumn("enters", F.greatest("load_date", "customer_since", "product_since"))
        .filter(F.col("replaced").isNull() | (F.col("enters") < F.col("replaced")))
        .withColumn("leaves", F.lead("enters").over(Window.partitionBy("order_id").orderBy("enters")))
    )
    moves = F.array(
        F.struct(F.col("enters").alias("landing_date"), F.lit(1).alias("sign")),
        F.struct(F.col("leaves").alias("landing_date"), F.lit(-1).alias("sign")),
    )
    signed = entered.select("product_id", "order_year", "quantity", "amount", F.inline(moves))
    return signed.filter(F.col("landing_date").isNotNull()).groupBy("product_id", "order_year", "landing_date").agg(
        F.sum("sign").cast("long").alias("order_change"),
        F.coalesce(F.sum(F.col("sign") * F.col("quantity")), F.lit(0)).cast("long").alias("quantity_change"),
        # A negated amount keeps its scale; a product or difference of two decimals this wide loses a digit.
        F.coalesce(F.sum(F.when(F.col("sign") > 0, F.col("amount")).otherwise(-F.col("amount"))), F.lit(0).cast(MONEY))
        .cast(MONEY)
        .alias("amount_change"),
    )


def category_sales_changes(sales: DataFrame, products_raw: DataFrame) -> DataFrame:
    """Changes per landing day, category and order year, from those per product.

    ``sales`` is the result of ``product_sales_changes``.  On a day when a product has a new
    category, its old totals leave the old one and its new totals enter the new one.
    """
    # In a struct, so that a missing category differs from "as before".
    named = F.struct(standardize_text("v.category").alias("name")).alias("category")
    categories = _daily_versions(products_raw, PRODUCTS).select("product_id", F.col("load_date").alias("landing_date"), named)
    renamed = sales.select("product_id", "order_year").distinct().join(categories, "product_id")
    steps = sales.unionByName(renamed, allowMissingColumns=True).groupBy("product_id", "order_year", "landing_date").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast(t).alias(m) for m, t in MEASURES.items()], F.max("category").alias("category")
    )
    # At most one row per landing day in each of these windows.
    days = Window.partitionBy("product_id", "order_year").orderBy("landing_date")
    so_far = steps.withColumns(
        {"now": F.last("category", ignorenulls=True).over(days)} | {f"{m}_total": F.sum(m).over(days).cast(t) for m, t in MEASURES.items()}
    )
    so_far = so_far.withColumns({"before": F.lag("now").over(days)} | {f"{m}_before": F.lag(f"{m}_total").over(days) for m in MEASURES})

    def entry(category: str, values: dict) -> F.Column:
        return F.struct(F.col(f"{category}.name").alias("category"), *[v.cast(MEASURES[m]).alias(m) for m, v in values.items()])

    stays = F.array(entry("now", {m: F.col(m) for m in MEASURES}))
    moves = F.array(
        entry("before", {m: -F.col(f"{m}_before") for m in MEASURES}),
        entry("now", {m: F.col(f"{m}_total") for m in MEASURES}),
    )
    same = F.col("before").isNull() | (F.col("before.name").eqNullSafe(F.col("now.name")))
    changes = so_far.select("landing_date", "order_year", F.inline(F.when(same, stays).otherwise(moves)))
    summed = changes.groupBy("landing_date", "category", "order_year").agg(*[F.sum(m).cast(t).alias(m) for m, t in MEASURES.items()])
    return summed.filter(" or ".join(f"{m} <> 0" for m in MEASURES))


def store_changes(changes: DataFrame, table: str) -> None:
    """Write the changes of one or more landing days; stored changes of the same days are replaced."""
    writer = changes.hint("rebalance", "landing_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("landing_date").parquet(table)


def read_changes(spark: SparkSession, table: str) -> DataFrame:
    """The stored changes of all days."""
    columns = ", ".join(f"{m} {t}" for m, t in MEASURES.items())
    found = spark.read.schema(f"category string, order_year long, {columns}, landing_date date").parquet(table)
    return found.select("landing_date", "category", "order_year", *MEASURES)


def report_from_changes(changes: DataFrame) -> DataFrame:
    """The sales report by category and year that the stored changes add up to."""
    names = dict(zip(MEASURES, ("order_count", "total_quantity", "total_amount")))
    report = changes.groupBy("category", "order_year").agg(*[F.sum(m).cast(MEASURES[m]).alias(n) for m, n in names.items()])
    return report.filter(F.col("order_count") > 0)


def sales_report_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Everything that each landing day changed in the sales report by category and year."""
    s = build(spark, landing_dir)
    orders, customers, products = (s.raw(e, keep=True) for e in ("orders", "customers", "products"))
    table = os.path.join(new_run_folder(spark, "sales-changes"), "changes")
    store_changes(category_sales_changes(product_sales_changes(orders, customers, products), products), table)
    return read_changes(spark, table)
