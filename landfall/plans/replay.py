"""Day-by-day views of the load: surrogate keys by daily batch and the daily audit.

Running the incremental jobs once per landing day is a loop of jobs whose
cost grows with days x table size.  Both results depend only on the day each
row and each key first arrived, so they are computed here in one pass:

- a key enters the trans table on the first day a non-null row of it is
  loaded, and its surrogate key is the dense rank of ``(first day, id)``;
- a daily run's audit counts that day's raw rows and the keys seen so far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.entities import ENTITIES
from landfall.operators.dimensional import dense_rank_ids
from landfall.plans.jobs import NO_NEW_RECORDS
from landfall.plans.star import build


def keys_by_daily_batches(customers_raw: DataFrame, customers_trans: DataFrame) -> DataFrame:
    first = (
        customers_raw.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("load_date").alias("first_batch_date"))
    )
    keys = dense_rank_ids(first, "customer_id", 0, "customer_key", group_col="first_batch_date")
    attrs = customers_trans.select("customer_id", "customer_name", "city", "created_date")
    return keys.join(attrs, "customer_id").select(
        "customer_id", "customer_key", "first_batch_date", "customer_name", "city", "created_date"
    )


def dimension_keys_by_daily_batches(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Surrogate keys the customer dimension gets when loaded once per landing day."""
    s = build(spark, landing_dir)
    return keys_by_daily_batches(s.raw("customers"), s.trans("customers"))


def daily_audit(raw_by_entity: dict[str, DataFrame], landing_days: DataFrame) -> DataFrame:
    """Transform audit of a daily replay: one row per day and entity."""
    parts = []
    for name, raw in raw_by_entity.items():
        ent = ENTITIES[name]
        appended = raw.groupBy(F.col("load_date").alias("run_date")).agg(F.count(F.lit(1)).alias("appended"))
        firsts = (
            raw.filter(F.col(ent.key).isNotNull())
            .groupBy(ent.key)
            .agg(F.min("load_date").alias("run_date"))
            .groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("new_keys"))
        )
        days = landing_days.join(appended, "run_date", "left").join(firsts, "run_date", "left")
        # One row per day: a small table, accumulated in one task.
        cum = F.sum(F.coalesce("new_keys", F.lit(0))).over(
            Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
        )
        pending = F.coalesce(F.col("appended"), F.lit(0))
        parts.append(
            days.withColumn("keys_so_far", cum).select(
                "run_date",
                F.lit(ent.raw_table).alias("source_table"),
                F.lit(ent.trans_table).alias("target_table"),
                pending.cast("long").alias("source_row_count"),
                F.when(pending > 0, F.col("keys_so_far")).otherwise(F.lit(0)).cast("long").alias("target_row_count"),
                F.lit("SUCCESS").alias("status"),
                F.when(pending == 0, F.lit(NO_NEW_RECORDS)).alias("error_message"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def daily_incremental_replay(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Audit of replaying the landing history one day at a time."""
    s = build(spark, landing_dir)
    landed = s.landing.landing_files.agg(
        F.min(F.to_date("landed_at")).alias("lo"), F.max(F.to_date("landed_at")).alias("hi")
    )
    days = landed.select(F.explode(F.sequence("lo", "hi")).alias("run_date"))
    return daily_audit({n: s.raw(n) for n in ENTITIES}, days)
