"""Monitoring of the bucket notifications and the load notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.notices import decode_notice
from landfall.operators import claims
from landfall.sources.landing import LandingTables


def decode_notices(notices: DataFrame) -> DataFrame:
    """One decoded row per pushed notice, redeliveries included."""
    d = notices.withColumn("_d", decode_notice("data"))
    return d.select(
        "message_id",
        "delivery_attempt",
        F.col("_d.status").alias("status"),
        F.col("_d.reason").alias("reason"),
        F.col("_d.table_name").alias("table_name"),
        F.col("_d.load_status").alias("load_status"),
        F.col("_d.rows_loaded").alias("rows_loaded"),
    )


def decode_load_notices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Decode and classify every pushed load notification."""
    return decode_notices(LandingTables(spark, landing_dir).load_notices)


def notice_totals(notices: DataFrame, load_status: str | None = None) -> DataFrame:
    """Rows reported per raw table, each message counted once; optionally only for one load status."""
    d = notices.withColumn("_d", decode_notice("data")).filter(
        (F.col("_d.status") == "SUCCESS") & F.col("_d.table_name").isNotNull()
    )
    if load_status is not None:
        d = d.filter(F.col("_d.load_status") == load_status)
    # Redeliveries carry the same data: keep one row per message id.
    per_message = d.groupBy("message_id").agg(
        F.first("_d.table_name").alias("table_name"),
        F.first("_d.rows_loaded").alias("rows_loaded"),
        F.max("publish_time").alias("publish_time"),
    )
    return per_message.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("notices"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
        F.count(F.when(F.col("rows_loaded").isNull(), 1)).alias("missing_counts"),
        F.max("publish_time").alias("last_publish_time"),
    )


def notice_totals_by_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Total rows reported per raw table by the load notices."""
    return notice_totals(LandingTables(spark, landing_dir).load_notices)


def claim_first_events(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Claim of every landing file name by its first finalize notification."""
    return claims.first_claims(LandingTables(spark, landing_dir).file_events)


def vanished_objects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Announced object versions that no longer exist in the bucket listing."""
    lt = LandingTables(spark, landing_dir)
    fin = claims.finalize_events(lt.file_events)
    listed = lt.landing_files.select(F.col("file_name").alias("object_name"), "generation")
    gone = fin.join(listed, ["object_name", "generation"], "left_anti")
    return gone.groupBy("object_name", "generation").agg(
        F.countDistinct("event_id").alias("events"),
        F.min("event_time").alias("first_event_time"),
        F.min("delivered_at").alias("first_delivered_at"),
    )


def notification_delivery_lag(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per day of event time: how late finalize notifications were delivered."""
    return delivery_lags(LandingTables(spark, landing_dir).file_events)


def delivery_lags(events: DataFrame) -> DataFrame:
    """Exact nearest-rank lag percentiles per day: the lag at rank ``ceil(q * n)``.

    Lags are first counted per day and whole second.  The running counts say
    which second holds each percentile, and only the lags within that second
    are ranked, so no task holds a day of events.
    """
    ev = events.filter(F.col("event_type") == "OBJECT_FINALIZE").dropDuplicates()
    micros = F.unix_micros("delivered_at") - F.unix_micros("event_time")
    ev = ev.select(F.to_date("event_time").alias("event_date"), micros.alias("micros"))
    ev = ev.withColumn("second", F.floor(F.col("micros") / F.lit(1_000_000)))
    in_order = Window.partitionBy("event_date").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    seconds = (
        ev.groupBy("event_date", "second")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.sum("n").over(in_order) - F.col("n"))
        .withColumn("events", F.sum("n").over(Window.partitionBy("event_date")))
    )
    ranks = F.array(*[
        F.struct(F.lit(name).alias("name"), (F.ceil(F.col("events") * share) - F.col("before")).alias("rank"))
        for name, share in (("p50", 0.5), ("p95", 0.95))
    ])
    wanted = (
        seconds.select("event_date", "second", "n", F.explode(ranks).alias("r"))
        .filter(F.col("r.rank").between(1, F.col("n")))
        .select(F.col("event_date").alias("_day"), F.col("second").alias("_second"), "r.name", "r.rank")
    )
    within = Window.partitionBy("event_date", "second").orderBy("micros").rowsBetween(Window.unboundedPreceding, 0)
    values = ev.groupBy("event_date", "second", "micros").agg(F.count(F.lit(1)).alias("n")).join(
        wanted.select("_day", "_second").distinct(),
        F.col("event_date").eqNullSafe(F.col("_day")) & F.col("second").eqNullSafe(F.col("_second")),
        "left_semi",
    )
    values = values.withColumn("upto", F.sum("n").over(within))
    hits = values.join(
        wanted,
        F.col("event_date").eqNullSafe(F.col("_day"))
        & F.col("second").eqNullSafe(F.col("_second"))
        & F.col("rank").between(F.col("upto") - F.col("n") + 1, F.col("upto")),
    ).select("event_date", "name", F.col("micros").alias("hit"))
    days = ev.groupBy("event_date").agg(F.count(F.lit(1)).alias("events"), F.max("micros").alias("hit"))
    both = hits.withColumn("events", F.lit(None).cast("long")).unionByName(days.withColumn("name", F.lit("max")))

    def lag(name: str) -> Column:
        return (F.max(F.when(F.col("name") == name, F.col("hit"))) / F.lit(1_000_000.0)).alias(f"{name}_lag")

    return both.groupBy("event_date").agg(F.max("events").alias("events"), lag("p50"), lag("p95"), lag("max"))
