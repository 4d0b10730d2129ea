"""Physical plans keep the work on the JVM, prune the scan and avoid one-task steps."""

import datetime as dt
import os

from pyspark.sql import functions as F

from landfall import schemas
from landfall.operators import incremental
from landfall.plans import jobs, loads
from landfall.plans.star import build
from landfall.sources.warehouse import Warehouse

UTC = dt.timezone.utc


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_watermark_filter_reaches_the_scan(spark, sf001):
    wh, lt = loads.open_warehouse(spark, sf001)
    loads.load_raw(wh, lt, ("orders",))
    inc = incremental.incremental_rows(wh.read("orders_raw"), dt.datetime(2026, 6, 1, tzinfo=UTC))
    plan = inc._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load_date" in plan
    assert "PushedFilters: [IsNotNull(load_timestamp), GreaterThan(load_timestamp" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    from landfall.sources.landing import LandingTables

    lt = LandingTables(spark, sf001)
    plan = _plan(lt.table("landing_files", __import__("landfall.schemas").schemas.LANDING_FILES).select("generation"))
    assert "ReadSchema: struct<generation:bigint>" in plan


def test_latest_per_key_is_a_partial_aggregate(spark, sf001):
    s = build(spark, sf001)
    plan = _plan(incremental.latest_per_key(s.raw("orders"), __import__("landfall.entities").entities.ORDERS))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_pending_rows_are_sorted_after_they_are_dealt_out(spark, scratch, monkeypatch):
    # Made-up orders in three versions each; the last one delivered counts.
    rows = spark.range(3000).selectExpr(
        "id % 1000 order_id", "concat('made-up-', id div 1000) order_status", "concat(id div 1000, '.parquet') source_file_name",
        "timestamp_seconds(1767225600 + 86400 * (id div 1000)) load_timestamp",
    ).withColumn("load_date", F.to_date("load_timestamp"))
    wh = Warehouse(spark, scratch)
    wh.replace("process_control", spark.createDataFrame([("orders", dt.datetime(2025, 1, 1), "SUCCESS", None)], schemas.PROCESS_CONTROL))
    wh.write_batch("orders_raw", "one", rows)
    merged, upsert = [], wh.upsert
    monkeypatch.setattr(wh, "upsert", lambda name, new, combine: (merged.append(new), upsert(name, new, combine)))
    jobs.transform(wh, "orders", "run")
    plan = _plan(merged[0])
    below = plan[plan.index("Exchange"):]
    assert "Sort" not in below, below
    found = wh.read("orders_trans").groupBy("order_status").count().collect()
    assert [tuple(r) for r in found] == [("MADE-UP-2", 1000)]
