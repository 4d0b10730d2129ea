"""Replays, restarts and batching do not change the tables."""

import os

import pytest
from pyspark.sql import functions as F

from landfall.operators import manifest
from landfall.plans import jobs
from landfall.sources.landing import LandingTables
from landfall.sources.warehouse import Warehouse

BUSINESS = {
    "orders_trans": ["order_id", "customer_id", "product_id", "quantity", "order_amount", "order_date",
                     "order_status", "last_updated_date", "source_file_name", "raw_load_timestamp"],
    "customers_trans": ["customer_id", "customer_name", "city", "created_date", "source_file_name"],
    "products_trans": ["product_id", "product_name", "category", "unit_price", "source_file_name"],
    "fact_sales": ["order_id", "customer_key", "product_key", "quantity", "order_amount", "order_status"],
    "dim_customer": ["customer_key", "customer_id", "customer_name", "city"],
    "dim_product": ["product_key", "product_id", "product_name", "category", "unit_price"],
}


def _state(wh):
    out = {name: sorted(map(tuple, wh.read(name).select(*cols).collect()), key=repr) for name, cols in BUSINESS.items()}
    for raw in ("orders_raw", "customers_raw", "products_raw"):
        out[raw] = wh.read(raw).count()
    out["load_audit"] = sorted(
        map(tuple, wh.read("load_audit").select("source_file_name", "status", "records_loaded").collect())
    )
    out["notices"] = sorted(r[0] for r in wh.read("load_notices").select("file_name").collect())
    for name in ("processed_files", "file_routes", "quarantine_orders", "quarantine_customers", "quarantine_products"):
        out[name] = wh.read(name).count()
    merges = wh.read("transform_audit").filter(F.col("source_row_count") > 0)
    out["merges"] = sorted(map(tuple, merges.select("target_table", "source_row_count", "target_row_count").collect()))
    out["claims"] = sorted(map(tuple, wh.read("claim_ledger").select("file_name", "status").collect()))
    return out


@pytest.fixture(scope="module")
def reference_state(spark, sf001):
    import tempfile

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="landfall-ref-"))
    lt = LandingTables(spark, sf001)
    jobs.ingest(wh, lt)
    return _state(wh)


def test_rerun_changes_nothing(spark, sf001, scratch, reference_state):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    lt = LandingTables(spark, sf001)
    jobs.ingest(wh, lt)
    jobs.ingest(wh, lt)
    assert _state(wh) == reference_state


@pytest.mark.parametrize("stop_after", ["claim", "raw", "trans", "curated", "audit", "ledger", "notices", "routes", "claims"])
def test_restart_after_stop(spark, sf001, scratch, reference_state, stop_after):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    lt = LandingTables(spark, sf001)
    with pytest.raises(jobs.IngestStopped):
        jobs.ingest(wh, lt, stop_after=stop_after)
    # A new process would start with an empty version cache.
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    jobs.ingest(wh, lt)
    assert _state(wh) == reference_state


def test_batching_by_landing_day_gives_same_business_rows(spark, sf001, scratch, reference_state):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    lt = LandingTables(spark, sf001)
    files = manifest.attempted_files(lt.landing_files).withColumn("_d", F.to_date("landed_at"))
    months = sorted({r[0].month for r in files.select("_d").distinct().collect()})
    for m in months:
        jobs.ingest(wh, lt, files=files.filter(F.month("_d") == m).drop("_d"))
    state = _state(wh)
    # Surrogate keys depend on batching; compare the rest.
    for name in ("orders_trans", "customers_trans", "products_trans", "orders_raw", "customers_raw", "products_raw",
                 "load_audit", "notices"):
        assert state[name] == reference_state[name], name
    assert len(state["fact_sales"]) == len(reference_state["fact_sales"])
    keys = [r[0] for r in state["dim_customer"]]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_reset_and_replay(spark, sf001, scratch, reference_state):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    lt = LandingTables(spark, sf001)
    jobs.ingest(wh, lt)
    jobs.reset(wh)
    assert wh.read("orders_raw").count() == 0 and wh.read("claim_ledger").count() == 0
    marks = {r[0] for r in wh.read("process_control").select("last_processed_timestamp").collect()}
    assert len(marks) == 1 and next(iter(marks)).year == 1900
    jobs.ingest(wh, lt)
    state = _state(wh)
    for name in ("orders_trans", "customers_trans", "products_trans", "fact_sales", "orders_raw"):
        assert state[name] == reference_state[name], name
