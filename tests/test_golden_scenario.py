"""A worked load over several runs, checked table by table.

Each step lands new files and runs the load again against the same
warehouse, as a scheduler would.
"""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from landfall.plans import jobs
from landfall.sources.landing import LandingTables
from landfall.sources.warehouse import Warehouse
from tests.landing_builder import LandingFolder, at


def _run(spark, lf, wh, step):
    folder = lf.write(os.path.join(lf.folder, f"step{step}"))
    return jobs.ingest(wh, LandingTables(spark, folder))


def _audit_counts(wh, run_rows_before):
    rows = wh.read("transform_audit").collect()
    return rows[run_rows_before:]


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_golden_scenario(spark, scratch):
    lf = LandingFolder(spark, scratch)
    wh = Warehouse(spark, os.path.join(scratch, "warehouse"))

    # 1: two customers; keys follow ascending ids.
    lf.add("c/customers_20260601.parquet", "customers",
           [(20, " asha ", "pune ", dt.date(2026, 1, 5)), (10, "Ben", " delhi", dt.date(2026, 1, 6))], at(1))
    _run(spark, lf, wh, 1)
    dc = _by(wh.read("dim_customer"), "customer_id")
    assert (dc[10]["customer_key"], dc[20]["customer_key"]) == (1, 2)
    assert (dc[20]["customer_name"], dc[20]["city"]) == ("ASHA", "PUNE")
    ta = wh.read("transform_audit").collect()
    assert [(r["source_row_count"], r["target_row_count"]) for r in ta] == [(2, 2)]

    # 2: one product.
    lf.add("p/products_20260602.parquet", "products", [(7, " pen", "office ", "10.5")], at(2))
    _run(spark, lf, wh, 2)
    assert wh.read("dim_product").collect()[0]["product_key"] == 1

    # 3: two orders; customer 5 is unknown, so only order 100 reaches the fact.
    lf.add("o/orders_20260603.parquet", "orders",
           [(100, 10, 7, 2, "21.0", "05-06-26", " new", "05-06-26"),
            (101, 5, 7, 1, "10.5", "31-12-99", "new", "1-1-00")], at(3))
    _run(spark, lf, wh, 3)
    fact = _by(wh.read("fact_sales"), "order_id")
    assert set(fact) == {100}
    assert fact[100]["order_status"] == "NEW"

    # 4: customer 10 changes (city to NULL), customer 5 arrives.
    eff_before = _by(wh.read("dim_customer"), "customer_id")[10]["effective_from"]
    lf.add("c/customers_20260604.parquet", "customers",
           [(10, "ben", None, dt.date(2026, 1, 6)), (5, "cy", "goa", dt.date(2026, 6, 2))], at(4))
    _run(spark, lf, wh, 4)
    dc = _by(wh.read("dim_customer"), "customer_id")
    assert dc[10]["customer_key"] == 1 and dc[10]["city"] is None and dc[10]["effective_from"] == eff_before
    assert dc[5]["customer_key"] == 3
    assert set(_by(wh.read("fact_sales"), "order_id")) == {100}
    last = wh.read("transform_audit").orderBy("start_time").collect()[-1]
    assert (last["source_row_count"], last["target_row_count"]) == (2, 3)

    # 5: a new version of order 100 with an older update date still wins; order 101 now resolves.
    lf.add("o/orders_20260605.parquet", "orders", [(100, 10, 7, 3, "31.5", "05-06-26", "shipped", "04-06-26")], at(5))
    _run(spark, lf, wh, 5)
    fact = _by(wh.read("fact_sales"), "order_id")
    assert fact[100]["order_status"] == "SHIPPED" and fact[100]["quantity"] == 3
    assert fact[100]["order_amount"] == Decimal("31.500000000")
    assert fact[101]["customer_key"] == 3
    assert (fact[101]["order_year"], fact[101]["order_month"]) == (1999, 12)

    # 6: the same file name again adds nothing anywhere.
    counts_before = {r["table_name"]: r["row_count"] for r in jobs.layer_counts(wh).collect()}
    audit_before = wh.read("load_audit").count()
    lf.add("o/orders_20260605.parquet", "orders", [(100, 10, 7, 9, "1.0", "05-06-26", "returned", "06-06-26")], at(6))
    _run(spark, lf, wh, 6)
    assert {r["table_name"]: r["row_count"] for r in jobs.layer_counts(wh).collect()} == counts_before
    assert wh.read("load_audit").count() == audit_before

    # 7: one NULL id fails the whole file; its readable rows are quarantined.
    lf.add("o/orders_20260607.parquet", "orders",
           [(102, 10, 7, 1, "1.0", "07-06-26", "new", "07-06-26"),
            (None, 10, 7, 1, "1.0", "07-06-26", "new", "07-06-26")], at(7))
    _run(spark, lf, wh, 7)
    a = _by(wh.read("load_audit"), "source_file_name")["o/orders_20260607.parquet"]
    assert (a["status"], a["failed_check"], a["error_message"], a["disposition"], a["records_loaded"]) == (
        "FAILED", "not_null", "Column order_id contains 1 null values", "error", 0,
    )
    assert wh.read("quarantine_orders").count() == 2
    assert counts_before == {r["table_name"]: r["row_count"] for r in jobs.layer_counts(wh).collect()}

    # 8: a catch-up with nothing pending records three empty runs and keeps the watermarks.
    marks_before = {r["table_name"]: r["last_processed_timestamp"] for r in wh.read("process_control").collect()}
    out = jobs.refresh(wh).collect()
    assert sorted((r["source_table"], r["source_row_count"], r["target_row_count"], r["error_message"]) for r in out) == [
        ("customers_raw", 0, 0, "No new records found"),
        ("orders_raw", 0, 0, "No new records found"),
        ("products_raw", 0, 0, "No new records found"),
    ]
    assert {r["table_name"]: r["last_processed_timestamp"] for r in wh.read("process_control").collect()} == marks_before

    # Ledger and logs agree with the audit.
    ledger = _by(wh.read("claim_ledger"), "file_name")
    assert ledger["o/orders_20260607.parquet"]["status"] == "FAILED"
    assert ledger["o/orders_20260605.parquet"]["status"] == "SUCCESS"
    assert wh.read("processed_files").count() == 5
    notices = wh.read("load_notices").collect()
    assert sorted(r["table_name"] for r in notices) == sorted(
        ["customers_raw", "products_raw", "orders_raw", "customers_raw", "orders_raw"]
    )
