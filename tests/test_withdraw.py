"""Withdrawing loaded files leaves the tables as if the files had never been loaded."""

import os

import pytest
from pyspark.sql import functions as F

from landfall.operators import manifest
from landfall.plans import jobs, withdraw
from landfall.sources.landing import LandingTables
from landfall.sources.warehouse import Warehouse

COMPARED = {
    "orders_raw": None, "customers_raw": None, "products_raw": None,
    "orders_trans": "transformation_timestamp", "customers_trans": "transformation_timestamp", "products_trans": "transformation_timestamp",
}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _state(wh):
    found = {name: _rows(wh.read(name).drop(stamp or "")) for name, stamp in COMPARED.items()}
    customers, products = wh.read("dim_customer"), wh.read("dim_product")
    found["dim_customer"] = _rows(customers.drop("customer_key", "effective_from"))
    found["dim_product"] = _rows(products.drop("product_key", "effective_from"))
    # Surrogate keys may differ, the members they stand for may not.
    fact = wh.read("fact_sales").join(customers.select("customer_key", "customer_id"), "customer_key")
    fact = fact.join(products.select("product_key", "product_id"), "product_key")
    found["fact_sales"] = _rows(fact.drop("customer_key", "product_key", "load_timestamp"))
    return found


@pytest.fixture(scope="module")
def partner_files(spark, sf001):
    files = manifest.attempted_files(LandingTables(spark, sf001).landing_files)
    return files.filter(F.col("file_name").startswith("partner/") & (F.month("landed_at") == 5))


def test_withdrawn_files_leave_no_trace(spark, sf001, scratch, partner_files):
    lt = LandingTables(spark, sf001)
    wh = Warehouse(spark, os.path.join(scratch, "all"))
    jobs.ingest(wh, lt)
    before = {r["order_id"]: r for r in wh.read("orders_trans").collect()}
    names = {r[0] for r in partner_files.select("file_name").collect()}
    report = {r["order_id"]: r for r in withdraw.withdraw(wh, partner_files).collect()}
    state = _state(wh)

    without = Warehouse(spark, os.path.join(scratch, "without"))
    others = manifest.attempted_files(lt.landing_files).join(partner_files.select("file_name"), "file_name", "left_anti")
    jobs.ingest(without, lt, files=others)
    expected = _state(without)
    for name in expected:
        assert state[name] == expected[name], name

    now = {r["order_id"]: r for r in wh.read("orders_trans").collect()}
    assert set(report) == {i for i, r in before.items() if r["source_file_name"] in names}
    assert {r["outcome"] for r in report.values()} == {"restored", "removed"}
    for i, r in report.items():
        assert r["withdrawn_file"] == before[i]["source_file_name"]
        assert (r["outcome"] == "restored") == (i in now)
        left = now.get(i)
        assert (r["restored_file"], r["quantity"]) == ((left["source_file_name"], left["quantity"]) if left else (None, None))

    # Again, and after another load: nothing changes.
    assert withdraw.withdraw(wh, partner_files).count() == 0
    jobs.ingest(wh, lt)
    assert _state(wh) == state


def test_a_stopped_withdrawal_is_finished(spark, sf001, scratch, partner_files, monkeypatch):
    lt = LandingTables(spark, sf001)
    wh = Warehouse(spark, scratch)
    jobs.ingest(wh, lt, files=manifest.attempted_files(lt.landing_files).filter(F.month("landed_at") <= 5))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(withdraw, "correct_curated", stop)
        with pytest.raises(RuntimeError):
            withdraw.withdraw(wh, partner_files)
    wh = Warehouse(spark, scratch)
    assert withdraw.withdraw(wh, partner_files).count() > 0
    names = partner_files.select(F.col("file_name").alias("source_file_name"))
    for table in ("orders_raw", "orders_trans", "customers_trans", "products_trans"):
        assert wh.read(table).join(names, "source_file_name").count() == 0
    dims = wh.read("fact_sales").join(wh.read("dim_customer"), "customer_key").join(wh.read("dim_product"), "product_key")
    assert dims.count() == wh.read("fact_sales").count() > 0
