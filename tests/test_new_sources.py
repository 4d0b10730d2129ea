"""Loading a folder of real objects, and entities beyond the shop's three."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import LongType, StringType

from landfall import schemas
from landfall.entities import ENTITIES, define_entity
from landfall.plans import jobs
from landfall.sources.landing import LandingTables
from landfall.sources.landing_folder import LandingFolder
from landfall.sources.warehouse import Warehouse
from tests.landing_builder import CONTRACTS, LandingFolder as TableFolder, at


def test_folder_of_objects(spark, scratch):
    # All objects are made up for the test, the broken ones on purpose.
    folder = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(folder, "web", "a b+c"))
    good = {"CUSTOMER_ID": [1, 2], "City": [" Oslo", None]}
    pq.write_table(pa.table(good), os.path.join(folder, "web", "a b+c", "customers_1.parquet"))
    pq.write_table(pa.table({"customer_id": pa.array([None, 3], pa.int64())}), os.path.join(folder, "customers_2.parquet"))
    pq.write_table(pa.table({"name": ["x"]}), os.path.join(folder, "products_1.parquet"))
    for name, content in (("orders_1.parquet", b""), ("orders_2.parquet", b"PAR1"), ("orders_3.parquet", b"PAR1 no footer PAR1")):
        with open(os.path.join(folder, name), "wb") as out:
            out.write(content)

    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    contracts = spark.createDataFrame(CONTRACTS, schemas.ENTITY_CONTRACTS)
    for _ in range(2):
        jobs.ingest(wh, LandingFolder(spark, folder, contracts))
    found = wh.read("load_audit").select("source_file_name", "failed_check", "records_loaded").collect()
    assert sorted(map(tuple, found)) == [
        ("customers_2.parquet", "not_null", 0),
        ("orders_1.parquet", "read", 0),
        ("orders_2.parquet", "read", 0),
        ("orders_3.parquet", "read", 0),
        ("products_1.parquet", "required_column", 0),
        ("web/a b+c/customers_1.parquet", None, 2),
    ]
    assert sorted(map(tuple, wh.read("customers_raw").select("customer_id", "city").collect())) == [(1, " Oslo"), (2, None)]


def test_objects_are_read_by_several_tasks(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    for n in range(20):
        pq.write_table(pa.table({"customer_id": [n]}), os.path.join(folder, f"customers_{n}.parquet"))
    landing = LandingFolder(spark, folder, spark.createDataFrame(CONTRACTS, schemas.ENTITY_CONTRACTS))
    rows = landing.rows("customers")
    assert sorted(r[0] for r in rows.select("customer_id").collect()) == list(range(20))
    # Every task writes a file of what it found.
    assert len(landing.landing_files.inputFiles()) > 1 and len(rows.inputFiles()) > 1


def test_further_entity(spark, scratch):
    # Visits have a definition; returns only have a contract.
    visits = define_entity("visits", "visit_id", {"visit_id": LongType(), "day": StringType(), "page": StringType()}, ("page",), ("day",))
    tables = TableFolder(spark, os.path.join(scratch, "landing"))
    footer = ["visit_id", "day", "page"]
    tables.files = [
        (name, g, "test", at(g), 9, "PAR1", footer, n)
        for g, (name, n) in enumerate([("visits_1.parquet", 2), ("visits_2.parquet", 1), ("visits_3.parquet", 1), ("returns_1.parquet", 0)], 1)
    ]
    folder = tables.write()
    rows = [("visits_1.parquet", 1, 7, "1-6-26", " Home"), ("visits_1.parquet", 1, 8, None, "Cart"),
            ("visits_2.parquet", 2, 7, "2-6-26", None), ("visits_3.parquet", 3, None, None, "lost")]
    spark.createDataFrame(rows, visits.rows_schema).write.parquet(os.path.join(folder, "visits_rows.parquet"))
    contracts = [*CONTRACTS, *[(e, *CONTRACTS[0][1:6], ["visit_id"], ["visit_id"], *CONTRACTS[0][8:]) for e in ("visits", "returns")]]
    spark.createDataFrame(contracts, schemas.ENTITY_CONTRACTS).write.mode("overwrite").parquet(os.path.join(folder, "entity_contracts.parquet"))

    entities = ENTITIES | {"visits": visits}
    wh = Warehouse(spark, os.path.join(scratch, "wh"), entities)
    jobs.ingest(wh, LandingTables(spark, folder, entities))
    kept = wh.read("visits_trans").select("visit_id", "day", "page", "source_file_name").collect()
    assert sorted(map(tuple, kept)) == [
        (7, dt.date(2026, 6, 2), None, "visits_2.parquet"), (8, None, "CART", "visits_1.parquet"),
    ]
    failed = wh.read("load_audit").where("status = 'FAILED'").select("source_file_name", "failed_check").collect()
    assert sorted(map(tuple, failed)) == [("returns_1.parquet", "contract"), ("visits_3.parquet", "not_null")]
    assert wh.read("load_notices").count() == 2 and wh.read("quarantine_visits").count() == 1


def test_a_load_opens_only_claimed_objects(spark, scratch):
    contracts = spark.createDataFrame(CONTRACTS, schemas.ENTITY_CONTRACTS)
    for k in (1, 2):
        pq.write_table(pa.table({"customer_id": [k] * 5}), os.path.join(scratch, f"customers_{k}.parquet"))
    landing = LandingFolder(spark, scratch, contracts)
    claimed = landing.landing_files.where("file_name = 'customers_2.parquet'")
    rows = landing.rows_of("customers", claimed)
    os.remove(os.path.join(scratch, "customers_1.parquet"))
    with open(os.path.join(scratch, "customers_1.parquet"), "wb") as broken:
        broken.write(b"PAR1 not to be opened")
    assert [r["customer_id"] for r in rows.collect()] == [2] * 5
