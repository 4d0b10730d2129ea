"""Take loaded files back out of the warehouse.

The rows that the files overwrote are restored from the raw layer: for each key whose
current row came from a withdrawn file, the latest of the remaining versions.  Only
the raw partitions that hold withdrawn rows, the versions of affected keys, and the
buckets of these keys are read or written.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.entities import Entity
from landfall.operators import dimensional, incremental
from landfall.plans import jobs
from landfall.plans.loads import open_warehouse
from landfall.session import utc_now
from landfall.sources.warehouse import Warehouse

REPORT = (
    "order_id long, withdrawn_file string, outcome string, restored_file string, order_status string, quantity long, "
    "order_amount decimal(38,9)"
)


def withdraw(wh: Warehouse, files: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Undo the load of ``files`` (``file_name``, ``entity``, ``landed_at``); names not loaded are ignored.

    Afterwards the raw, trans and curated tables are as if the files had never been
    loaded, except that remaining dimension members keep their keys.  The names stay
    claimed, so no load brings them back, and withdrawing them again changes nothing.
    A withdrawal that was stopped is finished by calling it again.

    Returns one row per order whose current row came from a withdrawn file: what became
    of it, and its values now.
    """
    now = now or utc_now()
    loaded = wh.read("claim_ledger").filter(F.col("status") == "SUCCESS").select("file_name", "batch")
    gone = jobs.written(files.select("file_name", "entity", F.to_date("landed_at").alias("load_date")).join(loaded, "file_name"), "withdrawn-files")
    size, mark = gone.agg(F.count("*"), F.sum(F.xxhash64("file_name").cast("decimal(38,0)"))).collect()[0]
    if size == 0:
        return wh.spark.createDataFrame([], REPORT)
    # The same files give the same folder, where a stopped withdrawal has left what it saved.
    saved = os.path.join(wh.root, "withdrawals", uuid.uuid5(uuid.NAMESPACE_OID, f"{size}/{mark}").hex)
    present = {r[0] for r in gone.select("entity").distinct().collect()}
    report = None
    for name, entity in wh.entities.items():
        if name in present:
            own = gone.filter(F.col("entity") == name)
            changes = undone(wh, entity, own, now, os.path.join(saved, name))
            remove_raw(wh, entity, own, os.path.join(saved, name))
            wh.merge(entity.trans_table, changes, lambda held, new, e=entity: put_back(held, new, e))
            report = changes if name == "orders" else report
    correct_curated(wh, present, report, now)
    wh.merge("claim_ledger", gone, lambda held, new: held.join(new.select("file_name", F.lit("WITHDRAWN").alias("new")), "file_name", "left")
             .withColumn("status", F.coalesce("new", "status")).drop("new"))
    if report is None:
        return wh.spark.createDataFrame([], REPORT)
    restored = F.col("source_file_name").isNotNull()
    return report.select(
        "order_id", "withdrawn_file", F.when(restored, "restored").otherwise("removed").alias("outcome"),
        F.col("source_file_name").alias("restored_file"), "order_status", "quantity", "order_amount",
    )


def undone(wh: Warehouse, entity: Entity, gone: DataFrame, now: _dt.datetime, folder: str) -> DataFrame:
    """The affected keys with their new trans rows, all null but the key where no version is left."""
    key = entity.key
    names = gone.select(F.col("file_name").alias("withdrawn_file"))
    current = wh.read(entity.trans_table).join(names, F.col("source_file_name") == F.col("withdrawn_file"))
    hit = wh.saved(os.path.join(folder, "keys"), current.select(key, "withdrawn_file"))
    low, high = hit.agg(F.min(key), F.max(key)).collect()[0]
    last = gone.agg(F.max("load_date")).collect()[0][0]
    # A withdrawn row was the latest of its key, so what remains is no younger.
    older = wh.read(entity.raw_table).filter((F.col("load_date") <= F.lit(last)) & F.col(key).between(F.lit(low), F.lit(high)))
    older = older.join(hit.select(key), key, "left_semi").join(names, F.col("source_file_name") == F.col("withdrawn_file"), "left_anti")
    restored = incremental.clean(incremental.latest_per_key(older, entity), entity, now)
    return wh.saved(os.path.join(folder, "trans"), hit.join(restored, key, "left"))


def put_back(held: DataFrame, changes: DataFrame, entity: Entity) -> DataFrame:
    """Trans rows with the changed keys replaced, or removed where nothing is left."""
    kept = held.join(changes.select(entity.key), entity.key, "left_anti").select(*held.columns)
    return kept.unionByName(changes.filter(F.col("source_file_name").isNotNull()).select(*held.columns))


def remove_raw(wh: Warehouse, entity: Entity, gone: DataFrame, folder: str) -> None:
    """Rewrite the raw partitions that hold rows of the files, without them."""
    touched = [tuple(r) for r in gone.select("batch", "load_date").distinct().collect()]
    cells = F.broadcast(gone.select("batch", "load_date").distinct())  # partitions of one table
    rest = wh.read(entity.raw_table, batch=True).join(cells, ["batch", "load_date"], "left_semi")
    rest = rest.join(gone.select(F.col("file_name").alias("source_file_name")), "source_file_name", "left_anti")
    wh.replace_partitions(entity.raw_table, touched, wh.saved(os.path.join(folder, "raw"), rest))


def correct_curated(wh: Warehouse, entities: set[str], orders: DataFrame | None, now: _dt.datetime) -> None:
    """Drop dimension members that are gone, refresh the others, and resolve the affected orders again."""
    lost = []
    for name, table, load in (
        ("customers", "dim_customer", dimensional.load_dim_customer), ("products", "dim_product", dimensional.load_dim_product)
    ):
        if name in entities:
            entity, dim = wh.entities[name], wh.read(table)
            trans = wh.read(entity.trans_table)
            surrogate = dim.columns[0]
            lost.append(dim.join(trans, entity.key, "left_anti").select(surrogate))
            wh.replace(table, load(dim.join(trans, entity.key, "left_semi").select(*dim.columns), trans, now))
    fact = wh.read("fact_sales")
    hit = [fact.join(keys, keys.columns, "left_semi").select("order_id") for keys in lost]
    if orders is not None:
        hit.append(orders.select("order_id"))
    for ids in hit[1:]:
        hit[0] = hit[0].unionByName(ids)
    if not hit:
        return
    affected = jobs.written(hit[0].distinct(), "affected-orders")
    again = wh.read("orders_trans").join(affected, "order_id", "left_semi")
    resolved = jobs.written(dimensional.resolve_fact(again, wh.read("dim_customer"), wh.read("dim_product"), now), "resolved-orders")
    wh.merge("fact_sales", affected, lambda held, ids: held.join(ids, "order_id", "left_anti").select(*held.columns).unionByName(resolved))


def withdraw_loaded_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Withdraw the partner's deliveries of May 2026 after a full load."""
    wh, lt = open_warehouse(spark, landing_dir)
    jobs.ingest(wh, lt)
    landed = wh.read("load_audit").select(
        F.col("source_file_name").alias("file_name"), F.col("table_name").alias("entity"), F.col("file_received_timestamp").alias("landed_at")
    )
    may = (F.to_date("landed_at") >= F.lit(_dt.date(2026, 5, 1))) & (F.to_date("landed_at") < F.lit(_dt.date(2026, 6, 1)))
    return withdraw(wh, landed.filter(F.col("file_name").startswith("partner/") & may))
