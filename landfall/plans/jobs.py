"""Batch jobs that maintain the warehouse on disk.

- ``seed``: create every table and one starting watermark per entity.
- ``append_raw``: write a batch of reconciled files to the raw layer.
- ``transform``: merge one entity's raw rows past its watermark into the
  trans table, move the watermark, and write a transform audit row.
- ``refresh``: the scheduled catch-up, transforms of customers, orders and
  products in that order.
- ``load_curated``: type-1 dimension loads and the fact merge.
- ``ingest``: the whole load of newly landed files: claim, validate,
  reconcile, append, transform, curate, audit, notify, route.

Files are claimed as a batch, and everything that a batch writes replaces what an
earlier attempt of the same batch wrote.  Claims are settled last, so a job stopped
at any point can simply be run again.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall import schemas
from landfall.entities import REFRESH_ORDER, Entity
from landfall.functions import EPOCH_MARK, entity_from_path, ts_literal
from landfall.functions.notices import encode_notice
from landfall.operators import claims, dimensional, incremental, manifest, validation
from landfall.operators.coerce import raw_rows
from landfall.session import new_run_folder, utc_now
from landfall.sources.landing import LandingTables
from landfall.sources.warehouse import LAYER_TABLES, PARTS, Warehouse

NO_NEW_RECORDS = "No new records found"
# Pending rows that a task merges, until there are as many tasks as ``PARTS``.
ROWS_PER_TASK = 500_000


class IngestStopped(RuntimeError):
    """Raised when a run is asked to stop at a given step (recovery drills)."""


def _ts(value: _dt.datetime) -> F.Column:
    return F.lit(value).cast("timestamp")


# -- seeding ---------------------------------------------------------------
def seed(
    wh: Warehouse, contracts: DataFrame, now: _dt.datetime | None = None, create_tables: bool = False
) -> DataFrame:
    """Add a 1900-01-01 watermark for every entity without one.

    With ``create_tables`` every table is also created empty with its schema.
    Jobs do not need that: a table that was never written reads as empty.
    """
    now = now or utc_now()
    if create_tables:
        wh.create_all()
    control = wh.read("process_control")
    missing = contracts.select(F.col("entity").alias("table_name")).join(control, "table_name", "left_anti")
    if missing.limit(1).count() == 0:
        return control
    added = missing.select(
        "table_name",
        ts_literal(EPOCH_MARK).alias("last_processed_timestamp"),
        F.lit("SUCCESS").alias("status"),
        _ts(now).alias("updated_at"),
    )
    return wh.replace("process_control", control.unionByName(added))


# -- raw layer ---------------------------------------------------------------
def append_raw(wh: Warehouse, entity: Entity, rows: DataFrame, passing: DataFrame, batch: str, source: str | None = None) -> None:
    """Write the rows of ``passing`` file versions to the raw table, as the rows of ``batch``.

    ``passing`` holds ``file_name, generation, landed_at`` of files that reconcile.
    ``source`` is that of ``Warehouse.write_batch``.
    """
    wh.write_batch(entity.raw_table, batch, raw_rows(rows, passing, entity), source)


# -- trans layer ---------------------------------------------------------------
def watermark(wh: Warehouse, entity: str) -> _dt.datetime | None:
    rows = wh.read("process_control").filter(F.col("table_name") == entity).select("last_processed_timestamp").collect()
    return rows[0][0] if rows else None


@dataclass
class TransformResult:
    entity: str
    source_row_count: int
    target_row_count: int
    message: str | None


def merge_parts(rows: int) -> int:
    """Tasks that ``rows`` are dealt out to: a power of two, so that a task's keys fall into few buckets."""
    return min(PARTS, max(8, 1 << (rows // ROWS_PER_TASK).bit_length()))


def transform(
    wh: Warehouse,
    entity: str | Entity,
    run_id: str,
    now: _dt.datetime | None = None,
    batch: str | None = None,
) -> TransformResult:
    """Merge one entity's pending raw rows into its trans table.

    Pending rows are those loaded strictly after the watermark, and all rows of
    ``batch``: files whose notification came late can lie before the watermark, and the
    merge keeps newer rows.  Only the buckets of the keys that arrived are rewritten.
    A run merges each table once: if ``run_id`` has an audit row for the table,
    nothing is done.
    """
    ent = wh.entities[entity] if isinstance(entity, str) else entity
    part = f"{run_id}.{ent.name}"
    for row in wh.read("transform_audit", batch=True).filter(F.col("batch") == part).limit(1).collect():
        return TransformResult(ent.name, row["source_row_count"], row["target_row_count"], row["error_message"])
    now = now or utc_now()
    start = utc_now()
    mark = watermark(wh, ent.name)
    raw = wh.read(ent.raw_table, batch=True)
    increment = incremental.incremental_rows(raw, mark).drop("batch")
    if batch is not None and mark is not None:
        late = raw.filter((F.col("batch") == batch) & (F.col("load_timestamp") <= F.lit(mark))).drop("batch")
        increment = increment.unionByName(late)
    stats = incremental.increment_stats(increment).collect()[0]
    pending, newest = stats["pending_rows"], stats["max_load_timestamp"]
    target_rows, message = 0, NO_NEW_RECORDS
    if pending > 0:
        latest = incremental.latest_per_key(increment.drop("load_date"), ent, merge_parts(pending))
        cleaned = incremental.clean(latest, ent, now)
        wh.upsert(ent.trans_table, cleaned, lambda held, new: incremental.upsert(held, new, ent))
        target_rows, message = wh.read(ent.trans_table).count(), None
        _advance(wh, ent.name, max(newest, mark) if mark is not None else newest, now)
    audit = dict(
        run_id=run_id, source_table=ent.raw_table, target_table=ent.trans_table, start_time=start, end_time=utc_now(),
        source_row_count=pending, target_row_count=target_rows, status="SUCCESS", error_message=message,
    )
    wh.write_batch("transform_audit", part, wh.spark.createDataFrame([audit], schemas.TRANSFORM_AUDIT))
    return TransformResult(ent.name, pending, target_rows, message)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, as it is used more than once."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _advance(wh: Warehouse, entity: str, mark: _dt.datetime, now: _dt.datetime) -> None:
    control = wh.read("process_control")
    row = wh.spark.createDataFrame(
        [(entity, mark, "SUCCESS", now)], schemas.PROCESS_CONTROL
    )
    wh.replace("process_control", control.filter(F.col("table_name") != entity).unionByName(row))


def refresh_order(wh: Warehouse) -> list[str]:
    """Customers, orders, products, then all further entities."""
    return [*REFRESH_ORDER, *(name for name in wh.entities if name not in REFRESH_ORDER)]


def refresh(wh: Warehouse, now: _dt.datetime | None = None, run_id: str | None = None) -> DataFrame:
    """Scheduled catch-up of the trans layer; returns this run's audit rows."""
    run_id = run_id or str(uuid.uuid4())
    now = now or utc_now()
    for name in refresh_order(wh):
        transform(wh, name, run_id, now)
    return wh.read("transform_audit").filter(F.col("run_id") == run_id)


# -- curated layer -------------------------------------------------------------
def load_curated(wh: Warehouse, entities: set[str], now: _dt.datetime | None = None) -> None:
    """Dimension loads for loaded customers/products, then the fact for orders."""
    now = now or utc_now()
    if "customers" in entities:
        d = dimensional.load_dim_customer(wh.read("dim_customer"), wh.read("customers_trans"), now)
        wh.replace("dim_customer", d)
    if "products" in entities:
        d = dimensional.load_dim_product(wh.read("dim_product"), wh.read("products_trans"), now)
        wh.replace("dim_product", d)
    if "orders" in entities:
        load_fact(wh, now)


def load_fact(wh: Warehouse, now: _dt.datetime) -> None:
    """Bring the fact table up to date with the orders and dimension members of its last load until now.

    Taken are orders whose trans row was written since then, and orders of customers
    and products that are new since then: they may have waited for them.  Every other
    order would get the values that it has.  Run times must not go back.
    """
    orders, customers, products = (wh.read(t) for t in ("orders_trans", "dim_customer", "dim_product"))
    last = wh.read("fact_sales").agg(F.max("load_timestamp")).collect()[0][0]
    if last is not None:
        new = [d.filter(F.col("effective_from") >= F.lit(last)).select(key) for d, key in ((customers, "customer_id"), (products, "product_id"))]
        waited = [orders.join(members, members.columns, "left_semi").select(*orders.columns) for members in new]
        changed = orders.filter(F.col("transformation_timestamp") >= F.lit(last))
        orders = changed.unionByName(waited[0]).unionByName(waited[1]).dropDuplicates(["order_id"])
    wh.upsert("fact_sales", dimensional.resolve_fact(orders, customers, products, now), dimensional.merge_fact)


# -- the load --------------------------------------------------------------------
STEPS = ("claim", "raw", "trans", "curated", "audit", "ledger", "notices", "routes", "claims")


def _stop(stop_after: str | None, step: str) -> None:
    if stop_after == step:
        raise IngestStopped(step)


def new_batch() -> str:
    return uuid.uuid4().hex


def claim_files(wh: Warehouse, files: DataFrame, now: _dt.datetime) -> None:
    """Claim the files whose names are not in the ledger yet, as one batch."""
    new = files.join(wh.read("claim_ledger").select("file_name"), "file_name", "left_anti").select(
        "file_name",
        F.lit(None).cast("string").alias("event_id"),
        "generation",
        _ts(now).alias("claimed_at"),
        F.lit(0).cast("long").alias("skipped_events"),
        F.lit("PROCESSING").alias("status"),
        _ts(now).alias("created_timestamp"),
        F.lit(None).cast("string").alias("counted_in"),
        F.lit(new_batch()).alias("batch"),
    )
    wh.merge("claim_ledger", written(new, "new-claims"), DataFrame.unionByName)


def open_batches(wh: Warehouse, landing: LandingTables) -> list[tuple[str, DataFrame]]:
    """The batches with open claims, each with the listed object versions that it claimed.

    Claims of objects that vanished from the listing stay open and are left out.
    """
    claimed = wh.read("claim_ledger").filter(F.col("status") == "PROCESSING").select("file_name", "generation", "batch")
    if claimed.limit(1).count() == 0:
        return []
    listed = manifest.real_objects(landing.landing_files).dropDuplicates(["file_name", "generation"])
    work = listed.join(claimed, ["file_name", "generation"]).withColumn("entity", entity_from_path("file_name"))
    work = written(work, "open-files")
    batches = sorted(r[0] for r in work.select("batch").distinct().collect())
    return [(b, work.filter(F.col("batch") == b).drop("batch")) for b in batches]


def settle_claims(wh: Warehouse, final: DataFrame) -> None:
    """Move the claims of decided files to their result."""
    wh.merge("claim_ledger", final.select("file_name", "generation", "status"), claims.settle)


def refuse_undefined(verdicts: DataFrame, entities: dict[str, Entity]) -> DataFrame:
    """Fail files that have a contract but whose entity no definition can load."""
    undefined = (F.col("status") == "SUCCESS") & ~F.col("entity").isin(list(entities))
    message = F.concat(F.lit("No entity definition for "), F.col("entity"))
    return verdicts.withColumns({
        "status": F.when(undefined, F.lit("FAILED")).otherwise(F.col("status")),
        "failed_check": F.when(undefined, F.lit("contract")).otherwise(F.col("failed_check")),
        "error_message": F.when(undefined, message).otherwise(F.col("error_message")),
    })


def reconcile(verdicts: DataFrame) -> DataFrame:
    """Fail passing files whose rows are not as many as their footer says.

    The rows were counted by the scan that checked them, so a file with rows missing
    never reaches the raw layer.
    """
    found = F.coalesce("rows_seen", F.lit(0))
    off = F.abs(F.col("footer_row_count") - found) > F.coalesce("row_count_threshold", F.lit(0))
    failed = (F.col("status") == "SUCCESS") & F.coalesce(off, F.lit(True))
    message = F.format_string("Row count mismatch. Source rows: %d, loaded rows: %d", F.col("footer_row_count"), found)
    return verdicts.withColumns({
        "status": F.when(failed, F.lit("FAILED")).otherwise(F.col("status")),
        "failed_check": F.when(failed, F.lit("reconcile")).otherwise(F.col("failed_check")),
        "error_message": F.when(failed, message).otherwise(F.col("error_message")),
    })


def decide_files(
    wh: Warehouse, contracts: DataFrame, work: DataFrame, rows: dict[str, DataFrame], folder: str | None = None
) -> DataFrame:
    """The final verdict of every claimed file, with ``records_loaded`` and ``disposition``.

    Verdicts that a stopped run has left in ``folder`` are taken from there.
    """
    verdicts = reconcile(refuse_undefined(validation.judge(work, contracts, rows, wh.entities), wh.entities))
    passed = F.col("status") == "SUCCESS"
    return wh.saved(folder or new_run_folder(wh.spark, "verdicts"), verdicts.withColumns({
        "records_loaded": F.when(passed, F.coalesce("footer_row_count", F.lit(0))).otherwise(F.lit(0)).cast("long"),
        "disposition": F.when(passed, F.lit("archive")).otherwise(F.lit("error")),
    }))


def load_batch(
    wh: Warehouse,
    landing: LandingTables,
    work: DataFrame,
    batch: str,
    now: _dt.datetime,
    stop_after: str | None = None,
) -> tuple[DataFrame, dict[str, DataFrame], set[str]]:
    """Validate, reconcile, append and merge the claimed files in ``work``.

    Only these files are read.  Returns the final verdict of every file (one row per
    version), the rows of each entity that has files, and the entities with a passing file.
    What a stopped run has checked and appended of the same files is not done again.
    """
    seed(wh, landing.entity_contracts, now)
    mark = F.sum(F.xxhash64("file_name", "generation").cast("decimal(38,0)"))
    size, mark, found = work.agg(F.count("*"), mark, F.collect_set("entity")).collect()[0]
    source = uuid.uuid5(uuid.NAMESPACE_OID, f"{size}/{mark}").hex
    present = [name for name in wh.entities if name in found]
    with ThreadPoolExecutor(max_workers=len(wh.entities)) as pool:
        rows = dict(zip(present, pool.map(lambda n: landing.rows_of(n, work), present)))
    final = decide_files(wh, landing.entity_contracts, work, rows, os.path.join(wh.root, "verdicts", f"{batch}-{source}"))
    passing = final.filter(F.col("status") == "SUCCESS")
    loaded = {r[0] for r in passing.select("entity").distinct().collect()}

    # The entities' raw tables are independent, so their appends run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(wh.entities)) as pool:
        list(pool.map(lambda n: append_raw(wh, wh.entities[n], rows[n], passing.filter(F.col("entity") == n), batch, source), loaded))
    _stop(stop_after, "raw")
    for name in refresh_order(wh):
        if name in loaded:
            transform(wh, name, batch, now, batch)
    _stop(stop_after, "trans")
    return final, rows, loaded


def ingest(
    wh: Warehouse,
    landing: LandingTables,
    now: _dt.datetime | None = None,
    files: DataFrame | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Load newly landed files end to end; returns the load audit of their versions.

    ``files`` is the manifest slice to consider (default: the attempted
    version of every listed name); the claim ledger decides which of them are
    new.  Claims left open by a stopped run are loaded first, as the batch that they were.
    """
    now = now or utc_now()
    listed = manifest.attempted_files(landing.landing_files) if files is None else files
    load_open_claims(wh, landing, now, stop_after)
    claim_files(wh, listed, now)
    _stop(stop_after, "claim")
    load_open_claims(wh, landing, now, stop_after)
    return wh.read("load_audit").join(listed.select("generation"), "generation", "left_semi")


def load_open_claims(
    wh: Warehouse, landing: LandingTables, now: _dt.datetime | None = None, stop_after: str | None = None
) -> None:
    """Load every listed file whose claim is open, from validation to routing, then settle the claims."""
    now = now or utc_now()
    for batch, work in open_batches(wh, landing):
        final, rows, loaded = load_batch(wh, landing, work, batch, now, stop_after)
        load_curated(wh, loaded, now)
        _stop(stop_after, "curated")
        record_batch(wh, batch, final, now, stop_after)
        route(wh, batch, final, rows)
        _stop(stop_after, "routes")
        # After all tables, so that a run stopped anywhere above finds its claims open again.
        settle_claims(wh, final)
        _stop(stop_after, "claims")
    landing.move_settled(wh.read("claim_ledger"))


def record_batch(wh: Warehouse, batch: str, final: DataFrame, now: _dt.datetime, stop_after: str | None = None) -> None:
    """Write the load audit, the processed files and the load notices of a batch."""
    wh.write_batch("load_audit", batch, final.select(
        F.col("entity").alias("table_name"),
        F.col("file_name").alias("source_file_name"),
        "generation",
        F.col("landed_at").alias("file_received_timestamp"),
        _ts(now).alias("load_timestamp"),
        "records_loaded",
        F.lit(0).cast("long").alias("records_rejected"),
        "status",
        "failed_check",
        "error_message",
        "disposition",
    ))
    _stop(stop_after, "audit")
    passed = final.filter(F.col("status") == "SUCCESS")
    wh.write_batch("processed_files", batch, passed.select("file_name", "status", _ts(now).alias("created_timestamp")))
    _stop(stop_after, "ledger")
    payload, data = encode_notice(F.col("target_table"), F.lit("SUCCESS"), F.col("records_loaded"))
    wh.write_batch("load_notices", batch, passed.select(
        "file_name",
        F.col("target_table").alias("table_name"),
        "status",
        F.col("records_loaded").alias("rows_loaded"),
        payload.alias("payload"),
        data.alias("data"),
        _ts(utc_now()).alias("published_at"),
    ))
    _stop(stop_after, "notices")


def route(wh: Warehouse, batch: str, final: DataFrame, rows: dict[str, DataFrame]) -> None:
    """Record each decided file's destination and quarantine readable rows of failures."""
    failed = final.filter((F.col("status") == "FAILED") & (F.col("magic") == "PAR1"))

    def quarantine(name: str) -> None:
        files = failed.filter(F.col("entity") == name).select("file_name", "generation", "failed_check")
        wh.write_batch(f"quarantine_{name}", batch, rows[name].drop("file_name").join(files, "generation"))

    # Separate quarantine tables: written as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(wh.entities)) as pool:
        list(pool.map(quarantine, [n for n in rows if failed.filter(F.col("entity") == n).limit(1).count()]))
    kept = F.when((F.col("disposition") == "error") & (F.col("magic") == "PAR1"), F.col("rows_seen"))
    wh.write_batch("file_routes", batch, final.select(
        "file_name", "generation", "disposition", F.coalesce(kept, F.lit(0)).cast("long").alias("quarantined_rows")
    ))


def layer_counts(wh: Warehouse) -> DataFrame:
    """Row count of each raw, trans and curated table."""
    parts = [
        wh.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, name in LAYER_TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


RESET_TABLES = (
    "customers_raw",
    "products_raw",
    "orders_raw",
    "customers_trans",
    "products_trans",
    "orders_trans",
    "dim_customer",
    "dim_product",
    "fact_sales",
    "load_audit",
    "transform_audit",
    "claim_ledger",
    "processed_files",
)


def reset(wh: Warehouse) -> None:
    """Empty the layers, audits, claims and processed-files log; rewind watermarks.

    Watermarks go back to 1900-01-01 and keep their status and update time.
    Emptying publishes new, empty versions, so nothing is deleted.
    """
    further = [t for name, e in wh.entities.items() if name not in REFRESH_ORDER for t in (e.raw_table, e.trans_table)]
    for name in (*RESET_TABLES, *further):
        wh.truncate(name)
    control = wh.read("process_control")
    wh.replace("process_control", control.withColumn("last_processed_timestamp", ts_literal(EPOCH_MARK)))


def retry_failed(wh: Warehouse, landing: LandingTables, now: _dt.datetime | None = None) -> DataFrame:
    """Load the latest re-upload of every name whose claimed version failed.

    The claim moves to the re-upload's generation and is settled by its
    result; names whose claimed version succeeded are never retried.  If the
    job stops, the next ``ingest`` finishes the moved claims.  Returns the load audit rows of the retried versions.
    """
    now = now or utc_now()
    ledger = wh.read("claim_ledger")
    failed = ledger.filter(F.col("status") == "FAILED").select("file_name", F.col("generation").alias("claimed"))
    objects = manifest.real_objects(landing.landing_files)
    latest = (
        objects.groupBy("file_name")
        .agg(F.max(F.struct("generation", *[c for c in objects.columns if c not in ("file_name", "generation")])).alias("v"))
        .select("file_name", "v.*")
        .join(failed, "file_name")
        .filter(F.col("generation") != F.col("claimed"))
        .drop("claimed")
        .withColumn("entity", entity_from_path("file_name"))
    )
    latest = written(latest, "retried-files")
    if latest.limit(1).count() == 0:
        return wh.read("load_audit").limit(0)
    batch = new_batch()

    def move(held: DataFrame, retried: DataFrame) -> DataFrame:
        moved = held.join(retried.select("file_name", F.col("generation").alias("_retry")), "file_name", "left")
        again = F.col("_retry").isNotNull()
        return moved.withColumns({
            "status": F.when(again, F.lit("PROCESSING")).otherwise(F.col("status")),
            "generation": F.coalesce("_retry", "generation"),
            "batch": F.when(again, F.lit(batch)).otherwise(F.col("batch")),
        }).drop("_retry")

    wh.merge("claim_ledger", latest, move)
    load_open_claims(wh, landing, now)
    return wh.read("load_audit").join(latest.select("generation"), "generation", "left_semi")
