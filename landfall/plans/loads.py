"""Warehouse jobs runnable from a folder of landing tables.

Each function creates a fresh warehouse under the session's shared work
folder (``spark.checkpoint.dir``), runs the job or jobs that produce the
asked-for table, and returns that table as read back from disk.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import schemas
from landfall.entities import ENTITIES
from landfall.operators import incremental, manifest
from landfall.plans import jobs
from landfall.session import new_run_folder, utc_now
from landfall.sources.landing import LandingTables
from landfall.sources.landing_folder import LandingFolder
from landfall.sources.warehouse import Warehouse

UTC = _dt.timezone.utc
AUDIT_COLUMNS = (
    "file_name",
    "generation",
    "table_name",
    "status",
    "failed_check",
    "error_message",
    "records_loaded",
    "records_rejected",
    "disposition",
)


def open_warehouse(spark: SparkSession, landing_dir: str) -> tuple[Warehouse, LandingTables]:
    """A new, empty warehouse in the shared work folder, and the landing tables."""
    lt = LandingTables(spark, landing_dir)
    return Warehouse(spark, new_run_folder(spark, "warehouse")), lt


def load_raw(wh: Warehouse, lt: LandingTables, entities=tuple(ENTITIES)) -> DataFrame:
    """Seed the warehouse and append every passing file of the given entities, as one batch.

    Returns the final verdict of each file.
    """
    jobs.seed(wh, lt.entity_contracts)
    files = manifest.attempted_files(lt.landing_files).filter(F.col("entity").isin(list(entities)))
    rows = {name: lt.rows_of(name, files) for name in entities}
    final = jobs.decide_files(wh, lt.entity_contracts, files, rows)
    for name in entities:
        passing = final.filter((F.col("status") == "SUCCESS") & (F.col("entity") == name))
        jobs.append_raw(wh, ENTITIES[name], rows[name], passing, "first")
    return final


def _raw(spark, landing_dir, entity):
    wh, lt = open_warehouse(spark, landing_dir)
    load_raw(wh, lt, (entity,))
    return wh.read(ENTITIES[entity].raw_table)


def append_raw_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """customers_raw after appending every passing customers file."""
    return _raw(spark, landing_dir, "customers")


def append_raw_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """products_raw after appending every passing products file."""
    return _raw(spark, landing_dir, "products")


def append_raw_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """orders_raw after appending every passing orders file."""
    return _raw(spark, landing_dir, "orders")


def _trans(spark, landing_dir, entity):
    wh, lt = open_warehouse(spark, landing_dir)
    load_raw(wh, lt, (entity,))
    jobs.transform(wh, entity, str(uuid.uuid4()))
    return wh.read(ENTITIES[entity].trans_table)


def transform_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """customers_trans after an incremental merge of all raw customers."""
    return _trans(spark, landing_dir, "customers")


def transform_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """products_trans after an incremental merge of all raw products."""
    return _trans(spark, landing_dir, "products")


def transform_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """orders_trans after an incremental merge of all raw orders."""
    return _trans(spark, landing_dir, "orders")


def _curated(spark, landing_dir, entities):
    wh, lt = open_warehouse(spark, landing_dir)
    load_raw(wh, lt, entities)
    run_id = str(uuid.uuid4())
    for e in entities:
        jobs.transform(wh, e, run_id)
    jobs.load_curated(wh, set(entities))
    return wh


def load_dim_customer(spark: SparkSession, landing_dir: str) -> DataFrame:
    """dim_customer after one load into an empty dimension."""
    return _curated(spark, landing_dir, ("customers",)).read("dim_customer")


def load_dim_product(spark: SparkSession, landing_dir: str) -> DataFrame:
    """dim_product after one load into an empty dimension."""
    return _curated(spark, landing_dir, ("products",)).read("dim_product")


def load_fact_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """fact_sales after loading both dimensions and resolving every order."""
    return _curated(spark, landing_dir, ("customers", "products", "orders")).read("fact_sales")


def seed_watermarks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The control table after seeding an empty warehouse (twice, to show it is stable)."""
    wh, lt = open_warehouse(spark, landing_dir)
    jobs.seed(wh, lt.entity_contracts, create_tables=True)
    jobs.seed(wh, lt.entity_contracts, create_tables=True)
    return wh.read("process_control")


def refresh_trans_layer(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Transform audit of one scheduled catch-up over freshly appended raw tables."""
    wh, lt = open_warehouse(spark, landing_dir)
    load_raw(wh, lt)
    return jobs.refresh(wh)


def advance_watermarks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Control table after a catch-up and a second catch-up with nothing new."""
    wh, lt = open_warehouse(spark, landing_dir)
    load_raw(wh, lt)
    jobs.refresh(wh)
    jobs.refresh(wh)
    return wh.read("process_control")


# Watermark used by the pending-rows report.
PENDING_MARK = _dt.datetime(2026, 5, 1, tzinfo=UTC)
# Watermark used by the increment listing.
INCREMENT_MARK = _dt.datetime(2026, 6, 1, tzinfo=UTC)


def pending_counts(wh: Warehouse, control: DataFrame) -> DataFrame:
    """Per entity: raw rows past its watermark and their latest load time."""
    parts = []
    for name, ent in ENTITIES.items():
        marks = control.filter(F.col("table_name") == name).select("last_processed_timestamp").collect()
        inc = incremental.incremental_rows(wh.read(ent.raw_table), marks[0][0] if marks else None)
        parts.append(incremental.increment_stats(inc).select(F.lit(name).alias("table_name"), "*"))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select(
        "table_name", F.col("pending_rows").cast("long"), "max_load_timestamp"
    )


def pending_row_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw rows waiting past a 2026-05-01 watermark, per entity."""
    wh, lt = open_warehouse(spark, landing_dir)
    load_raw(wh, lt)
    control = spark.createDataFrame(
        [(n, PENDING_MARK, "SUCCESS", utc_now()) for n in ENTITIES], schemas.PROCESS_CONTROL
    )
    return pending_counts(wh, control)


def incremental_rows_after_mark(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw order rows loaded strictly after a 2026-06-01 watermark."""
    wh, lt = open_warehouse(spark, landing_dir)
    load_raw(wh, lt, ("orders",))
    return incremental.incremental_rows(wh.read("orders_raw"), INCREMENT_MARK)


def _ingested(spark, landing_dir):
    wh, lt = open_warehouse(spark, landing_dir)
    jobs.ingest(wh, lt)
    return wh, lt


def audit_view(load_audit: DataFrame) -> DataFrame:
    return load_audit.select(
        F.col("source_file_name").alias("file_name"),
        "generation",
        "table_name",
        "status",
        "failed_check",
        "error_message",
        "records_loaded",
        "records_rejected",
        "disposition",
    )


def ingest_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load audit of an end-to-end load of every landing file (run twice: the rerun adds nothing)."""
    wh, lt = _ingested(spark, landing_dir)
    jobs.ingest(wh, lt)
    return audit_view(wh.read("load_audit"))


def load_folder(spark: SparkSession, folder: str, contracts: DataFrame) -> DataFrame:
    """Load a folder of Parquet objects into a new warehouse; the outcome of every object, bad ones included."""
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    audit = jobs.ingest(wh, LandingFolder(spark, folder, contracts))
    return audit.select(
        F.col("source_file_name").alias("file_name"),
        F.col("table_name").alias("entity"),
        "status",
        "failed_check",
        "error_message",
        "records_loaded",
    )


def layer_row_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Row counts of the nine layer tables after the load."""
    wh, _ = _ingested(spark, landing_dir)
    return jobs.layer_counts(wh)


def reconcile_row_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Footer row count against the rows in the raw layer, for every file that passed its checks.

    A file whose own rows differ from its footer fails, so none of its rows are
    in the raw layer, and it is listed with ``matched`` false.
    """
    wh, lt = open_warehouse(spark, landing_dir)
    checked = load_raw(wh, lt).filter((F.col("status") == "SUCCESS") | (F.col("failed_check") == "reconcile"))
    raw = reduce(DataFrame.unionByName, [wh.read(e.raw_table).select("source_file_name") for e in ENTITIES.values()])
    counts = raw.groupBy(F.col("source_file_name").alias("file_name")).agg(F.count("*").alias("n"))
    loaded = F.coalesce("n", F.lit(0))
    off = F.abs(F.col("footer_row_count") - loaded) > F.coalesce("row_count_threshold", F.lit(0))
    matched = ~F.coalesce(off, F.lit(True))
    message = F.format_string("Row count mismatch. Source rows: %d, loaded rows: %d", F.col("footer_row_count"), loaded)
    return checked.join(counts, "file_name", "left").select(
        "file_name", F.col("footer_row_count").alias("source_rows"), loaded.alias("loaded_rows"), matched.alias("matched"),
        F.when(~matched, message).alias("error_message"),
    )


def route_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Destination of every listed object version after the load."""
    wh, lt = _ingested(spark, landing_dir)
    routed = wh.read("file_routes")
    skipped = manifest.later_versions(lt.landing_files).select(
        "file_name", "generation", F.lit("skipped").alias("disposition"), F.lit(0).cast("long").alias("quarantined_rows")
    )
    return routed.unionByName(skipped)


def processed_files_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The processed-files log after the load."""
    wh, _ = _ingested(spark, landing_dir)
    return wh.read("processed_files")


def encode_load_notices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load notices published by the load, one per successful file."""
    wh, _ = _ingested(spark, landing_dir)
    return wh.read("load_notices").drop("published_at")


def quarantine_failed_order_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Readable rows of failed orders files, tagged with the failing check."""
    wh, _ = _ingested(spark, landing_dir)
    return wh.read("quarantine_orders")


def ingestion_daily_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Files attempted, loaded and failed and rows loaded per landing day and entity."""
    wh, _ = _ingested(spark, landing_dir)
    a = wh.read("load_audit")
    return a.groupBy(F.to_date("file_received_timestamp").alias("landing_date"), F.col("table_name").alias("entity")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("status") == "SUCCESS", 1)).alias("succeeded"),
        F.count(F.when(F.col("status") == "FAILED", 1)).alias("failed"),
        F.coalesce(F.sum("records_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
    )


def restart_ingest_after_stop(spark: SparkSession, landing_dir: str, stop_after: str = "curated") -> DataFrame:
    """Load audit after a load stopped at ``stop_after`` and was run again."""
    wh, lt = open_warehouse(spark, landing_dir)
    try:
        jobs.ingest(wh, lt, stop_after=stop_after)
    except jobs.IngestStopped:
        pass
    jobs.ingest(wh, lt)
    return audit_view(wh.read("load_audit"))


def reset_and_rebuild(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Layer row counts after a load, a reset and a full replay of the landing files."""
    wh, lt = _ingested(spark, landing_dir)
    jobs.reset(wh)
    jobs.ingest(wh, lt)
    return jobs.layer_counts(wh)


def retry_failed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Verdicts of the corrected re-uploads of names whose first version failed."""
    wh, lt = _ingested(spark, landing_dir)
    retried = jobs.retry_failed(wh, lt)
    return retried.select(
        F.col("source_file_name").alias("file_name"),
        "generation",
        "status",
        "failed_check",
        "error_message",
        "records_loaded",
    )
