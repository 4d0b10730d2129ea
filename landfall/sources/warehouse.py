"""The warehouse: plain Parquet tables in folders of a shared file system.

- Log tables (the raw layer, audits, notices, routes and quarantine) are
  partitioned by load batch.  A batch writes its own partition and replaces it when
  it runs again, so a load that was stopped can simply be repeated.  The raw tables
  are also partitioned by load date, which the watermark filter prunes.
- State tables (trans, dimensions, fact, control and claims) are read while they are
  renewed, so new rows go to a new folder and a small pointer file then names the
  folders in force.  The trans, fact and claim tables are cut into buckets by a hash
  of their key: a merge reads and writes only the buckets that hold its keys.

One writer at a time is assumed.  Folders no longer in force stay where they are.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from landfall import schemas
from landfall.entities import ENTITIES, Entity
from landfall.session import configure

BUCKETS = 32
# Parts that rows are dealt out to before they are written.  Up to 200, a task passes its rows on
# as they come; with more it would hold all of them at once.  Large parts are split again.
PARTS = 128


@dataclass(frozen=True)
class TableSpec:
    name: str
    layer: str
    kind: str  # "log" or "state"
    schema: StructType
    partition_by: tuple[str, ...] = ()
    key: str | None = None  # the key that a state table is bucketed by


TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        TableSpec("customers_raw", "raw", "log", schemas.CUSTOMERS_RAW, ("load_date",)),
        TableSpec("products_raw", "raw", "log", schemas.PRODUCTS_RAW, ("load_date",)),
        TableSpec("orders_raw", "raw", "log", schemas.ORDERS_RAW, ("load_date",)),
        TableSpec("customers_trans", "trans", "state", schemas.CUSTOMERS_TRANS, key="customer_id"),
        TableSpec("products_trans", "trans", "state", schemas.PRODUCTS_TRANS, key="product_id"),
        TableSpec("orders_trans", "trans", "state", schemas.ORDERS_TRANS, key="order_id"),
        TableSpec("dim_customer", "curated", "state", schemas.DIM_CUSTOMER),
        TableSpec("dim_product", "curated", "state", schemas.DIM_PRODUCT),
        TableSpec("fact_sales", "curated", "state", schemas.FACT_SALES, key="order_id"),
        TableSpec("process_control", "admin", "state", schemas.PROCESS_CONTROL),
        TableSpec("claim_ledger", "admin", "state", schemas.CLAIM_LEDGER, key="file_name"),
        TableSpec("transform_audit", "audit", "log", schemas.TRANSFORM_AUDIT),
        TableSpec("load_audit", "audit", "log", schemas.LOAD_AUDIT),
        TableSpec("processed_files", "audit", "log", schemas.PROCESSED_FILES),
        TableSpec("load_notices", "audit", "log", schemas.LOAD_NOTICES_OUT),
        TableSpec("file_routes", "audit", "log", schemas.FILE_ROUTES),
        TableSpec("quarantine_orders", "quarantine", "log", schemas.QUARANTINE_ORDERS),
        TableSpec("quarantine_customers", "quarantine", "log", schemas.QUARANTINE_CUSTOMERS),
        TableSpec("quarantine_products", "quarantine", "log", schemas.QUARANTINE_PRODUCTS),
    )
}

LAYER_TABLES = (
    ("raw", "customers_raw"),
    ("raw", "products_raw"),
    ("raw", "orders_raw"),
    ("trans", "customers_trans"),
    ("trans", "products_trans"),
    ("trans", "orders_trans"),
    ("curated", "dim_customer"),
    ("curated", "dim_product"),
    ("curated", "fact_sales"),
)


def dealt_out(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` dealt out by ``columns`` to be written; large parts go to several tasks, small ones share a task."""
    return rows.hint("rebalance", PARTS, *columns)


class FileSystem:
    """Listing and pointer files on the cluster's own file system; no table data passes through it."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._Path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def list_names(self, folder: str) -> list[str]:
        p = self._Path(folder)
        return [st.getPath().getName() for st in self._fs.listStatus(p)] if self._fs.exists(p) else []

    def read_text(self, path: str) -> str:
        with_stream = self._fs.open(self._Path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(with_stream, "UTF-8")
        finally:
            with_stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file that appears under its name only when complete."""
        half = f"{path}.{uuid.uuid4().hex}.writing"
        out = self._fs.create(self._Path(half), False)
        out.write(bytearray(text.encode()))
        out.close()
        self._fs.rename(self._Path(half), self._Path(path))


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def entity_tables(entity: Entity) -> list[TableSpec]:
    """The tables that a further entity needs."""
    rows = [(f.name, f.dataType) for f in entity.rows_schema]
    quarantine = schemas.table(*rows[:2], ("failed_check", StringType()), *rows[2:])
    return [
        TableSpec(entity.raw_table, "raw", "log", entity.raw_schema, ("load_date",)),
        TableSpec(entity.trans_table, "trans", "state", entity.trans_schema, key=entity.key),
        TableSpec(f"quarantine_{entity.name}", "quarantine", "log", quarantine),
    ]


class Warehouse:
    """Tables of one warehouse under ``root``; a single writer is assumed.

    ``entities`` are those it can load, the shop's three by default.  Each
    further one gets a raw, a trans and a quarantine table.  ``buckets`` must stay
    the same for the life of a warehouse.
    """

    def __init__(self, spark: SparkSession, root: str, entities: dict[str, Entity] = ENTITIES, buckets: int = BUCKETS):
        self.entities = entities
        more = [t for name, e in entities.items() if name not in ENTITIES for t in entity_tables(e)]
        self.tables = TABLES | {t.name: t for t in more}
        self.spark = configure(spark)
        self.root = root
        self.buckets = buckets
        self.fs = FileSystem(spark, root)
        self._pointers: dict[str, tuple[int, dict[str, str]]] = {}

    # -- which folders are in force ------------------------------------------
    def _pointer(self, name: str) -> tuple[int, dict[str, str]]:
        """Number of the newest pointer of a table (0 if none), and the folder of each of its parts."""
        if name not in self._pointers:
            folder = os.path.join(self.root, name, "pointers")
            newest = max((n for n in self.fs.list_names(folder) if n.isdigit()), default=None)
            parts = json.loads(self.fs.read_text(os.path.join(folder, newest))) if newest else {}
            self._pointers[name] = int(newest or 0), parts
        return self._pointers[name]

    def _point(self, name: str, parts: dict[str, str]) -> None:
        number = self._pointer(name)[0] + 1
        self.fs.write_text(os.path.join(self.root, name, "pointers", f"{number:08d}"), json.dumps(parts))
        self._pointers[name] = number, parts

    def _new_folder(self, name: str) -> str:
        return os.path.join(name, f"data-{uuid.uuid4().hex[:12]}")

    def parts(self, name: str) -> dict[str, str]:
        """Folder of each part of a table: its buckets, or the one folder of a table without."""
        return dict(self._pointer(name)[1])

    def exists(self, name: str) -> bool:
        return self._pointer(name)[0] > 0

    # -- reading -----------------------------------------------------------
    def read(self, name: str, buckets: list[int] | None = None, batch: bool = False) -> DataFrame:
        """The table's current rows; a table never written reads as empty.

        ``buckets`` limits a bucketed table to some of its buckets.  With ``batch``, a log
        table keeps the column that names the load batch.
        """
        spec = self.tables[name]
        schema = StructType(list(spec.schema.fields))
        if spec.kind == "log":
            schema = schema.add("batch", "string")
        parts = self.parts(name)
        if buckets is not None:
            parts = {b: parts[b] for b in map(str, buckets) if b in parts}
        if spec.kind == "log":
            base = os.path.join(self.root, parts[""]) if parts else None
            paths = [base] if base and self.fs.list_names(base) else []
        else:
            base, paths = None, [os.path.join(self.root, p) for p in parts.values()]
        if not paths:
            # Known to be empty before anything runs, so the planner leaves joins with it out.
            df = self.spark.range(0).where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        else:
            reader = self.spark.read.schema(schema)
            df = (reader.option("basePath", base) if base else reader).parquet(*paths)
        return df if batch else _conform(df, spec.schema)

    # -- writing -----------------------------------------------------------
    def write_batch(self, name: str, batch: str, df: DataFrame, source: str | None = None) -> None:
        """Write a batch's rows of a log table; if the batch runs again, they replace the earlier ones.

        The rows of a partition are brought together first: otherwise every task would write
        a file to every partition, and what it holds would grow with the batch.  ``source``
        names what the rows come from: a batch written in full from the same is left as it is.
        """
        spec = self.tables[name]
        self.create(name)
        path = os.path.join(self.root, self.parts(name)[""], f"batch={batch}")
        if source is not None and f"_from-{source}" in self.fs.list_names(path):
            return
        rows = _conform(df, spec.schema)
        if spec.partition_by:
            rows = dealt_out(rows, *spec.partition_by)
        writer = rows.write.mode("overwrite")
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        writer.parquet(path)
        if source is not None:
            self.fs.write_text(os.path.join(path, f"_from-{source}"), "")

    def saved(self, path: str, df: DataFrame) -> DataFrame:
        """``df`` as saved under ``path``, by this or an earlier run that was stopped."""
        if "_SUCCESS" not in self.fs.list_names(path):
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace_partitions(self, name: str, touched: list[tuple[str, _dt.date]], rest: DataFrame) -> None:
        """Replace the partitions ``(batch, load_date)`` of a raw table by their rows in ``rest``.

        ``rest`` has a column ``batch`` and must have been written elsewhere before, so that a
        stopped call can be repeated.
        """
        base = os.path.join(self.root, self.parts(name)[""])
        rest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", "load_date").parquet(base)
        left = {tuple(r) for r in rest.select("batch", "load_date").distinct().collect()}
        empty = self.spark.createDataFrame([], self.tables[name].schema).drop("load_date")
        for batch, day in sorted(set(touched) - left):
            empty.write.mode("overwrite").parquet(os.path.join(base, f"batch={batch}", f"load_date={day}"))

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the table's new content; returns it as read back."""
        spec = self.tables[name]
        if spec.key:
            self._write_buckets(name, df, {})
        else:
            folder = self._new_folder(name)
            _conform(df, spec.schema).write.parquet(os.path.join(self.root, folder))
            self._point(name, {"": folder})
        return self.read(name)

    def merge(self, name: str, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Merge ``changes`` into a bucketed table, touching only the buckets of their keys.

        ``combine(held, changes)`` gives the new content of these buckets.  ``changes`` is
        read more than once, so it should have been written before.
        """
        key = self.tables[name].key
        touched = [r[0] for r in changes.select(self.bucket(key).alias("b")).distinct().collect()]  # one a bucket
        if touched:
            others = {b: p for b, p in self.parts(name).items() if int(b) not in touched}
            self._write_buckets(name, combine(self.read(name, touched), changes), others)

    def upsert(self, name: str, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Merge new rows into a bucketed table; there is one row for each key.

        ``rows`` is computed once and written as buckets of the table.  Those whose bucket holds
        nothing yet stay as written; only the others are combined with what is held.

        Every task writes the buckets of its own rows side by side, which saves a shuffle of
        them all.  The files of a bucket are joined when it is merged next.
        """
        came, held = self._placed(name, rows, deal_out=False), self.parts(name)
        both = sorted(int(b) for b in came.keys() & held.keys())
        parts = held | came
        if both:
            paths = [os.path.join(self.root, came[str(b)]) for b in both]
            changes = self.spark.read.schema(self.tables[name].schema).parquet(*paths)
            parts |= self._placed(name, combine(self.read(name, both), changes))
        if came:
            self._point(name, parts)

    def _write_buckets(self, name: str, df: DataFrame, others: dict[str, str]) -> None:
        """Write the buckets found in ``df`` and point to them beside the ``others``."""
        self._point(name, others | self._placed(name, df))

    def _placed(self, name: str, df: DataFrame, deal_out: bool = True) -> dict[str, str]:
        """Write rows to a new folder of a bucketed table; the folder of each bucket found."""
        spec, folder = self.tables[name], self._new_folder(name)
        placed = _conform(df, spec.schema).withColumn("bucket", self.bucket(spec.key))
        if deal_out:
            placed = dealt_out(placed, "bucket")
        placed.write.partitionBy("bucket").parquet(os.path.join(self.root, folder))
        found = [n for n in self.fs.list_names(os.path.join(self.root, folder)) if n.startswith("bucket=")]
        return {n.removeprefix("bucket="): os.path.join(folder, n) for n in found}

    def truncate(self, name: str) -> None:
        """Make the table empty; its old folders stay."""
        self._point(name, {"": self._new_folder(name)} if self.tables[name].kind == "log" else {})

    def create(self, name: str) -> None:
        """Create an empty table, if it does not exist yet."""
        if not self.exists(name):
            self.truncate(name)

    def create_all(self) -> None:
        for name in self.tables:
            self.create(name)
