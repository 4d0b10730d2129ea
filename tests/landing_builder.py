"""Builds small landing-table folders for tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from landfall import schemas

UTC = dt.timezone.utc

CONTRACTS = [
    (e, "raw", f"{e}_raw", f"{e}_YYYYMMDD.parquet", "PARQUET", [".parquet"], [k], [k], True, False, "WRITE_APPEND", True, 0)
    for e, k in (("customers", "customer_id"), ("products", "product_id"), ("orders", "order_id"))
]
COLUMNS = {
    "customers": ["customer_id", "customer_name", "city", "created_date"],
    "products": ["product_id", "product_name", "category", "unit_price"],
    "orders": [
        "order_id", "customer_id", "product_id", "quantity", "order_amount", "order_date", "order_status",
        "last_updated_date",
    ],
}
ROWS_TABLE = {"customers": "customer_rows", "products": "product_rows", "orders": "order_rows"}
ROWS_SCHEMA = {"customers": schemas.CUSTOMER_ROWS, "products": schemas.PRODUCT_ROWS, "orders": schemas.ORDER_ROWS}


class LandingFolder:
    """Accumulates landing objects and writes them as the landing tables."""

    def __init__(self, spark, folder: str):
        self.spark = spark
        self.folder = folder
        self.files = []
        self.rows = {e: [] for e in COLUMNS}
        self.events = []
        self._gen = 1000

    def add(self, name, entity, rows, landed_at, magic="PAR1", footer=None, generation=None):
        self._gen += 1
        gen = generation or self._gen
        footer = footer if footer is not None else (COLUMNS[entity] if magic == "PAR1" else None)
        count = len(rows) if magic == "PAR1" else None
        self.files.append((name, gen, "test-bucket", landed_at, 100, magic, footer, count))
        if magic == "PAR1":
            for r in rows:
                self.rows[entity].append((name, gen, *r))
        self.events.append(
            (f"{gen:032x}", "OBJECT_FINALIZE", "test-bucket", name, gen, landed_at, landed_at + dt.timedelta(seconds=5))
        )
        return gen

    def write(self, folder: str | None = None) -> str:
        out = folder or self.folder
        s = self.spark
        s.createDataFrame(self.files, schemas.LANDING_FILES).write.mode("overwrite").parquet(
            os.path.join(out, "landing_files.parquet")
        )
        s.createDataFrame(CONTRACTS, schemas.ENTITY_CONTRACTS).write.mode("overwrite").parquet(
            os.path.join(out, "entity_contracts.parquet")
        )
        for e, t in ROWS_TABLE.items():
            s.createDataFrame(self.rows[e], ROWS_SCHEMA[e]).write.mode("overwrite").parquet(
                os.path.join(out, f"{t}.parquet")
            )
        s.createDataFrame(self.events, schemas.FILE_EVENTS).write.mode("overwrite").parquet(
            os.path.join(out, "file_events.parquet")
        )
        s.createDataFrame([], schemas.LOAD_NOTICES_IN).write.mode("overwrite").parquet(
            os.path.join(out, "load_notices.parquet")
        )
        return out


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 6, day, hour, tzinfo=UTC)
