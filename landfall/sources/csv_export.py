"""Source-system CSV exports to Parquet landing files.

Each export is a CSV with a header row; it becomes a Parquet file of the same
base name (``orders_20260601.csv`` -> ``orders_20260601.parquet``), which is
what the landing contracts expect.  Spark writes a dataset as a folder, so
the output ``<name>.parquet`` is a folder of part files that readers treat as
one file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = False
) -> DataFrame:
    """Read CSV exports with a header row; types are inferred unless ``schema`` is given.

    ``multi_line`` allows line breaks inside quoted values, but makes each file one task.
    """
    reader = spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def parquet_name(csv_name: str) -> str:
    """Landing name of a CSV export: the same base name with a ``.parquet`` extension."""
    base = os.path.basename(csv_name.rstrip("/"))
    stem = base[: -len(".csv")] if base.lower().endswith(".csv") else base
    return f"{stem}.parquet"


def csv_to_parquet(
    spark: SparkSession, src: str, dest_dir: str, schema: StructType | None = None, multi_line: bool = False
) -> str:
    """Convert one CSV export to a Parquet landing file under ``dest_dir``; returns its path."""
    out = os.path.join(dest_dir, parquet_name(src))
    read_csv_export(spark, src, schema, multi_line).write.mode("errorifexists").parquet(out)
    return out
