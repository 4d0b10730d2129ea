"""Tables written between steps, so that later steps survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.session import new_run_folder

# White space that separates words, as a Java pattern class body and as characters.
SPACE = "\\x20\\x09-\\x0D"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work root and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    a table used twice is computed once.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
