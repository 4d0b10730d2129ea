"""Deliveries that contain most of an earlier file again, among other rows or under another name."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.entities import ENTITIES, Entity
from landfall.functions import standardize_text
from landfall.operators.coerce import coerce_rows
from landfall.session import new_run_folder
from landfall.sources.landing import LandingTables

# Rows compared per earlier file.  The standard error of an overlap is at most 0.5 / sqrt(1000) = 0.016.
COMPARED_ROWS = 1000
# Pairs with a smaller estimated overlap are left out.
LEAST_OVERLAP = 0.6


def distinct_rows(rows: DataFrame, entity: Entity) -> DataFrame:
    """Two hashes of each distinct cleaned row of every file version, 128 bits together."""
    texts = {c: standardize_text(c) for c in entity.text_columns}
    cleaned = coerce_rows(rows, entity).withColumns(texts)
    # Hashing skips nulls, so each column's null flag goes in as well.
    values = [x for c in entity.data_columns for x in (F.col(c), F.col(c).isNull())]
    hashes = F.xxhash64(*values).alias("h1"), F.xxhash64(F.lit("second"), *values).alias("h2")
    return cleaned.select("generation", *hashes).distinct()


def overlapping_versions(
    hashed: DataFrame, landing_files: DataFrame, compared_rows: int = COMPARED_ROWS, least: float = LEAST_OVERLAP
) -> DataFrame:
    """Pairs of versions where the later one holds at least the share ``least`` of the earlier one's rows.

    ``hashed`` comes from ``distinct_rows`` and is read three times, so it should have been
    written before.  Of an earlier file, only rows whose hash lies below a bound are looked
    up in all later files.  The bound follows from the file's size, so that about
    ``compared_rows`` rows are left; smaller files are compared in full and exactly.

    The work grows with the number of shared rows looked up, and so with the number of pairs: a
    table sent in full every day makes a pair of every two days.
    """
    sizes = hashed.groupBy("generation").agg(F.count(F.lit(1)).alias("n"))
    landed = landing_files.groupBy("generation").agg(F.min(F.struct("landed_at", "file_name")).alias("f"))
    versions = landed.join(sizes, "generation").select("generation", "f.*", "n")
    placed = hashed.join(versions, "generation")
    position = F.col("h1") / F.lit(2.0**64) + F.lit(0.5)
    sample = placed.filter(position < F.lit(float(compared_rows)) / F.col("n"))
    looked_up = sample.groupBy("generation").agg(F.count(F.lit(1)).alias("looked_up"))
    earlier = sample.select("h1", "h2", *[F.col(c).alias(f"earlier_{c}") for c in ("generation", "file_name", "landed_at", "n")])
    order = F.struct("earlier_landed_at", "earlier_generation") < F.struct("landed_at", "generation")
    large_enough = F.col("n") >= F.lit(least) * F.col("earlier_n")
    shared = earlier.join(placed, ["h1", "h2"]).filter(order & large_enough)
    pairs = shared.groupBy("generation", "file_name", "earlier_generation", "earlier_file_name", "earlier_n").agg(
        F.count(F.lit(1)).alias("found")
    )
    rated = pairs.join(looked_up.withColumnRenamed("generation", "earlier_generation"), "earlier_generation")
    return rated.withColumn("overlap", F.col("found") / F.col("looked_up")).filter(F.col("overlap") >= least).select(
        "generation", "file_name", "earlier_generation", "earlier_file_name", F.col("earlier_n").alias("earlier_rows"), "overlap"
    )


def partly_repeated_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Files of every entity that send most of an earlier file's rows again."""
    lt = LandingTables(spark, landing_dir)
    folder = new_run_folder(spark, "overlaps")
    parts = []
    for name, entity in ENTITIES.items():
        path = os.path.join(folder, name)
        distinct_rows(lt.rows(entity), entity).write.parquet(path)
        parts.append(overlapping_versions(spark.read.parquet(path), lt.landing_files))
    return reduce(DataFrame.unionByName, parts)
