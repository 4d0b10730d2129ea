"""The landing manifest: which object versions exist and which are attempted.

Every object name is attempted once, at its smallest generation; a later
upload under the same name (a corrected re-upload) is never loaded by the
default claim rule.  Folder placeholders (names ending in ``/``) are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import base_name, entity_from_path

CONTRACT_COLUMNS = (
    "target_table",
    "allowed_extensions",
    "mandatory_columns",
    "mandatory_non_null_columns",
    "reject_empty_file",
    "multiple_files_allowed",
    "row_count_threshold",
)


def real_objects(landing_files: DataFrame) -> DataFrame:
    """Object versions that are files, not folder placeholders."""
    return landing_files.filter(~F.col("file_name").endswith("/"))


def discover(landing_files: DataFrame) -> DataFrame:
    """Manifest of every object version, with its entity and first-upload flag.

    The flag comes from a per-name minimum, computed as an aggregate with
    map-side pre-aggregation rather than a window, so a name uploaded very
    often cannot pile into one task.
    """
    objects = real_objects(landing_files)
    first = objects.groupBy("file_name").agg(F.min("generation").alias("first_generation"))
    return (
        objects.join(first, "file_name")
        .select(
            "file_name",
            "generation",
            base_name("file_name").alias("base_name"),
            entity_from_path("file_name").alias("entity"),
            "landed_at",
            "size_bytes",
            "footer_row_count",
            (F.col("generation") == F.col("first_generation")).alias("is_first"),
        )
    )


def attempted_files(landing_files: DataFrame) -> DataFrame:
    """One row per object name: its smallest generation, with the entity.

    ``min`` over a struct led by ``generation`` picks the whole first version
    in one aggregate.
    """
    cols = [c for c in landing_files.columns if c not in ("file_name", "generation")]
    first = (
        real_objects(landing_files)
        .groupBy("file_name")
        .agg(F.min(F.struct("generation", *cols)).alias("v"))
        .select("file_name", "v.*")
    )
    return first.withColumn("entity", entity_from_path("file_name"))


def later_versions(landing_files: DataFrame) -> DataFrame:
    """Versions of a name after its first, with the first generation."""
    objects = real_objects(landing_files)
    first = objects.groupBy("file_name").agg(F.min("generation").alias("first_generation"))
    return objects.join(first, "file_name").filter(F.col("generation") != F.col("first_generation"))


def attach_contracts(files: DataFrame, contracts: DataFrame) -> DataFrame:
    """Attach each file's contract by exact entity name.

    How to join is left to the planner, which knows the contracts' size.
    """
    c = contracts.select("entity", *CONTRACT_COLUMNS).withColumn("has_contract", F.lit(True))
    joined = files.join(c, "entity", "left")
    return joined.withColumn("has_contract", F.coalesce(F.col("has_contract"), F.lit(False)))


def match_contracts(landing_files: DataFrame, contracts: DataFrame) -> DataFrame:
    """Attempted files with their contract's target and column rules."""
    return attach_contracts(attempted_files(landing_files), contracts).select(
        "file_name",
        "entity",
        "has_contract",
        "target_table",
        "allowed_extensions",
        "mandatory_columns",
        "mandatory_non_null_columns",
    )
