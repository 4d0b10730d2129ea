"""Per-file verdicts: the first failing check, with its error, or success.

Checks run in this order and the first failure wins:

1. ``contract``: no contract names the file's entity.
2. ``extension``: the lower-cased name ends with no allowed extension.
3. ``read``: the object is not readable Parquet.
4. ``required_column``: a mandatory column is absent from the lower-cased footer.
5. ``not_null``: a mandatory non-null column holds NULLs (one fails the file).
6. ``date``: a short-date text that does not parse.
7. ``amount``: a price or amount text that is not a number.

File-level checks use only the manifest.  Row-level checks are one grouped
aggregate per entity over its rows, keyed by ``(file_name, generation)``; the
aggregate combines map-side, so a very large file costs no more than its
share of the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.entities import ENTITIES, Entity
from landfall.functions import money_is_valid, short_date_is_valid
from landfall.operators.manifest import attach_contracts, attempted_files

PARQUET_MAGIC = "PAR1"
ROW_CHECKS = (
    "generation long, rows_seen long, null_counts map<string,bigint>, bad_dates map<string,bigint>, bad_amounts map<string,bigint>"
)
CHECK_ORDER = ("contract", "extension", "read", "required_column", "not_null", "date", "amount")


def extension_ok() -> Column:
    name = F.lower(F.col("file_name"))
    return F.exists(F.col("allowed_extensions"), lambda e: name.endswith(F.lower(e)))


def lowered_footer() -> Column:
    return F.transform(F.col("footer_columns"), lambda c: F.lower(c))


def first_missing_column() -> Column:
    cols = lowered_footer()
    missing = F.filter(F.col("mandatory_columns"), lambda m: ~F.array_contains(cols, m))
    return F.get(missing, 0)


def name_collision() -> Column:
    cols = lowered_footer()
    return F.size(F.array_distinct(cols)) < F.size(cols)


def file_checks(files: DataFrame) -> DataFrame:
    """Checks that need only the manifest and contract, as boolean columns."""
    return (
        files.withColumn("extension_ok", F.coalesce(extension_ok(), F.lit(False)))
        .withColumn("readable", F.coalesce(F.col("magic") == F.lit(PARQUET_MAGIC), F.lit(False)))
        .withColumn("missing_column", first_missing_column())
    )


def row_checks(rows: DataFrame, entity: Entity) -> DataFrame:
    """One row per file version (generation): row count, null counts and bad-value counts.

    Validity is evaluated once per value in a projection, and everything is
    then a count: one hash aggregate with fixed-width buffers, combined
    map-side, with no sort.  ``null_counts`` maps every data column to its
    NULLs; ``bad_counts`` maps each date and money column to its values that
    fail to parse.
    """
    checked = (*entity.date_columns, *entity.money_columns)
    flags = [F.col(c).isNull().cast("int").alias(f"_null_{c}") for c in entity.data_columns]
    flags += [(~short_date_is_valid(c)).cast("int").alias(f"_bad_{c}") for c in entity.date_columns]
    flags += [(~money_is_valid(c)).cast("int").alias(f"_bad_{c}") for c in entity.money_columns]
    flagged = rows.select("generation", *flags)

    def counts(prefix: str, cols) -> F.Column:
        if not cols:
            return F.create_map().cast("map<string,bigint>")
        return F.create_map(*[x for c in cols for x in (F.lit(c), F.coalesce(F.sum(f"{prefix}{c}"), F.lit(0)).cast("long"))])

    return flagged.groupBy("generation").agg(
        F.count(F.lit(1)).alias("rows_seen"),
        counts("_null_", entity.data_columns).alias("null_counts"),
        counts("_bad_", entity.date_columns).alias("bad_dates"),
        counts("_bad_", entity.money_columns).alias("bad_amounts"),
    )


def _first_positive(counts: str) -> F.Column:
    """First key (in map order) of a column-to-count map with a positive count."""
    return F.get(F.filter(F.map_keys(F.col(counts)), lambda k: F.col(counts)[k] > 0), 0)


def all_row_checks(rows_by_entity: dict[str, DataFrame], entities: dict[str, Entity] = ENTITIES) -> DataFrame:
    parts = [row_checks(df, entities[name]) for name, df in rows_by_entity.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def first_null_column() -> Column:
    counts = F.col("null_counts")
    nulls = F.filter(
        F.col("mandatory_non_null_columns"),
        lambda c: F.coalesce(F.try_element_at(counts, c), F.lit(0)) > 0,
    )
    return F.get(nulls, 0)


def decide(files: DataFrame, checks: DataFrame) -> DataFrame:
    """Combine manifest checks and row checks into the verdict columns."""
    df = file_checks(files).join(checks, "generation", "left")
    null_col = first_null_column()
    df = (
        df.withColumn("null_column", null_col)
        .withColumn("null_count", F.try_element_at(F.col("null_counts"), F.col("null_column")))
        .withColumn("bad_date", _first_positive("bad_dates"))
        .withColumn("bad_amount", _first_positive("bad_amounts"))
    )
    failed = F.coalesce(
        F.when(~F.col("has_contract"), F.lit("contract")),
        F.when(~F.col("extension_ok"), F.lit("extension")),
        F.when(~F.col("readable"), F.lit("read")),
        F.when(F.col("missing_column").isNotNull(), F.lit("required_column")),
        F.when(F.col("null_column").isNotNull(), F.lit("not_null")),
        F.when(F.col("bad_date").isNotNull(), F.lit("date")),
        F.when(F.col("bad_amount").isNotNull(), F.lit("amount")),
    )
    message = (
        F.when(failed == "contract", F.format_string("No load contract for entity: %s", F.col("entity")))
        .when(failed == "extension", F.concat(F.lit("Invalid file extension for file: "), F.col("file_name")))
        .when(failed == "read", F.concat(F.lit("File is not readable Parquet: "), F.col("file_name")))
        .when(failed == "required_column", F.concat(F.lit("Mandatory column missing: "), F.col("missing_column")))
        .when(
            failed == "not_null",
            F.format_string("Column %s contains %d null values", F.col("null_column"), F.col("null_count")),
        )
        .when(
            failed == "date",
            F.format_string(
                "Column %s contains %d values that are not d-m-yy dates",
                F.col("bad_date"),
                F.col("bad_dates")[F.col("bad_date")],
            ),
        )
        .when(
            failed == "amount",
            F.format_string(
                "Column %s contains %d values that are not numbers",
                F.col("bad_amount"),
                F.col("bad_amounts")[F.col("bad_amount")],
            ),
        )
    )
    return (
        df.withColumn("failed_check", failed)
        .withColumn("status", F.when(failed.isNull(), F.lit("SUCCESS")).otherwise(F.lit("FAILED")))
        .withColumn("error_message", message)
        .withColumn("row_count", F.col("footer_row_count"))
    )


def judge(
    files: DataFrame, contracts: DataFrame, rows_by_entity: dict[str, DataFrame], entities: dict[str, Entity] = ENTITIES
) -> DataFrame:
    """Verdict of every file version in ``files``, from the rows of these files."""
    checks = (
        all_row_checks(rows_by_entity, entities)
        if rows_by_entity
        else files.sparkSession.createDataFrame([], ROW_CHECKS)
    )
    return decide(attach_contracts(files, contracts), checks)


def verdicts(
    files: DataFrame, contracts: DataFrame, rows_by_entity: dict[str, DataFrame], entities: dict[str, Entity] = ENTITIES
) -> DataFrame:
    """Verdict of every file version in ``files`` (a manifest slice).

    Row checks are computed only for the versions in ``files``: the rows are
    semi-joined to them first, so checking one new file does not rescan old
    ones.
    """
    gens = files.select("generation")
    scoped = {name: df.join(gens, "generation", "left_semi") for name, df in rows_by_entity.items()}
    return judge(files, contracts, scoped, entities)


def validate_landing(landing_files: DataFrame, contracts: DataFrame, rows_by_entity: dict[str, DataFrame]) -> DataFrame:
    """Verdict of every attempted file (smallest generation of each name)."""
    return verdicts(attempted_files(landing_files), contracts, rows_by_entity)


VERDICT_COLUMNS = ("file_name", "generation", "entity", "status", "failed_check", "error_message", "row_count")
