"""Typing landing rows and adding lineage on the way into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.entities import Entity
from landfall.functions import parse_money, parse_short_date


def coerce_rows(rows: DataFrame, entity: Entity) -> DataFrame:
    """Parse short dates and money text; copy every other column unchanged.

    Text is not trimmed here; standardisation belongs to the trans layer.
    """
    cols = ["file_name", "generation"]
    for c in entity.data_columns:
        if c in entity.date_columns:
            cols.append(parse_short_date(c).alias(c))
        elif c in entity.money_columns:
            cols.append(parse_money(c).alias(c))
        else:
            cols.append(F.col(c))
    return rows.select(*cols)


def raw_rows(rows: DataFrame, passing: DataFrame, entity: Entity) -> DataFrame:
    """Raw-layer rows of the passing file versions of one entity.

    ``passing`` holds ``file_name``, ``generation`` and ``landed_at`` of the
    versions to load.  A row belongs to the version its generation names;
    it gets that object's full name and load time (its ``landed_at``), and
    the UTC load date that partitions the table.  Rows of other versions are
    dropped by the inner join.
    """
    files = passing.select(
        "generation", F.col("file_name").alias("source_file_name"), F.col("landed_at").alias("load_timestamp")
    )
    typed = coerce_rows(rows, entity).drop("file_name").join(files, "generation")
    lineage = ("source_file_name", "load_date", "load_timestamp")
    return typed.select(
        *[F.col(f.name).cast(f.dataType) for f in entity.raw_schema.fields if f.name not in lineage],
        F.col("source_file_name"),
        F.col("load_timestamp"),
        F.to_date("load_timestamp").alias("load_date"),
    )
