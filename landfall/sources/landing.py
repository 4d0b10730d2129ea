"""The landing side as tables.

``landing_files`` is the bucket listing (one row per object version, with the
Parquet footer facts), ``<entity>_rows`` hold the rows inside the readable
objects keyed by ``(file_name, generation)``, ``file_events`` the bucket's
notifications and ``load_notices`` the pushed load notifications.  Every table
is read with its explicit schema so a missing optional column becomes NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall import schemas
from landfall.entities import ENTITIES, Entity
from landfall.session import configure


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table and conform it to ``schema`` by name.

    Columns absent from the files become typed NULLs; extra columns are
    dropped.  Only the schema's columns reach the scan.
    """
    df = spark.read.parquet(path)
    present = {f.name.lower(): f.name for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(source).cast(field.dataType).alias(field.name))
    return df.select(*cols)


class LandingTables:
    """Named access to the landing tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str, entities: dict[str, Entity] = ENTITIES):
        self.entities = entities
        self.spark = configure(spark)
        self.folder = folder
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def table(self, name: str, schema: StructType) -> DataFrame:
        """The named table; the file listing and footers are read once."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.path(name), schema)
        return self._tables[name]

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files", schemas.LANDING_FILES)

    @property
    def entity_contracts(self) -> DataFrame:
        return self.table("entity_contracts", schemas.ENTITY_CONTRACTS)

    @property
    def file_events(self) -> DataFrame:
        return self.table("file_events", schemas.FILE_EVENTS)

    @property
    def file_notices(self) -> DataFrame:
        return self.table("file_notices", schemas.FILE_NOTICES)

    @property
    def load_notices(self) -> DataFrame:
        return self.table("load_notices", schemas.LOAD_NOTICES_IN)

    def rows(self, entity: str | Entity) -> DataFrame:
        """An entity's landing rows."""
        ent = self.entities[entity] if isinstance(entity, str) else entity
        return self.table(ent.rows_table, ent.rows_schema)

    def rows_of(self, entity: str | Entity, files: DataFrame) -> DataFrame:
        """An entity's rows in the given file versions."""
        return self.rows(entity).join(files.select("generation"), "generation", "left_semi")

    def move_settled(self, ledger: DataFrame) -> None:
        """Called after each load with the claim ledger; tables have no objects to move."""

    def all_rows(self) -> dict[str, DataFrame]:
        return {name: self.rows(ent) for name, ent in self.entities.items()}
