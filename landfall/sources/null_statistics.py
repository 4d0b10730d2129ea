"""Null counts of landed objects, from the statistics in their footers.

Writers usually note how many nulls each column of a row group has.  Only row groups
without such a note are read, and of these only the columns in question.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.sources.landing_folder import LandingFolder, open_folder, read_footer, read_row_group, shared_out

COUNTS = "file_name string, generation long, entity string, column string, row_group int, nulls long"


def _keeps_values(own: pa.DataType, target: pa.DataType) -> bool:
    """Whether every value of a column fits its target type, so that no further one becomes null."""
    return own == target or (pa.types.is_signed_integer(own) and target == pa.int64())


def noted_nulls(footer: pq.FileMetaData, column: str, target: pa.DataType | None) -> list[int | None]:
    """Nulls of a column per row group; ``None`` where only the rows can tell.

    The column is found by its name in any case.  One that the object lacks is null in all rows.
    """
    schema = footer.schema.to_arrow_schema()
    groups = [footer.row_group(g) for g in range(footer.num_row_groups)]
    name = next((n for n in schema.names if n.lower() == column), None)
    if name is None:
        return [g.num_rows for g in groups]
    at = next((k for k in range(footer.num_columns) if footer.schema.column(k).path == name), None)
    if at is None or (target is not None and not _keeps_values(schema.field(schema.names.index(name)).type, target)):
        return [None] * len(groups)
    notes = [g.column(at).statistics for g in groups]
    return [n.null_count if n is not None and n.has_null_count else None for n in notes]


def null_counts(landing: LandingFolder, files: DataFrame) -> DataFrame:
    """``(file_name, generation, column, null_count)`` for the named columns of each object.

    ``files`` has ``file_name``, ``generation``, ``entity`` and ``columns``, the lower-case
    names to count.  A value that doesn't fit its column's type counts as null, as in a
    load.  Objects without rows have 0; those that can't be read have no row.
    """
    types = {n: {f.name: f.type for f in to_arrow_schema(e.rows_schema)} for n, e in landing.entities.items()}
    folder, root = landing.folder, landing.root

    def noted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for batch in batches:
            found = []
            for file in batch.to_pylist():
                try:
                    with store.open_input_file(root + file["file_name"]) as source:
                        footer = read_footer(source)
                except FileNotFoundError:  # taken away since it was listed
                    continue
                for column in (file.pop("columns") or []) if footer else []:
                    nulls = noted_nulls(footer, column, types.get(file["entity"], {}).get(column))
                    about = file | {"column": column}
                    found.append(about | {"row_group": None, "nulls": sum(n or 0 for n in nulls)})
                    found += [about | {"row_group": g, "nulls": None} for g, n in enumerate(nulls) if n is None]
            yield pa.RecordBatch.from_pylist(found, schema=counted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for batch in batches:
            found = batch.to_pylist()
            for part in found:
                column = part["column"]
                target = pa.schema([(column, types.get(part["entity"], {}).get(column, pa.string()))])
                rows = read_row_group(store, root + part["file_name"], part["row_group"], target)
                part["nulls"] = sum(r.column(0).null_count for r in rows)
            yield pa.RecordBatch.from_pylist(found, schema=counted)

    kinds = [("file_name", pa.string()), ("generation", pa.int64()), ("entity", pa.string()), ("column", pa.string())]
    counted = pa.schema([*kinds, ("row_group", pa.int32()), ("nulls", pa.int64())])
    listed = shared_out(files.select("file_name", "generation", "entity", "columns"), "file_name")
    notes = landing.kept(listed.mapInArrow(noted, COUNTS), "null-notes")
    unknown = shared_out(notes.where("nulls is null"), "file_name", "column", "row_group")
    every = notes.where("nulls is not null").unionByName(unknown.mapInArrow(read, COUNTS))
    return every.groupBy("file_name", "generation", "column").agg(F.sum("nulls").alias("null_count"))
