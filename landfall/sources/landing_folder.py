"""A folder of Parquet objects as the landing side.

Tasks list the folder, read the footers from the ends of the objects, read the rows
of the objects that a load has claimed, and move objects that are done with.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall import schemas
from landfall.entities import ENTITIES, Entity
from landfall.functions import entity_from_path
from landfall.session import new_run_folder
from landfall.sources.landing import LandingTables

MAGIC = b"PAR1"


def open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder, and the folder's path on it."""
    files, path = pafs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return files, path.rstrip("/")


def read_footer(source: pa.NativeFile) -> pq.FileMetaData | None:
    """The Parquet footer of an object, or ``None`` if it is no readable Parquet.

    The bytes are fetched before they are judged, so a failing file system
    raises an error and never makes a good object look corrupt.
    """
    size = source.size()
    if size < 12 or source.read_at(4, 0) != MAGIC:
        return None
    end = source.read_at(8, size - 8)
    length = int.from_bytes(end[:4], "little") + 8
    if end[4:] != MAGIC or length > size:
        return None
    tail = source.read_at(length, size - length)
    try:
        return pq.read_metadata(pa.BufferReader(tail))
    except (pa.ArrowException, OSError):
        return None


def read_row_group(files: pafs.FileSystem, path: str, group: int, target: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows of one row group, with the columns and types of ``target``.

    Ends early where the object's content is broken.  A failing file system raises an error.
    """
    with files.open_input_file(path) as source:
        footer = read_footer(source)
        if footer is None or group >= footer.num_row_groups:  # replaced since it was listed
            return
        names: dict[str, str] = {}
        for name in footer.schema.to_arrow_schema().names:
            names.setdefault(name.lower(), name)
        own = [names[c] for c in target.names if c in names]
        try:
            if not own:  # rows without a known column still count
                n = footer.row_group(group).num_rows
                yield pa.RecordBatch.from_arrays([pa.nulls(n, f.type) for f in target], schema=target)
                return
            for rows in pq.ParquetFile(source, metadata=footer).iter_batches(10_000, row_groups=[group], columns=own):
                columns = [fitted(rows.column(names[f.name]), f.type) if f.name in names else pa.nulls(len(rows), f.type) for f in target]
                yield pa.RecordBatch.from_arrays(columns, schema=target)
        except (pa.ArrowException, OSError):
            # Broken content can be fetched; if fetching it fails too, this raises the true error.
            for k in range(footer.num_columns):
                chunk = footer.row_group(group).column(k)
                source.read_at(chunk.total_compressed_size, chunk.dictionary_page_offset or chunk.data_page_offset)


def fitted(column: pa.Array, kind: pa.DataType) -> pa.Array:
    """A column cast to a type; all null if its values don't fit."""
    try:
        return column.cast(kind)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return pa.nulls(len(column), kind)


def shared_out(objects: DataFrame, *keys: str) -> DataFrame:
    """Rows that each stand for an object, or a part of one, dealt out over all tasks by ``keys``.

    The number of partitions is named, as Spark would otherwise join them into one for
    their small size, however much there is to read behind them.
    """
    return objects.repartition(int(objects.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def list_objects(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, size_bytes, modified)`` of all objects below ``folder``, empty ones included.

    Each entry at the top is walked by a task of its own; ``modified`` is in nanoseconds.
    """
    files, root = open_folder(folder)
    top = [(i.path,) for i in files.get_file_info(pafs.FileSelector(root))]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = open_folder(folder)
        for batch in batches:
            for info in files.get_file_info(batch.column(0).to_pylist()):
                inner = files.get_file_info(pafs.FileSelector(info.path, recursive=True)) if not info.is_file else [info]
                found = [(i.path, i.size, i.mtime_ns) for i in inner if i.is_file]
                columns = [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["path", "size_bytes", "modified"])

    entries = spark.createDataFrame(top, "path string").repartition(max(len(top), 1), "path")
    return entries.mapInArrow(walk, "path string, size_bytes long, modified long")


class LandingFolder(LandingTables):
    """Real landing objects under one folder, read like the landing tables.

    ``contracts`` are the load contracts.  File names are relative to the
    folder, and an object's landing time is its modification time.  The listing
    is taken once: objects that arrive later belong to the next ``LandingFolder``.
    With ``archive`` and ``error``, a load moves the objects that it has settled to
    these folders, which must be on the same file system.
    """

    def __init__(
        self, spark: SparkSession, folder: str, contracts: DataFrame, entities: dict[str, Entity] = ENTITIES,
        archive: str | None = None, error: str | None = None,
    ):
        super().__init__(spark, folder, entities)
        self._tables["entity_contracts"] = contracts
        self.root = open_folder(folder)[1] + "/"
        self.archive, self.error = archive, error

    @property
    def landing_files(self) -> DataFrame:
        if "landing_files" not in self._tables:
            listing = self.kept(self._listing(), "landing-listing")
            self._tables["row_groups"] = listing.select("file_name", "generation", "row_groups")
            self._tables["landing_files"] = listing.select(*schemas.LANDING_FILES.names)
        return self._tables["landing_files"]

    def kept(self, found: DataFrame, label: str) -> DataFrame:
        """What tasks found in the folder, written down so that objects are opened once."""
        path = new_run_folder(self.spark, label)
        found.write.parquet(path)
        return self.spark.read.schema(found.schema).parquet(path)

    def _listing(self) -> DataFrame:
        folder = self.folder

        def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            files, _ = open_folder(folder)
            for batch in batches:
                read = []
                for path in batch.column("path").to_pylist():
                    try:
                        with files.open_input_file(path) as source:
                            read.append(read_footer(source))
                    except FileNotFoundError:  # taken away since it was listed
                        read.append(None)
                more = {
                    "magic": pa.array([None if f is None else MAGIC.decode() for f in read], pa.string()),
                    "footer_columns": pa.array([f and f.schema.to_arrow_schema().names for f in read], pa.list_(pa.string())),
                    "footer_row_count": pa.array([f and f.num_rows for f in read], pa.int64()),
                    "row_groups": pa.array([f and f.num_row_groups for f in read], pa.int32()),
                }
                yield pa.RecordBatch.from_arrays([*batch.columns, *more.values()], [*batch.schema.names, *more])

        # Dealt out by path, so that footers are read in parallel however the folders are filled.
        objects = shared_out(list_objects(self.spark, folder), "path")
        kinds = "path string, size_bytes long, modified long, magic string, footer_columns array<string>, footer_row_count long, row_groups int"
        found = objects.mapInArrow(footers, kinds).withColumn("file_name", F.substr("path", F.lit(len(self.root) + 1)))
        # Replacing an object gives it another version id.
        return found.select(
            "file_name", F.xxhash64("file_name", "modified", "size_bytes").alias("generation"), F.lit(folder).alias("bucket"),
            F.timestamp_micros(F.expr("modified div 1000")).alias("landed_at"), "size_bytes", "magic", "footer_columns", "footer_row_count", "row_groups",
        )

    def rows(self, entity: str | Entity) -> DataFrame:
        """The rows of all of an entity's objects."""
        return self.rows_of(entity, self.landing_files)

    def rows_of(self, entity: str | Entity, files: DataFrame) -> DataFrame:
        """An entity's rows in the given objects, written down; no other object is opened.

        Tasks read one row group at a time, so a large object is shared between them.
        Columns are matched by name in any case.  A value that doesn't fit its column's type
        is null.  Unreadable objects have no rows, and one that breaks off has fewer than
        its footer says, which fails it.
        """
        ent = self.entities[entity] if isinstance(entity, str) else entity
        data = [f for f in ent.rows_schema.fields if f.name not in ("file_name", "generation")]
        target = to_arrow_schema(StructType(data))
        folder, root = self.folder, self.root

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            files, _ = open_folder(folder)
            for batch in batches:
                for name, generation, group in zip(*(c.to_pylist() for c in batch.columns)):
                    try:
                        for rows in read_row_group(files, root + name, group, target):
                            origin = [pa.repeat(pa.scalar(name, pa.string()), len(rows)), pa.repeat(pa.scalar(generation, pa.int64()), len(rows))]
                            yield pa.RecordBatch.from_arrays([*origin, *rows.columns], ["file_name", "generation", *target.names])
                    except FileNotFoundError:  # taken away since it was listed
                        continue

        readable = files.where((F.col("magic") == MAGIC.decode()) & (entity_from_path("file_name") == ent.name))
        self.landing_files  # lists the folder, if that was not done yet
        listed = readable.select("file_name", "generation").join(self._tables["row_groups"].where("row_groups > 0"), ["file_name", "generation"])
        group = F.explode(F.sequence(F.lit(0), F.col("row_groups") - 1)).alias("row_group")
        parts = shared_out(listed.select("file_name", "generation", group), "file_name", "row_group")
        return self.kept(parts.mapInArrow(read, ent.rows_schema), "landing-rows")

    def move_settled(self, ledger: DataFrame) -> None:
        """Move the objects whose claims are settled to the archive or the error folder.

        An object is renamed, so it is in one of the two places at any time.  What a stopped
        call left behind is moved by the next one.  A name that arrived again is another
        version, which has no claim and stays.
        """
        if self.archive is None or self.error is None:
            return
        settled = ledger.where("status in ('SUCCESS', 'FAILED')").select(
            "file_name", "generation", F.when(F.col("status") == "SUCCESS", F.lit(self.archive)).otherwise(F.lit(self.error)).alias("target")
        )
        due = shared_out(self.landing_files.join(settled, ["file_name", "generation"]).select("file_name", "target"), "file_name")
        folder, root = self.folder, self.root

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            files, _ = open_folder(folder)
            for batch in batches:
                for name, target in zip(*(c.to_pylist() for c in batch.columns)):
                    path = f"{open_folder(target)[1]}/{name}"
                    files.create_dir(path.rpartition("/")[0], recursive=True)
                    if files.get_file_info(root + name).type != pafs.FileType.NotFound:
                        files.move(root + name, path)
                yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["n"])

        due.mapInArrow(move, "n long").agg(F.sum("n")).collect()
