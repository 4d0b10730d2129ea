"""One full load of the landing tables into the star schema, as DataFrames.

Loading every attempted file into empty tables in one run gives the same
business rows as any sequence of incremental runs (the merge is decided by
load time, and each file's load time is its ``landed_at``).  This module
builds that state as lazy DataFrames: validation, the raw layer, the trans
layer, both dimensions and the fact.  Reports read it directly; the
incremental jobs in ``landfall.plans.jobs`` write the same tables to disk.

Shared intermediate results (the verdicts, the trans tables and the
dimensions) are written once as Parquet under the session's shared work
folder, so each later branch reads them instead of recomputing the whole
lineage.
"""

from __future__ import annotations

import datetime as _dt
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.entities import ENTITIES, Entity
from landfall.operators import dimensional, incremental
from landfall.operators.coerce import raw_rows
from landfall.operators.validation import validate_landing
from landfall.session import new_run_folder, utc_now
from landfall.sources.landing import LandingTables


def reconciles() -> F.Column:
    """The version's rows match its footer row count within the contract's threshold.

    The load appends exactly the rows it read, so comparing the rows read per
    version with the footer is the same test as counting them in raw after
    the append.
    """
    seen = F.coalesce(F.col("rows_seen"), F.lit(0))
    return F.coalesce(
        F.abs(seen - F.col("footer_row_count")) <= F.coalesce(F.col("row_count_threshold"), F.lit(0)), F.lit(False)
    )


def passing_files(verdicts: DataFrame, entity: Entity) -> DataFrame:
    """Versions of one entity that passed every check and reconcile with their footer."""
    return verdicts.filter(
        (F.col("status") == "SUCCESS") & (F.col("entity") == entity.name) & reconciles()
    ).select("file_name", "generation", "landed_at", "footer_row_count")


@dataclass
class StarBuild:
    """Lazily built tables of one full load; each is computed at most once."""

    landing: LandingTables | None
    now: _dt.datetime = field(default_factory=utc_now)
    materialize: bool = True
    raw_feeds: dict | None = None
    _cache: dict = field(default_factory=dict)
    _folder: str | None = None

    @property
    def spark(self):
        if self.landing is not None:
            return self.landing.spark
        return next(iter(self.raw_feeds.values())).sparkSession

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        """Materialise a shared intermediate table once, as Parquet in the work folder.

        Reading it back cuts the lineage and keeps column pruning and
        vectorised scans for every later branch.
        """
        if self.materialize:
            if self._folder is None:
                self._folder = new_run_folder(self.spark, "star")
            path = os.path.join(self._folder, name.replace(":", "_"))
            df.write.parquet(path)
            df = self.spark.read.schema(df.schema).parquet(path)
        self._cache[name] = df
        return df

    @property
    def verdicts(self) -> DataFrame:
        if "verdicts" not in self._cache:
            lt = self.landing
            v = validate_landing(lt.landing_files, lt.entity_contracts, lt.all_rows())
            self._keep("verdicts", v)
        return self._cache["verdicts"]

    def raw(self, entity: str, keep: bool = False) -> DataFrame:
        """Raw rows of an entity; ``keep`` stores them for callers that read them more than once."""
        if self.raw_feeds is not None:
            return self.raw_feeds[entity]
        name = f"raw:{entity}"
        if name in self._cache:
            return self._cache[name]
        ent = ENTITIES[entity]
        rows = raw_rows(self.landing.rows(ent), passing_files(self.verdicts, ent), ent)
        return self._keep(name, rows) if keep else rows

    def trans(self, entity: str) -> DataFrame:
        name = f"trans:{entity}"
        if name not in self._cache:
            ent = ENTITIES[entity]
            latest = incremental.latest_per_key(self.raw(entity), ent)
            self._keep(name, incremental.clean(latest, ent, self.now))
        return self._cache[name]

    @property
    def dim_customer(self) -> DataFrame:
        if "dim_customer" not in self._cache:
            empty = self.spark.createDataFrame([], _dim_schema("customer"))
            d = dimensional.load_dim_customer(empty, self.trans("customers"), self.now)
            self._keep("dim_customer", d)
        return self._cache["dim_customer"]

    @property
    def dim_product(self) -> DataFrame:
        if "dim_product" not in self._cache:
            empty = self.spark.createDataFrame([], _dim_schema("product"))
            d = dimensional.load_dim_product(empty, self.trans("products"), self.now)
            self._keep("dim_product", d)
        return self._cache["dim_product"]

    @property
    def fact_sales(self) -> DataFrame:
        if "fact_sales" not in self._cache:
            f = dimensional.resolve_fact(self.trans("orders"), self.dim_customer, self.dim_product, self.now)
            self._keep("fact_sales", f)
        return self._cache["fact_sales"]


def _dim_schema(kind: str):
    from landfall import schemas

    return schemas.DIM_CUSTOMER if kind == "customer" else schemas.DIM_PRODUCT


def build(spark, landing_dir: str, now: _dt.datetime | None = None) -> StarBuild:
    """Start a full-load build over the landing tables in ``landing_dir``."""
    return StarBuild(LandingTables(spark, landing_dir), now or utc_now())


def from_raw(raw_feeds: dict[str, DataFrame], now: _dt.datetime | None = None) -> StarBuild:
    """Start a full-load build from raw-layer DataFrames of all three entities.

    Each feed must have the entity's raw schema (typed columns plus
    ``source_file_name``, ``load_timestamp`` and ``load_date``).
    """
    return StarBuild(None, now or utc_now(), raw_feeds=raw_feeds)
