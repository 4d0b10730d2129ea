"""Parts of landing object names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(c) -> Column:
    """The part of an object name after its last ``/``."""
    return F.substring_index(_col(c), "/", -1)


def entity_from_path(c) -> Column:
    """Entity named by a file: base-name text before its first ``_``, case kept.

    A base name without ``_`` is returned whole, so ``orders.parquet`` names
    the entity ``orders.parquet`` and matches no contract.
    """
    return F.substring_index(base_name(c), "_", 1)
