"""Timestamp literals used as sentinels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Watermark of an entity that has never been merged.
EPOCH_MARK = "1900-01-01 00:00:00"
# Open end of a validity interval.
OPEN_END = "9999-12-31 23:59:59"


def ts_literal(text: str) -> Column:
    """A timestamp literal read in the session time zone (UTC)."""
    return F.to_timestamp(F.lit(text))
