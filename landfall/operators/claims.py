"""Claims: each landing file name is taken on by the first notification that names it.

The first ``OBJECT_FINALIZE`` event of a name (earliest delivery, then the
smallest event id) claims it for good; later events for the name, including
those for a corrected re-upload, are counted and skipped.  The ledger of
claims is a table, so the rule holds across runs and restarts without any
unbounded in-memory state.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finalize_events(events: DataFrame) -> DataFrame:
    """Distinct finalize events of real objects (folder placeholders skipped)."""
    return (
        events.filter((F.col("event_type") == "OBJECT_FINALIZE") & ~F.col("object_name").endswith("/"))
        .dropDuplicates(["event_id"])
    )


def first_claims(events: DataFrame) -> DataFrame:
    """The winning event per name, with the count of its other distinct event ids.

    ``min`` over a struct led by delivery time is an aggregate with map-side
    combining, so a name notified very often costs one row per partition.
    """
    fin = finalize_events(events)
    return (
        fin.groupBy(F.col("object_name").alias("file_name"))
        .agg(
            F.min(F.struct("delivered_at", "event_id", "generation")).alias("w"),
            F.count(F.lit(1)).alias("events"),
        )
        .select(
            "file_name",
            F.col("w.event_id").alias("event_id"),
            F.col("w.generation").alias("generation"),
            F.col("w.delivered_at").alias("claimed_at"),
            (F.col("events") - 1).cast("long").alias("skipped_events"),
            F.lit("PROCESSING").alias("status"),
        )
    )


def claim_new(ledger: DataFrame, batch: DataFrame, now: _dt.datetime | Column, batch_name: str) -> DataFrame:
    """The ledger after merging one batch of notifications, given as its ``first_claims``.

    Names already in the ledger keep their claim and only add the batch's
    event ids to ``skipped_events``; names seen for the first time are
    claimed by their first event in the batch.  Each row remembers the last
    batch counted into it, so merging the same batch again changes nothing.
    """
    now_col = now if isinstance(now, Column) else F.lit(now)
    counted = F.lit(batch_name)
    new = batch.join(ledger.select("file_name"), "file_name", "left_anti").withColumns(
        {"created_timestamp": now_col.cast("timestamp"), "counted_in": counted, "batch": F.md5(counted)}
    )
    seen = batch.select("file_name", (F.col("skipped_events") + 1).alias("_more"))
    adds = F.col("_more").isNotNull() & ~F.col("counted_in").eqNullSafe(counted)
    updated = (
        ledger.join(seen, "file_name", "left")
        .withColumn("skipped_events", F.col("skipped_events") + F.when(adds, F.col("_more")).otherwise(F.lit(0)))
        .withColumn("counted_in", F.when(adds, counted).otherwise(F.col("counted_in")))
        .drop("_more")
    )
    return updated.unionByName(new.select(*ledger.columns))


def settle(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Move claims to their file's final status (``SUCCESS`` or ``FAILED``).

    ``outcomes`` holds ``(file_name, generation, status)`` of decided files;
    a claim whose generation has no outcome keeps its status.
    """
    o = outcomes.select("file_name", "generation", F.col("status").alias("_new"))
    return (
        ledger.join(o, ["file_name", "generation"], "left")
        .withColumn("status", F.coalesce(F.col("_new"), F.col("status")))
        .drop("_new")
        .select(*ledger.columns)
    )
