"""Alarms for raw tables that no longer get load notices.

Two kinds of state are kept.  Spark's state store remembers the messages seen, so that a
message delivered again is no sign of life.  A small table beside the alarms holds the last
notice of each raw table and the time the stream has reached.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from landfall import schemas
from landfall.functions.notices import decode_notice
from landfall.session import new_run_folder, work_root
from landfall.sources.warehouse import FileSystem
from landfall.streaming.jobs import _run
from landfall.streaming.sources import read_stream

SILENCE = "24 hours"
ALARMS = "table_name string, silent_since timestamp, alarm_at timestamp"
LAST_NOTICES = "table_name string, notice_at timestamp, newest timestamp"


def _first_time(key: tuple, pages: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The earliest publish time of a message not seen before, and the newest time of any message."""
    spans = [(p["publish_time"].min(), p["publish_time"].max()) for p in pages]
    first = pd.NaT if state.exists or key[0] is None else min(s[0] for s in spans)
    if not state.exists and key[0] is not None:
        state.update((True,))
    yield pd.DataFrame({"table_name": [key[0]], "notice_at": [first], "newest": [max(s[1] for s in spans)]})


def first_notices(notices: DataFrame) -> DataFrame:
    """Notices in the order of their stream, repeated messages without a time of their own.

    Messages that are not understood have no table name; they only move the time on.
    """
    decoded = notices.filter(F.col("publish_time").isNotNull()).withColumn("_d", decode_notice("data"))
    named = decoded.select(
        F.when(F.col("_d.status") == "SUCCESS", F.col("_d.table_name")).alias("table_name"), "message_id", "publish_time"
    )
    return named.groupBy("table_name", "message_id").applyInPandasWithState(
        _first_time, LAST_NOTICES, "seen boolean", "append", GroupStateTimeout.NoTimeout
    )


def new_silences(notices: DataFrame, last: DataFrame, silence: str = SILENCE) -> tuple[DataFrame, DataFrame]:
    """Alarms that fall due with these notices, and the last notices after them.

    ``last`` holds the last notice of each table so far.  Notices less than ``silence`` apart, or
    exactly that, form one session; a session is followed by an alarm once the stream has gone
    past its end.  An alarm is new if the stream had not gone past it before.
    """
    reached, before = (d.agg(F.max("newest")).collect()[0][0] for d in (notices, last))
    reached = max(t for t in (reached, before) if t is not None)
    heard = notices.unionByName(last).filter(F.col("notice_at").isNotNull())
    gap = F.expr(f"INTERVAL {silence}")
    # Session windows that touch are joined, so notices exactly one silence apart belong together.
    sessions = heard.groupBy("table_name", F.session_window("notice_at", silence)).agg(
        F.max("notice_at").alias("silent_since")
    )
    alarms = sessions.select("table_name", "silent_since", (F.col("silent_since") + gap).alias("alarm_at"))
    due = alarms.filter(F.col("alarm_at") < F.lit(reached))
    if before is not None:
        due = due.filter(F.col("alarm_at") >= F.lit(before))
    # The row without a table carries the time when no table has been heard of yet.
    clock = notices.sparkSession.createDataFrame([(None, None, reached)], LAST_NOTICES)
    kept = heard.groupBy("table_name").agg(F.max("notice_at").alias("notice_at")).withColumn("newest", F.lit(reached))
    return due, kept.unionByName(clock)


def run_silence_alarms(notices: DataFrame, folder: str, checkpoint: str, silence: str = SILENCE) -> None:
    """Append an alarm to ``folder``/alarms as soon as a table has been silent for too long.

    Every micro-batch writes its own partition of alarms and of last notices.  One that is
    repeated after a stop starts from the partition before it and replaces its own.
    """
    spark = notices.sparkSession
    work_root(spark)
    alarms, last = (os.path.join(folder, n) for n in ("alarms", "last_notices"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Read once: the messages seen are only saved with the whole batch.
        heard = batch.checkpoint(eager=True)
        if heard.isEmpty():
            return
        done = [int(n.removeprefix("batch=")) for n in FileSystem(spark, folder).list_names(last) if n.startswith("batch=")]
        earlier = max((n for n in done if n < batch_id), default=None)
        empty = spark.createDataFrame([], LAST_NOTICES)
        held = empty if earlier is None else spark.read.schema(LAST_NOTICES).parquet(os.path.join(last, f"batch={earlier}"))
        due, kept = new_silences(heard, held, silence)
        due.write.mode("overwrite").parquet(os.path.join(alarms, f"batch={batch_id}"))
        kept.coalesce(1).write.mode("overwrite").parquet(os.path.join(last, f"batch={batch_id}"))

    _run(notices.transform(first_notices).writeStream.foreachBatch(apply), checkpoint)


def read_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """All alarms raised so far."""
    path = os.path.join(folder, "alarms")
    if not FileSystem(spark, folder).list_names(path):
        return spark.createDataFrame([], ALARMS)
    return spark.read.schema(ALARMS).parquet(path).select("table_name", "silent_since", "alarm_at")


def silent_table_alarms(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Alarms of a streaming monitor over all load notices."""
    root = new_run_folder(spark, "silence")
    source = read_stream(spark, landing_dir, schemas.LOAD_NOTICES_IN, "load_notices.parquet")
    run_silence_alarms(source, root, os.path.join(root, "checkpoint"))
    return read_alarms(spark, root)
