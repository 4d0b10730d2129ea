"""Storage: batches replace themselves, merges touch only the buckets of their keys."""

import datetime as dt
import os

from pyspark.sql import functions as F

from landfall.entities import ORDERS
from landfall.operators.incremental import upsert
from landfall.sources.warehouse import Warehouse, dealt_out

UTC = dt.timezone.utc


def _orders(spark, rows):
    # Made-up order rows; only the lineage columns matter here.
    return spark.createDataFrame(
        [(i, f, dt.datetime(2026, 1, d, tzinfo=UTC), dt.date(2026, 1, d)) for i, f, d in rows],
        "order_id long, source_file_name string, load_timestamp timestamp, load_date date",
    )


def _ids(df):
    return sorted(r[0] for r in df.select("order_id").collect())


def test_a_batch_replaces_itself(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert _ids(wh.read("orders_raw")) == []
    wh.write_batch("orders_raw", "one", _orders(spark, [(1, "a", 1), (2, "a", 2)]))
    wh.write_batch("orders_raw", "two", _orders(spark, [(3, "b", 3)]))
    wh.write_batch("orders_raw", "one", _orders(spark, [(1, "a", 1), (4, "a", 2)]))
    wh = Warehouse(spark, scratch)
    assert _ids(wh.read("orders_raw")) == [1, 3, 4]
    assert _ids(wh.read("orders_raw", batch=True).where("batch = 'one'")) == [1, 4]
    assert _ids(wh.read("orders_raw").where(F.col("load_date") >= dt.date(2026, 1, 2))) == [3, 4]
    wh.truncate("orders_raw")
    assert _ids(Warehouse(spark, scratch).read("orders_raw")) == []


def _trans(spark, ids, status, day):
    loaded = dt.datetime(2026, 1, day, tzinfo=UTC)
    return spark.createDataFrame(
        [(i, status, f"{day}.parquet", loaded) for i in ids],
        "order_id long, order_status string, source_file_name string, raw_load_timestamp timestamp",
    )


def test_a_merge_rewrites_only_its_buckets(spark, scratch):
    wh = Warehouse(spark, scratch)
    # The combined rows need every column of the table.
    combine = lambda held, new: upsert(held, new.select(*[
        F.col(c) if c in new.columns else F.lit(None).cast(held.schema[c].dataType).alias(c) for c in held.columns
    ]), ORDERS)
    wh.merge("orders_trans", _trans(spark, range(200), "NEW", 1), combine)
    before = wh.parts("orders_trans")
    assert len(before) == wh.buckets
    wh.merge("orders_trans", _trans(spark, [7], "PAID", 2), combine)
    after = wh.parts("orders_trans")
    assert sum(before[b] != after[b] for b in before) == 1
    found = Warehouse(spark, scratch).read("orders_trans")
    assert _ids(found) == list(range(200)) and _ids(found.where("order_status = 'PAID'")) == [7]

    # A merge that leaves a bucket empty empties it.
    wh.merge("orders_trans", _trans(spark, range(200), "GONE", 3), lambda held, new: held.where("false"))
    assert _ids(wh.read("orders_trans")) == [] and wh.parts("orders_trans") == {}


def test_a_half_written_pointer_is_ignored(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.merge("orders_trans", _trans(spark, [1, 2], "NEW", 1), lambda held, new: new)
    with open(os.path.join(scratch, "orders_trans", "pointers", "00000002.x.writing"), "w") as half:
        half.write("{")  # what a stopped run would leave
    assert _ids(Warehouse(spark, scratch).read("orders_trans")) == [1, 2]


def test_a_day_is_written_once_however_many_tasks_hold_its_rows(spark, scratch):
    rows = _orders(spark, [(i, "a", 1 + i % 2) for i in range(400)]).repartition(8)
    wh = Warehouse(spark, scratch)
    wh.write_batch("orders_raw", "one", rows, "order_id")
    read = wh.read("orders_raw")
    assert _ids(read) == list(range(400))
    assert len(read.inputFiles()) == 2


def test_new_buckets_stay_as_written(spark, scratch):
    wh = Warehouse(spark, scratch, buckets=4)
    combined = []

    def combine(held, new):
        combined.append((_ids(held), _ids(new)))
        return upsert(held, new, ORDERS)

    trans = _orders(spark, [(i, "a", 1) for i in range(1, 9)]).withColumnRenamed("load_timestamp", "raw_load_timestamp")
    wh.upsert("orders_trans", trans.where("order_id = 1"), combine)
    assert combined == [] and _ids(wh.read("orders_trans")) == [1]
    wh.upsert("orders_trans", trans, combine)
    same = trans.where(wh.bucket("order_id") == trans.where("order_id = 1").select(wh.bucket("order_id")).first()[0])
    assert combined == [([1], _ids(same))]
    assert _ids(Warehouse(spark, scratch, buckets=4).read("orders_trans")) == list(range(1, 9))


def test_a_batch_from_the_same_source_is_left_alone(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write_batch("orders_raw", "one", _orders(spark, [(1, "a", 1)]), "files")
    wh.write_batch("orders_raw", "one", _orders(spark, [(2, "a", 1)]), "files")
    assert _ids(wh.read("orders_raw")) == [1]
    wh.write_batch("orders_raw", "one", _orders(spark, [(3, "a", 1)]), "other files")
    assert _ids(wh.read("orders_raw")) == [3]
    wh.truncate("orders_raw")
    wh.write_batch("orders_raw", "one", _orders(spark, [(4, "a", 1)]), "other files")
    assert _ids(wh.read("orders_raw")) == [4]


def test_rows_are_dealt_out_to_a_bounded_number_of_parts(spark):
    """With more than 200 parts, a task would hold all its rows before passing them on."""
    held = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert 1 < dealt_out(spark.range(10), "id").rdd.getNumPartitions() <= 200
    finally:
        for key, value in held.items():
            spark.conf.set(key, value)


def test_an_upsert_writes_rows_without_shuffling_them_again(spark, scratch):
    wh = Warehouse(spark, scratch, buckets=2)
    rows = _orders(spark, [(i, "a", 1) for i in range(1, 41)]).withColumnRenamed("load_timestamp", "raw_load_timestamp")
    wh.upsert("orders_trans", rows.coalesce(1).sortWithinPartitions(F.desc("order_id")), lambda held, new: upsert(held, new, ORDERS))
    for folder in wh.parts("orders_trans").values():
        path = os.path.join(scratch, folder)
        assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 1
        ids = [r[0] for r in spark.read.parquet(path).select("order_id").collect()]
        assert ids == sorted(ids, reverse=True)
    assert _ids(wh.read("orders_trans")) == list(range(1, 41))
