"""History, drift and retention reports on small built inputs with hand-worked results."""

import datetime as dt

from pyspark.sql import functions as F

from landfall import schemas
from landfall.entities import CUSTOMERS
from landfall.operators import incremental
from landfall.plans import history, monitoring
from tests.landing_builder import at

D = dt.date


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_delivery_times(spark):
    raw = spark.createDataFrame(
        [(1, " delivered", D(2026, 1, 9)), (1, "DELIVERED", D(2026, 1, 4)), (1, "RETURNED", D(2026, 1, 2)),
         (2, "Delivered", D(2026, 1, 11)), (3, "SHIPPED", D(2026, 1, 3)), (4, "DELIVERED", D(2026, 2, 1))],
        "order_id long, order_status string, last_updated_date date",
    )
    trans = spark.createDataFrame(
        [(1, D(2026, 1, 1), 2026, 1), (2, D(2026, 1, 1), 2026, 1), (3, D(2026, 1, 1), 2026, 1), (4, None, None, None)],
        "order_id long, order_date date, order_year long, order_month long",
    )
    assert _rows(history.delivery_times(raw, trans)) == [(2026, 1, 3, 2, 3, 10), (None, None, 1, 1, None, None)]


def test_row_fates(spark):
    files = spark.createDataFrame([("f", 1), ("f", 2), ("g", 3), ("h", 4)], "file_name string, generation long")
    rows = spark.createDataFrame([(g,) for g in (1, 1, 1, 2, 3, 4)], "generation long")
    loaded = spark.createDataFrame([(1,), (4,)], "generation long")
    trans = spark.createDataFrame([(10, "f"), (11, "f")], "order_id long, source_file_name string")
    fact = spark.createDataFrame([(10,)], "order_id long")
    assert _rows(history.row_fates(files, rows, loaded, trans, fact)) == [
        (1, "f", 3, 0, 0, 1, 1, 1), (2, "f", 1, 1, 0, 0, 0, 0), (3, "g", 1, 0, 1, 0, 0, 0), (4, "h", 1, 0, 0, 1, 0, 0),
    ]


def test_delivery_lag_percentiles_match_brute_force(spark):
    lags = [(7 * i * i) % 9_000_011 for i in range(137)] + [5, 5, 5]
    base = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    events = [
        (f"e{i}", "OBJECT_FINALIZE", "b", "o", i, base, base + dt.timedelta(microseconds=lag)) for i, lag in enumerate(lags)
    ]
    (got,) = monitoring.delivery_lags(spark.createDataFrame(events, schemas.FILE_EVENTS)).collect()
    ranked = sorted(lags)
    assert (got["events"], got["p50_lag"], got["p95_lag"], got["max_lag"]) == (
        140, ranked[69] / 1e6, ranked[132] / 1e6, ranked[-1] / 1e6
    )


def test_small_merge_leaves_the_target_unshuffled(spark, scratch):
    def trans(path, rows):
        # (customer_id, city, day of the load)
        rows = [(i, "N", c, None, "Y", f"customers_{d}", at(d), at(d)) for i, c, d in rows]
        values = [dict(zip(("customer_id", "customer_name", "city", "created_date", "is_active", "source_file_name",
                            "raw_load_timestamp", "transformation_timestamp"), r)) for r in rows]
        spark.createDataFrame(values, schemas.CUSTOMERS_TRANS).write.parquet(f"{scratch}/{path}")
        return spark.read.schema(schemas.CUSTOMERS_TRANS).parquet(f"{scratch}/{path}")

    target = trans("target", [(1, "A", 2), (2, "B", 5), (3, "C", 2)])
    source = trans("source", [(2, "OLD", 3), (3, "NEW", 3), (4, "D", 3)])
    merged = incremental.upsert(target, source, CUSTOMERS)
    assert _rows(merged.select("customer_id", "city")) == [(1, "A"), (2, "B"), (3, "NEW"), (4, "D")]
    kept = incremental.upsert(target, source, CUSTOMERS).filter(F.col("raw_load_timestamp") < F.lit(at(3)))
    assert "BroadcastHashJoin" in kept._jdf.queryExecution().executedPlan().toString()
