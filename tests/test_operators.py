"""Operators against brute-force versions on small built inputs."""

import random
from collections import Counter

from pyspark.sql import functions as F

from landfall.operators.dimensional import dense_rank_ids
from landfall.plans.approx import heavy_hitters


def test_dense_keys_match_global_numbering_across_ranges(spark):
    # Clustered ids with gaps and a negative one (made up for the test).
    ids = sorted(set([-5, 0, 1, 2, 3, 1000, 1001] + list(range(10**9, 10**9 + 500)) + list(range(7, 9000, 13))))
    random.Random(1).shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = dense_rank_ids(df, "id", 41, "key", ids_per_range=97).collect()
    expected = {v: 41 + n for n, v in enumerate(sorted(ids), start=1)}
    assert {r["id"]: r["key"] for r in got} == expected


def test_dense_keys_within_groups(spark):
    rows = [(d, i) for d in (3, 1, 2) for i in range(d * 100, d * 100 + 60 + d)]
    df = spark.createDataFrame(rows, "day int, id long")
    got = dense_rank_ids(df, "id", 0, "key", group_col="day", ids_per_range=17).collect()
    expected = {(d, i): n for n, (d, i) in enumerate(sorted(rows), start=1)}
    assert {(r["day"], r["id"]): r["key"] for r in got} == expected


def test_heavy_hitters_bounds(spark):
    rng = random.Random(7)
    # One customer with a third of all rows, a few mid-sized ones, a long tail and NULLs.
    values = [1000] * 30000 + [7] * 1200 + [8] * 950 + [9] * 880
    values += [rng.randrange(10_000, 60_000) for _ in range(55000)] + [None] * 200
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "customer_id long").repartition(6)
    total = len(values)
    exact = Counter(v for v in values if v is not None)
    got = {r["customer_id"]: r for r in heavy_hitters(df, 0.01, counters=2000).collect()}
    for cid, n in exact.items():
        if n >= 0.01 * total:
            assert cid in got
        if n < 0.009 * total:
            assert cid not in got
    for cid, r in got.items():
        assert abs(r["approx_rows"] - exact[cid]) <= 0.001 * total
        assert abs(r["approx_share"] - r["approx_rows"] / total) < 1e-12


def test_percentile_estimates_within_rank_error(spark, sf001):
    from landfall.plans import approx
    from landfall.plans.star import build

    s = build(spark, sf001)
    est = {r["category"]: r for r in approx.approx_amount_quantiles_by_category(spark, sf001).collect()}
    amounts = (
        s.fact_sales.filter(F.col("order_amount").isNotNull())
        .join(s.dim_product.select("product_key", "category"), "product_key")
        .select("category", F.col("order_amount").cast("double").alias("a"))
        .collect()
    )
    by_cat = {}
    for r in amounts:
        by_cat.setdefault(r["category"], []).append(r["a"])
    import math

    for cat, vals in by_cat.items():
        vals.sort()
        n = len(vals)
        assert est[cat]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            allowed = set(vals[max(0, target - 1 - slack): min(n, target + slack)])
            assert est[cat][col] in allowed
