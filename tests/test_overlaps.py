"""Files that repeat most of an earlier one, against exact sets of rows made up for the test."""

import datetime as dt
import random

from landfall.entities import CUSTOMERS
from landfall.plans.overlaps import distinct_rows, overlapping_versions

ROWS = "file_name string, generation long, customer_id long, customer_name string, city string, created_date date"


def _pairs(spark, files, **options):
    rows = [(f"f{g}", g, i, name, None, None) for g, held in files.items() for i, name in held]
    landed = [(f"f{g}", g, dt.datetime(2026, 3, 1) + dt.timedelta(hours=g)) for g in files]
    listing = spark.createDataFrame(landed * 2, "file_name string, generation long, landed_at timestamp")
    hashed = distinct_rows(spark.createDataFrame(rows, ROWS), CUSTOMERS)
    found = overlapping_versions(hashed, listing, **options).collect()
    pairs = {(r["generation"], r["earlier_generation"]): (r["earlier_rows"], r["overlap"]) for r in found}
    assert len(pairs) == len(found)
    return pairs


def test_small_files_are_compared_exactly(spark):
    first = [(i, "ann") for i in range(10)]
    files = {
        1: first + first[:4],  # repeated rows count once
        2: [(i, " Ann\t") for i in range(7)] + [(i, "bob") for i in range(50)],  # other case and white space
        3: [(i, "ann") for i in range(5)],  # half of the first
        4: [(None, None)],
        5: [(None, None), (1, None)],
    }
    assert _pairs(spark, files) == {(2, 1): (10, 0.7), (5, 4): (1, 1.0)}


def test_large_files_are_estimated_within_a_tenth(spark):
    chance = random.Random(5)
    base = [(i, f"name {i}") for i in range(4000)]
    shares = {g: g / 20 for g in range(1, 20)}
    files = {0: base} | {g: chance.sample(base, int(4000 * s)) + [(10_000 * g + i, "new") for i in range(3000)] for g, s in shares.items()}
    got = {later: v for (later, earlier), v in _pairs(spark, files, compared_rows=500).items() if earlier == 0}
    assert all(rows == 4000 and abs(overlap - shares[g]) < 0.1 for g, (rows, overlap) in got.items())
    assert {g for g, s in shares.items() if s >= 0.7} <= set(got)
    assert all(shares[g] >= 0.5 for g in got)
