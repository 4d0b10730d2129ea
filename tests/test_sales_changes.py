"""Daily changes of the sales report against a plain replay of every day."""

import os
from collections import defaultdict
from decimal import Decimal

import pytest

from landfall.entities import ORDERS, PRODUCTS
from landfall.operators.incremental import rank_columns
from landfall.plans import sales_changes
from landfall.plans.star import build


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def star(request, spark, sf001, odd_dir):
    return build(spark, sf001 if request.param == "sf0.001" else odd_dir)


def _changes(star):
    orders, customers, products = (star.raw(e, keep=True) for e in ("orders", "customers", "products"))
    return sales_changes.category_sales_changes(sales_changes.product_sales_changes(orders, customers, products), products)


def _winners(rows, entity):
    rank = lambda r: tuple((r[c] is not None, r[c] if r[c] is not None else 0) for c in rank_columns(entity))
    best = {}
    for r in rows:
        key = r[entity.key]
        if key is not None and (key not in best or rank(r) > rank(best[key])):
            best[key] = r
    return best


def test_changes_equal_a_replay_day_by_day(star):
    days = defaultdict(lambda: defaultdict(list))
    for name in ("customers", "products", "orders"):
        for r in star.raw(name, keep=True).collect():
            days[r["load_date"]][name].append(r)
    customers, products, trans, fact, before, expected = set(), {}, {}, {}, {}, {}
    for day in sorted(days):
        customers |= {r["customer_id"] for r in days[day]["customers"]} - {None}
        products |= _winners(days[day]["products"], PRODUCTS)
        trans |= _winners(days[day]["orders"], ORDERS)
        fact |= {i: r for i, r in trans.items() if r["customer_id"] in customers and r["product_id"] in products}
        report = defaultdict(lambda: [0, 0, Decimal(0)])
        for r in fact.values():
            category = products[r["product_id"]]["category"]
            group = report[category and category.strip().upper(), r["order_date"] and r["order_date"].year]
            group[0] += 1
            group[1] += r["quantity"] or 0
            group[2] += r["order_amount"] or 0
        for g in report.keys() | before.keys():
            change = tuple(a - b for a, b in zip(report.get(g, (0, 0, 0)), before.get(g, (0, 0, 0))))
            if any(change):
                expected[day, *g] = change
        before = dict(report)
    got = [tuple(r) for r in _changes(star).collect()]
    assert {r[:3]: r[3:] for r in got} == expected
    assert len(got) == len(expected)
    assert bool(got) == bool(fact)
