"""Approximate figures stay inside their stated error against exact answers
computed here in plain Python from the same Parquet files."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from shopspark.plans import summaries
from shopspark.sources.tables import load_shop
from shopspark.operators import derive


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_buyers_within_stated_error(spark, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    orders = defaultdict(set)
    for o in table(folder, "shop_orders"):
        if o["customerid"] is not None:
            orders[o["orderid"]].add(o["customerid"])
    exact = defaultdict(set)
    for line in table(folder, "orderlines"):
        q = line["quantity"]
        if q is not None and q > 0 and line["orderid"] in orders:
            exact[line["productid"]] |= orders[line["orderid"]]
    got = {r["productid"]: r["buyers"] for r in summaries.approx_distinct_buyers_per_product(spark, folder).collect()}
    assert set(got) == {p for p, s in exact.items() if s}
    within5 = 0
    for p, s in exact.items():
        n = len(s)
        err = abs(got[p] - n) / n
        if n <= 100:
            assert got[p] == n
        assert err <= 0.15
        within5 += err <= 0.05
    assert within5 >= 0.99 * len(exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_price_quantiles_within_rank_error(spark, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    shop = load_shop(spark, folder)
    totals = derive.order_totals(shop.orders, shop.orderlines, shop.products).filter("order_count > 0")
    by_month = defaultdict(list)
    for r in totals.select("order_date", "order_price").collect():
        if r["order_date"] is not None:
            by_month[r["order_date"].replace(day=1)].append(r["order_price"])
    got = {r["month"]: r for r in summaries.approx_order_price_quantiles(spark, folder).collect()}
    assert set(m for m in got if m is not None) == set(by_month)
    for month, prices in by_month.items():
        prices.sort()
        n = len(prices)
        row = got[month]
        assert row["n_orders"] == n
        slack = math.ceil(0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = row[col]
            # ranks (1-based) this value occupies in the sorted month
            lo = prices.index(value) + 1
            hi = n - prices[::-1].index(value)
            assert lo - slack <= target <= hi + slack, (month, col, value, target, lo, hi)
