"""Hand-made cases and held-out accuracy of the sales and service reports."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from shopspark import schema
from shopspark.operators import history, insights, recommendations
from shopspark.sources.tables import load_shop, load_table
from tests.conftest import data_dir


def test_open_lines_are_served_by_order_date(spark):
    shop = load_shop(spark, data_dir("sf0.001"))
    products = shop.products.limit(1).withColumns({"productid": F.lit(1).cast("long"), "opening_stock": F.lit(10).cast(shop.products.schema["opening_stock"].dataType)})
    orders = [(1, 7, date(2024, 5, 2), "new order"), (2, None, date(2024, 5, 1), "order placed"), (3, 8, date(2024, 6, 1), "delivered"), (4, 9, date(2024, 5, 2), "new order")]
    orders = spark.createDataFrame(orders, "orderid long, customerid long, order_date date, order_status string")
    lines = spark.createDataFrame([(1, 1, 3), (1, 1, 3), (1, 1, 2), (2, 1, 4), (3, 1, 3), (4, 1, 5), (4, 1, -1), (9, 1, 50)], shop.orderlines.schema)
    found = insights.backorders(shop.with_tables(products=products, orders=orders, orderlines=lines)).collect()
    # 10 in stock, 3 delivered: order 2 takes 4, order 1 takes 2 and then 1 of 3, order 4 gets none.
    assert sorted((r["orderid"], r["quantity"], r["customerid"], r["short_units"]) for r in found) == [(1, 3, 7, 2), (4, 5, 9, 5)]


def test_sales_keep_the_price_of_their_day(spark):
    def at(day, hour=0):
        return datetime(2024, 3, day, hour, tzinfo=timezone.utc)

    versions = spark.createDataFrame(
        [(1, None, at(5), 1, 100), (1, at(5), at(7, 9), 1, 200), (1, at(7, 9), at(7, 10), 1, 300), (1, at(7, 10), at(9), 2, 400), (1, at(12, 1), None, 2, 500)],
        "productid long, valid_from timestamp, valid_to timestamp, categoryid int, product_price long",
    )
    sales = [(day, day, 1, 2, date(2024, 3, day), None) for day in range(4, 14)] + [(99, 99, 2, 1, date(2024, 3, 4), None)]
    found = history.priced_sales(spark.createDataFrame(sales + sales[:3], schema.DATED_LINES), versions).collect()
    prices = {4: 100, 5: 200, 6: 200, 7: 200, 8: 400, 9: None, 10: None, 11: None, 12: None, 13: 500, 99: None}
    assert len(found) == len(prices)
    assert {r["line_id"]: r["product_price"] for r in found} == prices
    assert {r["line_id"]: r["amount"] for r in found} == {k: v and 2 * v for k, v in prices.items()}


@pytest.mark.parametrize("first_day", ["2025-02-03", "2025-01-06"])
def test_forecast_beats_repeating_the_last_four_weeks(spark, first_day):
    folder = data_dir("sf0.01")
    lines, products = load_table(spark, folder, "dated_lines"), load_shop(spark, folder).products
    start = date.fromisoformat(first_day)
    found = {r[0]: r[1] for r in insights.demand_forecast(lines, products, first_day).collect()}
    blind = insights.demand_forecast(lines.filter(F.col("order_date") < start), products, first_day)
    assert {r[0]: r[1] for r in blind.collect()} == pytest.approx(found)
    assert len(found) == products.count()

    sold = lines.filter("quantity > 0").distinct().toPandas()

    def demand(since):
        inside = sold[(sold.order_date >= since) & (sold.order_date < since + timedelta(days=28))]
        units = inside.groupby("productid").quantity.sum()
        return {p: int(units.get(p, 0)) for p in found}

    real, before = demand(start), demand(start - timedelta(days=28))
    error = sum(abs(found[p] - real[p]) for p in found)
    assert error <= 0.9 * sum(abs(before[p] - real[p]) for p in found)


def test_forecast_without_sales_is_zero(spark):
    folder = data_dir("sf0.001")
    lines = load_table(spark, folder, "dated_lines").limit(0)
    rows = insights.demand_forecast(lines, load_shop(spark, folder).products, "2025-02-03").collect()
    assert rows and all(r["expected_units"] == 0 for r in rows)


def test_recommendations_catch_what_best_sellers_catch(spark):
    shop, day = load_shop(spark, data_dir("sf0.01")), date(2024, 7, 1)
    found = [tuple(r) for r in recommendations.recommend_products(shop, str(day)).collect()]
    past = shop.with_tables(orders=shop.orders.filter(F.col("order_date") < day))
    assert {tuple(r) for r in recommendations.recommend_products(past, str(day)).collect()} == set(found)

    orders = shop.orders.filter("customerid IS NOT NULL").select("orderid", "customerid", "order_date")
    sales = shop.orderlines.filter("quantity > 0").join(orders, "orderid").join(shop.products.select("productid"), "productid")
    sales = sales.select("customerid", "productid", (F.col("order_date") < day).alias("past")).distinct().collect()
    owned, later = {}, {(r["customerid"], r["productid"]) for r in sales if not r["past"]}
    for r in sales:
        if r["past"]:
            owned.setdefault(r["customerid"], set()).add(r["productid"])
    buyers = {r["productid"]: 0 for r in shop.products.select("productid").collect()}
    for products in owned.values():
        for p in products:
            buyers[p] += 1
    by_buyers = sorted(buyers, key=lambda p: (-buyers[p], p))

    assert {c for c, _, _ in found} == set(owned)
    assert not any(p in owned[c] for c, _, p in found)
    assert len({(c, p) for c, _, p in found}) == sum(min(10, len(buyers) - len(products)) for products in owned.values())
    best_sellers = {(c, p) for c, products in owned.items() for p in [p for p in by_buyers if p not in products][:10]}
    hits = len(best_sellers & later)
    assert hits >= 500
    assert len({(c, p) for c, _, p in found} & later) >= 0.9 * hits
