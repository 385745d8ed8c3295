"""Admission into an empty shop, written validators, feed commits and price bands, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from shopspark import schema
from shopspark.operators import quality as rules
from shopspark.operators.admission import LOAD_ORDER
from shopspark.plans import changes, loading, publishing, quality, reports
from shopspark.sources import store
from shopspark.sources.tables import TABLE_FIELDS, Shop, load_feed, load_shop
from tests.conftest import data_dir

DAY = dt.date(2024, 5, 1)


def stored_shop(spark, out) -> Shop:
    columns = lambda name: [f.name for f in schema.TABLES[name].fields]
    return Shop(**{attr: store.read_published(spark, out, name).select(*columns(name)) for name, attr in TABLE_FIELDS.items()})


@pytest.fixture(scope="module")
def small_shop(spark, tmp_path_factory):
    """A shop where one customer's missing phone takes an order, its line and a review along."""
    root = str(tmp_path_factory.mktemp("shop"))
    person = lambda i, phone, user: (i, "A", "B", "Road 1", None, phone, None, None, user, "x", None, "F")
    rows = {
        "categories": [(1, "Phones")],
        "customers": [person(1, "123", "one"), person(2, None, "two"), person(3, "5", "same"), person(4, "6", "same")],
        "products": [(i, 1, f"P{i}", None, None, None, None, 10, 1_000 * i, 1, "M", 9) for i in (1, 2)],
        "shop_orders": [(10, 1, DAY, "delivered", "COD"), (20, 2, DAY, "delivered", "COD"), (30, None, DAY, "delivered", "COD")],
        "orderlines": [(10, 1, 2), (20, 1, 1), (30, 2, 1), (10, 2, 1), (10, 2, 3)],
        "cartlines": [(1, 2, 1), (3, 2, 1)],
        "feedback": [(1, 1, 5, None, DAY, None, None), (1, 2, 5, None, DAY, None, None), (2, 1, 4, None, DAY, None, None)],
    }
    for name, held in rows.items():
        spark.createDataFrame(held, schema.TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def test_refused_rows_refuse_those_that_refer_to_them(spark, small_shop, tmp_path):
    out = str(tmp_path)
    loading.load_empty_shop(spark, small_shop, out)
    refused = {
        name: {tuple(r[k] for k in schema.KEYS[name]): r["rules"] for r in store.read_published(spark, out, f"refused/{name}").collect()}
        for name in LOAD_ORDER
    }
    assert refused == {
        "categories": {},
        "customers": {(2,): ["not_null:phone"], (3,): ["unique:username"], (4,): ["unique:username"]},
        "products": {},
        "shop_orders": {(20,): ["fk:shop_orders.customerid"]},
        "orderlines": {(20, 1): ["fk:orderlines.orderid"], (10, 2): ["primary_key"]},
        "cartlines": {(3, 2): ["fk:cartlines.customerid"]},
        "feedback": {(1, 2): ["no_purchase"], (2, 1): ["fk:feedback.customerid", "no_purchase"]},
    }
    assert [r["purchased_date"] for r in store.read_published(spark, out, "feedback").collect()] == [DAY]
    assert {r["productid"]: r["product_price"] for r in store.read_published(spark, out, "products").collect()} == {1: 900, 2: 1_800}


def test_new_rows_join_a_shop_that_has_rows(spark, small_shop, tmp_path):
    out = str(tmp_path)
    rows = lambda data, columns: spark.createDataFrame(data, columns)
    person = "first_name string, last_name string, address string, phone string, username string, password string, gender string"
    first = {
        "customers": rows([("C", "D", "Road 2", "7", "five", "x", "M"), ("E", "F", "Road 3", "8", "one", "x", "M")], person),
        "categories": rows([("Audio",)], "category_name string"),
        # Category 2, product 3 and order 31 are in this batch.
        "products": rows([("P3", 2, 5_000, 10), ("P4", 3, 5_000, 10)], "product_name string, categoryid int, original_price long, import_price long"),
        "shop_orders": rows([(5,), (6,)], "customerid long"),
        "orderlines": rows([(31, 3, 1), (32, 3, 1), (10, 1, 9), (10, 3, 1)], "orderid long, productid long, quantity int"),
        "feedback": rows([(1, 3, 4), (5, 1, 4)], "customerid long, productid long, rate int"),
    }
    counts = loading.insert_rows(spark, small_shop, first, out, "first", as_of=DAY).collect()
    assert {r["table_name"]: (r["submitted"], r["stored"]) for r in counts} == {
        "customers": (2, 1), "categories": (1, 1), "products": (2, 1), "shop_orders": (2, 1), "orderlines": (4, 2), "feedback": (2, 1),
    }
    refused = lambda name: {tuple(r[k] for k in schema.KEYS[name]): r["rules"] for r in store.read_published(spark, out, f"refused/{name}").collect()}
    assert refused("customers") == {(6,): ["unique:username"]}
    assert refused("products") == {(4,): ["fk:products.categoryid"]}
    assert refused("shop_orders") == {(32,): ["fk:shop_orders.customerid"]}
    assert refused("orderlines") == {(32, 3): ["fk:orderlines.orderid"], (10, 1): ["primary_key"]}
    assert refused("feedback") == {(5, 1): ["no_purchase"]}
    order = store.read_published(spark, out, "shop_orders").first()
    assert (order["orderid"], order["order_date"], order["order_status"], order["payment_method"]) == (31, DAY, "new order", "bank transfer")

    again = loading.insert_rows(spark, small_shop, first, out, "first", as_of=DAY)
    assert sorted(again.collect()) == sorted(counts)
    loading.insert_rows(spark, small_shop, {"categories": rows([("Cables",)], "category_name string")}, out, "second")
    shop = loading.shop_with_inserts(spark, small_shop, out)
    assert {tuple(r) for r in shop.categories.collect()} == {(1, "Phones"), (2, "Audio"), (3, "Cables")}
    assert shop.orderlines.count() == 7 and shop.cartlines.count() == 2


def test_stored_tables_break_no_rule(spark, tmp_path):
    loading.load_empty_shop(spark, data_dir("odd"), str(tmp_path))
    stored = stored_shop(spark, str(tmp_path))
    assert rules.all_violations(stored).count() == 0
    assert all(df.count() for _, df in stored.items())


def test_reports_read_only_the_published_catalogue(spark, tmp_path):
    out = str(tmp_path)
    rows = reports.catalog_report_run(spark, data_dir("sf0.001"), out).collect()
    published = load_shop(spark, data_dir("sf0.001")).with_tables(products=store.read_published(spark, out, "products"))
    for report, _ in reports.catalogue_reports().values():
        plan = report(published)._jdf.queryExecution().optimizedPlan().toString()
        assert "orderid" not in plan and "quantity" not in plan
    for name in ("category_sales_ranking", "category_by_price", "category_sales_with_stock"):
        places = sorted(r["position"] for r in rows if r["report"] == name)
        assert places == list(range(1, len(places) + 1)) and places


def test_split_parts_are_stored_and_add_up(spark, tmp_path):
    folder, out = data_dir("odd"), str(tmp_path)
    quality.quarantine_split(spark, folder, out)
    for name, df in load_shop(spark, folder).items():
        both = store.read_published(spark, out, name)
        assert both.select(*df.columns).exceptAll(df).isEmpty() and df.exceptAll(both.select(*df.columns)).isEmpty()
        assert both.filter("(part = 'kept') != (rules IS NULL)").isEmpty()


def test_malformed_records_are_stored_and_not_committed(spark, tmp_path):
    folder, feeds = data_dir("sf0.01"), str(tmp_path / "feeds")
    quality.change_feed_validation(spark, folder, feeds)
    malformed = store.read_published(spark, feeds, "line_changes").filter("part = 'malformed'")
    assert malformed.count()
    whole = load_feed(spark, folder, "line_changes").count()
    assert quality.well_formed(spark, feeds, "line_changes").count() + malformed.count() == whole
    publishing.shop_feed_commit(spark, folder, str(tmp_path / "all"))
    publishing.shop_feed_commit(spark, folder, str(tmp_path / "valid"), validated=feeds)
    lines = lambda out: store.read_published(spark, str(tmp_path / out), "orderlines")
    from_malformed = lines("all").exceptAll(lines("valid"))
    assert from_malformed.count()
    assert from_malformed.join(malformed.select("new.orderid", "new.productid"), ["orderid", "productid"], "left_anti").isEmpty()


def test_feed_commit_publishes_one_version_and_repeats_change_nothing(spark, tmp_path):
    folder, out = data_dir("sf0.001"), str(tmp_path)
    first = {tuple(r) for r in publishing.shop_feed_commit(spark, folder, out).collect()}
    version = store.latest_version(spark, out)
    again = {tuple(r) for r in publishing.shop_feed_commit(spark, folder, out).collect()}
    assert first == again and store.latest_version(spark, out) == version
    read = lambda name: store.read_published(spark, out, name, version)
    paid = read("orders").filter("order_status = 'delivered'").groupBy("customerid").agg(F.sum("order_price").alias("paid"))
    assert read("customers").join(paid, "customerid").filter("paid != total_paid").isEmpty()
    assert read("products").filter("stock != opening_stock - total_sale").isEmpty()
    assert read("cartlines").count()


def test_cart_and_credit_jobs_write_whole_customers(spark, tmp_path):
    folder = data_dir("odd")
    columns = set(load_shop(spark, folder).customers.columns)
    for job, figure in ((changes.apply_cart_changes, "cart_count"), (changes.apply_delivery_credits, "total_paid")):
        job(spark, folder, str(tmp_path / figure))
        written = store.read_published(spark, str(tmp_path / figure), "customers")
        assert set(written.columns) == columns | {figure}
        assert written.count() == load_shop(spark, folder).customers.select("customerid").distinct().count()


def test_a_price_range_opens_only_its_bands(spark, tmp_path):
    path = str(tmp_path / "products")
    products = load_shop(spark, data_dir("sf0.01")).products
    publishing.write_price_clustered(products, path)
    expected = {r["productid"] for r in publishing.read_price_range(spark, path, 1_000_000, 2_500_000).collect()}
    others = [f for f in glob.glob(f"{path}/price_band=*/*.parquet") if f.split("price_band=")[1].split("/")[0] not in ("1", "2")]
    assert others and expected
    for file in others:  # a read that opened one of these would fail
        with open(file, "wb") as f:
            f.write(b"no parquet")
    spark.catalog.clearCache()
    assert {r["productid"] for r in publishing.read_price_range(spark, path, 1_000_000, 2_500_000).collect()} == expected


def test_deduplicated_orders_can_be_compared(spark):
    shop = load_shop(spark, data_dir("odd"))
    totals = changes.derive.order_totals(shop.orders, shop.orderlines, shop.products)
    assert totals.exceptAll(totals).isEmpty()
