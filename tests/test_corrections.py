"""Small rows for rules that are easy to get wrong: resumed replays, versions
out of name order, refused writes, repeated customers and self-referring updates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopspark.operators import changes, history, reports
from shopspark.plans import publishing
from shopspark.sources import store
from shopspark.sources.tables import load_shop


def test_changed_tells_which_rows_the_condition_chose(spark):
    rows = spark.createDataFrame([(10,), (40,), (None,)], "a int")
    out = changes.update_where(rows, F.col("a") < 25, {"a": F.lit(30)})
    assert {(r["a"], r["changed"]) for r in out.collect()} == {(30, True), (40, False), (None, False)}


def test_a_customer_with_two_addresses_gives_two_review_rows(spark, sf0001):
    shop = load_shop(spark, sf0001)
    day = dt.date(2024, 5, 1)

    def table(name, **values):
        like = shop.table(name)
        return spark.createDataFrame([tuple(values.get(f.name) for f in like.schema)], like.schema)

    ann = dict(customerid=1, first_name="Ann", last_name="Lee")
    made = shop.with_tables(
        customers=table("customers", **ann, address="Old Street").union(table("customers", **ann, address="New Street")),
        products=table("products", productid=2, product_name="Lamp"),
        orders=table("shop_orders", orderid=3, customerid=1, order_date=day, order_status="delivered"),
        orderlines=table("orderlines", orderid=3, productid=2, quantity=1),
        feedback=table("feedback", customerid=1, productid=2, rate=5, feedback_date=day),
    )
    assert [r["fullname"] for r in reports.product_reviews(made, "Lamp").collect()] == ["Ann Lee", "Ann Lee"]


def test_readers_get_the_version_committed_last(spark, tmp_path):
    for name, value in (("lines-900-10", 1), ("lines-1000-12", 2)):
        store.publish(spark, str(tmp_path), {"t": spark.createDataFrame([(value,)], "v int")}, version=name)
    assert store.read_published(spark, str(tmp_path), "t").first()["v"] == 2


def test_refused_tables_keep_their_previous_version(spark, sf0001, tmp_path):
    out = str(tmp_path)
    shop = load_shop(spark, sf0001)
    store.publish(spark, out, {name: df.limit(1) for name, df in shop.items()}, version="before")
    gate = {r["table_name"]: r["passed"] for r in publishing.gate_write(spark, sf0001, out).collect()}
    assert not all(gate.values())
    for name, passed in gate.items():
        kept = store.read_published(spark, out, name).count()
        assert kept == (shop.table(name).count() if passed else 1)


def test_prices_in_force_when_a_line_changed(spark):
    """Equal times, ties by seq, deletes, earlier hours, and products without changes."""
    image = "productid long, discount int, original_price long"
    row_image = "struct<productid:long,discount:int,original_price:long>"
    changes = spark.createDataFrame(
        [
            (1, 10, "2025-01-01 10:00:00", "U", None, (1, 0, 500)),
            (2, 11, "2025-01-01 10:30:00", "U", None, (1, 0, 700)),
            (3, 12, "2025-01-01 10:30:00", "U", None, (1, 0, 800)),
            (3, 12, "2025-01-01 10:30:00", "U", None, (1, 0, 800)),
            (4, 13, "2025-01-03 09:00:00", "D", (1, 0, 800), None),
        ],
        f"change_id long, seq long, ts string, op string, old {row_image}, new {row_image}",
    ).withColumn("ts", F.col("ts").cast("timestamp"))
    products = spark.createDataFrame([(1, 0, 300), (2, 0, 900)], image)
    expected = {
        (1, "2025-01-01 09:59:59"): 300,
        (1, "2025-01-01 10:00:00"): 500,
        (1, "2025-01-01 10:30:00"): 800,
        (1, "2025-01-02 23:00:00"): 800,
        (1, "2025-01-03 09:00:00"): None,
        (1, "2025-01-04 00:00:00"): None,
        (2, "2025-01-04 00:00:00"): 900,
    }
    images = spark.createDataFrame([(p, t) for p, t in expected for _ in range(2)], "productid long, at string")
    rows = history.prices_as_of(images.withColumn("ts", F.col("at").cast("timestamp")), changes, products).collect()
    assert len(rows) == 2 * len(expected)
    assert {(r["productid"], r["at"]): r["product_price"] for r in rows} == expected
