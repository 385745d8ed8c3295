"""Physical plans of the read-only jobs: no all-pairs joins, no row-at-a-time
Python, filters pushed into the Parquet scan and only needed columns read."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from shopspark.operators import derive
from shopspark.plans import changes, derived, quality, reports, summaries
from shopspark.sources.tables import load_shop
from shopspark.streaming import feeds
from tests.conftest import data_dir

READ_ONLY = [
    derived.product_inventory,
    derived.order_totals,
    derived.customer_total_paid,
    derived.verified_feedback,
    derived.product_catalog_snapshot,
    reports.best_sellers,
    reports.best_sellers_every_category,
    reports.product_reviews,
    reports.largest_order_within_period,
    reports.category_sales_with_stock,
    quality.quarantine_split,
    quality.foreign_key_violations,
    changes.apply_line_changes,
    changes.apply_order_total_changes,
    changes.reconcile_order_totals,
    changes.order_feed_merge,
    summaries.customer_account_summary,
    summaries.largest_order_per_month,
    summaries.cheapest_per_manufacturer,
    summaries.approx_distinct_buyers_per_product,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df, table: str) -> list[str]:
    """The formatted-explain blocks of the Parquet scans of ``table``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    blocks = re.split(r"\n(?=\(\d+\) )", out.getvalue())
    return [b for b in blocks if re.match(r"\(\d+\) Scan parquet", b) and f"{table}.parquet" in b]


@pytest.mark.parametrize("job", READ_ONLY, ids=lambda j: j.__name__)
def test_no_all_pairs_join_and_no_python_rows(spark, job):
    plan = physical(job(spark, data_dir("sf0.001")))
    assert not [w for w in FORBIDDEN if w in plan], plan


def test_report_prunes_columns_and_pushes_filters(spark):
    df = reports.best_sellers(spark, data_dir("sf0.001"))
    product_scans = scans(df, "products")
    assert product_scans
    for block in product_scans:
        read = re.search(r"ReadSchema: struct<([^>]*)>", block).group(1)
        assert "chip" not in read and "import_price" not in read and "opening_stock" not in read
    category_scans = scans(df, "categories")
    assert category_scans and all("EqualTo(category_name," in b for b in category_scans)


def test_period_report_filters_orders_at_the_scan(spark):
    order_scans = scans(reports.largest_order_within_period(spark, data_dir("sf0.001")), "shop_orders")
    assert order_scans and all("GreaterThanOrEqual(order_date," in b for b in order_scans)


@pytest.fixture
def no_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_order_check_and_distinct_share_a_shuffle(spark, no_broadcast):
    shop = load_shop(spark, data_dir("sf0.001"))
    plan = physical(derive.valid_lines(shop.orderlines, shop.orders))
    assert plan.count("Exchange hashpartitioning") == 2  # one for each table


def test_lines_stay_spread_over_all_partitions(spark, no_broadcast):
    shop = load_shop(spark, data_dir("sf0.001"))
    for rows in (derive.valid_lines(shop.orderlines, shop.orders), derive.distinct_orders(shop.orders)):
        tasks = rows.select(F.spark_partition_id().alias("task")).distinct().count()
        assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_purchases_deal_out_lines_by_order(spark, no_broadcast):
    orders = spark.createDataFrame([(1, 7, "2024-01-02", "delivered", "card")], "orderid long, customerid long, order_date string, order_status string, payment_method string")
    lines = spark.createDataFrame([(1, 5, 2), (1, 5, 2)], "orderid long, productid long, quantity int")
    bought = derive.purchases(orders, lines)
    assert physical(bought).count("REPARTITION_BY_NUM") == 2
    assert [tuple(r) for r in bought.collect()] == [(7, 5, "2024-01-02")]


def test_lookup_tables_are_written_by_all_partitions(spark, tmp_path, monkeypatch):
    written, publish = [], feeds.store.publish
    monkeypatch.setattr(feeds.store, "publish", lambda spark, root, tables, **more: written.append(tables["base"]) or publish(spark, root, tables, **more))
    table = feeds.Lookup(spark.range(2000).withColumnRenamed("id", "orderid"), "orderid", str(tmp_path / "known")).table
    assert table.count() == 2000
    tasks = written[0].select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_reports_leave_out_lines_of_other_products_before_distinct(spark, no_broadcast):
    plan = physical(reports.category_sales_ranking(spark, data_dir("sf0.001")))
    # Plans print from the result down to the scans.
    lines = plan[: plan.index("orderlines.parquet")]
    assert lines.rindex("LeftSemi") > lines.rindex("HashAggregate")


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (reports.category_sales_ranking, lambda r: (-r["total_sale"], r["productid"])),
        (reports.best_sellers, lambda r: (-r["total_sale"], r["productid"])),
        (reports.category_sales_with_stock, lambda r: (r["total_sale"], r["productid"])),
        (reports.category_by_price, lambda r: (r["product_price"] is None, r["product_price"], r["productid"])),
    ],
)
def test_reports_come_in_their_order(spark, job, key):
    rows = job(spark, data_dir("sf0.001")).collect()
    assert len(rows) > 1
    assert rows == sorted(rows, key=key)


def test_most_oversold_products_come_first(spark):
    keys = [(r["stock"], r["productid"]) for r in summaries.oversold_products(spark, data_dir("sf0.01")).collect()]
    assert len(keys) > 1 and keys == sorted(keys)
