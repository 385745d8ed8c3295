"""Streaming jobs over the change feeds of a shop folder.

Each job streams ``{root}/{feed}.parquet`` (a file or a folder of files) to
completion with an ``availableNow`` trigger and returns the maintained table.
Pass ``state_root`` to keep checkpoints and sinks across runs: a rerun then
resumes from the checkpoint and applies only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopspark.sources import store
from shopspark.sources.tables import load_shop, table_path
from shopspark.streaming import feeds


def _feed(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None) -> DataFrame:
    return feeds.read_stream(spark, table_path(root, name) + "*", name, max_files_per_trigger)


def _roots(spark: SparkSession, name: str, state_root: str | None) -> tuple[str, str]:
    base = state_root or store.work_root(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_inventory(
    spark: SparkSession, root: str, state_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Units sold and stock kept current from the streamed line feed."""
    shop = load_shop(spark, root)
    sink, ck = _roots(spark, "stream_inventory", state_root)
    feed = _feed(spark, root, "line_changes", max_files_per_trigger)
    return feeds.stream_inventory(feed, shop.products, shop.orderlines, shop.orders, sink, ck)


def stream_order_totals(
    spark: SparkSession, root: str, state_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Order totals and line counts kept current from the streamed line feed."""
    shop = load_shop(spark, root)
    sink, ck = _roots(spark, "stream_order_totals", state_root)
    feed = _feed(spark, root, "line_changes", max_files_per_trigger)
    return feeds.stream_order_totals(feed, shop.products, shop.orderlines, shop.orders, sink, ck)


def stream_cart_counts(
    spark: SparkSession, root: str, state_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Cart line counts kept current from the streamed cart feed."""
    shop = load_shop(spark, root)
    sink, ck = _roots(spark, "stream_cart_counts", state_root)
    feed = _feed(spark, root, "cart_changes", max_files_per_trigger)
    return feeds.stream_cart_counts(feed, shop.customers, shop.cartlines, shop.products, sink, ck)


def stream_total_paid(
    spark: SparkSession, root: str, state_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Delivery credits per customer kept current from the streamed order feed."""
    shop = load_shop(spark, root)
    sink, ck = _roots(spark, "stream_total_paid", state_root)
    feed = _feed(spark, root, "order_changes", max_files_per_trigger)
    return feeds.stream_total_paid(feed, shop.customers, shop.orders, shop.orderlines, shop.products, sink, ck)


def stream_verified_feedback(
    spark: SparkSession, root: str, state_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Reviews verified on arrival; returns the kept reviews."""
    shop = load_shop(spark, root)
    sink, ck = _roots(spark, "stream_verified_feedback", state_root)
    feed = _feed(spark, root, "feedback", max_files_per_trigger)
    return feeds.stream_verified_feedback(feed, shop.orders, shop.orderlines, sink, ck)


def stream_product_prices(
    spark: SparkSession, root: str, state_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Price history appended from the streamed product feed."""
    sink, ck = _roots(spark, "stream_product_prices", state_root)
    feed = _feed(spark, root, "product_changes", max_files_per_trigger)
    return feeds.stream_product_prices(feed, sink, ck)


def stream_order_feed_merge(
    spark: SparkSession, root: str, state_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Current orders maintained from the streamed order feed."""
    shop = load_shop(spark, root)
    sink, ck = _roots(spark, "stream_order_feed_merge", state_root)
    feed = _feed(spark, root, "order_changes", max_files_per_trigger)
    return feeds.stream_order_feed_merge(feed, shop.orders, sink, ck)


def stream_line_snapshot(
    spark: SparkSession, root: str, state_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Current order lines maintained from the streamed line feed."""
    shop = load_shop(spark, root)
    sink, ck = _roots(spark, "stream_line_snapshot", state_root)
    feed = _feed(spark, root, "line_changes", max_files_per_trigger)
    return feeds.stream_line_snapshot(feed, shop.orderlines, sink, ck)


# Each stream must finish equal to its batch twin, so the batch reference SQL applies.


def _sql():
    from shopspark.plans import changes as c
    from shopspark.plans import derived as d

    return {
        "STREAM_INVENTORY_SQL": c.APPLY_INVENTORY_CHANGES_SQL,
        "STREAM_ORDER_TOTALS_SQL": c.APPLY_ORDER_TOTAL_CHANGES_SQL,
        "STREAM_CART_COUNTS_SQL": c.APPLY_CART_CHANGES_SQL,
        "STREAM_TOTAL_PAID_SQL": c.APPLY_DELIVERY_CREDITS_SQL,
        "STREAM_VERIFIED_FEEDBACK_SQL": d.VERIFIED_FEEDBACK_SQL,
        "STREAM_ORDER_FEED_MERGE_SQL": c.ORDER_FEED_MERGE_SQL,
        "STREAM_LINE_SNAPSHOT_SQL": c.APPLY_LINE_CHANGES_SQL,
    }


_REFERENCE = _sql()
STREAM_INVENTORY_SQL = _REFERENCE["STREAM_INVENTORY_SQL"]
STREAM_ORDER_TOTALS_SQL = _REFERENCE["STREAM_ORDER_TOTALS_SQL"]
STREAM_CART_COUNTS_SQL = _REFERENCE["STREAM_CART_COUNTS_SQL"]
STREAM_TOTAL_PAID_SQL = _REFERENCE["STREAM_TOTAL_PAID_SQL"]
STREAM_VERIFIED_FEEDBACK_SQL = _REFERENCE["STREAM_VERIFIED_FEEDBACK_SQL"]
STREAM_ORDER_FEED_MERGE_SQL = _REFERENCE["STREAM_ORDER_FEED_MERGE_SQL"]
STREAM_LINE_SNAPSHOT_SQL = _REFERENCE["STREAM_LINE_SNAPSHOT_SQL"]

STREAM_PRODUCT_PRICES_SQL = """
SELECT change_id, seq, new.productid AS productid,
       CAST((new.original_price // 100) * (100 - new.discount) AS BIGINT) AS product_price
FROM (SELECT DISTINCT * FROM product_changes) WHERE new IS NOT NULL
"""
