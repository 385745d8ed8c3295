"""Shop analytics built on the derived figures: stock risk, account lines,
category and monthly summaries, ratings, and approximate statistics.

Per-group extremes (largest order per month, cheapest product per maker) are
computed as a grouped aggregate joined back on ``(group, value)`` rather than
a window, so a large group is reduced map-side instead of sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.functions.expressions import month_start, sale_price
from shopspark.operators.derive import (
    cart_counts,
    catalog,
    distinct_orders,
    order_totals,
    product_inventory,
    purchases,
    valid_lines,
    verified_feedback,
)
from shopspark.schema import DELIVERED, FEEDBACK
from shopspark.sources.tables import Shop

def _zero():
    """A long zero for filling absent counts and sums."""
    return F.lit(0).cast("long")


def oversold_products(shop: Shop) -> DataFrame:
    """Products sold beyond their opening stock, most oversold first."""
    return (
        catalog(shop.products, shop.orderlines, shop.orders)
        .filter(F.col("stock") < 0)
        .select("productid", "product_name", "opening_stock", "total_sale", "stock")
        .orderBy(F.asc("stock"), F.asc("productid"))
    )


def cart_stock_shortfall(shop: Shop) -> DataFrame:
    """Products whose units sitting in carts exceed the stock left."""
    demand = (
        shop.cartlines.filter(F.col("quantity") > 0)
        .distinct()
        .groupBy("productid")
        .agg(F.sum(F.col("quantity").cast("long")).alias("demand"))
    )
    stock = product_inventory(shop.products, shop.orderlines, shop.orders).filter(F.col("stock").isNotNull())
    return (
        stock.join(demand, "productid", "left")
        .withColumn("demand", F.coalesce(F.col("demand"), _zero()))
        .filter(F.col("demand") > F.col("stock"))
        .select("productid", "demand", "stock", (F.col("demand") - F.col("stock")).alias("shortfall"))
    )


def customer_account_summary(shop: Shop) -> DataFrame:
    """One line per customer: orders, delivered orders, total paid, cart lines, last order date."""
    delivered = F.col("order_status") == DELIVERED
    per_customer = (
        order_totals(shop.orders, shop.orderlines, shop.products)
        .filter(F.col("customerid").isNotNull())
        .groupBy("customerid")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(delivered, 1)).alias("delivered_orders"),
            F.sum(F.when(delivered, F.col("order_price"))).alias("total_paid"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return (
        cart_counts(shop.customers, shop.cartlines, shop.products)
        .join(per_customer, "customerid", "left")
        .select(
            "customerid",
            F.coalesce(F.col("orders"), _zero()).alias("orders"),
            F.coalesce(F.col("delivered_orders"), _zero()).alias("delivered_orders"),
            F.coalesce(F.col("total_paid"), _zero()).alias("total_paid"),
            "cart_count",
            "last_order_date",
        )
    )


def category_sales_summary(shop: Shop) -> DataFrame:
    """Per categories row: products, units sold and delivered revenue at current prices."""
    orders = distinct_orders(shop.orders)
    delivered_ids = orders.filter(F.col("order_status") == DELIVERED).select("orderid")
    lines = valid_lines(shop.orderlines, orders)
    per_product = lines.groupBy("productid").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"),
    )
    delivered_units = (
        lines.join(delivered_ids, "orderid", "left_semi")
        .groupBy("productid")
        .agg(F.sum(F.col("quantity").cast("long")).alias("delivered_units"))
    )
    products = (
        shop.products.select("productid", "categoryid", sale_price().alias("product_price"))
        .join(per_product, "productid", "left")
        .join(delivered_units, "productid", "left")
    )
    per_category = products.groupBy("categoryid").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum(F.coalesce(F.col("units"), _zero())).alias("units_sold"),
        F.sum(F.coalesce(F.col("delivered_units"), _zero()) * F.col("product_price")).alias("delivered_revenue"),
    )
    return shop.categories.join(per_category, "categoryid", "left").select(
        "categoryid",
        "category_name",
        F.coalesce(F.col("products"), _zero()).alias("products"),
        F.coalesce(F.col("units_sold"), _zero()).alias("units_sold"),
        F.coalesce(F.col("delivered_revenue"), _zero()).alias("delivered_revenue"),
    )


def monthly_order_status_counts(shop: Shop) -> DataFrame:
    """Orders and their value per calendar month and stored status (NULL and misspelt included)."""
    return (
        order_totals(shop.orders, shop.orderlines, shop.products)
        .groupBy(month_start("order_date").alias("month"), "order_status")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_price").alias("value"))
    )


def largest_order_per_month(shop: Shop) -> DataFrame:
    """For every month, the orders with that month's largest total, all ties kept."""
    totals = order_totals(shop.orders, shop.orderlines, shop.products).withColumn("month", month_start("order_date"))
    top = totals.groupBy("month").agg(F.max("order_price").alias("order_price"))
    return totals.join(top, ["month", "order_price"], "left_semi").select(
        "month", "orderid", "customerid", "order_price"
    )


def cheapest_per_manufacturer(shop: Shop) -> DataFrame:
    """For every manufacturer value exactly as stored, its lowest-priced products with ties."""
    priced = shop.products.filter(F.col("manufacturer").isNotNull()).select(
        "manufacturer", "productid", "product_name", sale_price().alias("product_price")
    )
    lowest = priced.groupBy("manufacturer").agg(F.min("product_price").alias("product_price"))
    return priced.join(lowest, ["manufacturer", "product_price"], "left_semi").select(
        "manufacturer", "productid", "product_name", "product_price"
    )


def product_rating_summary(shop: Shop) -> DataFrame:
    """Verified reviews per product with a 1..5 rate: count, mean stars, five-star count."""
    return (
        verified_feedback(shop.feedback, shop.orders, shop.orderlines)
        .filter(F.col("rate").between(1, 5))
        .groupBy("productid")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg(F.col("rate").cast("double")).alias("avg_rate"),
            F.count(F.when(F.col("rate") == 5, 1)).alias("five_star"),
        )
    )


def review_verification_by_category(shop: Shop) -> DataFrame:
    """Per category: submitted reviews, verified ones and their share."""
    cols = [f.name for f in FEEDBACK.fields]
    submitted = shop.feedback.select(*cols).distinct()
    flagged = submitted.join(
        purchases(shop.orders, shop.orderlines).withColumn("_kept", F.lit(1)), ["customerid", "productid"], "left"
    )
    in_category = flagged.join(shop.products.select("productid", "categoryid"), "productid").join(
        shop.categories.select("categoryid"), "categoryid", "left_semi"
    )
    return (
        in_category.groupBy("categoryid")
        .agg(F.count(F.lit(1)).alias("submitted"), F.count("_kept").alias("verified"))
        .withColumn("share", F.col("verified").cast("double") / F.col("submitted").cast("double"))
    )


def approx_distinct_buyers_per_product(shop: Shop, lg_nom_entries: int = 13) -> DataFrame:
    """Estimated distinct buyers per product from mergeable theta sketches.

    Each task builds a sketch per product and the sketches are merged, so a
    best seller with millions of buyers costs one bounded sketch rather than
    a distinct set.  A sketch is exact until it holds ``2**lg_nom_entries``
    buyers; beyond that the relative standard error is about
    ``1 / sqrt(2**lg_nom_entries)`` (0.9% at the default).
    """
    orders = distinct_orders(shop.orders).filter(F.col("customerid").isNotNull()).select("orderid", "customerid")
    buyers = shop.orderlines.filter(F.col("quantity") > 0).join(orders, "orderid").select("productid", "customerid")
    return buyers.groupBy("productid").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("customerid", lg_nom_entries)).cast("double").alias("buyers")
    )


def approx_order_price_quantiles(shop: Shop, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile order total per month (orders with lines).

    ``percentile_approx`` keeps a mergeable summary per month whose rank error
    is at most ``n / accuracy``.
    """
    totals = order_totals(shop.orders, shop.orderlines, shop.products).filter(F.col("order_count") > 0)
    q = F.percentile_approx("order_price", [0.5, 0.9, 0.99], accuracy)
    return (
        totals.groupBy(month_start("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q"))
        .select(
            "month",
            "n_orders",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )
