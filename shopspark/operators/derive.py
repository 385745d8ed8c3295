"""Figures the shop keeps up to date, derived from one snapshot.

The shop's database maintains sale prices, units sold, stock, order totals,
cart counts, customer spend and review purchase dates with row triggers.
Here each figure is a set-based plan over the snapshot: one grouped
aggregate (partial then final, so hot keys such as the best-selling product
are combined map-side) and one join back onto the entity table.

Shared definitions:

* a **valid line** is a distinct ``orderlines`` row with a positive quantity
  whose order exists, whatever that order's status;
* a **purchase** of product P by customer C is a valid line of P in a
  *delivered* order of C.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.functions.expressions import sale_price
from shopspark.schema import DELIVERED, FEEDBACK, PRODUCTS

PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields]
FEEDBACK_COLUMNS = [f.name for f in FEEDBACK.fields]
ORDER_COLUMNS = ["orderid", "customerid", "order_date", "order_status", "payment_method"]


def by_order(df: DataFrame) -> DataFrame:
    """Rows dealt out by order into all of the session's shuffle partitions.

    Orders and their lines take a few bytes each when shuffled and many times
    that when sorted.  Spark merges partitions by their shuffled size, unless
    their number is given, and would leave millions of rows to one task.  What
    is joined to the result by order is dealt out alike."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "orderid")


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order id; repeated order rows are identical copies."""
    others = [c for c in orders.columns if c != "orderid"]
    return by_order(orders).groupBy("orderid").agg(*[F.any_value(c).alias(c) for c in others]).select(*orders.columns)


def positive_lines(orderlines: DataFrame) -> DataFrame:
    """Distinct order lines with a positive quantity (any order id)."""
    return orderlines.filter(F.col("quantity") > 0).distinct()


def valid_lines(orderlines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct lines with positive quantity whose order exists.

    The order check comes first: its partitioning by order serves ``distinct`` too."""
    return positive_lines(orderlines.join(by_order(orders.select("orderid")), "orderid", "left_semi"))


def product_prices(products: DataFrame) -> DataFrame:
    """``productid, product_price`` for every product, by the integer sale-price rule."""
    return products.select("productid", sale_price().alias("product_price"))


def units_sold(orderlines: DataFrame, orders: DataFrame) -> DataFrame:
    """``productid, total_sale`` over valid lines, for products with any sale."""
    return (
        valid_lines(orderlines, orders)
        .groupBy("productid")
        .agg(F.sum(F.col("quantity").cast("long")).alias("total_sale"))
    )


def with_inventory(products: DataFrame, sold: DataFrame) -> DataFrame:
    """Add ``total_sale`` (0 if unsold) and ``stock = opening_stock - total_sale``.

    Stock is never clamped: it is negative when oversold and NULL when the
    opening stock is unknown.
    """
    return (
        products.join(sold, "productid", "left")
        .withColumn("total_sale", F.coalesce(F.col("total_sale"), F.lit(0).cast("long")))
        .withColumn("stock", F.col("opening_stock") - F.col("total_sale"))
    )


def product_inventory(products: DataFrame, orderlines: DataFrame, orders: DataFrame) -> DataFrame:
    """``productid, total_sale, stock`` for every product (stock + total_sale = opening_stock)."""
    base = products.select("productid", "opening_stock")
    return with_inventory(base, units_sold(orderlines, orders)).select("productid", "total_sale", "stock")


def catalog(products: DataFrame, orderlines: DataFrame, orders: DataFrame) -> DataFrame:
    """All product columns plus ``product_price``, ``total_sale`` and ``stock``, as reports read them."""
    priced = products.select(*PRODUCT_COLUMNS, sale_price().alias("product_price"))
    return with_inventory(priced, units_sold(orderlines, orders)).select(
        *PRODUCT_COLUMNS, "product_price", "total_sale", "stock"
    )


def priced_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of known products with ``product_price`` and ``line_price = quantity * price``."""
    return lines.join(product_prices(products), "productid").withColumn(
        "line_price", F.col("quantity").cast("long") * F.col("product_price")
    )


def order_figures(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``orderid, order_price, order_count`` over the given (already valid) lines."""
    return (
        priced_lines(lines, products)
        .groupBy("orderid")
        .agg(F.sum("line_price").alias("order_price"), F.count(F.lit(1)).alias("order_count"))
    )


def with_order_figures(orders: DataFrame, figures: DataFrame) -> DataFrame:
    """Left-join order figures onto orders; an order without lines gets 0 and 0."""
    zero = F.lit(0).cast("long")
    return (
        orders.join(figures, "orderid", "left")
        .withColumn("order_price", F.coalesce(F.col("order_price"), zero))
        .withColumn("order_count", F.coalesce(F.col("order_count"), zero))
    )


def order_totals(orders: DataFrame, orderlines: DataFrame, products: DataFrame) -> DataFrame:
    """The five order columns plus ``order_price`` (sum of quantity x current
    sale price) and ``order_count`` (number of lines, not units)."""
    once = distinct_orders(orders).select(*ORDER_COLUMNS)
    figures = order_figures(valid_lines(orderlines, once), products)
    return with_order_figures(once, figures).select(*ORDER_COLUMNS, "order_price", "order_count")


def cart_counts(customers: DataFrame, cartlines: DataFrame, products: DataFrame) -> DataFrame:
    """``customerid, cart_count``: distinct cart lines with positive quantity of known products."""
    lines = (
        cartlines.filter(F.col("quantity") > 0)
        .distinct()
        .join(products.select("productid"), "productid", "left_semi")
    )
    counts = lines.groupBy("customerid").agg(F.count(F.lit(1)).alias("cart_count"))
    return (
        customers.select("customerid")
        .distinct()
        .join(counts, "customerid", "left")
        .select("customerid", F.coalesce(F.col("cart_count"), F.lit(0).cast("long")).alias("cart_count"))
    )


def with_customer_rows(customers: DataFrame, figures: DataFrame) -> DataFrame:
    """The customers table with new figures, one row per ``customerid`` of ``figures``.

    Where differing rows share an id, the greatest (by its columns in table order) represents it."""
    added = [c for c in figures.columns if c != "customerid"]
    other = [c for c in customers.columns if c not in figures.columns]
    representative = customers.groupBy("customerid").agg(F.max(F.struct(*other)).alias("_row"))
    return figures.join(representative, "customerid").select("customerid", *[F.col(f"_row.{c}").alias(c) for c in other], *added)


def paid_by_customer(totals: DataFrame) -> DataFrame:
    """``customerid, total_paid`` over delivered orders of known-or-unknown customers."""
    return (
        totals.filter((F.col("order_status") == DELIVERED) & F.col("customerid").isNotNull())
        .groupBy("customerid")
        .agg(F.sum("order_price").alias("total_paid"))
    )


def customer_total_paid(
    customers: DataFrame, orders: DataFrame, orderlines: DataFrame, products: DataFrame
) -> DataFrame:
    """``customerid, total_paid``: sum of delivered order totals (exact status
    ``delivered``); the snapshot view, which ignores delivery history."""
    paid = paid_by_customer(order_totals(orders, orderlines, products))
    return (
        customers.select("customerid")
        .distinct()
        .join(paid, "customerid", "left")
        .select("customerid", F.coalesce(F.col("total_paid"), F.lit(0).cast("long")).alias("total_paid"))
    )


def purchases(orders: DataFrame, orderlines: DataFrame) -> DataFrame:
    """``customerid, productid, purchased_date``: earliest delivered purchase per pair."""
    delivered = distinct_orders(orders).filter(
        (F.col("order_status") == DELIVERED) & F.col("customerid").isNotNull()
    )
    return (
        positive_lines(by_order(orderlines))
        .join(delivered.select("orderid", "customerid", "order_date"), "orderid")
        .groupBy("customerid", "productid")
        .agg(F.min("order_date").alias("purchased_date"))
    )


def verified_feedback(feedback: DataFrame, orders: DataFrame, orderlines: DataFrame) -> DataFrame:
    """Distinct reviews backed by a delivered purchase, stamped with the earliest purchase date."""
    return (
        feedback.select(*FEEDBACK_COLUMNS)
        .distinct()
        .join(purchases(orders, orderlines), ["customerid", "productid"])
        .select(*FEEDBACK_COLUMNS, "purchased_date")
    )


def rejected_feedback(feedback: DataFrame, orders: DataFrame, orderlines: DataFrame) -> DataFrame:
    """Distinct reviews without a delivered purchase of their product by their customer."""
    return (
        feedback.select(*FEEDBACK_COLUMNS)
        .distinct()
        .join(purchases(orders, orderlines), ["customerid", "productid"], "left_anti")
    )
