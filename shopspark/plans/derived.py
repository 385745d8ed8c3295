"""Jobs that derive the shop's stored figures from one snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopspark.operators import derive
from shopspark.sources import store
from shopspark.sources.tables import load_shop


def product_prices(spark: SparkSession, root: str) -> DataFrame:
    """Sale price of every product by the shop's integer rule."""
    return derive.product_prices(load_shop(spark, root).products)


def product_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and remaining stock of every product."""
    shop = load_shop(spark, root)
    return derive.product_inventory(shop.products, shop.orderlines, shop.orders)


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each order's total price and line count at current sale prices."""
    shop = load_shop(spark, root)
    return derive.order_totals(shop.orders, shop.orderlines, shop.products)


def cart_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of cart lines per customer."""
    shop = load_shop(spark, root)
    return derive.cart_counts(shop.customers, shop.cartlines, shop.products)


def customer_total_paid(spark: SparkSession, root: str) -> DataFrame:
    """Sum of delivered order totals per customer."""
    shop = load_shop(spark, root)
    return derive.customer_total_paid(shop.customers, shop.orders, shop.orderlines, shop.products)


def verified_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Reviews backed by a delivered purchase, stamped with the purchase date."""
    shop = load_shop(spark, root)
    return derive.verified_feedback(shop.feedback, shop.orders, shop.orderlines)


def rejected_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Reviews dropped for lacking a delivered purchase."""
    shop = load_shop(spark, root)
    return derive.rejected_feedback(shop.feedback, shop.orders, shop.orderlines)


def product_catalog_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the priced catalogue (price, units sold, stock) as a new version and read it back."""
    shop = load_shop(spark, root)
    out = out or store.work_root(spark, "catalog")
    table = derive.catalog(shop.products, shop.orderlines, shop.orders)
    version = store.publish(spark, out, {"products": table})
    return store.read_published(spark, out, "products", version)


# Reference SQL (DuckDB dialect) stating what each job returns, over views
# named after the shop tables.  ``//`` is integer division there.

VALID_LINES_SQL = """
SELECT DISTINCT l.orderid, l.productid, l.quantity
FROM orderlines l
WHERE l.quantity > 0 AND l.orderid IN (SELECT orderid FROM shop_orders)
"""

PRODUCT_PRICES_SQL = """
SELECT productid, CAST((original_price // 100) * (100 - discount) AS BIGINT) AS product_price
FROM products
"""

PRODUCT_INVENTORY_SQL = f"""
WITH v AS ({VALID_LINES_SQL}),
s AS (SELECT productid, SUM(quantity) AS total_sale FROM v GROUP BY productid)
SELECT p.productid,
       CAST(COALESCE(s.total_sale, 0) AS BIGINT) AS total_sale,
       CAST(p.opening_stock - COALESCE(s.total_sale, 0) AS BIGINT) AS stock
FROM products p LEFT JOIN s USING (productid)
"""

ORDER_TOTALS_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
v AS ({VALID_LINES_SQL}),
f AS (SELECT v.orderid,
             SUM(CAST(v.quantity AS BIGINT) * ((p.original_price // 100) * (100 - p.discount))) AS order_price,
             COUNT(*) AS order_count
      FROM v JOIN products p USING (productid) GROUP BY v.orderid)
SELECT o.orderid, o.customerid, o.order_date, o.order_status, o.payment_method,
       CAST(COALESCE(f.order_price, 0) AS BIGINT) AS order_price,
       CAST(COALESCE(f.order_count, 0) AS BIGINT) AS order_count
FROM o LEFT JOIN f USING (orderid)
"""

CART_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM cartlines
           WHERE quantity > 0 AND productid IN (SELECT productid FROM products))
SELECT k.customerid, CAST(COUNT(c.customerid) AS BIGINT) AS cart_count
FROM (SELECT DISTINCT customerid FROM customers) k LEFT JOIN c USING (customerid)
GROUP BY k.customerid
"""

CUSTOMER_TOTAL_PAID_SQL = f"""
WITH t AS ({ORDER_TOTALS_SQL})
SELECT k.customerid,
       CAST(COALESCE(SUM(t.order_price) FILTER (WHERE t.order_status = 'delivered'), 0) AS BIGINT) AS total_paid
FROM (SELECT DISTINCT customerid FROM customers) k LEFT JOIN t USING (customerid)
GROUP BY k.customerid
"""

PURCHASES_SQL = """
SELECT o.customerid, l.productid, MIN(o.order_date) AS purchased_date
FROM (SELECT DISTINCT * FROM orderlines WHERE quantity > 0) l
JOIN (SELECT DISTINCT * FROM shop_orders) o USING (orderid)
WHERE o.order_status = 'delivered' AND o.customerid IS NOT NULL
GROUP BY o.customerid, l.productid
"""

VERIFIED_FEEDBACK_SQL = f"""
SELECT f.*, p.purchased_date
FROM (SELECT DISTINCT * FROM feedback) f
JOIN ({PURCHASES_SQL}) p USING (customerid, productid)
"""

REJECTED_FEEDBACK_SQL = f"""
SELECT f.*
FROM (SELECT DISTINCT * FROM feedback) f
ANTI JOIN ({PURCHASES_SQL}) p USING (customerid, productid)
"""

PRODUCT_CATALOG_SNAPSHOT_SQL = f"""
SELECT p.*, CAST((p.original_price // 100) * (100 - p.discount) AS BIGINT) AS product_price,
       i.total_sale, i.stock
FROM products p JOIN ({PRODUCT_INVENTORY_SQL}) i USING (productid)
"""
