"""Analytics jobs: stock risk, account lines, category and monthly summaries,
ratings and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopspark.operators import summaries
from shopspark.sources.tables import load_shop


def oversold_products(spark: SparkSession, root: str) -> DataFrame:
    """Products sold beyond their opening stock."""
    return summaries.oversold_products(load_shop(spark, root))


def cart_stock_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """Products whose units in carts exceed the stock left."""
    return summaries.cart_stock_shortfall(load_shop(spark, root))


def customer_account_summary(spark: SparkSession, root: str) -> DataFrame:
    """One account line per customer."""
    return summaries.customer_account_summary(load_shop(spark, root))


def category_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Products, units sold and delivered revenue per category."""
    return summaries.category_sales_summary(load_shop(spark, root))


def monthly_order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders and their value per month and status."""
    return summaries.monthly_order_status_counts(load_shop(spark, root))


def largest_order_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Each month's largest orders, ties kept."""
    return summaries.largest_order_per_month(load_shop(spark, root))


def cheapest_per_manufacturer(spark: SparkSession, root: str) -> DataFrame:
    """Each manufacturer's cheapest products, ties kept."""
    return summaries.cheapest_per_manufacturer(load_shop(spark, root))


def product_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Verified review count, mean stars and five-star count per product."""
    return summaries.product_rating_summary(load_shop(spark, root))


def review_verification_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of submitted reviews backed by a delivered purchase, per category."""
    return summaries.review_verification_by_category(load_shop(spark, root))


def approx_distinct_buyers_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per product."""
    return summaries.approx_distinct_buyers_per_product(load_shop(spark, root))


def approx_order_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, p90 and p99 order total per month."""
    return summaries.approx_order_price_quantiles(load_shop(spark, root))


# Reference SQL (DuckDB dialect).

_CATALOG_SQL = """
WITH v AS (SELECT DISTINCT * FROM orderlines
           WHERE quantity > 0 AND orderid IN (SELECT orderid FROM shop_orders)),
s AS (SELECT productid, SUM(quantity) AS total_sale FROM v GROUP BY productid)
SELECT p.*, CAST((p.original_price // 100) * (100 - p.discount) AS BIGINT) AS product_price,
       CAST(COALESCE(s.total_sale, 0) AS BIGINT) AS total_sale,
       CAST(p.opening_stock - COALESCE(s.total_sale, 0) AS BIGINT) AS stock
FROM products p LEFT JOIN s USING (productid)
"""

_ORDER_TOTALS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
v AS (SELECT DISTINCT * FROM orderlines WHERE quantity > 0 AND orderid IN (SELECT orderid FROM o)),
f AS (SELECT v.orderid,
             SUM(CAST(v.quantity AS BIGINT) * ((p.original_price // 100) * (100 - p.discount))) AS order_price,
             COUNT(*) AS order_count
      FROM v JOIN products p USING (productid) GROUP BY v.orderid)
SELECT o.*, CAST(COALESCE(f.order_price, 0) AS BIGINT) AS order_price,
       CAST(COALESCE(f.order_count, 0) AS BIGINT) AS order_count
FROM o LEFT JOIN f USING (orderid)
"""

_PURCHASES_SQL = """
SELECT o.customerid, l.productid, MIN(o.order_date) AS purchased_date
FROM (SELECT DISTINCT * FROM orderlines WHERE quantity > 0) l
JOIN (SELECT DISTINCT * FROM shop_orders) o USING (orderid)
WHERE o.order_status = 'delivered' AND o.customerid IS NOT NULL
GROUP BY o.customerid, l.productid
"""

OVERSOLD_PRODUCTS_SQL = f"""
SELECT productid, product_name, opening_stock, total_sale, stock FROM ({_CATALOG_SQL}) c WHERE stock < 0
"""

CART_STOCK_SHORTFALL_SQL = f"""
WITH d AS (SELECT productid, SUM(quantity) AS demand FROM (SELECT DISTINCT * FROM cartlines) x
           WHERE quantity > 0 GROUP BY productid),
c AS ({_CATALOG_SQL})
SELECT c.productid, CAST(COALESCE(d.demand, 0) AS BIGINT) AS demand, c.stock,
       CAST(COALESCE(d.demand, 0) - c.stock AS BIGINT) AS shortfall
FROM c LEFT JOIN d USING (productid)
WHERE c.stock IS NOT NULL AND COALESCE(d.demand, 0) > c.stock
"""

CUSTOMER_ACCOUNT_SUMMARY_SQL = f"""
WITH t AS ({_ORDER_TOTALS_SQL}),
a AS (SELECT customerid, COUNT(*) AS orders,
             COUNT(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
             SUM(order_price) FILTER (WHERE order_status = 'delivered') AS total_paid,
             MAX(order_date) AS last_order_date
      FROM t WHERE customerid IS NOT NULL GROUP BY customerid),
c AS (SELECT customerid, COUNT(*) AS n FROM (SELECT DISTINCT * FROM cartlines) x
      WHERE quantity > 0 AND productid IN (SELECT productid FROM products) GROUP BY customerid)
SELECT k.customerid, CAST(COALESCE(a.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(a.delivered_orders, 0) AS BIGINT) AS delivered_orders,
       CAST(COALESCE(a.total_paid, 0) AS BIGINT) AS total_paid,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS cart_count, a.last_order_date
FROM (SELECT DISTINCT customerid FROM customers) k LEFT JOIN a USING (customerid) LEFT JOIN c USING (customerid)
"""

CATEGORY_SALES_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
v AS (SELECT DISTINCT * FROM orderlines WHERE quantity > 0 AND orderid IN (SELECT orderid FROM o)),
u AS (SELECT productid, SUM(quantity) AS units FROM v GROUP BY productid),
r AS (SELECT productid, SUM(quantity) AS dq FROM v
      WHERE orderid IN (SELECT orderid FROM o WHERE order_status = 'delivered') GROUP BY productid),
p AS (SELECT p.categoryid, COUNT(*) AS products, SUM(COALESCE(u.units, 0)) AS units_sold,
             SUM(COALESCE(r.dq, 0) * ((p.original_price // 100) * (100 - p.discount))) AS rev
      FROM products p LEFT JOIN u USING (productid) LEFT JOIN r USING (productid) GROUP BY p.categoryid)
SELECT c.categoryid, c.category_name, CAST(COALESCE(p.products, 0) AS BIGINT) AS products,
       CAST(COALESCE(p.units_sold, 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(p.rev, 0) AS BIGINT) AS delivered_revenue
FROM categories c LEFT JOIN p USING (categoryid)
"""

MONTHLY_ORDER_STATUS_COUNTS_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, order_status,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(order_price) AS BIGINT) AS value
FROM ({_ORDER_TOTALS_SQL}) t GROUP BY ALL
"""

LARGEST_ORDER_PER_MONTH_SQL = f"""
WITH t AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, * FROM ({_ORDER_TOTALS_SQL}) x)
SELECT month, orderid, customerid, order_price FROM t
WHERE (month, order_price) IN (SELECT (month, MAX(order_price)) FROM t GROUP BY month)
"""

CHEAPEST_PER_MANUFACTURER_SQL = """
WITH p AS (SELECT manufacturer, productid, product_name,
                  CAST((original_price // 100) * (100 - discount) AS BIGINT) AS product_price
           FROM products WHERE manufacturer IS NOT NULL)
SELECT * FROM p WHERE (manufacturer, product_price) IN
  (SELECT (manufacturer, MIN(product_price)) FROM p GROUP BY manufacturer)
"""

PRODUCT_RATING_SUMMARY_SQL = f"""
SELECT f.productid, CAST(COUNT(*) AS BIGINT) AS reviews, AVG(f.rate) AS avg_rate,
       CAST(COUNT(*) FILTER (WHERE f.rate = 5) AS BIGINT) AS five_star
FROM (SELECT DISTINCT * FROM feedback) f JOIN ({_PURCHASES_SQL}) p USING (customerid, productid)
WHERE f.rate BETWEEN 1 AND 5 GROUP BY f.productid
"""

REVIEW_VERIFICATION_BY_CATEGORY_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM feedback),
k AS (SELECT f.*, p.purchased_date IS NOT NULL AS kept FROM f LEFT JOIN ({_PURCHASES_SQL}) p
      USING (customerid, productid))
SELECT pr.categoryid, CAST(COUNT(*) AS BIGINT) AS submitted,
       CAST(COUNT(*) FILTER (WHERE kept) AS BIGINT) AS verified,
       COUNT(*) FILTER (WHERE kept) / COUNT(*) AS share
FROM k JOIN products pr USING (productid)
WHERE pr.categoryid IN (SELECT categoryid FROM categories)
GROUP BY pr.categoryid
"""
