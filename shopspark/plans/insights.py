"""Sales and service report jobs over a shop folder, each with its reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopspark.operators import insights, recommendations
from shopspark.plans.derived import ORDER_TOTALS_SQL
from shopspark.sources.tables import load_feed, load_shop, load_table


def stock_reservation_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each product's remaining stock the carts would claim."""
    return insights.stock_reservations(load_shop(spark, root))


def customer_review_history(spark: SparkSession, root: str) -> DataFrame:
    """Every submitted review with the delivered order that verifies it."""
    return insights.review_history(load_shop(spark, root))


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Orders moving between each pair of statuses per day."""
    return insights.status_transitions(load_feed(spark, root, "order_changes"))


def delivered_units_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Units of each product delivered per day."""
    return insights.delivered_units(load_table(spark, root, "dated_lines"))


def price_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Units sold in the 30 days before and after every price change."""
    return insights.price_change_impact(load_feed(spark, root, "product_changes"), load_table(spark, root, "dated_lines"))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products bought in the same order, with their lift."""
    return insights.bought_together(load_shop(spark, root))


def monthly_category_margin(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost and margin of delivered goods per month and category."""
    return insights.category_margins(load_shop(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers won in each month who order again in later months."""
    return insights.customer_retention(load_shop(spark, root))


def backorder_list(spark: SparkSession, root: str) -> DataFrame:
    """Open order lines that wait for stock."""
    return insights.backorders(load_shop(spark, root))


def demand_forecast(spark: SparkSession, root: str, first_day: str = "2025-02-03") -> DataFrame:
    """Units of each product to have in stock for the next four weeks."""
    return insights.demand_forecast(load_table(spark, root, "dated_lines"), load_shop(spark, root).products, first_day)


def customer_recommendations(spark: SparkSession, root: str, before: str = "2024-07-01") -> DataFrame:
    """Ten products for every customer that they haven't bought yet."""
    return recommendations.recommend_products(load_shop(spark, root), before)


# Reference SQL (DuckDB dialect).

_LINES = "SELECT DISTINCT * FROM orderlines WHERE quantity > 0 AND orderid IN (SELECT orderid FROM shop_orders)"
_DAY = "CAST(ts AT TIME ZONE 'UTC' AS DATE)"

STOCK_RESERVATION_REPORT_SQL = f"""
WITH s AS (SELECT productid, SUM(quantity) AS n FROM ({_LINES}) GROUP BY productid),
c AS (SELECT productid, SUM(quantity) AS n FROM (SELECT DISTINCT * FROM cartlines WHERE quantity > 0) GROUP BY productid),
t AS (SELECT p.productid, product_name, COALESCE(c.n, 0) AS cart_units, COALESCE(s.n, 0) AS total_sale,
             opening_stock - COALESCE(s.n, 0) AS stock
      FROM products p LEFT JOIN s USING (productid) LEFT JOIN c USING (productid))
SELECT productid, product_name, CAST(cart_units AS BIGINT) AS cart_units, CAST(total_sale AS BIGINT) AS total_sale,
       CAST(stock AS BIGINT) AS stock, CAST(stock - cart_units AS BIGINT) AS stock_after_carts,
       CASE WHEN stock > 0 THEN CAST(cart_units AS DOUBLE) / stock END AS claimed_share
FROM t
"""

CUSTOMER_REVIEW_HISTORY_SQL = """
WITH b AS (SELECT o.customerid, l.productid, o.orderid, o.order_date,
                  ROW_NUMBER() OVER (PARTITION BY o.customerid, l.productid ORDER BY o.order_date, o.orderid) AS place
           FROM orderlines l JOIN shop_orders o USING (orderid)
           WHERE l.quantity > 0 AND o.order_status = 'delivered')
SELECT f.*, b.orderid IS NOT NULL AS verified, b.orderid, b.order_date AS purchased_date
FROM (SELECT DISTINCT * FROM feedback) f
LEFT JOIN b ON b.customerid = f.customerid AND b.productid = f.productid AND b.place = 1
"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
SELECT {_DAY} AS day, old.order_status AS from_status, new.order_status AS to_status, COUNT(DISTINCT old.orderid) AS orders
FROM order_changes
WHERE op = 'U' AND old IS NOT NULL AND new IS NOT NULL AND old.orderid IS NOT NULL
  AND old.order_status IS DISTINCT FROM new.order_status
GROUP BY ALL
"""

DELIVERED_UNITS_BY_DAY_SQL = """
SELECT delivery_date, productid, CAST(SUM(quantity) AS BIGINT) AS units, COUNT(DISTINCT orderid) AS orders
FROM (SELECT DISTINCT * FROM dated_lines)
WHERE delivery_date IS NOT NULL AND quantity > 0
GROUP BY delivery_date, productid
"""

PRICE_CHANGE_IMPACT_SQL = f"""
WITH c AS (SELECT DISTINCT change_id, new.productid AS productid, {_DAY} AS changed_on,
                  (old.original_price // 100) * (100 - old.discount) AS old_price,
                  (new.original_price // 100) * (100 - new.discount) AS new_price
           FROM product_changes WHERE op = 'U' AND old IS NOT NULL AND new IS NOT NULL),
s AS (SELECT DISTINCT * FROM dated_lines WHERE quantity > 0)
SELECT change_id, c.productid, changed_on, old_price, new_price,
       CAST(COALESCE(SUM(quantity) FILTER (order_date < changed_on), 0) AS BIGINT) AS units_before,
       CAST(COALESCE(SUM(quantity) FILTER (order_date > changed_on), 0) AS BIGINT) AS units_after
FROM c LEFT JOIN s ON s.productid = c.productid AND order_date BETWEEN changed_on - 30 AND changed_on + 30
WHERE old_price <> new_price
GROUP BY ALL
"""

BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT orderid, productid FROM ({_LINES}) WHERE productid IN (SELECT productid FROM products)),
n AS (SELECT productid, COUNT(*) AS n FROM b GROUP BY productid),
p AS (SELECT x.productid AS productid_a, y.productid AS productid_b, COUNT(*) AS orders
      FROM b x JOIN b y ON x.orderid = y.orderid AND x.productid < y.productid GROUP BY ALL)
SELECT productid_a, productid_b, orders,
       CAST(orders AS DOUBLE) * (SELECT COUNT(DISTINCT orderid) FROM b) / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM p JOIN n a ON a.productid = productid_a JOIN n c ON c.productid = productid_b
"""

MONTHLY_CATEGORY_MARGIN_SQL = f"""
WITH t AS (SELECT date_trunc('month', o.order_date)::DATE AS month, p.categoryid, l.quantity,
                  l.quantity * ((p.original_price // 100) * (100 - p.discount)) AS revenue, l.quantity * p.import_price AS cost
           FROM ({_LINES}) l JOIN (SELECT DISTINCT * FROM shop_orders) o USING (orderid) JOIN products p USING (productid)
           WHERE o.order_status = 'delivered')
SELECT month, categoryid, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(revenue) AS BIGINT) AS revenue,
       CAST(SUM(cost) AS BIGINT) AS cost, CAST(SUM(revenue) - SUM(cost) AS BIGINT) AS margin
FROM t GROUP BY month, categoryid
"""

CUSTOMER_RETENTION_SQL = f"""
WITH t AS (SELECT *, date_trunc('month', order_date)::DATE AS month FROM ({ORDER_TOTALS_SQL}) WHERE customerid IS NOT NULL),
c AS (SELECT customerid, MIN(month) AS cohort_month FROM t GROUP BY customerid),
n AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after, cohort_size,
       COUNT(DISTINCT customerid) AS customers, COUNT(DISTINCT customerid) / cohort_size::DOUBLE AS retained,
       CAST(SUM(order_price) AS BIGINT) AS value
FROM t JOIN c USING (customerid) JOIN n USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""

BACKORDER_LIST_SQL = f"""
WITH l AS (SELECT v.*, o.customerid, o.order_date, COALESCE(o.order_status IN ('new order', 'order placed'), FALSE) AS is_open
           FROM ({_LINES}) v JOIN (SELECT DISTINCT * FROM shop_orders) o USING (orderid)),
s AS (SELECT p.productid, GREATEST(opening_stock - COALESCE(SUM(quantity) FILTER (NOT is_open), 0), 0) AS free
      FROM products p LEFT JOIN l USING (productid) WHERE opening_stock IS NOT NULL GROUP BY p.productid, opening_stock),
r AS (SELECT l.*, free, SUM(quantity) OVER (PARTITION BY productid ORDER BY order_date, orderid, quantity ROWS UNBOUNDED PRECEDING) AS asked
      FROM l JOIN s USING (productid) WHERE is_open)
SELECT orderid, productid, quantity, customerid, order_date, CAST(LEAST(quantity, asked - free) AS BIGINT) AS short_units
FROM r WHERE asked > free
"""

# Compares every customer with every product, which the job avoids.
CUSTOMER_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT o.customerid, p.productid, p.categoryid
           FROM orderlines l JOIN shop_orders o ON o.orderid = l.orderid JOIN products p ON p.productid = l.productid
           WHERE l.quantity > 0 AND o.customerid IS NOT NULL AND o.order_date < DATE '2024-07-01'),
c AS (SELECT customerid, COUNT(*) AS n FROM b GROUP BY customerid),
t AS (SELECT customerid, categoryid, COUNT(*) AS n FROM b GROUP BY customerid, categoryid),
p AS (SELECT productid, categoryid, (SELECT COUNT(*) FROM b WHERE b.productid = products.productid) AS buyers FROM products),
s AS (SELECT c.customerid, p.productid, p.buyers * (1 + 0.5 * (COALESCE(t.n, 0) / c.n)) AS score
      FROM c CROSS JOIN p LEFT JOIN t ON t.customerid = c.customerid AND t.categoryid = p.categoryid
      WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.customerid = c.customerid AND b.productid = p.productid))
SELECT customerid, CAST(ROW_NUMBER() OVER (PARTITION BY customerid ORDER BY score DESC, productid) AS INTEGER) AS position, productid
FROM s QUALIFY position <= 10
"""
