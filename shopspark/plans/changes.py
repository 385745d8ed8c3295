"""Jobs that apply change feeds to snapshots and maintain figures from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.operators import changes, derive
from shopspark.sources import store
from shopspark.sources.tables import load_feed, load_shop


def update_where(
    spark: SparkSession, root: str, manufacturer: str = "Kestrel", out: str | None = None
) -> DataFrame:
    """Raise the discount by 5 and cut the list price by the old discount x 1000
    for one manufacturer's products; publish the update records."""
    products = load_shop(spark, root).products
    condition = F.col("manufacturer") == F.lit(manufacturer)
    assignments = {
        "discount": F.col("discount") + 5,
        "original_price": F.col("original_price") - F.col("discount").cast("long") * 1000,
    }
    records = changes.update_change_records(products, condition, assignments)
    out = out or store.work_root(spark, "update_where")
    store.publish(spark, out, {"product_updates": records})
    return changes.update_where(products, condition, assignments).select(
        "productid", "discount", "original_price", "changed"
    )


def delete_where(spark: SparkSession, root: str, max_quantity: int = 1, out: str | None = None) -> DataFrame:
    """Delete order lines with ``quantity < max_quantity``; publish the delete records."""
    lines = load_shop(spark, root).orderlines
    kept, records = changes.delete_where(lines, F.col("quantity") < F.lit(max_quantity))
    out = out or store.work_root(spark, "delete_where")
    store.publish(spark, out, {"line_deletes": records})
    return kept


def advance_order_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Walk orders through the shop's three bulk status moves; publish one record per move."""
    orders = load_shop(spark, root).orders
    final, records = changes.advance_order_status(orders)
    out = out or store.work_root(spark, "advance_order_status")
    store.publish(spark, out, {"status_moves": records})
    return final


def apply_line_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The order-line snapshot after the line feed, published as a new version."""
    shop = load_shop(spark, root)
    new_lines = changes.apply_line_changes(shop.orderlines, load_feed(spark, root, "line_changes"))
    out = out or store.work_root(spark, "orderlines")
    version = store.publish(spark, out, {"orderlines": new_lines})
    return store.read_published(spark, out, "orderlines", version)


def reprice_products(spark: SparkSession, root: str) -> DataFrame:
    """Old and new sale price of products whose discount or list price changed."""
    shop = load_shop(spark, root)
    return changes.reprice_products(shop.products, load_feed(spark, root, "product_changes"))


def apply_inventory_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Units sold and stock moved by the line feed; publishes the updated products."""
    shop = load_shop(spark, root)
    moved = changes.apply_inventory_changes(
        shop.products, shop.orderlines, shop.orders, load_feed(spark, root, "line_changes")
    )
    out = out or store.work_root(spark, "inventory")
    version = store.publish(spark, out, {"products": shop.products.join(moved, "productid")})
    return store.read_published(spark, out, "products", version).select("productid", "total_sale", "stock")


def apply_order_total_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Order totals and line counts moved by the line feed; publishes the updated orders."""
    shop = load_shop(spark, root)
    moved = changes.apply_order_total_changes(
        shop.orders, shop.orderlines, shop.products, load_feed(spark, root, "line_changes")
    )
    out = out or store.work_root(spark, "order_totals")
    orders = derive.distinct_orders(shop.orders).select(*derive.ORDER_COLUMNS).join(moved, "orderid")
    version = store.publish(spark, out, {"orders": orders})
    return store.read_published(spark, out, "orders", version).select("orderid", "order_price", "order_count")


def apply_cart_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cart line counts moved by the cart feed; publishes the customers with their new counts."""
    shop = load_shop(spark, root)
    moved = changes.apply_cart_changes(
        shop.customers, shop.cartlines, shop.products, load_feed(spark, root, "cart_changes")
    )
    out = out or store.work_root(spark, "cart_counts")
    version = store.publish(spark, out, {"customers": derive.with_customer_rows(shop.customers, moved)})
    return store.read_published(spark, out, "customers", version).select("customerid", "cart_count")


def apply_delivery_credits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Credits per customer for every move into delivered; publishes the customers with their credited total_paid."""
    shop = load_shop(spark, root)
    credits = changes.apply_delivery_credits(
        load_feed(spark, root, "order_changes"), shop.orders, shop.orderlines, shop.products
    )
    paid = derive.customer_total_paid(shop.customers, shop.orders, shop.orderlines, shop.products)
    out = out or store.work_root(spark, "delivery_credits")
    version = store.publish(
        spark,
        out,
        {
            "credits": credits,
            "customers": lambda w: derive.with_customer_rows(shop.customers, changes.credit_total_paid(paid, w["credits"])),
        },
    )
    return store.read_published(spark, out, "credits", version)


def snapshot_diff_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change records derived by diffing the line snapshot before and after the line feed."""
    shop = load_shop(spark, root)
    return changes.snapshot_diff_changes(shop.orderlines, load_feed(spark, root, "line_changes"))


def reconcile_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Products whose incremental units sold disagree with a full recomputation."""
    shop = load_shop(spark, root)
    return changes.reconcile_inventory(shop.products, shop.orderlines, shop.orders, load_feed(spark, root, "line_changes"))


def reconcile_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose incremental totals disagree with a full recomputation."""
    shop = load_shop(spark, root)
    return changes.reconcile_order_totals(shop.orders, shop.orderlines, shop.products, load_feed(spark, root, "line_changes"))


def order_feed_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current orders after the order feed; publishes them with the delivery-credited total_paid."""
    shop = load_shop(spark, root)
    feed = load_feed(spark, root, "order_changes")
    merged = changes.order_feed_merge(shop.orders, feed)
    credits = changes.apply_delivery_credits(feed, shop.orders, shop.orderlines, shop.products)
    paid = derive.customer_total_paid(shop.customers, shop.orders, shop.orderlines, shop.products)
    out = out or store.work_root(spark, "orders")
    version = store.publish(
        spark, out, {"orders": merged, "total_paid": changes.credit_total_paid(paid, credits)}
    )
    return store.read_published(spark, out, "orders", version)


def catalog_merge_reprice(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merged catalogue with recomputed sale prices; publishes it with its price change records."""
    shop = load_shop(spark, root)
    feed = load_feed(spark, root, "product_changes")
    merged = changes.catalog_merge_reprice(shop.products, feed)
    out = out or store.work_root(spark, "catalog")
    version = store.publish(
        spark, out, {"products": merged, "price_changes": changes.price_change_records(shop.products, feed)}
    )
    return store.read_published(spark, out, "products", version)


def cart_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cart snapshot after the cart feed; publishes it with the updated cart counts."""
    shop = load_shop(spark, root)
    feed = load_feed(spark, root, "cart_changes")
    merged = changes.cart_merge(shop.cartlines, feed)
    counts = changes.apply_cart_changes(shop.customers, shop.cartlines, shop.products, feed)
    out = out or store.work_root(spark, "carts")
    version = store.publish(spark, out, {"cartlines": merged, "cart_counts": counts})
    return store.read_published(spark, out, "cartlines", version)


# Reference SQL (DuckDB dialect).

_PRICE = "((p.original_price // 100) * (100 - p.discount))"


def _touch_sql(feed: str, table: str, k1: str, k2: str, cols: str) -> str:
    return f"""
WITH c AS (SELECT DISTINCT * FROM {feed}),
t AS (SELECT old.{k1} AS {k1}, old.{k2} AS {k2}, seq, change_id, 0 AS from_new, new AS image FROM c WHERE old IS NOT NULL
      UNION ALL
      SELECT new.{k1}, new.{k2}, seq, change_id, 1, new FROM c WHERE new IS NOT NULL),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {k1}, {k2}
                      ORDER BY seq DESC, change_id DESC, from_new DESC) AS rn FROM t) x WHERE rn = 1)
SELECT s.* FROM (SELECT DISTINCT {cols} FROM {table}) s
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.{k1} = s.{k1} AND d.{k2} = s.{k2})
UNION ALL
SELECT image.{k1}, image.{k2}, image.quantity FROM d WHERE from_new = 1
"""


APPLY_LINE_CHANGES_SQL = _touch_sql("line_changes", "orderlines", "orderid", "productid", "orderid, productid, quantity")
CART_MERGE_SQL = _touch_sql("cart_changes", "cartlines", "customerid", "productid", "customerid, productid, quantity")


def _latest_sql(feed: str, key: str) -> str:
    return f"""
SELECT * FROM (SELECT COALESCE(new.{key}, old.{key}) AS {key}, new AS image,
                      row_number() OVER (PARTITION BY COALESCE(new.{key}, old.{key})
                                         ORDER BY seq DESC, change_id DESC) AS rn
               FROM (SELECT DISTINCT * FROM {feed}) c) x
WHERE rn = 1
"""


_CATALOG_MERGE_SQL = f"""
WITH d AS ({_latest_sql('product_changes', 'productid')})
SELECT productid, categoryid, product_name, discount, original_price, import_price, manufacturer FROM products
WHERE productid NOT IN (SELECT productid FROM d WHERE productid IS NOT NULL)
UNION ALL
SELECT image.productid, image.categoryid, image.product_name, image.discount, image.original_price,
       image.import_price, image.manufacturer FROM d WHERE image IS NOT NULL
"""

CATALOG_MERGE_REPRICE_SQL = f"""
SELECT m.*, CAST((original_price // 100) * (100 - discount) AS BIGINT) AS product_price
FROM ({_CATALOG_MERGE_SQL}) m
"""

REPRICE_PRODUCTS_SQL = f"""
SELECT p.productid, CAST({_PRICE} AS BIGINT) AS old_price,
       CAST((m.original_price // 100) * (100 - m.discount) AS BIGINT) AS new_price
FROM products p JOIN ({_CATALOG_MERGE_SQL}) m USING (productid)
WHERE p.discount IS DISTINCT FROM m.discount OR p.original_price IS DISTINCT FROM m.original_price
"""

ORDER_FEED_MERGE_SQL = f"""
WITH d AS ({_latest_sql('order_changes', 'orderid')})
SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
WHERE orderid NOT IN (SELECT orderid FROM d WHERE orderid IS NOT NULL)
UNION ALL
SELECT image.orderid, image.customerid, image.order_date, image.order_status, image.payment_method
FROM d WHERE image IS NOT NULL
"""

_SIGNED_LINES_SQL = """
SELECT -1 AS sign, old.orderid AS orderid, old.productid AS productid, old.quantity AS quantity
FROM (SELECT DISTINCT * FROM line_changes) WHERE old IS NOT NULL
UNION ALL
SELECT 1, new.orderid, new.productid, new.quantity FROM (SELECT DISTINCT * FROM line_changes) WHERE new IS NOT NULL
"""

_UNITS_SQL = """
SELECT productid, SUM(quantity) AS q FROM (SELECT DISTINCT * FROM orderlines)
WHERE quantity > 0 AND orderid IN (SELECT orderid FROM shop_orders) GROUP BY productid
"""

APPLY_INVENTORY_CHANGES_SQL = f"""
WITH d AS (SELECT productid, SUM(sign * quantity) AS q FROM ({_SIGNED_LINES_SQL}) s
           WHERE quantity > 0 AND orderid IN (SELECT orderid FROM shop_orders) GROUP BY productid),
b AS ({_UNITS_SQL})
SELECT p.productid, CAST(COALESCE(b.q, 0) + COALESCE(d.q, 0) AS BIGINT) AS total_sale,
       CAST(p.opening_stock - COALESCE(b.q, 0) - COALESCE(d.q, 0) AS BIGINT) AS stock
FROM products p LEFT JOIN b USING (productid) LEFT JOIN d USING (productid)
"""

_ORDER_FIGURES_SQL = """
SELECT v.orderid, SUM(CAST(v.quantity AS BIGINT) * ((p.original_price // 100) * (100 - p.discount))) AS price,
       COUNT(*) AS cnt
FROM (SELECT DISTINCT * FROM {lines}) v JOIN products p USING (productid)
WHERE v.quantity > 0 AND v.orderid IN (SELECT orderid FROM shop_orders)
GROUP BY v.orderid
"""

APPLY_ORDER_TOTAL_CHANGES_SQL = f"""
WITH d AS (SELECT s.orderid, SUM(s.sign * s.quantity * {_PRICE}) AS price, SUM(s.sign) AS cnt
           FROM ({_SIGNED_LINES_SQL}) s JOIN products p USING (productid)
           WHERE s.quantity > 0 GROUP BY s.orderid),
b AS ({_ORDER_FIGURES_SQL.format(lines='orderlines')})
SELECT o.orderid, CAST(COALESCE(b.price, 0) + COALESCE(d.price, 0) AS BIGINT) AS order_price,
       CAST(COALESCE(b.cnt, 0) + COALESCE(d.cnt, 0) AS BIGINT) AS order_count
FROM (SELECT DISTINCT orderid FROM shop_orders) o LEFT JOIN b USING (orderid) LEFT JOIN d USING (orderid)
"""

APPLY_CART_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM cart_changes),
s AS (SELECT -1 AS sign, old.customerid AS customerid, old.productid AS productid, old.quantity AS quantity
      FROM c WHERE old IS NOT NULL
      UNION ALL SELECT 1, new.customerid, new.productid, new.quantity FROM c WHERE new IS NOT NULL),
d AS (SELECT customerid, SUM(sign) AS n FROM s
      WHERE quantity > 0 AND productid IN (SELECT productid FROM products) GROUP BY customerid),
b AS (SELECT customerid, COUNT(*) AS n FROM (SELECT DISTINCT * FROM cartlines) x
      WHERE quantity > 0 AND productid IN (SELECT productid FROM products) GROUP BY customerid)
SELECT k.customerid, CAST(COALESCE(b.n, 0) + COALESCE(d.n, 0) AS BIGINT) AS cart_count
FROM (SELECT DISTINCT customerid FROM customers) k LEFT JOIN b USING (customerid) LEFT JOIN d USING (customerid)
"""

_TOTALS_SQL = f"""
SELECT o.orderid, CAST(COALESCE(f.price, 0) AS BIGINT) AS order_price
FROM (SELECT DISTINCT orderid FROM shop_orders) o
LEFT JOIN ({_ORDER_FIGURES_SQL.format(lines='orderlines')}) f USING (orderid)
"""

_CREDITS_SQL = f"""
SELECT c.change_id, c.ts, c.old.customerid AS customerid, COALESCE(t.order_price, 0) AS order_price
FROM (SELECT DISTINCT * FROM order_changes) c LEFT JOIN ({_TOTALS_SQL}) t ON t.orderid = c.old.orderid
WHERE c.op = 'U' AND c.old IS NOT NULL AND c.new IS NOT NULL
  AND c.new.order_status = 'delivered' AND c.old.order_status IS DISTINCT FROM 'delivered'
"""

APPLY_DELIVERY_CREDITS_SQL = f"""
SELECT customerid, CAST(SUM(order_price) AS BIGINT) AS credited, CAST(COUNT(*) AS BIGINT) AS moves
FROM ({_CREDITS_SQL}) x WHERE customerid IS NOT NULL GROUP BY customerid
"""

UPDATE_WHERE_SQL = """
SELECT productid,
       CASE WHEN manufacturer = 'Kestrel' THEN discount + 5 ELSE discount END AS discount,
       CASE WHEN manufacturer = 'Kestrel' THEN original_price - discount * 1000 ELSE original_price END
         AS original_price,
       COALESCE(manufacturer = 'Kestrel', false) AS changed
FROM products
"""

DELETE_WHERE_SQL = "SELECT * FROM orderlines WHERE NOT COALESCE(quantity < 1, false)"

ADVANCE_ORDER_STATUS_SQL = """
SELECT orderid, customerid, order_date,
       CASE WHEN order_status IN ('new order', 'order placed', 'in transit') THEN 'delivered'
            ELSE order_status END AS order_status,
       payment_method
FROM shop_orders
"""

_AFTER_LINES_SQL = APPLY_LINE_CHANGES_SQL

SNAPSHOT_DIFF_CHANGES_SQL = f"""
WITH b AS (SELECT orderid, productid, list_sort(list(COALESCE(CAST(quantity AS INT), 1048576))) AS r,
                  SUM(quantity) AS q
           FROM (SELECT DISTINCT orderid, productid, quantity FROM orderlines) x GROUP BY orderid, productid),
a AS (SELECT orderid, productid, list_sort(list(COALESCE(CAST(quantity AS INT), 1048576))) AS r,
             SUM(quantity) AS q
      FROM ({_AFTER_LINES_SQL}) y GROUP BY orderid, productid)
SELECT COALESCE(b.orderid, a.orderid) AS orderid, COALESCE(b.productid, a.productid) AS productid,
       CASE WHEN b.r IS NULL THEN 'I' WHEN a.r IS NULL THEN 'D' ELSE 'U' END AS op,
       CAST(b.q AS BIGINT) AS old_quantity, CAST(a.q AS BIGINT) AS new_quantity
FROM b FULL OUTER JOIN a ON a.orderid = b.orderid AND a.productid = b.productid
WHERE b.r IS DISTINCT FROM a.r
"""

RECONCILE_INVENTORY_SQL = f"""
WITH i AS ({APPLY_INVENTORY_CHANGES_SQL}),
n AS ({_AFTER_LINES_SQL}),
r AS (SELECT p.productid, CAST(COALESCE(s.q, 0) AS BIGINT) AS total_sale
      FROM products p LEFT JOIN (SELECT productid, SUM(quantity) AS q FROM (SELECT DISTINCT * FROM n) z
                                 WHERE quantity > 0 AND orderid IN (SELECT orderid FROM shop_orders)
                                 GROUP BY productid) s USING (productid))
SELECT i.productid, i.total_sale AS incremental_total_sale, r.total_sale AS recomputed_total_sale
FROM i JOIN r USING (productid) WHERE i.total_sale <> r.total_sale
"""

RECONCILE_ORDER_TOTALS_SQL = f"""
WITH i AS ({APPLY_ORDER_TOTAL_CHANGES_SQL}),
n AS ({_AFTER_LINES_SQL}),
f AS ({_ORDER_FIGURES_SQL.format(lines='n')}),
r AS (SELECT o.orderid, CAST(COALESCE(f.price, 0) AS BIGINT) AS price, CAST(COALESCE(f.cnt, 0) AS BIGINT) AS cnt
      FROM (SELECT DISTINCT orderid FROM shop_orders) o LEFT JOIN f USING (orderid))
SELECT i.orderid, i.order_price AS incremental_price, r.price AS recomputed_price,
       i.order_count AS incremental_count, r.cnt AS recomputed_count
FROM i JOIN r USING (orderid)
WHERE i.order_price <> r.price OR i.order_count <> r.cnt
"""
