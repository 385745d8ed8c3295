"""Jobs that keep records over time: priced sales, statements and refused deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.operators import history, lookups, quality
from shopspark.plans.derived import ORDER_TOTALS_SQL
from shopspark.plans.publishing import gate_write
from shopspark.plans.quality import CONSTRAINT_GATE_SQL, QUARANTINE_SPLIT_SQL
from shopspark.schema import TABLES
from shopspark.sources import store
from shopspark.sources.tables import load_feed, load_shop, load_table


def sales_history_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish every product version (``product_versions``) and all sales at the
    price of their day (``sales``); returns the sales."""
    out = out or store.work_root(spark, "sales_history")
    versions = history.product_versions(load_shop(spark, root).products, load_feed(spark, root, "product_changes"))
    lines = load_table(spark, root, "dated_lines")
    version = store.publish(
        spark, out, {"product_versions": versions, "sales": lambda w: history.priced_sales(lines, w["product_versions"])}
    )
    return store.read_published(spark, out, "sales", version)


def customer_statements(spark: SparkSession, root: str) -> DataFrame:
    """A statement of all orders and lines for every user."""
    return lookups.customer_statements(spark, load_shop(spark, root))


def gated_snapshot_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace published tables by a new delivery, except those that break a rule.

    The rows that pass every rule are published first, with the broken ``rules``
    by key.  The delivery then replaces each table without violations; readers
    of the others still find the earlier version.  Returns ``table_name,
    replaced, n_rows`` as a reader finds the tables afterwards."""
    shop = load_shop(spark, root)
    out = out or store.work_root(spark, "gated_load")
    tables: dict[str, store.TableSource] = {"rules": quality.quarantine_keys(shop)}
    for name, rows in shop.items():
        tables[name] = lambda w, name=name, rows=rows: quality.flag_rows(rows, name, w["rules"]).filter("part = 'kept'").select(*rows.columns)
    earlier = store.publish(spark, out, tables)
    gate_write(spark, root, out)
    found = []
    for name, _ in shop.items():
        version = store.latest_version(spark, out, name)
        readable = store.read_published(spark, out, name, version).agg(F.count("*").alias("n_rows"))
        found.append(readable.select(F.lit(name).alias("table_name"), F.lit(version != earlier).alias("replaced"), "n_rows"))
    return reduce(DataFrame.unionByName, found)


# Reference SQL (DuckDB dialect).

SALES_HISTORY_BUILD_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) *, CASE WHEN new IS NULL THEN old.productid ELSE new.productid END AS productid
           FROM product_changes),
s AS (SELECT DISTINCT * FROM dated_lines WHERE quantity > 0),
l AS (SELECT s.line_id, max((c.ts, c.seq, c.change_id)) AS latest
      FROM s JOIN c ON c.productid = s.productid AND epoch_us(c.ts) <= epoch_us(s.order_date::TIMESTAMP) GROUP BY s.line_id),
v AS (SELECT s.*, CASE WHEN l.line_id IS NULL THEN p.categoryid ELSE c.new.categoryid END AS categoryid,
             CASE WHEN l.line_id IS NULL THEN (p.original_price // 100) * (100 - p.discount)
                  ELSE (c.new.original_price // 100) * (100 - c.new.discount) END AS product_price
      FROM s LEFT JOIN l USING (line_id) LEFT JOIN c ON (c.ts, c.seq, c.change_id) = l.latest
      LEFT JOIN products p ON p.productid = s.productid)
SELECT line_id, orderid, productid, order_date, quantity, categoryid, CAST(product_price AS BIGINT) AS product_price,
       CAST(quantity * product_price AS BIGINT) AS amount
FROM v
"""

CUSTOMER_STATEMENTS_SQL = f"""
WITH u AS (SELECT DISTINCT username, customerid FROM customers WHERE username IS NOT NULL),
o AS (SELECT DISTINCT username, t.* FROM u JOIN ({ORDER_TOTALS_SQL}) t USING (customerid))
SELECT username, orderid, order_date, order_status, order_price, productid, product_name, quantity,
       CAST((original_price // 100) * (100 - discount) AS BIGINT) AS product_price,
       CAST(quantity * ((original_price // 100) * (100 - discount)) AS BIGINT) AS subtotal_price
FROM o JOIN (SELECT DISTINCT * FROM orderlines) USING (orderid) JOIN products USING (productid)
"""

GATED_SNAPSHOT_LOAD_SQL = f"""
WITH n AS ({" UNION ALL ".join(f"SELECT '{name}' AS table_name, COUNT(*) AS n FROM {name}" for name in TABLES)}),
q AS (SELECT table_name, SUM(n_rows) AS refused FROM ({QUARANTINE_SPLIT_SQL}) GROUP BY table_name)
SELECT table_name, g.passed AS replaced, CAST(n - COALESCE(refused, 0) AS BIGINT) AS n_rows
FROM n JOIN ({CONSTRAINT_GATE_SQL}) g USING (table_name) LEFT JOIN q USING (table_name)
"""
