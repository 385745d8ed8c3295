"""Data-quality jobs over the seven shop tables and the four change feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark import schema
from shopspark.operators import quality
from shopspark.sources import store
from shopspark.sources.tables import load_feed, load_shop


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in required columns."""
    return quality.not_null_violations(load_shop(spark, root))


def type_bound_violations(spark: SparkSession, root: str) -> DataFrame:
    """Text values over their declared length."""
    return quality.type_bound_violations(load_shop(spark, root))


def check_violations(spark: SparkSession, root: str) -> DataFrame:
    """Row checks on genders, prices, discounts, statuses, payments, quantities, ratings and media."""
    return quality.check_violations(load_shop(spark, root))


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated primary keys and shared usernames."""
    return quality.key_violations(load_shop(spark, root))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """References to categories, customers, orders or products that do not exist."""
    return quality.foreign_key_violations(load_shop(spark, root))


def quarantine_split(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split every table into kept and quarantined rows, in one pass each.

    Each table is published with its ``row_key`` and ``rules``, in two folders
    by ``part`` (``kept``, ``quarantined``), so reading one opens only its files.  Returns
    ``table_name, row_key, rules, n_rows`` for every quarantined key.
    """
    shop = load_shop(spark, root)
    out = out or store.work_root(spark, "quarantine")
    tables: dict[str, store.TableSource] = {"rules": quality.quarantine_keys(shop)}
    for name, df in shop.items():
        tables[name] = lambda w, name=name, df=df: quality.flag_rows(df, name, w["rules"])
    version = store.publish(spark, out, tables, partition_by={name: ["part"] for name, _ in shop.items()})
    counts = [
        store.read_published(spark, out, name, version)
        .filter("part = 'quarantined'")
        .groupBy("row_key", "rules")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "row_key", "rules", "n_rows")
        for name, _ in shop.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def constraint_gate(spark: SparkSession, root: str) -> DataFrame:
    """Pass/fail per table: any violation refuses the table."""
    return quality.constraint_gate(load_shop(spark, root))


def change_feed_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Report replayed and malformed records of the four change feeds, and
    publish each feed in two folders by ``part`` (``well_formed``, ``malformed``),
    so that commits can leave the malformed records out."""
    feeds = {name: load_feed(spark, root, name) for name in schema.FEEDS}
    part = F.when(F.size(quality.record_faults()) > 0, "malformed").otherwise("well_formed")
    flagged = {name: feed.withColumn("part", part) for name, feed in feeds.items()}
    store.publish(spark, out or store.work_root(spark, "feeds"), flagged, partition_by={name: ["part"] for name in feeds})
    return quality.change_feed_validation(feeds)


def well_formed(spark: SparkSession, feeds: str, name: str) -> DataFrame:
    """The records of a feed that ``change_feed_validation`` published at ``feeds`` and found well-formed."""
    return store.read_published(spark, feeds, name).filter("part = 'well_formed'").drop("part")


# Reference SQL (DuckDB dialect), generated from the declared rules.


def _key_sql(table: str) -> str:
    return " || '|' || ".join(f"COALESCE(CAST({k} AS VARCHAR), '')" for k in schema.KEYS[table])


def _hits_sql(table: str, rule: str, broken: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, {_key_sql(table)} AS row_key, "
        f"CAST(COUNT(*) AS BIGINT) AS n_rows FROM {table} WHERE {broken} GROUP BY row_key"
    )


NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _hits_sql(t, f"not_null:{c}", f"{c} IS NULL") for t, cols in schema.REQUIRED.items() for c in cols
)

TYPE_BOUND_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _hits_sql(t, f"length:{c}", f"length(rtrim({c})) > {n}")
    for t, cols in schema.MAX_LENGTH.items()
    for c, n in cols.items()
)

CHECKS = [
    ("customers", "gender", "NOT (gender IN ('F', 'M'))"),
    ("products", "price_above_import", "NOT (original_price > import_price)"),
    ("products", "discount_range", "NOT (discount BETWEEN 0 AND 99)"),
    ("shop_orders", "status", "NOT (order_status IN ('new order', 'order placed', 'in transit', 'delivered'))"),
    ("shop_orders", "payment", "NOT (payment_method IN ('COD', 'bank transfer'))"),
    ("orderlines", "quantity", "NOT (quantity > 0)"),
    ("cartlines", "quantity", "NOT (quantity > 0)"),
    ("feedback", "rate", "NOT (rate BETWEEN 1 AND 5)"),
    ("feedback", "media1", "NOT (media1 IN ('image', 'video'))"),
    ("feedback", "media2", "NOT (media2 IN ('image', 'video'))"),
]

CHECK_VIOLATIONS_SQL = "\nUNION ALL\n".join(_hits_sql(t, r, b) for t, r, b in CHECKS)

KEY_VIOLATIONS_SQL = (
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, 'primary_key' AS rule, {_key_sql(t)} AS row_key, "
        f"CAST(COUNT(*) AS BIGINT) AS n_rows FROM {t} GROUP BY row_key HAVING COUNT(*) > 1"
        for t in schema.KEYS
    )
    + """
UNION ALL
SELECT 'customers', 'unique:username', username, CAST(COUNT(DISTINCT customerid) AS BIGINT)
FROM customers WHERE username IS NOT NULL GROUP BY username HAVING COUNT(DISTINCT customerid) > 1
"""
)

FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _hits_sql(
        child,
        f"fk:{child}.{col}",
        f"{col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)",
    )
    for child, col, parent, pcol in schema.FOREIGN_KEYS
)

_ALL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"({q})"
    for q in [
        NOT_NULL_VIOLATIONS_SQL,
        TYPE_BOUND_VIOLATIONS_SQL,
        CHECK_VIOLATIONS_SQL,
        KEY_VIOLATIONS_SQL,
        FOREIGN_KEY_VIOLATIONS_SQL,
    ]
)

_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {_key_sql(t)} AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows "
    f"FROM {t} GROUP BY row_key"
    for t in schema.KEYS
)

QUARANTINE_SPLIT_SQL = f"""
WITH v AS ({_ALL_VIOLATIONS_SQL}),
named AS (
  SELECT table_name, row_key, rule FROM v WHERE rule <> 'unique:username'
  UNION ALL
  SELECT 'customers', {_key_sql('customers')}, 'unique:username' FROM customers
  WHERE username IN (SELECT row_key FROM v WHERE rule = 'unique:username')
),
k AS (SELECT table_name, row_key, list_sort(list(DISTINCT rule)) AS rules FROM named GROUP BY table_name, row_key)
SELECT k.table_name, k.row_key, k.rules, c.n_rows
FROM k JOIN ({_COUNTS_SQL}) c USING (table_name, row_key)
"""

CONSTRAINT_GATE_SQL = f"""
WITH v AS ({_ALL_VIOLATIONS_SQL}),
t AS (SELECT unnest(['categories', 'customers', 'products', 'shop_orders', 'orderlines',
                     'cartlines', 'feedback']) AS table_name)
SELECT t.table_name, COALESCE(SUM(v.n_rows), 0) = 0 AS passed,
       CAST(COALESCE(SUM(v.n_rows), 0) AS BIGINT) AS violations
FROM t LEFT JOIN v USING (table_name) GROUP BY t.table_name
"""

_FEED_ISSUES_SQL = """
SELECT '{feed}' AS feed, change_id, 'replayed' AS issue, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM {feed} GROUP BY change_id HAVING COUNT(*) > 1
UNION ALL
SELECT '{feed}', change_id, 'bad_op', CAST(COUNT(*) AS BIGINT)
FROM {feed} WHERE op IS NULL OR op NOT IN ('I', 'U', 'D') GROUP BY change_id
UNION ALL
SELECT '{feed}', change_id, 'bad_images', CAST(COUNT(*) AS BIGINT)
FROM {feed}
WHERE (op = 'I' AND (new IS NULL OR old IS NOT NULL))
   OR (op = 'U' AND (old IS NULL OR new IS NULL))
   OR (op = 'D' AND (old IS NULL OR new IS NOT NULL))
GROUP BY change_id
"""

CHANGE_FEED_VALIDATION_SQL = "\nUNION ALL\n".join(_FEED_ISSUES_SQL.format(feed=f) for f in schema.FEEDS)
