"""Jobs that validate, derive and publish whole table sets as one version.

Every job here writes through ``shopspark.sources.store``: all tables of a
run land in one new version that becomes visible only when its commit record
is written, so readers never see a mix of old and new tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopspark import schema
from shopspark.functions.expressions import sale_price
from shopspark.operators import changes, credentials, derive, keys, quality
from shopspark.plans import quality as quality_jobs
from shopspark.plans.changes import APPLY_LINE_CHANGES_SQL, CATALOG_MERGE_REPRICE_SQL, ORDER_FEED_MERGE_SQL
from shopspark.sources import store
from shopspark.sources.tables import Shop, load_feed, load_shop, load_table

# --------------------------------------------------------------------------
# Derived snapshot


def derived_tables(shop: Shop) -> dict[str, store.TableSource]:
    """Products, orders, customers and reviews with every stored figure
    recomputed.  Customers' ``total_paid`` is summed from the written orders,
    so order totals are computed once."""
    products = derive.catalog(shop.products, shop.orderlines, shop.orders)
    orders = derive.order_totals(shop.orders, shop.orderlines, shop.products)

    def customers(written: dict[str, DataFrame]) -> DataFrame:
        paid = derive.paid_by_customer(written["orders"])
        figures = derive.cart_counts(shop.customers, shop.cartlines, shop.products).join(paid, "customerid", "left")
        return derive.with_customer_rows(shop.customers, figures.fillna(0, ["total_paid"]))

    reviews = derive.verified_feedback(shop.feedback, shop.orders, shop.orderlines)
    return {"products": products, "orders": orders, "customers": customers, "reviews": reviews}


def _row_counts(spark: SparkSession, root: str, version: str, tables: list[str]) -> DataFrame:
    frames = [
        store.read_published(spark, root, t, version).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "rows"
        )
        for t in tables
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("version", F.lit(version))


def atomic_snapshot_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the derived products, orders, customers and reviews as one
    version; returns ``table_name, rows, version`` read from what was published."""
    out = out or store.work_root(spark, "snapshot")
    tables = derived_tables(load_shop(spark, root))
    version = store.publish(spark, out, tables)
    return _row_counts(spark, out, version, sorted(tables))


def nightly_derived_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recompute every stored figure, publish the four tables together, and
    return ``customerid, cart_count, total_paid`` from the published customers."""
    out = out or store.work_root(spark, "nightly")
    version = store.publish(spark, out, derived_tables(load_shop(spark, root)))
    return store.read_published(spark, out, "customers", version).select("customerid", "cart_count", "total_paid")


# --------------------------------------------------------------------------
# Validated ingest


def split_for_ingest(shop: Shop, name: str, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``rules``) of one table, given the
    keys to quarantine (``quality.quarantine_keys``).

    A key named by any rule is quarantined with all its rows, except a key
    whose rows are identical copies named only by ``primary_key``: one copy
    is kept and the extra copies are quarantined.
    """
    pk_only = F.col("rules") == F.array(F.lit("primary_key"))
    df = shop.table(name)
    cols = df.columns
    keyed = df.withColumn("row_key", quality.row_key(name))
    named = listed.filter(F.col("table_name") == name).select("row_key", "rules")
    clean = keyed.join(named, "row_key", "left_anti").drop("row_key")
    hit = keyed.join(named, "row_key")
    copies = (
        hit.filter(pk_only)
        .groupBy("row_key", "rules")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_distinct(F.struct(*cols)).alias("_d"), F.max(F.struct(*cols)).alias("_row"))
        .filter(F.col("_d") == 1)
    )
    rescued = copies.select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    extra = copies.filter(F.col("_n") > 1).select(
        F.explode(F.array_repeat(F.col("_row"), (F.col("_n") - 1).cast("int"))).alias("_row"), "rules"
    ).select(*[F.col(f"_row.{c}").alias(c) for c in cols], "rules")
    refused = hit.join(copies.select("row_key"), "row_key", "left_anti").drop("row_key")
    return clean.unionByName(rescued), refused.unionByName(extra)


def shop_snapshot_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the seven tables under their declared schemas, validate every
    row, publish clean tables and a quarantine as one version, and report
    ``table_name, rows_read, rows_kept, rows_rejected``.

    The keys to quarantine and their rules are written first (as ``rules``);
    every table is then split against those stored keys, so validation runs
    once and each split reads a small stored table instead of its lineage.
    """
    shop = load_shop(spark, root)
    out = out or store.work_root(spark, "ingest")
    tables: dict[str, store.TableSource] = {"rules": quality.quarantine_keys(shop)}
    for name, _ in shop.items():
        tables[f"clean/{name}"] = lambda w, name=name: split_for_ingest(shop, name, w["rules"])[0]
        tables[f"quarantine/{name}"] = lambda w, name=name: split_for_ingest(shop, name, w["rules"])[1]
    version = store.publish(spark, out, tables)
    frames = []
    for name, df in shop.items():
        label = F.lit(name).alias("table_name")
        read = df.agg(F.count(F.lit(1)).alias("rows_read")).select(label, "rows_read")
        kept = store.read_published(spark, out, f"clean/{name}", version).agg(
            F.count(F.lit(1)).alias("rows_kept")
        ).select(label, "rows_kept")
        rejected = store.read_published(spark, out, f"quarantine/{name}", version).agg(
            F.count(F.lit(1)).alias("rows_rejected")
        ).select(label, "rows_rejected")
        frames.append(read.join(kept, "table_name").join(rejected, "table_name"))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def gate_write(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish only the tables with no violation, as the database refuses a
    failing statement; failing tables keep whatever version they had.
    Returns the gate (``table_name, passed, violations``)."""
    shop = load_shop(spark, root)
    out = out or store.work_root(spark, "gated")
    gate = quality.constraint_gate(shop).cache()
    passing = {r["table_name"] for r in gate.filter("passed").select("table_name").collect()}
    if passing:
        store.publish(spark, out, {name: df for name, df in shop.items() if name in passing})
    return gate


# --------------------------------------------------------------------------
# Change batches


def feed_batch_id(feed: DataFrame, prefix: str) -> str:
    """A deterministic id for a change batch (highest seq and distinct records),
    so publishing the same batch twice is a no-op."""
    row = feed.agg(F.max("seq").alias("s"), F.count_distinct("change_id").alias("n")).first()
    return f"{prefix}-{row['s']}-{row['n']}"


def order_line_commit(
    spark: SparkSession, root: str, out: str | None = None, batch_id: str | None = None
) -> DataFrame:
    """Apply the line feed to the line snapshot, refresh units sold, stock and
    order totals, and publish everything as one version.  Returns the new
    ``order_price, order_count`` of every known order the batch touched."""
    shop = load_shop(spark, root)
    feed = load_feed(spark, root, "line_changes")
    out = out or store.work_root(spark, "line_commit")
    batch_id = batch_id or feed_batch_id(feed, "lines")

    new_lines = changes.apply_line_changes(shop.orderlines, feed)
    malformed = feed.join(
        quality.feed_issues(feed, "line_changes").filter(F.col("issue") != "replayed").select("change_id").distinct(),
        "change_id",
        "left_semi",
    )
    # Products and orders are derived from the written line snapshot, so the
    # feed is applied once.
    version = store.publish(
        spark,
        out,
        {
            "orderlines": new_lines,
            "products": lambda w: derive.catalog(shop.products, w["orderlines"], shop.orders),
            "orders": lambda w: derive.order_totals(shop.orders, w["orderlines"], shop.products),
            "quarantine/line_changes": malformed,
        },
        version=batch_id,
    )
    touched = changes.touched_keys(feed, ["orderid"])
    return (
        store.read_published(spark, out, "orders", version)
        .join(touched, "orderid", "left_semi")
        .select("orderid", "order_price", "order_count")
    )


def shop_feed_commit(
    spark: SparkSession, root: str, out: str | None = None, validated: str | None = None
) -> DataFrame:
    """Commit the pending order, line, product and cart changes together.

    The four merged tables are written first; every stored figure is then
    derived from them, so lines of removed orders or products count nowhere and
    the order of the feeds makes no difference.  One version holds everything,
    named after the feeds, so committing the same feeds again changes nothing.
    With ``validated``, a publication of ``change_feed_validation``, malformed
    records stay out.  Returns the new orders with their totals.
    """
    shop = load_shop(spark, root)
    read = partial(load_feed, spark, root) if validated is None else partial(quality_jobs.well_formed, spark, validated)
    feeds = {name: read(name) for name in ("order_changes", "line_changes", "product_changes", "cart_changes")}
    out = out or store.work_root(spark, "feed_commit")

    def figures(w: dict[str, DataFrame]) -> dict[str, store.TableSource]:
        merged = shop.with_tables(products=w["merged/products"], orders=w["merged/orders"], orderlines=w["orderlines"], cartlines=w["cartlines"])
        return derived_tables(merged)

    version = store.publish(
        spark,
        out,
        {
            "merged/orders": changes.order_feed_merge(shop.orders, feeds["order_changes"]),
            "merged/products": changes.full_catalog_merge(shop.products, feeds["product_changes"]),
            "orderlines": changes.apply_line_changes(shop.orderlines, feeds["line_changes"]),
            "cartlines": changes.cart_merge(shop.cartlines, feeds["cart_changes"]),
            "products": lambda w: figures(w)["products"],
            "orders": lambda w: figures(w)["orders"],
            "customers": lambda w: figures(w)["customers"](w),
        },
        version="-".join(feed_batch_id(feed, name) for name, feed in feeds.items()),
    )
    return store.read_published(spark, out, "orders", version).select("orderid", "customerid", "order_status", "order_price", "order_count")


def review_intake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Give every distinct review one outcome (``invalid``, ``kept`` or
    ``no_purchase``), publish kept, rejected and invalid rows, and count them."""
    shop = load_shop(spark, root)
    out = out or store.work_root(spark, "reviews")
    cols = [f.name for f in schema.FEEDBACK.fields]
    named = (
        quality.row_rule_violations(shop)
        .unionByName(quality.foreign_key_violations(shop))
        .filter(F.col("table_name") == "feedback")
        .select("row_key")
        .distinct()
        .withColumn("_invalid", F.lit(True))
    )
    submitted = shop.feedback.select(*cols).distinct().withColumn("row_key", quality.row_key("feedback"))
    bought = derive.purchases(shop.orders, shop.orderlines)
    judged = (
        submitted.join(named, "row_key", "left")
        .join(bought, ["customerid", "productid"], "left")
        .withColumn(
            "outcome",
            F.when(F.col("_invalid"), F.lit("invalid"))
            .when(F.col("purchased_date").isNotNull(), F.lit("kept"))
            .otherwise(F.lit("no_purchase")),
        )
        .drop("row_key", "_invalid")
    )
    version = store.publish(
        spark,
        out,
        {
            "reviews": judged.filter(F.col("outcome") == "kept").select(*cols, "purchased_date"),
            "rejected": judged.filter(F.col("outcome") == "no_purchase").select(*cols),
            "quarantine": judged.filter(F.col("outcome") == "invalid").select(*cols),
        },
    )
    outcomes = spark.createDataFrame([("invalid",), ("kept",), ("no_purchase",)], "outcome string")
    counts = [
        store.read_published(spark, out, table, version).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(outcome).alias("outcome"), "n_rows"
        )
        for outcome, table in (("kept", "reviews"), ("no_purchase", "rejected"), ("invalid", "quarantine"))
    ]
    total = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return outcomes.join(total, "outcome", "left").select(
        "outcome", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )


# --------------------------------------------------------------------------
# Physical layout, inserts and credentials


PRICE_BAND = 1_000_000


def write_price_clustered(products: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write products with ``product_price``, in a folder per band of prices.

    Files are also sorted by price, so their statistics skip row groups within a band."""
    spark = products.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    priced = products.withColumn("product_price", sale_price()).withColumn("price_band", F.expr(f"product_price div {PRICE_BAND}"))
    by_price = priced.repartitionByRange(n, "product_price").sortWithinPartitions("product_price")
    by_price.write.mode("errorifexists").partitionBy("price_band").parquet(path)


def read_price_range(spark: SparkSession, path: str, low: int, high: int) -> DataFrame:
    """Products with ``low <= product_price <= high``; files of other bands are not opened."""
    columns = StructType([*schema.PRODUCTS.fields, StructField("product_price", LongType()), StructField("price_band", LongType())])
    # ``div`` cuts towards zero, so bands rise with prices.
    bands = F.col("price_band").between(F.expr(f"{low}L div {PRICE_BAND}"), F.expr(f"{high}L div {PRICE_BAND}"))
    return spark.read.schema(columns).parquet(path).filter(bands & F.col("product_price").between(low, high)).drop("price_band")


def price_clustered_write(
    spark: SparkSession, root: str, low: int = 1000000, high: int = 1500000, out: str | None = None
) -> DataFrame:
    """Write the priced catalogue clustered by sale price and read back ``[low, high]``."""
    out = out or store.work_root(spark, "price_clustered")
    write_price_clustered(load_shop(spark, root).products, f"{out}/products")
    return read_price_range(spark, f"{out}/products", low, high).select("productid", "product_price")


def append_products(
    spark: SparkSession, root: str, batch: DataFrame, out: str | None = None
) -> DataFrame:
    """Append new product rows: defaults, rule checks, consecutive ids, prices.
    Publishes the extended products table and the refused rows; returns
    ``new_id, product_name, original_price, discount, product_price``."""
    shop = load_shop(spark, root)
    out = out or store.work_root(spark, "append_products")
    accepted, refused = keys.append_products(shop.products, shop.categories, batch)
    extended = shop.products.unionByName(accepted.select(*shop.products.columns))
    version = store.publish(spark, out, {"products": extended, "accepted": accepted, "refused": refused})
    return store.read_published(spark, out, "accepted", version).select(
        F.col("productid").alias("new_id"), "product_name", "original_price", "discount", "product_price"
    )


def fill_order_defaults(rows: DataFrame, as_of: str = "2025-01-15") -> DataFrame:
    """New order rows with omitted columns defaulted; the order figures start at 0."""
    filled = keys.apply_defaults(rows, "shop_orders", as_of)
    return filled.select(*derive.ORDER_COLUMNS, "order_price", "order_count")


def change_credentials(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the credential request batch as compare-and-set; publish the
    customers with replaced tokens; return outcomes without any token."""
    shop = load_shop(spark, root)
    requests = load_table(spark, root, "credential_requests")
    outcomes, updated = credentials.change_credentials(shop.customers, requests)
    out = out or store.work_root(spark, "credentials")
    version = store.publish(spark, out, {"customers": updated, "outcomes": outcomes})
    return store.read_published(spark, out, "outcomes", version)


# Reference SQL (DuckDB dialect).


def _ingest_sql() -> str:
    from shopspark.plans.quality import QUARANTINE_SPLIT_SQL, _key_sql

    parts = []
    for t in schema.TABLES:
        k = _key_sql(t)
        parts.append(
            f"""
SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE q.row_key IS NULL)
            + (SELECT COUNT(*) FROM (SELECT row_key FROM (SELECT DISTINCT *, {k} AS row_key FROM {t}) z
                                     WHERE row_key IN (SELECT row_key FROM q0 WHERE table_name = '{t}'
                                                       AND rules = ['primary_key'])
                                     GROUP BY row_key HAVING COUNT(*) = 1)) AS BIGINT) AS rows_kept
FROM (SELECT {k} AS row_key FROM {t}) x
LEFT JOIN (SELECT row_key FROM q0 WHERE table_name = '{t}') q USING (row_key)"""
        )
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH q0 AS ({QUARANTINE_SPLIT_SQL}),
c AS ({body})
SELECT table_name, rows_read, rows_kept, rows_read - rows_kept AS rows_rejected FROM c
"""


SHOP_SNAPSHOT_INGEST_SQL = _ingest_sql()

NIGHTLY_DERIVED_REFRESH_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
v AS (SELECT DISTINCT * FROM orderlines WHERE quantity > 0 AND orderid IN (SELECT orderid FROM o)),
f AS (SELECT v.orderid, SUM(CAST(v.quantity AS BIGINT) * ((p.original_price // 100) * (100 - p.discount))) AS price
      FROM v JOIN products p USING (productid) GROUP BY v.orderid),
paid AS (SELECT o.customerid, SUM(COALESCE(f.price, 0)) AS total_paid FROM o LEFT JOIN f USING (orderid)
         WHERE o.order_status = 'delivered' GROUP BY o.customerid),
carts AS (SELECT customerid, COUNT(*) AS n FROM (SELECT DISTINCT * FROM cartlines) x
          WHERE quantity > 0 AND productid IN (SELECT productid FROM products) GROUP BY customerid)
SELECT k.customerid, CAST(COALESCE(carts.n, 0) AS BIGINT) AS cart_count,
       CAST(COALESCE(paid.total_paid, 0) AS BIGINT) AS total_paid
FROM (SELECT DISTINCT customerid FROM customers) k LEFT JOIN carts USING (customerid) LEFT JOIN paid USING (customerid)
"""


def _order_line_commit_sql() -> str:

    return f"""
WITH n AS ({APPLY_LINE_CHANGES_SQL}),
t AS (SELECT old.orderid AS orderid FROM line_changes WHERE old IS NOT NULL
      UNION SELECT new.orderid FROM line_changes WHERE new IS NOT NULL),
f AS (SELECT v.orderid, SUM(CAST(v.quantity AS BIGINT) * ((p.original_price // 100) * (100 - p.discount))) AS price,
             COUNT(*) AS cnt
      FROM (SELECT DISTINCT * FROM n) v JOIN products p USING (productid) WHERE v.quantity > 0 GROUP BY v.orderid)
SELECT o.orderid, CAST(COALESCE(f.price, 0) AS BIGINT) AS order_price, CAST(COALESCE(f.cnt, 0) AS BIGINT) AS order_count
FROM (SELECT DISTINCT orderid FROM shop_orders) o LEFT JOIN f USING (orderid)
WHERE o.orderid IN (SELECT orderid FROM t)
"""


ORDER_LINE_COMMIT_SQL = _order_line_commit_sql()


def _review_intake_sql() -> str:
    from shopspark.plans.quality import (
        CHECK_VIOLATIONS_SQL,
        FOREIGN_KEY_VIOLATIONS_SQL,
        NOT_NULL_VIOLATIONS_SQL,
        TYPE_BOUND_VIOLATIONS_SQL,
        _key_sql,
    )

    named = "\nUNION ALL\n".join(
        f"({q})"
        for q in (NOT_NULL_VIOLATIONS_SQL, TYPE_BOUND_VIOLATIONS_SQL, CHECK_VIOLATIONS_SQL, FOREIGN_KEY_VIOLATIONS_SQL)
    )
    return f"""
WITH bad AS (SELECT DISTINCT row_key FROM ({named}) v WHERE table_name = 'feedback'),
p AS (SELECT o.customerid, l.productid
      FROM (SELECT DISTINCT * FROM orderlines WHERE quantity > 0) l
      JOIN (SELECT DISTINCT * FROM shop_orders) o USING (orderid)
      WHERE o.order_status = 'delivered' AND o.customerid IS NOT NULL GROUP BY ALL),
f AS (SELECT *, {_key_sql('feedback')} AS row_key FROM (SELECT DISTINCT * FROM feedback) z),
j AS (SELECT CASE WHEN f.row_key IN (SELECT row_key FROM bad) THEN 'invalid'
                  WHEN EXISTS (SELECT 1 FROM p WHERE p.customerid = f.customerid AND p.productid = f.productid)
                    THEN 'kept' ELSE 'no_purchase' END AS outcome FROM f),
o AS (SELECT unnest(['invalid', 'kept', 'no_purchase']) AS outcome)
SELECT o.outcome, CAST(COUNT(j.outcome) AS BIGINT) AS n_rows FROM o LEFT JOIN j USING (outcome) GROUP BY o.outcome
"""


REVIEW_INTAKE_SQL = _review_intake_sql()

PRICE_CLUSTERED_WRITE_SQL = """
SELECT productid, CAST((original_price // 100) * (100 - discount) AS BIGINT) AS product_price FROM products
WHERE (original_price // 100) * (100 - discount) BETWEEN 1000000 AND 1500000
"""

SHOP_FEED_COMMIT_SQL = f"""
WITH o AS ({ORDER_FEED_MERGE_SQL}), l AS ({APPLY_LINE_CHANGES_SQL}), p AS ({CATALOG_MERGE_REPRICE_SQL}),
t AS (
  SELECT l.orderid, CAST(SUM(l.quantity * p.product_price) AS BIGINT) AS order_price, COUNT(*) AS order_count
  FROM (SELECT DISTINCT * FROM l WHERE quantity > 0) l JOIN p ON p.productid = l.productid GROUP BY l.orderid
)
SELECT o.orderid, o.customerid, o.order_status, COALESCE(t.order_price, 0) AS order_price, COALESCE(t.order_count, 0) AS order_count
FROM o LEFT JOIN t ON t.orderid = o.orderid
"""
