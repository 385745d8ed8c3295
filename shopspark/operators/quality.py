"""The shop's declared constraints as data-quality operators.

A database refuses a statement that breaks a constraint.  Here every rule
instead yields one row per ``(table_name, rule, row_key)`` it names, with
``n_rows`` the number of rows involved, so a whole snapshot is checked in one
pass and the findings can drive a quarantine or a gate.

``row_key`` is the table's primary key as decimal text, parts joined by
``|`` (a NULL part prints empty).  Row-level rules evaluate as an array of
rule names per row that is exploded and counted, so each table is scanned
once per rule family.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark import schema
from shopspark.functions.expressions import key_text
from shopspark.sources.tables import Shop

VIOLATION_COLUMNS = ["table_name", "rule", "row_key", "n_rows"]
TABLE_ORDER = list(schema.TABLES)


def row_key(table: str) -> Column:
    return key_text(schema.KEYS[table])


def _empty(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([], "table_name string, rule string, row_key string, n_rows bigint")


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rule_hits(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """Count rows breaking each rule.  ``rules`` pairs a rule name with a
    condition that is true when the row breaks it (NULL counts as passing)."""
    if not rules:
        return _empty(df)
    names = F.array(*[F.when(broken, F.lit(name)) for name, broken in rules])
    return (
        df.select(row_key(table).alias("row_key"), F.explode(F.filter(names, lambda r: r.isNotNull())).alias("rule"))
        .groupBy("rule", "row_key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(table).alias("table_name"), "rule", "row_key", "n_rows")
    )


def not_null_rules(table: str) -> list[tuple[str, Column]]:
    """``not_null:<column>`` for every required column of ``table``."""
    return [(f"not_null:{c}", F.col(c).isNull()) for c in schema.REQUIRED[table]]


def length_rules(table: str) -> list[tuple[str, Column]]:
    """``length:<column>``: text longer than its limit once trailing spaces
    are removed (length counts code points as stored)."""
    return [(f"length:{c}", F.length(F.rtrim(F.col(c))) > n) for c, n in schema.MAX_LENGTH.get(table, {}).items()]


def not_null_violations(shop: Shop) -> DataFrame:
    """Rows with NULL in a required column; rule ``not_null:<column>``."""
    return _union(rule_hits(df, name, not_null_rules(name)) for name, df in shop.items())


def type_bound_violations(shop: Shop) -> DataFrame:
    """Text longer than its declared limit once trailing spaces are removed;
    rule ``length:<column>``.  Length counts code points as stored."""
    return _union(rule_hits(df, name, length_rules(name)) for name, df in shop.items())


def check_rules(table: str) -> list[tuple[str, Column]]:
    """The row checks of one table, as (rule, broken) pairs."""
    c = F.col
    rules: dict[str, list[tuple[str, Column]]] = {
        "customers": [("gender", ~c("gender").isin(*schema.GENDERS))],
        "products": [
            ("price_above_import", ~(c("original_price") > c("import_price"))),
            ("discount_range", ~c("discount").between(0, 99)),
        ],
        "shop_orders": [
            ("status", ~c("order_status").isin(*schema.ORDER_STATUSES)),
            ("payment", ~c("payment_method").isin(*schema.PAYMENT_METHODS)),
        ],
        "orderlines": [("quantity", ~(c("quantity") > 0))],
        "cartlines": [("quantity", ~(c("quantity") > 0))],
        "feedback": [
            ("rate", ~c("rate").between(1, 5)),
            ("media1", ~c("media1").isin(*schema.MEDIA_KINDS)),
            ("media2", ~c("media2").isin(*schema.MEDIA_KINDS)),
        ],
    }
    return rules.get(table, [])


def check_violations(shop: Shop) -> DataFrame:
    """Rows breaking a CHECK rule (gender, prices, discount, status, payment,
    quantity, rate, media); a rule whose inputs are NULL passes."""
    return _union(rule_hits(df, name, check_rules(name)) for name, df in shop.items())


def row_rule_violations(shop: Shop) -> DataFrame:
    """Not-null, length and check violations together, evaluated in one scan
    of each table (the union of the three families above)."""
    return _union(
        rule_hits(df, name, not_null_rules(name) + length_rules(name) + check_rules(name))
        for name, df in shop.items()
    )


def primary_key_violations(shop: Shop) -> DataFrame:
    """Keys held by two or more rows, identical copies included.

    Rows are counted per key columns (every key is numeric, so grouping the
    columns groups exactly as their text would) and only repeated keys are
    turned into text.
    """
    return _union(
        df.groupBy(*schema.KEYS[name])
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), row_key(name).alias("row_key"), "n_rows")
        for name, df in shop.items()
    )


def shared_usernames(customers: DataFrame) -> DataFrame:
    """``username, n_ids`` for usernames held by two or more distinct customer ids."""
    return (
        customers.filter(F.col("username").isNotNull())
        .select("username", "customerid")
        .distinct()
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("n_ids"))
        .filter(F.col("n_ids") > 1)
    )


def key_violations(shop: Shop) -> DataFrame:
    """Repeated primary keys, plus usernames shared by different customers
    (``unique:username``, keyed by the username itself)."""
    shared = shared_usernames(shop.customers).select(
        F.lit("customers").alias("table_name"),
        F.lit("unique:username").alias("rule"),
        F.col("username").alias("row_key"),
        F.col("n_ids").alias("n_rows"),
    )
    return primary_key_violations(shop).unionByName(shared)


def foreign_key_violations(shop: Shop) -> DataFrame:
    """Non-NULL references to a parent key that does not exist; rule ``fk:<child>.<column>``."""
    frames = []
    for child, col, parent, pcol in schema.FOREIGN_KEYS:
        parents = shop.table(parent).select(F.col(pcol).alias("_ref"))
        orphans = (
            shop.table(child)
            .filter(F.col(col).isNotNull())
            .withColumn("_ref", F.col(col))
            .join(parents, "_ref", "left_anti")
        )
        frames.append(rule_hits(orphans, child, [(f"fk:{child}.{col}", F.lit(True))]))
    return _union(frames)


def all_violations(shop: Shop) -> DataFrame:
    """Union of every rule family."""
    return _union([row_rule_violations(shop), key_violations(shop), foreign_key_violations(shop)])


def quarantine_keys(shop: Shop) -> DataFrame:
    """``table_name, row_key, rules``: every key named by any rule, with the
    sorted distinct rule names.  A shared username names the keys of every
    customer row holding it."""
    violations = all_violations(shop)
    by_key = violations.filter(F.col("rule") != "unique:username").select("table_name", "row_key", "rule")
    shared = shared_usernames(shop.customers).select("username")
    username_keys = (
        shop.customers.join(shared, "username", "left_semi")
        .select(
            F.lit("customers").alias("table_name"),
            row_key("customers").alias("row_key"),
            F.lit("unique:username").alias("rule"),
        )
    )
    return (
        by_key.unionByName(username_keys)
        .groupBy("table_name", "row_key")
        .agg(F.array_sort(F.collect_set("rule")).alias("rules"))
    )


def flag_rows(rows: DataFrame, table: str, listed: DataFrame) -> DataFrame:
    """All rows of a table with ``row_key``, the ``rules`` that name it (else
    null) and ``part``, ``kept`` or ``quarantined``, given the keys to quarantine."""
    named = listed.filter(F.col("table_name") == table).select("row_key", "rules")
    flagged = rows.withColumn("row_key", row_key(table)).join(named, "row_key", "left")
    return flagged.withColumn("part", F.when(F.col("rules").isNull(), "kept").otherwise("quarantined"))


def constraint_gate(shop: Shop) -> DataFrame:
    """``table_name, passed, violations`` for the seven tables: a table with
    any violation is refused as a whole."""
    spark = shop.categories.sparkSession
    tables = spark.createDataFrame([(t,) for t in TABLE_ORDER], "table_name string")
    sums = all_violations(shop).groupBy("table_name").agg(F.sum("n_rows").alias("violations"))
    return (
        tables.join(sums, "table_name", "left")
        .select(
            "table_name",
            (F.coalesce(F.col("violations"), F.lit(0)) == 0).alias("passed"),
            F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
        )
    )


def record_faults() -> Column:
    """What makes a change record malformed: ``bad_op``, ``bad_images``, or nothing."""
    op, old, new = F.col("op"), F.col("old"), F.col("new")
    bad_images = (
        ((op == "I") & (new.isNull() | old.isNotNull()))
        | ((op == "U") & (old.isNull() | new.isNull()))
        | ((op == "D") & (old.isNull() | new.isNotNull()))
    )
    return F.array_compact(
        F.array(
            F.when(~op.isin("I", "U", "D") | op.isNull(), F.lit("bad_op")),
            F.when(bad_images, F.lit("bad_images")),
        )
    )


def feed_issues(feed: DataFrame, name: str) -> DataFrame:
    """``feed, change_id, issue, n_rows``: replayed and malformed change records."""
    replayed = (
        feed.groupBy("change_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .select("change_id", F.lit("replayed").alias("issue"), "n_rows")
    )
    malformed = (
        feed.select("change_id", F.explode(record_faults()).alias("issue"))
        .groupBy("change_id", "issue")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return replayed.unionByName(malformed).select(F.lit(name).alias("feed"), "change_id", "issue", "n_rows")


def change_feed_validation(feeds: dict[str, DataFrame]) -> DataFrame:
    """Replayed and malformed records across change feeds."""
    return _union(feed_issues(df, name) for name, df in feeds.items())
