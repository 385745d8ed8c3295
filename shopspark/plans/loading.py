"""Loading an empty shop, and inserting new rows into one that has rows."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark import schema
from shopspark.operators.admission import LOAD_ORDER, complete_rows, judge_rows
from shopspark.plans.quality import CHECKS
from shopspark.sources import store
from shopspark.sources.tables import TABLE_FIELDS, Shop, load_shop


def _parts(name: str, judged: store.TableSource) -> dict[str, store.TableSource]:
    """The judged rows of a table, and its stored and refused rows copied from them."""
    return {
        f"judged/{name}": judged,
        name: lambda w: w[f"judged/{name}"].filter(F.size("rules") == 0).drop("rules"),
        f"refused/{name}": lambda w: w[f"judged/{name}"].filter(F.size("rules") > 0),
    }


def _outcome(spark: SparkSession, out: str, version: str, names: list[str]) -> DataFrame:
    counts = [
        store.read_published(spark, out, f"judged/{name}", version).agg(
            F.count(F.lit(1)).alias("submitted"), F.count_if(F.size("rules") == 0).alias("stored")
        ).select(F.lit(name).alias("table_name"), "submitted", "stored", (F.col("submitted") - F.col("stored")).alias("refused"))
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)


def load_empty_shop(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Insert all distinct rows of the seven tables, parents first, and publish
    what a database would admit.

    The version holds each table with its stored rows, and ``refused/{table}``
    with the other rows and the ``rules`` that refuse them.  Returns
    ``table_name, submitted, stored, refused``.
    """
    shop = load_shop(spark, root)
    out = out or store.work_root(spark, "empty_shop")
    tables: dict[str, store.TableSource] = {}
    for name in LOAD_ORDER:
        tables |= _parts(name, lambda w, name=name: judge_rows(shop.table(name), name, {t: w[t] for t in LOAD_ORDER if t in w}))
    return _outcome(spark, out, store.publish(spark, out, tables), list(LOAD_ORDER))


def shop_with_inserts(spark: SparkSession, root: str, out: str) -> Shop:
    """The shop under ``root`` with all rows that ``insert_rows`` has stored in ``out``."""
    shop, commits = load_shop(spark, root), store.committed_versions(spark, out)
    versions = [] if commits is None else commits.select("location", "tables").collect()
    added = {}
    for name, attribute in TABLE_FIELDS.items():
        paths = [f"{v['location']}/{name}" for v in versions if name in v["tables"]]
        if paths:
            added[attribute] = shop.table(name).unionByName(spark.read.schema(schema.TABLES[name]).parquet(*paths))
    return shop.with_tables(**added)


def insert_rows(
    spark: SparkSession, root: str, batches: dict[str, DataFrame], out: str | None = None, batch_id: str | None = None, as_of: object = None
) -> DataFrame:
    """Insert new rows, given per table with any of its columns, into a shop that has rows.

    Parents go first, so rows may refer to others of the same batch.  A version in
    ``out`` holds the stored rows of each table, and ``refused/{table}`` with the
    other rows and the ``rules`` that refuse them; the tables under ``root`` are not
    rewritten.  ``shop_with_inserts`` reads both, as does the next batch.  A
    ``batch_id`` that was committed before is not stored again.  Returns
    ``table_name, submitted, stored, refused``.
    """
    out = out or store.work_root(spark, "inserts")
    shop = shop_with_inserts(spark, root, out)

    def judged(name: str, w: dict[str, DataFrame]) -> DataFrame:
        held = shop.table(name)
        known = {t: shop.table(t).unionByName(w[t].select(*shop.table(t).columns)) if t in w else shop.table(t) for t in LOAD_ORDER}
        return judge_rows(complete_rows(batches[name], name, held, as_of), name, known, held)

    names = [name for name in LOAD_ORDER if name in batches]
    tables: dict[str, store.TableSource] = {}
    for name in names:
        tables |= _parts(name, partial(judged, name))
    return _outcome(spark, out, store.publish(spark, out, tables, version=batch_id), names)


# Reference SQL (DuckDB dialect), generated from the declared rules.


def admitted_sql(table: str, new_rows: str | None = None) -> str:
    """Views of the judged and the stored rows of a table: of all its rows for an
    empty shop, or of ``new_rows`` for a shop that has rows."""
    columns = ", ".join(f.name for f in schema.TABLES[table].fields)
    keys = ", ".join(schema.KEYS[table])
    broken = [f"{c} IS NULL" for c in schema.REQUIRED[table]]
    broken += [f"length(rtrim({c})) > {n}" for c, n in schema.MAX_LENGTH.get(table, {}).items()]
    broken += [f"({check})" for t, _, check in CHECKS if t == table]
    broken += [f"count(*) OVER (PARTITION BY {keys}) > 1"]
    if new_rows:
        broken.append(f"({keys}) IN (SELECT ({keys}) FROM {table})")
    if table == "customers":
        broken.append("(username IS NOT NULL AND count(*) OVER (PARTITION BY username) > 1)")
    broken += [f"({c} IS NOT NULL AND {c} NOT IN (SELECT {p} FROM stored_{parent}))" for t, c, parent, p in schema.FOREIGN_KEYS if t == table]
    if table == "feedback":
        broken.append(
            "(customerid, productid) NOT IN (SELECT (o.customerid, l.productid) FROM stored_shop_orders o JOIN stored_orderlines l"
            " ON o.orderid = l.orderid WHERE o.order_status = 'delivered' AND o.customerid IS NOT NULL)"
        )
    return (
        f"judged_{table} AS (SELECT *, coalesce({' OR '.join(f'coalesce({b}, false)' for b in broken)}, false) AS refused"
        f" FROM (SELECT DISTINCT {columns} FROM {new_rows or table}) d),\n"
        f"stored_{table} AS (SELECT {columns} FROM judged_{table} WHERE NOT refused{f' UNION ALL SELECT {columns} FROM {table}' if new_rows else ''})"
    )


LOAD_EMPTY_SHOP_SQL = "WITH " + ",\n".join(admitted_sql(t) for t in LOAD_ORDER) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS submitted, count(*) FILTER (WHERE NOT refused) AS stored,"
    f" count(*) FILTER (WHERE refused) AS refused FROM judged_{t}"
    for t in LOAD_ORDER
)
