"""Admitting rows into shop tables as a database does: a row is stored only if
it breaks no rule and everything that it refers to is stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark import schema
from shopspark.functions.expressions import sale_price
from shopspark.operators.derive import purchases
from shopspark.operators.keys import apply_defaults, assign_keys, row_rules

# Parents come before the tables that refer to them.
LOAD_ORDER = ("customers", "categories", "products", "shop_orders", "orderlines", "cartlines", "feedback")

NO_PURCHASE = "no_purchase"

# Tables that number their own rows.
NUMBERED = ("customers", "categories", "products", "shop_orders")


def complete_rows(rows: DataFrame, table: str, held: DataFrame, as_of: object = None) -> DataFrame:
    """New ``rows`` with all columns of ``table``: omitted ones take their default,
    else null.  An omitted id is numbered on from the largest in ``held``, in the
    order of the given columns; ids of rows that are refused later stay unused."""
    fields = schema.TABLES[table].fields
    given = [f.name for f in fields if f.name in rows.columns]
    filled = apply_defaults(rows.select(*given), table, as_of)
    key = schema.KEYS[table][0]
    if table in NUMBERED and key not in given:
        filled = assign_keys(filled.distinct(), given, (held.agg(F.max(key)).first()[0] or 0) + 1, key)
    return filled.select(*[(F.col(f.name) if f.name in filled.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])


def _repeated(rows: DataFrame, keys: tuple[str, ...], rule: str, held: DataFrame | None = None) -> tuple[DataFrame, Column]:
    """``rows`` with a flag for keys that several of them, or one of them and a row
    of ``held``, have, and the rule that these break."""
    flag = f"_{rule}"
    used = rows.select(*keys)
    if held is not None:
        # Only keys of new rows are looked for, so a small batch doesn't shuffle a large table.
        used = used.unionByName(held.select(*keys).join(used, list(keys), "left_semi"))
    twice = used.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(*keys, F.lit(rule).alias(flag))
    return rows.join(twice, list(keys), "left"), F.col(f"`{flag}`")


def judge_rows(rows: DataFrame, table: str, stored: dict[str, DataFrame], held: DataFrame | None = None) -> DataFrame:
    """The distinct ``rows`` of ``table`` with the sorted ``rules`` that refuse them (none: empty).

    ``stored`` holds the admitted rows of all tables before this one in
    ``LOAD_ORDER``, so a refused row also refuses those that refer to it.  All
    rows of a repeated key are refused, and those whose key is in ``held``, the
    rows that the table has already.  Products gain their ``product_price``
    and reviews the ``purchased_date`` of the purchase behind them.
    """
    columns = [f.name for f in schema.TABLES[table].fields]
    out, repeated = _repeated(rows.select(*columns).distinct(), schema.KEYS[table], "primary_key", held)
    broken = [repeated]
    if table == "customers":
        out, repeated = _repeated(out, ("username",), "unique:username", held)
        broken.append(repeated)
    if table == "products":
        out = out.withColumn("product_price", sale_price())
        columns.append("product_price")
    if table == "feedback":
        out = out.join(purchases(stored["shop_orders"], stored["orderlines"]), ["customerid", "productid"], "left")
        broken.append(F.when(F.col("purchased_date").isNull(), F.lit(NO_PURCHASE)))
        columns.append("purchased_date")
    judged = row_rules(out, table, stored)
    return judged.select(*columns, F.array_sort(F.concat("rules", F.array_compact(F.array(*broken)))).alias("rules"))
