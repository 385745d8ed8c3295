"""Inserting new rows: declared defaults, consecutive surrogate keys, and
refusal of rows that break the table's rules.

Key assignment replaces a database sequence with a bulk job.  The batch is
range-partitioned and sorted by the ordering columns and saved with a
reliable checkpoint, so its partitions are fixed; each partition's row count
gives its offset (a table with one row per partition), and a row's key is
``start + offset + position within its partition``.  No global window or
single-task numbering is involved.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspark import schema
from shopspark.functions.expressions import sale_price


def apply_defaults(rows: DataFrame, table: str, as_of: str | _dt.date | None = None) -> DataFrame:
    """Add the declared default for every column **absent** from ``rows``.

    Columns that are present keep their values, NULLs included: an explicit
    NULL is not replaced by the default.  Date defaults use ``as_of`` (the
    load date), or today's date when it is not given.
    """
    today = F.lit(str(as_of)).cast("date") if as_of is not None else F.current_date()
    declared = {f.name: f.dataType for f in schema.TABLES[table].fields}
    fills: dict[str, Column] = {}
    for column, default in schema.DEFAULTS.get(table, {}).items():
        if column in rows.columns:
            continue
        value = today if default == "as_of" else F.lit(default)
        dtype = declared.get(column)
        fills[column] = value.cast(dtype) if dtype is not None else value.cast("long")
    return rows.withColumns(fills) if fills else rows


def assign_keys(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    start: int,
    key: str = "new_id",
    partitions: int | None = None,
) -> DataFrame:
    """Number ``rows`` consecutively from ``start`` in ``order_by`` order
    (names: ascending, NULLs first, strings by code point), with no gaps or repeats."""
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = [F.asc_nulls_first(c) if isinstance(c, str) else c for c in order_by]
    # monotonically_increasing_id() holds the partition id in its upper bits
    # and the record's position within the partition in the lower 33 bits.
    # The reliable checkpoint freezes both, so a retried task cannot renumber.
    positioned = (
        rows.repartitionByRange(n, *ordering)
        .sortWithinPartitions(*ordering)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_part", "_offset")
    # One row per partition: bounded by the partition count, not the data.
    return (
        positioned.join(F.broadcast(offsets), "_part")
        .withColumn(key, F.lit(start).cast("long") + F.col("_offset") + F.col("_pos"))
        .drop("_part", "_pos", "_offset")
    )


def row_rules(rows: DataFrame, table: str, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add ``rules``: the sorted names of the rules each row breaks (NOT NULL,
    length, CHECK and, for the references given in ``parents``, foreign keys).

    Works on rows that have no key yet, so new rows can be refused before
    keys are assigned.  ``parents`` maps a parent table name to its rows.
    """
    from shopspark.operators.quality import check_rules

    checks: list[Column] = []
    for c in schema.REQUIRED[table]:
        if c in rows.columns:
            checks.append(F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")))
    for c, n in schema.MAX_LENGTH.get(table, {}).items():
        if c in rows.columns:
            checks.append(F.when(F.length(F.rtrim(F.col(c))) > n, F.lit(f"length:{c}")))
    for name, broken in check_rules(table):
        checks.append(F.when(broken, F.lit(name)))
    out = rows
    for child, col, parent, pcol in schema.FOREIGN_KEYS:
        if child != table or not parents or parent not in parents or col not in rows.columns:
            continue
        flag = f"_has_{col}"
        known = parents[parent].select(F.col(pcol).alias(col)).distinct().withColumn(flag, F.lit(True))
        out = out.join(known, col, "left")
        checks.append(F.when(F.col(col).isNotNull() & F.col(flag).isNull(), F.lit(f"fk:{child}.{col}")))
    flags = [c for c in out.columns if c.startswith("_has_")]
    return out.withColumn(
        "rules", F.array_sort(F.filter(F.array(*checks), lambda r: r.isNotNull()))
    ).drop(*flags)


def append_products(
    products: DataFrame, categories: DataFrame, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Prepare a batch of new products given without ``productid``.

    Fills omitted columns with their defaults, refuses rows breaking a
    products rule (categories as read), numbers the accepted rows after the
    largest existing ``productid`` in table-column order, and prices them.
    Returns (accepted rows with ``productid`` and ``product_price``,
    refused rows with their ``rules``).
    """
    filled = apply_defaults(batch, "products")
    checked = row_rules(filled, "products", {"categories": categories})
    accepted = checked.filter(F.size("rules") == 0).drop("rules")
    refused = checked.filter(F.size("rules") > 0)
    order = [f.name for f in schema.PRODUCTS.fields if f.name in batch.columns]
    top = products.agg(F.max("productid")).first()[0]
    start = (top or 0) + 1
    keyed = assign_keys(accepted, order, start, key="productid")
    return keyed.withColumn("product_price", sale_price()), refused
