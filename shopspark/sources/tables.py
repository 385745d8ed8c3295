"""Fixed-schema scans of the shop tables and change feeds.

Each table lives at ``{root}/{name}.parquet`` (a file or a directory of
files).  Reads are lazy: a ``Shop`` is a bundle of seven unevaluated
DataFrames, so column pruning and predicate pushdown reach the Parquet scan of
whatever a downstream operator actually uses.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from shopspark import schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one shop table, change feed or request batch under its declared schema."""
    declared = schema.TABLES.get(name) or schema.FEEDS.get(name) or schema.OTHER.get(name)
    if declared is None:
        raise KeyError(f"unknown shop table {name!r}")
    return spark.read.schema(declared).parquet(table_path(root, name))


def load_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a change feed (``line_changes``, ``order_changes``, ...)."""
    if name not in schema.FEEDS:
        raise KeyError(f"unknown change feed {name!r}")
    return load_table(spark, root, name)


@dataclass(frozen=True)
class Shop:
    """The seven shop tables as lazy DataFrames."""

    categories: DataFrame
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    orderlines: DataFrame
    cartlines: DataFrame
    feedback: DataFrame

    def with_tables(self, **tables: DataFrame) -> "Shop":
        return replace(self, **tables)

    def table(self, name: str) -> DataFrame:
        return getattr(self, TABLE_FIELDS[name])

    def items(self):
        for name, attr in TABLE_FIELDS.items():
            yield name, getattr(self, attr)


# Stored table name -> attribute of ``Shop``.
TABLE_FIELDS = {
    "categories": "categories",
    "customers": "customers",
    "products": "products",
    "shop_orders": "orders",
    "orderlines": "orderlines",
    "cartlines": "cartlines",
    "feedback": "feedback",
}
assert {f.name for f in fields(Shop)} == set(TABLE_FIELDS.values())


def load_shop(spark: SparkSession, root: str) -> Shop:
    """Bundle the seven shop tables under ``root``."""
    return Shop(**{attr: load_table(spark, root, name) for name, attr in TABLE_FIELDS.items()})
