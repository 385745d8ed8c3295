"""The shop's catalogue and order reports.

Every report reads the catalogue (products with derived price, units sold
and stock) or the order totals and applies a filter, an optional sort and a
projection.  Category membership is a semi join against the categories rows
carrying the requested name exactly (case and trailing spaces matter).  No
broadcast is forced there: the planner broadcasts the matching categories
only when their measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and otherwise shuffles.  The one-row aggregates (a minimum or maximum) that
other reports semi join against are broadcast, since one row is their bound.

Sorts break ties by the primary key so the order is total and reproducible.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.operators.derive import ORDER_COLUMNS, catalog, order_totals, verified_feedback
from shopspark.sources.tables import Shop

CARD = ["productid", "product_name", "product_price", "original_price", "manufacturer", "total_sale"]
BRIEF = ["productid", "product_name", "product_price", "total_sale", "stock"]


def by_sales(descending: bool = True) -> list[Column]:
    return [F.desc("total_sale") if descending else F.asc("total_sale"), F.asc("productid")]


def by_price() -> list[Column]:
    return [F.asc_nulls_last("product_price"), F.asc("productid")]


def shop_catalog(shop: Shop) -> DataFrame:
    """The whole catalogue.  Where the shop's products are a published one, its stored figures are taken."""
    if "total_sale" in shop.products.columns:
        return shop.products
    return catalog(shop.products, shop.orderlines, shop.orders)


def catalog_of(shop: Shop, products: DataFrame) -> DataFrame:
    """Catalogue rows of some of the products; the order lines of others are left out first."""
    if "total_sale" in products.columns:
        return products
    return catalog(products, lines_of(shop, products), shop.orders)


def lines_of(shop: Shop, products: DataFrame) -> DataFrame:
    return shop.orderlines.join(products.select("productid"), "productid", "left_semi")


def in_category(products: DataFrame, categories: DataFrame, category: str | None) -> DataFrame:
    """Products whose category id belongs to any categories row named ``category`` exactly."""
    ids = categories.filter(F.col("category_name") == F.lit(category)).select("categoryid")
    return products.join(ids, "categoryid", "left_semi")


def products_by_spec(
    shop: Shop, category: str, max_price: int, display_size: str | float, memory: int, columns: Sequence[str] = CARD
) -> DataFrame:
    """Category products priced at most ``max_price`` with exactly that screen and memory."""
    size = F.lit(str(display_size)).cast("decimal(4,2)")
    fitting = in_category(shop.products, shop.categories, category).filter(
        (F.col("display_size") == size) & (F.col("memory") == F.lit(memory))
    )
    return catalog_of(shop, fitting).filter(F.col("product_price") <= F.lit(max_price)).select(*columns)


def category_sales_ranking(shop: Shop, category: str | None, columns: Sequence[str] = CARD) -> DataFrame:
    """All products of a category, most units sold first."""
    return (
        catalog_of(shop, in_category(shop.products, shop.categories, category))
        .select(*columns)
        .orderBy(*by_sales())
    )


def best_sellers(shop: Shop, category: str | None) -> DataFrame:
    """Callable best-seller list; the same rows and order as ``category_sales_ranking``."""
    return category_sales_ranking(shop, category)


def product_reviews(shop: Shop, product_name: str) -> DataFrame:
    """Verified reviews of every product with exactly this name, with reviewer name and star text."""
    named = shop.products.filter(F.col("product_name") == F.lit(product_name)).select("productid")
    reviews = verified_feedback(shop.feedback.join(named, "productid", "left_semi"), shop.orders, lines_of(shop, named))
    # Every distinct customer row counts: one customer may be listed with two addresses.
    people = shop.customers.distinct().select("customerid", "first_name", "last_name")
    return reviews.join(people, "customerid").select(
        "customerid",
        "productid",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("fullname"),
        F.concat(F.col("rate").cast("string"), F.lit("*")).alias("rate"),
        "comments",
        "feedback_date",
        "media1",
        "media2",
        "purchased_date",
    )


def list_categories(shop: Shop) -> DataFrame:
    """Every categories row, used or not; repeated names stay repeated."""
    return shop.categories.select("categoryid", "category_name")


def cheapest_by_manufacturer(shop: Shop, manufacturer: str) -> DataFrame:
    """A manufacturer's lowest-priced products (exact name), keeping every tie."""
    made = catalog_of(shop, shop.products.filter(F.col("manufacturer") == F.lit(manufacturer)))
    lowest = made.agg(F.min("product_price").alias("product_price"))
    return made.join(F.broadcast(lowest), "product_price", "left_semi").select(*BRIEF)


def category_by_price(shop: Shop, category: str, columns: Sequence[str] = CARD) -> DataFrame:
    """A category's products, cheapest first."""
    return (
        catalog_of(shop, in_category(shop.products, shop.categories, category))
        .select(*columns)
        .orderBy(*by_price())
    )


def products_by_name_and_size(shop: Shop, keyword: str, min_size: str | float) -> DataFrame:
    """Products whose name contains ``keyword`` in any case and whose screen is strictly larger."""
    size = F.lit(str(min_size)).cast("decimal(4,2)")
    named = F.lower(F.col("product_name")).contains(F.lower(F.lit(keyword)))
    return catalog_of(shop, shop.products.filter(named & (F.col("display_size") > size))).select(*BRIEF)


def category_sales_with_stock(shop: Shop, category: str, descending: bool = False) -> DataFrame:
    """A category's products with stock, fewest units sold first (``descending=True`` for most first)."""
    return (
        catalog_of(shop, in_category(shop.products, shop.categories, category))
        .select(*CARD, "stock")
        .orderBy(*by_sales(descending))
    )


def out_of_stock(shop: Shop) -> DataFrame:
    """Products whose derived stock is exactly zero (oversold and unknown stock excluded)."""
    return shop_catalog(shop).filter(F.col("stock") == 0).select(*CARD, "stock")


def _as_date(d: str | _dt.date) -> F.Column:
    return F.lit(str(d)).cast("date")


def largest_order_in_period(
    shop: Shop, start: str | _dt.date, end: str | _dt.date, scope: str = "global"
) -> DataFrame:
    """Orders in ``[start, end]`` whose total equals the largest total.

    ``scope="global"`` compares with the all-time maximum (so the result is
    empty unless that order falls in the period); ``scope="period"`` compares
    with the maximum inside the period.
    """
    in_range = F.col("order_date").between(_as_date(start), _as_date(end))
    if scope == "global":
        totals = order_totals(shop.orders, shop.orderlines, shop.products)
        top = totals.agg(F.max("order_price").alias("order_price"))
        candidates = totals.filter(in_range)
    elif scope == "period":
        # Copies of an order row are identical, so the period can be cut
        # before orders are deduplicated: the date filter reaches the scan
        # and only the period's orders are joined to their lines.
        candidates = order_totals(shop.orders.filter(in_range), shop.orderlines, shop.products)
        top = candidates.agg(F.max("order_price").alias("order_price"))
    else:
        raise ValueError(f"scope must be 'global' or 'period', not {scope!r}")
    return candidates.join(F.broadcast(top), "order_price", "left_semi").select(
        *ORDER_COLUMNS, "order_price", "order_count"
    )
