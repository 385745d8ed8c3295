"""Sales and service reports that combine orders, deliveries, carts and reviews.

Lines of one order, and days of one product, are summed before anything is
joined to them, so a best seller costs no more than any other product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspark.functions.expressions import month_start, sale_price, utc_day
from shopspark.operators.changes import distinct_changes
from shopspark.operators.derive import FEEDBACK_COLUMNS, catalog, distinct_orders, order_totals, positive_lines, valid_lines
from shopspark.schema import DELIVERED, OPEN_STATUSES
from shopspark.sources.tables import Shop


def _or_zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0).cast("long"))


def stock_reservations(shop: Shop) -> DataFrame:
    """Units in carts per product, next to units sold and stock, and the share
    of the stock that carts would claim (null where nothing is left)."""
    held = positive_lines(shop.cartlines).groupBy("productid").agg(F.sum(F.col("quantity").cast("long")).alias("cart_units"))
    return (
        catalog(shop.products, shop.orderlines, shop.orders)
        .join(held, "productid", "left")
        .withColumn("cart_units", _or_zero("cart_units"))
        .select(
            "productid",
            "product_name",
            "cart_units",
            "total_sale",
            "stock",
            (F.col("stock") - F.col("cart_units")).alias("stock_after_carts"),
            F.when(F.col("stock") > 0, F.col("cart_units") / F.col("stock")).alias("claimed_share"),
        )
    )


def review_history(shop: Shop) -> DataFrame:
    """Every distinct review with ``verified`` and the earliest delivered order
    of that product by that customer, if there is one."""
    delivered = distinct_orders(shop.orders).filter(F.col("order_status") == DELIVERED)
    bought = (
        positive_lines(shop.orderlines)
        .join(delivered.select("orderid", "customerid", "order_date"), "orderid")
        .groupBy("customerid", "productid")
        .agg(F.min(F.struct("order_date", "orderid")).alias("_first"))
    )
    return (
        shop.feedback.select(*FEEDBACK_COLUMNS)
        .distinct()
        .join(bought, ["customerid", "productid"], "left")
        .select(
            *FEEDBACK_COLUMNS,
            F.col("_first").isNotNull().alias("verified"),
            F.col("_first.orderid").alias("orderid"),
            F.col("_first.order_date").alias("purchased_date"),
        )
    )


def status_transitions(order_changes: DataFrame) -> DataFrame:
    """Orders per UTC day that moved from one status to another.

    Orders are counted once per day and move, so replayed records need no
    removal of their own."""
    before, after = F.col("old.order_status"), F.col("new.order_status")
    return (
        order_changes.filter((F.col("op") == "U") & F.col("new").isNotNull() & F.col("old.orderid").isNotNull() & ~before.eqNullSafe(after))
        .groupBy(utc_day("ts").alias("day"), before.alias("from_status"), after.alias("to_status"))
        .agg(F.count_distinct("old.orderid").alias("orders"))
    )


def delivered_units(dated_lines: DataFrame) -> DataFrame:
    """Units and orders per product and delivery day; each line counts on its own day."""
    delivered = dated_lines.filter(F.col("delivery_date").isNotNull() & (F.col("quantity") > 0)).distinct()
    return (
        delivered.groupBy("delivery_date", "productid", "orderid")
        .agg(F.sum(F.col("quantity").cast("long")).alias("units"))
        .groupBy("delivery_date", "productid")
        .agg(F.sum("units").alias("units"), F.count("*").alias("orders"))
    )


def price_change_impact(product_changes: DataFrame, dated_lines: DataFrame, days: int = 30) -> DataFrame:
    """Units ordered in the ``days`` before and after every change of a sale price.

    Each change looks up its days one by one in the daily sums, so many changes
    of a much-sold product are never paired with all of its lines."""
    changed = (
        distinct_changes(product_changes.filter((F.col("op") == "U") & F.col("old").isNotNull() & F.col("new").isNotNull()))
        .select(
            "change_id",
            F.col("new.productid").alias("productid"),
            utc_day("ts").alias("changed_on"),
            sale_price("old.original_price", "old.discount").alias("old_price"),
            sale_price("new.original_price", "new.discount").alias("new_price"),
        )
        .filter("old_price != new_price")
    )
    sold = (
        dated_lines.filter("quantity > 0")
        .distinct()
        .groupBy("productid", F.col("order_date").alias("day"))
        .agg(F.sum(F.col("quantity").cast("long")).alias("units"))
    )
    around = changed.withColumn("offset", F.explode(F.sequence(F.lit(-days), F.lit(days)))).withColumn("day", F.date_add("changed_on", F.col("offset")))

    def units(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("units"))), F.lit(0).cast("long"))

    return (
        around.join(sold, ["productid", "day"], "left")
        .groupBy(*changed.columns)
        .agg(units(F.col("offset") < 0).alias("units_before"), units(F.col("offset") > 0).alias("units_after"))
    )


def bought_together(shop: Shop) -> DataFrame:
    """Pairs of products in the same order, with ``lift``: how much more often
    than if they were bought independently."""
    known = valid_lines(shop.orderlines, shop.orders).join(shop.products.select("productid"), "productid", "left_semi")
    baskets = known.select("orderid", "productid").distinct()
    holding = baskets.groupBy("productid").agg(F.count("*").alias("n"))
    pairs = (
        baskets.withColumnRenamed("productid", "productid_a")
        .join(baskets.withColumnRenamed("productid", "productid_b"), "orderid")
        .filter("productid_a < productid_b")
        .groupBy("productid_a", "productid_b")
        .agg(F.count("*").alias("orders"))
    )
    all_orders = baskets.agg(F.count_distinct("orderid").alias("n")).scalar()
    return (
        pairs.join(holding.select(F.col("productid").alias("productid_a"), F.col("n").alias("n_a")), "productid_a")
        .join(holding.select(F.col("productid").alias("productid_b"), F.col("n").alias("n_b")), "productid_b")
        .select("productid_a", "productid_b", "orders", (F.col("orders").cast("double") * all_orders / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))
    )


def category_margins(shop: Shop) -> DataFrame:
    """Revenue, import cost and gross margin of delivered lines per order month
    and category, at current prices."""
    delivered = distinct_orders(shop.orders).filter(F.col("order_status") == DELIVERED)
    priced = shop.products.select("productid", "categoryid", "import_price", sale_price().alias("product_price"))
    units = F.col("units")
    return (
        positive_lines(shop.orderlines)
        .join(delivered.select("orderid", month_start().alias("month")), "orderid")
        .groupBy("month", "productid")
        .agg(F.sum(F.col("quantity").cast("long")).alias("units"))
        .join(priced, "productid")
        .groupBy("month", "categoryid")
        .agg(
            F.sum(units).alias("units"),
            F.sum(units * F.col("product_price")).alias("revenue"),
            F.sum(units * F.col("import_price")).alias("cost"),
        )
        .withColumn("margin", F.col("revenue") - F.col("cost"))
    )


def customer_retention(shop: Shop) -> DataFrame:
    """How many customers won in a month order again in each later month, and for
    how much.  Guest orders are left out."""
    monthly = (
        order_totals(shop.orders, shop.orderlines, shop.products)
        .filter(F.col("customerid").isNotNull())
        .groupBy("customerid", month_start().alias("month"))
        .agg(F.sum("order_price").alias("value"))
    )
    won = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customerid")))
    later = F.months_between("month", "cohort_month").cast("int")
    counted = won.groupBy("cohort_month", later.alias("months_after")).agg(F.count("*").alias("customers"), F.sum("value").alias("value"))
    # Everyone of a cohort orders in its first month.
    sizes = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", sizes).select(
        "cohort_month", "months_after", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retained"), "value"
    )


def backorders(shop: Shop) -> DataFrame:
    """Open order lines that the stock can't serve, earliest orders served first.

    Units asked for are summed by day before lines are lined up within a day, so
    a best seller's lines are never ordered in one task."""
    orders = distinct_orders(shop.orders).select("orderid", "customerid", "order_date", F.col("order_status").isin(*OPEN_STATUSES).alias("is_open"))
    stocked = shop.products.filter(F.col("opening_stock").isNotNull()).select("productid", F.col("opening_stock").cast("long").alias("opening_stock"))
    lines = positive_lines(shop.orderlines).join(orders, "orderid").withColumn("is_open", F.coalesce("is_open", F.lit(False)))
    units = F.col("quantity").cast("long")
    days = lines.groupBy("productid", "order_date").agg(
        F.sum(F.when(F.col("is_open"), units).otherwise(0)).alias("asked"), F.sum(F.when(F.col("is_open"), 0).otherwise(units)).alias("taken")
    )
    product = Window.partitionBy("productid")
    before = product.orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    left = (
        days.withColumn("taken", F.sum("taken").over(product))
        .withColumn("asked_before", F.coalesce(F.sum("asked").over(before), F.lit(0)))
        .join(stocked, "productid")
        .select("productid", "order_date", (F.greatest(F.col("opening_stock") - F.col("taken"), F.lit(0)) - F.col("asked_before")).alias("left"))
    )
    in_day = Window.partitionBy("productid", "order_date").orderBy("orderid", "quantity").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lines.filter("is_open")
        .withColumn("asked", F.sum(units).over(in_day))
        .join(left, ["productid", "order_date"])
        .withColumn("short_units", F.least(units, F.col("asked") - F.col("left")))
        .filter("short_units > 0")
        .select("orderid", "productid", "quantity", "customerid", "order_date", "short_units")
    )


def demand_forecast(dated_lines: DataFrame, products: DataFrame, first_day: str, weeks: int = 24, recent_weeks: int = 8) -> DataFrame:
    """Units of each product expected to be ordered in the four weeks from ``first_day``.

    The shop's demand of the last ``recent_weeks`` carries on, shared out by what
    each product sold over ``weeks``, which few sales a week blur less.  A line
    counts with at most twice the units that 99 of 100 lines stay within, so that
    rare bulk orders don't repeat.  Nothing from ``first_day`` on is read."""
    day = F.lit(first_day).cast("date")
    past = (
        dated_lines.filter((F.col("order_date") < day) & (F.col("order_date") >= F.date_sub(day, 7 * weeks)) & (F.col("quantity") > 0))
        .distinct()
        .join(products.select("productid"), "productid", "left_semi")
    )
    most = past.agg(2 * F.percentile("quantity", F.lit(0.99))).scalar()
    is_recent = F.col("order_date") >= F.date_sub(day, 7 * recent_weeks)
    sold = past.withColumn("units", F.least(F.col("quantity").cast("double"), most)).groupBy("productid").agg(
        F.sum("units").alias("units"), F.coalesce(F.sum(F.when(is_recent, F.col("units"))), F.lit(0.0)).alias("recent_units")
    )
    rate = sold.agg(F.sum("recent_units") * 4 / recent_weeks / F.sum("units")).scalar()
    return products.select("productid").join(sold, "productid", "left").select(
        "productid", F.coalesce(F.col("units") * rate, F.lit(0.0)).alias("expected_units")
    )
