"""History-dependent figures: values as of the time a change happened.

The shop's triggers value an order-line change at the product price in force
when the change commits, so a line added at one price and removed after a
repricing leaves a residue in the order total.  Reproducing that needs the
price as of each line change: an as-of join of line images against the
product feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspark.functions.expressions import sale_price
from shopspark.operators.changes import distinct_changes, signed_images, with_deltas
from shopspark.operators.derive import order_totals, product_prices


def price_events(product_changes: DataFrame) -> DataFrame:
    """``productid, ts, seq, change_id, price`` per distinct product change;
    ``price`` is NULL for a delete (the product then prices nothing)."""
    return distinct_changes(product_changes).select(
        F.coalesce(F.col("new.productid"), F.col("old.productid")).alias("productid"),
        "ts",
        "seq",
        "change_id",
        F.when(F.col("new").isNotNull(), sale_price("new.original_price", "new.discount")).alias("price"),
        F.col("new").isNull().alias("deleted"),
    )


def prices_as_of(images: DataFrame, product_changes: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_price`` in force at each image's ``ts``.

    ``images`` needs ``productid`` and ``ts``.  The latest product change with
    ``ts`` at or before the image (ties by seq, then change_id) sets the price;
    a delete prices the image as NULL; without any earlier change the snapshot
    price applies.

    Images and changes of a product are lined up hour by hour.  Each hour starts
    with the last change of the hours before it, so no image is paired with a
    product's whole history, and the images of a best seller spread over tasks.
    """
    events = (
        price_events(product_changes)
        .filter(F.col("productid").isNotNull() & F.col("ts").isNotNull())
        .select("productid", "ts", F.struct("ts", "seq", "change_id", "price", "deleted").alias("_event"))
    )
    timeline = (
        images.withColumn("_is_image", F.lit(True))
        .unionByName(events.withColumn("_is_image", F.lit(False)), allowMissingColumns=True)
        .withColumn("_hour", F.date_trunc("hour", "ts"))
    )
    hours = timeline.groupBy("productid", "_hour").agg(F.max("_event").alias("_last"))
    earlier = Window.partitionBy("productid").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("productid", "_hour", F.max("_last").over(earlier).alias("_carried"))
    # Changes at the very time of an image count: equal times share a frame.
    so_far = Window.partitionBy("productid", "_hour").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    snapshot = product_prices(products).withColumnRenamed("product_price", "_snapshot_price")
    return (
        timeline.withColumn("_event", F.max("_event").over(so_far))
        .filter("_is_image")
        .join(carried, ["productid", "_hour"], "left")
        .withColumn("_event", F.coalesce("_event", "_carried"))
        .join(snapshot, "productid", "left")
        .withColumn(
            "product_price",
            F.when(F.col("_event").isNull(), F.col("_snapshot_price")).otherwise(F.col("_event.price")),
        )
        .drop("_event", "_carried", "_hour", "_is_image", "_snapshot_price")
    )


def order_totals_at_change_time_prices(
    orders: DataFrame,
    orderlines: DataFrame,
    products: DataFrame,
    line_changes: DataFrame,
    product_changes: DataFrame,
) -> DataFrame:
    """``orderid, order_price, order_count`` from snapshot totals moved by line
    changes valued at the price in force when each change happened."""
    known = products.select("productid")
    images = (
        signed_images(distinct_changes(line_changes))
        .filter(F.col("quantity") > 0)
        .join(known, "productid", "left_semi")
    )
    priced = prices_as_of(images, product_changes, products).filter(F.col("product_price").isNotNull())
    deltas = priced.groupBy("orderid").agg(
        F.sum(F.col("sign") * F.col("quantity").cast("long") * F.col("product_price")).alias("price_delta"),
        F.sum(F.col("sign").cast("long")).alias("count_delta"),
    )
    base = order_totals(orders, orderlines, products).select("orderid", "order_price", "order_count")
    return with_deltas(
        base, deltas, "orderid", {"order_price": "price_delta", "order_count": "count_delta"}
    ).select("orderid", "order_price", "order_count")


def product_versions(products: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Every version of each product with the period it was in force, from
    ``valid_from`` (null: from the start) up to, not including, ``valid_to``
    (null: still in force)."""
    first = products.select("productid", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("long").alias("seq"),
                            F.lit(None).cast(product_changes.schema["change_id"].dataType).alias("change_id"),
                            "categoryid", sale_price().alias("product_price"), F.lit(False).alias("removed"))
    later = distinct_changes(product_changes).select(
        F.when(F.col("new").isNotNull(), F.col("new.productid")).otherwise(F.col("old.productid")).alias("productid"),
        F.col("ts").alias("valid_from"),
        "seq",
        "change_id",
        F.col("new.categoryid").alias("categoryid"),
        sale_price("new.original_price", "new.discount").alias("product_price"),
        F.col("new").isNull().alias("removed"),
    )
    in_order = Window.partitionBy("productid").orderBy("valid_from", "seq", "change_id")
    return (
        first.unionByName(later)
        .withColumn("valid_to", F.lead("valid_from").over(in_order))
        .filter("NOT removed")
        .select("productid", "valid_from", "valid_to", "categoryid", "product_price")
    )


def priced_sales(dated_lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Distinct lines with a positive quantity, at the price in force at 00:00 UTC
    on their order day; null without a version in force.

    Prices are looked up once per product and day with sales, so a best seller's
    lines are never lined up with its versions."""

    def first_day(ts: str) -> Column:
        return F.date_from_unix_date(F.ceil(F.unix_micros(ts) / 86_400_000_000).cast("int"))

    sales = dated_lines.filter("quantity > 0").distinct()
    periods = versions.select(
        "productid",
        F.coalesce(first_day("valid_from"), F.to_date(F.lit("0001-01-01"))).alias("order_date"),
        F.struct(first_day("valid_to").alias("until"), "categoryid", "product_price").alias("version"),
    ).filter("version.until IS NULL OR order_date < version.until")
    wanted = sales.select("productid", "order_date").distinct().withColumn("wanted", F.lit(True))
    so_far = Window.partitionBy("productid").orderBy("order_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = F.col("version.until").isNull() | (F.col("order_date") < F.col("version.until"))
    prices = (
        wanted.unionByName(periods, allowMissingColumns=True)
        .withColumn("version", F.last("version", ignorenulls=True).over(so_far))
        .filter(F.col("wanted") & F.col("version").isNotNull() & in_force)
        .select("productid", "order_date", "version.categoryid", "version.product_price")
    )
    return sales.join(prices, ["productid", "order_date"], "left").select(
        "line_id", "orderid", "productid", "order_date", "quantity", "categoryid", "product_price",
        (F.col("quantity").cast("long") * F.col("product_price")).alias("amount"),
    )
