"""Personal offers: products that a customer has not bought yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopspark.operators.keys import assign_keys
from shopspark.sources.tables import Shop

WHOLE_SHOP = ""


def recommend_products(shop: Shop, before: str, suggestions: int = 10, own_taste: float = 0.5) -> DataFrame:
    """``customerid, position, productid``: the best new products for every
    customer with a purchase before the day ``before``.

    A product scores the number of customers who bought it.  In the customer's
    own categories it scores more, by ``own_taste`` times the category's share of
    the customer's products.  Ties go to the smaller productid; nothing from
    ``before`` on is read.

    Products are lined up by their buyers, in the whole shop and in each category.
    Whoever owns n products of such a list finds enough new ones in its first
    n + ``suggestions`` places, so nobody is compared with the whole catalogue and
    the work grows with the purchases.
    """
    lists = F.explode(F.array(F.lit(WHOLE_SHOP), F.col("categoryid").cast("string"))).alias("list")
    orders = shop.orders.filter((F.col("order_date") < F.lit(before).cast("date")) & F.col("customerid").isNotNull())
    owned = (
        shop.orderlines.filter("quantity > 0")
        .join(orders.select("orderid", "customerid"), "orderid")
        .select("customerid", "productid")
        .distinct()
        .join(shop.products.select("productid", "categoryid"), "productid")
        .checkpoint()
    )

    buyers = owned.groupBy("productid").agg(F.count("*").alias("buyers"))
    listed = shop.products.select("productid", lists).join(buyers, "productid", "left").fillna(0, ["buyers"])
    numbered = assign_keys(listed, ["list", F.desc("buyers"), "productid"], 1, key="number")
    starts = numbered.groupBy("list").agg((F.min("number") - 1).alias("start"))
    places = numbered.join(starts, "list").select("list", (F.col("number") - F.col("start")).alias("place"), "productid", "buyers")

    held = owned.select("customerid", lists).groupBy("customerid", "list").agg(F.count("*").alias("n"))
    # Everything a customer owns is in the list of the whole shop, so that is the largest.
    share = F.col("n") / F.max("n").over(Window.partitionBy("customerid"))
    weight = F.when(F.col("list") == WHOLE_SHOP, 1.0).otherwise(1 + own_taste * share)
    wanted = held.withColumn("weight", weight).withColumn("place", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n") + suggestions)))
    offers = wanted.join(places, ["list", "place"]).select("customerid", "productid", (F.col("buyers") * F.col("weight")).alias("score"))

    known = owned.select("customerid", "productid", F.lit(None).cast("double").alias("score"))
    scored = (
        offers.unionByName(known)
        .groupBy("customerid", "productid")
        .agg(F.max("score").alias("score"), F.bool_or(F.col("score").isNull()).alias("is_owned"))
        .filter("NOT is_owned")
    )
    best = Window.partitionBy("customerid").orderBy(F.desc("score"), "productid")
    return scored.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= suggestions).select("customerid", "position", "productid")
