"""Change records: applying them to snapshots and maintaining figures from them.

A change record is ``change_id, seq, ts, op, old, new`` where ``old`` and
``new`` are row images (``old`` NULL on insert, ``new`` NULL on delete) and
``seq`` orders commits.  Records replayed into a feed carry the same
``change_id`` and are counted once.

Two shapes of work are built from them:

* **Merging** a feed into a snapshot.  The latest record per key is chosen
  with ``max(struct(seq, change_id, ...))``, a partial aggregate, so a key
  with many changes is combined map-side instead of sorted in one task.
* **Incremental figures.**  Each record expands into signed rows, ``-1`` for
  the old image and ``+1`` for the new one, so the insert, delete, update and
  move cases of every counter become one grouped sum that does not depend on
  batch boundaries or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.functions.expressions import sale_price
from shopspark.operators.derive import (
    ORDER_COLUMNS,
    cart_counts,
    distinct_orders,
    order_totals,
    product_inventory,
    product_prices,
    units_sold,
    with_inventory,
)
from shopspark.schema import DELIVERED, PRODUCT_IMAGE

LINE_COLUMNS = ["orderid", "productid", "quantity"]
CART_COLUMNS = ["customerid", "productid", "quantity"]
PRODUCT_IMAGE_COLUMNS = [f.name for f in PRODUCT_IMAGE.fields]


def distinct_changes(feed: DataFrame) -> DataFrame:
    """One record per ``change_id``; replayed records are identical copies."""
    return feed.dropDuplicates(["change_id"])


def image_columns(feed: DataFrame) -> list[str]:
    return [f.name for f in feed.schema["new"].dataType.fields]


def signed_images(changes: DataFrame) -> DataFrame:
    """``change_id, seq, ts, sign`` plus the image columns: ``-1`` for each
    non-NULL old image and ``+1`` for each non-NULL new image."""
    cols = image_columns(changes)
    sides = F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("old").alias("image")),
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("image")),
    )
    return (
        changes.select("change_id", "seq", "ts", F.explode(sides).alias("_side"))
        .filter(F.col("_side.image").isNotNull())
        .select("change_id", "seq", "ts", F.col("_side.sign").alias("sign"), *[F.col(f"_side.image.{c}").alias(c) for c in cols])
    )


# --------------------------------------------------------------------------
# Merging a feed into a snapshot


def apply_touch_changes(snapshot: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply changes where a record touches the key of both of its images.

    For every touched key the touching record with the highest
    ``(seq, change_id)`` decides: if its new image has the key, the key holds
    exactly that image; otherwise the key is absent.  Keys no record touches
    keep all their snapshot rows, even several distinct rows per key.
    """
    keys = list(keys)
    cols = image_columns(changes)
    sides = F.array(
        F.struct(F.lit(0).alias("from_new"), F.col("old").alias("image")),
        F.struct(F.lit(1).alias("from_new"), F.col("new").alias("image")),
    )
    touches = (
        distinct_changes(changes)
        .select("seq", "change_id", F.explode(sides).alias("_t"))
        .filter(F.col("_t.image").isNotNull())
        .select(*[F.col(f"_t.image.{k}").alias(k) for k in keys], "seq", "change_id", "_t.from_new", F.col("_t.image").alias("image"))
    )
    decided = touches.groupBy(*keys).agg(
        F.max(F.struct("seq", "change_id", "from_new", "image")).alias("_w")
    )
    present = decided.filter(F.col("_w.from_new") == 1).select(*[F.col(f"_w.image.{c}").alias(c) for c in cols])
    kept = snapshot.distinct().join(decided.select(*keys), keys, "left_anti")
    return kept.select(*cols).unionByName(present)


def apply_line_changes(orderlines: DataFrame, line_changes: DataFrame) -> DataFrame:
    """The order-line snapshot after a batch of inserts, deletes, quantity
    edits, product swaps and moves to another order."""
    return apply_touch_changes(orderlines.select(*LINE_COLUMNS), line_changes, ["orderid", "productid"])


def cart_merge(cartlines: DataFrame, cart_changes: DataFrame) -> DataFrame:
    """The cart snapshot after a batch of adds, removals, edits and moves."""
    return apply_touch_changes(cartlines.select(*CART_COLUMNS), cart_changes, ["customerid", "productid"])


def latest_images(changes: DataFrame, key: str) -> DataFrame:
    """``key, seq, change_id, image`` of the deciding record per key.

    A record names the key of its new image, or of its old image when the new
    one is NULL (a delete).  ``image`` is NULL for a delete.
    """
    named = distinct_changes(changes).withColumn(key, F.coalesce(F.col(f"new.{key}"), F.col(f"old.{key}")))
    return (
        named.groupBy(key)
        .agg(F.max(F.struct("seq", "change_id", F.col("new").alias("image"))).alias("_w"))
        .select(key, "_w.seq", "_w.change_id", F.col("_w.image").alias("image"))
    )


def merge_latest(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert a feed into a keyed snapshot: the latest record per key wins,
    a delete removes the row, keys the feed never names keep their row."""
    cols = image_columns(changes)
    decided = latest_images(changes, key)
    upserts = decided.filter(F.col("image").isNotNull()).select(*[F.col(f"image.{c}").alias(c) for c in cols])
    kept = snapshot.join(decided.select(key), key, "left_anti")
    return kept.select(*cols).unionByName(upserts)


def order_feed_merge(orders: DataFrame, order_changes: DataFrame) -> DataFrame:
    """Current orders after upserting the order feed into the snapshot."""
    return merge_latest(distinct_orders(orders).select(*ORDER_COLUMNS), order_changes, "orderid")


def catalog_merge(products: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Current catalogue (the seven imaged columns) after upserting the product feed."""
    return merge_latest(products.select(*PRODUCT_IMAGE_COLUMNS), product_changes, "productid")


def full_catalog_merge(products: DataFrame, product_changes: DataFrame) -> DataFrame:
    """All product columns after the feed.  Columns that it does not carry stay
    as they are; products that it adds open with stock 0."""
    kept = [c for c in products.columns if c not in PRODUCT_IMAGE_COLUMNS]
    before = products.select("productid", *kept, F.lit(True).alias("_listed"))
    merged = catalog_merge(products, product_changes).join(before, "productid", "left")
    opening = F.when(F.col("_listed").isNull(), F.lit(0)).otherwise(F.col("opening_stock"))
    return merged.withColumn("opening_stock", opening.cast("long")).select(*products.columns)


def catalog_merge_reprice(products: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Merged catalogue with every product's sale price recomputed."""
    return catalog_merge(products, product_changes).withColumn("product_price", sale_price())


def reprice_products(products: DataFrame, product_changes: DataFrame) -> DataFrame:
    """``productid, old_price, new_price`` for surviving products whose
    discount or list price changed; renames alone give no row."""
    final = catalog_merge(products, product_changes).select(
        "productid", F.col("discount").alias("_d"), F.col("original_price").alias("_p")
    )
    return (
        products.select("productid", "discount", "original_price")
        .join(final, "productid")
        .filter(~F.col("discount").eqNullSafe(F.col("_d")) | ~F.col("original_price").eqNullSafe(F.col("_p")))
        .select(
            "productid",
            sale_price("original_price", "discount").alias("old_price"),
            sale_price("_p", "_d").alias("new_price"),
        )
    )


def price_change_records(products: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Change records (old/new price images) for the repriced products."""
    return reprice_products(products, product_changes).select(
        F.lit("U").alias("op"),
        F.struct(F.col("productid"), F.col("old_price").alias("product_price")).alias("old"),
        F.struct(F.col("productid"), F.col("new_price").alias("product_price")).alias("new"),
    )


# --------------------------------------------------------------------------
# Incremental figures


def _known(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    return df.join(ids.select(key), key, "left_semi")


def inventory_deltas(line_changes: DataFrame, orders: DataFrame) -> DataFrame:
    """``productid, delta``: signed units per product of a batch of line changes.

    An image counts when its quantity is positive and its order exists, so an
    insert sells, a delete returns, a swap moves units between products and
    a quantity edit moves the difference.
    """
    images = signed_images(distinct_changes(line_changes)).filter(F.col("quantity") > 0)
    return (
        _known(images, orders, "orderid")
        .groupBy("productid")
        .agg(F.sum(F.col("sign") * F.col("quantity").cast("long")).alias("delta"))
    )


def with_deltas(base: DataFrame, deltas: DataFrame, key: str, pairs: dict[str, str]) -> DataFrame:
    """Add delta columns onto base columns (``pairs`` maps base -> delta column)."""
    out = base.join(deltas, key, "left")
    return out.withColumns(
        {b: F.col(b) + F.coalesce(F.col(d), F.lit(0).cast("long")) for b, d in pairs.items()}
    ).drop(*pairs.values())


def apply_inventory_changes(
    products: DataFrame, orderlines: DataFrame, orders: DataFrame, line_changes: DataFrame
) -> DataFrame:
    """``productid, total_sale, stock`` moved by a batch of line changes,
    without recomputing from all lines."""
    sold = (
        units_sold(orderlines, orders)
        .unionByName(inventory_deltas(line_changes, orders).withColumnRenamed("delta", "total_sale"))
        .groupBy("productid")
        .agg(F.sum("total_sale").alias("total_sale"))
    )
    base = products.select("productid", "opening_stock")
    return with_inventory(base, sold).select("productid", "total_sale", "stock")


def order_total_deltas(line_changes: DataFrame, products: DataFrame) -> DataFrame:
    """``orderid, price_delta, count_delta`` of a batch of line changes at the
    prices of ``products`` as read; moves debit one order and credit another."""
    images = signed_images(distinct_changes(line_changes)).filter(F.col("quantity") > 0)
    return (
        images.join(product_prices(products), "productid")
        .groupBy("orderid")
        .agg(
            F.sum(F.col("sign") * F.col("quantity").cast("long") * F.col("product_price")).alias("price_delta"),
            F.sum(F.col("sign").cast("long")).alias("count_delta"),
        )
    )


def apply_order_total_changes(
    orders: DataFrame, orderlines: DataFrame, products: DataFrame, line_changes: DataFrame
) -> DataFrame:
    """``orderid, order_price, order_count`` moved by a batch of line changes."""
    base = order_totals(orders, orderlines, products).select("orderid", "order_price", "order_count")
    return with_deltas(
        base,
        order_total_deltas(line_changes, products),
        "orderid",
        {"order_price": "price_delta", "order_count": "count_delta"},
    ).select("orderid", "order_price", "order_count")


def cart_count_deltas(cart_changes: DataFrame, products: DataFrame) -> DataFrame:
    """``customerid, delta``: +1 per new cart line image, -1 per old one,
    for positive quantities of known products.  Quantity edits net zero."""
    images = signed_images(distinct_changes(cart_changes)).filter(F.col("quantity") > 0)
    return (
        _known(images, products, "productid")
        .groupBy("customerid")
        .agg(F.sum(F.col("sign").cast("long")).alias("delta"))
    )


def apply_cart_changes(
    customers: DataFrame, cartlines: DataFrame, products: DataFrame, cart_changes: DataFrame
) -> DataFrame:
    """``customerid, cart_count`` moved by a batch of cart changes (not clamped)."""
    base = cart_counts(customers, cartlines, products)
    return with_deltas(base, cart_count_deltas(cart_changes, products), "customerid", {"cart_count": "delta"})


def delivery_moves(order_changes: DataFrame) -> DataFrame:
    """Distinct updates that move an order *into* ``delivered``:
    ``change_id, seq, ts, orderid, customerid`` taken from the old image."""
    old_status = F.col("old.order_status")
    return (
        distinct_changes(order_changes)
        .filter(
            (F.col("op") == "U")
            & F.col("old").isNotNull()
            & F.col("new").isNotNull()
            & (F.col("new.order_status") == DELIVERED)
            & ~old_status.eqNullSafe(F.lit(DELIVERED))
        )
        .select("change_id", "seq", "ts", F.col("old.orderid").alias("orderid"), F.col("old.customerid").alias("customerid"))
    )


def priced_delivery_moves(order_changes: DataFrame, totals: DataFrame) -> DataFrame:
    """Delivery moves with the order's total (0 when the order is unknown)."""
    return (
        delivery_moves(order_changes)
        .join(totals.select("orderid", "order_price"), "orderid", "left")
        .withColumn("order_price", F.coalesce(F.col("order_price"), F.lit(0).cast("long")))
    )


def credits_by_customer(moves: DataFrame) -> DataFrame:
    return (
        moves.filter(F.col("customerid").isNotNull())
        .groupBy("customerid")
        .agg(F.sum("order_price").alias("credited"), F.count(F.lit(1)).alias("moves"))
    )


def apply_delivery_credits(
    order_changes: DataFrame, orders: DataFrame, orderlines: DataFrame, products: DataFrame
) -> DataFrame:
    """``customerid, credited, moves``: every move into delivered credits the
    old image's customer with the order's total, re-deliveries included."""
    totals = order_totals(orders, orderlines, products)
    return credits_by_customer(priced_delivery_moves(order_changes, totals))


def credit_total_paid(total_paid: DataFrame, credits: DataFrame) -> DataFrame:
    """Add credited amounts onto ``customerid, total_paid``."""
    return with_deltas(total_paid, credits.select("customerid", "credited"), "customerid", {"total_paid": "credited"})


# --------------------------------------------------------------------------
# Diffs and reconciliation


def _quantity_profile(lines: DataFrame, keys: list[str]) -> DataFrame:
    sentinel = F.lit(1 << 20)
    return lines.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.coalesce(F.col("quantity").cast("int"), sentinel))).alias("_rows"),
        F.sum(F.col("quantity").cast("long")).alias("_sum"),
    )


def snapshot_diff(before: DataFrame, after: DataFrame, keys: Sequence[str], touched: DataFrame) -> DataFrame:
    """Change records ``keys, op, old_quantity, new_quantity`` for the keys
    whose set of rows differs between two snapshots.  Only ``touched`` keys
    can differ, so both sides are restricted to them first."""
    keys = list(keys)
    b = _quantity_profile(before.join(touched, keys, "left_semi"), keys).withColumnsRenamed(
        {"_rows": "_b_rows", "_sum": "old_quantity"}
    )
    a = _quantity_profile(after.join(touched, keys, "left_semi"), keys).withColumnsRenamed(
        {"_rows": "_a_rows", "_sum": "new_quantity"}
    )
    both = b.join(a, keys, "full_outer")
    op = (
        F.when(F.col("_b_rows").isNull(), F.lit("I"))
        .when(F.col("_a_rows").isNull(), F.lit("D"))
        .otherwise(F.lit("U"))
    )
    return both.filter(~F.col("_b_rows").eqNullSafe(F.col("_a_rows"))).select(*keys, op.alias("op"), "old_quantity", "new_quantity")


def touched_keys(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    d = distinct_changes(changes)
    old = d.filter(F.col("old").isNotNull()).select(*[F.col(f"old.{k}").alias(k) for k in keys])
    new = d.filter(F.col("new").isNotNull()).select(*[F.col(f"new.{k}").alias(k) for k in keys])
    return old.unionByName(new).distinct()


def snapshot_diff_changes(orderlines: DataFrame, line_changes: DataFrame) -> DataFrame:
    """Change records derived by comparing the line snapshot before and after a batch."""
    keys = ["orderid", "productid"]
    before = orderlines.select(*LINE_COLUMNS).distinct()
    after = apply_line_changes(orderlines, line_changes)
    return snapshot_diff(before, after, keys, touched_keys(line_changes, keys))


def reconcile_inventory(
    products: DataFrame, orderlines: DataFrame, orders: DataFrame, line_changes: DataFrame
) -> DataFrame:
    """Products whose incrementally maintained units sold disagree with a recomputation."""
    inc = apply_inventory_changes(products, orderlines, orders, line_changes).select(
        "productid", F.col("total_sale").alias("incremental_total_sale")
    )
    new_lines = apply_line_changes(orderlines, line_changes)
    full = product_inventory(products, new_lines, orders).select(
        "productid", F.col("total_sale").alias("recomputed_total_sale")
    )
    return inc.join(full, "productid", "full_outer").filter(
        ~F.col("incremental_total_sale").eqNullSafe(F.col("recomputed_total_sale"))
    )


def reconcile_order_totals(
    orders: DataFrame, orderlines: DataFrame, products: DataFrame, line_changes: DataFrame
) -> DataFrame:
    """Orders whose incrementally maintained totals disagree with a recomputation."""
    inc = apply_order_total_changes(orders, orderlines, products, line_changes).select(
        "orderid", F.col("order_price").alias("incremental_price"), F.col("order_count").alias("incremental_count")
    )
    new_lines = apply_line_changes(orderlines, line_changes)
    full = order_totals(orders, new_lines, products).select(
        "orderid", F.col("order_price").alias("recomputed_price"), F.col("order_count").alias("recomputed_count")
    )
    return (
        inc.join(full, "orderid", "full_outer")
        .filter(
            ~F.col("incremental_price").eqNullSafe(F.col("recomputed_price"))
            | ~F.col("incremental_count").eqNullSafe(F.col("recomputed_count"))
        )
        .select("orderid", "incremental_price", "recomputed_price", "incremental_count", "recomputed_count")
    )


# --------------------------------------------------------------------------
# Bulk mutations


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set several columns where ``condition`` holds; every right-hand side
    reads the row's old values (one projection).  Adds ``changed``."""
    holds = F.coalesce(condition, F.lit(False))
    updated = {c: F.when(holds, expr.cast(df.schema[c].dataType)).otherwise(F.col(c)) for c, expr in assignments.items()}
    return df.withColumns(updated | {"changed": holds})


def update_change_records(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """``op, old, new`` update records for the rows ``update_where`` changes."""
    cols = df.columns
    holds = F.coalesce(condition, F.lit(False))
    new_image = F.struct(
        *[
            (assignments[c].cast(df.schema[c].dataType) if c in assignments else F.col(c)).alias(c)
            for c in cols
        ]
    )
    return df.filter(holds).select(F.lit("U").alias("op"), F.struct(*cols).alias("old"), new_image.alias("new"))


def delete_where(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """(kept rows, delete change records).  A NULL condition keeps the row."""
    hit = F.coalesce(condition, F.lit(False))
    kept = df.filter(~hit)
    records = df.filter(hit).select(
        F.lit("D").alias("op"), F.struct(*df.columns).alias("old"), F.lit(None).cast(df.schema).alias("new")
    )
    return kept, records


SHOP_STATUS_STEPS = (("new order", "order placed"), ("order placed", "in transit"), ("in transit", "delivered"))


def advance_order_status(
    orders: DataFrame, steps: Sequence[tuple[str, str]] = SHOP_STATUS_STEPS
) -> tuple[DataFrame, DataFrame]:
    """Apply bulk ``from -> to`` status moves in sequence.

    Returns (orders with their final status, one update record per move,
    numbered by ``seq`` = step).  Matching is exact; no transition rule is
    enforced.
    """
    stages = [F.col("order_status")]
    for source, target in steps:
        prev = stages[-1]
        stages.append(F.when(prev == F.lit(source), F.lit(target)).otherwise(prev))
    staged = orders.withColumns({f"_s{i}": s for i, s in enumerate(stages)})
    final = staged.withColumn("order_status", F.col(f"_s{len(steps)}")).select(*ORDER_COLUMNS)

    def image(status: str) -> Column:
        return F.struct(*[(F.col(status) if c == "order_status" else F.col(c)).alias(c) for c in ORDER_COLUMNS])

    moves = F.array(
        *[
            F.when(F.col(f"_s{i}") != F.col(f"_s{i + 1}"), F.struct(F.lit(i + 1).alias("seq"), image(f"_s{i}").alias("old"), image(f"_s{i + 1}").alias("new")))
            for i in range(len(steps))
        ]
    )
    records = staged.select(F.explode(F.filter(moves, lambda m: m.isNotNull())).alias("_m")).select(
        F.col("_m.seq").cast("long").alias("seq"), F.lit("U").alias("op"), "_m.old", "_m.new"
    )
    return final, records
