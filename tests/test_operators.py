"""Operators on small tables built here, including awkward rows: NULLs,
repeated rows, repeated keys, negative quantities and out-of-range discounts.
Where a rule can be stated directly it is restated in plain Python and the
Spark result compared with it."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopspark import schema
from shopspark.functions.expressions import contains_pattern, sale_price
from shopspark.operators import changes, derive

TS = dt.datetime(2025, 1, 1, 12, 0, 0)


def rows(df, *cols):
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_sale_price_truncates_list_price_before_discount(spark):
    df = spark.createDataFrame(
        [(199, 10), (100, 0), (250, 100), (99, 5), (1000, -5), (12345, None), (None, 3)],
        "original_price bigint, discount int",
    )
    got = [r[0] for r in df.select(sale_price()).collect()]
    assert got == [90, 100, 0, 0, 1050, None, None]


def test_contains_pattern_keeps_wildcards_and_escapes(spark):
    df = spark.createDataFrame(
        [("Galaxy 50% Off",), ("Galaxy 50 Off",), ("a_b",), ("axb",), (None,)], "name string"
    )

    def hits(key):
        return sorted(r[0] for r in df.filter(contains_pattern("name", key)).collect())

    assert hits("galaxy") == ["Galaxy 50 Off", "Galaxy 50% Off"]
    assert hits(r"50\%") == ["Galaxy 50% Off"]
    assert hits("a_b") == ["a_b", "axb"]
    assert hits(r"a\_b") == ["a_b"]
    assert df.filter(contains_pattern("name", F.lit(None).cast("string"))).count() == 0


def test_inventory_ignores_repeats_unknown_orders_and_non_positive_lines(spark):
    products = spark.createDataFrame(
        [(1, 10), (2, 5), (3, 0)], "productid bigint, opening_stock bigint"
    )
    orders = spark.createDataFrame(
        [(100, 7, "delivered"), (100, 7, "delivered"), (101, 8, "new order")],
        "orderid bigint, customerid bigint, order_status string",
    )
    lines = spark.createDataFrame(
        [
            (100, 1, 2),
            (100, 1, 2),  # an identical repeat counts once
            (100, 2, 0),  # zero quantity is not a sale
            (101, 2, -3),  # negative quantity is not a sale
            (101, 2, 4),
            (999, 1, 50),  # order unknown to the snapshot
            (101, 3, None),
        ],
        "orderid bigint, productid bigint, quantity smallint",
    )
    got = rows(derive.product_inventory(products, lines, orders), "productid", "total_sale", "stock")
    assert got == [(1, 2, 8), (2, 4, 1), (3, 0, 0)]


def test_update_where_reads_old_values_and_skips_unknown_conditions(spark):
    df = spark.createDataFrame([(1, 10, 20), (2, 30, 40), (3, None, 5)], "id int, a int, b int")
    out = changes.update_where(df, F.col("a") < 25, {"a": F.col("b"), "b": F.col("a")})
    assert rows(out, "id", "a", "b", "changed") == [(1, 20, 10, True), (2, 30, 40, False), (3, None, 5, False)]


def test_delete_where_keeps_rows_whose_condition_is_unknown(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 0), (3, 0)], "id int, quantity int")
    kept, records = changes.delete_where(df, F.col("quantity") > 1)
    assert rows(kept) == [(2, None), (3, 0), (3, 0)]
    assert [r["old"]["id"] for r in records.collect()] == [1]


def test_advance_order_status_carries_new_orders_to_delivered(spark):
    orders = spark.createDataFrame(
        [(1, 1, None, "new order", "COD"), (2, 1, None, "in transit", "COD"), (3, 1, None, None, "COD")],
        schema.ORDERS,
    )
    final, records = changes.advance_order_status(orders)
    assert rows(final, "orderid", "order_status") == [(1, "delivered"), (2, "delivered"), (3, None)]
    moves = rows(records.select("seq", F.col("new.orderid").alias("o"), F.col("new.order_status").alias("s")))
    assert moves == [(1, 1, "order placed"), (2, 1, "in transit"), (3, 1, "delivered"), (3, 2, "delivered")]


# --------------------------------------------------------------------------
# Applying change feeds: restated rules on generated feeds

KEYS = st.tuples(st.integers(1, 3), st.integers(1, 3))
IMAGE = st.one_of(st.none(), st.tuples(st.integers(1, 3), st.integers(1, 3), st.integers(-1, 4)))


def line_feed(spark, records):
    data = [
        (cid, seq, TS, "U", None if old is None else old, None if new is None else new)
        for cid, seq, old, new in records
    ]
    return spark.createDataFrame(data, schema.FEEDS["line_changes"])


def touch_rule(snapshot, records):
    """For every key some record touches, the touching record with the
    highest (seq, change_id) decides; other keys keep all their distinct rows."""
    best = {}
    for cid, seq, old, new in {r[0]: r for r in records}.values():
        for from_new, image in ((0, old), (1, new)):
            if image is None:
                continue
            key = image[:2]
            rank = (seq, cid, from_new, image)
            if key not in best or rank > best[key]:
                best[key] = rank
    out = [r for r in set(snapshot) if r[:2] not in best]
    out += [rank[3] for rank in best.values() if rank[2] == 1]
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    snapshot=st.lists(st.tuples(st.integers(1, 3), st.integers(1, 3), st.integers(-1, 4)), max_size=8),
    feed=st.lists(st.tuples(st.integers(1, 6), IMAGE, IMAGE), max_size=8),
)
def test_apply_line_changes_follows_the_last_touch_rule(spark, snapshot, feed):
    # change_id doubles as seq, and a replayed change_id repeats its record
    records = [(cid, cid, old, new) for cid, old, new in feed if old is not None or new is not None]
    by_id = {}
    for r in records:
        by_id.setdefault(r[0], r)
    records = list(by_id.values()) + list(by_id.values())[:2]
    snap = spark.createDataFrame(snapshot, schema.ORDERLINES)
    got = rows(changes.apply_line_changes(snap, line_feed(spark, records)))
    assert got == touch_rule(snapshot, records)


def test_merge_latest_upserts_deletes_and_ignores_replays(spark):
    orders = spark.createDataFrame(
        [(1, 1, None, "new order", "COD"), (2, 1, None, "new order", "COD"), (3, 2, None, "delivered", "COD")],
        schema.ORDERS,
    )

    def img(oid, status):
        return (oid, 1, None, status, "COD")

    feed = spark.createDataFrame(
        [
            (10, 1, TS, "U", img(1, "new order"), img(1, "in transit")),
            (11, 2, TS, "U", img(1, "in transit"), img(1, "delivered")),
            (11, 2, TS, "U", img(1, "in transit"), img(1, "delivered")),  # replayed record
            (12, 3, TS, "D", img(2, "new order"), None),
            (13, 4, TS, "I", None, img(4, "order placed")),
        ],
        schema.FEEDS["order_changes"],
    )
    got = rows(changes.order_feed_merge(orders, feed), "orderid", "order_status")
    assert got == [(1, "delivered"), (3, "delivered"), (4, "order placed")]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(feed=st.lists(st.tuples(IMAGE, IMAGE), min_size=1, max_size=10), cut=st.integers(0, 10))
def test_inventory_changes_do_not_depend_on_batch_boundaries(spark, feed, cut):
    products = spark.createDataFrame([(1, 10), (2, 10), (3, 10)], "productid bigint, opening_stock bigint")
    orders = spark.createDataFrame([(1,), (2,)], "orderid bigint")
    lines = spark.createDataFrame([(1, 1, 2), (2, 3, 1)], schema.ORDERLINES)
    records = [(i + 1, i + 1, old, new) for i, (old, new) in enumerate(feed) if old is not None or new is not None]
    whole = changes.apply_inventory_changes(products, lines, orders, line_feed(spark, records))
    first, second = records[:cut], records[cut:]
    empty = line_feed(spark, [])
    step = changes.apply_inventory_changes(products, lines, orders, line_feed(spark, first) if first else empty)
    # the second batch starts from the first batch's units sold
    deltas = changes.inventory_deltas(line_feed(spark, second) if second else empty, orders)
    after = changes.with_deltas(step, deltas, "productid", {"total_sale": "delta"})
    assert rows(whole, "productid", "total_sale") == rows(after, "productid", "total_sale")
    # brute force: signed sum of positive-quantity images of known orders
    expect = {1: 2, 2: 0, 3: 1}
    for _, _, old, new in records:
        for sign, image in ((-1, old), (1, new)):
            if image is not None and image[2] > 0 and image[0] in (1, 2):
                expect[image[1]] += sign * image[2]
    assert rows(whole, "productid", "total_sale") == sorted(expect.items())


def like_regex(key: str) -> str:
    """Brute-force ILIKE '%key%': ``%`` any run, ``_`` one character, a
    backslash makes the next character literal."""
    import re

    out, i = [], 0
    while i < len(key):
        ch = key[i]
        if ch == "\\" and i + 1 < len(key):
            out.append(re.escape(key[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return "(?s).*" + "".join(out) + ".*"
