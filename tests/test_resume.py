"""Jobs that persist state: versioned publication is atomic and idempotent,
a stopped replay resumes where it stopped, and a restarted stream ends where
a batch run over the whole feed ends, replayed records included."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopspark.operators import changes
from shopspark.plans import publishing
from shopspark.sources import store
from shopspark.sources.tables import load_feed, load_shop
from shopspark.streaming import feeds
from tests.conftest import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_publish_is_atomic_and_idempotent(spark, tmp_path):
    root = str(tmp_path / "pub")
    a = spark.range(3).withColumnRenamed("id", "x")
    b = spark.range(5).withColumnRenamed("id", "y")
    assert store.latest_version(spark, root) is None
    v1 = store.publish(spark, root, {"a": a, "b": b}, version="v1")
    # a writer that stopped before committing leaves files but no version
    a.write.parquet(f"{root}/versions/v2/stopped/a")
    assert store.latest_version(spark, root) == "v1"
    v2 = store.publish(spark, root, {"a": a.filter("x > 0"), "b": b.filter("y > 0")}, version="v2")
    assert store.latest_version(spark, root) == "v2"
    assert store.read_published(spark, root, "a").count() == 2
    assert store.read_published(spark, root, "b", v1).count() == 5
    # publishing a committed version again changes nothing
    assert store.publish(spark, root, {"a": spark.range(100).withColumnRenamed("id", "x")}, version=v2) == v2
    assert store.read_published(spark, root, "a", v2).count() == 2


def test_ingest_is_repeatable_and_counts_add_up(spark, tmp_path):
    folder = data_dir("odd")
    first = str(tmp_path / "one")
    second = str(tmp_path / "two")
    report = publishing.shop_snapshot_ingest(spark, folder, first)
    again = publishing.shop_snapshot_ingest(spark, folder, second)
    assert rows(report) == rows(again)
    for r in report.collect():
        assert r["rows_kept"] + r["rows_rejected"] == r["rows_read"]
        for part in ("clean", "quarantine"):
            one = store.read_published(spark, first, f"{part}/{r['table_name']}")
            two = store.read_published(spark, second, f"{part}/{r['table_name']}")
            assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_stream_restart_with_replays_equals_batch(spark, tmp_path):
    folder = data_dir("sf0.001")
    shop = load_shop(spark, folder)
    feed = load_feed(spark, folder, "line_changes")
    incoming = str(tmp_path / "incoming")
    ordered = feed.orderBy("seq", "change_id").collect()
    half = len(ordered) // 2
    schema = feed.schema
    spark.createDataFrame(ordered[:half], schema).write.parquet(os.path.join(incoming, "part1"))
    stream = feeds.read_stream(spark, incoming + "/*", "line_changes")
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    feeds.stream_inventory(stream, shop.products, shop.orderlines, shop.orders, sink, checkpoint)
    # the second delivery repeats ten records of the first one
    spark.createDataFrame(ordered[half:] + ordered[:10], schema).write.parquet(os.path.join(incoming, "part2"))
    stream = feeds.read_stream(spark, incoming + "/*", "line_changes")
    result = feeds.stream_inventory(stream, shop.products, shop.orderlines, shop.orders, sink, checkpoint)
    batch = changes.apply_inventory_changes(shop.products, shop.orderlines, shop.orders, feed)
    assert rows(result.select("productid", "total_sale", "stock")) == rows(batch.select("productid", "total_sale", "stock"))


def test_keyed_sink_compaction_keeps_the_latest_row_per_key(spark, tmp_path):
    sink = feeds.KeyedSink(str(tmp_path / "sink"), ["k"], compact_every=2)
    empty = "k bigint, v bigint"
    want = {}
    for batch in range(7):
        data = [(batch % 3, batch * 10), (batch + 100, batch), (None, batch)]
        sink.write(spark.createDataFrame(data, empty), batch)
        for k, v in data:
            want[k] = v
        sink.compact(spark)
        got = {r["k"]: r["v"] for r in sink.current(spark, empty).collect()}
        assert got == want
    versions = {r["version"] for r in store.committed_versions(spark, sink.root).collect()}
    assert any(v.endswith(feeds.KeyedSink.COMPACTED) for v in versions)


def test_adding_sink_sums_over_batches_and_compactions(spark, tmp_path):
    sink = feeds.KeyedSink(str(tmp_path / "sink"), ["k"], add=True, compact_every=2)
    for batch in range(5):
        sink.write(spark.createDataFrame([(1, batch), (batch, 10)], "k bigint, v bigint"), batch)
        sink.write(spark.createDataFrame([(1, 999)], "k bigint, v bigint"), batch)  # a batch is written once
        sink.compact(spark)
    assert {r["k"]: r["v"] for r in sink.current(spark, "k bigint, v bigint").collect()} == {0: 10, 1: 20, 2: 10, 3: 10, 4: 10}


def test_a_lookup_reads_only_touched_buckets(spark, tmp_path):
    table = spark.range(5_000).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 2)
    lookup = feeds.Lookup(table, "k", str(tmp_path / "base"))
    keys = spark.createDataFrame([(7,), (7,), (4_999,), (None,)], "k bigint")
    touched = lookup.touched_by(keys)
    assert {(r["k"], r["v"]) for r in keys.join(touched, "k").collect()} == {(7, 14), (4_999, 9_998)}
    assert touched.select(F.input_file_name()).distinct().count() <= 3
    assert "PartitionFilters: [_bucket" in touched._jdf.queryExecution().executedPlan().toString()
