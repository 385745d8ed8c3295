"""Structured Streaming twins of the change-driven operators.

Each stream reads a change feed (or the review feed) as Parquet files
arriving in a folder, reuses the batch expressions of
``shopspark.operators.changes``, and keeps its result in a keyed sink:

* replayed ``change_id`` values are dropped by a checkpointed
  ``dropDuplicates`` state, so a replay is ignored even across restarts;
* running figures are sums of signed deltas, so the result does not depend on
  micro-batch boundaries or arrival order;
* every micro-batch writes the keys it changed into the sink through
  ``foreachBatch``, as a version named by its batch id, so a batch re-run after a
  failure is not applied twice;
* static tables that a micro-batch looks up are stored in buckets of their key,
  and a micro-batch reads only the buckets that its records touch;
* the checkpoint folder holds offsets and state, so a stopped stream resumes
  where it left off.

A sink stores only the keys the stream has touched; each job joins them onto its
static base table once, when the stream has caught up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopspark import schema
from shopspark.functions.expressions import sale_price
from shopspark.operators import changes, derive
from shopspark.sources import store


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a feed (a folder or a glob) under its declared schema."""
    declared = schema.FEEDS.get(table) or schema.TABLES[table]
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(ch in path for ch in "*?["):
        reader = reader.option("basePath", path.rsplit("/", 1)[0])
    return reader.parquet(path)


class KeyedSink:
    """A table of one row per key, written one micro-batch at a time.

    Each batch becomes its own committed version (``batch_id`` as the version
    name), so writes cost the size of the batch, not of the table, and a
    re-executed batch is skipped.  Readers take, per key, the row of the highest
    batch or, with ``add``, the sums over all batches.  ``compact`` publishes
    these rows as a version of their own, from which later reads start.
    """

    COMPACTED = "-compacted"

    def __init__(self, root: str, keys: Sequence[str], add: bool = False, compact_every: int = 32):
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.add = add
        self.compact_every = compact_every

    def write(self, rows: DataFrame, batch_id: int) -> None:
        store.publish(rows.sparkSession, self.root, {"rows": rows.withColumn("_batch", F.lit(batch_id))}, version=f"{batch_id:012d}")

    def _combined(self, spark: SparkSession) -> tuple[DataFrame | None, list[str]]:
        """The row of each key, and the versions written since the last compaction."""
        commits = store.committed_versions(spark, self.root)
        if commits is None:
            return None, []
        # One row per committed version: metadata, not data.
        located = {
            r["version"]: r["location"]
            for r in commits.groupBy("version").agg(F.max("location").alias("location")).collect()
        }
        compactions = sorted(v for v in located if v.endswith(self.COMPACTED))
        covered = int(compactions[-1].removesuffix(self.COMPACTED)) if compactions else -1
        newer = sorted(v for v in located if not v.endswith(self.COMPACTED) and int(v) > covered)
        paths = [f"{located[v]}/rows" for v in compactions[-1:] + newer]
        if not paths:
            return None, []
        rows = spark.read.parquet(*paths)
        values = [c for c in rows.columns if c not in self.keys and c != "_batch"]
        grouped = rows.groupBy(*self.keys)
        if self.add:
            return grouped.agg(*[F.sum(c).alias(c) for c in values], F.max("_batch").alias("_batch")), newer
        latest = grouped.agg(F.max(F.struct("_batch", *values)).alias("_r"))
        return latest.select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in [*values, "_batch"]]), newer

    def current(self, spark: SparkSession, empty_schema: str) -> DataFrame:
        rows, _ = self._combined(spark)
        return spark.createDataFrame([], empty_schema) if rows is None else rows.drop("_batch")

    def compact(self, spark: SparkSession) -> None:
        """Merge the batches written since the last compaction, if there are ``compact_every``."""
        rows, newer = self._combined(spark)
        if rows is not None and len(newer) >= self.compact_every:
            store.publish(spark, self.root, {"rows": rows}, version=f"{int(newer[-1]):012d}{self.COMPACTED}")


def pinned(df: DataFrame, root: str) -> DataFrame:
    """Write a static base table once per stream and read it back, so a resumed
    stream sees the same base."""
    spark = df.sparkSession
    if store.latest_version(spark, root) is None:
        store.publish(spark, root, {"base": df}, version="base")
    return store.read_published(spark, root, "base", "base")


class Lookup:
    """A static table pinned in buckets of its key, for look-ups by micro-batches."""

    BUCKETS = 256

    def __init__(self, df: DataFrame, key: str, root: str):
        self.key = key
        self.bucket = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(self.BUCKETS)).cast("int")
        spark = df.sparkSession
        if store.latest_version(spark, root) is None:
            # A given number keeps Spark from merging many small rows into one task's sort.
            parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
            dealt = df.withColumn("_bucket", self.bucket).repartition(parts, "_bucket")
            store.publish(spark, root, {"base": dealt}, version="base", partition_by={"base": ["_bucket"]})
        self.table = store.read_published(spark, root, "base", "base")

    def touched_by(self, rows: DataFrame) -> DataFrame:
        """The buckets that hold keys of ``rows``; files of others are not read."""
        touched = [r[0] for r in rows.select(self.bucket.alias("bucket")).distinct().collect()]  # at most BUCKETS
        return self.table.filter(F.col("_bucket").isin(touched)).drop("_bucket")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _finish(writer: DataStreamWriter, spark: SparkSession, checkpoint: str) -> None:
    """Run a stream over all that has arrived.

    Its state is kept by RocksDB, on disk: the ids of all changes ever seen
    would not fit in the executors' memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)


def _run(frame: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    def write_once(batch: DataFrame, batch_id: int) -> None:
        held = batch.persist(StorageLevel.DISK_ONLY)  # read for its buckets, then for its rows
        try:
            write(held, batch_id)
        finally:
            held.unpersist()

    _finish(frame.writeStream.outputMode(mode).foreachBatch(write_once), frame.sparkSession, checkpoint)


def _run_deltas(feed: DataFrame, checkpoint: str, deltas: Callable[[DataFrame], DataFrame], sink: KeyedSink) -> None:
    """Write the ``deltas`` of every micro-batch of distinct change records, then compact the sink."""
    _run(feed.dropDuplicates(["change_id"]), checkpoint, lambda batch, batch_id: sink.write(deltas(batch), batch_id))
    sink.compact(feed.sparkSession)


# --------------------------------------------------------------------------
# Running figures


def _settled(current: DataFrame, root: str) -> DataFrame:
    """Publish the maintained table as a new version and read it back."""
    spark = current.sparkSession
    return store.read_published(spark, root, "current", store.publish(spark, root, {"current": current}))


def _positive_images(batch: DataFrame) -> DataFrame:
    return changes.signed_images(batch).filter(F.col("quantity") > 0)


def stream_inventory(
    feed: DataFrame, products: DataFrame, orderlines: DataFrame, orders: DataFrame, sink_root: str, checkpoint: str
) -> DataFrame:
    """Units sold and stock kept current from a stream of line changes."""
    base = pinned(derive.product_inventory(products, orderlines, orders), f"{sink_root}/base")
    known = Lookup(derive.by_order(orders.select("orderid")).distinct(), "orderid", f"{sink_root}/orders")

    def deltas(batch: DataFrame) -> DataFrame:
        images = _positive_images(batch)
        return (
            images.join(known.touched_by(images), "orderid", "left_semi")
            .groupBy("productid")
            .agg(F.sum(F.col("sign") * F.col("quantity").cast("long")).alias("delta"))
        )

    sink = KeyedSink(f"{sink_root}/rows", ["productid"], add=True)
    _run_deltas(feed, checkpoint, deltas, sink)
    moved = sink.current(feed.sparkSession, "productid bigint, delta bigint").withColumn("taken", -F.col("delta"))
    current = changes.with_deltas(base, moved, "productid", {"total_sale": "delta", "stock": "taken"})
    return _settled(current, f"{sink_root}/current")


def stream_order_totals(
    feed: DataFrame, products: DataFrame, orderlines: DataFrame, orders: DataFrame, sink_root: str, checkpoint: str
) -> DataFrame:
    """Order totals and line counts kept current from a stream of line changes."""
    totals = derive.order_totals(orders, orderlines, products).select("orderid", "order_price", "order_count")
    base = pinned(totals, f"{sink_root}/base")
    prices = Lookup(derive.product_prices(products), "productid", f"{sink_root}/prices")

    def deltas(batch: DataFrame) -> DataFrame:
        images = _positive_images(batch)
        return (
            images.join(prices.touched_by(images), "productid")
            .groupBy("orderid")
            .agg(
                F.sum(F.col("sign") * F.col("quantity").cast("long") * F.col("product_price")).alias("price_delta"),
                F.sum(F.col("sign").cast("long")).alias("count_delta"),
            )
        )

    sink = KeyedSink(f"{sink_root}/rows", ["orderid"], add=True)
    _run_deltas(feed, checkpoint, deltas, sink)
    moved = sink.current(feed.sparkSession, "orderid bigint, price_delta bigint, count_delta bigint")
    current = changes.with_deltas(base, moved, "orderid", {"order_price": "price_delta", "order_count": "count_delta"})
    return _settled(current, f"{sink_root}/current")


def stream_cart_counts(
    feed: DataFrame, customers: DataFrame, cartlines: DataFrame, products: DataFrame, sink_root: str, checkpoint: str
) -> DataFrame:
    """Cart line counts kept current from a stream of cart changes."""
    base = pinned(derive.cart_counts(customers, cartlines, products), f"{sink_root}/base")
    known = Lookup(products.select("productid").distinct(), "productid", f"{sink_root}/products")

    def deltas(batch: DataFrame) -> DataFrame:
        images = _positive_images(batch)
        return (
            images.join(known.touched_by(images), "productid", "left_semi")
            .groupBy("customerid")
            .agg(F.sum(F.col("sign").cast("long")).alias("delta"))
        )

    sink = KeyedSink(f"{sink_root}/rows", ["customerid"], add=True)
    _run_deltas(feed, checkpoint, deltas, sink)
    moved = sink.current(feed.sparkSession, "customerid bigint, delta bigint")
    return _settled(changes.with_deltas(base, moved, "customerid", {"cart_count": "delta"}), f"{sink_root}/current")


def stream_total_paid(
    feed: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    orderlines: DataFrame,
    products: DataFrame,
    sink_root: str,
    checkpoint: str,
) -> DataFrame:
    """Credits per customer for every move into delivered, kept current from the
    order feed.  The credited ``total_paid`` of all customers is published at ``{sink_root}/current``."""
    spark = feed.sparkSession
    priced = derive.order_totals(orders, orderlines, products)
    totals = Lookup(priced.select("orderid", "order_price"), "orderid", f"{sink_root}/totals")
    paid = pinned(derive.customer_total_paid(customers, orders, orderlines, products), f"{sink_root}/paid")

    def credits(batch: DataFrame) -> DataFrame:
        moves = changes.delivery_moves(batch)
        return changes.credits_by_customer(changes.priced_delivery_moves(batch, totals.touched_by(moves)))

    sink = KeyedSink(f"{sink_root}/rows", ["customerid"], add=True)
    # Only updates can be credited, so no other record reaches the state of seen ids.
    _run_deltas(feed.filter(F.col("op") == "U"), checkpoint, credits, sink)
    credited = sink.current(spark, "customerid bigint, credited bigint, moves bigint")
    _settled(changes.credit_total_paid(paid, credited), f"{sink_root}/current")
    return credited


# --------------------------------------------------------------------------
# Snapshot maintenance


def stream_order_feed_merge(feed: DataFrame, orders: DataFrame, sink_root: str, checkpoint: str) -> DataFrame:
    """Current orders kept from the order feed; the highest ``(seq, change_id)``
    per order wins, so a late lower-seq record never overwrites a newer one."""
    decided = (
        feed.dropDuplicates(["change_id"])
        .withColumn("orderid", F.coalesce(F.col("new.orderid"), F.col("old.orderid")))
        .groupBy("orderid")
        .agg(F.max(F.struct("seq", "change_id", F.col("new").alias("image"))).alias("_w"))
        .select("orderid", F.col("_w.image").alias("image"))
    )
    sink = KeyedSink(sink_root, ["orderid"])
    _run(decided, checkpoint, sink.write, mode="update")
    sink.compact(feed.sparkSession)
    current = sink.current(feed.sparkSession, f"orderid bigint, image {schema.ORDERS.simpleString()}")
    snapshot = derive.distinct_orders(orders).select(*derive.ORDER_COLUMNS)
    kept = snapshot.join(current.select("orderid"), "orderid", "left_anti")
    upserts = current.filter(F.col("image").isNotNull()).select(
        *[F.col(f"image.{c}").alias(c) for c in derive.ORDER_COLUMNS]
    )
    return kept.unionByName(upserts)


def stream_line_snapshot(feed: DataFrame, orderlines: DataFrame, sink_root: str, checkpoint: str) -> DataFrame:
    """Current order lines kept from the line feed, with the same touch rule
    as ``apply_line_changes``: the latest record touching a key decides it."""
    keys = ["orderid", "productid"]
    sides = F.array(
        F.struct(F.lit(0).alias("from_new"), F.col("old").alias("image")),
        F.struct(F.lit(1).alias("from_new"), F.col("new").alias("image")),
    )
    decided = (
        feed.dropDuplicates(["change_id"])
        .select("seq", "change_id", F.explode(sides).alias("_t"))
        .filter(F.col("_t.image").isNotNull())
        .select(
            F.col("_t.image.orderid").alias("orderid"),
            F.col("_t.image.productid").alias("productid"),
            F.struct("seq", "change_id", F.col("_t.from_new").alias("from_new"), F.col("_t.image").alias("image")).alias("_t"),
        )
        .groupBy(*keys)
        .agg(F.max("_t").alias("_w"))
        .select(*keys, F.col("_w.from_new").alias("from_new"), F.col("_w.image").alias("image"))
    )
    sink = KeyedSink(sink_root, keys)
    _run(decided, checkpoint, sink.write, mode="update")
    sink.compact(feed.sparkSession)
    current = sink.current(
        feed.sparkSession, f"orderid bigint, productid bigint, from_new int, image {schema.ORDERLINES.simpleString()}"
    )
    snapshot = orderlines.select(*changes.LINE_COLUMNS).distinct()
    kept = snapshot.join(current.select(*keys), keys, "left_anti")
    present = current.filter(F.col("from_new") == 1).select(*[F.col(f"image.{c}").alias(c) for c in changes.LINE_COLUMNS])
    return kept.unionByName(present)


# --------------------------------------------------------------------------
# Appending streams


def stream_product_prices(feed: DataFrame, sink_path: str, checkpoint: str) -> DataFrame:
    """A price history row per distinct insert or update of the product feed,
    appended exactly once to a Parquet sink."""
    prices = (
        feed.filter(F.col("new").isNotNull())
        .dropDuplicates(["change_id"])
        .select(
            "change_id",
            "seq",
            F.col("new.productid").alias("productid"),
            sale_price("new.original_price", "new.discount").alias("product_price"),
        )
    )
    writer = prices.writeStream.outputMode("append").format("parquet").option("path", sink_path)
    _finish(writer, feed.sparkSession, checkpoint)
    return feed.sparkSession.read.parquet(sink_path)


def stream_verified_feedback(
    feed: DataFrame, orders: DataFrame, orderlines: DataFrame, sink_root: str, checkpoint: str
) -> DataFrame:
    """Verify reviews on arrival against a static snapshot of delivered
    purchases; kept reviews and rejected ones go to separate tables, each
    micro-batch published once under its batch id."""
    cols = [f.name for f in schema.FEEDBACK.fields]
    bought = Lookup(derive.purchases(orders, orderlines), "customerid", f"{sink_root}-purchases")
    # The state keeps a digest of every review seen, not its text.
    digest = F.sha2(F.to_json(F.struct(*cols)), 256)
    once = feed.select(*cols, digest.alias("_digest")).dropDuplicates(["_digest"]).drop("_digest")
    spark = feed.sparkSession

    def publish(reviews: DataFrame, batch_id: int) -> None:
        batch = reviews.join(bought.touched_by(reviews), ["customerid", "productid"], "left")
        store.publish(
            spark,
            sink_root,
            {
                "reviews": batch.filter(F.col("purchased_date").isNotNull()).select(*cols, "purchased_date"),
                "rejected": batch.filter(F.col("purchased_date").isNull()).select(*cols),
            },
            version=f"{batch_id:012d}",
        )

    _run(once, checkpoint, publish)
    commits = store.committed_versions(spark, sink_root)
    if commits is None:
        return spark.createDataFrame([], f"{schema.FEEDBACK.simpleString()[7:-1]}, purchased_date date")
    locations = [r["location"] for r in commits.groupBy("version").agg(F.max("location").alias("location")).collect()]
    return spark.read.parquet(*[f"{loc}/reviews" for loc in locations])
