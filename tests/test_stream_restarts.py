"""Every stream, fed in shuffled parts with a restart and repeated records in
between, ends where the reference SQL ends on the whole feed."""

from __future__ import annotations

import os

import duckdb
import pytest

from shopspark.plans import streams
from tests.compare import assert_same
from tests.conftest import TABLE_NAMES, data_dir

STREAMS = [
    (streams.stream_inventory, "line_changes", streams.STREAM_INVENTORY_SQL),
    (streams.stream_order_totals, "line_changes", streams.STREAM_ORDER_TOTALS_SQL),
    (streams.stream_line_snapshot, "line_changes", streams.STREAM_LINE_SNAPSHOT_SQL),
    (streams.stream_cart_counts, "cart_changes", streams.STREAM_CART_COUNTS_SQL),
    (streams.stream_total_paid, "order_changes", streams.STREAM_TOTAL_PAID_SQL),
    (streams.stream_order_feed_merge, "order_changes", streams.STREAM_ORDER_FEED_MERGE_SQL),
    (streams.stream_product_prices, "product_changes", streams.STREAM_PRODUCT_PRICES_SQL),
    (streams.stream_verified_feedback, "feedback", streams.STREAM_VERIFIED_FEEDBACK_SQL),
]


@pytest.mark.parametrize("job,feed,sql", STREAMS, ids=[s[0].__name__ for s in STREAMS])
def test_restarted_stream_ends_where_sql_ends(spark, tmp_path, job, feed, sql):
    whole, root, state = data_dir("sf0.001"), tmp_path / "shop", str(tmp_path / "state")
    root.mkdir()
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{whole}/{name}.parquet')")
        if name != feed:
            os.symlink(f"{whole}/{name}.parquet", root / f"{name}.parquet")
    first, second = spark.read.parquet(f"{whole}/{feed}.parquet").randomSplit([0.5, 0.5], seed=3)
    first.repartition(2).write.parquet(str(root / f"{feed}.parquet"))
    job(spark, str(root), state_root=state, max_files_per_trigger=1)
    second.union(first.limit(20)).repartition(1).write.mode("append").parquet(str(root / f"{feed}.parquet"))
    assert_same(job(spark, str(root), state_root=state, max_files_per_trigger=1), con, sql)
