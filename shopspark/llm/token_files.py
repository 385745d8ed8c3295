"""Compact files of token ids.

Documents are stored in ascending order of their ids, in blocks of about
``BLOCK_TOKENS`` tokens.  Within a block, token ids are replaced by their
frequency rank, so that the common ones fit in one byte.  The bytes of all
ranks stand in ``data``, without their leading zeros; ``control`` holds two
bits per token with the number of its bytes.  ``ranks`` gives the ids back.
Blocks are rows of a Parquet table, so any store that Spark writes will do, and
a block can be read without the others.

Defined results: a null or empty text is one end token; null ids come first;
repeated rows are stored each; an empty table gives an empty file.  Columns
other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopspark.llm import tables, tokens
from shopspark.sources import store

BLOCK_TOKENS = 1_000_000
# Words keep the space before them here, so there are more to remember; a worker needs about 100 MB for them.
MEMORY_WORDS = 250_000
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

_BLOCK = "shard int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, ranks binary, control binary, data binary"
# Bytes taken by the four tokens of every possible control byte.
_WIDTHS = np.array([[(c >> 2 * i & 3) + 1 for i in range(4)] for c in range(256)], np.uint8)
_COLUMNS = np.arange(4, dtype=np.uint8)


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ranks, control, data) of unsigned 32-bit ids."""
    if ids.max(initial=0) < BLOCK_TOKENS:  # counted without sorting them
        counts = np.bincount(ids)
        known, places = np.flatnonzero(counts), (np.cumsum(counts > 0) - 1)[ids]
        counts = counts[known]
    else:
        known, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(known), "<u4")
    rank[order] = np.arange(len(known))
    values = rank[places]
    widths = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[: len(ids)] = widths - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[_COLUMNS < widths[:, None]]
    return known[order].astype("<u4").tobytes(), control.astype(np.uint8).tobytes(), data.tobytes()


def decode_block(ranks: bytes, control: bytes, data: bytes, n_tokens: int) -> np.ndarray:
    """The ids that ``encode_block`` was given."""
    widths = _WIDTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n_tokens]
    values = np.zeros((n_tokens, 4), np.uint8)
    values[_COLUMNS < widths[:, None]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranks, "<u4")[values.view("<u4").reshape(-1)]


def write_tokens(docs: DataFrame, out: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write them to the new folder ``out``."""
    end = end_id.to_bytes(4, "little")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, start, encode = TaskContext.get().partitionId(), 0, tokens.encoder(path, MEMORY_WORDS).encode
        ids, held, size = [], [], 0

        def block() -> pd.DataFrame:
            lengths = [len(i) // 4 for i in ids]
            parts = encode_block(np.frombuffer(b"".join(ids), "<u4"))
            return pd.DataFrame([(shard, start, size, held, lengths, *parts)], columns=[c.split()[0] for c in _BLOCK.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"]):
                ids.append(encode(text or "") + end)
                held.append(None if doc_id is None else int(doc_id))
                size += len(ids[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    start, ids, held, size = start + size, [], [], 0
        if ids:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    store.materialize(ordered.mapInPandas(blocks, _BLOCK), out)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: doc_id, start (tokens before it), n_tokens and
    ids (little-endian unsigned 32-bit integers)."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                raw = decode_block(b.ranks, b.control, b.data, b.n_tokens).tobytes()
                ends = np.cumsum(b.lengths)
                starts = ends - b.lengths
                ids = [raw[4 * s : 4 * e] for s, e in zip(starts, ends)]
                yield pd.DataFrame({"doc_id": pd.array(b.doc_ids, "Int64"), "start": b.start + b.before + starts, "n_tokens": b.lengths, "ids": ids})

    stored = spark.read.parquet(path)
    # One row per shard: as many as the write had tasks.
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return stored.join(F.broadcast(before), "shard").mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")


def token_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token ids, then list what the files hold."""
    out = store.work_root(spark, "token_files")
    write_tokens(tables.read(spark, root, "documents"), out, tokens.tokenizer_file(TOKENIZER))
    return read_tokens(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
