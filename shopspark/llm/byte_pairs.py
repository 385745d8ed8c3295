"""Byte-pair encoding of whole texts, and back, for all new words of a task at once.

Merging word by word looks at the same pairs over and over.  Here the words
that a task has not met yet stand in one array, and an index maps every pair to
all its positions.  The pairs are merged in ascending rank: each step merges
one pair wherever it stands, then adds the pairs that arose to the index.  The
ids of a word are remembered, so a recurring word costs one look-up.

The vocabulary file is a byte-level BPE in the JSON format of the tokenizers
library; the library splits words into pieces, which decides where merges stop.
Truncation and padding are not applied, and no tokens are added.  Strings of
special tokens within a text are ordinary text.

Defined results: null and empty texts have no tokens; repeated rows are encoded
each; an empty table gives an empty result.  Columns other than ``doc_id`` and
``text`` are ignored.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm import tables, tokens

TOKENIZER = "byte_bpe_50k.json"
# Texts are handled in parts of about so many characters, and words are forgotten once so many are known.
PART_CHARS = 2_000_000
MEMORY_WORDS = 400_000

# The characters with the Unicode property White_Space.
_SPACE = "\t-\r \x85\xa0  -     　"
# No piece of a text crosses the end of a word, so words with the space before them can be encoded alone.
_WORDS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_WORD_END = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_GAP = -1


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary file: itself if it
    is printable, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PairMerges:
    """Merges of pairs of ids: ``first[r]`` and ``second[r]`` become ``merged[r]``."""

    def __init__(self, first: np.ndarray, second: np.ndarray, merged: np.ndarray):
        self.first, self.second, self.merged = first, second, merged
        self.base = int(max(first.max(), second.max(), merged.max())) + 1
        keys = first * self.base + second
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]

    def rank(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Ranks of pairs; -1 where there is no such merge."""
        keys = np.where((first < 0) | (second < 0), -1, first * self.base + second)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)

    def apply(self, ids: np.ndarray) -> np.ndarray:
        """Merge within the pieces of ``ids``, which gaps separate and end.
        Places that a merge has used up become -2."""
        ids = ids.copy()
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        after[-1] = 0
        places: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            ranks = self.rank(ids[at], ids[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            starts = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]]) if len(at) else []
            for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(at)]):
                if rank not in places:
                    heappush(active, rank)
                places[rank].append(at[start:end])

        add(np.arange(len(ids) - 1))
        while active:
            rank = heappop(active)
            a, b = self.first[rank], self.second[rank]
            at = np.unique(np.concatenate(places.pop(rank)))
            at = at[(ids[at] == a) & (ids[after[at]] == b)]
            if a == b and len(at) > 1:  # of overlapping pairs, every other one from the left
                start = np.r_[True, after[at[:-1]] != at[1:]]
                run = np.arange(len(at))
                at = at[(run - np.maximum.accumulate(np.where(start, run, 0))) % 2 == 0]
            if not len(at):
                continue
            used = after[at]
            ids[at], ids[used] = self.merged[rank], -2
            after[at] = after[used]
            before[after[at]] = at
            add(np.concatenate([before[at], at]))
        return ids


class BytePairCoder:
    """Encodes and decodes texts with one vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        ids = stored["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        self.merges = PairMerges(*(np.array(c, np.int64) for c in zip(*((ids[a], ids[b], ids[a + b]) for a, b in pairs))))
        letters = byte_letters()
        self.letter_ids = np.full(0x200, _GAP, np.int64)
        self.letter_ids[[ord(c) for c in letters]] = [ids[c] for c in letters]
        self.pieces = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        as_byte = {c: b for b, c in enumerate(letters)}
        self.bytes = {i: bytes(map(as_byte.__getitem__, token)) for token, i in ids.items()}
        self.bytes |= {t["id"]: t["content"].encode() for t in stored["added_tokens"]}
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Encode and remember new words."""
        # Letters for bytes are never space, so a line feed can end pieces and a blank can end words.
        text = "".join("\n".join([p for p, _ in self.pieces(w)]) + " " for w in words)
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        merged = self.merges.apply(self.letter_ids[codes])
        ends = np.cumsum(merged >= 0)[codes == ord(" ")] * 4
        found = merged[merged >= 0].astype("<u4").tobytes()
        self.known.update(zip(words, map(found.__getitem__, map(slice, [0, *ends[:-1]], ends))))

    def encode_batch(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        held: list[list[str]] = []
        size = 0
        for text in texts:
            text = text or ""
            if len(text) > PART_CHARS:
                yield from self._encode(held)
                yield b"".join(i for part in self._parts(text) for i in self._encode([_WORDS.findall(part)]))
                held, size = [], 0
                continue
            held.append(_WORDS.findall(text))
            size += len(text)
            if size > PART_CHARS:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    @staticmethod
    def _parts(text: str) -> Iterator[str]:
        start = 0
        while start < len(text):
            end = _WORD_END.search(text, start + PART_CHARS)
            yield text[start : end.start() if end else len(text)]
            start = end.start() if end else len(text)

    def _encode(self, held: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > MEMORY_WORDS:
            self.known.clear()
        new = list({w for words in held for w in words if w not in self.known})
        if new:
            self.learn(new)
        for words in held:
            yield b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that form no character become U+FFFD, unknown ids nothing."""
        held = np.frombuffer(ids, "<u4").tolist()
        return b"".join([self.bytes.get(i, b"") for i in held]).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def coder(path: str) -> BytePairCoder:
    return BytePairCoder(path)


def encode(text: str | Column, path: str) -> Column:
    """Ids of a text (null: none) as little-endian unsigned 32-bit integers."""
    return F.pandas_udf(lambda texts: pd.Series(list(coder(path).encode_batch(texts.tolist())), dtype=object), "binary")(text)


def decode(ids: str | Column, path: str) -> Column:
    """The text of such ids."""
    return F.pandas_udf(lambda found: found.map(coder(path).decode), "string")(ids)


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Per document: doc_id, n_tokens, and the SHA-256 digests of its ids
    (decimal, joined by commas) and of the text they decode to."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = coder(path)
        for batch in batches:
            rows = []
            for ids in codec.encode_batch(batch["text"].to_pylist()):
                decimal = ",".join(map(str, np.frombuffer(ids, "<u4").tolist()))
                rows.append((len(ids) // 4, sha256(decimal.encode()).hexdigest(), sha256(codec.decode(ids).encode()).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows))], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    return round_trip(tables.read(spark, root, "documents"), tokens.tokenizer_file(TOKENIZER))
