"""Packing documents into sequences of a fixed length.

Which lengths share a sequence is decided from the counts of every length, at
most ``CAPACITY`` numbers however large the corpus is:

1. lengths above ``SMALL`` of a sequence are put into groups of equal
   cardinality and rounded up to the longest of their group (linear grouping);
2. for these few sizes, the fullest configurations are found and each is used
   as often as the counts allow;
3. the real documents take the places of the rounded ones;
4. small documents go where they fit best, then into new sequences.

Every document then finds its sequence from its length and its rank among the
documents of that length.  Ranks are counted within hash ranges, so that a
length shared by very many documents is split.

Defined results: a null or empty text is one end token; documents longer than a
sequence are cut into full pieces and a rest; repeated rows are packed each; an
empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopspark.llm import tables, tokens

CAPACITY = 2048
GROUPS = 1024
SMALL = 1 / 3
TOKENIZER = "word_bpe_49k.json"
END_ID = 0
_RANGES = 1024

# The lengths of one sequence in order, each with how often it stands there, and
# the number of sequences filled like that.
Pattern = tuple[tuple[tuple[int, int], ...], int]


def _fullest(sizes: list[int], counts: list[int], room: int) -> dict[int, int]:
    """Indexes of sizes, with how often to use them, that fill ``room`` best."""
    reached, steps, mask = 1, [], (1 << (room + 1)) - 1
    for i, size in enumerate(sizes):
        free, part = min(counts[i], room // size), 1
        while free and not reached >> room & 1:
            part = min(part, free)
            steps.append((i, part, reached))
            reached |= reached << size * part & mask
            free -= part
            part *= 2
    filled, used = reached.bit_length() - 1, defaultdict(int)
    for i, part, before in reversed(steps):
        if not before >> filled & 1:
            used[i] += part
            filled -= part * sizes[i]
    return used


def _configurations(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Configurations (index of size -> uses) and how often each is taken; ``sizes`` fall."""
    counts, out = list(counts), []
    for largest in range(len(sizes)):
        while counts[largest]:
            counts[largest] -= 1
            used = _fullest(sizes, counts, capacity - sizes[largest])
            counts[largest] += 1
            used[largest] += 1
            times = min(counts[i] // n for i, n in used.items())
            for i, n in used.items():
                counts[i] -= n * times
            out.append((dict(used), times))
    return out


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[Pattern]:
    """Patterns that hold ``counts[length]`` pieces of every length."""
    large = [[n, counts[n]] for n in sorted(counts, reverse=True) if n > capacity * SMALL]
    # Linear grouping: runs of (length, count), cut where a group is full.
    per_group = max(1, -(-sum(c for _, c in large) // groups))
    members: list[list[list[int]]] = []
    room = 0
    for length, n in large:
        while n:
            if not room:
                members.append([])
                room = per_group
            part = min(n, room)
            members[-1].append([length, part])
            n, room = n - part, room - part
    sizes = [runs[0][0] for runs in members]
    filled: list[Pattern] = []
    for used, times in _configurations(sizes, [sum(c for _, c in runs) for runs in members], capacity):
        while times:
            # As many sequences as the current run of every group can fill alike.
            alike = min([times, *(members[i][0][1] // n for i, n in used.items())]) or 1
            taken: dict[int, int] = defaultdict(int)
            for i, n in used.items():
                need = n * alike
                while need:
                    run = members[i][0]
                    part = min(need, run[1])
                    taken[run[0]] += part // alike if part == n * alike else part
                    run[1] -= part
                    need -= part
                    if not run[1]:
                        members[i].pop(0)
            filled.append((tuple(taken.items()), alike))
            times -= alike
    # Best fit: the fullest sequences that still have room for a length take it.
    by_room: dict[int, list[Pattern]] = defaultdict(list)
    for pattern in filled:
        by_room[capacity - sum(length * n for length, n in pattern[0])].append(pattern)
    rooms = sorted(by_room)
    for length in sorted((n for n in counts if n <= capacity * SMALL), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, (held, times) = capacity, ((), left)
            else:
                room = rooms[at]
                held, times = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(at)
            each = min(room // length, left)
            used = min(times, left // each)
            left -= each * used
            rest = [(capacity - room, room, (held, times - used))] if times > used and held else []
            for _, free, pattern in [*rest, (0, room - each * length, ((*held, (length, each)), used))]:
                if not by_room[free]:
                    insort(rooms, free)
                by_room[free].append(pattern)
    return [pattern for room in rooms for pattern in by_room[room]]


class Places:
    """Finds sequence and offset from the length and rank of a piece."""

    def __init__(self, patterns: list[Pattern]):
        used: dict[int, int] = defaultdict(int)
        rows, sequence = [], 0
        for held, times in patterns:
            offset = 0
            for length, n in held:
                rows.append((length, used[length], sequence, offset, n))
                used[length] += n * times
                offset += n * length
            sequence += times
        rows.sort()
        self.length, self.start, self.sequence, self.offset, self.each = (np.array(rows, np.int64).reshape(-1, 5).T)

    def find(self, lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        length, rank = lengths.to_numpy(np.int64), ranks.to_numpy(np.int64)
        # Lengths lie below 2**20 and ranks below 2**43, so one number orders both.
        row = np.searchsorted((self.length << 43) + self.start, (length << 43) + rank, side="right") - 1
        past = rank - self.start[row]
        each = self.each[row]
        return pd.DataFrame({"sequence_id": self.sequence[row] + past // each, "offset": self.offset[row] + past % each * length})


def cut(docs: DataFrame, path: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length and ids."""
    encoded = tokens.encode_documents(docs, path, end_id)
    last = ((F.length("all_ids") / 4 - 1) / capacity).cast("int")
    start = (F.col("piece") * capacity).cast("long")
    ids = F.substring("all_ids", F.col("piece") * (4 * capacity) + 1, F.lit(4 * capacity))
    return (
        encoded.select("doc_id", "all_ids", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
        .select("doc_id", "piece", start.alias("start"), ids.alias("ids"))
        .withColumn("length", (F.length("ids") / 4).cast("long"))
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``.

    ``pieces`` is read three times, so it should be a stored table."""
    keyed = pieces.withColumn("_draw", F.xxhash64(*[F.col(f"`{c}`") for c in pieces.columns]))
    keyed = keyed.withColumn("_range", F.pmod("_draw", F.lit(_RANGES)))
    ranges = keyed.groupBy("length", "_range").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_range")
    ranges = tables.save(ranges.withColumn("before", F.sum("n").over(before) - F.col("n")), "packing_counts")
    counts = {r["length"]: r["n"] for r in ranges.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places(plan_sequences(counts, capacity))

    def find(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        return places.find(lengths, ranks)

    within = Window.partitionBy("length", "_range").orderBy("_draw")
    ranked = keyed.withColumn("_rank", F.row_number().over(within) - 1).join(ranges.drop("n"), ["length", "_range"])
    place = F.pandas_udf(find, "sequence_id long, offset long")("length", F.col("_rank") + F.col("before"))
    return ranked.withColumn("_place", place).select(*[F.col(f"`{c}`") for c in pieces.columns], "_place.*")


def pack_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Packed pieces of all documents with their token ids."""
    path = path or tokens.tokenizer_file(TOKENIZER)
    return pack(tables.save(cut(docs, path), "packing_pieces"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece, with a checksum in place of its ids."""
    pieces = cut(tables.read(spark, root, "documents"), tokens.tokenizer_file(TOKENIZER))
    light = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(tables.save(light, "packing_pieces"))
