"""Mixing sources to target weights.

Every source gets a word budget from its weight; documents are then chosen so
that their words fill the budget:

1. documents are counted by exact length, per source;
2. a share of every length is taken, and the words still missing are filled
   exactly by a bounded knapsack over the lengths (``fill_budget``);
3. within a length, the documents with the lowest seeded hashes are taken.

A budget above the source's size takes every document once and fills the rest
with second copies.  Only counts per (source, length) meet in one task; a
length shared by very many documents is split by hash ranges.  The result is a
function of the rows and the seed, so reruns agree.

Defined results: a null text has no words; a null source is a source of its
own and comes last; rows repeated with the same id and text are taken together;
an empty table gives an empty result.  The mixed corpus has all input columns,
whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopspark.llm import tables

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
SEED = 11
# The knapsack fills at most this many words; whole shares of lengths fill the rest.
KNAPSACK_WORDS = 16_384
_RANGE_BITS = 10


def fill_budget(sizes: Sequence[int], counts: Sequence[int], budget: int) -> np.ndarray:
    """How many documents of each size to take, so that their words come as near
    to ``budget`` as possible without exceeding it."""
    sizes, counts = np.asarray(sizes, np.int64), np.asarray(counts, np.int64)
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.floor(counts * (budget / total)).astype(np.int64)
    left = budget - int((sizes * taken).sum())
    largest_first = np.argsort(-sizes, kind="stable")
    for once in (True, False):
        for i in largest_first:
            if left <= KNAPSACK_WORDS or not sizes[i]:
                break
            more = min(int(counts[i] - taken[i]), left // int(sizes[i]), 1 if once else left)
            taken[i] += more
            left -= more * int(sizes[i])
    # Bit w of ``reached`` says that some choice has exactly w words.
    reached, steps, mask = 1, [], (1 << (left + 1)) - 1
    for i in largest_first:
        size, free, part = int(sizes[i]), int(counts[i] - taken[i]), 1
        while size and free and size * part <= left and not reached >> left & 1:
            part = min(part, free)
            steps.append((i, part, reached))
            reached |= reached << size * part & mask
            free -= part
            part *= 2
    words = reached.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> words & 1:
            taken[i] += part
            words -= part * int(sizes[i])
    return taken


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Word target per source: ``share`` of all words split by weight, no source
    above ``MOST_COPIES`` times its size, the excess shared again by weight.

    Sources reach their ceiling in the order of ceiling / weight, so one running
    sum over the table of sources finds the level at which the rest settles."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("ceiling", F.col("source_size") * F.lit(float(MOST_COPIES)))
    before = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    settled = (
        ranked.withColumn("words", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("full_before", F.sum("ceiling").over(before) - F.col("ceiling"))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(before) + F.col("weight"))
        .withColumn("level", (F.col("words") - F.col("full_before")) / F.col("open_weight"))
        .withColumn("full", F.col("ceiling") / F.col("weight") <= F.col("level"))
    )
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return settled.select(
        "source", "source_size", F.when(F.col("full"), F.col("ceiling")).otherwise(F.least("ceiling", level * F.col("weight"))).alias("target")
    )


def _choose(group: pd.DataFrame) -> pd.DataFrame:
    """Copies of all documents, and how many get one more, for each length of a source."""
    budget, whole = int(group["target"].iloc[0]), int(group["source_size"].iloc[0])
    copies = budget // whole if whole else 0
    out = group.drop(columns="n")
    out["copies"] = copies
    out["extra"] = fill_budget(group["size"], group["n"], budget - copies * whole) if whole else 0
    return out


def add_sizes(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Add the struct ``mix`` with the document's words and its seeded place in the draw."""
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 1)
    return docs.withColumn("mix", F.struct(tables.word_count("text").alias("size"), draw.alias("draw")))


def plan_mix(sized: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row per (source, size): copies of each document, and the highest draw that gets one more."""
    rows = sized.select("source", "mix.size", "mix.draw").withColumn("range", F.shiftright("draw", 63 - _RANGE_BITS))
    ranges = tables.save(rows.groupBy("source", "size", "range").agg(F.count("*").alias("n")), "mix_counts")
    sizes = ranges.groupBy("source", "size").agg(F.sum("n").alias("n"))
    targets = source_targets(sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, share)
    targets = targets.withColumnRenamed("source", "mix_source")
    choice = tables.save(
        sizes.join(targets, F.col("source").eqNullSafe(F.col("mix_source")))
        .drop("mix_source")
        .groupBy("source")
        .applyInPandas(_choose, "source string, size long, source_size long, target double, copies long, extra long"),
        "mix_choice",
    )
    until = Window.partitionBy("source", "size").orderBy("range")
    split = ranges.withColumn("upto", F.sum("n").over(until))
    # The range in which the draw of the last chosen document lies, and its rank there.
    last = (
        split.alias("a")
        .join(choice.filter("extra > 0").alias("b"), F.expr("a.source <=> b.source AND a.size = b.size"))
        .filter("extra > upto - a.n AND extra <= upto")
        .selectExpr("a.source", "a.size", "range", "extra - upto + a.n AS place")
    )
    within = Window.partitionBy("a.source", "a.size", "a.range").orderBy("draw")
    cuts = (
        rows.alias("a")
        .join(last.alias("b"), F.expr("a.source <=> b.source AND a.size = b.size AND a.range = b.range"))
        .withColumn("rank", F.row_number().over(within))
        .filter("rank = place")
        .selectExpr("a.source", "a.size", "draw AS cut")
    )
    return tables.save(
        choice.alias("a")
        .join(cuts.alias("b"), F.expr("a.source <=> b.source AND a.size = b.size"), "left")
        .selectExpr("a.source AS mix_source", "a.size AS mix_words", "source_size", "target", "copies", "coalesce(cut, -1) AS cut"),
        "mix_plan",
    )


def mix(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Complete the struct ``mix``: size, source_size, target and copies of every document."""
    return sized.join(plan, F.expr("source <=> mix_source AND mix.size = mix_words")).select(
        *[F.col(f"`{c}`") for c in sized.columns if c != "mix"],
        F.struct(
            "mix.size", "source_size", "target", (F.col("copies") + (F.col("mix.draw") <= F.col("cut")).cast("long")).alias("copies")
        ).alias("mix"),
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as it is taken."""
    sized = add_sizes(tables.carried(docs, "doc_id", "source", "text")).select("row", "source", "mix")
    mixed = mix(sized, plan_mix(sized)).filter("mix.copies > 0")
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("mix.copies").cast("int"))).alias("copy")).select("row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Size, source, target and words taken of every document."""
    docs = tables.read(spark, root, "documents").select("doc_id", "source", "text")
    sized = tables.save(add_sizes(docs).drop("text"), "mix_sizes")
    return mix(sized, plan_mix(sized)).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )
