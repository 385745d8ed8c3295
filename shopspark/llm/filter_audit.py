"""How filters of a corpus interact, in every order of applying them.

A document leaves at the first filter that it fails.  Which filter that is, and
which of the others are then redundant, depends on the order.  Documents are
first counted by part and by the set of filters that they fail, so the rest of
the work does not grow with the corpus.

For these few sets, removal ranks come from a min-plus product: the mask matrix
(0 where a set holds a filter, else infinity) and the positions of the filters in
each order are combined by sum and minimum.  The result is the step at which a set
is removed; counts are scattered to these steps.

Defined results: a null or empty text has no words; a null part is the empty
string; rows without an id are no copies and have no labels; a document is good or
toxic if any of its labels says so; repeated rows count each; an empty table gives
an empty result.  Other columns are ignored.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm import tables

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
MARKS = "#$%&*|"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> dict[str, Column]:
    """The filters on single texts: A few words, B repeated words, C capitals, D marks."""
    words = F.array_remove(F.split(text, tables.WORD_BREAK), "")
    without = lambda letters: F.char_length(F.translate(text, letters, ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * (F.char_length(text) - without(CAPITALS)) > MAX_CAPITAL_PERCENT * F.char_length(text),
        "D": without(MARKS) < F.char_length(text),
    }


def document_failures(docs: DataFrame, part: str) -> DataFrame:
    """doc_id, part and a boolean per filter of every document of ``docs``
    (doc_id, text).  E: a document with a smaller id has the same text."""
    text = F.coalesce("text", F.lit(""))
    judged = tables.save(
        docs.select(
            "doc_id",
            F.coalesce(F.col(part), F.lit("")).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            *[failed.alias(name) for name, failed in text_failures(text).items()],
        ),
        "text_failures",
    )
    # Joined by id, copies of one text are spread over all tasks.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return judged.join(first, ["doc_id", "digest"], "left").select("doc_id", "part", *"ABCD", copy.alias("E"))


def removal_steps(masks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For every mask (row of 0 and infinity) and order (column of positions), the
    position of the first filter of the mask: their min-plus product."""
    return (masks[:, :, None] + positions[None, :, :]).min(axis=1)


def interactions(counts: pd.DataFrame, filters: str) -> pd.DataFrame:
    """Per order and step the counts of ``_COUNTS``, from documents counted by ``mask``."""
    orders = np.array(list(permutations(range(len(filters)))))
    positions = np.argsort(orders, axis=1).T.astype(float)
    fails = (counts["mask"].to_numpy()[:, None] >> np.arange(len(filters)) & 1).astype(bool)
    steps = removal_steps(np.where(fails, 0, np.inf), positions)
    n = counts["n"].to_numpy(np.int64)

    def scatter(weights: np.ndarray) -> np.ndarray:
        out = np.zeros(orders.shape, np.int64)
        mask, order = np.nonzero(np.isfinite(steps))
        np.add.at(out, (order, steps[mask, order].astype(int)), weights[mask])
        return out

    removed = scatter(n)
    alone = fails.sum(axis=1) == 1
    total = np.zeros(len(filters), np.int64)
    np.add.at(total, orders, removed)
    found = {
        "kept": n.sum() - removed.cumsum(axis=1),
        "removed": removed,
        "redundant": (n @ fails)[orders] - removed,
        "unique_fails": (n * alone @ fails)[orders],
        "good_lost": scatter(counts["good"].to_numpy(np.int64)),
        "toxic_lost": scatter(counts["toxic"].to_numpy(np.int64)),
        "shapley": total[orders],
    }
    names = ["".join(filters[f] for f in order) for order in orders]
    places = {"filter_order": np.repeat(names, len(filters)), "step": np.tile(np.arange(1, len(filters) + 1), len(orders))}
    return pd.DataFrame(places | {name: found[name].ravel() for name in _COUNTS})


def filter_interactions(failures: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """The audit of ``failures`` (doc_id, part, a boolean column per filter) with
    ``labels`` (doc_id, quality, toxic): one row per part, order and step.

    The number of rows grows with the factorial of the number of filters."""
    named = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    mask = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    counts = (
        failures.select("doc_id", "part", mask.alias("mask"))
        .join(named, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])
    )

    def audit(key: tuple[str], own: pd.DataFrame) -> pd.DataFrame:
        found = interactions(own, filters)
        found.insert(0, "part", key[0])
        return found

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in _COUNTS)
    return counts.groupBy("part").applyInPandas(audit, schema)


def audited_filters(spark: SparkSession, root: str) -> DataFrame:
    """Interactions of five filters over all documents, by language."""
    docs = tables.read(spark, root, "documents")
    return filter_interactions(document_failures(docs, "lang"), tables.read(spark, root, "labels"))
