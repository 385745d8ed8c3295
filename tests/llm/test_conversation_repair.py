"""Conversation repair against a plain search over all edits.  The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from shopspark.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def plain_audit(turns):
    """(cost, audit, repaired turns) of (role, text, fault), trying every edit from left to right."""
    best = {"": (0, "", ())}  # last role's place in the pattern -> the cheapest way there

    def insert(ways):
        for _ in range(4):
            for last, (cost, audit, out) in list(ways.items()):
                role = "assistant" if last == "u" else "user"
                offer(ways, role[0], (cost + 3, audit + "I", (*out, (role, ""))))

    def offer(ways, last, way):
        if last not in ways or way[:2] < ways[last][:2]:
            ways[last] = way

    for role, text, fault in turns:
        insert(best)
        following = {}
        for last, (cost, audit, out) in best.items():
            offer(following, last, (cost + 4, audit + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            extra = 3 if fault == "truncated" else 0
            due = "assistant" if last == "u" else "user"
            if role[:1] == due[0] or (role[:1] == "s" and last == ""):
                offer(following, role[0], (cost + extra, audit + "K", (*out, (role, text))))
            offer(following, due[0], (cost + 3 + extra, audit + "R", (*out, (due, text))))
        best = following
    insert(best)
    return min(best[last] for last in ("", "a") if last in best)


def plain_report(turns):
    """The report of one conversation's (turn, role, text)."""
    turns = sorted(((t, r or (" " if r is None else ""), " " if x is None else x) for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, judged = set(), []
    for _, role, text in turns:
        inked = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not inked else "duplicate" if (role, text) in seen else "truncated" if inked[-1] not in ".!?" else None
        seen.add((role, text))
        judged.append((role, text, fault))
    numbers = {t for t, _, _ in turns if t is not None}
    cost, audit, out = plain_audit(judged)
    faults = [f for _, _, f in judged]
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(judged, judged[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def conversations():
    random.seed(7)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", None, ""], ["Hi.", "Why?", "So be it!", "and then", "", " \n", None, "Well. \n\t", "a: b"]
    out = {c: [(random.choice([None, *range(12)]), random.choice(roles), random.choice(texts)) for _ in range(random.randrange(1, 14))] for c in range(300)}
    out[None] = [(1, "assistant", "No id.")]
    out[2**60 + 1] = [(t, "user", f"Turn {t}.") for t in range(700)]
    return out


def test_reports_equal_a_plain_search(spark, conversations):
    rows = [(c, *turn, "x") for c, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    every = spark.createDataFrame([(c,) for c in [*conversations, 5_000, 5_000]], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in repair.repair_digests(turns, every).collect()}
    expected = {c: plain_report(turns) for c, turns in conversations.items()} | {5_000: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    assert {c: f for c, f in found.items() if f != expected[c]} == {}
    assert found.keys() == expected.keys()


def test_repaired_turns_are_sound(spark, conversations):
    turns = spark.createDataFrame([(c, *turn, "x") for c, turns in conversations.items() for turn in turns], SCHEMA)
    repaired = repair.repair_conversations(turns, repair.audit_conversations(turns))
    initials = repaired.groupBy("conv_id").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("turn", "role"))), lambda t: F.substring(t.role, 1, 1)), "").alias("roles"))
    assert all(re.fullmatch("s?(ua)+", r["roles"]) for r in initials.collect())


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair.repair_digests(none).count() == 0


def test_costs_of_a_long_run_equal_single_steps():
    ends = (0, float("inf"), 3, 0)
    for symbol in ("u-", "at", "sd", "--"):
        costs = ends
        for turns in range(1, 40):
            costs = repair.advance(symbol, 1, costs)
            assert repair.advance(symbol, turns, ends) == costs
