"""Cheapest repair of conversations that break the order of turns.

A sound conversation is a user turn and an assistant turn, repeated, after an
optional system turn; an empty one is sound too.  Turns may be kept (no cost),
given another role (3), deleted (4), or inserted without text (3).  Blank and
repeated turns must be deleted, and each truncated turn that stays costs 3.

The audit writes the edits as letters: Keep, Rerole, Delete, Insert.  Of all
cheapest audits it is the first in ASCII order.

* Every turn becomes a symbol: its role and its fault.  Equal neighbours are one
  run, however long.
* A symbol is a matrix of costs between the states of a conversation.  The costs
  from a run to the end come from the min-plus powers of its matrix by 2, 4, 8,
  ..., which are kept; from these costs the edits of its turns are read off.

Texts are read in ranges of (conversation, turn), so a long conversation is
spread over tasks; only its symbols meet, since its audit is one value.  A
digest over a whole text has to pass it in order: texts then stream by, and
none is held.

Defined results: nulls in ``conv_id`` form a conversation of their own; null
turns come first; a null role or text is one blank; turns with equal numbers
stand in the order of role and text; an empty table gives an empty result.
Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.llm import tables

RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACE = " \t\n\x0b\x0c\r"

Vector = tuple[float, ...]
Matrix = tuple[Vector, ...]

_NEVER = float("inf")
# What stands last: nothing, a system turn, a user turn, an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = range(4)
# The state after a user or assistant turn that may follow each state.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_END: Vector = (0, _NEVER, _NEVER, 0)


def _kept(state: int, initial: str) -> int | None:
    """The state after a turn that stays as it is, if it may follow."""
    if state == _START and initial == "s":
        return _SYSTEM
    return _NEXT[state] if initial == _ROLE[_NEXT[state]][0] else None


def _edits(symbol: str, state: int) -> Iterator[tuple[str, float, int]]:
    """(letter, cost, next state) of what can be done with a turn."""
    initial, fault = symbol
    yield "D", DELETE, state
    if fault in "bd":
        return
    extra = TRUNCATED if fault == "t" else 0
    if (after := _kept(state, initial)) is not None:
        yield "K", extra, after
    yield "R", RENAME + extra, _NEXT[state]


def _before(costs: Vector) -> Vector:
    """Costs to the end if turns may be inserted first."""
    for _ in _STATES:
        costs = tuple(min(costs[s], INSERT + costs[_NEXT[s]]) for s in _STATES)
    return costs


def _product(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(x + b[k][t] for k, x in enumerate(row)) for t in _STATES) for row in a)


@lru_cache(maxsize=None)
def power(symbol: str, exponent: int) -> Matrix:
    """Costs between states over 2 ** exponent turns of one symbol, with insertions before each."""
    if exponent:
        half = power(symbol, exponent - 1)
        return _product(half, half)
    columns = []
    for target in _STATES:
        ways = [min((c for _, c, t in _edits(symbol, s) if t == target), default=_NEVER) for s in _STATES]
        columns.append(_before(tuple(ways)))
    return tuple(zip(*columns))


def advance(symbol: str, turns: int, costs: Vector) -> Vector:
    """Costs to the end from before ``turns`` turns of one symbol, given those from behind them."""
    exponent = 0
    while turns:
        if turns & 1:
            costs = tuple(min(map(sum, zip(row, costs))) for row in power(symbol, exponent))
        turns >>= 1
        exponent += 1
    return costs


def cheapest_audit(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """(cost, audit) of runs (symbol, number of turns).  A symbol is the initial of
    a role and its fault: ``b`` for blank, ``d`` for duplicate, ``t`` for truncated, else ``-``."""
    ahead = [_before(_END)]
    for symbol, turns in reversed(runs):
        ahead.append(advance(symbol, turns, ahead[-1]))
    cost, state, audit = ahead.pop()[_START], _START, []
    for symbol, turns in runs:
        behind = ahead.pop()
        here = advance(symbol, turns, behind)
        for left in range(turns - 1, -1, -1):
            after, letter = advance(symbol, left, behind), "I"
            while letter == "I":
                edits = [(x, t) for x, c, t in _edits(symbol, state) if c + after[t] == here[state]]
                if INSERT + here[_NEXT[state]] == here[state]:
                    edits.append(("I", _NEXT[state]))
                letter, state = min(edits)
                audit.append(letter)
            here = after
    while _before(_END)[state]:
        audit.append("I")
        state = _NEXT[state]
    return int(cost), "".join(audit)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5_000) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _arrow_schema(fields: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in map(str.split, fields.split(","))])


def _report(conv_id: int | None, turns: Iterator[tuple]) -> tuple:
    """A row of ``_REPORT`` from (turn, role's initial, fault) in order."""
    faults, runs, last, first_turn, last_turn, distinct, illegal = Counter(), [], None, None, None, 0, 0
    for turn, initial, fault in turns:
        faults[fault] += 1
        if last is not None and last + initial not in ("su", "ua", "au"):
            illegal += 1
        last = initial
        if turn is not None and turn != last_turn:
            first_turn, last_turn, distinct = turn if first_turn is None else first_turn, turn, distinct + 1
        symbol = initial + fault
        if runs and runs[-1][0] == symbol:
            runs[-1][1] += 1
        else:
            runs.append([symbol, 1])
    gaps = last_turn - first_turn + 1 - distinct if distinct else 0
    return conv_id, gaps, faults["b"], faults["d"], faults["t"], illegal, *cheapest_audit(runs)


def audit_conversations(turns: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest audit of each conversation of ``turns`` (conv_id,
    turn, role, text), and of those in ``every`` (conv_id) that have no turn left."""
    role, text = _text("role"), _text("text")
    trimmed = F.rtrim(text, F.lit(SPACE))
    initial = F.substring(role, 1, 1)
    ending = F.when(trimmed == "", "b").when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t")
    same = F.concat_ws(" ", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.char_length(role), F.concat(role, text))
    marked = tables.save(
        _in_order(turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))).select(
            "conv_id",
            "turn",
            F.monotonically_increasing_id().alias("place"),
            F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
            ending.alias("ending"),
            F.unhex(F.sha2(same, 256)).alias("same"),
        ),
        "turn_marks",
    )
    repeated = marked.groupBy("same").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    fault = F.when((F.col("ending") != "b") & (F.col("place") > F.col("first")), "d").otherwise(F.col("ending"))
    symbols = marked.join(repeated, "same", "left").select("conv_id", "place", "turn", "initial", fault.alias("fault"))
    if every is not None:
        symbols = symbols.unionByName(every.select("conv_id").distinct(), allowMissingColumns=True)

    def audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grouped = groupby(_rows(batches), key=itemgetter(0))
        rows = (_report(conv_id, (r[2:] for r in own if r[1] is not None)) for conv_id, own in grouped)
        yield from _batches(rows, _arrow_schema(_REPORT))

    return symbols.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(audits, _REPORT)


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(" "))


def _in_order(turns: DataFrame) -> DataFrame:
    keys = ["conv_id", "turn", "role", "text"]
    return turns.repartitionByRange(*keys).sortWithinPartitions(*keys)


def _repaired(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """(role, text) of a conversation after the edits of its audit."""
    state = _START
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        if letter == "K":
            state = _kept(state, role[:1])
        else:
            state = _NEXT[state]
            role = _ROLE[state]
        yield role, text


def _with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation's audit row, then its turns in order."""
    report = F.struct(*[F.col(c) for c in audits.columns]).alias("report")
    texts = turns.select("conv_id", "turn", _text("role").alias("role"), _text("text").alias("text"))
    both = texts.unionByName(audits.select("conv_id", report), allowMissingColumns=True)
    keys = [F.col("conv_id"), F.col("report").isNull(), *map(F.col, ("turn", "role", "text"))]
    return both.select("conv_id", "report", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(*keys)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str]]]]:
    """(report, repaired turns) of each conversation of a task."""
    for _, own in groupby(_rows(batches), key=itemgetter(0)):
        report = next(own)[1]
        yield report, _repaired(report["audit"], (r[3:] for r in own))


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, turn from 0, role, text) by the given audits of ``turns``."""
    fields = "conv_id long, turn long, role string, text string"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((r["conv_id"], i, *turn) for r, repaired in _conversations(batches) for i, turn in enumerate(repaired))
        yield from _batches(rows, _arrow_schema(fields))

    return _with_audits(turns, audits).mapInArrow(repair, fields)


def repair_digests(turns: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """The audits with ``repaired_sha256``, the digest of the repaired turns as
    ``role:text``, joined by line feeds."""
    fields = _REPORT + ", repaired_sha256 string"

    def digest(repaired: Iterator[tuple[str, str]]) -> str:
        out, joint = sha256(), ""
        for role, text in repaired:
            out.update(f"{joint}{role}:{text}".encode())
            joint = "\n"
        return out.hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((*report.values(), digest(repaired)) for report, repaired in _conversations(batches))
        yield from _batches(rows, _arrow_schema(fields))

    audits = tables.save(audit_conversations(turns, every), "conversation_audits")
    return _with_audits(turns, audits).mapInArrow(digests, fields)
