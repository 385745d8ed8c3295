"""Fingerprints that tell which paragraphs of two versions differ.

A text is cut into pieces: at line ends, and after every word whose hash says
so, about one in ``WORDS``.  A change therefore alters only the pieces that it
touches, wherever it stands.  Each piece gets a 64-bit digest whose last 24 bits
check the first 40.  The fingerprint is an invertible Bloom lookup sketch: every
digest is combined by exclusive or into one cell of each of three regions.
Subtracting two sketches cancels all that the versions share.  A cell left with a
single digest reveals it; taking that digest out of its other cells reveals more,
until the sketch is empty and all differences are known.

Long texts have several small sketches, each for a part of the digests, so the
work per piece stays the same.  Folded together they are the sketch of all
their digests, which makes fingerprints of different sizes comparable.

``changes`` and ``likeness`` need nothing but two stored fingerprints, and give
null where the texts differ too much for their size.  ``compare`` starts with the
fingerprints too; what they can't tell apart it deals from the digests to
``RETRY_FAN`` new sketches, and so on: every retry has that many times the cells.

Likeness is the Jaccard similarity of the pieces, from the number of recovered
differences.  Everything is built-in expressions over one row: no shuffle.

Defined results: a null text is an empty one; two empty texts have likeness 1;
pieces repeated within a text count once; spaces between words don't count.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.llm import tables

WORDS = 8  # a power of two
REGIONS = 3
CELLS = 8  # per region
PIECES = 16  # at most about so many digests share a sketch
FAN = 2
RETRY_FAN = 4  # unrelated texts then have room for all their digests at the first retry
TRIES = 8
_PEELS = 12
_CHECK = (1 << 24) - 1
_SPACES = r"[\x20\x09\x0B-\x0D]+"


def _longs() -> Column:
    return F.array().cast("array<long>")


def digests(text: Column) -> Column:
    """Distinct digests of the pieces of a whole text."""

    def cut(word: Column) -> Column:
        return F.when(F.xxhash64(word).bitwiseAND(F.lit(WORDS - 1).cast("long")) == 0, F.concat(word, F.lit("\n"))).otherwise(word)

    def stamped(piece: Column) -> Column:
        head = F.shiftright(F.xxhash64(piece), 24)
        return F.shiftleft(head, 24).bitwiseOR(F.xxhash64(head).bitwiseAND(F.lit(_CHECK)))

    words = F.split(F.coalesce(text, F.lit("")), _SPACES)
    pieces = F.split(F.array_join(F.transform(words, cut), " "), r" ?\n[ \n]*")
    return F.array_distinct(F.transform(F.array_remove(pieces, ""), stamped))


def _is_digest(value: Column) -> Column:
    return (value != 0) & (value.bitwiseAND(F.lit(_CHECK)) == F.xxhash64(F.shiftright(value, 24)).bitwiseAND(F.lit(_CHECK)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _split(values: Column, level: Column, fan: int = FAN) -> list[Column]:
    """Digests dealt out by their bits from ``level`` on: one bit for two parts, two for four."""

    def dealt(i: int) -> Column:
        return F.filter(values, lambda v: F.call_function("shiftright", v, 24 + level).bitwiseAND(F.lit(fan - 1).cast("long")) == i)

    return [dealt(i) for i in range(fan)]


def _levels(n: Column) -> Column:
    """How often the digests of a text of ``n`` pieces are dealt out."""
    return F.ceil(F.log2(F.greatest(n, F.lit(PIECES)) / PIECES)).cast("int")


def parts(values: Column, levels: Column) -> Column:
    """Digests dealt out ``levels`` times."""
    return F.aggregate(
        F.slice(F.sequence(F.lit(-1), levels - 1), F.lit(2), levels),
        F.array(values),
        lambda held, level: F.flatten(F.transform(held, lambda p: F.array(*_split(p, level)))),
    )


def _combine(cells: Column, values: Column, seed: Column) -> Column:
    """``cells`` with every value combined into its cell of each region."""

    def placed(v: Column) -> Column:
        def marks(h: Column) -> Column:
            bits = [F.call_function("shiftleft", F.lit(1 << CELLS * r), F.shiftright(h, 8 * r).bitwiseAND(F.lit(CELLS - 1).cast("long")).cast("int")) for r in range(REGIONS)]
            return F.struct(v.alias("v"), reduce(Column.bitwiseOR, bits).alias("marks"))

        return _let(F.xxhash64(v, seed), marks)

    def put(held: Column, p: Column) -> Column:
        def cell(c: Column, i: Column) -> Column:
            return F.when(F.call_function("getbit", p["marks"], i) == 1, c.bitwiseXOR(p["v"])).otherwise(c)

        return F.transform(held, cell)

    return F.aggregate(F.transform(values, placed), cells, put)


def sketch(values: Column, seed: Column | None = None) -> Column:
    """The cells that hold ``values``; another seed gives them other places."""
    empty = F.array_repeat(F.lit(0).cast("long"), F.lit(CELLS * REGIONS))
    return _combine(empty, values, F.lit(0) if seed is None else seed)


def subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))


def peel(cells: Column, seed: Column | None = None) -> Column:
    """All digests held by a difference of sketches, or null if some can't be told apart."""
    seed = F.lit(0) if seed is None else seed
    state = "struct<cells:array<long>,found:array<long>,done:boolean>"

    def step(s: Column, _: Column) -> Column:
        def take(alone: Column) -> Column:
            left = F.when(F.size(alone) == 0, s["cells"]).otherwise(_combine(s["cells"], alone, seed))
            return F.struct(left.alias("cells"), F.concat(s["found"], alone).alias("found"), (F.size(alone) == 0).alias("done")).cast(state)

        return F.when(s["done"], s).otherwise(_let(F.array_distinct(F.filter(s["cells"], _is_digest)), take))

    start = F.struct(cells.alias("cells"), _longs().alias("found"), F.lit(False).alias("done")).cast(state)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PEELS)), start, step, lambda s: F.when(F.forall(s["cells"], lambda c: c == 0), s["found"])
    )


def cells(values: Column) -> Column:
    """The fingerprint of a text as numbers: how many digests it has, then its sketches."""
    n = F.size(values)
    return F.concat(F.array(n.cast("long")), F.flatten(F.transform(parts(values, _levels(n)), lambda v: sketch(v))))


def packed(numbers: Column) -> Column:
    """A fingerprint as a base 64 string."""
    return F.base64(F.unhex(F.array_join(F.transform(numbers, lambda c: F.lpad(F.hex(c), 16, "0")), "")))


def unpacked(fingerprint: Column) -> Column:
    """The numbers of a fingerprint string."""

    def number(digits: Column) -> Column:
        high, low = (F.conv(F.substring(digits, at, 8), 16, 10).cast("long") for at in (1, 9))
        return F.shiftleft(high, 32).bitwiseOR(low)

    return F.transform(F.regexp_extract_all(F.hex(F.unbase64(fingerprint)), F.lit(".{16}"), F.lit(0)), number)


def _shared_levels(a: Column, b: Column) -> Column:
    return _levels(F.least(F.get(a, F.lit(0)), F.get(b, F.lit(0))))


def _folded(numbers: Column, levels: Column) -> Column:
    """The sketches of a fingerprint, folded to those of a text dealt out ``levels`` times."""
    width = CELLS * REGIONS
    count = F.pow(F.lit(FAN), levels).cast("int")
    each = ((F.size(numbers) - 1) / (count * width)).cast("int")

    def one(i: Column) -> Column:
        return F.slice(numbers, i * width + 2, F.lit(width))

    def fold(j: Column) -> Column:
        others = F.slice(F.sequence(j * each, j * each + each - 1), F.lit(2), each)
        return F.aggregate(others, one(j * each), lambda held, i: subtract(held, one(i)))

    return F.transform(F.sequence(F.lit(0), count - 1), fold)


def _peeled(a: Column, b: Column) -> Column:
    """The differences of two fingerprints, sketch by sketch; null where they can't be told apart."""
    levels = _shared_levels(a, b)
    return F.transform(F.zip_with(_folded(a, levels), _folded(b, levels), subtract), lambda left: peel(left))


def changes(a: Column, b: Column) -> Column:
    """Digests that only one of two texts has, from their fingerprint strings alone."""
    return F.flatten(_peeled(unpacked(a), unpacked(b)))


def _likeness(n: Column, found: Column) -> Column:
    return F.when(n == 0, 1.0).otherwise((n - found) / (n + found))


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two texts, from their fingerprint strings alone."""
    n = F.get(unpacked(a), F.lit(0)) + F.get(unpacked(b), F.lit(0))
    found = changes(a, b)
    return F.when(found.isNotNull(), _likeness(n, F.size(found)))


def _retried(a: Column, b: Column, levels: Column, tried: Column) -> Column:
    """All differences of two texts, given what their fingerprints told of each part:
    the digests of the other parts go through larger and larger sketches."""
    pair = "struct<a:array<long>,b:array<long>>"
    state = f"struct<todo:array<{pair}>,found:array<long>>"

    def larger(p: Column, level: Column) -> Column:
        return F.array(*[F.struct(x.alias("a"), y.alias("b")) for x, y in zip(_split(p["a"], level, RETRY_FAN), _split(p["b"], level, RETRY_FAN))])

    def attempt(s: Column, k: Column) -> Column:
        def tell(p: Column) -> Column:
            # Both versions combined into one sketch: the same cells as the difference of two.
            return F.struct(p["a"].alias("a"), p["b"].alias("b"), peel(sketch(F.concat(p["a"], p["b"]), k), k).alias("found"))

        def sort_out(told: Column) -> Column:
            failed = F.filter(told, lambda p: p["found"].isNull())
            found = F.transform(F.filter(told, lambda p: p["found"].isNotNull()), lambda p: p["found"])
            return F.struct(
                F.flatten(F.transform(failed, lambda p: larger(p, levels + 2 * k))).alias("todo"),
                F.concat(s["found"], F.flatten(found)).alias("found"),
            ).cast(state)

        return F.when(F.size(s["todo"]) == 0, s).otherwise(_let(F.transform(s["todo"], tell), sort_out))

    def differing(p: Column) -> Column:
        return F.concat(F.array_except(p["a"], p["b"]), F.array_except(p["b"], p["a"]))

    dealt = F.zip_with(parts(a, levels), parts(b, levels), lambda x, y: F.struct(x.alias("a"), y.alias("b")))
    open_parts = F.filter(dealt, lambda p, i: F.get(tried, i).isNull())
    start = F.struct(
        F.flatten(F.transform(open_parts, lambda p: larger(p, levels))).alias("todo"),
        F.flatten(F.filter(tried, lambda found: found.isNotNull())).alias("found"),
    ).cast(state)
    # Digests that share a sketch even after the last retry are compared as they are.
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(TRIES)),
        start,
        attempt,
        lambda s: F.concat(s["found"], F.flatten(F.transform(s["todo"], differing))),
    )


def compare(versions: DataFrame, a: str, b: str, out: str) -> DataFrame:
    """Add ``{out}_changes`` (digests of the pieces that only one of two versions
    has) and ``{out}`` (their likeness), from columns of digests ``a`` and ``b``
    and of fingerprint numbers ``{a}_cells`` and ``{b}_cells``."""
    mine, theirs = F.col(f"{a}_cells"), F.col(f"{b}_cells")
    told = F.when(F.exists("_tried", lambda found: found.isNull()), _retried(F.col(a), F.col(b), _shared_levels(mine, theirs), F.col("_tried")))
    return (
        versions.withColumn("_tried", _peeled(mine, theirs))
        .withColumn(f"{out}_changes", told.otherwise(F.flatten("_tried")))
        .withColumn(out, _likeness(F.size(a) + F.size(b), F.size(f"{out}_changes")))
        .drop("_tried")
    )


def fingerprint_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited version, with their likeness
    to each other and to the next document, from doc_id, text, edited and next_text."""
    listed = versions.select(
        "doc_id",
        F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")).cast("binary"), 256).alias("edited_sha256"),
        digests(F.col("text")).alias("own"),
        digests(F.col("edited")).alias("other"),
        digests(F.col("next_text")).alias("following"),
    )
    # Stored, since each digest is used by several sketches.
    listed = tables.save(listed, "paragraph_digests")
    for side in ("own", "other", "following"):
        listed = listed.withColumn(f"{side}_cells", cells(F.col(side)))
    compared = compare(compare(listed, "own", "other", "near_edited"), "own", "following", "near_next")
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        packed(F.col("own_cells")).alias("fingerprint"),
        packed(F.col("other_cells")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
