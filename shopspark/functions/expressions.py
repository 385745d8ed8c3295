"""Column expressions that encode the shop's rules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(c: str | Column, d: int | Column) -> Column:
    """SQL ``div``: integer division truncating toward zero, as a ``bigint``."""
    divisor = d if isinstance(d, Column) else F.lit(d)
    return F.call_function("div", as_col(c).cast("long"), divisor.cast("long"))


def sale_price(original_price: str | Column = "original_price", discount: str | Column = "discount") -> Column:
    """``(original_price div 100) * (100 - discount)`` in 64-bit integers.

    The list price is truncated to whole hundreds *before* the discount is
    applied (199 at 10% off is 90, not 179).  The discount is used as given,
    even outside 0..99, so 100 gives 0 and -5 gives 105% of the truncated price.
    """
    return int_div(original_price, 100) * (F.lit(100).cast("long") - as_col(discount).cast("long"))


def key_text(parts: Sequence[str | Column]) -> Column:
    """A table key as decimal text, parts joined by ``|``; a NULL part prints empty."""
    return F.concat_ws("|", *[F.coalesce(as_col(p).cast("string"), F.lit("")) for p in parts])


def month_start(c: str | Column = "order_date") -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(as_col(c), "month")


def utc_day(c: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(c)) / 86400).cast("int"))


def like_key(key: str | Column) -> Column:
    """Normalise a search key to a Spark ``LIKE`` pattern body.

    ``%`` and ``_`` stay wildcards and a backslash makes the next ``%``, ``_``
    or backslash literal.  A backslash before any other character is dropped,
    since it only escapes an ordinary character (Spark rejects such a pattern).
    """
    k = F.lit(key) if isinstance(key, str) or key is None else key
    # Alternation consumes escaped pairs left to right, so ``\\a`` keeps its
    # escaped backslash and a lone ``\a`` becomes ``a``.
    return F.regexp_replace(k, r"\\([^%_\\])|(\\[%_\\])", "$1$2")


def contains_pattern(name: str | Column, key: str | Column) -> Column:
    """Case-insensitive ``name ILIKE '%' || key || '%'``; a NULL key matches nothing."""
    pattern = F.concat(F.lit("%"), like_key(key), F.lit("%"))
    return F.ilike(as_col(name), pattern)
