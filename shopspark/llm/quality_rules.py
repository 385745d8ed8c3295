"""Quality rules whose thresholds follow the corpus.

A fixed cutoff ("at most 3% symbols") fits one language and one kind of site.
Here every (language, source) group gets its own limits, read from mergeable
KLL quantile sketches of the group's documents: a document fails when a figure
lies outside ``quartile +- FENCE * spread`` of its group.  The quartiles of a
group are blended with those of its language, and these with those of the whole
corpus, by a weight that rises steadily with the number of documents.  Only the
small table of limits is joined to the documents.

Defined results: a null or empty text has no words and fails the base rule;
null languages and sources form groups of their own; repeated rows are judged
alike; an empty table gives an empty result.  The filter keeps all input columns,
whatever their names.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm import tables

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
# With this many documents, a group's own quartiles weigh half.
HALF_DOCS = 200
FENCE = 3.0

# Figure -> (smallest spread assumed, whether low values fail too).  The
# smallest spread keeps a group whose documents are all alike from rejecting
# the first one that differs a little.
FIGURES = {
    "symbol_share": (0.01, False),
    "upper_share": (0.05, False),
    "mark_share": (0.01, False),
    "repeated_line_share": (0.15, False),
    "repeated_word_share": (0.12, False),
    "mean_word": (1.0, True),
}

_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long,"
    " n_repeat_words long, n_upper long, n_marks long"
)


def repeated_words(words: list[bytes]) -> int:
    """Words lying in a three-word window that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    marked = bytearray(len(words))
    for i, window in enumerate(windows):
        if counts[window] > 1:
            marked[i : i + 3] = b"\1\1\1"
    return sum(marked)


def measure_text(text: str | None) -> tuple[int, ...]:
    """The counts of ``_MEASURES`` for one whole text."""
    if not text:
        return (0,) * 8
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes split exactly at the six ASCII spaces
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACES)),
        sum(map(text.count, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(raw) - len(raw.translate(None, _UPPER)),
        text.count("!") + text.count("?"),
    )


def _measure_batch(texts: pd.Series) -> pd.DataFrame:
    names = [part.split()[0] for part in _MEASURES.split(",")]
    return pd.DataFrame([measure_text(t) for t in texts], columns=names, dtype="int64")


def measure(docs: DataFrame) -> DataFrame:
    """Add the struct ``quality`` with the counts of every whole ``text``."""
    return docs.withColumn("quality", F.pandas_udf(_measure_batch, _MEASURES)("text"))


def _base_failed() -> Column:
    q = F.col("quality")
    return (q.n_words < MIN_WORDS) | (q.n_repeat_words > MAX_REPEATED_SHARE * q.n_words)


def _figure(name: str) -> Column:
    q = F.col("quality")
    return {
        "symbol_share": q.n_symbols / q.word_chars,
        "upper_share": q.n_upper / q.word_chars,
        "mark_share": q.n_marks / q.word_chars,
        "repeated_line_share": q.n_dup_lines / q.n_lines,
        "repeated_word_share": q.n_repeat_words / q.n_words,
        "mean_word": q.word_chars / q.n_words,
    }[name]


def _quartiles() -> Column:
    """(lower, upper) of every figure, from the sketch columns."""
    quartile = lambda name, q: F.kll_sketch_get_quantile_double(name, F.lit(q))
    return F.struct(*[F.struct(quartile(f, 0.25).alias("lower"), quartile(f, 0.75).alias("upper")).alias(f) for f in FIGURES])


def _blend(own: str, wider: str, n: str) -> Column:
    """Quartiles between ``own``, which come from ``n`` documents, and ``wider``."""
    weight = F.col(n) / (F.col(n) + HALF_DOCS)
    mean = lambda f, q: (weight * F.col(own)[f][q] + (1 - weight) * F.col(wider)[f][q]).alias(q)
    return F.struct(*[F.struct(mean(f, "lower"), mean(f, "upper")).alias(f) for f in FIGURES])


def _fences(quartiles: str) -> Column:
    """(low, high) of every figure."""
    out = []
    for name, (least, both) in FIGURES.items():
        lower, upper = F.col(quartiles)[name].lower, F.col(quartiles)[name].upper
        spread = FENCE * F.greatest(upper - lower, F.lit(least))
        low = lower - spread if both else F.lit(float("-inf"))
        out.append(F.struct(low.alias("low"), (upper + spread).alias("high")).alias(name))
    return F.struct(*out)


def learn_limits(measured: DataFrame) -> DataFrame:
    """Limits per (lang, source), from all documents that pass the base rule."""
    figures = measured.filter(~_base_failed()).select("lang", "source", *[_figure(f).alias(f) for f in FIGURES])
    sketches = tables.save(
        figures.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *[F.kll_sketch_agg_double(f).alias(f) for f in FIGURES]
        ),
        "quality_sketches",
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(f).alias(f) for f in FIGURES]]
    corpus = sketches.agg(*merged).filter("n > 0").select(_quartiles().alias("corpus"))
    languages = (
        sketches.groupBy("lang")
        .agg(*merged)
        .select(F.col("lang").alias("of_lang"), F.col("n").alias("n_lang"), _quartiles().alias("own_lang"))
        .join(F.broadcast(corpus))  # one row
        .select("of_lang", _blend("own_lang", "corpus", "n_lang").alias("language"))
    )
    limits = (
        sketches.select("lang", "source", "n", _quartiles().alias("own"))
        .join(languages, F.col("lang").eqNullSafe(F.col("of_lang")))
        .select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), _blend("own", "language", "n").alias("quartiles"))
        .select("limit_lang", "limit_source", _fences("quartiles").alias("limits"))
    )
    return tables.save(limits, "quality_limits")


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``reasons`` (the figures outside their
    limits) to the struct ``quality`` of measured documents."""
    joined = measured.join(
        limits,
        F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source")),
        "left",
    )
    outside = [
        F.when(~_figure(f).between(F.col("limits")[f].low, F.col("limits")[f].high), F.lit(f)) for f in FIGURES
    ]
    reasons = F.when(_base_failed(), F.array(F.lit("base"))).otherwise(F.array_compact(F.array(*outside)))
    return (
        joined.withColumn("quality", F.col("quality").withField("base_failed", _base_failed()).withField("reasons", reasons))
        .withColumn("quality", F.col("quality").withField("kept", F.size("quality.reasons") == 0))
        .select(*measured.columns)
    )


def filter_quality(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    measured = tables.save(measure(tables.carried(docs, "lang", "source", "text")).drop("text"), "quality_measures")
    return judge(measured, learn_limits(measured)).filter("quality.kept").select("row.*")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document, without its text."""
    docs = tables.read(spark, root, "documents").select("doc_id", "lang", "source", "text")
    measured = tables.save(measure(docs).drop("text"), "quality_measures")
    q = "quality"
    return judge(measured, learn_limits(measured)).select(
        "doc_id",
        *[f"{q}.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "reasons")],
    )
