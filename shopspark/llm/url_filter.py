"""Accepting or rejecting URLs by rules and by a character language model.

A rule names a host and the start of a path, such as ``example.org/en/``.  It
fits its host and all subdomains; the longest fitting rule decides.  URLs that
no rule covers are judged by two variable-order Markov models of characters,
one learned from the URLs that rules allow and one from those they block.  The
difference of the log-likelihoods per character is compared with a cut that
separates held-out URLs of both kinds best.

A character is predicted from up to three before it.  Each order is smoothed
with the next shorter one, and contexts that were hardly seen are shortened.
The model reads whole URLs, with query and fragment.  It is a table with the log
ratio of every character sequence in the corpus, so it grows with what there is
to learn.
Scoring joins the sequences of each distinct URL to that table and sums them up.

Defined results: a null url, or one without ``://``, has an empty host and path;
a null or empty url scores 0; without URLs of both kinds to learn from, everything scores 0,
and a score of at least the cut allows; repeated rows are judged alike; an empty
table gives an empty result.  All input columns are kept, and an input column
named ``verdict`` is replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopspark.llm import tables

# (rule, whether it allows)
RULES = (
    ("org/", True),
    ("example.org/es/", False),
    ("example.org/en/1", False),
    ("com/fr/", True),
    ("com/de/", False),
)
ORDERS = 4
LEAST_SEEN = 3
SMOOTHING = 5.0
_BIN = 0.02
# Log ratios are stored as whole multiples of this, so their sum is the same in any order.
_UNIT = 1e-9

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _lower(column: Column) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _split(url: Column) -> Column:
    part = lambda i: F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit(""))
    return F.struct(_lower(part(1)).alias("host"), part(2).alias("path"))


def _text(url: Column) -> Column:
    """The whole url, with scheme and host in lower case; empty for null."""
    start = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    return F.coalesce(F.concat(_lower(start), F.substring(url, F.char_length(start) + 1, F.char_length(url))), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, bool]] = RULES) -> Column:
    """The longest rule that fits, or null."""
    fitting = []
    for rule, _ in sorted(rules, key=lambda r: len(r[0]), reverse=True):
        of_host, slash, of_path = rule.partition("/")
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(slash + of_path)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _grams(urls: DataFrame) -> DataFrame:
    """One row per character of ``text``: ``gram`` is the character after up to
    ``ORDERS - 1`` before it."""
    characters = F.col("characters")
    grams = F.transform(
        F.sequence(F.lit(1), F.size(characters)),
        lambda at: F.concat_ws("", F.slice(characters, F.greatest(at - (ORDERS - 1), F.lit(1)), F.least(at, F.lit(ORDERS)))),
    )
    split = urls.filter("text != ''").withColumn("characters", F.split("text", ""))
    return split.select(*urls.columns, F.explode(grams).alias("gram"))


def learn_ratios(counts: DataFrame) -> DataFrame:
    """The ``ratio`` of every ``gram``, in units of ``_UNIT``, from how often each
    stands in allowed (``good``) and blocked (``bad``) URLs; both may be 0."""
    shorter, levels = None, []
    for order in range(1, ORDERS + 1):
        # A shorter gram is the end of longer ones.  No context has more rows than there are characters.
        level = counts.filter(F.char_length("gram") >= order).groupBy(F.substring("gram", -order, order).alias("gram"))
        level = level.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        context = Window.partitionBy(F.substring("gram", 1, order - 1))
        if shorter is None:
            level = level.withColumns({"p_good": F.lit(1 / 256), "p_bad": F.lit(1 / 256), "ratio": F.lit(0).cast("long")})
        else:
            level = level.withColumn("rest", F.substring("gram", 2, order)).join(shorter, "rest")
        smoothed = [
            ((F.col(n) + SMOOTHING * F.col(f"p_{n}")) / (F.sum(n).over(context) + SMOOTHING)).alias(f"p_{n}") for n in ("good", "bad")
        ]
        level = level.select("gram", (F.col("good") + F.col("bad")).alias("seen"), "ratio", *smoothed)
        own = F.round(F.log(F.col("p_good") / F.col("p_bad")) / _UNIT).cast("long")
        # A gram that was hardly seen keeps the ratio of the next shorter one.
        level = level.select("gram", "p_good", "p_bad", F.when(F.col("seen") >= LEAST_SEEN, own).otherwise(F.col("ratio")).alias("ratio"))
        levels.append(level)
        shorter = level.withColumnRenamed("gram", "rest")
    return reduce(DataFrame.union, levels).select("gram", "ratio")


def score_texts(texts: DataFrame) -> DataFrame:
    """The columns ``text``, ``n``, ``allowed``, ``held_out`` and ``score``, the mean
    log ratio per character.  ``texts`` has distinct texts, how often each occurs
    and whether a rule allows it (null: no rule)."""
    held_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    texts = tables.save(texts.select(F.monotonically_increasing_id().alias("id"), "text", "n", "allowed", held_out.alias("held_out")), "url_texts")
    learned = lambda kind: F.sum(F.when(kind & ~F.col("held_out"), F.col("n")).otherwise(0))
    counts = _grams(texts).groupBy("gram").agg(learned(F.col("allowed")).alias("good"), learned(~F.col("allowed")).alias("bad"))
    ratios = tables.save(learn_ratios(tables.save(counts, "url_grams")), "url_model")
    sums = _grams(texts.select("id", "text")).select("id", "gram").join(ratios, "gram").groupBy("id").agg((F.avg("ratio") * _UNIT).alias("score"))
    score = F.coalesce("score", F.lit(0.0)).alias("score")
    return tables.save(texts.join(sums, "id", "left").select("text", "n", "allowed", "held_out", score), "url_scores")


def best_cut(scored: DataFrame) -> float:
    """The score that best separates allowed from blocked URLs, each counted ``n``
    times; 0 without both."""
    bins = scored.groupBy(F.floor(F.col("score") / _BIN).alias("bin")).agg(
        *[F.sum(F.when(kind, F.col("n")).otherwise(0)).alias(n) for n, kind in (("good", F.col("allowed")), ("bad", ~F.col("allowed")))]
    )
    below, everything = Window.orderBy("bin"), Window.partitionBy()
    part = lambda n: (F.sum(n).over(below) - F.col(n)) / F.nullif(F.sum(n).over(everything), F.lit(0))
    # Bad ones below the cut are rejected rightly, good ones wrongly.
    # The cut lies in the middle of the empty bins below.
    middle = (F.col("bin") + F.coalesce(F.lag("bin").over(below) + 1, "bin")) / 2
    gains = bins.select((part("bad") - part("good")).alias("gain"), middle.alias("cut")).filter("gain IS NOT NULL")
    row = gains.agg(F.max(F.struct("gain", "cut")).alias("best")).first()
    return row["best"]["cut"] * _BIN if row["best"] else 0.0


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, bool]] = RULES) -> DataFrame:
    """Add the struct ``verdict``: host, path, rule, verdict and score."""
    judged = tables.carried(pages, "url").withColumn("verdict", _split(F.col("url")))
    judged = judged.withColumn("verdict", F.col("verdict").withField("rule", match_rule(F.col("verdict.host"), F.col("verdict.path"), rules)))
    judged = judged.withColumn("verdict", F.col("verdict").withField("text", _text(F.col("url"))))
    allowing = F.when(F.col("verdict.rule").isNotNull(), F.col("verdict.rule").isin([r for r, allows in rules if allows]))
    # The text decides the rule, so this makes one row per text.
    texts = judged.groupBy(F.col("verdict.text").alias("text"), allowing.alias("allowed")).agg(F.count("*").alias("n"))
    scores = score_texts(texts)
    cut = best_cut(scores.filter("held_out AND allowed IS NOT NULL"))
    scored = judged.join(scores.select(F.struct("text", "score").alias("scored_text")), F.col("verdict.text") == F.col("scored_text.text"), "left")
    score = F.col("scored_text.score")
    verdict = F.when(F.coalesce(allowing, score >= cut), "allow").otherwise("block")
    return scored.withColumn(
        "verdict", F.col("verdict").dropFields("text").withField("verdict", verdict).withField("score", score)
    ).select(*[F.col("row")[c].alias(c) for c in pages.columns if c != "verdict"], "verdict")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judge_urls(tables.read(spark, root, "pages").select("page_id", "url")).select("page_id", "verdict.*")
