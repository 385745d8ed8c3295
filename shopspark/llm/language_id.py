"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of its character pairs and triples,
hashed to ``DIMENSIONS`` features.  Every language has up to ``CLUSTERS``
centroids (spherical k-means), since one language holds several kinds of text.
The language of the centroid with the highest cosine wins; a text further from
it than the training texts of that centroid ever were, by a margin, is
rejected.

Document frequencies cover all labelled texts.  The centroids are fitted on a
sample of about ``SAMPLE`` texts per language, chosen by a hash of the text's
row, each language in a task of its own; the driver holds only the centroids.

Defined results: null texts and texts without a letter are ``und`` with score
0 and are rejected; repeated rows get equal answers; an empty table gives an
empty result, and with no labelled text everything is ``und``.  The
filter keeps all input columns, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm import tables

DIMENSIONS = 4096
CLUSTERS = 4
SAMPLE = 400
ROUNDS = 12
# A text is rejected below this part of the lowest usual cosine of its language.
MARGIN = 0.5
# Texts with fewer grams than this may be further away, in proportion.
FULL_GRAMS = 400

UNKNOWN = "und"


def gram_counts(text: str | None) -> np.ndarray:
    """Hashed counts of the character pairs and triples of a whole text; case,
    digits and ASCII punctuation make no difference."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4").copy()
    codes[(codes < 97) | ((codes > 122) & (codes < 128))] = 32
    codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]] if len(codes) else codes
    if len(codes) < 2:
        return np.zeros(DIMENSIONS, np.float32)
    pairs = codes[:-1] * np.uint32(2654435761) + codes[1:] * np.uint32(2246822519)
    triples = pairs[:-1] * np.uint32(3266489917) + codes[2:] * np.uint32(668265263)
    shift = np.uint32(32 - DIMENSIONS.bit_length() + 1)
    return np.bincount(np.concatenate([pairs, triples]) >> shift, minlength=DIMENSIONS).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    names: list[str]  # language of each centroid
    centroids: np.ndarray
    least: np.ndarray  # lowest accepted cosine of each centroid
    idf: np.ndarray


    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "accepted": False})
        rows = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        for start in range(0, len(rows) if self.names else 0, 256):
            part = rows[start : start + 256]
            counts = np.stack([gram_counts(texts[i]) for i in part])
            cosines = _unit(np.log1p(counts) * self.idf) @ self.centroids.T
            best = cosines.argmax(axis=1)
            score = cosines[np.arange(len(part)), best]
            out.loc[part, "lang_pred"] = [self.names[b] for b in best]
            out.loc[part, "score"] = np.clip(score, 0, 1).astype(float)
            # A text of few grams is far from every centroid, whatever its language.
            fullness = np.minimum(1, counts.sum(axis=1) / FULL_GRAMS)
            out.loc[part, "accepted"] = score >= self.least[best] * fullness
        return out


def _cluster(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Spherical k-means; the starting points are spread out one by one."""
    rng = np.random.default_rng(seed)
    centroids = vectors[rng.integers(len(vectors))][None]
    while len(centroids) < min(CLUSTERS, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(ROUNDS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centroids)]))
    return centroids


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per feature and task: the texts of the task that hold it."""
    total, n = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            total += gram_counts(text) > 0
            n += 1
    yield pd.DataFrame({"feature": np.arange(-1, DIMENSIONS), "n": np.r_[n, total]})


def _packed_counts(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: gram_counts(t).tobytes())


def learn(labelled: DataFrame, row_key: str | Column = "doc_id", seed: int = 7) -> LanguageModel:
    """Fit on the columns ``text`` and ``lang``; rows lacking either are left out.
    ``row_key`` only spreads the sample."""
    labelled = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    found = labelled.select("text").mapInPandas(_document_frequencies, "feature int, n long")
    frequencies = {r["feature"]: r["n"] for r in found.groupBy("feature").agg(F.sum("n").alias("n")).collect()}
    total = frequencies.get(-1, 0)
    idf = np.log((1 + total) / (1 + np.array([frequencies.get(f, 0) for f in range(DIMENSIONS)]))).astype(np.float32) + 0.05
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    key = F.col(row_key) if isinstance(row_key, str) else row_key
    draw = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    picked = F.lit(False)
    for lang, n in sizes.items():
        picked = picked | ((F.col("lang") == lang) & (draw < SAMPLE / n))

    def fit(own: pd.DataFrame) -> pd.DataFrame:
        """The centroids of one language."""
        rows = np.stack([np.frombuffer(c, np.float32) for c in sorted(own["counts"])])
        vectors = _unit(np.log1p(rows) * idf)
        vectors = vectors[vectors.any(axis=1)]  # texts without a gram are near to nothing
        if not len(vectors):
            return pd.DataFrame(columns=["lang", "centroid", "least"])
        centroids = _cluster(vectors, seed)
        cosines = vectors @ centroids.T
        nearest = cosines.argmax(axis=1)
        # Of equal centroids only the first has members; the others say nothing about usual cosines.
        members = np.unique(nearest)
        usual = [np.quantile(cosines[nearest == k, k], 0.01) for k in members]
        return pd.DataFrame({"lang": own["lang"].iloc[0], "centroid": [centroids[k].astype(np.float32).tobytes() for k in members], "least": MARGIN * min(usual)})

    sample = labelled.filter(picked).select("lang", F.pandas_udf(_packed_counts, "binary")("text").alias("counts"))
    fitted = sample.groupBy("lang").applyInPandas(fit, "lang string, centroid binary, least double").orderBy("lang", "centroid").collect()
    centroids = np.frombuffer(b"".join(r["centroid"] for r in fitted), np.float32).reshape(-1, DIMENSIONS)
    return LanguageModel([r["lang"] for r in fitted], centroids, np.array([r["least"] for r in fitted]), idf)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the struct ``language`` (lang_pred, score, accepted), from ``text`` alone."""

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts.tolist())

    return docs.withColumn("language", predict("text"))


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five is kept away from learning, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def filter_language(docs: DataFrame) -> DataFrame:
    """The documents near a known language, with the columns they came with."""
    model = learn(docs.filter(~held_out()))
    return identify(tables.carried(docs, "text"), model).filter("language.accepted").select("row.*")


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; one in five was not learned from."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text", "lang")
    model = learn(docs.filter(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "language.*")
