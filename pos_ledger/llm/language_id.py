"""Language identification by the nearest centroid.

A text becomes a normalised TF-IDF vector of hashed character n-grams of its
letters; whatever stands between them counts as one space. Each
language is described by a few centroids, found by clustering a bounded
sample of its labelled texts (running prose, tables and very short texts
look different). A text gets the language of the centroid with the highest
cosine; if even that one is further away than nearly all training texts of
the language were, ``near`` is false.

A text that is null or has no letter gets ``und``, score 0 and ``near``
false. Texts are read whole, in pieces of bounded size.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pos_ledger.sources.workspace import stored

UNDETERMINED = "und"
DIMENSIONS = 1 << 12
GRAM_SIZES = (1, 2, 3)
PIECE = 1 << 18
NOT_LETTERS = re.compile(r"[\W\d_]+")

#: Texts sampled for each language, clusters for each language, rounds of clustering.
SAMPLE_PER_LANGUAGE = 500
CLUSTERS = 3
ROUNDS = 12
#: A text is too far away below this share of the cosine that 99 % of the training texts reach.
SLACK = 0.5


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of the lower-cased text occurs."""
    counts = np.zeros(DIMENSIONS, np.float64)
    overlap = max(GRAM_SIZES) - 1
    for start in range(0, len(text), PIECE):
        piece = NOT_LETTERS.sub(" ", text[start : start + PIECE + overlap].lower())
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        for size in GRAM_SIZES:
            n = len(codes) - size + 1
            if n <= 0:
                continue
            mixed = np.full(n, size, np.uint64)
            for k in range(size):
                mixed = (mixed ^ codes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            counts += np.bincount((mixed % np.uint64(DIMENSIONS)).astype(np.int64), minlength=DIMENSIONS)
    return counts


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class Centroids:
    languages: tuple[str, ...]
    idf: np.ndarray
    vectors: np.ndarray
    radius: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        if not text or not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, False
        cosines = self.vectors @ unit(np.log1p(gram_counts(text)) * self.idf)
        best = int(np.argmax(cosines))
        return self.languages[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] >= self.radius[best])


def cluster(rows: np.ndarray) -> tuple[np.ndarray, float]:
    """Centroids of unit vectors by cosine, and the cosine that 99 % of the rows reach."""
    centroids = unit(rows.mean(axis=0, keepdims=True))
    while len(centroids) < min(CLUSTERS, len(rows)):
        furthest = np.argmin((rows @ centroids.T).max(axis=1))
        centroids = np.vstack([centroids, rows[furthest]])
    for _ in range(ROUNDS):
        own = np.argmax(rows @ centroids.T, axis=1)
        centroids = unit(
            np.stack([rows[own == k].mean(axis=0) if (own == k).any() else centroids[k] for k in range(len(centroids))])
        )
    return centroids, float(np.quantile((rows @ centroids.T).max(axis=1), 0.01))


def sample_by_language(labelled: DataFrame, lang: str, text: str, key: Column) -> DataFrame:
    """About ``SAMPLE_PER_LANGUAGE`` different texts of each language, the same ones for the same rows.

    ``key`` must differ between rows, so that a text with many copies is not drawn as a whole.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    sizes = usable.groupBy(F.col(lang).alias("_lang")).count()
    share = F.lit(float(SAMPLE_PER_LANGUAGE)) / F.col("count")
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = usable.select(F.col(lang).alias("_lang"), F.col(text).alias("_text"), draw.alias("_draw"))
    # One row per language travels to the texts, and no text does before the draw.
    return drawn.join(F.broadcast(sizes), "_lang").where(F.col("_draw") < share).select("_lang", "_text")


def train(labelled: DataFrame, key: Column, lang: str = "lang", text: str = "text") -> Centroids:
    """Fit centroids on a bounded sample of ``labelled``; rows without language or letters teach nothing."""

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([np.log1p(gram_counts(t)).astype(np.float32) for t in texts.to_pylist()], pa.list_(pa.float32()))

    sample = sample_by_language(labelled, lang, text, key)
    vectors = stored(sample.select("_lang", F.arrow_udf(batch, "array<float>")("_text").alias("grams")), "language_id")

    def seen(rows: pd.DataFrame) -> pd.DataFrame:
        found = (np.stack(rows["grams"]) > 0).sum(axis=0).astype(float)
        return pd.DataFrame({"texts": [len(rows)], "found": [found]})

    found = vectors.groupBy("_lang").applyInPandas(seen, "texts bigint, found array<double>").collect()
    if not found:
        return Centroids((), np.zeros(DIMENSIONS), np.zeros((0, DIMENSIONS)), np.zeros(0))
    texts = sum(row.texts for row in found)
    idf = np.log((1 + texts) / (1 + np.sum([row.found for row in found], axis=0)))

    def clustered(rows: pd.DataFrame) -> pd.DataFrame:
        centroids, reached = cluster(unit(np.stack(rows["grams"]) * idf))
        return pd.DataFrame({"lang": rows["_lang"].iloc[0], "vector": list(centroids), "reached": reached})

    fitted = vectors.groupBy("_lang").applyInPandas(clustered, "lang string, vector array<double>, reached double")
    rows = sorted(fitted.collect(), key=lambda r: (r.lang, r.vector))
    return Centroids(
        tuple(r.lang for r in rows),
        idf,
        np.array([r.vector for r in rows]),
        np.array([r.reached * SLACK for r in rows]),
    )


def identify(text: Column, centroids: Centroids) -> Column:
    """A struct of ``lang``, ``score`` (cosine, 0 to 1) and ``near`` for each text."""

    def batch(texts: pa.Array) -> pa.Array:
        found = [centroids.nearest(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [
                pa.array([f[0] for f in found], pa.string()),
                pa.array([f[1] for f in found], pa.float64()),
                pa.array([f[2] for f in found], pa.bool_()),
            ],
            names=["lang", "score", "near"],
        )

    return F.arrow_udf(batch, "struct<lang: string, score: double, near: boolean>").asNondeterministic()(text)
