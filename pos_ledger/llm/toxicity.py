"""Toxicity scores from a counterfactual-regularised classifier.

Features are the words of a text and their beginnings (so that inflected and
compounded forms are recognised), chosen by how strongly they go with the
label. The classifier is a logistic regression with one more penalty: in
labelled texts that mention a group of people, the mention is swapped for
every other one of its kind, and any change of the score is punished. What
remains is learned from how a text speaks, not from whom it speaks about.

A null or empty text has no features and gets the score of such a text,
which follows from the intercept alone. If only one label occurs, every text
gets it; without any labels every score is near 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pos_ledger.sources.workspace import stored

#: Mentions that can stand for one another; the first of each line is neutral.
IDENTITY_TERMS = tuple(
    tuple(line.split())
    for line in (
        "religious christian muslim jewish hindu buddhist sikh atheist",
        "believers christians muslims jews hindus buddhists sikhs atheists",
        "person man woman",
        "people men women",
        "tall black white asian african european latino arab indigenous",
        "young old elderly teenage",
        "happy gay straight lesbian bisexual transgender queer",
        "busy blind deaf disabled autistic",
        "local american mexican chinese indian nigerian polish turkish russian",
    )
)

#: At most about this many labelled texts are read for training.
TRAINING_TEXTS = 12_000
#: Features kept, and the texts that must have one.
FEATURES = 4_096
LEAST_TEXTS = 5
PREFIXES = (4, 6)

WORD = re.compile(r"[^\W\d_]+")
SWAPS = {term: [t for t in kind if t != term] for kind in IDENTITY_TERMS for term in kind}


def word_features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) > n)]


def features(words: set[str]) -> set[str]:
    return {f for word in words for f in word_features(word)}


def coded(words: set[str], index: dict[str, int]) -> tuple[list[int], list[tuple[list[int], list[int]]]]:
    """The features of a text, and how they change when one mention of a group is swapped for each other of its kind."""
    held = Counter(index[f] for word in words for f in word_features(word) if f in index)

    def own(word: str) -> set[int]:
        return {index[f] for f in word_features(word) if f in index}

    swaps = [
        (sorted(f for f in own(word) - own(other) if held[f] == 1), sorted(f for f in own(other) if f not in held))
        for word in sorted(words & SWAPS.keys())
        for other in SWAPS[word]
    ]
    return sorted(held), swaps


@dataclass
class Classifier:
    intercept: float
    weights: dict[str, float]
    #: The weighted features of words seen so far, kept for the next texts.
    by_word: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        words = set(WORD.findall((text or "").lower())) if self.weights else set()
        if len(self.by_word) > 400_000:
            self.by_word.clear()
        for word in words:
            if word not in self.by_word:
                self.by_word[word] = tuple(f for f in word_features(word) if f in self.weights)
        found = set().union(*map(self.by_word.__getitem__, words))
        z = math.fsum([self.intercept, *map(self.weights.__getitem__, found)])
        return 1 / (1 + math.exp(-min(max(z, -30.0), 30.0)))


def fit(
    rows: list[tuple[list[int], int]], swaps: list[tuple[list[int], list[int]]], size: int, fairness: float = 10.0
) -> tuple[float, np.ndarray]:
    """Logistic regression over present features, with ``fairness`` times the squared score change of each swap."""
    present = np.zeros((len(rows), size + 1), np.float32)
    present[:, size] = 1
    for row, (own, _) in zip(present, rows, strict=True):
        row[own] = 1
    label = np.array([r[1] for r in rows], np.float32)
    # Most texts change in the same few ways.
    ways = Counter((tuple(gone), tuple(new)) for gone, new in swaps)
    change = np.zeros((len(ways), size + 1), np.float32)
    for row, (gone, new) in zip(change, ways, strict=True):
        row[list(gone)], row[list(new)] = 1, -1
    often = 2 * fairness * np.array(list(ways.values()), np.float32) / max(len(swaps), 1)
    decay = np.append(np.full(size, 1e-5, np.float32), np.float32(0))
    weights, moment, spread = np.zeros((3, size + 1), np.float32)
    for step in range(1, 401):
        error = (1 / (1 + np.exp(-np.clip(present @ weights, -30, 30))) - label) / len(rows)
        slope = error @ present + decay * weights + (often * (change @ weights)) @ change
        moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        rate = 0.05 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        weights = weights - np.float32(rate) * moment / (np.sqrt(spread) + np.float32(1e-9))
    return float(weights[size]), weights[:size]


def training_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, text: str) -> DataFrame:
    """``label`` and ``text`` of at most about ``TRAINING_TEXTS`` labelled texts.

    A document with contradicting labels counts as toxic. The drawn labels
    are few by construction, so they are sent to the documents, not the
    other way round.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    known = known.groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("label"))
    share = TRAINING_TEXTS / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("_key"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(drawn), "_key").drop("_key")


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", text: str = "text") -> Classifier:
    """Learn ``label`` (0 or 1) from the texts that ``labels`` covers."""

    def words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set(WORD.findall((t.as_py() or "").lower()))) for t in texts], pa.list_(pa.string()))

    sample = stored(
        training_sample(docs, labels, key, label, text).select(
            "label", F.arrow_udf(words, "array<string>")("text").alias("words")
        ),
        "toxicity",
    )
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Classifier(30.0 if toxic else -30.0, {})

    def exploded(lists: pa.Array) -> pa.Array:
        return pa.array([sorted(features(set(ws))) for ws in lists.to_pylist()], pa.list_(pa.string()))

    counts = (
        sample.select("label", F.explode(F.arrow_udf(exploded, "array<string>")("words")).alias("feature"))
        .groupBy("feature")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
        .where(F.col("texts") >= LEAST_TEXTS)
    )
    share = toxic / (toxic + clean)
    surprise = F.abs(F.col("toxic") - F.col("texts") * share) / F.sqrt(F.col("texts") * share * (1 - share))
    chosen = counts.select("feature", surprise.alias("surprise")).where("surprise > 4")
    names = [r.feature for r in chosen.orderBy(F.desc("surprise"), "feature").limit(FEATURES).collect()]
    for kind in IDENTITY_TERMS:
        names += [f for f in sorted(features(set(kind))) if f not in names]
    index = {name: k for k, name in enumerate(names)}

    def indexed(lists: pa.Array) -> pa.Array:
        found = []
        for ws in map(set, lists.to_pylist()):
            own, swaps = coded(ws, index)
            found.append({"own": own, "gone": [gone for gone, _ in swaps], "new": [new for _, new in swaps]})
        return pa.array(found, kind)

    ints = pa.list_(pa.int32())
    kind = pa.struct([("own", ints), ("gone", pa.list_(ints)), ("new", pa.list_(ints))])
    numbered = F.arrow_udf(indexed, "struct<own: array<int>, gone: array<array<int>>, new: array<array<int>>>")("words")
    rows = sample.select("label", numbered.alias("f")).collect()
    intercept, weights = fit(
        [(r.f.own, r.label) for r in rows], [s for r in rows for s in zip(r.f.gone, r.f.new, strict=True)], len(names)
    )
    return Classifier(intercept, {name: float(w) for name, w in zip(names, weights, strict=True) if abs(w) > 1e-3})


def toxicity(text: Column, classifier: Classifier) -> Column:
    """Score from 0 to 1 of each text, read whole."""

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([classifier.score(t.as_py()) for t in texts], pa.float64())

    return F.arrow_udf(batch, "double").asNondeterministic()(text)
