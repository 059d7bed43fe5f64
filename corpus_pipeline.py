"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, root)`` and works on all that the one before
kept. All but the last return rows of ``documents`` unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pos_ledger.llm import best_fit, exact_dedup, frames, language_id, ngram_join, quality_rules
from pos_ledger.sources.workspace import stored


def rows_apart(docs: DataFrame) -> DataFrame:
    """(row, text): each document as a struct, so that no name of its columns can clash with others."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("text"))


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail a quality rule of the current policy."""
    return quality_rules.ledger(rows_apart(docs)).where(quality_rules.passes("full-1")).select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters, and those far from every language that the documents are labelled with.

    Where no document has a language, nothing is far from any, and all with letters stay.
    """
    centroids = language_id.train(docs, F.struct("doc_id", "text"))
    if not centroids.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = rows_apart(docs).withColumn("language", language_id.identify(F.col("text"), centroids))
    return found.where("language.near").select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group connected by 80 % common five-word shingles."""
    return ngram_join.keep_one(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document its place in training sequences."""
    return best_fit.pack(docs, best_fit.word_tokens(F.col("text")))


STAGES = [
    ("quality rules", keep_good_text),
    ("language ID", keep_known_languages),
    ("exact dedup", keep_one_copy),
    ("near-duplicate join", keep_one_near_copy),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``."""
    frames.bound_batches(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline/{name.replace(' ', '_')}")
    return docs
