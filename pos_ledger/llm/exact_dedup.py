"""Exact duplicates by progressive refinement.

Texts are told apart by the cheapest means first: by length, then by a hash
of their beginning, and only texts that still share both are hashed whole.
What the first two steps learn is a bit per bucket of keys, small at any
scale, so it travels to the documents and most texts never cross the network.

Texts are equal if they are identical after lower-casing A to Z; null counts
as empty. Of equal texts the row with the largest key stays (null is
smallest); rows that tie on it are told apart by their place in the table, so
exactly one stays.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pos_ledger.llm.frames import maybe_member, repeated, row_id, table_scan
from pos_ledger.sources.workspace import stored

PREFIX_CHARS = 64
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of each text with A to Z lower-cased; null counts as empty."""

    def batch(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.large_binary())
        return pa.array([hashlib.sha256((t.as_py() or b"").lower()).hexdigest() for t in raw], pa.string())

    return F.arrow_udf(batch, "string").asNondeterministic()(text)


def judge_copies(docs: DataFrame, key: str, text: str, digest_all: bool) -> DataFrame:
    """(_doc, copies): each row as a struct, and what :func:`mark_copies` says of it."""
    scan = table_scan(docs, "exact_dedup")
    rows = scan.select(
        F.struct(*(F.col(f"`{c}`") for c in scan.columns)).alias("_doc"),
        row_id().alias("_row"),
        F.col(key).alias("_key"),
        F.coalesce(F.col(text), F.lit("")).alias("_text"),
    ).withColumn("_length", F.length("_text"))
    same_length = stored(repeated(rows, "_length"), "exact_dedup")
    start = F.xxhash64(F.translate(F.substring("_text", 1, PREFIX_CHARS), UPPER, LOWER))
    rows = maybe_member(rows, same_length, "_length").withColumnRenamed("_maybe", "_by_length").withColumn("_start", start)
    same_start = stored(repeated(rows.where("_by_length"), "_length", "_start"), "exact_dedup")
    rows = maybe_member(rows, same_start, "_length", "_start").withColumn("_open", F.col("_by_length") & F.col("_maybe"))

    whole = rows.where("_open").select("_doc", "_row", "_key", text_sha256(F.col("_text")).alias("_sha"))
    groups = stored(
        whole.groupBy("_sha").agg(F.max(F.struct("_key", "_row")).alias("_stays"), F.count("*").alias("_size")),
        "exact_dedup",
    )
    settled = whole.join(groups.where("_size > 1"), "_sha", "left").select(
        "_doc",
        F.struct(
            F.when(F.col("_size").isNull(), F.col("_key")).otherwise(F.col("_stays._key")).alias("keep"),
            F.coalesce("_size", F.lit(1).cast("bigint")).alias("size"),
            (F.col("_size").isNull() | (F.col("_stays._row") == F.col("_row"))).alias("kept"),
            F.col("_sha").alias("sha256"),
        ).alias("copies"),
    )
    digest = text_sha256(F.col("_text")) if digest_all else F.lit(None).cast("string")
    alone = rows.where("not _open").select(
        "_doc",
        F.struct(
            F.col("_key").alias("keep"), F.lit(1).cast("bigint").alias("size"), F.lit(True).alias("kept"), digest.alias("sha256")
        ).alias("copies"),
    )
    return alone.unionByName(settled)


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", digest_all: bool = False) -> DataFrame:
    """``docs`` with the struct ``copies``: ``keep`` (key of the row that stays), ``size``, ``kept`` and ``sha256``.

    ``sha256`` is null for texts that were told apart without it, unless
    ``digest_all``. A column ``copies`` that the table already has is replaced.
    """
    columns = [F.col(f"_doc.`{c}`") for c in docs.columns if c != "copies"]
    return judge_copies(docs, key, text, digest_all).select(*columns, "copies")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    return judge_copies(docs, key, text, digest_all=False).where("copies.kept").select("_doc.*")
