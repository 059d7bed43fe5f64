"""The text operators applied to whole tables: ``(spark, root) -> DataFrame``.

``root`` is a folder with one Parquet table per name (``documents``,
``labels``, ``pages``, ``conversations``). Documents are held out of training
by a checksum of their id, so the same ones are held out everywhere.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pos_ledger.llm import (
    best_fit,
    byte_bpe,
    centroids,
    chat_format,
    decontaminate,
    exact_dedup,
    fill_in_middle,
    language_id,
    ngram_join,
    quality_rules,
    suffix_tree,
    toxicity,
    url_filter,
)
from pos_ledger.llm.frames import bound_batches

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to; rows without a key belong to part 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")), F.lit(0)) % folds


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity, learning from the labels of four fifths of them."""
    docs = table(spark, root, "documents")
    classifier = toxicity.train(docs, table(spark, root, "labels").where(fold("doc_id", 5) != 0))
    score = toxicity.toxicity(F.col("text"), classifier)
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report, read back from the formatted text, what they say and what is learned."""
    formatted = chat_format.format_conversations(turns)
    back = chat_format.read_back(F.col("formatted"), F.col("loss_spans"))
    said = F.array_join(F.transform("back.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumn("back", back).select(
        "conv_id",
        F.size("back.turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("back.loss").cast("bigint").alias("loss_chars"),
        F.sha2("back.loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "rewrites_history",
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies of one another, and which of them stays."""
    marked = exact_dedup.mark_copies(table(spark, root, "documents"), digest_all=True)
    return marked.select(
        "doc_id",
        F.col("copies.keep").alias("keep_id"),
        F.col("copies.size").alias("group_size"),
        F.col("copies.kept").alias("kept"),
        F.col("copies.sha256").alias("text_sha256"),
    )


#: What ``exact_copies`` returns, where ids are unique.
EXACT_COPIES_SQL = """
WITH t AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS h
    FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size, doc_id = max(doc_id) OVER w AS kept,
    h AS text_sha256
FROM t WINDOW w AS (PARTITION BY h)
"""


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by host rules, then by the words of its URL."""
    judged = url_filter.judge_urls(table(spark, root, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share at least 85 % of their four-word shingles."""
    members = ngram_join.near_duplicates(table(spark, root, "documents"), width=4, percent=85)
    return ngram_join.name_components(members).select(F.col("key").alias("doc_id"), "n_shingles", "component_id")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = table(spark, root, "documents")
    held_out = fold("doc_id", 3) == 1
    centroids = language_id.train(docs.where(~held_out), F.struct("doc_id", "text"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), centroids).alias("l"))
    return found.select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"), F.col("l.near").alias("near")
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 to 8,192 tokens, counted in words."""
    return best_fit.pack(table(spark, root, "documents"), best_fit.word_tokens(F.col("text")))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a suffix tree and a unigram model of nine tenths of them."""
    docs = table(spark, root, "documents").withColumn("held_out", fold("doc_id", 10) == 0)
    return suffix_tree.score_texts(docs, docs.where("not held_out"), keep=("doc_id", "held_out"))


def token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded text.

    ``vocabulary`` is a file of BPE ranks, by default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.
    """
    path = vocabulary or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.tiktoken"
    ranks = spark.sparkContext.broadcast(byte_bpe.read_ranks(spark, path))
    ids = table(spark, root, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of every document, the rules it fails and the verdict of the current policy."""
    judged = quality_rules.ledger(table(spark, root, "documents"))
    base_failed = ~quality_rules.passes("base")
    return judged.select(
        "doc_id",
        *(F.col(f"quality.{m}") for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failed")),
        base_failed.alias("base_failed"),
        (~base_failed & quality_rules.passes("full-1")).alias("kept"),
    )


def middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle example; digests of it and of the text turned back."""
    made = fill_in_middle.fill_in_middle(table(spark, root, "documents"))
    return made.select(
        "doc_id",
        *(f"example.{c}" for c in ("n", "form", "prefix_chars", "middle_chars")),
        F.sha2("example.text", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.original(F.col("example")), 256).alias("restored_sha256"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold ten consecutive words of a test item, how many words of theirs, and of which items."""
    found = decontaminate.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size("leaks.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding after three rounds, with the inertia of its cluster and of all."""
    assigned, found = centroids.cluster_vectors(table(spark, root, "embeddings"))
    total = found.agg(F.sum("inertia").alias("_all"))
    named = found.crossJoin(total).select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.col("_all").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    columns = ("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    return assigned.join(F.broadcast(named), "cluster").select(*columns)
