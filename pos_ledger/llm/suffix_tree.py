"""Language-model scores from a probabilistic suffix tree of words.

The tree predicts each word of a text, and its end, from up to ``DEPTH`` words
before it. A context is kept only if it foretells what follows it clearly
better than its own ending does. A place in a text is judged by the longest
kept context that ends there; the root, below all contexts, knows only how
frequent each word is.

What follows a context is discounted by one: a word that followed it once is as
good as new there and is left to the context's ending, as are words that never
did. So only sequences that repeat need a place in the tree, and these are
counted completely, from all training texts. A sequence can only repeat if its
parts do, which spares most sequences from being counted.

The probability of a place is a product of one factor for each sequence that
ends there, and the tree is stored as a table of their logarithms. The most
frequent ones travel to the texts; all others are joined, so the tree may be of
any size. Sequences are known by 64-bit hashes.

An unknown word is one outcome, as in the unigram score beside it. A null or
empty text is scored for its end alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pos_ledger.llm.frames import row_id
from pos_ledger.sources.workspace import stored

JOB = "suffix_tree"
#: Longest context in words.
DEPTH = 3
#: Bits that a context must save over its ending, on all its occurrences.
LEAST_GAIN = 30.0
#: Taken from the count of each known word at the root, for the sake of unknown ones.
DISCOUNT = 0.5

#: Sequences counted in a task before they are handed on, and words whose hashes a task remembers.
COUNTED_AT_ONCE = 4_000_000
REMEMBERED = 400_000
#: Entries of the tree that travel to the texts, and the slots they are dealt to.
FREQUENT = 1 << 20
SLOTS = 1 << 21
#: Buckets of the filters that tell which sequences may be in a table: 8 MB of bits, whatever its size.
FILTER_BITS = 26

#: Lets Spark remove the shuffle files of a query when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The end of a text, as a token.
END = b""


def tokens(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def written(df: DataFrame) -> DataFrame:
    """``df`` stored, without the shuffle files it was made from: those of all tables of a tree would add up."""
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        return stored(df, JOB)
    finally:
        conf.set(CLEANUP, before)


class WordKeys(dict):
    """Hashes of words, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        key = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True)
        return key


#: Kept for the later tasks of a Python worker.
WORD_KEYS = WordKeys()


def extended(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of sequences, from those of all but their last word and of that word."""
    key = context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.view(np.uint64)
    key = (key ^ (key >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    key = (key ^ (key >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (key ^ (key >> np.uint64(31))).view(np.int64)


def extended_key(context: str, word: str) -> Column:
    def keys(context: pa.Array, word: pa.Array) -> pa.Array:
        return pa.array(extended(context.to_numpy(zero_copy_only=False), word.to_numpy(zero_copy_only=False)))

    return F.arrow_udf(keys, "bigint").asNondeterministic()(context, word)


def filter_of(table: DataFrame) -> np.ndarray:
    """Bits of the buckets that the column ``key`` falls into."""
    bucket = F.col("key").bitwiseAND((1 << FILTER_BITS) - 1)
    words = (
        table.select(bucket.alias("bucket"))
        .groupBy(F.shiftright("bucket", 6).alias("at"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(bucket & 63 as int)))").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[words["at"].to_numpy()] = words["bits"].to_numpy()
    return bits


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that are not in the table that ``bits`` were made of."""
    return (bits[(keys & ((1 << FILTER_BITS) - 1)) >> 6] >> (keys & 63)) & 1 == 1


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words and ends of the texts, in order, and the number of them in each text."""
    words: list[bytes] = []
    sizes = []
    for value in texts.cast(pa.large_binary()):
        before = len(words)
        words += tokens(value.as_py())
        words.append(END)
        sizes.append(len(words) - before)
    return np.fromiter(map(WORD_KEYS.__getitem__, words), np.int64, len(words)), np.array(sizes, np.int64)


def sequences(words: np.ndarray, sizes: np.ndarray, repeated: np.ndarray | None, longest: int) -> Iterator[tuple]:
    """(last place, key of all but the last word, key) of the sequences of 1, 2, ... words whose parts all may repeat."""
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    at, context, keys = np.arange(len(words)), np.zeros(len(words), np.int64), words
    yield at, context, keys
    for length in range(2, longest + 1):
        # Both the sequence without its first word and the one without its last must repeat.
        here = may_hold(repeated, keys)
        at, keys = at[here], keys[here]
        follows = np.flatnonzero((at[1:] == at[:-1] + 1) & (at[1:] - first[at[1:]] >= length - 1))
        context, at = keys[follows], at[follows + 1]
        keys = extended(context, words[at])
        yield at, context, keys


def count_sequences(docs: DataFrame, text: str, length: int, repeated: np.ndarray | None = None) -> DataFrame:
    """(context, word, n, key), stored: how often each word follows each sequence of ``length - 1`` words, if more than once.

    Single words are counted even if they occur once.
    ``repeated`` filters the shorter sequences that repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []

        def handed_on() -> pa.RecordBatch:
            context, word, keys = (np.concatenate(part) for part in zip(*found))
            order = np.argsort(keys)
            keys = keys[order]
            # A number always differs from its complement, so the first key counts as new.
            new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            one, n = order[new], np.diff(new, append=len(keys))
            columns = [pa.array(context[one]), pa.array(word[one]), pa.array(n)]
            return pa.RecordBatch.from_arrays(columns, names=["context", "word", "n"])

        for batch in batches:
            words, sizes = read_words(batch.column(0))
            *_, (at, context, keys) = sequences(words, sizes, shared.value, length)
            found.append((context, words[at], keys))
            if sum(len(part[0]) for part in found) > COUNTED_AT_ONCE:
                yield handed_on()
                found.clear()
        if found:
            yield handed_on()

    counted = docs.select(text).mapInArrow(counts, "context bigint, word bigint, n bigint")
    counted = counted.groupBy("context", "word").agg(F.sum("n").alias("n"))
    key = F.col("word") if length == 1 else extended_key("context", "word")
    found = written(counted.where(F.col("n") >= min(length, 2)).withColumn("key", key))
    shared.destroy()
    return found


def grow(followed: DataFrame, shorter: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Judge the contexts of ``length - 1`` words: their sequences, and the factors of those kept.

    ``followed`` has (context, word, n, key) of the sequences of ``length`` words
    that repeat, ``shorter`` all that is known of those a word shorter: (key,
    ending, n, share), where ``share`` is the log10 probability of the last
    word by the longest kept context.
    """
    # What is discounted goes to the ending: one for each different word, among them those that followed once.
    seen = followed.groupBy("context").agg(F.sum("n").alias("again"), F.count("*").alias("different"))
    once = F.col("all") - F.col("again")
    contexts = written(
        seen.join(shorter.select(F.col("key").alias("context"), F.col("n").alias("all"), "ending"), "context").select(
            "context", "ending", "all", once.alias("once"), F.log10((once + F.col("different")) / F.col("all")).alias("rest")
        ),
    )
    ending = F.col("word") if length == 2 else extended_key("ending", "word")
    placed = followed.join(contexts, "context").select("context", "key", "n", "all", "rest", ending.alias("ending"))
    before = shorter.select(F.col("key").alias("ending"), F.col("share").alias("before"))
    after = F.log10((F.col("n") - 1) / F.col("all") + F.pow(F.lit(10.0), F.col("rest") + F.col("before")))
    judged = written(placed.join(before, "ending").withColumn("after", after))

    saved = judged.groupBy("context").agg(F.sum(F.col("n") * (F.col("after") - F.col("before"))).alias("saved"))
    gain = F.col("saved") + F.col("once") * F.col("rest")
    kept = contexts.join(saved, "context").where(gain >= LEAST_GAIN * math.log10(2))
    kept = written(kept.select("context", "all", "rest"))
    marked = judged.join(kept.select("context", F.lit(True).alias("kept")), "context", "left")
    share = F.when(F.col("kept"), F.col("after")).otherwise(F.col("before"))
    factor = F.col("after") - F.col("before") - F.col("rest")
    marked = written(marked.select("key", "ending", "n", "kept", share.alias("share"), factor.alias("factor")))
    factors = marked.where("kept").select("key", "n", "factor")
    # Each occurrence of a kept context is followed by something, so its own factor is due wherever it occurs.
    return marked, factors.unionAll(kept.select("context", "all", "rest"))


@dataclass
class SuffixTree:
    """``entries`` has (key, n, logs, score) of each sequence that changes a score.

    ``logs`` (above 0 for known words only) and ``score`` are added to what an
    unknown word gets: ``unknown`` in the tree, and -1 as the log10 of its count plus 0.1.
    """

    entries: DataFrame
    repeated: np.ndarray
    unknown: float
    all: int
    different: int


def learn(training: DataFrame, text: str = "text") -> SuffixTree:
    words = count_sequences(training, text, 1)
    total, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    unknown = math.log10(DISCOUNT * different / total) if total else 0.0
    share = F.log10((F.col("n") - DISCOUNT) / max(total, 1))
    level = words.select("key", F.lit(0).cast("bigint").alias("ending"), "n", share.alias("share"))
    logs = F.log10(F.col("n") + 0.1) + 1
    parts = [level.select("key", "n", logs.alias("logs"), (F.col("share") - unknown).alias("score"))]
    repeated = filter_of(words.where("n > 1"))
    for length in range(2, DEPTH + 2):
        followed = count_sequences(training, text, length, repeated)
        level, factors = grow(followed, level, length)
        parts.append(factors.select("key", "n", F.lit(0.0), "factor"))
        repeated = repeated | filter_of(level)
    entries = reduce(DataFrame.unionAll, parts).groupBy("key")
    entries = entries.agg(F.max("n").alias("n"), F.sum("logs").alias("logs"), F.sum("score").alias("score"))
    return SuffixTree(written(entries), repeated, unknown, total, different)


def frequent_entries(entries: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, logs and scores of the most frequent entries, each in the slot of its key; of two, the more frequent."""
    sizes = entries.groupBy("n").agg(F.count("*").alias("entries"))
    reached = sizes.select("n", F.sum("entries").over(Window.orderBy(F.desc("n"))).alias("entries"))
    least = reached.where(F.col("entries") <= FREQUENT).agg(F.min("n")).first()[0]
    found = entries.where(F.col("n") >= F.lit(least).cast("bigint")).toArrow().sort_by("n")
    keys = found["key"].to_numpy()
    # An empty slot holds a key that belongs to the next one, so that no key is found there.
    slots = np.arange(1, SLOTS + 1), np.zeros(SLOTS), np.zeros(SLOTS)
    for column, values in zip(slots, (keys, found["logs"].to_numpy(), found["score"].to_numpy())):
        column[keys & (SLOTS - 1)] = values
    return slots


def score_texts(docs: DataFrame, training: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs``, and for each whole text its scores in log10.

    ``n_tokens`` (words and the end), ``n_known`` (those in the training
    texts), ``train_tokens``, ``base_score`` (unigram, add 0.1) and ``score``
    (suffix tree).
    """
    tree = learn(training, text)
    filters_and_slots = tree.repeated, filter_of(tree.entries), frequent_entries(tree.entries)
    shared = docs.sparkSession.sparkContext.broadcast(filters_and_slots)

    def batch(texts: pa.Array) -> pa.Array:
        repeated, held, (slots, slot_logs, slot_scores) = shared.value
        words, sizes = read_words(texts)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        known, logs, score = (np.zeros(len(sizes)) for _ in range(3))
        rare = []
        for at, _, keys in sequences(words, sizes, repeated, DEPTH + 1):
            here = may_hold(held, keys)
            of, keys = owner[at[here]], keys[here]
            slot = keys & (SLOTS - 1)
            frequent = slots[slot] == keys
            rare.append((of[~frequent], keys[~frequent]))
            of, slot = of[frequent], slot[frequent]
            known += np.bincount(of, slot_logs[slot] > 0, len(sizes))
            logs += np.bincount(of, slot_logs[slot], len(sizes))
            score += np.bincount(of, slot_scores[slot], len(sizes))
        of, keys = (np.concatenate(part) for part in zip(*rare))
        ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(sizes)))])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[np.argsort(of, kind="stable")]))
        columns = [pa.array(sizes), pa.array(known.astype(np.int64)), pa.array(logs), pa.array(score), lists]
        return pa.StructArray.from_arrays(columns, names=["n", "known", "logs", "score", "rare"])

    read = F.arrow_udf(batch, "struct<n: bigint, known: bigint, logs: double, score: double, rare: array<bigint>>")
    kept = F.struct(*(F.col(f"`{c}`") for c in keep)).alias("_doc")
    scored = written(docs.select(kept, read.asNondeterministic()(F.col(text)).alias("s")).select("_doc", "s.*"))

    shared.destroy()

    looked_up = (
        scored.select(row_id().alias("row"), F.explode("rare").alias("key"))
        .join(tree.entries, "key")
        .groupBy("row")
        .agg(F.count_if(F.col("logs") > 0).alias("_known"), F.sum("logs").alias("_logs"), F.sum("score").alias("_score"))
    )
    mass = math.log10(tree.all + 0.1 * (tree.different + 1))
    rows = scored.select("_doc", "n", "known", "logs", "score", row_id().alias("row")).join(looked_up, "row", "left")
    return rows.select(
        "_doc.*",
        F.col("n").alias("n_tokens"),
        (F.col("known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(tree.all).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("_logs", F.lit(0.0)) - F.col("n") * (1 + mass)).alias("base_score"),
        (F.col("score") + F.coalesce("_score", F.lit(0.0)) + F.col("n") * tree.unknown).alias("score"),
    )
