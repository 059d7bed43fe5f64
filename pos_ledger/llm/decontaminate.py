"""Benchmark decontamination: passages of test questions and answers found in documents.

A document leaks an item where ``window`` consecutive words of it stand in the
same order. Case, punctuation and spacing don't matter. An item of fewer words
must occur as a whole.

Every such window contains a whole block of the item, if the item is cut into
blocks half as long as a window. So one Aho-Corasick automaton over the blocks
of all items reads each text once, and where a block is found the words on both
sides are compared with the item's. The automaton takes about as many states as
the items have characters. Larger benchmarks are dealt to several automata.

Passages are given by the characters of the original text, so that they can be
shown or cut out. Null and empty texts have no words; items without words are
never found. Items of the same name count once.
"""

from __future__ import annotations

import re
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pos_ledger.llm.frames import bound_batches

#: Characters of items in one automaton, which takes about 50 bytes for each.
PART_CHARS = 4_000_000

#: Letters and digits stay, A to Z lower-cased; every other ASCII character separates words.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")

PASSAGE = "struct<start: int, end: int, first: int, after: int, item: string>"


def plain_words(text: bytes) -> str:
    """The words of a text with one space between. Each byte is a character here, so that nothing is decoded."""
    return b" ".join(text.translate(PLAIN).split()).decode("latin-1")


class Items:
    """Test items and the automaton that finds their blocks, built where it is first used."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.names = [name for name, _ in items]
        self.words = [[w for w in plain_words(text).split(" ") if w] for _, text in items]
        self.window = window

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        blocks: dict[str, list[tuple[int, int, int]]] = {}
        for item, words in enumerate(self.words):
            size = (min(self.window, len(words)) + 1) // 2
            for at in range(0, len(words) - size + 1, max(size, 1)) if words else ():
                blocks.setdefault(f" {' '.join(words[at : at + size])} ", []).append((item, at, size))
        found = ahocorasick.Automaton()
        for block, places in blocks.items():
            found.add_word(block, places)
        found.make_automaton()
        return found

    def passages(self, text: str) -> list[tuple[int, int, int]]:
        """(first word, word after the last, item) of every longest passage that an item shares with a text."""
        words: list[str] = []
        reached: dict[tuple[int, int], int] = {}
        found, seen, spaces = [], 0, 0
        text = f" {text} "
        for end, places in self.automaton.iter(text) if len(self.automaton) else ():
            words = words or text.split(" ")[1:-1]
            spaces, seen = spaces + text.count(" ", seen, end), end
            for item, at, size in places:
                start = spaces - size
                if start < reached.get((item, start - at), 0):
                    continue
                other = self.words[item]
                first, after = start, spaces
                while first and first - start + at and words[first - 1] == other[first - 1 - start + at]:
                    first -= 1
                while after < len(words) and after - start + at < len(other) and words[after] == other[after - start + at]:
                    after += 1
                reached[item, start - at] = after
                if after - first >= min(self.window, len(other)):
                    found.append((first, after, item))
        return found


def find_passages(text: Column, items) -> Column:
    """A struct of the number of words and the passages of a text; ``items`` is a broadcast of :class:`Items`."""

    def one(value: bytes | None) -> dict:
        text = plain_words(value or b"")
        count = text.count(" ") + 1 if text else 0
        shared = items.value.passages(text)
        if not shared:
            return {"words": count, "passages": []}
        places = [m.span() for m in WORD.finditer(value.decode())]
        rows = [(places[first][0], places[after - 1][1], first, after, items.value.names[item]) for first, after, item in shared]
        return {"words": count, "passages": [dict(zip(("start", "end", "first", "after", "item"), r)) for r in rows]}

    passage = pa.struct([(k, pa.int32()) for k in ("start", "end", "first", "after")] + [("item", pa.string())])
    kind = pa.struct([("words", pa.int64()), ("passages", pa.list_(passage))])

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([one(t.as_py()) for t in texts.cast(pa.large_binary())], kind)

    return F.arrow_udf(batch, f"struct<words: bigint, passages: array<{PASSAGE}>>").asNondeterministic()(text)


def covered(passages: Column) -> Column:
    """How many words lie in at least one of the passages."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("until"))

    def add(seen: Column, p: Column) -> Column:
        new = F.greatest(F.lit(0), p["after"] - F.greatest(seen["until"], p["first"]))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(seen["until"], p["after"]).alias("until"))

    in_order = F.array_sort(F.transform(passages, lambda p: F.struct(p["first"].alias("first"), p["after"].alias("after"))))
    return F.aggregate(in_order, start, add)["n"].cast("bigint")


def find_leaks(
    docs: DataFrame, items: DataFrame, text: str = "text", name: str = "item_id", item_text: str = "text", window: int = 10
) -> DataFrame:
    """``docs`` with the struct ``leaks``: ``n_words``, ``n_hit``, ``items`` and ``passages``.

    ``items`` are the names found, as text in order. A passage has ``start`` and
    ``end`` in characters, ``first`` and ``after`` in words, and its ``item``.
    A column ``leaks`` that the table already has is replaced.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    items = items.select(F.col(f"`{name}`").cast("string").alias("name"), F.col(f"`{item_text}`").alias("text")).where("text <> ''")
    chars = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = chars // PART_CHARS + 1
    dealt = items.withColumn("part", F.pmod(F.xxhash64("name", "text"), F.lit(parts)))
    found = []
    for part in range(parts):
        rows = dealt.where(F.col("part") == part).select("name", F.col("text").cast("binary")).distinct().collect()
        shared = spark.sparkContext.broadcast(Items([(r[0], bytes(r[1])) for r in rows], window))
        found.append(find_passages(F.col("_text"), shared).alias(f"p{part}"))
    kept = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "leaks")).alias("_doc")
    read = docs.select(kept, F.col(f"`{text}`").alias("_text")).select("_doc", *found)
    read = read.select("_doc", F.col("p0.words").alias("n_words"), F.concat(*(f"p{k}.passages" for k in range(parts))).alias("passages"))
    names = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item"])))
    return read.select(
        "_doc.*", F.struct("n_words", covered(F.col("passages")).alias("n_hit"), names.alias("items"), "passages").alias("leaks")
    )
