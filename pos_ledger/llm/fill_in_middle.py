"""Fill-in-the-middle examples: a text cut at two places and put in another order.

The places where a text may be cut are kept in a set made like a Roaring
bitmap: blocks of 65,536 offsets, each stored as an array, a bitmap or runs,
whichever is smallest, with the number of places before each block. The k-th
place is found by searching the blocks, then within one of them. Plain ASCII
text, where every offset is a place, takes a single run per block.

Where a text is cut depends only on its key and the seed, so that repeated runs
make the same examples. A null text counts as empty. Empty texts, and those
that contain a marker, stay plain, so every example can be turned back.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pos_ledger.llm.frames import bound_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = re.compile(b"<[PSM]>")

#: Offsets in a block, and the most that an array holds before a bitmap is smaller.
BLOCK, ARRAY_MOST = 1 << 16, 1 << 12


class Runs:
    """Consecutive offsets, kept as the first of each run."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        self.starts, self.before = starts, np.cumsum(lengths) - lengths

    def select(self, k: int) -> int:
        run = np.searchsorted(self.before, k, side="right") - 1
        return int(self.starts[run]) + k - int(self.before[run])


class Array:
    """Few offsets, kept one by one."""

    def __init__(self, offsets: np.ndarray):
        self.offsets = offsets.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.offsets[k])


class Bitmap:
    """Many offsets, kept as one bit each."""

    def __init__(self, offsets: np.ndarray):
        bits = np.zeros(BLOCK, bool)
        bits[offsets] = True
        self.bytes = np.packbits(bits)
        counts = np.bitwise_count(self.bytes.view(np.uint64))
        self.before = np.cumsum(counts, dtype=np.int64) - counts

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, side="right")) - 1
        bits = np.unpackbits(self.bytes[8 * word : 8 * word + 8])
        return 64 * word + int(np.flatnonzero(bits)[k - self.before[word]])


def container(offsets: np.ndarray) -> Runs | Array | Bitmap:
    """The smallest form for the offsets of one block."""
    first = np.flatnonzero(np.diff(offsets, prepend=-2) != 1)
    if 2 * len(first) < min(len(offsets), ARRAY_MOST):
        return Runs(offsets[first], np.diff(first, append=len(offsets)))
    return Array(offsets) if len(offsets) <= ARRAY_MOST else Bitmap(offsets)


class Places:
    """A set of offsets that finds its k-th member."""

    def __init__(self, blocks: list[int], containers: list, sizes: list[int]):
        self.blocks, self.containers = blocks, containers
        self.before = np.cumsum([0, *sizes])

    def __len__(self) -> int:
        return int(self.before[-1])

    @classmethod
    def of(cls, offsets: np.ndarray) -> Places:
        """``offsets`` rise."""
        blocks, first = np.unique(offsets // BLOCK, return_index=True)
        parts = [part % BLOCK for part in np.split(offsets, first[1:])] if len(offsets) else []
        return cls(blocks.tolist(), [container(part) for part in parts], [len(part) for part in parts])

    @classmethod
    def upto(cls, last: int) -> Places:
        """All offsets from 0 to ``last``."""
        sizes = [min(BLOCK, last + 1 - start) for start in range(0, last + 1, BLOCK)]
        return cls(list(range(len(sizes))), [Runs(np.array([0]), np.array([size])) for size in sizes], sizes)

    def select(self, k: int) -> int:
        block = int(np.searchsorted(self.before, k, side="right")) - 1
        return self.blocks[block] * BLOCK + self.containers[block].select(k - int(self.before[block]))


def places_of(text: bytes, unit: re.Pattern[str] | None = None) -> Places:
    """Where a text may be cut: around every character, or around the matches of ``unit``."""
    if unit is not None:
        characters = places_of(text)
        ends = [characters.select(m.end()) for m in unit.finditer(text.decode())]
        return Places.of(np.unique([0, *ends, len(text)]))
    if text.isascii():
        return Places.upto(len(text))
    starts = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    return Places.of(np.flatnonzero(np.append(starts, True)))


def rearrange(text: bytes, draws: list[int], rate: int, spm_rate: int, unit: re.Pattern[str] | None = None) -> tuple:
    """(units, form, characters of the prefix, of the middle, text of the example)."""
    places = places_of(text, unit)
    n = len(places) - 1
    if not text or MARKER.search(text) or draws[2] % 100 >= rate:
        return n, "plain", None, None, text
    low, high = (places.select(k) for k in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if draws[3] % 100 < spm_rate:
        form, made = "spm", b"<S>%b<P>%b<M>%b" % (suffix, prefix, middle)
    else:
        form, made = "psm", b"<P>%b<S>%b<M>%b" % (prefix, suffix, middle)
    return n, form, len(prefix.decode()), len(middle.decode()), made


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", rate: int = 90, spm_rate: int = 20, unit: str | None = None, seed: int = 1
) -> DataFrame:
    """``docs`` with the struct ``example``: ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``text``.

    ``rate`` of 100 texts are rearranged, and of these ``spm_rate`` of 100 with
    the suffix first. ``unit`` is a pattern between whose matches a text may
    be cut, by default every character. Rows with the same key are cut at the same
    draws; a null key counts as empty text. A column ``example`` that the table
    already has is replaced.
    """
    bound_batches(docs.sparkSession)
    pattern = re.compile(unit) if unit else None
    kinds = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "text": pa.string()}

    def batch(texts: pa.Array, digests: pa.Array) -> pa.Array:
        made = []
        for value, digest in zip(texts.cast(pa.large_binary()), digests.to_pylist(), strict=True):
            draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
            made.append(rearrange(value.as_py() or b"", draws, rate, spm_rate, pattern))
        columns = list(zip(*made, strict=True)) or [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    returned = "struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, text: string>"
    example = F.arrow_udf(batch, returned).asNondeterministic()(F.col(f"`{text}`"), draw)
    return docs.select(*(F.col(f"`{c}`") for c in docs.columns if c != "example"), example.alias("example"))


def original(example: Column) -> Column:
    """The text that an example was made of, from its ``form`` and ``text`` alone."""
    # A list of one, so that each text is split once.
    parts = F.array(F.split(example["text"], "<[PSM]>", -1))
    in_order = F.transform(
        parts, lambda p: F.when(example["form"] == "psm", F.concat(p[1], p[3], p[2])).otherwise(F.concat(p[2], p[3], p[1]))
    )
    return F.when(example["form"] == "plain", example["text"]).otherwise(in_order[0])
