"""Best-fit packing of documents into training sequences of several lengths.

Documents are packed longest first, each into the open sequence it fills
best. If none has room, a new one is opened, of the permitted length that
costs least for each token it is likely to hold, judged by what is still to
be packed. At the end every sequence shrinks to the shortest permitted length
that holds its contents.

Documents are dealt to groups of bounded size, each packed on its own, so
memory is bounded and no document waits for all others; a group leaves a few
sequences part-filled at most. A document longer than the longest sequence is
cut: its pieces fill whole sequences and the rest is packed like a document.
Nothing is dropped. Repeated rows and keys are packed as they come; a null or
empty text still has its end mark.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from math import ceil

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pos_ledger.llm.frames import row_id, table_scan
from pos_ledger.sources.workspace import stored

SEQUENCE_LENGTHS = (1024, 2048, 4096, 8192)
GROUP_ROWS = 4_000


def cost(length: int) -> float:
    """Relative cost of training on one sequence: its tokens, attention among them, and a fixed part."""
    return 64 + length * (1 + length / 32_768)


def word_tokens(text: Column) -> Column:
    """Words of each text, plus one for the end mark."""

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([len((t.as_py() or b"").split()) + 1 for t in texts.cast(pa.large_binary())], pa.int64())

    return F.arrow_udf(batch, "bigint")(text)


def likely_contents(size: int, at: int, lengths: list[int]) -> int:
    """Tokens in a sequence of ``size`` that starts with item ``at`` and takes the longest later ones that fit."""
    room = size - lengths[at]
    at += 1
    while room and (at := bisect_left(lengths, -room, at, key=lambda n: -n)) < len(lengths):
        room -= lengths[at]
        at += 1
    return size - room


def best_fit(lengths: list[int], sizes: tuple[int, ...] = SEQUENCE_LENGTHS) -> Iterator[tuple[int, int, int]]:
    """Sequence, its final length and the offset in it, for each item; ``lengths`` descend and fit the largest size."""
    sizes = tuple(sorted(sizes))
    shortest = lambda n: next(s for s in sizes if s >= n)
    rooms: list[tuple[int, int]] = []
    used: list[int] = []
    places = []
    for at, length in enumerate(lengths):
        fit = bisect_left(rooms, (length, -1))
        if fit < len(rooms):
            room, number = rooms.pop(fit)
        else:
            fills = {s: likely_contents(s, at, lengths) for s in sizes if s >= length}
            room = min(fills, key=lambda s: cost(shortest(fills[s])) / fills[s])
            number = len(used)
            used.append(0)
        places.append((number, used[number]))
        used[number] += length
        if room > length:
            insort(rooms, (room - length, number))
    for number, offset in places:
        yield number, shortest(used[number]), offset


def pack(docs: DataFrame, length: Column, key: str = "doc_id", sizes: tuple[int, ...] = SEQUENCE_LENGTHS) -> DataFrame:
    """One row for each piece of a document and the place it got.

    ``key``, ``piece`` (0 for the first), ``start`` in the document and
    ``tokens``; ``sequence``, its ``capacity`` and the ``offset`` in it.
    ``length`` is the number of tokens of a row, at least 1.
    """
    longest = max(sizes)
    scan = table_scan(docs, "best_fit")
    items = stored(scan.select(F.col(key).alias("key"), F.xxhash64(row_id()).alias("deal"), length.alias("tokens")), "best_fit")
    groups = max(1, ceil(items.count() / GROUP_ROWS))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        name = f"{rows['group'].iloc[0]:x}"
        whole, rest = rows["tokens"] // longest, rows["tokens"] % longest
        out = []
        for key, full, deal in zip(rows["key"], whole, rows["deal"], strict=True):
            out += [(key, k, k * longest, longest, f"{name}-{deal & (1 << 64) - 1:x}-{k}", longest, 0) for k in range(full)]
        rows = rows.assign(piece=whole, rest=rest)[rest > 0].sort_values(["rest", "deal"], ascending=[False, True])
        places = best_fit(rows["rest"].tolist(), sizes)
        for key, piece, tokens, (number, size, offset) in zip(rows["key"], rows["piece"], rows["rest"], places, strict=True):
            out.append((key, piece, piece * longest, tokens, f"{name}-{number}", size, offset))
        return pd.DataFrame(out, columns=["key", "piece", "start", "tokens", "sequence", "capacity", "offset"])

    kind = items.schema["key"].dataType.simpleString()
    columns = f"key {kind}, piece bigint, start bigint, tokens bigint, sequence string, capacity bigint, offset bigint"
    dealt = items.withColumn("group", F.pmod("deal", F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(packed, columns).withColumnRenamed("key", key)
