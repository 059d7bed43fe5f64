"""Near-duplicate documents: an exact Jaccard join of word shingles, grouped by prefix.

Two sets that are similar enough share one of their rarest shingles, so only
the rarest few (the prefix) are looked up. Where few documents share one, each
is compared with each. Where many do, not all pairs are listed:

1. The document with the fewest rarer shingles is the pivot, and every member
   is compared with it. Those that link to the pivot are connected, whatever
   they have in common.
2. Two others that link must also share a shingle that the pivot lacks, since
   the one of them that is unlike the pivot shares too little with it. So the
   members meet again under what is left of their prefixes, until only few
   meet anywhere. (Partners smaller than the pivot may do with its shingles
   alone; the few close enough for that meet again without it.)

What few documents have in common is judged last. Each is first compared with
one leader, the one it meets most often among those that lead its places; this
connects most near copies of a text with one comparison each. Pairs are listed
only of documents that are not connected by then.

Most documents have no partner, and they go before anything meets: two sets
that link have many of their rarest shingles in common, not just one, so a
document stays only if enough of its own are also among the rarest of others.

Only documents of comparable size meet, since the others cannot link, and a
member leaves a place where it has seen too many rarer shingles of its own to
link with even the smallest other. A member
that shares little of its own prefix with the pivot is told apart by that
alone; whole sets are read for pivots and for members that may link.

The links found this way connect exactly the documents that all links would
connect. Any order of shingles gives the right result; a good one puts
shingles of rare words first and those of widespread passages last. The two
tables of counts behind it have a fixed size and cover all documents.

Documents without words have no shingles and are linked with nothing. Repeated
rows belong to the same component. A component is named by its smallest key;
null keys never name one unless all are null.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pos_ledger.llm.frames import bound_batches, bucket_of, maybe_member, membership, repeated, row_id, table_scan
from pos_ledger.llm.shingles import shingles, word_hashes
from pos_ledger.operators.components import connected_components
from pos_ledger.sources.workspace import Scratch, stored

JOB = "ngram_join"
#: Rank of members that need not meet each other.
FAR = 1 << 30
#: Up to so many members of a place are compared with each other unless their leaders connect them, more with a pivot.
FEW = 500
#: Buckets of the tables of counts: shingles, then words.
SHINGLE_BUCKETS, WORD_BUCKETS = 1 << 18, 1 << 14


class Order:
    """A total order of shingles, rarest first."""

    def __init__(self, shingle_counts: np.ndarray, word_counts: np.ndarray):
        usual = np.median(shingle_counts)
        self.widespread = (shingle_counts > usual + 4 * np.sqrt(usual + 1)).astype(np.float32)
        self.common = np.log1p(word_counts).astype(np.float32)

    def sorted_set(self, text: bytes, width: int) -> np.ndarray:
        """The distinct shingles of a text in this order."""
        words = word_hashes(text)
        made, first = np.unique(shingles(words, width), return_index=True)
        if not len(made):
            return made
        common = self.common[(words % np.uint64(WORD_BUCKETS)).astype(np.int64)]
        span = min(width, len(words))
        commonness = reduce(np.add, (common[first + k] for k in range(span)))
        commonness += 1000 * self.widespread[(made % np.uint64(SHINGLE_BUCKETS)).astype(np.int64)]
        return made[np.argsort(commonness, kind="stable")]


def count_order(docs: DataFrame, text: str, width: int) -> Order:
    """Count words and shingles of all documents by bucket. Each task sends a table of fixed size."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SHINGLE_BUCKETS + WORD_BUCKETS, np.int64)
        seen: list[np.ndarray] = []

        def add_seen() -> None:
            total[:] += np.bincount(np.concatenate([*seen, np.empty(0, np.int64)]), minlength=len(total))
            seen.clear()

        for batch in batches:
            for value in batch.column(0).cast(pa.large_binary()):
                words = word_hashes(value.as_py() or b"")
                seen.append((np.unique(shingles(words, width)) % np.uint64(SHINGLE_BUCKETS)).astype(np.int64))
                seen.append((words % np.uint64(WORD_BUCKETS)).astype(np.int64) + SHINGLE_BUCKETS)
                if len(seen) >= 1000:
                    add_seen()
        add_seen()
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], names=["bucket", "n"])

    rows = docs.select(text).mapInArrow(counts, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(SHINGLE_BUCKETS + WORD_BUCKETS)
    total[rows["bucket"]] = rows["n"]
    return Order(total[:SHINGLE_BUCKETS], total[SHINGLE_BUCKETS:])


def digest(values: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(values.tobytes(), digest_size=8).digest(), "little", signed=True)


def prefix_length(n: int, percent: int) -> int:
    """So many of the rarest shingles of a set hold one that any linked set has too."""
    return n + (-percent * n // 100) + 1 if n else 0


def in_common(n: int, percent: int) -> int:
    """So many common shingles lie among the first ``prefix_length + in_common - 1`` of both sets, if both have ``n`` and link."""
    length = prefix_length(n, percent)
    return min(1 + length // 2, n - length + 1)


SIGNATURE = dict.fromkeys(("n", "band", "length", "shorter", "seen", "due", "set"), "bigint") | {"head": "array<bigint>"}


def signatures(text: Column, order: Order, width: int, percent: int) -> Column:
    """What is known of each text's set: size ``n`` and its ``band``, identity ``set``, and its rarest shingles ``head``.

    The first ``length`` of ``head`` are the prefix, the first ``shorter`` of
    them suffice to meet a larger partner. Sets that can link are in the same
    band of sizes or in neighbouring ones. Of the first ``seen`` of ``head``, a linked set has at
    least ``due`` among its own.
    """
    band_width = math.log(100 / percent) * 1.0001 if percent < 100 else 1e-9

    def batch(texts: pa.Array) -> pa.Array:
        columns: list[list] = [[] for _ in SIGNATURE]
        for value in texts.cast(pa.large_binary()):
            made = order.sorted_set(value.as_py() or b"", width)
            n = len(made)
            length = prefix_length(n, percent)
            # The smallest partner has the fewest in common.
            seen, due = length - 1 + in_common(n, percent), in_common(-(-percent * n // 100), percent)
            shorter = n + (-2 * percent * n // (100 + percent)) + 1 if n else 0
            band = int(math.log(n) / band_width) if n else 0
            values = (n, band, length, shorter, seen, due, digest(np.sort(made)), made[: 2 * length].view(np.int64))
            for column, value in zip(columns, values, strict=True):
                column.append(value)
        kinds = [pa.list_(pa.int64()) if name == "head" else pa.int64() for name in SIGNATURE]
        arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
        return pa.StructArray.from_arrays(arrays, names=list(SIGNATURE))

    kind = f"struct<{', '.join(f'{name}: {kind}' for name, kind in SIGNATURE.items())}>"
    return F.arrow_udf(batch, kind).asNondeterministic()(text)


def full_sets(text: Column, order: Order, width: int) -> Column:
    def batch(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.large_binary())
        return pa.array([order.sorted_set(t.as_py() or b"", width).view(np.int64) for t in raw], pa.list_(pa.int64()))

    return F.arrow_udf(batch, "array<bigint>").asNondeterministic()(text)


def reach(percent: int) -> Column:
    """The largest size of a partner that a member can link with if all ``rank`` shingles before this one are its own."""
    return F.floor((F.col("n") - F.col("rank")) * (100 + percent) / percent) - F.col("n")


def meet(rows: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Who is to be compared, from (place, path, member, n, rank, reach, settled).

    Returns (path, member, pivot) of the places with many members, and the rows
    of the others that could link there. The pivot has the lowest
    rank. Settled members of a place are connected already.
    """
    # Most are alone at their place; they go before anything is sent for them.
    shared = scratch.store(repeated(rows, "place"))
    rows = scratch.store(maybe_member(rows, shared, "place").where("_maybe").drop("_maybe"))
    # Of equal ranks the same member leads everywhere, so that it is compared once.
    precedence = F.shiftleft("rank", 32) + F.col("member").bitwiseAND((1 << 32) - 1)
    places = rows.groupBy("place").agg(
        F.min_by("member", precedence).alias("pivot"),
        F.min("n").alias("least"),
        F.count("*").alias("members"),
        F.min(F.col("settled").cast("int")).alias("_settled"),
        F.min("rank").alias("_rank"),
    )
    places = places.where(f"members > 1 and _settled = 0 and _rank < {FAR}").select("place", "pivot", "least", "members")
    places = scratch.store(places)
    many = rows.join(places.where(f"members > {FEW}"), "place").where("member <> pivot and reach >= least")
    few = rows.join(places.where(f"members <= {FEW}"), "place").where("reach >= least")
    return (
        scratch.store(many.select("path", "member", "pivot").distinct()),
        scratch.store(few.select("place", "member", "n", "rank", "reach", "settled")),
    )


def led(met: DataFrame) -> DataFrame:
    """(member, pivot, count): at how many places a member meets their leader. The smallest member leads a place."""
    leaders = met.groupBy("place").agg(F.min("member").alias("pivot"))
    return met.join(leaders, "place").where("member <> pivot").groupBy("member", "pivot").count()


def with_leader(led: DataFrame) -> DataFrame:
    """(path, member, pivot): each member with the leader that it meets most often."""
    chosen = led.groupBy("member").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("pivot"))
    return chosen.select(F.lit(0).cast("bigint").alias("path"), "member", "pivot")


def still_apart(met: DataFrame, found: DataFrame, scratch: Scratch) -> DataFrame:
    """(path, member, pivot): all pairs that could link at a place and are in different components of ``found``."""
    met = met.join(found.withColumnRenamed("node", "member"), "member", "left")
    met = scratch.store(met.withColumn("component", F.coalesce("component", "member")))
    mixed = met.groupBy("place").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    met = met.join(mixed.select("place"), "place")
    other = met.select("place", *(F.col(c).alias(f"_{c}") for c in met.columns if c != "place"))
    pairs = met.join(other, "place").where(
        "member < _member and component <> _component and reach >= _n and _reach >= n"
        f" and not (settled and _settled) and least(rank, _rank) < {FAR}"
    )
    return scratch.store(pairs.select(F.lit(0).cast("bigint").alias("path"), "member", F.col("_member").alias("pivot")).distinct())


def with_company(filled: DataFrame, scratch: Scratch) -> DataFrame:
    """The column ``set`` of the sets that share enough of their rarest shingles with others to link with one."""
    sets = filled.groupBy("set", "due").agg(F.first(F.slice("head", F.lit(1), F.col("seen").cast("int"))).alias("head"))
    rows = sets.select("set", "due", F.explode("head").alias("token"))
    shared = scratch.store(rows.groupBy("token").count().where("count > 1").select("token"))
    buckets = scratch.store(membership(shared.select(bucket_of("token").alias("bucket"))))
    rows = maybe_member(rows, buckets, "token").where("_maybe").select("set", "due", "token").join(shared, "token")
    return scratch.store(rows.groupBy("set", "due").count().where("count >= due").select("set"))


def first_places(classes: DataFrame, percent: int) -> DataFrame:
    """Where sets of comparable size meet: under each shingle of their prefixes."""
    part = F.col("part")
    roles = F.array(F.struct("length", "band"), F.struct(F.col("shorter").alias("length"), (F.col("band") + 1).alias("band")))
    keys = classes.select("set", "n", "head", F.explode(roles).alias("part"))
    keys = keys.select("set", "n", part["band"].alias("band"), F.posexplode(F.slice("head", F.lit(1), part["length"].cast("int"))))
    keys = keys.select(
        F.xxhash64("band", "col").alias("place"),
        F.lit(0).cast("bigint").alias("path"),
        F.col("set").alias("member"),
        "n",
        F.col("pos").cast("bigint").alias("rank"),
        F.lit(False).alias("settled"),
    )
    return keys.withColumn("reach", reach(percent))


def tell_apart(pairs: DataFrame, heads: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """Judge pairs by the member's ``head``: ``apart`` if even all its other shingles could not make it link.

    They are ``unlike`` if the head also holds ``rest``, the prefix of what the pivot lacks.
    """
    both = pairs.join(heads.withColumnRenamed("set", "member"), "member").join(
        pivots.select(F.col("set").alias("pivot"), F.col("n").alias("pivot_n"), F.col("tokens").alias("pivot_tokens")), "pivot"
    )
    both = both.withColumn("rest", F.array_except("head", "pivot_tokens"))
    most = F.col("n") - F.size("rest")
    apart = 100 * most < percent * (F.col("n") + F.col("pivot_n") - most)
    unlike = apart & (100 * most < percent * F.col("n")) & (F.size("rest") >= F.col("length"))
    rest = F.when(unlike, F.slice("rest", F.lit(1), F.col("length").cast("int")))
    return both.select("path", "member", "pivot", "n", apart.alias("apart"), unlike.alias("unlike"), rest.alias("rest"))


def compare(pairs: DataFrame, sets: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """Compare members with pivots: sizes, whether they link, and where the member is still to be looked up."""
    other = pivots.select(F.col("set").alias("pivot"), F.col("n").alias("pivot_n"), F.col("tokens").alias("pivot_tokens"))
    both = pairs.join(sets.withColumnRenamed("set", "member"), "member").join(other, "pivot")
    both = both.withColumn("common", F.size(F.array_intersect("tokens", "pivot_tokens")).cast("bigint"))
    need = F.greatest(F.lit(1), F.ceil(F.col("n") * percent / 100) - F.col("common"))
    return both.select(
        F.xxhash64("path", "pivot").alias("path"),
        "member",
        "pivot",
        "n",
        "pivot_n",
        "common",
        (100 * F.col("common") >= percent * (F.col("n") + F.col("pivot_n") - F.col("common"))).alias("settled"),
        F.array_except("tokens", "pivot_tokens").alias("rest"),
        need.cast("int").alias("need"),
    ).withColumn("rest", F.slice("rest", 1, F.greatest(F.lit(0), F.size("rest") - F.col("need") + 1)))


def next_places(compared: DataFrame, unlike: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Where members meet again: under what the pivot lacks, or as partners smaller than the pivot."""
    apart = unlike.select(F.xxhash64("path", "pivot").alias("path"), "member", "n", F.lit(False).alias("settled"), "rest")
    again = compared.select("path", "member", "n", "settled", "rest").unionByName(apart)
    again = again.select("path", "member", "n", "settled", F.posexplode("rest").alias("rank", "token"))
    again = again.withColumn("reach", reach(percent))
    # The largest partner that could link through the pivot's shingles alone.
    through = F.floor(F.col("common") * (100 + percent) / percent) - F.col("n")
    small = compared.select("path", "member", "settled", "n", "pivot_n", "common", through.alias("reach"))
    bounds = scratch.store(
        small.groupBy("path")
        .agg(
            F.min(F.when(F.col("n") < F.col("pivot_n"), F.col("n"))).alias("least"),
            F.max(F.when(~F.col("settled"), F.col("reach"))).alias("most"),
        )
        .where("least <= most")
    )
    near = small.join(bounds, "path").where(
        "(n < pivot_n and n <= most and reach >= least) or (not settled and reach >= least)"
    )
    near = near.select(
        "path",
        "member",
        "n",
        "settled",
        "reach",
        F.when(F.col("n") < F.col("pivot_n"), F.col("n") - F.col("common")).otherwise(F.lit(FAR)).alias("rank"),
        F.lit(None).cast("bigint").alias("token"),
    )
    rows = again.withColumn("rank", F.col("rank").cast("bigint")).unionByName(near)
    return rows.withColumn("place", F.xxhash64("path", F.coalesce("token", F.lit(0)))).drop("token")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``row`` (its identity), ``key``, ``n_shingles`` and ``component``.

    Documents link when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths.
    """
    bound_batches(docs.sparkSession)
    scan = table_scan(docs, JOB)
    scratch = Scratch(docs.sparkSession, JOB)
    order = count_order(scan, text, width)
    rows = scan.select(row_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    marked = rows.select("row", "key", signatures(F.col("text"), order, width, percent).alias("s")).select("row", "key", "s.*")
    marked = scratch.store(marked)
    filled = marked.where("n > 0")
    filled = filled.join(with_company(filled, scratch), "set", "left_semi")
    classes = filled.groupBy("set", "n", "band", "length", "shorter").agg(F.min("row").alias("row"), F.first("head").alias("head"))
    classes = scratch.store(classes)
    members = scratch.store(marked.select("row", "key", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("set")).alias("set")))
    scratch.keep(members, classes)
    heads = classes.select("set", "n", "length", "head")

    def whole_sets(wanted: DataFrame) -> DataFrame:
        """(set, n, tokens) of the sets in ``wanted``, each read from one document."""
        chosen = scratch.store(classes.join(wanted.distinct(), "set", "left_semi").select("set", "n", "row"))
        buckets = membership(chosen.select(bucket_of("row").alias("bucket")))
        texts = maybe_member(rows.select("row", "text"), buckets, "row").where("_maybe").join(chosen, "row")
        return scratch.store(texts.select("set", "n", full_sets(F.col("text"), order, width).alias("tokens")))

    def linked(compared: DataFrame) -> DataFrame:
        return scratch.store(compared.where("settled").select(F.col("member").alias("u"), F.col("pivot").alias("v")))

    links: list[DataFrame] = []
    pairs, few = meet(first_places(classes, percent), scratch)
    met = [few]
    scratch.keep(members, classes, pairs, *met)
    while not pairs.isEmpty():
        pivots = whole_sets(pairs.select(F.col("pivot").alias("set")))
        judged = scratch.store(tell_apart(pairs, heads, pivots, percent))
        alike = judged.where("not unlike").select("path", "member", "pivot")
        others = whole_sets(alike.select(F.col("member").alias("set")))
        compared = scratch.store(compare(alike, others, pivots, percent))
        links.append(linked(compared))
        scratch.keep(members, classes, *links, *met, judged, compared)
        pairs, few = meet(next_places(compared, judged.where("unlike"), percent, scratch), scratch)
        met.append(few)
        scratch.keep(members, classes, *links, *met, pairs)

    few = reduce(DataFrame.unionByName, met)
    leaders = scratch.store(led(few))
    sets = whole_sets(leaders.select(F.explode(F.array("member", "pivot")).alias("set")))
    links.append(linked(compare(with_leader(leaders), sets, sets, percent)))
    found = connected_components(reduce(DataFrame.unionByName, links), JOB)
    pairs = still_apart(few, found, scratch)
    alike = scratch.store(tell_apart(pairs, heads, sets, percent).where("not apart").select("path", "member", "pivot"))
    last = linked(compare(alike, sets, sets, percent))
    scratch.keep(members, last)
    if not last.isEmpty():
        found = connected_components(found.select(F.col("node").alias("u"), F.col("component").alias("v")).unionByName(last), JOB)
    members = members.join(found.withColumnRenamed("node", "set"), "set", "left")
    # Documents without shingles stay apart, each under its own row.
    alone = F.struct(F.lit(1).alias("apart"), F.xxhash64("row").alias("id"))
    linked = F.struct(F.lit(0).alias("apart"), F.coalesce("component", "set").alias("id"))
    return members.select("row", "key", "n_shingles", F.when(F.col("set").isNull(), alone).otherwise(linked).alias("component"))


def name_components(members: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest key of each component."""
    members = stored(members, JOB)
    names = stored(members.groupBy("component").agg(F.min("key").alias("component_id")), JOB)
    return members.join(names, "component")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest key, then the first in the table."""
    scan = table_scan(docs, JOB)
    members = near_duplicates(scan, key, text, width, percent)
    order = F.struct(F.col("key").isNull(), "key", "row")
    stays = stored(members.groupBy("component").agg(F.min(order).alias("s")).select("s.row"), JOB)
    rows = scan.select(F.struct(*(F.col(f"`{c}`") for c in scan.columns)).alias("_doc"), row_id().alias("row"))
    return rows.join(stays, "row", "left_semi").select("_doc.*")
