"""K-means over whole numbers, with distances looked up in subvector dictionaries.

Vectors are scaled and rounded down to whole numbers, so every step is exact
and the result is the same however Spark deals out the rows. Two neighbouring
components at a time form a subvector. There are far fewer different ones than
vectors, so a vector is stored as the codes of its subvectors, without loss.

In each round the distance of every subvector to every centroid is computed
once. A vector's distance is the sum of those of its codes, and the sums that
move the centroids are made from its codes too. Rounds read only the stored
codes; a task hands on one row per cluster and component.

The dictionary has at most ``ENTRIES`` subvectors, the most frequent ones.
Vectors with any other subvector keep their components beside the codes and
are computed from those, with the same result.

Left out are vectors that are null, of another length, or have a component that
is null, not finite, or beyond ``LIMIT`` once scaled (squared distances would
not fit). Equal vectors are separate rows. With fewer vectors than centroids
there are as many centroids as vectors, and an empty table gives empty tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pos_ledger.llm.frames import bound_batches
from pos_ledger.sources.workspace import stored

JOB = "centroids"
#: Most subvectors in the dictionary: 32 MB of distances to 16 centroids.
ENTRIES = 1 << 18
#: Components lie below this in size, and vectors have at most 4,096 of them: a subvector and its place fit in 63 bits.
BITS = 26
LIMIT = 1 << (BITS - 1)


def whole_numbers(vector: Column, dims: int, scale: int) -> Column:
    """``floor(scale * x)`` of every component, or null if the vector is to be left out."""
    made = F.transform(vector, lambda x: x.cast("double") * scale)
    # NaN counts as larger than every number.
    fits = (F.size(made) == dims) & F.forall(made, lambda x: F.coalesce((x < LIMIT) & (x >= -LIMIT), F.lit(False)))
    return F.when(fits, F.transform(made, lambda x: F.floor(x).cast("int")))


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def subvectors(vectors: np.ndarray) -> np.ndarray:
    """One number for each pair of components and its place; a last single component is paired with 0."""
    shifted = vectors.astype(np.int64) + LIMIT
    if shifted.shape[1] % 2:
        shifted = np.pad(shifted, ((0, 0), (0, 1)), constant_values=LIMIT)
    places = np.arange(shifted.shape[1] // 2) << (2 * BITS)
    return places + (shifted[:, ::2] << BITS) + shifted[:, 1::2]


class Dictionary:
    """The subvectors that have codes, in order."""

    def __init__(self, keys: np.ndarray, dims: int):
        self.keys, self.dims = keys, dims
        low = (1 << BITS) - 1
        self.places = keys >> (2 * BITS)
        self.pairs = np.stack([(keys >> BITS) & low, keys & low], axis=1) - LIMIT

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes, and which vectors have them for all their subvectors."""
        wanted = subvectors(vectors)
        codes = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return codes, (self.keys[codes] == wanted).all(axis=1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return self.pairs[codes].reshape(len(codes), -1)[:, : self.dims]

    def distances(self, centroids: np.ndarray) -> np.ndarray:
        """Squared distance of each subvector to the same part of each centroid."""
        padded = np.pad(centroids, ((0, 0), (0, self.dims % 2)))
        parts = padded.reshape(len(centroids), (self.dims + 1) // 2, 2)[:, self.places]
        return ((self.pairs - parts) ** 2).sum(axis=2).T.copy()


def count_subvectors(vectors: DataFrame, dims: int) -> DataFrame:
    """(key, n) of every different subvector; each task counts its own first."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = np.unique(subvectors(matrix(batch.column(0), dims)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["key", "n"])

    return vectors.select("whole").mapInArrow(counts, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def nearest(codes: pa.Array, rest: pa.Array, book: Dictionary, table: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, ...]:
    """The vectors of a batch, the nearest centroid of each (the first of several) and its squared distance."""
    coded = matrix(codes, (book.dims + 1) // 2)
    far = np.zeros((len(coded), len(centroids)), np.int64)
    for place in coded.T:
        far += table[place]
    vectors = book.decode(coded)
    if rest.null_count < len(rest):
        own = np.flatnonzero(rest.is_valid().to_numpy(zero_copy_only=False))
        vectors[own] = matrix(rest.drop_null(), book.dims)
        for k, centroid in enumerate(centroids):
            far[own, k] = ((vectors[own] - centroid) ** 2).sum(axis=1)
    cluster = far.argmin(axis=1)
    return vectors, cluster, far[np.arange(len(far)), cluster]


def moved(coded: DataFrame, book, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    shared = coded.sparkSession.sparkContext.broadcast((book.value.distances(centroids), centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, now = shared.value
        # The last column counts the vectors.
        total = np.zeros((len(now), now.shape[1] + 1), np.int64)
        for batch in batches:
            vectors, cluster, _ = nearest(batch.column(0), batch.column(1), book.value, table, now)
            for k in np.unique(cluster):
                total[k, :-1] += vectors[cluster == k].sum(axis=0)
            total[:, -1] += np.bincount(cluster, minlength=len(now))
        k, at = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(at), pa.array(total[k, at])], names=["k", "at", "total"])

    found = coded.select("codes", "rest").mapInArrow(sums, "k bigint, at bigint, total bigint")
    found = found.groupBy("k", "at").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    total[found["k"].to_numpy(), found["at"].to_numpy()] = found["total"].to_numpy()
    shared.destroy()
    n = total[:, -1:]
    return np.where(n > 0, total[:, :-1] // np.maximum(n, 1), centroids)


def cluster_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    dims: int = 64,
    scale: int = 64,
    clusters: int = 16,
    rounds: int = 3,
    seed: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Assign vectors to centroids: (``key``, cluster, distance), and (cluster, size, inertia, centroid).

    The first centroids are the vectors with the smallest SHA-256 of
    ``seed:key``; a null key counts as empty text, and equal hashes are ordered
    by vector. ``distance`` is squared, and ``inertia`` its sum over a cluster.
    Clusters without vectors have size and inertia 0.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    kept = vectors.select(F.col(f"`{key}`").alias("key"), whole_numbers(F.col(f"`{vector}`"), dims, scale).alias("whole"))
    kept = stored(kept.where("whole is not null"), JOB)

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = kept.select(draw.alias("draw"), "whole").orderBy("draw", "whole").limit(clusters).collect()
    centroids = np.array([r.whole for r in first], np.int64).reshape(-1, dims)
    frequent = count_subvectors(kept, dims).orderBy(F.desc("n"), "key").limit(ENTRIES).toArrow()
    book = spark.sparkContext.broadcast(Dictionary(np.sort(frequent["key"].to_numpy()), dims))

    def coding(whole: pa.Array) -> pa.Array:
        codes, complete = book.value.encode(matrix(whole, dims))
        ends = pa.array(np.arange(len(codes) + 1) * codes.shape[1], pa.int32())
        codes = pa.ListArray.from_arrays(ends, pa.array(codes.ravel(), pa.int32()))
        rest = pa.compute.if_else(pa.array(complete), pa.scalar(None, whole.type), whole)
        return pa.StructArray.from_arrays([codes, rest], names=["codes", "rest"])

    coding = F.arrow_udf(coding, "struct<codes: array<int>, rest: array<int>>").asNondeterministic()
    coded = stored(kept.select("key", coding("whole").alias("c")).select("key", "c.*"), JOB)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(coded, book, centroids)
    last = spark.sparkContext.broadcast((book.value.distances(centroids), centroids))

    def assign(codes: pa.Array, rest: pa.Array) -> pa.Array:
        _, cluster, distance = nearest(codes, rest, book.value, *last.value)
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance)], names=["cluster", "distance"])

    assign = F.arrow_udf(assign, "struct<cluster: int, distance: bigint>").asNondeterministic()
    assigned = coded.select(F.col("key").alias(key), assign("codes", "rest").alias("a")).select(F.col(f"`{key}`"), "a.*")
    assigned = stored(assigned, JOB)

    # One row for each centroid.
    found = assigned.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("inertia"))
    named = [(k, c.tolist()) for k, c in enumerate(centroids)]
    named = spark.createDataFrame(named, "cluster int, centroid array<bigint>").join(found, "cluster", "left")
    return assigned, named.select("cluster", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("size", "inertia")), "centroid")
