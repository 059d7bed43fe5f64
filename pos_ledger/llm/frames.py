"""Row identity and size-bounded membership filters shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pos_ledger.sources.workspace import stored

#: Membership filters have this many buckets, whatever the size of the set: 2 MB of bits when all are used.
FILTER_BITS = 24

#: Bytes of rows that a Python worker is sent at once; a longer row goes alone.
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Bound what text jobs take, once for the session.

    Texts go to Python workers by bytes, not rows, so that long ones take no
    more memory than short ones. Shuffle files go when their query ends, so
    that those of many steps don't add up on disk.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def table_scan(df: DataFrame, job: str) -> DataFrame:
    """``df`` itself if it is a plain file table, else its stored copy.

    Rows of a file table keep their identity (file, position) however often
    the plan is recomputed.
    """
    plan = df._jdf.queryExecution().analyzed()
    return df if plan.getClass().getSimpleName() == "LogicalRelation" else stored(df, job)


def row_id() -> Column:
    """Identity of a row of a :func:`table_scan`; orders rows and is never null."""
    return F.struct(
        F.xxhash64(F.col("_metadata.file_path")).alias("file"), F.col("_metadata.row_index").alias("row")
    )


def bucket_of(*key: Column | str) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(1 << FILTER_BITS))


def membership(buckets: DataFrame) -> DataFrame:
    """Pack the column ``bucket`` into words of 64 bits: at most 2^18 rows, so it is safe to broadcast."""
    return buckets.groupBy((F.col("bucket") / 64).cast("int").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bucket % 64 as int)))").alias("_bits")
    )


def repeated(rows: DataFrame, *key: Column | str) -> DataFrame:
    """The buckets that more than one row falls into."""
    return membership(rows.groupBy(bucket_of(*key).alias("bucket")).count().where("count > 1"))


def maybe_member(rows: DataFrame, members: DataFrame, *key: Column | str) -> DataFrame:
    """``rows`` with a boolean ``_maybe``: false only if no row of ``members`` has this key.

    Different keys can share a bucket, so true is a candidate, to be settled exactly afterwards.
    """
    bucket = bucket_of(*key)
    marked = rows.withColumn("_bucket", bucket).withColumn("_word", (F.col("_bucket") / 64).cast("int"))
    hit = F.expr("shiftright(_bits, cast(_bucket % 64 as int)) & 1") == 1
    return (
        marked.join(F.broadcast(members), "_word", "left")
        .withColumn("_maybe", F.coalesce(hit, F.lit(False)))
        .drop("_word", "_bits", "_bucket")
    )
