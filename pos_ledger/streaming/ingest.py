"""Continuous ingest of landing files with Structured Streaming.

Terminal gateways drop landing CSV files into a folder, one day after
another. A file stream picks each file up exactly once (its progress lives
in the checkpoint), and every micro-batch goes through ``foreachBatch``:

1. the batch's rows are stored per (logical_date, source_file) with dynamic
   partition overwrite, so replaying a batch after a failure rewrites the
   same partitions instead of adding rows;
2. every logical date the batch touched is reloaded as a whole from what
   has been received so far, through the same ``run_batch`` as the nightly
   load. Duplicates are therefore resolved across all files of a day, never
   per file, and a later file of the same day corrects the earlier merge.

Files are entered in a ledger when their days are loaded, and moved to an
archive folder once the stream has committed their batch: with the next batch,
or after the last one. A batch that starts again finds its files in their place.

Files must arrive in logical-date order, as the gateways deliver them: the fact
merge lets the most recently loaded day win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pos_ledger.plans.daily_load import run_batch
from pos_ledger.schemas import LANDING_COLUMNS, LANDING_FILE_COLUMNS, LANDING_FILE_SCHEMA, LANDING_SCHEMA
from pos_ledger.sources import file_ledger, sinks
from pos_ledger.sources.landing_files import CSV_OPTIONS, delivered_files
from pos_ledger.sources.tables import Dimensions
from pos_ledger.sources.workspace import TableLayout

# Folder layout the stream reads: <source>/logical_date=YYYY-MM-DD/lnd_*.csv,
# or flat files whose day is taken from the lnd_YYYYMMDD name.
STREAM_SCHEMA = T.StructType(list(LANDING_FILE_SCHEMA.fields) + [T.StructField("logical_date", T.DateType(), True)])


def landing_file_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landing files as a stream of raw text rows with their day, file name, path and modification time."""
    reader = spark.readStream.schema(STREAM_SCHEMA).options(**CSV_OPTIONS).option("pathGlobFilter", "lnd_*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.csv(source)
    file_name = F.col("_metadata.file_name")
    named_day = F.to_date(F.regexp_extract(file_name, r"^lnd_([0-9]{8})", 1), "yyyyMMdd")
    return raw.select(
        *LANDING_FILE_COLUMNS,
        F.coalesce(F.col("logical_date"), named_day).alias("logical_date"),
        file_name.alias("source_file"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )


def received_path(layout: TableLayout) -> str:
    return f"{layout.root}/received"


def store_received(batch: DataFrame, layout: TableLayout) -> None:
    """Store a micro-batch per (logical_date, source_file); replays overwrite the same files."""
    (
        batch.select(*LANDING_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("logical_date", "source_file")
        .parquet(received_path(layout))
    )


def received_days(spark: SparkSession, layout: TableLayout, days: list) -> DataFrame:
    return (
        spark.read.schema(LANDING_SCHEMA)
        .parquet(received_path(layout))
        .where(F.col("logical_date").isin(days))
        .select(*LANDING_COLUMNS)
    )


def put_processed_away(spark: SparkSession, source: str, layout: TableLayout, archive_dir: str, loading: str | None = None) -> None:
    """Move the loaded files that are still in ``source``, but for those of the batch ``loading``."""
    here = [f for files in delivered_files(spark, source).values() for f in files]
    file_ledger.put_away(spark, layout.file_ledger, here, archive_dir, loading)


def load_micro_batch(
    spark: SparkSession, dims: Dimensions, layout: TableLayout, batch: DataFrame, epoch: int, source: str = "", archive_dir: str | None = None
) -> None:
    """Store the files of one micro-batch and reload the days they belong to."""
    run_id = f"stream__epoch{epoch:06d}__shard00000"
    if archive_dir:
        put_processed_away(spark, source, layout, archive_dir, loading=run_id)
    batch = batch.persist()
    path = spark._jvm.org.apache.hadoop.fs.Path
    read = batch.select("file_path", "modified", "logical_date").distinct().collect()
    files = [(path(spark._jvm.java.net.URI(f)).toString(), modified, day) for f, modified, day in read]
    days = sorted({day for _, _, day in files if day})
    if days:
        store_received(batch, layout)
        run_batch(
            spark,
            received_days(spark, layout, days),
            dims,
            layout,
            days,
            run_id=run_id,
            # From here on the next batch may move them.
            archive_files=(lambda _: file_ledger.enter(spark, layout.file_ledger, files, run_id)) if archive_dir else None,
        )
    batch.unpersist()


def ingest_landing(
    spark: SparkSession,
    source: str,
    layout: TableLayout,
    dims: Dimensions,
    checkpoint: str,
    archive_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream, which looks for new files every minute."""
    return _writer(spark, source, layout, dims, checkpoint, archive_dir, max_files_per_trigger).trigger(processingTime="1 minute").start()


def ingest_delivered(
    spark: SparkSession,
    source: str,
    layout: TableLayout,
    dims: Dimensions,
    checkpoint: str,
    archive_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Load every file that is there and stop; no processed file stays in ``source``."""
    writer = _writer(spark, source, layout, dims, checkpoint, archive_dir, max_files_per_trigger)
    writer.trigger(availableNow=True).start().awaitTermination()
    if archive_dir:
        put_processed_away(spark, source, layout, archive_dir)


def _writer(spark, source, layout, dims, checkpoint, archive_dir, max_files_per_trigger):
    stream = landing_file_stream(spark, source, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda df, epoch: load_micro_batch(spark, dims, layout, df, epoch, source, archive_dir))
        .option("checkpointLocation", checkpoint)
        .queryName("landing_ingest")
    )
