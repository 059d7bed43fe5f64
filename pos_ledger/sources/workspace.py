"""Where jobs keep the tables they write.

Jobs never write to machine-local temporary folders: on a cluster every
executor must see the same files, and a lost executor must not lose a
table. The shared location is the one the cluster names in
``spark.checkpoint.dir`` (also used by ``DataFrame.checkpoint``); when a
session has none, the SQL warehouse directory is used instead. Each run gets
a fresh, uniquely named folder beneath it, so runs never overwrite each
other.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/pos_ledger_runs/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    Cuts the lineage: whatever is built on the result survives a lost
    executor without recomputing ``df``, and joins see a plain table scan
    whose busy keys adaptive execution can split.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Scratch:
    """Intermediate tables of one run, removed by it as soon as later ones have replaced them."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root, self.made = spark, new_run_folder(spark, job), {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back, as :func:`stored` does."""
        path = f"{self.root}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        table = self.spark.read.parquet(path)
        self.made[path] = table
        return table

    def keep(self, *tables: DataFrame) -> None:
        """Remove all tables made so far but these. Nothing that is still to be computed may read the others."""
        jvm = self.spark._jvm
        for path, table in list(self.made.items()):
            if not any(table is kept for kept in tables):
                folder = jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
                del self.made[path]


def log_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few log rows as a DataFrame; Arrow spares the Python worker that a list of rows takes."""
    names = schema.names
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(names, r, strict=True)) for r in rows]), schema).coalesce(1)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, pointing it at the shared root if unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/pos_ledger_checkpoints")


@dataclass(frozen=True)
class TableLayout:
    """Paths of the pipeline's tables under one root."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def fact(self) -> str:
        return f"{self.root}/fact"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit_events"

    @property
    def file_ledger(self) -> str:
        return f"{self.root}/loaded_files"

    @property
    def dimension_checks(self) -> str:
        return f"{self.root}/dimension_checks"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def archive_log(self) -> str:
        return f"{self.root}/archive_log"

    def dimension(self, name: str) -> str:
        return f"{self.root}/dimensions/{name}"
