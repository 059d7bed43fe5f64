"""Landing files: the CSV text terminals deliver, read and written as Spark jobs.

A day arrives as ``lnd_YYYYMMDD.csv`` or as ``lnd_YYYYMMDD_1.csv`` to
``_3.csv``. Files are read by position with an all-string schema, so a header
spelling the id ``txnid`` or ``txid`` reads the same and no value is
coerced (phones keep their digits, ``NaN`` stays text for the validator).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pos_ledger.schemas import LANDING_FILE_COLUMNS, LANDING_FILE_SCHEMA

CSV_OPTIONS = {"header": "true", "mode": "PERMISSIVE", "nullValue": ""}

# Text is written exactly as received: no trimming, NULL as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: Shares of a day's rows that are numbered apart.
SHARES = 1024


class MissingLandingFiles(FileNotFoundError):
    """No landing file exists for the requested day."""


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob, via the cluster file system (no data is read)."""
    fs, hpath = hadoop_fs(spark, pattern)
    statuses = fs.globStatus(hpath)
    return sorted(str(s.getPath().toString()) for s in (statuses or []) if s.isFile())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def partition_dirs(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column, read from the folder names alone (no file is opened)."""
    fs, hpath = hadoop_fs(spark, f"{path.rstrip('/')}/{column}=*")
    statuses = fs.globStatus(hpath) or []
    return sorted(str(s.getPath().getName()).split("=", 1)[1] for s in statuses if s.isDirectory())


def read_landing_csv(spark: SparkSession, paths, logical_date: dt.date | None = None) -> DataFrame:
    """Read landing CSV files as text, tagging each row with its day and file name.

    Without ``logical_date`` the day is taken from the ``lnd_YYYYMMDD`` name.
    """
    df = spark.read.schema(LANDING_FILE_SCHEMA).options(**CSV_OPTIONS).csv(paths)
    file_name = F.col("_metadata.file_name")
    day = (
        F.lit(logical_date).cast("date")
        if logical_date is not None
        else F.to_date(F.regexp_extract(file_name, r"^lnd_([0-9]{8})", 1), "yyyyMMdd")
    )
    return df.select(*LANDING_FILE_COLUMNS, day.alias("logical_date"), file_name.alias("source_file"))


def delivered_files(spark: SparkSession, root: str, names: str = "lnd_*.csv") -> dict[dt.date, list[str]]:
    """Landing files under ``root`` by day: single, split, in a folder of the day, or as exported."""
    found: dict[dt.date, list[str]] = {}
    for folder in ("", "logical_date=*/", "logical_date=*/file=*/"):
        for path in list_files(spark, f"{root.rstrip('/')}/{folder}{names}"):
            day = dt.datetime.strptime(path.rsplit("/lnd_", 1)[1][:8], "%Y%m%d").date()
            found.setdefault(day, []).append(path)
    return found


def read_landing(spark: SparkSession, root: str, logical_date: dt.date) -> DataFrame:
    """The rows of the day's landing files under ``root``; no file is an error."""
    files = delivered_files(spark, root, f"lnd_{logical_date:%Y%m%d}*.csv").get(logical_date)
    if not files:
        raise MissingLandingFiles(f"no landing file for {logical_date:%Y-%m-%d} under {root}")
    return read_landing_csv(spark, files, logical_date)


def dealt(landing: DataFrame, parts: int) -> DataFrame:
    """Add ``file``: the rows of each day dealt out to files 1 to ``parts`` in turn, in the order of their content.

    Many tasks number the rows of a day, each a share of the content, and the
    sizes of the shares before tell where each starts.
    """
    content = F.xxhash64(*[F.col(c) for c in LANDING_FILE_COLUMNS], F.col("source_file"))
    rows = landing.withColumn("_content", content).withColumn("_share", F.pmod("_content", F.lit(SHARES)))
    sizes = rows.groupBy("logical_date", "_share").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("logical_date").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("logical_date", "_share", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("logical_date", "_share").orderBy("_content"))
    numbered = rows.join(sizes, ["logical_date", "_share"]).withColumn("file", ((place - 1) % parts + 1).cast("int"))
    return numbered.select(*LANDING_FILE_COLUMNS, "logical_date", "file")


def write_landing(landing: DataFrame, root: str, parts: int = 3, days: list[dt.date] | None = None) -> DataFrame:
    """Export each day as ``parts`` CSV files ``lnd_YYYYMMDD_k.csv`` with a header.

    A day with fewer rows than ``parts`` has one file per row. The export
    replaces all files that the day had before. ``days`` names the days it
    covers, by default those with rows; one without rows ends without files.

    Each (day, k) is written by one task into its own partition folder
    ``logical_date=YYYY-MM-DD/file=k``, and the single part file there is
    renamed to its fixed name. Returns a row for each file: logical_date,
    file_name, rows.
    """
    spark = landing.sparkSession
    days = days or [r[0] for r in landing.select("logical_date").distinct().collect()]
    (
        dealt(landing.where(F.col("logical_date").isin(days)), parts)
        .repartition("logical_date", "file")
        .write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS, partitionOverwriteMode="dynamic")
        .partitionBy("logical_date", "file")
        .csv(root)
    )
    jvm = spark._jvm
    fs, _ = hadoop_fs(spark, root)
    written = []
    for day in sorted(days):
        for folder in list_dirs(spark, f"{root.rstrip('/')}/logical_date={day}/file=*"):
            fresh = list_files(spark, f"{folder}/part-*")
            for part in fresh:
                name = f"{folder}/lnd_{day:%Y%m%d}_{folder.rsplit('file=', 1)[1]}.csv"
                fs.rename(jvm.org.apache.hadoop.fs.Path(part), jvm.org.apache.hadoop.fs.Path(name))
                written.append(name)
            if not fresh:
                # A file of an earlier delivery: overwritten by nothing.
                none = spark.createDataFrame([], "row string, part string")
                none.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").csv(folder)
    if not written:
        return spark.createDataFrame([], "logical_date date, file_name string, rows bigint")
    files = spark.read.schema(LANDING_FILE_SCHEMA).options(**CSV_OPTIONS).csv(written)
    return (
        files.select(F.col("_metadata.file_name").alias("file_name"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.to_date(F.regexp_extract("file_name", r"^lnd_([0-9]{8})", 1), "yyyyMMdd").alias("logical_date"), "file_name", "rows")
    )


def list_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Directories matching a glob."""
    fs, hpath = hadoop_fs(spark, pattern)
    statuses = fs.globStatus(hpath)
    return sorted(str(s.getPath().toString()) for s in (statuses or []) if s.isDirectory())
