"""Read the feed's Parquet tables from a folder.

A table ``name`` lives at ``<folder>/<name>.parquet``. Readers select the
columns they need, so scans read only those columns.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

# Processing time stamped on rows by the example jobs, so their output is
# reproducible; live jobs pass their own clock.
DEFAULT_NOW = dt.datetime(2024, 6, 11, 0, 0, 0, tzinfo=dt.timezone.utc)

CSV_ROWS = "txn_csv_rows"
CSV_LINES = "txn_csv_lines"
MESSAGES = "txn_messages"
STORED = "txn_stored"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def fingerprint(spark: SparkSession, folder: str, *names: str) -> str:
    """A short text that changes whenever a file of the named tables does, wherever they are stored."""
    seen = []
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(seen)).encode()).hexdigest()[:16]


def stored(spark: SparkSession, folder: str) -> DataFrame:
    """The stored transaction table (14 columns)."""
    return read_table(spark, folder, STORED)


def csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CSV_ROWS)


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CSV_LINES)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES)
