"""Table layout jobs: the clustered rewrite and file compaction.

Micro-batch appends leave many small files per chunk. ``compact`` copies the
live version and all finished loads into a new version, range-partitioned on
(chunk, client) so a busy chunk is split over several tasks and a quiet one
shares a task, each chunk sorted by client then merchant; then it switches the
table's pointer (see ``cardflow.sinks.versions``). Row content never changes.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.schema import CHUNK_DAYS, TABLE_COLUMNS
from cardflow.sinks.table import CHUNK, HELD, PENDING, STORED_FILE_SCHEMA, TransactionTable, clustered
from cardflow.sinks.versions import new_version_path, point_to, read_note, write_note

# Target rows per file after compaction (about 128 MB of transactions).
ROWS_PER_FILE = 2_000_000
TARGET_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, root: str) -> DataFrame:
    return TransactionTable(spark, root).read_files()


def write_clustered(rows: DataFrame, root: str, width_days: int = CHUNK_DAYS) -> None:
    """Write table rows to the new folder ``root``, partitioned by 7-day chunk, sorted by client then merchant."""
    out = rows.drop(CHUNK) if CHUNK in rows.columns else rows
    clustered(out, width_days).write.partitionBy(CHUNK).parquet(root)


def compact(spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Copy the live version and the loads finished since into fewer, sorted files per chunk; returns the new folder.

    Rows may arrive at any time: the new version notes which loads it holds,
    and readers add all others. If another compaction switched first, this one
    fails and changes nothing.
    """
    table = TransactionTable(spark, root)
    source = table.live()
    # A retry may still add rows to the load that is pending.
    pending = table.load_path(read_note(spark, root, PENDING)).rsplit("/", 1)[1]
    old, waiting = table.live_paths()
    loads = [x for x in table.loads(finished=True) if x in set(waiting) and x != pending]
    reader = spark.read.schema(STORED_FILE_SCHEMA)
    parts = [reader.parquet(old)] if old else []
    parts += [reader.option("basePath", root).parquet(*(f"{root}/{x}" for x in loads))] if loads else []
    if not parts:
        return source
    rows = reduce(DataFrame.unionByName, parts)
    tasks = max(1, math.ceil(rows.count() / rows_per_file))
    name, target = new_version_path(root)
    (
        rows.repartitionByRange(tasks, CHUNK, "client_id")
        .sortWithinPartitions(CHUNK, "client_id", "merchant_id", "date")
        .write.option("maxRecordsPerFile", rows_per_file)
        .partitionBy(CHUNK)
        .parquet(target)
    )
    held = json.loads(read_note(spark, old, HELD)) if old else []
    write_note(spark, target, HELD, json.dumps(held + loads))
    if table.live() != source:
        raise RuntimeError(f"{root} was compacted by another job meanwhile; its version stays live")
    point_to(spark, root, name)
    return target


def file_report(parts: Sequence[DataFrame], target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rows, files and file sizes of each chunk, and whether ``compact`` could do with fewer files.

    ``parts`` are direct reads of the table's files (``TransactionTable.parts``).
    Only file metadata and row counts are read, and nothing is written.
    """
    files = reduce(DataFrame.unionByName, [
        p.groupBy(CHUNK, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes")).agg(F.count("*").alias("n")) for p in parts
    ])
    chunks = files.groupBy(CHUNK).agg(
        F.sum("n").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("total_bytes"),
        F.min("bytes").alias("min_file_bytes"), F.max("bytes").alias("max_file_bytes"),
    )
    return chunks.withColumn("compact", F.col("files") > F.ceil(F.col("total_bytes") / target_bytes))


def count_files(spark: SparkSession, path: str) -> int:
    """Parquet files under ``path`` (hidden folders included)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        if it.next().getPath().getName().endswith(".parquet"):
            n += 1
    return n


def table_rows(df: DataFrame) -> DataFrame:
    return df.select(*TABLE_COLUMNS, F.col(CHUNK))
