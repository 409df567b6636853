"""Lookups over the stored table: by id, client, merchant, time range; newest first.

Id, client and merchant lookups are ``IN`` filters pushed to the Parquet
scan. Time-range lookups read the clustered layout (partitioned by 7-day
chunk) and add bounds on ``chunk_start`` next to the predicate on ``date``:
Catalyst cannot derive partition bounds from ``date`` alone, so without them
every chunk would be listed and read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.timefn import chunk_starts_overlapping
from cardflow.operators.topk import top_k, top_k_per_group
from cardflow.schema import TABLE_COLUMNS
from cardflow.session import shared_dir
from cardflow.sinks import layout
from cardflow.sinks.table import complete_folder
from cardflow.sources import tables as S

DEFAULT_IDS = [3, 8, 3000004, 2147483647]
DEFAULT_CLIENTS = ["4401"]
DEFAULT_MERCHANTS = ["27092"]


def by_ids(df: DataFrame, ids) -> DataFrame:
    wanted = sorted({int(i) for i in ids if i is not None})
    return df.where(F.col("id").isin(wanted))


def by_values(df: DataFrame, column: str, values) -> DataFrame:
    wanted = sorted({v for v in values if v is not None})
    return df.where(F.col(column).isin(wanted))


def in_time_range(df: DataFrame, start: str, end: str, chunked: bool = True) -> DataFrame:
    """Rows with ``start <= date < end`` (wall-clock text); chunk bounds prune folders."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    out = df.where((F.col("date") >= lo) & (F.col("date") < hi))
    if chunked:
        c_lo, c_hi = chunk_starts_overlapping(start, end)
        out = out.where((F.col("chunk_start") >= c_lo) & (F.col("chunk_start") <= c_hi))
    return out


def lookup_by_id(spark: SparkSession, folder: str, ids=DEFAULT_IDS) -> DataFrame:
    """Stored transactions with the given ids."""
    return by_ids(S.stored(spark, folder), ids).select(*TABLE_COLUMNS)


def lookup_by_client(spark: SparkSession, folder: str, client_ids=DEFAULT_CLIENTS) -> DataFrame:
    """All stored transactions of the given clients."""
    return by_values(S.stored(spark, folder), "client_id", client_ids).select(*TABLE_COLUMNS)


def lookup_by_merchant(spark: SparkSession, folder: str, merchant_ids=DEFAULT_MERCHANTS) -> DataFrame:
    """All stored transactions of the given merchants."""
    return by_values(S.stored(spark, folder), "merchant_id", merchant_ids).select(*TABLE_COLUMNS)


def latest_transactions(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k newest stored transactions, ranked."""
    t = S.stored(spark, folder)
    return top_k(t, [F.desc("date"), F.desc("id")], k).select(*TABLE_COLUMNS, "rank")


def client_latest_transactions(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each client's k newest transactions, ranked within the client."""
    t = S.stored(spark, folder).where(F.col("client_id").isNotNull())
    ranked = top_k_per_group(t, ["client_id"], [F.desc("date"), F.desc("id")], k, salt_on=["id"])
    return ranked.select(*TABLE_COLUMNS, "rank")


def clustered_table(spark: SparkSession, folder: str) -> str:
    """The stored table rewritten in the clustered layout, built once per input.

    The layout lives under the shared folder, keyed by the path, size and
    time of every input file, so later range lookups reuse it. Each attempt to
    write it has a folder of its own, so one that broke off is not in the way.
    """
    attempts = f"{shared_dir(spark)}/cardflow/clustered/{S.fingerprint(spark, folder, S.STORED)}"
    done = complete_folder(spark, attempts)
    if done:
        return done
    root = f"{attempts}/{uuid.uuid4().hex}"
    layout.write_clustered(S.stored(spark, folder), root)
    return root


def time_range_scan(spark: SparkSession, folder: str, start: str = "2022-03-01 00:00:00",
                    end: str = "2022-04-01 00:00:00") -> DataFrame:
    """Stored transactions with start <= date < end, reading only overlapping chunks."""
    t = spark.read.parquet(clustered_table(spark, folder))
    return in_time_range(t, start, end).select(*TABLE_COLUMNS)


def merchant_activity_in_range(spark: SparkSession, folder: str, merchant_ids=DEFAULT_MERCHANTS,
                               start: str = "2023-06-01 00:00:00", end: str = "2023-07-01 00:00:00") -> DataFrame:
    """A merchant's stored transactions in a half-open time range."""
    t = spark.read.parquet(clustered_table(spark, folder))
    return by_values(in_time_range(t, start, end), "merchant_id", merchant_ids).select(*TABLE_COLUMNS)


def clustered_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the stored table in the clustered layout; the table read back."""
    from cardflow.session import new_run_dir

    root = new_run_dir(spark, "clustered_table_write")
    layout.write_clustered(S.stored(spark, folder), root)
    return layout.table_rows(spark.read.parquet(root))


def chunk_file_report(spark: SparkSession, folder: str, target_bytes: int = layout.TARGET_BYTES) -> DataFrame:
    """File count and sizes of each chunk of the clustered table, to decide when to compact it."""
    return layout.file_report([spark.read.parquet(clustered_table(spark, folder))], target_bytes)
