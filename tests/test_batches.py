"""Micro-batches and their writes use all cores, and look for earlier output only after an interruption."""

import datetime as dt

from pyspark.sql import functions as F
from cardflow.sinks.table import  clustered


def test_chunks_of_a_small_load_are_written_by_many_tasks(spark):
    # Made-up rows, one in each of 100 weeks.
    rows = spark.range(100).select(
        F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(CAST(id AS int) * 7)").alias("date"), *[F.lit("1").alias(c) for c in ("client_id", "merchant_id")]
    )
    tasks = clustered(rows, small=True).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 100 and len(tasks) > 1
