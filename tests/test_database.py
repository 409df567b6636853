"""Staged appends to a database, publishing from the command line, and the file report."""

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F
from cardflow.plans import lookups
from cardflow.schema import TABLE_SCHEMA

DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def rows(spark, ids):
    at = dt.datetime(2024, 1, 2, 10)
    return spark.createDataFrame([(i, at, "1", "2", None, True, None, "X", None, "1", at, 10, 3, 1) for i in ids], TABLE_SCHEMA)


def test_file_report_adds_up(spark, odd):
    report = lookups.chunk_file_report(spark, odd)
    files = spark.read.parquet(lookups.clustered_table(spark, odd)).select("_metadata.file_path", "_metadata.file_size").distinct()
    total = report.agg(F.sum("rows"), F.sum("files"), F.sum("total_bytes")).first()
    assert tuple(total) == (spark.read.parquet(f"{odd}/txn_stored.parquet").count(), files.count(), files.agg(F.sum("file_size")).first()[0])
    assert report.where("files < 1 OR files * min_file_bytes > total_bytes OR total_bytes > files * max_file_bytes OR (compact AND files = 1)").count() == 0
    assert lookups.chunk_file_report(spark, odd, 10**12).where("compact != (files > 1)").count() == 0
