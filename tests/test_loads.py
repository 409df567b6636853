import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardflow.functions.messages import decode_messages
from cardflow.plans import csv_jobs
from cardflow.sources import tables as S

NOW = dt.datetime(2024, 6, 11, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def backfill(spark, odd):
    result, table, rejects = csv_jobs.run_backfill(spark, odd, NOW)
    return result, table, rejects


def test_input_equals_stored_plus_rejected(spark, odd, backfill):
    result, _, _ = backfill
    n = S.csv_rows(spark, odd).count()
    assert result.stored_count + result.rejected_count == n
    stored_ids = result.stored.select("id")
    assert stored_ids.distinct().count() == result.stored_count
    assert stored_ids.join(S.stored(spark, odd).select(F.col("id").cast("int").alias("id")), "id").count() == 0


def test_every_valid_new_id_is_stored_once(spark, odd, backfill):
    result, _, _ = backfill
    typed = csv_jobs.normalise_csv_records(spark, odd).where(F.size("violations") == 0)
    old = S.stored(spark, odd).select(F.col("id").cast("int").alias("id"))
    want = typed.select("id").distinct().join(old, "id", "left_anti")
    assert sorted(r.id for r in want.collect()) == sorted(r.id for r in result.stored.select("id").collect())


def test_reject_replay_only_adds_corrected_rows(spark, odd, backfill):
    result, _, _ = backfill
    added = csv_jobs.reject_replay(spark, odd)
    assert added.join(result.stored.select("id"), "id").count() == 0
    hashed = result.rejects.where(F.col("id").startswith("#")).count()
    assert added.count() <= hashed
