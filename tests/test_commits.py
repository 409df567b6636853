"""Loads that stop between two writes, and compaction beside appends, lose and double nothing."""

import datetime as dt

import pytest
from cardflow.plans import lookups, topic_jobs
from cardflow.schema import RECORD_FIELDS
from cardflow.session import new_run_dir
from cardflow.sinks.table import RejectsTable, TransactionTable

NOW = dt.datetime(2024, 6, 11, tzinfo=dt.timezone.utc)


class Stopped(RuntimeError):
    pass


def stop(*_, **__):
    raise Stopped


def exports(spark, ids):
    # Made-up export rows; an id that is no number is rejected.
    rows = [("a.csv", i, x, "2024-01-02 10:00:00", "1", "2", "$3.00", "Swipe Transaction", "4", "X", "CA", "1") for i, x in enumerate(ids)]
    return spark.createDataFrame(rows, f"src_file string, src_line long, {', '.join(f'{f} string' for f in RECORD_FIELDS)}")


@pytest.fixture
def target(spark):
    folder = new_run_dir(spark, "commits")
    return TransactionTable(spark, f"{folder}/t"), RejectsTable(spark, f"{folder}/r")


def test_half_written_rejects_are_completed(spark, target):
    _, rejects = target
    rows = spark.createDataFrame([("a", NOW), ("a", NOW), ("b", NOW), (None, NOW)], "text string, rejected_at timestamp")
    rejects.append(rows.where("text = 'a'").limit(1), "load-1")
    rejects.append(rows, "load-1")
    rejects.append(rows, "load-1")
    assert sorted(r.text or "" for r in rejects.read().collect()) == ["", "a", "a", "b"]


def test_range_lookup_follows_its_input(spark, odd, tmp_path):
    table = f"file://{tmp_path}/txn_stored.parquet"
    rows = spark.read.parquet(f"{odd}/txn_stored.parquet")
    for part in (rows, rows.where("id % 2 = 0")):
        part.write.mode("overwrite").parquet(table)
        got = lookups.time_range_scan(spark, f"file://{tmp_path}", "2000-01-01 00:00:00", "2100-01-01 00:00:00")
        assert got.count() == part.count()


def test_amounts_beyond_the_table_are_not_alike(spark, tmp_path, odd):
    # Made-up messages: one id with two amounts, both too large to be stored.
    value = '{"id": 77, "date": "2024-01-01 00:00:00", "client_id": "1", "card_id": "2", "amount": %s, "use_chip": true, "merchant_id": "3"}'
    rows = [(None, bytearray((value % x).encode()), "t", 0, i, NOW) for i, x in enumerate(["1000000000", "2000000000"])]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp").write.parquet(f"{tmp_path}/txn_messages.parquet")
    for name in ("txn_csv_rows", "txn_stored"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert [tuple(r) for r in topic_jobs.duplicate_id_report(spark, str(tmp_path)).collect()] == [(77, False, 0, 2, True)]
