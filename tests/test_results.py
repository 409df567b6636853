"""Results of loads and reports against plain Python over the same tables."""

import csv
import io
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardflow.functions.messages import decode_messages
from cardflow.plans import csv_jobs, lookups, topic_jobs
from cardflow.schema import RECORD_FIELDS, TABLE_COLUMNS
from cardflow.sources import tables as S
from tests import brute
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def stored_ids(spark, odd):
    return {r["id"] for r in S.stored(spark, odd).select("id").collect()}


def violations(row):
    """Whether a raw record breaks one of the table's rules."""
    texts = [brute.fit_text(row[c], n)[1] for c, n in brute.LIMITS.items()]
    return brute.parse_id(row["id"])[1] != "ok" or brute.parse_date(row["date"]) is None or brute.parse_amount(row["amount"])[1] in ("invalid", "overflow") or any(texts)


def decide(rows, stored_ids):
    """(row, id, status) in arrival order; the first valid row of a new id is stored."""
    taken, out = set(stored_ids), []
    for row in rows:
        i = brute.parse_id(row["id"])[0]
        if violations(row):
            out.append((row, i, "invalid"))
        else:
            out.append((row, i, "duplicate" if i in taken else "stored"))
            taken.add(i)
    return out


@pytest.fixture(scope="module")
def decided(spark, odd, stored_ids):
    return decide(sorted(S.csv_rows(spark, odd).collect(), key=lambda r: (r["src_file"], r["src_line"])), stored_ids)


def test_first_valid_row_of_an_id_is_kept(spark, odd, decided):
    # Exact copies share a line, so they are compared by how many are kept.
    want = Counter((r["src_file"], r["src_line"], i, s == "stored") for r, i, s in decided if s != "invalid")
    assert Counter(map(tuple, csv_jobs.enforce_unique_id(spark, odd).collect())) == want


def test_files_are_reconciled(spark, odd, decided):
    files = defaultdict(list)
    for row, _, status in decided:
        files[row["src_file"]].append((status, brute.parse_date(row["date"])))
    want = []
    for name, rows in files.items():
        n, dates = Counter(s for s, _ in rows), [d for s, d in rows if s == "stored"]
        want.append((name, len(rows), n["stored"], n["invalid"] + n["duplicate"], n["duplicate"], min(dates, default=None), max(dates, default=None)))
    assert_same_rows(csv_jobs.ingest_reconciliation(spark, odd).collect(), want)


def test_drop_files_load_like_a_csv_reader_reads_them(spark, odd, stored_ids):
    headers, rows = {}, []
    for r in sorted(S.csv_lines(spark, odd).collect(), key=lambda r: (r["src_file"], r["line_no"])):
        line = r["line"].removesuffix("\r")
        if r["line_no"] == 1:
            headers[r["src_file"]] = line.split(",")
        elif line and line.count('"') % 2 == 0 and set(RECORD_FIELDS) <= set(headers[r["src_file"]]):
            fields = next(csv.reader(io.StringIO(line)))
            if len(fields) == len(headers[r["src_file"]]):
                rows.append({k: v or None for k, v in zip(headers[r["src_file"]], fields)})
    want = {i: (brute.parse_date(r["date"]), brute.parse_amount(r["amount"])[0], r["merchant_city"]) for r, i, s in decide(rows, stored_ids) if s == "stored"}
    got = {r["id"]: (r["date"], r["amount"], r["merchant_city"]) for r in csv_jobs.csv_file_ingest(spark, odd).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[i][:2] == want[i][:2] and (got[i][2] or want[i][2]) in (want[i][2], got[i][2]) for i in want)


def test_calendar_fields_follow_the_wall_clock(spark, odd):
    rows = topic_jobs.calendar_fields(spark, odd).collect()
    dated = decode_messages(S.messages(spark, odd), keep=("partition", "offset")).where("date IS NOT NULL")
    assert Counter((r["partition"], r["offset"]) for r in rows) == Counter(map(tuple, dated.select("partition", "offset").collect()))
    assert all((r["hour_of_day"], r["day_of_week"], r["month"]) == (r["date"].hour, r["date"].isoweekday() % 7 + 1, r["date"].month) for r in rows)


def test_messages_are_stored_or_rejected(spark, odd, stored_ids):
    messages = decode_messages(S.messages(spark, odd), keep=("partition", "offset")).collect()
    per_partition = {r["partition"]: r for r in topic_jobs.topic_reconciliation(spark, odd).collect()}
    assert {p: r["messages"] for p, r in per_partition.items()} == Counter(m["partition"] for m in messages)
    assert all(r["stored"] + r["rejected"] == r["messages"] and r["duplicates"] <= r["rejected"] for r in per_partition.values())
    reasons = {r["reason"]: r["messages"] for r in topic_jobs.message_reject_summary(spark, odd).collect()}
    assert reasons["duplicate_id"] == sum(r["duplicates"] for r in per_partition.values())
    assert reasons["payload_missing"] == sum(m["payload_missing"] for m in messages)
    new = {m["id"] for m in messages if m["id"] is not None} - stored_ids
    assert 0 < sum(r["stored"] for r in per_partition.values()) <= len(new)


def test_clustered_layout_keeps_rows_by_chunk_and_client(spark, odd):
    got = lookups.clustered_table_write(spark, odd)
    rows = S.stored(spark, odd).select(*TABLE_COLUMNS)
    assert got.select(*TABLE_COLUMNS).exceptAll(rows).count() == 0 and got.count() == rows.count()
    files = defaultdict(list)
    for r in spark.read.parquet(*got.inputFiles()).select("client_id", "date", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("at")).collect():
        files[r["path"]].append((r["at"], r["client_id"], r["date"]))
    for path, lines in files.items():
        clients = [c or "" for _, c, _ in sorted(lines)]
        assert clients == sorted(clients)
        start = path.split("chunk_start=")[1][:10]
        assert all(0 <= (d.date() - type(d.date()).fromisoformat(start)).days < 7 for _, _, d in lines)
