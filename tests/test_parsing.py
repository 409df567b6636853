import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardflow.functions import parsing as P
from cardflow.plans import csv_jobs
from tests import brute

# Hand-picked texts beyond what the tables hold.
EXTRA_IDS = ["7.0", "7.9", "-7.9", " 12 ", "#12", "2147483647", "2147483648", "-2147483648", "-2147483649",
             "00000000000000000000042", "1e3", "", "NA", None, "7.", ".5", "+3"]
EXTRA_AMOUNTS = ["$-77.00", "-$5.10", "$1.005", "$12.315", "$-6.555", "", "NaN", "$nan", "$1,234.50",
                 "$99999999.995", "$99999999.994", "USD 12.00", "$1e3", None, "$0001.5", "$-0.004",
                 "$123456789012345678901234567890.00"]
EXTRA_DATES = ["2024-01-07 00:00:00.987", "2024-01-01T10:00:00+05:00", "2024-01-01T10:00:00Z",
               "01/02/2024 10:00", "2024-02-30 00:00:00", "2024-13-01 00:00:00", "1969-12-31 23:00:00",
               "2024-03-10 02:30:00", "1/2/2024 10:00", "13/01/2024 10:00", "NA", "null", "2024-01-01",
               " 2024-01-01 10:00:00", "2024-01-01 24:00:00"]
EXTRA_CHIPS = ["False", "FALSE", "false ", "0", "0.0", "-0", "True", "1", "Swipe Transaction", "no", "", None,
               "NaN", "1e-400", "00"]


def texts(spark, folder, column, extra):
    df = spark.read.parquet(f"{folder}/txn_csv_rows.parquet").select(column).distinct()
    got = [r[0] for r in df.collect()]
    return sorted(set(got) | set(extra), key=lambda x: (x is None, x or ""))


def evaluate(spark, values, exprs):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return df.select("raw", *exprs).collect()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_id_matches_brute_force(spark, which, request):
    folder = request.getfixturevalue(which)
    values = texts(spark, folder, "id", EXTRA_IDS)
    value, status = P.parse_id("raw")
    for raw, v, s in evaluate(spark, values, [value, status]):
        assert (v, s) == brute.parse_id(raw), raw


@pytest.mark.parametrize("which", ["small", "odd"])
def test_amount_matches_brute_force(spark, which, request):
    folder = request.getfixturevalue(which)
    values = texts(spark, folder, "amount", EXTRA_AMOUNTS)
    value, status = P.parse_amount("raw")
    for raw, v, s in evaluate(spark, values, [value, status]):
        assert (v, s) == brute.parse_amount(raw), raw


@pytest.mark.parametrize("which", ["small", "odd"])
def test_date_matches_brute_force(spark, which, request):
    folder = request.getfixturevalue(which)
    values = texts(spark, folder, "date", EXTRA_DATES)
    parsed = F.when(~P.is_missing("raw"), P.parse_event_time("raw"))
    for raw, v in evaluate(spark, values, [parsed]):
        assert v == brute.parse_date(raw), raw


@pytest.mark.parametrize("which", ["small", "odd"])
def test_use_chip_matches_brute_force(spark, which, request):
    folder = request.getfixturevalue(which)
    values = texts(spark, folder, "use_chip", EXTRA_CHIPS)
    for raw, v in evaluate(spark, values, [P.parse_use_chip("raw")]):
        assert v == brute.parse_chip(raw), raw


def test_use_chip_with_true_values(spark):
    rows = evaluate(spark, ["Chip Transaction", "Swipe Transaction", "NA", None],
                    [P.parse_use_chip("raw", true_values=["Chip Transaction"])])
    assert [r[1] for r in rows] == [True, False, None, None]


def test_fixture_edge_cases(spark):
    assert brute.parse_amount("$1.005")[0] == Decimal("1.01")
    v, s = P.parse_amount("raw")
    got = evaluate(spark, ["$1.005", "-$5.10", "$1,234.50", "$99999999.995"], [v, s])
    assert [(r[1], r[2]) for r in got] == [
        (Decimal("1.01"), "ok"), (Decimal("-5.10"), "ok"), (None, "invalid"), (None, "overflow")]
    got = evaluate(spark, ["2024-01-01T10:00:00+05:00", "2024-03-10 02:30:00"], [P.parse_event_time("raw")])
    assert [r[1] for r in got] == [datetime(2024, 1, 1, 10), datetime(2024, 3, 10, 2, 30)]


def test_parse_event_time_round_trip(spark, small):
    out = csv_jobs.parse_event_time(spark, small)
    back = out.select("parsed", P.parse_event_time("formatted").alias("again")).where("parsed is not null")
    assert back.where("parsed <> again").count() == 0
    assert out.where("formatted is null and parsed is not null").count() == 0


def test_normalise_matches_brute_force(spark, odd):
    rows = csv_jobs.normalise_csv_records(spark, odd).collect()
    raw = {(r.src_file, r.src_line): r for r in spark.read.parquet(f"{odd}/txn_csv_rows.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{odd}/txn_csv_rows.parquet").count()
    for r in rows:
        src = raw[(r.src_file, r.src_line)]
        codes = []
        i, s = brute.parse_id(src.id)
        codes += ["id_missing"] if s == "missing" else ["id_invalid"] if s == "invalid" else []
        d = brute.parse_date(src.date)
        codes += ["date_missing"] if brute.missing(src.date) else ["date_invalid"] if d is None else []
        a, s = brute.parse_amount(src.amount)
        codes += ["amount_invalid"] if s == "invalid" else ["amount_range"] if s == "overflow" else []
        for col, limit in brute.LIMITS.items():
            value, over = brute.fit_text(src[col], limit)
            assert r[col] == value, (col, src[col])
            if over:
                codes.append(f"too_long_{col}")
        assert r.violations == sorted(codes)
        assert (r.id, r.date, r.amount) == (i, d, a)
        assert r.use_chip == brute.parse_chip(src.use_chip)
