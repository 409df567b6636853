import csv
import datetime as dt
import io
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cardflow.operators.csv_text import lines_to_records
from cardflow.plans.csv_jobs import load_csv_files
from cardflow.schema import RECORD_FIELDS
from cardflow.sinks.table import TransactionTable
from cardflow.sources.csv_files import read_csv_records

NOW = dt.datetime(2024, 6, 11, tzinfo=dt.timezone.utc)

# Made-up export files: different column orders, a quoted city with a comma,
# a CRLF file, a repeated id, a malformed line and a file lacking a column.
FILES = {
    "a.csv": "id,date,client_id,card_id,amount,use_chip,merchant_id,merchant_city,merchant_state,zip\n"
             '1,2024-01-01 10:00:00,7,70,$1.005,Chip Transaction,5,"Oak, Town",CA,01234\n'
             "2,01/02/2024 10:00,7,70,-$5.10,False,5,ONLINE,,\n",
    "b.csv": "zip,merchant_state,merchant_city,merchant_id,use_chip,amount,card_id,client_id,date,id,mcc\r\n"
             "99999,NY,Elm,6,True,$3.00,80,8,2024-02-01 00:00:00,3,5411\r\n"
             "99999,NY,Elm,6,True,$4.00,80,8,2024-02-01 00:00:00,1,5411\r\n"
             '"unclosed,NY\r\n',
    "c.csv": "id,date\n4,2024-01-01 00:00:00\n",
}


def write_files():
    d = tempfile.mkdtemp(prefix="csvfiles-")
    for name, text in FILES.items():
        with open(os.path.join(d, name), "w", newline="") as f:
            f.write(text)
    return d


def test_read_lines_keeps_numbers(spark):
    lines = read_csv_records(spark, write_files()).collect()
    by = {(r.src_file, r.line_no): r.line for r in lines}
    assert len(lines) == 3 + 4 + 2
    assert by[("b.csv", 4)] == '"unclosed,NY\r'


# Made-up records: line breaks, commas and doubled quotes inside quotes, stray quotes outside, CRLF, and one left open.
ODD_RECORDS = [
    "id,text", "1,plain", '2,"two\nlines"', '3,"a ""quoted""\n\n, word\r\n"\r', '4,5" pipe', '5,"closed" then "more', "", '6,"""\n"""',
    '7,"\nid,text\n1,plain\n"', '8,x","y\nz"', *(f"{i},row {i}" for i in range(9, 60)), '60,"' + "long\n" * 400 + '"', "61,é", '62,"never closed', "63,in it",
]


@pytest.mark.parametrize("split_bytes", [7, 50, 333, 1 << 27])
def test_cuts_of_a_file_never_matter(spark, split_bytes):
    d = tempfile.mkdtemp(prefix="csvsplits-")
    for name in ("one.csv", "two.csv"):
        with open(os.path.join(d, name), "w", newline="") as f:
            f.write("\n".join(ODD_RECORDS) + ("\n" if name == "one.csv" else ""))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        records = read_csv_records(spark, d)
        got = records.collect()
        one = [tuple(r)[1:] for r in read_csv_records(spark, f"{d}/two.csv").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want, line_no = [], 1
    for text in [*ODD_RECORDS[:-2], "\n".join(ODD_RECORDS[-2:])]:
        want.append((line_no, text))
        line_no += text.count("\n") + 1
    for name in ("one.csv", "two.csv"):
        assert sorted((r.line_no, r.line) for r in got if r.src_file == name) == want
    assert sorted(one) == want


def test_records_equal_those_of_pythons_reader(spark):
    rng = random.Random(3)
    rows = [["".join(rng.choices(['"', ",", "\n", "a", "é", " ", "\r\n"], k=rng.randint(0, 6))) for _ in range(3)] for _ in range(500)]
    path = os.path.join(tempfile.mkdtemp(prefix="csvrandom-"), "random.csv")
    with open(path, "w", newline="") as f:
        csv.writer(f, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(rows)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)
    try:
        records = sorted(tuple(r) for r in read_csv_records(spark, path).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [next(csv.reader(io.StringIO(line, newline=""))) for _, _, line in records] == rows


def test_load_csv_files(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="csvload-"), "transactions")
    result = load_csv_files(spark, write_files(), root, NOW)
    got = {r.id: r for r in result.stored.collect()}
    assert sorted(got) == [1, 2, 3]
    assert str(got[1].amount) == "1.01" and got[1].merchant_city == "Oak, Town" and got[1].zip == "01234"
    assert got[2].date == dt.datetime(2024, 1, 2, 10, 0) and got[2].use_chip is False and got[2].merchant_state is None
    assert result.rejected_count == 1  # the later copy of id 1
    lines = spark.read.parquet(f"{root}_line_rejects").select("src_file", F.explode("violations").alias("v")).collect()
    assert sorted((r.src_file, r.v) for r in lines) == [("b.csv", "malformed_line"), ("c.csv", "missing_columns")]
    TransactionTable(spark, root).register("txn_loaded")
    assert spark.table("txn_loaded").count() == 3


def test_fields_split_outside_quotes(spark):
    from cardflow.operators.csv_text import split_fields

    lines = {
        ",a,b": ["", "a", "b"], 'x "p,q" y,z': ['x "p,q" y', "z"], '"a ""b"", c",': ['"a ""b"", c"', ""], ",": ["", ""],
        '1,"' + "long, " * 40_000 + '",2': ["1", '"' + "long, " * 40_000 + '"', "2"],
    }
    got = spark.createDataFrame([(k,) for k in lines], "line string").select("line", split_fields(F.col("line")).alias("f")).collect()
    assert all(r["f"] == lines[r["line"]] for r in got)


def test_lines_of_one_file_stay_in_many_tasks(spark):
    # Made-up lines of one file.
    lines = spark.range(1, 4001, numPartitions=4).select(
        F.lit("a.csv").alias("src_file"), F.col("id").alias("line_no"),
        F.when(F.col("id") == 1, ",".join(RECORD_FIELDS)).otherwise(",".join("1" * len(RECORD_FIELDS))).alias("line"),
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = [r["n"] for r in lines_to_records(lines).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(tasks) == 3999 and len(tasks) == 4
