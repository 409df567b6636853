import pytest
from pyspark.sql import functions as F

from cardflow.functions.messages import decode_payload
from cardflow.operators.csv_text import header_report, lines_to_records, split_fields, unquote
from cardflow.plans import csv_jobs

# Payloads below are made up for the test.
PAYLOADS = [
    ('{"id": 1, "date": "2024-01-01 10:00:00", "client_id": "nan", "zip": 1234.0, "amount": NaN, "use_chip": true}',
     dict(id=1, client_id=None, zip="1234.0", use_chip=True, corrupt=False, payload_missing=False)),
    ('{"id": "12", "date": "2024-01-01 10:00:00", "merchant_city": "x"}',
     dict(id=None, merchant_city="x", corrupt=True)),
    ('{"id": 3, "use_chip": "true"}', dict(id=3, use_chip=None, corrupt=True)),
    ('{"id": 4, "date": "nan"}', dict(id=4, date=None, corrupt=True)),
    ('{"id": 5, "date": "2024-02-30 00:00:00"}', dict(id=5, date=None, corrupt=True)),
    ('{"id": 6, "date": "2024-01-01T10:00:00Z", "unknown": 1}', dict(id=6, corrupt=False)),
    ('{"id": 7', dict(id=None, corrupt=True)),
    ('[{"id": 8}]', dict(id=None, corrupt=True)),
    ("{}", dict(id=None, corrupt=False, payload_missing=False)),
    ("", dict(id=None, corrupt=False, payload_missing=True)),
    (None, dict(id=None, corrupt=False, payload_missing=True)),
    ('{"id": 9, "merchant_city": "NaN", "merchant_state": "banana"}',
     dict(merchant_city="NaN", merchant_state="banana", corrupt=False)),
    ('{"id": 10, "merchant_city": "Sønderlund"}', dict(merchant_city="Sønderlund", corrupt=False)),
    ('{"id": 12, "amount": "NaN"}', dict(id=12, amount=None, corrupt=True)),
    ('{"id": 13, "amount": "1.5"}', dict(id=13, amount=None, corrupt=True)),
    ('{"id": 14, "date": "01/02/2024 10:00"}', dict(id=14, date=None, corrupt=True)),
    ('{"id": 15} and more', dict(id=None, corrupt=True)),
    ('{"id": 16} {"id": 17}', dict(id=None, corrupt=True)),
    ('{"id": 16},{"id": 17}', dict(id=None, corrupt=True)),
    ('{"id": 16}] more', dict(id=None, corrupt=True)),
    ("{'id': 18}", dict(id=None, corrupt=True)),
    ('{"id": 19, "client_id": true, "zip": "1"}', dict(id=19, client_id=None, zip="1", corrupt=True)),
    ('{"id": 20, "merchant_city": {"a": 1}}', dict(id=20, merchant_city=None, corrupt=True)),
    ('{"id": 21, "merchant_city": "{}", "zip": null}', dict(id=21, merchant_city="{}", zip=None, corrupt=False)),
    ('{"id": 22, "amount": Infinity}', dict(id=22, amount=None, corrupt=True)),
    ('{"id": 23, "extra": {"amount": "2"}, "amount": 2.5}', dict(id=23, amount=2.5, corrupt=False)),
    (' \n{"id": 24, "amount": 7}\n', dict(id=24, amount=7.0, corrupt=False)),
    ("null", dict(id=None, corrupt=True)),
]


def test_decode_edge_cases(spark):
    data = [(None if p is None else bytearray(p.encode("utf-8")),) for p, _ in PAYLOADS]
    data.append((bytearray(b'{"id": 11, "zip": "\xff\xfe"}'),))
    df = spark.createDataFrame(data, "value binary")
    rows = df.select(*decode_payload(F.col("value"))).collect()
    for (payload, want), got in zip(PAYLOADS, rows):
        for k, v in want.items():
            assert got[k] == v, (payload, k, got[k])
    assert rows[-1].corrupt and rows[-1].id is None


def test_nan_amount_stays_nan(spark):
    df = spark.createDataFrame([(bytearray(b'{"id": 1, "amount": NaN}'),)], "value binary")
    assert str(df.select(*decode_payload(F.col("value"))).first().amount) == "nan"


@pytest.mark.parametrize("line,fields", [
    ('a,b,,c', ["a", "b", None, "c"]),
    ('"x ""q"", y",2', ['x "q", y', "2"]),
    ('a,', ["a", None]),
    ('"",z', [None, "z"]),
])
def test_split_and_unquote(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    got = df.select(F.transform(split_fields(F.col("line")), unquote).alias("f")).first().f
    assert got == fields


def test_header_check_and_records(spark):
    # Made-up drop files: one complete, one lacking a required column.
    header = "zip,id,date,client_id,card_id,amount,use_chip,merchant_id,merchant_city,merchant_state,mcc\r"
    lines = [
        ("a.csv", 1, header),
        ("a.csv", 2, '01234,7,2024-01-01 00:00:00,1,10,$1.00,True,5,"Town, ""Old""",CA,5411\r'),
        ("a.csv", 3, "\r"),
        ("a.csv", 4, "1,2,3\r"),
        ("a.csv", 5, '01234,8,2024-01-01 00:00:00,1,10,"$1.00,True,5,T,CA,1\r'),
        ("b.csv", 1, "id,date"),
        ("b.csv", 2, "9,2024-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(lines, "src_file string, line_no bigint, line string")
    rep = {r.src_file: r for r in header_report(df).collect()}
    assert rep["a.csv"].missing == [] and rep["a.csv"].extra == ["mcc"]
    assert rep["a.csv"].data_lines == 3 and rep["a.csv"].malformed_lines == 2 and rep["a.csv"].ok
    assert not rep["b.csv"].ok and "amount" in rep["b.csv"].missing
    recs = {(r.src_file, r.line_no): r for r in lines_to_records(df).collect()}
    good = recs[("a.csv", 2)]
    assert good.problem is None and good.zip == "01234" and good.merchant_city == 'Town, "Old"' and good.id == "7"
    assert recs[("a.csv", 4)].problem == "malformed_line" and recs[("a.csv", 5)].problem == "malformed_line"
    assert recs[("b.csv", 2)].problem == "missing_columns"
    assert ("a.csv", 3) not in recs


def test_header_check_on_tables(spark, odd):
    rep = csv_jobs.csv_header_check(spark, odd).collect()
    files = spark.read.parquet(f"{odd}/txn_csv_lines.parquet").select("src_file").distinct().count()
    assert len(rep) == files


def test_plain_payloads_decode_like_fully_parsed_ones(spark):
    # Made-up payloads. A space in front asks for the full parse and changes nothing else.
    members = [
        '"id": 1, "client_id": "a", "amount": 1.5', '"id":1,"client_id":7,"zip":null', '"client_id": true', '"amount": "3"', '"amount": NaN',
        '"id": 01', '"id": 1 "zip": "2"', '"id": 1,', '"id": 1, "id": 2', '"zip": "a\tb"', '"zip": "a\\\\"', '"zip": "\\u00e9é"', '"date": "2024-02-30 00:00:00"',
        '"date": "2024-02-29T01:02:03.9Z", "use_chip": false', '"use_chip": "true"', '"other": 1', '"amount": 1e999', '"id": 99999999999999999999', '"zip": "nan"',
    ]
    texts = ["{" + m + "}" for m in members] + ["{}", "{}{}", '{"id": 1} x', '{"id": 1}\n']
    df = spark.createDataFrame([(i, bytearray(t.encode()), bytearray((" " + t).encode())) for i, t in enumerate(texts)], "i int, a binary, b binary")
    plain, full = ([tuple(map(str, r)) for r in df.orderBy("i").select(*decode_payload(F.col(c))).collect()] for c in "ab")
    assert plain == full
