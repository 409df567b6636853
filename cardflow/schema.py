"""The transaction table's definition.

One description of the stored table (names, types, length limits, required
columns, key and time column) drives normalisation, validation, the DDL and
the sinks, so the rules live in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields a transaction record carries on the wire and in the CSV
# exports, in record order.
RECORD_FIELDS = [
    "id",
    "date",
    "client_id",
    "card_id",
    "amount",
    "use_chip",
    "merchant_id",
    "merchant_city",
    "merchant_state",
    "zip",
]

TEXT_FIELDS = [
    "client_id",
    "card_id",
    "merchant_id",
    "merchant_city",
    "merchant_state",
    "zip",
]

# Maximum character length of each text column of the stored table.
TEXT_LIMITS = {
    "client_id": 50,
    "card_id": 50,
    "merchant_id": 50,
    "merchant_city": 100,
    "merchant_state": 2,
    "zip": 10,
}

# The 14 columns of the stored table, in table order.
TABLE_COLUMNS = RECORD_FIELDS + [
    "processing_timestamp",
    "hour_of_day",
    "day_of_week",
    "month",
]

# Largest absolute amount a DECIMAL(10,2) column can hold.
AMOUNT_LIMIT = "99999999.99"

INT_MIN = -2147483648
INT_MAX = 2147483647

# Whole-cell texts that count as a missing value (the default missing-value
# tokens of the pandas CSV reader the exports were written for), compared
# case-sensitively.
NA_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Extra date formats tried, in order, after ISO text (Spark datetime patterns).
DEFAULT_DATE_FORMATS = ["MM/dd/yyyy HH:mm"]

# Width of one time chunk of the stored table, in days; chunks are aligned so
# that 1970-01-01 starts one.
CHUNK_DAYS = 7

# Violation codes, one per broken rule.
ID_MISSING = "id_missing"
ID_INVALID = "id_invalid"
DATE_MISSING = "date_missing"
DATE_INVALID = "date_invalid"
AMOUNT_INVALID = "amount_invalid"
AMOUNT_RANGE = "amount_range"
DUPLICATE_ID = "duplicate_id"
PAYLOAD_MISSING = "payload_missing"
CORRUPT = "corrupt"


def too_long(column: str) -> str:
    return f"too_long_{column}"


# Stored table schema (what every load writes and every lookup returns).
TABLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType(), False),
        T.StructField("date", T.TimestampNTZType(), False),
        T.StructField("client_id", T.StringType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("use_chip", T.BooleanType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_city", T.StringType()),
        T.StructField("merchant_state", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("processing_timestamp", T.TimestampType(), False),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

# Schema of one decoded message (the JSON record as the stream parses it).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("use_chip", T.BooleanType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_city", T.StringType()),
        T.StructField("merchant_state", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]
)

# Columns of a topic as Spark's Kafka source returns them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Raw CSV export rows as a text reader returns them (all strings).
CSV_ROW_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("src_line", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in RECORD_FIELDS]
)


def table_ddl(name: str, string_lengths: bool = True) -> str:
    """CREATE TABLE statement for the stored table in a relational database.

    With ``string_lengths`` false, text columns are CLOBs (for databases
    whose Spark dialect binds NULL text as CLOB, such as Derby); the length
    limits are then enforced before rows are written.
    """
    types = {
        "id": "INTEGER NOT NULL PRIMARY KEY",
        "date": "TIMESTAMP NOT NULL",
        "amount": "DECIMAL(10,2)",
        "use_chip": "BOOLEAN",
        "processing_timestamp": "TIMESTAMP NOT NULL",
        "hour_of_day": "INTEGER",
        "day_of_week": "INTEGER",
        "month": "INTEGER",
    }
    for col, n in TEXT_LIMITS.items():
        types[col] = f"VARCHAR({n})" if string_lengths else "CLOB"
    cols = ",\n  ".join(f"{c} {types[c]}" for c in TABLE_COLUMNS)
    return f"CREATE TABLE {name} (\n  {cols}\n)"
