"""Message codec: transaction records to and from UTF-8 JSON topic payloads.

Decoding is ``from_json`` against the fixed record schema in permissive mode
with a corrupt-record column, so a mistyped field is NULLed and flagged
while the other fields still decode; everything stays JVM-side. Spark's
reader is lenient: it stops after the first value and turns any value into
text. A second parse therefore reads the payload as the first of two elements
of an array, which only a single whole object can be, and keeps the JSON type
of each field. Payloads in the form that senders write are spared it: one
pattern shows that they are an object whose fields have allowed types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions.parsing import format_event_time, parse_event_time
from cardflow.schema import MESSAGE_SCHEMA, RECORD_FIELDS, TEXT_FIELDS

_CORRUPT = "_corrupt_record"
_DECODE_SCHEMA = T.StructType(list(MESSAGE_SCHEMA.fields) + [T.StructField(_CORRUPT, T.StringType())])
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
_TYPED_FIELDS = [*TEXT_FIELDS, "amount"]
_TYPED_SCHEMA = T.ArrayType(T.StructType([T.StructField(f, T.VariantType()) for f in _TYPED_FIELDS]))

_WHOLE = "-?(?:0|[1-9][0-9]{0,17}+)"
_MEMBER = (
    f'(?:"(?:id|date|{"|".join(TEXT_FIELDS)})": ?(?:"[^"\\\\\\x00-\\x1F]{{0,1000}}+"|{_WHOLE}|null)'
    f'|"amount": ?(?:{_WHOLE}(?:\\.[0-9]{{1,15}}+)?|null)|"use_chip": ?(?:true|false|null))'
)
# One flat object of known fields, none of a type that the second parse would find wrong.
_PLAIN_PAYLOAD = rf"^\{{{_MEMBER}(?:, ?{_MEMBER}){{0,9}}\}}\z"

# The text a sender writes for a missing string field.
WIRE_MISSING_TEXT = "nan"

def encode_record(df: DataFrame) -> Column:
    """UTF-8 JSON bytes of a typed record: all ten keys, NULL as JSON null.

    ``date`` is written as ``yyyy-MM-dd HH:mm:ss`` text and ``amount`` as a
    JSON number (or null).
    """
    rec = F.struct(
        F.col("id").alias("id"),
        format_event_time("date").alias("date"),
        F.col("client_id"),
        F.col("card_id"),
        F.col("amount"),
        F.col("use_chip"),
        F.col("merchant_id"),
        F.col("merchant_city"),
        F.col("merchant_state"),
        F.col("zip"),
    )
    return F.encode(F.to_json(rec, {"ignoreNullFields": "false"}), "UTF-8")


def parse_payload(value: Column) -> tuple[Column, Column]:
    """The record in a payload, and its fields with their JSON types; the latter is NULL unless it is one object.

    The types are left out where all are known to be right.
    """
    text = value.cast("string")
    readable = F.when((F.length(value) > 0) & F.is_valid_utf8(text), text)
    record = F.from_json(readable, _DECODE_SCHEMA, _JSON_OPTIONS)
    pair = F.from_json(F.concat(F.lit("["), readable, F.lit(",{}]")), _TYPED_SCHEMA, {k: v for k, v in _JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"})
    right = F.struct(*[F.lit(None).cast("variant").alias(f) for f in _TYPED_FIELDS])
    whole = (F.size(pair) == 2) & F.ltrim(readable, F.lit(" \t\r\n")).startswith("{")
    return record, F.when(readable.rlike(_PLAIN_PAYLOAD), right).when(whole, pair[0])


def decode_payload(
    value: Column, date_formats: Sequence[str] = (), parsed: Column | None = None, typed: Column | None = None
) -> list[Column]:
    """Decoded fields plus ``corrupt`` and ``payload_missing`` from a binary payload.

    NULL or empty payload: all NULL, not corrupt. Invalid UTF-8, or text that
    is not one JSON object: all NULL, corrupt. A known key of the wrong type
    (or a date that is neither ISO text nor in ``date_formats``) NULLs that
    field and flags the message; text exactly ``nan`` becomes NULL without a
    flag. ``parsed`` and ``typed`` are columns that hold ``parse_payload``'s
    result already.
    """
    if parsed is None or typed is None:
        parsed, typed = parse_payload(value)
    missing = value.isNull() | (F.length(value) == 0)
    usable = typed.isNotNull()
    date_value = parse_event_time(parsed["date"], date_formats)
    wrong = [parsed[_CORRUPT].isNotNull(), parsed["date"].isNotNull() & date_value.isNull()]

    def field(name: str, expr: Column) -> Column:
        return F.when(usable, expr).alias(name)

    cols = [field("id", parsed["id"]), field("date", date_value)]
    for name in RECORD_FIELDS[2:]:
        expr = parsed[name]
        if name in TEXT_FIELDS:
            # Numbers count as their text; true, false, objects and arrays don't.
            bad = F.coalesce(F.schema_of_variant(typed[name]).rlike("^(BOOLEAN|OBJECT|ARRAY)"), F.lit(False))
            wrong.append(bad)
            expr = F.when(~bad & (expr != F.lit(WIRE_MISSING_TEXT)), expr)
        elif name == "amount":
            # Spark reads a quoted "NaN" as a number, too.
            bad = F.coalesce((F.schema_of_variant(typed[name]) == "STRING") | expr.isin(float("inf"), float("-inf")), F.lit(False))
            wrong.append(bad)
            expr = F.when(~bad, expr)
        cols.append(field(name, expr))
    corrupt = ~missing & (~usable | F.coalesce(F.greatest(*wrong), F.lit(False)))
    return cols + [F.coalesce(corrupt, F.lit(False)).alias("corrupt"), missing.alias("payload_missing")]


def decode_messages(topic: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """One row per message: ``keep`` columns, ten fields, corrupt, payload_missing."""
    parsed, typed = parse_payload(F.col("value"))
    # Columns of their own, so that each payload is parsed once for all fields.
    staged = topic.select(*{*keep, "value"}, parsed.alias("_parsed"), typed.alias("_typed"))
    return staged.select(*keep, *decode_payload(F.col("value"), parsed=F.col("_parsed"), typed=F.col("_typed")))
