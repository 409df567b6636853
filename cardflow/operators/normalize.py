"""Normalise raw transaction records into the table's types.

A raw record is ten text fields (a CSV export row or a parsed CSV line). The
normaliser types each field, records every broken table rule as a violation
code while the raw text is still available, and NULLs the offending field.
It is one projection: no shuffle, whole-stage code generation throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions import parsing as P
from cardflow.functions.timefn import calendar_fields
from cardflow.schema import (
    AMOUNT_INVALID,
    AMOUNT_RANGE,
    DATE_INVALID,
    DATE_MISSING,
    DEFAULT_DATE_FORMATS,
    ID_INVALID,
    ID_MISSING,
    NA_TOKENS,
    RECORD_FIELDS,
    TEXT_LIMITS,
    too_long,
)


def sorted_codes(flags: Sequence[tuple[Column, str]]) -> Column:
    """Sorted array of the codes whose condition holds (empty when none)."""
    arr = F.array(*[F.when(cond, F.lit(code)) for cond, code in flags])
    return F.array_sort(F.array_compact(arr))


def normalise_records(
    df: DataFrame,
    keep: Sequence[str] = ("src_file", "src_line"),
    date_formats: Sequence[str] = DEFAULT_DATE_FORMATS,
    true_values: Sequence[str] | None = None,
    tokens: Sequence[str] = NA_TOKENS,
) -> DataFrame:
    """Typed fields plus ``violations`` (sorted codes; empty when storable).

    ``df`` holds the ten record fields as text; ``keep`` columns pass through
    in front. The parsers run as staged projections (see
    ``cardflow.functions.parsing``), so each regular expression is evaluated
    once per row.
    """
    stages = [
        P.staged_id("id", "_id", tokens),
        P.staged_date("date", "_dt", date_formats, tokens),
        P.staged_amount("amount", "_am", tokens),
        [{f"_{col}": P.na_to_null(col, tokens) for col in TEXT_LIMITS}],
    ]
    # Lengths are checked in the last projection: the JVM leaves a stage's method uncompiled if it grows too long.
    texts = {col: P.fit_text(f"_{col}", limit, tokens=[]) for col, limit in TEXT_LIMITS.items()}
    staged = P.apply_stages(df.select(*keep, *RECORD_FIELDS), stages)

    flags: list[tuple[Column, str]] = [
        (F.col("_id_status") == P.MISSING, ID_MISSING),
        (F.col("_id_status") == P.INVALID, ID_INVALID),
        (F.col("_dt_miss"), DATE_MISSING),
        (~F.col("_dt_miss") & F.col("_dt_v").isNull(), DATE_INVALID),
        (F.col("_am_status") == P.INVALID, AMOUNT_INVALID),
        (F.col("_am_status") == P.OVERFLOW, AMOUNT_RANGE),
    ] + [(over, too_long(col)) for col, (_, over) in texts.items()]

    return staged.select(
        *[F.col(k) for k in keep],
        F.when(F.col("_id_status") == P.OK, F.col("_id_v")).alias("id"),
        F.col("_dt_v").alias("date"),
        texts["client_id"][0].alias("client_id"),
        texts["card_id"][0].alias("card_id"),
        F.when(F.col("_am_status") == P.OK, F.col("_am_r").cast("decimal(10,2)")).alias("amount"),
        P.parse_use_chip("use_chip", true_values, tokens).alias("use_chip"),
        texts["merchant_id"][0].alias("merchant_id"),
        texts["merchant_city"][0].alias("merchant_city"),
        texts["merchant_state"][0].alias("merchant_state"),
        texts["zip"][0].alias("zip"),
        sorted_codes(flags).alias("violations"),
    )


def enrich(df: DataFrame, now) -> DataFrame:
    """Add processing time and the calendar fields of ``date`` (table order).

    ``now`` is a fixed processing time (a ``datetime`` or a Column); pass
    ``F.current_timestamp()`` for a live clock, one value per batch.
    """
    ts = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    return df.select(*RECORD_FIELDS, ts.alias("processing_timestamp"), *calendar_fields("date"))
