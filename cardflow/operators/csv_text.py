"""CSV lines to fields, with each file's own header.

Lines arrive as (file, line number, text). A line is split at commas outside
double quotes by one regular expression (``regexp_extract_all``), a quoted
field loses its outer quotes and doubled quotes become one, and an empty
field is NULL. Line 1 of each file is its header; records bind to columns by
exact header name through a join with the (small, one row per file) header
table, so files may order their columns freely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.schema import RECORD_FIELDS

# A field after its comma: plain runs and quoted parts, matched without going back.
_FIELD = r',((?:[^",]++|"[^"]*+")*+)'

MISSING_COLUMNS = "missing_columns"
MALFORMED_LINE = "malformed_line"


def strip_cr(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"\r$", "")


def split_fields(line: Column) -> Column:
    """Raw field texts of one CSV line (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 2147483647), r'"$', "")
    text = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.nullif(text, F.lit(""))


def quotes_balanced(line: Column) -> Column:
    return F.pmod(F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit(""))), F.lit(2)) == 0


def headers(lines: DataFrame, file_col: str = "src_file", line_col: str = "line_no") -> DataFrame:
    """One row per file: ``header`` (names split at commas) from line 1.

    Headers go to every task. Joined by shuffling on the file, all lines of a
    large file would meet in one task.
    """
    return F.broadcast(lines.where(F.col(line_col) == 1).select(
        file_col, F.split(strip_cr("line"), ",", -1).alias("header")
    ))


def header_report(lines: DataFrame, required: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Per file: missing and extra columns, data lines, malformed lines, ok."""
    req = F.array(*[F.lit(c) for c in required])
    h = headers(lines).select(
        "src_file",
        "header",
        F.array_sort(F.array_except(req, F.col("header"))).alias("missing"),
        F.array_sort(F.array_except(F.col("header"), req)).alias("extra"),
    )
    body = lines.where(F.col("line_no") > 1).select("src_file", strip_cr("line").alias("line")).where(F.col("line") != "")
    body = body.join(F.broadcast(h.select("src_file", F.size("header").alias("_width"))), "src_file", "left")
    bad = ~quotes_balanced(F.col("line")) | (F.size(split_fields(F.col("line"))) != F.col("_width"))
    counts = body.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(bad, 1)).alias("malformed_lines"),
    )
    files = lines.select("src_file").distinct()
    out = files.join(h, "src_file", "left").join(counts, "src_file", "left")
    return out.select(
        "src_file",
        F.coalesce("missing", req).alias("missing"),
        F.coalesce("extra", F.array().cast("array<string>")).alias("extra"),
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("malformed_lines", F.lit(0)).cast("long").alias("malformed_lines"),
        (F.size(F.coalesce("missing", req)) == 0).alias("ok"),
    )


def lines_to_records(lines: DataFrame, required: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Data lines bound to the record fields by header name.

    Output: ``src_file``, ``line_no``, ``line`` (original text), the record
    fields as text, and ``problem``: NULL for a usable record, else
    ``missing_columns`` (the file's header lacks a required column) or
    ``malformed_line`` (unbalanced quotes or a wrong field count).
    """
    h = headers(lines)
    req = F.array(*[F.lit(c) for c in required])
    body = (
        lines.where(F.col("line_no") > 1)
        .withColumn("_text", strip_cr("line"))
        .where(F.col("_text") != "")
    )
    body = body.join(h, "src_file", "left")
    fields = split_fields(F.col("_text"))
    body = body.withColumn("_fields", fields)
    missing_cols = F.size(F.array_except(req, F.coalesce("header", F.array().cast("array<string>")))) > 0
    malformed = ~quotes_balanced(F.col("_text")) | (F.size("_fields") != F.size("header"))
    problem = F.when(missing_cols, F.lit(MISSING_COLUMNS)).when(malformed, F.lit(MALFORMED_LINE))
    # Columns of their own, so that neither is worked out again for each use.
    body = body.withColumn("problem", problem)
    cells = [F.when(F.col("problem").isNull(), F.element_at("_fields", F.array_position("header", c).cast("int"))).alias(c) for c in required]
    body = body.select("src_file", "line_no", "line", *cells, "problem")
    return body.select("src_file", "line_no", "line", *[unquote(F.col(c)).alias(c) for c in required], "problem")
