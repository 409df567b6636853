"""CSV export jobs over a folder of feed tables.

Each function takes a session and the folder holding the feed's tables and
returns a DataFrame. Jobs that write (loads, quarantine) put their tables in
a fresh folder under the session's shared checkpoint folder and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions import parsing as P
from cardflow.operators.normalize import normalise_records
from cardflow.plans import csv_load as L
from cardflow.schema import DEFAULT_DATE_FORMATS, RECORD_FIELDS
from cardflow.session import new_run_dir
from cardflow.sinks.table import RejectsTable, TransactionTable
from cardflow.sources import tables as S


def normalise_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV export row typed, with the reasons it cannot be stored."""
    rows = S.csv_rows(spark, folder).select(*L.ARRIVAL, *RECORD_FIELDS)
    return normalise_records(rows)


def parse_id_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct id text as a 32-bit id, or why it is unusable."""
    texts = S.csv_rows(spark, folder).groupBy(F.col("id").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    value, status = P.parse_id("raw")
    return texts.select("raw", value.alias("id"), status.alias("status"), "rows")


def parse_event_time(spark: SparkSession, folder: str, formats=DEFAULT_DATE_FORMATS) -> DataFrame:
    """Each distinct non-NULL date text parsed to wall-clock whole seconds."""
    texts = (
        S.csv_rows(spark, folder)
        .where(F.col("date").isNotNull())
        .groupBy(F.col("date").alias("raw"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parsed = F.when(~P.is_missing("raw"), P.parse_event_time("raw", formats))
    return texts.select("raw", parsed.alias("parsed"), "rows").select(
        "raw", "parsed", P.format_event_time("parsed").alias("formatted"), "rows"
    )


def parse_amount_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct amount text as money in cents, or missing/invalid/overflow."""
    texts = S.csv_rows(spark, folder).groupBy(F.col("amount").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    value, status = P.parse_amount("raw")
    return texts.select("raw", value.alias("amount"), status.alias("status"), "rows")


def parse_use_chip(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct entry-mode text mapped to the stored boolean."""
    texts = S.csv_rows(spark, folder).groupBy(F.col("use_chip").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return texts.select("raw", P.parse_use_chip("raw").alias("flag"), "rows")


def _decided(spark: SparkSession, folder: str) -> DataFrame:
    rows = S.csv_rows(spark, folder).select(*L.ARRIVAL, *RECORD_FIELDS)
    return L.decide_records(rows, S.stored(spark, folder))


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run: every CSV export row the load would reject, with all reasons."""
    return L.validation_report(_decided(spark, folder))


def enforce_unique_id(spark: SparkSession, folder: str) -> DataFrame:
    """Which rule-abiding rows would be stored when ids repeat."""
    return L.unique_id_decisions(_decided(spark, folder))


def ingest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: input = stored + rejected, with duplicates and date span."""
    return L.reconcile_by_file(_decided(spark, folder))


def run_backfill(spark: SparkSession, folder: str, now: dt.datetime = S.DEFAULT_NOW, run_dir: str | None = None):
    """Load the CSV exports into a fresh table; returns (result, table, rejects)."""
    run_dir = run_dir or new_run_dir(spark, "csv_backfill_load")
    table = TransactionTable(spark, f"{run_dir}/transactions")
    rejects = RejectsTable(spark, f"{run_dir}/rejects")
    rows = S.csv_rows(spark, folder).select(*L.ARRIVAL, *RECORD_FIELDS)
    result = L.load_records(rows, table, rejects, now, earlier=S.stored(spark, folder))
    return result, table, rejects


def csv_backfill_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV exports; the newly stored rows."""
    result, _, _ = run_backfill(spark, folder)
    return result.stored


def reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV exports; the quarantined rows with original text and reasons."""
    result, _, _ = run_backfill(spark, folder)
    return result.rejects.select(
        *L.ARRIVAL, *RECORD_FIELDS, "violations", "rejected_at"
    )


def reject_replay(spark: SparkSession, folder: str, now: dt.datetime = S.DEFAULT_NOW) -> DataFrame:
    """Correct quarantined rows (leading ``#`` off the id) and load them again."""
    first, table, rejects = run_backfill(spark, folder, now)
    corrected = L.correct_leading_hash(first.rejects).select(*L.ARRIVAL, *RECORD_FIELDS)
    second = L.load_records(corrected, table, rejects, now, earlier=S.stored(spark, folder))
    return second.stored


# --- CSV drop files (lines with their own headers) ----------------------------

DROP_ORDER = ("src_file", "line_no")


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop file: required and extra columns, data lines and malformed lines."""
    from cardflow.operators.csv_text import header_report

    return header_report(S.csv_lines(spark, folder))


def load_lines(lines: DataFrame, table: TransactionTable, rejects: RejectsTable, line_rejects: RejectsTable,
               now: dt.datetime, earlier: DataFrame | None = None, on_invalid: str = "quarantine",
               date_formats=DEFAULT_DATE_FORMATS, true_values=None) -> L.LoadResult:
    """Load CSV lines (``src_file``, ``line_no``, ``line``), each file with its own header.

    Malformed lines and files missing a required column are quarantined in
    ``line_rejects`` with their text; the records go through the CSV load.
    """
    from cardflow.operators.csv_text import lines_to_records

    # Split into fields once for all reads below.
    recs = lines_to_records(lines).persist(StorageLevel.DISK_ONLY)
    try:
        return _load_split_lines(recs, table, rejects, line_rejects, now, earlier, on_invalid, date_formats, true_values)
    finally:
        recs.unpersist()


def _load_split_lines(recs: DataFrame, table: TransactionTable, rejects: RejectsTable, line_rejects: RejectsTable,
                      now: dt.datetime, earlier: DataFrame | None, on_invalid: str, date_formats, true_values) -> L.LoadResult:
    bad = recs.where(F.col("problem").isNotNull()).select(
        *DROP_ORDER, "line", F.array("problem").alias("violations"), F.lit(now).cast("timestamp").alias("rejected_at")
    )
    if on_invalid == "fail" and bad.limit(1).count():
        raise L.InvalidRowsError("malformed lines or files without the required columns; nothing was written")
    good = recs.where(F.col("problem").isNull()).select(*DROP_ORDER, *RECORD_FIELDS)
    result = L.load_records(good, table, rejects, now, earlier=earlier, order=DROP_ORDER, on_invalid=on_invalid,
                            date_formats=date_formats, true_values=true_values)
    line_rejects.append(bad, result.load_id, resumed=False)
    return result


def load_csv_files(spark: SparkSession, path: str, table_root: str, now: dt.datetime | None = None,
                   earlier: DataFrame | None = None, on_invalid: str = "quarantine") -> L.LoadResult:
    """Load the CSV files under ``path``, a folder or one file of any size, into the table at ``table_root``.

    Files are read in splits, and quoted fields may run over several lines.
    Rejected records go to ``<table_root>_rejects`` and unusable lines to
    ``<table_root>_line_rejects``.
    """
    from cardflow.sources.csv_files import read_csv_records

    now = now or dt.datetime.now(dt.timezone.utc)
    table = TransactionTable(spark, table_root)
    rejects = RejectsTable(spark, f"{table_root}_rejects")
    line_rejects = RejectsTable(spark, f"{table_root}_line_rejects")
    lines = read_csv_records(spark, path).persist(StorageLevel.DISK_ONLY)
    try:
        return load_lines(lines, table, rejects, line_rejects, now, earlier, on_invalid)
    finally:
        lines.unpersist()


def run_file_ingest(spark: SparkSession, folder: str, now: dt.datetime = S.DEFAULT_NOW, run_dir: str | None = None):
    """Load the drop files' records into a fresh table; returns (result, table, rejects, line_rejects)."""
    run_dir = run_dir or new_run_dir(spark, "csv_file_ingest")
    table = TransactionTable(spark, f"{run_dir}/transactions")
    rejects = RejectsTable(spark, f"{run_dir}/rejects")
    line_rejects = RejectsTable(spark, f"{run_dir}/line_rejects")
    result = load_lines(S.csv_lines(spark, folder), table, rejects, line_rejects, now, earlier=S.stored(spark, folder))
    return result, table, rejects, line_rejects


def csv_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load CSV drop files (any column order) like the exports; the newly stored rows."""
    result, _, _, _ = run_file_ingest(spark, folder)
    return result.stored
