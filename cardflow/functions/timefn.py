"""Wall-clock time helpers that never depend on the session time zone.

``TIMESTAMP_NTZ`` is a wall-clock value. ``hour``, ``dayofweek``, ``month``,
casts to ``date`` and interval arithmetic treat it without a zone, but
``date_trunc`` and ``timestampdiff`` route it through the session zone and
shift times in a daylight-saving gap. These helpers build buckets from date
parts instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow.schema import CHUNK_DAYS


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_of(col) -> Column:
    """Calendar day of a wall-clock time."""
    return _c(col).cast("date")


def hour_start(col) -> Column:
    c = _c(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def minute_bucket_start(col, minutes: int) -> Column:
    """Start of the ``minutes``-wide bucket (aligned to the hour) holding ``col``."""
    c = _c(col)
    m = F.minute(c) - F.pmod(F.minute(c), F.lit(minutes))
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), m, F.lit(0))


def month_start(col) -> Column:
    return F.trunc(day_of(col), "month")


def epoch_seconds(col) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall-clock time (fraction dropped)."""
    c = _c(col)
    return (
        F.unix_date(day_of(c)).cast("long") * 86400
        + F.hour(c) * 3600
        + F.minute(c) * 60
        + F.floor(F.second(c)).cast("long")
    )


def epoch_micros(col) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock time."""
    c = _c(col)
    fraction = F.pmod(F.extract(F.lit("SECOND"), c), F.lit(1)) * 1_000_000
    return epoch_seconds(c) * 1_000_000 + fraction.cast("long")


def from_epoch_seconds(secs) -> Column:
    """Wall-clock time ``secs`` whole seconds after 1970-01-01 00:00:00."""
    s = _c(secs).cast("long")
    d = F.date_from_unix_date(F.floor(s / 86400).cast("int"))
    r = F.pmod(s, F.lit(86400))
    return F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), (r / 3600).cast("int"), F.pmod((r / 60).cast("int"), F.lit(60)), F.pmod(r, F.lit(60))
    )


def from_epoch_micros(micros) -> Column:
    """Wall-clock time ``micros`` microseconds after 1970-01-01 00:00:00."""
    seconds = _c(micros).cast("decimal(20,0)") / 1_000_000
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def chunk_start(col, width_days: int = CHUNK_DAYS) -> Column:
    """First day of the ``width_days`` chunk holding ``col``; 1970-01-01 starts a chunk."""
    d = day_of(col)
    return F.date_sub(d, F.pmod(F.unix_date(d), F.lit(width_days)).cast("int"))


def chunk_starts_overlapping(start: str, end: str, width_days: int = CHUNK_DAYS) -> tuple[Column, Column]:
    """Bounds on ``chunk_start`` for rows with ``start <= date < end``.

    Catalyst cannot derive partition bounds from a predicate on ``date``, so
    range scans add these to prune whole chunks.
    """
    lo = chunk_start(F.lit(start).cast("timestamp_ntz"), width_days)
    hi = chunk_start(F.lit(end).cast("timestamp_ntz"), width_days)
    return lo, hi


def calendar_fields(col) -> list[Column]:
    """hour_of_day 0-23, day_of_week 1 = Sunday .. 7, month 1-12 of a wall-clock time."""
    c = _c(col)
    return [
        F.hour(c).cast("int").alias("hour_of_day"),
        F.dayofweek(c).cast("int").alias("day_of_week"),
        F.month(c).cast("int").alias("month"),
    ]
