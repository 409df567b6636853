"""Estimates from sketches that grow with what they hold."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 registers: a relative standard error of 0.8%, and at most 16 KB for each group.
_LOG_REGISTERS = 14


def distinct_sketch(name: str) -> Column:
    """Aggregate of a text column's distinct non-NULL values. A few values take a few dozen bytes."""
    # Sketches pass over empty text, which is a value, too.
    return F.hll_sketch_agg(F.concat(F.lit("="), F.col(name)), _LOG_REGISTERS)


def approx_distinct(name: str) -> Column:
    """Estimated number of distinct non-NULL values of a text column."""
    return F.hll_sketch_estimate(distinct_sketch(name)).cast("double")
