"""Table constraints that need more than one row: the unique transaction id.

A storable row is kept when its id is not already in the stored table and no
earlier storable row (in arrival order) has it.

Plan: one shuffle of the input on a join key, a left join with the stored
ids (one pruned column), and a ``row_number`` window that reuses the join's
partitioning. Rows that cannot be stored take a spread-out key outside the
32-bit id range, so they never match and a mass of NULL or bad ids cannot
pile up in one task. There is no filter before the shuffle: a filter on a
computed column would be pushed below the projection and re-evaluate the
parsers once per reference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.schema import DUPLICATE_ID

# Batches at most this many distinct ids are broadcast when probing the
# stored table; larger inputs use a shuffled join.
BROADCAST_ID_LIMIT = 2_000_000

# Unstorable rows are spread over this many keys below the 32-bit range.
_SPREAD = 4096
_OUTSIDE = -(2**40)


def stored_id_set(stored: DataFrame) -> DataFrame:
    """Distinct ids of the stored table as ``bigint``, so that a join with them never repeats a row."""
    return stored.select(F.col("id").cast("long").alias("_sid")).where(F.col("_sid").isNotNull()).distinct()


def mark_first_arrivals(
    df: DataFrame,
    stored_ids: DataFrame,
    order: Sequence[str],
    storable_col: str = "storable",
) -> DataFrame:
    """Add ``kept``: true for the first storable arrival of an id not already stored.

    ``df`` has ``id`` and a boolean ``storable`` column; ``order`` columns give
    arrival order (ties between exact copies resolve to one of them).
    ``stored_ids`` comes from ``stored_id_set``. Unstorable rows get false.
    """
    spread = F.lit(_OUTSIDE) - F.pmod(F.xxhash64(*order), F.lit(_SPREAD))
    keyed = df.withColumn("_k", F.when(F.col(storable_col), F.col("id").cast("long")).otherwise(spread))
    known = stored_ids.select("_sid", F.lit(True).alias("_in_stored"))
    joined = keyed.join(known, keyed["_k"] == known["_sid"], "left").drop("_sid")
    w = Window.partitionBy("_k").orderBy(*order)
    ranked = joined.withColumn("_arrival", F.row_number().over(w))
    kept = F.col(storable_col) & (F.col("_arrival") == 1) & F.col("_in_stored").isNull()
    return ranked.withColumn("kept", kept).drop("_k", "_arrival", "_in_stored")


def with_duplicate_code(df: DataFrame, storable_col: str = "storable") -> DataFrame:
    """Set ``violations`` of storable rows that were not kept to ``[duplicate_id]``."""
    return df.withColumn(
        "violations",
        F.when(F.col(storable_col) & ~F.col("kept"), F.array(F.lit(DUPLICATE_ID))).otherwise(F.col("violations")),
    )
