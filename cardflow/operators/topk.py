"""Top-k rows per group without putting a hot group in one task.

Stage one ranks within (group, salt) sub-groups and keeps the first k of
each; stage two ranks the survivors per group. Every row of a group lands in
one of ``salt_buckets`` tasks, and the second stage sees at most
``k * salt_buckets`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_on: Sequence[str] | None = None,
    salt_buckets: int = 16,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order)."""
    group = list(group)
    salt_cols = list(salt_on) if salt_on else [c for c in df.columns if c not in group]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    first = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return first.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows overall, ranked; planned as a bounded top-k, not a full sort."""
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))
