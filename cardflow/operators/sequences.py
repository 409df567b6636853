"""Ordered, per-key computations that stay parallel under skew.

A plain window partitioned by a key puts all of a hot key's rows in one
task. These helpers split each key's order into blocks (time buckets or
offset ranges), compute within blocks in parallel, and carry what earlier
blocks contribute through a small per-block summary: a distributed prefix
scan. The block summary is joined back on (key, block), the same
partitioning the in-block window uses, so no extra shuffle of the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """``out`` = greatest ``value`` among rows of the same key strictly earlier in ``order``.

    ``block`` must be non-decreasing in ``order`` within a key.
    """
    keys = list(keys)
    b = df.withColumn("_blk", block)
    w_in = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in_blk", F.max(value).over(w_in))
    summary = b.groupBy(*keys, "_blk").agg(F.max(value).alias("_blk_max"))
    w_blk = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_before", F.max("_blk_max").over(w_blk)).drop("_blk_max")
    joined = b.join(summary, [*keys, "_blk"], "left")
    return joined.withColumn(out, F.greatest("_before", "_in_blk")).drop("_blk", "_in_blk", "_before")


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    value: str,
    out: str,
    zero: Column | None = None,
) -> DataFrame:
    """``out`` = sum of non-NULL ``value`` over the key's rows up to and including this one."""
    keys = list(keys)
    zero = zero if zero is not None else F.lit(0)
    b = df.withColumn("_blk", block)
    w_in = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_in_blk", F.sum(value).over(w_in))
    summary = b.groupBy(*keys, "_blk").agg(F.sum(value).alias("_blk_sum"))
    w_blk = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_before", F.sum("_blk_sum").over(w_blk)).drop("_blk_sum")
    joined = b.join(summary, [*keys, "_blk"], "left")
    total = F.coalesce(F.col("_before"), zero) + F.coalesce(F.col("_in_blk"), zero)
    return joined.withColumn(out, total).drop("_blk", "_in_blk", "_before")


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for ``carry`` columns: the key's previous row in ``order``."""
    keys = list(keys)
    order = list(order)
    st = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_c_{c}") for c in carry])
    b = df.withColumn("_blk", block).withColumn("_st", st)
    w_in = Window.partitionBy(*keys, "_blk").orderBy(*order)
    b = b.withColumn("_lag", F.lag("_st").over(w_in))
    summary = b.groupBy(*keys, "_blk").agg(F.max("_st").alias("_last"))
    w_blk = Window.partitionBy(*keys).orderBy("_blk")
    summary = summary.withColumn("_before", F.lag("_last").over(w_blk)).drop("_last")
    joined = b.join(summary, [*keys, "_blk"], "left")
    prev = F.coalesce(F.col("_lag"), F.col("_before"))
    for c in carry:
        joined = joined.withColumn(f"{prefix}{c}", prev[f"_c_{c}"])
    return joined.drop("_blk", "_st", "_lag", "_before")


def before(
    df: DataFrame,
    key: str,
    at: str,
    block_width: int,
    within: int | None = None,
    recent: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """What the rows of the same ``key`` with a strictly smaller ``at`` (a long) say about each row.

    Adds the sums ``recent`` over rows at most ``within`` earlier, the sums
    ``totals`` over all earlier rows, and the greatest ``latest`` of them
    (structs that begin with ``at`` make that the last one). NULLs are left out;
    without any value a sum or maximum is NULL. A NULL key has no earlier rows.

    A sliding frame would add up its rows anew for each row. Here a row counts
    from its own time and is taken off again when it is too old, as a second
    event, so that running sums are enough. ``block_width``, in units of ``at``,
    is the time that one task handles of a key at most.
    """
    recent, totals, latest = recent or {}, totals or {}, latest or {}
    sums = [*recent, *totals]
    rows = df.withColumns(
        {"_at": F.col(at), "_row": F.lit(True), **{f"_v_{n}": c for n, c in {**recent, **totals, **latest}.items()}}
    )
    for name in recent:
        rows = rows.withColumn(f"_n_{name}", F.col(f"_v_{name}").isNotNull().cast("long"))
    events = rows
    if recent:
        gone = rows.where(F.col(key).isNotNull()).select(
            key, (F.col("_at") + within).alias("_at"), F.lit(False).alias("_row"),
            *[(-F.col(f"{p}_{n}")).alias(f"{p}_{n}") for n in recent for p in ("_v", "_n")],
        )
        events = rows.unionByName(gone, allowMissingColumns=True)
    events = events.withColumn("_blk", F.floor(F.col("_at") / block_width))
    aggregates = {f"_v_{n}": F.sum for n in sums} | {f"_n_{n}": F.sum for n in recent} | {f"_v_{n}": F.max for n in latest}
    inside = Window.partitionBy(key, "_blk").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.where(F.col(key).isNotNull()).groupBy(key, "_blk").agg(*[f(c).alias(f"_b{c}") for c, f in aggregates.items()])
    blocks = blocks.select(key, "_blk", *[f(f"_b{c}").over(earlier).alias(f"_b{c}") for c, f in aggregates.items()])
    found = events.withColumns({f"_i{c}": f(c).over(inside) for c, f in aggregates.items()}).where("_row").join(blocks, [key, "_blk"], "left")

    def whole(column: str) -> Column:
        own, carried = F.col(f"_i{column}"), F.col(f"_b{column}")
        return F.greatest(own, carried) if aggregates[column] is F.max else F.coalesce(own + carried, own, carried)

    known = F.col(key).isNotNull()
    out = {n: F.when(known & (whole(f"_n_{n}") > 0), whole(f"_v_{n}")) for n in recent}
    out |= {n: F.when(known, whole(f"_v_{n}")) for n in (*totals, *latest)}
    return found.select(*df.columns, *[c.alias(n) for n, c in out.items()])
