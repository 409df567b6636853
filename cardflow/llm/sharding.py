"""Sharding by histogram sort: shards of near-equal bytes in one exchange.

Rows are ordered by a 64-bit key and cut into consecutive ranges. The cuts come
from exact byte counts: each round counts the bytes below 4096 candidate
boundaries in every range that still holds a wanted cut, then looks only at the
candidates around it, until the cut is within the tolerance or a single key is
left. Only these counts reach the driver, never keys of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.shared import documents, saved

_BITS = 12


def order_key(text: str = "text", row_id: str = "doc_id") -> Column:
    """Equal texts are neighbours; within them, rows follow a hash of their id."""
    group = F.shiftleft(F.shiftright(F.xxhash64(text), 32), 32)
    return group.bitwiseOR(F.shiftrightunsigned(F.xxhash64(row_id, text), 32))


def splitters(sizes: DataFrame, shards: int, tolerance: float = 0.002) -> list[int]:
    """Keys at which shards 1, 2, ... of ``sizes`` (key, size) begin.

    Each leaves the bytes below it within ``tolerance`` of a mean shard, or as
    near as rows of one key allow.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    wanted = {i: total * i / shards for i in range(1, shards)}
    found: dict[int, int] = {}
    # Of each cut still open: the leading bits of its range of keys, and the bytes below that range.
    ranges = {i: (0, 0) for i in wanted}
    width = 0
    while ranges and total:
        width = min(64, width + _BITS)
        bits = width - (_BITS if width % _BITS == 0 else width % _BITS)
        inside = sizes if not bits else sizes.where(F.shiftright("key", 64 - bits).isin(sorted({r[0] for r in ranges.values()})))
        cells: dict[int, list[tuple[int, int, int]]] = {}
        for cell, size, rows in inside.groupBy(F.shiftright("key", 64 - width).alias("cell")).agg(F.sum("size"), F.count("*")).collect():
            cells.setdefault(cell >> (width - bits) if bits else 0, []).append((cell, size, rows))
        for members in cells.values():
            members.sort()
        for i, (parent, below) in list(ranges.items()):
            for cell, size, rows in cells[parent]:
                if below + size >= wanted[i]:
                    break
                below += size
            before, after = wanted[i] - below, below + size - wanted[i]
            if min(before, after) <= tolerance * total / shards or rows == 1 or width == 64:
                found[i] = (cell if before <= after else cell + 1) << (64 - width)
                del ranges[i]
            else:
                ranges[i] = (cell, below)
    return [min(found.get(i, 0), 2**63 - 1) for i in sorted(wanted)]


def shard_documents(docs: DataFrame, shards: int, rows_per_task: int = 1_000_000) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of ``text`` plus 16), ``shard`` and ``slot``, its place in the shard.

    Copies of a text stay in one shard, unless a cut is only within tolerance
    inside their group. A null text has size 16 and an empty table gives an
    empty result; repeated rows (equal text and doc_id) share a shard. Slots
    run from 0 without gaps. A shard of many rows is dealt to several tasks, so
    that no task numbers more than about ``rows_per_task`` of them. Columns of
    ``docs`` that have the names of the new ones are replaced.
    """
    docs = docs.drop("size", "shard", "slot")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")
    sizes = saved(docs.select(order_key().alias("key"), size.alias("size")), "sizes")
    cuts = splitters(sizes, shards)
    shard = sum((F.col("_key") >= F.lit(cut)).cast("int") for cut in cuts) if cuts else F.lit(0)
    tasks = 1 + sizes.count() // (shards * rows_per_task)
    task = F.pmod(F.xxhash64("_key"), F.lit(tasks)).cast("int")
    counts = (
        sizes.withColumnRenamed("key", "_key").withColumn("shard", shard.cast("int")).groupBy("shard", task.alias("_task")).count()
        .groupBy("shard").agg(F.map_from_entries(F.collect_list(F.struct("_task", "count"))).alias("rows"))
    )
    before = {r["shard"]: r["rows"] for r in counts.collect()}
    starts = []
    for s in range(shards):
        start = 0
        for t in range(tasks):
            starts.append(start)
            start += before.get(s, {}).get(t, 0)
    first = F.element_at(F.lit(starts).cast("array<long>"), F.col("shard") * tasks + F.col("_task") + 1)
    dealt = docs.withColumn("size", size).withColumn("_key", order_key()).withColumn("shard", shard.cast("int")).withColumn("_task", task)
    place = F.expr("row_number() OVER (PARTITION BY shard, _task ORDER BY _key)")
    return dealt.withColumn("slot", (first + place - 1).cast("long")).drop("_key", "_task")


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, with a checksum of each text."""
    out = shard_documents(documents(spark, folder), 40)
    return out.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
