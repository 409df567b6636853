"""For each request, the latest earlier offer that is large enough.

All requests and offers are sorted by key and time across tasks, so a key with
any share of the rows is several tasks. A task walks its rows once. Of the
offers so far it keeps those that no later one outdoes, latest and smallest
last, and finds a request's by bisection. A key that runs over several tasks
leaves each of them a summary, its offers not yet outdone; folded in order,
these answer the requests that found nothing in their own task.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.session import ensure_checkpoint_dir


class Offers:
    """Sizes of offers, in falling order, and their places; later ones have outdone all others."""

    def __init__(self):
        self.sizes: list[int] = []  # negated, so that they rise
        self.places: list = []

    def add(self, size: int, place) -> None:
        while self.sizes and self.sizes[-1] >= -size:
            self.sizes.pop()
            self.places.pop()
        self.sizes.append(-size)
        self.places.append(place)

    def latest(self, size: int):
        """Place of the latest offer of at least ``size``."""
        i = bisect_right(self.sizes, -size)
        return self.places[i - 1] if i else None


def _changes(batch: pa.RecordBatch, keys: Sequence[str], last: tuple | None) -> np.ndarray:
    """Whether each row has another key than the row before it, of which ``last`` is the batch's first; a NULL equals nothing."""
    first = tuple(batch.column(k)[0].as_py() for k in keys)
    new = np.zeros(batch.num_rows, bool)
    new[0] = last is not None and (None in first or first != last)
    for name in keys:
        column = batch.column(name)
        new[1:] |= pc.fill_null(pc.not_equal(column[1:], column[:-1]), True).to_numpy(zero_copy_only=False)
    return new


def latest_sufficient(requests: DataFrame, offers: DataFrame, keys: Sequence[str], at: Column, tie: Column, size: Column) -> DataFrame:
    """``requests`` with ``found``: the row of ``offers`` of the same ``keys``, at the latest ``at`` not after the request's, with at least its ``size``.

    Of offers at one time the one with the greatest ``tie`` counts. ``at``,
    ``tie`` and ``size`` (longs) are expressions over both inputs. ``found`` is
    NULL if there is none; a NULL key has none. Offers serve any number of requests.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    keys = list(keys)

    def events(df: DataFrame, asks: bool) -> DataFrame:
        row = F.struct(*df.columns)
        return df.select(
            *keys, at.cast("long").alias("at"), F.lit(asks).alias("asks"), tie.cast("long").alias("tie"), size.cast("long").alias("size"), F.lit(None).cast("int").alias("task"),
            row.alias("request") if asks else F.lit(None).cast(requests.schema).alias("request"), F.lit(None).cast(offers.schema).alias("found") if asks else row.alias("found"),
        )

    order = [*keys, "at", "asks", "tie"]
    both = events(offers, False).unionByName(events(requests, True))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, first_key = TaskContext.get().partitionId(), True
        last = kept = None

        def out(rows: pa.Table, tasks: pa.Array) -> list[pa.RecordBatch]:
            return rows.set_column(rows.schema.get_field_index("task"), "task", tasks).to_batches()

        def summary(rows: pa.Table) -> list[pa.RecordBatch]:
            return out(rows, pa.array(np.full(len(rows), task, np.int32)))

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([kept, rows]) if kept is not None else rows
            old = len(rows) - batch.num_rows
            stack = Offers()
            for i, n in enumerate(rows.column("size")[:old].to_pylist()):
                stack.add(n, i)
            # Requests of the task's first key, up to this row, may have offers in earlier tasks.
            open_until = len(rows) if first_key else 0
            found: list[int | None] = []
            new = _changes(batch, keys, last).tolist()
            for i, (changes, asks, n) in enumerate(zip(new, batch.column("asks").to_pylist(), batch.column("size").to_pylist()), old):
                if changes:
                    if first_key:
                        yield from summary(rows.take(pa.array(stack.places, pa.int64())))
                        first_key, open_until = False, i
                    stack = Offers()
                found.append(stack.latest(n) if asks else None)
                if not asks:
                    stack.add(n, i)
            which = pa.array(found, pa.int64())
            closed = which.is_valid().to_numpy(zero_copy_only=False) | (np.arange(old, len(rows)) >= open_until)
            new_rows = rows.slice(old)
            answered = new_rows.set_column(rows.schema.get_field_index("found"), "found", rows.column("found").take(which))
            asked = batch.column("asks")
            yield from out(answered.filter(asked), pa.array(np.full(batch.num_rows, task, np.int32), mask=closed).filter(asked))
            kept = rows.take(pa.array(stack.places, pa.int64()))
            last = tuple(batch.column(k)[batch.num_rows - 1].as_py() for k in keys)
        if kept is not None:
            yield from summary(kept)

    walked = both.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(walk, both.schema).checkpoint()
    waiting = walked.where("asks AND task IS NOT NULL")

    left_type = T.StructType([T.StructField("task", T.IntegerType()), T.StructField("left", T.ArrayType(walked.select("size", "found").schema))])

    def carry(edges: pa.Table) -> pa.Table:
        """For each task that waits, what earlier ones have left it; one key at a time."""
        edges = edges.sort_by([("task", "ascending"), ("asks", "descending"), ("at", "ascending"), ("tie", "ascending")])
        stack, tasks, places, ends = Offers(), [], [], [0]
        for i, (task, asks, n) in enumerate(zip(*(edges.column(c).to_pylist() for c in ("task", "asks", "size")))):
            if asks:
                tasks.append(task)
                places += stack.places
                ends.append(len(places))
            else:
                stack.add(n, i)
        offered = edges.select(["size", "found"]).take(pa.array(places, pa.int64())).combine_chunks()
        rows = pa.StructArray.from_arrays([pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in offered.columns], offered.column_names)
        return pa.table({"task": pa.array(tasks, pa.int32()), "left": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)})

    # A few rows for each task: that it waits, and the offers at its edges.
    edge = [*keys, "task", "asks", "at", "tie", "size", "found"]
    asking = waiting.select(*keys, "task").distinct()
    left = walked.where("NOT asks").select(edge).unionByName(asking.withColumn("asks", F.lit(True)), allowMissingColumns=True).groupBy(*keys).applyInArrow(carry, left_type)
    large = F.filter("left", lambda offer: offer["size"] >= F.col("size"))
    late = waiting.drop("found").join(left, "task", "left").select("request.*", F.try_element_at(large, F.lit(-1))["found"].alias("found"))
    return walked.where("asks AND task IS NULL").select("request.*", "found").union(late)
