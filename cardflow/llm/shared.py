"""Helpers shared by the operators: written intermediate tables and links."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.session import new_run_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(doc_id: str = "doc_id") -> Column:
    """One of five parts of the documents, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder, removed when the application ends."""
    path = new_run_dir(spark, f"llm/{job}")
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, which cuts its lineage."""
    path = f"{run_folder(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_array(folder: str, array: np.ndarray) -> str:
    """Write a task's array to the shared folder. Its name is new: only what the task returns at its success counts."""
    system, path = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
    name = uuid.uuid4().hex
    with system.open_output_stream(f"{path}/{name}") as out:
        out.write(pa.py_buffer(array.view(np.uint8)))
    return name


def mapped_array(folder: str, name: str, kind: np.dtype) -> np.ndarray:
    """An array of the shared folder, memory-mapped if the folder is mounted and read otherwise."""
    system, path = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", kind, "r") if system.get_file_info(f"{path}/{name}").size else np.zeros(0, kind)
    with system.open_input_file(f"{path}/{name}") as file:
        return np.frombuffer(file.read(), kind)


def join_small(left: DataFrame, right: DataFrame, on: str, how: str = "inner", max_rows: int = 1_000_000) -> DataFrame:
    """Join with ``right`` sent to every executor if it has at most ``max_rows`` narrow rows, else shuffled."""
    few = right.limit(max_rows + 1).count() <= max_rows
    return left.join(F.broadcast(right) if few else right, on, how)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows of sorted batches, one table for each run of equal ``keys``."""
    rest: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [table.column(k).combine_chunks().to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(len(table), bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(new).tolist(), len(table)]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(c[a] for c in columns)
            if rest and key != last:
                yield pa.concat_tables(rest)
                rest = []
            rest.append(table.slice(a, b - a))
            last = key
    if rest:
        yield pa.concat_tables(rest)


def block_pairs(rows: DataFrame, node: str, blocks: str) -> DataFrame:
    """Deal rows of a group that has ``blocks`` blocks to its pairs of blocks, named by ``low`` and ``high``.

    A row of block i, which ``own`` holds, goes to the pairs of i with every
    block, so that any two rows of the group meet in one of them.
    """
    other = F.explode(F.expr(f"sequence(0L, {blocks} - 1)"))
    return (
        rows.withColumn("own", F.pmod(F.xxhash64(node), F.col(blocks)))
        .withColumn("other", other)
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("other", blocks)
    )


def components(links: DataFrame) -> DataFrame:
    """(node, component) of the undirected links ``a``, ``b``; a component is named by its smallest node.

    Alternating large and small stars: in each round every node's neighbours
    are tied to the smallest of them, until the links no longer change. Only
    minima are aggregated, so a node with very many links is no single task.
    """

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

    edges = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
