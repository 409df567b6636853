"""Token-id files: ids of all documents in doc_id order, stored as compressed byte planes.

A dataset folder holds two tables. ``ids`` has a row for each chunk of whole
documents: their ids and lengths, and their token ids in blocks of
``BLOCK_IDS``. A block is transposed into four byte planes (all lowest bytes,
all second bytes and so on), each compressed with zstandard; the high planes of
small ids are all zeros and cost nothing. ``index`` says where each chunk
starts in the sequence of all ids, so a reader opens only the chunks it needs.
Both are written by Spark's committed writes: a lost task leaves nothing behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.llm.shared import documents, run_folder
from cardflow.llm.tokens import tokenizer_file, word_tokenizer

BLOCK_IDS = 65_536
CHUNK_IDS = 1_000_000

_CHUNKS = "part int, chunk int, doc_ids array<long>, lengths array<long>, planes array<binary>"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Four compressed byte planes for each block of ``ids``."""
    import zstandard

    pack = zstandard.ZstdCompressor(level=3).compress
    ids = ids.astype("<u4")
    return [
        pack(np.ascontiguousarray(plane))
        for i in range(0, len(ids), BLOCK_IDS)
        for plane in ids[i : i + BLOCK_IDS].view(np.uint8).reshape(-1, 4).T
    ]


def from_planes(planes: list[bytes]) -> np.ndarray:
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    blocks = []
    for i in range(0, len(planes), 4):
        block = np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes[i : i + 4]], axis=1)
        blocks.append(np.ascontiguousarray(block).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text), append ``end_id`` to each and write them to ``path`` by ascending doc_id.

    A null or empty text gives the end id alone. Rows without doc_id come
    first; rows that repeat a doc_id are neighbours, each with its own ids.
    Other columns are ignored. An empty table gives empty files.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk = TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def row() -> pa.RecordBatch:
            ids, starts = word_tokenizer(tokenizer).encode(pa.chunked_array(texts, pa.string()).combine_chunks())
            ids = np.insert(ids, starts[1:], end_id)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([chunk], pa.int32()),
                    pa.array([pa.chunked_array(doc_ids, pa.int64()).to_pylist()], pa.list_(pa.int64())),
                    pa.array([np.diff(starts) + 1], pa.list_(pa.int64())), pa.array([to_planes(ids)], pa.list_(pa.binary())),
                ],
                ["part", "chunk", "doc_ids", "lengths", "planes"],
            )

        for batch in batches:
            # A token has three bytes of text or so: cut batches where a chunk is full.
            ends = np.cumsum([len(t.as_py() or "") + 3 for t in batch.column("text")])
            a = 0
            while a < batch.num_rows:
                b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + 3 * CHUNK_IDS - size, "right")))
                doc_ids.append(batch.column("doc_id").slice(a, b - a))
                texts.append(batch.column("text").slice(a, b - a))
                size += int(ends[b - 1] - (ends[a - 1] if a else 0))
                a = b
                if a < batch.num_rows or size >= 3 * CHUNK_IDS:
                    yield row()
                    doc_ids, texts, size, chunk = [], [], 0, chunk + 1
        if texts:
            yield row()

    chunks = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, _CHUNKS)
    )
    chunks.write.parquet(f"{path}/ids")
    sizes = docs.sparkSession.read.schema(_CHUNKS).parquet(f"{path}/ids").select(
        "part", "chunk", F.expr("aggregate(lengths, 0L, (a, x) -> a + x)").alias("n_ids")
    )
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote; the chunks of a task are numbered apart.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("base"))
    within = F.coalesce(F.sum("n_ids").over(before.partitionBy("part").orderBy("chunk")), F.lit(0))
    sizes.withColumn("within", within).join(parts, "part").select(
        "part", "chunk", "n_ids", (F.col("base") + F.col("within")).alias("start")
    ).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document: its place in the sequence of all ids, and its ids as little-endian 32-bit integers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                ids = from_planes(chunk["planes"])
                ends = np.cumsum(chunk["lengths"])
                starts = ends - chunk["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(chunk["doc_ids"], pa.int64()), pa.array(starts + chunk["start"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    index = spark.read.schema("part int, chunk int, n_ids long, start long").parquet(f"{path}/index")
    chunks = spark.read.schema(_CHUNKS).parquet(f"{path}/ids").join(index, ["part", "chunk"])
    return chunks.select("doc_ids", "lengths", "planes", "start").mapInArrow(decode, "doc_id long, start long, ids binary")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and describe what the files hold: place, length and checksum of each document's ids."""
    path = f"{run_folder(spark, 'token-files')}/dataset"
    write_token_files(documents(spark, folder), path, tokenizer_file(), end_id=1)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
