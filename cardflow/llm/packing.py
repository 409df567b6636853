"""Packing token pieces into training sequences of a fixed length.

Bounded-space online best-fit: each task keeps a fixed number of open
sequences, found through a bitset keyed by free space. A piece goes where it
leaves the least room; if none has room, a new sequence opens and, beyond the
bound, the fullest one closes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.shared import documents, saved
from cardflow.llm.tokens import tokenizer_file, word_tokenizer
from cardflow.llm.words import parts

OPEN_SEQUENCES = 16_384


class OpenSequences:
    """The open sequences of one task."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set if a sequence with r free places is open
        self.open = self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length``, and the piece's offset there."""
        fits = self.rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.open == self.limit:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            room, sequence = self.capacity, self.opened
            self.opened += 1
        left = room - length
        if left:
            self.by_room[left].append(sequence)
            self.rooms |= 1 << left
            self.open += 1
        return sequence, self.capacity - room

    def _take(self, room: int) -> int:
        sequence = self.by_room[room].pop()
        self.open -= 1
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        return sequence


def pack(pieces: DataFrame, capacity: int, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence of at most ``capacity`` tokens.

    ``length`` must be from 1 to ``capacity``. Long pieces come first, as short
    ones fill what room they leave. A task gets about as many tokens as its open
    sequences hold, so few close early. Columns named like the new ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, -(-tokens // (capacity * open_sequences)))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            if not batch.num_rows:
                continue
            places = np.array([sequences.place(n) for n in batch.column("length").to_pylist()], np.int64)
            yield batch.append_column("sequence_id", pa.array(places[:, 0] + first)).append_column("offset", pa.array(places[:, 1].copy()))

    return pieces.repartition(tasks).sortWithinPartitions(F.desc("length")).mapInArrow(place, schema)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids): each text's ids and ``end_id``, cut only if longer than ``capacity``.

    A null or empty text gives the end id alone. Each row of ``docs`` counts,
    also without doc_id or with one that repeats. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a, b in parts(whole.column("text")):
                batch = whole.slice(a, b - a)
                ids, starts = word_tokenizer(tokenizer).encode(batch.column("text"))
                ids = np.insert(ids, starts[1:], end_id)
                starts = starts + np.arange(len(starts))
                doc = np.repeat(np.arange(batch.num_rows), -(-np.diff(starts) // capacity))
                piece = np.arange(len(doc)) - np.searchsorted(doc, doc)
                begin = starts[doc] + piece * capacity
                end = np.minimum(begin + capacity, starts[doc + 1])
                cuts = pa.array(np.append(begin, end[-1]) * 4, pa.int64())
                blobs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, cuts.buffers()[1], pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * capacity, pa.int64()), pa.array(end - begin, pa.int64()), blobs.cast(pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids binary"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = token_pieces(documents(spark, folder), tokenizer_file(), end_id=0, capacity=2048)
    return pack(saved(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"), 2048)
