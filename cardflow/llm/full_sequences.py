"""Packing token ids into sequences without padding.

Harmonic packing sorts pieces into classes by the share of a sequence that they
take: one, a half, a quarter and so on. A sequence of a class holds a fixed
number of its pieces, so each task fills its own sequences by counting, without
a search and without word from other tasks. Documents are cut into whole
sequences and then into descending powers of two, which fill their class's
places exactly. What remains of all classes at a task's end fills sequences
together, and its last few take power-of-two lengths themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.shared import documents
from cardflow.llm.tokens import tokenizer_file, word_tokenizer
from cardflow.llm.words import parts

_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def cuts(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of each piece of documents of ``lengths`` tokens, in order."""
    whole = lengths // capacity
    sizes = 1 << np.arange(capacity.bit_length() - 2, -1, -1)
    rest = (lengths % capacity)[:, None] & sizes
    doc = np.concatenate([np.repeat(np.arange(len(lengths)), whole), np.nonzero(rest)[0]])
    length = np.concatenate([np.full(whole.sum(), capacity), rest[rest > 0]])
    order = np.argsort(doc, kind="stable")
    doc, length = doc[order], length[order]
    before = np.cumsum(length) - length
    return doc, before - (np.cumsum(lengths) - lengths)[doc], length


class ClassSequences:
    """The sequences of one task. Pieces wait until those of their class fill one."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0

    def fill(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece; sequence -1 if it has to wait for others of its class."""
        sequence, offset = np.full(len(lengths), -1), np.zeros(len(lengths), np.int64)
        for size in np.unique(lengths):
            each = self.capacity // size
            same = np.flatnonzero(lengths == size)
            same = same[: len(same) // each * each]
            place = np.arange(len(same))
            sequence[same] = self.opened + place // each
            offset[same] = place % each * size
            self.opened += len(same) // each
        return sequence, offset

    def finish(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces still waiting.

        From long to short, no piece crosses the end of a sequence. The last
        one is cut, in the same way, into sequences of descending powers of two.
        """
        order = np.argsort(-lengths, kind="stable")
        end = np.cumsum(lengths[order])
        total = int(end[-1]) if len(end) else 0
        starts = [*range(0, total - total % self.capacity, self.capacity)]
        at = total - total % self.capacity
        while at < total:
            starts.append(at)
            at += 1 << ((total - at).bit_length() - 1)
        place = np.searchsorted(starts, end - lengths[order], "right") - 1
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        sequence[order] = self.opened + place
        offset[order] = end - lengths[order] - np.array(starts, np.int64)[place]
        self.opened += len(starts)
        return sequence, offset


def fill_sequences(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """(doc_id, start, length, doc_tokens, sequence_id, offset, ids): where each piece of each text lies.

    A text's ids and ``end_id`` are cut into pieces; ``start`` counts those of
    the text before a piece, ``offset`` those of the sequence. ``capacity`` must
    be a power of two. Sequences have that length, but for at most one shorter
    one of each smaller power of two for a task; none is padded. A null or
    empty text gives the end id alone. Each row of ``docs`` counts, also without
    doc_id or with one that repeats. Other columns are ignored.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def placed(rows: pa.Table, sequence: np.ndarray, offset: np.ndarray) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        rows = rows.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))
        yield from rows.select([c.split()[0] for c in _PIECES.split(", ")]).to_batches()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = ClassSequences(capacity)
        waiting: list[pa.Table] = []
        for whole in batches:
            for a, b in parts(whole.column("text")):
                batch = whole.slice(a, b - a)
                ids, bounds = word_tokenizer(tokenizer).encode(batch.column("text"))
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                tokens = np.diff(bounds) + 1
                doc, start, length = cuts(tokens, capacity)
                ends = pa.array(np.concatenate([[0], np.cumsum(length)]) * 4)
                blobs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, ends.buffers()[1], pa.py_buffer(ids)])
                new = pa.table({
                    "doc_id": batch.column("doc_id").take(pa.array(doc)), "start": start, "length": length,
                    "doc_tokens": tokens[doc], "ids": blobs.cast(pa.binary()),
                })
                rows = pa.concat_tables([*waiting, new])
                sequence, offset = sequences.fill(rows.column("length").to_numpy())
                full = sequence >= 0
                # Copied by ``take``, fewer than ``capacity`` rows of each class wait and hold nothing else in memory.
                waiting = [rows.take(np.flatnonzero(~full))]
                yield from placed(rows.filter(pa.array(full)), sequence[full], offset[full])
        for rows in waiting:
            yield from placed(rows, *sequences.finish(rows.column("length").to_numpy()))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(fill, _PIECES)


def unpadded_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = fill_sequences(documents(spark, folder), tokenizer_file(), end_id=1, capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
