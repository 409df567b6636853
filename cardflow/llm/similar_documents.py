"""Near-duplicate documents: an exact Jaccard join of word n-gram sets.

Two texts are linked when their sets of distinct five-word shingles have a
Jaccard similarity of 0.8 or more. Equal sets are one class from the start, so
copies cost one row each. The join then runs in two steps.

1. Candidates. Sorted by hash, the smallest of the united shingles of two
   linked texts are common to both with probability 0.8 each; among the
   ``KEYS`` smallest at least one is, but for a chance of 0.2 ** KEYS. Texts
   that hold one of these shingles meet in a tile of one shingle and one size
   band. There, hashed bitmaps bound the overlap from above: each shingle flips
   one bit, so two sets differ in at least as many shingles as their bitmaps do
   in bits. Pairs within the bound tie classes into candidate groups.
2. Exact links. The texts of a candidate group meet, again in order of size and
   behind the bitmaps, and their sorted shingle arrays are intersected.

In both steps a pair is skipped once its texts are connected, so a large group
of near copies gives one link for each member, not one for each pair. A tile or
group that is too large for a task is cut into blocks, and each pair of blocks
is a task of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.shared import block_pairs, components, documents, join_small, runs, saved
from cardflow.llm.words import parts, shingles, word_hashes

KEYS = 16
#: Rows of a tile, and shingles of a candidate group, that one task compares with each other.
TILE_ROWS = 8192
GROUP_SHINGLES = 4_000_000


def shingle_sets(texts: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for first, last in parts(texts):
        hashes, offsets = shingles(*word_hashes(texts.slice(first, last - first)), words)
        for a, b in zip(offsets, offsets[1:]):
            s = np.sort(hashes[a:b])
            yield s[np.flatnonzero(np.diff(s, prepend=~s[:1]))] if len(s) else s


def bitmap(shingle_set: np.ndarray, width: int) -> np.ndarray:
    """One bit for each of ``width`` buckets: whether it holds an odd number of shingles."""
    odd = np.bincount((shingle_set & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _width(size: int) -> int:
    return max(64, 1 << (int(size) - 1).bit_length())


def _least_common(size_a, size_b, percent: int):
    """The smallest overlap at which two sets of these sizes are linked."""
    return -(-percent * (size_a + size_b) // (100 + percent))


def connect(sizes: np.ndarray, bits: np.ndarray, percent: int, exact: Callable[[int, int], bool] | None = None) -> list[tuple[int, int]]:
    """Links that connect all rows that pairs within the bounds (and ``exact``) connect, one for each row at most.

    Rows are in order of size; ``bits`` holds a bitmap of the same width for each.
    """
    label = np.arange(len(sizes))
    links = []
    lowest = np.searchsorted(sizes * 100, sizes * percent)
    for i in range(1, len(sizes)):
        start = lowest[i]
        others = start + np.flatnonzero(label[start:i] != label[i])
        while len(others):
            some, others = others[:256], others[256:]
            apart = np.bitwise_count(bits[some] ^ bits[i]).sum(axis=1, dtype=np.int64)
            total = sizes[some] + sizes[i]
            near = some[total - apart >= 2 * _least_common(sizes[some], sizes[i], percent)]
            for j in near:
                if label[j] != label[i] and (exact is None or exact(int(j), i)):
                    links.append((int(j), i))
                    label[label == label[i]] = label[j]
            others = others[label[others] != label[i]]
    return links


def sketches(docs: DataFrame, words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, set_id, tiles, bits) of each row of ``docs``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, tiles, bits = [], [], [], []
            for s in shingle_sets(batch.column("text"), words):
                sizes.append(len(s))
                if not len(s):
                    ids.append(None)
                    tiles.append([])
                    bits.append(None)
                    continue
                ids.append(hashlib.blake2b(s, digest_size=16).digest())
                band = _width(len(s)).bit_length() - 1
                # A set that may be linked with smaller ones of the band below takes part there, too.
                bands = [band, band - 1] if band > 6 and len(s) * 4 <= (1 << (band - 1)) * 5 else [band]
                keys = s[:KEYS] & ~np.uint64(63)
                tiles.append(np.concatenate([keys | np.uint64(b) for b in bands]).view(np.int64))
                bits.append(bitmap(s, 1 << band).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(tiles, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "tiles", "bits"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_id binary, tiles array<long>, bits binary"
    )


def _candidate_links(classes: DataFrame, percent: int) -> DataFrame:
    tiles = classes.select("set_id", F.explode("tiles").alias("tile"))
    shared = (
        tiles.groupBy("tile").count().where("count > 1")
        .select("tile", F.ceil(F.col("count") / TILE_ROWS).cast("long").alias("blocks"))
    )
    rows = block_pairs(tiles.join(shared, "tile"), "set_id", "blocks").drop("own").join(classes.select("set_id", "n_shingles", "bits"), "set_id")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, ["tile", "low", "high"]):
            if len(tile) < 2:
                continue
            sizes = tile.column("n_shingles").to_numpy()
            order = np.argsort(sizes, kind="stable")
            ids, bits = tile.column("set_id").to_pylist(), tile.column("bits").to_pylist()
            length = (1 << (tile.column("tile")[0].as_py() & 63)) // 8
            if length < 8:
                length = 8
            same = np.empty((len(order), length // 8), np.uint64)
            for row, i in enumerate(order):
                b = np.frombuffer(bits[i], np.uint64)
                same[row] = b if len(bits[i]) == length else _folded(b)
            links = connect(sizes[order], same, percent)
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[order[x]] for x in a], pa.binary()), pa.array([ids[order[x]] for x in b], pa.binary())], ["a", "b"]
                )

    return (
        rows.repartition("tile", "low", "high").sortWithinPartitions("tile", "low", "high")
        .mapInArrow(meet, "a binary, b binary")
    )


def _folded(bits: np.ndarray) -> np.ndarray:
    """The bitmap of half the width: bucket i of it holds buckets i and i + half."""
    half = len(bits) // 2
    return bits[:half] ^ bits[half:]


def _exact_links(docs: DataFrame, members: DataFrame, percent: int, words: int) -> DataFrame:
    """Links between the texts of each candidate group; ``members``: (doc_id, component, blocks)."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["component", "low", "high"]):
            sets = sorted((s for s in shingle_sets(group.column("text").combine_chunks(), words) if len(s)), key=len)
            if len(sets) < 2:
                continue
            sizes = np.array([len(s) for s in sets])
            width = _width(sizes[-1])
            ids = [hashlib.blake2b(s, digest_size=16).digest() for s in sets]

            def linked(i: int, j: int) -> bool:
                both = np.concatenate([sets[i], sets[j]])
                both.sort(kind="stable")
                return np.count_nonzero(both[1:] == both[:-1]) >= _least_common(len(sets[i]), len(sets[j]), percent)

            links = connect(sizes, np.stack([bitmap(s, width) for s in sets]), percent, linked)
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array([ids[x] for x in a], pa.binary()), pa.array([ids[x] for x in b], pa.binary())], ["a", "b"])

    texts = join_small(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), members, "doc_id")
    return (
        block_pairs(texts, "doc_id", "blocks").select("component", "low", "high", "text")
        .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
        .mapInArrow(meet, "a binary, b binary")
    )


def similar_documents(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to, the row's own
    included. A text that is null, empty or without words has no shingles and
    no links; a text of fewer words than ``words`` has its whole sequence as its
    only shingle. Rows that repeat a doc_id are judged each by its own text. A
    row without doc_id takes part, but names no component. Other columns are
    ignored.
    """
    rows = saved(sketches(docs, words), "sketches")
    classes = saved(
        rows.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("tiles").alias("tiles"), F.first("bits").alias("bits")),
        "classes",
    )
    near = components(_candidate_links(classes, percent)).withColumnRenamed("node", "set_id")
    members = classes.select("set_id", "doc_id", "n_shingles").join(near, "set_id")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("long").alias("blocks"))
    members = saved(members.where("doc_id IS NOT NULL").join(blocks, "component").select("doc_id", F.xxhash64("component").alias("component"), "blocks").distinct(), "groups")
    links = components(_exact_links(docs, members, percent, words)).withColumnRenamed("node", "set_id")
    named = classes.select("set_id", "doc_id").join(links, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = named.join(first, "component").select("set_id", "component_id")
    return rows.select("doc_id", "n_shingles", "set_id").join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_documents(documents(spark, folder))
