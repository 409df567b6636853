"""Removal of strings that documents share, by an enhanced suffix array at anchors.

Every byte is removed that is part of a string of ``length`` bytes which also
starts in a document of a smaller id. Three passes read the texts in place:

1. Hashes of all anchors are merged; those of two documents or more are shared.
2. At each shared anchor, the text around it is sent to the task of its shard.
   There the suffixes that start at anchors are sorted, with the length of the
   common prefix of neighbours. Suffixes with a common prefix of y bytes are an
   interval of that order, and intervals are nested like a tree. Going down it
   by y, an interval is split by the ``length - y`` bytes to the left: each part
   holds all occurrences of one string, and all but its first document lose it.
3. The spans found are cut from the texts.

What lies between the passes are sorted arrays in the shared folder, which
workers map into memory, so no text is shuffled whole. Equal surroundings in a
batch are one row before the shuffle, so a passage that a third of all
documents hold costs a few rows for each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.anchors import RUN, anchors
from cardflow.llm.shared import documents, mapped_array, run_folder, runs, write_array
from cardflow.llm.words import mix, parts, powers, text_bytes

_SPAN = np.dtype([("key", "<u8"), ("start", "<i8"), ("end", "<i8")])
_PLACE = np.dtype([("doc", "<i8"), ("key", "<u8"), ("at", "<i8"), ("left", "u1"), ("right", "u1")])
_NO_ID = np.iinfo(np.int64).max


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of a batch with their bytes, where texts start, doc ids, and a key that tells rows apart."""
    for a, b in parts(batch.column("text"), 1 << 21):
        some = batch.slice(a, b - a)
        raw, bounds = text_bytes(some.column("text"))
        ids = some.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        digests = [int.from_bytes(hashlib.blake2b(raw[x:y], digest_size=8).digest(), "little") for x, y in zip(bounds, bounds[1:])]
        yield some, raw, bounds, ids, mix(np.array(digests, np.uint64) + ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _first_of(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The smallest doc id among the rows of equal key, for each row."""
    order = np.argsort(keys)
    new = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
    out = np.empty(len(docs), np.int64)
    out[order] = np.repeat(np.minimum.reduceat(docs[order], new), np.diff(np.append(new, len(keys))))
    return out


def _spans(places: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    spans = np.empty(len(places), _SPAN)
    spans["key"], spans["start"], spans["end"] = places["key"], places["at"] - left, places["at"] + right
    return spans


def _whole(places: np.ndarray, around: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose surroundings an earlier document has as well, which lose all of them, and the other rows."""
    weights = powers(0xD6E8FEB86659FD93, around.shape[1])
    hashes = np.zeros(len(around), np.uint64)
    for i in range(around.shape[1]):
        hashes += (around[:, i].astype(np.uint64) + np.uint64(1)) * weights[i]
    hashes = mix(hashes + places["left"].astype(np.uint64) * np.uint64(257) + places["right"])
    later = places["doc"] > _first_of(hashes, places["doc"])
    return later, later & (places["left"].astype(int) + places["right"] >= length)


def repeated_strings(places: np.ndarray, around: np.ndarray, length: int) -> np.ndarray:
    """Spans of strings of ``length`` bytes across an anchor that also are in a document of a smaller id.

    ``around`` holds the ``length - RUN`` bytes before each anchor and the
    ``length`` bytes from it on; ``left`` and ``right`` of ``places`` say how many
    of them are in the text.
    """
    reach = length - RUN
    later, lost = _whole(places, around, length)
    out = [_spans(places[lost], places["left"][lost].astype(int), places["right"][lost].astype(int))]
    places, around = places[~later], around[~later]
    if len(places) > 1:
        suffix = np.ascontiguousarray(around[:, reach:]).view(f"S{length}").ravel()
        order = np.argsort(suffix, kind="stable")
        places, around = places[order], around[order]
        differ = around[1:, reach:] != around[:-1, reach:]
        common = np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), length)])
        # Only anchors with several rows can share more.
        inner = common >= RUN
        some = inner | np.append(inner[1:], False)
        places, around, common = places[some], around[some], common[some]
        before = np.zeros(len(places), np.uint64)
        lefts, rights = np.full(len(places), -1), np.full(len(places), -1)
        for y in range(length, RUN - 1, -1):
            x = length - y
            if x:
                before = before * np.uint64(0xD1342543DE82EF95) + around[:, reach - x] + np.uint64(1)
            rows = np.flatnonzero((places["left"] >= x) & (places["right"] >= y))
            if len(rows) < 2:
                continue
            interval = np.cumsum(common < y)[rows].astype(np.uint64)
            docs = places["doc"][rows]
            hit = rows[docs > _first_of(mix(mix(before[rows]) + interval), docs)]
            rights[hit] = np.maximum(rights[hit], y)
            lefts[hit] = x
        hit = lefts >= 0
        out.append(_spans(places[hit], lefts[hit], rights[hit]))
    return np.concatenate(out)


#: Each task of a shuffle works on so many shards one after another, which keeps what it holds small.
_SHARDS_PER_TASK = 4


def _shard_bits(spark: SparkSession) -> int:
    return (_SHARDS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()


def _by_shard(df: DataFrame, bits: int, work: Callable, schema: str) -> DataFrame:
    return df.repartition(max(1, (1 << bits) // _SHARDS_PER_TASK), "shard").sortWithinPartitions("shard").mapInArrow(work, schema)


def _dealt(hashes: np.ndarray, bits: int, *columns: np.ndarray) -> pa.RecordBatch:
    """A row for each shard of the leading ``bits`` of ``hashes``, with the bytes of the columns' rows there."""
    shard = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange((1 << bits) + 1))
    some = np.flatnonzero(np.diff(cuts))
    columns = [c[order] for c in columns]
    return pa.RecordBatch.from_arrays(
        [pa.array(some, pa.int32()), *(pa.array([c[cuts[s] : cuts[s + 1]].tobytes() for s in some], pa.binary()) for c in columns)],
        ["shard", *"abc"[: len(columns)]],
    )


def _shared_anchors(texts: DataFrame, length: int, folder: str, bits: int) -> dict[int, str]:
    """Files with the sorted hashes (32 bits below the shard's) of anchors that two documents or more have."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, raw, bounds, _, _ in _texts(batch):
                place, hashes = anchors(raw, bounds, length)
                doc = np.searchsorted(bounds, place, "right")
                order = np.lexsort((doc, hashes))
                hashes, doc = hashes[order], doc[order]
                new = np.concatenate([[True], (np.diff(hashes) != 0) | (np.diff(doc) != 0)])[: len(hashes)]
                hashes = hashes[new]
                # Two of a kind are enough to know that it is shared.
                hashes = hashes[np.concatenate([[True] * min(2, len(hashes)), hashes[2:] != hashes[:-2]]).astype(bool)]
                yield _dealt(hashes, bits, (hashes >> np.uint64(32 - bits)).astype(np.uint32))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in runs(batches, ["shard"]):
            hashes = np.sort(np.frombuffer(b"".join(shard.column("a").to_pylist()), np.uint32))
            again = np.unique(hashes[1:][hashes[1:] == hashes[:-1]])
            yield pa.RecordBatch.from_arrays([shard.column("shard").combine_chunks()[:1], pa.array([write_array(folder, again)])], ["shard", "name"])

    merged = _by_shard(texts.mapInArrow(find, "shard int, a binary"), bits, merge, "shard int, name string")
    return {r["shard"]: r["name"] for r in merged.collect()}


def _found_spans(texts: DataFrame, shared: dict[int, str], length: int, folder: str, bits: int) -> dict[int, str]:
    """Files with the merged spans to remove, sorted by the key of the row."""
    reach = length - RUN

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {s: mapped_array(folder, name, np.dtype(np.uint32)) for s, name in shared.items()}
        for batch in batches:
            for _, raw, bounds, ids, keys in _texts(batch):
                place, hashes = anchors(raw, bounds, length)
                order = np.argsort(hashes)
                place, hashes = place[order], hashes[order]
                cuts = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
                low = (hashes >> np.uint64(32 - bits)).astype(np.uint32)
                keep = np.zeros(len(hashes), bool)
                for s, again in known.items():
                    some = low[cuts[s] : cuts[s + 1]]
                    if len(some) and len(again):
                        keep[cuts[s] : cuts[s + 1]] = again[np.minimum(np.searchsorted(again, some), len(again) - 1)] == some
                place, hashes = place[keep], hashes[keep]
                if not len(place):
                    continue
                doc = np.searchsorted(bounds, place, "right") - 1
                places = np.empty(len(place), _PLACE)
                places["doc"], places["key"], places["at"] = ids[doc], keys[doc], place - bounds[doc]
                places["left"], places["right"] = np.minimum(place - bounds[doc], reach), np.minimum(bounds[doc + 1] - place, length)
                column = np.arange(-reach, length)
                inside = (column >= -places["left"].astype(int)[:, None]) & (column < places["right"][:, None])
                around = np.where(inside, raw[np.clip(place[:, None] + column, 0, len(raw) - 1)], 0).astype(np.uint8)
                later, lost = _whole(places, around, length)
                spans = _joined(_spans(places[lost], places["left"][lost].astype(int), places["right"][lost].astype(int)))
                ready = _dealt(spans["key"], bits, spans)
                yield ready.append_column("b", pa.nulls(ready.num_rows, pa.binary()))
                yield _dealt(hashes[~later], bits, places[~later], around[~later])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in runs(batches, ["shard"]):
            found = [np.frombuffer(x, _SPAN) for x in shard.filter(shard.column("b").is_null()).column("a").to_pylist()]
            rest = shard.filter(shard.column("b").is_valid())
            if len(rest):
                places = np.frombuffer(b"".join(rest.column("a").to_pylist()), _PLACE)
                around = np.frombuffer(b"".join(rest.column("b").to_pylist()), np.uint8).reshape(len(places), -1)
                found.append(repeated_strings(places, around, length))
            spans = _joined(np.concatenate(found))
            columns = [(spans["key"] >> np.uint64(64 - bits)).astype(np.int32), np.ascontiguousarray(spans["key"]).view(np.int64), spans["start"], spans["end"]]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["shard", "key", "start", "end"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in runs(batches, ["shard"]):
            spans = np.empty(len(shard), _SPAN)
            for field in _SPAN.names:
                spans[field] = shard.column(field).to_numpy().view(_SPAN[field])
            spans = _joined(spans)
            yield pa.RecordBatch.from_arrays([shard.column("shard").combine_chunks()[:1], pa.array([write_array(folder, spans)])], ["shard", "name"])

    met = _by_shard(texts.mapInArrow(surroundings, "shard int, a binary, b binary"), bits, compare, "shard int, key long, start long, end long")
    return {r["shard"]: r["name"] for r in _by_shard(met, bits, merge, "shard int, name string").collect()}


def _joined(spans: np.ndarray) -> np.ndarray:
    """Spans in order, with those that overlap or touch made one."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["key"]))]
    new = np.concatenate([[True], spans["key"][1:] != spans["key"][:-1]])
    # The furthest end so far within a row: ends are raised by a multiple of the row's number.
    step = int(spans["end"].max()) + 1
    row = np.cumsum(new)
    furthest = np.maximum.accumulate(spans["end"] + row * step)
    first = np.flatnonzero(np.concatenate([[True], (spans["start"] + row * step)[1:] > furthest[:-1]]) | new)
    out = spans[first]
    out["end"] = furthest[np.append(first[1:], len(spans)) - 1] - row[first] * step
    return out


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` without repeated strings: their own columns, with the rest of ``text`` and the ``removed`` spans.

    ``text`` becomes binary, as a cut may leave part of a character. Bytes are
    removed that are covered by a string of ``length`` bytes that also starts in
    a document of a smaller doc_id; ``removed`` lists the maximal runs as starts
    and ends in the whole text. Matches never cross documents. A null text
    counts as empty, shorter texts stay as they are, rows that repeat a doc_id
    don't take from each other, and rows without doc_id come after all others.
    A column named ``removed`` is replaced.
    """
    docs = docs.drop("removed").withColumn("text", F.col("text").cast("string")).withColumn("doc_id", F.col("doc_id").cast("long"))
    texts = docs.select("doc_id", "text")
    folder, bits = run_folder(docs.sparkSession, "repeats"), _shard_bits(docs.sparkSession)
    found = _found_spans(texts, _shared_anchors(texts, length, folder, bits), length, folder, bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = {s: mapped_array(folder, name, _SPAN) for s, name in found.items()}
        none = np.zeros(0, _SPAN)
        for batch in batches:
            for some, raw, bounds, _, keys in _texts(batch):
                kept, removed = [], []
                for a, b, key in zip(bounds, bounds[1:], keys):
                    of = spans.get(int(key >> np.uint64(64 - bits)), none)
                    own = of[np.searchsorted(of["key"], key) : np.searchsorted(of["key"], key, "right")]
                    starts, ends = own["start"].tolist(), own["end"].tolist()
                    text = raw[a:b].tobytes()
                    kept.append(b"".join(text[x:y] for x, y in zip([0, *ends], [*starts, len(text)])) if starts else text)
                    removed.append([{"start": x, "end": y} for x, y in zip(starts, ends)])
                columns = dict(zip(some.schema.names, some.columns)) | {
                    "text": pa.array(kept, pa.binary()), "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = docs.withColumn("text", F.col("text").cast("binary")).withColumn("removed", F.expr("CAST(NULL AS array<struct<start: bigint, end: bigint>>)")).schema
    return docs.mapInArrow(cut, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one has."""
    removed = F.expr("aggregate(removed, 0L, (n, x) -> n + x.end - x.start)")
    return remove_repeats(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", (F.octet_length("text") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"),
    )
