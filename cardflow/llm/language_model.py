"""An interpolated modified Kneser-Ney n-gram model, counted in Spark and scored from memory-mapped files.

A first pass counts the words and numbers them, frequent ones first. Tasks then
count runs of ``order`` words of whole texts and merge them by shard. Each
shorter run is counted by the distinct words before it, from the runs one word
longer. The model is a folder of shards: sorted keys of runs with their counts,
and with what the formula needs of the words that follow them. Workers map these
files and look up sorted batches of keys. A shard is named by the task that
wrote it, and only names that successful tasks return belong to the model.

Nearly every run of a text is a new one, so room is what counts: runs travel as
numbers of words, sorted, and are stored in about six bytes each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.shared import documents, fold, mapped_array, run_folder, runs, write_array
from cardflow.llm.words import mix, parts, word_hashes

#: Words of the longest runs.
ORDER = 3
#: Stands for the end of a text.
END = np.uint64(0x14057B7EF767814F)
#: Numbers of words that training has not seen, and of the places before a text. Others follow.
UNSEEN, BEGIN, FIRST = 0, 1, 2
_WORDS = np.dtype([("hash", "<u8"), ("id", "<u4"), ("count", "<u8")])
#: Of a run shorter than the longest: the distinct words before it, the count of runs it begins, and how many of these have a count of one, two and more.
_BEFORE, _NEXT, _ONCE, _TWICE, _MORE = range(5)
_WORDS_AT_ONCE = 2_000_000
_KINDS = [np.dtype(k) for k in ("<u1", "<u2", "<u4", "<u8")]
#: The code of numbers that are not among the usual ones of their shard.
_RARE = 255


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with an end after each text; and where each text starts."""
    words, offsets = word_hashes(texts)
    return np.insert(words, offsets[1:], END), offsets[:-1] + np.arange(len(offsets) - 1)


def in_order(ids: np.ndarray, starts: np.ndarray, order: int) -> list[np.ndarray]:
    """The ``order - 1`` tokens before each token, the earliest first, and the token."""
    columns = [ids]
    for _ in range(order - 1):
        before = np.roll(columns[0], 1)
        before[starts] = BEGIN
        columns.insert(0, before)
    return columns


def _hash(columns: list[np.ndarray]) -> np.ndarray:
    out = mix(columns[0])
    for words in columns[1:]:
        out = mix(out * np.uint64(0xD1342543DE82EF95) + words)
    return out


def run_keys(columns: list[np.ndarray], bits: int) -> np.ndarray:
    """Keys of runs of words, with the shard in the leading ``bits``.

    Runs with the same inner words meet in an eighth of the shards, so that most
    shorter runs are counted in one place and no frequent word fills a shard.
    """
    keys = _hash(columns)
    if len(columns) == 1:
        return keys
    shard = _hash(columns[1:-1] or columns[:1]) >> np.uint64(64 - bits)
    if bits > 3:
        shard ^= mix(columns[-1]) >> np.uint64(67 - bits)
    return shard << np.uint64(64 - bits) | keys >> np.uint64(bits)


def _cuts(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each value of the leading ``bits`` starts among sorted keys."""
    return np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).tolist() + [len(keys)]


def _distinct(keys: np.ndarray, columns: list[np.ndarray], sums: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The distinct keys in order, their words, and the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    some = order[first]
    return keys[first], [c[some] for c in columns], [np.add.reduceat(x[order], first, dtype=np.int64) for x in sums]


def _kind(values: np.ndarray) -> int:
    """The place in ``_KINDS`` of the smallest kind that holds all ``values``."""
    return next(i for i, k in enumerate(_KINDS) if int(values.max(initial=0)) <= np.iinfo(k).max)


def _packed(values: np.ndarray) -> bytes:
    """Numbers of 0 and more in as few bytes each as the largest needs. First bytes, second bytes and so on are compressed apart."""
    kind = _kind(values)
    out = [bytes([kind]), len(values).to_bytes(8, "little")]
    for same in np.ascontiguousarray(values.astype(_KINDS[kind]).view(np.uint8).reshape(len(values), -1).T):
        data = pa.compress(same, "zstd", asbytes=True)
        out += [len(data).to_bytes(8, "little"), data]
    return b"".join(out)


def _unpacked(data: bytes) -> np.ndarray:
    kind, n, at = _KINDS[data[0]], int.from_bytes(data[1:9], "little"), 9
    out = np.empty((n, kind.itemsize), np.uint8)
    for k in range(kind.itemsize):
        end = at + 8 + int.from_bytes(data[at : at + 8], "little")
        out[:, k] = np.frombuffer(pa.decompress(data[at + 8 : end], n, "zstd"), np.uint8)
        at = end
    return out.view(kind)[:, 0]


_DEALT = "level int, shard int, data array<binary>, name string"


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int32(), pa.list_(pa.binary()), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["level", "shard", "data", "name"])


def _dealt(columns: list[np.ndarray], sums: list[np.ndarray], bits: int) -> pa.RecordBatch:
    """Distinct runs by shard: the words of each run, and its sums."""
    keys, columns, sums = _distinct(run_keys(columns, bits), columns, sums)
    cuts = _cuts(keys, bits)
    rows = []
    for shard in np.flatnonzero(np.diff(cuts)).tolist():
        some = slice(cuts[shard], cuts[shard + 1])
        # Equal words side by side take little room.
        order = np.argsort(columns[len(columns) // 2][some] << np.uint64(32) | columns[0][some])
        rows.append((len(columns), shard, [_packed(x[some][order]) for x in (*columns, *sums)], None))
    return _rows(rows)


def _joined(rows: list[list[bytes]]) -> list[np.ndarray]:
    """The columns of all rows of a shard."""
    return [np.concatenate([_unpacked(x) for x in same]) for same in zip(*rows)]


def _stored(keys: np.ndarray, sums: list[np.ndarray], bits: int) -> np.ndarray:
    """The bytes of a shard's file.

    Keys lie in buckets by the bits after the shard's, about eight in each, and
    only the next 32 bits are kept: an unknown run is taken for a known one with
    a chance of about 2 ** -29. Usual numbers have a code of one byte.
    """
    keys = keys << np.uint64(bits)
    deep = max(1, (len(keys) // 8).bit_length())
    kinds = sums[0].astype(np.uint64) if len(sums) == 1 else _hash([x.astype(np.uint64) for x in sums])
    _, first, which, times = np.unique(kinds, return_index=True, return_inverse=True, return_counts=True)
    usual = np.argsort(-times, kind="stable")[:_RARE]
    codes = np.full(len(first), _RARE, np.uint8)
    codes[usual] = np.arange(len(usual))
    codes = codes[which]
    rare = np.flatnonzero(codes == _RARE)
    numbers = np.stack(sums, 1)
    parts = [
        np.array(_cuts(keys, deep), np.uint32), (keys >> np.uint64(32 - deep)).astype(np.uint32), codes,
        numbers[first[usual]], rare.astype(np.uint32), numbers[rare].astype(_KINDS[_kind(numbers[rare])]),
    ]
    head = np.array([len(sums), deep, *(x for p in parts for x in (p.size, p.itemsize))], np.int64)
    return np.concatenate([np.pad(p.reshape(-1).view(np.uint8), (0, -p.nbytes % 8)) for p in (head, *parts)])


class _Shard:
    """A stored shard, read where it lies."""

    def __init__(self, data: np.ndarray, bits: int):
        width, self.deep, *sizes = data[: 14 * 8].view(np.int64).tolist()
        at, parts = 14 * 8, []
        for n, size in zip(sizes[::2], sizes[1::2]):
            parts.append(np.asarray(data[at : at + n * size]).view(f"<u{size}"))
            at += n * size + -n * size % 8
        self.starts, self.rest, self.codes, usual, self.rare, rare = parts
        self.bits, self.most = bits, int(np.diff(self.starts).max())
        self.usual = np.zeros((_RARE + 1, width), np.int64)
        self.usual[: len(usual) // width] = usual.reshape(-1, width)
        self.numbers = rare.reshape(-1, width)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of each key, or zeros."""
        keys = keys << np.uint64(self.bits)
        bucket = (keys >> np.uint64(64 - self.deep)).astype(np.int64)
        rest = (keys >> np.uint64(32 - self.deep)).astype(np.uint32)
        place, end = self.starts[bucket].astype(np.int64), self.starts[bucket + 1]
        for step in (1 << k for k in reversed(range(self.most.bit_length()))):
            smaller = (place + step <= end) & (self.rest[np.minimum(place + step, len(self.rest)) - 1] < rest)
            place += step * smaller
        at = np.minimum(place, len(self.rest) - 1)
        codes = self.codes[at]
        out = self.usual[codes]
        rare = np.flatnonzero(codes == _RARE)
        out[rare] = self.numbers[np.searchsorted(self.rare, at[rare])]
        out[(place >= end) | (self.rest[at] != rest)] = 0
        return out


@dataclass
class Words:
    """The words of the training texts: a folder, and its files by leading bits of the hash."""

    folder: str
    bits: int
    shards: dict[int, str]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The record of each word, of zeros if there is none."""
        if "files" not in self.__dict__:
            self.files = {s: mapped_array(self.folder, name, _WORDS) for s, name in self.shards.items()}
        hashes, back = np.unique(hashes, return_inverse=True)
        out = np.zeros(len(hashes), _WORDS)
        cuts = _cuts(hashes, self.bits)
        for shard, records in self.files.items():
            some = hashes[cuts[shard] : cuts[shard + 1]]
            found = records[np.minimum(np.searchsorted(records["hash"], some), len(records) - 1)]
            out[cuts[shard] : cuts[shard + 1]] = np.where(found["hash"] == some, found, np.zeros(1, _WORDS))
        return out[back]


@dataclass
class KneserNey:
    """The folder and the shards by length of the runs and leading bits of the hash, and the model's totals."""

    folder: str
    bits: int
    shards: list[dict[int, str]]
    words: Words
    tokens: int
    distinct: int
    kinds: int
    #: By length of the runs, from one word.
    discounts: list[np.ndarray]
    word_rest: float

    def _each(self, columns: list[np.ndarray]) -> np.ndarray:
        """The numbers of each run, a row each, of zeros if there is none."""
        if "files" not in self.__dict__:
            self.files = [{s: _Shard(mapped_array(self.folder, name, np.dtype("u1")), self.bits) for s, name in shards.items()} for shards in self.shards]
        keys, back = np.unique(run_keys(columns, self.bits), return_inverse=True)
        out = np.zeros((len(keys), 1 if len(columns) == len(self.shards) else 5), np.int64)
        cuts = _cuts(keys, self.bits)
        for shard, file in self.files[len(columns) - 1].items():
            some = slice(cuts[shard], cuts[shard + 1])
            if some.start < some.stop:
                out[some] = file.find(keys[some])
        return out[back]

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Tokens, known tokens and the log10 probability of each text, and that under smoothed word counts alone."""
        order = len(self.shards)
        out: dict[str, list[np.ndarray]] = {"n_tokens": [], "n_known": [], "base_score": [], "score": []}
        for a, b in parts(texts, 1 << 22):
            hashes, starts = tokens(texts.slice(a, b - a))
            words = self.words.find(hashes)
            count = words["count"].astype(np.int64)
            columns = in_order(words["id"].astype(np.uint64), starts, order)
            for length in range(1, order + 1):
                # What comes before a text is looked up as well.
                found = self._each([np.append(c, np.uint64(BEGIN)) for c in columns[-length:]])
                d = self.discounts[length - 1]
                n = found[:-1, _BEFORE]
                high = np.maximum(n - d[np.minimum(n, 3)], 0)
                if length == 1:
                    score = (high + self.word_rest / (self.distinct + 1)) / self.kinds if self.kinds else np.ones(len(n))
                else:
                    total = np.maximum(context[:, _NEXT], 1)
                    rest = d[1] * context[:, _ONCE] + d[2] * context[:, _TWICE] + d[3] * context[:, _MORE]
                    score = high / total + np.where(context[:, _NEXT] > 0, rest / total, 1.0) * score
                if length < order:
                    context = np.roll(found[:-1], 1, 0)
                    context[starts] = found[-1]
            base = (count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))
            for name, values in (
                ("n_tokens", np.ones(len(count), np.int64)), ("n_known", (count > 0).astype(np.int64)),
                ("base_score", np.log10(base)), ("score", np.log10(score)),
            ):
                out[name].append(np.add.reduceat(values, starts))
        return {k: np.concatenate(v) if v else np.zeros(0) for k, v in out.items()}


def discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts of counts 0, 1, 2 and more, from how many things occur 1, 2, 3 and 4 times."""
    n1, n2, n3, n4 = np.maximum(n, 1).astype(float)
    y = n1 / (n1 + 2 * n2)
    d = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(d, [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.8])


def _times(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _counted(docs: DataFrame, count: Callable[[list[tuple[np.ndarray, np.ndarray]]], pa.RecordBatch]) -> DataFrame:
    """What ``count`` makes of the tokens and starts of texts, many texts at once."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for a, b in parts(batch.column("text")):
                held.append(tokens(batch.column("text").slice(a, b - a)))
                if sum(len(words) for words, _ in held) > _WORDS_AT_ONCE:
                    yield count(held)
                    held = []
        if held:
            yield count(held)

    return docs.select(F.col("text").cast("string")).mapInArrow(counted, _DEALT)


def _number_words(docs: DataFrame, folder: str, bits: int) -> tuple[Words, int, int]:
    """The words of ``docs`` with their counts and numbers, the count of all tokens and that of distinct ones."""

    def count(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, times = np.unique(np.concatenate([words for words, _ in held]), return_counts=True)
        cuts = _cuts(hashes, bits)
        return _rows([(0, s, [_packed(x[cuts[s] : cuts[s + 1]]) for x in (hashes, times)], None) for s in np.flatnonzero(np.diff(cuts)).tolist()])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["shard"]):
            shard = rows.column("shard")[0].as_py()
            hashes, times = _joined(rows.column("data").to_pylist())
            hashes, _, (times,) = _distinct(hashes, [], [times])
            records = np.empty(len(hashes), _WORDS)
            records["hash"], records["count"] = hashes, times
            # Small numbers for frequent words take less room in runs.
            records["id"][np.argsort(-times, kind="stable")] = (np.arange(len(times)) << bits) + shard + FIRST
            yield _rows([(0, shard, [np.array([times.sum(), len(times)]).tobytes()], write_array(folder, records))])

    found = _counted(docs, count).repartition(1 << bits, "shard").sortWithinPartitions("shard").mapInArrow(number, _DEALT).collect()
    total, distinct = sum((np.frombuffer(r["data"][0], np.int64) for r in found), np.zeros(2, np.int64)).tolist()
    return Words(folder, bits, {r["shard"]: r["name"] for r in found}), total, distinct


def train(docs: DataFrame, order: int = ORDER) -> KneserNey:
    """Count all runs of up to ``order`` words, two at least, of ``docs`` (text). Null and empty texts are an end alone.

    ``docs`` is read twice and must give the same rows both times.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark = docs.sparkSession
    folder = run_folder(spark, "language-model")
    bits = max(1, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    known, total, distinct = _number_words(docs, folder, bits)
    # A task holds one shard at a time, so there are more of them for more text.
    bits = max(bits, (total // _WORDS_AT_ONCE).bit_length())

    def count(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        each = [in_order(known.find(words)["id"].astype(np.uint64), starts, order) for words, starts in held]
        columns = [np.concatenate(c) for c in zip(*each)]
        return _dealt(columns, [np.ones(len(columns[0]), np.uint8)], bits)

    def merge(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in runs(batches, ["shard"]):
                shard = rows.column("shard")[0].as_py()
                if shard < 0:
                    yield rows.combine_chunks().to_batches()[0]
                    continue
                joined = _joined(rows.column("data").to_pylist())
                columns = [c.astype(np.uint64) for c in joined[:length]]
                keys, columns, sums = _distinct(run_keys(columns, bits), columns, joined[length:])
                n = sums[0]
                totals = np.array([n.sum(), *_times(n), (n > 2).sum()])
                yield _rows([(length, -1 - shard, [totals.tobytes()], write_array(folder, _stored(keys, sums, bits)))])
                # A run that only stands before texts has no count of its own.
                some = np.flatnonzero(n)
                if length > 1 and len(some):
                    columns, n = [c[some] for c in columns], n[some]
                    none = np.zeros(len(n), np.uint8)
                    yield _dealt(columns[1:], [none + 1, none, none, none, none], bits)
                    yield _dealt(columns[:-1], [none, n, n == 1, n == 2, n > 2], bits)

        return merged

    rows = _counted(docs, count)
    for length in range(order, 0, -1):
        rows = rows.repartition(1 << bits, "shard").sortWithinPartitions("shard").mapInArrow(merge(length), _DEALT)
    # A few numbers and a name for each shard come back.
    shards: list[dict[int, str]] = [{} for _ in range(order)]
    totals = np.zeros((order, 6), np.int64)
    for r in rows.collect():
        shards[r["level"] - 1][-1 - r["shard"]] = r["name"]
        totals[r["level"] - 1] += np.frombuffer(r["data"][0], np.int64)
    found = [discounts(t[1:5]) for t in totals]
    kinds, once, twice, _, _, more = totals[0].tolist()
    rest = float(found[0][1] * once + found[0][2] * twice + found[0][3] * more)
    return KneserNey(folder, bits, shards, known, total, distinct, kinds, found, rest)


def log_probabilities(docs: DataFrame, model: KneserNey) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every row of ``docs`` (doc_id, text).

    Texts are scored whole; a null or empty one is an end alone. Rows may
    repeat a doc_id or have none. Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model of four fifths of them."""
    docs = documents(spark, folder)
    model = train(docs.where(fold() != 1))
    return log_probabilities(docs, model).select(
        "doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
