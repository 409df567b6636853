"""Benchmark decontamination: documents that hold passages of a benchmark, copied or paraphrased.

A document holds a passage of the benchmark if the longest common subsequence of
their words is long enough; for a looser paraphrase, the passage's answer must be
there too. Windows of every document are compared with a passage word by word
only if they are near it in a latent space.

Passages are TF-IDF vectors, with document frequencies counted over the whole
corpus. A randomised singular value decomposition of each group of them, in a
task of its own, gives a latent space with a dimension for each passage. The
cosine that a window needs falls with the window's length by as much as other
words beside a match can lower it. So no match is lost, whatever words were
changed and whatever stands beside them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.shared import documents, mapped_array, run_folder, write_array
from cardflow.llm.words import parts, span_hashes, text_bytes, word_spans

#: Words of a block; windows are runs of whole blocks. Longer items are cut into passages of so many words.
BLOCK = 16
PASSAGE = 64
#: Passages of a latent space, and so its dimensions at most. With fewer dimensions it would lose part of them.
RANK = 128
#: Least weight of a word, so that words of all documents still tell passages apart.
LEAST_WEIGHT = 0.3
#: Share of a passage's words, in order, that shows a copy; and that shows a paraphrase if the answer is there.
COPY, PARAPHRASE, ANSWER = 0.75, 0.55, 0.8
_END = np.isin(np.arange(256), list(b".,;:!?\"')"))


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without a closing punctuation mark, and the number of words before each text."""
    raw, bounds = text_bytes(texts)
    starts, ends, offsets = word_spans(raw, bounds)
    return span_hashes(raw, starts, ends - (_END[raw[ends - 1]] & (ends - starts > 1))), offsets


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, by one machine-word-parallel step for each element of ``b``."""
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        hit = row & where.get(x, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def least_words(n: int) -> int:
    """How many words of a passage of ``n`` a match holds at least."""
    return int(np.argmax(np.arange(n + 1) / n >= PARAPHRASE))


@dataclass
class Passages:
    """Passages of the benchmark: item, words, and words of the answer (the item's last sentence)."""

    items: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]

    @classmethod
    def of(cls, benchmark: DataFrame) -> Passages:
        table = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id IS NOT NULL AND text IS NOT NULL").distinct().orderBy("item_id", "text").toArrow()
        out = cls([], [], [])
        for item, text in zip(table.column("item_id").to_pylist(), table.column("text").to_pylist()):
            words, _ = plain_words(pa.array([text]))
            sentences = [s for s in re.split(r"(?<=[.!?])\s+|\n", text.strip()) if len(s.split()) > 2]
            answer, _ = plain_words(pa.array([sentences[-1] if sentences else text]))
            pieces = -(-len(words) // PASSAGE)
            for piece in np.array_split(words, pieces) if pieces else []:
                out.items.append(item)
                out.words.append(piece)
                out.answers.append(answer)
        return out


def _place(vocabulary: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``words`` are in the sorted ``vocabulary``, and where."""
    place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[place] == words)
    return known, place[known]


@dataclass
class Space:
    """Passages in order of their windows' blocks, and their latent space."""

    passages: np.ndarray
    blocks: np.ndarray
    #: Places of the passages' words in the vocabulary.
    words: np.ndarray
    #: The latent vector of each of these words, and zeros for all others.
    latent: np.ndarray
    #: Unit vectors of the passages, as columns.
    targets: np.ndarray
    #: The least that a match reaches along each of them.
    needed: np.ndarray

    @classmethod
    def of(cls, some: np.ndarray, blocks: np.ndarray, places: list[np.ndarray], weights: np.ndarray, basis: np.ndarray) -> Space:
        """``some`` passages, each given by the ``places`` of all its words. ``basis`` has a row for each distinct one of these."""
        words = np.unique(np.concatenate(places))
        latent = np.vstack([basis * weights[words, None], np.zeros((1, basis.shape[1]))])
        targets = np.stack([latent[np.searchsorted(words, np.unique(p))].sum(axis=0) for p in places], axis=1)
        lengths = np.linalg.norm(targets, axis=0)
        # A match may hold the passage's lightest words only.
        needed = [np.sort(weights[p] ** 2)[: least_words(len(p))].sum() for p in places]
        return cls(some, blocks, words, latent.astype(np.float32), (targets / lengths).astype(np.float32), (needed / lengths).astype(np.float32))

    def candidates(self, grid: np.ndarray, vocabulary_size: int) -> Iterator[tuple[int, int, int, float]]:
        """(first block, blocks, passage, cosine) of the windows near a passage. ``grid`` has the words' places by block, or ``vocabulary_size``."""
        row = np.full(vocabulary_size + 1, len(self.words), np.int32)
        row[self.words] = np.arange(len(self.words))
        most = int(self.blocks[-1])
        for i in range(0, len(grid), 4096):
            here = row[grid[i : i + 4096 + most - 1]]
            held = np.zeros((len(here), self.latent.shape[1]), np.float32)
            for k in range(BLOCK):
                held += self.latent[here[:, k]]
            window = held.copy()
            for size in range(1, most + 1):
                if size > 1:
                    window[: 1 - size] += held[size - 1 :]
                a, b = np.searchsorted(self.blocks, [size, size + 1])
                if b > a:
                    lengths = np.maximum(np.linalg.norm(window[:4096], axis=1), 1e-9)[:, None]
                    cosines = window[:4096] @ self.targets[:, a:b] / lengths
                    # Sums are rounded.
                    near = np.argwhere(cosines >= self.needed[a:b] / lengths * 0.999 - 1e-5)
                    for (w, t), cosine in zip(near.tolist(), cosines[near[:, 0], near[:, 1]].tolist()):
                        yield i + w, size, int(self.passages[a + t]), cosine


def inverse_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """log((documents + 1) / (documents with the word + 1)) of each word of the vocabulary, over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            for a, b in parts(batch.column("text")):
                words, offsets = plain_words(batch.column("text").slice(a, b - a))
                known, place = _place(vocabulary, words)
                doc = np.searchsorted(offsets, known, "right") - 1
                seen = np.zeros((b - a) * len(vocabulary), bool) if (b - a) * len(vocabulary) < 1 << 27 else None
                if seen is None:
                    place = np.unique(doc * len(vocabulary) + place) % len(vocabulary)
                else:
                    seen[doc * len(vocabulary) + place] = True
                    place = np.flatnonzero(seen) % len(vocabulary)
                total += np.bincount(place, minlength=len(vocabulary))
                rows += b - a
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(total[some], rows))], ["word", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    n = dict(zip(counts.column("word").to_pylist(), counts.column("n").to_pylist()))
    found = np.zeros(len(vocabulary))
    for word, times in n.items():
        if word >= 0:
            found[word] = times
    return np.log((n.get(-1, 0) + 1) / (found + 1)) + LEAST_WEIGHT


def latent_basis(places: list[np.ndarray], weights: np.ndarray, rank: int = RANK, rounds: int = 3) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF matrix of passages, by randomised subspace iteration.

    There is a row for each distinct word of the passages, in order of the words' ``places``.
    """
    words = np.unique(np.concatenate(places))
    matrix = np.zeros((len(places), len(words)))
    for row, p in zip(matrix, places):
        row[np.searchsorted(words, p)] = weights[p]
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    basis = np.random.default_rng(11).standard_normal((len(words), min(rank, *matrix.shape)))
    for _ in range(rounds):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    return basis


def latent_spaces(spark: SparkSession, groups: list[list[np.ndarray]], weights: np.ndarray) -> Callable[[int], np.ndarray]:
    """Decompose each group of passages in a task of its own; what is returned reads the basis of a group."""
    folder = run_folder(spark, "latent-spaces")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("id").to_pylist()
            names = [write_array(folder, latent_basis(groups[g], weights)) for g in numbers]
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(names, pa.string())], ["id", "name"])

    names = dict(map(tuple, spark.range(0, len(groups), 1, len(groups)).mapInArrow(fit, "id long, name string").collect()))

    def basis(group: int) -> np.ndarray:
        return mapped_array(folder, names[group], np.dtype(float)).reshape(len(np.unique(np.concatenate(groups[group]))), -1)

    return basis


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, overlap) of every document of ``docs`` (doc_id, text) that holds a passage of ``benchmark`` (item_id, text).

    ``overlap`` is the share of the passage's words found in order. Null and
    empty texts hold nothing, and an empty benchmark is held by nothing. Rows
    that repeat a doc_id give one row for each item; rows without doc_id are
    searched as well. Other columns are ignored.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, cosine double, overlap double"
    passages = Passages.of(benchmark)
    if not passages.items:
        return spark.createDataFrame([], schema)
    vocabulary = np.unique(np.concatenate(passages.words))
    weights = inverse_frequencies(docs, vocabulary)
    places = [np.searchsorted(vocabulary, w) for w in passages.words]
    # Windows that hold a passage wherever it begins.
    blocks = np.array([-(-(len(w) + BLOCK - 1) // BLOCK) for w in passages.words])
    order = np.argsort(blocks, kind="stable")
    groups = [order[i : i + RANK] for i in range(0, len(order), RANK)]
    basis = latent_spaces(spark, [[places[p] for p in some] for some in groups], weights)
    items = np.array(passages.items)
    times = [Counter(w.tolist()) for w in passages.words]
    least = [least_words(len(w)) for w in passages.words]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spaces = [Space.of(some, blocks[some], [places[p] for p in some], weights, basis(g)) for g, some in enumerate(groups)]
        for batch in batches:
            for a, b in parts(batch.column("text"), 1 << 21):
                words, offsets = plain_words(batch.column("text").slice(a, b - a))
                known, place = _place(vocabulary, words)
                if not len(known):
                    continue
                # Blocks are numbered on through all texts; each text begins a new one.
                first = np.concatenate([[0], np.cumsum(-(-np.diff(offsets) // BLOCK))])
                doc = np.searchsorted(offsets, known, "right") - 1
                grid = np.full(first[-1] * BLOCK, len(vocabulary), np.int32)
                grid[first[doc] * BLOCK + known - offsets[doc]] = place
                found: dict[tuple, tuple] = {}
                for space in spaces:
                    for block, size, p, cosine in space.candidates(grid.reshape(-1, BLOCK), len(vocabulary)):
                        d = int(np.searchsorted(first, block, "right")) - 1
                        begin = offsets[d] + (block - first[d]) * BLOCK
                        window = words[begin : min(begin + size * BLOCK, offsets[d + 1])]
                        here = window.tolist()
                        # No subsequence is longer than the passage's words that are here at all.
                        if sum(map(times[p].__getitem__, times[p].keys() & here)) < least[p]:
                            continue
                        overlap = common_subsequence(passages.words[p].tolist(), here) / len(passages.words[p])
                        answer = passages.answers[p]
                        if overlap >= COPY or overlap >= PARAPHRASE and common_subsequence(answer.tolist(), here) >= ANSWER * len(answer):
                            key = (a + d, int(items[p]))
                            found[key] = max(found.get(key, (0.0, 0.0)), (overlap, cosine))
                if found:
                    ids = batch.column("doc_id").take(pa.array([d for d, _ in found]))
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array([i for _, i in found]), pa.array([c for _, c in found.values()]), pa.array([o for o, _ in found.values()])],
                        ["doc_id", "item_id", "cosine", "overlap"],
                    )

    matches = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, schema)
    return matches.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("overlap").alias("overlap"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items."""
    return find_contamination(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
