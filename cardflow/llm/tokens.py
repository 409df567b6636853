"""Token ids of whole texts, for an Arrow batch at a time."""

from __future__ import annotations

import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa

from cardflow.llm.words import span_hashes, text_bytes, word_spans

_CACHED_WORDS = 2_000_000
_ALNUM = np.isin(np.arange(256), list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes with a ``tokenizers`` file that ignores case and whose tokens never span white space.

    Words have ids of their own then, so each distinct word is encoded once and
    its ids are copied to wherever it stands. The ids of a text equal those of
    ``Tokenizer.encode(text, add_special_tokens=False)``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes of the words so far, and where the ids of each are in ``flat``.
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids (unsigned 32-bit) in a row, and the number of ids before each text (one more for the end)."""
        raw, bounds = text_bytes(texts)
        starts, ends, _ = word_spans(raw, bounds)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        # A comma or full stop after a letter or digit is a token of its own; apart from it, more words are alike.
        last = raw[ends - 1]
        stop = ((last == ord(",")) | (last == ord("."))) & (ends - starts > 1) & _ALNUM[raw[ends - 2]]
        starts, ends = np.sort(np.concatenate([starts, ends[stop] - 1])), np.sort(np.concatenate([ends - stop, ends[stop]]))
        hashes = span_hashes(raw, starts, ends)
        # Special tokens are the only words in which case counts.
        special = np.flatnonzero((raw[:-1] == ord("<")) & (raw[1:] == ord("|")))
        for w in np.unique(np.searchsorted(starts, special, "right") - 1):
            hashes[w] ^= np.uint64(zlib.crc32(raw[starts[w] : ends[w]]) + 1)
        distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        place = self._places(distinct, first, raw, starts, ends)[word]
        per_word = self.lengths[place]
        after = np.cumsum(per_word)
        source = np.repeat(self.starts[place] - (after - per_word), per_word) + np.arange(after[-1])
        return self.flat[source], np.concatenate([[0], after])[np.searchsorted(starts, bounds)]

    def _places(self, hashes: np.ndarray, first: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the sorted ``hashes`` are among the known ones, after new words are encoded."""
        if len(self.hashes) > _CACHED_WORDS:
            self._forget()
        place = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != hashes[inside]
        ids = []
        some = first[new]
        for i in range(0, len(some), 4096):
            words = [raw[starts[w] : ends[w]].tobytes().decode() for w in some[i : i + 4096]]
            ids += [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        if ids:
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            at = place[new]
            self.hashes = np.insert(self.hashes, at, hashes[new])
            self.starts = np.insert(self.starts, at, len(self.flat) + np.cumsum(lengths) - lengths)
            self.lengths = np.insert(self.lengths, at, lengths)
            self.flat = np.concatenate([self.flat, *ids])
        return np.searchsorted(self.hashes, hashes)


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each file and worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)
