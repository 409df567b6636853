"""Words of whole texts as 64-bit hashes, computed for an Arrow batch at a time.

A word is a run of bytes other than space and ``\\t`` to ``\\r``, with A-Z in
lower case. Hashes are polynomials over the bytes, so that one running sum
gives those of all words; nothing is done in Python for each word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEED = np.random.default_rng(20240607)
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 20


def _byte_values() -> np.ndarray:
    values = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUE = _byte_values()
_INSIDE = np.ones(256, bool)
_INSIDE[[0x20, *range(0x09, 0x0E)]] = False


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWER = powers(_BASE, _SEGMENT + 1)
_INVERSE = powers(pow(_BASE, -1, 1 << 64), _SEGMENT + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more for the end). Null: empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def word_spans(raw: np.ndarray, bounds: np.ndarray, inside: np.ndarray = _INSIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the number of words before each text. ``inside`` says which bytes make words."""
    inside = inside[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[bounds] = True
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1] | cut[1:-1]
    end[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words before each text (one more for the end)."""
    raw, bounds = text_bytes(texts)
    starts, ends, offsets = word_spans(raw, bounds)
    return span_hashes(raw, starts, ends), offsets


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span, with A-Z in lower case. Spans are in order and apart."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + _SEGMENT, "right")))
        n = int(ends[j - 1] - first)
        power, inverse = (_POWER, _INVERSE) if n <= _SEGMENT else (powers(_BASE, n), _INVERSE)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUE[raw[first : first + n]] * power[:n], out=sums[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[b] - sums[a]) * inverse[a]
        i = j
    return mix(out)


_PLACE = powers(0xD6E8FEB86659FD93, 64)


def shingles(words: np.ndarray, offsets: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words in each text, and the number of runs before each text.

    A text of fewer words gives its whole sequence as one; one without words gives none.
    """
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    size = len(words)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out += padded[k : k + size] * _PLACE[k]
    lengths = np.diff(offsets)
    keep = np.ones(size, bool)
    for k in range(1, n):
        ends = offsets[1:][lengths >= k]
        keep[ends - k] = False
    for a, m in zip(offsets[:-1][(lengths > 0) & (lengths < n)], lengths[(lengths > 0) & (lengths < n)]):
        keep[a] = True
        out[a] = (words[a : a + m] * _PLACE[:m]).sum(dtype=np.uint64) ^ _PLACE[n + m]
    return mix(out[keep]), np.concatenate([[0], np.cumsum(np.where(lengths >= n, lengths - n + 1, lengths > 0))])


def release_memory() -> None:
    """Give memory that this process no longer uses back to the system.

    Python workers live on between batches and stages, so what one stage held
    would otherwise count beside what the next one needs.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def parts(texts: pa.Array, most: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Row ranges that cut a batch into parts of about ``most`` bytes of text, or one row."""
    release_memory()
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    a = 0
    while a < len(sizes):
        b = max(a + 1, int(np.searchsorted(sizes, (sizes[a - 1] if a else 0) + most, "right")))
        yield a, b
        a = b
    release_memory()
