"""Vectorised word and shingle hashing over Arrow string columns.

Words are maximal runs of bytes that are not separators. Every word gets a
64-bit hash computed for a whole column at once with numpy, so tasks never
loop over words in Python. Hashes depend only on the word's bytes: they are the
same in every task, process and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes that end a word when words are split on white space (0x20, 0x09-0x0D).
SPACE_BYTES = bytes([0x20, *range(0x09, 0x0E)])
# Bytes that end a word when only letters, digits and non-ASCII text count
# (everything in ASCII but 0-9 and a-z, after folding A-Z).
PUNCTUATION_BYTES = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_MASK = (1 << 64) - 1
_PIECE = 1 << 20
_SLICE = 8 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Splits and hashes the words of Arrow string arrays.

    ``separators`` are the bytes that end a word; ``fold_case`` lower-cases
    A-Z first. Null texts have no words.
    """

    def __init__(self, separators: bytes = SPACE_BYTES, fold_case: bool = True):
        codes = mix(np.arange(1, 257, dtype=np.uint64))
        if fold_case:
            codes[0x41:0x5B] = codes[0x61:0x7B]
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        codes[~self.inside] = 0
        self._codes = codes
        self._up = self._down = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._up) < n:
            size = max(n, _PIECE)
            self._up = _powers(_BASE, size)
            self._down = _powers(pow(_BASE, -1, 1 << 64), size)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and for each text the place of its first word (one more at the end)."""
        hashes, first, _, _ = self.spans(texts)
        return hashes, first

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """As ``words``, with each word's first byte and the bytes of the whole array."""
        data, edges = text_bytes(texts)
        inside = self.inside[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = edges[:-1][edges[:-1] < edges[1:]]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        first = np.searchsorted(starts, edges)
        hashes = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            to = max(at + 1, int(np.searchsorted(starts, starts[at] + _PIECE)))
            low = int(starts[at])
            high = int(starts[to]) if to < len(starts) else len(data)
            self._grow(high - low)
            coded = self._codes[data[low:high]]
            coded *= self._up[: high - low]
            offsets = starts[at:to] - low
            hashes[at:to] = np.add.reduceat(coded, offsets) * self._down[offsets]
            at = to
        return mix(hashes), first, starts, data


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and each text's offset in them (one more at the end)."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    edges = np.frombuffer(offsets, wide)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[edges[0]: edges[-1]], edges - edges[0]


def _cuts(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    _, edges = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(edges, edges[at] + size, "right")) - 1)
        yield at, to - at
        at = to


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = _SLICE) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold about ``size`` bytes (one text at least)."""
    for batch in batches:
        for at, length in _cuts(batch.column(column), size):
            yield batch.slice(at, length)


def text_slices(arrays: Iterator[pa.Array], size: int = 2 << 20) -> Iterator[pa.Array]:
    """Cut arrays of texts so that each holds about ``size`` bytes (one text at least); empty arrays stay."""
    for texts in arrays:
        if not len(texts):
            yield texts
        for at, length in _cuts(texts, size):
            yield texts.slice(at, length)


def window_places(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every run of ``size`` words inside one text, and each text's first run.

    Texts with fewer words have no run.
    """
    counts = np.maximum(np.diff(first) - size + 1, 0)
    edges = np.concatenate([[0], np.cumsum(counts)])
    return np.arange(edges[-1]) + np.repeat(first[:-1] - edges[:-1], counts), edges


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``window_places``, and each text's first run."""
    at, edges = window_places(first, size)
    joined = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size if len(joined) else 0):
        joined = joined * _STEP + hashes[k: len(hashes) - size + 1 + k]
    return mix(joined[at]), edges


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``windows``, but a text with 1 to ``size - 1`` words has one run: all its words."""
    runs, edges = windows(hashes, first, size)
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if not len(short):
        return runs, edges
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        more = counts[short] > k
        whole[more] = whole[more] * _STEP + hashes[first[short[more]] + k]
    whole = mix(whole ^ counts[short].astype(np.uint64))
    return np.insert(runs, edges[short], whole), edges + np.concatenate([[0], np.cumsum((counts > 0) & (counts < size))])


def gathered(flat: np.ndarray, edges: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``used`` of ``flat``, one after the other, and where each begins (one more at the end)."""
    sizes = edges[used + 1] - edges[used]
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return flat[np.arange(ends[-1]) + np.repeat(edges[used] - ends[:-1], sizes)], ends
