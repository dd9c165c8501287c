"""Vectorised words and word shingles of Arrow text columns.

Words are the runs of bytes between separators. Hashing works on a whole
slice of texts at once: one running sum over the bytes gives every word's
polynomial hash, so the cost per word is a few nanoseconds and no Python
string is made. Two different words get the same 64-bit hash with a chance
of about 1 in 10**19.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text bytes handled at once, which keeps the arrays small; longer texts are hashed piece by piece.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MULTIPLIERS = np.array([(_BASE * (2 * k + 1) ** 3) % (1 << 64) | 1 for k in range(1, 65)], dtype=np.uint64)

# Blank, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
# White space and ASCII punctuation, for matching that ignores punctuation.
NON_WORD = bytes(range(0x21)) + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\x7f"


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_UP, _DOWN = _powers(_BASE, 1), _powers(_INVERSE, 1)


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Row slices of a batch with about ``size`` bytes of text each, their UTF-8 bytes and row offsets.

    Null texts count as empty.
    """
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        end = min(end, len(texts))
        yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words:
    """The words of consecutive texts: byte ``starts`` and ``ends``, and ``first``, the first word of each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE):
        blank = np.zeros(256, dtype=bool)
        blank[list(separators)] = True
        solid = ~blank[data]
        begins = np.ones(len(data) + 1, dtype=bool)
        begins[1:-1] = ~solid[:-1]
        begins[offsets] = True
        self.starts = np.flatnonzero(solid & begins[:-1])
        stops = begins[1:].copy()
        stops[:-1] |= ~solid[1:]
        self.ends = np.flatnonzero(solid & stops) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self._data = data

    def array(self) -> pa.StringArray:
        """The words themselves."""
        edges = np.zeros(len(self._data) + 1, dtype=np.int8)
        edges[self.starts] += 1
        edges[self.ends] -= 1
        letters = self._data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
        ends = np.concatenate(([0], np.cumsum(self.ends - self.starts)))
        return pa.LargeStringArray.from_buffers(len(self.starts), pa.py_buffer(ends), pa.py_buffer(letters)).cast(pa.string())

    def codes(self) -> tuple[np.ndarray, list[bytes]]:
        """A number for each word, equal only for equal words, and the distinct words by number."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.int64), []
        found = self.array().cast(pa.binary()).dictionary_encode()
        return found.indices.to_numpy().astype(np.int64), found.dictionary.to_pylist()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word with A-Z lower-cased."""
        global _UP, _DOWN
        out = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(out):
            begin = self.starts[at]
            stop = max(at + 1, int(np.searchsorted(self.ends, begin + SLICE_BYTES, side="right")))
            length = int(self.ends[stop - 1] - begin)
            if length > len(_UP):
                _UP, _DOWN = _powers(_BASE, length), _powers(_INVERSE, length)
            sums = np.zeros(length + 1, dtype=np.uint64)
            np.cumsum(_LOWER[self._data[begin : begin + length]] * _UP[:length], out=sums[1:])
            starts, ends = self.starts[at:stop] - begin, self.ends[at:stop] - begin
            out[at:stop] = (sums[ends] - sums[starts]) * _DOWN[starts]
            at = stop
        return mix(out)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words (``size`` up to 64), by first word."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total += hashes[k : len(hashes) - size + 1 + k] * _MULTIPLIERS[k]
    return mix(total)


def shingle_sets(batch: pa.RecordBatch, size: int, column: str = "text") -> Iterator[tuple[int, np.ndarray]]:
    """For each row of a batch, its number and its distinct word shingles as sorted 64-bit hashes.

    A text with fewer than ``size`` words has its whole word sequence as one
    shingle; a text without words has none.
    """
    row = 0
    for _, data, offsets in text_slices(batch, column):
        words = Words(data, offsets)
        hashes = words.hashes()
        shingles = runs(hashes, size)
        for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if end - begin >= size:
                found = np.sort(shingles[begin : end - size + 1])
                yield row, found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                yield row, runs(hashes[begin:end], end - begin) if end > begin else hashes[:0]
            row += 1
