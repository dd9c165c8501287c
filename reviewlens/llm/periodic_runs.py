"""Find stretches of text that repeat the same words over and over, and collapse them.

A run is a stretch of words with period q (words q apart are equal) that is
at least four periods long. Its candidates come from internal pattern
matching. Every dyadic block of words (2, 4, 8, ... words, at multiples of its
length) asks where it occurs in the windows right before and after it. The
occurrences of a block are one interval of the suffix array, and a wavelet
tree over that array gives the next one from any place on. Occurrences that
near form an arithmetic progression, whose step is a candidate period; the
stretch is then extended to both sides as far as the period holds.

A block of m words finds every run with a period from m/2 to m: such a run
holds a whole block, and the block occurs one period before or after. So a
text of n words takes about n queries, whatever repeats in it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reviewlens.llm.frames import free_name, map_batches
from reviewlens.llm.words import Words, text_slices

MIN_PERIODS = 4
MIN_WORDS = 6


class SuffixArray:
    """The suffixes of a sequence of codes in order, by prefix doubling.

    ``order`` lists the suffixes, ``rank`` is its inverse. ``parted`` gives
    for each place in the order the smallest k such that the suffix there and
    the one before differ within their first 2**k codes.
    """

    def __init__(self, codes: np.ndarray):
        count = len(codes)
        self.order = np.argsort(codes, kind="stable")
        sorted_codes = codes[self.order]
        new = np.ones(count, dtype=bool)
        new[1:] = sorted_codes[1:] != sorted_codes[:-1]
        self.parted = np.where(new, 0, 64).astype(np.uint8)
        self.rank = np.empty(count, dtype=np.int64)
        places = np.arange(count)
        self.rank[self.order] = np.maximum.accumulate(np.where(new, places, 0))
        level, size = 0, 1
        while True:
            # Places whose suffix still equals a neighbour's as far as they were compared.
            alone = new & np.append(new[1:], True)
            places, starts = places[~alone], new[~alone]
            if not len(places):
                return
            level += 1
            suffix = self.order[places]
            after = np.where(suffix + size < count, self.rank[np.minimum(suffix + size, count - 1)] + 1, 0)
            key = self.rank[suffix] * (count + 1) + after
            by_key = np.argsort(key, kind="stable")
            key, suffix = key[by_key], suffix[by_key]
            self.order[places] = suffix
            new = np.ones(len(places), dtype=bool)
            new[1:] = key[1:] != key[:-1]
            self.parted[places[new & ~starts]] = level
            self.rank[suffix] = places[np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))]
            size *= 2

    def groups(self, level: int) -> np.ndarray:
        """Where the groups of suffixes with the same first 2**level codes begin in the order, and its length."""
        return np.append(np.flatnonzero(self.parted <= level), len(self.order))


class WaveletTree:
    """Counts and order statistics of any interval of a sequence of numbers below its length.

    One row of bits per binary digit, highest first; each row moves the
    numbers with a 0 in front. Ones are counted per 64 bits.
    """

    def __init__(self, numbers: np.ndarray):
        self.count = len(numbers)
        self.digits = []
        for digit in reversed(range(max(1, self.count.bit_length()))):
            bits = (numbers >> digit) & 1 == 1
            words = np.zeros(self.count // 64 + 1, dtype=np.uint64)
            packed = np.packbits(bits, bitorder="little")
            words.view(np.uint8)[: len(packed)] = packed
            ones = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.digits.append((digit, words, ones, self.count - int(ones[-1])))
            numbers = np.concatenate((numbers[~bits], numbers[bits]))

    @staticmethod
    def _ones(words: np.ndarray, ones: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ones before each place ``at``."""
        block, bit = at >> 6, (at & 63).astype(np.uint64)
        return ones[block] + np.bitwise_count(words[block] & ((np.uint64(1) << bit) - np.uint64(1)))

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest number from ``least`` on among places ``low`` to ``high`` (exclusive); the length if none."""
        begin, end, smaller = low, high, np.zeros(len(low), dtype=np.int64)
        for digit, words, ones, zeros in self.digits:
            ones_begin, ones_end = self._ones(words, ones, begin), self._ones(words, ones, end)
            up = (least >> digit) & 1 == 1
            smaller += np.where(up, end - begin - (ones_end - ones_begin), 0)
            begin, end = np.where(up, zeros + ones_begin, begin - ones_begin), np.where(up, zeros + ones_end, end - ones_end)
        found = np.full(len(low), self.count, dtype=np.int64)
        some = np.flatnonzero(smaller < high - low)
        begin, end, place, value = low[some], high[some], smaller[some], np.zeros(len(some), dtype=np.int64)
        for digit, words, ones, zeros in self.digits:
            ones_begin, ones_end = self._ones(words, ones, begin), self._ones(words, ones, end)
            below = end - begin - (ones_end - ones_begin)
            up = place >= below
            value += np.where(up, 1 << digit, 0)
            place = np.where(up, place - below, place)
            begin, end = np.where(up, zeros + ones_begin, begin - ones_begin), np.where(up, zeros + ones_end, end - ones_end)
        found[some] = value
        return found


def candidates(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods at which a dyadic block occurs again within its own length."""
    count = len(suffixes.order)
    tree = None
    places, periods = [], []
    level = 1
    while 1 << level <= count // 2:
        size = 1 << level
        groups = suffixes.groups(level)
        if len(groups) > count:
            break  # all blocks of this length differ, and so do longer ones
        block = np.arange(0, count - size + 1, size)
        group = np.searchsorted(groups, suffixes.rank[block], side="right") - 1
        low, high = groups[group], groups[group + 1]
        common = high - low > 1
        block, low, high = block[common], low[common], high[common]
        if len(block):
            tree = tree or WaveletTree(suffixes.order)
            after = tree.successor(low, high, block + 1)
            near = after <= np.minimum(block + size, count - 1)
            places.append(block[near])
            periods.append(after[near] - block[near])
            first = tree.successor(low, high, np.maximum(block - size, 0))
            before = first < block
            first = first[before]
            places.append(first)
            periods.append(tree.successor(low[before], high[before], first + 1) - first)
        level += 1
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = np.unique(np.stack((np.concatenate(places), np.concatenate(periods))), axis=1)
    return found[0], found[1]


def runs_of(codes: np.ndarray) -> np.ndarray:
    """``(start, length, period)`` of every run of a sequence of codes, by start and period.

    The period is the smallest one, and neither neighbour keeps it.
    """
    count = len(codes)
    if count < MIN_WORDS:
        return np.zeros((0, 3), dtype=np.int64)
    suffixes = SuffixArray(codes)
    place, period = candidates(suffixes)
    right, left = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    for level in reversed(range(count.bit_length())) if len(place) else ():
        size = 1 << level
        groups = suffixes.groups(level)

        def same(a: np.ndarray, b: np.ndarray, groups=groups) -> np.ndarray:
            ranks = (np.searchsorted(groups, suffixes.rank[x], side="right") for x in (a, b))
            return np.equal(*ranks)

        fits = np.flatnonzero(place + period + right + size <= count)
        a = place[fits] + right[fits]
        right[fits[same(a, a + period[fits])]] += size
        fits = np.flatnonzero(place - left - size >= 0)
        a = place[fits] - left[fits] - size
        left[fits[same(a, a + period[fits])]] += size
    found = np.stack((place - left, left + right + period, period), axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * period)], axis=0)[:, :3]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``periodic``, a struct of ``(runs, collapsed)``.

    ``docs`` has ``text``. ``runs`` lists the start (a word number from 0),
    length and period of every run, by start and period. ``collapsed`` joins
    the words by single blanks and keeps only the first period of each run.
    Words are separated by white space and compared exactly. Null and empty
    texts have no runs and collapse to an empty text. Each row is answered on
    its own, repeated ones included.
    """
    name = free_name(docs, "periodic")

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                words = Words(data, offsets)
                codes, distinct = words.codes()
                doc = np.repeat(np.arange(rows.num_rows), np.diff(words.first))
                # A word of another document is another code, so that no run crosses the border.
                _, codes = np.unique(doc * (len(distinct) + 1) + codes, return_inverse=True)
                runs = runs_of(codes)
                owner = doc[runs[:, 0]]
                start = runs[:, 0] - words.first[owner]
                ends = np.zeros(len(codes) + 1, dtype=np.int64)
                np.add.at(ends, runs[:, 0] + runs[:, 2], 1)
                np.add.at(ends, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(ends[:-1]) == 0
                texts = words.array().filter(pa.array(kept))
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(kept)))[words.first], pa.int32()), texts), " ")
                values = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, runs[:, 1], runs[:, 2])], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows.num_rows + 1)), pa.int32()), values)
                made = pa.StructArray.from_arrays([lists, joined], ["runs", "collapsed"])
                yield pa.RecordBatch.from_arrays([*rows.columns, made], names=[*rows.schema.names, name])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return map_batches(docs, find, f"{fields}, {name} struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
