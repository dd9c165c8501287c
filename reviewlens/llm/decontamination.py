"""Find benchmark items inside training documents, edited copies included.

Runs of three words of the benchmark are seeds, common ones too, so that it
doesn't matter how often an item leaked or which part of it. One pass over
the corpus looks them up in every text. Around each hit, the item's words that
occur there are counted first; where they are too few for the wanted score,
no alignment can reach it. The other places are aligned with the item
(Smith-Waterman), which tolerates changed, missing and added words; hits that
one alignment could join across added text are aligned together.

Texts never leave the task that reads them. The benchmark is shipped to the
tasks in blocks of bounded size; a larger benchmark takes more passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.frames import map_batches
from reviewlens.llm.words import NON_WORD, Words, runs, text_slices

SEED_WORDS = 3
# Alignment score, as a share of a verbatim copy's, from which a document counts as contaminated.
MIN_SCORE = 0.5
# Benchmark words that are shipped to the tasks at once.
BLOCK_WORDS = 2_000_000
# Places in a slice of texts that are looked at together; more are taken item by item.
MAX_PLACES = 1_000_000
MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass
class ItemIndex:
    """The words of a block of items and where each seed occurs in them."""

    ids: list
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray  # sorted distinct seeds
    begin: np.ndarray  # of each seed's entries in item and offset
    item: np.ndarray
    offset: np.ndarray

    @classmethod
    def build(cls, ids: list, texts: list[str | None]) -> ItemIndex:
        table = pa.RecordBatch.from_pydict({"text": pa.array(texts, type=pa.string())})
        hashes, lengths = [], []
        for _, data, offsets in text_slices(table):
            words = Words(data, offsets, NON_WORD)
            hashes.append(words.hashes())
            lengths.append(np.diff(words.first))
        words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        first = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int64) if lengths else np.zeros(1, np.int64)
        seeds = runs(words, SEED_WORDS)
        item = np.searchsorted(first, np.arange(len(seeds)), side="right") - 1
        inside = np.arange(len(seeds)) + SEED_WORDS <= first[item + 1] if len(seeds) else np.zeros(0, bool)
        return cls._sorted(ids, words, first, seeds[inside], item[inside], (np.arange(len(seeds)) - first[item])[inside] if len(seeds) else item)

    @classmethod
    def _sorted(cls, ids, words, first, seeds, item, offset) -> ItemIndex:
        order = np.argsort(seeds, kind="stable")
        distinct, begin = np.unique(seeds[order], return_index=True)
        return cls(ids, words, first, distinct, np.append(begin, len(seeds)), item[order], offset[order])

    def parts(self, seed: np.ndarray) -> Iterator[ItemIndex]:
        """The index, cut between items if the hits ``seed`` make more than ``MAX_PLACES`` places."""
        sizes = np.diff(self.begin)
        if sizes[seed].sum() <= MAX_PLACES:
            yield self
            return
        entry = np.repeat(np.arange(len(self.seeds)), sizes)
        places = np.bincount(self.item, weights=np.bincount(seed, minlength=len(self.seeds))[entry], minlength=len(self.ids))
        part = (np.cumsum(places) // MAX_PLACES)[self.item]
        for k in np.unique(part[places[self.item] > 0]):
            some = part == k
            yield self._sorted(self.ids, self.words, self.first, self.seeds[entry][some], self.item[some], self.offset[some])


def _hits(words: Words, hashes: np.ndarray, index: ItemIndex, filter_bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word position, document and seed number of each seed found in a slice of texts."""
    grams = runs(hashes, SEED_WORDS)
    at = np.flatnonzero(filter_bits[grams >> np.uint64(44)])
    seed = np.minimum(np.searchsorted(index.seeds, grams[at]), len(index.seeds) - 1)
    real = index.seeds[seed] == grams[at]
    at, seed = at[real], seed[real]
    doc = np.searchsorted(words.first, at, side="right") - 1
    inside = at + SEED_WORDS <= words.first[doc + 1]
    return at[inside], doc[inside], seed[inside]


def _filter_bits(index: ItemIndex) -> np.ndarray:
    bits = np.zeros(1 << 20, dtype=bool)
    bits[index.seeds >> np.uint64(44)] = True
    return bits


def align(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each row of ``items`` with the same row of ``windows``, and where it ends.

    Rows are padded with 0 in ``items`` and 1 in ``windows``, which match nothing.
    """
    n, width = windows.shape
    steps = GAP * np.arange(width + 1, dtype=np.int32)
    previous = np.zeros((n, width + 1), dtype=np.int32)
    best, end = np.zeros(n, dtype=np.int32), np.zeros(n, dtype=np.int64)
    for k in range(items.shape[1]):
        row = np.zeros((n, width + 1), dtype=np.int32)
        np.maximum(previous[:, :-1] + np.where(windows == items[:, k : k + 1], MATCH, MISMATCH), previous[:, 1:] + GAP, out=row[:, 1:])
        np.maximum(row, 0, out=row)
        row = np.maximum.accumulate(row - steps, axis=1) + steps  # gaps along the window
        top = row.argmax(axis=1)
        score = row[np.arange(n), top]
        better = score > best
        best[better], end[better] = score[better], top[better]
        previous = row
    return best, end


class WordPlaces:
    """Where each word of a slice of texts occurs."""

    def __init__(self, hashes: np.ndarray):
        self.count = len(hashes)
        self.distinct, rank = np.unique(hashes, return_inverse=True)
        self.keys = np.sort(rank * self.count + np.arange(self.count))

    def shares(self, index: ItemIndex, item: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Share of each item's words that occur from ``low`` to ``high``; no alignment there scores more."""
        length = np.diff(index.first)[item]
        out = np.zeros(len(item))
        total = np.cumsum(length)
        done = 0
        while done < len(item):
            stop = max(done + 1, int(np.searchsorted(total, total[done] + MAX_PLACES)))
            size = length[done:stop]
            row = np.repeat(np.arange(done, stop), size)
            words = index.words[np.arange(size.sum()) + np.repeat(index.first[item[done:stop]] - np.cumsum(size) + size, size)]
            rank = np.minimum(np.searchsorted(self.distinct, words), len(self.distinct) - 1)
            known = self.distinct[rank] == words
            row, rank = row[known], rank[known]
            key = rank * self.count
            place = self.keys[np.minimum(np.searchsorted(self.keys, key + low[row]), self.count - 1)] - key
            out[done:stop] = np.bincount(row[(place >= low[row]) & (place < high[row])] - done, minlength=stop - done) / size
            done = stop
        return out


def find_items(batch: pa.RecordBatch, index: ItemIndex, bits: np.ndarray, min_score: float) -> Iterator[tuple[int, int, float, int]]:
    """``(row, item, score, end word)`` for each document row and item that align with at least ``min_score``."""
    base = 0
    for part, data, offsets in text_slices(batch):
        words = Words(data, offsets, NON_WORD)
        hashes = words.hashes()
        hits = _hits(words, hashes, index, bits)
        if len(hits[2]):
            places = WordPlaces(hashes)
            found = {}
            for some in index.parts(hits[2]):
                found |= _align_hits(words, hashes, places, some, hits if some is index else _hits(words, hashes, some, bits), min_score)
            for (row, which), (score, end) in sorted(found.items()):
                yield base + row, which, score, end
        base += part.num_rows


def _align_hits(words: Words, hashes: np.ndarray, places: WordPlaces, index: ItemIndex, hits: tuple[np.ndarray, np.ndarray, np.ndarray], min_score: float) -> dict[tuple[int, int], tuple[float, int]]:
    """Score and end word of the best alignment of each document and item of a slice, from ``min_score``."""
    at, doc, seed = hits
    counts = np.diff(index.begin)[seed]
    entry = np.repeat(index.begin[seed] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    doc, item = np.repeat(doc, counts), index.item[entry]
    start = np.repeat(at, counts) - index.offset[entry]  # where the item would begin
    order = np.lexsort((start, item, doc))
    doc, item, start = doc[order], item[order], start[order]
    length = np.diff(index.first)[item]
    new = np.ones(len(doc), dtype=bool)
    # The words that may be added inside a match before its score is too low.
    reach = (2 * length * (1 - min_score)).astype(np.int64) + 1
    new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] - start[:-1] > reach[1:])
    groups = np.flatnonzero(new)
    doc, item, length, slack = doc[groups], item[groups], length[groups], reach[groups]
    low = np.maximum(start[groups] - slack, words.first[doc])
    high = np.minimum(start[np.append(groups[1:], len(start)) - 1] + length + slack, words.first[doc + 1])
    likely = places.shares(index, item, low, high) >= min_score
    doc, item, length, low, high = doc[likely], item[likely], length[likely], low[likely], high[likely]
    found: dict[tuple[int, int], tuple[float, int]] = {}
    by_size = np.lexsort((length, high - low))
    done = 0
    while done < len(by_size):
        size = 1
        while done + size < len(by_size) and (size + 1) * int(high[by_size[done + size]] - low[by_size[done + size]]) <= 400_000:
            size += 1
        some = by_size[done : done + size]
        done += size
        columns = np.arange(int((high - low)[some].max()))
        inside = columns < (high - low)[some][:, None]
        windows = np.where(inside, hashes[np.minimum(low[some][:, None] + columns, len(hashes) - 1)], np.uint64(1))
        columns = np.arange(int(length[some].max()))
        inside = columns < length[some][:, None]
        texts = np.where(inside, index.words[np.minimum(index.first[item[some]][:, None] + columns, len(index.words) - 1)], np.uint64(0))
        scores, ends = align(texts, windows)
        for g, score, end in zip(some.tolist(), (scores / (MATCH * length[some])).tolist(), ends.tolist(), strict=True):
            key = (int(doc[g]), int(item[g]))
            if score >= min_score and score > found.get(key, (0.0, 0))[0]:
                found[key] = (score, int(low[g] + end - words.first[doc[g]]))
    return found


def _blocks(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """The benchmark in blocks of about ``BLOCK_WORDS`` words."""
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 1 + total // (5 * BLOCK_WORDS)
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).orderBy("item_id", "text").collect()
        index = ItemIndex.build([r["item_id"] for r in rows], [r["text"] for r in rows])
        if len(index.seeds):
            yield index


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``(doc_id, item_id, score, end_word)``: benchmark items found in documents.

    ``score`` is 1 for a verbatim copy; ``end_word`` counts words of the
    document up to the end of the match. Letter case and punctuation don't
    matter. Null and empty texts match nothing, nor do items of fewer than
    three words. Every row of ``docs`` (``doc_id``, ``text``) is answered on
    its own, repeated ids included.
    """
    doc_type, item_type = (f.schema[c].dataType.simpleString() for f, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {doc_type}, item_id {item_type}, score double, end_word long"
    found = []
    for index in _blocks(benchmark):

        def match(batches: Iterable[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            bits = _filter_bits(index)
            for batch in batches:
                rows = list(find_items(batch, index, bits, min_score))
                ids = batch.column("doc_id")
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([r[0] for r in rows], pa.int64())), pa.array([index.ids[r[1]] for r in rows]).cast(items), pa.array([r[2] for r in rows], pa.float64()), pa.array([r[3] for r in rows], pa.int64())],
                    names=["doc_id", "item_id", "score", "end_word"],
                )

        items = pa.array(index.ids).type
        found.append(docs.select("doc_id", "text").transform(map_batches, match, schema))
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    for index in _blocks(benchmark):

        def clean(batches: Iterable[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            bits = _filter_bits(index)
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[r[0] for r in find_items(batch, index, bits, min_score)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.transform(map_batches, clean, docs.schema)
    return docs
