"""Passages that occur more than once in a corpus, with a sparse suffix array.

Only suffixes at minimiser positions are kept: of every 16 neighbouring
positions, the one whose next words hash lowest. Equal passages choose equal
positions, so a passage of 50 words always has a kept suffix with at least 35
of its words to the right. Suffixes are sorted by those words; neighbours
that agree are matches. Each match is then extended to the left and right:
every 50-word window around it is compared in the same way, and overlapping
windows that repeat merge into whole passages.

About one position in nine is kept, and only positions that repeat are
extended. Very common passages are combined before each shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.frames import map_batches, stored
from reviewlens.llm.repeats import combine, rows_of_key, scattered
from reviewlens.llm.words import Words, runs, text_slices

MIN_WORDS = 50
# Neighbouring positions of which one suffix is kept.
WINDOW = 16
_ORDER_WORDS = 4
_INDEX = np.uint64((1 << 28) - 1)


def kept_suffixes(hashes: np.ndarray, ends: np.ndarray, min_words: int, window: int) -> np.ndarray:
    """Positions of the kept suffixes; ``ends`` is the end of each word's text.

    Depends only on the words within ``min_words`` around a position. Texts
    shorter than that have none.
    """
    if len(hashes) < min_words:
        return np.zeros(0, dtype=np.int64)
    order = runs(hashes, _ORDER_WORDS)
    lowest = (order & ~_INDEX) | np.arange(len(order), dtype=np.uint64)
    width = 1
    while width < window:  # minimum over ``window`` positions by doubling
        step = min(width, window - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    starts = np.arange(len(hashes) - min_words + 1)
    inside = starts + min_words <= ends[: len(starts)]
    return np.unique(lowest[: len(starts)][inside] & _INDEX).astype(np.int64)


def _rows(ids: pa.Array, keys: list[np.ndarray], docs: list[np.ndarray], starts: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of ``(key, known, doc_id, start)``, combined by key."""
    key, doc, start = (np.concatenate(c) if c else np.zeros(0, dtype=t) for c, t in ((keys, np.uint64), (docs, np.int64), (starts, np.int64)))
    witness, known = combine(key)
    key = np.where(witness, key, scattered(key + (np.arange(len(key), dtype=np.uint64) << np.uint64(20))))
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(known), ids.take(pa.array(doc)), pa.array(start.astype(np.int32))], names=["key", "known", "doc_id", "start"]
    )


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, window: int = WINDOW) -> DataFrame:
    """``(doc_id, start_word, end_word)``: maximal spans covered by repeated passages of ``min_words`` words.

    Words are runs without white space, compared with A-Z in lower case;
    ``end_word`` is exclusive. A passage counts as repeated wherever its other
    occurrence is, in another document or the same one. Repeated rows repeat
    each other. Null and shorter texts have no passages; rows without an id
    are left out.
    """
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"key long, known boolean, doc_id {id_type}, start int"
    suffix = min_words - window + 1

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners, starts, base = [], [], [], 0
            for part, data, offsets in text_slices(batch):
                words = Words(data, offsets)
                hashes = words.hashes()
                owner = np.repeat(np.arange(part.num_rows), np.diff(words.first))
                at = kept_suffixes(hashes, words.first[owner + 1], min_words, window)
                if len(at):
                    keys.append(runs(hashes, suffix)[at])
                    owners.append(base + owner[at])
                    starts.append(at - words.first[owner[at]])
                base += part.num_rows
            yield _rows(batch.column("doc_id"), keys, owners, starts)

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners, starts, base = [], [], [], 0
            matches = batch.column("starts")
            for part, data, offsets in text_slices(batch):
                words = Words(data, offsets)
                windows = runs(words.hashes(), min_words)
                for k in range(part.num_rows):
                    first, last = words.first[k], words.first[k + 1] - min_words
                    at = matches[base + k].values.to_numpy()
                    near = np.unique(at[:, None] - np.arange(window))
                    near = near[(near >= 0) & (near <= last - first)]
                    keys.append(windows[first + near])
                    owners.append(np.full(len(near), base + k))
                    starts.append(near)
                base += part.num_rows
            yield _rows(batch.column("doc_id"), keys, owners, starts)

    repeats = (F.col("rows") > 1) | F.col("known")
    matches = texts.transform(map_batches, sample, schema).withColumn("rows", rows_of_key()).where(repeats)
    matches = stored(matches.groupBy("doc_id").agg(F.collect_set("start").alias("starts")), "matches")
    windows = texts.join(matches, "doc_id").transform(map_batches, extend, schema).withColumn("rows", rows_of_key()).where(repeats)

    # Windows that overlap or touch the one before belong to the same passage.
    by_start = Window.partitionBy("doc_id").orderBy("start")
    new = F.when(F.col("start") <= F.lag("start").over(by_start) + min_words, 0).otherwise(1)
    passages = windows.select("doc_id", "start").withColumn("new", new).withColumn("passage", F.sum("new").over(by_start))
    return passages.groupBy("doc_id", "passage").agg(
        F.min("start").cast("long").alias("start_word"), (F.max("start") + min_words).cast("long").alias("end_word")
    ).drop("passage")
