"""Find keys that occur more than once, whatever their skew.

Keys are first combined within each batch of rows. Rows whose key repeats
inside the batch are known at once; one of them travels on as the witness of
its key, the others go to a random task. A key held by a third of all rows so
sends one row per batch to the task that compares its rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.words import mix


def combine(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are the first of their key, and which have a key that repeats."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.ones(len(keys), dtype=bool)
    first[1:] = ranked[1:] != ranked[:-1]
    last = np.ones(len(keys), dtype=bool)
    last[:-1] = first[1:]
    witness, known = np.empty(len(keys), dtype=bool), np.empty(len(keys), dtype=bool)
    witness[order], known[order] = first, ~(first & last)
    return witness, known


def scattered(seeds: np.ndarray) -> np.ndarray:
    """Random keys that no other row has, made from the rows' own distinct values."""
    return mix(seeds.astype(np.uint64) ^ np.uint64(0xA5A5F00D5EED1234))


def rows_of_key(key: str = "key") -> Column:
    """Number of rows with the same key, from neighbours in sorted order."""
    return F.count(F.lit(1)).over(Window.partitionBy(key))
