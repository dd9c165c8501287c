"""Rearrange documents so that a model learns to fill in the middle.

A document is cut at two random places into prefix, middle and suffix. Most
are written with the middle last (``psm``: prefix, suffix, middle), some with
the suffix first (``spm``), and some stay as they are. Markers stand before
each part, so the exact text can be put together again.

Places are drawn as numbers of units (code points, or the matches of a
pattern, such as words). An indexable skip list over the units gives the code
point where a unit ends: each link of its express lanes carries how many
units and how many code points it skips, and the way down adds them up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.frames import free_name, map_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Links of a lane that one link of the lane above skips.
STEP = 32


class SkipList:
    """The units of a text, with express lanes over them.

    ``widths`` holds the code points of each unit. Lanes run from the top
    down; each is a pair of arrays, the units and the code points per link.
    """

    def __init__(self, widths: np.ndarray):
        units = np.broadcast_to(np.uint8(1), len(widths))
        self.lanes = [(units, widths)]
        while len(units) > STEP:
            begin = np.arange(0, len(units), STEP)
            units, widths = (np.add.reduceat(a, begin, dtype=np.int64) for a in (units, widths))
            self.lanes.insert(0, (units, widths))

    def code_points(self, rank: int) -> int:
        """The code points before unit number ``rank``."""
        link = passed = 0
        for units, widths in self.lanes:
            link *= STEP
            reached = np.cumsum(units[link : link + STEP], dtype=np.int64)
            skipped = int(np.searchsorted(reached, rank, side="right"))
            if skipped:
                rank -= int(reached[skipped - 1])
                passed += int(widths[link : link + skipped].sum(dtype=np.int64))
            link += skipped
        return passed


def unit_widths(text: str, unit: str | None = None) -> np.ndarray:
    """Code points of each unit of ``text``.

    A unit is one code point, or ends where a match of the pattern ``unit``
    ends; what no match covers belongs to the next unit, or is the last one.
    """
    if unit is None:
        return np.broadcast_to(np.uint8(1), len(text))
    ends = [m.end() for m in regex.finditer(unit, text) if m.end() > m.start()]
    if text and (not ends or ends[-1] < len(text)):
        ends.append(len(text))
    return np.diff(np.array(ends, dtype=np.int64), prepend=0)


def rearrange(text: str, doc_id: object, seed: int, plain: int, suffix_first: int, unit: str | None) -> tuple[str, int, str, int | None, int | None]:
    """``(text, units, form, prefix_chars, middle_chars)`` of one document."""
    widths = unit_widths(text, unit)
    count = len(widths)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, keep, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or keep % 100 >= 100 - plain or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return text, count, "plain", None, None
    units = SkipList(widths)
    low, high = (units.code_points(rank) for rank in sorted((first % (count + 1), second % (count + 1))))
    prefix, middle, suffix = PREFIX + text[:low], MIDDLE + text[low:high], SUFFIX + text[high:]
    if order % 100 < suffix_first:
        return suffix + prefix + middle, count, "spm", low, high - low
    return prefix + suffix + middle, count, "psm", low, high - low


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20, unit: str | None = None) -> DataFrame:
    """``docs`` with ``fim``, a struct of ``(text, units, form, prefix_chars, middle_chars)``.

    ``docs`` has ``doc_id`` and ``text``. The id and ``seed`` decide the
    places and the form, so a rerun agrees and repeated rows are treated
    alike. ``plain`` percent stay as they are, as do empty texts and those
    that hold a marker; ``suffix_first`` percent of the others are ``spm``.
    Null texts count as empty, null ids as an id of their own.
    """
    name = free_name(docs, "fim")
    made = pa.struct([("text", pa.large_string()), ("units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                rearrange(text.as_py() or "", doc_id.as_py(), seed, plain, suffix_first, unit)
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True)
            ]
            columns = list(zip(*rows, strict=True)) or [()] * len(made)
            parts = [pa.array(values, made.field(k).type) for k, values in enumerate(columns)]
            parts[0] = parts[0].cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.StructArray.from_arrays(parts, [f.name for f in made])], names=[*batch.schema.names, name])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return map_batches(docs, cut, f"{fields}, {name} struct<text: string, units: bigint, form: string, prefix_chars: bigint, middle_chars: bigint>")


def restored_text(text: Column, form: Column) -> Column:
    """The document that was rearranged into ``text``."""
    body = F.substr(text, F.lit(len(PREFIX) + 1))
    first, second = F.substring_index(body, MIDDLE, 1), F.substring_index(body, MIDDLE, -1)
    prefix_first = F.concat(F.substring_index(first, SUFFIX, 1), second, F.substring_index(first, SUFFIX, -1))
    suffix_first = F.concat(F.substring_index(first, PREFIX, -1), second, F.substring_index(first, PREFIX, 1))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(text)
