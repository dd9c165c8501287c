"""Small corpora made up for the tests, with odd rows in every table."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, score double, n_chars int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 7))) for _ in range(words))


def texts() -> list[tuple[int | None, str | None]]:
    base, shared = prose(1, 120), prose(2, 60)
    words = base.split()
    near = [" ".join(w if (i * 7 + k) % 90 else "changed" for i, w in enumerate(words)) for k in range(6)]
    rows: list[tuple[int | None, str | None]] = [(10 + k, text) for k, text in enumerate(near)]
    rows += [(20, base), (21, base.upper()), (22, base), (22, base)]
    rows += [(30 + k, f"{prose(30 + k, 40)} {shared}\n{prose(60 + k, 40)}") for k in range(5)]
    rows += [(40, None), (41, ""), (42, " \n\t "), (43, "word"), (44, "one two three"), (None, base), (None, None)]
    rows += [(50, prose(50, 5000)), (51, "x" * 20000), (52, "same " * 300)]
    return rows + [(100 + k, prose(100 + k, 30 + k)) for k in range(30)]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with near and exact copies, a shared passage, null, empty and very long texts, and extra columns."""
    rows = [(i, t, None if i is None else f"s{i % 3}", 0.5, len(t or "")) for i, t in texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
