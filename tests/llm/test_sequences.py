"""Periodic runs, token files and rearranged documents, each against a plain computation."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import fill_in_middle, periodic_runs, token_files

from .conftest import prose


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run by looking at each period and place."""
    out = set()
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end - at + period
            if end > at and size >= max(6, 4 * period):
                smallest = next(p for p in range(1, size) if all(words[at + k] == words[at + k + p] for k in range(size - p)))
                if smallest == period:
                    out.add((at, size, period))
            at = end + 1
    return sorted(out)


def test_runs_equal_a_plain_search():
    draw = random.Random(5)
    for _ in range(800):
        words = [draw.randrange(draw.choice([1, 2, 3, 5])) for _ in range(draw.randint(0, 90))]
        for _ in range(draw.randint(0, 3) if words else 0):
            begin = draw.randrange(len(words))
            period = draw.randint(1, 1 + (len(words) - begin) // 3)
            for k in range(begin + period, draw.randint(begin, len(words))):
                words[k] = words[k - period]
        assert list(map(tuple, periodic_runs.runs_of(np.array(words, dtype=np.int64)).tolist())) == plain_runs(words)


def test_collapsed_texts_keep_one_period(spark, docs, no_docs):
    rows = [(900, "x " + "a b c " * 5 + "a\ty"), (901, "No no no no no no"), (902, "no " * 6), (903, "no " * 5), (904, "é b é b é b é b " * 900)]
    frame = docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string"), allowMissingColumns=True).withColumn("periodic", F.lit(1))
    found = periodic_runs.collapse_runs(frame)
    assert found.columns == [*frame.columns, "_periodic"] and found.count() == frame.count()
    got = {r["doc_id"]: r["_periodic"] for r in found.where("doc_id IS NOT NULL").collect()}
    assert [tuple(r) for r in got[900]["runs"]] == [(1, 16, 3)] and got[900]["collapsed"] == "x a b c y"
    assert got[901]["runs"] == [] and got[901]["collapsed"] == "No no no no no no"
    assert got[902]["collapsed"] == "no" and got[903]["collapsed"] == "no no no no no"
    assert [tuple(r) for r in got[904]["runs"]] == [(0, 7200, 2)] and got[904]["collapsed"] == "é b"
    assert got[40]["collapsed"] == got[41]["collapsed"] == got[42]["collapsed"] == "" and got[52]["collapsed"] == "same"
    assert periodic_runs.collapse_runs(no_docs).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/word_bpe_49k.json"


def test_words_have_the_ids_of_their_text(vocabulary):
    from tokenizers import Tokenizer

    with open(vocabulary, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read(), 1)
    tokenizer = Tokenizer.from_file(vocabulary)
    draw = random.Random(8)
    letters = "abSTAB'stΣσé́̀ \t\n\r\x0b\x0c\x1c  .,!?0189<|>가İ\U0001f600"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 40))) for _ in range(3000)]
    texts += ["a <|endoftext|>b", "A,<|EndOfText|>B", "it's 5's,'S o'clock|b|", "x<|startoftext|> <|endoftext|>", "it 's", "", " ", "word " * 4000, "x" * 30000]
    for some in (texts[:2000], texts[2000:]):
        raw = [t.encode() for t in some]
        ids, lengths = encoder.encode(np.frombuffer(b"".join(raw), dtype=np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in raw]))))
        for text, end, length in zip(some, np.cumsum(lengths).tolist(), lengths.tolist(), strict=True):
            assert ids[end - length : end].tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1], text


def test_token_files_give_every_document_back(spark, docs, no_docs, vocabulary):
    from tokenizers import Tokenizer

    path = tempfile.mkdtemp(prefix="token-files-") + "/ids"
    token_files.write_token_files(docs, path, vocabulary, sequence=64, rows=3)
    got = token_files.read_documents(spark, path).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    texts: dict = {}
    for row in docs.collect():
        texts.setdefault(row["doc_id"], []).append([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1])
    got.sort(key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r["doc_id"] for r in docs.collect()), key=lambda i: (i is not None, i))
    start = 0
    for row in got:
        assert row["start"] == start and row["n_tokens"] * 4 == len(row["ids"])
        texts[row["doc_id"]].remove(np.frombuffer(row["ids"], dtype="<u4").tolist())
        start += row["n_tokens"]

    # Every sequence is found by its number, and used where it lies in the file.
    for file in token_files.token_files(spark, path).collect():
        sequences = token_files.Sequences(file["file"])
        assert len(sequences) == file["sequences"] == -(-file["tokens"] // 64)
        parts = [sequences[k] for k in range(len(sequences))]
        assert not any(ids.flags.owndata or ids.flags.writeable for ids, _ in parts)
        assert len({mask.buffers()[1].address for _, mask in parts}) <= -(-len(parts) // 3)
        assert {len(ids) for ids, _ in parts} == {len(mask) for _, mask in parts} == {64}
        stream = b"".join(r["ids"] for r in got if file["start"] <= r["start"] < file["start"] + file["tokens"])
        assert np.concatenate([ids[mask.to_numpy(zero_copy_only=False)] for ids, mask in parts]).tolist() == np.frombuffer(stream, dtype="<u4").tolist()
        with pytest.raises(IndexError):
            sequences[len(sequences)]

    empty = tempfile.mkdtemp(prefix="token-files-") + "/ids"
    token_files.write_token_files(no_docs, empty, vocabulary)
    assert token_files.read_documents(spark, empty).count() == 0


def test_a_new_file_begins_when_one_is_full(spark, vocabulary):
    rows = spark.createDataFrame([(k, f"{prose(k, 900)} " * 30) for k in range(40)], "doc_id long, text string").coalesce(1)
    path = tempfile.mkdtemp(prefix="token-files-") + "/ids"
    token_files.write_token_files(rows, path, vocabulary, file_ids=100_000)
    files = token_files.token_files(spark, path).orderBy("start").collect()
    assert len(files) > rows.rdd.getNumPartitions() and sum(f["documents"] for f in files) == 40
    assert [f["start"] for f in files] == [sum(f["tokens"] for f in files[:k]) for k in range(len(files))]
    got = token_files.read_documents(spark, path).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == list(range(40))
    assert [r["start"] for r in got] == [sum(r["n_tokens"] for r in got[:k]) for k in range(40)]


def test_skip_lists_add_up_widths():
    draw = random.Random(4)
    for size in (0, 1, 31, 32, 33, 1025, 40000):
        widths = np.array([draw.randint(1, 9) for _ in range(size)], dtype=np.int64)
        units = fill_in_middle.SkipList(widths)
        before = [0, *np.cumsum(widths).tolist()]
        assert all(units.code_points(k) == before[k] for k in {0, size, *[draw.randint(0, size) for _ in range(200)]})
        assert all(len(lane[0]) <= -(-size // 32**k) for k, lane in enumerate(reversed(units.lanes)))


def test_rearranged_documents_are_restored(spark, docs, no_docs):
    odd = [(900 + k, t) for k, t in enumerate(["<", "<<<S", "a<P>b", "S><P", "<M", "é😀" * 50])]
    frame = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string"), allowMissingColumns=True)
    for unit in (None, r"\w+\s*"):
        made = fill_in_middle.fill_in_middle(frame, plain=5, suffix_first=50, unit=unit)
        back = made.withColumn("back", fill_in_middle.restored_text(F.col("fim.text"), F.col("fim.form")))
        assert back.where("NOT back <=> coalesce(text, '')").count() == 0
        forms = {r["form"]: r["count"] for r in made.groupBy("fim.form").count().collect()}
        assert set(forms) == {"plain", "psm", "spm"} and made.count() == frame.count()
    words = made.where("doc_id >= 100 AND doc_id < 130 AND fim.form != 'plain'").select("text", "fim.*").toPandas()
    cuts = [(t[:a], t[a : a + b]) for t, a, b in zip(words.iloc[:, 0], words["prefix_chars"].astype(int), words["middle_chars"].astype(int), strict=True)]
    assert cuts and all(p[-1:] in ("", " ") or len(p) + len(m) == len(t) for (p, m), t in zip(cuts, words.iloc[:, 0], strict=True))
    assert fill_in_middle.fill_in_middle(no_docs).count() == 0


def test_places_and_form_follow_from_the_id():
    text, forms = prose(77, 90), set()
    for doc_id in range(40):
        digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
        first, second, keep, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
        low, high = sorted((first % (len(text) + 1), second % (len(text) + 1)))
        parts = {"P": text[:low], "M": text[low:high], "S": text[high:]}
        form = "plain" if keep % 100 >= 90 else "spm" if order % 100 < 20 else "psm"
        wanted = text if form == "plain" else "".join(f"<{p}>{parts[p]}" for p in form.upper())
        got = fill_in_middle.rearrange(text, doc_id, 1, 10, 20, None)
        assert got == (wanted, len(text), form, *((None, None) if form == "plain" else (low, high - low)))
        forms.add(form)
    assert forms == {"plain", "spm", "psm"}
