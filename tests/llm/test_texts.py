"""Operators that look at each text: personal data, tokens, licences, benchmark items and quality."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import functions as F

from reviewlens.llm import decontamination, license_scan, personal_data, quality_ranking, token_counts

from .conftest import prose

# All personal data and keys below are made up for the tests.
PRIVATE = "mail a.b@mail.example.com or x@y or call +1 (988) 555-2485 from 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111 or 4111 1111 1111 1112"


def test_exact_spans_follow_the_patterns():
    spans = {k: [PRIVATE[a:b] for a, b in v] for k, v in personal_data.exact_spans(PRIVATE).items()}
    assert spans == {"email": ["a.b@mail.example.com"], "ip": ["10.0.0.255"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (988) 555-2485"]}
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for text in ("a@b@c.de", "@@x.y", "a@b.c@d.e", "é.x@a.b.c..d", "a@b. c@d.e", "x" * 30000 + "@"):
        assert personal_data.exact_spans(text)["email"] == [m.span() for m in pattern.finditer(text[-200:] if len(text) > 999 else text)]


def test_personal_data_learns_credentials(spark, docs, no_docs):
    keys = [(1000 + k, f"{prose(k, 20)} token = \"{k:08x}ab91ab85687d33eeaaf9ac699e\" {prose(k + 1, 9)} in {1900 + k} there") for k in range(40)]
    frame = docs.select("doc_id", "text").unionAll(spark.createDataFrame(keys, "doc_id long, text string"))
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(frame).collect()}
    assert all(got[i]["spans"].count("secret:") == 1 for i, _ in keys)
    assert got[40]["spans"] == got[41]["spans"] == got[50]["spans"] == ""
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_piece_counts_match_plain_search():
    vocabulary = {"▁": -3.0, "▁a": -2.0, "ab": -2.5, "b": -2.0, "a": -2.0, "ba": -3.0, "▁ab": -3.9}

    def best(text):
        if not text:
            return 0.0, 0
        options = [(best(text[:-k]), vocabulary[text[-k:]]) for k in range(1, 5) if text[-k:] in vocabulary and k <= len(text)]
        size = len(text[-1].encode())
        options = [(s + p, n + 1) for (s, n), p in options] + [(best(text[:-1])[0] - 20 * size, best(text[:-1])[1] + size)]
        return max(options, key=lambda o: (o[0], -o[1]))

    words = ["a", "ab", "abba", "abab", "bé", "", "aab", "baba"]
    assert token_counts.piece_counts(words, vocabulary) == {w: best("▁" + w)[1] for w in words}


def test_token_counts_answer_every_row(docs, no_docs):
    vocabulary = {"▁": -1.0} | {c: -3.0 for c in "abcdefghijklmnopqrstuvwxyz"}
    got = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in token_counts.count_tokens(docs, vocabulary).collect()}
    assert got[40] == got[41] == got[42] == (0, 0) and got[43] == (1, 5) and got[44] == (3, 14)
    assert token_counts.count_tokens(no_docs, vocabulary).count() == 0


def test_licences_are_found_whole(spark, no_docs):
    rows = [(1, f"{prose(5, 91)} Released under the MIT License. {prose(6, 33)}"), (2, "licensed under CC BY-NC 4.0"), (3, "released under the hood, a license"), (4, None), (5, ""), (6, "mit")]
    rows += [(10 + k, f"{prose(k, k)}\nThis work is LICENSED under the GNU General Public License, version 3. {prose(9, 5)}") for k in range(12)]
    templates = license_scan.notices(spark)
    got = {(r["doc_id"], r["license"]) for r in license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), templates).collect()}
    assert got == {(1, "MIT"), (2, "CC-BY-NC-4.0")} | {(10 + k, "GPL-3.0") for k in range(12)}
    assert license_scan.find_licenses(no_docs, templates).count() == 0


def test_licences_are_found_in_their_usual_wordings(spark):
    wordings = {
        "(c) 2020 Someone. All rights reserved.": {license_scan.RESERVED},
        "under the Apache License 2.0": {"Apache-2.0"},
        "available under the MIT License": {"MIT"},
        "# SPDX-License-Identifier: (mit OR Apache-2.0) AND GPL-2.0-or-later WITH Classpath-exception-2.0\nand so on": {"MIT", "Apache-2.0", "GPL-2.0"},
        "// spdx-license-identifier: CDDL-1.1. And more": {"CDDL-1.1"},
        "GNU General Public License version 2 or GNU Lesser General Public License version 3": {"GPL-2.0", "LGPL-3.0"},
        "a Creative Commons Attribution-NonCommercial 3.0 licence": {"CC-BY-NC-3.0"},
        "License: GPLv3": {"GPL-3.0"},
        "all rights were reserved by MIT, the server is Apache 2.0": set(),
    }
    # Each wording at several places, because longer notices are looked up in windows.
    rows = [(10 * n + k, f"{prose(k, 7 + k)} {text} {'' if ':' in text else prose(k, 9)}") for n, text in enumerate(wordings) for k in range(9)]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), license_scan.notices(spark)).collect()
    for n, (text, licenses) in enumerate(wordings.items()):
        for k in range(9):
            assert {r["license"] for r in found if r["doc_id"] == 10 * n + k} == licenses, text
    assert {r["word"] - r["doc_id"] % 10 for r in found if r["doc_id"] // 10 == 1} == {9}


def test_leaks_survive_edits(spark, docs, no_docs):
    items = [(1, prose(900, 40)), (2, prose(901, 30)), (3, None), (4, "a b"), (None, prose(902, 25))]
    words = items[0][1].split()
    edited = " ".join(w for k, w in enumerate(words) if k % 9) .replace(words[5], "other")
    rows = [(2000, f"{prose(7, 50)} {edited.upper()}, {prose(8, 50)}"), (2001, items[1][1]), (2002, " ".join(words[:8])), (2002, items[1][1])]
    columns = "doc_id long, text string"
    frame = docs.select("doc_id", "text").unionAll(spark.createDataFrame(rows, columns))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(frame, benchmark).collect())
    assert got == [(2000, 1), (2001, 2), (2002, 2)]
    assert decontamination.drop_leaks(frame, benchmark).count() == frame.count() - 3
    assert decontamination.find_leaks(frame, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(no_docs, benchmark).count() == 0


def test_leaks_split_by_inserted_text_are_found(spark):
    words = prose(940, 40).split()
    for k in (3, 17, 33):
        words[k] = "changed"
    split = " ".join(words[:20]) + f" {prose(941, 21)} " + " ".join(words[20:])
    frame = spark.createDataFrame([(1, f"{prose(942, 70)} {split} {prose(943, 70)}"), (2, prose(944, 90))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, prose(940, 40))], "item_id long, text string")
    found = decontamination.find_leaks(frame, benchmark).collect()
    # 37 of 40 words match, 3 differ and 21 are added: (2 * 37 - 3 - 21) / 80.
    assert [(r["doc_id"], r["item_id"], r["score"]) for r in found] == [(1, 7, 0.625)]


def test_leaks_are_found_however_many_copies(spark):
    items = [(1, prose(910, 40)), (2, prose(911, 40))]
    edited = " ".join("changed" if k % 10 == 4 else w for k, w in enumerate(items[0][1].split()))
    opening = " ".join(items[1][1].split()[:28])
    rows = [(k, f"{prose(k, 30)} {edited if k < 20 else opening} {prose(k + 50, 30)}") for k in range(40)] + [(99, prose(99, 90))]
    frame, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(frame, benchmark).collect())
    assert got == [(k, 1 + k // 20) for k in range(40)]
    assert [r["doc_id"] for r in decontamination.drop_leaks(frame, benchmark).collect()] == [99]


def test_items_with_a_common_opening_are_looked_at_in_parts(monkeypatch):
    opening = prose(920, 12)
    texts = [f"{opening} {prose(930 + k, 12)}" for k in range(30)]
    index = decontamination.ItemIndex.build(list(range(30)), texts)
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(texts[:9]), opening, None, texts[20]]})
    whole = list(decontamination.find_items(batch, index, decontamination._filter_bits(index), 0.6))
    assert [r[:2] for r in whole if r[2] == 1] == [(0, k) for k in range(9)] + [(3, 20)]
    monkeypatch.setattr(decontamination, "MAX_PLACES", 100)
    assert list(decontamination.find_items(batch, index, decontamination._filter_bits(index), 0.6)) == whole


def test_quality_ranks_held_out_texts(spark, docs, no_docs):
    rows = [(k, prose(k, 60) if k % 3 else prose(k, 60).upper().replace(" ", "!! "), int(k % 3 > 0)) for k in range(240)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_ranking.train_quality(frame.drop("quality"), frame.select("doc_id", "quality").where("doc_id < 120"))
    held_out = quality_ranking.score_quality(frame, model).where("doc_id >= 120").collect()
    assert sum((r["score"] >= 0.5) == (r["quality"] == 1) for r in held_out) >= 0.95 * len(held_out)
    odd = quality_ranking.score_quality(docs, model, into="quality_score")
    assert odd.count() == docs.count() and odd.where("quality_score IS NULL OR isnan(quality_score)").count() == 0
    untrained = quality_ranking.train_quality(no_docs, frame.select("doc_id", "quality"))
    assert {r["score"] for r in quality_ranking.score_quality(frame, untrained).select("score").collect()} == {0.5}


def test_edited_licence_texts_are_found_by_their_bands(spark, monkeypatch):
    texts = license_scan.LICENSE_TEXTS
    # Made up for the test: every 45th word replaced, the opening sentence too badly edited to be known by itself.
    edited = {}
    for name, text in texts.items():
        words = text.split()
        edited[name] = " ".join("changed" if k % 45 == 20 or k in (1, 4, 7) else w for k, w in enumerate(words))
    rows = [(k, f"{prose(k, 80)} {text} {prose(k + 50, 33)}") for k, text in enumerate(edited.values())]
    rows += [(20, "see the MIT License"), (21, "All rights reserved"), (22, " ".join(texts["Zlib"].split()[:60]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = license_scan.find_licenses(docs, license_scan.notices(spark))
    assert {(r["doc_id"], r["license"]) for r in found.collect()} == {*enumerate(texts), (20, "MIT"), (21, license_scan.RESERVED)}
    assert "Python" not in found._jdf.queryExecution().toString() and "Arrow" not in found._jdf.queryExecution().toString()
    # Texts and notices that are sketched in different orders never meet.
    bands = license_scan._short_bands
    calls = iter(range(100))
    monkeypatch.setattr(license_scan, "_short_bands", lambda a, b: bands(a, b) if next(calls) == 0 else tuple(x.bitwiseXOR(F.lit(1)) for x in bands(a, b)))
    assert license_scan.find_licenses(docs, license_scan.notices(spark)).where("doc_id >= 20").count() == 0


def test_license_look_up_is_compiled_and_reads_long_texts_once(spark, capsys):
    # Invented text: filler words with one notice at the end.
    docs = spark.createDataFrame([(1, "lorem ipsum " * 150_000 + "Released under the MIT License."), (2, None)], "doc_id long, text string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        license_scan.find_licenses(docs, license_scan.notices(spark)).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000  # Java compiles no longer methods
    found = license_scan.find_licenses(docs, license_scan.notices(spark)).select("doc_id", "license", "word").collect()
    assert [tuple(row) for row in found] == [(1, "MIT", 300_000)]
