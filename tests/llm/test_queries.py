"""The named corpus queries and the pipeline on one small folder of tables, against plain computations."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlens.llm import corpus

from .conftest import prose, texts

# Personal data below is made up for the tests.
PRIVATE = ["write a.b@mail.example.com", "from 10.0.0.255 and 999.1.1.1", "card 4111 1111 1111 1111", "call +1 (988) 555-2485 now"]
ITEMS = [(1, prose(900, 40)), (2, prose(901, 30)), (3, None), (4, ""), (5, "two words")]


def rows() -> list[tuple[int, str | None, str | None]]:
    """Documents with unique ids: odd and repeated texts, personal data, benchmark items, and line ends of all kinds."""
    found = [t for _, t in texts()] + [f"{prose(300 + k, 20)} {p} {prose(400 + k, 20)}" for k, p in enumerate(PRIVATE)]
    found += [f"{prose(500, 30)} {ITEMS[0][1]} {prose(501, 30)}", ITEMS[1][1].upper(), "a  ", "b\u0085", "one\x1ctwo", "copied text"] + ["copied text"] * 20
    found += [prose(600 + k, 60) for k in range(80)] + [prose(700 + k, 50).replace(" ", "!! ").upper() for k in range(80)]
    return [(k, t, [None, "a", "b", "c", "d"][min(4, k % 9)]) for k, t in enumerate(found)]


DOCS = rows()
SIZES = {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t, _ in DOCS}


def vectors() -> list[tuple[int, list | None, str | None]]:
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(12)] for _ in range(9)]
    made: list = [(k, [x + draw.gauss(0, 0.25) for x in centres[k % 9]], "ab"[k % 2]) for k in range(150)]
    return made + [(200, None, "a"), (201, [0.0] * 12, "a"), (202, [float("nan")] * 12, "a"), (203, centres[0], None), (204, [None] * 12, "b"), (205, centres[0], None)]


@pytest.fixture(scope="module")
def folder(spark):
    base = tempfile.mkdtemp(prefix="corpus-")
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, source string")
    docs = docs.select("doc_id", "text", F.lit("en").alias("lang"), "source", F.length("text").cast("int").alias("n_chars"))
    tables = {
        "documents": docs.repartition(4),
        "labels": docs.where("doc_id % 3 > 0").select("doc_id", F.expr("int(text IS NOT NULL AND text NOT LIKE '%!!%')").alias("quality"), F.lit(0).alias("toxic")),
        "benchmark": spark.createDataFrame(ITEMS, "item_id long, text string"),
        "embeddings": spark.createDataFrame(vectors(), "vec_id long, embedding array<float>, label string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{base}/{name}.parquet")
    return base


def answers(frame) -> dict:
    found = frame.collect()
    out = {r[0]: r for r in found}
    assert len(out) == len(found)
    return out


def components(nodes: list, links: list[tuple]) -> dict:
    """The smallest node that each node reaches."""
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_personal_data_follows_the_patterns(spark, folder):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def fits(kind: str, match: str) -> bool:
        digits = [int(c) for c in match if c in "0123456789"]
        luhn = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(p) <= 255 for p in re.findall(r"[0-9]+", match)), "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]

    got, seen = answers(corpus.personal_data_spans(spark, folder)), Counter()
    for doc_id, text, _ in DOCS:
        spans = [(kind, m.start(), m.end()) for kind, p in patterns.items() for m in re.finditer(p, text or "") if fits(kind, m.group())]
        assert [got[doc_id][f"n_{kind}"] for kind in patterns] == [sum(s[0] == kind for s in spans) for kind in patterns]
        joined = ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)
        assert got[doc_id]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert {f"{kind}:{a}:{b}" for kind, a, b in spans} <= set(got[doc_id]["spans"].split(","))
        seen.update(s[0] for s in spans)
    assert set(seen) == set(patterns)


def test_the_mix_meets_its_targets(spark, folder):
    got = answers(corpus.source_mix(spark, folder))
    source = {k: s for k, _, s in DOCS}
    whole = Counter()
    for doc_id, size in SIZES.items():
        whole[source[doc_id]] += size
        assert got[doc_id]["size"] == size and 0 <= got[doc_id]["taken"] <= 2 * size
    weight = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1], strict=True))
    left, open_sources, target = 1.5 * sum(whole.values()), set(weight), {}
    while full := [s for s in open_sources if left * weight[s] / sum(weight[o] for o in open_sources) > 2 * whole[s]]:
        target |= {s: 2 * whole[s] for s in full}
        left -= sum(target[s] for s in full)
        open_sources -= set(full)
    target |= {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
    taken = Counter()
    for doc_id, row in got.items():
        assert row["source_size"] == whole[source[doc_id]] and row["target"] == pytest.approx(target[source[doc_id]])
        taken[source[doc_id]] += row["taken"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in weight)


def test_shards_are_even_and_numbered(spark, folder):
    got = answers(corpus.document_shards(spark, folder))
    slots, homes = defaultdict(list), defaultdict(set)
    for doc_id, text, _ in DOCS:
        row, raw = got[doc_id], (text or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(raw) + 16, zlib.crc32(raw), "bytes", None)
        slots[row["shard"]].append(row["slot"])
        homes[text or ""].add(row["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and max(slots) < 40
    assert all(len(s) == 1 for s in homes.values())


def test_similar_texts_equal_all_pairs(spark, folder):
    shingles = {}
    for doc_id, text, _ in DOCS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        shingles[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    ids = list(shingles)
    links = [(a, b) for a in ids for b in ids if a < b and shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])]
    group = components(ids, links)
    got = answers(corpus.similar_text(spark, folder))
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in got.items()} == {k: (len(shingles[k]), group[k]) for k in ids}


def test_similar_embeddings_equal_all_pairs(spark, folder):
    import numpy as np

    whole = {k: np.array(v, dtype=np.float32).astype(float) for k, v, label in vectors() if v and label and None not in v and np.isfinite(v).all() and any(v)}
    label = {k: name for k, _, name in vectors()}
    unit = {k: v / np.linalg.norm(v) for k, v in whole.items()}
    links = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.93]
    assert len(links) > 20
    group, count = components([k for k, _, _ in vectors()], links), Counter(n for link in links for n in link)
    got = answers(corpus.similar_embeddings(spark, folder))
    assert {k: tuple(r)[1:4] for k, r in got.items()} == {k: (count[k], g, g == k) for k, g in group.items()}


def test_quality_is_learned_from_two_thirds(spark, folder):
    got = answers(corpus.document_quality(spark, folder))
    assert set(got) == set(SIZES)
    right = []
    for doc_id, text, _ in DOCS:
        row = got[doc_id]
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1) and 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.5)
        if row["held_out"] and len(text or "") > 200:
            right.append(row["predicted"] == int("!!" not in text))
    assert sum(right) >= 0.95 * len(right) > 0


def test_token_ids_follow_the_vocabulary(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    got, start = answers(corpus.token_ids(spark, folder)), 0
    for doc_id, text, _ in sorted(DOCS, key=lambda d: d[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(got[doc_id])[1:] == (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)


def test_rearranged_texts_come_back(spark, folder):
    got = answers(corpus.middle_last(spark, folder))
    for doc_id, text, _ in DOCS:
        assert got[doc_id]["n"] == len(text or "") and got[doc_id]["restored_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert {r["form"] for r in got.values()} == {"plain", "psm", "spm"}


def test_other_queries_answer(spark, folder):
    leaks = {(r["doc_id"], r["item_id"]) for r in corpus.benchmark_leaks(spark, folder).collect()}
    assert leaks == {(k, i) for k, t, _ in DOCS for i, item in ITEMS[:2] if item in (t or "").lower()}
    assert len(leaks) == 2
    repeated = {r["doc_id"] for r in corpus.repeated_text(spark, folder).collect()}
    shared = {k for k, t, _ in DOCS if prose(2, 60) in (t or "")}
    assert len(shared) == 5 and shared <= repeated
    assert corpus.license_notices(spark, folder).count() == 0
    assert set(answers(corpus.document_token_counts(spark, folder))) == set(SIZES)


def test_every_stage_works_on_what_is_left(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.where("doc_id < 5").withColumn("doc_id", F.lit(None).cast("long")).unionAll(docs.where("text IS NULL OR doc_id IN (20, 21)"))
    docs = docs.unionAll(odd).withColumn("score", F.lit("clash")).withColumn("placed", F.lit(1))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
        kept = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert kept.columns[: len(docs.columns)] == docs.columns and kept.count() > 0, name
        docs = kept if name != "shards" else docs
        held = {r["text"] for r in docs.select("text").collect()}
        if name == "quality classifier":
            assert not any("!!" in (t or "") for t in held) and prose(600, 60) in held
        if name == "near duplicates":
            assert docs.where("text = 'copied text'").count() == 1
        if name == "benchmark decontamination":
            assert not any(ITEMS[k][1] in (t or "").lower() for t in held for k in (0, 1))


def test_the_pipeline_returns_a_clean_corpus(spark, folder):
    done = corpus_pipeline.run(spark, folder)
    rows = done.collect()
    assert rows and not any("!!" in r["text"] or ITEMS[0][1] in r["text"] for r in rows)
    assert {r["placed"]["shard"] for r in rows} <= set(range(corpus_pipeline.SHARDS))
