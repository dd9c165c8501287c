"""Word pairs, standing in the friend network, distinct selections and visits."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile

import numpy as np
import pytest

from oracle import assert_same, duck
from reviewlens.operators import ids
from reviewlens.operators.distinct_selection import distinct_selection
from reviewlens.operators.influence import influence
from reviewlens.operators.phrases import phrases
from reviewlens.plans import dashboard, people, streams, text
from reviewlens.streaming import jobs


@pytest.mark.parametrize("module, name", [(text, "review_phrases"), (dashboard, "selection_distinct_businesses"), (streams, "request_sessions")])
def test_queries_equal_their_sql(spark, sf01_dir, odd_dir, module, name):
    for path in (sf01_dir, odd_dir):
        assert_same(getattr(module, name)(spark, path), duck(path), getattr(module, f"{name.upper()}_SQL"))


def test_phrase_scores_by_hand(spark):
    # Twelve pairs "ice cream"; "the", "a", commas and digits keep other words apart.
    texts = ["Ice\n cream, the ice"] * 6 + ["ICE cream 5 cream"] * 6 + ["warm soup. Soup a warm"] * 8 + [None, "", "ice"]
    docs = spark.createDataFrame([("good", t) for t in texts], "polarity string, text string")
    stops = spark.createDataFrame([(" The ",)], "word string")
    got = {(r["word_1"], r["word_2"]): r for r in phrases(docs, stops, 1).collect()}
    assert set(got) == {("ice", "cream"), ("warm", "soup")}
    # Both pairs always stand together: 12 and 8 of 20 pairs.
    want = 2 * (12 * math.log(20 / 12) + 8 * math.log(20 / 8))
    for pair, count in ((("ice", "cream"), 12), (("warm", "soup"), 8)):
        assert got[pair]["occurrences"] == count and got[pair]["score"] == pytest.approx(want)
    assert phrases(docs.limit(0), stops, 1).count() == 0


def solved(lists: list) -> dict:
    """Influence by solving the equations of all users at once."""
    place, n = {user: k for k, (user, _) in enumerate(lists)}, len(lists)
    walk = np.full((n, n), 1 / n)
    listed = np.zeros(n, dtype=int)
    for k, (_, friends) in enumerate(lists):
        known = sorted({place[f] for f in friends or [] if f in place} - {k})
        if known:
            walk[:, k] = 0
            walk[known, k] = 1 / len(known)
            listed[known] += 1
    values = np.linalg.solve(np.eye(n) - 0.85 * walk, np.full(n, 0.15 / n))
    return {user: (values[k], listed[k]) for user, k in place.items()}


def assert_influence(rows: list, lists: list) -> None:
    want = solved(lists)
    assert len(rows) == len(want) and sum(r["influence"] for r in rows) == pytest.approx(1, abs=1e-3)
    for r in rows:
        assert r["influence"] == pytest.approx(want[r["user_id"]][0], rel=1e-3) and r["listed_by"] == want[r["user_id"]][1]


def test_influence_solves_its_equations(spark, odd_dir):
    assert_influence(people.reviewer_influence(spark, odd_dir).collect(), duck(odd_dir).execute("SELECT user_id, friends FROM users").fetchall())


def test_influence_in_chains_rings_and_stars(spark):
    lists = [(f"ring{k}", [f"ring{(k + 1) % 5}"]) for k in range(5)] + [(f"chain{k}", [f"chain{k + 1}", "nobody"]) for k in range(9)]
    lists += [("chain9", None), ("alone", []), ("self", ["self", "self"]), ("two", ["star", "star", None, "two"]), ("star", ["two"])]
    lists += [(f"fan{k}", ["star"]) for k in range(30)]
    users = spark.createDataFrame(lists, "user_id string, friends array<string>")
    assert_influence(influence(users, ids.user_dictionary(users, 0)).collect(), lists)
    for none in (users.limit(0), users.where("user_id LIKE 'alone'")):
        assert [r["influence"] for r in influence(none, ids.user_dictionary(none, 0)).collect()] == [1.0] * none.count()


def test_distinct_selection_by_hand(spark):
    fact = [("u", "b1", "Food", 5), ("u", "b1", "Food", 5), ("v", "b1", "Food", 1), ("v", "b2", "Food", None), ("v", "b3", "Pets", 1), ("u", "b4", None, 5)]
    sessions = {
        "all": ("u", None, [], 4, 2), "stars": ("v", [1, 1, 5], None, 3, 2), "both": ("u", [1], ["Food", "Food"], 1, 0),
        "case": ("u", None, ["food"], 0, 0), "padded": (" u", [5], None, 2, 0), "nobody": (None, [5, None], None, 2, 0), "two": ("v", None, ["Pets", "Food"], 3, 3),
    }
    rows = [(key, *values[:3]) for key, values in sessions.items()]
    table = spark.createDataFrame(rows, "session_id string, user_id string, star_filter array<int>, category_filter array<string>")
    facts = spark.createDataFrame(fact, "user_sid string, business_sid string, business_category string, user_rate_stars int")
    got = {r[0]: tuple(r)[1:] for r in distinct_selection(table, facts, 4).collect()}
    assert got == {key: values[3:] for key, values in sessions.items()}
    assert {tuple(r)[1:] for r in distinct_selection(table, facts.limit(0), 4).collect()} == {(0, 0)}


def test_visits_join_when_late_requests_arrive(spark):
    draw, start = random.Random(3), dt.datetime(2019, 5, 1)
    rows = [(f"r{k}", draw.choice(["busy", "busy", "b", "c", " c", None]), start + dt.timedelta(minutes=draw.randrange(60 * 24 * 60))) for k in range(200)]
    # Exactly a day apart is still one visit, a second more is not.
    rows += [("e1", "edge", start), ("e2", "edge", start + dt.timedelta(days=1)), ("e3", "edge", start + dt.timedelta(days=2, seconds=1))]
    draw.shuffle(rows)
    schema = "request_id string, user_id string, requested_at timestamp"
    folder, work = tempfile.mkdtemp(prefix="stream-requests-"), tempfile.mkdtemp(prefix="stream-work-")

    def arrive(name: str, part: list) -> None:
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(folder, name))

    def run() -> None:
        requests = jobs.read_stream(spark, f"{folder}/*", spark.createDataFrame([], schema).schema, max_bytes=1)
        jobs.run_to_end(jobs.request_sessions_stream(requests, f"{work}/table", f"{work}/checkpoint", available_now=True))

    arrive("part0", rows[:80])
    arrive("part1", rows[80:130])
    run()
    # After a restart: the rest, and retries of requests that were counted before.
    arrive("part2", rows[100:] + rows[:20])
    run()
    visits: dict = {}
    for _, user, at in sorted((r for r in rows if r[1] is not None), key=lambda r: r[2]):
        own = visits.setdefault(user, [])
        if own and at - own[-1][1] <= dt.timedelta(days=1):
            own[-1][1:] = [at, own[-1][2] + 1]
        else:
            own.append([at, at, 1])
    got = {tuple(r) for r in jobs.read_snapshot(spark, f"{work}/table").select("user_id", "started_at", "ended_at", "requests").collect()}
    assert got == {(user, *visit) for user, own in visits.items() for visit in own}
