"""Property tests against plain-Python versions of the same rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reviewlens.functions.categories import TOP_LEVEL_CATEGORIES, primary_category
from reviewlens.operators import ids

TAGS = list(TOP_LEVEL_CATEGORIES[:6]) + ["restaurants", " Food", "Pizza", "", "Others"]


def _python_primary(tags):
    if not tags:
        return "Others"
    for c in TOP_LEVEL_CATEGORIES:
        if c in tags:
            return c
    return "Others"


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(TAGS), max_size=6)), min_size=1, max_size=40))
def test_primary_category_matches_python(spark, lists):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lists)], "i int, categories array<string>")
    got = dict(df.select("i", primary_category().alias("c")).collect())
    assert got == {i: _python_primary(t) for i, t in enumerate(lists)}


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.text(alphabet="aAbZ_-é9 ", min_size=0, max_size=5), min_size=1, max_size=60),
    st.integers(min_value=1, max_value=9),
    st.integers(min_value=0, max_value=50),
)
def test_dense_ids_match_sorted_keys(spark, keys, parts, offset):
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "key string")
    got = dict(ids.dense_ids(df, "key", partitions=parts, offset=offset).table.collect())
    ordered = sorted(set(keys), key=lambda s: s.encode("utf-8"))
    assert got == {k: offset + i for i, k in enumerate(ordered)}
