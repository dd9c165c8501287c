"""Physical-plan checks: pruning, pushdown, no Python in relational queries, no single-task windows."""

from __future__ import annotations

import pytest

from reviewlens.plans import dashboard, facts, graph, profiles, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


RELATIONAL = [
    (facts.city_review_fact, "city_review_fact"),
    (dashboard.category_histogram, "category_histogram"),
    (dashboard.facet_counts, "facet_counts"),
    (dashboard.reviewer_dashboard_summary, "reviewer_dashboard_summary"),
    (graph.graph_nodes, "graph_nodes"),
    (profiles.tag_frequency, "tag_frequency"),
    (text.user_terms_tfidf, "user_terms_tfidf"),
]


@pytest.mark.parametrize("fn,name", RELATIONAL, ids=[n for _, n in RELATIONAL])
def test_no_python_evaluation(spark, sf_dir, fn, name):
    plan = _plan(fn(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_fact_reads_no_review_text_and_pushes_filters(spark, sf_dir):
    plan = _plan(facts.city_review_fact(spark, sf_dir))
    assert "text:string" not in plan
    assert "IsNotNull(business_id)" in plan


def test_top_terms_limit_runs_before_the_shuffle(spark, sf_dir):
    plan = _plan(text.user_terms_tfidf(spark, sf_dir))
    assert "WindowGroupLimit" in plan


def test_dictionary_has_no_single_partition_window(spark, sf_dir):
    plan = facts.business_id_dictionary(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_shared_stages_follow_a_growing_table(spark, sf_dir):
    import os
    import shutil
    import tempfile

    from reviewlens.plans import facts

    folder = tempfile.mkdtemp(prefix="growing-")
    for name in ("business", "users", "review"):
        os.makedirs(f"{folder}/{name}.parquet")
        shutil.copy(f"{sf_dir}/{name}.parquet", f"{folder}/{name}.parquet/part-0.parquet")
    before = facts.business_id_dictionary(spark, folder).count()
    more = spark.read.parquet(f"{folder}/business.parquet").limit(3).selectExpr("* EXCEPT (business_id)", "concat('new-', uuid()) AS business_id")
    more.write.mode("append").parquet(f"{folder}/business.parquet")
    assert facts.business_id_dictionary(spark, folder).count() == before + 3
