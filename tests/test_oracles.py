"""Every query with a checking SQL statement returns exactly what DuckDB computes from it."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, duck
from reviewlens.plans import facts, text

_FUNCTION = {"primary_category": "primary_category_query"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, request.param)
    return path, duck(path)


def test_primary_category_matches_sql(spark, folder):
    path, con = folder
    assert_same(facts.primary_category_query(spark, path), con, facts.PRIMARY_CATEGORY_SQL)
