"""Tests for SQL-expressible corpus queries against their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from cupel.catalogue import load_expected_sql
from cupel.llm import queries
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.repeated_passages])
def test_query_matches_reference_sql(spark, medium_shop, query):
    assert_matches_sql(query(spark, medium_shop), load_expected_sql(query), medium_shop)
