"""Check each query's output schema, and compare its result with the equivalent SQL where available."""

import re
from pathlib import Path

import pytest

from celltrail.queries import (
    get_query_catalogue,
    load_equivalent_sql,
    has_equivalent_sql,
    models,
)
from tests.support import assert_same_rows, parametrize_queries, get_query_plan

QUERIES = get_query_catalogue()
COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


@parametrize_queries(
    *(query for name, query in QUERIES.items() if has_equivalent_sql(name))
)
def test_query_matches_equivalent_sql(query, result, data):
    expected = data.run(load_equivalent_sql(query.__name__))
    assert result.columns == expected.columns
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result)
    )
    assert_same_rows(result, expected.fetchall())


@parametrize_queries(*QUERIES.values())
@pytest.mark.parametrize("data", ["empty"], indirect=True)
def test_empty_input_returns_expected_schema_and_row_count(query, result):
    assert ", ".join(map(" ".join, result.dtypes)) == COLUMNS[query.__name__]
    n_model_configs = 26
    assert len(result.collect()) == (
        n_model_configs if query is models.model_comparison else 0
    )
