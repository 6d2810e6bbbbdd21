"""Tests that every query matches its reference SQL and uses plans that scale to large inputs."""

import re

import pytest

from starshelf.registry import entry_points
from starshelf.specs import has_sql, sql_for
from tests.support import to_multiset, run_duckdb

QUERIES = [
    pytest.param(query, id=name)
    for name, query in entry_points().items()
    if has_sql(query)
]
FORBIDDEN_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|BatchEvalPython"
SINGLE_PARTITION_SORT_PATTERN = r"Sort \[.*\n.*Exchange SinglePartition"


@pytest.mark.parametrize("query", QUERIES)
@pytest.mark.parametrize(
    ("data", "session"),
    [("sample_dir", "plain_session"), ("odd_dir", "large_input_session")],
)
def test_query_matches_reference_sql(query, outcome):
    run = outcome.result()
    columns, expected = run_duckdb(run.data_dir, sql_for(query))
    assert expected
    assert run.columns == columns
    assert to_multiset(run.rows) == to_multiset(expected)


@pytest.mark.parametrize("query", entry_points().values())
@pytest.mark.parametrize(("data", "session"), [("odd_dir", "large_input_session")])
def test_plans_avoid_cross_joins_broadcasts_and_single_partition_sorts(query, outcome):
    plans = "".join(outcome.result().plans)
    assert plans
    assert not re.findall(
        f"{FORBIDDEN_PLAN_PATTERN}|{SINGLE_PARTITION_SORT_PATTERN}", plans
    )
    # Broadcast hints are only used for tables with one row per sort slice.
    assert all("_slice" in join for join in re.findall("BroadcastHashJoin .*", plans))
