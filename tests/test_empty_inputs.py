"""On empty inputs, each query must return no rows, report zeros, or fail its quality check."""

import pytest

from starshelf.errors import QualityCheckError
from starshelf.registry import entry_points
from tests.support import write_data_folder

REPORT_ROW_COUNTS = {
    "stage_parquet": 2,
    "load_warehouse": 8,
    "check_non_empty": 8,
    "warehouse_integrity_checks": 8,
    "audit_stored_warehouse": 16,
    "backtest_recommendations": 7,
}
UNCHECKED_QUERIES = {
    "flatten_related",
    "flatten_sales_rank",
    "flatten_categories",
    "warehouse_sql",
}
BUILD_QUERIES = {*entry_points("warehouse"), "warehouse_from_text", "refresh_warehouse"}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("query", entry_points().values())
@pytest.mark.parametrize(("data", "session"), [("empty_dir", "plain_session")])
def test_empty_inputs(query, outcome):
    if query.__name__ in BUILD_QUERIES - UNCHECKED_QUERIES - set(REPORT_ROW_COUNTS):
        assert isinstance(outcome.exception(), QualityCheckError)
    else:
        rows = outcome.result().rows
        counts = [
            next(value for value in row if not isinstance(value, str)) for row in rows
        ]
        assert counts == [0] * REPORT_ROW_COUNTS.get(query.__name__, 0)
