"""Test that every plan handles empty input tables."""

import pytest

from tests.rows import add_rows
from tests.support import records, side_by_side
from tideglass.plans.index import get_unattended_plans
from tideglass.sources.schemas import TABLES

PLANS = get_unattended_plans()


@pytest.fixture(scope="module")
def empty_runs(request, spark, world_rows, tmp_path_factory):
    tables = dict.fromkeys(TABLES, []) | {"model_weights": world_rows["model_weights"]}
    data_dir = add_rows(tmp_path_factory.mktemp("empty"), **tables)
    with side_by_side(
        request, lambda name: records(PLANS[name](spark, data_dir))
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", PLANS)
def test_empty_input_returns_no_rows_except_for_event_summary(empty_runs, name):
    expected = [[0, 0.0, 0.0, 0, "N/A", "N/A"]] if name == "event_summary" else []
    assert [list(row.values()) for row in empty_runs[name].result()] == expected
