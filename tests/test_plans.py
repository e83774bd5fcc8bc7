"""Tests for each plan against its reference SQL on sample, edge-case and empty datasets."""

import importlib
import importlib.util

import pytest

from marketvane.plans.catalog import discover_plans
from tests.compare import assert_same_rows, run_sql


def _get_plan_sql(name: str) -> str | None:
    module = f"{discover_plans()[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


SQL_STATEMENTS = {
    name: sql for name in discover_plans() if (sql := _get_plan_sql(name))
}


@pytest.mark.parametrize("plan", SQL_STATEMENTS)
@pytest.mark.parametrize("market", ["sample", "awkward", "empty"])
def test_plan_matches_reference_sql(plan, data_dir, result):
    assert_same_rows(result, run_sql(data_dir, SQL_STATEMENTS[plan]))


@pytest.mark.parametrize("plan", SQL_STATEMENTS)
@pytest.mark.parametrize("market", ["awkward"])
def test_edge_case_input_produces_rows(result):
    assert result.num_rows > 0


@pytest.mark.parametrize("plan", sorted(set(discover_plans()) - set(SQL_STATEMENTS)))
@pytest.mark.parametrize("market", ["empty"])
def test_empty_input_produces_no_rows(result):
    assert result.num_rows == 0
