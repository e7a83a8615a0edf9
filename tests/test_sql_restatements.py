"""Tests that queries expressible in SQL match their reference SQL on data with edge cases and a hot key."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from flatgauge import plans
from flatgauge.plans.sql import load_query_statements
from tests.comparing import load_duckdb

STATEMENTS = load_query_statements()

# Physical operators that compare all row pairs or run row-at-a-time Python UDFs.
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def get_query_by_name(name):
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        query = getattr(importlib.import_module(module_info.name), name, None)
        if getattr(query, "__module__", None) == module_info.name:
            return query
    raise LookupError(name)


@pytest.fixture(scope="module")
def duck(odd_dir):
    return load_duckdb(odd_dir)


@pytest.fixture(scope="module")
def results(spark, odd_dir, request):
    """Run the selected queries concurrently, since a single small query leaves most cores idle."""

    def run_query(name):
        result_df = get_query_by_name(name)(spark, odd_dir)
        return result_df, result_df.toArrow()

    selected = {item.name for item in request.session.items}
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name)
        for name in STATEMENTS
        if f"test_query_equals_its_sql[{name}]" in selected
    }
    pool.shutdown(cancel_futures=True)


def test_region_and_range_filters_are_pushed_down_and_unused_columns_pruned(
    spark, small_dir, capsys
):
    get_query_by_name("split_spatial_holdout")(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(regio1,Velmark)" in plan
        and "GreaterThanOrEqual(base_rent,100.0)" in plan
    )
    assert "description" not in plan and "year_constructed" not in plan
