"""Physical plans: every job stays in the JVM, and scans are pruned and filtered."""

import inspect

import pytest

from ordermill import catalog

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(catalog, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == catalog.__name__
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_plan(spark, data_root, name):
    plan = _plan(getattr(catalog, name)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_lineitem_fact_scan_is_pruned_and_filtered(spark, data_root):
    df = catalog.fact_order_lineitem(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_lines" in line]
    assert scans
    # The line-item fact never needs personal or catalogue text columns.
    assert all("customer_email" not in s and "product_description" not in s for s in scans)


def test_landing_rules_reach_the_scan(spark, data_root):
    plan = _plan(catalog.raw_scan_typed(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(dir,raw/)" in plan and "StringEndsWith(file_name,.csv)" in plan


@pytest.mark.parametrize("name", ["on_time_rate", "order_volume_by_market", "fact_order_lineitem"])
def test_lines_are_scanned_once(spark, data_root, name):
    """No pass over the lines to number places that the result does not need."""
    plan = _plan(getattr(catalog, name)(spark, f"{data_root}/sf0.001"))
    assert plan.count("order_lines.parquet") == 1 and "ordered-rows" not in plan
