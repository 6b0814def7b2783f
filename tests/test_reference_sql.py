"""Every catalog job equals its reference SQL (run on DuckDB) over the real tables."""

import pytest
from conftest import duck_views

from ordermill import catalog
from ordermill.catalog_sql import REFERENCE_SQL
from ordermill.testing import diff

CATALOG_JOBS = sorted(n for n in REFERENCE_SQL if hasattr(catalog, n))
# The jobs most sensitive to nulls, repeated rows and repeated keys, also run on the odd copy.
ODD_JOBS = [
    "raw_scan_typed",
    "clean_order_lines",
    "quarantine_split",
    "dim_geography",
    "dim_customer",
    "fact_order_header",
    "primary_key_check",
    "foreign_key_check",
    "duplicate_line_items",
    "constant_columns",
    "late_flag_consistency",
    "crosstab_status_by_deviation",
    "describe_numeric",
    "on_time_rate",
    "late_share_alerts",
    "products_ordered_together",
]


def _check(spark, folder, name):
    left = getattr(catalog, name)(spark, folder).toPandas()
    right = duck_views(folder).sql(REFERENCE_SQL[name]).df()
    assert set(left.columns) <= set(right.columns)
    spark_only, sql_only = diff(left, right)
    assert not spark_only and not sql_only, (list(spark_only.items())[:3], list(sql_only.items())[:3])


@pytest.mark.parametrize("name", CATALOG_JOBS)
def test_matches_reference_small(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", ODD_JOBS)
def test_matches_reference_odd(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name)
