"""Profiles: exact statistics, zero-filled cross-tabs and the approximate profiles' bounds."""

import builders as B
from pyspark.sql import functions as F

from ordermill import catalog
from ordermill.operators import profiling


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    [r] = profiling.describe_numeric(df, ["x"]).collect()
    assert (r["count"], r.q25, r.q50, r.q75, r.min, r.max) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)
    empty = spark.createDataFrame([(None,)], "x double")
    [e] = profiling.describe_numeric(empty, ["x"]).collect()
    assert e["count"] == 0 and e.mean is None and e.q50 is None and e.std is None


def test_crosstab_fills_zeros_and_drops_nulls(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 3), ("c", None)], "s string, d bigint")
    got = sorted(tuple(r) for r in profiling.crosstab(df, "s", "d").collect())
    assert got == [("a", 1, 1), ("a", 2, 1), ("b", 1, 1), ("b", 2, 0)]


def test_constant_columns(spark):
    acc = B.lines(spark, [{"product_status": 0, "order_zipcode": None, "market": None}, {"product_status": 0, "order_zipcode": None}])
    got = {r.column_name: r.all_null for r in profiling.constant_columns(acc).collect()}
    assert got["product_status"] is False and got["order_zipcode"] is True
    assert "market" not in got and "order_item_id" in got


def test_approx_profiles_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cleaned = catalog.clean_order_lines(spark, folder)
    approx = {r.column_name: r for r in catalog.approx_numeric_quartiles(spark, folder).collect()}
    for name in ("sales", "order_item_quantity", "latitude", "Lead_Time_Deviation"):
        values = sorted(v[0] for v in cleaned.select(name).where(F.col(name).isNotNull()).collect())
        n = len(values)
        assert approx[name]["count"] == n
        for p, got in ((0.25, approx[name].q25), (0.5, approx[name].q50), (0.75, approx[name].q75)):
            ranks = [i for i, v in enumerate(values, start=1) if v == got]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n

    distinct = {r.column_name: r.approx_distinct for r in catalog.approx_distinct_counts(spark, folder).collect()}
    raw = catalog.raw_scan_typed(spark, folder)
    for name in ("customer_id", "order_item_id", "product_name", "order_zipcode", "sales"):
        exact = raw.select(name).where(F.col(name).isNotNull()).distinct().count()
        assert abs(distinct[name] - exact) <= 0.05 * exact

    top = catalog.approx_top_values(spark, folder)
    for name in ("market", "customer_city", "shipping_mode"):
        counts = {r[0]: r[1] for r in cleaned.where(F.col(name).isNotNull()).groupBy(name).count().collect()}
        n = sum(counts.values())
        reported = {r.value: r.est_lines for r in top.where(F.col("column_name") == name).collect()}
        assert all(v in reported for v, c in counts.items() if c >= 0.01 * n)
        assert all(counts[v] >= 0.005 * n and abs(est - counts[v]) <= 0.001 * n for v, est in reported.items())
