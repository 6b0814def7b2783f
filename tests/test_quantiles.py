"""Exact quantiles from value counts that are spread over many partitions."""

import numpy as np
import pytest

from ordermill.operators import profiling


@pytest.mark.parametrize("partitions", [1, 40])
def test_describe_numeric_matches_numpy(spark, partitions):
    rng = np.random.default_rng(1)
    rows = [(int(a), float(b), None if i % 3 else 7.5, None) for i, (a, b) in enumerate(zip(rng.zipf(1.6, 2001) % 500, rng.normal(size=2001) * 1e9, strict=True))]
    df = spark.createDataFrame(rows, "a bigint, b double, c double, d double").repartition(8)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r["column_name"]: r for r in profiling.describe_numeric(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for i, name in enumerate("abc"):
        values = np.array([r[i] for r in rows if r[i] is not None], float)
        want = [len(values), values.mean(), values.std(ddof=1), values.min(), *np.quantile(values, [0.25, 0.5, 0.75]), values.max()]
        assert list(got[name][1:]) == pytest.approx(want, rel=1e-12, abs=1e-6), name
    assert tuple(got["d"][1:]) == (0, *[None] * 7)
