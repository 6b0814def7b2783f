"""Order-dependent building blocks on generated rows."""

from pyspark.sql import functions as F

from ordermill.operators.ordering import keep_first, number_rows


def test_number_rows_is_dense_across_many_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.lit("x").alias("v"))
        got = number_rows(df, ["k"], "n").select("k", "n").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted((r.k, r.n) for r in got) == [(k, k + 1) for k in range(5000)]


def test_keep_first_takes_whole_first_row_of_a_hot_key(spark):
    rows = [(1, i, f"v{i}", None if i == 0 else i) for i in range(2000)] + [(2, 5, "w", 1)]
    df = spark.createDataFrame(rows, "key bigint, pos bigint, a string, b bigint").repartition(7)
    got = {r.key: (r.a, r.b) for r in keep_first(df, ["key"], ["key", "a", "b"], order=["pos"]).collect()}
    assert got == {1: ("v0", None), 2: ("w", 1)}
