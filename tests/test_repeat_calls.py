"""A later call in the same session sees what has landed since the earlier one."""

import builders as B

from ordermill import catalog
from ordermill.functions.dates import parse_export_timestamp
from ordermill.operators.profiling import crosstab


def test_new_landings_are_seen(spark, tmp_path):
    folder = str(tmp_path)
    B.places(spark).write.parquet(f"{folder}/place_names.parquet")
    B.landings(spark, [(1, "raw/", "a.csv", 0)]).write.parquet(f"{folder}/landed_files.parquet")
    B.lines(spark, [{"order_item_id": 1, "order_city": "Lund"}]).write.parquet(f"{folder}/order_lines.parquet")
    assert catalog.dim_geography(spark, folder).count() == 1
    B.landings(spark, [(2, "raw/", "b.csv", 1)]).write.mode("append").parquet(f"{folder}/landed_files.parquet")
    later = B.lines(spark, [{"order_item_id": 2, "order_city": "Oslo", "drop_id": 2}])
    later.write.mode("append").parquet(f"{folder}/order_lines.parquet")
    assert catalog.dim_geography(spark, folder).count() == 2
    assert catalog.drop_zone_listing(spark, folder).count() == 2
    assert catalog.attach_geography_key(spark, folder).where("Geography_Key is null").count() == 0
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_crosstab_has_no_limit_on_values(spark):
    wide = spark.range(12_000).selectExpr("id % 2 as a", "id as b")
    grid = crosstab(wide, "a", "b")
    assert grid.count() == 24_000
    assert grid.agg({"lines": "sum"}).first()[0] == 12_000


def test_dates_are_whole_texts(spark):
    texts = ["1/9/2023 22:21", "1/9/2023 22:21\n", "2023-01-09 22:21:00.5", "2023-01-09 22:21:00\n", " 1/9/2023 22:21"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = [r.p for r in rows.orderBy("i").select(parse_export_timestamp("t").alias("p")).collect()]
    assert [p is not None for p in parsed] == [True, False, True, False, False]
