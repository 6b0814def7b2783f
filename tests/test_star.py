"""Star building, quarantine and key checks on small hand-built lines (made-up values)."""

import builders as B
from pyspark.sql import functions as F

from ordermill import staging
from ordermill.operators import star, validation
from ordermill.schema import DIM_CUSTOMER, DIM_GEOGRAPHY, FACT_ORDER_HEADER, FACT_ORDER_LINEITEM, STAR_TABLES, star_ddl


def _star(spark, rows, landings=None):
    return star.build_star(B.lines(spark, rows), landings if landings is not None else B.one_landing(spark), B.places(spark))


def test_unknown_city_and_bad_date_are_quarantined(spark):
    rows = [
        {"customer_state": "95758", "customer_city": "CA", "customer_zipcode": None},
        {"customer_city": "Unknown"},
        {"customer_city": None},
        {"order_date": "13/45/2018 2:56"},
        {"order_date": "13/45/2018 2:56", "customer_city": "Unknown"},
        {},
    ]
    s = _star(spark, rows)
    got = {r.line_no: (r.quarantined, r.reason) for r in star.quarantine_split(s.keyed).collect()}
    assert got == {
        1: (True, "unknown_city"),
        2: (True, "unknown_city"),
        3: (False, None),
        4: (True, "bad_date"),
        5: (True, "bad_date"),
        6: (False, None),
    }
    assert s.clean.count() + s.rejected.count() == len(rows)


def test_geography_nulls_and_spellings_fall_together(spark):
    rows = [
        {"order_city": "Tokio"},
        {"order_city": "Tokyo"},
        {"order_city": None, "order_id": 2},
        {"order_city": "Unknown", "order_id": 3},
        {"order_city": "N/A", "order_id": 4},
        {"market": None, "order_id": 5, "customer_city": "Unknown"},
    ]
    s = _star(spark, rows)
    dim = {r.Geography_Key: (r.market, r.order_city) for r in s.tables[DIM_GEOGRAPHY].collect()}
    assert dim == {1: ("EMEA", "Tokyo"), 2: ("EMEA", "Unknown"), 3: ("Unknown", "City")}
    keys = star.attach_geography_key(s.keyed.drop("Geography_Key"), s.tables[DIM_GEOGRAPHY])
    assert keys.count() == len(rows) and keys.where(F.col("Geography_Key").isNull()).count() == 0


def test_keys_follow_landing_order_not_file_name(spark):
    rows = [
        {"drop_id": 2, "line_no": 1, "order_city": "Second"},
        {"drop_id": 1, "line_no": 1, "order_city": "First"},
        {"drop_id": 1, "line_no": 2, "order_city": "Third"},
    ]
    landings = B.landings(spark, [(1, "raw/", "z.csv", 0), (2, "raw/", "a.csv", 5)])
    dim = {r.order_city: r.Geography_Key for r in _star(spark, rows, landings).tables[DIM_GEOGRAPHY].collect()}
    assert dim == {"First": 1, "Third": 2, "Second": 3}


def test_first_clean_line_wins_whole(spark):
    rows = [
        {"customer_id": 7, "customer_zipcode": None, "longitude": 1.0, "order_id": 1, "customer_city": "Unknown"},
        {"customer_id": 7, "customer_zipcode": None, "longitude": 2.0, "order_id": 1, "sales_per_customer": 10.0},
        {"customer_id": 7, "customer_zipcode": "11111", "longitude": 3.0, "order_id": 1, "sales_per_customer": 20.0},
    ]
    s = _star(spark, rows)
    cust = s.tables[DIM_CUSTOMER].collect()
    assert [(r.customer_zipcode, r.longitude) for r in cust] == [(None, 2.0)]
    header = s.tables[FACT_ORDER_HEADER].collect()
    assert [r.sales_per_customer for r in header] == [10.0]
    assert s.tables[FACT_ORDER_LINEITEM].count() == 2


def test_order_with_only_quarantined_lines_is_absent(spark):
    s = _star(spark, [{"order_id": 9, "customer_city": "Unknown"}, {"order_id": 10}])
    assert [r.order_id for r in s.tables[FACT_ORDER_HEADER].collect()] == [10]


def test_key_checks_report_repeats_and_orphans(spark):
    rows = [
        {"order_item_id": 1},
        {"order_item_id": 1},
        {"order_item_id": 2, "product_card_id": 56, "order_item_cardprod_id": 56, "product_category_id": 99},
    ]
    s = _star(spark, rows)
    pk = [(r.table_name, r.key_value, r.rows) for r in validation.primary_key_check(s.tables).collect()]
    assert pk == [("Fact_Order_LineItem", 1, 2)]
    fk = [(r.child_table, r.child_column, r.fk_value) for r in validation.foreign_key_check(s.tables).collect()]
    assert fk == [("Dim_Product", "product_category_id", 99)]
    report = validation.star_integrity_report(s.tables).collect()
    assert sorted(r.check for r in report) == ["foreign", "primary"]


def test_clean_star_passes_checks(spark):
    s = _star(spark, [{"order_item_id": 1}, {"order_item_id": 2, "order_id": 2}])
    assert validation.primary_key_check(s.tables).isEmpty()
    assert validation.foreign_key_check(s.tables).isEmpty()


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from ordermill import catalog

    folder = f"{data_root}/sf0.001"
    before = sorted(catalog.dim_geography(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(catalog.dim_geography(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_geography_keys_are_dense(spark, data_root):
    from ordermill import catalog

    keys = sorted(r.Geography_Key for r in catalog.dim_geography(spark, f"{data_root}/sf0.001").collect())
    assert keys == list(range(1, len(keys) + 1))


def test_key_checks_give_each_task_few_keys(spark, monkeypatch):
    usual, during = spark.conf.get(staging.SHARE_BYTES), []

    def watched(df, name):
        during.append(spark.conf.get(staging.SHARE_BYTES))
        return staging.staged(df, name)

    monkeypatch.setattr(validation, "staged", watched)
    keys = {name: spark.createDataFrame([], star_ddl(name)) for name in STAR_TABLES}
    assert validation.star_integrity_report(keys).count() == 0
    assert during == ["4m"] and spark.conf.get(staging.SHARE_BYTES) == usual
