"""Cleaning rules on small hand-built lines (values made up for the tests)."""

import datetime as dt

import builders as B
from pyspark.sql import functions as F

from ordermill.operators import cleaning
from ordermill.sources import drop_zone


def _accepted(spark, rows):
    return drop_zone.accepted_lines(B.lines(spark, rows), B.one_landing(spark))


def _clean(spark, rows, places=None):
    return cleaning.clean_lines(_accepted(spark, rows), places if places is not None else B.places(spark))


def test_date_forms_and_failures(spark):
    texts = [
        ("1/9/2023 22:21", dt.datetime(2023, 1, 9, 22, 21)),
        ("01/09/2023 07:05", dt.datetime(2023, 1, 9, 7, 5)),
        ("2023-01-09 22:21:00", dt.datetime(2023, 1, 9, 22, 21)),
        ("2/29/2024 0:00", dt.datetime(2024, 2, 29, 0, 0)),
        ("13/45/2024 2:56", None),
        ("2024-02-30 10:00:00", None),
        ("2023-01-13 08:16:00.000000", dt.datetime(2023, 1, 13, 8, 16)),
        ("2023-01-13 08:16:00.5", dt.datetime(2023, 1, 13, 8, 16, 0, 500000)),
        ("2023-01-13 08:16:00.", None),
        ("2023-01-13 08:16:00.1234567", None),
        (" 1/9/2023 22:21", None),
        ("1/9/2023 24:00", None),
        ("tbd", None),
    ]
    rows = [{"order_date": t, "shipping_date": None} for t, _ in texts] + [{"order_date": None, "shipping_date": None}]
    got = {r.line_no: r for r in cleaning.parse_order_dates(_accepted(spark, rows)).collect()}
    for i, (_, want) in enumerate(texts, start=1):
        assert got[i].order_ts == want
        assert got[i].date_ok == (want is not None)
    assert got[len(rows)].order_ts is None and got[len(rows)].date_ok


def test_missing_tokens_are_exact(spark):
    rows = [{"order_city": "N/A"}, {"order_city": " NA"}, {"order_city": "null"}, {"order_city": ""}, {"order_city": "n/a "}]
    got = [r.order_city for r in _accepted(spark, rows).orderBy("line_no").collect()]
    assert got == [None, " NA", None, None, "n/a "]


def test_zip_repair_reads_original_state(spark):
    rows = [
        {"customer_state": "95758", "customer_city": "CA", "customer_zipcode": None},
        {"customer_state": "91732", "customer_city": "CA", "customer_zipcode": "NA"},
        {"customer_state": "12345"},
        {"customer_state": None},
    ]
    got = _clean(spark, rows).orderBy("line_no").collect()
    assert (got[0].customer_zipcode, got[0].customer_city, got[0].customer_state) == ("95758", "Unknown", "CA")
    assert (got[1].customer_zipcode, got[1].customer_city, got[1].customer_state) == ("91732", "Unknown", "CA")
    assert (got[2].customer_state, got[2].customer_city, got[2].customer_zipcode) == ("12345", "Town", "00725")
    assert got[3].customer_state is None
    report = cleaning.repair_misplaced_zip(_accepted(spark, rows)).orderBy("line_no").collect()
    assert [(r.old_city, r.old_zipcode) for r in report] == [("CA", None), ("CA", None)]


def test_last_name_fill_and_zip_text(spark):
    got = _clean(spark, [{"customer_lname": None}, {"customer_lname": "NaN"}]).orderBy("line_no").collect()
    assert [r.customer_lname for r in got] == ["Unknown", "Unknown"]
    assert all(r.customer_zipcode == "00725" for r in got)


def test_region_whitespace_and_names(spark):
    raw = ["South of  USA", "\tSouth of USA", "West of USA ", " East of USA ", "US Center  ", "west of usa", " Far North"]
    got = [r.order_region for r in _clean(spark, [{"order_region": v} for v in raw]).orderBy("line_no").collect()]
    assert got == ["South US", "South US", "West US", "East US", "Central US", "west of usa", "Far North"]


def test_translation_domains_are_separate(spark):
    rows = [
        {"order_country": "Túnez", "order_city": "Túnez", "customer_country": "Estados de Katas"},
        {"order_country": "túnez", "order_city": "Tokio", "customer_country": None},
        {"order_country": "Atlantis", "order_city": "Tokyo", "customer_country": "Estados de Katas "},
    ]
    got = _clean(spark, rows).orderBy("line_no").collect()
    assert [(r.order_country, r.order_city, r.customer_country) for r in got] == [
        ("Tunisia", "Tunis", "Katas"),
        ("túnez", "Tokyo", None),
        ("Atlantis", "Tokyo", "Estados de Katas "),
    ]


def test_lookup_copies_do_not_multiply_lines(spark):
    places = B.places(spark, [("country", "Túnez", "Tunisia"), ("country", "Túnez", "Tunisia")])
    assert _clean(spark, [{"order_country": "Túnez"}], places).count() == 1


def test_deviation_and_dropped_columns(spark):
    rows = [{"days_for_shipping_real": 5, "days_for_shipment_scheduled": 2}, {"days_for_shipping_real": None}]
    out = cleaning.clean_order_lines(_accepted(spark, rows), B.places(spark))
    assert len(out.columns) == 46 and "customer_email" not in out.columns
    assert [r.Lead_Time_Deviation for r in out.orderBy("line_no").collect()] == [3, None]


def test_anomalies_and_failures_lists(spark):
    rows = [
        {"customer_city": "CA", "customer_zipcode": None},
        {"customer_city": "Unknown"},
        {"order_date": "tbd", "shipping_date": "2024-02-30 10:00:00"},
    ]
    acc = _accepted(spark, rows)
    anomalies = sorted((r.line_no, r.anomaly) for r in cleaning.find_anomalous_rows(acc).collect())
    assert anomalies == [(1, "city_is_CA"), (1, "zip_missing"), (2, "city_unknown")]
    failures = sorted((r.line_no, r.field, r.raw_value) for r in cleaning.date_parse_failures(acc).collect())
    assert failures == [(3, "order_date", "tbd"), (3, "shipping_date", "2024-02-30 10:00:00")]


def test_lookup_coverage_ignores_sources_and_targets(spark):
    rows = [{"order_country": "Katas", "customer_country": "Estados de Katas", "order_city": "Nowhere"}]
    got = sorted((r.domain, r.value, r.lines) for r in cleaning.lookup_coverage(_accepted(spark, rows), B.places(spark)).collect())
    assert got == [("city", "Nowhere", 1)]


def test_no_python_udf_in_cleaning_plan(spark):
    plan = cleaning.clean_order_lines(_accepted(spark, [{}]), B.places(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F.col("x") is not None
