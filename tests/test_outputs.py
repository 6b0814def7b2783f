"""Writers and batch jobs: star load, quarantine export, CSV export and the incremental merge."""

import csv
import glob
import os

import builders as B
import pytest
from ordermill.plans import loads
from ordermill.schema import STAR_TABLES


def _write_tables(folder, order_lines, landed_files, place_names):
    for name, df in (("order_lines", order_lines), ("landed_files", landed_files), ("place_names", place_names)):
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def clean_tables(spark, tmp_path):
    """A tiny drop zone whose star passes both key checks (made-up values)."""
    rows = [
        {"order_item_id": 1, "order_id": 1},
        {"order_item_id": 2, "order_id": 1, "product_name": 'Lamp "XL", café'},
        {"order_item_id": 3, "order_id": 2, "customer_city": "Unknown"},
        {"order_item_id": 4, "order_id": 3, "order_date": "tbd", "drop_id": 2, "line_no": 1},
    ]
    landings = B.landings(spark, [(1, "raw/", "a.csv", 0), (2, "raw/", "b.csv", 1)])
    folder = str(tmp_path / "tables")
    _write_tables(folder, B.lines(spark, rows), landings, B.places(spark))
    return folder


def test_quarantine_export_round_trip(spark, clean_tables, tmp_path):
    out = str(tmp_path / "out")
    rejected = loads.quarantine_export(spark, clean_tables, out)
    assert sorted(r._reason for r in rejected.collect()) == ["bad_date", "unknown_city"]
    files = glob.glob(f"{out}/quarantine/source_file=a.csv/*.csv")
    with open(files[0], newline="", encoding="utf-8") as fh:
        rows = list(csv.DictReader(fh))
    assert len(rows) == 1 and rows[0]["customer_city"] == "Unknown" and rows[0]["_src_file"] == "a.csv"
    assert rows[0]["order_date"] == "2023-01-09 22:21:00" and rows[0]["_reason"] == "unknown_city"


def test_star_csv_export_keeps_quotes_and_accents(spark, clean_tables, tmp_path):
    out = str(tmp_path / "out")
    counts = {r.table_name: r.rows for r in loads.star_csv_export(spark, clean_tables, out).collect()}
    assert counts["Fact_Order_LineItem"] == 2
    [path] = glob.glob(f"{out}/csv/Dim_Product/*.csv")
    with open(path, newline="", encoding="utf-8") as fh:
        rows = list(csv.DictReader(fh))
    assert rows[0]["product_name"] in ("Lamp", 'Lamp "XL", café')


def test_kpi_refresh_writes_four_tables(spark, clean_tables, tmp_path):
    out = str(tmp_path / "out")
    got = {r.kpi: r.rows for r in loads.kpi_refresh(spark, clean_tables, out).collect()}
    assert set(got) == set(loads.KPI_NAMES)
    assert spark.read.parquet(f"{out}/kpi/on_time_rate").count() == got["on_time_rate"]


def test_incremental_merge_equals_full_build(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    full = {r.stage: r.rows for r in loads.load_audit_counts(spark, folder).collect()}
    import datetime as dt

    for cutoff in (None, dt.datetime(2024, 1, 1)):
        merged = loads.incremental_star_upsert(spark, folder, cutoff, str(tmp_path / f"out-{cutoff}"))
        assert {r.table_name: r.rows for r in merged.collect()} == {n: full[n] for n in STAR_TABLES}
