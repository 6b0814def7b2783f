"""Totals, restated KPIs, customer versions, hot keys, released lines and CSV folders on small
made-up inputs with results worked out by hand."""

import datetime as dt
import glob

import pytest
from builders import T0, landings, lines, one_landing, places

from ordermill import catalog
from ordermill.plans import loads


@pytest.fixture
def folder(spark, tmp_path):
    """Write made-up tables as Parquet and return their folder."""

    def write(rows, landed=None):
        lines(spark, rows).write.parquet(str(tmp_path / "order_lines.parquet"))
        (one_landing(spark) if landed is None else landings(spark, landed)).write.parquet(str(tmp_path / "landed_files.parquet"))
        places(spark).write.parquet(str(tmp_path / "place_names.parquet"))
        return str(tmp_path)

    return write


def test_order_totals_ignore_copied_files(spark, folder):
    rows = [{"order_item_id": 1}, {"order_item_id": 2, "sales_per_customer": None, "order_item_quantity": 3}]
    again = [{**r, "drop_id": 2, "sales": 7.0} for r in rows]
    got = catalog.order_totals(spark, folder(rows + again, [(1, "raw/", "a.csv", 0), (2, "raw/", "a (1).csv", 1)]))
    assert [tuple(r) for r in got.collect()] == [(1, 2, 4, 200.0, 20.0, 90.0, 36.0, 0.4)]


def test_kpis_are_restated_for_orders_that_landed_late(spark, folder):
    """January 2024 is published on 2 March: the second file lands 61 days after 1 January, on that
    day at 8 o'clock, too late."""
    on_time = {"days_for_shipping_real": 1, "order_date": "1/9/2024 22:21"}
    late = {"order_date": "1/31/2024 23:59"}
    rows = [{**on_time, "order_id": 1}, {**late, "order_id": 2, "drop_id": 2}, {"order_id": 3, "order_date": None}]
    got = catalog.kpi_restatement(spark, folder(rows, [(1, "raw/", "a.csv", 0), (2, "raw/", "b.csv", 61 * 24)]))
    assert [tuple(r) for r in got.collect()] == [(dt.date(2024, 1, 1), 1, 2, 1.0, 0.5, -0.5)]


def test_customer_details_that_return_form_a_new_version(spark, folder):
    zips = [(1, "A"), (1, "A"), (1, None), (2, None), (2, "A"), (3, "A"), (4, "B")]
    landed = [(d, "raw/", f"{d}.csv", d) for d in range(1, 5)]
    got = catalog.customer_history(spark, folder([{"drop_id": d, "customer_zipcode": z} for d, z in zips], landed))
    at = {h: T0 + dt.timedelta(hours=h) for h in range(1, 5)}
    rows = sorted((r.version, r.customer_zipcode, r.valid_from, r.valid_to, r.lines) for r in got.collect())
    assert rows == [(1, "A", at[1], at[1], 2), (2, None, at[1], at[2], 2), (3, "A", at[2], at[4], 2), (4, "B", at[4], None, 1)]


def test_hot_keys_break_ties_by_smaller_key(spark, folder):
    got = catalog.hot_key_share(spark, folder([{"customer_id": c} for c in (5, 5, 9, 7)]), k=2)
    assert [tuple(r)[1:] for r in got.where("kind = 'customer'").orderBy("rank").collect()] == [(1, 5, 2, 0.5, 0.5), (2, 7, 1, 0.25, 0.75)]


def test_released_lines_join_the_star(spark, folder, tmp_path):
    rows = [
        {"order_id": 1, "order_item_id": 1, "customer_state": "95758"},
        {"order_id": 1, "order_item_id": 2, "customer_state": "95758", "order_date": "tbd"},
        {"order_id": 2, "order_item_id": 3, "customer_city": "Unknown"},
    ]
    got = loads.quarantine_release(spark, folder(rows), out_dir=str(tmp_path / "out"))
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in got.collect()}
    assert counts["quarantine"] == (3, 2) and counts["Fact_Order_LineItem"] == (0, 1) and counts["Dim_Geography"] == (1, 1)
    [change] = spark.read.parquet(str(tmp_path / "out" / "_released")).collect()
    assert (change.line_no, change.old_city, change.new_city, change.written) == (1, "Unknown", "Elk Grove", True)


def test_star_from_csv_files_with_different_column_orders(spark, tmp_path):
    zone, out = tmp_path / "zone", str(tmp_path / "out")
    zone.mkdir()
    empty = loads.csv_folder_to_star(spark, str(zone), places(spark), out)
    assert empty.count() == 0 and not glob.glob(f"{out}/*")

    common = "Order Id,Order Item Id,Customer Id,Product Card Id,Category Id,Department Id,Days for shipping (real)"
    (zone / "a.csv").write_bytes(f'{common},Order City,Order State,order date (DateOrders)\n1,1,1,1,1,1,4,"Mün\nster",N/A,1/9/2023 22:21\n'.encode("latin-1"))
    (zone / "b.csv").write_text(f"order date (DateOrders),Order State,Order City,{common}\n2023-02-01 10:00:00,NRW,Town,2,2,1,1,1,1,5\n")
    got = loads.csv_folder_to_star(spark, str(zone), places(spark), out).orderBy("order_id").collect()
    assert [(r.order_id, r.Geography_Key, r.order_city, r.order_state, r.days_for_shipping_real) for r in got] == [
        (1, 1, "Mün\nster", "Unknown", 4),
        (2, 2, "Town", "NRW", 5),
    ]
    assert [r.order_date for r in got] == [dt.datetime(2023, 1, 9, 22, 21), dt.datetime(2023, 2, 1, 10)]
    assert glob.glob(f"{out}/star/*/*")
