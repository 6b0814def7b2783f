"""Small hand-built inputs for unit tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordermill.schema import EXPORT_COLUMNS

BASE_LINE = {
    "type": "DEBIT",
    "days_for_shipping_real": 3,
    "days_for_shipment_scheduled": 2,
    "sales_per_customer": 90.0,
    "delivery_status": "Late delivery",
    "late_delivery_risk": 1,
    "category_id": 1,
    "category_name": "Lamps",
    "customer_city": "Town",
    "customer_country": "Home",
    "customer_fname": "Ann",
    "customer_id": 100,
    "customer_lname": "Lee",
    "customer_segment": "Consumer",
    "customer_state": "XY",
    "customer_zipcode": "00725",
    "department_id": 7,
    "department_name": "Garden",
    "latitude": 10.5,
    "longitude": -20.25,
    "order_customer_id": 100,
    "order_date": "1/9/2023 22:21",
    "order_id": 1,
    "order_item_cardprod_id": 55,
    "order_item_discount": 10.0,
    "order_item_discount_rate": 0.1,
    "order_item_id": 1000,
    "order_item_profit_ratio": 0.2,
    "order_item_quantity": 1,
    "sales": 100.0,
    "order_profit_per_order": 18.0,
    "order_status": "COMPLETE",
    "product_card_id": 55,
    "product_category_id": 1,
    "product_name": "Lamp",
    "product_price": 100.0,
    "shipping_date": "1/12/2023 22:21",
    "shipping_mode": "Standard Ground",
    "market": "EMEA",
    "order_region": "West of USA",
    "order_country": "Home",
    "order_state": "ST",
    "order_city": "City",
    "product_description": None,
    "order_zipcode": None,
    "customer_email": "XXXXXXXXX",
    "customer_password": "XXXXXXXXX",
    "product_image": "https://img.example.invalid/55.jpg",
    "customer_street": "1 Test Road",
    "benefit_per_order": 18.0,
    "product_status": 0,
    "order_item_total": 90.0,
    "order_item_product_price": 100.0,
}

LINE_DDL = "drop_id bigint, line_no bigint, " + ", ".join(f"`{n}` {t}" for n, t in EXPORT_COLUMNS)
LANDING_DDL = "drop_id bigint, dir string, file_name string, landed_at timestamp_ntz, byte_size bigint"
PLACE_DDL = "domain string, source string, target string"
T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """order_lines rows: each dict overrides BASE_LINE; drop_id defaults to 1, line_no to its position."""
    data = []
    for i, r in enumerate(rows, start=1):
        full = {**BASE_LINE, "drop_id": 1, "line_no": i, **r}
        data.append(tuple(full[c] for c in ["drop_id", "line_no", *[n for n, _ in EXPORT_COLUMNS]]))
    return spark.createDataFrame(data, LINE_DDL)


def landings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """landed_files rows as (drop_id, dir, file_name, hours after T0)."""
    data = [(d, folder, name, T0 + dt.timedelta(hours=h), 1000) for d, folder, name, h in rows]
    return spark.createDataFrame(data, LANDING_DDL)


def places(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    default = [("country", "Estados de Katas", "Katas"), ("country", "Túnez", "Tunisia"), ("city", "Túnez", "Tunis"), ("city", "Tokio", "Tokyo")]
    return spark.createDataFrame(rows if rows is not None else default, PLACE_DDL)


def one_landing(spark: SparkSession) -> DataFrame:
    return landings(spark, [(1, "raw/", "a.csv", 0)])
