"""Column names and types of the order export and of the star schema built from it.

The export is the order system's 53-column line file. Columns keep their lower-case,
underscore names; a landed line also carries ``drop_id`` (the landing) and ``line_no``
(its 1-based position in the file).
"""

from __future__ import annotations

# The 53 export columns in file order, with their Spark SQL types.
EXPORT_COLUMNS: list[tuple[str, str]] = [
    ("type", "string"),
    ("days_for_shipping_real", "bigint"),
    ("days_for_shipment_scheduled", "bigint"),
    ("sales_per_customer", "double"),
    ("delivery_status", "string"),
    ("late_delivery_risk", "bigint"),
    ("category_id", "bigint"),
    ("category_name", "string"),
    ("customer_city", "string"),
    ("customer_country", "string"),
    ("customer_fname", "string"),
    ("customer_id", "bigint"),
    ("customer_lname", "string"),
    ("customer_segment", "string"),
    ("customer_state", "string"),
    ("customer_zipcode", "string"),
    ("department_id", "bigint"),
    ("department_name", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("order_customer_id", "bigint"),
    ("order_date", "string"),
    ("order_id", "bigint"),
    ("order_item_cardprod_id", "bigint"),
    ("order_item_discount", "double"),
    ("order_item_discount_rate", "double"),
    ("order_item_id", "bigint"),
    ("order_item_profit_ratio", "double"),
    ("order_item_quantity", "bigint"),
    ("sales", "double"),
    ("order_profit_per_order", "double"),
    ("order_status", "string"),
    ("product_card_id", "bigint"),
    ("product_category_id", "bigint"),
    ("product_name", "string"),
    ("product_price", "double"),
    ("shipping_date", "string"),
    ("shipping_mode", "string"),
    ("market", "string"),
    ("order_region", "string"),
    ("order_country", "string"),
    ("order_state", "string"),
    ("order_city", "string"),
    ("product_description", "string"),
    ("order_zipcode", "string"),
    ("customer_email", "string"),
    ("customer_password", "string"),
    ("product_image", "string"),
    ("customer_street", "string"),
    ("benefit_per_order", "double"),
    ("product_status", "bigint"),
    ("order_item_total", "double"),
    ("order_item_product_price", "double"),
]

EXPORT_NAMES: list[str] = [name for name, _ in EXPORT_COLUMNS]
EXPORT_TYPES: dict[str, str] = dict(EXPORT_COLUMNS)
STRING_EXPORT_COLUMNS: list[str] = [n for n, t in EXPORT_COLUMNS if t == "string"]

# The two columns that identify a landed line.
LINE_KEY = ["drop_id", "line_no"]

# Date texts parsed into zone-less timestamps by the cleaning step.
DATE_COLUMNS = ["order_date", "shipping_date"]

# Personal fields never kept past the landing table.
PERSONAL_COLUMNS = ["customer_email", "customer_password", "customer_street"]

# Columns dropped by cleaning: 3 personal, 3 copies of other columns, 4 sparse or unused.
DROPPED_COLUMNS = [
    "product_description",
    "order_zipcode",
    "customer_email",
    "customer_password",
    "product_image",
    "customer_street",
    "benefit_per_order",
    "product_status",
    "order_item_total",
    "order_item_product_price",
]

# The five order-place columns that make up one geography member.
GEO_COLUMNS = ["market", "order_region", "order_country", "order_state", "order_city"]

# The first 38 export columns: the order columns a quarantined line keeps.
QUARANTINE_ORDER_COLUMNS = EXPORT_NAMES[:38]

DEVIATION = "Lead_Time_Deviation"
GEO_KEY = "Geography_Key"

DIM_PRODUCT_CATEGORY = "Dim_Product_Category"
DIM_PRODUCT_DEPARTMENT = "Dim_Product_Department"
DIM_GEOGRAPHY = "Dim_Geography"
DIM_CUSTOMER = "Dim_Customer"
DIM_PRODUCT = "Dim_Product"
FACT_ORDER_HEADER = "Fact_Order_Header"
FACT_ORDER_LINEITEM = "Fact_Order_LineItem"

# Star tables in load order (parents first) with their column lists; the primary key leads.
STAR_COLUMNS: dict[str, list[str]] = {
    DIM_PRODUCT_CATEGORY: ["category_id", "category_name"],
    DIM_PRODUCT_DEPARTMENT: ["department_id", "department_name"],
    DIM_GEOGRAPHY: [GEO_KEY, *GEO_COLUMNS],
    DIM_CUSTOMER: [
        "customer_id",
        "customer_segment",
        "customer_fname",
        "customer_lname",
        "customer_zipcode",
        "customer_city",
        "customer_state",
        "customer_country",
        "latitude",
        "longitude",
    ],
    DIM_PRODUCT: [
        "product_card_id",
        "product_category_id",
        "department_id",
        "product_name",
        "product_price",
    ],
    FACT_ORDER_HEADER: [
        "order_id",
        "order_customer_id",
        GEO_KEY,
        "type",
        "order_profit_per_order",
        "shipping_mode",
        "days_for_shipping_real",
        "days_for_shipment_scheduled",
        DEVIATION,
        "order_date",
        "shipping_date",
        "delivery_status",
        "order_status",
        "late_delivery_risk",
        "sales_per_customer",
    ],
    FACT_ORDER_LINEITEM: [
        "order_item_id",
        "order_id",
        "order_item_cardprod_id",
        "order_item_quantity",
        "product_price",
        "order_item_discount_rate",
        "order_item_discount",
        "sales",
        "order_item_profit_ratio",
    ],
}

STAR_TABLES: list[str] = list(STAR_COLUMNS)

# Primary key of each star table.
PRIMARY_KEYS: dict[str, str] = {name: cols[0] for name, cols in STAR_COLUMNS.items()}

# Foreign-key edges: (child table, child column, parent table, parent key).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    (DIM_PRODUCT, "product_category_id", DIM_PRODUCT_CATEGORY, "category_id"),
    (DIM_PRODUCT, "department_id", DIM_PRODUCT_DEPARTMENT, "department_id"),
    (FACT_ORDER_HEADER, "order_customer_id", DIM_CUSTOMER, "customer_id"),
    (FACT_ORDER_HEADER, GEO_KEY, DIM_GEOGRAPHY, GEO_KEY),
    (FACT_ORDER_LINEITEM, "order_id", FACT_ORDER_HEADER, "order_id"),
    (FACT_ORDER_LINEITEM, "order_item_cardprod_id", DIM_PRODUCT, "product_card_id"),
]

# The columns of each star table that key checks read, the primary key first.
KEY_COLUMNS: dict[str, list[str]] = {
    name: [key, *(column for child, column, *_ in FOREIGN_KEYS if child == name)] for name, key in PRIMARY_KEYS.items()
}

# Supposed copy-column pairs of the export.
COPY_COLUMN_PAIRS: list[tuple[str, str]] = [
    ("customer_id", "order_customer_id"),
    ("product_card_id", "order_item_cardprod_id"),
    ("category_id", "product_category_id"),
    ("order_profit_per_order", "benefit_per_order"),
    ("sales_per_customer", "order_item_total"),
    ("product_price", "order_item_product_price"),
]


def export_ddl() -> str:
    """DDL string of the 53 export columns, for typed CSV reads."""
    return ", ".join(f"`{n}` {t}" for n, t in EXPORT_COLUMNS)


def column_type(name: str) -> str:
    """Spark SQL type of a cleaned or star column."""
    if name in (GEO_KEY, DEVIATION):
        return "bigint"
    if name in DATE_COLUMNS:
        return "timestamp_ntz"
    return EXPORT_TYPES[name]


def star_ddl(table: str) -> str:
    """DDL string of one star table's columns."""
    return ", ".join(f"`{c}` {column_type(c)}" for c in STAR_COLUMNS[table])
