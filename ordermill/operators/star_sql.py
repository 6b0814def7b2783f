"""Reference SQL for the star schema, its checks and the reports built on it."""

from __future__ import annotations

from ordermill.operators.cleaning_sql import CLEAN_CTES
from ordermill.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_PRODUCT_CATEGORY,
    DIM_PRODUCT_DEPARTMENT,
    FACT_ORDER_HEADER,
    FACT_ORDER_LINEITEM,
    FOREIGN_KEYS,
    GEO_COLUMNS,
    PRIMARY_KEYS,
    QUARANTINE_ORDER_COLUMNS,
    STAR_COLUMNS,
    STAR_TABLES,
)
from ordermill.sql_text import compose

_FILLED = ", ".join(f"coalesce({c}, 'Unknown') AS {c}" for c in GEO_COLUMNS)
_GEO = ", ".join(GEO_COLUMNS)

# Geography members numbered by the source order of their first line; lines keyed by them.
GEOGRAPHY = f"""geo_lines AS (
  SELECT * REPLACE ({_FILLED}) FROM cleaned
),
dim_geography AS (
  SELECT CAST(row_number() OVER (ORDER BY landed_at, drop_id, line_no) AS BIGINT) AS Geography_Key, {_GEO}
  FROM (
    SELECT {_GEO}, landed_at, drop_id, line_no,
           row_number() OVER (PARTITION BY {_GEO} ORDER BY landed_at, drop_id, line_no) AS rn
    FROM geo_lines
  ) WHERE rn = 1
),
keyed AS (
  SELECT g.*, d.Geography_Key FROM geo_lines g JOIN dim_geography d USING ({_GEO})
),
clean AS (
  SELECT * FROM keyed WHERE NOT quarantined
)"""


def _first_of(name: str) -> str:
    cols = STAR_COLUMNS[name]
    return f"""{name.lower()} AS (
  SELECT {', '.join(cols)} FROM (
    SELECT *, row_number() OVER (PARTITION BY {cols[0]} ORDER BY landed_at, drop_id, line_no) AS rn FROM clean
  ) WHERE rn = 1
)"""


STAR_CTES = [
    *CLEAN_CTES,
    GEOGRAPHY,
    *[
        _first_of(n)
        for n in (DIM_PRODUCT_CATEGORY, DIM_PRODUCT_DEPARTMENT, DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER_HEADER)
    ],
    f"fact_order_lineitem AS (\n  SELECT {', '.join(STAR_COLUMNS[FACT_ORDER_LINEITEM])} FROM clean\n)",
]


def _table(name: str) -> str:
    return compose(STAR_CTES, f"SELECT {', '.join(STAR_COLUMNS[name])} FROM {name.lower()}")


DIM_GEOGRAPHY_SQL = compose(STAR_CTES, "SELECT * FROM dim_geography")
DIM_CUSTOMER_SQL = _table(DIM_CUSTOMER)
DIM_PRODUCT_SQL = _table(DIM_PRODUCT)
DIM_PRODUCT_CATEGORY_SQL = _table(DIM_PRODUCT_CATEGORY)
DIM_PRODUCT_DEPARTMENT_SQL = _table(DIM_PRODUCT_DEPARTMENT)
FACT_ORDER_HEADER_SQL = _table(FACT_ORDER_HEADER)
FACT_ORDER_LINEITEM_SQL = _table(FACT_ORDER_LINEITEM)

ATTACH_GEOGRAPHY_KEY = compose(STAR_CTES, "SELECT drop_id, line_no, Geography_Key FROM keyed")

QUARANTINE_SPLIT = compose(CLEAN_CTES, "SELECT drop_id, line_no, quarantined, reason FROM cleaned")

QUARANTINE_EXPORT = compose(
    STAR_CTES,
    f"""SELECT {', '.join(QUARANTINE_ORDER_COLUMNS)}, Lead_Time_Deviation, Geography_Key,
       reason AS _reason, file_name AS _src_file
FROM keyed WHERE quarantined""",
)

_PK_UNION = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST({PRIMARY_KEYS[n]} AS BIGINT) AS key_value, count(*) AS rows "
    f"FROM {n.lower()} GROUP BY {PRIMARY_KEYS[n]} HAVING {PRIMARY_KEYS[n]} IS NULL OR count(*) > 1"
    for n in STAR_TABLES
)
PRIMARY_KEY_CHECK = compose(STAR_CTES, _PK_UNION)

_FK_UNION = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table, "
    f"CAST(c.{col} AS BIGINT) AS fk_value, count(*) AS rows FROM {child.lower()} c "
    f"WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {key} FROM {parent.lower()} WHERE {key} IS NOT NULL) "
    f"GROUP BY c.{col}"
    for child, col, parent, key in FOREIGN_KEYS
)
FOREIGN_KEY_CHECK = compose(STAR_CTES, _FK_UNION)

STAR_INTEGRITY_REPORT = compose(
    [*STAR_CTES, f"pk AS ({_PK_UNION})", f"fk AS ({_FK_UNION})"],
    "SELECT 'primary' AS \"check\", table_name, CASE table_name "
    + " ".join(f"WHEN '{n}' THEN '{k}'" for n, k in PRIMARY_KEYS.items())
    + " END AS column_name, key_value, rows FROM pk\nUNION ALL\n"
    "SELECT 'foreign', child_table, child_column, fk_value, rows FROM fk",
)

_COUNTS = "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n.lower()}" for n in STAR_TABLES)

LOAD_AUDIT_COUNTS = compose(
    STAR_CTES,
    "SELECT 'read' AS stage, count(*) AS rows FROM keyed\nUNION ALL\n"
    "SELECT 'quarantined', count(*) FROM keyed WHERE quarantined\nUNION ALL\n"
    "SELECT 'clean', count(*) FROM keyed WHERE NOT quarantined\nUNION ALL\n"
    + _COUNTS.replace("AS table_name", "AS stage"),
)

STAR_TABLE_COUNTS = compose(STAR_CTES, _COUNTS)

FILE_LINEAGE_COUNTS = compose(
    CLEAN_CTES,
    """SELECT a.drop_id, a.file_name,
       CAST(count(c.line_no) AS BIGINT) AS lines_read,
       CAST(count(*) FILTER (WHERE c.quarantined) AS BIGINT) AS quarantined,
       CAST(count(*) FILTER (WHERE c.reason = 'bad_date') AS BIGINT) AS bad_date,
       CAST(count(*) FILTER (WHERE c.reason = 'unknown_city') AS BIGINT) AS unknown_city,
       CAST(count(*) FILTER (WHERE NOT c.quarantined) AS BIGINT) AS loaded
FROM accepted_landings a LEFT JOIN cleaned c ON c.drop_id = a.drop_id
GROUP BY a.drop_id, a.file_name""",
)

QUARANTINE_REASON_SUMMARY = compose(
    CLEAN_CTES,
    """SELECT reason, customer_state, count(*) AS lines, count(DISTINCT customer_id) AS customers,
       count(DISTINCT drop_id) AS files
FROM cleaned WHERE quarantined GROUP BY reason, customer_state""",
)


def _conflicts(key: str, fields: list[str], source: str) -> str:
    parts = "\nUNION ALL\n".join(
        f"SELECT {key}, '{f}' AS field, count(DISTINCT CAST({f} AS VARCHAR)) + max(CASE WHEN {f} IS NULL THEN 1 ELSE 0 END) AS n "
        f"FROM {source} GROUP BY {key}"
        for f in fields
    )
    return f"SELECT {key}, field, CAST(n AS BIGINT) AS distinct_values FROM ({parts}) WHERE n >= 2"


CUSTOMER_ATTRIBUTE_CONFLICTS = compose(STAR_CTES, _conflicts("customer_id", STAR_COLUMNS[DIM_CUSTOMER][1:], "clean"))
ORDER_ATTRIBUTE_CONFLICTS = compose(
    STAR_CTES,
    _conflicts(
        "order_id",
        [c for c in STAR_COLUMNS[FACT_ORDER_HEADER][1:] if c not in ("order_profit_per_order", "sales_per_customer")],
        "clean",
    ),
)

_DETAILS = ", ".join(STAR_COLUMNS[DIM_CUSTOMER][1:])

# A version starts where a customer's details differ from the line before.
CUSTOMER_HISTORY = compose(
    [
        *STAR_CTES,
        f"""told AS (
  SELECT customer_id, {_DETAILS}, landed_at, drop_id, line_no, row({_DETAILS}) AS details FROM clean
)""",
        """marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(details) OVER w IS DISTINCT FROM details THEN 1 ELSE 0 END AS starts
  FROM told WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at, drop_id, line_no)
)""",
        """versioned AS (
  SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY landed_at, drop_id, line_no) AS version FROM marked
)""",
    ],
    f"""SELECT customer_id, CAST(version AS BIGINT) AS version, {_DETAILS}, min(landed_at) AS valid_from,
       lead(min(landed_at)) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to, count(*) AS lines
FROM versioned GROUP BY customer_id, version, {_DETAILS}""",
)
