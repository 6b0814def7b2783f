"""Reference SQL for the cleaning jobs."""

from __future__ import annotations

from ordermill.functions.dates import MONTH_DAY_YEAR, YEAR_MONTH_DAY
from ordermill.functions.places import REGION_NAMES
from ordermill.operators.cleaning import CLEAN_COLUMNS, MISPLACED_ZIPS
from ordermill.schema import DROPPED_COLUMNS, EXPORT_NAMES
from ordermill.sources.drop_zone_sql import LINES_CTES
from ordermill.sql_text import compose, quote_list

# The same whitespace set as the Spark expression, written for RE2.
_WS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}]"
)


def parse_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '{MONTH_DAY_YEAR}') THEN try_strptime({c}, '%m/%d/%Y %H:%M') "
        f"WHEN regexp_matches({c}, '{YEAR_MONTH_DAY}') THEN coalesce(try_strptime({c}, '%Y-%m-%d %H:%M:%S'), "
        f"try_strptime({c}, '%Y-%m-%d %H:%M:%S.%f')) END"
    )


def strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def region_sql(c: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in REGION_NAMES.items())
    return f"CASE {strip_sql(c)} {whens} ELSE {strip_sql(c)} END"


_ZIPS = quote_list(list(MISPLACED_ZIPS))
_STATE_FOR_ZIP = " ".join(f"WHEN '{z}' THEN '{s}'" for z, s in MISPLACED_ZIPS.items())

LOOKUPS = """country_lookup AS (
  SELECT source, min(target) AS target FROM place_names WHERE domain = 'country' GROUP BY source
),
city_lookup AS (
  SELECT source, min(target) AS target FROM place_names WHERE domain = 'city' GROUP BY source
)"""

_KEPT = [c for c in EXPORT_NAMES if c not in DROPPED_COLUMNS]
_REPLACED = {
    "order_date": f"{parse_sql('a.order_date')} AS order_date",
    "shipping_date": f"{parse_sql('a.shipping_date')} AS shipping_date",
    "customer_zipcode": f"CASE WHEN a.customer_state IN ({_ZIPS}) THEN a.customer_state ELSE a.customer_zipcode END AS customer_zipcode",
    "customer_city": f"CASE WHEN a.customer_state IN ({_ZIPS}) THEN 'Unknown' ELSE a.customer_city END AS customer_city",
    "customer_state": f"CASE WHEN a.customer_state IN ({_ZIPS}) THEN CASE a.customer_state {_STATE_FOR_ZIP} END ELSE a.customer_state END AS customer_state",
    "customer_lname": "coalesce(a.customer_lname, 'Unknown') AS customer_lname",
    "order_region": f"{region_sql('a.order_region')} AS order_region",
    "order_country": "coalesce(oc.target, a.order_country) AS order_country",
    "customer_country": "coalesce(cc.target, a.customer_country) AS customer_country",
    "order_city": "coalesce(ct.target, a.order_city) AS order_city",
}

# All cleaning rules; adds Lead_Time_Deviation, date_ok and the quarantine decision.
CLEANED = (
    "cleaned_base AS (\n  SELECT a.drop_id, a.line_no, a.file_name, a.landed_at,\n    "
    + ",\n    ".join(_REPLACED.get(c, f"a.{c}") for c in _KEPT)
    + ",\n    a.days_for_shipping_real - a.days_for_shipment_scheduled AS Lead_Time_Deviation,"
    + f"\n    NOT ((a.order_date IS NOT NULL AND ({parse_sql('a.order_date')}) IS NULL)"
    + f"\n      OR (a.shipping_date IS NOT NULL AND ({parse_sql('a.shipping_date')}) IS NULL)) AS date_ok"
    + "\n  FROM accepted_lines a"
    + "\n  LEFT JOIN country_lookup oc ON oc.source = a.order_country"
    + "\n  LEFT JOIN country_lookup cc ON cc.source = a.customer_country"
    + "\n  LEFT JOIN city_lookup ct ON ct.source = a.order_city\n),\n"
    + """cleaned AS (
  SELECT *,
    (NOT date_ok) OR coalesce(customer_city = 'Unknown', false) AS quarantined,
    CASE WHEN NOT date_ok THEN 'bad_date' WHEN customer_city = 'Unknown' THEN 'unknown_city' END AS reason
  FROM cleaned_base
)"""
)

CLEAN_CTES = [*LINES_CTES, LOOKUPS, CLEANED]

CLEAN_ORDER_LINES = compose(CLEAN_CTES, "SELECT " + ", ".join(CLEAN_COLUMNS) + " FROM cleaned")

PARSE_ORDER_DATES = compose(
    LINES_CTES,
    f"""SELECT drop_id, line_no, order_ts, ship_ts,
       NOT ((order_date IS NOT NULL AND order_ts IS NULL) OR (shipping_date IS NOT NULL AND ship_ts IS NULL)) AS date_ok
FROM (SELECT *, {parse_sql('order_date')} AS order_ts, {parse_sql('shipping_date')} AS ship_ts FROM accepted_lines)""",
)

REPAIR_MISPLACED_ZIP = compose(
    LINES_CTES,
    f"""SELECT drop_id, line_no, customer_id, customer_state AS customer_zipcode, 'Unknown' AS customer_city,
       CASE customer_state {_STATE_FOR_ZIP} END AS customer_state, customer_city AS old_city, customer_zipcode AS old_zipcode
FROM accepted_lines WHERE customer_state IN ({_ZIPS})""",
)

LEAD_TIME_DEVIATION = compose(
    LINES_CTES,
    "SELECT drop_id, line_no, order_id, days_for_shipping_real - days_for_shipment_scheduled AS Lead_Time_Deviation "
    "FROM accepted_lines",
)

NORMALIZE_ORDER_REGION = compose(
    LINES_CTES,
    f"""SELECT order_region AS raw_region, {region_sql('order_region')} AS region, count(*) AS lines
FROM accepted_lines WHERE order_region IS NOT NULL GROUP BY order_region""",
)

TRANSLATE_COUNTRY = compose(
    [*LINES_CTES, LOOKUPS],
    """SELECT v.field, v.raw_value, coalesce(k.target, v.raw_value) AS country, v.lines
FROM (
  SELECT 'order_country' AS field, order_country AS raw_value, count(*) AS lines
  FROM accepted_lines WHERE order_country IS NOT NULL GROUP BY order_country
  UNION ALL
  SELECT 'customer_country', customer_country, count(*)
  FROM accepted_lines WHERE customer_country IS NOT NULL GROUP BY customer_country
) v LEFT JOIN country_lookup k ON k.source = v.raw_value""",
)

TRANSLATE_ORDER_CITY = compose(
    [*LINES_CTES, LOOKUPS],
    """SELECT v.raw_city, coalesce(k.target, v.raw_city) AS city, v.lines
FROM (SELECT order_city AS raw_city, count(*) AS lines FROM accepted_lines
      WHERE order_city IS NOT NULL GROUP BY order_city) v
LEFT JOIN city_lookup k ON k.source = v.raw_city""",
)

FIND_ANOMALOUS_ROWS = compose(
    LINES_CTES,
    """SELECT drop_id, line_no, customer_id, 'city_is_CA' AS anomaly FROM accepted_lines WHERE customer_city = 'CA'
UNION ALL
SELECT drop_id, line_no, customer_id, 'city_unknown' FROM accepted_lines WHERE customer_city = 'Unknown'
UNION ALL
SELECT drop_id, line_no, customer_id, 'zip_missing' FROM accepted_lines WHERE customer_zipcode IS NULL""",
)

DATE_PARSE_FAILURES = compose(
    LINES_CTES,
    f"""SELECT drop_id, line_no, file_name, 'order_date' AS field, order_date AS raw_value FROM accepted_lines
WHERE order_date IS NOT NULL AND ({parse_sql('order_date')}) IS NULL
UNION ALL
SELECT drop_id, line_no, file_name, 'shipping_date', shipping_date FROM accepted_lines
WHERE shipping_date IS NOT NULL AND ({parse_sql('shipping_date')}) IS NULL""",
)

LOOKUP_COVERAGE = compose(
    LINES_CTES,
    """SELECT v.domain, v.value, CAST(sum(v.n) AS BIGINT) AS lines FROM (
  SELECT 'country' AS domain, order_country AS value, count(*) AS n FROM accepted_lines
  WHERE order_country IS NOT NULL GROUP BY order_country
  UNION ALL
  SELECT 'country', customer_country, count(*) FROM accepted_lines
  WHERE customer_country IS NOT NULL GROUP BY customer_country
  UNION ALL
  SELECT 'city', order_city, count(*) FROM accepted_lines WHERE order_city IS NOT NULL GROUP BY order_city
) v
WHERE NOT EXISTS (
  SELECT 1 FROM place_names p WHERE p.domain = v.domain AND (p.source = v.value OR p.target = v.value)
)
GROUP BY v.domain, v.value""",
)


LANDING_LAG_BY_FILE = "WITH " + ",\n".join(LINES_CTES) + ",\n" + (
    f"""listing AS (
  SELECT a.drop_id, a.file_name, a.landed_at,
         (SELECT count(*) FROM order_lines l WHERE l.drop_id = a.drop_id) AS lines,
         lag(a.landed_at) OVER (ORDER BY a.landed_at, a.drop_id) AS prev_landed_at
  FROM accepted_landings a
),
dated AS (SELECT drop_id, {parse_sql('order_date')} AS order_ts FROM accepted_lines)
SELECT g.drop_id, g.file_name, g.landed_at, g.lines, min(d.order_ts) AS first_order_ts, max(d.order_ts) AS last_order_ts,
       epoch(g.landed_at) / 86400.0 - epoch(max(d.order_ts)) / 86400.0 AS lag_days,
       count(*) FILTER (WHERE d.order_ts < g.prev_landed_at) AS stale_lines
FROM listing g LEFT JOIN dated d ON d.drop_id = g.drop_id
GROUP BY g.drop_id, g.file_name, g.landed_at, g.lines, g.prev_landed_at"""
)
