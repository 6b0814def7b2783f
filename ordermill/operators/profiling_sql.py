"""Reference SQL for the profiles and line-level checks."""

from __future__ import annotations

from ordermill.operators.cleaning import CLEAN_COLUMNS
from ordermill.operators.cleaning_sql import CLEAN_CTES, LOOKUPS, region_sql
from ordermill.operators.profiling import PERSONAL_PROFILE_COLUMNS
from ordermill.operators.star_sql import STAR_CTES
from ordermill.schema import COPY_COLUMN_PAIRS, EXPORT_COLUMNS, EXPORT_NAMES, column_type
from ordermill.sources.drop_zone_sql import LINES_CTES
from ordermill.sql_text import compose

PROFILE_SHAPE = compose(LINES_CTES, f"SELECT count(*) AS rows, CAST({len(EXPORT_NAMES)} AS BIGINT) AS columns FROM accepted_lines")

PROFILE_COLUMNS = compose(
    LINES_CTES,
    "\nUNION ALL\n".join(
        f"SELECT '{n}' AS column_name, CAST({i} AS BIGINT) AS position, '{t}' AS data_type, count({n}) AS non_null "
        "FROM accepted_lines"
        for i, (n, t) in enumerate(EXPORT_COLUMNS, start=1)
    ),
)

NULL_PERCENTAGES = compose(
    LINES_CTES,
    "\nUNION ALL\n".join(
        f"SELECT '{n}' AS column_name, CASE WHEN count(*) = 0 THEN NULL "
        f"ELSE 100.0 * (count(*) - count({n})) / count(*) END AS null_pct FROM accepted_lines"
        for n in EXPORT_NAMES
    ),
)

REGION_VALUE_COUNTS = compose(
    LINES_CTES,
    f"""SELECT 'raw' AS stage, order_region AS value, count(*) AS lines FROM accepted_lines
WHERE order_region IS NOT NULL GROUP BY order_region
UNION ALL
SELECT 'clean', {region_sql('order_region')}, count(*) FROM accepted_lines
WHERE order_region IS NOT NULL GROUP BY 2""",
)

COUNTRY_VALUE_COUNTS = compose(
    [*LINES_CTES, LOOKUPS],
    """SELECT coalesce(k.target, a.order_country) AS value, count(*) AS lines
FROM accepted_lines a LEFT JOIN country_lookup k ON k.source = a.order_country
WHERE a.order_country IS NOT NULL GROUP BY 1""",
)

PERSONAL_COLUMN_VALUE_COUNTS = compose(
    LINES_CTES,
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS lines FROM accepted_lines "
        f"WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in PERSONAL_PROFILE_COLUMNS
    ),
)

_CLEAN_TYPED = [(c, column_type(c)) for c in CLEAN_COLUMNS if c not in ("drop_id", "line_no")]
_KINDS = {"double": "continuous", "bigint": "discrete", "string": "categorical"}

VALUE_COUNTS_BY_TYPE = compose(
    CLEAN_CTES,
    "\nUNION ALL\n".join(
        f"SELECT '{_KINDS[t]}' AS kind, '{c}' AS column_name, "
        + (f"{c} AS value_text, CAST(NULL AS DOUBLE) AS value_num" if t == "string" else f"CAST(NULL AS VARCHAR) AS value_text, CAST({c} AS DOUBLE) AS value_num")
        + f", count(*) AS lines FROM cleaned WHERE {c} IS NOT NULL GROUP BY {c}"
        for c, t in _CLEAN_TYPED
        if t in _KINDS
    ),
)

_NUMERIC = [c for c, t in _CLEAN_TYPED if t in ("bigint", "double")]

DESCRIBE_NUMERIC = compose(
    CLEAN_CTES,
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x - m) AS std, "
        f"CAST(min(x) AS DOUBLE) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, "
        f"quantile_cont(x, 0.75) AS q75, CAST(max(x) AS DOUBLE) AS max "
        f"FROM (SELECT {c} AS x, avg({c}) OVER () AS m FROM cleaned)"
        for c in _NUMERIC
    ),
)


def _crosstab(row: str, col: str, source_ctes: list[str], source: str) -> str:
    return compose(
        [
            *source_ctes,
            f"base AS (SELECT {row} AS r, {col} AS c FROM {source} WHERE {row} IS NOT NULL AND {col} IS NOT NULL)",
            "counts AS (SELECT r, c, count(*) AS n FROM base GROUP BY r, c)",
        ],
        f"""SELECT rv.r AS {row}, cv.c AS {col}, coalesce(counts.n, 0) AS lines
FROM (SELECT DISTINCT r FROM base) rv CROSS JOIN (SELECT DISTINCT c FROM base) cv
LEFT JOIN counts ON counts.r = rv.r AND counts.c = cv.c""",
    )


_WITH_DEVIATION = "lines_dev AS (SELECT *, days_for_shipping_real - days_for_shipment_scheduled AS Lead_Time_Deviation FROM accepted_lines)"

CROSSTAB_STATUS_BY_DEVIATION = _crosstab("delivery_status", "Lead_Time_Deviation", [*LINES_CTES, _WITH_DEVIATION], "lines_dev")
CROSSTAB_RISK_BY_DEVIATION = _crosstab("late_delivery_risk", "Lead_Time_Deviation", [*LINES_CTES, _WITH_DEVIATION], "lines_dev")
CROSSTAB_RISK_BY_STATUS = _crosstab("late_delivery_risk", "delivery_status", LINES_CTES, "accepted_lines")

DUPLICATE_COLUMN_PAIRS = compose(
    LINES_CTES,
    "\nUNION ALL\n".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) FILTER (WHERE {a} IS DISTINCT FROM {b}) AS differing_lines, "
        f"count(*) FILTER (WHERE {a} IS DISTINCT FROM {b}) = 0 AS identical FROM accepted_lines"
        for a, b in COPY_COLUMN_PAIRS
    ),
)

CONSTANT_COLUMNS = compose(
    LINES_CTES,
    "SELECT column_name, all_null FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count({c}) = 0 AS all_null, "
        f"count({c}) = 0 OR (count({c}) = count(*) AND count(DISTINCT {c}) = 1) AS constant FROM accepted_lines"
        for c in EXPORT_NAMES
    )
    + "\n) WHERE constant",
)

LATE_FLAG_CONSISTENCY = compose(
    LINES_CTES,
    """SELECT delivery_status, count(*) AS lines,
       count(*) FILTER (WHERE late_delivery_risk IS NULL OR days_for_shipping_real IS NULL
                        OR days_for_shipment_scheduled IS NULL
                        OR late_delivery_risk <> CASE WHEN days_for_shipping_real > days_for_shipment_scheduled
                             AND delivery_status IS DISTINCT FROM 'Shipping canceled' THEN 1 ELSE 0 END) AS mismatches
FROM accepted_lines GROUP BY delivery_status""",
)

DUPLICATE_LINE_ITEMS = compose(
    LINES_CTES,
    f"""SELECT order_item_id, count(*) AS lines, count(DISTINCT drop_id) AS files,
       count(DISTINCT ({', '.join(EXPORT_NAMES)})) = 1 AS identical,
       arg_min(drop_id, (landed_at, drop_id, line_no)) AS first_drop_id,
       arg_min(line_no, (landed_at, drop_id, line_no)) AS first_line_no
FROM accepted_lines GROUP BY order_item_id HAVING count(*) >= 2""",
)

HOT_KEY_SHARE = compose(
    [
        *STAR_CTES,
        """keys AS (
  SELECT 'customer' AS kind, customer_id AS key_value FROM keyed
  UNION ALL SELECT 'product', product_card_id FROM keyed
  UNION ALL SELECT 'place', Geography_Key FROM keyed
)""",
        """ranked AS (
  SELECT kind, key_value, count(*) AS lines,
         row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, key_value) AS rank
  FROM keys GROUP BY kind, key_value
)""",
    ],
    """SELECT kind, rank, key_value, lines, lines / (SELECT count(*) FROM keyed) AS share,
       sum(lines) OVER (PARTITION BY kind ORDER BY rank) / (SELECT count(*) FROM keyed) AS cumulative_share
FROM ranked QUALIFY rank <= 20""",
)
