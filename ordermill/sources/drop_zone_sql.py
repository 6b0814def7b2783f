"""Reference SQL for the drop-zone jobs (accepted landings and typed lines)."""

from __future__ import annotations

from ordermill.functions.text import MISSING_VALUE_TOKENS
from ordermill.schema import EXPORT_COLUMNS, EXPORT_NAMES
from ordermill.sql_text import compose, quote_list

_TOKENS = quote_list(MISSING_VALUE_TOKENS)


def _typed(name: str, kind: str) -> str:
    if kind == "string":
        return f"CASE WHEN l.{name} IN ({_TOKENS}) THEN NULL ELSE l.{name} END AS {name}"
    return f"CAST(l.{name} AS {kind.upper()}) AS {name}"


# First landing of each top-level '.csv' path.
ACCEPTED_LANDINGS = """accepted_landings AS (
  SELECT drop_id, file_name, landed_at
  FROM (
    SELECT drop_id, file_name, landed_at,
           row_number() OVER (PARTITION BY dir, file_name ORDER BY landed_at, drop_id) AS rn
    FROM landed_files
    WHERE dir = 'raw/' AND ends_with(file_name, '.csv')
  ) WHERE rn = 1
)"""

# Lines of accepted landings, typed, missing-value tokens nulled in text columns.
ACCEPTED_LINES = (
    "accepted_lines AS (\n  SELECT l.drop_id, l.line_no, a.file_name, a.landed_at,\n    "
    + ",\n    ".join(_typed(n, t) for n, t in EXPORT_COLUMNS)
    + "\n  FROM order_lines l JOIN accepted_landings a ON l.drop_id = a.drop_id\n)"
)

LINES_CTES = [ACCEPTED_LANDINGS, ACCEPTED_LINES]

DROP_ZONE_LISTING = compose(
    [ACCEPTED_LANDINGS],
    """SELECT a.drop_id, a.file_name, a.landed_at,
       CAST((SELECT count(*) FROM order_lines l WHERE l.drop_id = a.drop_id) AS BIGINT) AS lines,
       CAST(row_number() OVER (ORDER BY a.landed_at, a.drop_id) AS BIGINT) AS seq
FROM accepted_landings a""",
)

RAW_SCAN_TYPED = compose(
    LINES_CTES, "SELECT drop_id, line_no, file_name, " + ", ".join(EXPORT_NAMES) + " FROM accepted_lines"
)

REDROPPED_FILES = """WITH ranked AS (
  SELECT f.*, row_number() OVER (PARTITION BY dir, file_name ORDER BY landed_at, drop_id) AS rn,
         count(*) OVER (PARTITION BY dir, file_name) AS landings,
         (SELECT count(*) FROM order_lines l WHERE l.drop_id = f.drop_id) AS n_lines
  FROM landed_files f
)
SELECT dir, file_name, CAST(max(landings) AS BIGINT) AS landings,
       max(CASE WHEN rn = 1 THEN drop_id END) AS first_drop_id,
       max(CASE WHEN rn = 1 THEN landed_at END) AS first_landed_at,
       max(landed_at) AS last_landed_at,
       CAST(sum(CASE WHEN rn > 1 THEN n_lines ELSE 0 END) AS BIGINT) AS ignored_lines
FROM ranked
GROUP BY dir, file_name
HAVING max(landings) >= 2"""
