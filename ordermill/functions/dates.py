"""Strict, zone-less parsing of the export's date texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted forms, matched against the whole text (no surrounding spaces or line breaks):
# month/day/year hour:minute, e.g. '1/9/2023 22:21', and the fixed-width
# year-month-day hour:minute:second, e.g. '2023-01-09 22:21:00'. Some exports write the
# second form with a fractional part ('2023-01-09 22:21:00.000000'); it is the same form and
# is accepted, up to microseconds.
MONTH_DAY_YEAR = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
YEAR_MONTH_DAY = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?\z"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_export_timestamp(name: str) -> Column:
    """Parse the date text in column ``name`` into ``timestamp_ntz``; null when the text is
    null or fits no accepted form.

    The whole text must match one form's pattern. A month/day/year text is rewritten to
    year-month-day order; either way Spark's own zone-less timestamp cast then builds the
    value, rejecting impossible dates (month 13, February 30, hour 24). No session time zone
    applies.
    """
    c = f"`{name}`"
    mdy, ymd = _sql_literal(MONTH_DAY_YEAR), _sql_literal(YEAR_MONTH_DAY)
    as_ymd = f"regexp_replace({c}, {mdy}, '$3-$1-$2 $4:$5:00')"
    return F.expr(
        f"CASE WHEN {c} RLIKE {mdy} THEN try_cast({as_ymd} AS TIMESTAMP_NTZ) "
        f"WHEN {c} RLIKE {ymd} THEN try_cast({c} AS TIMESTAMP_NTZ) END"
    )


def date_text_fails(text: Column, parsed: Column) -> Column:
    """True when a non-null date text did not parse."""
    return text.isNotNull() & parsed.isNull()
