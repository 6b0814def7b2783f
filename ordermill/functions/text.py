"""Text expressions: missing-value tokens and whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell texts that an order export uses for "no value" (the usual spreadsheet and
# dataframe missing-value spellings). Matching is exact: case and spaces count.
MISSING_VALUE_TOKENS: list[str] = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Every kind of whitespace a cell may be padded with: ASCII space, tab and line breaks, the
# information separators, next-line, no-break and the other Unicode space characters.
_WHITESPACE_CLASS = (
    r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}]"
)


def _sql_text(values: list[str]) -> str:
    return ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)


_TOKEN_LIST = _sql_text(MISSING_VALUE_TOKENS)


def null_if_token(name: str, tokens: list[str] | None = None) -> Column:
    """Column ``name``, or null when its whole text is one of the missing-value tokens.

    Built from one SQL expression, so a wide table costs one call per column to plan.
    """
    listed = _TOKEN_LIST if tokens is None else _sql_text(tokens)
    return F.expr(f"CASE WHEN `{name}` IN ({listed}) THEN CAST(NULL AS STRING) ELSE `{name}` END")


def strip_outer_whitespace(c: Column) -> Column:
    """Remove leading and trailing whitespace of every kind; inner spacing is kept."""
    return F.regexp_replace(
        c, F.lit(rf"(?U)^{_WHITESPACE_CLASS}+|{_WHITESPACE_CLASS}+$"), F.lit("")
    )
