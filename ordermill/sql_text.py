"""Helpers to compose reference SQL statements from shared common table expressions.

The reference statements restate what each job computes in plain SQL over the three input
tables (registered as views named order_lines, landed_files and place_names). Tests run them
on DuckDB and compare with the Spark results.
"""

from __future__ import annotations


def compose(ctes: list[str], final: str) -> str:
    """``WITH`` the given ``name AS (...)`` fragments, then ``final``."""
    return "WITH " + ",\n".join(ctes) + "\n" + final


def quote_list(values: list[str]) -> str:
    """SQL literal list of texts."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)
