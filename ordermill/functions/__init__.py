"""Column expressions used by the cleaning operators; all run inside Spark's generated code."""

from ordermill.functions.dates import parse_export_timestamp
from ordermill.functions.text import null_if_token, strip_outer_whitespace
from ordermill.functions.places import normalize_region_expr

__all__ = [
    "parse_export_timestamp",
    "null_if_token",
    "strip_outer_whitespace",
    "normalize_region_expr",
]
