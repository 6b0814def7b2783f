"""Place-name expressions: order region normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.text import strip_outer_whitespace

# Region spellings of the export (after stripping outer whitespace) and their canonical names.
REGION_NAMES: dict[str, str] = {
    "South of  USA": "South US",
    "South of USA": "South US",
    "West of USA": "West US",
    "East of USA": "East US",
    "US Center": "Central US",
}


def normalize_region_expr(c: Column, names: dict[str, str] | None = None) -> Column:
    """Strip outer whitespace, then replace whole values found in ``names``; others stay stripped."""
    names = REGION_NAMES if names is None else names
    stripped = strip_outer_whitespace(c)
    if not names:
        return stripped
    lookup = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, stripped), stripped)
