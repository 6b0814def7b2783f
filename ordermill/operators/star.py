"""Star schema: geography keys, quarantine split, five dimensions and two facts.

Every table is a projection of the cleaned lines: dimensions keep the whole first clean line
of each key in source order (``keep_first``), the geography dimension numbers distinct place
tuples 1..N by first appearance, and the line-item fact keeps every clean line.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.cleaning import DATE_OK, UNKNOWN, clean_lines
from ordermill.operators.ordering import SOURCE_ORDER, keep_first, number_rows
from ordermill.schema import (
    DIM_GEOGRAPHY,
    FACT_ORDER_HEADER,
    FACT_ORDER_LINEITEM,
    GEO_COLUMNS,
    GEO_KEY,
    STAR_COLUMNS,
    STAR_TABLES,
)
from ordermill.sources.drop_zone import accepted_lines
from ordermill.staging import short_tasks, staged

QUARANTINED = "quarantined"
REASON = "reason"
BAD_DATE = "bad_date"
UNKNOWN_CITY = "unknown_city"
OLD_CITY = "old_city"


def fill_geography(df: DataFrame) -> DataFrame:
    """Place columns with nulls read as 'Unknown', so each line maps to exactly one member."""
    return df.fillna({c: UNKNOWN for c in GEO_COLUMNS})


def _first_seen(df: DataFrame, keys: list[str], also: Sequence[str] = ()) -> DataFrame:
    """Distinct ``keys`` with the source order of their first line, flattened to columns, the
    columns ``also`` of that line, and their number of lines."""
    first = df.groupBy(*keys).agg(
        F.expr(f"min(struct({', '.join([*SOURCE_ORDER, *also])}))").alias("_first"), F.count(F.lit(1)).alias("lines")
    )
    return first.selectExpr(*[f"`{k}`" for k in keys], *[f"_first.{c} AS _first_{c}" for c in SOURCE_ORDER], *[f"_first.{c}" for c in also], "lines")


def dim_geography(cleaned: DataFrame) -> DataFrame:
    """Distinct place tuples over all cleaned lines (quarantined ones too), keyed 1..N in the
    source order of each tuple's first line."""
    return geography_lines(cleaned).select(GEO_KEY, *GEO_COLUMNS)


def geography_lines(cleaned: DataFrame) -> DataFrame:
    """The geography dimension with the number of cleaned ``lines`` of each place."""
    seen = _first_seen(fill_geography(cleaned), GEO_COLUMNS)
    order = [f"_first_{c}" for c in SOURCE_ORDER]
    return number_rows(seen, order, GEO_KEY).select(GEO_KEY, *GEO_COLUMNS, "lines")


def new_geography_members(existing: DataFrame, cleaned: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Place tuples of ``cleaned`` missing from ``existing``, keyed after the largest existing
    key in the source order of each tuple's first line, with the columns ``also`` of that line.
    Existing keys never change."""
    seen = _first_seen(fill_geography(cleaned), GEO_COLUMNS, also)
    new = seen.join(existing.select(*GEO_COLUMNS), GEO_COLUMNS, "left_anti")
    top = existing.agg(F.max(GEO_KEY)).first()[0] or 0
    numbered = number_rows(new, [f"_first_{c}" for c in SOURCE_ORDER], "_n")
    return numbered.select((F.lit(top) + F.col("_n")).cast("bigint").alias(GEO_KEY), *GEO_COLUMNS, *also)


def attach_geography_key(cleaned: DataFrame, dim: DataFrame) -> DataFrame:
    """Replace the five place columns by Geography_Key; the row count does not change.

    The dimension holds one row per distinct place, far fewer than lines, so Spark
    broadcasts it when its measured size allows.
    """
    return fill_geography(cleaned).join(dim, GEO_COLUMNS, "left").drop(*GEO_COLUMNS)


def add_quarantine_flags(cleaned: DataFrame) -> DataFrame:
    """Add ``quarantined`` and ``reason``: a date that failed to parse ('bad_date'), else a
    customer city of exactly 'Unknown' after repair ('unknown_city'). A null city is clean."""
    bad_date = ~F.col(DATE_OK)
    unknown_city = F.col("customer_city").eqNullSafe(UNKNOWN)
    return cleaned.withColumns(
        {
            QUARANTINED: bad_date | unknown_city,
            REASON: F.when(bad_date, F.lit(BAD_DATE)).when(unknown_city, F.lit(UNKNOWN_CITY)),
        }
    )


def release_corrected(keyed: DataFrame, cities: dict[str, str]) -> DataFrame:
    """Release lines quarantined for an unknown city whose zip code is in ``cities`` (zip code to
    city): they take that city and count as clean. ``old_city`` holds what a released line had,
    and is null on all others."""
    city = F.lit(None).cast("string")
    for zipcode, name in cities.items():
        city = F.when(F.col("customer_zipcode") == zipcode, F.lit(name)).otherwise(city)
    released = F.col(REASON).eqNullSafe(UNKNOWN_CITY) & city.isNotNull()
    return keyed.withColumns(
        {
            OLD_CITY: F.when(released, F.col("customer_city")),
            "customer_city": F.when(released, city).otherwise(F.col("customer_city")),
            QUARANTINED: F.col(QUARANTINED) & ~released,
            REASON: F.when(~released, F.col(REASON)),
        }
    )


def quarantine_split(cleaned: DataFrame) -> DataFrame:
    """drop_id, line_no, quarantined, reason for every accepted line."""
    return add_quarantine_flags(cleaned).select("drop_id", "line_no", QUARANTINED, REASON)


@dataclass
class Star:
    """The seven built tables, the keyed lines they come from, and the geography dimension."""

    tables: dict[str, DataFrame]
    keyed: DataFrame

    @property
    def clean(self) -> DataFrame:
        return self.keyed.where(~F.col(QUARANTINED))

    @property
    def rejected(self) -> DataFrame:
        return self.keyed.where(F.col(QUARANTINED))


def keyed_from_lines(lines: DataFrame, place_names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean accepted lines, flag the quarantine, build the geography dimension, and key
    every line by it (place columns kept alongside the key for reports)."""
    cleaned = add_quarantine_flags(clean_lines(lines, place_names))
    dim = dim_geography(cleaned)
    keyed = fill_geography(cleaned).join(dim, GEO_COLUMNS, "left")
    return keyed, dim


def keyed_lines(order_lines: DataFrame, landed_files: DataFrame, place_names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``keyed_from_lines`` over all accepted lines of the drop zone."""
    return keyed_from_lines(accepted_lines(order_lines, landed_files), place_names)


def clean_part(cleaned: DataFrame) -> DataFrame:
    """The cleaned lines that are not quarantined."""
    return add_quarantine_flags(cleaned).where(~F.col(QUARANTINED))


def table_from_clean(clean: DataFrame, name: str, columns: dict[str, list[str]] = STAR_COLUMNS) -> DataFrame:
    """One star table (any but the geography dimension) from clean lines: every line for the
    line-item fact, the first line of each key for the others. Only the order header needs
    geography keys on the lines. ``columns`` can name fewer columns per table, its key first."""
    cols = columns[name]
    return clean.select(*cols) if name == FACT_ORDER_LINEITEM else keep_first(clean, [cols[0]], cols)


def dimension_tables(clean: DataFrame, columns: dict[str, list[str]] = STAR_COLUMNS) -> dict[str, DataFrame]:
    """The dimensions and facts derived from clean lines (all but the geography dimension)."""
    return {name: table_from_clean(clean, name, columns) for name in STAR_TABLES if name != DIM_GEOGRAPHY}


def orders_with_places(clean: DataFrame) -> DataFrame:
    """Order headers with their place columns in place of the geography key: the same orders as
    the header fact joined to the geography dimension, without numbering the places."""
    columns = [c for c in STAR_COLUMNS[FACT_ORDER_HEADER] if c != GEO_KEY]
    return keep_first(fill_geography(clean), ["order_id"], [*columns, *GEO_COLUMNS])


def build_star(order_lines: DataFrame, landed_files: DataFrame, place_names: DataFrame) -> Star:
    """Clean, key geography, split off the quarantine and build the seven star tables."""
    keyed, dim = keyed_lines(order_lines, landed_files, place_names)
    return star_from_keyed(keyed, dim)


def star_from_keyed(keyed: DataFrame, dim: DataFrame, columns: dict[str, list[str]] = STAR_COLUMNS) -> Star:
    """The seven tables from geography-keyed lines and the geography dimension."""
    star = Star(tables={}, keyed=keyed)
    built = dimension_tables(star.clean, columns)
    built[DIM_GEOGRAPHY] = dim
    star.tables = {name: built[name].select(*columns[name]) for name in STAR_TABLES}
    return star


def staged_star(cleaned: DataFrame, columns: dict[str, list[str]] = STAR_COLUMNS, also: Sequence[str] = ()) -> Star:
    """The seven tables over cleaned lines that are read and cleaned once: only the columns of the
    tables, and those named in ``also``, are staged, and places are numbered from there."""
    needed = dict.fromkeys([*SOURCE_ORDER, "file_name", QUARANTINED, REASON, *GEO_COLUMNS, *also, *(c for cols in columns.values() for c in cols)])
    lines = staged(add_quarantine_flags(cleaned).select(*[c for c in needed if c != GEO_KEY]), "cleaned-lines")
    with short_tasks(lines.sparkSession):
        dim = staged(dim_geography(lines), "geography")
    return star_from_keyed(fill_geography(lines).join(dim, GEO_COLUMNS, "left"), dim, columns)


def star_additions(
    existing: dict[str, DataFrame], lines: DataFrame, place_names: DataFrame, also: Sequence[str] = ()
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Rows that newly landed ``lines`` add to an existing star, and those lines keyed.

    Geography tuples not yet present get the next keys; customers, products, categories,
    departments and order headers not yet present take their first clean line; every clean
    line becomes a line item. Merging the additions in landing order gives the same tables
    as a full build over all lines, because source order puts earlier landings first.
    Each row also has the columns ``also`` of the line it comes from.
    """
    return additions_from_cleaned(existing, add_quarantine_flags(clean_lines(lines, place_names)), also)


def additions_from_cleaned(existing: dict[str, DataFrame], cleaned: DataFrame, also: Sequence[str] = ()) -> tuple[dict[str, DataFrame], DataFrame]:
    """``star_additions`` for lines that are cleaned and flagged already."""
    columns = {name: [*STAR_COLUMNS[name], *also] for name in STAR_TABLES}
    geo_added = new_geography_members(existing[DIM_GEOGRAPHY], cleaned, also)
    geography = existing[DIM_GEOGRAPHY].select(GEO_KEY, *GEO_COLUMNS).unionByName(geo_added.drop(*also))
    keyed = fill_geography(cleaned).join(geography, GEO_COLUMNS, "left")
    candidates = dimension_tables(keyed.where(~F.col(QUARANTINED)), columns)
    added = {DIM_GEOGRAPHY: geo_added, FACT_ORDER_LINEITEM: candidates[FACT_ORDER_LINEITEM]}
    for name, table in candidates.items():
        if name == FACT_ORDER_LINEITEM:
            continue
        key = STAR_COLUMNS[name][0]
        present = existing[name].select(F.col(key).alias("_present"))
        added[name] = table.join(present, table[key].eqNullSafe(present["_present"]), "left_anti")
    return {name: added[name].select(*columns[name]) for name in STAR_TABLES}, keyed
