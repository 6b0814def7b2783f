"""Cleaning rules for accepted order lines, each a narrow ``DataFrame -> DataFrame`` step.

The rules run in this order: parse dates, repair misplaced zip codes, fill missing last
names, derive the lead-time deviation, normalise the order region, translate countries and
the order city, and drop ten columns. None of them shuffles; the place lookups are joins
against a small table that Spark broadcasts when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import date_text_fails, parse_export_timestamp
from ordermill.functions.places import normalize_region_expr
from ordermill.schema import DATE_COLUMNS, DEVIATION, DROPPED_COLUMNS, EXPORT_NAMES

# Customer-state values that are really zip codes, with the state they belong to.
MISPLACED_ZIPS: dict[str, str] = {"95758": "CA", "91732": "CA"}
# City written on a line whose location was repaired (and for unknown cities in general).
UNKNOWN = "Unknown"
# Missing values filled by cleaning.
FILL_DEFAULTS: dict[str, str] = {"customer_lname": UNKNOWN}
# Columns translated through the place lookup, by lookup domain.
COUNTRY_COLUMNS = ["order_country", "customer_country"]
CITY_COLUMNS = ["order_city"]

# Internal flag columns the cleaning step adds next to the data.
DATE_OK = "date_ok"
RAW_ORDER_DATE = "_raw_order_date"
RAW_SHIPPING_DATE = "_raw_shipping_date"


def parse_dates(df: DataFrame) -> DataFrame:
    """Replace both date texts by ``timestamp_ntz`` and add ``date_ok``.

    The original texts are kept as ``_raw_order_date`` / ``_raw_shipping_date`` for review.
    ``date_ok`` is false when either non-null text fits no accepted form; a null text is no
    failure.
    """
    parsed = {c: parse_export_timestamp(c) for c in DATE_COLUMNS}
    fails = [date_text_fails(F.col(c), parsed[c]) for c in DATE_COLUMNS]
    return df.withColumns(
        {
            RAW_ORDER_DATE: F.col("order_date"),
            RAW_SHIPPING_DATE: F.col("shipping_date"),
            DATE_OK: ~(fails[0] | fails[1]),
            **parsed,
        }
    )


def misplaced_zip_condition(state: Column, zips: dict[str, str] | None = None) -> Column:
    zips = MISPLACED_ZIPS if zips is None else zips
    return state.isin(list(zips))


def repair_zip(df: DataFrame, zips: dict[str, str] | None = None) -> DataFrame:
    """Where customer_state holds a known zip code: zip takes it, city becomes 'Unknown' and
    state becomes that zip's state. All three read the original state (one projection)."""
    zips = MISPLACED_ZIPS if zips is None else zips
    state = F.col("customer_state")
    hit = misplaced_zip_condition(state, zips)
    new_state = F.try_element_at(F.create_map(*[F.lit(x) for kv in zips.items() for x in kv]), state)
    return df.withColumns(
        {
            "customer_zipcode": F.when(hit, state).otherwise(F.col("customer_zipcode")),
            "customer_city": F.when(hit, F.lit(UNKNOWN)).otherwise(F.col("customer_city")),
            "customer_state": F.when(hit, new_state).otherwise(state),
        }
    )


def fill_missing(df: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    """Fill nulls of the given text columns (customer_lname by default) with their defaults."""
    defaults = FILL_DEFAULTS if defaults is None else defaults
    return df.fillna({k: v for k, v in defaults.items() if k in df.columns})


def deviation_expr() -> Column:
    """Real minus scheduled shipping days; positive is late, null if either is null."""
    return F.try_subtract(F.col("days_for_shipping_real"), F.col("days_for_shipment_scheduled")).cast("bigint")


def add_lead_time_deviation(df: DataFrame) -> DataFrame:
    return df.withColumn(DEVIATION, deviation_expr())


def normalize_region(df: DataFrame, column: str = "order_region", names: dict[str, str] | None = None) -> DataFrame:
    return df.withColumn(column, normalize_region_expr(F.col(column), names))


def lookup_pairs(place_names: DataFrame, domain: str) -> DataFrame:
    """(source, target) of one lookup domain, one row per source (copies collapse)."""
    return (
        place_names.where(F.col("domain") == F.lit(domain))
        .groupBy("source")
        .agg(F.min("target").alias("target"))
    )


def translate(df: DataFrame, columns: Sequence[str], place_names: DataFrame, domain: str) -> DataFrame:
    """Replace values of ``columns`` found as a ``source`` of ``domain`` by their target.

    Matching is exact (case, accents and spaces count); unmatched values and nulls stay.
    Each column is one left join against the lookup, which is small and does not grow with
    the lines, so Spark broadcasts it.
    """
    pairs = lookup_pairs(place_names, domain)
    out = df
    for c in columns:
        lk = pairs.select(F.col("source").alias(f"_src_{c}"), F.col("target").alias(f"_tgt_{c}"))
        out = (
            out.join(lk, F.col(c) == F.col(f"_src_{c}"), "left")
            .withColumn(c, F.coalesce(F.col(f"_tgt_{c}"), F.col(c)))
            .drop(f"_src_{c}", f"_tgt_{c}")
        )
    return out


def translate_places(df: DataFrame, place_names: DataFrame) -> DataFrame:
    """Countries through the country lookup, the order city through the city lookup."""
    return translate(translate(df, COUNTRY_COLUMNS, place_names, "country"), CITY_COLUMNS, place_names, "city")


def clean_lines(lines: DataFrame, place_names: DataFrame) -> DataFrame:
    """All cleaning rules over accepted lines, one row out per row in.

    Keeps the identifying and source-order columns (drop_id, line_no, file_name, landed_at),
    the 43 remaining export columns, Lead_Time_Deviation, and the internal ``date_ok`` flag
    plus the raw date texts.
    """
    out = (
        lines.transform(parse_dates)
        .transform(repair_zip)
        .transform(fill_missing)
        .transform(add_lead_time_deviation)
        .transform(normalize_region)
        .transform(lambda d: translate_places(d, place_names))
    )
    return out.drop(*[c for c in DROPPED_COLUMNS if c in out.columns])


CLEAN_COLUMNS = ["drop_id", "line_no", *[c for c in EXPORT_NAMES if c not in DROPPED_COLUMNS], DEVIATION]


def clean_order_lines(lines: DataFrame, place_names: DataFrame) -> DataFrame:
    """Cleaned accepted lines: drop_id, line_no, 43 export columns, Lead_Time_Deviation."""
    return clean_lines(lines, place_names).select(*CLEAN_COLUMNS)


# ----------------------------------------------------------------------------------------
# Reports over single rules
# ----------------------------------------------------------------------------------------


def parse_order_dates(lines: DataFrame) -> DataFrame:
    """drop_id, line_no, order_ts, ship_ts and date_ok for every accepted line."""
    return parse_dates(lines).select(
        "drop_id",
        "line_no",
        F.col("order_date").alias("order_ts"),
        F.col("shipping_date").alias("ship_ts"),
        DATE_OK,
    )


def repair_misplaced_zip(lines: DataFrame) -> DataFrame:
    """Lines whose customer_state holds a known zip code, with repaired and original values."""
    hit = lines.where(misplaced_zip_condition(F.col("customer_state")))
    return (
        hit.withColumns({"old_city": F.col("customer_city"), "old_zipcode": F.col("customer_zipcode")})
        .transform(repair_zip)
        .select(
            "drop_id",
            "line_no",
            "customer_id",
            "customer_zipcode",
            "customer_city",
            "customer_state",
            "old_city",
            "old_zipcode",
        )
    )


def lead_time_deviation(lines: DataFrame) -> DataFrame:
    """drop_id, line_no, order_id and Lead_Time_Deviation per accepted line."""
    return lines.select("drop_id", "line_no", "order_id", deviation_expr().alias(DEVIATION))


def normalize_order_region(lines: DataFrame) -> DataFrame:
    """Each distinct raw order_region with its cleaned value and line count."""
    counts = (
        lines.where(F.col("order_region").isNotNull())
        .groupBy(F.col("order_region").alias("raw_region"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return counts.select("raw_region", normalize_region_expr(F.col("raw_region")).alias("region"), "lines")


def _translation_report(
    lines: DataFrame, columns: Sequence[str], place_names: DataFrame, domain: str, value_name: str
) -> DataFrame:
    """Distinct raw values per field (pre-aggregated), then translated; the lookup joins the
    small distinct-value table rather than the lines."""
    parts = [
        lines.where(F.col(c).isNotNull())
        .groupBy(F.col(c).alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("field", F.lit(c))
        for c in columns
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    pairs = lookup_pairs(place_names, domain)
    return (
        counts.join(pairs, F.col("raw_value") == F.col("source"), "left")
        .select("field", "raw_value", F.coalesce("target", "raw_value").alias(value_name), "lines")
    )


def translate_country(lines: DataFrame, place_names: DataFrame) -> DataFrame:
    """field, raw_value, country, lines for order_country and customer_country."""
    return _translation_report(lines, COUNTRY_COLUMNS, place_names, "country", "country")


def translate_order_city(lines: DataFrame, place_names: DataFrame) -> DataFrame:
    """raw_city, city, lines for order_city."""
    return _translation_report(lines, CITY_COLUMNS, place_names, "city", "city").select(
        F.col("raw_value").alias("raw_city"), "city", "lines"
    )


def find_anomalous_rows(lines: DataFrame) -> DataFrame:
    """One row per accepted line and customer-location anomaly (before any repair)."""
    anomalies = F.array_compact(
        F.array(
            F.when(F.col("customer_city") == "CA", F.lit("city_is_CA")),
            F.when(F.col("customer_city") == UNKNOWN, F.lit("city_unknown")),
            F.when(F.col("customer_zipcode").isNull(), F.lit("zip_missing")),
        )
    )
    return lines.select("drop_id", "line_no", "customer_id", F.explode(anomalies).alias("anomaly"))


def date_parse_failures(lines: DataFrame) -> DataFrame:
    """One row per accepted line and date field whose non-null text fits no accepted form."""
    fields = F.array_compact(
        F.array(
            *[
                F.when(
                    date_text_fails(F.col(c), parse_export_timestamp(c)),
                    F.struct(F.lit(c).alias("field"), F.col(c).alias("raw_value")),
                )
                for c in DATE_COLUMNS
            ]
        )
    )
    return lines.select("drop_id", "line_no", "file_name", F.explode(fields).alias("f")).select(
        "drop_id", "line_no", "file_name", "f.field", "f.raw_value"
    )


def lookup_coverage(lines: DataFrame, place_names: DataFrame) -> DataFrame:
    """Country and city spellings the lookup neither translates nor lists as a target."""
    per_field = [
        ("country", c) for c in COUNTRY_COLUMNS
    ] + [("city", c) for c in CITY_COLUMNS]
    parts = [
        lines.where(F.col(c).isNotNull())
        .groupBy(F.col(c).alias("value"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("domain", F.lit(d))
        for d, c in per_field
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    counts = counts.groupBy("domain", "value").agg(F.sum("lines").alias("lines"))
    known = (
        place_names.select("domain", F.col("source").alias("value"))
        .unionByName(place_names.select("domain", F.col("target").alias("value")))
        .distinct()
    )
    return counts.join(known, ["domain", "value"], "left_anti").select(
        "domain", "value", F.col("lines").cast("bigint")
    )
