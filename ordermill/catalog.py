"""Named read-only jobs over a folder holding the three input tables as Parquet.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame; nothing is
collected. ``tables_dir`` holds ``order_lines.parquet``, ``landed_files.parquet`` and
``place_names.parquet``. Jobs that write output live in :mod:`ordermill.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import cleaning, conflicts, freshness, history, kpis, profiling, star, validation
from ordermill.schema import (
    DIM_CUSTOMER,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    DIM_PRODUCT_CATEGORY,
    DIM_PRODUCT_DEPARTMENT,
    EXPORT_NAMES,
    FACT_ORDER_HEADER,
    FACT_ORDER_LINEITEM,
    GEO_KEY,
    KEY_COLUMNS,
)
from ordermill.sources import drop_zone


def _inputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return drop_zone.read_tables(spark, tables_dir)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _inputs(spark, tables_dir)
    return drop_zone.accepted_lines(t["order_lines"], t["landed_files"])


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _inputs(spark, tables_dir)
    return cleaning.clean_lines(drop_zone.accepted_lines(t["order_lines"], t["landed_files"]), t["place_names"])


def _star(spark: SparkSession, tables_dir: str) -> star.Star:
    t = _inputs(spark, tables_dir)
    return star.build_star(t["order_lines"], t["landed_files"], t["place_names"])


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines outside the quarantine, for tables that need no geography key."""
    return star.clean_part(_cleaned(spark, tables_dir))


def _star_keys(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The key columns of the seven tables, over lines staged once (each table would otherwise
    rescan and reclean the lines)."""
    return star.staged_star(_cleaned(spark, tables_dir), KEY_COLUMNS).tables


# --- drop zone -----------------------------------------------------------------------------


def drop_zone_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted landings with line counts and landing sequence."""
    t = _inputs(spark, tables_dir)
    return drop_zone.drop_zone_listing(t["landed_files"], t["order_lines"])


def raw_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines, typed, missing tokens nulled, tagged with their file name."""
    t = _inputs(spark, tables_dir)
    return drop_zone.raw_scan_typed(t["order_lines"], t["landed_files"])


def redropped_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths that landed more than once and the lines their later landings carry."""
    t = _inputs(spark, tables_dir)
    return drop_zone.redropped_files(t["landed_files"], t["order_lines"])


def landing_lag_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each accepted file landed after its newest order, and its stale lines."""
    t = _inputs(spark, tables_dir)
    listing = drop_zone.drop_zone_listing(t["landed_files"], t["order_lines"])
    return freshness.landing_lag_by_file(listing, drop_zone.accepted_lines(t["order_lines"], t["landed_files"]))


# --- cleaning --------------------------------------------------------------------------------


def parse_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed order and shipping timestamps with a parse flag per line."""
    return cleaning.parse_order_dates(_lines(spark, tables_dir))


def repair_misplaced_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose state holds a zip code, repaired."""
    return cleaning.repair_misplaced_zip(_lines(spark, tables_dir))


def lead_time_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real minus scheduled shipping days per line."""
    return cleaning.lead_time_deviation(_lines(spark, tables_dir))


def normalize_order_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order regions with their canonical names."""
    return cleaning.normalize_order_region(_lines(spark, tables_dir))


def translate_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country spellings and their translations, per field."""
    t = _inputs(spark, tables_dir)
    return cleaning.translate_country(drop_zone.accepted_lines(t["order_lines"], t["landed_files"]), t["place_names"])


def translate_order_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-city spellings and their translations."""
    t = _inputs(spark, tables_dir)
    return cleaning.translate_order_city(drop_zone.accepted_lines(t["order_lines"], t["landed_files"]), t["place_names"])


def clean_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaning rule applied to every accepted line."""
    return _cleaned(spark, tables_dir).select(*cleaning.CLEAN_COLUMNS)


def find_anomalous_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a customer-location anomaly, before repair."""
    return cleaning.find_anomalous_rows(_lines(spark, tables_dir))


def date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date texts that fit no accepted form, for review."""
    return cleaning.date_parse_failures(_lines(spark, tables_dir))


def lookup_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place spellings the lookup does not know."""
    t = _inputs(spark, tables_dir)
    return cleaning.lookup_coverage(drop_zone.accepted_lines(t["order_lines"], t["landed_files"]), t["place_names"])


# --- star ------------------------------------------------------------------------------------


def quarantine_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine decision and reason per accepted line."""
    return star.quarantine_split(star.add_quarantine_flags(_cleaned(spark, tables_dir)))


def dim_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geography dimension keyed by first appearance."""
    return star.dim_geography(_cleaned(spark, tables_dir))


def attach_geography_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geography key of every cleaned line."""
    cleaned = _cleaned(spark, tables_dir)
    return star.attach_geography_key(cleaned, star.dim_geography(cleaned)).select("drop_id", "line_no", GEO_KEY)


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension from first clean lines."""
    return star.table_from_clean(_clean(spark, tables_dir), DIM_CUSTOMER)


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension from first clean lines."""
    return star.table_from_clean(_clean(spark, tables_dir), DIM_PRODUCT)


def dim_product_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category dimension from first clean lines."""
    return star.table_from_clean(_clean(spark, tables_dir), DIM_PRODUCT_CATEGORY)


def dim_product_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department dimension from first clean lines."""
    return star.table_from_clean(_clean(spark, tables_dir), DIM_PRODUCT_DEPARTMENT)


def fact_order_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order header fact from the first clean line of each order."""
    return _star(spark, tables_dir).tables[FACT_ORDER_HEADER]


def fact_order_lineitem(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-item fact: every clean line."""
    return star.table_from_clean(_clean(spark, tables_dir), FACT_ORDER_LINEITEM)


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or null primary keys of the built star."""
    return validation.primary_key_check(_star_keys(spark, tables_dir))


def foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan foreign keys of the built star."""
    return validation.foreign_key_check(_star_keys(spark, tables_dir))


def star_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All key problems of the built star in one report."""
    return validation.star_integrity_report(_star_keys(spark, tables_dir))


def file_lineage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted file: lines read, quarantined by reason, loaded."""
    t = _inputs(spark, tables_dir)
    listing = drop_zone.first_landings(t["landed_files"])
    keyed = star.add_quarantine_flags(
        cleaning.clean_lines(drop_zone.accepted_lines(t["order_lines"], t["landed_files"]), t["place_names"])
    )
    return validation.file_lineage_counts(listing, keyed)


def quarantine_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines by reason and repaired state."""
    return validation.quarantine_reason_summary(star.add_quarantine_flags(_cleaned(spark, tables_dir)))


def duplicate_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """order_item_id values on several accepted lines."""
    return conflicts.duplicate_line_items(_lines(spark, tables_dir))


def customer_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose clean lines disagree on a customer field."""
    return conflicts.customer_attribute_conflicts(_clean(spark, tables_dir))


def order_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose clean lines disagree on a header field."""
    return conflicts.order_attribute_conflicts(_star(spark, tables_dir).clean)


# --- KPIs ------------------------------------------------------------------------------------


def on_time_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of non-cancelled orders on time or early, per shipping mode and market."""
    return kpis.on_time_rate(star.orders_with_places(_clean(spark, tables_dir)))


def late_risk_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-risk flagged orders per region and shipping mode."""
    return kpis.late_risk_distribution(star.orders_with_places(_clean(spark, tables_dir)))


def lead_time_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean shipping days and deviation."""
    return kpis.lead_time_trend(star.orders_with_places(_clean(spark, tables_dir)))


def order_volume_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and share per market."""
    return kpis.order_volume_by_market(star.orders_with_places(_clean(spark, tables_dir)))


def order_volume_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per market and country."""
    return kpis.order_volume_by_country(star.orders_with_places(_clean(spark, tables_dir)))


def order_volume_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per geography member."""
    s = _star(spark, tables_dir)
    return kpis.order_volume_by_city(s.tables[FACT_ORDER_HEADER], s.tables[DIM_GEOGRAPHY])


def line_margin_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line volume, sales and margin per product category."""
    clean = _clean(spark, tables_dir)
    tables = [star.table_from_clean(clean, n) for n in (FACT_ORDER_LINEITEM, DIM_PRODUCT, DIM_PRODUCT_CATEGORY)]
    return kpis.line_margin_by_category(*tables)


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True totals per order, each line item counted once."""
    return kpis.order_totals(_clean(spark, tables_dir))


def kpi_restatement(spark: SparkSession, tables_dir: str, delay_days: int = 30) -> DataFrame:
    """How files that landed late changed the delivery figures published per month."""
    return kpis.kpi_restatement(_clean(spark, tables_dir), delay_days)


def late_share_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which a market and shipping mode ships late clearly more often than before."""
    return kpis.late_share_alerts(star.orders_with_places(_clean(spark, tables_dir)))


def products_ordered_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance."""
    return kpis.products_ordered_together(star.table_from_clean(_clean(spark, tables_dir), FACT_ORDER_LINEITEM))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer's details and the time it held."""
    return history.customer_history(_clean(spark, tables_dir))


# --- profiles --------------------------------------------------------------------------------


def _raw_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir).select(*EXPORT_NAMES)


def profile_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of the accepted lines."""
    return profiling.profile_shape(_raw_export(spark, tables_dir))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, type and non-null count per export column."""
    return profiling.profile_columns(_raw_export(spark, tables_dir))


def null_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent missing per export column."""
    return profiling.null_percentages(_raw_export(spark, tables_dir))


def region_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """order_region frequencies before and after cleaning."""
    return profiling.region_value_counts(_lines(spark, tables_dir))


def country_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Translated order_country frequencies."""
    t = _inputs(spark, tables_dir)
    return profiling.country_value_counts(
        drop_zone.accepted_lines(t["order_lines"], t["landed_files"]), t["place_names"]
    )


def personal_column_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of email, password and image values."""
    return profiling.personal_column_value_counts(_lines(spark, tables_dir))


def value_counts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value frequencies of every cleaned column, by kind."""
    return profiling.value_counts_by_type(clean_order_lines(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics per numeric cleaned column."""
    return profiling.describe_numeric(clean_order_lines(spark, tables_dir))


def approx_numeric_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles per numeric cleaned column."""
    return profiling.approx_numeric_quartiles(clean_order_lines(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct counts per export column."""
    return profiling.approx_distinct_counts(_raw_export(spark, tables_dir))


def approx_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent values of each cleaned text column."""
    return profiling.approx_top_values(clean_order_lines(spark, tables_dir).drop("drop_id", "line_no"))


def crosstab_status_by_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """delivery_status against Lead_Time_Deviation, zero-filled."""
    lines = cleaning.add_lead_time_deviation(_lines(spark, tables_dir))
    return profiling.crosstab(lines, "delivery_status", "Lead_Time_Deviation")


def crosstab_risk_by_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """late_delivery_risk against Lead_Time_Deviation, zero-filled."""
    lines = cleaning.add_lead_time_deviation(_lines(spark, tables_dir))
    return profiling.crosstab(lines, "late_delivery_risk", "Lead_Time_Deviation")


def crosstab_risk_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """late_delivery_risk against delivery_status, zero-filled."""
    return profiling.crosstab(_lines(spark, tables_dir), "late_delivery_risk", "delivery_status")


def duplicate_column_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether six supposed copy-column pairs agree."""
    return profiling.duplicate_column_pairs(_lines(spark, tables_dir))


def constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export columns holding one value, or none, on every line."""
    return profiling.constant_columns(_raw_export(spark, tables_dir))


def late_flag_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mismatches between late_delivery_risk and its definition, per status."""
    return profiling.late_flag_consistency(_lines(spark, tables_dir))


def hot_key_share(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The customers, products and places with the most lines, and their share of all lines."""
    lines = _lines(spark, tables_dir)
    places = star.geography_lines(_cleaned(spark, tables_dir)).select(F.col(GEO_KEY).alias("key_value"), "lines")
    counts = {
        "customer": profiling.lines_per_key(lines, "customer_id"),
        "product": profiling.lines_per_key(lines, "product_card_id"),
        "place": places,
    }
    return profiling.hot_key_share(counts, k)
