"""Reference SQL of the catalog's jobs, by job name.

Each statement runs on any SQL engine with DuckDB's dialect over views named order_lines,
landed_files and place_names, and states what the job returns. The approximate profiles have
no entry: their results are checked against error bounds instead.
"""

from __future__ import annotations

from ordermill.operators import cleaning_sql, kpis_sql, profiling_sql, star_sql
from ordermill.sources import drop_zone_sql

REFERENCE_SQL: dict[str, str] = {
    "drop_zone_listing": drop_zone_sql.DROP_ZONE_LISTING,
    "raw_scan_typed": drop_zone_sql.RAW_SCAN_TYPED,
    "redropped_files": drop_zone_sql.REDROPPED_FILES,
    "parse_order_dates": cleaning_sql.PARSE_ORDER_DATES,
    "repair_misplaced_zip": cleaning_sql.REPAIR_MISPLACED_ZIP,
    "lead_time_deviation": cleaning_sql.LEAD_TIME_DEVIATION,
    "normalize_order_region": cleaning_sql.NORMALIZE_ORDER_REGION,
    "translate_country": cleaning_sql.TRANSLATE_COUNTRY,
    "translate_order_city": cleaning_sql.TRANSLATE_ORDER_CITY,
    "clean_order_lines": cleaning_sql.CLEAN_ORDER_LINES,
    "find_anomalous_rows": cleaning_sql.FIND_ANOMALOUS_ROWS,
    "date_parse_failures": cleaning_sql.DATE_PARSE_FAILURES,
    "lookup_coverage": cleaning_sql.LOOKUP_COVERAGE,
    "landing_lag_by_file": cleaning_sql.LANDING_LAG_BY_FILE,
    "quarantine_split": star_sql.QUARANTINE_SPLIT,
    "dim_geography": star_sql.DIM_GEOGRAPHY_SQL,
    "attach_geography_key": star_sql.ATTACH_GEOGRAPHY_KEY,
    "dim_customer": star_sql.DIM_CUSTOMER_SQL,
    "dim_product": star_sql.DIM_PRODUCT_SQL,
    "dim_product_category": star_sql.DIM_PRODUCT_CATEGORY_SQL,
    "dim_product_department": star_sql.DIM_PRODUCT_DEPARTMENT_SQL,
    "fact_order_header": star_sql.FACT_ORDER_HEADER_SQL,
    "fact_order_lineitem": star_sql.FACT_ORDER_LINEITEM_SQL,
    "primary_key_check": star_sql.PRIMARY_KEY_CHECK,
    "foreign_key_check": star_sql.FOREIGN_KEY_CHECK,
    "star_integrity_report": star_sql.STAR_INTEGRITY_REPORT,
    "load_audit_counts": star_sql.LOAD_AUDIT_COUNTS,
    "file_lineage_counts": star_sql.FILE_LINEAGE_COUNTS,
    "quarantine_reason_summary": star_sql.QUARANTINE_REASON_SUMMARY,
    "customer_attribute_conflicts": star_sql.CUSTOMER_ATTRIBUTE_CONFLICTS,
    "order_attribute_conflicts": star_sql.ORDER_ATTRIBUTE_CONFLICTS,
    "quarantine_export": star_sql.QUARANTINE_EXPORT,
    "on_time_rate": kpis_sql.ON_TIME_RATE,
    "late_risk_distribution": kpis_sql.LATE_RISK_DISTRIBUTION,
    "lead_time_trend": kpis_sql.LEAD_TIME_TREND,
    "order_volume_by_market": kpis_sql.ORDER_VOLUME_BY_MARKET,
    "order_volume_by_country": kpis_sql.ORDER_VOLUME_BY_COUNTRY,
    "order_volume_by_city": kpis_sql.ORDER_VOLUME_BY_CITY,
    "line_margin_by_category": kpis_sql.LINE_MARGIN_BY_CATEGORY,
    "order_totals": kpis_sql.ORDER_TOTALS,
    "kpi_restatement": kpis_sql.KPI_RESTATEMENT,
    "late_share_alerts": kpis_sql.LATE_SHARE_ALERTS,
    "products_ordered_together": kpis_sql.PRODUCTS_ORDERED_TOGETHER,
    "customer_history": star_sql.CUSTOMER_HISTORY,
    "hot_key_share": profiling_sql.HOT_KEY_SHARE,
    "profile_shape": profiling_sql.PROFILE_SHAPE,
    "profile_columns": profiling_sql.PROFILE_COLUMNS,
    "null_percentages": profiling_sql.NULL_PERCENTAGES,
    "region_value_counts": profiling_sql.REGION_VALUE_COUNTS,
    "country_value_counts": profiling_sql.COUNTRY_VALUE_COUNTS,
    "personal_column_value_counts": profiling_sql.PERSONAL_COLUMN_VALUE_COUNTS,
    "value_counts_by_type": profiling_sql.VALUE_COUNTS_BY_TYPE,
    "describe_numeric": profiling_sql.DESCRIBE_NUMERIC,
    "crosstab_status_by_deviation": profiling_sql.CROSSTAB_STATUS_BY_DEVIATION,
    "crosstab_risk_by_deviation": profiling_sql.CROSSTAB_RISK_BY_DEVIATION,
    "crosstab_risk_by_status": profiling_sql.CROSSTAB_RISK_BY_STATUS,
    "duplicate_column_pairs": profiling_sql.DUPLICATE_COLUMN_PAIRS,
    "constant_columns": profiling_sql.CONSTANT_COLUMNS,
    "late_flag_consistency": profiling_sql.LATE_FLAG_CONSISTENCY,
    "duplicate_line_items": profiling_sql.DUPLICATE_LINE_ITEMS,
    "incremental_star_upsert": star_sql.STAR_TABLE_COUNTS,
}
