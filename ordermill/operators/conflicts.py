"""Disagreements between lines that should repeat the same facts.

Keep-first dimensions silently drop later values; these reports show where that loses
information. Each groups by (key, field, value) first, which map-side combines repeats, so
a key holding a large share of lines still ships only its distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.ordering import SOURCE_ORDER
from ordermill.schema import DIM_CUSTOMER, EXPORT_NAMES, FACT_ORDER_HEADER, STAR_COLUMNS

CUSTOMER_FIELDS = STAR_COLUMNS[DIM_CUSTOMER][1:]
# Header fields that repeat on every line of an order (the per-line money values excluded).
ORDER_FIELDS = [
    c
    for c in STAR_COLUMNS[FACT_ORDER_HEADER][1:]
    if c not in ("order_profit_per_order", "sales_per_customer")
]


def attribute_conflicts(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """key, field, distinct_values for each key and field with two or more distinct values
    (null counts as one value)."""
    pairs = df.select(
        key,
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
        ).alias("p"),
    ).select(key, "p.field", "p.value")
    distinct = pairs.distinct()
    return (
        distinct.groupBy(key, "field")
        .agg(F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
        .where(F.col("distinct_values") >= 2)
    )


def customer_attribute_conflicts(clean: DataFrame) -> DataFrame:
    """customer_id, field, distinct_values over clean lines."""
    return attribute_conflicts(clean, "customer_id", CUSTOMER_FIELDS)


def order_attribute_conflicts(clean_keyed: DataFrame) -> DataFrame:
    """order_id, field, distinct_values over clean, geography-keyed lines."""
    return attribute_conflicts(clean_keyed, "order_id", ORDER_FIELDS)


def duplicate_line_items(lines: DataFrame, columns: Sequence[str] = EXPORT_NAMES) -> DataFrame:
    """order_item_id values on two or more accepted lines: lines, files, identical (all 53
    export columns agree, nulls equal) and the first line in source order.

    A narrow count over the id column finds the repeated ids first; only their lines are
    then shuffled with full rows.
    """
    repeated = (
        lines.groupBy("order_item_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") >= 2)
        .select("order_item_id")
    )
    row = F.struct(*[F.col(c) for c in columns])
    agg = (
        lines.join(repeated, "order_item_id", "left_semi")
        .groupBy("order_item_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("drop_id").alias("files"),
            F.min(row).alias("_lo"),
            F.max(row).alias("_hi"),
            F.min(F.struct(*SOURCE_ORDER)).alias("_first"),
        )
    )
    return agg.select(
        "order_item_id",
        F.col("lines").cast("bigint"),
        F.col("files").cast("bigint"),
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
        F.col("_first.drop_id").alias("first_drop_id"),
        F.col("_first.line_no").alias("first_line_no"),
    )
