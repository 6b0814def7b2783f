"""Key checks and load accounting for the built star.

Primary and foreign keys are checked as queries, since Parquet tables hold no constraints.
Each check is a grouped count or an anti join, so it scales with the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.star import BAD_DATE, QUARANTINED, REASON, UNKNOWN_CITY, Star
from ordermill.schema import FOREIGN_KEYS, PRIMARY_KEYS, STAR_TABLES
from ordermill.staging import short_tasks, staged


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, key_value, rows for each primary-key value that is null or repeated."""
    found = []
    for name in STAR_TABLES:
        key = PRIMARY_KEYS[name]
        counts = tables[name].groupBy(F.col(key).cast("bigint").alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        found.append(
            counts.where(F.col("key_value").isNull() | (F.col("rows") > 1)).select(
                F.lit(name).alias("table_name"), "key_value", F.col("rows").cast("bigint")
            )
        )
    return _union_all(found)


def foreign_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """child_table, child_column, parent_table, fk_value, rows for orphan foreign keys.

    Child values are counted per value first, so the anti join against the parent key sees
    one row per distinct value; null foreign keys pass.
    """
    found = []
    for child, column, parent, key in FOREIGN_KEYS:
        values = (
            tables[child]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("bigint").alias("fk_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parent_keys = tables[parent].select(F.col(key).cast("bigint").alias("fk_value"))
        orphans = values.join(parent_keys, "fk_value", "left_anti")
        found.append(
            orphans.select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "fk_value",
                F.col("rows").cast("bigint"),
            )
        )
    return _union_all(found)


def star_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Both key checks in one report, run at once: check, table_name, column_name, key_value, rows."""
    primary = primary_key_check(tables).select(
        F.lit("primary").alias("check"),
        "table_name",
        F.try_element_at(
            F.create_map(*[F.lit(x) for kv in PRIMARY_KEYS.items() for x in kv]), F.col("table_name")
        ).alias("column_name"),
        "key_value",
        "rows",
    )
    foreign = foreign_key_check(tables).select(
        F.lit("foreign").alias("check"),
        F.col("child_table").alias("table_name"),
        F.col("child_column").alias("column_name"),
        F.col("fk_value").alias("key_value"),
        "rows",
    )
    report = primary.unionByName(foreign)
    with short_tasks(report.sparkSession):
        return staged(report, "key-findings")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, rows for each star table."""
    return _union_all(
        [
            tables[name].agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
                F.lit(name).alias("table_name"), "rows"
            )
            for name in STAR_TABLES
        ]
    )


def load_audit_counts(star: Star) -> DataFrame:
    """stage, rows: lines read, quarantined and clean, then rows per built star table."""
    lines = star.keyed.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col(QUARANTINED)).alias("quarantined"),
        F.count_if(~F.col(QUARANTINED)).alias("clean"),
    )
    line_stages = lines.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows"))
                    for s in ("read", "quarantined", "clean")
                ]
            )
        ).alias("s")
    ).select("s.stage", "s.rows")
    return line_stages.unionByName(table_counts(star.tables).withColumnRenamed("table_name", "stage"))


def file_lineage_counts(listing: DataFrame, keyed: DataFrame) -> DataFrame:
    """Per accepted landing: lines read, quarantined (by reason) and loaded as line items."""
    per_file = keyed.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col(QUARANTINED)).alias("quarantined"),
        F.count_if(F.col(REASON) == BAD_DATE).alias("bad_date"),
        F.count_if(F.col(REASON) == UNKNOWN_CITY).alias("unknown_city"),
        F.count_if(~F.col(QUARANTINED)).alias("loaded"),
    )
    counts = ["lines_read", "quarantined", "bad_date", "unknown_city", "loaded"]
    return listing.select("drop_id", "file_name").join(per_file, "drop_id", "left").select(
        "drop_id", "file_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def quarantine_reason_summary(keyed: DataFrame) -> DataFrame:
    """reason, customer_state, lines, customers, files over quarantined lines."""
    return (
        keyed.where(F.col(QUARANTINED))
        .groupBy(REASON, "customer_state")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("customer_id").alias("customers"),
            F.countDistinct("drop_id").alias("files"),
        )
        .select(REASON, "customer_state", *[F.col(c).cast("bigint") for c in ("lines", "customers", "files")])
    )
