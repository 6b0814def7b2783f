"""Versions of a customer's details over time, where the customer dimension keeps the first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.schema import DIM_CUSTOMER, STAR_COLUMNS

DETAILS = STAR_COLUMNS[DIM_CUSTOMER][1:]
LANDING = ["customer_id", "landed_at", "drop_id"]


def customer_history(clean: DataFrame) -> DataFrame:
    """One row per customer and version of its details, in source order.

    A version starts wherever any detail differs from the customer's line before (nulls equal
    nulls), so details that return later form a new one. ``valid_from`` is the landing time of
    its first line, ``valid_to`` that of the next version, null for the last; ``lines`` counts
    its clean lines.

    Changes are found within each landing first, then landings are chained by their first and
    last details. So no task sorts all lines of a customer, only those of one landing, or one row
    per landing.
    """
    in_landing = Window.partitionBy(*LANDING).orderBy("line_no")
    details = F.struct(*DETAILS).alias("details")
    lines = clean.select(*LANDING, "line_no", details).withColumn(
        "changed", ~F.lag("details").over(in_landing).eqNullSafe(F.col("details"))
    )
    runs = (
        lines.withColumn("run", F.sum(F.col("changed").cast("bigint")).over(in_landing))
        .groupBy(*LANDING, "run")
        .agg(F.first("details").alias("details"), F.count(F.lit(1)).alias("lines"))
    )

    by_time = Window.partitionBy("customer_id").orderBy("landed_at", "drop_id")
    later = (
        Window.partitionBy("customer_id")
        .orderBy(F.desc("landed_at"), F.desc("drop_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    landings = (
        runs.groupBy(*LANDING)
        .agg(
            F.max("run").alias("runs"),
            F.min_by("details", "run").alias("first"),
            F.max_by("details", "run").alias("last"),
        )
        .withColumn("started", F.col("runs") - F.lag("last").over(by_time).eqNullSafe(F.col("first")).cast("bigint"))
        .withColumn("before", F.sum("started").over(by_time) - F.col("runs"))
        .withColumn("next_start", F.min(F.when(F.col("started") > 0, F.col("landed_at"))).over(later))
        .select(*LANDING, "runs", "before", "next_start")
    )

    ends = F.when(F.col("run") < F.col("runs"), F.col("landed_at")).otherwise(F.col("next_start"))
    return (
        runs.join(landings, LANDING)
        .groupBy("customer_id", (F.col("before") + F.col("run")).alias("version"))
        .agg(
            F.first("details").alias("details"),
            F.min("landed_at").alias("valid_from"),
            F.min(ends).alias("valid_to"),
            F.sum("lines").alias("lines"),
        )
        .select("customer_id", "version", "details.*", "valid_from", "valid_to", "lines")
    )
