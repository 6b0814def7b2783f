"""Order-dependent building blocks: first row per key and dense 1..N numbering.

Source order is an explicit column list (landing time, landing id, line number), never the
physical order of rows, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill import staging

# Columns that spell out source order: landing time, then landing id, then line number.
SOURCE_ORDER = ["landed_at", "drop_id", "line_no"]


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = SOURCE_ORDER,
) -> DataFrame:
    """One row per ``keys``: the whole row (``columns``) of its first line in ``order``.

    Expressed as ``min(struct(order..., columns...))`` per key, which Spark aggregates
    partially before the shuffle, so a key holding a third of all rows costs one row per
    map task rather than one huge sort group. Values come from that single row, nulls
    included. ``order`` must be non-null and unique per row.
    """
    payload = [c for c in columns if c not in keys]
    fields = [f"'_o{i}', `{c}`" for i, c in enumerate(order)] + [f"'{c}', `{c}`" for c in payload]
    first = df.groupBy(*keys).agg(F.expr(f"min(named_struct({', '.join(fields)}))").alias("_first"))
    return first.selectExpr(
        *[f"`{c}`" if c in keys else f"_first.`{c}` AS `{c}`" for c in columns]
    )


def number_rows(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (which must be unique).

    Rows are range-partitioned and sorted by ``order``; each partition's row count is
    collected into a table with one row per partition (its size is bounded by the partition
    count, so it is safe to broadcast) and turned into offsets. No single task ever holds
    all rows. The sorted rows are staged, so the counts and the numbered rows read the same
    partitions, and every call sees the input as it is by then.
    """
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ordered = staging.staged(ordered, "ordered-rows")
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first_mid"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        ordered.join(F.broadcast(offsets.select("_pid", "_offset", "_first_mid")), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first_mid") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_offset", "_first_mid")
    )
