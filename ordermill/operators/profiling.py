"""Data-quality profiles of order lines.

Each profile is one pass over the lines: wide single-row aggregates for per-column counts,
and ``explode`` to (column, value) pairs followed by a map-side combined ``groupBy`` for
value frequencies. No profile collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from ordermill.functions.places import normalize_region_expr
from ordermill.operators.cleaning import lookup_pairs
from ordermill.schema import COPY_COLUMN_PAIRS, EXPORT_COLUMNS, EXPORT_NAMES
from ordermill.staging import staged


def _explode_pairs(df: DataFrame, pairs: Sequence[Column], alias: str = "p") -> DataFrame:
    return df.select(F.explode(F.array(*pairs)).alias(alias)).select(f"{alias}.*")


def profile_shape(lines: DataFrame, columns: Sequence[str] = EXPORT_NAMES) -> DataFrame:
    """rows (lines, repeats included) and columns (number of export columns)."""
    return lines.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.lit(len(columns)).cast("bigint").alias("columns")
    )


def profile_columns(lines: DataFrame, columns: Sequence[tuple[str, str]] = EXPORT_COLUMNS) -> DataFrame:
    """column_name, position (1-based), data_type and non_null per export column, one scan."""
    counts = lines.agg(*[F.count(F.col(n)).alias(n) for n, _ in columns])
    return _explode_pairs(
        counts,
        [
            F.struct(
                F.lit(n).alias("column_name"),
                F.lit(i).cast("bigint").alias("position"),
                F.lit(t).alias("data_type"),
                F.col(n).cast("bigint").alias("non_null"),
            )
            for i, (n, t) in enumerate(columns, start=1)
        ],
    )


def null_percentages(lines: DataFrame, columns: Sequence[str] = EXPORT_NAMES) -> DataFrame:
    """column_name, null_pct (100 x missing / lines), highest first, then by name."""
    agg = lines.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(c) for c in columns])
    rows = _explode_pairs(
        agg,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.try_divide(100.0 * (F.col("_n") - F.col(c)), F.col("_n")).cast("double").alias("null_pct"),
            )
            for c in columns
        ],
    )
    return rows.orderBy(F.desc("null_pct"), "column_name")


def value_counts(df: DataFrame, column: str, value_name: str = "value") -> DataFrame:
    """value, lines for the non-null values of one column."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(value_name))
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )


def multi_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, value, lines for the non-null values of several text columns, one scan."""
    pairs = _explode_pairs(
        df,
        [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns],
    )
    return (
        pairs.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )


def region_value_counts(lines: DataFrame) -> DataFrame:
    """stage ('raw' or 'clean'), value, lines for order_region before and after cleaning.

    The clean stage re-groups the raw counts, so the lines are scanned once.
    """
    raw = value_counts(lines, "order_region")
    clean = raw.groupBy(normalize_region_expr(F.col("value")).alias("value")).agg(
        F.sum("lines").cast("bigint").alias("lines")
    )
    return raw.select(F.lit("raw").alias("stage"), "value", "lines").unionByName(
        clean.select(F.lit("clean").alias("stage"), "value", "lines")
    )


def country_value_counts(lines: DataFrame, place_names: DataFrame) -> DataFrame:
    """value, lines for translated order_country; the lookup joins the distinct raw values."""
    raw = value_counts(lines, "order_country")
    pairs = lookup_pairs(place_names, "country")
    translated = raw.join(pairs, F.col("value") == F.col("source"), "left").select(
        F.coalesce("target", "value").alias("value"), "lines"
    )
    return translated.groupBy("value").agg(F.sum("lines").cast("bigint").alias("lines"))


PERSONAL_PROFILE_COLUMNS = ["customer_email", "customer_password", "product_image"]


def personal_column_value_counts(lines: DataFrame, columns: Sequence[str] = PERSONAL_PROFILE_COLUMNS) -> DataFrame:
    """column_name, value, lines for the email, password and image columns."""
    return multi_value_counts(lines, columns)


def _kind(data_type) -> str | None:
    if isinstance(data_type, DoubleType):
        return "continuous"
    if isinstance(data_type, LongType):
        return "discrete"
    if isinstance(data_type, StringType):
        return "categorical"
    return None


def value_counts_by_type(df: DataFrame, exclude: Sequence[str] = ("drop_id", "line_no")) -> DataFrame:
    """kind, column_name, value_text, value_num, lines for every non-timestamp column.

    Columns are classed by type (double continuous, bigint discrete, string categorical).
    """
    pairs = []
    for field in df.schema.fields:
        kind = _kind(field.dataType)
        if kind is None or field.name in exclude:
            continue
        text = F.col(field.name) if kind == "categorical" else F.lit(None).cast("string")
        num = F.col(field.name).cast("double") if kind != "categorical" else F.lit(None).cast("double")
        pairs.append(
            F.struct(
                F.lit(kind).alias("kind"),
                F.lit(field.name).alias("column_name"),
                text.alias("value_text"),
                num.alias("value_num"),
            )
        )
    exploded = _explode_pairs(df, pairs)
    return (
        exploded.where(F.col("value_text").isNotNull() | F.col("value_num").isNotNull())
        .groupBy("kind", "column_name", "value_text", "value_num")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ("drop_id", "line_no")) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (DoubleType, LongType)) and f.name not in exclude
    ]


def _numeric_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value double) for every row and column; nulls kept so empty columns
    still form a group."""
    return _explode_pairs(
        df,
        [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns],
    )


def _with_every_column(stats: DataFrame, columns: Sequence[str], count: str) -> DataFrame:
    """``stats`` with a row for each of ``columns``, also when no line gave one."""
    names = stats.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    return names.join(stats, "column_name", "left").na.fill(0, [count])


QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def exact_quantiles(counts: DataFrame, shares: dict[str, float]) -> DataFrame:
    """column_name and one column per share: the quantile with linear interpolation, from
    ``counts`` (column_name, value, lines), one row per distinct value.

    The values are range-partitioned, so a partition's place among all ranks follows from the
    line counts of those before it (a table of one row per column and partition). Only the
    partitions that hold a wanted rank are then counted through, each by itself.
    """
    dealt = counts.repartitionByRange("column_name", "value").withColumn("_part", F.spark_partition_id())
    dealt = staged(dealt, "value-counts")
    so_far, column = Window.partitionBy("column_name").orderBy("_part"), Window.partitionBy("column_name")
    parts = dealt.groupBy("column_name", "_part").agg(F.sum("lines").alias("_n"))
    parts = parts.withColumns({"_before": F.sum("_n").over(so_far) - F.col("_n"), "_last": F.sum("_n").over(column) - 1})
    rank = {name: F.col("_last") * F.lit(share) for name, share in shares.items()}
    reach = [(F.ceil(r) >= F.col("_before")) & (F.floor(r) < F.col("_before") + F.col("_n")) for r in rank.values()]
    near = dealt.join(parts.where(reduce(Column.__or__, reach)), ["column_name", "_part"])
    upto = F.sum("lines").over(Window.partitionBy("column_name", "_part").orderBy("value")) + F.col("_before")
    near = near.withColumn("_upto", upto)

    def at(place: Column) -> Column:
        return F.max(F.when((place < F.col("_upto")) & (place >= F.col("_upto") - F.col("lines")), F.col("value")))

    ends = [f(r).alias(f"_{i}_{name}") for name, r in rank.items() for i, f in enumerate((lambda r: at(F.floor(r)), lambda r: at(F.ceil(r))))]
    found = near.groupBy("column_name").agg(F.first("_last").alias("_last"), *ends)
    part = {name: r - F.floor(r) for name, r in rank.items()}
    between = [F.when(part[n] == 0, F.col(f"_0_{n}")).otherwise(F.col(f"_0_{n}") * (1 - part[n]) + F.col(f"_1_{n}") * part[n]).alias(n) for n in shares]
    return found.select("column_name", *between)


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear interpolation) and max per column.

    The lines are read once, into counts per column and value; everything else is computed from
    those, and no task holds a whole column. The deviation is taken around each column's mean,
    which keeps it exact to double precision for large values such as ids.
    """
    columns = numeric_columns(df) if columns is None else list(columns)
    counts = _numeric_long(df, columns).where(F.col("value").isNotNull()).groupBy("column_name", "value")
    counts = staged(counts.agg(F.count(F.lit(1)).alias("lines")), "value-counts")
    stats = counts.groupBy("column_name").agg(
        F.sum("lines").cast("bigint").alias("count"),
        (F.sum(F.col("value") * F.col("lines")) / F.sum("lines")).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    apart = counts.join(stats.select("column_name", "count", "mean"), "column_name")
    squares = F.sum(F.col("lines") * F.pow(F.col("value") - F.col("mean"), F.lit(2)))
    spread = apart.groupBy("column_name").agg(F.sqrt(F.try_divide(squares, F.max("count") - 1)).alias("std"))
    whole = stats.join(spread, "column_name").join(exact_quantiles(counts, QUARTILES), "column_name")
    return _with_every_column(whole, columns, "count").select("column_name", "count", "mean", "std", "min", *QUARTILES, "max")


def approx_numeric_quartiles(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """column_name, exact count, and approximate quartiles (rank error about 1/accuracy)."""
    columns = numeric_columns(df) if columns is None else list(columns)
    long = _numeric_long(df, columns)
    stats = long.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("count"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return _with_every_column(stats, columns, "count").select(
        "column_name",
        "count",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
    )


def approx_distinct_counts(lines: DataFrame, columns: Sequence[str] = EXPORT_NAMES, rsd: float = 0.01) -> DataFrame:
    """column_name, approx_distinct: HyperLogLog++ distinct counts of every column, one scan.

    Values are exploded to (column, text) pairs and counted with one sketch per column group,
    so each aggregation buffer holds a single sketch. A number's text form is exact, so
    distinct values stay distinct.
    """
    pairs = _explode_pairs(
        lines,
        [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns],
    )
    found = pairs.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"))
    return _with_every_column(found, columns, "approx_distinct")


def approx_top_values(df: DataFrame, support: float = 0.01) -> DataFrame:
    """column_name, value, est_lines for text values holding at least ``support`` of a
    column's non-null values.

    Counts are grouped per (column, value) with map-side combining, so each task ships one
    row per distinct value it saw; the estimate is then exact, well within the error bound.
    """
    columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    counts = multi_value_counts(df, columns)
    totals = counts.groupBy("column_name").agg(F.sum("lines").alias("_n"))
    return (
        counts.join(totals, "column_name")
        .where(F.col("lines") >= F.lit(support) * F.col("_n"))
        .select("column_name", "value", F.col("lines").cast("double").alias("est_lines"))
    )


def crosstab(df: DataFrame, row: str, column: str, count_name: str = "lines") -> DataFrame:
    """Zero-filled counts of every (row value, column value) pair; null keys are left out.

    The distinct row values meet the distinct column values, as every cell is part of the result,
    and the observed counts are joined in.
    """
    base = df.where(F.col(row).isNotNull() & F.col(column).isNotNull())
    counts = base.groupBy(row, column).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
    grid = counts.select(row).distinct().crossJoin(counts.select(column).distinct())
    return grid.join(counts, [row, column], "left").na.fill(0, [count_name])


def duplicate_column_pairs(lines: DataFrame, pairs: Sequence[tuple[str, str]] = COPY_COLUMN_PAIRS) -> DataFrame:
    """column_a, column_b, differing_lines (null-safe comparison), identical."""
    agg = lines.agg(*[F.count_if(~F.col(a).eqNullSafe(F.col(b))).alias(f"{a}|{b}") for a, b in pairs])
    return _explode_pairs(
        agg,
        [
            F.struct(
                F.lit(a).alias("column_a"),
                F.lit(b).alias("column_b"),
                F.col(f"`{a}|{b}`").cast("bigint").alias("differing_lines"),
                (F.col(f"`{a}|{b}`") == 0).alias("identical"),
            )
            for a, b in pairs
        ],
    )


def constant_columns(lines: DataFrame, columns: Sequence[str] = EXPORT_NAMES) -> DataFrame:
    """column_name, all_null for columns null on every line, or non-null on every line with
    one distinct value."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in columns:
        aggs += [F.count(F.col(c)).alias(f"n_{c}"), F.min(F.col(c)).alias(f"lo_{c}"), F.max(F.col(c)).alias(f"hi_{c}")]
    agg = lines.agg(*aggs)
    rows = _explode_pairs(
        agg,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col(f"n_{c}") == 0).alias("all_null"),
                ((F.col(f"n_{c}") == 0) | ((F.col(f"n_{c}") == F.col("_n")) & (F.col(f"lo_{c}") == F.col(f"hi_{c}")))).alias(
                    "_constant"
                ),
            )
            for c in columns
        ],
    )
    return rows.where("_constant").select("column_name", "all_null")


def late_flag_consistency(lines: DataFrame) -> DataFrame:
    """delivery_status, lines, mismatches between late_delivery_risk and its definition
    (real days above scheduled days and not cancelled)."""
    real, sched = F.col("days_for_shipping_real"), F.col("days_for_shipment_scheduled")
    cancelled = F.col("delivery_status").eqNullSafe("Shipping canceled")
    expected = F.when((real > sched) & ~cancelled, F.lit(1)).otherwise(F.lit(0))
    flag = F.col("late_delivery_risk")
    mismatch = flag.isNull() | real.isNull() | sched.isNull() | (flag != expected)
    return lines.groupBy("delivery_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.count_if(mismatch).cast("bigint").alias("mismatches")
    )


def lines_per_key(lines: DataFrame, column: str) -> DataFrame:
    """key_value, lines: how many lines each value of ``column`` holds."""
    return lines.groupBy(F.col(column).alias("key_value")).agg(F.count(F.lit(1)).alias("lines"))


def hot_key_share(counts: dict[str, DataFrame], k: int) -> DataFrame:
    """The ``k`` keys with the most lines in each kind, ties by smaller key, with their share of
    the kind's lines and the share of all ranks so far. ``counts`` gives (key_value, lines) by kind.

    Spark cuts each task's rows to ``k`` before the shuffle, so no task ranks all keys.
    """
    ranked = []
    for kind, keys in counts.items():
        total = keys.agg(F.sum("lines").alias("_total"), F.lit(kind).alias("kind"))
        order = Window.partitionBy("kind").orderBy(F.desc("lines"), "key_value")
        top = keys.withColumn("kind", F.lit(kind)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.append(top.join(total, "kind"))
    so_far = F.sum("lines").over(Window.partitionBy("kind").orderBy("rank"))
    return reduce(DataFrame.unionByName, ranked).select(
        "kind",
        F.col("rank").cast("bigint"),
        "key_value",
        "lines",
        (F.col("lines") / F.col("_total")).alias("share"),
        (so_far / F.col("_total")).alias("cumulative_share"),
    )
