"""The drop zone: which landed files count, and their lines as typed rows.

A landing log (``landed_files``: drop_id, dir, file_name, landed_at, byte_size) records each
arrival of a file; ``order_lines`` holds the landed files' data lines (drop_id, line_no and
the 53 export columns). The zone reads only top-level ``.csv`` names and takes each path
once: a later landing of the same path is ignored whatever it holds, while a copy under a
new name is a new file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.text import null_if_token
from ordermill.operators.ordering import number_rows
from ordermill.schema import EXPORT_NAMES, EXPORT_TYPES, STRING_EXPORT_COLUMNS

# Folder the drop zone reads; subfolders such as 'raw/hold/' are not read.
DROP_DIR = "raw/"
# Accepted file-name ending, compared with its case.
ACCEPTED_SUFFIX = ".csv"


def read_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three input tables stored as Parquet under ``root``."""
    return {
        name: spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
        for name in ("order_lines", "landed_files", "place_names")
    }


def is_accepted_path(dir_col: str = "dir", name_col: str = "file_name"):
    """Predicate: the path is a top-level name ending in '.csv' (case-sensitive)."""
    return (F.col(dir_col) == F.lit(DROP_DIR)) & F.col(name_col).endswith(ACCEPTED_SUFFIX)


def first_landings(landed_files: DataFrame) -> DataFrame:
    """The accepted landings: (drop_id, file_name, landed_at), first landing of each accepted path.

    First means earliest landed_at, then smaller drop_id.
    """
    candidates = landed_files.where(is_accepted_path())
    first = candidates.groupBy("dir", "file_name").agg(
        F.min(F.struct("landed_at", "drop_id")).alias("_first")
    )
    return first.select(
        F.col("_first.drop_id").alias("drop_id"),
        F.col("file_name"),
        F.col("_first.landed_at").alias("landed_at"),
    )


def drop_zone_listing(landed_files: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Accepted landings with their line count and 1-based landing sequence.

    Columns: drop_id, file_name, landed_at, lines, seq.
    """
    accepted = first_landings(landed_files)
    # Line counts are pre-aggregated per landing before the join, so only one row per
    # landing crosses the shuffle.
    counts = order_lines.groupBy("drop_id").agg(F.count(F.lit(1)).alias("lines"))
    listed = accepted.join(counts, "drop_id", "left").withColumn(
        "lines", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    )
    return number_rows(listed, ["landed_at", "drop_id"], "seq").select(
        "drop_id", "file_name", "landed_at", "lines", "seq"
    )


def null_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn whole-value missing tokens ('', 'NA', 'N/A', 'null', ...) into nulls in text columns."""
    columns = STRING_EXPORT_COLUMNS if columns is None else columns
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: null_if_token(c) for c in present})


def typed_lines(order_lines: DataFrame) -> DataFrame:
    """drop_id, line_no and the 53 export columns cast to their declared types."""
    return order_lines.selectExpr(
        "CAST(drop_id AS BIGINT) AS drop_id",
        "CAST(line_no AS BIGINT) AS line_no",
        *[f"CAST(`{c}` AS {EXPORT_TYPES[c]}) AS `{c}`" for c in EXPORT_NAMES],
    )


def accepted_lines(order_lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Lines of accepted landings, typed and token-nulled, tagged with their landing.

    Columns: drop_id, line_no, file_name, landed_at, then the 53 export columns. The three
    leading order columns (landed_at, drop_id, line_no) define source order. The landing side
    holds one row per landing; Spark broadcasts it when its measured size allows and
    shuffle-joins otherwise.
    """
    landings = first_landings(landed_files)
    lines = typed_lines(order_lines).join(landings, "drop_id", "inner")
    return null_tokens(lines).select("drop_id", "line_no", "file_name", "landed_at", *EXPORT_NAMES)


def raw_scan_typed(order_lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """All accepted lines with the declared export schema and missing tokens nulled.

    Columns: drop_id, line_no, file_name, then the 53 export columns.
    """
    return accepted_lines(order_lines, landed_files).drop("landed_at")


def redropped_files(landed_files: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Paths that landed more than once (any folder, any ending), the landing that counts and
    the lines ignored from the others.

    Columns: dir, file_name, landings, first_drop_id, first_landed_at, last_landed_at,
    ignored_lines.
    """
    counts = order_lines.groupBy("drop_id").agg(F.count(F.lit(1)).alias("_lines"))
    per_path = landed_files.groupBy("dir", "file_name").agg(
        F.count(F.lit(1)).alias("landings"),
        F.min(F.struct("landed_at", "drop_id")).alias("_first"),
        F.max("landed_at").alias("last_landed_at"),
    ).where(F.col("landings") >= 2)
    paths = per_path.select(
        "dir",
        "file_name",
        F.col("landings").cast("bigint"),
        F.col("_first.drop_id").alias("first_drop_id"),
        F.col("_first.landed_at").alias("first_landed_at"),
        "last_landed_at",
    )
    # Lines of every landing of a repeated path except its first.
    later = (
        landed_files.select("drop_id", "dir", "file_name")
        .join(paths.select("dir", "file_name", "first_drop_id"), ["dir", "file_name"])
        .where(F.col("drop_id") != F.col("first_drop_id"))
        .join(counts, "drop_id", "left")
        .groupBy("dir", "file_name")
        .agg(F.sum(F.coalesce(F.col("_lines"), F.lit(0))).alias("ignored_lines"))
    )
    return paths.join(later, ["dir", "file_name"], "left").select(
        "dir",
        "file_name",
        "landings",
        "first_drop_id",
        "first_landed_at",
        "last_landed_at",
        F.coalesce(F.col("ignored_lines"), F.lit(0)).cast("bigint").alias("ignored_lines"),
    )
