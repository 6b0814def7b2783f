"""Drop-zone freshness: how late each accepted file lands relative to the orders it holds.

Files that land weeks after their orders, or that carry orders older than the previous
landing, change KPIs that were already published. This report sizes both per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import parse_export_timestamp

SECONDS_PER_DAY = 86400.0


def landing_lag_by_file(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Per accepted landing: drop_id, file_name, landed_at, lines, first_order_ts and
    last_order_ts (parsed order dates of its lines), lag_days (days from its newest order to
    its landing) and stale_lines (lines whose order date precedes the previous accepted
    landing, so they missed an earlier file).

    ``listing`` is the drop-zone listing (with ``seq``); ``lines`` the accepted lines. The
    previous landing is found by joining the listing to itself on ``seq - 1``, and the lines
    are aggregated per landing before meeting the (small) listing.
    """
    previous = listing.select((F.col("seq") + 1).alias("seq"), F.col("landed_at").alias("prev_landed_at"))
    landings = listing.join(previous, "seq", "left").select("drop_id", "file_name", "landed_at", "lines", "prev_landed_at")
    dated = lines.select("drop_id", parse_export_timestamp("order_date").alias("order_ts"))
    with_prev = dated.join(landings.select("drop_id", "prev_landed_at"), "drop_id")
    per_file = with_prev.groupBy("drop_id").agg(
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
        F.count_if(F.col("order_ts") < F.col("prev_landed_at")).alias("stale_lines"),
    )

    def seconds(c: str) -> Column:
        return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)

    # By date and time of day, as no time zone applies.
    lag = F.datediff("landed_at", "last_order_ts") * SECONDS_PER_DAY + seconds("landed_at") - seconds("last_order_ts")
    return landings.join(per_file, "drop_id", "left").select(
        "drop_id",
        "file_name",
        "landed_at",
        "lines",
        "first_order_ts",
        "last_order_ts",
        (lag / F.lit(SECONDS_PER_DAY)).alias("lag_days"),
        F.coalesce(F.col("stale_lines"), F.lit(0)).cast("bigint").alias("stale_lines"),
    )
