"""Delivery KPIs over the order header, at order grain.

The KPIs by market, region or country take orders with their place columns: straight from the
cleaned lines (``star.orders_with_places``), or from a built star through ``with_places``. Every
aggregate is map-side combined before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.ordering import keep_first
from ordermill.schema import DEVIATION, GEO_COLUMNS, GEO_KEY
from ordermill.staging import staged

CANCELLED = "Shipping canceled"


def with_places(header: DataFrame, geography: DataFrame) -> DataFrame:
    """Order headers with the place columns of their Geography_Key."""
    return header.join(geography, GEO_KEY, "left")


def _not_cancelled() -> Column:
    return ~F.col("delivery_status").eqNullSafe(CANCELLED)


def _on_time() -> Column:
    return _not_cancelled() & (F.col(DEVIATION) <= 0)


def on_time_rate(orders: DataFrame, *per: str) -> DataFrame:
    """Per shipping mode and market, and the columns ``per`` if given: orders, non-cancelled orders, those with deviation at
    most 0, and their share (null when no order is non-cancelled)."""
    not_cancelled, on_time = _not_cancelled(), _on_time()
    agg = orders.groupBy(*per, "shipping_mode", "market").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(not_cancelled).alias("non_cancelled"),
        F.count_if(on_time).alias("on_time"),
    )
    return agg.select(
        *per,
        "shipping_mode",
        "market",
        F.col("orders").cast("bigint"),
        F.col("non_cancelled").cast("bigint"),
        F.col("on_time").cast("bigint"),
        F.try_divide(F.col("on_time").cast("double"), F.col("non_cancelled")).alias("on_time_rate"),
    )


def late_risk_distribution(orders: DataFrame) -> DataFrame:
    """Per order region and shipping mode (the carrier stand-in): orders, flagged orders and
    the flagged share."""
    agg = orders.groupBy("order_region", "shipping_mode").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("late_delivery_risk") == 1).alias("flagged"),
    )
    return agg.select(
        "order_region",
        "shipping_mode",
        F.col("orders").cast("bigint"),
        F.col("flagged").cast("bigint"),
        F.try_divide(F.col("flagged").cast("double"), F.col("orders")).alias("flagged_share"),
    )


def lead_time_trend(header: DataFrame) -> DataFrame:
    """Per calendar month of order date: orders and mean real days, scheduled days and
    deviation. ``to_date`` of a zone-less timestamp keeps its wall-clock date."""
    month = F.trunc(F.to_date(F.col("order_date")), "month").alias("month")
    return (
        header.where(F.col("order_date").isNotNull())
        .groupBy(month)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.avg("days_for_shipping_real").alias("avg_real_days"),
            F.avg("days_for_shipment_scheduled").alias("avg_scheduled_days"),
            F.avg(DEVIATION).alias("avg_deviation"),
        )
    )


def order_volume_by_market(orders: DataFrame) -> DataFrame:
    """Orders per market and each market's share of all orders.

    The share's denominator is a window over the already aggregated rows (one per market).
    """
    counts = orders.groupBy("market").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select(
        "market", F.col("orders").cast("bigint"), (F.col("orders") / total).alias("share")
    )


def order_volume_by_country(orders: DataFrame) -> DataFrame:
    """Orders per market and order country."""
    return (
        orders
        .groupBy("market", "order_country")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    )


def order_volume_by_city(header: DataFrame, geography: DataFrame) -> DataFrame:
    """Orders per full place (geography member) used by at least one order."""
    counts = header.groupBy(GEO_KEY).agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    return counts.join(geography, GEO_KEY, "inner").select(GEO_KEY, *GEO_COLUMNS, "orders")


def line_margin_by_category(lineitem: DataFrame, product: DataFrame, category: DataFrame) -> DataFrame:
    """Line volume, sales, discount, net sales and mean profit ratio per product category.

    A line whose product or category is missing falls in the null group. Lines are
    pre-aggregated per product before meeting the (much smaller) dimensions.
    """
    per_product = lineitem.groupBy("order_item_cardprod_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_item_quantity").alias("quantity"),
        F.sum(F.col("sales").cast("decimal(38,18)")).alias("sales"),
        F.sum(F.col("order_item_discount").cast("decimal(38,18)")).alias("discount"),
        F.sum(F.col("order_item_profit_ratio").cast("decimal(38,18)")).alias("ratio_sum"),
        F.count("order_item_profit_ratio").alias("ratio_n"),
    )
    prod = product.select(
        F.col("product_card_id").alias("order_item_cardprod_id"), F.col("product_category_id")
    )
    cat = category.select(F.col("category_id").alias("product_category_id"), F.col("category_id"), "category_name")
    joined = per_product.join(prod, "order_item_cardprod_id", "left").join(cat, "product_category_id", "left")
    agg = joined.groupBy("category_id", "category_name").agg(
        F.sum("lines").alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("sales").alias("sales"),
        F.sum("discount").alias("discount"),
        F.sum("ratio_sum").alias("ratio_sum"),
        F.sum("ratio_n").alias("ratio_n"),
    )
    return agg.select(
        "category_id",
        "category_name",
        F.col("lines").cast("bigint"),
        F.col("quantity").cast("bigint"),
        F.col("sales").cast("double"),
        F.col("discount").cast("double"),
        (F.col("sales") - F.col("discount")).cast("double").alias("net_sales"),
        F.try_divide(F.col("ratio_sum").cast("double"), F.col("ratio_n")).alias("avg_profit_ratio"),
    )


def kpi_restatement(clean: DataFrame, delay_days: int = 30) -> DataFrame:
    """Per month of order date: orders and on-time rate as first published, and now.

    A month is published at midnight, ``delay_days`` days after the first day of the next month,
    from the landings there were by then. An order's header is its first line in landing order,
    so the published star held an order exactly if that line had landed; one pass gives both
    figures. Orders without an order date are left out.
    """
    header = keep_first(clean, ["order_id"], ["order_id", "order_date", "delivery_status", DEVIATION, "landed_at"])
    month = F.trunc(F.to_date("order_date"), "month")
    published_at = F.date_add(F.add_months(F.col("month"), 1), delay_days).cast("timestamp_ntz")
    in_time = F.col("landed_at") < published_at
    counts = (
        header.where(F.col("order_date").isNotNull())
        .withColumn("month", month)
        .groupBy("month")
        .agg(
            F.count_if(in_time).alias("published_orders"),
            F.count(F.lit(1)).alias("final_orders"),
            F.try_divide(F.count_if(in_time & _on_time()), F.count_if(in_time & _not_cancelled())).alias("published_rate"),
            F.try_divide(F.count_if(_on_time()), F.count_if(_not_cancelled())).alias("final_rate"),
        )
    )
    return counts.withColumn("rate_change", F.col("final_rate") - F.col("published_rate"))


def order_totals(clean: DataFrame) -> DataFrame:
    """Totals per order with each line item counted once, by its first clean line, so files that
    land again under a new name change nothing. Cancelled orders are included; margin is profit
    over net sales, null when those are 0 or null."""
    money = ["sales", "order_item_discount", "sales_per_customer", "order_profit_per_order"]
    items = keep_first(clean, ["order_id", "order_item_id"], ["order_id", "order_item_id", "order_item_quantity", *money])
    totals = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("order_item_quantity").alias("quantity"),
        F.sum("sales").alias("sales"),
        F.sum("order_item_discount").alias("discount"),
        F.sum("sales_per_customer").alias("net_sales"),
        F.sum("order_profit_per_order").alias("profit"),
    )
    return totals.withColumn("margin", F.try_divide("profit", "net_sales"))


def late_share_alerts(orders: DataFrame, baseline_weeks: int = 12, least_orders: int = 30) -> DataFrame:
    """Per market, shipping mode and week (its Monday): orders, late ones and their share, the same
    over the ``baseline_weeks`` calendar weeks before together, and whether the week is an alert.

    It is one if the baseline has ``least_orders`` and the late share lies over three standard
    errors above the baseline's. Cancelled and undated orders are left out. Orders are counted by
    week first, so a window only ever holds one row per week.
    """
    weekly = (
        orders.where(_not_cancelled() & F.col("order_date").isNotNull())
        .groupBy("market", "shipping_mode", F.trunc(F.to_date("order_date"), "week").alias("week"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col(DEVIATION) > 0).alias("late"))
    )
    before = Window.partitionBy("market", "shipping_mode").orderBy(F.unix_date("week")).rangeBetween(-7 * baseline_weeks, -7)
    known = weekly.withColumn("baseline_orders", F.coalesce(F.sum("orders").over(before), F.lit(0))).withColumn(
        "baseline_share", F.try_divide(F.sum("late").over(before), F.col("baseline_orders"))
    )
    p, late_share = F.col("baseline_share"), F.col("late") / F.col("orders")
    limit = p + 3 * F.sqrt(p * (1 - p) / F.col("orders"))
    alert = (F.col("baseline_orders") >= least_orders) & (F.col("late_share") > F.col("upper_limit"))
    return known.select(
        "market", "shipping_mode", "week", "orders", "late", late_share.alias("late_share"), "baseline_orders", "baseline_share", limit.alias("upper_limit")
    ).withColumn("alert", F.coalesce(alert, F.lit(False)))


def products_ordered_together(line_items: DataFrame) -> DataFrame:
    """Pairs of products that share an order: orders with both and with each, and lift, which is
    above 1 if they meet more often than by chance.

    An order counts once per product, however many lines repeat it, so even the largest order
    gives no more pairs than the catalogue has.
    """
    product = F.col("order_item_cardprod_id").cast("bigint").alias("product")
    baskets = staged(line_items.select("order_id", product).where("product IS NOT NULL").distinct(), "baskets")
    first, second = (baskets.select("order_id", F.col("product").alias(name)) for name in ("product_a", "product_b"))
    both = first.join(second, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    each = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    of_a, of_b = (each.select(F.col("product").alias(f"product_{x}"), F.col("n").alias(f"orders_{x}")) for x in "ab")
    all_orders = baskets.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders_both").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return both.join(of_a, "product_a").join(of_b, "product_b").select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift")
    )
