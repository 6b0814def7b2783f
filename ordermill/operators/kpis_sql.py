"""Reference SQL for the delivery KPIs over the built star."""

from __future__ import annotations

from ordermill.operators.star_sql import STAR_CTES
from ordermill.sql_text import compose

_HEADER_PLACES = "fact_order_header h JOIN dim_geography g ON h.Geography_Key = g.Geography_Key"

ON_TIME_RATE = compose(
    STAR_CTES,
    f"""SELECT shipping_mode, market, count(*) AS orders,
       count(*) FILTER (WHERE delivery_status IS DISTINCT FROM 'Shipping canceled') AS non_cancelled,
       count(*) FILTER (WHERE delivery_status IS DISTINCT FROM 'Shipping canceled' AND Lead_Time_Deviation <= 0) AS on_time,
       CASE WHEN count(*) FILTER (WHERE delivery_status IS DISTINCT FROM 'Shipping canceled') = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE delivery_status IS DISTINCT FROM 'Shipping canceled' AND Lead_Time_Deviation <= 0))::DOUBLE
                 / count(*) FILTER (WHERE delivery_status IS DISTINCT FROM 'Shipping canceled') END AS on_time_rate
FROM {_HEADER_PLACES} GROUP BY shipping_mode, market""",
)

LATE_RISK_DISTRIBUTION = compose(
    STAR_CTES,
    f"""SELECT order_region, shipping_mode, count(*) AS orders,
       count(*) FILTER (WHERE late_delivery_risk = 1) AS flagged,
       (count(*) FILTER (WHERE late_delivery_risk = 1))::DOUBLE / count(*) AS flagged_share
FROM {_HEADER_PLACES} GROUP BY order_region, shipping_mode""",
)

LEAD_TIME_TREND = compose(
    STAR_CTES,
    """SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
       avg(days_for_shipping_real) AS avg_real_days, avg(days_for_shipment_scheduled) AS avg_scheduled_days,
       avg(Lead_Time_Deviation) AS avg_deviation
FROM fact_order_header WHERE order_date IS NOT NULL GROUP BY 1""",
)

ORDER_VOLUME_BY_MARKET = compose(
    STAR_CTES,
    f"""SELECT market, count(*) AS orders, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM {_HEADER_PLACES} GROUP BY market""",
)

ORDER_VOLUME_BY_COUNTRY = compose(
    STAR_CTES, f"SELECT market, order_country, count(*) AS orders FROM {_HEADER_PLACES} GROUP BY market, order_country"
)

ORDER_VOLUME_BY_CITY = compose(
    STAR_CTES,
    f"""SELECT g.Geography_Key, g.market, g.order_region, g.order_country, g.order_state, g.order_city, count(*) AS orders
FROM {_HEADER_PLACES} GROUP BY ALL""",
)

LINE_MARGIN_BY_CATEGORY = compose(
    STAR_CTES,
    """SELECT c.category_id, c.category_name, count(*) AS lines, sum(l.order_item_quantity) AS quantity,
       sum(l.sales) AS sales, sum(l.order_item_discount) AS discount,
       sum(l.sales) - sum(l.order_item_discount) AS net_sales, avg(l.order_item_profit_ratio) AS avg_profit_ratio
FROM fact_order_lineitem l
LEFT JOIN dim_product p ON l.order_item_cardprod_id = p.product_card_id
LEFT JOIN dim_product_category c ON p.product_category_id = c.category_id
GROUP BY c.category_id, c.category_name""",
)

# An order item counts once, by its first clean line.
ORDER_TOTALS = compose(
    STAR_CTES,
    """SELECT order_id, count(*) AS items, sum(order_item_quantity) AS quantity, sum(sales) AS sales,
       sum(order_item_discount) AS discount, sum(sales_per_customer) AS net_sales,
       sum(order_profit_per_order) AS profit,
       sum(order_profit_per_order) / nullif(sum(sales_per_customer), 0) AS margin
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY landed_at, drop_id, line_no) AS rn
      FROM clean)
WHERE rn = 1 GROUP BY order_id""",
)

# The published figures come from headers built anew from the landings before each month's
# publication, 30 days after the first day of the next month.
KPI_RESTATEMENT = compose(
    [
        *STAR_CTES,
        """months AS (
  SELECT DISTINCT date_trunc('month', order_date)::DATE AS month,
         date_trunc('month', order_date)::TIMESTAMP + INTERVAL 1 MONTH + INTERVAL 30 DAY AS published_at
  FROM clean WHERE order_date IS NOT NULL
)""",
        """published AS (
  SELECT m.month, c.*, row_number() OVER (PARTITION BY m.month, order_id ORDER BY landed_at, drop_id, line_no) AS rn
  FROM months m JOIN clean c ON c.landed_at < m.published_at
)""",
        """figures AS (
  SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS orders,
         count(*) FILTER (WHERE delivery_status IS DISTINCT FROM 'Shipping canceled') AS open_orders,
         count(*) FILTER (WHERE delivery_status IS DISTINCT FROM 'Shipping canceled' AND Lead_Time_Deviation <= 0) AS on_time
  FROM fact_order_header WHERE order_date IS NOT NULL GROUP BY 1
)""",
        """first_figures AS (
  SELECT month, count(*) AS orders,
         count(*) FILTER (WHERE delivery_status IS DISTINCT FROM 'Shipping canceled') AS open_orders,
         count(*) FILTER (WHERE delivery_status IS DISTINCT FROM 'Shipping canceled' AND Lead_Time_Deviation <= 0) AS on_time
  FROM published WHERE rn = 1 AND date_trunc('month', order_date)::DATE = month GROUP BY 1
)""",
    ],
    """SELECT f.month, coalesce(p.orders, 0) AS published_orders, f.orders AS final_orders,
       p.on_time / nullif(p.open_orders, 0) AS published_rate, f.on_time / nullif(f.open_orders, 0) AS final_rate,
       f.on_time / nullif(f.open_orders, 0) - p.on_time / nullif(p.open_orders, 0) AS rate_change
FROM figures f LEFT JOIN first_figures p USING (month)""",
)

LATE_SHARE_ALERTS = compose(
    [
        *STAR_CTES,
        f"""weekly AS (
  SELECT market, shipping_mode, date_trunc('week', order_date)::DATE AS week, count(*) AS orders,
         count(*) FILTER (WHERE Lead_Time_Deviation > 0) AS late
  FROM {_HEADER_PLACES}
  WHERE delivery_status IS DISTINCT FROM 'Shipping canceled' AND order_date IS NOT NULL GROUP BY ALL
)""",
        """compared AS (
  SELECT w.market, w.shipping_mode, w.week, w.orders, w.late, coalesce(sum(b.orders), 0) AS baseline_orders,
         sum(b.late) / sum(b.orders) AS p
  FROM weekly w LEFT JOIN weekly b ON w.market = b.market AND w.shipping_mode IS NOT DISTINCT FROM b.shipping_mode
       AND b.week < w.week AND b.week >= w.week - INTERVAL 84 DAY
  GROUP BY ALL
)""",
    ],
    """SELECT market, shipping_mode, week, orders, late, late / orders AS late_share, baseline_orders, p AS baseline_share,
       p + 3 * sqrt(p * (1 - p) / orders) AS upper_limit,
       coalesce(baseline_orders >= 30 AND late / orders > p + 3 * sqrt(p * (1 - p) / orders), FALSE) AS alert
FROM compared""",
)

PRODUCTS_ORDERED_TOGETHER = compose(
    [
        *STAR_CTES,
        """baskets AS (
  SELECT DISTINCT order_id, order_item_cardprod_id AS product FROM fact_order_lineitem WHERE order_item_cardprod_id IS NOT NULL
)""",
        "each_product AS (SELECT product, count(*) AS n FROM baskets GROUP BY product)",
        "all_orders AS (SELECT count(DISTINCT order_id) AS n FROM baskets)",
    ],
    """SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_both, x.n AS orders_a, y.n AS orders_b,
       count(*)::DOUBLE * t.n / (x.n::DOUBLE * y.n) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product < b.product
JOIN each_product x ON a.product = x.product JOIN each_product y ON b.product = y.product, all_orders t
GROUP BY a.product, b.product, x.n, y.n, t.n""",
)
