"""DuckDB SQL equivalents of the plans in :mod:`tillflow.plans.gold`."""

from tillflow.plans.inputs_sql import HISTORY, STRICT_ORDERS, sum_money

_IS_PURCHASE = "event_type = 'purchase'"
_TRAFFIC_AGGREGATES = f"""count(*) AS total_events, count(*) FILTER (WHERE {_IS_PURCHASE}) AS purchases,
    coalesce({sum_money(where=_IS_PURCHASE)}, 0) AS revenue"""

GOLD_DAILY_REVENUE = f"""
SELECT event_date, count(*) AS orders, {sum_money()} AS revenue FROM event_history WHERE {_IS_PURCHASE} GROUP BY event_date
"""

GOLD_PRODUCT_METRICS = f"""
SELECT product_id, count(*) AS total_events, count(*) FILTER (WHERE event_type = 'view') AS views,
    count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts, count(*) FILTER (WHERE {_IS_PURCHASE}) AS purchases,
    {sum_money()} AS revenue
FROM event_history GROUP BY product_id
"""

REVENUE_SLIDING_WINDOWS = f"""
WITH {HISTORY},
placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM history WHERE event_time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, {_TRAFFIC_AGGREGATES} FROM placed GROUP BY window_start
"""

USER_ACTIVITY_SESSIONS = f"""
WITH {HISTORY},
paused AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE AS opens
    FROM history WHERE event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no FROM paused
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, {_TRAFFIC_AGGREGATES}
FROM numbered GROUP BY user_id, session_no
"""

ABANDONED_CARTS = f"""
WITH {HISTORY},
taken AS (SELECT * FROM history WHERE event_time IS NOT NULL AND product_id IS NOT NULL)
SELECT user_id, product_id, event_time AS carted_at, max(amount) AS amount
FROM taken AS cart
WHERE event_type = 'add_to_cart' AND event_time + INTERVAL 1 HOUR <= (SELECT max(event_time) FROM taken)
    AND NOT EXISTS (
        SELECT 1 FROM taken AS later
        WHERE later.event_type = 'purchase' AND later.user_id = cart.user_id AND later.product_id = cart.product_id
            AND later.event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 1 HOUR)
GROUP BY user_id, product_id, event_time
"""

# User metrics, excluding the approximate session count.
USER_TOTALS = f"SELECT user_id, count(*) AS total_events, {sum_money()} AS total_spend FROM event_history GROUP BY user_id"

# Dimension surrogate keys are an implementation detail, so they are omitted.
SALES_WITH_ATTRIBUTES = f"""
WITH {STRICT_ORDERS},
sales AS (
    SELECT 'event' AS source, event_id AS sale_id, amount,
        CASE WHEN regexp_full_match(product_id, ' *[Pp][0-9]+ *')
            THEN 'P' || regexp_extract('00' || trim(product_id, ' Pp'), '^0*([0-9]{{3,}})$', 1) END AS product_id,
        user_id AS customer_id, event_date AS sale_date
    FROM (SELECT DISTINCT * FROM event_history WHERE {_IS_PURCHASE})
    UNION ALL
    SELECT 'order', CAST(order_id AS VARCHAR), amount, product_id, customer_id, CAST(msg_timestamp AS DATE)
    FROM good_orders
),
listed AS (SELECT product_id, min(category) AS category, true AS is_listed FROM product_master GROUP BY product_id),
regions AS (
    SELECT customer_id, first(region ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) AS region
    FROM good_orders GROUP BY customer_id
)
SELECT source, sale_id, amount, product_id, category, is_listed IS NOT NULL AS in_master, customer_id,
    region AS customer_region, sale_date, CAST(date_trunc('week', sale_date) AS DATE) AS week_start
FROM sales LEFT JOIN listed USING (product_id) LEFT JOIN regions USING (customer_id)
"""
