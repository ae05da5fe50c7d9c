"""DuckDB SQL equivalents of the plans in :mod:`tillflow.plans.analytics`."""

from tillflow.plans.inputs_sql import SEND_ORDER, STRICT_ORDERS, sum_money

_DATED_PURCHASES = (
    "event_history WHERE event_type = 'purchase' AND event_date IS NOT NULL"
)

USER_METRICS_EXACT = f"""
SELECT user_id, count(*) AS total_events, count(DISTINCT session_id) AS total_sessions, {sum_money()} AS total_spend
FROM event_history GROUP BY user_id
"""

WEEKLY_RETENTION = """
WITH weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS monday
    FROM event_history WHERE event_date IS NOT NULL
),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (SELECT user_id, min(monday) AS cohort_week FROM weeks GROUP BY user_id)
)
SELECT cohort_week, CAST((monday - cohort_week) // 7 AS INT) AS weeks_after, count(*) AS active_users, cohort_users,
    active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id) GROUP BY cohort_week, weeks_after, cohort_users
"""

USER_RFM_SCORES = f"""
WITH buyers AS (
    SELECT user_id, CAST(max(max(event_date)) OVER () - max(event_date) AS INT) AS recency_days, count(*) AS purchases,
        {sum_money()} AS spend
    FROM {_DATED_PURCHASES} GROUP BY user_id
)
SELECT *,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INT) AS r_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INT) AS f_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INT) AS m_score
FROM buyers
"""

DAILY_REVENUE_TREND = f"""
WITH sold AS (SELECT event_date, {sum_money()} AS revenue FROM {_DATED_PURCHASES} GROUP BY event_date),
calendar AS (
    SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS event_date
    FROM sold
),
days AS (
    SELECT event_date, coalesce(revenue, 0) AS revenue, round(coalesce(revenue, 0) * 100) AS cents
    FROM calendar LEFT JOIN sold USING (event_date)
)
SELECT event_date, revenue, sum(cents) OVER by_day / 100 AS running_revenue,
    avg(cents) OVER (by_day ROWS 6 PRECEDING) / 100 AS average_7d,
    revenue / nullif(lag(revenue, 7) OVER by_day, 0) AS week_ratio
FROM days WINDOW by_day AS (ORDER BY event_date)
"""

TOP_PRODUCTS_DAILY = f"""
WITH sales AS (
    SELECT event_date, product_id, count(*) AS purchases, {sum_money()} AS revenue
    FROM {_DATED_PURCHASES} AND product_id IS NOT NULL GROUP BY ALL
)
SELECT event_date,
    CAST(row_number() OVER (PARTITION BY event_date ORDER BY revenue DESC, product_id) AS INT) AS rank_no,
    product_id, purchases, revenue
FROM sales QUALIFY rank_no <= 10
"""

PRODUCT_ORDERED_FUNNEL = """
WITH after_view AS (
    SELECT *, min(event_time) FILTER (WHERE event_type = 'view')
        OVER (PARTITION BY user_id, session_id, product_id) AS viewed_at
    FROM event_history WHERE session_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
),
after_cart AS (
    SELECT *, min(event_time) FILTER (WHERE event_type = 'add_to_cart' AND event_time >= viewed_at)
        OVER (PARTITION BY user_id, session_id, product_id) AS carted_at
    FROM after_view WHERE viewed_at IS NOT NULL
)
SELECT product_id, count(DISTINCT (user_id, session_id)) AS viewed,
    count(DISTINCT (user_id, session_id)) FILTER (WHERE carted_at IS NOT NULL) AS carted,
    count(DISTINCT (user_id, session_id))
        FILTER (WHERE event_type = 'purchase' AND event_time >= carted_at) AS purchased,
    purchased / viewed AS conversion
FROM after_cart GROUP BY product_id
"""

_BASKETS = """
contents AS (
    SELECT DISTINCT user_id, session_id, product_id FROM event_history
    WHERE event_type = 'purchase' AND session_id IS NOT NULL AND product_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM contents),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
        a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM counted AS a JOIN counted AS b USING (user_id, session_id)
    WHERE a.product_id < b.product_id GROUP BY ALL HAVING count(*) >= 2
)"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_BASKETS}
SELECT *, together * (SELECT count(DISTINCT (user_id, session_id)) FROM contents) / (baskets_a * baskets_b) AS lift
FROM pairs
"""

PRODUCT_BUNDLE_GROUPS = f"""
WITH RECURSIVE {_BASKETS},
linked AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
    FROM pairs WHERE 20 * together >= baskets_a + baskets_b - together
),
reached(product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM contents
    UNION SELECT other, origin FROM reached JOIN linked USING (product_id) WHERE origin < other
),
members AS (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY product_id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
    (SELECT count(*) FROM linked WHERE linked.product_id = members.product_id) AS links
FROM members
"""

ORDERS_REGION_ROLLUP = f"""
WITH {STRICT_ORDERS},
categories AS (SELECT product_id, min(category) AS category FROM product_master GROUP BY product_id)
SELECT CASE grouping(region, category) WHEN 0 THEN 'category' WHEN 1 THEN 'region' ELSE 'total' END AS grain,
    region, category, count(*) AS orders, count(DISTINCT customer_id) AS customers,
    CAST(sum(quantity) AS BIGINT) AS units, {sum_money()} AS revenue
FROM good_orders JOIN categories USING (product_id) GROUP BY ROLLUP (region, category) HAVING count(*) > 0
"""

PRODUCT_CROSS_FEED = f"""
WITH {STRICT_ORDERS},
interest AS (
    SELECT CASE WHEN regexp_full_match(product_id, ' *[Pp][0-9]+ *')
            THEN 'P' || regexp_extract('00' || trim(product_id, ' Pp'), '^0*([0-9]{{3,}})$', 1) END AS event_key,
        count(*) FILTER (WHERE event_type = 'view') AS views,
        count(*) FILTER (WHERE event_type = 'purchase') AS purchases
    FROM event_history GROUP BY event_key
),
sales AS (SELECT product_id AS order_key, count(*) AS sold, {sum_money()} AS sold_for FROM good_orders GROUP BY product_id)
SELECT coalesce(event_key, order_key) AS product_key,
    coalesce(coalesce(event_key, order_key) IN (SELECT product_id FROM product_master), false) AS in_master,
    coalesce(views, 0) AS views, coalesce(purchases, 0) AS purchases, coalesce(sold, 0) AS orders,
    coalesce(sold_for, 0) AS order_revenue
FROM interest FULL JOIN sales ON event_key = order_key
"""

ORDER_PRICE_OUTLIERS = f"""
WITH {STRICT_ORDERS},
prices AS (SELECT order_id, product_id, amount / quantity AS unit_price FROM good_orders),
usual AS (
    SELECT product_id, count(*) AS product_orders, list(unit_price ORDER BY unit_price) AS ordered,
        (ordered[(product_orders + 1) // 2] + ordered[product_orders // 2 + 1]) / 2 AS median_price
    FROM prices GROUP BY product_id HAVING count(*) >= 3
)
SELECT order_id, product_id, unit_price, median_price, product_orders,
    CASE WHEN unit_price > 5 * median_price THEN 'high' WHEN unit_price < median_price / 5 THEN 'low' END AS direction
FROM prices JOIN usual USING (product_id) WHERE direction IS NOT NULL
"""

ORDERS_VERSION_HISTORY = f"""
WITH {STRICT_ORDERS},
sent AS (
    SELECT *, (customer_id, region, product_id, quantity, amount) AS details
    FROM sorted_orders WHERE outcome <> 'quarantine'
    QUALIFY row_number() OVER (PARTITION BY order_id, msg_partition, msg_offset ORDER BY load_time) = 1
),
changes AS (
    SELECT * FROM sent QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY order_id ORDER BY {SEND_ORDER})
)
SELECT order_id, customer_id, region, product_id, quantity, amount, msg_timestamp AS valid_from,
    lead(msg_timestamp) OVER (PARTITION BY order_id ORDER BY {SEND_ORDER}) AS valid_to
FROM changes
"""

DAILY_REVENUE_OVERCOUNT = f"""
WITH purchases AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_id ORDER BY event_time NULLS LAST, event_date NULLS FIRST, amount) > 1 AS is_repeat
    FROM event_history WHERE event_type = 'purchase'
)
SELECT event_date, count(*) AS orders, count(*) FILTER (WHERE is_repeat) AS excess_orders, {sum_money()} AS revenue,
    coalesce({sum_money(where="is_repeat")}, 0) AS excess_revenue
FROM purchases GROUP BY event_date
"""

# Product-to-product view transitions, from which the navigation rank can be computed exactly.
CONSECUTIVE_PRODUCT_VIEWS = """
SELECT product_id, lag(product_id) OVER (PARTITION BY user_id, session_id ORDER BY event_time, product_id) AS previous
FROM event_history
WHERE event_type = 'view' AND session_id IS NOT NULL AND event_time IS NOT NULL AND product_id IS NOT NULL
"""
