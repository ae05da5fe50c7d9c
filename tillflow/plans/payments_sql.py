"""DuckDB SQL reference queries for :mod:`tillflow.plans.payments`."""

from tillflow.plans.inputs_sql import (
    HISTORY,
    PARSED_EVENTS,
    PAYMENTS,
    SEND_ORDER,
    messages,
    sum_money,
)

PAYMENTS_BRONZE_INGEST = f"""
WITH {messages("sent", "payment_topic")}
SELECT payload AS raw_event, topic, msg_partition, msg_offset, msg_timestamp FROM sent
"""

PAYMENTS_SILVER_SPLIT = f"""
WITH {PAYMENTS}
SELECT msg_partition, msg_offset, msg_timestamp, outcome, payment_id, user_id, amount, payment_method, payment_status
FROM sorted_payments
"""

GOLD_PAYMENT_METHODS = f"""
WITH {PAYMENTS}
SELECT CAST(msg_timestamp AS DATE) AS payment_date, payment_method, count(*) AS attempts,
    count(*) FILTER (WHERE succeeded) AS successes, successes / attempts AS success_rate,
    coalesce({sum_money(where="succeeded")}, 0) AS collected, coalesce({sum_money(where="NOT succeeded")}, 0) AS declined
FROM payments GROUP BY payment_date, payment_method
"""

PURCHASE_PAYMENT_MATCH = f"""
WITH {HISTORY}, {PAYMENTS},
purchases AS (
    SELECT DISTINCT event_id, user_id, event_time, amount FROM history
    WHERE event_type = 'purchase' AND event_time IS NOT NULL
)
SELECT event_id, purchases.user_id, event_time, purchases.amount, count(payment_id) AS attempts,
    CASE bool_or(succeeded) WHEN true THEN 'paid' WHEN false THEN 'failed' ELSE 'missing' END AS match_status,
    first(payment_id ORDER BY msg_timestamp, payment_id) FILTER (WHERE succeeded) AS payment_id,
    min(msg_timestamp) FILTER (WHERE succeeded) AS paid_at
FROM purchases LEFT JOIN payments ON payments.user_id = purchases.user_id AND payments.amount = purchases.amount
    AND msg_timestamp BETWEEN event_time AND event_time + INTERVAL 15 MINUTE
GROUP BY event_id, purchases.user_id, event_time, purchases.amount
"""

PAYMENT_FAILURE_STREAKS = f"""
WITH {PAYMENTS},
runs AS (
    SELECT *, count(*) FILTER (WHERE succeeded) OVER (PARTITION BY user_id ORDER BY {SEND_ORDER}) AS run,
        count(*) FILTER (WHERE succeeded) OVER (PARTITION BY user_id) AS all_successes
    FROM payments
)
SELECT user_id, first(payment_id ORDER BY {SEND_ORDER}) AS first_payment_id, min(msg_timestamp) AS started_at,
    max(msg_timestamp) AS ended_at, count(*) AS failures, {sum_money()} AS failed_amount, run < all_successes AS recovered
FROM runs WHERE NOT succeeded GROUP BY user_id, run, all_successes HAVING count(*) >= 3
"""

REVENUE_PAYMENT_RECONCILIATION = f"""
WITH {HISTORY}, {PARSED_EVENTS}, {PAYMENTS},
sold AS (
    SELECT user_id, CAST(event_time AS DATE) AS business_date, count(*) AS sales, {sum_money()} AS sold_for
    FROM (
        SELECT event_id, user_id, event_time, amount FROM history WHERE event_type = 'purchase'
        UNION SELECT event_id, user_id, event_time, amount FROM silver_events WHERE event_type = 'purchase')
    WHERE event_time IS NOT NULL GROUP BY ALL
),
paid AS (
    SELECT user_id, CAST(msg_timestamp AS DATE) AS business_date, count(*) AS receipts, {sum_money()} AS received
    FROM payments WHERE succeeded GROUP BY ALL
)
SELECT user_id, business_date, coalesce(sales, 0) AS purchases, coalesce(receipts, 0) AS payments,
    coalesce(sold_for, 0) AS revenue, coalesce(received, 0) AS collected, round(revenue - collected, 2) AS difference
FROM sold FULL JOIN paid USING (user_id, business_date) WHERE difference <> 0
"""

PAYMENTS_WITHOUT_PURCHASE = f"""
WITH {HISTORY}, {PARSED_EVENTS}, {PAYMENTS},
sold AS (
    SELECT user_id, event_time, amount FROM history WHERE event_type = 'purchase'
    UNION SELECT user_id, event_time, amount FROM silver_events WHERE event_type = 'purchase'
)
SELECT payment_id, user_id, amount, payment_method, msg_timestamp AS paid_at
FROM payments ANTI JOIN sold ON sold.user_id = payments.user_id AND sold.amount = payments.amount
    AND event_time BETWEEN msg_timestamp - INTERVAL 15 MINUTE AND msg_timestamp
WHERE succeeded
"""

PAYMENT_RETRY_OUTCOMES = f"""
WITH {PAYMENTS},
retried AS (
    SELECT failure.payment_method AS failed_method, retry.payment_method AS retry_method, retry.succeeded AS worked
    FROM (SELECT * FROM payments WHERE NOT succeeded) AS failure
    LEFT JOIN payments AS retry ON retry.user_id = failure.user_id AND retry.amount = failure.amount
        AND epoch_us(retry.msg_timestamp) - epoch_us(failure.msg_timestamp) BETWEEN 1 AND 900000000
    QUALIFY row_number() OVER (
        PARTITION BY failure.payment_id ORDER BY retry.msg_timestamp, retry.payment_method, retry.succeeded) = 1
)
SELECT failed_method, retry_method, count(*) AS failures, count(*) FILTER (WHERE worked) AS recovered
FROM retried GROUP BY failed_method, retry_method
"""
