"""DuckDB SQL reference queries for :mod:`tillflow.plans.monitoring`."""

from tillflow.plans.inputs_sql import (
    EVENT_FIELDS,
    FEEDS,
    HISTORY,
    KNOWN_REGION,
    ORDER_DEFECTS,
    ORDER_TEXT_FIELDS,
    PARSED_EVENTS,
    PARSED_ORDERS,
    PAYMENTS,
    SEND_ORDER,
    SILVER_ORDERS,
    messages,
    parsed_orders_cte,
)

MESSAGES_PEEK_USER = f"""
WITH {FEEDS}
SELECT feed, msg_partition, msg_offset, body ->> 'user_id' AS user_id_text FROM feeds WHERE feed <> 'orders'
"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH {FEEDS},
members AS (
    SELECT feed, msg_timestamp, member.key AS member_name,
        CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(member.type) END AS json_type
    FROM feeds, json_each(body) AS member
    QUALIFY row_number() OVER (PARTITION BY feed, msg_partition, msg_offset, member.key ORDER BY member.id DESC) = 1
)
SELECT feed, member_name, json_type, count(*) AS messages, min(msg_timestamp) AS first_seen,
    max(msg_timestamp) AS last_seen
FROM members GROUP BY ALL
"""

TOPIC_OFFSET_GAPS = f"""
WITH {FEEDS}
SELECT feed, msg_partition,
    lag(msg_offset) OVER (PARTITION BY feed, msg_partition ORDER BY msg_offset) + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count, msg_timestamp AS resumed_at
FROM feeds QUALIFY missing_count > 0
"""

TOPIC_PARTITION_LOAD = f"""
WITH {FEEDS},
hours AS (
    SELECT feed, msg_partition, date_trunc('hour', msg_timestamp) AS hour_start, count(*) AS messages,
        CAST(sum(coalesce(octet_length(msg_value), 0)) AS BIGINT) AS payload_bytes,
        max(coalesce(octet_length(msg_value), 0)) AS max_payload_bytes
    FROM feeds GROUP BY ALL
)
SELECT *, messages / sum(messages) OVER (PARTITION BY feed, hour_start) AS hour_share FROM hours
"""

EVENT_CONTRACT_VIOLATIONS = f"""
WITH {messages("sent", "event_topic")},
fields AS (SELECT unnest(string_split('{EVENT_FIELDS}', ', ')) AS field_name),
findings AS (
    SELECT field_name, json_type(body, field_name) AS found,
        CASE WHEN body IS NULL THEN 'unreadable' WHEN found IS NULL THEN 'absent' WHEN found = 'NULL' THEN 'null_valued'
            WHEN CASE WHEN field_name = 'amount' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                WHEN field_name IN ('user_id', 'session_id')
                    THEN found IN ('BIGINT', 'UBIGINT') AND TRY_CAST(body ->> field_name AS INT) IS NOT NULL
                ELSE found = 'VARCHAR' END THEN 'conforming'
            ELSE 'wrong_type' END AS finding
    FROM (SELECT body, unnest(string_split('{EVENT_FIELDS}', ', ')) AS field_name FROM sent)
)
SELECT field_name, count(*) FILTER (WHERE finding = 'unreadable') AS unreadable,
    count(*) FILTER (WHERE finding = 'absent') AS absent,
    count(*) FILTER (WHERE finding = 'null_valued') AS null_valued,
    count(*) FILTER (WHERE finding = 'wrong_type') AS wrong_type,
    count(*) FILTER (WHERE finding = 'conforming') AS conforming
FROM fields LEFT JOIN findings USING (field_name) GROUP BY field_name
"""

_COMPARED_FIELDS = EVENT_FIELDS.split(", ")[1:]
_CONFLICTING_FIELD_EXPRS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in _COMPARED_FIELDS
)

EVENT_ID_CONFLICTS = f"""
WITH {PARSED_EVENTS}
SELECT event_id, count(*) AS messages, count(DISTINCT ({", ".join(_COMPARED_FIELDS)})) AS versions,
    concat_ws(',', {_CONFLICTING_FIELD_EXPRS}) AS differing_fields
FROM parsed_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING versions > 1
"""

LATENESS_ALLOWANCE_LOSS = f"""
WITH {PARSED_EVENTS},
lags AS (
    SELECT event_time, event_type,
        epoch_us(max(event_time) OVER (ORDER BY {SEND_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
            - epoch_us(event_time) AS lag_micros
    FROM parsed_events WHERE event_time IS NOT NULL
),
compared AS (
    SELECT *, lag_micros >= allowance_minutes * CAST(60000000 AS BIGINT) AS lost
    FROM (SELECT unnest([1, 2, 10, 60, 1440]) AS allowance_minutes) LEFT JOIN lags ON true
)
SELECT allowance_minutes, count(event_time) AS timed_messages, count(*) FILTER (WHERE lost) AS lost_messages,
    count(*) FILTER (WHERE lost AND event_type = 'purchase') AS lost_purchases,
    lost_messages / nullif(timed_messages, 0) AS lost_share
FROM compared GROUP BY allowance_minutes
"""

QUARANTINE_REVIEW_SAMPLE = f"""
WITH {PARSED_EVENTS}
SELECT reason, msg_partition, msg_offset, payload AS raw_event, count(*) OVER (PARTITION BY reason) AS reason_rows
FROM parsed_events WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reason ORDER BY sha256(msg_partition || ':' || msg_offset)) <= 20
"""

REJECT_RATE_ALERTS = f"""
WITH {PARSED_EVENTS}
SELECT date_trunc('hour', msg_timestamp) AS hour_start, count(*) AS messages, count(reason) AS rejected,
    rejected / messages AS reject_rate
FROM parsed_events GROUP BY hour_start HAVING messages >= 5 AND 4 * rejected > messages
"""

ORDERS_FEED_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
        count(*) FILTER (WHERE {name} = '') AS empty_rows, count(DISTINCT {name}) AS distinct_values,
        null_rows / nullif(total_rows, 0) AS null_rate,
        (count({name}) - distinct_values) / nullif(count({name}), 0) AS repeat_rate
    FROM order_outbox""" for name in ORDER_TEXT_FIELDS.split(", "))

ORDERS_DEFECT_REASONS = f"""
WITH {parsed_orders_cte("order_outbox")}, {ORDER_DEFECTS}
SELECT {ORDER_TEXT_FIELDS}, reasons, CAST(len(regexp_extract_all(reasons, '[^,]+')) AS INT) AS defect_count
FROM checked_orders
"""

ORDERS_DEFECT_COUNTS = f"""
WITH {PARSED_ORDERS}, {ORDER_DEFECTS},
dated AS (
    SELECT CAST(msg_timestamp AS DATE) AS sent_date, reasons, count(*) OVER (PARTITION BY sent_date) AS day_rows
    FROM checked_orders
)
SELECT sent_date, reason, count(*) AS defect_rows, day_rows, defect_rows / day_rows AS defect_rate
FROM (SELECT *, unnest(regexp_extract_all(reasons, '[^,]+')) AS reason FROM dated) GROUP BY sent_date, reason, day_rows
"""

ORDERS_CONSUMER_LAG = rf"""
WITH {messages("loaded", "orders_raw", "msg_value")},
first_loads AS (
    SELECT msg_partition, msg_offset, msg_timestamp, try_strptime(load_time, '%Y-%m-%d %H:%M:%S') AS loaded_at,
        epoch_us(loaded_at) - epoch_us(msg_timestamp) AS wait_micros
    FROM loaded WHERE regexp_full_match(load_time, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') AND loaded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY load_time) = 1
),
runs AS (
    SELECT loaded_at, msg_partition, count(*) AS messages, max(msg_offset) AS max_offset,
        avg(wait_micros) / 1e6 AS mean_wait_seconds, max(wait_micros) / 1e6 AS max_wait_seconds
    FROM first_loads GROUP BY ALL
)
SELECT *, (
    SELECT count(*) FROM first_loads AS waiting
    WHERE waiting.msg_partition = runs.msg_partition
        AND waiting.msg_timestamp <= runs.loaded_at AND waiting.loaded_at > runs.loaded_at) AS backlog
FROM runs
"""

ORDERS_ROW_ACCOUNTING = f"""
WITH {PARSED_ORDERS}, {SILVER_ORDERS},
passing AS (
    SELECT region IS NULL OR cust_id IS NULL AS is_incomplete FROM parsed_orders
    WHERE order_id IS NOT NULL AND amount_num > 0 AND quantity_num > 0
        AND regexp_full_match(product_id, 'P[0-9]{{3}}') AND coalesce({KNOWN_REGION}, true)
),
totals AS (
    SELECT (SELECT count(*) FROM parsed_orders) AS loaded, (SELECT count(*) FROM passing) AS passed,
        (SELECT count(*) FROM passing WHERE is_incomplete) AS lacking, (SELECT count(*) FROM first_orders) AS firsts,
        (SELECT count(*) FROM first_orders SEMI JOIN product_master USING (product_id)) AS accepted,
        (SELECT count(*) FROM invalid_orders) AS rejected
)
SELECT * FROM (
    SELECT unnest(['valid', 'unknown_product', 'repeat', 'incomplete', 'invalid', 'faulty_with_known_product'])
            AS outcome,
        unnest([accepted, firsts - accepted, passed - lacking - firsts, lacking, rejected, loaded - passed - rejected])
            AS row_count
    FROM totals)
WHERE row_count > 0
"""

PRODUCT_MASTER_AUDIT = f"""
WITH {PARSED_ORDERS},
ordered AS (
    SELECT product_id, count(*) AS orders, CAST(min(msg_timestamp) AS DATE) AS first_ordered
    FROM parsed_orders GROUP BY product_id
),
listed AS (
    SELECT product_id, count(*) AS entries, count(DISTINCT category) AS categories, min(listed_on) AS first_listed
    FROM product_master GROUP BY product_id
)
SELECT product_id,
    concat_ws(',', CASE WHEN entries IS NULL THEN 'missing' WHEN entries > 1 THEN 'repeated' END,
        CASE WHEN categories > 1 THEN 'two_categories' END,
        CASE WHEN first_ordered < first_listed THEN 'listed_late' END) AS problems,
    coalesce(entries, 0) AS listings, coalesce(orders, 0) AS order_rows
FROM ordered FULL JOIN listed USING (product_id) WHERE regexp_full_match(product_id, 'P[0-9]{{3}}') AND problems <> ''
"""

EVENT_DAY_COMPLETENESS = f"""
WITH {PARSED_EVENTS},
arrivals AS (
    SELECT event_date, CAST(CAST(msg_timestamp AS DATE) - event_date AS INT) AS days_after, count(*) AS events
    FROM silver_events WHERE event_date IS NOT NULL GROUP BY ALL
)
SELECT *, sum(events) OVER (PARTITION BY event_date ORDER BY days_after)
    / sum(events) OVER (PARTITION BY event_date) AS complete_share
FROM arrivals
"""

TOPIC_TIME_DISORDER = f"""
WITH {FEEDS},
compared AS (
    SELECT feed, msg_partition, epoch_us(max(msg_timestamp) OVER (PARTITION BY feed, msg_partition ORDER BY msg_offset))
        - epoch_us(msg_timestamp) AS micros_behind
    FROM feeds
)
SELECT feed, msg_partition, count(*) AS messages, count(*) FILTER (WHERE micros_behind > 0) AS out_of_order,
    max(micros_behind) / 1e6 AS max_seconds_behind
FROM compared GROUP BY ALL
"""

PAYMENT_STATUS_REVERSALS = f"""
WITH {PAYMENTS},
latest AS (
    SELECT * FROM sorted_payments WHERE outcome = 'duplicate'
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT payment_id, kept.user_id, kept.amount, kept.payment_status AS kept_status,
    latest.payment_status AS latest_status, kept.msg_timestamp AS first_sent_at, latest.msg_timestamp AS reversed_at
FROM payments AS kept JOIN latest USING (payment_id) WHERE kept_status <> latest_status
"""

TOPIC_RESEND_HORIZON = f"""
WITH {PARSED_EVENTS}, {PAYMENTS},
copies AS (
    SELECT 'events' AS feed, event_time || event_id AS key, epoch_us(msg_timestamp) AS sent FROM parsed_events
    UNION ALL SELECT 'payments', payment_id, epoch_us(msg_timestamp) FROM typed_payments
    UNION ALL SELECT 'orders', hex(msg_key), epoch_us(msg_timestamp) FROM order_topic
),
resent AS (SELECT feed, max(sent) - min(sent) AS span FROM copies GROUP BY feed, key HAVING count(key) > 1)
SELECT feed, memory_minutes, count(*) AS resent_keys,
    count(*) FILTER (WHERE span >= memory_minutes * 60e6) AS outlasting_keys
FROM (SELECT *, unnest([2, 10, 60, 1440]) AS memory_minutes FROM resent) GROUP BY ALL
"""

HOURLY_TRAFFIC_CHECK = f"""
WITH {HISTORY},
hours AS (SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS counted FROM history GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM hours
),
filled AS (SELECT hour_start, coalesce(counted, 0) AS events FROM calendar LEFT JOIN hours USING (hour_start)),
running AS (
    SELECT *, CASE WHEN sum(events) OVER (ORDER BY hour_start ROWS 23 PRECEDING) >= 10 THEN events END AS known
    FROM filled
),
compared AS (
    SELECT hour_start, events, (lag(known, 168) OVER in_order + lag(known, 336) OVER in_order) / 2 AS usual
    FROM running WINDOW in_order AS (ORDER BY hour_start)
)
SELECT *, CASE WHEN events >= 10 AND events > 3 * usual THEN 'surge'
    WHEN usual >= 10 AND usual > 3 * events THEN 'drop' END AS alert
FROM compared WHERE events + usual > 0
"""

# Exact delays, used to validate the approximate quantiles.
SORTED_DELAYS_PER_DAY = f"""
WITH {PARSED_EVENTS}
SELECT CAST(msg_timestamp AS DATE) AS sent_date,
    list_sort(list((epoch_us(msg_timestamp) - epoch_us(event_time)) / 1e6)) AS delays
FROM parsed_events WHERE event_time IS NOT NULL GROUP BY ALL
"""
