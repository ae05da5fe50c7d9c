"""DuckDB SQL reference queries for :mod:`tillflow.plans.orders`."""

from tillflow.plans.inputs_sql import (
    ORDER_TEXT_FIELDS,
    PARSED_ORDERS,
    SEND_ORDER,
    SILVER_ORDERS,
    STRICT_ORDERS,
    messages,
)

# The next two queries omit the processing-time column.
RAW_ORDERS_UNSTAMPED = f"""
WITH {messages("sent", "order_topic")}
SELECT decode(msg_key) AS msg_key, payload AS msg_value, topic, msg_partition, msg_offset, msg_timestamp,
    'raw-1' AS job_id
FROM sent
"""
VALID_ORDERS_UNSTAMPED = f"""
WITH {PARSED_ORDERS}, {SILVER_ORDERS}
SELECT *, 'silver-1' AS silver_job_id FROM valid_orders
"""

SECURED_BROKER_INGEST = """
SELECT topic, msg_partition, 'folder' AS transport, count(*) AS messages, min(msg_offset) AS min_offset,
    max(msg_offset) AS max_offset
FROM order_topic GROUP BY topic, msg_partition
"""

ORDERS_DEDUP_WITHIN_HOUR = f"""
WITH RECURSIVE {messages("sent", "order_topic")},
passes(msg_key, passed_at) AS (
    SELECT msg_key, min(msg_timestamp) FROM sent WHERE msg_key IS NOT NULL GROUP BY msg_key
    UNION ALL
    SELECT msg_key, min(msg_timestamp) FROM passes JOIN sent USING (msg_key)
    WHERE msg_timestamp >= passed_at + INTERVAL 1 HOUR GROUP BY msg_key
)
SELECT msg_partition, msg_offset, msg_timestamp, decode(sent.msg_key) AS msg_key, payload AS msg_value
FROM sent LEFT JOIN passes ON sent.msg_key = passes.msg_key AND msg_timestamp = passed_at
QUALIFY sent.msg_key IS NULL
    OR (passed_at IS NOT NULL AND row_number() OVER (PARTITION BY sent.msg_key, passed_at ORDER BY {SEND_ORDER}) = 1)
"""

ORDERS_LATEST_50 = f"""
WITH {messages("loaded", "orders_raw", "msg_value")}
SELECT CAST(row_number() OVER (ORDER BY load_time DESC, msg_offset DESC, msg_partition) AS INT) AS row_no,
    msg_key, msg_value, topic, msg_partition, msg_offset, msg_timestamp, load_time, job_id
FROM loaded QUALIFY row_no <= 50
"""

ORDERS_PARSE = f"""
WITH {PARSED_ORDERS}
SELECT msg_partition, msg_offset, load_time, {ORDER_TEXT_FIELDS}, order_id_num, cust_id_num, quantity_num, amount_num
FROM parsed_orders
"""

ORDERS_SILVER_INVALID = (
    f"WITH {PARSED_ORDERS}, {SILVER_ORDERS} SELECT * FROM invalid_orders"
)

ORDERS_VALID_SORTED = f"""
WITH {PARSED_ORDERS}, {SILVER_ORDERS}
SELECT row_number() OVER (ORDER BY load_time, order_id NULLS FIRST) AS row_no,
    load_time, order_id, customer_id, region, product_id, quantity, amount
FROM valid_orders
"""

ORDERS_STRICT_SPLIT = (
    f"WITH {STRICT_ORDERS} SELECT * EXCLUDE (msg_timestamp) FROM sorted_orders"
)

ORDERS_CURRENT_UPSERT = f"""
WITH {STRICT_ORDERS}
SELECT order_id, customer_id, region, product_id, quantity, amount,
    min(msg_timestamp) OVER (PARTITION BY order_id) AS created_at, msg_timestamp AS updated_at
FROM sorted_orders WHERE outcome <> 'quarantine'
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC, load_time DESC) = 1
"""

# Payload whitespace is an implementation detail, so this specifies the parsed fields rather than the raw payload.
PUBLISHED_ORDER_FIELDS = (
    "SELECT 'orders' AS topic, order_id AS msg_key, * FROM order_outbox"
)
