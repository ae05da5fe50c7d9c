"""Shared DuckDB CTEs and expressions for the ``*_sql`` modules.

Timestamps are timezone-naive UTC, so results do not depend on the connection's time zone.
"""


def sum_money(amount: str = "amount", where: str = "true") -> str:
    """Build a SQL expression for an exact decimal sum, rounded half up to two decimal places."""
    return f"CAST(round(sum(CAST({amount} AS DECIMAL(28, 6))) FILTER (WHERE {where}), 2) AS DOUBLE)"


def messages(cte_name: str, table: str, payload_expr: str = "decode(msg_value)") -> str:
    """Build a CTE over ``table`` that adds ``payload`` (text) and ``body`` (JSON, null unless it is a valid object)."""
    return f"""
{cte_name} AS (
    SELECT * REPLACE (make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp),
        CAST(CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*\\{{') THEN payload END AS JSON) AS body
    FROM (SELECT *, {payload_expr} AS payload FROM {table})
)"""


def _json_integer(field: str) -> str:
    integer_types = "('BIGINT', 'UBIGINT')"
    return f"CASE WHEN json_type(body, '{field}') IN {integer_types} THEN TRY_CAST(body ->> '{field}' AS INT) END"


def _json_number(field: str) -> str:
    numeric_types = "('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN json_type(body, '{field}') IN {numeric_types} THEN TRY_CAST(body ->> '{field}' AS DOUBLE) END"


def parsed_orders_cte(source: str) -> str:
    """Build the ``parsed_orders`` CTE, adding numeric ``*_num`` columns to the six string fields in ``source``."""
    integer_casts = ", ".join(
        rf"CASE WHEN regexp_full_match({name}, '\s*[+-]?\d+\s*') THEN TRY_CAST({name} AS INT) END AS {name}_num"
        for name in ("order_id", "cust_id", "quantity")
    )
    return rf"""
parsed_orders AS (
    SELECT *, {integer_casts},
        CASE WHEN regexp_full_match(amount, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\s*')
            THEN TRY_CAST(amount AS DOUBLE) END AS amount_num
    FROM {source}
)"""


SEND_ORDER = "msg_timestamp, msg_partition, msg_offset"
EVENT_FIELDS = (
    "event_id, user_id, session_id, event_time, event_type, product_id, amount"
)
ORDER_TEXT_FIELDS = "order_id, cust_id, region, product_id, quantity, amount"
KNOWN_TYPE = "event_type IN ('view', 'add_to_cart', 'purchase')"
VALID_EVENT = (
    f"(event_id IS NOT NULL AND user_id IS NOT NULL AND amount >= 0 AND {KNOWN_TYPE})"
)
KNOWN_REGION = "region IN ('US', 'UK', 'IN', 'AU', 'CA')"

HISTORY = "history AS (SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time) FROM event_history)"

FEEDS = messages(
    "feeds",
    """(SELECT 'events' AS feed, * FROM event_topic
        UNION ALL SELECT 'payments', * FROM payment_topic
        UNION ALL SELECT 'orders', * FROM order_topic)""",
)

_LOCAL_TIME = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
PARSED_EVENTS = rf"""{messages("event_messages", "event_topic")},
typed_events AS (
    SELECT msg_partition, msg_offset, msg_timestamp, payload, body,
        body ->> 'event_id' AS event_id, {_json_integer("user_id")} AS user_id, {_json_integer("session_id")} AS session_id,
        make_timestamp(epoch_us(TRY_CAST(CASE
            WHEN regexp_full_match(body ->> 'event_time', '{_LOCAL_TIME}(Z|[+-]\d\d:\d\d)') THEN body ->> 'event_time'
            WHEN regexp_full_match(body ->> 'event_time', '{_LOCAL_TIME}') THEN (body ->> 'event_time') || 'Z'
        END AS TIMESTAMPTZ))) AS event_time,
        body ->> 'event_type' AS event_type, body ->> 'product_id' AS product_id, {_json_number("amount")} AS amount
    FROM event_messages
),
parsed_events AS (
    SELECT *, CAST(event_time AS DATE) AS event_date,
        row_number() OVER (PARTITION BY event_id, event_time ORDER BY {SEND_ORDER}) AS copy_no,
        CASE WHEN {VALID_EVENT} THEN 'silver'
            WHEN event_id IS NULL OR user_id IS NULL OR amount < 0 OR NOT {KNOWN_TYPE} THEN 'quarantine' END AS layer,
        CASE WHEN body IS NULL THEN 'malformed_json'
            WHEN event_id IS NULL THEN 'null_event_id'
            WHEN user_id IS NULL THEN 'null_user_id'
            WHEN amount IS NULL THEN 'null_amount'
            WHEN amount < 0 THEN 'negative_amount'
            WHEN event_type IS NULL THEN 'null_event_type'
            WHEN NOT {KNOWN_TYPE} THEN 'unknown_event_type' END AS reason
    FROM typed_events
),
silver_events AS (SELECT * FROM parsed_events WHERE copy_no = 1 AND layer = 'silver')"""

PAYMENTS = f"""{messages("payment_messages", "payment_topic")},
typed_payments AS (
    SELECT msg_partition, msg_offset, msg_timestamp, body ->> 'payment_id' AS payment_id,
        {_json_integer("user_id")} AS user_id, {_json_number("amount")} AS amount,
        body ->> 'payment_method' AS payment_method, body ->> 'payment_status' AS payment_status
    FROM payment_messages
),
sorted_payments AS (
    SELECT *, CASE WHEN NOT is_valid THEN 'quarantine'
        WHEN row_number() OVER (PARTITION BY is_valid, payment_id ORDER BY {SEND_ORDER}) = 1 THEN 'silver'
        ELSE 'duplicate' END AS outcome
    FROM (
        SELECT *, coalesce(payment_id IS NOT NULL AND user_id IS NOT NULL AND amount > 0
            AND payment_method IN ('credit_card', 'upi', 'net_banking', 'wallet')
            AND payment_status IN ('SUCCESS', 'FAILED'), false) AS is_valid
        FROM typed_payments
    )
),
payments AS (SELECT *, payment_status = 'SUCCESS' AS succeeded FROM sorted_payments WHERE outcome = 'silver')"""

_ORDER_MEMBERS = ", ".join(
    f"body ->> '{name}' AS {name}" for name in ORDER_TEXT_FIELDS.split(", ")
)
ORDERS_OF_MESSAGES = parsed_orders_cte(
    f"(SELECT *, {_ORDER_MEMBERS} FROM order_messages)"
)
PARSED_ORDERS = (
    f"""{messages("order_messages", "orders_raw", "msg_value")}, {ORDERS_OF_MESSAGES}"""
)

# Must follow the ``parsed_orders`` CTE.
SILVER_ORDERS = f"""
first_orders AS (
    SELECT * FROM parsed_orders
    WHERE order_id IS NOT NULL AND cust_id IS NOT NULL AND amount_num > 0 AND quantity_num > 0
        AND regexp_full_match(product_id, 'P[0-9]{{3}}') AND {KNOWN_REGION}
    QUALIFY row_number() OVER (PARTITION BY order_id_num ORDER BY load_time, {SEND_ORDER}) = 1
),
valid_orders AS (
    SELECT product_id, order_id_num AS order_id, cust_id_num AS customer_id, region, quantity_num AS quantity,
        amount_num AS amount, load_time, job_id AS raw_job_id
    FROM first_orders JOIN product_master USING (product_id)
),
invalid_orders AS (
    SELECT product_id, order_id, cust_id, region, quantity, amount, load_time, job_id, amount_num, quantity_num
    FROM parsed_orders ANTI JOIN product_master USING (product_id)
    WHERE product_id IS NULL OR NOT regexp_full_match(product_id, 'P[0-9]{{3}}') OR NOT {KNOWN_REGION}
        OR order_id IS NULL OR coalesce(amount_num, 0) <= 0 OR coalesce(quantity_num, 0) <= 0
)"""

# Must follow the ``parsed_orders`` CTE.
ORDER_DEFECTS = f"""
checked_orders AS (
    SELECT *, concat_ws(',',
        CASE WHEN product_id IS NULL THEN 'null_product' WHEN product_id = '' THEN 'empty_product'
            WHEN NOT regexp_full_match(product_id, 'P[0-9]{{3}}') THEN 'bad_product_format'
            WHEN product_id NOT IN (SELECT product_id FROM product_master WHERE product_id IS NOT NULL)
                THEN 'unknown_product' END,
        CASE WHEN amount IS NULL THEN 'null_amount' WHEN NOT coalesce(isfinite(amount_num), false) THEN 'invalid_amount'
            WHEN amount_num <= 0 THEN 'nonpositive_amount' END,
        CASE WHEN quantity IS NULL THEN 'null_quantity' WHEN quantity_num IS NULL THEN 'invalid_quantity'
            WHEN quantity_num <= 0 THEN 'nonpositive_quantity' END,
        CASE WHEN region IS NULL THEN 'null_region' WHEN NOT {KNOWN_REGION} THEN 'unknown_region' END,
        CASE WHEN order_id IS NULL THEN 'null_order_id' WHEN order_id_num IS NULL THEN 'invalid_order_id' END,
        CASE WHEN cust_id IS NULL THEN 'null_cust_id' WHEN cust_id_num IS NULL THEN 'invalid_cust_id' END) AS reasons
    FROM parsed_orders
)"""

STRICT_ORDERS = f"""{PARSED_ORDERS}, {ORDER_DEFECTS},
sorted_orders AS (
    SELECT msg_partition, msg_offset, msg_timestamp, load_time,
        CASE WHEN reasons <> '' THEN 'quarantine'
            WHEN row_number() OVER (PARTITION BY reasons, order_id_num ORDER BY load_time, {SEND_ORDER}) = 1
                THEN 'valid'
            ELSE 'duplicate' END AS outcome,
        order_id_num AS order_id, cust_id_num AS customer_id, region, product_id, quantity_num AS quantity,
        amount_num AS amount
    FROM checked_orders
),
good_orders AS (SELECT * FROM sorted_orders WHERE outcome = 'valid')"""
