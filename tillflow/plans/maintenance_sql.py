"""DuckDB SQL equivalents of the plans in :mod:`tillflow.plans.maintenance`."""

from tillflow.plans.events_sql import EVENTS_BRONZE_INGEST
from tillflow.plans.gold_sql import GOLD_PRODUCT_METRICS
from tillflow.plans.inputs_sql import (
    EVENT_FIELDS,
    HISTORY,
    PARSED_EVENTS,
    SEND_ORDER,
    VALID_EVENT,
    messages,
    sum_money,
)
from tillflow.plans.payments_sql import PAYMENTS_BRONZE_INGEST

_BRONZE_COLUMNS = "raw_event string, topic string, msg_partition int, msg_offset bigint, msg_timestamp timestamp"
_LAYER_COLUMNS = {
    "bronze": _BRONZE_COLUMNS,
    "payment_bronze": _BRONZE_COLUMNS,
    "silver": (
        "event_id string, user_id bigint, session_id bigint, event_time timestamp, event_type string, "
        "product_id string, amount double, event_date date"
    ),
    "gold": "product_id string, total_events bigint, views bigint, carts bigint, purchases bigint, revenue double",
}
_COLUMN_REPORTS = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
        count(*) - count({name}) AS null_count FROM {layer}"""
    for layer, columns in _LAYER_COLUMNS.items()
    for name, data_type in map(str.split, columns.split(","))
)

LAYER_READBACK = f"""
WITH bronze AS ({EVENTS_BRONZE_INGEST}), payment_bronze AS ({PAYMENTS_BRONZE_INGEST}),
silver AS (SELECT * FROM event_history), gold AS ({GOLD_PRODUCT_METRICS})
SELECT * FROM ({_COLUMN_REPORTS}) WHERE layer <> 'silver' OR row_count > 0
"""

SILVER_MERGE_NEW_EVENTS = f"""
WITH {HISTORY}, {PARSED_EVENTS}
SELECT {EVENT_FIELDS}, event_date, 'existing' AS origin FROM history
UNION ALL
SELECT {EVENT_FIELDS}, event_date, 'inserted' FROM silver_events AS arrived
WHERE NOT EXISTS (
    SELECT 1 FROM history
    WHERE history.event_id = arrived.event_id AND history.event_time IS NOT DISTINCT FROM arrived.event_time)
"""

QUARANTINE_REPAIR = rf"""
WITH {PARSED_EVENTS},
mended AS (
    SELECT * REPLACE (
        lower(trim(event_type, ' ')) AS event_type,
        coalesce(user_id, TRY_CAST(regexp_extract(body ->> 'user_id', '^\d+$') AS INT)) AS user_id,
        coalesce(amount, TRY_CAST(regexp_extract(body ->> 'amount', '^\d+(\.\d+)?$') AS DOUBLE)) AS amount)
    FROM parsed_events WHERE reason IS NOT NULL
)
SELECT {EVENT_FIELDS}, event_date, msg_partition, msg_offset FROM mended
WHERE {VALID_EVENT} AND NOT EXISTS (
    SELECT 1 FROM parsed_events AS good
    WHERE good.reason IS NULL AND good.event_id = mended.event_id
        AND good.event_time IS NOT DISTINCT FROM mended.event_time)
QUALIFY row_number() OVER (PARTITION BY event_id, event_time ORDER BY {SEND_ORDER}) = 1
"""

GOLD_USER_UPSERT = f"""
WITH {HISTORY}
SELECT user_id, count(*) AS total_events, {sum_money()} AS total_spend, min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    CASE count(*) FILTER (WHERE event_date < DATE '2025-02-24')
        WHEN 0 THEN 'inserted' WHEN count(*) THEN 'unchanged' ELSE 'updated' END AS change_kind
FROM history GROUP BY user_id
"""

_ENVELOPE_COLUMNS = (
    "msg_key, msg_value, topic, msg_partition, msg_offset, msg_timestamp"
)

ORDERS_RAW_SCHEMA_MERGE = f"""
WITH {messages("older", "orders_raw_legacy", "msg_value")}, {messages("newer", "orders_raw", "msg_value")}
SELECT {_ENVELOPE_COLUMNS}, load_time, job_id FROM newer
UNION ALL SELECT {_ENVELOPE_COLUMNS}, NULL, CAST(job_id AS VARCHAR) FROM older
"""

ORDERS_RAW_RELOAD_REPAIR = f"""
WITH {messages("loaded", "orders_raw", "msg_value")}
SELECT {_ENVELOPE_COLUMNS}, load_time, job_id, count(*) OVER message AS copies, count(DISTINCT load_time) OVER message AS loads
FROM loaded WINDOW message AS (PARTITION BY msg_partition, msg_offset)
QUALIFY row_number() OVER (message ORDER BY load_time) = 1
"""

USER_ERASURE = rf"""
WITH {messages("event_messages", "event_topic")}, {messages("payment_messages", "payment_topic")},
{messages("order_messages", "orders_raw", "msg_value")},
inactive AS (SELECT user_id FROM event_history GROUP BY user_id HAVING max(event_date) < DATE '2025-02-10'),
sent AS (
    SELECT 'bronze' AS layer, msg_timestamp, body ->> 'user_id' AS sender FROM event_messages
    UNION ALL SELECT 'payment_bronze', msg_timestamp, body ->> 'user_id' FROM payment_messages
    UNION ALL SELECT 'orders_raw', msg_timestamp, body ->> 'cust_id' FROM order_messages
),
stored AS (
    SELECT layer, CAST(msg_timestamp AS DATE) AS row_date,
        CASE WHEN regexp_full_match(sender, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\s*')
            THEN TRY_CAST(sender AS DOUBLE) END AS owned_by
    FROM sent
    UNION ALL SELECT 'silver', event_date, user_id FROM event_history
    UNION ALL SELECT DISTINCT 'gold_users', NULL, user_id FROM event_history
)
SELECT layer, row_date, count(*) AS rows_before, count(*) - count(user_id) AS rows_after,
    count(DISTINCT user_id) AS users_erased, count(*) - count(owned_by) AS ownerless_rows
FROM stored LEFT JOIN inactive ON owned_by = user_id GROUP BY layer, row_date
"""
