"""DuckDB SQL equivalents of the plans in :mod:`tillflow.plans.events`."""

from tillflow.plans.inputs_sql import (
    EVENT_FIELDS,
    PARSED_EVENTS,
    SEND_ORDER,
    messages,
    sum_money,
)

EVENTS_PARSE = f"WITH {PARSED_EVENTS} SELECT msg_partition, msg_offset, {EVENT_FIELDS}, event_date FROM parsed_events"

EVENTS_BRONZE_INGEST = f"""
WITH {messages("sent", "event_topic")}
SELECT payload AS raw_event, topic, msg_partition, msg_offset, msg_timestamp FROM sent
"""

EVENTS_SILVER_AND_QUARANTINE = f"""
WITH {PARSED_EVENTS}
SELECT layer, {EVENT_FIELDS}, event_date FROM parsed_events WHERE copy_no = 1 AND layer IS NOT NULL
"""

EVENTS_STRICT_SPLIT = f"""
WITH {PARSED_EVENTS}
SELECT msg_partition, msg_offset, event_id, event_time,
    CASE WHEN reason IS NOT NULL THEN 'quarantine'
        WHEN event_time IS NULL THEN 'silver'
        WHEN row_number() OVER (PARTITION BY reason, event_id, event_time ORDER BY {SEND_ORDER}) = 1 THEN 'silver'
        ELSE 'duplicate' END AS outcome,
    reason, CASE WHEN reason IS NOT NULL THEN payload END AS raw_event
FROM parsed_events
"""

EVENTS_TOPIC_TO_GOLD = f"""
WITH {PARSED_EVENTS}
SELECT event_date, count(*) AS orders, {sum_money()} AS revenue
FROM silver_events WHERE event_type = 'purchase' GROUP BY event_date
"""

EVENTS_TAIL_FROM_LATEST = f"""
WITH {messages("sent", "event_topic")}
SELECT msg_partition, msg_offset, payload AS message FROM sent
QUALIFY coalesce(
    msg_offset > max(msg_offset) FILTER (WHERE msg_timestamp < TIMESTAMP '2025-03-09')
        OVER (PARTITION BY msg_partition),
    true)
"""

# Payload whitespace is an implementation detail, so this query covers only the parsed fields.
REPUBLISHED_EVENT_FIELDS = """
SELECT DISTINCT event_id, user_id, session_id,
    strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS event_time,
    event_type, product_id, amount
FROM event_history WHERE session_id IS NOT NULL AND event_time IS NOT NULL AND product_id IS NOT NULL
"""
