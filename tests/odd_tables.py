"""Small input tables covering edge cases: ties, duplicates, nulls, hot keys and boundary timestamps.

All rows are synthetic, and the malformed payloads are intentional.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.building import event, order, payment_payload
from tillflow.schemas import ORDER_PAYLOAD

_MALFORMED_PAYLOADS = [
    None,
    "",
    "plain words",
    "{}",
    "[]",
    "null",
    '{"event_id": "cut',
    '{"user_id": 7} and more',
    "[{}]",
]
_EVENT_FAULTS = {
    "event_id": [None, 17],
    "user_id": [None, "7", " 7", 7.0, 2**31],
    "session_id": [None, "70"],
    "event_time": [
        None,
        "pending",
        "2025-02-30T10:00:00Z",
        1741000000,
        "1970-01-01T00:00:00Z",
        "2025-03-06T23:30:00",
    ],
    "event_type": [None, " Purchase ", "VIEW", "refund", ""],
    "amount": [None, -1, 0, "12.50", "1e3", True],
    "referrer": [{"user_id": 99}, [1, 2], 'é "quoted"\n'],
}
_PAYMENT_FAULTS = {
    "payment_id": [None],
    "user_id": [None, "1"],
    "amount": [None, 0, -5, "10"],
    "payment_method": [None, "UPI"],
    "payment_status": [None, "success"],
}
_ORDER_FAULTS = {
    "order_id": [None, "ORD-1", "007", "3.0", "3000000000", " 2 "],
    "cust_id": [None, "", "guest"],
    "region": [None, "us", " US", ""],
    "product_id": [None, "", "p001", "P1", "P999", "P００１", "P001\n", "BAD"],
    "quantity": [None, "0", "-1", "1.5", "1e1", "+2", "many"],
    "amount": [None, "", "0", "-3", "12,50", "$5", "1e3", " 8 ", "3d", "99000"],
}
_PRODUCTS = [
    "P1",
    "P1",
    "P1",
    "P2",
    "P3",
    "P4",
    "P5",
    "P6",
    "p1",
    " P002 ",
    "P1020",
    "P-7",
    "",
    None,
]
_AMOUNTS = [10.0, 10.0, 0.1, 0.2, 19.99, 250.35]
_PRODUCT_MASTER_ROWS = [
    ("P001", "Kettle", "kitchen", date(2025, 1, 1)),
    ("P002", "Lamp", "living", None),
    ("P002", "Lamp", "garden", date(2025, 1, 5)),
    ("P003", None, None, date(2025, 2, 10)),
    ("BAD", "Malformed id", "kitchen", date(2025, 1, 1)),
    (None, "No id", "kitchen", None),
]


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    sale_week = [datetime(2025, 3, 6, 23), datetime(2025, 3, 8, 23)]
    history_days = [datetime(2025, 2, 9, 22), datetime(2025, 2, 23, 22)]
    raw_messages = _generate_messages(
        rng,
        "orders",
        _generate_orders(rng, 240),
        [datetime(2025, 1, 31, 20), datetime(2025, 2, 9, 22)],
    )
    legacy_messages = _generate_messages(
        rng, "orders", _generate_orders(rng, 12), [datetime(2025, 1, 6)]
    )
    return {
        "event_topic": _generate_messages(
            rng, "events", _generate_events(rng, 300), sale_week
        ),
        "payment_topic": _generate_messages(
            rng, "payments", _generate_payments(rng, 200), history_days
        ),
        "order_topic": _generate_messages(
            rng,
            "orders",
            _generate_orders(rng, 150),
            sale_week,
            keys=[None, b"", b"1", b"1", b"01"],
        ),
        "event_history": _generate_history(rng, 400, history_days),
        "order_outbox": [_texts(payload) for payload in _generate_orders(rng, 120)],
        "orders_raw": _generate_raw_rows(rng, raw_messages),
        "orders_raw_legacy": [
            (*_decode_message(row), rng.choice([None, 7, 10**15]))
            for row in legacy_messages
        ],
        "product_master": _PRODUCT_MASTER_ROWS,
    }


def _random_timestamp(rng: random.Random, start_times: list[datetime]) -> datetime:
    """Return a time on a quarter hour or a microsecond later, so gaps of exactly 15, 30 and 60 minutes are common."""
    return rng.choice(start_times) + timedelta(
        minutes=15 * rng.randrange(16), microseconds=rng.choice([0, 0, 0, 1])
    )


def _inject_faults(
    rng: random.Random, payload: str, faults: dict[str, list]
) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(_MALFORMED_PAYLOADS)
    fields = json.loads(payload)
    while rng.random() < 0.3:
        name = rng.choice(list(faults))
        fields.pop(name, None)
        fields[name if rng.random() < 0.9 else name.upper()] = rng.choice(faults[name])
    return json.dumps(fields, ensure_ascii=False, indent=rng.choice([None, None, 1]))


def _generate_events(rng: random.Random, count: int) -> list[str | None]:
    payloads = []
    for _ in range(count):
        event_index = rng.choice([0, rng.randrange(60), rng.randrange(60)])
        fields = {
            "user_id": event_index % 4,
            "event_type": ["purchase", "view", "add_to_cart"][event_index % 3],
        }
        minutes = 4800 + event_index * 59 + rng.choice([0, 0, 0, 2])
        payloads.append(
            event(f"e{event_index}", minutes, amount=rng.choice(_AMOUNTS), **fields)
        )
    return [_inject_faults(rng, payload, _EVENT_FAULTS) for payload in payloads]


def _generate_payments(rng: random.Random, count: int) -> list[str | None]:
    payloads = [
        payment_payload(
            f"p{rng.randrange(count)}",
            user_id=rng.choice([1, 1, 2, 3]),
            amount=rng.choice(_AMOUNTS),
            payment_method=rng.choice(["upi", "wallet"]),
            payment_status=rng.choice(["SUCCESS", "FAILED", "FAILED"]),
        )
        for _ in range(count)
    ]
    return [_inject_faults(rng, payload, _PAYMENT_FAULTS) for payload in payloads]


def _generate_orders(rng: random.Random, count: int) -> list[str | None]:
    payloads = [
        order(
            str(rng.choice([7, rng.randrange(50), rng.randrange(-2, 3) * 5_000_000])),
            cust_id=str(rng.randrange(4)),
            region=rng.choice(["US", "US", "IN"]),
            product_id=rng.choice(["P001", "P001", "P002", "P003"]),
            amount=rng.choice(["10", "10", "10", "12.5", "0.05", "900"]),
        )
        for _ in range(count)
    ]
    return [_inject_faults(rng, payload, _ORDER_FAULTS) for payload in payloads]


def _generate_messages(
    rng: random.Random,
    topic: str,
    payloads: list,
    start_times: list[datetime],
    keys=(None,),
) -> list[tuple]:
    rows, offsets = [], [0, 65_500, 2**32]
    for payload, timestamp in zip(
        payloads, sorted(_random_timestamp(rng, start_times) for _ in payloads)
    ):
        partition = rng.choice([0, 1, 1, 2])
        offsets[partition] += rng.choice([1] * 12 + [2, 200_000])
        timestamp = (
            _random_timestamp(rng, start_times) if rng.random() < 0.03 else timestamp
        )
        value = None if payload is None else payload.encode()
        rows.append(
            (rng.choice(keys), value, topic, partition, offsets[partition], timestamp)
        )
    return rows


def _generate_history(
    rng: random.Random, count: int, start_times: list[datetime]
) -> list[tuple]:
    rows = []
    for _ in range(count):
        event_time = _random_timestamp(rng, start_times)
        row = (
            f"e{rng.randrange(count)}",
            rng.choice([1, rng.randrange(4), rng.randrange(30)]),
            rng.choice([None, 1, 1, 1, 2, 2, 3, 4]),
            None if rng.random() < 0.05 else event_time,
            rng.choice(["view", "add_to_cart", "purchase"]),
            rng.choice(_PRODUCTS),
            rng.choice([*_AMOUNTS, 0.0]),
            None if rng.random() < 0.05 else event_time.date(),
        )
        rows += [row] * rng.choice([1, 1, 1, 1, 2])
    return rows


def _generate_raw_rows(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    rows = []
    for message in messages:
        hour = message[-1].replace(minute=0, microsecond=0)
        for delay_hours in rng.sample([0, 1, 3, 6], rng.choice([1, 1, 1, 2])):
            load_time = (
                f"{hour + timedelta(hours=delay_hours):%Y-%m-%d %H:%M:%S}"
                if rng.random() < 0.97
                else "unknown"
            )
            rows += [
                (*_decode_message(message), load_time, rng.choice([None, "", "job"]))
            ] * rng.choice([1, 1, 1, 2])
    return rows


def _decode_message(message: tuple) -> tuple:
    return tuple(
        value.decode() if isinstance(value, bytes) else value for value in message
    )


def _texts(payload: str | None) -> tuple:
    fields = {} if payload in _MALFORMED_PAYLOADS else json.loads(payload)
    return tuple(fields.get(name) for name in ORDER_PAYLOAD.names)
