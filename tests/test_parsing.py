"""Test payload parsing and validation. All payloads are synthetic, and many are deliberately malformed."""

from datetime import datetime
from math import inf, nan

from pyspark.sql.functions import lit

from tests.building import (
    bronze_rows,
    event,
    create_df,
    order,
    payment_payload,
    raw_rows,
)
from tests.comparing import assert_rows_equal
from tillflow.feeds import events, orders, payments
from tillflow.feeds.messages import extract_user_id
from tillflow.monitoring.payloads import contract_violations, schema_drift
from tillflow.schemas import (
    BRONZE,
    DOUBLE,
    INT,
    PRODUCT_MASTER,
    RAW_ORDER,
    build_schema,
)


def assert_parsed_column(spark, column, expected: dict, parse=events.parse_events):
    parsed_df = parse(create_df(spark, BRONZE, bronze_rows(*expected)))
    assert_rows_equal(parsed_df.select("raw_event", column), expected.items())


def test_payload_must_be_single_complete_json_object(spark):
    malformed = [
        None,
        "",
        " ",
        "null",
        "7",
        "[]",
        f"[{event()}]",
        event()[:-1],
        event()[:40],
        "{'event_id': 'e'}",
    ]
    with_trailing_data = [
        event() + "}",
        event() + " x",
        event() + event(),
        event() + ",",
    ]
    well_formed = ["{}", event(), f" \n{event()}\t", event(note='}"\\ é' * 8000)]
    assert_parsed_column(
        spark,
        "readable",
        dict.fromkeys(malformed + with_trailing_data, False)
        | dict.fromkeys(well_formed, True),
    )
    assert_parsed_column(
        spark, "event_id", dict.fromkeys(malformed + with_trailing_data)
    )


def test_payload_cannot_inject_into_json_wrapper(spark):
    suffixes = [
        ',"x":1',
        ',"closed":true} junk',
        "] junk",
        ',{"seal":true}]} junk',
        '],"x":[1',
        ",{}",
        ',"',
    ]
    inner_syntax_errors = [
        '{"event_id":"a\\x,"user_id":7}',
        '{"event_id":"a","product_id":[1,,"user_id":7}',
    ]
    malformed = [
        *(event() + suffix for suffix in suffixes),
        f'1,"body":{event()}',
        f'1],"body":[{event()}',
        *inner_syntax_errors,
    ]
    assert_parsed_column(spark, "readable", dict.fromkeys(malformed, False))
    assert_parsed_column(spark, "user_id", dict.fromkeys(malformed))
    bronze_df = create_df(spark, BRONZE, bronze_rows(*malformed))
    assert {row.unreadable for row in contract_violations(bronze_df).collect()} == {
        len(malformed)
    }
    assert schema_drift(bronze_df.withColumn("feed", lit("events"))).collect() == []


def test_numbers_in_string_fields_preserve_formatting(spark):
    literals = [
        "12.50",
        "1e1",
        "12345678.90",
        "10000000.0",
        "-0",
        "1E400",
        "NaN",
        '[1.10,{"a":-2e0},"3.50"]',
    ]
    payloads = {
        f'{{"note": "a\\": 1.50", "amount": -Infinity, "product_id": {value}}}': value
        for value in literals
    }
    assert_parsed_column(
        spark,
        "product_id",
        payloads | {'{"product_id": "2.50", "amount": 2.50}': "2.50"},
    )
    raw_df = create_df(
        spark,
        RAW_ORDER,
        raw_rows(
            '{"order_id": 7, "quantity": 1e1, "amount": 12345678.90, "region": "US"}'
        ),
    )
    parsed_df = orders.parse_orders(raw_df).select(
        "order_id", "quantity", "amount", "region", "quantity_num", "amount_num"
    )
    assert_rows_equal(parsed_df, [("7", "1e1", "12345678.90", "US", None, 12345678.9)])
    assert (
        extract_user_id(create_df(spark, BRONZE, bronze_rows('{"user_id":10000000.0}')))
        .first()
        .user_id_text
        == "10000000.0"
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    mistyped = [
        event(user_id=value)
        for value in ("7", "", 7.0, 2**31, 10**30, True, [7], {"user_id": 7})
    ]
    assert_parsed_column(
        spark, "user_id", dict.fromkeys(mistyped) | {event(user_id=-(2**31)): -(2**31)}
    )
    assert_parsed_column(spark, "amount", dict.fromkeys(mistyped, 10.0))


def test_amounts_must_be_unquoted_numbers(spark):
    cases = [
        (3, 3.0),
        (1e-3, 0.001),
        (nan, nan),
        (inf, inf),
        ("7.5", None),
        ("NaN", None),
        ("Infinity", None),
    ]
    assert_parsed_column(
        spark, "amount", {event(amount=raw): parsed for raw, parsed in cases}
    )


def test_string_fields_read_non_string_values_as_json(spark):
    cases = [
        (" P1 ", " P1 "),
        ("", ""),
        (17, "17"),
        (7.0, "7.0"),
        (True, "true"),
        (None, None),
    ]
    expected = {event(product_id=raw): parsed for raw, parsed in cases}
    assert_parsed_column(
        spark,
        "product_id",
        expected | {'{"PRODUCT_ID": "P1"}': None, '{"product_id":[1,2]}': "[1,2]"},
    )


def test_event_time_parsing(spark):
    ten_am = datetime(2025, 3, 3, 10)
    valid = {
        "2025-03-03T10:00:00Z": ten_am,
        "2025-03-03T10:00:00": ten_am,
        "2025-03-03T10:00Z": ten_am,
        "2025-03-03T15:30:00+05:30": ten_am,
        "2025-03-03T02:00:00-0800": ten_am,
        "2025-03-03T10:00:00.123456789+00:00": ten_am.replace(microsecond=123456),
        "2024-02-29T10:00:00Z": ten_am.replace(2024, 2, 29),
    }
    invalid = [
        "2025-02-29T10:00:00Z",
        "2025-03-03T25:00:00Z",
        "03/03/2025 10:00",
        "2025",
        "now",
        "",
        1741000000,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert_parsed_column(
        spark,
        "event_time",
        {event(event_time=raw): parsed for raw, parsed in expected.items()},
    )


def test_event_routing_and_rejection_reasons(spark):
    cases = {
        event(): ("silver", None),
        event(amount=0): ("silver", None),
        event(amount=nan): ("silver", None),
        event(minutes=None): ("silver", None),
        "not json": ("quarantine", "malformed_json"),
        "{}": ("quarantine", "null_event_id"),
        event(user_id="7", amount=-1): ("quarantine", "null_user_id"),
        event(amount=-0.01): ("quarantine", "negative_amount"),
        event(event_type="View"): ("quarantine", "unknown_event_type"),
        event(event_type="View", amount=None): ("quarantine", "null_amount"),
        event(amount=None): ("unrouted", "null_amount"),
        event(event_type=None): ("unrouted", "null_event_type"),
    }
    assert_parsed_column(
        spark, events.layer(), {payload: layer for payload, (layer, _) in cases.items()}
    )
    assert_parsed_column(
        spark,
        events.rejection_reason(),
        {payload: reason for payload, (_, reason) in cases.items()},
    )


def test_repair_events_applies_only_safe_fixes(spark):
    repairable = [
        event(event_type=" View "),
        event(user_id="007"),
        event(amount="12.50"),
        event(user_id="7", amount="3"),
    ]
    unrepairable = [event(event_type="\tview"), event(user_id="-7"), event(user_id=7.0)]
    unrepairable += [event(amount="1e3"), event(amount=-1)]
    expected = dict.fromkeys(repairable, True) | dict.fromkeys(unrepairable, False)
    is_valid = events.is_valid_event().eqNullSafe(True)
    assert_parsed_column(
        spark,
        is_valid,
        expected,
        lambda bronze_df: events.repair_events(events.parse_events(bronze_df)),
    )


def test_payment_rejection_reasons(spark):
    expected = {
        payment_payload(): None,
        "[]": "malformed_json",
        payment_payload(None): "null_payment_id",
        payment_payload(user_id="7"): "null_user_id",
        payment_payload(amount=0): "bad_amount",
        payment_payload(payment_method="UPI"): "unknown_method",
        payment_payload(payment_status=None): "unknown_status",
    }
    assert_parsed_column(
        spark, payments.rejection_reason(), expected, payments.parse_payments
    )


def test_extracts_user_id_without_schema(spark):
    payloads = [
        event(user_id=" 7"),
        event(user_id=7.0),
        payment_payload(user_id=2**40),
        '{"referrer": {"user_id": 1}}',
        "{",
    ]
    rows = (
        extract_user_id(create_df(spark, BRONZE, bronze_rows(*payloads)))
        .orderBy("msg_offset")
        .collect()
    )
    assert [row.user_id_text for row in rows] == [" 7", "7.0", str(2**40), None, None]


def test_order_numeric_field_parsing(spark):
    cases = [
        ("007", 7, 7.0),
        (" +7\t", 7, 7.0),
        ("-2147483648", -(2**31), -(2.0**31)),
        ("2147483648", None, 2.0**31),
        ("2.0", None, 2.0),
        ("1e1", None, 10.0),
        (".5", None, 0.5),
        ("NaN", None, nan),
        ("-Infinity", None, -inf),
        *[
            (text, None, None)
            for text in ("", "12,50", "$5", "3d", "0x10", "７", " 7", "1 0", None)
        ],
    ]
    raw_df = create_df(
        spark,
        RAW_ORDER,
        raw_rows(*[order(quantity=text, amount=text) for text, *_ in cases]),
    )
    assert_rows_equal(
        orders.parse_orders(raw_df).select("amount", "quantity_num", "amount_num"),
        cases,
    )


def test_order_validation_errors_are_listed_in_field_order(spark):
    expected = {
        order(): "",
        order(
            product_id="P999", amount="NaN", cust_id="x"
        ): "unknown_product,invalid_amount,invalid_cust_id",
        order(
            product_id="P001\n", quantity="0"
        ): "bad_product_format,nonpositive_quantity",
        order(
            "1.0", product_id="", region="us"
        ): "empty_product,unknown_region,invalid_order_id",
        "cut off {": "null_product,null_amount,null_quantity,null_region,null_order_id,null_cust_id",
    }
    master_df = create_df(spark, PRODUCT_MASTER, [("P001", None, None, None)] * 2)
    validated_df = orders.with_validation_errors(
        orders.parse_orders(create_df(spark, RAW_ORDER, raw_rows(*expected))), master_df
    )
    assert_rows_equal(validated_df.select("msg_value", "reasons"), expected.items())


def test_schema_drift_handles_duplicate_keys_and_unquoted_nan(spark):
    payloads = [
        '{"a": 1, "b": "x", "a": "1"}',
        '{"a": NaN, "b": {"x": 1, "x": 2}, "c": [], "d": null, "e\\"": true}',
        '{"a": 1e400, "A": null, "": {}}',
        '{"a": 1} trailing',
        '{"a": 1, "a": 2',
    ]
    drift_df = schema_drift(
        create_df(spark, BRONZE, bronze_rows(*payloads)).withColumn(
            "feed", lit("events")
        )
    )
    message_counts = {
        (row.member_name, row.json_type): row.messages for row in drift_df.collect()
    }
    fields_seen_once = [
        ("a", "string"),
        ("b", "string"),
        ("b", "object"),
        ("c", "array"),
        ("d", "null"),
        ('e"', "boolean"),
    ]
    assert message_counts == dict.fromkeys(
        [*fields_seen_once, ("A", "null"), ("", "object")], 1
    ) | {("a", "number"): 2}


def test_contract_report_counts_each_message_once_per_required_field(spark):
    payloads = [
        "{",
        "{}",
        '{"n": null, "x": "1"}',
        '{"n": 7.0, "x": NaN}',
        '{"n": 2147483648}',
        '{"n": "7", "n": 7}',
    ]
    report = contract_violations(
        create_df(spark, BRONZE, bronze_rows(*payloads)), build_schema(n=INT, x=DOUBLE)
    )
    assert_rows_equal(report, [("n", 1, 1, 1, 2, 1), ("x", 1, 3, 0, 1, 1)])
