"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date

from pyspark.sql.functions import lit

from tests.building import (
    at,
    event,
    create_df,
    order,
    payment_payload,
    raw_rows,
    silver_row,
)
from tests.comparing import assert_rows_equal
from tillflow.analytics.orders import build_order_history
from tillflow.analytics.revenue import compute_duplicate_revenue
from tillflow.feeds.events import parse_events
from tillflow.feeds.orders import get_strict_orders
from tillflow.feeds.payments import parse_payments
from tillflow.monitoring.events import day_completeness
from tillflow.monitoring.orders import audit_product_master, reconcile_row_counts
from tillflow.monitoring.payments import status_reversals
from tillflow.monitoring.topics import resend_horizon, out_of_order_stats
from tillflow.schemas import BRONZE, PRODUCT_MASTER, RAW_ORDER, SILVER_EVENT

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
MINUTES_PER_DAY = 24 * 60


def sent(spark, *messages: tuple[float, str | None]):
    """Create a bronze DataFrame for one topic partition from ``(minutes, payload)`` pairs in offset order."""
    return create_df(
        spark,
        BRONZE,
        [
            (payload, "feed", 0, offset, at(minutes))
            for offset, (minutes, payload) in enumerate(messages)
        ],
    )


def create_product_master(spark, *products: tuple):
    return create_df(
        spark,
        PRODUCT_MASTER,
        [
            (product_id, None, category, listed_date)
            for product_id, category, listed_date in products
        ],
    )


def test_reconciliation_accounts_for_every_raw_order(spark):
    payloads_by_outcome = {
        "valid": [order("1"), order("2")],
        "unknown_product": [order("3", product_id="P999")],
        "repeat": [order("1"), order("01", amount="99"), order("3")],
        "invalid": [order("4", product_id="P999", amount="0"), "{"],
        "faulty_with_known_product": [order("5", quantity="x")],
        "incomplete": [order("6", region=None), order("7", cust_id=None)],
    }
    raw_df = create_df(
        spark,
        RAW_ORDER,
        raw_rows(
            *[
                payload
                for payloads in payloads_by_outcome.values()
                for payload in payloads
            ]
        ),
    )
    report = reconcile_row_counts(
        raw_df, create_product_master(spark, *[("P001", None, None)] * 2)
    )
    assert_rows_equal(
        report,
        [(outcome, len(payloads)) for outcome, payloads in payloads_by_outcome.items()],
    )


def test_product_master_audit_reports_each_issue(spark):
    raw_df = create_df(
        spark,
        RAW_ORDER,
        raw_rows(
            *[
                order(product_id=product_id)
                for product_id in ("P001", "P003", "P009", "P009", "x")
            ]
        ),
    )
    products = [
        ("P001", "toys", MONDAY),
        ("P002", "toys", None),
        ("P002", "tools", None),
        ("P003", None, TUESDAY),
    ]
    expected = [
        ("P002", "repeated,two_categories", 2, 0),
        ("P003", "listed_late", 1, 1),
        ("P009", "missing", 0, 2),
    ]
    assert_rows_equal(
        audit_product_master(raw_df, create_product_master(spark, *products)), expected
    )


def test_order_history_adds_version_only_on_change(spark):
    amounts = {0: "10", 1: "10", 2: "12", 3: "wrong", 4: "10"}
    rows = [
        (None, order(amount=amount), "feed", 0, n, at(n), "2025-03-04 00:00:00", "")
        for n, amount in amounts.items()
    ]
    history_df = build_order_history(
        get_strict_orders(
            create_df(spark, RAW_ORDER, rows * 2),
            create_product_master(spark, ("P001", "", None)),
        )
    )
    expected = [(10.0, at(0), at(2)), (12.0, at(2), at(4)), (10.0, at(4), None)]
    assert_rows_equal(history_df.select("amount", "valid_from", "valid_to"), expected)


def test_duplicates_and_retries_count_as_excess_revenue_on_their_own_date(spark):
    purchase = silver_row("purchase", 0)
    other_purchase = silver_row("purchase", 1, amount=2.5)
    retry = (purchase[0], *silver_row("purchase", MINUTES_PER_DAY, amount=11.0)[1:])
    report = compute_duplicate_revenue(
        create_df(
            spark,
            SILVER_EVENT,
            [purchase, purchase, other_purchase, retry, silver_row("view", 0)],
        )
    )
    assert_rows_equal(report, [(MONDAY, 3, 1, 22.5, 10.0), (TUESDAY, 1, 1, 11.0, 11.0)])


def test_day_completeness_counts_only_first_valid_deliveries(spark):
    on_time = [
        (0, event("a")),
        (1, event("b")),
        (2, event("c")),
        (3, event("bad", amount=-1)),
        (4, event("u", None)),
    ]
    messages_df = sent(
        spark,
        *on_time,
        (MINUTES_PER_DAY, event("a")),
        (2 * MINUTES_PER_DAY, event("late"))
    )
    assert_rows_equal(
        day_completeness(parse_events(messages_df)),
        [(MONDAY, 0, 3, 0.75), (MONDAY, 2, 1, 1.0)],
    )


def test_out_of_order_stats_use_max_preceding_timestamp(spark):
    messages_df = sent(
        spark, *[(minutes, "") for minutes in (0, 5, 3, 4, 5, 6)]
    ).withColumn("feed", lit("events"))
    assert_rows_equal(out_of_order_stats(messages_df), [("events", 0, 6, 2, 120.0)])


def test_resend_horizon_counts_keys_spanning_at_least_the_dedup_window(spark):
    messages_df = sent(
        spark,
        (0, "a"),
        (1, "a"),
        (10, "a"),
        (0, "b"),
        (1.9, "b"),
        (0, "once"),
        (0, None),
        (99, None),
    )
    assert_rows_equal(
        resend_horizon(messages_df, ["raw_event"], (1, 10, 11)),
        [(1, 2, 2), (10, 2, 1), (11, 2, 0)],
    )


def test_status_reversals_compare_first_and_latest_valid_messages(spark):
    statuses_by_payment = {
        "turned": ["SUCCESS", "FAILED", "void"],
        "turned back": ["FAILED", "SUCCESS", "FAILED"],
    }
    messages = [
        (n, payment_payload(payment_id, payment_status=status))
        for payment_id, statuses in statuses_by_payment.items()
        for n, status in enumerate(statuses)
    ]
    report = status_reversals(parse_payments(sent(spark, *messages)))
    assert_rows_equal(report, [("turned", 7, 10.0, "SUCCESS", "FAILED", at(0), at(1))])
