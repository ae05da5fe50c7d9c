"""Test analytics edge cases that are rare in the sample tables, using hand-computed expected results."""

from datetime import timezone

from pyspark.sql.functions import isnotnull

from tests.building import at, create_df, silver_row
from tests.comparing import assert_rows_equal
from tillflow.analytics.payments import (
    update_failure_streaks,
    retry_outcomes,
    find_unmatched_payments,
)
from tillflow.analytics.products import ordered_funnel
from tillflow.monitoring.traffic import hourly_traffic
from tillflow.schemas import SILVER_EVENT, SILVER_PAYMENT
from tillflow.streaming.payments import STREAK

MINUTES_PER_WEEK = 7 * 24 * 60


def attempts(spark, *specs: tuple[float, str, str]):
    """Build silver payments with IDs p0, p1, ... for one user and amount from ``(minutes, method, status)`` tuples."""
    rows = [
        (0, n, at(minutes), f"p{n}", 7, 10.0, *rest, at(minutes).date())
        for n, (minutes, *rest) in enumerate(specs)
    ]
    return create_df(spark, SILVER_PAYMENT, rows)


def test_funnel_matches_in_order_cart_event_among_out_of_order_ones(spark):
    out_of_order_steps = [
        ("add_to_cart", 0),
        ("view", 1),
        ("purchase", 4),
        ("add_to_cart", 5),
    ]
    journeys = {
        1: out_of_order_steps,
        2: [*out_of_order_steps, ("add_to_cart", 2), ("add_to_cart", 3)],
    }
    rows = [
        silver_row(*step, user=user)
        for user, steps in journeys.items()
        for step in steps
    ]
    assert_rows_equal(
        ordered_funnel(create_df(spark, SILVER_EVENT, rows)), [("P1", 2, 2, 1, 0.5)]
    )


def test_tracks_failure_streaks_within_and_across_minutes(spark):
    outcomes_by_minute = {0: "FSFFSSF", 1: "FF", 90: "FSF"}
    status_by_code = {"F": "FAILED", "S": "SUCCESS"}
    specs = [
        (minutes, "upi", status_by_code[code])
        for minutes, codes in outcomes_by_minute.items()
        for code in codes
    ]
    open_streaks_df = create_df(
        spark, STREAK, [(7, "earlier", at(-9), at(-8), 2, 2000.0, False)]
    )
    expected = [
        (7, "earlier", at(-9), at(0), 3, 3000.0, True),
        (7, "p2", at(0), at(0), 2, 2000.0, True),
        (7, "p6", at(0), at(90), 4, 4000.0, True),
        (7, "p11", at(90), at(90), 1, 1000.0, False),
    ]
    assert_rows_equal(
        update_failure_streaks(open_streaks_df, attempts(spark, *specs)), expected
    )


def test_retry_is_next_strictly_later_attempt_within_15_minutes(spark):
    specs = [
        (0, "upi", "FAILED"),
        (0, "upi", "FAILED"),
        (15, "wallet", "SUCCESS"),
        (20, "wallet", "FAILED"),
    ]
    report_df = retry_outcomes(attempts(spark, *specs, (35.01, "upi", "SUCCESS")))
    assert_rows_equal(report_df, [("upi", "wallet", 2, 2), ("wallet", None, 1, 0)])


def test_purchase_matches_payments_in_next_15_minutes(spark):
    payments_df = attempts(
        spark,
        *[(minutes, "upi", "SUCCESS") for minutes in (-0.01, 0, 15, 15.01)],
        (60, "upi", "FAILED"),
    )
    events_df = create_df(
        spark, SILVER_EVENT, [silver_row("purchase", 0), silver_row("view", 15)]
    )
    assert_rows_equal(
        find_unmatched_payments(events_df, payments_df).select("payment_id"),
        [("p0",), ("p3",)],
    )


def test_empty_hour_and_traffic_surge_trigger_alerts(spark):
    weekly_counts = {0: (12, 12, 0), 60: (1, 0, 10), 120: (10, 30, 59), 180: (0, 0, 9)}
    rows = [
        silver_row("view", week * MINUTES_PER_WEEK + minutes)
        for minutes, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    alerts_df = hourly_traffic(create_df(spark, SILVER_EVENT, rows)).filter(
        isnotnull("alert")
    )
    assert_rows_equal(
        alerts_df,
        [
            (at(2 * MINUTES_PER_WEEK), 0, 12.0, "drop"),
            (at(2 * MINUTES_PER_WEEK + 60), 10, 0.5, "surge"),
        ],
    )


def test_stalled_feed_triggers_drop_alerts_and_clock_reset_is_ignored(spark):
    baseline_rows = [
        silver_row("view", minutes)
        for minutes in range(0, 2 * MINUTES_PER_WEEK + 180, 5)
    ]
    events_df = create_df(
        spark,
        SILVER_EVENT,
        [*baseline_rows, *[silver_row("view", -300 * MINUTES_PER_WEEK)] * 50],
    )
    assert hourly_traffic(events_df).filter(isnotnull("alert")).isEmpty()
    alerts_df = hourly_traffic(
        events_df, at(2 * MINUTES_PER_WEEK, hours=9.5).replace(tzinfo=timezone.utc)
    ).filter(isnotnull("alert"))
    assert_rows_equal(
        alerts_df,
        [
            (at(2 * MINUTES_PER_WEEK, hours=hours), 0, 12.0, "drop")
            for hours in range(3, 9)
        ],
    )
