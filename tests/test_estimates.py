"""Tests that approximate results stay within tolerance of the exact values."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest

from tests.comparing import collect_rows, sql_rows
from tillflow.analytics.sketches import daily_user_sketches, estimate_users_between
from tillflow.plans import analytics, gold, inputs, monitoring
from tillflow.plans.analytics_sql import CONSECUTIVE_PRODUCT_VIEWS, USER_METRICS_EXACT
from tillflow.plans.monitoring_sql import SORTED_DELAYS_PER_DAY


@pytest.fixture(params=["awkward_tables", "large_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_session_counts(spark, tables):
    estimated = collect_rows(gold.gold_user_metrics(spark, tables))
    exact = sql_rows(USER_METRICS_EXACT, tables)
    for (user, events, sessions, spend), (
        *exact_fields,
        exact_sessions,
        exact_spend,
    ) in zip(estimated, exact, strict=True):
        assert [user, events, spend] == [*exact_fields, exact_spend]
        assert sessions == pytest.approx(exact_sessions, rel=0.2, abs=2) and bool(
            sessions
        ) == bool(exact_sessions)


def test_active_users(spark, tables):
    visits = sql_rows(
        "SELECT event_date, user_id FROM event_history WHERE event_date IS NOT NULL",
        tables,
    )
    report = collect_rows(analytics.active_users_approx(spark, tables))
    assert {day: events for day, events, *_ in report} == Counter(
        day for day, _ in visits
    )

    def expected_user_count(end_date: date, window_days: int):
        return pytest.approx(
            len(
                {
                    user
                    for day, user in visits
                    if 0 <= (end_date - day).days < window_days
                }
            ),
            rel=0.05,
            abs=2,
        )

    for day, _, daily, weekly in report:
        assert (daily, weekly) == (
            expected_user_count(day, 1),
            expected_user_count(day, 7),
        )
    february_df = estimate_users_between(
        daily_user_sketches(inputs.history(spark, tables)),
        date(2025, 2, 1),
        date(2025, 2, 28),
    )
    assert february_df.first().users == expected_user_count(date(2025, 2, 28), 28)


def test_heavy_hitters(spark, tables):
    rows = sql_rows(
        "SELECT CAST(user_id AS VARCHAR), product_id FROM event_history", tables
    )
    exact = Counter(
        key
        for row in rows
        for key in zip(("user_id", "product_id"), row)
        if key[1] is not None
    )
    estimated = {
        (name, value): count
        for name, value, count in collect_rows(
            analytics.heavy_hitter_keys(spark, tables)
        )
    }
    assert {key for key, count in exact.items() if count >= len(rows) / 100} <= set(
        estimated
    )
    for key, count in estimated.items():
        assert (
            exact[key] >= len(rows) / 200
            and abs(count - exact[key]) <= len(rows) / 1000
        )


def test_delay_quantiles(spark, tables):
    report = collect_rows(monitoring.event_delay_quantiles(spark, tables))
    exact = sql_rows(SORTED_DELAYS_PER_DAY, tables)
    for (day, n, min_delay, *quantiles, max_delay), (expected_day, delays) in zip(
        report, exact, strict=True
    ):
        assert (day, n, min_delay, max_delay) == (
            expected_day,
            len(delays),
            delays[0],
            delays[-1],
        )
        for level, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((level - 0.002) * n), 1)
            max_rank = min(math.ceil((level + 0.002) * n) + 1, n)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_navigation_rank_matches_exact_pagerank(spark, tables):
    views = sql_rows(CONSECUTIVE_PRODUCT_VIEWS, tables)
    index = {product: n for n, product in enumerate({product for product, _ in views})}
    transitions = np.zeros((len(index), len(index)))
    for product, previous in views:
        if previous not in (None, product):
            transitions[index[previous], index[product]] += 1
    transition_probs = transitions / np.maximum(
        transitions.sum(axis=1, keepdims=True), 1
    )
    solution = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition_probs.T, np.ones(len(index))
    )

    report = collect_rows(analytics.product_navigation_rank(spark, tables))
    assert sorted(product for product, *_ in report) == sorted(index)
    for product, transitions_in, transitions_out, score in report:
        node = index[product]
        assert (transitions_in, transitions_out) == (
            transitions[:, node].sum(),
            transitions[node].sum(),
        )
        assert score == pytest.approx(solution[node] / solution.sum(), rel=1e-8)
