"""Test the generic operators against brute-force implementations on skewed data."""

import random
from collections import Counter
from itertools import combinations
from math import inf, nan
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from tests.building import at, create_df
from tests.comparing import assert_rows_equal
from tillflow.analytics.payments import update_failure_streaks
from tillflow.functions.money import money_sum
from tillflow.operators.columns import null_safe_anti_join, empty_dataframe
from tillflow.operators.dedup import first_per_key
from tillflow.operators.graphs import connected_components, page_rank
from tillflow.operators.look_ahead import look_ahead
from tillflow.operators.pairs import repeated_pairs
from tillflow.operators.ranks import medians, value_ranks
from tillflow.operators.running import (
    running_max,
    total,
    with_preceding,
    with_preceding_balanced,
)
from tillflow.operators.throttle import throttle
from tillflow.sources.scratch import Scratch, materialize
from tillflow.streaming.payments import STREAK


@pytest.fixture(autouse=True)
def separate_tasks(spark):
    """Disable AQE coalescing, which would run these small inputs in one task and hide partition boundary bugs."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def fullest_range(monkeypatch):
    """Return a function giving the largest partition's share of rows in the last range-partitioned DataFrame."""
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    def get_max_partition_share() -> float:
        sizes = Counter(row[-1] for row in materialized_dfs[-1].collect())
        return max(sizes.values()) / sizes.total()

    monkeypatch.setattr("tillflow.operators.running.materialize", materialize_spy)
    return get_max_partition_share


@pytest.fixture
def dice():
    return random.Random(0)


def random_skewed_key(rng) -> int:
    return rng.choice([0, 0, rng.randrange(8)])


def test_money_sums_are_exact_and_round_half_up(spark):
    groups = {
        "tenths": [0.1] * 1000,
        "tie": [1.0, 0.005],
        "debt": [-0.125],
        "nulls": [None],
        "nan": [1.0, nan],
    }
    df = create_df(
        spark,
        "name string, amount double",
        [(name, x) for name, xs in groups.items() for x in xs],
    )
    expected = [
        ("tenths", 100.0),
        ("tie", 1.01),
        ("debt", -0.13),
        ("nulls", None),
        ("nan", nan),
    ]
    assert_rows_equal(df.groupBy("name").agg(money_sum("amount")), expected)


def test_dedup_and_anti_join_are_null_safe(spark):
    df = create_df(
        spark,
        "key int, place int, text string",
        [(None, 2, "b"), (None, 1, None), (0, 3, "c")],
    )
    assert_rows_equal(
        first_per_key(df, ["key"], ["place"]), [(None, 1, None), (0, 3, "c")]
    )
    assert_rows_equal(
        null_safe_anti_join(df, create_df(spark, "key int", [(None,)]), ["key"]),
        [(0, 3, "c")],
    )


@pytest.mark.parametrize("widths", [[], [7], [50, 5], "balanced"])
def test_running_aggregates_are_independent_of_bucketing(spark, dice, widths):
    rows = [
        (
            random_skewed_key(dice),
            dice.randrange(-100, 100),
            dice.choice([None, *range(9)]),
        )
        for _ in range(300)
    ]
    df = create_df(spark, "key int, place int, x int", rows)
    aggregates = {"sum": total("x"), "max": running_max("x")}
    if widths == "balanced":
        result = with_preceding_balanced(
            df, ["key"], ["place"], skip_ties=True, **aggregates
        )
    else:
        buckets = [floor(col("place") / width) for width in widths]
        result = with_preceding(
            df, ["key"], buckets, ["place"], skip_ties=True, **aggregates
        )

    def compute_expected(key, position):
        preceding = [
            x for k, p, x in rows if k == key and p < position and x is not None
        ]
        return sum(preceding), max(preceding, default=None)

    assert_rows_equal(
        result,
        [
            (key, position, x, *compute_expected(key, position))
            for key, position, x in rows
        ],
    )


def test_balanced_scan_distributes_hot_key_across_tasks(spark):
    df = spark.range(4000).select(lit(0).alias("key"), lit(0).alias("time"), "id")
    result = with_preceding_balanced(df, ["key"], ["time", "id"], earlier=total(lit(1)))
    rows = result.withColumn("task", spark_partition_id()).collect()
    assert all(row.earlier == row.id for row in rows)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


@pytest.mark.parametrize("skip_ties", [False, True])
def test_look_ahead_matches_interval_join(spark, dice, skip_ties):
    def random_timestamp():
        return at(dice.randrange(90), microseconds=dice.choice([-1, 0, 0, 1]))

    left_rows = [(random_skewed_key(dice), random_timestamp()) for _ in range(150)]
    right_rows = [
        (
            random_skewed_key(dice),
            random_timestamp(),
            dice.choice([None, None, "a", "b"]),
        )
        for _ in range(150)
    ]
    left_df = create_df(spark, "key int, t timestamp", left_rows)
    right_df = create_df(spark, "key int, t timestamp, v string", right_rows)
    result = look_ahead(left_df, right_df, ["key"], "t", 300, col("v"), skip_ties)

    def compute_expected(key, start):
        matches = [
            (t, v)
            for k, t, v in right_rows
            if k == key and 0 <= (t - start).total_seconds() <= 300
        ]
        matches = [(t, v) for t, v in matches if t > start or not skip_ties]
        return len(matches), *min(
            (match for match in matches if match[1]), default=(None, None)
        )

    assert_rows_equal(
        result.select("key", "t", "followers", "picked.*"),
        [(*row, *compute_expected(*row)) for row in set(left_rows)],
    )


@pytest.mark.parametrize("key", [7, None])
def test_look_ahead_distributes_tied_timestamps_across_partitions(
    spark, fullest_range, key
):
    left_df = create_df(
        spark,
        "key int, t timestamp, id int",
        [(key, at(0), row_id) for row_id in range(1000)],
    )
    timestamps = [at(0, microseconds=offset) for offset in range(-100, 900)]
    right_df = create_df(
        spark, "key int, t timestamp", [(key, timestamp) for timestamp in timestamps]
    )
    result = look_ahead(left_df, right_df, ["key"], "t", 300)
    assert_rows_equal(
        result.select("id", "followers"), [(row_id, 900) for row_id in range(1000)]
    )
    assert fullest_range() < 0.35


def test_failure_streaks_for_hot_key_are_detected_across_partitions(
    spark, dice, fullest_range
):
    lengths = [dice.choice([0, 1, 2, 5]) for _ in range(200)]
    lengths.insert(100, 1500)
    statuses = [
        status for length in lengths for status in ["FAILED"] * length + ["SUCCESS"]
    ] + ["FAILED"] * 4
    schema = (
        "payment_id string, user_id int, amount double, payment_status string, "
        "msg_timestamp timestamp, msg_partition int, msg_offset long"
    )
    payments_df = create_df(
        spark,
        schema,
        [(f"p{n}", 1, 1.0, status, at(0), 0, n) for n, status in enumerate(statuses)],
    )
    streaks_df = update_failure_streaks(
        empty_dataframe(spark, STREAK), payments_df
    ).select("first_payment_id", "failures", "recovered")
    recovered_streaks = [
        (f"p{sum(lengths[:n]) + n}", length, True)
        for n, length in enumerate(lengths)
        if length
    ]
    assert_rows_equal(
        streaks_df, [*recovered_streaks, (f"p{len(statuses) - 4}", 4, False)]
    )
    assert fullest_range() < 0.35


def test_throttle_matches_sequential_scan(spark, dice):
    rows = sorted(
        {(random_skewed_key(dice), dice.randrange(-300, 300)) for _ in range(300)}
    )
    expected, next_allowed_at = [], {}
    for key, timestamp in rows:
        if timestamp >= next_allowed_at.get(key, -inf):
            expected.append((key, timestamp))
            next_allowed_at[key] = timestamp + 60
    with Scratch(spark) as scratch:
        assert_rows_equal(
            throttle(create_df(spark, "key int, at long", rows), 60, scratch), expected
        )


def test_value_ranks_handle_extreme_and_non_finite_values(spark):
    numbers = [-inf, -1e300, -0.5, 0.0, 1e-300, 1.0, 1.0 + 1e-9, 1e300, inf, nan]
    ranks_df = value_ranks(
        create_df(spark, "x double", [(x,) for x in numbers * 2]), [], "x"
    )
    assert_rows_equal(ranks_df, [(x, 2, 2 * index) for index, x in enumerate(numbers)])


def test_medians_are_exact(spark, dice):
    rows = [
        (random_skewed_key(dice), dice.choice([5.0, dice.uniform(0, 10)]))
        for _ in range(200)
    ] + [(9, 1.0)]
    groups = {key: [x for k, x in rows if k == key] for key, _ in rows}
    result = medians(create_df(spark, "key int, x double", rows), ["key"], "x")
    assert_rows_equal(
        result, [(key, len(xs), median(xs)) for key, xs in groups.items()]
    )


def test_repeated_pairs_match_brute_force_counts(spark, dice):
    baskets = [dice.sample(range(25), dice.randrange(1, 7)) for _ in range(60)] + [
        range(40),
        range(10, 45),
    ]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    basket_items_df = create_df(
        spark,
        "id int, product int",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    result = repeated_pairs(basket_items_df, ["id"], "product", shard_size=4)
    item_counts = Counter(item for items in baskets for item in items)
    assert_rows_equal(
        result,
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count >= 2
        ],
    )


def test_connected_components_of_long_chain_and_star(spark, dice):
    chain = dice.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(200, leaf) for leaf in range(150, 180)],
        (150, 200),
    ]
    expected = [(node, 0) for node in chain] + [
        (node, 150) for node in [*range(150, 180), 200]
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a int, b int", edges)), expected
    )


@pytest.fixture(params=["10m", "-1"], ids=["broadcast joins", "shuffled joins"])
def either_join(spark, request):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_page_rank_matches_linear_system_solution(spark, either_join):
    num_nodes, num_dangling, tolerance = 24, 4, 1e-6
    weights = (
        np.random.default_rng(0).integers(0, 4, (num_nodes, num_nodes)).astype(float)
    )
    weights[:num_dangling], weights[:, 0] = 0, 0
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    solution = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T, np.ones(num_nodes)
    )

    nodes_df = create_df(
        spark,
        "node long, dead_end boolean",
        [(node, node < num_dangling) for node in range(num_nodes)],
    )
    edges_df = create_df(
        spark,
        "source long, target long, share double",
        [(*e, transition_matrix[e]) for e in zip(*transition_matrix.nonzero())],
    )
    scores = dict(page_rank(nodes_df, edges_df, tolerance=tolerance).collect())
    assert (
        sum(
            abs(scores[node] - solution[node] / solution.sum())
            for node in range(num_nodes)
        )
        <= tolerance
    )
