"""Test that streaming job output is unaffected by micro-batch boundaries and mid-run crashes."""

import random
from collections.abc import Callable
from typing import NamedTuple

import pytest

from tests.building import write_rows
from tests.comparing import assert_matches_sql
from tests.crashing import crash_after_move
from tillflow import layers, schemas
from tillflow.plans import (
    events_sql,
    gold_sql,
    monitoring_sql,
    orders_sql,
    payments_sql,
)
from tillflow.plans.catalog import PLANS
from tillflow.plans.inputs import TABLES, location
from tillflow.sources.folders import BATCH_BYTES_SETTING, Folder
from tillflow.streaming import bronze, events, gold, orders, payments, shoppers
from tillflow.streaming.routing import read_routes
from tillflow.streaming.runner import DRAIN, wait

NUM_RUNS = 3


class JobCase(NamedTuple):
    start: Callable
    inputs: list[str]
    read: Callable
    sql: str


def folder_reader(schema):
    return lambda spark, target: Folder(spark, target, schema).read()


def routes_reader(build_routes):
    return lambda spark, target: read_routes(build_routes(spark, target))


HISTORY = ["event_history"]
ORDERS = ["orders_raw", "product_master"]
JOBS = [
    JobCase(
        bronze.start_bronze,
        ["event_topic"],
        folder_reader(schemas.BRONZE),
        events_sql.EVENTS_BRONZE_INGEST,
    ),
    JobCase(
        bronze.start_resend_filter,
        ["order_topic"],
        folder_reader(bronze.STORED_MESSAGE),
        orders_sql.ORDERS_DEDUP_WITHIN_HOUR,
    ),
    JobCase(
        events.start_strict_events,
        ["event_topic"],
        routes_reader(layers.strict_event_routes),
        events_sql.EVENTS_STRICT_SPLIT,
    ),
    JobCase(
        gold.start_daily_revenue,
        HISTORY,
        folder_reader(schemas.DAILY_REVENUE),
        gold_sql.GOLD_DAILY_REVENUE,
    ),
    JobCase(
        gold.start_product_metrics,
        HISTORY,
        folder_reader(schemas.PRODUCT_METRICS),
        gold_sql.GOLD_PRODUCT_METRICS,
    ),
    JobCase(
        gold.start_revenue_windows,
        HISTORY,
        folder_reader(schemas.REVENUE_WINDOWS),
        gold_sql.REVENUE_SLIDING_WINDOWS,
    ),
    JobCase(
        gold.start_reject_alerts,
        ["event_topic"],
        folder_reader(schemas.REJECT_ALERTS),
        monitoring_sql.REJECT_RATE_ALERTS,
    ),
    JobCase(
        gold.start_user_metrics,
        HISTORY,
        folder_reader(schemas.USER_METRICS),
        gold_sql.USER_TOTALS,
    ),
    JobCase(
        shoppers.start_sessions,
        HISTORY,
        shoppers.read_sessions,
        gold_sql.USER_ACTIVITY_SESSIONS,
    ),
    JobCase(
        shoppers.start_abandoned_carts,
        HISTORY,
        shoppers.read_abandoned_carts,
        gold_sql.ABANDONED_CARTS,
    ),
    JobCase(
        payments.start_silver_payments,
        ["payment_topic"],
        routes_reader(layers.payment_routes),
        payments_sql.PAYMENTS_SILVER_SPLIT,
    ),
    JobCase(
        payments.start_purchase_match,
        ["event_history", "payment_topic"],
        payments.read_verdicts,
        payments_sql.PURCHASE_PAYMENT_MATCH,
    ),
    JobCase(
        payments.start_failure_streaks,
        ["payment_topic"],
        payments.read_failure_streaks,
        payments_sql.PAYMENT_FAILURE_STREAKS,
    ),
    JobCase(
        orders.start_strict_orders,
        ORDERS,
        routes_reader(layers.strict_order_routes),
        orders_sql.ORDERS_STRICT_SPLIT,
    ),
    JobCase(
        orders.start_current_orders,
        ORDERS,
        folder_reader(orders.CURRENT_ORDER),
        orders_sql.ORDERS_CURRENT_UPSERT,
    ),
]


def get_rows_for_run(table: str, rows: list[tuple], run_index: int) -> list[tuple]:
    """Return one run's input: messages in send order, raw rows in load order, and silver events in random order."""
    if table == "event_history":
        rows = random.Random(0).sample(rows, len(rows))
    else:
        rows = sorted(rows, key=lambda row: (row[6:7], row[5], row[3], row[4]))
    return rows[
        len(rows) * run_index // NUM_RUNS : len(rows) * (run_index + 1) // NUM_RUNS
    ]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.start.__name__)
def test_batching_and_crashes_do_not_affect_output(
    spark, path, odd_rows, awkward_tables, job
):
    streaming_tables = [table for table in job.inputs if table != "product_master"]
    sources = [
        path(table) if table in streaming_tables else location(awkward_tables, table)
        for table in job.inputs
    ]

    def run_job():
        wait(
            job.start(
                spark, *sources, path("target"), path("checkpoint"), interval=DRAIN
            )
        )

    for run_index in range(NUM_RUNS):
        for table in streaming_tables:
            write_rows(
                path(table),
                TABLES[table],
                get_rows_for_run(table, odd_rows[table], run_index),
            )
        if run_index == 1:
            with crash_after_move(".parquet|replacement/_superseded/"):
                run_job()
        else:
            run_job()
    assert_matches_sql(
        job.read(spark, path("target")),
        job.sql,
        awkward_tables,
        ignore_other_columns=True,
    )


@pytest.fixture
def disordered_backlog(spark, path, odd_rows):
    """Write each streaming table with its newest rows in the oldest file, and cap batches below one file's size."""
    for table in {table for job in JOBS for table in job.inputs} - {"product_master"}:
        for run_index in reversed(range(NUM_RUNS)):
            write_rows(
                location(path("tables"), table),
                TABLES[table],
                get_rows_for_run(table, odd_rows[table], run_index),
            )
    write_rows(
        location(path("tables"), "product_master"),
        TABLES["product_master"],
        odd_rows["product_master"],
    )
    spark.conf.set(BATCH_BYTES_SETTING, "1")
    yield path("tables")
    spark.conf.unset(BATCH_BYTES_SETTING)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.start.__name__)
def test_batch_size_limit_does_not_affect_output(
    spark, path, disordered_backlog, awkward_tables, job
):
    sources = [location(disordered_backlog, table) for table in job.inputs]
    wait(job.start(spark, *sources, path("target"), path("checkpoint"), interval=DRAIN))
    assert_matches_sql(
        job.read(spark, path("target")),
        job.sql,
        awkward_tables,
        ignore_other_columns=True,
    )


FLOWS = {
    "events_silver_and_quarantine": events_sql.EVENTS_SILVER_AND_QUARANTINE,
    "events_topic_to_gold": events_sql.EVENTS_TOPIC_TO_GOLD,
    "events_tail_from_latest": events_sql.EVENTS_TAIL_FROM_LATEST,
    "orders_raw_ingest": orders_sql.RAW_ORDERS_UNSTAMPED,
    "orders_silver_valid": orders_sql.VALID_ORDERS_UNSTAMPED,
    "orders_silver_invalid": orders_sql.ORDERS_SILVER_INVALID,
}


@pytest.mark.parametrize("name", FLOWS)
def test_batch_size_limit_does_not_affect_watermarking_or_deduplication(
    spark, disordered_backlog, awkward_tables, name
):
    assert_matches_sql(
        PLANS[name](spark, disordered_backlog),
        FLOWS[name],
        awkward_tables,
        ignore_other_columns=True,
    )


def test_late_data_jobs_report_no_late_rows_for_backlog(
    spark, path, disordered_backlog
):
    topic = location(disordered_backlog, "event_topic")
    audited_silver_paths = map(path, ("silver", "quarantine", "audit", "one"))
    wait(
        events.start_audited_silver(
            spark, topic, *audited_silver_paths, interval=DRAIN
        ),
        events.start_late_capture(
            spark, topic, path("late"), path("two"), interval=DRAIN
        ),
    )
    assert spark.read.parquet(path("audit")).filter("late_rows > 0").isEmpty()
    assert Folder(spark, path("late")).is_bare()
