"""End-to-end pipelines in which each stage reads the output of the previous one."""

from functools import partial

from pyspark.sql import SparkSession

from tillflow.sources.tables import Table
from tillflow.streaming import gold
from tillflow.streaming.bronze import start_bronze
from tillflow.streaming.events import start_silver
from tillflow.streaming.orders import (
    start_invalid_orders,
    start_raw_orders,
    start_valid_orders,
)
from tillflow.streaming.runner import DEFAULT_INTERVAL, DRAIN, run_concurrently, wait

_GOLD_JOBS = {
    "daily_revenue": gold.start_daily_revenue,
    "product_metrics": gold.start_product_metrics,
    "user_metrics": gold.start_user_metrics,
}


def run_event_flow(
    spark: SparkSession, topic: str, lake: str, interval: str = DEFAULT_INTERVAL
) -> None:
    """Stream events from the topic through bronze and silver to the three gold tables, all under the ``lake`` path.

    With a trigger interval, the topic's backlog is ingested first, then the five streams run concurrently until one
    fails. In drain mode, each stage finishes before the next starts, so every stage sees its complete input.
    """
    bronze = f"{lake}/bronze"
    silver = f"{lake}/silver"
    quarantine = f"{lake}/quarantine"
    checkpoints = f"{lake}/checkpoints"
    bronze_job = partial(start_bronze, spark, topic, bronze, f"{checkpoints}/bronze")
    silver_job = partial(
        start_silver,
        spark,
        bronze,
        silver,
        quarantine,
        f"{checkpoints}/silver",
        interval=interval,
    )
    gold_jobs = [
        partial(
            job, spark, silver, f"{lake}/gold/{name}", f"{checkpoints}/{name}", interval
        )
        for name, job in _GOLD_JOBS.items()
    ]
    wait(bronze_job(DRAIN))
    stages = (
        [[silver_job], gold_jobs]
        if interval == DRAIN
        else [[partial(bronze_job, interval), silver_job, *gold_jobs]]
    )
    for stage in stages:
        run_concurrently(*stage)


def run_order_flow(
    spark: SparkSession,
    topic: str,
    master: str,
    checkpoints: str,
    job_id: str,
    raw: str = "orders_raw",
    valid: str = "orders_valid",
    invalid: str = "orders_invalid",
    file_format: str = "parquet",
) -> None:
    """Ingest new order messages into the raw table, then load them into the valid and invalid tables."""
    wait(start_raw_orders(spark, topic, raw, checkpoints, job_id, DRAIN, file_format))
    run_silver_orders(
        spark, master, checkpoints, job_id, raw, valid, invalid, file_format
    )


def run_silver_orders(
    spark: SparkSession,
    master: str,
    checkpoints: str,
    job_id: str,
    raw: str = "orders_raw",
    valid: str = "orders_valid",
    invalid: str = "orders_invalid",
    file_format: str = "parquet",
) -> None:
    """Incrementally load the valid and invalid tables from the raw table."""
    run_concurrently(
        partial(
            start_valid_orders,
            spark,
            raw,
            master,
            valid,
            checkpoints,
            job_id,
            DRAIN,
            file_format,
        ),
        partial(
            start_invalid_orders,
            spark,
            raw,
            master,
            invalid,
            checkpoints,
            DRAIN,
            file_format,
        ),
    )


def rebuild_silver_orders(
    spark: SparkSession,
    master: str,
    checkpoints: str,
    job_id: str,
    raw: str = "orders_raw",
    valid: str = "orders_valid",
    invalid: str = "orders_invalid",
    file_format: str = "parquet",
) -> None:
    """Drop the valid and invalid tables, reset their checkpoints and deduplication state, and reprocess all raw rows."""
    Table(spark, valid).reset(together_with=[Table(spark, invalid)])
    run_silver_orders(
        spark, master, checkpoints, job_id, raw, valid, invalid, file_format
    )
