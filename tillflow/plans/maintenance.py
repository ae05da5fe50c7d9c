"""Maintenance plans for stored layers. Each plan works on its own copy and never modifies the inputs."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tillflow.analytics.products import product_metrics
from tillflow.analytics.users import exact_user_metrics
from tillflow.feeds.events import silver_events
from tillflow.feeds.messages import to_bronze
from tillflow.layers import event_folder
from tillflow.maintenance.erasure import erase_users
from tillflow.maintenance.raw_orders import repair_reloads
from tillflow.maintenance.silver import insert_new_events, repair_quarantine
from tillflow.maintenance.users import read_user_totals, upsert_user_totals
from tillflow.monitoring.layers import describe_layer
from tillflow.operators.columns import conform_to_schema
from tillflow.plans import inputs
from tillflow.plans.inputs import Tables
from tillflow.schemas import (
    BRONZE,
    INT,
    LONG,
    PARSED_EVENT,
    PRODUCT_METRICS,
    RAW_ORDER,
    SILVER_EVENT,
    TEXT,
    build_schema,
)
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import Scratch
from tillflow.sources.tables import Table
from tillflow.streaming.events import start_strict_events
from tillflow.streaming.runner import DRAIN, wait

INCREMENT_START = date(2025, 2, 24)
INACTIVE_SINCE = date(2025, 2, 10)


def layer_readback(spark: SparkSession, tables: Tables) -> DataFrame:
    """Write one dataset per layer, read it back and report its columns, data types, row counts and null counts."""
    scratch = Scratch(spark)
    history_df = inputs.history(spark, tables)
    events_df, payments_df = (
        to_bronze(inputs.read(spark, tables, topic))
        for topic in ("event_topic", "payment_topic")
    )
    Folder(spark, scratch.path("bronze"), BRONZE).append(events_df)
    Folder(spark, scratch.path("payment_bronze"), BRONZE).append(payments_df)
    event_folder(spark, scratch.path("silver")).append(history_df)
    Folder(spark, scratch.path("gold"), PRODUCT_METRICS).replace(
        product_metrics(history_df)
    )
    report_dfs = [
        describe_layer(spark, scratch.path(layer)).select(
            lit(layer).alias("layer"), "*"
        )
        for layer in ("bronze", "payment_bronze", "silver", "gold")
    ]
    return reduce(DataFrame.unionByName, report_dfs)


def silver_merge_new_events(spark: SparkSession, tables: Tables) -> DataFrame:
    """Merge the topic's new silver events into the event history and return all rows, labeled by ``origin``."""
    silver = Folder(
        spark,
        Scratch(spark).path("silver"),
        build_schema(build_schema(origin=TEXT), SILVER_EVENT),
        "event_date",
    )
    silver.append(inputs.history(spark, tables).withColumn("origin", lit("existing")))
    insert_new_events(
        silver,
        silver_events(inputs.parsed_events(spark, tables)).withColumn(
            "origin", lit("inserted")
        ),
    )
    return silver.read().select(*SILVER_EVENT.names, "origin")


def quarantine_repair(spark: SparkSession, tables: Tables) -> DataFrame:
    """Run the strict split on the event topic and return the quarantined events recovered for silver."""
    scratch = Scratch(spark)
    topic = inputs.location(tables, "event_topic")
    wait(
        start_strict_events(
            spark, topic, scratch.path("events"), scratch.path("checkpoint"), DRAIN
        )
    )
    repaired_df = repair_quarantine(spark, scratch.path("events"))
    return conform_to_schema(
        repaired_df, build_schema(PARSED_EVENT, msg_partition=INT, msg_offset=LONG)
    )


def gold_user_upsert(
    spark: SparkSession, tables: Tables, increment_start: date = INCREMENT_START
) -> DataFrame:
    """Build per-user totals from events before ``increment_start``, then upsert the rest as an incremental load."""
    target_path = Scratch(spark).path("user_totals")
    history_df = inputs.history(spark, tables)
    in_initial_load = col("event_date") < increment_start
    upsert_user_totals(history_df.filter(in_initial_load), target_path, load_no=1)
    upsert_user_totals(
        history_df.filter(~in_initial_load | isnull("event_date")),
        target_path,
        load_no=2,
    )
    return read_user_totals(spark, target_path, since_load=2)


def orders_raw_schema_merge(spark: SparkSession, tables: Tables) -> DataFrame:
    """Evolve the legacy raw table's schema: cast ``job_id`` to string, then append newer rows with ``load_time``."""
    table = Table(spark, Scratch(spark).table("orders_raw"))
    table.append(inputs.read(spark, tables, "orders_raw_legacy"))
    table.change_type("job_id", "string")
    table.append(inputs.read(spark, tables, "orders_raw"))
    return table.read().select(*RAW_ORDER.names)


def orders_raw_reload_repair(spark: SparkSession, tables: Tables) -> DataFrame:
    """Deduplicate the raw table, keeping each message's earliest load and recording its load count."""
    table_name = Scratch(spark).table("orders_raw")
    repair_reloads(spark, inputs.location(tables, "orders_raw"), table_name)
    return Table(spark, table_name).read()


def user_erasure(
    spark: SparkSession, tables: Tables, inactive_since: date = INACTIVE_SINCE
) -> DataFrame:
    """Erase users last seen before ``inactive_since`` from five layers and report deletions per layer and date."""
    scratch = Scratch(spark)
    history_df = inputs.history(spark, tables)
    layer_paths = {
        name: scratch.path(name)
        for name in ("bronze", "payment_bronze", "orders_raw", "silver", "gold_users")
    }
    Folder(spark, layer_paths["bronze"]).append(
        to_bronze(inputs.read(spark, tables, "event_topic"))
    )
    Folder(spark, layer_paths["payment_bronze"]).append(
        to_bronze(inputs.read(spark, tables, "payment_topic"))
    )
    Folder(spark, layer_paths["orders_raw"]).append(
        inputs.read(spark, tables, "orders_raw")
    )
    event_folder(spark, layer_paths["silver"]).append(history_df)
    Folder(spark, layer_paths["gold_users"]).append(exact_user_metrics(history_df))
    last_seen_df = history_df.groupBy("user_id").agg(F.max("event_date").alias("day"))
    last_seen_df.filter(col("day") < inactive_since).write.parquet(
        scratch.path("users")
    )
    return erase_users(spark, scratch.path("users"), **layer_paths)
