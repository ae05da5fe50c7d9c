"""Test the order jobs across successive runs. Payloads are synthetic, and some are deliberately malformed."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import create_df, order, raw_rows, send_messages, write_rows
from tests.comparing import assert_rows_equal
from tests.crashing import crash_after_move
from tillflow.layers import product_check_routes, strict_order_routes
from tillflow.maintenance.expiry import reset_table
from tillflow.maintenance.raw_orders import repair_reloads
from tillflow.maintenance.release import release_orders
from tillflow.monitoring.orders import list_valid_orders
from tillflow.monitoring.streams import progress_report
from tillflow.schemas import PRODUCT_MASTER, RAW_ORDER
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import Scratch
from tillflow.sources.tables import Table
from tillflow.streaming import flows, orders
from tillflow.streaming.routing import read_routes
from tillflow.streaming.runner import NO_DELAY_INTERVAL, wait


@pytest.fixture
def tables(spark):
    with Scratch(spark) as scratch:
        yield {name: scratch.table(name) for name in ("raw", "valid", "invalid")}


@pytest.fixture
def list_products(spark, path):
    def overwrite_master(*product_ids):
        master_df = create_df(
            spark,
            PRODUCT_MASTER,
            [(product_id, None, None, None) for product_id in product_ids],
        )
        Folder(spark, path("master")).replace(master_df)

    overwrite_master("P001", "P002", "P002")
    return overwrite_master


@pytest.fixture
def run_flow(spark, path, tables, list_products):
    def run(job_id, *payloads):
        send_messages(path("topic"), *payloads)
        flows.run_order_flow(
            spark, path("topic"), path("master"), path("checkpoints"), job_id, **tables
        )

    return run


def read_table_columns(spark, table: str, *columns: str):
    return Table(spark, table).read().select(*columns)


def test_each_run_resumes_from_checkpoint(spark, tables, run_flow):
    run_flow(
        "one",
        order("1"),
        order("2", product_id="P999"),
        order("x"),
        order("3", amount="0"),
        "{",
    )
    run_flow(
        "two",
        order("01"),
        order("2"),
        order("y"),
        order("3", product_id="P002"),
        order("4", product_id=""),
    )
    run_flow("idle")
    assert_rows_equal(
        read_table_columns(spark, tables["raw"], "job_id"), [("one",), ("two",)] * 5
    )
    expected_valid = [
        (1, "one", "one"),
        (None, "one", "one"),
        (3, "two", "two"),
        (3, "two", "two"),
    ]
    assert_rows_equal(
        read_table_columns(
            spark, tables["valid"], "order_id", "raw_job_id", "silver_job_id"
        ),
        expected_valid,
    )
    assert_rows_equal(
        read_table_columns(spark, tables["invalid"], "order_id", "job_id"),
        [(None, "one"), ("4", "two")],
    )


@pytest.mark.parametrize("writes_before_crash", [1, 2])
def test_next_run_recovers_from_crash(spark, tables, run_flow, writes_before_crash):
    with crash_after_move("_writes/done", writes_before_crash):
        run_flow("one", order("1"), "{")
    run_flow("two", order("1"), order("2"))
    assert [Table(spark, name).read().count() for name in tables.values()] == [4, 2, 1]


def test_rebuild_resets_rows_checkpoints_and_dedup_state(
    spark, path, tables, run_flow, list_products
):
    run_flow("one", order("1"), order("2", product_id="P003"), "{")
    list_products("P003")
    flows.rebuild_silver_orders(
        spark, path("master"), path("checkpoints"), "again", **tables
    )
    assert_rows_equal(
        read_table_columns(
            spark, tables["valid"], "order_id", "raw_job_id", "silver_job_id"
        ),
        [(2, "one", "again")],
    )
    assert [Table(spark, name).read().count() for name in tables.values()] == [3, 1, 1]


def test_flow_uses_configured_file_format_and_lists_valid_orders(
    spark, path, tables, list_products
):
    for job_id, order_ids in (("one", "9x2"), ("two", "12")):
        send_messages(path("topic"), *map(order, order_ids))
        flows.run_order_flow(
            spark,
            path("topic"),
            path("master"),
            path("state"),
            job_id,
            **tables,
            file_format="orc"
        )
    assert all(
        file.endswith(".orc")
        for name in tables.values()
        for file in spark.table(name).inputFiles()
    )
    rows = (
        list_valid_orders(spark, tables["valid"]).select("row_no", "order_id").collect()
    )
    assert rows == [(1, None), (2, 2), (3, 9), (4, 1)]


def test_raw_table_reset_reports_expired_paths_and_forces_full_reload(
    spark, path, tables, run_flow
):
    assert reset_table(spark, tables["raw"], path("checkpoints")).isEmpty()
    run_flow("one", order("1"))
    old_table = Table(spark, tables["raw"])
    expired_df = reset_table(spark, tables["raw"], path("checkpoints"))
    assert_rows_equal(
        expired_df,
        [(old_table.location,), (old_table.checkpoint(path("checkpoints")),)],
    )
    wait(
        orders.start_raw_orders(
            spark, path("topic"), tables["raw"], path("checkpoints"), "two"
        )
    )
    assert_rows_equal(read_table_columns(spark, tables["raw"], "job_id"), [("two",)])
    assert_rows_equal(
        read_table_columns(spark, tables["valid"], "raw_job_id"), [("one",)]
    )


def test_raw_table_repair_requires_silver_rebuild(spark, path, tables, run_flow):
    run_flow("one", order("1"), "{")
    repair_reloads(spark, tables["raw"], tables["raw"])
    with pytest.raises(StreamingQueryException, match="input was rewritten"):
        run_flow("two", order("2"))
    flows.rebuild_silver_orders(
        spark, path("master"), path("checkpoints"), "again", **tables
    )
    run_flow("three", order("3"))
    assert [Table(spark, name).read().count() for name in tables.values()] == [4, 3, 1]


def test_both_batch_writes_use_same_product_master_snapshot(spark, path, list_products):
    def run_product_check(*payloads):
        write_rows(path("raw"), RAW_ORDER, raw_rows(*payloads))
        wait(
            orders.start_product_check(
                spark, path("raw"), path("master"), path("checked"), path("checkpoint")
            )
        )

    with crash_after_move("/matched/_writes/done"):
        run_product_check(order("1"), order("2", product_id="P003"))
    list_products("P003")
    run_product_check(order("3"), order("4", product_id="P003"))
    outcomes_df = read_routes(product_check_routes(spark, path("checked"))).select(
        "order_id", "outcome"
    )
    assert_rows_equal(
        outcomes_df,
        [("1", "matched"), ("2", "unmatched"), ("3", "unmatched"), ("4", "matched")],
    )


@pytest.mark.parametrize(
    "point", ["_released/_writes/done", "valid/_writes/done", "quarantine/part"]
)
def test_quarantine_release_recovers_from_crash_and_later_duplicates_are_detected(
    spark, path, list_products, point
):
    def run_strict_orders(rows):
        write_rows(path("raw"), RAW_ORDER, rows)
        wait(
            orders.start_strict_orders(
                spark, path("raw"), path("master"), path("orders"), path("checkpoint")
            )
        )

    def run_release():
        return release_orders(
            spark, path("orders/valid"), path("orders/quarantine"), path("master")
        )

    quarantined = [
        order("1", product_id="P003"),
        order("3", product_id="P003", region=""),
        order("4", product_id="P004"),
    ]
    run_strict_orders(
        [
            *raw_rows(*quarantined, order("1")),
            *raw_rows(order("2", product_id="P003")) * 2,
        ]
    )
    list_products("P001", "P003")
    with crash_after_move(point):
        run_release()
    for _ in range(2):
        assert_rows_equal(
            run_release().select("order_id", "outcome"),
            [(1, "superseded"), (2, "released"), (2, "superseded")],
        )
    run_strict_orders(raw_rows(order("2")))
    outcomes_df = read_routes(strict_order_routes(spark, path("orders"))).select(
        "order_id", "outcome"
    )
    assert_rows_equal(
        outcomes_df,
        [
            (1, "valid"),
            (2, "valid"),
            (2, "duplicate"),
            (3, "quarantine"),
            (4, "quarantine"),
        ],
    )


def test_progress_report_for_running_and_stopped_query(
    spark, path, tables, list_products
):
    write_rows(path("raw"), RAW_ORDER, raw_rows(order("1"), order("1"), order("2")))
    locations = path("raw"), path("master"), tables["valid"], path("checkpoints")
    query = orders.start_valid_orders(spark, *locations, "one", NO_DELAY_INTERVAL)
    try:
        query.processAllAvailable()
        progress = progress_report(spark, query).first()
    finally:
        query.stop()
    assert (
        progress.is_active,
        progress.error,
        progress.input_rows,
        progress.state_rows,
    ) == (True, None, 3, 2)
    assert progress.batch_ms >= progress.writing_ms > 0
    assert not progress_report(spark, query).first().is_active
