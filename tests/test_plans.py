"""Compare every plan that can be expressed in SQL against its reference query on DuckDB."""

from importlib import import_module

import pytest
from pyspark.sql.functions import isnull

from tests.comparing import assert_matches_sql, assert_rows_equal
from tillflow.plans import events, events_sql, models, orders, orders_sql
from tillflow.plans.catalog import PLANS

SQL_BY_PLAN = {
    name: sql
    for name, plan in PLANS.items()
    if plan.__module__ != models.__name__
    and (sql := getattr(import_module(f"{plan.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(params=["awkward_tables", "small_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", SQL_BY_PLAN)
def test_plan_matches_sql(spark, tables, name):
    assert_matches_sql(PLANS[name](spark, tables), SQL_BY_PLAN[name], tables)


@pytest.mark.parametrize(
    "name", [name for name in PLANS if name != "stream_progress_report"]
)
def test_plan_handles_empty_tables(spark, empty_tables, name):
    result = PLANS[name](spark, empty_tables)
    if name in SQL_BY_PLAN:
        assert_matches_sql(result, SQL_BY_PLAN[name], empty_tables)
    else:
        assert result.collect() == []


def test_raw_orders_match_sql_and_share_one_load_time(spark, tables):
    raw_df = orders.orders_raw_ingest(spark, tables)
    assert_matches_sql(
        raw_df.drop("load_time"), orders_sql.RAW_ORDERS_UNSTAMPED, tables
    )
    assert raw_df.select("load_time").dropna().distinct().count() == 1


def test_valid_orders_match_sql_excluding_load_time(spark, tables):
    valid_df = orders.orders_silver_valid(spark, tables)
    assert_matches_sql(
        valid_df.drop("silver_load_time"), orders_sql.VALID_ORDERS_UNSTAMPED, tables
    )
    assert valid_df.filter(isnull("silver_load_time")).isEmpty()


def test_published_orders_round_trip(spark, tables):
    published_df = orders.orders_publish(spark, tables).drop("msg_value")
    assert_matches_sql(published_df, orders_sql.PUBLISHED_ORDER_FIELDS, tables)


def test_republished_events_round_trip(spark, tables):
    published_df = events.events_republish(spark, tables).drop("msg_value")
    assert_matches_sql(published_df, events_sql.REPUBLISHED_EVENT_FIELDS, tables)


def test_progress_is_reported_while_running_and_after_stop(
    spark, odd_rows, awkward_tables
):
    report = orders.stream_progress_report(spark, awkward_tables).select(
        "moment", "is_active", "input_rows"
    )
    input_count = len(odd_rows["orders_raw"])
    assert_rows_equal(
        report, [("caught_up", True, input_count), ("stopped", False, input_count)]
    )
