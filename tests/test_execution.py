"""Tests for physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tillflow.plans.catalog import PLANS


@pytest.fixture
def explained(spark, small_tables, capsys):
    def explain(name: str) -> str:
        PLANS[name](spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", ["events_parse", "orders_parse", "messages_peek_user"])
def test_parsing_avoids_shuffles_and_python_udfs(explained, name):
    assert set(operators(explained(name))) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Generate",
        "Union",
    }


@pytest.mark.parametrize(
    "name", ["orders_defect_counts", "event_id_conflicts", "quarantine_review_sample"]
)
def test_filters_do_not_reparse_payload(explained, name):
    assert explained(name).count("from_json(StructField(body") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(explained):
    plan = explained("top_products_daily")
    assert "EqualTo(event_type,purchase)" in plan
    assert (
        "struct<event_type:string,product_id:string,amount:double,event_date:date>"
        in plan
    )
    assert "WindowGroupLimit" in operators(plan)


def test_offset_report_prunes_payload_column(explained):
    assert "msg_value" not in explained("topic_offset_gaps")


def test_latest_orders_avoids_global_sort(explained):
    plan_operators = operators(explained("orders_latest_50"))
    assert (
        "TakeOrderedAndProject" in plan_operators and "Exchange" not in plan_operators
    )
