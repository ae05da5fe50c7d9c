"""Test the sales star schema across incremental loads, using synthetic orders and events."""

from datetime import date

import pytest

from tests.building import at, create_df, silver_row
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.crashing import crash_after_move
from tillflow.layers import STRICT_ORDER
from tillflow.maintenance.star import (
    load_sales,
    check_referential_integrity,
    read_sales,
    star_tables,
)
from tillflow.plans.gold import gold_sales_star
from tillflow.plans.gold_sql import SALES_WITH_ATTRIBUTES
from tillflow.schemas import PRODUCT_MASTER, SILVER_EVENT

MINUTES_PER_DAY = 24 * 60


@pytest.mark.parametrize("tables", ["awkward_tables", "small_tables"])
def test_sales_match_sql_and_surrogate_keys_map_to_natural_keys(spark, request, tables):
    sales_df = gold_sales_star(spark, request.getfixturevalue(tables))
    surrogate_to_natural = {
        "product_sk": "product_id",
        "customer_sk": "customer_id",
        "date_sk": "sale_date",
    }
    assert_matches_sql(
        sales_df.drop(*surrogate_to_natural),
        SALES_WITH_ATTRIBUTES,
        request.getfixturevalue(tables),
    )
    for columns in surrogate_to_natural.items():
        surrogate_keys, natural_keys = zip(
            *collect_rows(sales_df.select(*columns).distinct())
        )
        assert (
            len(set(surrogate_keys) - {None})
            == len(set(natural_keys))
            == len(surrogate_keys)
        )


def test_incremental_load_preserves_keys_deduplicates_facts_and_recovers_from_crash(
    spark, path
):
    def run_load(events, orders):
        master_df = create_df(spark, PRODUCT_MASTER, [("P005", None, "toys", None)])
        load_sales(
            create_df(spark, SILVER_EVENT, events),
            create_df(spark, STRICT_ORDER, orders),
            master_df,
            path("star"),
        )
        return read_sales(spark, path("star"))

    def build_order_row(minutes: int, region: str) -> tuple:
        return 0, minutes, at(minutes), "", minutes, 7, region, "P005", 1, 5.0

    first_purchase = silver_row("purchase", 0, product="p5")
    second_purchase = silver_row("purchase", 3 * MINUTES_PER_DAY, user=2, product="P1")
    initial_rows = collect_rows(
        run_load([first_purchase, first_purchase], [build_order_row(9, "UK")])
    )
    with crash_after_move("customer.*replacement/_superseded/"):
        run_load([first_purchase, second_purchase], [build_order_row(8, "US")])
    sales_df = run_load([first_purchase, second_purchase], [build_order_row(8, "US")])
    assert len(initial_rows) == 2 and set(initial_rows) < set(collect_rows(sales_df))
    expected = [(1, "toys", 1, "UK", date(2025, 3, 3))] * 3 + [
        (2, None, 2, None, date(2025, 3, 3))
    ]
    assert_rows_equal(
        sales_df.select(
            "product_sk", "category", "customer_sk", "customer_region", "week_start"
        ),
        expected,
    )

    tables = star_tables(spark, path("star"))
    assert_rows_equal(
        tables["date"].read().select("date_sk"),
        [(0,), *[(20250300 + day,) for day in range(3, 7)]],
    )
    tables["date"].append(tables["date"].read())
    with pytest.raises(ValueError, match="2 times"):
        check_referential_integrity(tables["sales"].read(), tables)
