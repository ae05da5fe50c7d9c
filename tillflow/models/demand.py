"""Seven-day demand forecast per product."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    floor,
    isnotnull,
    lit,
    pmod,
    posexplode,
    when,
)

from tillflow.feeds.events import PURCHASE, is_event_type
from tillflow.sources.scratch import materialize

_DAYS_PER_WEEK = 7


def forecast_demand(
    events: DataFrame, start_date: date, weekly_decay: float = 0.8
) -> DataFrame:
    """Return forecast and actual daily purchases for the week from ``start_date``, per previously sold product.

    Most products sell too rarely to estimate their own seasonality, so the forecast is top-down: expected total
    sales for each weekday are allocated by product sales share. Both estimates decay older weeks exponentially.
    """
    purchases = events.filter(is_event_type(PURCHASE) & isnotnull("product_id"))
    purchases = purchases.filter(
        col("event_date") < start_date + timedelta(_DAYS_PER_WEEK)
    )
    days_ahead = datediff("event_date", lit(start_date)).alias("day")
    sales = materialize(purchases.groupBy("product_id", days_ahead).count())

    day, count = col("day"), col("count")
    decayed_sales = F.sum(
        when(day < 0, count * F.pow(lit(weekly_decay), -floor(day / _DAYS_PER_WEEK)))
    )
    factors = _weekday_factors(sales.filter(day < 0), decayed_sales, weekly_decay)
    actuals = array(
        *[
            F.sum(when(day == offset, count).otherwise(0))
            for offset in range(_DAYS_PER_WEEK)
        ]
    )
    products = sales.groupBy("product_id").agg(
        decayed_sales.alias("level"), actuals.alias("actuals")
    )
    product_days = products.filter(isnotnull("level")).select(
        "*", posexplode("actuals").alias("ahead", "actual")
    )
    return product_days.select(
        "product_id",
        date_add(lit(start_date), "ahead").alias("forecast_date"),
        "actual",
        (col("level") * lit(factors)[col("ahead")]).alias("forecast"),
    )


def _weekday_factors(
    history: DataFrame, decayed_sales: Column, weekly_decay: float
) -> list[float]:
    """Return the expected purchases per unit of a product's decayed sales for each of the seven forecast days."""
    weekday_stats = (
        history.groupBy(pmod("day", lit(_DAYS_PER_WEEK)))
        .agg(decayed_sales, F.min("day"))
        .collect()
    )
    earliest_day = min((first_day for *_, first_day in weekday_stats), default=-1)
    total_sales = sum(sales for _, sales, _ in weekday_stats)
    factors = [0.0] * _DAYS_PER_WEEK
    for weekday, sales, _ in weekday_stats:
        weeks_observed = (weekday - earliest_day) // _DAYS_PER_WEEK
        if sales:
            factors[weekday] = (
                sales
                / total_sales
                / sum(weekly_decay**age for age in range(1, weeks_observed + 1))
            )
    return factors
