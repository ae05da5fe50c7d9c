"""Maintain a table of daily user sketches to estimate distinct users over any date range without scanning events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillflow.analytics.sketches import daily_user_sketches, estimate_users_between
from tillflow.layers import event_folder
from tillflow.schemas import USER_SKETCHES
from tillflow.sources.folders import Folder


def store_user_sketches(
    spark: SparkSession, silver: str, target: str, since: date | None = None
) -> None:
    """Write a user sketch for every silver date, or recompute only the dates on or after ``since``."""
    needs_refresh = col("event_date") >= since if since else lit(True)
    recomputed = daily_user_sketches(
        event_folder(spark, silver).existing().read().filter(needs_refresh)
    )
    Folder(spark, target, USER_SKETCHES).rewrite(
        lambda df: df.filter(~needs_refresh).unionByName(recomputed)
    )


def estimate_users(
    spark: SparkSession, sketches: str, first: date, last: date
) -> DataFrame:
    """Estimate the number of distinct active users from ``first`` to ``last`` using the stored sketches."""
    return estimate_users_between(
        Folder(spark, sketches, USER_SKETCHES).existing().read(), first, last
    )
