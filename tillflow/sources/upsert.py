"""Upserts into a partitioned directory, rewriting only the affected partitions."""

from collections.abc import Callable
from datetime import MAXYEAR, MINYEAR, date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, explode, lit, raise_error, when, year

from tillflow.functions.times import add_seconds, utc_date
from tillflow.operators.columns import cached
from tillflow.sources.folders import Folder


def upsert(
    table: Folder,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    write_id: str,
) -> None:
    """Merge ``changes_df`` into ``table``, once per ``write_id``.

    ``merge_fn`` must reduce its input to one row per key in the table's schema, and accept its own output as input.
    """
    if table.has_write(write_id):
        return
    with cached(merge_fn(changes_df)) as updates_df:
        partitions = [
            row[0] for row in updates_df.select(table.partition_by).distinct().collect()
        ]
        if partitions:
            table.rewrite(
                lambda existing_df: merge_fn(existing_df.unionByName(updates_df)),
                partitions,
                write_id,
            )


def collect_partition_dates(df: DataFrame, **column_offsets: list[int]) -> set[date]:
    """Collect the distinct UTC dates of the named timestamp columns, shifted by each of their offsets in seconds.

    Timestamps outside the years 1 to 9999 have no valid partition and raise an error.
    """

    def get_date(name: str, seconds: int) -> Column:
        original = utc_date(name)
        shifted = utc_date(add_seconds(name, seconds))
        error = raise_error(
            concat(
                lit(f"{name} is outside the years 1 to 9999: "), original.cast("string")
            )
        )
        return (
            when(_is_date_out_of_range(original), error)
            .when(_is_date_out_of_range(shifted), original)
            .otherwise(shifted)
        )

    dates = array(
        *[
            get_date(name, seconds)
            for name, offsets in column_offsets.items()
            for seconds in offsets
        ]
    )
    return {
        partition_date
        for (partition_date,) in df.select(explode(dates)).dropna().distinct().collect()
    }


def with_next_days(days: set[date]) -> set[date]:
    """Return ``days`` plus the day after each."""
    return days | {day + timedelta(days=1) for day in days if day < date.max}


def _is_date_out_of_range(date_col: Column) -> Column:
    return ~year(date_col).between(MINYEAR, MAXYEAR)
