"""A per-user gold table maintained by incremental upserts instead of full recomputation.

Each load appends one delta row per affected user, so its cost scales with the size of the increment. Deltas are
merged on read, and periodic compaction reduces the table to one row per user.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillflow.functions.money import cents, from_cents
from tillflow.layers import event_folder
from tillflow.schemas import DOUBLE, LONG, TIMESTAMP, build_schema
from tillflow.sources.folders import Folder

USER_TOTALS_SCHEMA = build_schema(
    user_id=LONG,
    total_events=LONG,
    spend_cents=DOUBLE,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    first_load=LONG,
    last_load=LONG,
)


def upsert_user_totals(events: DataFrame, target: str, load_no: int) -> None:
    """Add an increment of silver ``events`` to the per-user totals. Each ``load_no`` is applied only once."""
    deltas = events.select(
        "user_id",
        lit(1).alias("total_events"),
        cents(col("amount")).alias("spend_cents"),
        col("event_time").alias("first_seen"),
        col("event_time").alias("last_seen"),
        lit(load_no).alias("first_load"),
        lit(load_no).alias("last_load"),
    )
    Folder(events.sparkSession, target, USER_TOTALS_SCHEMA).append(
        _merge_totals(deltas), f"load-{load_no}"
    )


def load_user_totals(
    spark: SparkSession, silver: str, target: str, first: date, last: date, load_no: int
) -> None:
    """Upsert silver events dated ``first`` to ``last`` into the per-user totals, scanning only those partitions."""
    increment = (
        event_folder(spark, silver)
        .existing()
        .read()
        .filter(col("event_date").between(first, last))
    )
    upsert_user_totals(increment, target, load_no)


def compact_user_totals(spark: SparkSession, target: str) -> None:
    """Compact the deltas from all loads into one row per user. Must not run concurrently with a load."""
    table = Folder(spark, target, USER_TOTALS_SCHEMA)
    table.finish_interrupted()
    table.replace(_merge_totals(table.existing().read()))


def read_user_totals(spark: SparkSession, target: str, since_load: int) -> DataFrame:
    """Read the per-user totals, with ``change_kind`` showing how each row changed from load ``since_load`` onward."""
    kind = when(col("first_load") >= since_load, "inserted").when(
        col("last_load") >= since_load, "updated"
    )
    totals = _merge_totals(Folder(spark, target, USER_TOTALS_SCHEMA).read())
    return totals.select(
        "user_id",
        "total_events",
        from_cents(col("spend_cents")).alias("total_spend"),
        "first_seen",
        "last_seen",
        kind.otherwise("unchanged").alias("change_kind"),
    )


def _merge_totals(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in ("total_events", "spend_cents")],
        *[F.min(name).alias(name) for name in ("first_seen", "first_load")],
        *[F.max(name).alias(name) for name in ("last_seen", "last_load")],
    )
