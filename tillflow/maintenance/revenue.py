"""Scheduled batch job for daily revenue that tolerates compaction, backfill and erasure of the silver layer."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillflow.analytics.revenue import daily_revenue
from tillflow.layers import event_folder
from tillflow.operators.columns import look_up
from tillflow.schemas import DAILY_REVENUE, TEXT, build_schema
from tillflow.sources.folders import Folder, fingerprint_files


def refresh_daily_revenue(spark: SparkSession, silver: str, target: str) -> None:
    """Incrementally refresh a daily revenue table, recomputing only the dates whose silver files have changed.

    Each row stores a digest of its source files in the extra column ``silver_files``.
    """
    events = event_folder(spark, silver)
    table = Folder(spark, target, build_schema(DAILY_REVENUE, silver_files=TEXT))
    table.finish_interrupted()
    digests = {
        day: fingerprint_files(events.file_sizes([day]))
        for day in events.existing().partitions()
    }
    unchanged = table.read().filter(col("silver_files").isin(list(digests.values())))
    unchanged_digests = {row.silver_files for row in unchanged.collect()}
    recomputed = daily_revenue(
        events.read(
            day for day, digest in digests.items() if digest not in unchanged_digests
        )
    )
    date_key = coalesce(col("event_date").cast("string"), lit(""))
    digest_col = look_up(
        {name or "": digest for name, digest in digests.items()}, date_key
    )
    table.replace(
        unchanged.unionByName(recomputed.withColumn("silver_files", digest_col))
    )
