"""List obsolete files. Jobs never delete files from earlier runs, so cleanup is left to the storage owner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tillflow.sources.folders import Folder
from tillflow.sources.tables import Table


def list_expired(
    spark: SparkSession, target: str, checkpoints: str | None = None
) -> DataFrame:
    """List the paths that are safe to delete for a folder or a named table.

    These hold superseded files and, for a table, earlier generations and their state under ``checkpoints``.
    """
    if "/" in target:
        paths = Folder(spark, target).existing().superseded()
    else:
        paths = Table(spark, target).superseded(checkpoints)
    return spark.range(0, 1, 1, 1).select(
        explode(lit(paths).cast("array<string>")).alias("path")
    )


def reset_table(spark: SparkSession, table: str, checkpoints: str) -> DataFrame:
    """Drop a table and reset its checkpoint so its job restarts from scratch. Returns the expired paths."""
    Table(spark, table).reset()
    return list_expired(spark, table, checkpoints)
