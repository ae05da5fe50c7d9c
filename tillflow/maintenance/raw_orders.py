"""Maintenance jobs for the raw order table.

Both jobs rewrite the table's rows to new files. The order pipeline then refuses to process them as new rows, so
rebuild the silver order tables afterwards.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, size, struct

from tillflow.feeds.messages import MESSAGE_ID
from tillflow.schemas import RAW_ORDER
from tillflow.sources.folders import Folder
from tillflow.sources.tables import Table, open_dataset


def change_column_type(
    spark: SparkSession, table: str, column: str, data_type: str
) -> None:
    """Change the type of a column of a stored table, such as a job id from ``bigint`` to ``string``."""
    Table(spark, table).change_type(column, data_type)


def repair_reloads(spark: SparkSession, raw: str, table: str) -> None:
    """Deduplicate ``raw`` into ``table``, keeping each message's earliest load. The two may be the same table."""
    target = Table(spark, table)
    Folder(spark, target.location).finish_interrupted()
    target.replace(first_loads(open_dataset(spark, raw, RAW_ORDER).read()))


def first_loads(raw: DataFrame) -> DataFrame:
    """Return each message's earliest row by ``load_time``, with its row count and number of distinct loads."""
    columns = [name for name in raw.columns if name not in ("copies", "loads")]
    value_cols = [name for name in columns if name not in (*MESSAGE_ID, "load_time")]
    messages = raw.groupBy(*MESSAGE_ID).agg(
        F.min(struct("load_time", *value_cols)).alias("first"),
        count("*").alias("copies"),
        # collect_set avoids a second shuffle of the payloads and holds at most one entry per loader run.
        size(collect_set("load_time")).cast("long").alias("loads"),
    )
    return messages.select(
        *[name if name in MESSAGE_ID else f"first.{name}" for name in columns],
        "copies",
        "loads",
    )
