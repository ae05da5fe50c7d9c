"""Schema and data inspection for stored layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from tillflow.operators.columns import empty_dataframe
from tillflow.schemas import LONG, TEXT, build_schema
from tillflow.sources.folders import Folder

_REPORT_SCHEMA = build_schema(
    column_name=TEXT, data_type=TEXT, row_count=LONG, null_count=LONG
)


def describe_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Report the data type, row count and null count of each column in a Parquet folder."""
    if Folder(spark, folder).existing().is_bare():
        return empty_dataframe(spark, _REPORT_SCHEMA)
    df = show_layer(spark, folder)
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(f"`{name}`")).alias("null_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("report")).select(inline("report"))


def show_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Read a Parquet folder, inferring the schema from its files."""
    return spark.read.parquet(folder)
