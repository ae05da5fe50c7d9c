"""Test that salted joins spread hot keys across partitions without dropping rows."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import shuffled_joins
from tillflow.llm.skew import salted_join
from tillflow.sources.scratch import materialize


def test_salted_join_spreads_hot_key_even_when_rows_are_identical(spark):
    keys = [i if i % 3 else 0 for i in range(6000)]
    skewed_df = materialize(
        spark.range(6000).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    )
    lookup_df = spark.range(6000).selectExpr("id AS key", "-id AS finding")
    with shuffled_joins(spark, 30):
        joined_rows = (
            salted_join(skewed_df, lookup_df, "key")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row[:2] for row in joined_rows) == sorted((key, -key) for key in keys)
    assert max(Counter(row.task for row in joined_rows).values()) < 3 * 6000 / 30
