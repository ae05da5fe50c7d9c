"""Salted joins for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillflow.llm.documents import get_shuffle_partitions

_SALTS_PER_TASK = 4


def salted_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join the file-backed ``df`` to ``lookup_df``, which must have one row per ``key``.

    Hot keys, those with more than a quarter of a task's rows, are salted and their lookup row is replicated for each
    salt. There are fewer than four hot keys per task, which bounds the size of the broadcast.
    """
    rows_per_salt = df.count() // (_SALTS_PER_TASK * get_shuffle_partitions(df)) + 1
    salt_counts = df.groupBy(key).agg(ceil(count("*") / rows_per_salt).alias("salts"))
    hot_keys = broadcast(salt_counts.filter(col("salts") > 1))
    num_salts = coalesce("salts", lit(1))
    # The row index within the file distinguishes duplicate rows and is deterministic across task retries.
    hashed = df.withColumn("salt", xxhash64(*df.columns, "_metadata.row_index"))
    salted = hashed.join(hot_keys, key, "left").withColumn(
        "salt", pmod("salt", num_salts)
    )
    exploded = lookup_df.join(hot_keys, key, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.drop("salts").join(exploded.drop("salts"), [key, "salt"]).drop("salt")
