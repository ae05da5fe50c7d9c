"""Helpers for column expressions, schemas, joins and caching."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
)
from pyspark.sql.types import StructType


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_not_null(*names: str) -> Column:
    """Return a condition that is true when all the named columns are non-null."""
    return all_of(col(name).isNotNull() for name in names)


def look_up(mapping: Mapping, key: Column) -> Column:
    """Look up ``key`` in a small Python mapping, returning null if it is missing."""
    if not mapping:
        return lit(None)
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return rows.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def with_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions that are reused downstream.

    During predicate pushdown, Catalyst inlines a projected expression into every predicate,
    which would parse a payload once per checked field. Generator output is never inlined.
    """
    packed = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select(
        *[name for name in rows.columns if name not in columns], inline(array(packed))
    )


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with no match on ``keys`` in ``other``, using null-safe equality."""
    other = other.select(*[col(key).alias(f"_known_{key}") for key in keys])
    return rows.join(
        other,
        all_of(col(key).eqNullSafe(col(f"_known_{key}")) for key in keys),
        "left_anti",
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
