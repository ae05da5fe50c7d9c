"""Shared helpers for preparing document DataFrames for operators and restoring their original columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

DOC_KEY = ["doc", "content"]

_MIN_SPLIT_BYTES = 4 << 20


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``."""
    return repartition_if_small(docs).select(doc_id(), sanitized_text())


def select_texts_with_row(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text, row)``, nesting the input columns in the ``row`` struct to avoid name collisions."""
    typed = docs.withColumns(
        {
            name: lit(None).cast("string")
            for name, dtype in docs.dtypes
            if dtype == "void"
        }
    )
    return repartition_if_small(typed).select(
        doc_id(), sanitized_text(), struct("*").alias("row")
    )


def with_doc_key(texts: DataFrame) -> DataFrame:
    """Add the :data:`DOC_KEY` join key: two non-null integer columns that identify a row by its id and text."""
    return texts.withColumns(
        {
            "doc": coalesce("doc_id", lit(0)),
            "content": xxhash64("text", isnull("doc_id")),
        }
    )


def join_on_doc_key(texts: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``texts`` with ``results``, which must have at most one row per document key.

    The results grow with the corpus, so they are never broadcast. Within a partition they are small relative to
    the texts, so they form the build side of a shuffle hash join, which avoids sorting the texts.
    """
    return with_doc_key(texts).join(results.hint("shuffle_hash"), DOC_KEY, how)


def apply_text_edits(df: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the ``row`` struct, updating ``text`` and ``n_chars`` (if present) where ``new_text`` is not null."""
    edit = col("edit")
    row = col("row").withField("text", coalesce(edit, col("row.text")))
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length(edit).cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, col("row.n_chars")))
    return (
        df.select("row", new_text.alias("edit"))
        .select(row.alias("row"))
        .select("row.*")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once so that lambdas do not recompute or copy it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition inputs too small to give every core a split, since text processing is expensive per byte."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(parallelism)
        if estimated_bytes < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
