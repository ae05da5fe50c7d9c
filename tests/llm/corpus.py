"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "ÉCOLE École école İstanbul ΟΔΟΣ straße",
    "no\xa0break\x85here\x1c or\x00there \x01 and\x01here",
    "漢字かな交じり文 🙂🙂 e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x",
    "It's </s> <s> <|endoftext|> and a<|startoftext|>b, 1234.50!",
    "line\nline\r\nline\n\n \nline",
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: list[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame with one row per text, numbered from 0 unless ``ids`` is given."""
    texts = list(texts)
    columns = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences from a few common stop words and many rare pseudo-words."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "ci",
        "dé",
        "el",
        "for",
        "gü",
        "hin",
        "is",
        "ko",
        "lu",
        "mañ",
        "or",
        "pa",
        "ret",
        "su",
    ]

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "a", "in", "to"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4))) + rng.choice(
            [""] * 12 + [",", ".", ".\n"]
        )

    return " ".join(generate_word() for _ in range(num_words))


def load_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or to a tuple of values if several columns are given."""
    records = df.select("doc_id", *columns).toArrow().to_pylist()
    by_id = {
        row["doc_id"]: (
            row[columns[0]] if len(columns) == 1 else tuple(map(row.get, columns))
        )
        for row in records
    }
    assert len(by_id) == len(records)
    return by_id


@contextmanager
def shuffled_joins(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Force shuffle joins with ``tasks`` partitions and AQE disabled, so small tables are joined like large ones."""
    overrides = {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": str(tasks),
    }
    original_conf = {name: spark.conf.get(f"spark.sql.{name}") for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(f"spark.sql.{name}", value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(f"spark.sql.{name}", value)


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
