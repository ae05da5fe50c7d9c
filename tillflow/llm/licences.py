"""Detect licences by matching digests of their normalized text.

Normalization loosely follows the SPDX matching guidelines: it lowercases the text, strips punctuation, whitespace,
comment markers, list markers and copyright lines, and standardizes spelling variants. The SHA-256 digest of the
result is joined against the digests of known licences. Each paragraph and line is looked up as well as the full
text, to detect headers and notices. Matching is exact: any change in wording produces a different digest.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_union,
    broadcast,
    col,
    collect_set,
    concat,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    unhex,
    when,
)

from tillflow.llm.documents import select_texts, sanitized_text
from tillflow.llm.licence_texts import known_licence_texts
from tillflow.sources.scratch import materialize

_MAX_BROADCAST_DIGESTS = 200_000

_LINE_PREFIX = r"\n[^\p{L}\p{N}\n©]*+"
# Require more than the word "copyright", since line wrapping can put "copyright notice" at the start of a line.
_COPYRIGHT = r"(?:copyright[ :]*(?:\(c\)|©|\d{4}|[<\[{])|©|c\) *\d{4})[^\n]*"
_LIST_MARKER = r"(?:\d{1,2}|[a-h])[.)](?=\s)"
_PUNCTUATION = r"[^\p{L} \n\p{N}]+"
# Maps spelling variants and equivalent words to their canonical form.
_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}


def scan_licences(
    docs: DataFrame, known_licences: DataFrame | None = None
) -> DataFrame:
    """Return ``(doc_id, digest, licence, notices)`` for every input row, without filtering or deduplicating ids.

    ``digest`` is the digest of the full normalized text, and ``licence`` is the licence matching it, or null.
    ``notices`` is the sorted list of licences matching the full text or any of its paragraphs or lines. Null or blank
    text matches nothing. ``known_licences`` has ``licence`` and ``text`` columns and replaces
    :func:`standard_licences`. If several licences share a normalized text, the name that sorts first is used.
    """
    lookup_df = _build_digest_lookup(
        standard_licences(docs.sparkSession)
        if known_licences is None
        else known_licences
    )
    lines = col("lines")
    segments = array_union(split(lines, "\n\n+"), split(lines, "\n"))
    normalized_df = select_texts(docs).select(
        "doc_id", _canonical_lines(col("text")).alias("lines")
    )
    digests = transform(array_prepend(segments, lines), _digest).alias("digests")
    indexed_df = materialize(
        normalized_df.select(
            monotonically_increasing_id().alias("number"), "doc_id", digests
        )
    )
    exploded_df = indexed_df.select(
        "number", "doc_id", posexplode("digests").alias("place", "digest")
    )

    is_full_text = col("place") == 0
    matches_df = exploded_df.join(lookup_df, "digest", "left").filter(
        is_full_text | col("licence").isNotNull()
    )
    result_df = matches_df.groupBy("number", "doc_id").agg(
        lower(F.hex(F.min(when(is_full_text, col("digest"))))).alias("digest"),
        F.min(when(is_full_text, col("licence"))).alias("licence"),
        sort_array(collect_set("licence")).alias("notices"),
    )
    return result_df.drop("number")


def standard_licences(spark: SparkSession) -> DataFrame:
    """Return ``(licence, text)`` for common short licences, headers of long licences, and one-line notices."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*known_licence_texts()))), ["licence", "text"])
    )


def read_licences(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(licence, text)`` from a directory with one file per licence, such as the SPDX licence list."""
    name = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    return spark.read.text(path, wholetext=True).select(
        name.alias("licence"), col("value").alias("text")
    )


def _build_digest_lookup(licences: DataFrame) -> DataFrame:
    normalized_df = licences.select(
        "licence", _canonical_lines(sanitized_text()).alias("lines")
    ).filter(col("lines").rlike("."))
    by_digest = normalized_df.groupBy(_digest(col("lines")).alias("digest"))
    lookup_df = materialize(by_digest.agg(F.min("licence").alias("licence")))
    return (
        broadcast(lookup_df)
        if lookup_df.count() <= _MAX_BROADCAST_DIGESTS
        else lookup_df
    )


def _canonical_lines(text: Column) -> Column:
    """Normalize text to letters, digits and line breaks only, so "non-commercial" matches "noncommercial"."""
    text = regexp_replace(
        concat(lit("\n"), lower(text)),
        f"{_LINE_PREFIX}(?:{_COPYRIGHT}|{_LIST_MARKER})",
        "\n",
    )
    for variant, canonical in _SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return replace(regexp_replace(text, _PUNCTUATION, ""), lit(" "))


def _digest(lines: Column) -> Column:
    return unhex(sha2(replace(lines, lit("\n")), 256))
