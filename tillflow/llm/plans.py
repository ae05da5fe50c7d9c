"""Ready-made runs of each operator over a folder that holds ``documents.parquet`` and ``embeddings.parquet``.

Where an operator's output is bulky, a plan reports digests of it. Vocabulary files are read from ``tokenizer_dir``,
which defaults to the environment variable ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillflow.llm import neighbours, sentence_pieces
from tillflow.llm.language_model import score_documents
from tillflow.llm.licences import scan_licences
from tillflow.llm.packing import pack, sequences
from tillflow.llm.quality import assess_quality
from tillflow.llm.repeats import remove_repeated_spans
from tillflow.llm.secret_scan import scan_secrets
from tillflow.llm.simhash import near_duplicate_groups
from tillflow.llm.token_counts import count_tokens, read_pieces
from tillflow.llm.token_pieces import tokenize_into_pieces

SEQUENCE_LENGTH = 2048


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_layout(read_documents(spark, data_dir), tokenizer_dir)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's full-text licence match and any licence notices it contains."""
    return scan_licences(read_documents(spark, data_dir)).withColumn(
        "notices", array_join("notices", ",")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's plaintext secrets, plus the spans of all secrets, encoded or not.

    Spans cover the whole match, so an assignment's span includes the variable name.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter(plaintext_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_spans = F.filter("spans", lambda span: size(span.encodings) == 0)
    return scan_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(format_spans(plaintext_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(plaintext_spans)).cast("long").alias("n_hidden"),
    )


def best_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the three best SentencePiece segmentations of each document, verified by round-trip decoding."""
    model_file = _vocabulary_file("piece_bpe_32k.model", tokenizer_dir)
    return sentence_pieces.encode(read_documents(spark, data_dir), model_file, n_best=3)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model.

    Documents are hashed by id into five folds: one is held out and another tunes the interpolation weights.
    """
    fold = crc32(col("doc_id").cast("string")) % 5
    scores_df = score_documents(
        read_documents(spark, data_dir), held_out=fold == 1, deleted=fold == 0, order=3
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality filter, its quality score, and the rules it fails."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("objections", ",").alias("objections")
    quality_df = assess_quality(read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality", failed_rules
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte spans repeated in the corpus, and report each document's removed size and a digest of the rest.

    A 50-word passage is often shorter than 400 bytes, so ``n_passage_bytes`` separately counts the bytes covered by
    repeated 50-word passages, whether or not they were removed.
    """
    passage_bytes = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return remove_repeated_spans(
        read_documents(spark, data_dir), length=400, words=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.alias("n_passage_bytes"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    pieces = read_pieces(_vocabulary_file("byte_bpe_50k.json", tokenizer_dir))
    return count_tokens(read_documents(spark, data_dir), pieces)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    return pack(
        _tokenize_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids"),
        SEQUENCE_LENGTH,
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, returning the token ids of each sequence."""
    return sequences(pack(_tokenize_documents(docs, tokenizer_dir), SEQUENCE_LENGTH))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return tokenize_into_pieces(
        docs, _vocabulary_file("word_bpe_49k.json", tokenizer_dir), SEQUENCE_LENGTH
    )


def _vocabulary_file(filename: str, tokenizer_dir: str | None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)
