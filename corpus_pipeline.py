"""Convert raw documents into packed training sequences in five stages, each reading a materialized table.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <folder of tables> <output folder>

Each stage takes the SparkSession, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns. Null text is treated as empty, ids may be null or duplicated, and empty input
produces empty output.
"""

import argparse
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length

from tillflow.llm.plans import packing_layout, read_documents, training_sequences
from tillflow.llm.quality import filter_by_quality
from tillflow.llm.repeats import deduplicate_substrings
from tillflow.llm.secret_scan import mask_secrets
from tillflow.llm.simhash import drop_near_duplicates
from tillflow.llm.stored_runs import StoredRun
from tillflow.session import get_cluster_session
from tillflow.sources.scratch import Scratch, releasing_shuffles, transient_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those without text."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicate passages of at least 400 bytes or 50 words. Emptied documents are kept."""
    return deduplicate_substrings(docs, length=400, words=50)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, including encoded ones. No documents are dropped."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each piece to a sequence of at most 2,048 tokens."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("secret_scans", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    A stage's temporary tables and the previous stage's output are deleted as soon as its own output is written.
    """
    docs = read_documents(spark, sf_dir)
    scratch_dirs = [Scratch(spark) for _ in STAGES]
    with releasing_shuffles(spark):
        for stage_index, (_, stage) in enumerate(STAGES):
            with transient_scratch():
                docs = scratch_dirs[stage_index].keep(stage(spark, docs, sf_dir))
            if stage_index:
                scratch_dirs[stage_index - 1].remove()
    return docs


def write_training_data(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Write the cleaned ``documents`` and their packed token id ``sequences`` under ``output``.

    Intermediate outputs are kept alongside them, and ``report`` records document and byte counts after each stage.
    Rerunning with the same directories resumes a failed run after its last completed stage.
    """
    stored_run = StoredRun(spark, output, sf_dir)
    docs = read_documents(spark, sf_dir)
    cleaning_stages = STAGES[:-1]
    stage_metrics = [_size(docs, 0, "input")]
    for step, (name, stage) in enumerate(cleaning_stages, 1):
        table_name = "documents" if step == len(cleaning_stages) else f"after_{name}"
        docs = stored_run.table(table_name, partial(stage, spark, docs, sf_dir))
        stage_metrics.append(_size(docs, step, name))
    stored_run.table("sequences", partial(training_sequences, docs))
    stored_run.table("report", lambda: reduce(DataFrame.union, stage_metrics))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder for the results, or that of a run to be continued"
    )
    args = parser.parse_args()
    write_training_data(
        get_cluster_session("corpus pipeline"), args.tables, args.output
    )


def _size(docs: DataFrame, number: int, stage_name: str) -> DataFrame:
    text_bytes = coalesce(F.sum(octet_length("text")), lit(0))
    totals_df = docs.agg(count("*").alias("documents"), text_bytes.alias("text_bytes"))
    return totals_df.select(
        lit(number).alias("step"), lit(stage_name).alias("stage"), "*"
    )


if __name__ == "__main__":
    main()
