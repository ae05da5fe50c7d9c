"""Test quality counts against SQL, the label model against votes of known accuracy, and predictions against labels."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tillflow.llm import plans
from tillflow.llm.label_model import fit_label_model
from tillflow.llm.plans_sql import QUALITY_COUNTS
from tillflow.llm.quality import assess_quality, filter_by_quality, with_quality_metrics


def junk(seed: int) -> str:
    """Generate low-quality text using one of four corruption patterns, selected by ``seed``."""
    words = generate_text(seed, 120).split()
    corrupted_variants = [
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words],
        [f"{word} |" for word in words if len(word) > 3],
        [str(seed * 7919 + i**3) for i in range(120)],
    ]
    return " ".join(corrupted_variants[seed % 4])


def assert_counts_match_sql(report_df, docs_table: pa.Table) -> None:
    with duckdb.connect() as connection:
        connection.register("documents", docs_table)
        expected = pa.table(connection.sql(QUALITY_COUNTS))
    assert_rows_equal(report_df.select(*expected.column_names), collect_rows(expected))


def test_counts_match_hand_computed_values(spark):
    texts = [
        "a b c d e f g h X a b c d e f g h",
        "x " * 8,
        "x " * 9,
        "é# <b>\né# <b>\n\n\n é# <b>\né# <b>",
        None,
    ]
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    expected = [
        (17, 17, 0, 0, 16),
        (8, 8, 0, 0, 0),
        (9, 9, 0, 0, 9),
        (8, 20, 12, 2, 0),
        (0, 0, 0, 0, 0),
    ]
    assert collect_by_doc_id(assess_quality(documents(spark, texts)), *columns) == dict(
        enumerate(expected)
    )


def test_counts_match_sql_for_edge_case_and_long_texts(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 30_000) + generate_text(1, 9000),
            "a b " * 5000,
            *map(junk, range(4)),
        ],
    )
    assert_counts_match_sql(assess_quality(docs), docs.toArrow())


def test_metrics_cover_500k_words_without_truncation(spark):
    text = " ".join(map(str, [*range(500_000), *range(10)]))
    assert collect_by_doc_id(
        with_quality_metrics(documents(spark, [text])), "n_words", "n_repeat_words"
    ) == {0: (500_010, 20)}


def test_counts_match_sql_for_sample_corpus(spark, small_tables):
    docs_table = pq.read_table(f"{small_tables}/documents.parquet")
    assert_counts_match_sql(plans.quality_report(spark, small_tables), docs_table)


def test_label_model_recovers_accuracies_from_unlabelled_votes(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.99, 0.7, 0.85])
    accuracy_on_bad = np.array([0.9, 0.6, 0.5, 0.8, 0.7])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    model = fit_label_model(spark.createDataFrame(pa.table({"votes": list(votes)})), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good + model.accuracy_on_bad == pytest.approx(
        [*accuracy_on_good, *accuracy_on_bad], abs=0.03
    )


def test_predictions_match_held_out_labels(spark, large_tables):
    labels_df = spark.read.parquet(f"{large_tables}/labels.parquet").withColumnRenamed(
        "quality", "label"
    )
    labelled_df = plans.quality_report(spark, large_tables).join(labels_df, "doc_id")
    pass_rates = dict(
        labelled_df.filter("NOT base_failed")
        .groupBy("label")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


@pytest.mark.parametrize(("good", "bad"), [(300, 0), (200, 100), (30, 120), (1, 1)])
def test_keeps_clean_documents_regardless_of_low_quality_ratio(spark, good, bad):
    texts = [
        *(generate_text(seed, 25 + 3 * seed) for seed in range(good)),
        *map(junk, range(bad)),
    ]
    assert collect_by_doc_id(
        filter_by_quality(documents(spark, texts)), "text"
    ) == dict(enumerate(texts[:good]))


def test_document_can_pass_despite_single_negative_vote(spark):
    repetitive_text = "".join(
        f"{generate_text(seed, 30).replace(chr(10), '')}\nla la\n" for seed in range(8)
    )
    texts = [
        repetitive_text,
        *(generate_text(seed, 200) for seed in range(100, 300)),
        *map(junk, range(40)),
    ]
    assert collect_by_doc_id(
        assess_quality(documents(spark, texts)), "objections", "kept"
    )[0] == (["repeated_lines"], True)


def test_metrics_plan_has_no_python_udfs_or_shuffles(spark, small_tables):
    plan = (
        with_quality_metrics(plans.read_documents(spark, small_tables))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
