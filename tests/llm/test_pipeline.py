"""Test the corpus pipeline on injected defects, and each stage and plan on edge-case and empty tables."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, generate_text
from tillflow.llm import plans
from tillflow.llm.__main__ import main
from tillflow.sources.scratch import Scratch, materialize

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "rank",
    "number",
    "fingerprint",
    "group",
    "kept",
    "votes",
    "words",
    "spans",
    "edit",
    "doc",
    "a.b",
]
ROW_PRESERVING_PLANS = [
    plans.near_duplicates,
    plans.licence_report,
    plans.secret_report,
    plans.language_model_scores,
    plans.quality_report,
    plans.repeated_passages,
    plans.word_piece_counts,
]
FIRST_ROW_FILTERS = dict.fromkeys(ROW_PRESERVING_PLANS, "true") | {
    plans.sequence_packing: "piece = 0",
    plans.best_segmentations: "rank = 1",
}
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, generate_text(20, 100))] * 3,
    (20, generate_text(21, 100)),
    (None, generate_text(22, 100)),
    (None, None),
    (-(2**63), generate_text(23, 60_000)),
    (2**63 - 1, "x" * 100_000),
]


def write_documents(data_dir, rows: list[tuple], extra_column_names: list[str]) -> str:
    ids = [doc_id for doc_id, _ in rows]
    texts = [text for _, text in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(["made up"] * len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in extra_column_names
    }
    pq.write_table(pa.table(columns | extra_columns), data_dir / "documents.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory) -> str:
    return write_documents(
        tmp_path_factory.mktemp("awkward_corpus"), EDGE_CASE_ROWS, CONFLICTING_COLUMNS
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("empty_corpus"), [], [])


def test_each_stage_changes_only_its_target_documents(spark, tmp_path):
    passage = generate_text(99, 90)
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(30)} | {
        30: " ".join(f"{word}$$$" for word in generate_text(30, 100).split()),
        31: generate_text(31, 4000),
        32: generate_text(31, 4000) + " again",
        33: f"{generate_text(33, 100)} ({passage})",
        34: f"{generate_text(34, 100)} '{passage}'",
        35: f"{generate_text(35, 100)} token=made-up-for-this-test",
    }
    data_dir = write_documents(tmp_path, list(texts.items()), [])
    expected_changes = [
        {30: None},
        {32: None},
        {33: f"{generate_text(33, 100)} ()", 34: f"{generate_text(34, 100)} ''"},
        {35: f"{generate_text(35, 100)} token=[secret]"},
    ]
    docs = plans.read_documents(spark, data_dir)
    for (_, stage), stage_changes in zip(corpus_pipeline.STAGES, expected_changes):
        texts = {
            doc_id: text
            for doc_id, text in (texts | stage_changes).items()
            if text is not None
        }
        docs = materialize(stage(spark, docs, data_dir))
        assert collect_by_doc_id(docs, "text", "n_chars") == {
            doc_id: (text, len(text)) for doc_id, text in texts.items()
        }
    piece_columns = ["doc_id", "piece", "ids_crc32"]
    scratch_root = Path(Scratch(spark).root.removeprefix("file:")).parent
    existing_paths = set(scratch_root.iterdir())
    packed_rows = corpus_pipeline.run(spark, data_dir).select(piece_columns).collect()
    assert len(set(scratch_root.iterdir()) - existing_paths) == 1
    assert sorted(packed_rows) == sorted(
        plans.packing_layout(docs).select(piece_columns).collect()
    )


def test_removes_repeated_passage_that_meets_only_word_threshold(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(51))
    assert len(passage) < 200
    data_dir = write_documents(
        tmp_path,
        [
            (doc_id, f"{generate_text(doc_id, 60)} {doc_id} {passage} {doc_id}")
            for doc_id in (1, 2)
        ],
        [],
    )
    docs = corpus_pipeline.remove_repeated_passages(
        spark, plans.read_documents(spark, data_dir), data_dir
    )
    assert collect_by_doc_id(docs, "text") == {
        doc_id: f"{generate_text(doc_id, 60)} {doc_id}  {doc_id}" for doc_id in (1, 2)
    }


def test_failed_run_resumes_and_packs_all_cleaned_documents(
    spark, tmp_path, path, monkeypatch
):
    data_dir = write_documents(
        tmp_path, [(doc_id, generate_text(doc_id % 9, 200)) for doc_id in range(12)], []
    )
    stages = corpus_pipeline.STAGES
    failing_stages = [
        (name, lambda spark, docs, _: docs.filter("raise_error('died') IS NULL"))
        for name, _ in stages
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="died"):
        corpus_pipeline.write_training_data(spark, data_dir, path("out"))
    with pytest.raises(ValueError, match="was begun from"):
        corpus_pipeline.write_training_data(spark, path("other tables"), path("out"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.write_training_data(spark, data_dir, path("out"))

    report = sorted(spark.read.parquet(path("out/report")).collect())
    assert [row.documents for row in report] == [12, 12, 9, 9, 9]
    assert report[-1].text_bytes == sum(
        len(generate_text(doc_id, 200).encode()) for doc_id in range(9)
    )
    sequences = spark.read.parquet(path("out/sequences")).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(9)
    )
    assert all(len(row.ids) == 4 * row.length <= 4 * 2048 for row in sequences)
    assert spark.read.parquet(path("out/documents")).count() == 9


def test_rejects_output_directory_with_unrelated_files(spark, empty_corpus):
    with pytest.raises(ValueError, match="no earlier run wrote"):
        corpus_pipeline.write_training_data(spark, empty_corpus, empty_corpus)


def test_cli_writes_single_operator_output(spark, tmp_path, path):
    data_dir = write_documents(
        tmp_path, [(1, "token=made-up-for-this-test"), (2, None)], []
    )
    main(["secret-report", data_dir, path("found")], spark)
    assert collect_by_doc_id(spark.read.parquet(path("found")), "n_assign") == {
        1: 1,
        2: 0,
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, awkward_corpus, name, stage
):
    docs = plans.read_documents(spark, awkward_corpus)
    result_df = stage(spark, docs, awkward_corpus)
    rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes and all(
        list(row[5:]) == CONFLICTING_COLUMNS for row in rows
    )
    assert {
        (20, generate_text(21, 100)),
        (None, generate_text(22, 100)),
        (-(2**63), generate_text(23, 60_000)),
    } <= {row[:2] for row in rows}
    expected_copies = {"simhash_near_dedup": 1, "suffix_array_dedup": 0}.get(name, 3)
    assert sum(row.text == generate_text(20, 100) for row in rows) == expected_copies


@pytest.mark.parametrize("plan", FIRST_ROW_FILTERS, ids=lambda plan: plan.__name__)
def test_plan_returns_result_for_every_edge_case_row(spark, awkward_corpus, plan):
    rows = plan(spark, awkward_corpus).filter(FIRST_ROW_FILTERS[plan]).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    "plan", [*FIRST_ROW_FILTERS, corpus_pipeline.run], ids=lambda plan: plan.__name__
)
def test_empty_input_returns_empty_result(spark, empty_corpus, plan):
    assert plan(spark, empty_corpus).collect() == []
