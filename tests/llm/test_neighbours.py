"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, spark_partition_id

from tests.llm.corpus import shuffled_joins
from tillflow.llm import plans
from tillflow.llm.dimension_scan import (
    compute_pruning_thresholds,
    rotate,
    prune_candidates,
)
from tillflow.llm.neighbours import (
    build_index,
    load_index,
    save_index,
    search,
    join_shards,
)
from tillflow.sources.scratch import transient_scratch


def create_vectors_df(spark, vectors, ids=None):
    ids = pa.array(ids or range(len(vectors)), pa.int64())
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
        )
    )


def validate_and_compute_recall(
    rows: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate ranks, ordering and scores, then return recall@k against brute-force search."""
    hits = 0
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        scores[query_id] = -np.inf
        top_k = sorted(row[1:] for row in rows if row.query_id == query_id)
        assert [rank for rank, _, _ in top_k] == list(range(1, k + 1))
        assert [(-score, vec_id) for _, vec_id, score in top_k] == sorted(
            (-scores[vec_id], vec_id) for _, vec_id, _ in top_k
        )
        hits += len(
            {vec_id for _, vec_id, _ in top_k}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    assert len(rows) == k * len(query_ids)
    return hits / len(rows)


def test_pruning_thresholds_match_significance_level():
    squares = np.random.default_rng(0).standard_normal((100_000, 64)) ** 2
    for dims, threshold in list(compute_pruning_thresholds(64, 16, 0.01).items())[:-1]:
        assert (
            squares[:, :dims].sum(axis=1) > threshold * squares.sum(axis=1)
        ).mean() == pytest.approx(0.01, abs=0.002)


def test_prunes_distant_candidates_early_and_keeps_nearest():
    rng = np.random.default_rng(0)
    values = rng.standard_normal((64, 2100))
    rotation = np.linalg.qr(rng.standard_normal((64, 64)))[0]
    queries, candidates = (
        rotate(ids, values[:, ids], rotation)
        for ids in np.split(np.arange(2100), [100])
    )
    scores = queries.values.T @ candidates.values
    score_cutoffs = np.sort(scores)[:, -10]
    early_thresholds = {
        dims: threshold
        for dims, threshold in compute_pruning_thresholds(64, 16, 0.005).items()
        if dims < 64
    }
    query_indices, candidate_indices, _ = prune_candidates(
        queries, candidates, score_cutoffs, early_thresholds
    )
    assert len(query_indices) < 0.25 * scores.size
    assert (
        np.count_nonzero(
            scores[query_indices, candidate_indices] >= score_cutoffs[query_indices]
        )
        >= 980
    )


def test_search_has_high_recall_on_sample_embeddings(spark, large_tables):
    embeddings = pq.read_table(f"{large_tables}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    rows = plans.nearest_neighbours(spark, large_tables).collect()
    assert (
        validate_and_compute_recall(rows, vectors, range(0, len(vectors), 20), 20)
        >= 0.94
    )


def test_sharded_search_handles_skewed_clusters_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((30, 40))[
        rng.integers(0, 30, 3000)
    ] + 0.4 * rng.standard_normal((3000, 40))
    vectors *= rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = 3 * vectors[0]
    vectors_df = create_vectors_df(spark, list(vectors))
    index = build_index(vectors_df, sample_size=1000, shard_size=100)
    shard_sizes = [len(shard.ids) // 8 for shard in index.shards.collect()]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 150
    rows = search(index, vectors_df.filter("vec_id % 25 = 0"), 10).collect()
    assert validate_and_compute_recall(rows, vectors, range(0, 3000, 25), 10) > 0.93

    list_ids_df = spark.range(len(index.list_sizes)).selectExpr("INT(id) AS list_id")
    with shuffled_joins(spark, 30):
        joined_rows = (
            join_shards(list_ids_df, index)
            .select(spark_partition_id(), length("ids") / 8)
            .collect()
        )
    vectors_per_task = np.bincount(*zip(*joined_rows))
    assert vectors_per_task.sum() == 3000 and vectors_per_task.max() < 600


def test_saved_index_returns_same_results_after_scratch_cleanup(spark, path):
    vectors_df = create_vectors_df(
        spark, list(np.random.default_rng(2).standard_normal((200, 24)))
    )
    queries_df = vectors_df.filter("vec_id < 5")
    with transient_scratch():
        index = build_index(vectors_df)
        save_index(index, path("index"))
        expected = sorted(search(index, queries_df, 3, probes=6).collect())
    assert len(expected) == 15
    assert (
        sorted(
            search(load_index(spark, path("index")), queries_df, 3, probes=6).collect()
        )
        == expected
    )


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0]),
        (4, [-1.0, 5.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1]),
        (10, [math.inf, 1]),
    ]
    ids, vectors = zip(*valid_rows, *invalid_rows, (None, [9.0, 9.0]))
    vectors_df = create_vectors_df(spark, vectors, ids).selectExpr(
        "*", "'x' AS score", "1 AS list_id", "2 AS floor"
    )
    actual = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 1 OR vec_id > 4")
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]]])
def test_search_without_candidates_returns_no_rows(spark, vectors):
    vectors_df = create_vectors_df(spark, vectors)
    assert search(build_index(vectors_df), vectors_df).collect() == []
