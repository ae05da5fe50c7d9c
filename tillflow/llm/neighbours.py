"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index.

Each vector is assigned to the inverted list of its nearest centroid, and long lists are split into shards. Query
blocks are joined to the shards of the lists they probe, so neither side is broadcast. To mitigate skew, lists over
twice the mean size are salted with a ``lane`` key that spreads their shards across tasks. The nearest lists are
scanned first to get a score threshold (``floor``) for each query. Scans process one block of dimensions at a time,
so most candidates in the remaining lists are pruned early against that threshold.

Vector DataFrames have ``vec_id`` and ``embedding`` columns. A row is dropped if its id is null, or if its vector is
null, empty, all zeros or has a null or non-finite component. Rows are deduplicated by id, keeping the vector that
sorts first, and shorter vectors are zero-padded to the length of the longest.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillflow.llm.dimension_scan import (
    Vectors,
    compute_pruning_thresholds,
    rotate,
    scan,
    top_k_per_query,
)
from tillflow.sources.scratch import Scratch, materialize

_SHARDS_SCHEMA = (
    "list_id int, lane long, ids binary, values binary, norms binary, directions binary"
)
_PROBES_SCHEMA = "list_id int, query_ids binary, query_values binary, floors binary"
_MATCHES_SCHEMA = "query_id long, vec_id long, score double, list_id int"
_QUERIES_PER_BLOCK = 512
_DIMENSIONS_PER_BLOCK = 16
_SAMPLE_ROWS_PER_LIST = 16
_K_MEANS_ITERATIONS = 12
_MAX_BUFFERED_MATCHES = 500_000


@dataclass(frozen=True)
class Quantizer:
    """Coarse quantizer, serialized with each task. Its size is bounded by the size of its training sample."""

    rotation: np.ndarray
    centroids: np.ndarray

    def vectors(self, rows: pa.Table | pa.RecordBatch) -> Vectors:
        embeddings = pa.chunked_array(rows["embedding"]).combine_chunks()
        lengths = embeddings.value_lengths().to_numpy()
        components = embeddings.flatten().to_numpy()
        padded = np.zeros((len(embeddings), len(self.rotation)), components.dtype)
        padded[np.arange(len(self.rotation)) < lengths[:, None]] = components
        return rotate(
            rows["vec_id"].to_numpy(), np.ascontiguousarray(padded.T), self.rotation
        )

    def nearness(self, vectors: Vectors) -> np.ndarray:
        """Return the cosine similarity between every vector and every centroid."""
        return vectors.directions.T @ self.centroids


@dataclass(frozen=True)
class VectorIndex:
    quantizer: Quantizer
    list_sizes: np.ndarray
    list_lanes: np.ndarray
    shards: DataFrame


def build_index(
    vectors: DataFrame, sample_size: int = 32_768, shard_size: int = 1024, seed: int = 0
) -> VectorIndex:
    """Index all valid vectors. Centroids are fitted on at most ``sample_size`` rows, with 16 or more per centroid."""
    with Scratch(vectors.sparkSession) as scratch:
        valid_df = scratch.keep(_select_valid_vectors(vectors))
        row_count, dimensions = valid_df.agg(
            count("*"), F.max(F.size("embedding"))
        ).first()
        num_lists = max(
            1, min(math.isqrt(row_count), sample_size // _SAMPLE_ROWS_PER_LIST)
        )
        quantizer = _fit_quantizer(
            _sample(valid_df, row_count, sample_size), dimensions or 1, num_lists, seed
        )

        def assign_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                list_ids = quantizer.nearness(quantizer.vectors(batch)).argmax(axis=1)
                yield batch.append_column("list_id", pa.array(list_ids, pa.int32()))

        def serialize_shard(rows: pa.Table) -> pa.Table:
            columns = {
                name: [values.tobytes()]
                for name, values in quantizer.vectors(rows)._asdict().items()
            }
            return pa.table(
                {name: rows[name][:1] for name in ("list_id", "lane")} | columns
            )

        assigned_df = valid_df.mapInArrow(
            assign_lists, f"vec_id long, embedding {valid_df.dtypes[1][1]}, list_id int"
        )
        list_sizes = np.zeros(num_lists, np.int64)
        for list_id, size in assigned_df.groupBy("list_id").count().collect():
            list_sizes[list_id] = size
        shard_counts = list_sizes // shard_size + 1
        salt_counts = np.minimum(
            shard_counts, list_sizes * num_lists // max(2 * row_count, 1) + 1
        )
        sharded_df = assigned_df.withColumn(
            "shard", pmod(xxhash64("vec_id"), _lookup_by_list_id(shard_counts))
        )
        by_shard = sharded_df.withColumn(
            "lane", col("shard") % _lookup_by_list_id(salt_counts)
        ).groupBy("list_id", "shard")
        return VectorIndex(
            quantizer,
            list_sizes,
            salt_counts,
            materialize(by_shard.applyInArrow(serialize_shard, _SHARDS_SCHEMA)),
        )


def save_index(index: VectorIndex, path: str) -> None:
    """Write ``index`` to a new directory at ``path`` so later jobs can search it."""
    buffer = io.BytesIO()
    np.savez(
        buffer, **vars(index.quantizer), sizes=index.list_sizes, lanes=index.list_lanes
    )
    index.shards.write.parquet(f"{path}/shards")
    arrays_df = index.shards.sparkSession.createDataFrame(
        pa.table({"arrays": [buffer.getvalue()]})
    )
    arrays_df.write.parquet(f"{path}/lists")


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load an index written by :func:`save_index`."""
    arrays = np.load(io.BytesIO(spark.read.parquet(f"{path}/lists").first().arrays))
    quantizer = Quantizer(arrays["rotation"], arrays["centroids"])
    return VectorIndex(
        quantizer,
        arrays["sizes"],
        arrays["lanes"],
        spark.read.parquet(f"{path}/shards"),
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    probes: int | None = None,
    significance: float = 0.005,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the ``k`` approximate nearest neighbours of each valid query.

    If there are fewer than ``k`` candidates, all are returned. ``score`` is the exact inner product in double
    precision. Ties are broken by the smaller id, and the vector with the query's own id is excluded. ``probes`` is the
    number of lists to scan and defaults to the result of :func:`estimate_probes_for_recall`. Each pruning test
    discards a true neighbour with probability at most ``significance``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    dimensions = len(index.quantizer.rotation)
    pruning_thresholds = compute_pruning_thresholds(
        dimensions, _DIMENSIONS_PER_BLOCK, significance
    )
    valid_df = materialize(_select_valid_vectors(queries, dimensions))
    num_blocks = max(1, math.ceil(valid_df.count() / _QUERIES_PER_BLOCK))
    probes = probes or estimate_probes_for_recall(index, valid_df, k)

    def scan_lists(queries_df: DataFrame, is_first_pass: bool) -> DataFrame:
        by_block = queries_df.withColumn(
            "block", pmod(xxhash64("vec_id"), lit(num_blocks))
        ).groupBy("block")
        probes_df = by_block.applyInArrow(
            _make_prober(index, k, probes, is_first_pass), _PROBES_SCHEMA
        )
        return join_shards(probes_df, index).mapInArrow(
            _make_scanner(index.quantizer, pruning_thresholds, k), _MATCHES_SCHEMA
        )

    first_pass_df = materialize(
        _rank_matches(scan_lists(valid_df.withColumn("floor", lit(-math.inf)), True), k)
    )
    min_scores_df = first_pass_df.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), col("score").alias("floor")
    )
    matches_df = first_pass_df.drop("rank").unionByName(
        scan_lists(valid_df.join(min_scores_df, "vec_id"), False)
    )
    return _rank_matches(matches_df, k).select("query_id", "rank", "vec_id", "score")


def join_shards(probes_df: DataFrame, index: VectorIndex) -> DataFrame:
    """Join each probe row to every shard of its ``list_id``, replicating the row for each salt value (``lane``)."""
    salt = explode(sequence(lit(0), _lookup_by_list_id(index.list_lanes) - 1))
    return index.shards.join(probes_df.withColumn("lane", salt), ["list_id", "lane"])


def estimate_probes_for_recall(
    index: VectorIndex, queries: DataFrame, k: int, recall: float = 0.97
) -> int:
    """Estimate the number of lists to probe to reach the target ``recall``.

    Ground truth comes from a brute-force search of the full index for at most 512 queries, sampled by id hash.
    """
    quantizer = index.quantizer
    valid_df = _select_valid_vectors(queries, len(quantizer.rotation))
    sample = quantizer.vectors(_sample(valid_df, queries.count(), _QUERIES_PER_BLOCK))
    min_scores = np.full(len(sample.ids), -np.inf)
    no_pruning = {len(quantizer.rotation): 1.0}

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_top_k(
            (
                _search_shard(sample, row, min_scores, no_pruning, k)
                for row in _rows(batches)
            ),
            k,
        )

    ground_truth = (
        _rank_matches(index.shards.mapInArrow(search_brute_force, _MATCHES_SCHEMA), k)
        .select("query_id", "list_id")
        .collect()
    )
    list_ranks = dict(
        zip(
            sample.ids.tolist(),
            (-quantizer.nearness(sample)).argsort(axis=1).argsort(axis=1),
        )
    )
    required_probes = [
        list_ranks[query_id][list_id] + 1 for query_id, list_id in ground_truth
    ]
    return (
        int(np.quantile(required_probes, recall, method="higher"))
        if required_probes
        else 1
    )


def _lookup_by_list_id(values: np.ndarray) -> Column:
    return lit(values)[col("list_id")]


def _select_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    """Drop invalid vectors and deduplicate by id.

    Components beyond ``dimensions`` are truncated, since they would only be multiplied by zero padding.
    """
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(embedding, lambda component: F.abs(component) < math.inf)
    truncated = F.slice(embedding, 1, dimensions) if dimensions else embedding
    df = vectors.filter(is_finite).select(
        col("vec_id").cast("long").alias("vec_id"), truncated.alias("embedding")
    )
    df = df.filter(
        col("vec_id").isNotNull()
        & exists("embedding", lambda component: component != 0)
    )
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _sample(df: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    sample_key = pmod(xxhash64("vec_id", lit("sample")), lit(max(row_count, 1)))
    return (
        df.filter(sample_key < 2 * sample_size)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
        .toArrow()
    )


def _fit_quantizer(
    sample: pa.Table, dimensions: int, num_lists: int, seed: int
) -> Quantizer:
    """Generate a random rotation and fit centroids with spherical k-means. ``sample`` must be in random order."""
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    )[0]
    centroids = np.zeros((dimensions, num_lists), np.float32)
    points = Quantizer(rotation, centroids).vectors(sample).directions
    centroids[:, : sample.num_rows] = points[:, :num_lists]
    for _ in range(_K_MEANS_ITERATIONS):
        labels = np.concatenate(
            [
                (chunk.T @ centroids).argmax(axis=1)
                for chunk in np.array_split(points, 16, axis=1)
            ]
        )
        sums = np.array(
            [np.bincount(labels, dimension, num_lists) for dimension in points]
        )
        norms = np.linalg.norm(sums, axis=0)
        centroids[:, norms > 0] = sums[:, norms > 0] / norms[norms > 0]
    return Quantizer(rotation, centroids)


def _make_prober(
    index: VectorIndex, k: int, probes: int, is_first_pass: bool
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that maps a query block to one row per probed list.

    The first pass covers each query's nearest lists, and the second covers its remaining probed lists.
    """
    quantizer = index.quantizer
    list_sizes = index.list_sizes

    def build_probes(block: pa.Table) -> pa.Table:
        queries = quantizer.vectors(block)
        min_scores = block["floor"].to_numpy()
        order = (-quantizer.nearness(queries)).argsort(axis=1)
        rank = np.arange(len(list_sizes))
        rows_before = list_sizes[order].cumsum(axis=1) - list_sizes[order]
        is_nearest = (rank < math.isqrt(probes)) | (rows_before <= k)
        probe_mask = np.empty(order.shape, bool)
        np.put_along_axis(
            probe_mask,
            order,
            is_nearest if is_first_pass else ~is_nearest & (rank < probes),
            axis=1,
        )
        list_ids = np.flatnonzero(probe_mask.any(axis=0))
        payload = {
            "query_ids": queries.ids,
            "query_values": queries.values,
            "floors": min_scores,
        }
        serialized = {
            name: [arr[..., probe_mask[:, i]].tobytes() for i in list_ids]
            for name, arr in payload.items()
        }
        columns = {
            name: pa.array(values, pa.binary()) for name, values in serialized.items()
        }
        return pa.table({"list_id": list_ids.astype(np.int32)} | columns)

    return build_probes


def _make_scanner(
    quantizer: Quantizer, pruning_thresholds: dict[int, float], k: int
) -> Callable:
    def scan_row(row: dict) -> pa.RecordBatch:
        ids = np.frombuffer(row["query_ids"], np.int64)
        queries = rotate(
            ids,
            _unpack_matrix(row["query_values"], len(quantizer.rotation), len(ids)),
            quantizer.rotation,
        )
        return _search_shard(
            queries, row, np.frombuffer(row["floors"]), pruning_thresholds, k
        )

    return lambda batches: _merge_top_k(map(scan_row, _rows(batches)), k)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )


def _unpack_matrix(buffer: bytes, num_rows: int, num_columns: int) -> np.ndarray:
    return np.frombuffer(buffer, f"f{len(buffer) // (num_rows * num_columns)}").reshape(
        num_rows, num_columns
    )


def _search_shard(
    queries: Vectors,
    shard: dict,
    min_scores: np.ndarray,
    pruning_thresholds: dict[int, float],
    k: int,
) -> pa.RecordBatch:
    ids = np.frombuffer(shard["ids"], np.int64)
    values, directions = (
        _unpack_matrix(shard[name], len(queries.values), len(ids))
        for name in ("values", "directions")
    )
    candidates = Vectors(ids, values, np.frombuffer(shard["norms"]), directions)
    rows, columns, scores = scan(queries, candidates, min_scores, pruning_thresholds, k)
    list_id = np.full(len(rows), shard["list_id"], np.int32)
    return pa.record_batch(
        {
            "query_id": queries.ids[rows],
            "vec_id": ids[columns],
            "score": scores,
            "list_id": list_id,
        }
    )


def _merge_top_k(matches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the top ``k`` matches per query across shards to reduce shuffle volume."""

    def select_top_k(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(batches)
        return rows.take(
            top_k_per_query(
                *(rows[name].to_numpy() for name in ("query_id", "vec_id", "score")), k
            )
        )

    buffer, buffer_size = [], 0
    for batch in matches:
        buffer.append(batch)
        buffer_size += batch.num_rows + 1
        if buffer_size > _MAX_BUFFERED_MATCHES:
            yield select_top_k(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield select_top_k(buffer)


def _rank_matches(matches_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct matches per query.

    Duplicates can occur because floating-point rounding may select the same list in both search passes.
    """
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.withColumn("rank", rank).filter(col("rank") <= k).distinct()
