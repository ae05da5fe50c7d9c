"""Near-duplicate detection using SimHash fingerprints bucketed by Golay-code keys.

Exact duplicates share a fingerprint and are deduplicated before matching. Distinct fingerprints are bucketed by their
fuzzy keys, and candidate pairs are verified by Hamming distance. Oversized buckets are split without losing matches,
and each bucket emits only enough edges to keep its components connected, so no step is quadratic in group size.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillflow.llm import golay
from tillflow.llm.documents import (
    DOC_KEY,
    join_on_doc_key,
    get_shuffle_partitions,
    select_texts,
    select_texts_with_row,
    with_doc_key,
)
from tillflow.llm.skew import salted_join
from tillflow.operators.graphs import connected_components
from tillflow.sources.scratch import Scratch, materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicates.

    Documents match if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the minimum
    id in the connected component. Null and blank texts have fingerprint 0 and match like any other. Rows with null ids
    also match but never supply the component id; a component with only such rows has a null ``component_id``.
    """
    fingerprints_df = materialize(
        select_texts(docs).select("doc_id", fingerprint(col("text"), shingle_words))
    )
    min_doc_id = F.min("doc_id").alias("doc_id")
    groups_df = materialize(
        _with_groups(
            fingerprints_df.groupBy("fingerprint").agg(min_doc_id), max_distance
        )
    )
    component_ids_df = groups_df.groupBy("group").agg(min_doc_id.alias("component_id"))
    lookup_df = salted_join(groups_df, component_ids_df, "group").select(
        "fingerprint", "component_id"
    )
    return salted_join(fingerprints_df, lookup_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one unchanged row per group from :func:`near_duplicate_groups`.

    Keeps the row with the minimum id, nulls last. Duplicate rows are reduced to one row, as are all blank texts.
    """
    columns = (
        *DOC_KEY,
        isnull("doc_id").alias("without_id"),
        fingerprint(col("text"), shingle_words),
    )
    fingerprints_df = with_doc_key(select_texts(docs)).select(*columns)
    fingerprints_df = materialize(
        fingerprints_df.groupBy(fingerprints_df.columns).count()
    )
    candidates_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(struct("without_id", *DOC_KEY, "count")).alias("first")
    )
    by_group = _with_groups(candidates_df, max_distance).groupBy("group")
    canonical_df = materialize(
        by_group.agg(F.min("first").alias("first")).select("group", "first.*")
    )

    rows_df = select_texts_with_row(docs)
    duplicated_df = canonical_df.filter(col("count") > 1)
    unique_df = join_on_doc_key(
        rows_df, canonical_df.filter(col("count") == 1), "left_semi"
    ).select("row.*")
    if duplicated_df.isEmpty():
        return unique_df
    return unique_df.union(
        join_on_doc_key(rows_df, duplicated_df, "inner")
        .dropDuplicates(["group"])
        .select("row.*")
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit SimHash from the bits set in over half of the XXH64 hashes of the text's word shingles.

    Only ASCII letters are lowercased. A text shorter than a shingle is one shingle, and a text without words gives 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        bits = b"".join(
            _compute_simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(bits, "<i8"))

    return simhash(text.cast("binary")).alias("fingerprint")


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, max_bucket_size: int = 256
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints that give the same components as all matching pairs.

    At most ``max_bucket_size`` fingerprints are compared with each other; this limit does not affect the components.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"the keys find distances from 0 to {golay.MAX_DISTANCE}, not {max_distance}"
        )
    with Scratch(fingerprints_df.sparkSession) as scratch:
        distinct_df = scratch.keep(fingerprints_df.select("fingerprint").distinct())
        # Each fingerprint expands to about 50 keys, so the stored table's input splits would give far too few tasks.
        partitioned_df = distinct_df.repartition(
            get_shuffle_partitions(distinct_df), "fingerprint"
        )
        keyed_df = partitioned_df.mapInArrow(
            _generate_bucket_keys, "fingerprint long, bucket long, open_bits long"
        )
        buckets_df = _split_oversized_buckets(
            keyed_df, golay.FREE_BITS, max_bucket_size, scratch
        )
        sorted_df = buckets_df.repartition("bucket").sortWithinPartitions("bucket")
        edges_df = sorted_df.mapInArrow(
            lambda batches: _verify_candidate_pairs(batches, max_distance),
            "a long, b long",
        )
        return materialize(edges_df.distinct())


def _with_groups(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``group``, the minimum fingerprint in each connected component. Expects one row per fingerprint."""
    components_df = connected_components(
        link_fingerprints(fingerprints_df, max_distance)
    )
    joined_df = fingerprints_df.join(
        components_df, col("fingerprint") == col("node"), "left"
    )
    return joined_df.select(
        *fingerprints_df.columns, coalesce("component", "fingerprint").alias("group")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start + offset : start + offset + _SHINGLE_BATCH_SIZE]
                for offset in range(shingle_size)
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _generate_bucket_keys(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for row_indices, keys, free_bits in golay.fuzzy_keys(fingerprints):
            yield pa.record_batch(
                {
                    "fingerprint": fingerprints[row_indices],
                    "bucket": keys,
                    "open_bits": free_bits,
                }
            )


def _split_oversized_buckets(
    keyed_df: DataFrame, num_free_bits: int, max_bucket_size: int, scratch: Scratch
) -> DataFrame:
    """Recursively split buckets larger than ``max_bucket_size`` and return ``(bucket, fingerprint)``.

    Fingerprints in a bucket differ only in their ``num_free_bits`` free bits, and near duplicates agree on at least
    one of four bands of those bits. Each band in turn is moved into the bucket key. Every level leaves fewer free
    bits, so the recursion terminates.
    """
    num_bands = golay.MAX_DISTANCE + 1
    band_width = num_free_bits // num_bands
    oversized_df = scratch.keep(
        keyed_df.groupBy("bucket")
        .count()
        .filter(col("count") > max_bucket_size)
        .select("bucket")
    )
    if not band_width or oversized_df.isEmpty():
        return keyed_df.select("bucket", "fingerprint")

    def build_sub_bucket(band: int) -> Column:
        low_bits = col("open_bits") % (1 << band * band_width)
        high_bits = shiftright("open_bits", band * band_width)
        bucket = xxhash64("bucket", lit(band), high_bits % (1 << band_width))
        remaining_bits = (
            shiftleft(shiftright(high_bits, band_width), band * band_width) + low_bits
        )
        return struct(bucket.alias("bucket"), remaining_bits.alias("open_bits"))

    members_df = keyed_df.join(oversized_df, "bucket", "left_semi")
    split_df = scratch.keep(
        members_df.select(
            "fingerprint", inline(array(*map(build_sub_bucket, range(num_bands))))
        )
    )
    unsplit_df = keyed_df.join(oversized_df, "bucket", "left_anti").select(
        "bucket", "fingerprint"
    )
    return unsplit_df.union(
        _split_oversized_buckets(
            split_df, num_free_bits - band_width, max_bucket_size, scratch
        )
    )


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join rows within each bucket and yield edges that connect the matching fingerprints.

    Rows must be sorted by bucket. The last bucket of each batch carries over to the next batch.
    """
    buckets = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        in_last_bucket = buckets == buckets[-1:]
        buckets = np.concatenate([buckets[in_last_bucket], batch["bucket"].to_numpy()])
        fingerprints = np.concatenate(
            [fingerprints[in_last_bucket], batch["fingerprint"].to_numpy()]
        )
        nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        rows = np.arange(len(buckets))
        lag = 0
        while len(rows):
            lag += 1
            rows = rows[rows >= lag]
            rows = rows[buckets[rows - lag] == buckets[rows]]
            distances = np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows - lag]).view(np.uint64)
            )
            matched_rows = rows[distances <= max_distance]
            _union_sets(
                roots, row_to_node[matched_rows], row_to_node[matched_rows - lag]
            )
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each left/right pair in place. ``roots`` maps each node to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
