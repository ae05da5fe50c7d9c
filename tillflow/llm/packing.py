"""Pack token pieces into training sequences using hierarchical best-fit bin packing with bounded task sizes.

Pieces are randomly partitioned into groups, and each group is packed with best-fit decreasing. Nearly full bins are
final. Underfull bins are merged in a tree reduction, where each node packs its children's bins as items using the
same algorithm. Only bin loads are passed up the tree, and only merged bins are joined back to the pieces.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    raise_error,
    rand,
    row_number,
    sort_array,
    struct,
    when,
)

from tillflow.sources.scratch import Scratch, materialize

_BIN_NUMBER_BITS = 28


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    group_size: int = 4096,
    fan_in: int = 16,
    fill_threshold: float = 0.99,
) -> DataFrame:
    """Pack ``pieces`` by ``length``, adding the ``sequence_id`` and ``offset`` assigned to each row.

    Every row, including duplicates, is assigned exactly once, and sequences are filled contiguously from offset 0.
    Existing ``sequence_id`` and ``offset`` columns are replaced; other columns pass through. A length that is null or
    not between 1 and ``capacity`` raises an error. Each task packs about ``group_size`` pieces, or the bins from
    ``fan_in`` tasks with a fill ratio below ``fill_threshold``. Group assignment is seeded and materialized, so task
    retries are deterministic.
    """
    if min(capacity, group_size) < 1 or fan_in < 2:
        raise ValueError(
            "capacity and group_size must be positive, and fan_in at least 2"
        )
    pieces = pieces.drop("sequence_id", "offset")
    length_error = raise_error(
        lit(f"the length of a piece must be between 1 and {capacity}")
    )
    size = when(
        col("length").between(1, capacity), col("length").cast("long")
    ).otherwise(length_error)
    with Scratch(pieces.sparkSession) as scratch:
        items_df = scratch.keep(
            pieces.select(
                struct("*").alias("row"), size.alias("size"), rand(0).alias("draw")
            )
        )
        num_groups = max(1, math.ceil(items_df.count() / group_size))
        packed_df = materialize(
            _pack_pieces(
                items_df.withColumn("group", floor(col("draw") * num_groups)), capacity
            )
        )
        bins_df = packed_df.filter(col("offset") == 0).select("group", "bin", "load")
        moves_df = materialize(
            _merge_bins(bins_df, num_groups, capacity, fan_in, fill_threshold, scratch)
        )
    return _apply_bin_moves(packed_df, moves_df).select(
        "row.*", col("bin").alias("sequence_id"), "offset"
    )


def sequences(packed_df: DataFrame) -> DataFrame:
    """Assemble packed pieces with ``ids`` into training sequences: ``(sequence_id, length, doc_ids, offsets, ids)``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def best_fit(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items with best-fit decreasing: assign each item, largest first, to the fullest bin it fits in.

    Return three per-item arrays: the bin id (the index of the bin's first item), the item's offset within the bin,
    and the bin's final load.
    """
    bin_ids = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r tokens of free space.
    )
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = item, capacity
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << free_space - size
    return bin_ids, offsets, np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids]


def _pack_pieces(items_df: DataFrame, capacity: int) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        local_bin_ids, offsets, loads = best_fit(group["size"].to_numpy(), capacity)
        bins = (group["group"].to_numpy() << _BIN_NUMBER_BITS) + local_bin_ids
        return pa.table(
            {
                "row": group["row"],
                "group": group["group"],
                "bin": bins,
                "offset": offsets,
                "load": loads,
            }
        )

    schema = items_df.select(
        "row", *(col("size").alias(name) for name in ("group", "bin", "offset", "load"))
    ).schema
    return items_df.groupBy("group").applyInArrow(pack_group, schema)


def _merge_bins(
    bins_df: DataFrame,
    num_groups: int,
    capacity: int,
    fan_in: int,
    fill_threshold: float,
    scratch: Scratch,
) -> DataFrame:
    """Recursively merge underfull bins and return each merged bin's final location as ``(merged, bin, offset)``.

    After best-fit packing, no two bins in a group fit together, so at most one is half empty and each round merges
    at most ``fan_in`` bins per node. A group's ``fan_in`` least-loaded bins can hold anything its other bins could,
    so only those are considered. This keeps nodes small even if every bin is underfull.
    """

    def merge_node(node: pa.Table) -> pa.Table:
        node = node.sort_by("bin")
        target_indices, offsets, loads = best_fit(node["load"].to_numpy(), capacity)
        placement = {
            "bin": node["bin"].take(target_indices),
            "offset": offsets,
            "load": loads,
        }
        return pa.table({"group": node["group"], "merged": node["bin"]} | placement)

    load_rank = row_number().over(Window.partitionBy("group").orderBy("load", "bin"))
    underfull_df = bins_df.filter(col("load") < fill_threshold * capacity).withColumn(
        "place", load_rank
    )
    candidates_df = underfull_df.filter(col("place") <= fan_in).withColumn(
        "group", floor(col("group") / fan_in)
    )
    schema = "group long, merged long, bin long, offset long, load long"
    packed_df = scratch.keep(
        candidates_df.groupBy("group").applyInArrow(merge_node, schema)
    )
    moves_df = packed_df.filter(col("offset") > 0).select("merged", "bin", "offset")
    if num_groups <= fan_in:
        return moves_df
    remaining_df = packed_df.filter(col("offset") == 0).select("group", "bin", "load")
    next_moves_df = _merge_bins(
        remaining_df,
        math.ceil(num_groups / fan_in),
        capacity,
        fan_in,
        fill_threshold,
        scratch,
    )
    return scratch.keep(_apply_bin_moves(moves_df, next_moves_df).union(next_moves_df))


def _apply_bin_moves(df: DataFrame, moves_df: DataFrame) -> DataFrame:
    """Update ``bin`` and ``offset`` for the rows of ``df`` whose bin is merged in ``moves_df``."""
    targets_df = moves_df.select(
        col("merged").alias("bin"),
        col("bin").alias("host"),
        col("offset").alias("shift"),
    )
    updates = {
        "bin": coalesce("host", "bin"),
        "offset": col("offset") + coalesce("shift", lit(0)),
    }
    return df.join(targets_df, "bin", "left").withColumns(updates).select(*df.columns)
