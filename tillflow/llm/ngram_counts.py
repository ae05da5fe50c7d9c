"""Compute corpus-wide word n-gram counts and look them up for every token of every document.

Documents are stored once as dictionary-encoded blocks. Each block emits count requests containing its distinct
n-grams and their local counts. Each shard of the hash space sums these and responds in request order, so responses
need no keys. A frequent n-gram therefore costs one entry per block, and no count table is broadcast or collected.

N-grams are identified by 64-bit hashes. Counts are tracked for two splits of the training documents: ``RETAINED``
for estimation and ``DELETED`` for validating the estimates. ``UNSEEN`` documents contribute to neither.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from xxhash import xxh3_64_intdigest

from tillflow.llm.batches import (
    split_by_text_size,
    from_binary,
    lengths_to_offsets,
    split_words,
    to_binary,
)
from tillflow.llm.documents import (
    doc_id,
    get_shuffle_partitions,
    repartition_if_small,
    sanitized_text,
)
from tillflow.sources.scratch import materialize, releasing_shuffles

RETAINED, DELETED, UNSEEN = 0, 1, 2

_BLOCKS_SCHEMA = "doc_ids array<long>, parts binary, lengths binary, words binary, codes binary, tokens array<long>"
_COUNT_REQUESTS_SCHEMA = "order int, shard long, block long, keys binary, counts binary"
_COUNT_RESPONSES_SCHEMA = (
    "order int, shard long, block long, counts binary, distinct long"
)
# Whitespace is a safe sentinel because it can never be a word.
_END_TOKEN = b" "
_START_TOKEN_HASH = np.uint64(xxh3_64_intdigest(b"\n"))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Block(NamedTuple):
    """Dictionary-encoded documents. ``codes`` indexes ``words``, the hashes of the distinct words and the end token."""

    doc_ids: pa.Array
    parts: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    codes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)[:-1]

    def hashes(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token. Documents are left-padded with start tokens."""
        if order == 1:
            return self.words[self.codes]
        context = np.roll(self.hashes(order - 1), 1)
        context[self.starts] = _START_TOKEN_HASH
        context ^= context >> 29
        context *= _HASH_MULTIPLIER
        return context + self.words[self.codes]

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and each token's index into them."""
        if order > 1:
            return np.unique(self.hashes(order), return_inverse=True)
        keys, key_indices = np.unique(self.words, return_inverse=True)
        return keys, key_indices[self.codes]


# Maps an n-gram order to a (2, num_tokens) array of counts in the retained and deleted splits.
CountLookup = Callable[[int], np.ndarray]


@dataclass(frozen=True)
class NgramCounts:
    order: int
    tokens_by_part: tuple[int, int, int]
    vocabulary_size: int
    blocks: DataFrame
    answers: DataFrame

    def map_blocks(
        self, func: Callable[[Block, CountLookup], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every block of documents and its counts."""

        def process_block(encoded_block: pa.Table, responses: pa.Table) -> pa.Table:
            block, responses = _decode_block(encoded_block, 0), responses.sort_by(
                "shard"
            )

            def get_counts(order: int) -> np.ndarray:
                encoded_counts = from_binary(
                    responses.filter(pc.field("order") == order)["counts"]
                )[0]
                return (
                    _decode_varints(encoded_counts)
                    .reshape(-1, 2)
                    .T[:, block.ngrams(order)[1]]
                )

            return func(block, get_counts)

        responses = self.answers.drop("distinct").groupBy("block")
        return (
            self.blocks.drop("tokens")
            .groupBy("block")
            .cogroup(responses)
            .applyInArrow(process_block, schema)
        )


def count_ngrams(
    docs: DataFrame,
    part: Column,
    order: int,
    block_bytes: int = 6 << 20,
    shard_size: int = 1 << 20,
    passes: int = 3,
) -> NgramCounts:
    """Count word n-grams up to ``order``, after lowercasing each document and appending one end token.

    Each task holds a block of ``block_bytes`` of text or a shard of about ``shard_size`` n-grams. Shards are counted
    over multiple ``passes`` to reduce peak shuffle disk usage. None of these three settings affects the counts.
    """

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_encode_block, split_by_text_size(batches, block_bytes))

    texts_df = repartition_if_small(docs).select(
        doc_id(), sanitized_text(), part.cast("byte").alias("part")
    )
    blocks_df = materialize(
        texts_df.mapInArrow(encode_blocks, _BLOCKS_SCHEMA).withColumn(
            "block", monotonically_increasing_id()
        )
    )
    token_counts = tuple(
        total or 0
        for total in blocks_df.agg(*(F.sum(col("tokens")[i]) for i in range(3))).first()
    )
    num_shards = passes * max(
        get_shuffle_partitions(docs), math.ceil(sum(token_counts) / shard_size / passes)
    )

    def run_pass(pass_index: int) -> DataFrame:
        def emit_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard_range = range(
                pass_index * num_shards // passes,
                (pass_index + 1) * num_shards // passes,
            )
            for batch in batches:
                for row_index, block_id in enumerate(batch["block"].to_pylist()):
                    block = _decode_block(batch, row_index)
                    yield from (
                        _build_count_requests(
                            block, block_id, n, num_shards, shard_range
                        )
                        for n in range(1, order + 1)
                    )

        requests_df = blocks_df.drop("tokens").mapInArrow(
            emit_requests, _COUNT_REQUESTS_SCHEMA
        )
        return materialize(
            requests_df.groupBy("order", "shard").applyInArrow(
                _resolve_count_requests, _COUNT_RESPONSES_SCHEMA
            )
        )

    with releasing_shuffles(docs.sparkSession):
        responses_df = reduce(DataFrame.union, map(run_pass, range(passes)))
    vocabulary_size = (
        responses_df.filter(col("order") == 1).agg(F.sum("distinct")).first()[0] or 0
    )
    return NgramCounts(order, token_counts, vocabulary_size, blocks_df, responses_df)


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, offsets = split_words(pc.ascii_lower(batch["text"]))
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = [*encoded.dictionary.to_numpy(zero_copy_only=False), _END_TOKEN]
    codes = np.insert(encoded.indices.to_numpy(), offsets[1:], len(vocabulary) - 1)
    # Give frequent words the smallest codes so they fit in one varint byte.
    by_frequency = np.argsort(-np.bincount(codes))
    splits = batch["part"].to_numpy()
    lengths = np.diff(offsets) + 1
    columns = {
        "doc_ids": pa.ListArray.from_arrays([0, batch.num_rows], batch["doc_id"]),
        "parts": [splits.tobytes()],
        "lengths": [lengths.tobytes()],
        "words": [
            np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
                by_frequency
            ].tobytes()
        ],
        "codes": [_encode_varints(np.argsort(by_frequency)[codes])[0].tobytes()],
        "tokens": [
            [
                int(lengths[splits == split].sum())
                for split in (RETAINED, DELETED, UNSEEN)
            ]
        ],
    }
    return pa.record_batch(columns)


def _decode_block(rows: pa.Table | pa.RecordBatch, row_index: int) -> Block:
    def read_array(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(rows[name][row_index].as_py(), dtype)

    splits = read_array("parts", np.int8)
    lengths = read_array("lengths", np.int64)
    words = read_array("words", np.uint64)
    return Block(
        rows["doc_ids"][row_index].values,
        splits,
        lengths,
        words,
        _decode_varints(read_array("codes", np.uint8)),
    )


def _build_count_requests(
    block: Block, block_id: int, order: int, num_shards: int, shard_range: range
) -> pa.RecordBatch:
    """Build one request per shard in ``shard_range`` where the block has n-grams. Shards are contiguous hash ranges."""

    def get_shard_ids(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(num_shards) >> 32).view(np.int64)

    hashes = block.hashes(order)
    token_shards = get_shard_ids(hashes)
    token_indices = np.flatnonzero(
        (token_shards >= shard_range.start) & (token_shards < shard_range.stop)
    )
    keys, key_indices = np.unique(hashes[token_indices], return_inverse=True)
    splits = np.repeat(block.parts, block.lengths)[token_indices]
    counts_by_split = np.bincount(
        3 * key_indices + splits, minlength=3 * len(keys)
    ).reshape(-1, 3)
    counts, offsets = _encode_varints(counts_by_split[:, :UNSEEN].ravel())
    shards, shard_starts = np.unique(get_shard_ids(keys), return_index=True)
    bounds = np.append(shard_starts, len(keys))
    routing = {
        "order": np.full(len(shards), order, np.int32),
        "shard": shards,
        "block": np.full(len(shards), block_id),
    }
    payload = {
        "keys": to_binary(keys, bounds),
        "counts": to_binary(counts, offsets[2 * bounds]),
    }
    return pa.record_batch(routing | payload)


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    keys, bounds = from_binary(questions["keys"], np.uint64)
    key_indices = np.unique(keys, return_inverse=True)[1]
    local_counts = _decode_varints(from_binary(questions["counts"])[0]).reshape(-1, 2)
    totals = np.column_stack(
        [np.bincount(key_indices, weights) for weights in local_counts.T]
    ).astype(np.int64)
    counts, offsets = _encode_varints(totals[key_indices].ravel())
    distinct_counts = np.zeros(questions.num_rows, np.int64)
    distinct_counts[0] = np.count_nonzero(totals[:, RETAINED] + totals[:, DELETED])
    routing = {name: questions[name] for name in ("order", "shard", "block")}
    return pa.table(
        routing
        | {
            "counts": to_binary(counts, offsets[2 * bounds]),
            "distinct": distinct_counts,
        }
    )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as varints (7 data bits and a continuation bit per byte). Return the bytes and value offsets."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = lengths_to_offsets(sizes)
    encoded = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        encoded[positions] = (
            values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return encoded, offsets


def _decode_varints(encoded: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(encoded < 128)
    values = encoded[ends].astype(np.int64)
    pending = np.flatnonzero(encoded[ends - 1] > 127)
    positions = ends[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | encoded[positions] & 127
        has_more = encoded[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return values
