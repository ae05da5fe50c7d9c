"""Test token pieces against the tokenizer, and packing against its invariants and a single-pass best-fit reference."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_texts,
    vocabulary_file,
)
from tillflow.llm import plans
from tillflow.llm.packing import best_fit, pack, sequences
from tillflow.llm.token_pieces import tokenize_into_pieces


def reference_pieces(texts: dict, vocab_name: str, max_len: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary_file(vocab_name))
    rows = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), max_len)):
            rows.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(ids[start : start + max_len]),
                    ids[start : start + max_len].tobytes(),
                )
            )
    return sorted(rows)


def reference_bin_loads(sizes: list[int], capacity: int) -> list[int]:
    loads = []
    for size in sorted(sizes, reverse=True):
        if candidate_loads := [load for load in loads if load + size <= capacity]:
            loads[loads.index(max(candidate_loads))] += size
        else:
            loads.append(size)
    return sorted(loads)


def validate_sequence_loads(rows: list, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous from offset 0 and within capacity, then return the token counts."""
    loads = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    assert max(loads.values()) <= capacity
    return list(loads.values())


def create_lengths_df(spark, sizes: list):
    return spark.createDataFrame(
        pa.table({"number": range(len(sizes)), "length": pa.array(sizes, pa.int64())})
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 15,
        "a " * 16,
        generate_text(1, 20_000),
        "x" * 5000,
    ]
    actual = tokenize_into_pieces(
        documents(spark, texts), vocabulary_file(name), 16
    ).collect()
    assert sorted(map(tuple, actual)) == reference_pieces(
        dict(enumerate(texts)), name, 16
    )


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_selects_fullest_bin_with_enough_capacity(seed):
    sizes = random.Random(seed).choices(range(1, 51), k=300)
    _, offsets, loads = best_fit(np.array(sizes), 50)
    assert sorted(loads[offsets == 0]) == reference_bin_loads(sizes, 50)


def test_merges_underfilled_bins_across_multiple_tree_levels(spark):
    sizes = random.Random(1).choices(range(1, 20), k=400)
    rows = pack(
        create_lengths_df(spark, sizes), 1000, group_size=10, fan_in=3
    ).collect()
    assert sorted((row.number, row.length) for row in rows) == list(enumerate(sizes))
    assert len(validate_sequence_loads(rows, 1000)) <= math.ceil(sum(sizes) / 1000) + 2


def test_pieces_over_half_capacity_get_separate_sequences(spark):
    rows = pack(
        create_lengths_df(spark, [60] * 300).drop("number"),
        100,
        group_size=40,
        fan_in=4,
    ).collect()
    assert validate_sequence_loads(rows, 100) == [60] * 300


@pytest.mark.parametrize("length", [None, 0, 101])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(PySparkException, match="between 1 and 100"):
        pack(create_lengths_df(spark, [5, length]), 100)


def test_sequences_contain_each_piece_at_its_offset(spark):
    docs = documents(spark, [generate_text(seed, 3 * seed) for seed in range(20)])
    packed_df = pack(
        tokenize_into_pieces(docs, vocabulary_file("word_bpe_49k.json"), 64), 64
    )
    sequences_by_id = {row.sequence_id: row for row in sequences(packed_df).collect()}
    for piece in packed_df.collect():
        sequence = sequences_by_id[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_sample_corpus_packs_as_efficiently_as_single_pass_best_fit(
    spark, small_tables
):
    rows = plans.sequence_packing(spark, small_tables).collect()
    pieces = reference_pieces(load_texts(small_tables), "word_bpe_49k.json", 2048)
    assert sorted(row[:5] for row in rows) == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    ]
    assert len(validate_sequence_loads(rows, 2048)) <= len(
        reference_bin_loads([row.length for row in rows], 2048)
    )


def test_multi_group_packing_is_within_half_percent_of_lower_bound(spark, large_tables):
    loads = validate_sequence_loads(
        plans.sequence_packing(spark, large_tables).collect(), 2048
    )
    assert len(loads) <= 1.005 * sum(loads) / 2048
