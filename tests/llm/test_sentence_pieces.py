"""Test n-best segmentation against exhaustive search and SentencePiece, and decoding with round trips."""

import random
import struct
from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    load_texts,
    vocabulary_file,
)
from tillflow.llm import plans
from tillflow.llm.lattice import best_paths
from tillflow.llm.sentence_pieces import PieceModel, decode, encode

PIECES = [
    "▁",
    "a",
    "b",
    "c",
    "▁a",
    "▁ab",
    "ab",
    "ba",
    "bc",
    "abc",
    "aa",
    "aaa",
    "▁c",
    "cab",
]
SCORES = {piece: -random.Random(piece).randrange(1000, 9000) / 1024 for piece in PIECES}


def build_unigram_model() -> bytes:
    """Manually serialize a protobuf model containing the unknown piece followed by the scored pieces."""
    entries = [
        ("<unk>", 0.0, 2),
        *((piece, score, 1) for piece, score in SCORES.items()),
    ]
    fields = [
        bytes([0x0A, len(piece.encode())])
        + piece.encode()
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for piece, score, piece_type in entries
    ]
    return b"".join(bytes([0x0A, len(field)]) + field for field in fields)


def all_segmentation_scores(text: str) -> list[float]:
    if not text:
        return [0.0]
    prefixes = [piece for piece in PIECES if text.startswith(piece)]
    return [
        SCORES[piece] + suffix_score
        for piece in prefixes
        for suffix_score in all_segmentation_scores(text[len(piece) :])
    ]


def test_best_paths_yields_lazily_when_all_scores_tie():
    paths = best_paths(
        [
            [(end - size, -size, size) for size in (1, 2, 3) if size <= end]
            for end in range(1, 3001)
        ]
    )
    top_paths = [next(paths) for _ in range(20)]
    assert {score for score, _ in top_paths} == {-3000} and len(
        {tuple(labels) for _, labels in top_paths}
    ) == 20


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=5), max_size=4).map(" ".join),
    st.integers(1, 9),
)
def test_n_best_matches_exhaustive_search(text, n_best):
    processor = SentencePieceProcessor(model_proto=build_unigram_model())
    actual = list(PieceModel(build_unigram_model()).segmentations([text], n_best))
    assert [score for _, _, score, _ in actual] == sorted(
        all_segmentation_scores(processor.normalize(text)), reverse=True
    )[:n_best]
    assert len({tuple(ids) for *_, ids in actual}) == len(actual)
    for _, _, score, ids in actual:
        assert processor.decode(ids.tolist()) == text
        assert sum(processor.get_score(ids.tolist())) == score


def test_scores_match_sentencepiece_for_long_texts_and_words():
    rng = random.Random(1)
    processor = SentencePieceProcessor(model_proto=build_unigram_model())
    for alphabet in ("aabbc ", "abc"):
        text = "".join(rng.choices(alphabet, k=900))
        expected = [
            sum(processor.get_score(ids))
            for ids in processor.nbest_encode(text, nbest_size=6)
        ]
        assert [
            score
            for _, _, score, _ in PieceModel(build_unigram_model()).segmentations(
                [text], 6
            )
        ] == expected


def test_out_of_vocabulary_character_is_unknown_without_byte_fallback(spark, path):
    Path(path("unigram.model")).write_bytes(build_unigram_model())
    actual = collect_by_doc_id(
        encode(documents(spark, ["ab?", "ab"]), path("unigram.model")),
        "ids",
        "lossless",
    )
    assert actual[0] == ([*actual[1][0], 0], False) and actual[1][1]


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "  lead and trail   ",
        " " * 400,
        generate_text(1, 30_000),
        "ab🫠" * 20_000,
    ]
    model_file = vocabulary_file("piece_bpe_32k.model")
    processor = SentencePieceProcessor(model_file=model_file)
    encoded_df = encode(documents(spark, texts), model_file, 3)
    rows = encoded_df.withColumn(
        "back", decode(spark, col("ids"), model_file)
    ).collect()
    assert {row.doc_id for row in rows} == set(range(len(texts)))
    assert all(
        row.lossless
        and row.back == processor.decode(row.ids) == (texts[row.doc_id] or "")
        for row in rows
    )


def test_decode_handles_null_special_and_out_of_range_ids(spark):
    id_lists = [None, [], [1, 264, 2], [264, None, 99_999], [258]]
    ids_df = spark.createDataFrame(enumerate(id_lists), "doc_id int, ids array<int>")
    decoded_df = ids_df.withColumn(
        "text", decode(spark, col("ids"), vocabulary_file("piece_bpe_32k.model"))
    )
    assert collect_by_doc_id(decoded_df, "text") == dict(
        enumerate([None, "", "a", "a ⁇  ⁇ ", "\N{REPLACEMENT CHARACTER}"])
    )


def test_segmentations_are_ranked_distinct_and_lossless_on_sample_documents(
    spark, small_tables
):
    processor = SentencePieceProcessor(
        model_file=vocabulary_file("piece_bpe_32k.model")
    )
    rows_by_doc = {}
    for row in (
        plans.best_segmentations(spark, small_tables)
        .toArrow()
        .sort_by("rank")
        .to_pylist()
    ):
        rows_by_doc.setdefault(row["doc_id"], []).append(row)
    for doc_id, text in load_texts(small_tables).items():
        scores = [row["score"] for row in rows_by_doc[doc_id]]
        paths = {tuple(row["ids"]) for row in rows_by_doc[doc_id]}
        assert scores == sorted(scores, reverse=True)
        assert len(paths) == len(scores) and (len(paths) == 3 or len(text) < 9)
        assert set(processor.decode(list(map(list, paths)))) == {text}


def test_texts_without_spaces_are_fully_segmented_and_not_cached():
    model = PieceModel(Path(vocabulary_file("piece_bpe_32k.model")).read_bytes())
    rng = random.Random(0)
    texts = ["".join(rng.choices("漢字かな交じり文the", k=1000)) for _ in range(5)]
    text_indices, ranks, _, paths = zip(*model.segmentations(texts, 3))
    assert ranks == (1, 2, 3) * 5
    assert model.decode(pa.array(paths)).to_pylist() == [
        texts[i].encode() for i in text_indices
    ]
    assert model._remembered_search.cache_info().currsize == 0
