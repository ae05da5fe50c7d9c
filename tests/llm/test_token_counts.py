"""Test the token-counting automaton against naive greedy matching and a WordPiece tokenizer."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    load_texts,
    vocabulary_file,
)
from tillflow.llm import plans
from tillflow.llm.token_counts import PieceCounter, count_tokens, read_pieces


def greedy_count(word: bytes, pieces: set[bytes], max_piece_length: int = 130) -> int:
    remaining, count = b" " + word, 0
    while remaining:
        size = next(
            (
                size
                for size in range(min(len(remaining), max_piece_length), 0, -1)
                if remaining[:size] in pieces
            ),
            0,
        )
        if not size:
            return 0
        remaining, count = remaining[size:], count + 1
    return count


def greedy_totals(texts: dict, pieces: set[bytes]) -> dict:
    counts_by_doc = {
        doc_id: [greedy_count(word, pieces) for word in (text or "").encode().split()]
        for doc_id, text in texts.items()
    }
    return {
        doc_id: (len(counts), sum(counts) + counts.count(0), counts.count(0))
        for doc_id, counts in counts_by_doc.items()
    }


@settings(database=None, max_examples=500)
@given(
    st.sets(st.from_regex(rb"\A ?[ab]{0,4}\Z"), max_size=25),
    st.from_regex(rb"\A[ab]{1,14}\Z"),
)
def test_automaton_count_matches_greedy_reference(pieces, word):
    assert PieceCounter(pieces).count(word) == greedy_count(word, pieces)


def test_counts_match_wordpiece_tokenizer(spark, path):
    initial_pieces = [
        "the",
        "a",
        "an",
        "ber",
        "berci",
        "c",
        "d",
        "for",
        "hin",
        "is",
        "isor",
        "o",
        "pa",
        "su",
    ]
    continuation_pieces = [
        *"abcehinorsué,.",
        "an",
        "anber",
        "ber",
        "el",
        "for",
        "hin",
        "ko",
        "lu",
        "pa",
        "ret",
        "retret",
    ]
    vocabulary = [
        "[UNK]",
        *initial_pieces,
        *(f"##{piece}" for piece in continuation_pieces),
    ]
    tokenizer = Tokenizer(
        models.WordPiece(
            {piece: token_id for token_id, piece in enumerate(vocabulary)},
            unk_token="[UNK]",
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(path("pieces.json"))
    texts = [generate_text(seed, 300) for seed in range(20)]
    counts_df = count_tokens(documents(spark, texts), read_pieces(path("pieces.json")))
    expected = [
        (len(encoding.ids), encoding.ids.count(0))
        for encoding in tokenizer.encode_batch(texts)
    ]
    assert collect_by_doc_id(counts_df, "n_tokens", "n_unknown") == dict(
        enumerate(expected)
    )


def test_counts_edge_case_texts_and_long_words_without_truncation(spark):
    texts = [*EDGE_CASE_TEXTS, "ab" * 10_000, "-" * 999]
    pieces = read_pieces(vocabulary_file("byte_bpe_50k.json"))
    counts_df = count_tokens(documents(spark, texts), pieces)
    assert collect_by_doc_id(
        counts_df, "n_words", "n_tokens", "n_unknown"
    ) == greedy_totals(dict(enumerate(texts)), set(pieces))


def test_counts_match_reference_on_sample_documents(spark, small_tables):
    expected = greedy_totals(
        load_texts(small_tables), set(read_pieces(vocabulary_file("byte_bpe_50k.json")))
    )
    assert (
        collect_by_doc_id(
            plans.word_piece_counts(spark, small_tables),
            "n_words",
            "n_tokens",
            "n_unknown",
        )
        == expected
    )


def test_rejects_vocabulary_with_end_of_word_markers():
    with pytest.raises(ValueError, match="neither"):
        read_pieces(vocabulary_file("word_bpe_49k.json"))
