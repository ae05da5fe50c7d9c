"""Test substring deduplication against brute-force window counts, and run merging against a full sort."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    load_texts,
)
from tillflow.llm import plans, suffix_runs
from tillflow.llm.anchors import Windows, deduplicate_anchors
from tillflow.llm.batches import lengths_to_offsets
from tillflow.llm.repeats import remove_repeated_spans, deduplicate_substrings
from tillflow.llm.suffix_runs import (
    common_prefix,
    decode_run,
    encode_run,
    merge_runs,
    with_lcps,
)

STRINGS = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"abababababababababab"]), max_size=30
).map(b"".join)


def reference_remove_repeats(
    texts: list[bytes], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and the remaining bytes for each text."""
    counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    results = []
    for text in texts:
        keep_mask = bytearray([1] * len(text))
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                keep_mask[i : i + length] = bytes(length)
        results.append(
            (
                [run.span() for run in re.finditer(b"\0+", keep_mask)],
                bytes(compress(text, keep_mask)),
            )
        )
    return results


def reference_repeated_passages(
    texts: list[bytes], n_words: int
) -> list[list[tuple[int, int]]]:
    """Return the maximal byte spans covered by repeated word n-grams for each text."""
    tokenized = [tuple(text.split()) for text in texts]
    counts = Counter(
        words[i : i + n_words]
        for words in tokenized
        for i in range(len(words) - n_words + 1)
    )
    results = []
    for text, words in zip(texts, tokenized):
        word_spans, keep_mask = [
            word.span() for word in re.finditer(rb"\S+", text)
        ], bytearray([1] * len(words))
        for i in range(len(words) - n_words + 1):
            if counts[words[i : i + n_words]] > 1:
                keep_mask[i : i + n_words] = bytes(n_words)
        results.append(
            [
                (word_spans[run.start()][0], word_spans[run.end() - 1][1])
                for run in re.finditer(b"\0+", keep_mask)
            ]
        )
    return results


def texts_with_short_passages() -> list[str | None]:
    def passage(prefix: str, n_words: int, sep: str = " ") -> str:
        return sep.join(f"{prefix}{i}" for i in range(n_words))

    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, seed)} {seed} {passage('é', 55)} {seed} {generate_text(seed + 999, 30)}"
            for seed in range(200)
        ),
        *(
            f"{marker} {passage('a', 49)} {marker} {passage('b', 50)} {marker}"
            for marker in "12"
        ),
        *(passage("c\xa0\x1c", 50, sep) for sep in (" ", "\r\n", "\t\v\f ")),
        *(
            f"{marker}{'x' * 300}{passage('d', 60)}{marker} {marker} {passage('e', 52)}"
            for marker in "12"
        ),
        *(f"{marker} {passage('long' * 20, 6)} {marker}" for marker in "12"),
        f" {passage('f', 50)} between {passage('f', 50)} ",
        "g " * 50,
        "h " * 51,
        f"{generate_text(301, 20_000)} {passage('b', 50)}",
    ]


def collect_anchors(windows: Windows, texts: list[bytes]) -> list:
    doc_keys = [(doc_id, 0) for doc_id in range(len(texts))]
    return list(
        windows.anchors(
            b"".join(texts), lengths_to_offsets([len(text) for text in texts]), doc_keys
        )
    )


@settings(database=None)
@given(st.lists(st.lists(STRINGS, max_size=8), max_size=9))
def test_merged_runs_are_sorted_with_correct_lcps(runs):
    encoded_runs = [
        encode_run(with_lcps((string, string[::-1]) for string in sorted(run)))
        for run in runs
    ]
    ordered = sorted(string for run in runs for string in run)
    lcps = [len(os.path.commonprefix(pair)) for pair in zip([b"", *ordered], ordered)]
    expected = [(lcp, string, string[::-1]) for lcp, string in zip(lcps, ordered)]
    assert list(merge_runs([decode_run(run) for run in encoded_runs])) == expected


def test_merge_scans_shared_prefix_once_per_run(monkeypatch):
    bytes_scanned = []

    def common_prefix_spy(a: bytes, b: bytes, known_lcp: int) -> int:
        bytes_scanned.append(common_prefix(a, b, known_lcp) - known_lcp)
        return known_lcp + bytes_scanned[-1]

    rng = random.Random(0)
    runs = [
        list(
            with_lcps(sorted((b"x" * 1000 + rng.randbytes(4), b"") for _ in range(200)))
        )
        for _ in range(8)
    ]
    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    assert len(list(merge_runs(list(map(iter, runs))))) == 1600
    assert sum(bytes_scanned) < 8 * 1000


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(STRINGS, max_size=5), st.sampled_from([8, 13, 30]), st.integers(0, 3))
def test_anchors_find_exact_repeats_regardless_of_hot_key_splits(
    texts, length, split_rounds
):
    windows, hot_keys = Windows(length), frozenset()
    anchors = collect_anchors(windows, texts)
    for _ in range(split_rounds):
        hot_keys |= {
            key
            for key in map(windows.route, windows.avoiding(hot_keys, anchors))
            if key % 3
        }
    spans = []
    distinct = list(
        deduplicate_anchors(sorted(windows.avoiding(hot_keys, anchors)), spans)
    )
    for bucket in range(5):
        spans += windows.repeats(
            with_lcps(
                anchor for anchor in distinct if windows.route(anchor) % 5 == bucket
            )
        )
    expected = [
        (doc_id, span)
        for doc_id, (doc_spans, _) in enumerate(reference_remove_repeats(texts, length))
        for span in doc_spans
    ]
    covered = {
        (doc_id, offset)
        for doc_id, _, start, end in spans
        for offset in range(start, end)
    }
    assert covered == {
        (doc_id, offset) for doc_id, span in expected for offset in range(*span)
    }


def test_splitting_hot_keys_reduces_skew_from_frequent_passage():
    windows = Windows(400)
    passage = generate_text(0, 80)
    texts = [
        generate_text(seed, 90) + passage + generate_text(seed + 999, 90)
        for seed in range(600)
    ]
    anchors = collect_anchors(windows, [text.encode() for text in texts])

    def count_by_key(hot_keys: frozenset) -> Counter:
        return Counter(
            map(
                windows.route,
                deduplicate_anchors(sorted(windows.avoiding(hot_keys, anchors)), []),
            )
        )

    hot_keys = frozenset()
    assert max(count_by_key(hot_keys).values()) > 500
    for _ in range(5):
        hot_keys |= {key for key, count in count_by_key(hot_keys).items() if count > 50}
    assert max(count_by_key(hot_keys).values()) <= 50


@pytest.mark.parametrize(
    ("length", "tuning"), [(400, {}), (40, {"bucket_bytes": 20_000, "fan_out": 3})]
)
def test_removes_injected_and_edge_case_repeats_exactly(spark, length, tuning):
    passage = generate_text(0, 100)
    letters = "".join(random.Random(0).choices("abcdefgh", k=2 * length))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(seed, 60) + passage + generate_text(seed + 999, 60)
            for seed in range(1, 200)
        ),
        *[generate_text(300, 200)] * 3,
        *(f"{marker}{letters[:length]}{marker}" for marker in "12"),
        *(f"{marker}{letters[length + 1 :]}{marker}" for marker in "12"),
        "z" * length,
        "y" * (length + 1),
        "ab" * 5000,
        generate_text(301, 20_000) + generate_text(301, 100),
    ]
    actual = collect_by_doc_id(
        remove_repeated_spans(documents(spark, texts), length, **tuning),
        "spans",
        "kept",
    )
    for doc_id, (spans, remaining) in enumerate(
        reference_remove_repeats([(text or "").encode() for text in texts], length)
    ):
        assert actual[doc_id] == (
            [{"start": start, "end": end} for start, end in spans],
            remaining,
        )


def test_repeat_removal_matches_reference_on_sample_documents(spark, small_tables):
    texts = {doc_id: text.encode() for doc_id, text in load_texts(small_tables).items()}
    expected = {
        doc_id: (
            len(text),
            len(text) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in zip(
            texts.items(), reference_remove_repeats(list(texts.values()), 400)
        )
    }
    report_df = plans.repeated_passages(spark, small_tables)
    assert (
        collect_by_doc_id(report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
    assert np.count_nonzero([removed for _, removed, _, _ in expected.values()]) > 100


def test_deduplication_respects_character_boundaries_and_keeps_duplicate_ids_separate(
    spark,
):
    shared = "twenty bytes in both"
    docs_df = documents(
        spark,
        [f"1é{shared}漢2", f"3ĩ{shared}漣4", "untouched", None],
        [7, 7, None, None],
    )
    assert Counter(
        map(tuple, deduplicate_substrings(docs_df, 20).collect())
    ) == Counter([(7, "12"), (7, "34"), (None, "untouched"), (None, None)])


def test_removes_both_word_and_byte_level_repeats(spark):
    texts = texts_with_short_passages()
    encoded = [(text or "").encode() for text in texts]
    actual = collect_by_doc_id(
        deduplicate_substrings(documents(spark, texts), 400, words=50), "text"
    )
    for doc_id, ((spans, _), passages) in enumerate(
        zip(
            reference_remove_repeats(encoded, 400),
            reference_repeated_passages(encoded, 50),
        )
    ):
        removed_offsets = {
            offset for span in spans + passages for offset in range(*span)
        }
        remaining = bytes(
            byte
            for offset, byte in enumerate(encoded[doc_id])
            if offset not in removed_offsets
        )
        assert actual[doc_id] == (texts[doc_id] and remaining.decode(errors="ignore"))


def test_report_counts_passage_bytes_separately_from_removed_bytes(spark, tmp_path):
    texts = texts_with_short_passages()
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_doc_id(
        plans.repeated_passages(spark, str(tmp_path)), "kept_sha256", "n_passage_bytes"
    )
    encoded = [(text or "").encode() for text in texts]
    for doc_id, ((_, remaining), passages) in enumerate(
        zip(
            reference_remove_repeats(encoded, 400),
            reference_repeated_passages(encoded, 50),
        )
    ):
        assert actual[doc_id] == (
            hashlib.sha256(remaining).hexdigest(),
            sum(end - start for start, end in passages),
        )
