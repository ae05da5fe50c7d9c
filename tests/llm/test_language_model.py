"""Test the n-gram model against a count-based reference with deleted interpolation fitted on individual tokens."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, load_texts
from tillflow.llm import plans
from tillflow.llm.language_model import mixture_weights, score_documents


def trigrams(text: str | None) -> list[tuple]:
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    def __init__(self, texts: list):
        ngrams = [
            ngram[start:]
            for text in texts
            for ngram in trigrams(text)
            for start in range(3)
        ]
        self.counts = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.counts)

    def estimates(self, ngram: tuple, vocab_size: int) -> tuple[tuple, list[float]]:
        suffixes = [
            ngram[start:] for start in (2, 1, 0) if self.contexts[ngram[start:-1]]
        ]
        bucket = len(suffixes), self.contexts[suffixes[-1][:-1]].bit_length()
        return bucket, [
            1 / (vocab_size + 1),
            *(self.counts[suffix] / self.contexts[suffix[:-1]] for suffix in suffixes),
        ]


def generate_markov_texts(num_texts: int) -> list[str]:
    """Generate texts in which most words are determined by the previous two."""
    rng, texts = random.Random(0), []
    for _ in range(num_texts):
        words = [rng.randrange(30), rng.randrange(30)]
        for _ in range(rng.randrange(60)):
            words.append(
                (3 * words[-2] + words[-1]) % 30
                if rng.random() < 0.7
                else int(rng.paretovariate(0.5))
            )
        texts.append(" ".join(f"W{word}" for word in words))
    return texts


def score_texts(spark, texts: list, **options):
    return score_documents(
        documents(spark, texts),
        col("doc_id") % 5 == 1,
        col("doc_id") % 5 == 0,
        **options,
    )


def test_recovers_known_mixture_weights():
    components = np.array(
        [[0.7, 0.2, 0.1, 0.0], [0.1, 0.1, 0.2, 0.6], [0.0, 0.9, 0.1, 0.0]]
    )
    observed = 1e6 * np.array([0.5, 0.3, 0.2]) @ components
    assert mixture_weights(components, observed) == pytest.approx(
        [0.5, 0.3, 0.2], abs=1e-3
    )


def test_scores_match_reference_regardless_of_block_and_shard_size(spark):
    texts = [*EDGE_CASE_TEXTS, *generate_markov_texts(600)]
    final_model = ReferenceModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 5 != 1]
    )
    tuning_model = ReferenceModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 5 > 1]
    )
    events = defaultdict(list)
    for ngram in (ngram for text in texts[::5] for ngram in trigrams(text)):
        bucket, estimates = tuning_model.estimates(ngram, final_model.vocabulary)
        events[bucket].append(estimates)
    weights = {
        bucket: mixture_weights(np.array(rows).T, np.ones(len(rows)))
        for bucket, rows in events.items()
    }

    def log_probability(ngram: tuple) -> float:
        (order, count_bits), estimates = final_model.estimates(
            ngram, final_model.vocabulary
        )
        fitted_weights = [
            weights[order, bits]
            for bits in range(count_bits, 0, -1)
            if (order, bits) in weights
        ]
        return math.log10(
            fitted_weights[0] @ estimates if fitted_weights else np.mean(estimates)
        )

    baseline = collect_by_doc_id(score_texts(spark, texts), "score")
    expected = {
        doc_id: sum(map(log_probability, trigrams(text)))
        for doc_id, text in enumerate(texts)
    }
    assert baseline == pytest.approx(expected, 0.02)
    assert collect_by_doc_id(
        score_texts(spark, texts, block_bytes=3000, shard_size=500, passes=2), "score"
    ) == pytest.approx(baseline)


def test_higher_ngram_order_improves_held_out_scores(spark):
    def sum_held_out_scores(order: int):
        held_out_df = score_texts(
            spark, generate_markov_texts(1500), order=order
        ).filter("held_out")
        return held_out_df.groupBy().sum("score", "base_score").first()

    (bigram_score, unigram_score), (trigram_score, _) = sum_held_out_scores(
        2
    ), sum_held_out_scores(3)
    assert trigram_score > 0.85 * bigram_score > 0.9 * unigram_score


def test_log_probabilities_are_zero_without_training_documents(spark):
    scores_df = score_documents(documents(spark, ["a b", None]), lit(True), lit(False))
    assert sorted(map(tuple, scores_df.collect())) == [
        (0, True, 3, 0, 0, 0.0, 0.0),
        (1, True, 1, 0, 0, 0.0, 0.0),
    ]


def test_sample_corpus_matches_reference_counts_and_beats_unigram_baseline(
    spark, small_tables
):
    tokens = {
        doc_id: [ngram[2] for ngram in trigrams(text)]
        for doc_id, text in load_texts(small_tables).items()
    }
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    rows = plans.language_model_scores(spark, small_tables).collect()
    total = train_counts.total()
    assert sorted(row.doc_id for row in rows) == sorted(tokens)
    for row in rows:
        token_counts = [train_counts[token] for token in tokens[row.doc_id]]
        base_score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(train_counts) + 1)))
            for count in token_counts
        )
        assert row[1:6] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
            pytest.approx(base_score, 1e-10),
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
