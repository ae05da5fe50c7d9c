"""Score documents with an n-gram model trained on the same corpus and smoothed by deleted interpolation.

A token's probability interpolates a uniform distribution with the maximum-likelihood estimates of every order whose
context was observed. The weights depend on the token's bucket: the highest such order and the log2 of its context
count. They are fitted by expectation-maximisation on training documents temporarily excluded ("deleted") from the
counts; the final model includes those documents. The method follows Jelinek and Mercer (1980).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tillflow.llm.ngram_counts import (
    DELETED,
    RETAINED,
    UNSEEN,
    Block,
    CountLookup,
    NgramCounts,
    count_ngrams,
)
from tillflow.sources.scratch import releasing_shuffles

MAX_ORDER = 3

_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_COUNT_BUCKETS = 64
_RATIO_BUCKETS = 16
# Bin edges are densest near 1, where a ratio has the most influence on a token's mixture.
_RATIO_BOUNDS = 0.5 ** (np.arange(1, _RATIO_BUCKETS) ** 2 / 16)
_TOLERANCE = 1e-5


def score_documents(
    docs: DataFrame, held_out: Column, deleted: Column, order: int = 3, **options: int
) -> DataFrame:
    """Compute each text's log10 probability under a model trained on the documents that are not ``held_out``.

    Tokens are the ASCII-lowercased words plus an end token, so a null or empty text has one token. ``deleted``
    selects the training documents used to fit the weights; null conditions are treated as false. Every row is
    counted and scored regardless of its id. With no training documents, every token has probability 1.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score``
    and ``base_score``, a unigram baseline with add-0.5 smoothing. Training documents score higher than others
    because their own n-grams are included in the counts.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 1 and {MAX_ORDER}")
    counts = count_ngrams(
        docs,
        when(held_out, UNSEEN).when(deleted, DELETED).otherwise(RETAINED),
        order,
        **options,
    )
    weights = fit_weights(counts)
    n_train = counts.tokens_by_part[RETAINED] + counts.tokens_by_part[DELETED]
    n_vocab = counts.vocabulary_size

    def score_block(block: Block, lookup_counts: CountLookup) -> pa.Table:
        freqs = [lookup_counts(n).sum(axis=0) for n in range(1, order + 1)]
        estimates, buckets = _estimate_probabilities(
            freqs, block.lengths, n_train, n_vocab
        )
        interpolated = sum(
            weight[buckets] * estimate for weight, estimate in zip(weights, estimates)
        )
        columns = {
            "doc_id": block.doc_ids,
            "held_out": block.parts == UNSEEN,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(freqs[0] > 0, block.starts, dtype=np.int64),
            "train_tokens": np.full(len(block.lengths), n_train),
            "base_score": np.add.reduceat(
                np.log10((freqs[0] + 0.5) / (n_train + 0.5 * (n_vocab + 1))),
                block.starts,
            ),
            "score": np.add.reduceat(np.log10(interpolated), block.starts),
        }
        return pa.table(columns)

    return counts.map_blocks(score_block, _SCORES_SCHEMA)


def fit_weights(counts: NgramCounts) -> np.ndarray:
    """Fit the interpolation weights, with one row per order (0 is the uniform distribution) and one column per bucket.

    All deleted tokens are used. Tokens in the same bucket with similar ratios between their estimates are binned
    and represented by their mean, so fitting runs on a table of bounded size regardless of the corpus size.
    """
    order = counts.order
    n_train = counts.tokens_by_part[RETAINED]
    n_vocab = counts.vocabulary_size
    names = [f"order_{n}" for n in range(order + 1)]

    def aggregate_block(block: Block, lookup_counts: CountLookup) -> pa.Table:
        deleted = block.parts == DELETED
        freqs = [
            lookup_counts(n)[RETAINED, np.repeat(deleted, block.lengths)]
            for n in range(1, order + 1)
        ]
        estimates, cells = _estimate_probabilities(
            freqs, block.lengths[deleted], n_train, n_vocab
        )
        estimates /= estimates.max(axis=0)
        for ratios in estimates:
            cells = cells * _RATIO_BUCKETS + np.digitize(ratios, _RATIO_BOUNDS)
        cells, cell_indices, sizes = np.unique(
            cells, return_inverse=True, return_counts=True
        )
        sums = {
            name: np.bincount(cell_indices, ratios).astype(float)
            for name, ratios in zip(names, estimates)
        }
        return pa.table({"cell": cells, "size": sizes} | sums)

    binned = counts.map_blocks(
        aggregate_block,
        ", ".join(["cell long", "size long", *(f"{c} double" for c in names)]),
    )
    with releasing_shuffles(binned.sparkSession):
        table = (
            binned.groupBy("cell")
            .agg(*(F.sum(name).alias(name) for name in ["size", *names]))
            .toArrow()
        )
    sizes = table["size"].to_numpy()
    buckets = table["cell"].to_numpy() // _RATIO_BUCKETS ** len(names)
    means = np.array([table[name].to_numpy() for name in names]) / sizes

    weights = np.zeros((order + 1, (order + 1) * _COUNT_BUCKETS))
    for bucket in range(weights.shape[1]):
        max_order, log_count = divmod(bucket, _COUNT_BUCKETS)
        in_bucket = buckets == bucket
        if in_bucket.any() or not log_count:
            weights[: max_order + 1, bucket] = mixture_weights(
                means[: max_order + 1, in_bucket], sizes[in_bucket]
            )
        else:
            weights[:, bucket] = weights[:, bucket - 1]
    return weights


def mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit maximum-likelihood weights for the rows of ``estimates``, given each column's frequency in ``counts``.

    A pseudo-count of one token is split evenly across the rows to keep every weight positive.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    while True:
        expected_counts = weights * (
            estimates @ (counts / (weights @ estimates))
        ) + 1 / len(estimates)
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            return weights


def _estimate_probabilities(
    freqs: list[np.ndarray], doc_lengths: np.ndarray, n_train: int, n_vocab: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of estimates per order and each token's bucket, given counts of the n-grams ending at each token.

    A context's count is that of the (n-1)-gram ending at the previous token. The context of a first token occurs
    once per document, so its count equals that of the end token.
    """
    estimates = np.zeros((len(freqs) + 1, len(freqs[0])))
    estimates[0] = 1 / (n_vocab + 1)
    buckets = np.zeros(len(freqs[0]), np.int64)
    context_counts = np.full(len(freqs[0]), n_train)
    for order, counts in enumerate(freqs, 1):
        np.divide(
            counts, context_counts, out=estimates[order], where=context_counts > 0
        )
        np.copyto(
            buckets,
            order * _COUNT_BUCKETS + np.frexp(context_counts)[1] - 1,
            where=context_counts > 0,
        )
        context_counts = np.roll(counts, 1)
        context_counts[doc_lengths.cumsum() - doc_lengths] = freqs[0][-1:]
    return estimates, buckets
