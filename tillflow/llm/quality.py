"""Document quality scoring with weak supervision, using only built-in Spark functions.

Heuristic labeling rules vote on each text or abstain. A label model estimates their accuracies from their agreement
across the corpus and scores each document by its probability of being good, so a single outlier feature does not
necessarily reject it. Metrics are computed per row; only the vote pattern counts are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillflow.llm.documents import let, select_texts, select_texts_with_row
from tillflow.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from tillflow.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Java's regex whitespace class matches ASCII whitespace only.
_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = "[#*$%&|<>]+"
_WINDOW_WORDS = 8


def assess_quality(
    docs: DataFrame, threshold: float = 0.5, rules: dict[str, Column] | None = None
) -> DataFrame:
    """Return ``doc_id``, the metrics from :func:`with_quality_metrics` and the quality assessment for every row.

    ``base_failed`` flags texts with fewer than 20 words (including null texts) or over 30% of their words in repeats.
    ``objections`` lists the rules that voted against a text, and ``quality`` is the probability that it is good.
    ``kept`` is true if ``quality`` is at least ``threshold`` and ``base_failed`` is false. Duplicate rows are each
    counted and get the same result, and ids may be null. ``rules`` overrides :func:`standard_rules`.
    """
    return _apply_quality_rules(
        with_quality_metrics(select_texts(docs)).drop("text"), threshold, rules
    )


def filter_by_quality(
    docs: DataFrame, threshold: float = 0.5, rules: dict[str, Column] | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`assess_quality`, unchanged."""
    return (
        _apply_quality_rules(
            with_quality_metrics(select_texts_with_row(docs)).drop("text"),
            threshold,
            rules,
        )
        .filter("kept")
        .select("row.*")
    )


def vote(good: Column, bad: Column) -> Column:
    """Build a rule's vote column. The rule abstains where both conditions are false or null."""
    return when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def standard_rules() -> dict[str, Column]:
    """Return the default labeling rules over the :func:`with_quality_metrics` columns, keyed by name.

    No rule needs a word list, so they apply to any script that separates words with spaces.
    """

    def ratio(numerator: str, denominator: str | Column = "n_words") -> Column:
        return try_divide(numerator, denominator)

    def prefer_low(
        value: Column, good_threshold: float, bad_threshold: float
    ) -> Column:
        return vote(value <= good_threshold, value > bad_threshold)

    def prefer_high(
        value: Column, good_threshold: float, bad_threshold: float
    ) -> Column:
        return vote(value >= good_threshold, value < bad_threshold)

    mean_word_length = ratio("word_chars")
    has_enough_words = col("n_words") >= 50
    return {
        "symbols": prefer_low(ratio("n_symbols"), 0.03, 0.1),
        "non_letters": prefer_low(ratio("n_non_letters", "word_chars"), 0.1, 0.25),
        "words_without_letters": prefer_low(ratio("n_letterless_words"), 0.05, 0.2),
        "plain_words": prefer_high(1 - ratio("n_odd_words"), 0.85, 0.6),
        "capitals": prefer_low(ratio("n_capitals", "word_chars"), 0.15, 0.4),
        "exclamations": prefer_low(ratio("n_exclamations"), 0.03, 0.2),
        "word_length": vote(
            mean_word_length.between(3.5, 9), ~mean_word_length.between(2.5, 12)
        ),
        "short_words": prefer_high(
            when(has_enough_words, ratio("n_short_words")), 0.1, 0.02
        ),
        "vocabulary": prefer_high(
            when(has_enough_words, ratio("n_distinct_words", sqrt("n_words"))), 4, 2.5
        ),
        "repeated_lines": prefer_low(ratio("n_dup_lines", "n_lines"), 0.1, 0.3),
        "repeated_passages": prefer_low(ratio("n_repeat_words"), 0.1, 0.25),
    }


def with_quality_metrics(texts: DataFrame) -> DataFrame:
    """Add count metrics computed over the full ``text`` of each row. Words are delimited by ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_symbols`` the ``#*$%&|<>`` characters, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in 8-grams repeated within the text.
    Odd words contain characters other than letters and prose punctuation; short words have at most three letters.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    candidate_text = col("marked")

    def count_matching_chars(pattern: str) -> Column:
        return length(
            array_join(regexp_extract_all(candidate_text, lit(pattern), 0), "")
        )

    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matching_chars(_SYMBOL_PATTERN),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_non_letters": count_matching_chars(r"[^\p{L}\s\p{M}]+"),
        "n_capitals": count_matching_chars(r"\p{Lu}+"),
        "n_exclamations": count_matching_chars("!+"),
        "n_letterless_words": regexp_count(
            candidate_text, lit(r"\s[^\p{L}\s]++(?!\S)")
        ),
        "n_odd_words": regexp_count(
            candidate_text, lit(r"""[^\p{L}\s.,;:?'"()\p{M}\p{Pd}\p{Pi}\p{Pf}]\S*""")
        ),
        "n_short_words": regexp_count(
            concat(lit(" "), text), lit(r"\s\p{L}{1,3}+(?!\S)")
        ),
    }
    helper_columns = {
        "words": regexp_extract_all(text, lit(_WORD_PATTERN), 0),
        "lines": F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
        # Words of only lowercase letters affect few metrics, so scan just the rest, each with its leading whitespace.
        "marked": array_join(
            regexp_extract_all(concat(lit(" "), text), lit(r"\s\p{Ll}*+\S++"), 0), ""
        ),
    }
    metric_columns = [
        metric.cast("long").alias(name) for name, metric in metrics.items()
    ]
    return texts.withColumns(helper_columns).select(*texts.columns, *metric_columns)


def _apply_quality_rules(
    metrics_df: DataFrame, threshold: float, rules: dict[str, Column] | None
) -> DataFrame:
    rules = rules or standard_rules()
    votes_df = materialize(metrics_df).withColumn("votes", array(*rules.values()))
    quality = fit_label_model(votes_df, len(rules)).probability(col("votes"))
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (quality >= threshold),
        "quality": quality,
        "objections": F.filter(lit(list(rules)), lambda _, i: col("votes")[i] == BAD),
    }
    return votes_df.withColumns(result_columns).drop("votes")


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by n-grams that repeat within one text. N-grams are compared by 64-bit hash."""

    def combine_hashes(halves: Column, width: int) -> Column:
        count = greatest(size(halves) - width, lit(0))
        return zip_with(
            F.slice(halves, 1, count),
            F.slice(halves, width + 1, count),
            lambda a, b: xxhash64(a, b),
        )

    # Each slice copies the whole array, so build n-gram hashes from their halves instead of slicing out every n-gram.
    ngram_hashes = let(
        let(combine_hashes(words, 1), lambda bigrams: combine_hashes(bigrams, 2)),
        lambda fourgrams: combine_hashes(fourgrams, 4),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        ngrams = transform(
            hashes,
            lambda ngram_hash, i: struct(ngram_hash.alias("hash"), i.alias("start")),
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )

    return let(ngram_hashes, count_repeated_words)
