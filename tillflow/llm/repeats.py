"""Exact substring deduplication using a sparse suffix array built with a distributed merge sort.

Each task sorts the anchored suffixes of its texts (see :mod:`anchors`) and sends a front-coded run to each bucket.
Each bucket merges its runs with a loser tree (see :mod:`suffix_runs`), producing its partition of the suffix array
and the longest common prefix (LCP) lengths, then scans them for repeats. Suffixes are hash-partitioned by the prefix
that any two matching suffixes must share. With many buckets, the shuffle uses multiple levels to keep runs long.
Word windows are handled by a second pass of the same algorithm (see :mod:`word_windows`).
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from tillflow.llm.anchors import (
    Anchor,
    Span,
    Windows,
    get_left_context,
    deduplicate_anchors,
)
from tillflow.llm.batches import split_by_text_size, from_binary
from tillflow.llm.documents import (
    DOC_KEY,
    apply_text_edits,
    join_on_doc_key,
    let,
    get_shuffle_partitions,
    select_texts,
    select_texts_with_row,
    with_doc_key,
)
from tillflow.llm.suffix_runs import (
    Entry,
    decode_run,
    encode_run,
    merge_runs,
    with_lcps,
)
from tillflow.llm.word_windows import CODE_BYTES, WordWindows, byte_ranges
from tillflow.sources.scratch import Scratch, materialize, releasing_shuffles

# A message holds either a sorted run or spans that are already known to repeat.
_MESSAGE_SCHEMA = "bucket int, sender long, run binary, settled binary"
_SPAN_COLUMNS = [*DOC_KEY, "start", "end"]
_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_ANCHORS_PER_SORT = 65_536
_SPANS_PER_MESSAGE = 256
_MAX_HOT_ROUTES = 1 << 18
_SAMPLES_PER_HOT_ROUTE = 32


def remove_repeated_spans(
    docs: DataFrame, length: int = 400, words: int | None = None, **options: int
) -> DataFrame:
    """Remove all repeated windows from each UTF-8 text and return ``(doc_id, n_bytes, spans, kept)``.

    A window is any ``length`` consecutive bytes of one text. Every occurrence is removed, including overlapping ones
    and those within a single text. ``spans`` holds the maximal removed ranges ``(start, end)`` in order, and ``kept``
    the remaining bytes. Null texts are treated as empty. Every row is counted and returned regardless of its id, so
    duplicate rows count as repeats of each other.
    If ``words`` is set, a final ``passages`` column holds the byte ranges covered by repeated word n-grams of that
    size. This function only reports them; :func:`deduplicate_substrings` also removes them.
    """
    spans_df = _with_spans(select_texts(docs), length, words, **options)
    remaining_bytes = let(
        col("text").cast("binary"),
        lambda data: _bytes_outside_ranges(data, col("spans.start"), col("spans.end")),
    )
    n_bytes = octet_length("text").cast("long")
    passage_columns = [] if words is None else ["passages"]
    return spans_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "spans",
        remaining_bytes.alias("kept"),
        *passage_columns,
    )


def deduplicate_substrings(
    docs: DataFrame, length: int = 400, words: int | None = None
) -> DataFrame:
    """Return every row of ``docs`` with the text left by :func:`remove_repeated_spans`, even if it is empty.

    If ``words`` is set, repeated word n-grams of that size are also removed, regardless of their byte length or the
    whitespace between the words. Both kinds of repeats are detected independently on the original input.
    Partially covered characters are removed entirely. Rows without repeats are unchanged, including null texts.
    """

    def remove_spans(data: Column) -> Column:
        starts = transform(
            "spans.start", lambda start: _snap_to_char_boundary(data, start, -1)
        )
        ends = transform("spans.end", lambda end: _snap_to_char_boundary(data, end, 1))
        return _bytes_outside_ranges(data, starts, ends).cast("string")

    spans_df = _with_spans(select_texts_with_row(docs), length, words)
    if words is not None:
        spans_df = _with_merged_spans(spans_df, concat("spans", "passages"))
    remaining_text = let(make_valid_utf8("row.text").cast("binary"), remove_spans)
    return apply_text_edits(spans_df, when(size("spans") > 0, remaining_text))


def find_repeated_spans(
    keyed_df: DataFrame,
    length: int,
    bucket_bytes: int = 8 << 20,
    fan_out: int = 512,
    in_words: bool = False,
) -> DataFrame:
    """Return ``(doc, content, start, end)`` byte ranges, possibly overlapping, that exactly cover the repeated windows.

    ``keyed_df`` needs a ``text`` column and a numeric key ``(doc, content)`` that identifies each text. Each task
    merges the suffixes of about ``bucket_bytes`` of text and writes to at most roughly ``fan_out`` buckets.
    If ``in_words`` is set, both ``length`` and the ranges are measured in words instead of bytes.
    """
    windows = WordWindows(length * CODE_BYTES) if in_words else Windows(length)
    windows_per_text = greatest(
        octet_length("text") - windows.shortest_text + 1, lit(0)
    )
    num_windows = keyed_df.agg(F.sum(windows_per_text)).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(keyed_df), math.ceil(num_windows / bucket_bytes)
    )
    num_levels = max(1, math.ceil(math.log(num_buckets, fan_out)))
    level_fan_out = math.ceil(num_buckets ** (1 / num_levels))
    hot_routes = _broadcast_hot_routes(
        keyed_df, windows, 2 * num_windows / windows.reach, num_buckets
    )

    def sort_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _route_anchors(batches, windows, hot_routes.value)
        while chunk := sorted(islice(anchors, _ANCHORS_PER_SORT)):
            yield _build_bucket_messages(windows, chunk, [], level_fan_out)

    def merge_and_repartition(messages_df: DataFrame, level: int) -> DataFrame:
        def merge_and_split(messages: pa.Table) -> pa.Table:
            anchors = (
                (suffix, tag) for _, suffix, tag in _merge_received_runs(messages)
            )
            return pa.Table.from_batches(
                [
                    _build_bucket_messages(
                        windows,
                        anchors,
                        _decode_resolved_spans(messages),
                        level_fan_out ** (level + 1),
                    )
                ]
            )

        salted_df = messages_df.withColumn(
            "share", col("sender") % level_fan_out ** (num_levels - level)
        )
        return salted_df.groupBy("bucket", "share").applyInArrow(
            merge_and_split, _MESSAGE_SCHEMA
        )

    def merge_and_scan(messages: pa.Table) -> pa.Table:
        spans = _merge_spans(
            [
                *windows.repeats(_merge_received_runs(messages)),
                *_decode_resolved_spans(messages),
            ]
        )
        return pa.table(list(spans.T), _SPAN_COLUMNS)

    messages_df = keyed_df.mapInArrow(sort_locally, _MESSAGE_SCHEMA)
    for level in range(1, num_levels):
        messages_df = merge_and_repartition(messages_df, level)
    partitioned_df = messages_df.repartitionById(level_fan_out**num_levels, "bucket")
    spans_df = partitioned_df.groupBy("bucket").applyInArrow(
        merge_and_scan, ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
    )
    word_bounds = {
        "start": ceil(col("start") / CODE_BYTES),
        "end": floor(col("end") / CODE_BYTES),
    }
    return spans_df.withColumns(word_bounds) if in_words else spans_df


def _with_spans(
    texts: DataFrame, length: int, words: int | None = None, **options: int
) -> DataFrame:
    """Add ``spans``, plus ``passages`` if ``words`` is set. Duplicate rows share a join key and get the same ranges."""

    @arrow_udf(from_arrow_type(_RANGES_TYPE))
    def to_byte_ranges(data: pa.Array, word_ranges: pa.Array) -> pa.Array:
        rows = enumerate(word_ranges.to_pylist())
        return pa.array(
            [
                byte_ranges(data[i].as_py(), ranges) if ranges else []
                for i, ranges in rows
            ],
            _RANGES_TYPE,
        )

    spans_df = _spans_per_text(texts, length, **options)
    columns = {"spans": coalesce("spans", array())}
    if words is not None:
        passages_df = _spans_per_text(
            texts, words, in_words=True, **options
        ).withColumnRenamed("spans", "passages")
        spans_df = spans_df.join(passages_df, DOC_KEY, "full")
        columns["passages"] = to_byte_ranges(
            when(isnotnull("passages"), col("text").cast("binary")), "passages"
        )
    return join_on_doc_key(texts, spans_df, "left").withColumns(columns)


def _spans_per_text(texts: DataFrame, length: int, **options: int) -> DataFrame:
    """Materialize ``(doc, content, spans)`` so that this pass's shuffle data is released before the next pass."""
    with releasing_shuffles(texts.sparkSession):
        spans_df = find_repeated_spans(
            with_doc_key(texts).select(*DOC_KEY, "text"), length, **options
        )
        ranges_df = spans_df.groupBy(DOC_KEY).agg(
            collect_set(struct("start", "end")).alias("ranges")
        )
        return materialize(
            _with_merged_spans(ranges_df, col("ranges")).select(*DOC_KEY, "spans")
        )


def _with_merged_spans(df: DataFrame, ranges: Column) -> DataFrame:
    """Set ``spans`` to the sorted ``ranges``, merging overlapping or adjacent ones."""
    bounds_df = df.withColumns(
        {"starts": sort_array(ranges["start"]), "ends": sort_array(ranges["end"])}
    )
    starts, ends = col("starts"), col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    spans = zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return bounds_df.withColumn("spans", spans).drop("starts", "ends")


def _bytes_outside_ranges(data: Column, starts: Column, ends: Column) -> Column:
    """Return the bytes of ``data`` outside the given sorted ranges."""
    gap_starts = array_prepend(ends, lit(0).cast("long"))
    gap_ends = array_append(starts, F.length(data).cast("long"))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def _snap_to_char_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the UTF-8 character boundary nearest to ``position`` in the given ``direction``."""
    boundary = position + 3 * direction
    for steps in (2, 1, 0):
        is_continuation_byte = substring(
            data, position + steps * direction + 1, 1
        ).between(b"\x80", b"\xbf")
        boundary = when(is_continuation_byte, boundary).otherwise(
            position + steps * direction
        )
    return boundary


def _broadcast_hot_routes(
    keyed_df: DataFrame, windows: Windows, num_anchors: float, num_buckets: int
) -> Broadcast:
    """Broadcast the routes with enough distinct anchors to fill half a bucket, e.g. from a widely quoted line.

    Hot routes are estimated from a sample and affect only partitioning, never the results. The threshold is at least
    a fixed fraction of all anchors, which bounds the routes per round; an offset range can be split at most eight times.
    """
    threshold = max(
        num_anchors / min(2 * num_buckets, _MAX_HOT_ROUTES), _SAMPLES_PER_HOT_ROUTE
    )
    broadcast = keyed_df.sparkSession.sparkContext.broadcast
    previous_routes = latest_routes = frozenset()
    with Scratch(keyed_df.sparkSession) as scratch:
        sample_df = scratch.keep(
            keyed_df.sample(_SAMPLES_PER_HOT_ROUTE / threshold, seed=0)
        )
        while (
            new_routes := _find_frequent_routes(
                sample_df, windows, broadcast((previous_routes, latest_routes))
            )
            - previous_routes
            - latest_routes
        ):
            previous_routes, latest_routes = previous_routes | latest_routes, frozenset(
                new_routes
            )
    return broadcast(previous_routes | latest_routes)


def _find_frequent_routes(
    sample_df: DataFrame, windows: Windows, hot_routes: Broadcast
) -> set[int]:
    """Find hot routes in the sample. After the first round, count only anchors split from the latest hot routes."""

    def compute_route_digests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_routes, latest_routes = hot_routes.value
        anchors = _route_anchors(batches, windows, previous_routes)
        if latest_routes:
            anchors = windows.avoiding(
                latest_routes,
                (
                    anchor
                    for anchor in anchors
                    if windows.route(anchor) in latest_routes
                ),
            )
        while chunk := list(islice(anchors, _ANCHORS_PER_SORT)):
            digests = (
                xxh3_64_intdigest(get_left_context(tag) + suffix, len(suffix)) >> 1
                for suffix, tag in chunk
            )
            distinct_pairs = np.array(
                list(set(zip(map(windows.route, chunk), digests)))
            )
            yield pa.record_batch(list(distinct_pairs.T), ["route", "digest"])

    counts_df = (
        sample_df.mapInArrow(compute_route_digests, "route long, digest long")
        .distinct()
        .groupBy("route")
        .count()
    )
    frequent_df = counts_df.where(col("count") > _SAMPLES_PER_HOT_ROUTE).orderBy(
        desc("count"), "route"
    )
    return {row.route for row in frequent_df.limit(_MAX_HOT_ROUTES).collect()}


def _route_anchors(
    batches: Iterable[pa.RecordBatch], windows: Windows, hot_routes: frozenset[int]
) -> Iterator[Anchor]:
    for batch in split_by_text_size(batches):
        data, offsets = windows.spelled(batch["text"])
        doc_keys = list(zip(batch["doc"].to_pylist(), batch["content"].to_pylist()))
        yield from windows.avoiding(
            hot_routes, windows.anchors(data, offsets, doc_keys)
        )


def _build_bucket_messages(
    windows: Windows,
    sorted_anchors: Iterable[Anchor],
    resolved_spans: list[Span],
    num_buckets: int,
) -> pa.RecordBatch:
    """Partition sorted anchors into one run per bucket. Duplicates are resolved here, so a run has at most one copy."""
    runs: dict[int, list[Anchor]] = defaultdict(list)
    for anchor in deduplicate_anchors(sorted_anchors, resolved_spans):
        runs[windows.route(anchor) % num_buckets].append(anchor)
    encoded_runs = [encode_run(with_lcps(run)) for run in runs.values()]
    spans = _merge_spans(resolved_spans)
    encoded_spans = [
        spans[i : i + _SPANS_PER_MESSAGE].tobytes()
        for i in range(0, len(spans), _SPANS_PER_MESSAGE)
    ]
    digests = [
        xxh3_64_intdigest(payload) >> 1 for payload in encoded_runs + encoded_spans
    ]
    columns = {
        "bucket": pa.array(
            [*runs, *(digest % num_buckets for digest in digests[len(runs) :])],
            pa.int32(),
        ),
        "sender": pa.array([digest // num_buckets for digest in digests], pa.int64()),
        "run": pa.array(encoded_runs + [None] * len(encoded_spans), pa.binary()),
        "settled": pa.array([None] * len(encoded_runs) + encoded_spans, pa.binary()),
    }
    return pa.record_batch(columns)


def _merge_received_runs(messages: pa.Table) -> Iterator[Entry]:
    return merge_runs(
        [decode_run(run.as_buffer()) for run in messages["run"] if run.is_valid]
    )


def _decode_resolved_spans(messages: pa.Table) -> list[Span]:
    return list(
        map(
            tuple,
            from_binary(messages["settled"].drop_null(), np.int64)[0]
            .reshape(-1, 4)
            .tolist(),
        )
    )


def _merge_spans(spans: list[Span]) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document and return them as array rows."""
    rows: list[list[int]] = []
    for doc, content, start, end in sorted(spans):
        if rows and rows[-1][:2] == [doc, content] and start <= rows[-1][3]:
            rows[-1][3] = max(rows[-1][3], end)
        else:
            rows.append([doc, content, start, end])
    return np.array(rows, np.int64).reshape(-1, 4)
