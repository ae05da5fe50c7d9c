"""Repeated substring detection using sorted suffixes sampled at minimizers.

A window is a fixed-length byte string. Its anchor (minimizer) is the position, among the first ``reach``, whose 8-byte
n-gram has the smallest hash. This depends only on the window's content, so identical windows have their anchors at the
same offset, and adjacent windows usually share one. Sorting only the suffixes at anchors still finds every repeat.

An anchor is stored as a ``(suffix, tag)`` pair. The suffix extends to the end of the last window with that anchor.
The tag encodes the text id, the anchor's position and the range of window offsets it covers, followed by the
*left context*: the bytes from the start of the first such window up to the anchor.
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillflow.llm.batches import from_binary
from tillflow.llm.suffix_runs import Entry, common_prefix

Anchor = tuple[bytes, bytes]
# A two-part text id, followed by the start and end of a byte range in that text.
Span = tuple[int, int, int, int]

_LOCATION_FORMAT = "<qqiHH"
_LOCATION_SIZE = struct.calcsize(_LOCATION_FORMAT)
_NGRAM_SIZE = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_BITS = 16
_ROUTE_FAN_OUT = 4


@dataclass(frozen=True)
class Windows:
    length: int

    def __post_init__(self) -> None:
        if not _NGRAM_SIZE <= self.length <= 1 << _POSITION_BITS - 1:
            raise ValueError(
                f"windows must have between {_NGRAM_SIZE} and {1 << _POSITION_BITS - 1} bytes"
            )

    @cached_property
    def reach(self) -> int:
        """Candidate anchor positions per window. More means fewer suffixes to sort but a shorter guaranteed match."""
        return min(self.length * 4 // 5, self.length - _NGRAM_SIZE + 1)

    @property
    def shortest_text(self) -> int:
        """Minimum length in bytes of a text that contains a window."""
        return self.length

    def spelled(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        """Return the byte buffer that windows are taken from, and the offsets of each text within it."""
        data, offsets = from_binary(texts)
        return data.tobytes(), offsets

    def anchors(
        self, data: bytes, offsets: np.ndarray, text_ids: list[tuple[int, int]]
    ) -> Iterator[Anchor]:
        """Yield the anchors for all windows of the texts in ``data``, which are delimited by ``offsets``."""
        chunk_size = (1 << _POSITION_BITS) - self.reach
        num_windows = len(data) - self.length + 1
        for base in range(0, num_windows, chunk_size):
            count = min(chunk_size, num_windows - base)
            minimizers = self._least_hash_places(data, base, count)
            text_starts = (
                offsets[slice(*np.searchsorted(offsets, [base, base + count]))] - base
            )
            run_starts = np.union1d(
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                np.append(text_starts, 0),
            )
            text_indices = np.searchsorted(offsets, base + run_starts, "right") - 1
            starts = base + run_starts
            positions = base + minimizers[run_starts].astype(np.int64)
            ends = np.minimum(
                base + np.append(run_starts[1:], count) - 1 + self.length,
                offsets[text_indices + 1],
            )
            table = np.column_stack(
                [
                    text_indices,
                    positions - offsets[text_indices],
                    starts,
                    positions,
                    ends,
                ]
            )
            for text_index, text_pos, start, anchor_pos, end in table[
                ends - starts >= self.length
            ].tolist():
                location = struct.pack(
                    _LOCATION_FORMAT, *text_ids[text_index], text_pos, 0, self.reach - 1
                )
                yield data[anchor_pos:end], location + data[start:anchor_pos]

    def route(self, anchor: Anchor) -> int:
        """Hash the bytes shared by all windows in the anchor's offset range. Identical windows get the same key."""
        suffix, tag = anchor
        *_, min_offset, max_offset = struct.unpack_from(_LOCATION_FORMAT, tag)
        return (
            xxh3_64_intdigest(
                tag[len(tag) - min_offset :] + suffix[: self.length - max_offset],
                min_offset,
            )
            >> 1
        )

    def avoiding(
        self, hot_keys: frozenset[int], anchors: Iterable[Anchor]
    ) -> Iterator[Anchor]:
        """Yield the anchors, recursively splitting those routed to ``hot_keys`` to reduce skew.

        Windows in a narrower offset range share more bytes, so split anchors spread over more routing keys. In the
        worst case, splitting ends at single windows, which share a key only with their exact duplicates.
        """
        for anchor in anchors:
            if (
                hot_keys
                and self.route(anchor) in hot_keys
                and (parts := self._parts(anchor)) != [anchor]
            ):
                yield from self.avoiding(hot_keys, parts)
            else:
                yield anchor

    def repeats(self, sorted_run: Iterable[Entry]) -> Iterator[Span]:
        """Yield spans that together cover every repeated window among the anchors of a sorted run."""
        group: list[Entry] = []
        for entry in sorted_run:
            if entry[0] <= self.length - self.reach:
                if len(group) > 1:
                    yield from self._repeats_in(group)
                group = []
            group.append(entry)
        yield from self._repeats_in(group)

    def _repeats_in(self, group: list[Entry]) -> Iterator[Span]:
        """Traverse nested longest common prefix (LCP) intervals, matching left contexts to complete a full window."""
        lcps = [lcp for lcp, _, _ in group]
        reversed_contexts = [get_left_context(tag)[::-1] for _, _, tag in group]
        before, after = [0] * len(group), [0] * len(group)
        intervals = [(0, len(group))]
        while intervals:
            start, end = intervals.pop()
            if end - start < 2:
                continue
            right = min(lcps[start + 1 : end])
            for a, b in pairwise(
                sorted(range(start, end), key=reversed_contexts.__getitem__)
            ):
                left = common_prefix(reversed_contexts[a], reversed_contexts[b])
                if left + right >= self.length:
                    before[a], before[b], after[a], after[b] = (
                        max(before[a], left),
                        max(before[b], left),
                        right,
                        right,
                    )
            intervals += pairwise(
                [start, *(i for i in range(start + 1, end) if lcps[i] == right), end]
            )
        for (_, _, tag), left, right in zip(group, before, after):
            if right:
                yield _decode_span(tag, left, right)

    def _parts(self, anchor: Anchor) -> list[Anchor]:
        suffix, tag = anchor
        *location, min_offset, max_offset = struct.unpack_from(_LOCATION_FORMAT, tag)
        left = get_left_context(tag)
        width = (max_offset - min_offset) // _ROUTE_FAN_OUT + 1
        ranges = [
            (low, min(low + width - 1, max_offset))
            for low in range(min_offset, max_offset + 1, width)
        ]
        return [
            (
                suffix[: self.length - low],
                struct.pack(_LOCATION_FORMAT, *location, low, high)
                + left[max(len(left) - high, 0) :],
            )
            for low, high in ranges
            if low <= len(left) and high + len(suffix) >= self.length
        ]

    def _least_hash_places(self, data: bytes, base: int, count: int) -> np.ndarray:
        """Return minimizer positions, relative to ``base``, for the next ``count`` windows. Ties go to the leftmost."""
        ngrams = np.ndarray(count + self.reach - 1, "<u8", data, base, (1,))
        hashes = (ngrams * _HASH_MULTIPLIER >> 64 - _POSITION_BITS).astype(np.uint32)
        rolling_min = hashes << _POSITION_BITS | np.arange(len(hashes), dtype=np.uint32)
        width = 1
        while width < self.reach:
            shift = min(width, self.reach - width)
            rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
            width = width + shift
        return rolling_min.astype(np.uint16)


def get_left_context(tag: bytes) -> bytes:
    return tag[_LOCATION_SIZE:]


def deduplicate_anchors(
    sorted_anchors: Iterable[Anchor], duplicate_spans: list[Span]
) -> Iterator[Anchor]:
    """Yield one anchor per distinct suffix and left context, adding all duplicated spans to ``duplicate_spans``."""
    current_suffix, first_tags = b"", {}
    for suffix, tag in sorted_anchors:
        if suffix != current_suffix:
            current_suffix, first_tags = suffix, {}
        left = get_left_context(tag)
        if left in first_tags:
            duplicate_spans += (
                _decode_span(dup, len(left), len(suffix))
                for dup in (first_tags[left], tag)
                if dup
            )
            first_tags[left] = None
        else:
            first_tags[left] = tag
            yield suffix, tag


def _decode_span(tag: bytes, bytes_before: int, bytes_after: int) -> Span:
    doc_key, content_key, position, _, _ = struct.unpack_from(_LOCATION_FORMAT, tag)
    return doc_key, content_key, position - bytes_before, position + bytes_after
