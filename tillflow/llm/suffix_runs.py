"""Sorted runs of text suffixes: front coding for the shuffle, and an LCP-aware merge that skips known prefixes.

A run is a sequence of ``(lcp, suffix, tag)`` in suffix order. ``lcp`` is the length of the longest common prefix
with the previous suffix, and ``tag`` is an opaque byte payload supplied by the caller. The algorithm is the string
merge sort of Bingmann, Sanders and Schimek (2020).
"""

from collections.abc import Iterable, Iterator

import numpy as np
import zstandard

Entry = tuple[int, bytes, bytes]

_EXHAUSTED: Entry = (-1, b"", b"")


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Return the length of the longest common prefix. The first ``start`` bytes are assumed equal and skipped."""
    size = min(len(a), len(b))
    # Most strings differ within a few bytes, so compare a short chunk first.
    for end in (min(start + 16, size), size):
        if difference := int.from_bytes(a[start:end]) ^ int.from_bytes(b[start:end]):
            return end - (difference.bit_length() + 7) // 8
        start = end
    return size


def with_lcps(sorted_pairs: Iterable[tuple[bytes, bytes]]) -> Iterator[Entry]:
    """Convert sorted ``(suffix, tag)`` pairs into a run by adding each suffix's LCP with the previous one."""
    prev_suffix = b""
    for suffix, tag in sorted_pairs:
        yield common_prefix(prev_suffix, suffix), suffix, tag
        prev_suffix = suffix


def encode_run(entries: Iterable[Entry]) -> bytes:
    """Front-code and compress a run, omitting the prefix that each suffix shares with the previous one."""
    lengths, parts = [], []
    for lcp, suffix, tag in entries:
        lengths += lcp, len(tag), len(suffix) - lcp
        parts += tag, suffix[lcp:]
    header = np.array(
        [len(lengths), *lengths[0::3], *lengths[1::3], *lengths[2::3]], "<u4"
    )
    return zstandard.compress(b"".join([header.tobytes(), *parts]), 1)


def decode_run(run: bytes) -> Iterator[Entry]:
    data = zstandard.decompress(run)
    lengths = np.frombuffer(data, "<u4", int.from_bytes(data[:4], "little"), 4)
    end, suffix = 4 + lengths.nbytes, b""
    for lcp, tag_size, tail_size in zip(*lengths.reshape(3, -1).tolist()):
        start = end
        tag_end = end + tag_size
        end = end + tag_size + tail_size
        suffix = suffix[:lcp] + data[tag_end:end]
        yield lcp, suffix, data[start:tag_end]


def merge_runs(runs: list[Iterator[Entry]]) -> Iterator[Entry]:
    """K-way merge sorted runs using an LCP-aware loser tree.

    Each node stores the losing run and its LCP with the run that beat it. Along the previous winner's path, these
    LCPs are all relative to the last emitted suffix, as is the LCP of the winner's successor. Of two such suffixes,
    the one with the longer LCP sorts first. Bytes are compared only on a tie, starting after the common prefix.
    """
    num_runs = len(runs)
    heads = [next(run, _EXHAUSTED) for run in runs]
    losers: list[int | None] = [None] * num_runs
    loser_lcps = [0] * num_runs

    def sift_up(winner: int) -> tuple[int, int]:
        lcp = heads[winner][0]
        node = (num_runs + winner) >> 1
        while node:
            other, other_lcp = losers[node], loser_lcps[node]
            if other is None:
                losers[node], loser_lcps[node] = winner, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], winner, lcp = (
                    winner,
                    lcp,
                    other,
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                winner_key = heads[winner][1]
                other_key = heads[other][1]
                pair_lcp = lcp
                winner_byte = winner_key[lcp : lcp + 1]
                other_byte = other_key[lcp : lcp + 1]
                if winner_byte == other_byte != b"":
                    pair_lcp = common_prefix(winner_key, other_key, lcp + 1)
                    winner_byte = winner_key[pair_lcp : pair_lcp + 1]
                    other_byte = other_key[pair_lcp : pair_lcp + 1]
                loser_lcps[node] = pair_lcp
                if other_byte < winner_byte:
                    losers[node], winner = winner, other
            node >>= 1
        return winner, lcp

    # Initialize the tree: a run stops at the first empty node, so only the last insertion yields the overall winner.
    winner, lcp = 0, -1
    for run in range(num_runs):
        winner, lcp = sift_up(run)
    while lcp >= 0:
        _, suffix, tag = heads[winner]
        yield lcp, suffix, tag
        heads[winner] = next(runs[winner], _EXHAUSTED)
        winner, lcp = sift_up(winner)
