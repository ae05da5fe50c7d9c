"""Fuzzy hashing with the binary Golay code: 64-bit fingerprints within Hamming distance 3 share a key.

The Golay code is a perfect code, so every 23-bit segment is within distance 3 of one of its 4,096 codewords. Two
segments within distance 2 are each at most one bit from an intermediate segment, so both are within distance 4 of
its codeword. The indices of the one or six codewords within distance 4 therefore act as fuzzy hashes of a segment.

A 12-bit index alone would produce oversized buckets. Each fingerprint is split into five blocks, at least two of
which are unaffected by any three bit errors. A layout matches two blocks exactly and decodes a segment from two more,
giving keys of 37 or 38 bits. For any three errors, some layout has none in its exact blocks and at most two in its
segment.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np

MAX_DISTANCE = 3
# Maximum number of fingerprint bits not fixed by a key.
FREE_BITS = 39

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_SEGMENT_BITS = 23
_CHECK_BITS = 11
_INDEX_BITS = 12
_BLOCKS, _BLOCK_BITS = 5, 13
# Each layout lists two exact-match blocks, two segment blocks and one ignored block.
_LAYOUTS = [
    [(block + rotation) % _BLOCKS for block in order]
    for order in ((0, 1, 2, 3, 4), (0, 2, 1, 3, 4))
    for rotation in range(_BLOCKS)
]


def _syndromes(segments: np.ndarray) -> np.ndarray:
    """Compute each segment's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(_CHECK_BITS, _SEGMENT_BITS)):
        segments = segments ^ (segments >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return segments


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the codeword-index XOR masks of its errors of up to four bits, padded with -1."""
    errors = [
        sum(1 << bit for bit in bits)
        for size in range(5)
        for bits in combinations(range(_SEGMENT_BITS), size)
    ]
    table = np.full((1 << _CHECK_BITS, 6), -1, np.int16)
    next_slot = [0] * (1 << _CHECK_BITS)
    for error, syndrome in zip(errors, _syndromes(np.array(errors)).tolist()):
        table[syndrome, next_slot[syndrome]] = error >> _CHECK_BITS
        next_slot[syndrome] += 1
    return table


_CORRECTIONS = _build_correction_table()


def nearby_codewords(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment and codeword indices of all pairs within Hamming distance 4."""
    corrections = _CORRECTIONS[_syndromes(segments)]
    rows, slots = np.nonzero(corrections >= 0)
    return rows, (segments[rows] >> _CHECK_BITS) ^ corrections[rows, slots]


def fuzzy_keys(
    fingerprints: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each layout, yield indices into ``fingerprints``, their keys, and the bits not fixed by each key."""
    unsigned = fingerprints.view(np.uint64)
    blocks = [
        ((unsigned >> _BLOCK_BITS * block) % (1 << _BLOCK_BITS)).astype(np.int64)
        for block in range(_BLOCKS)
    ]

    def concat_blocks(block_indices: list[int]) -> np.ndarray:
        return sum(
            blocks[block] << _BLOCK_BITS * position
            for position, block in enumerate(block_indices)
        )

    for layout_id, layout in enumerate(_LAYOUTS):
        key_prefixes = concat_blocks(layout[:2]) * len(_LAYOUTS) + layout_id
        free_bits = concat_blocks(layout[2:])
        rows, codeword_indices = nearby_codewords(free_bits % (1 << _SEGMENT_BITS))
        yield rows, (key_prefixes[rows] << _INDEX_BITS) | codeword_indices, free_bits[
            rows
        ]
