"""Word-level windows, for passages that have many words but are too short for a byte-level window.

Each word is encoded as a 32-bit hash. A fixed number of words then has a fixed byte length, so the suffix array for
byte-level windows also finds duplicate word sequences, regardless of the whitespace between words.
"""

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

from tillflow.llm.anchors import Windows
from tillflow.llm.batches import split_words

CODE_BYTES = 4

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class WordWindows(Windows):
    """Windows over hashed words. ``length`` and all positions are in encoded bytes, :data:`CODE_BYTES` per word."""

    @property
    def shortest_text(self) -> int:
        return 2 * (self.length // CODE_BYTES) - 1

    def spelled(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        words, offsets = split_words(texts)
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        hashes = np.fromiter(
            map(xxh32_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
            f"<u{CODE_BYTES}",
        )
        return hashes[encoded.indices.to_numpy()].tobytes(), offsets * CODE_BYTES


def byte_ranges(
    text: bytes, word_ranges: list[dict[str, int]]
) -> list[tuple[int, int]]:
    """Convert each word range to a byte range, from the start of its first word to the end of its last."""
    boundaries = np.flatnonzero(
        np.diff(
            _IS_WORD_BYTE[np.frombuffer(text, np.uint8)], prepend=False, append=False
        )
    )
    return [
        (boundaries[2 * span["start"]], boundaries[2 * span["end"] - 1])
        for span in word_ranges
    ]
