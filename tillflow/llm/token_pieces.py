"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillflow.llm.batches import (
    WordCache,
    split_by_text_size,
    lengths_to_offsets,
    cache_per_worker,
    split_words,
    to_binary,
)
from tillflow.llm.documents import select_texts

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SPACING_PROBE = " It's  one\tof\n\nthe 2 0 . .\x0bok\x0c\r\n"
_SEPARATOR = "\x01"
_WORDS_PER_CALL = 64


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the result into chunks of at most ``max_length`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian uint32 values and ``start`` is
    the chunk's token offset in the document. Null or empty text yields only ``eos_id``. Each row is chunked
    independently, even if its id is null or duplicated.
    """
    if max_length < 1:
        raise ValueError("a piece must hold at least one token")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(docs.sparkSession, lambda: _Encoder(tokenizer_json))

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches):
            ids, offsets = get_encoder()(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // max_length)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            chunk_indices = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(chunk_counts)[doc_indices]
            )
            chunk_lengths = np.minimum(
                max_length, doc_lengths[doc_indices] - chunk_indices * max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_length,
                    "length": chunk_lengths,
                    "ids": to_binary(ids, lengths_to_offsets(chunk_lengths)),
                }
            )

    return select_texts(docs).mapInArrow(tokenize_partition, _PIECE_SCHEMA)


class _Encoder:
    """Encodes texts as a flat array of token ids plus per-text offsets.

    If the tokenizer discards whitespace, a word's ids do not depend on its position, so they are cached per word.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator_ids = self._encode([_SEPARATOR]).flatten().to_numpy()
        self._by_word = (
            self._encode([_SPACING_PROBE]).flatten()
            == self._encode(_SPACING_PROBE.split()).flatten()
        )
        self._memo = WordCache(self._encode_words)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._by_word:
            words, offsets = split_words(texts)
            ids = self._memo(words)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()[offsets]
        ids = self._encode(texts.to_pylist())
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()

    def _encode(self, texts: list[str]) -> pa.Array:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words in delimited batches to amortize call overhead, or individually if the separator is ambiguous."""
        sep = f" {_SEPARATOR} "
        lines = [
            sep.join(words[i : i + _WORDS_PER_CALL]) + sep
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids = self._encode(lines).flatten().to_numpy()
        sep_positions = np.flatnonzero(np.isin(ids, self._separator_ids))
        if len(self._separator_ids) != 1 or len(sep_positions) != len(words):
            return self._encode(words)
        offsets = np.append(0, sep_positions - np.arange(len(sep_positions)))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.delete(ids, sep_positions)
        )
