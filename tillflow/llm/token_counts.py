"""Count greedy longest-match subword tokens in linear time, without materializing the tokens.

The vocabulary is a byte trie. When the next byte has no edge, a greedy tokenizer would emit the longest matching
tokens and restart on the remainder. A state's failure link points directly to that remainder, and the number of
tokens emitted along the link is precomputed, so no byte is read twice (Song et al., 2021).
"""

import json
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm.batches import (
    WordCache,
    split_by_text_size,
    cache_per_worker,
    segment_sums,
    split_words,
)
from tillflow.llm.documents import select_texts

# Prefix for every word and every word-initial piece.
WORD_START_MARKER = b" "

_ROOT, _DEAD = 0, -1
# Bytes that byte-level vocabularies map to themselves. The rest map, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class PieceCounter:
    """Vocabulary trie with failure links for counting the tokens in a word."""

    def __init__(self, vocab: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        terminals = set()
        for piece in filter(None, vocab):
            state = _ROOT
            for byte in piece:
                state = children[state].setdefault(byte, len(children))
                if state == len(children):
                    children.append({})
            terminals.add(state)

        self._children = children
        self._links = [_DEAD] * len(children)
        self._pops = [0] * len(children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, state in children[parent].items():
                queue.append(state)
                self._links[state], self._pops[state] = (
                    (_ROOT, 1) if state in terminals else self._fail(parent, byte)
                )

    def count(self, word: bytes) -> int:
        """Return the number of tokens in ``word``, or 0 if greedy matching fails."""
        children = self._children
        links = self._links
        pops = self._pops
        state, num_tokens = _ROOT, 0
        for byte in WORD_START_MARKER + word:
            while byte not in children[state]:
                num_tokens = num_tokens + pops[state]
                state = links[state]
                if state == _DEAD:
                    return 0
            state = children[state][byte]
        while state > _ROOT:
            num_tokens = num_tokens + pops[state]
            state = links[state]
        return num_tokens if state == _ROOT else 0

    def _fail(self, parent: int, byte: int) -> tuple[int, int]:
        """Return the failure link of a non-terminal state and the number of tokens emitted along it."""
        state = self._links[parent]
        num_tokens = self._pops[parent]
        while state != _DEAD and byte not in self._children[state]:
            num_tokens = num_tokens + self._pops[state]
            state = self._links[state]
        return (
            (_DEAD, 0) if state == _DEAD else (self._children[state][byte], num_tokens)
        )


def count_tokens(docs: DataFrame, vocab: list[bytes]) -> DataFrame:
    """Return ``(doc_id, n_words, n_tokens, n_unknown)`` for every input row, regardless of its id.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized with ``vocab`` is
    unknown and counts as a single token. All counts are zero for null or blank text.
    """

    def build_cache() -> WordCache:
        counter = PieceCounter(vocab)
        return WordCache(
            lambda words: pa.array(
                [counter.count(word.encode()) for word in words], pa.int32()
            )
        )

    get_cache = cache_per_worker(docs.sparkSession, build_cache)

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches):
            words, offsets = split_words(batch["text"])
            counts = get_cache()(words).to_numpy()
            num_unknown = segment_sums(counts == 0, offsets)
            num_tokens = segment_sums(counts, offsets) + num_unknown
            totals = {
                "n_words": np.diff(offsets),
                "n_tokens": num_tokens,
                "n_unknown": num_unknown,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"]} | totals)

    return select_texts(docs).mapInArrow(
        count_partition_tokens,
        "doc_id long, n_words long, n_tokens long, n_unknown long",
    )


def read_pieces(tokenizer_file: str) -> list[bytes]:
    """Read a WordPiece or byte-level vocabulary from a ``tokenizers`` JSON file, excluding special tokens."""
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = config["model"]
    special_tokens = {token["content"] for token in config["added_tokens"]}
    vocab = [piece for piece in model["vocab"] if piece not in special_tokens]
    if prefix := model.get("continuing_subword_prefix"):
        return [
            (
                piece.removeprefix(prefix).encode()
                if piece.startswith(prefix)
                else WORD_START_MARKER + piece.encode()
            )
            for piece in vocab
        ]
    if model.get("end_of_word_suffix") or "ByteLevel" not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError(
            f"{tokenizer_file} is neither a WordPiece vocabulary nor a byte-level one with word starts"
        )
    remapped = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }
    return [bytes(map(char_to_byte.__getitem__, piece)) for piece in vocab]
