"""N-best SentencePiece segmentation of whole texts, and decoding of token ids back to text.

A segmentation's score is the sum of its pieces' log probabilities. Unigram models store these directly. BPE models
store only merge ranks, so the probabilities are estimated with Zipf's law. The best segmentation is then valid and
decodes to the same text, but may differ from the standard BPE output.

Pieces never cross word boundaries, so a text's lattice is a chain of word lattices. Each distinct word needs one
forward pass. A text's n best paths can differ from the best path only in the n - 1 words with the smallest margin
between their top two scores, so the A* search is limited to those words.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from tillflow.llm.batches import (
    WordCache,
    split_by_text_size,
    from_binary,
    lengths_to_offsets,
    cache_per_worker,
    segment_sums,
    to_binary,
)
from tillflow.llm.documents import select_texts
from tillflow.llm.lattice import NO_PATH, Edges, best_paths, viterbi

_SPACE = "▁"
_SCORE_UNITS = 1 << 20
# SentencePiece's penalty for an out-of-vocabulary character, subtracted from the lowest piece score.
_UNKNOWN_PENALTY = 10
_NUM_CODE_POINTS = 0x110000
# The vectorised forward pass takes one step per character of its longest word, so long words are handled individually.
_LONG_WORD = 256
_IDS_TYPE = pa.list_(pa.int32())
_SEGMENTATION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "rank": pa.int32(),
        "score": pa.float64(),
        "ids": _IDS_TYPE,
        "lossless": pa.bool_(),
    }
)


def encode(docs: DataFrame, model_file: str, n_best: int = 1) -> DataFrame:
    """Return ``(doc_id, rank, score, ids, lossless)`` for up to ``n_best`` top segmentations of every row's text.

    Ranks start at 1, and ties are broken deterministically. A null or empty text has one segmentation with no ids.
    ``lossless`` indicates whether decoding the ids reproduces the text, which the model's normalisation may prevent.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    get_model = _shared_model(docs.sparkSession, model_file)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches, (6 << 20) // (n_best + 1)):
            row_indices, ranks, scores, paths = zip(
                *get_model().segmentations(batch["text"].to_pylist(), n_best)
            )
            ids = pa.ListArray.from_arrays(
                lengths_to_offsets([len(path) for path in paths]),
                np.concatenate(paths),
                _IDS_TYPE,
            )
            rows = batch.take(list(row_indices))
            lossless = pc.equal(get_model().decode(ids), rows["text"].cast(pa.binary()))
            yield pa.record_batch(
                [rows["doc_id"], ranks, scores, ids, lossless], _SEGMENTATION_SCHEMA
            )

    return select_texts(docs).mapInArrow(
        encode_batches, from_arrow_schema(_SEGMENTATION_SCHEMA)
    )


def decode(spark: SparkSession, ids: Column, model_file: str) -> Column:
    """Decode arrays of token ids to text. Null arrays stay null; null or out-of-range ids map to the unknown token."""
    get_model = _shared_model(spark, model_file)

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return get_model().decode(id_lists)

    return make_valid_utf8(decode_batch(ids).cast("string"))


class PieceModel:
    """The vocabulary and normalisation rules of a serialised SentencePiece model."""

    def __init__(self, model_proto: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        all_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            piece_id
            for piece_id in all_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = processor.id_to_piece(ids)
        scores = _log_probabilities(np.array(processor.get_score(ids)))
        if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
            raise ValueError("the model has pieces that span several words")

        self._unknown_score = int(scores.min()) - _UNKNOWN_PENALTY * _SCORE_UNITS
        self._byte_ids = [
            piece_id for piece_id in all_ids if processor.is_byte(piece_id)
        ]
        self._surfaces = pa.array(
            [self._surface(piece_id) for piece_id in all_ids], pa.binary()
        )
        self._adds_space = processor.normalize("a").startswith(_SPACE)
        self._prefixes = dict.fromkeys(
            piece[:end] for piece in pieces for end in range(1, len(piece) + 1)
        )
        self._prefixes |= {
            piece: (score, (piece_id,))
            for piece, score, piece_id in zip(pieces, scores.tolist(), ids)
        }

        # Array-backed trie over the same prefixes. A state is a prefix's index, and -1 is the root (empty prefix).
        prefix_to_state = {
            prefix: state for state, prefix in enumerate(self._prefixes)
        } | {"": -1}
        self._steps = pd.Index(
            [
                prefix_to_state[prefix[:-1]] * _NUM_CODE_POINTS + ord(prefix[-1])
                for prefix in self._prefixes
            ]
        )
        self._state_ids = np.array(
            [entry[1][0] if entry else -1 for entry in self._prefixes.values()]
        )
        self._state_scores = np.array(
            [entry[0] if entry else 0 for entry in self._prefixes.values()]
        )

        self._best_of_words = WordCache(self._forward)
        self._remembered_search = lru_cache(1 << 14)(self._search)

    def segmentations(
        self, texts: list[str], n_best: int
    ) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """Yield ``(text index, rank, score, ids)`` for the ``n_best`` segmentations of each text."""
        words, offsets = _split_at_spaces(
            pa.array([self._processor.normalize(text) for text in texts], pa.string())
        )
        id_lists, scores, margins = self._best_of_words(words).flatten()
        ids = id_lists.flatten().to_numpy()
        id_offsets = id_lists.offsets.to_numpy()
        scores = scores.to_numpy()
        margins = margins.to_numpy()
        for text_index, base_score in enumerate(segment_sums(scores, offsets).tolist()):
            start = offsets[text_index]
            end = offsets[text_index + 1]
            ambiguous_indices = sorted(
                start + np.argsort(margins[start:end], kind="stable")[: n_best - 1]
            )
            candidates = [
                self._choices(words[i].as_py(), n_best) for i in ambiguous_indices
            ]
            lattice = [
                [(i, score, path) for score, path in paths]
                for i, paths in enumerate(candidates)
            ]
            fixed_ranges = zip(
                [start, *(i + 1 for i in ambiguous_indices)], [*ambiguous_indices, end]
            )
            fixed_ids = [
                ids[id_offsets[low] : id_offsets[high]] for low, high in fixed_ranges
            ]
            base_score -= int(scores[ambiguous_indices].sum())
            for rank, (score, paths) in enumerate(
                islice(best_paths(lattice), n_best), 1
            ):
                full_path = np.concatenate(
                    [*chain(*zip(fixed_ids, paths)), fixed_ids[-1]]
                )
                yield text_index, rank, (base_score + score) / _SCORE_UNITS, full_path

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._processor.unk_id()
        )
        data, piece_offsets = from_binary(self._surfaces.take(valid_ids))
        texts = to_binary(
            data,
            piece_offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        if self._adds_space:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, b""),
                texts,
            )
        return pc.if_else(id_lists.is_valid(), texts, None)

    def _choices(self, word: str, n_best: int) -> list[tuple[int, np.ndarray]]:
        """Return a word's ``n_best`` segmentations.

        Only short words are cached, because in scripts without spaces a word can be an entire text.
        """
        return (self._search if len(word) > _LONG_WORD else self._remembered_search)(
            word, n_best
        )

    def _search(self, word: str, n_best: int) -> list[tuple[int, np.ndarray]]:
        """Build a word's lattice and return the scores and ids of its ``n_best`` segmentations."""
        lattice: list[list] = [[] for _ in word]
        for start, character in enumerate(word):
            if not self._prefixes.get(character):
                lattice[start].append(
                    (start, self._unknown_score, self._fallback(character))
                )
            end = start + 1
            while end <= len(word) and (prefix := word[start:end]) in self._prefixes:
                if entry := self._prefixes[prefix]:
                    lattice[end - 1].append((start, *entry))
                end += 1
        return [
            (score, np.fromiter(chain(*labels), np.int32))
            for score, labels in islice(best_paths(lattice), n_best)
        ]

    def _forward(self, words: list[str]) -> pa.Array:
        """Return the ids and score of each word's best segmentation, and its margin over the second best."""
        long_indices = [i for i, word in enumerate(words) if len(word) > _LONG_WORD]
        id_lists, best_scores, second_scores = self._forward_in_step(
            [word if len(word) <= _LONG_WORD else "" for word in words]
        )
        order, long_paths = np.arange(len(words)), []
        for i in long_indices:
            (best_scores[i], path), *alternatives = self._search(words[i], 2)
            second_scores[i], order[i] = (
                alternatives[0][0] if alternatives else NO_PATH
            ), len(words) + len(long_paths)
            long_paths.append(path)
        id_lists = pa.concat_arrays([id_lists, pa.array(long_paths, _IDS_TYPE)]).take(
            order
        )
        return pa.StructArray.from_arrays(
            [id_lists, pa.array(best_scores), pa.array(best_scores - second_scores)],
            ["ids", "score", "loss"],
        )

    def _forward_in_step(
        self, words: list[str]
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        offsets = lengths_to_offsets([len(word) + 1 for word in words])
        word_starts = offsets[:-1]
        word_ends = offsets[1:] - 1
        code_points = np.frombuffer(
            " ".join([*words, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        code_points[word_ends] = ord(
            "\ud800"
        )  # Sentinel: no text or piece contains a lone surrogate, so it ends every match.
        edges, ids = self._edges(
            code_points, np.delete(np.arange(len(code_points)), word_ends)
        )
        path, best_scores, second_scores = viterbi(edges, word_starts, word_ends)

        ids, starts, id_counts = (
            ids[path],
            edges.starts[path],
            np.ones(len(path), np.int64),
        )
        fallbacks = [
            self._fallback(chr(code_point))
            for code_point in code_points[starts[ids < 0]]
        ]
        id_counts[ids < 0] = [len(fallback) for fallback in fallbacks]
        ids = np.repeat(ids, id_counts).astype(np.int32)
        ids[ids < 0] = list(chain(*fallbacks))
        return (
            pa.ListArray.from_arrays(
                lengths_to_offsets(id_counts)[np.searchsorted(starts, offsets)],
                ids,
                _IDS_TYPE,
            ),
            best_scores,
            second_scores,
        )

    def _edges(
        self, code_points: np.ndarray, starts: np.ndarray
    ) -> tuple[Edges, np.ndarray]:
        """Build lattice edges by traversing the trie from all ``starts`` at once. Unknown characters get id -1."""
        edge_chunks = [np.empty((4, 0), np.int64)]
        states = np.full(len(starts), -1)
        depth = 0
        while len(starts):
            states = self._steps.get_indexer(
                states * _NUM_CODE_POINTS + code_points[starts + depth]
            )
            depth = depth + 1
            ids = np.where(states >= 0, self._state_ids[states], -1)
            selected = np.flatnonzero((ids >= 0) | (depth == 1))
            scores = np.where(
                ids[selected] >= 0,
                self._state_scores[states[selected]],
                self._unknown_score,
            )
            edge_chunks.append(
                np.array(
                    [starts[selected], starts[selected] + depth, scores, ids[selected]]
                )
            )
            starts = starts[states >= 0]
            states = states[states >= 0]
        *edges, ids = np.concatenate(edge_chunks, axis=1)
        return Edges(*edges), ids

    def _fallback(self, character: str) -> list[int]:
        return (
            [self._byte_ids[byte] for byte in character.encode()]
            if self._byte_ids
            else [self._processor.unk_id()]
        )

    def _surface(self, piece_id: int) -> bytes:
        piece = self._processor.id_to_piece(piece_id)
        if self._processor.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        if self._processor.is_control(piece_id) or self._processor.is_unknown(piece_id):
            return self._processor.decode([piece_id]).encode()
        return piece.replace(_SPACE, " ").encode()


def _shared_model(spark: SparkSession, model_file: str) -> Callable[[], PieceModel]:
    model_proto = Path(model_file).read_bytes()
    return cache_per_worker(spark, lambda: PieceModel(model_proto))


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert scores to fixed-point log probabilities. All-integer scores are treated as BPE merge ranks."""
    if (scores == scores.round()).all():
        weights = 1 / (1 + np.searchsorted(np.sort(-scores), -scores))
        scores = np.log(weights / weights.sum())
    return (scores * _SCORE_UNITS).round().astype(np.int64)


def _split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split normalised texts before each run of space markers. Return the words and each text's word offsets."""
    data, offsets = from_binary(texts)
    lead, middle, last = _SPACE.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == lead) & (data[1:-1] == middle) & (data[2:] == last)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        marker_offsets[np.diff(marker_offsets, prepend=-1) != 3]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, boundaries).cast(pa.string()), np.searchsorted(
        boundaries, offsets
    )
