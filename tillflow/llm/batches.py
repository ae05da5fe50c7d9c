"""Utilities for processing Arrow record batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


def split_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized slices of at most ``size`` bytes of text plus one document."""
    for batch in batches:
        if batch.num_rows:
            offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
            split_points = np.linspace(0, offsets[-1], 2 + offsets[-1] // size)
            for start, end in pairwise(
                np.unique(np.searchsorted(offsets, split_points))
            ):
                yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment delimited by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element per segment of ``values``, without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and per-row offsets of a binary or string column that has no nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(
        memoryview(data_buffer or b"")[offsets[0] : offsets[-1]], dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


class WordCache:
    """Memoizes an expensive per-word function. The cache is cleared once it exceeds ``size`` bytes."""

    def __init__(self, compute: Callable[[list[str]], pa.Array], size: int = 48 << 20):
        self._compute, self._size = compute, size
        self._forget()

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing only the cache misses."""
        if self._words.nbytes + self._values.nbytes > self._size:
            self._forget()
        encoded = words.cast(pa.string()).dictionary_encode()
        cache_indices = np.full(len(encoded.dictionary), -1)
        hits = pc.index_in(self._words, encoded.dictionary)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        missing = cache_indices < 0
        if missing.any():
            new_words = encoded.dictionary.filter(missing)
            cache_indices[missing] = len(self._words) + np.arange(len(new_words))
            values = [
                self._compute(new_words[i : i + 8192].to_pylist())
                for i in range(0, len(new_words), 8192)
            ]
            self._words = pa.concat_arrays([self._words, new_words])
            self._values = pa.concat_arrays([self._values, *values])
        return self._values.take(cache_indices).take(encoded.indices)

    def _forget(self) -> None:
        self._words, self._values = pa.array([], pa.string()), self._compute([])


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per Python worker and reuses the result across tasks.

    Everything ``factory`` references (typically a vocabulary) is broadcast, so it must not grow with the data.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create
