"""Vectorized processing of Arrow text batches within a Spark task, using flat NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from pitwall.sources.scratch import ship_library

Batches = Iterator[pa.RecordBatch]

# A task's intermediate arrays use tens of times this much memory.
SLICE_BYTES = 2 * 2**20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_worker_caches = []


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_spans(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Ragged":
        """Build rows by copying the given spans of ``values``."""
        ends = np.cumsum(lengths, dtype=np.int64)
        indices = np.repeat(starts - ends + lengths, lengths)
        indices += np.arange(len(indices))
        return cls(values.take(indices), np.concatenate([[0], ends]))

    @classmethod
    def of_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
    ) -> "Ragged":
        """Reinterpret a binary or string column without nulls as rows of ``dtype`` values."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def to_binary(self) -> pa.Array:
        """Encode each row as a binary value, which Spark transfers much faster than an array."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_list(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors and apply ``function`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: _run_task(function, batches), schema)


def worker_cache[**P, T](build: Callable[P, T]) -> Callable[P, T]:
    """Cache a function's last result per Python worker, evicting it when a task does not use it."""
    _worker_caches.append(lru_cache(maxsize=1)(build))
    return _worker_caches[-1]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches so each slice has at most ``max_bytes`` of ``column``, excluding its last row."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch[column]).to_numpy()
            slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
            boundaries = [
                0,
                *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(),
                batch.num_rows,
            ]
            yield from (batch[start:stop] for start, stop in pairwise(boundaries))


def hash_words(texts: pa.Array) -> Ragged:
    """Tokenize each text on ASCII whitespace and return a 64-bit hash per word."""
    tokenized = pc.ascii_split_whitespace(texts)
    words = tokenized.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    hashed = Ragged(hashes[words.indices.to_numpy()], tokenized.offsets.to_numpy())
    return hashed.where(hashed.values != xxh3_64_intdigest(b""))


def hash_ngrams(words: Ragged, n: int, whole_if_short: bool = False) -> Ragged:
    """Compute a 64-bit hash of every word n-gram in each row.

    Rows with fewer than ``n`` words produce no hashes. With ``whole_if_short``, they instead
    produce a single hash of all their words, unless they are empty.
    """
    remaining = words.offsets[1:][words.owners] - np.arange(len(words.values))
    hashes = words.values.copy()
    for step in range(1, n):
        mixed = mix_hashes(hashes[:-step])
        np.add(
            mixed,
            words.values[step:],
            out=hashes[:-step],
            where=remaining[:-step] > step,
        )
    mask = remaining >= n
    if whole_if_short:
        mask[words.offsets[:-1][words.lengths > 0]] = True
    return Ragged(hashes, words.offsets).where(mask)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix hash bits before the next word's hash is added, making the result order-sensitive."""
    mixed = hashes * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _run_task(function: Callable[[Batches], Batches], batches: Batches) -> Batches:
    """Run ``function``, then release unused caches and Arrow memory, since workers are reused."""
    initial_stats = {cache: cache.cache_info() for cache in _worker_caches}
    yield from function(batches)
    for cache, stats in initial_stats.items():
        if cache.cache_info() == stats:
            cache.cache_clear()
    pa.default_memory_pool().release_unused()
