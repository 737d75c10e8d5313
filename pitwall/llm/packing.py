"""Pack tokenized documents into fixed-length training sequences with balanced compute cost.

With per-document attention masking, a sequence holding one long document costs more than one
holding many short ones, and the most expensive sequence bounds the training step time. Pieces are
therefore placed longest first, each into the lowest-cost sequence with enough free space
(longest-processing-time scheduling; Graham, 1969).

Texts are tokenized map-side and shuffled once as binary token ids. The shuffle hash-partitions them
into pools of bounded size, each a random sample of the corpus, which are packed independently.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from pitwall.llm.batches import Batches, Ragged, map_batches, slice_batches
from pitwall.llm.corpus import corpus_bytes, texts
from pitwall.llm.tokenizing import ID_DTYPE, Vocabulary

_CHUNK_COLUMNS = "doc_id long, start long, doc_tokens long, ids binary"
_PIECE_COLUMNS = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, cost double, ids binary"
)
# A pool only reaches this size when skewed by duplicate rows. It is then packed in several passes.
_MAX_PACKING_BYTES = 64 * 2**20


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece of ``n`` tokens: ``linear * n + quadratic * n^2``."""

    linear: float
    quadratic: float

    @classmethod
    def of_transformer(cls, hidden_size: int) -> "AttentionCost":
        """Model a layer as ``24 n h^2 + 4 n^2 h`` FLOPs, normalized by the dense cost per token."""
        return cls(1.0, 1 / (6 * hidden_size))

    def __call__(self, length):
        return (self.linear + self.quadratic * length) * length


class Placement(NamedTuple):
    """A chunk slice (``length`` tokens from index ``skipped``) and its offset in a sequence."""

    sequence: int
    offset: int
    chunk: int
    skipped: int
    length: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    cost: AttentionCost = AttentionCost.of_transformer(768),
    pool_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Pack documents into sequences of ``capacity`` tokens and return one row per piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start`` and
    encoded in ``ids`` as ``ID_DTYPE``. Every token belongs to exactly one piece, and a sequence's
    pieces are contiguous from ``offset`` 0. Padding is less than one sequence per ``pool_bytes`` of
    text. Sequence ids are unique but not consecutive. The result is independent of partitioning.

    A null or empty text yields only the end token, and a long text is split into multiple pieces.
    All rows are packed, including duplicates and rows with null ids. Ties in length are broken by
    ``doc_id``. Other columns are dropped, and empty input yields no pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    docs = texts(docs).drop("text_hash")
    n_pools = corpus_bytes(docs) // pool_bytes + 1

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for chunks in _bounded_tables(batches):
            ids = Ragged.of_bytes(chunks["ids"], vocabulary.dtype)
            plan = Placement(
                *np.array(
                    sorted(balance_chunks(ids.lengths.tolist(), capacity, cost))
                ).T
            )
            pieces = Ragged.of_spans(
                ids.values, ids.offsets[plan.chunk] + plan.skipped, plan.length
            )
            yield pa.record_batch(
                {
                    "doc_id": chunks["doc_id"].take(plan.chunk).combine_chunks(),
                    "start": chunks["start"].to_numpy()[plan.chunk] + plan.skipped,
                    "length": plan.length,
                    "doc_tokens": chunks["doc_tokens"].to_numpy()[plan.chunk],
                    "sequence_id": (n_sequences + plan.sequence) * n_pools
                    + key[0].as_py(),
                    "offset": plan.offset,
                    "cost": cost(plan.length.astype(float)),
                    "ids": Ragged(
                        pieces.values.astype(ID_DTYPE), pieces.offsets
                    ).to_binary(),
                }
            )
            n_sequences += plan.sequence[-1] + 1

    chunks = map_batches(
        docs, partial(_tokenize_and_chunk, vocabulary, capacity), _CHUNK_COLUMNS
    )
    pool_id = pmod(xxhash64("doc_id", "start", "ids"), lit(n_pools))
    return (
        chunks.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECE_COLUMNS)
    )


def assemble_sequences(
    pieces: DataFrame, vocabulary: Vocabulary, capacity: int = 1024
) -> DataFrame:
    """Return one row per sequence, with end-token-padded ``ids`` and piece ``boundaries``."""
    padding = lit(np.array(vocabulary.end_id, ID_DTYPE).tobytes())
    concatenated_ids = expr(
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids))"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
            F.sum("length").alias("n_tokens"),
            F.sum("cost").alias("cost"),
        )
        .withColumn("boundaries", col("pieces.offset"))
        .withColumn(
            "ids", rpad(concatenated_ids, capacity * ID_DTYPE.itemsize, padding)
        )
        .drop("pieces")
    )


def balance_chunks(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> Iterator[Placement]:
    """Assign chunks, longest first, to the minimum number of sequences that fit all their tokens.

    Each chunk goes to the lowest-cost sequence with enough free space. If none fits, the chunk
    fills the sequence with the most free space and the remainder is requeued. Lengths never
    increase, so a sequence too full for the current chunk is skipped until a shorter one fits.
    """
    pending = [(-length, chunk, 0) for chunk, length in enumerate(lengths)]
    heapq.heapify(pending)
    space_heap = [
        (-capacity, 0.0, sequence) for sequence in range(-(-sum(lengths) // capacity))
    ]
    cost_heap: list[tuple[float, int, int]] = []
    while pending:
        neg_size, chunk, chunk_offset = heapq.heappop(pending)
        length = -neg_size
        while space_heap and (-space_heap[0][0] >= length or not cost_heap):
            neg_size, load, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (load, sequence, -neg_size))
        load, sequence, free_space = heapq.heappop(cost_heap)
        n_placed = min(length, free_space)
        yield Placement(sequence, capacity - free_space, chunk, chunk_offset, n_placed)
        if n_placed < length:
            heapq.heappush(pending, (n_placed - length, chunk, chunk_offset + n_placed))
        if n_placed < free_space:
            heapq.heappush(
                space_heap, (n_placed - free_space, load + cost(n_placed), sequence)
            )


def _tokenize_and_chunk(
    vocabulary: Vocabulary, capacity: int, batches: Batches
) -> Batches:
    """Tokenize each text and split it into chunks of at most ``capacity`` tokens."""
    for batch in slice_batches(batches, "text"):
        ids = vocabulary.encode(batch["text"])
        n_chunks = -(-ids.lengths // capacity)
        row_indices = np.repeat(np.arange(len(ids)), n_chunks)
        starts = (
            np.arange(len(row_indices)) - (np.cumsum(n_chunks) - n_chunks)[row_indices]
        ) * capacity
        chunks = Ragged(
            ids.values, np.append(ids.offsets[row_indices] + starts, len(ids.values))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "doc_tokens": ids.lengths[row_indices],
                "ids": chunks.to_binary(),
            }
        )


def _bounded_tables(batches: Batches) -> Iterator[pa.Table]:
    """Yield a pool's chunks as deterministically sorted tables small enough to fit in memory."""
    sort_keys = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _MAX_PACKING_BYTES:
            yield pa.Table.from_batches(buffer).sort_by(sort_keys)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer).sort_by(sort_keys)
