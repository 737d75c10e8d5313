"""Build each document's set of word shingles, along with their document frequencies.

One row per shingle would shuffle many times the size of the corpus. Instead, documents are
hash-partitioned into blocks of bounded size. Each block sends its distinct shingles, packed and
pre-aggregated, to their hash buckets and receives a one-byte frequency level for each. A shingle
that occurs in every document therefore adds only one entry per block to its bucket.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from pitwall.llm.batches import Ragged, hash_ngrams, hash_words
from pitwall.llm.corpus import corpus_bytes, texts
from pitwall.sources.scratch import ship_library

_BLOCKS_PER_BUCKET = 2
_SET_COLUMNS = "doc_id long, text_hash long, size long, shingles binary, levels binary"


def build_shingle_sets(
    docs: DataFrame, n_words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each document's shingle set ``size`` and the ``shingles`` it shares with others.

    ``shingles`` packs 64-bit hashes in ascending order. ``levels`` holds one byte per shingle:
    ``ceil(log2(document frequency))``. Both are empty if too many shingles are unique to the
    document for any other to reach the similarity ``threshold``. Within a bucket, shingles are
    keyed by their low 32 bits, so a rare collision inflates a count. This adds work but never
    loses a match.
    """
    ship_library(docs.sparkSession)
    docs = texts(docs)
    n_blocks = corpus_bytes(docs) // block_bytes + 1
    n_buckets = n_blocks // _BLOCKS_PER_BUCKET + 1
    blocks = docs.withColumn(
        "block", pmod(xxhash64("doc_id", "text_hash"), lit(n_blocks))
    )
    partial_counts = blocks.groupBy("block").applyInArrow(
        lambda block: _count_block_shingles(block, n_words, n_buckets),
        "bucket long, sender long, shingles binary, counts binary",
    )
    shingle_levels = partial_counts.groupBy("bucket").applyInArrow(
        _compute_shingle_levels, "sender long, bucket long, levels binary"
    )
    return (
        blocks.groupBy("block")
        .cogroup(shingle_levels.groupBy("sender"))
        .applyInArrow(
            lambda block, block_levels: _build_block_sets(
                block, block_levels, n_words, threshold
            ),
            _SET_COLUMNS,
        )
    )


@dataclass(frozen=True)
class _Block:
    """A block's sorted ``distinct`` shingles, and each document's set as indices into them."""

    distinct: np.ndarray
    sets: Ragged

    @classmethod
    def of(cls, block: pa.Table, n_words: int) -> "_Block":
        words = hash_words(pc.ascii_lower(block["text"].combine_chunks()))
        shingles = hash_ngrams(words, n_words, whole_if_short=True)
        distinct, indices = np.unique(shingles.values, return_inverse=True)
        entries = np.sort(shingles.owners << 32 | indices)
        sets = Ragged(entries & 0xFFFFFFFF, shingles.offsets)
        return cls(distinct, sets.where(np.diff(entries, prepend=-1) != 0))


def _count_block_shingles(block: pa.Table, n_words: int, n_buckets: int) -> pa.Table:
    """Return the block's shingle counts, with one row per non-empty hash-range bucket."""
    shingled = _Block.of(block, n_words)
    counts = np.bincount(shingled.sets.values).clip(max=2**16 - 1)
    bucket_ids = ((shingled.distinct >> 32) * n_buckets >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    offsets = np.append(starts, len(bucket_ids))
    return pa.table(
        {
            "bucket": bucket_ids[starts],
            "sender": np.full(len(starts), block["block"][0].as_py()),
            "shingles": Ragged(
                shingled.distinct.astype(np.uint32), offsets
            ).to_binary(),
            "counts": Ragged(counts.astype(np.uint16), offsets).to_binary(),
        }
    )


def _compute_shingle_levels(tallies: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return each block's levels in its shingle order."""
    shingles = Ragged.of_bytes(tallies["shingles"], np.uint32)
    _, indices = np.unique(shingles.values, return_inverse=True)
    doc_freqs = np.bincount(
        indices, Ragged.of_bytes(tallies["counts"], np.uint16).values
    )
    levels = Ragged(
        np.ceil(np.log2(doc_freqs)).astype(np.uint8)[indices], shingles.offsets
    )
    return tallies.select(["sender", "bucket"]).append_column(
        "levels", levels.to_binary()
    )


def _build_block_sets(
    block: pa.Table, block_levels: pa.Table, n_words: int, threshold: Fraction
) -> pa.Table:
    shingled = _Block.of(block, n_words)
    levels = Ragged.of_bytes(block_levels.sort_by("bucket")["levels"], np.uint8).values
    sizes = shingled.sets.lengths
    shared = shingled.sets.where(levels[shingled.sets.values] > 0)
    can_match = shared.lengths * threshold.denominator >= sizes * threshold.numerator
    shared = shared.where(can_match[shared.owners])
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "size": sizes,
            "shingles": Ragged(
                shingled.distinct[shared.values], shared.offsets
            ).to_binary(),
            "levels": Ragged(levels[shared.values], shared.offsets).to_binary(),
        }
    )
