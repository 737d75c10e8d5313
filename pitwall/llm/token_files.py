"""Token files: seekable, Huffman-coded storage for a corpus's token ids in ``doc_id`` order.

The format is three Parquet tables in one folder, so it works on any storage that Spark supports,
and Spark's commit protocol excludes the output of failed tasks.

- ``code``: the code length in ``bits`` for each token ``id``, derived from corpus-wide counts.
- ``segments``: runs of whole documents, with their ``doc_ids``, ``doc_tokens``, encoded ``bits``
  and ``checkpoints``, the bit offsets of independently decodable blocks.
- ``index``: each segment's global token offset ``start`` and its ``n_tokens``. It is written last.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from pitwall.llm.batches import Batches, Ragged, map_batches, slice_batches
from pitwall.llm.corpus import texts
from pitwall.llm.huffman import HuffmanCode
from pitwall.llm.tokenizing import ID_DTYPE, Vocabulary
from pitwall.operators.timeline import Timeline
from pitwall.sources import files
from pitwall.sources.scratch import stage, temporary_stages

_SEGMENT_COLUMNS = (
    "n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "checkpoints array<long>, bits binary"
)
# Spark reads thousands of rows per batch, so row groups must be small to limit reader memory.
_ROW_GROUP_BYTES = 16 * 2**20


@dataclass(frozen=True)
class TokenFiles:
    """A reader for token files. Token ids are returned packed as ``ID_DTYPE``."""

    code: HuffmanCode
    segments: DataFrame
    index: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenFiles":
        """Open the output folder of a completed ``write_token_files`` call."""
        code, segments, index = (
            spark.read.parquet(files.join_path(folder, name))
            for name in ("code", "segments", "index")
        )
        code_lengths = code.toArrow().sort_by("id")["bits"].to_numpy().astype(np.uint8)
        return cls(HuffmanCode(code_lengths), segments, index)

    def documents(self) -> DataFrame:
        """Return each document's token ``ids``, ``n_tokens`` and global ``start`` offset."""
        indexed_segments = self.segments.join(self.index.drop("n_tokens"), "segment_id")
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(
            indexed_segments, partial(_decode_documents, self.code), schema
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the token ``ids`` at offsets ``[start, stop)``, one row per overlapping segment.

        The scan skips other segments, and only the blocks that overlap the range are decoded.
        """
        overlapping = self.index.where(
            f"greatest(start, {start}) < least(start + n_tokens, {stop})"
        )
        first_id, last_id = overlapping.agg(
            F.min("segment_id"), F.max("segment_id")
        ).first()
        segments = self.segments.where(col("segment_id").between(first_id, last_id))
        indexed_segments = segments.select("segment_id", "checkpoints", "bits").join(
            overlapping, "segment_id"
        )
        decode = partial(_decode_range, self.code, start, stop)
        return map_batches(indexed_segments, decode, "start long, ids binary")


@temporary_stages()
def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    max_bits: int = 18,
    segment_tokens: int = 2**18,
) -> TokenFiles:
    """Tokenize the documents once and write them as token files, which must not exist yet.

    Code lengths are capped at ``max_bits``, and a segment ends with the document that takes it past
    ``segment_tokens``. Only one count per vocabulary id is collected to the driver.

    A null or empty text encodes to just the end-of-document token, and a long text extends its
    segment. Every row is written, including duplicates. Rows are sorted by ``doc_id``, nulls first,
    with ties broken by text hash. Other columns are dropped. Empty input produces valid files with
    no documents.
    """
    schema = "doc_id long, text_hash long, ids binary, counts array<long>"
    staged = stage(
        map_batches(texts(docs), partial(_tokenize_and_count, vocabulary), schema)
    )
    tokenized = staged.where("ids IS NOT NULL").drop("counts")
    code = HuffmanCode.from_counts(_total_counts(staged, vocabulary.size), max_bits)
    spark = docs.sparkSession
    code_lengths = pa.table(
        {"id": np.arange(vocabulary.size), "bits": code.lengths.astype(np.int8)}
    )
    spark.createDataFrame(code_lengths).coalesce(1).write.parquet(
        files.join_path(folder, "code")
    )

    sort_cols = ["doc_id", "text_hash"]
    sorted_docs = tokenized.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    encode = partial(_encode_segments, code, vocabulary.dtype, segment_tokens)
    segments = map_batches(sorted_docs, encode, _SEGMENT_COLUMNS)
    segments_with_ids = segments.withColumn("segment_id", monotonically_increasing_id())
    path = files.join_path(folder, "segments")
    segments_with_ids.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)

    sizes = spark.read.parquet(path).select("segment_id", "n_tokens")
    index = Timeline(None, ["segment_id"]).add_history(
        sizes, sums={"start": col("n_tokens")}
    )
    index.write.parquet(files.join_path(folder, "index"))
    return TokenFiles.open(spark, folder)


def _tokenize_and_count(vocabulary: Vocabulary, batches: Batches) -> Batches:
    """Yield one row of ``ids`` per document, then a final row with the task's token ``counts``."""
    counts = np.zeros(vocabulary.size, np.int64)
    counts_type = pa.list_(pa.int64())
    rows = None
    for batch in slice_batches(batches, "text"):
        ids = vocabulary.encode(batch["text"])
        counts += np.bincount(ids.values, minlength=vocabulary.size)
        rows = batch.drop_columns("text").append_column("ids", ids.to_binary())
        yield rows.append_column("counts", pa.nulls(len(rows), counts_type))
    if rows is not None:
        null_row = rows.take(pa.nulls(1, pa.int64()))
        yield null_row.append_column("counts", pa.array([counts], counts_type))


def _total_counts(staged: DataFrame, vocab_size: int) -> np.ndarray:
    partial_counts = staged.selectExpr("posexplode(counts) AS (id, n)").where("n > 0")
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_segments(
    code: HuffmanCode, dtype: np.dtype, segment_tokens: int, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "ids", segment_tokens * dtype.itemsize):
        ids = Ragged.of_bytes(batch["ids"], dtype)
        bits, checkpoints = code.encode(ids.values)
        yield pa.record_batch(
            {
                "n_tokens": [len(ids.values)],
                "doc_ids": pa.ListArray.from_arrays([0, len(ids)], batch["doc_id"]),
                "doc_tokens": [ids.lengths],
                "checkpoints": [checkpoints],
                "bits": [bits],
            }
        )


def _decode(
    code: HuffmanCode, batch: pa.RecordBatch, row: int, start: int, stop: int
) -> np.ndarray:
    checkpoints = batch["checkpoints"][row].values.to_numpy()
    return code.decode(batch["bits"][row].as_py(), checkpoints, start, stop).astype(
        ID_DTYPE
    )


def _decode_documents(code: HuffmanCode, batches: Batches) -> Batches:
    for batch in batches:
        for row, n_tokens in enumerate(batch["n_tokens"].to_pylist()):
            decoded = _decode(code, batch, row, 0, n_tokens)
            ids = Ragged.of_lengths(decoded, batch["doc_tokens"][row].values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"][row].values,
                    "start": batch["start"][row].as_py() + ids.offsets[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_binary(),
                }
            )


def _decode_range(
    code: HuffmanCode, start: int, stop: int, batches: Batches
) -> Batches:
    for batch in batches:
        for row, segment_start in enumerate(batch["start"].to_pylist()):
            local_start = max(start - segment_start, 0)
            local_stop = min(stop - segment_start, batch["n_tokens"][row].as_py())
            ids = _decode(code, batch, row, local_start, local_stop)
            yield pa.record_batch(
                {"start": [segment_start + local_start], "ids": [ids.tobytes()]}
            )
