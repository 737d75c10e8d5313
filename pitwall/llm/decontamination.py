"""Detect benchmark contamination in training text, including edited or partly reworded items.

Matching uses seed-and-extend. A seed is a short word n-gram that is unlikely to occur by chance.
Corpus passages are joined to benchmark items on seeds, and each candidate pair is then aligned word
by word (Smith and Waterman, 1981). On both sides, an n-gram may skip one word before its last word
to tolerate a substitution, insertion or deletion. A copy can therefore be detected even if it
shares no three consecutive words with the item.

Seed rarity is estimated from unigram frequencies in the corpus rather than the seed's own
frequency, so heavily leaked items keep their seeds. The benchmark is joined, never broadcast. Only
two fixed-size arrays are broadcast: the word rarities and a Bloom filter of the seeds, which drops
documents without any seed before they are shuffled.

Seeds shared by multiple items are also retained. The seeds of a shared passage are grouped into a
family, and a document's hits on that family are deduplicated before the join to the items.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, least, row_number

from pitwall.llm.batches import (
    Batches,
    Ragged,
    hash_words,
    map_batches,
    mix_hashes,
    slice_batches,
)
from pitwall.llm.corpus import (
    DOCUMENT_KEY,
    annotate_documents,
    texts,
    exclude_documents,
)
from pitwall.operators.joins import join_group_summary
from pitwall.sources.scratch import stage, stage_result

MATCH, MISMATCH, GAP = 2, -1, -1

_WORD_SLOTS = 2**20
_BITMAP_WORDS = 2**20
# Each seed sets three bits in one 64-bit bitmap word, selected by its hash bits at these offsets.
_BITMAP_SHIFTS = (46, 52, 58)
# Each item keeps this many of its rarest and of its least shared n-grams, even if they are common.
_MIN_SEEDS = 4
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_WIDE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


class Alignment(NamedTuple):
    """The score of the best local alignment and its word span ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


class _Ngrams(NamedTuple):
    """Word n-grams: ``row`` index, ``first`` and ``last`` word index in the batch, and hash."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    seed: np.ndarray


def flag_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add ``contaminated``, plus the ``item_id`` and ``similarity`` of the best-matching item.

    The latter two are null for clean documents, and ties go to the lowest ``item_id``. Each row is
    evaluated on its own text, even if its ID is null or duplicated. Existing columns with these
    three names are overwritten; others pass through. See ``find_leaks`` for options and edge cases.
    """
    best_match = expr("min(struct(-similarity, item_id, similarity)) AS closest")
    return annotate_documents(
        docs,
        find_leaks(docs, benchmark, **options).groupBy(*DOCUMENT_KEY).agg(best_match),
        contaminated="found.closest IS NOT NULL",
        item_id="found.closest.item_id",
        similarity="found.closest.similarity",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents in which ``find_leaks`` detects a benchmark item, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, **options))


@stage_result
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 3,
    min_seed_bits: float = 24.0,
    min_similarity: float = 0.5,
    fewest_words: int = 8,
    enough_words: int = 13,
) -> DataFrame:
    """Return one row per document and leaked item, given a benchmark of ``(item_id, text)``.

    Matching ignores case and punctuation. A seed is an n-gram of ``seed_words`` words expected by
    chance at most once in ``2 ** min_seed_bits``. ``score`` is the best alignment score,
    ``[start, end)`` is its word span in the document, and ``similarity`` is the score divided by
    that of an exact copy. An item has leaked if it scores at least as much as ``enough_words``
    matching words, or reaches both ``min_similarity`` and the score of ``fewest_words`` matching
    words. Items shorter than that must match in full.

    Null texts and texts shorter than a seed never match, on either side, and there is no maximum
    length. Items with identical words are deduplicated, keeping the lowest ID. Ties between
    alignments go to the earliest. If either input is empty, the result is empty.
    """
    if seed_words < 2:
        raise ValueError("seed_words must be at least 2")
    docs, sc = texts(docs), docs.sparkSession.sparkContext
    items = _prepare_benchmark_items(benchmark)
    rarities = sc.broadcast(_word_rarities(docs, items))
    seeds = stage(_build_seeds(items, rarities, seed_words, min_seed_bits))
    bitmap = sc.broadcast(_build_bloom_filter(seeds))
    schema = (
        "doc_id long, text_hash long, words binary, seed array<long>, place array<long>"
    )
    candidates = stage(
        map_batches(
            docs, partial(_filter_candidate_documents, bitmap, seed_words), schema
        )
    )

    pairs = _extract_candidate_passages(candidates, seeds).join(items, "item_key")
    schema = (
        "doc_id long, text_hash long, item_key long, score long, start long, end long"
    )
    best_alignment = expr("min(struct(-score, start, end, score)) AS best")
    min_matches = f"least({enough_words}, length, greatest({min_similarity} * length, {fewest_words}))"
    return (
        map_batches(pairs, _align_passages, schema)
        .groupBy(*DOCUMENT_KEY, "item_key")
        .agg(best_alignment)
        .join(items.drop("words"), "item_key")
        .where(f"best.score >= {MATCH} * {min_matches}")
        .selectExpr(
            *DOCUMENT_KEY,
            "item_id",
            "best.score",
            f"best.score / ({MATCH} * length) AS similarity",
            "best.start",
            "best.end",
        )
    )


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Align two sequences in linear memory: a forward pass finds the end, a reverse pass the start."""
    score, item_end, end = _best_cell(item, passage)
    _, _, length = _best_cell(item[:item_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return ``(score, row, column)`` for the first maximum in the Smith-Waterman matrix.

    Gaps within a row are scored with a cumulative maximum.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_no, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        column = int(row.argmax())
        if row[column] > best[0]:
            best = (int(row[column]), row_no, column)
    return best


def _hash_normalized_words(column: pa.Array) -> Ragged:
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(column), _WIDE_PUNCTUATION, " "
    )
    text_bytes = Ragged.of_bytes(lowercased, np.uint8)
    normalized = np.frombuffer(
        text_bytes.values.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    return hash_words(
        Ragged(normalized, text_bytes.offsets).to_binary().view(pa.string())
    )


def _hash_to_slots(hashes: np.ndarray, n_slots: int = _WORD_SLOTS) -> np.ndarray:
    return (hashes & (n_slots - 1)).view(np.int64)


def _extract_ngrams(
    words: Ragged, seed_words: int, bitmap: np.ndarray | None = None
) -> _Ngrams:
    """Extract n-grams and skip-grams in order, keeping only Bloom filter hits if given ``bitmap``."""
    n = len(words.values)
    padded = np.pad(words.values, (0, seed_words))
    prefix = np.zeros(n, np.uint64)
    for step in range(seed_words - 1):
        prefix = mix_hashes(prefix + padded[step : step + n])
    hashes = np.column_stack(
        [prefix + padded[seed_words - 1 : -1], prefix + padded[seed_words:]]
    )
    hashes = hashes.ravel()
    indices = (
        np.arange(len(hashes))
        if bitmap is None
        else _probe_bloom_filter(hashes, bitmap)
    )
    first, skipped = np.divmod(indices, 2)
    last = first + seed_words - 1 + skipped
    row = np.searchsorted(words.offsets, first, "right") - 1
    valid = last < words.offsets[row + 1]
    return _Ngrams(
        row[valid], first[valid], last[valid], hashes[indices[valid]].view(np.int64)
    )


def _probe_bloom_filter(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes whose bits are all set in the Bloom filter."""
    blocks = bitmap.take(_hash_to_slots(hashes, _BITMAP_WORDS))
    indices = np.flatnonzero(blocks != 0)
    for shift in _BITMAP_SHIFTS:
        bit = (hashes[indices] >> shift) & 63
        indices = indices[(blocks[indices] >> bit) & 1 == 1]
    return indices


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate items by their hashed ``words``, adding ``item_key`` and ``length`` in words."""

    def hash_items(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            words = _hash_normalized_words(batch["text"]).to_binary()
            yield batch.drop_columns("text").append_column("words", words)

    items = benchmark.selectExpr("item_id", "coalesce(string(text), '') AS text")
    hashed_items = map_batches(
        items, hash_items, f"item_id {items.dtypes[0][1]}, words binary"
    )
    return stage(
        hashed_items.groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .selectExpr("*", "length(words) DIV 8 AS length", "xxhash64(words) AS item_key")
    )


def _word_rarities(docs: DataFrame, items: DataFrame) -> np.ndarray:
    """Compute the surprisal (-log2 relative corpus frequency) of each benchmark word's hash slot."""

    def extract_slots(batches: Batches) -> Batches:
        for batch in batches:
            slots = _hash_to_slots(Ragged.of_bytes(batch["words"], np.uint64).values)
            yield pa.record_batch({"slot": np.unique(slots)})

    item_slots = (
        map_batches(items, extract_slots, "slot long")
        .distinct()
        .toArrow()["slot"]
        .to_numpy()
    )

    def count_partition_words(batches: Batches) -> Batches:
        counts = np.zeros(_WORD_SLOTS, np.int64)
        for batch in slice_batches(batches, "text"):
            counts += np.bincount(
                _hash_to_slots(_hash_normalized_words(batch["text"]).values),
                minlength=_WORD_SLOTS,
            )
        seen = item_slots[counts[item_slots] > 0]
        # Store the total word count in an extra slot.
        slots = np.append(seen, _WORD_SLOTS)
        slot_counts = np.append(counts[seen], counts.sum())
        yield pa.record_batch({"slot": slots, "n": slot_counts})

    partial_counts = map_batches(
        docs.select("text"), count_partition_words, "slot long, n long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(_WORD_SLOTS + 1)
    counts[totals["slot"].to_numpy()] += totals["n"].to_numpy()
    return np.log2(counts[-1] / counts[:-1]).astype(np.float32)


def _build_seeds(
    items: DataFrame, rarities: Broadcast, seed_words: int, min_bits: float
) -> DataFrame:
    """Select the seed n-grams for each item.

    ``anchor`` is a seed's lowest position in any item, and ``shift`` is its offset from that anchor.
    """

    def score_ngrams(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "words"):
            words = Ragged.of_bytes(batch["words"], np.uint64)
            ngrams, bits = (
                _extract_ngrams(words, seed_words),
                rarities.value[_hash_to_slots(words.values)],
            )
            prefix_bits = sum(
                bits[ngrams.first + step] for step in range(seed_words - 1)
            )
            yield pa.record_batch(
                {
                    "item_key": batch["item_key"].take(ngrams.row),
                    "length": batch["length"].take(ngrams.row),
                    "seed": ngrams.seed,
                    "place": ngrams.first - words.offsets[ngrams.row],
                    "bits": prefix_bits + bits[ngrams.last],
                }
            )

    schema = "item_key long, length long, seed long, place long, bits float"
    item_ngrams = stage(
        map_batches(items, score_ngrams, schema)
        .groupBy("item_key", "length", "seed", "bits")
        .agg(F.min("place").alias("item_place"))
    )
    seed_stats = item_ngrams.groupBy("seed").agg(
        count("*").alias("n_items"), F.min("item_place").alias("anchor")
    )
    item_window = Window.partitionBy("item_key")
    rarity_rank = row_number().over(item_window.orderBy(desc("bits"), "seed"))
    item_count_rank = row_number().over(
        item_window.orderBy("n_items", desc("bits"), "seed")
    )
    return (
        join_group_summary(item_ngrams, seed_stats, ["seed"])
        .withColumn("rank", least(rarity_rank, item_count_rank))
        .where(f"rank <= {_MIN_SEEDS} OR bits >= {min_bits}")
        .selectExpr(
            "seed", "anchor", "item_key", "length", "item_place - anchor AS shift"
        )
    )


def _group_seed_families(seeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group seeds with the same items and shifts into families.

    Return the seed-to-``family`` mapping and the member items of each family.
    """
    family = expr("bit_xor(xxhash64(item_key, shift)) AS family")
    families = stage(seeds.groupBy("seed", "anchor").agg(family))
    members = seeds.join(families, "seed").select(
        "family", "item_key", "length", "shift"
    )
    return families, stage(members.distinct())


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds.

    A very large benchmark saturates the filter, so more false positives reach the join.
    """
    bit_masks = (
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BITMAP_SHIFTS
    )
    blocks = (
        seeds.groupBy(expr(f"seed & {_BITMAP_WORDS - 1}").alias("slot"))
        .agg(expr(f"bit_or({' | '.join(bit_masks)}) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[blocks["slot"].to_numpy()] = blocks["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _filter_candidate_documents(
    bitmap: Broadcast, seed_words: int, batches: Batches
) -> Batches:
    """Yield documents with Bloom filter hits, with their words and each hit's hash and position."""
    for batch in slice_batches(batches, "text"):
        words = _hash_normalized_words(batch["text"])
        ngrams = _extract_ngrams(words, seed_words, bitmap.value)
        n_hits = np.bincount(ngrams.row, minlength=len(words))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "words": words.to_binary(),
                "seed": Ragged.of_lengths(ngrams.seed, n_hits).to_list(),
                "place": Ragged.of_lengths(
                    ngrams.first - words.offsets[ngrams.row], n_hits
                ).to_list(),
            }
        ).filter(n_hits > 0)


def _extract_candidate_passages(candidates: DataFrame, seeds: DataFrame) -> DataFrame:
    """Extract the passages located by seed hits, padded by the item's length on both sides."""
    families, members = _group_seed_families(seeds)
    hits = (
        candidates.selectExpr(*DOCUMENT_KEY, "inline(arrays_zip(seed, place))")
        .join(families, "seed")
        .selectExpr(*DOCUMENT_KEY, "family", "place - anchor AS diagonal")
        .distinct()
        .join(members, "family")
    )
    start_bucket = "floor((diagonal - shift) / length)"
    spans = hits.selectExpr(
        *DOCUMENT_KEY,
        "item_key",
        "length",
        f"greatest({start_bucket} - 1, 0) * length AS skipped",
    ).distinct()
    doc_words = candidates.select(*DOCUMENT_KEY, "words").distinct()
    return join_group_summary(spans, doc_words, DOCUMENT_KEY).selectExpr(
        *DOCUMENT_KEY,
        "item_key",
        "skipped",
        "substr(words, int(8 * skipped + 1), int(8 * 4 * length)) AS passage",
    )


def _align_passages(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "passage"):
        sequences = (
            Ragged.of_bytes(batch[name], np.uint64) for name in ("words", "passage")
        )
        alignments = Alignment(*np.array(list(map(align, *sequences))).T)
        passage_offsets = batch["skipped"].to_numpy()
        yield (
            batch.select([*DOCUMENT_KEY, "item_key"])
            .append_column("score", pa.array(alignments.score))
            .append_column("start", pa.array(passage_offsets + alignments.start))
            .append_column("end", pa.array(passage_offsets + alignments.end))
        )
