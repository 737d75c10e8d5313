"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

Candidates come from prefix filtering: two similar sets must overlap in their rarest shingles. Rare
shingles are indexed individually. A frequent shingle would fill its bucket with unrelated
documents, so for frequent classes the prefix is extended and pairs or triples are indexed instead
(Wang et al., "Local Similarity Search for Unstructured Text", 2016). Every candidate pair is
verified against the full sets.

A group is never expanded into all of its pairs. Identical sets are deduplicated before the join.
Each bucket member is then compared only with the bucket's pivot, which connects most of a group in
linear time. Finally, all remaining pairs that span different components are checked.
"""

import math
from collections import defaultdict
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from pitwall.llm.batches import Batches, Ragged, map_batches, slice_batches
from pitwall.llm.corpus import DOCUMENT_KEY, annotate_documents, exclude_documents
from pitwall.llm.shingle_sets import build_shingle_sets
from pitwall.operators.components import connected_components
from pitwall.operators.joins import join_group_summary
from pitwall.sources.scratch import stage, stage_result

# Index shingles singly up to a document frequency of 2**9, in pairs up to 2**13, then in triples.
CLASS_LEVELS = (9, 13)
BLOCK_BYTES = 4 * 2**20


def near_duplicate_groups(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    class_levels: tuple[int, int] = CLASS_LEVELS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component_size`` to the documents.

    A document's shingle set holds its distinct n-grams of ``n_words`` words, split on ASCII
    whitespace with A to Z lowercased, and compared by 64-bit hash. A shorter text is one shingle.
    Two documents are linked if their Jaccard similarity is at least ``threshold``.
    ``component_id`` is the lowest id in the connected component, and ``component_size`` counts its
    ids, including the document's own. ``class_levels`` and ``block_bytes`` affect performance only,
    not the result.

    A null or blank text has an empty set and no links; texts may have any length. A row with a null
    id has no links and a null ``component_id``. Rows that share an id are treated as one document
    with the links of all their texts. No rows are removed, and empty input gives empty output.
    Other columns pass through unless they share a name with one of the three added columns.
    """
    groups_df = _build_duplicate_groups(
        docs,
        n_words,
        _validate_threshold(n_words, threshold),
        class_levels,
        block_bytes,
    )
    return annotate_documents(
        docs,
        groups_df,
        n_shingles="found.size",
        component_id="found.component_id",
        component_size="coalesce(found.n_others, 0) + 1",
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest id in each group from ``near_duplicate_groups``.

    Columns are unchanged. Rows with a null id are retained, as are all rows of a retained id.
    """
    groups_df = _build_duplicate_groups(
        docs,
        n_words,
        _validate_threshold(n_words, threshold),
        CLASS_LEVELS,
        BLOCK_BYTES,
    )
    return exclude_documents(docs, groups_df.where("doc_id != component_id"))


def compute_signatures(
    size: int, shingles: list[int], arities: list[int], threshold: Fraction
) -> dict[int, int]:
    """Compute a set's index signatures from its shared shingles (rarest first) and their arities.

    Shingles in a class of arity ``k`` are hash-partitioned into bins, and any ``k`` from one bin
    form a signature. Another set with no signature in common is missing all but at most ``k - 1``
    shingles of each bin. The prefix ends once the total exceeds what a similar set can be missing.
    Each signature maps to the number of shingles missing from a set that shares no earlier one.

    Larger sets use more bins to limit the number of combinations. Two sets are matched using the
    smaller set's bins, so each set is also indexed with the bin counts of smaller possible matches.
    """
    min_overlap = math.ceil(threshold * size)
    signatures: dict[int, int] = {}
    for scale in range(min_overlap.bit_length() - 1, size.bit_length()):
        n_bins = _bin_count(2**scale, threshold)
        bins = defaultdict(list)
        n_missing = size - len(shingles)
        for shingle, arity in zip(shingles, arities):
            if n_missing > size - min_overlap:
                break
            bin_shingles = bins[arity, shingle % n_bins] if n_bins and arity > 1 else []
            n_others = arity - 1 if n_bins else 0
            for other_shingles in combinations(bin_shingles, n_others):
                signature = sum(other_shingles, shingle) % 2**63
                signatures[signature] = min(
                    n_missing, signatures.get(signature, n_missing)
                )
            n_missing += len(bin_shingles) >= n_others
            bin_shingles.append(shingle)
    return signatures


def _bin_count(size: int, threshold: Fraction) -> int:
    """Return about one bin per shingle of the standard prefix, capped so every prefix terminates.

    A pair bin and a triple bin can together hold three shingles without forming a signature. Sets
    too small to allow for that get no bins, and index all their shingles individually.
    """
    min_overlap = math.ceil(threshold * size)
    return min(size - min_overlap + 1, (min_overlap - 1) // 3)


def _validate_threshold(n_words: int, threshold: float) -> Fraction:
    if n_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n_words must be at least 1, and threshold above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator(10**6)


@stage_result
def _build_duplicate_groups(
    docs: DataFrame,
    n_words: int,
    threshold: Fraction,
    class_levels: tuple[int, int],
    block_bytes: int,
) -> DataFrame:
    # A set with a unique shingle differs from all others, even if their shared shingles are equal.
    identity_sql = """CASE WHEN doc_id IS NULL OR length(shingles) = 0 THEN NULL
                       WHEN length(shingles) = 8 * size THEN sha1(shingles)
                       ELSE concat_ws(' ', doc_id, text_hash) END"""
    sets_df = build_shingle_sets(docs, n_words, threshold, block_bytes)
    sets_df = stage(sets_df.withColumn("identity", expr(identity_sql)))
    eligible_df = sets_df.where("identity IS NOT NULL")
    set_aggs = (F.first(name).alias(name) for name in ("size", "shingles", "levels"))
    distinct_sets_df = stage(
        eligible_df.groupBy("identity").agg(F.min("doc_id").alias("doc_id"), *set_aggs)
    )
    duplicate_edges_df = (
        eligible_df.selectExpr("identity", "doc_id AS node")
        .join(distinct_sets_df.selectExpr("identity", "doc_id AS lower"), "identity")
        .select("node", "lower")
    )
    build_postings = partial(_build_postings, threshold, class_levels)
    postings_df = stage(
        map_batches(
            distinct_sets_df,
            build_postings,
            "signature long, doc_id long, size long, reach long",
        )
    )
    roots_df = _find_components(
        postings_df, distinct_sets_df, duplicate_edges_df, threshold
    )

    members_df = _with_component(
        sets_df.select(*DOCUMENT_KEY, "size").distinct(), roots_df
    )
    non_root_counts_df = roots_df.groupBy(col("root").alias("component_id")).agg(
        count("*").alias("n_others")
    )
    return join_group_summary(members_df, non_root_counts_df, ["component_id"])


def _find_components(
    postings_df: DataFrame,
    sets_df: DataFrame,
    duplicate_edges_df: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the lowest id in its connected component."""
    pivot_sql = "min(struct(size - reach, doc_id, size, reach)) AS other"
    buckets_df = postings_df.groupBy("signature").agg(
        count("*").alias("n"), expr(pivot_sql)
    )
    postings_df = stage(
        join_group_summary(postings_df, buckets_df.where("n > 1"), ["signature"]).where(
            "n > 1"
        )
    )
    pivot_edges_df = _verify_pairs(
        _filter_candidate_pairs(postings_df, threshold), sets_df, threshold
    )
    roots_df = connected_components(pivot_edges_df.union(duplicate_edges_df))

    is_pivot = "doc_id = other.doc_id AND size = other.size AND reach = other.reach"
    unresolved_df = postings_df.where(f"n > 2 AND NOT ({is_pivot})").drop("n", "other")
    cross_component_df = _pairs_across_components(
        stage(_with_component(unresolved_df, roots_df)), threshold
    )
    new_edges_df = stage(
        _verify_pairs(
            _filter_candidate_pairs(cross_component_df, threshold), sets_df, threshold
        )
    )
    return (
        roots_df
        if new_edges_df.isEmpty()
        else connected_components(new_edges_df.union(roots_df))
    )


def _pairs_across_components(postings_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair postings outside their bucket's largest component with candidates in other components.

    Postings are first filtered against the bucket's distinct ``(size, reach)`` values. The cost of
    a large bucket is then proportional to its candidate pairs, which span many join keys.
    """
    component_sizes_df = postings_df.groupBy("signature", "component_id").agg(
        count("*").alias("n")
    )
    largest_df = component_sizes_df.groupBy("signature").agg(
        expr("max(struct(n, component_id)).component_id AS largest")
    )
    probes_df = join_group_summary(postings_df, largest_df, ["signature"]).where(
        "component_id != largest"
    )
    join_key_exprs = ["signature", "struct(size, reach) AS cell"]
    join_keys_df = postings_df.selectExpr(*join_key_exprs).distinct()
    candidates_df = postings_df.selectExpr(
        *join_key_exprs, "struct(doc_id, size, reach, component_id) AS other"
    )
    return (
        probes_df.join(join_keys_df, "signature")
        .where(_is_candidate_sql("cell", threshold))
        .join(candidates_df, ["signature", "cell"])
        .where("other.component_id = largest OR other.component_id < component_id")
    )


def _is_candidate_sql(other_col: str, threshold: Fraction) -> str:
    """Build SQL checking that the overlap upper bound (the lower ``reach``) meets the threshold."""
    num, den = threshold.as_integer_ratio()
    return f"least(reach, {other_col}.reach) * {num + den} >= (size + {other_col}.size) * {num}"


def _filter_candidate_pairs(pairs_df: DataFrame, threshold: Fraction) -> DataFrame:
    return (
        pairs_df.where(
            f"doc_id != other.doc_id AND {_is_candidate_sql('other', threshold)}"
        )
        .selectExpr(
            "greatest(doc_id, other.doc_id) AS node",
            "least(doc_id, other.doc_id) AS lower",
        )
        .distinct()
    )


def _verify_pairs(
    pairs_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    for side in ("lower", "node"):
        side_df = sets_df.select("doc_id", "size", "shingles").toDF(
            side, f"{side}_size", f"{side}_shingles"
        )
        pairs_df = pairs_df.join(side_df, side)
    return map_batches(
        pairs_df, partial(_filter_similar_pairs, threshold), "node long, lower long"
    )


def _with_component(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = df.join(roots_df.selectExpr("node AS doc_id", "root"), "doc_id", "left")
    return joined_df.withColumn("component_id", coalesce("root", "doc_id")).drop("root")


def _build_postings(
    threshold: Fraction, class_levels: tuple[int, int], batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "shingles"):
        sizes = batch["size"].to_numpy()
        all_shingles = Ragged.of_bytes(batch["shingles"], np.uint64)
        all_levels = Ragged.of_bytes(batch["levels"], np.uint8)
        keys = []
        missing_counts = []
        signature_counts = []
        for size, shingles, levels in zip(sizes.tolist(), all_shingles, all_levels):
            frequency_order = np.argsort(levels, kind="stable")
            arities = np.searchsorted(class_levels, levels[frequency_order]) + 1
            signatures = compute_signatures(
                size, shingles[frequency_order].tolist(), arities.tolist(), threshold
            )
            keys += signatures
            missing_counts += signatures.values()
            signature_counts.append(len(signatures))
        row_indices = np.repeat(np.arange(len(sizes)), signature_counts)
        yield pa.record_batch(
            {
                "signature": np.array(keys, np.int64),
                "doc_id": batch["doc_id"].take(row_indices),
                "size": sizes[row_indices],
                "reach": sizes[row_indices] - np.array(missing_counts, np.int64),
            }
        )


def _filter_similar_pairs(threshold: Fraction, batches: Batches) -> Batches:
    for batch in batches:
        pair_shingles = (
            Ragged.of_bytes(batch[f"{side}_shingles"], np.uint64)
            for side in ("node", "lower")
        )
        overlaps = np.fromiter(
            map(_intersection_size, *pair_shingles), np.int64, batch.num_rows
        )
        union_sizes = (
            batch["node_size"].to_numpy() + batch["lower_size"].to_numpy() - overlaps
        )
        is_similar = (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        yield batch.select(["node", "lower"]).filter(is_similar)


def _intersection_size(first: np.ndarray, second: np.ndarray) -> int:
    """Count the values common to two sorted sets. The stable sort merges both runs in one pass."""
    merged = np.sort(np.concatenate([first, second]), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])
