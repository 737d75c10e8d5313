"""Exact edit-distance self-join of strings, using built-in SQL functions.

If a string is split into ``k + 1`` segments, at least one is unchanged after ``k`` edits. Each
string's segments are therefore indexed, and each string probes the index with the few substrings
that could be a segment of a string up to ``k`` characters shorter (Li et al., "Pass-Join", 2011).
Only 64-bit keys are shuffled at that stage. Texts are fetched for candidates only, and verified
with a banded bit-parallel algorithm.

Variants of one template share segments, which skews their buckets. Skewed buckets are split in one
of two ways. If the strings differ only in a short field, such as a counter or a date, matching
strings are equal after at most ``k`` deletions from that field. Otherwise a second pigeonhole
filter applies: ``k`` edits affect at most ``2k`` characters, so if the alphabet is partitioned into
``2k + 1`` classes, both strings have the same subsequence in at least one class. For the same
reason, at most ``2k`` character counts can differ in parity. Buckets are never truncated, so no
match is lost.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    encode,
    explode_outer,
    expr,
    length,
    lit,
    pmod,
    reverse,
    struct,
    xxhash64,
)

from pitwall.llm.corpus import let
from pitwall.operators.joins import join_group_summary
from pitwall.sources.scratch import stage, stage_result

# The band and its carry bit must fit in a signed 64-bit word.
MAX_EDITS = 30
_CODES = "transform(split(value, ''), letter -> ascii(letter))"
# Sub-buckets per skewed bucket. Each has its own pivot, limiting the impact of an outlier pivot.
_LOTS = 8
_STRETCH_CHARS = 512
_PIECE_CHARS = 5
# Lengths worth prefiltering. Shorter strings compare as fast in full, and longer ones in chunks.
_SCREENED_LENGTHS = "BETWEEN 64 AND 32768"


def add_segment_keys(strings: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Add a ``keys`` array for each ``value``: its index keys, followed by its probe-only keys.

    Values shorter than ``min_chars`` characters get no keys and therefore never match.
    """
    if not 0 <= max_edits <= min(MAX_EDITS, min_chars - 1):
        raise ValueError(
            f"max_edits must be from 0 to {MAX_EDITS}, and below min_chars"
        )
    n_segments = max_edits + 1
    # Segment boundaries for a string that is length_diff characters shorter. Separate columns keep
    # the generated code small enough for the JVM to compile.
    boundary_cols = {
        f"edge_{length_diff}_{i}": expr(
            f"int((n - {length_diff}) * {i} DIV {n_segments})"
        )
        for length_diff in range(n_segments)
        for i in range(1, n_segments + 1)
    }

    def build_key_sql(length_diff: int, segment: int, shift: int) -> str:
        boundaries = [
            "0",
            *(f"edge_{length_diff}_{i}" for i in range(1, n_segments + 1)),
        ]
        start, stop = boundaries[segment : segment + 2]
        substring = (
            f"substr(wide, 4 * {start} + {4 * shift + 1}, 4 * ({stop} - {start}))"
        )
        return f"xxhash64({boundaries[-1]}, {segment}, {substring})"

    index_specs = [(0, segment, 0) for segment in range(n_segments)]
    # At least one unchanged segment has no more edits than segments on each side of it.
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in range(n_segments)
        for segment in range(n_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment and (length_diff or shift)
    ]
    keys_sql = ", ".join(build_key_sql(*spec) for spec in index_specs + probe_specs)
    # UTF-32 is fixed-width, so a substring can be located without scanning the preceding text.
    return (
        strings.withColumn("wide", encode("value", "UTF-32"))
        .withColumn("n", expr("length(wide) DIV 4"))
        .withColumns(boundary_cols)
        .withColumn("keys", expr(f"if(n >= {min_chars}, array({keys_sql}), array())"))
        .drop("wide", "n", *boundary_cols)
    )


@stage_result
def similar_strings(
    keyed: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    max_edits: int,
    crowded_above: int = 8,
) -> DataFrame:
    """Return all pairs of distinct strings within ``max_edits``, with their ``distance``.

    ``keyed`` holds each string's ``id`` and its ``keys`` from ``add_segment_keys``. ``fetch`` takes
    a DataFrame of ids and adds their ``value`` and a unique ``rank``, which orders each pair into
    ``left_id`` and ``right_id``. ``crowded_above`` is the bucket size above which a bucket is
    treated as skewed. It affects performance only, not the result.
    """
    values_df, postings_df = _build_index(keyed, fetch, max_edits, crowded_above)
    return _matches(postings_df, postings_df, values_df, max_edits)


@stage_result
def later_near_copies(
    keyed: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    max_edits: int,
    crowded_above: int = 8,
) -> DataFrame:
    """Return each ``right_id`` of ``similar_strings`` as ``id``, without enumerating all pairs.

    One earlier match is enough, so strings in a skewed bucket are first compared with a pivot. This
    resolves a group of near-duplicates in linear time, and only the rest need a full search.
    """
    values_df, postings_df = _build_index(keyed, fetch, max_edits, crowded_above)
    salted_key = xxhash64("key", pmod(xxhash64("key", "id"), lit(_LOTS)))
    salted_df = postings_df.where("is_crowded").withColumn("key", salted_key)
    pivots_df = (
        salted_df.groupBy("key", "is_indexed")
        .agg(F.min(struct("rank", "id", "odd_letters")).alias("earliest"))
        .select("key", "is_indexed", "earliest.*")
    )
    duplicate_id = col("right_id").alias("id")
    resolved_df = stage(
        _matches(pivots_df, salted_df, values_df, max_edits)
        .select(duplicate_id)
        .distinct()
    )
    unresolved_df = postings_df.join(resolved_df, "id", "left_anti")
    return resolved_df.union(
        _matches(postings_df, unresolved_df, values_df, max_edits)
        .select(duplicate_id)
        .distinct()
    )


def banded_distance(left: str, right: str, max_edits: int) -> Column:
    """Return the edit distance between two string columns, capped at ``max_edits + 1``."""
    body = let("scanned", _middle_characters_sql(right), _banded_myers_sql(max_edits))
    body = _with_common_affixes(
        left, right, let("pattern", _middle_characters_sql(left), body)
    )
    exceeds_length_diff = f"abs(length({left}) - length({right})) > {max_edits}"
    return expr(f"if({exceeds_length_diff}, {max_edits + 1}, {body})")


def is_within_distance(left: str, right: str, max_edits: str) -> Column:
    """Check whether two string columns are within a per-row edit distance limit of any size."""
    return expr(is_within_distance_sql(left, right, max_edits))


def is_within_distance_sql(left: str, right: str, max_edits: str) -> str:
    """Build the SQL for ``is_within_distance``, which can be used inside a lambda.

    Spark's ``levenshtein`` scans one string for each character of the other, even when banded. To
    limit that cost, the common prefix and suffix are stripped, and a long remainder is compared in
    chunks, which gives an upper bound on the distance. Only pairs that are still undecided are
    compared in full. Before either comparison, the number of unmatched segments is used as a lower
    bound to reject dissimilar strings.
    """

    def build_chunk_sql(text: str) -> str:
        start, stop = (
            f"int(bigint(length({text})) * {i} DIV parts)" for i in ("i", "(i + 1)")
        )
        return f"substr({text}, {start} + 1, {stop} - {start})"

    chunk_distance = f"levenshtein({build_chunk_sql('one')}, {build_chunk_sql('other')}, {_STRETCH_CHARS // 8})"
    next_total = let(
        "more", chunk_distance, f"if(more < 0, {max_edits} + 1, total + more)"
    )
    upper_bound = f"""aggregate(
        sequence(0, parts - 1), 0, (total, i) -> if(total > {max_edits}, total, {next_total}))"""
    upper_bound = let("parts", f"int(length(other) DIV {_STRETCH_CHARS})", upper_bound)
    predicate = f"""CASE
        WHEN if(length(other) {_SCREENED_LENGTHS},
                {_count_unmatched_segments_sql("one", "other", max_edits)} > {max_edits}, false) THEN false
        WHEN if(length(other) < {2 * _STRETCH_CHARS}, false, {upper_bound} <= {max_edits}) THEN true
        ELSE levenshtein(one, other, {max_edits}) >= 0 END"""
    predicate = let(
        "one",
        _strip_affixes_sql(left),
        let("other", _strip_affixes_sql(right), predicate),
    )
    return _with_common_affixes(left, right, predicate)


def _count_unmatched_segments_sql(left: str, right: str, max_edits: str) -> str:
    """Build SQL counting disjoint segments of ``right`` not found at a nearby offset in ``left``.

    Each edit affects at most one segment. Counting stops once it exceeds ``max_edits``.
    """
    segment_bytes = 4 * _PIECE_CHARS
    search_window = (
        f"substr(held, greatest(at + shift, 0) + 1, 4 * {max_edits} + {segment_bytes})"
    )
    is_found = f"contains({search_window}, substr(cut, at + 1, {segment_bytes}))"
    unmatched_count = f"""aggregate(
        sequence(0, length(cut) - {segment_bytes}, {segment_bytes}), 0,
        (lost, at) -> if(lost > {max_edits} OR {is_found}, lost, lost + 1))"""
    shift = f"4 * int((length({left}) - length({right}) - {max_edits}) DIV 2)"
    unmatched_count = let(
        "cut", f"encode({right}, 'UTF-32')", let("shift", shift, unmatched_count)
    )
    return let("held", f"encode({left}, 'UTF-32')", unmatched_count)


def _build_index(
    keyed: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    max_edits: int,
    crowded_above: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the values of strings that share a bucket, and their postings in those buckets.

    Every matching pair shares a bucket ``key``, under which at least one has ``is_indexed`` set.
    """
    hits_df = stage(_probe_segments(keyed, max_edits))
    candidate_ids_df = hits_df.selectExpr(
        "explode(array(id, first_id)) AS id"
    ).distinct()
    parity_mask = f"aggregate({_CODES}, 0L, (odd, code) -> odd ^ shiftleft(1L, code))"
    values_df = stage(
        fetch(candidate_ids_df).selectExpr(
            "id", "value", "rank", f"{parity_mask} AS odd_letters"
        )
    )

    skewed_df = hits_df.where(col("size") > crowded_above)
    templates_df = stage(
        _find_template_buckets(skewed_df, values_df, max_edits, crowded_above)
    )
    split_df = _split_by_deletions(
        skewed_df.join(templates_df, "key"), values_df, max_edits
    ).union(
        _split_by_letter_class(
            skewed_df.join(templates_df, "key", "left_anti"), values_df, max_edits
        )
    )
    non_skewed_df = (
        hits_df.where(col("size") <= crowded_above)
        .select("key", "id", "is_indexed")
        .union(
            hits_df.where("size = 1").selectExpr("key", "first_id", "true").distinct()
        )
    )
    postings_df = split_df.selectExpr("*", "true AS is_crowded").union(
        non_skewed_df.selectExpr("*", "false")
    )
    return values_df, stage(postings_df.join(values_df.drop("value"), "id"))


def _probe_segments(keyed: DataFrame, max_edits: int) -> DataFrame:
    """Return the probes that hit another string, with their bucket's ``size`` and ``first_id``."""
    buckets_df = (
        keyed.selectExpr("id", f"explode(slice(keys, 1, {max_edits + 1})) AS key")
        .groupBy("key")
        .agg(count("*").alias("size"), F.min("id").alias("first_id"))
    )
    probes_df = keyed.selectExpr("id", "posexplode(keys) AS (lookup, key)").selectExpr(
        "key", "id", f"lookup <= {max_edits} AS is_indexed"
    )
    # With one small row per bucket, a shuffle hash join is safe and avoids sorting the probes.
    return join_group_summary(
        probes_df, buckets_df.hint("shuffle_hash"), ["key"]
    ).where("size > 1 OR first_id != id")


def _find_template_buckets(
    skewed_df: DataFrame, values_df: DataFrame, max_edits: int, crowded_above: int
) -> DataFrame:
    """Find buckets whose strings have far fewer field deletion variants than candidate matches.

    The variable field lies between the common prefix and suffix, of lengths ``head`` and ``tail``.
    """
    n_variants = (
        f"pow(longest - head - tail + 1, {max_edits}) / {math.factorial(max_edits)}D"
    )
    return (
        skewed_df.where(col("size") > 32 * crowded_above)
        .join(values_df.select("id", "value", reverse("value").alias("mirrored")), "id")
        .groupBy("key", "size")
        .agg(
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            F.min("mirrored").alias("lowest_mirrored"),
            F.max("mirrored").alias("highest_mirrored"),
            F.min(length("value")).alias("shortest"),
            F.max(length("value")).alias("longest"),
        )
        .withColumn(
            "head",
            expr(_common_affix_length_sql("left", "lowest", "highest", "shortest")),
        )
        .withColumn("rest", expr("shortest - head"))
        .withColumn(
            "tail",
            expr(
                _common_affix_length_sql(
                    "left", "lowest_mirrored", "highest_mirrored", "rest"
                )
            ),
        )
        .where(f"{2 * crowded_above} * {n_variants} <= size")
        .select("key", "head", "tail")
    )


def _split_by_deletions(
    hits_df: DataFrame, values_df: DataFrame, max_edits: int
) -> DataFrame:
    """Emit a posting for each variant of the variable field with up to ``max_edits`` deletions."""
    field_sql = "substr(value, head + 1, length(value) - head - tail) AS field"
    variants_df = hits_df.join(values_df, "id").selectExpr(
        "key", "id", "is_indexed", field_sql, "1 AS cut"
    )
    # Deletions are applied left to right. The position just past the end is a no-op.
    for _ in range(max_edits):
        variants_df = variants_df.withColumn(
            "cut", expr("explode(sequence(cut, length(field) + 1))")
        )
        variants_df = variants_df.withColumn(
            "field", expr("overlay(field, '', cut, 1)")
        )
    return variants_df.selectExpr(
        "xxhash64(key, field) AS key", "id", "is_indexed"
    ).distinct()


def _split_by_letter_class(
    hits_df: DataFrame, values_df: DataFrame, max_edits: int
) -> DataFrame:
    """Emit a posting for a string's subsequence in each character class."""
    n_classes = 2 * max_edits + 1
    subsequence = f"filter(codes, code -> code % {n_classes} = class)"
    class_hashes = f"transform(sequence(0, {n_classes - 1}), class -> xxhash64(class, {subsequence}))"
    class_hashes_df = values_df.join(hits_df.select("id").distinct(), "id").selectExpr(
        "id", f"explode_outer({let('codes', _CODES, class_hashes)}) AS reading"
    )
    return hits_df.join(class_hashes_df, "id").selectExpr(
        "xxhash64(key, reading) AS key", "id", "is_indexed"
    )


def _candidates(
    earlier_df: DataFrame, later_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return distinct rank-ordered candidate pairs that share a bucket, at least one indexed."""
    target_flags = expr("explode(if(is_indexed, array(true, false), array(true)))")
    return (
        earlier_df.alias("earlier")
        .join(
            later_df.withColumn("is_indexed", target_flags).alias("later"),
            ["key", "is_indexed"],
        )
        .where(f"bit_count(earlier.odd_letters ^ later.odd_letters) <= {2 * max_edits}")
        .where("earlier.rank < later.rank")
        .selectExpr("earlier.id AS left_id", "later.id AS right_id")
        .distinct()
    )


def _matches(
    earlier_df: DataFrame, later_df: DataFrame, values_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return the candidate pairs that are within ``max_edits``, with their ``distance``."""
    pairs_df = _candidates(earlier_df, later_df, max_edits)
    for side in ("left", "right"):
        side_df = values_df.select("id", "value").toDF(f"{side}_id", f"{side}_value")
        pairs_df = pairs_df.join(side_df, f"{side}_id")
    distance = banded_distance("left_value", "right_value", max_edits)
    # Wrap the distance in a generator so that Spark does not recompute it for the filter.
    distance_col = explode_outer(array(distance)).alias("distance")
    return pairs_df.select("left_id", "right_id", distance_col).where(
        col("distance") <= max_edits
    )


def _common_affix_length_sql(side: str, left: str, right: str, limit: str) -> str:
    """Build SQL that binary-searches for the common prefix or suffix length, up to ``limit``."""
    next_length = "found + shiftleft(1, bit)"
    return f"""aggregate(
        sequence(int(log2({limit} + 1)), 0, -1), 0,
        (found, bit) -> if(
            {next_length} <= {limit} AND {side}({left}, {next_length}) = {side}({right}, {next_length}),
            {next_length}, found))"""


def _with_common_affixes(left: str, right: str, body: str) -> str:
    """Bind ``head`` and ``tail`` in the SQL ``body`` to the common prefix and suffix lengths."""
    body = let(
        "tail", _common_affix_length_sql("right", left, right, "shorter - head"), body
    )
    body = let("head", _common_affix_length_sql("left", left, right, "shorter"), body)
    return let("shorter", f"least(length({left}), length({right}))", body)


def _strip_affixes_sql(value: str) -> str:
    return f"substr({value}, head + 1, length({value}) - head - tail)"


def _middle_characters_sql(value: str) -> str:
    return f"if(length({value}) = head + tail, array(), split({_strip_affixes_sql(value)}, ''))"


def _banded_myers_sql(max_edits: int) -> str:
    """Build SQL for Myers's bit-vector edit distance in a diagonal band (Hyyrö, 2003).

    At column ``j``, bit ``b`` represents row ``j - max_edits + b``. ``rises`` and ``falls`` mark
    cells with a vertical delta of +1 and -1, and ``level`` marks those with a diagonal delta of 0.
    ``edits`` tracks the diagonal that ends in the last cell. It never decreases, so the scan
    short-circuits once it exceeds the limit.
    """
    band_width = 2 * max_edits + 1
    band_mask = 2**band_width - 1
    above_first_row_mask = 2**max_edits - 1
    match_mask = " | ".join(
        f"if(get(pattern, state.j + {bit - max_edits}) = letter, {2**bit}L, 0L)"
        for bit in range(band_width)
    )
    diagonal_zero = "(((matches & state.rises) + state.rises) ^ state.rises) | matches | state.falls"
    horizontal_positive = "(state.falls | ~(level | state.rises))"
    last_diagonal = f"{max_edits} + size(pattern) - size(scanned)"
    next_state = f"""named_struct(
        'j', state.j + 1,
        'rises', ((level & state.rises) | ~(shiftright(level, 1) | {horizontal_positive})) & {band_mask}L,
        'falls', shiftright(level, 1) & {horizontal_positive},
        'edits', state.edits + 1 - getbit(level, {last_diagonal}))"""
    step = let(
        "matches",
        match_mask,
        let("level", f"({diagonal_zero}) & {band_mask}L", next_state),
    )
    return f"""aggregate(
        scanned,
        named_struct('j', 0, 'rises', {band_mask - above_first_row_mask}L, 'falls', {above_first_row_mask}L,
                     'edits', abs(size(pattern) - size(scanned))),
        (state, letter) -> if(state.edits > {max_edits}, state, {step}),
        state -> state.edits)"""
