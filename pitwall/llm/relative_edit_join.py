"""Edit-distance self-join with a threshold proportional to the later string's length.

A string with an edit budget of ``k`` is split into more than ``k`` segments, and any match contains
all but ``k`` of them unchanged. Probing every shift and length of a segment, as ``edit_join`` does,
takes about ``k ** 3`` keys. Instead, each string indexes q-grams at a fixed stride and probes with
every gram inside its segments. An unchanged segment covers an indexed gram, so no match is missed,
the key count is linear in text length, and pairs with too few hits are pruned without their texts.

Strings that share a passage create hot buckets for its grams. They are first compared with a few
pivots, which resolves near-duplicate clusters. The rest are split into shorter segments and probe
with only the ``k + 1`` rarest. A string that merely contains a common phrase needs neither step and
is joined with that phrase's entire bucket.

Among variants of one text, even the rarest segments are frequent. Postings are therefore stored as
bitmaps over tiles of similar strings, and a string scans a tile until its first match, without
materializing candidate pairs. A variant with no match is still compared with all earlier ones.

Grams are many times larger than their source text, so they are joined in sequential waves, and each
wave's shuffle files are freed before the next one starts.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    encode,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from pitwall.llm.edit_join import is_within_distance, is_within_distance_sql
from pitwall.operators.joins import filter_by_keys, join_group_summary
from pitwall.operators.small_tables import union_all
from pitwall.operators.timeline import Timeline
from pitwall.session import shuffle_partitions
from pitwall.sources.scratch import stage, stage_result

# Gram frequencies are estimated from a 1-in-N sample. This affects performance, not the result.
_COUNTED_ONE_IN = 16
# A string tries one pivot from each of this many hash groups, limiting the impact of an outlier.
_LOTS = 4
# Maximum segment length as a fraction of chars_per_edit, so long strings have surplus segments.
_SEGMENT_SHARE = 0.85
# A string's budget of hot-bucket postings is one sparse bucket's worth per this many characters.
_CHARS_PER_BUCKET = 16
# Strings are joined only within length classes, whose bounds grow geometrically by this ratio.
_CLASS_RATIO = 1.4
# Each wave processes this fraction of all characters, or _MIN_WAVE_CHARS if that is larger.
_WAVE_SHARE = 0.125
_MIN_WAVE_CHARS = 16_000_000
# Texts are much smaller than their grams, so verification waves are larger by this factor.
_TEXT_WAVE_FACTOR = 5
_FILTER_WORDS = 2**17
_PAIR = ("left_id", "id", "n")
# These columns form a tile's bitmap, with one bit per slot.
_TILE_BITS = tuple(f"bits_{word}" for word in range(8))
_TILE_SLOTS = 64 * len(_TILE_BITS)
# Texts are divided into this many stripes. Postings are grouped by the stripe of first occurrence.
_STRIPES = 8
# A tile's texts are shuffled once per this many probe strings, bounding comparisons per join key.
_SEEKERS_PER_BLOCK = 16


@dataclass(frozen=True)
class _Wave:
    """A range of length classes, or one hash partition of an oversized class."""

    first_class: int
    last_class: int
    share: int = 0
    n_shares: int = 1

    def overlaps(self, min_length: str, max_length: str) -> str:
        return (
            f"{_length_class_sql(max_length)} >= {self.first_class} AND "
            f"{_length_class_sql(min_length)} <= {self.last_class}"
        )

    def near(self, chars_per_edit: int) -> Column:
        """Return a range filter on the lengths ``n`` that could match, for predicate pushdown."""
        min_length = (
            _CLASS_RATIO**self.first_class * chars_per_edit / (chars_per_edit + 1)
        )
        max_length = (
            _CLASS_RATIO ** (self.last_class + 1)
            * chars_per_edit
            / (chars_per_edit - 1)
        )
        return col("n").between(int(min_length) - 1, int(max_length) + 1)

    def takes(self, name: str) -> Column:
        if self.n_shares == 1:
            return lit(True)
        return pmod(xxhash64(name), lit(self.n_shares)) == self.share

    @property
    def whole(self) -> "_Wave":
        return replace(self, share=0, n_shares=1)


@stage_result
def later_relative_copies(
    strings: DataFrame, chars_per_edit: int, fewest_edits: int, crowded_above: int = 64
) -> DataFrame:
    """Return the ``rank`` of each ``value`` that is a near-duplicate of a lower-ranked value.

    The maximum edit distance is ``length DIV chars_per_edit``. Ranks must be unique. Values too
    short to allow ``fewest_edits`` are considered only as the earlier string of a pair. The
    hot-bucket threshold ``crowded_above`` affects performance, not the result.
    """
    min_length = chars_per_edit * fewest_edits
    values = _assign_ids(
        strings.where(F.length("value") >= min_length - fewest_edits), chars_per_edit
    )
    wave_chars = max(
        (values.agg(F.sum("n")).first()[0] or 0) * _WAVE_SHARE, _MIN_WAVE_CHARS
    )
    probe_strings = values.where(f"n >= {min_length}")
    width = min_length // (fewest_edits + 1)

    def segment_length_sql(edits: str) -> str:
        max_length = max(width, int(_SEGMENT_SHARE * chars_per_edit))
        return f"least({chars_per_edit} * {edits} DIV ({edits} + 1), {max_length})"

    # Use the smallest edit budget, and so the shortest segments, of any probe that could match.
    stride = f"{segment_length_sql(f'greatest(n DIV {chars_per_edit + 1}, {fewest_edits})')} - {width - 1}"
    segment_length = segment_length_sql(f"(n DIV {chars_per_edit})")
    waves = _plan_waves(values, wave_chars)
    index_grams = [
        _listed(values.where(wave.near(chars_per_edit)), width, stride, wave)
        for wave in waves
    ]
    probe_grams = [
        _build_probe_grams(
            probe_strings.where(w.near(chars_per_edit)), width, segment_length, w
        )
        for w in waves
    ]
    probe_results = union_all(
        _meetings(*grams, crowded_above) for grams in zip(index_grams, probe_grams)
    )

    def apply_count_filter(hits: DataFrame) -> DataFrame:
        return _candidates(hits).where(
            f"hits >= n DIV {segment_length} - n DIV {chars_per_edit}"
        )

    sparse_hits = probe_results.where("size IS NULL").select(*_PAIR)
    hot_probes = probe_results.where("size IS NOT NULL")
    matched_ids = _verify_pairs(
        apply_count_filter(sparse_hits).union(_with_pivots(hot_probes)),
        values,
        wave_chars,
    )
    pending_probes = _flag_heavy_strings(
        hot_probes.drop("left_id").join(matched_ids, "id", "left_anti"), crowded_above
    )
    if not pending_probes.isEmpty():
        hot_postings = _filter_reachable_grams(index_grams, pending_probes)
        light_probes = pending_probes.where("NOT is_heavy")
        pairs = apply_count_filter(
            _find_gram_hits(hot_postings, light_probes).unionByName(
                filter_by_keys(sparse_hits, light_probes, "id")
            )
        )
        matched_ids = matched_ids.union(_verify_pairs(pairs, values, wave_chars))
        heavy_strings = stage(
            filter_by_keys(probe_strings, pending_probes.where("is_heavy"), "id")
        )
        if not heavy_strings.isEmpty():
            earlier = _assign_tiles(values, hot_postings.where("is_heavy"))
            tile_candidates = _by_rarest_pieces(
                earlier, heavy_strings, max(width // 2, 1), wave_chars
            )
            matched_ids = matched_ids.union(
                _verify_tile_candidates(tile_candidates, earlier, heavy_strings)
            )
    return values.join(matched_ids, "id", "left_semi").select("rank")


@stage_result
def _assign_ids(strings: DataFrame, chars_per_edit: int) -> DataFrame:
    """Add an ``id`` in rank order. Bigint ranks are used directly to avoid sorting the texts."""
    id_sql = "rank"
    if dict(strings.dtypes)["rank"] != "bigint":
        strings = stage(strings).orderBy("rank")
        id_sql = "monotonically_increasing_id()"
    return strings.selectExpr(
        f"{id_sql} AS id",
        "rank",
        "value",
        "length(value) AS n",
        f"int(length(value) DIV {chars_per_edit}) AS edits",
    ).sortWithinPartitions("n")


def _plan_waves(lengths: DataFrame, wave_chars: float) -> list[_Wave]:
    """Pack the length classes of ``n`` (about 60 at most) into one or more waves."""
    class_sizes = (
        lengths.groupBy(expr(_length_class_sql("n"))).agg(F.sum("n")).collect()
    )
    waves, remaining_chars = [], 0
    for length_class, chars in sorted(class_sizes):
        if chars <= remaining_chars:
            waves[-1] = replace(waves[-1], last_class=length_class)
            remaining_chars -= chars
        else:
            n_splits, remaining_chars = (
                math.ceil(chars / wave_chars),
                wave_chars - chars,
            )
            waves += [
                _Wave(length_class, length_class, i, n_splits) for i in range(n_splits)
            ]
    return waves or [_Wave(0, 0)]


@stage_result
def _meetings(listed: DataFrame, sought: DataFrame, crowded_above: int) -> DataFrame:
    """Return the hits in sparse buckets, plus one row per probe gram that falls in a hot bucket.

    Only hot-bucket rows have ``key`` and ``size``. Their ``left_id`` is set if the pivot is a hit.
    """
    pivot = F.min(struct("left_id", "left_n", "lowest")).alias("pivot")
    hot_buckets = stage(
        listed.where(_is_sampled_sql())
        .groupBy("key")
        .agg(pivot, (count("*") * _COUNTED_ONE_IN).alias("size"))
        .where(col("size") > crowded_above)
        .select("key", "pivot.*", "size")
    )
    postings = (
        listed.join(hot_buckets.select("key"), "key", "left_anti")
        .drop("highest")
        .unionByName(hot_buckets, allowMissingColumns=True)
    )
    is_hit = _is_hit_sql("lowest")
    return (
        sought.join(postings.hint("merge"), "key")
        .where(f"size IS NOT NULL OR {is_hit}")
        .selectExpr(
            f"if({is_hit}, left_id, NULL) AS left_id",
            "if(size IS NULL, NULL, key) AS key",
            *("id", "n", "edits", "place", "size"),
        )
    )


def _with_pivots(in_crowds: DataFrame) -> DataFrame:
    """Pair each string with the earliest pivot it hit in each hash group."""
    pivot_groups = in_crowds.dropna().groupBy(
        "id", "n", pmod(xxhash64("left_id"), lit(_LOTS))
    )
    return _candidates(pivot_groups.agg(F.min("left_id").alias("left_id")))


@stage_result
def _flag_heavy_strings(in_crowds: DataFrame, crowded_above: int) -> DataFrame:
    """Add ``is_heavy``, which flags strings whose hot buckets are too large to join in full."""
    in_crowds = stage(in_crowds)
    is_heavy = f"sum(size) > max(n) / {_CHARS_PER_BUCKET} * {crowded_above} AS is_heavy"
    return join_group_summary(
        in_crowds, in_crowds.groupBy("id").agg(expr(is_heavy)), ["id"]
    )


def _filter_reachable_grams(
    listed: list[DataFrame], pending_probes: DataFrame
) -> DataFrame:
    """Keep the index grams probed by a later string of similar length, with its ``is_heavy``."""
    probe_bounds = stage(
        pending_probes.groupBy("key", "is_heavy").agg(
            F.max("id").alias("last_id"),
            expr("min(n - edits) AS shortest"),
            expr("max(n + edits) AS longest"),
        )
    )
    # A fixed-size, single-hash Bloom filter drops nearly all other grams before the shuffle.
    word_index = expr(f"pmod(shiftright(key, 6), {_FILTER_WORDS}) AS word")
    bloom_filter = stage(
        probe_bounds.groupBy(word_index).agg(
            expr("bit_or(shiftleft(1L, int(key & 63))) AS bits")
        )
    )
    return union_all(
        stage(
            grams.select("*", word_index)
            .join(broadcast(bloom_filter), "word")
            .where("getbit(bits, int(key & 63)) = 1")
            .join(probe_bounds.hint("merge"), "key")
            .where("left_id < last_id AND left_n BETWEEN shortest AND longest")
            .select(*grams.columns, "is_heavy")
        )
        for grams in listed
    )


def _listed(
    values: DataFrame, width: int, stride: str, wave: _Wave, *extra_cols: str
) -> DataFrame:
    """Index a gram every ``stride`` characters, with its position as ``lowest`` and ``highest``."""
    positions = (
        f"explode(sequence(0, int(length(wide) DIV 4) - {width}, int({stride})))"
    )
    return (
        _encode_fixed_width(values.where(wave.overlaps("n", "n")))
        .withColumn(
            "class", expr(f"explode(array({_length_class_sql('length(wide) DIV 4')}))")
        )
        .withColumn("place", expr(positions))
        .selectExpr(
            _gram_key_sql(width),
            *(
                "id AS left_id",
                "n AS left_n",
                "place AS lowest",
                "place AS highest",
                *extra_cols,
            ),
        )
        .where(wave.takes("key"))
    )


def _build_probe_grams(
    values: DataFrame, width: int, segment_length: str, wave: _Wave
) -> DataFrame:
    """Emit every gram inside a segment, once per length class that could contain a match."""
    class_bounds = (
        _length_class_sql(f"length(wide) DIV 4 {sign} edits") for sign in "-+"
    )
    segment_starts = "explode(sequence(0, n - chars, chars))"
    return (
        _encode_fixed_width(values.where(wave.overlaps("n - edits", "n + edits")))
        .withColumn("chars", expr(f"int({segment_length})"))
        .withColumn("class", expr(f"explode(sequence({', '.join(class_bounds)}))"))
        .where(col("class").between(wave.first_class, wave.last_class))
        .withColumn("start", expr(segment_starts))
        .withColumn("place", expr(f"explode(sequence(start, start + chars - {width}))"))
        .selectExpr(_gram_key_sql(width), "id", "n", "edits", "place", "class")
        .where(wave.takes("key"))
    )


@stage_result
def _assign_tiles(values: DataFrame, crowds: DataFrame) -> DataFrame:
    """Assign each hot-bucket string a ``tile`` and ``slot``, clustering the strings by bucket."""
    members = crowds.groupBy("left_id", "left_n").agg(F.min("key").alias("crowd"))
    assignments = Timeline.number_rows(
        members, ["crowd", "left_n", "left_id"], "number"
    ).selectExpr(
        "left_id AS id",
        f"number DIV {_TILE_SLOTS} AS tile",
        f"int(number % {_TILE_SLOTS}) AS slot",
    )
    return values.join(stage(assignments), "id")


@stage_result
def _by_rarest_pieces(
    earlier: DataFrame, later: DataFrame, width: int, wave_chars: float
) -> DataFrame:
    """Build a bitmap of candidate slots for each later string and tile.

    A candidate contains at least one of the later string's ``edits + 1`` rarest segments.
    """
    rarest_first = Window.partitionBy("id", "class").orderBy(
        asc_nulls_first("count"), "place"
    )

    def select_rarest_segments(wave: _Wave) -> DataFrame:
        strings = later.where(wave.takes("id"))
        segments = _build_probe_grams(strings, width, str(width), wave.whole)
        sampled_grams = _listed(earlier, width, "1", wave.whole).where(
            _is_sampled_sql()
        )
        return stage(
            join_group_summary(
                segments, sampled_grams.groupBy("key").count().hint("merge"), ["key"]
            )
            .withColumn("choice", row_number().over(rarest_first))
            .where("choice <= edits + 1")
            .groupBy("id", "class", "n", "edits", "key")
            .agg(
                F.min("place").alias("first_place"), F.max("place").alias("last_place")
            )
        )

    def find_tile_candidates(wave: _Wave) -> DataFrame:
        in_range = col("class").between(wave.first_class, wave.last_class)
        return stage(
            rarest_segments.where(in_range & wave.takes("key"))
            .join(_build_tile_postings(earlier, width, wave).hint("merge"), "key")
            .where("first_id < id AND shortest <= n + edits AND longest >= n - edits")
            .where("2 * last_place - n + edits >= lowest_offset")
            .where("2 * first_place - n - edits <= highest_offset")
            .groupBy("id", "tile")
            .agg(count("*").alias("hits"), *_merge_bitmaps())
        )

    lengths = earlier.select("n").union(later.select("n"))
    rarest_segments = union_all(
        map(select_rarest_segments, _plan_waves(lengths, 2 * wave_chars))
    )
    candidates = union_all(map(find_tile_candidates, _plan_waves(earlier, wave_chars)))
    return candidates.groupBy("id", "tile").agg(
        F.sum("hits").alias("hits"), *_merge_bitmaps()
    )


def _build_tile_postings(
    tiled_strings: DataFrame, width: int, wave: _Wave
) -> DataFrame:
    """Build a slot bitmap per gram, tile and stripe, with the bounds for the ``_is_hit_sql`` test.

    An offset is twice the gram's signed distance from the middle of its string.
    """
    bitmap_aggs = (
        expr(
            f"bit_or(if(slot DIV 64 = {word}, shiftleft(1L, slot % 64), 0L)) AS {name}"
        )
        for word, name in enumerate(_TILE_BITS)
    )
    # Partition by tile so that a tile's repeated grams are aggregated before any gram is shuffled.
    partitioned = tiled_strings.repartition(shuffle_partitions(tiled_strings), "tile")
    return (
        _listed(partitioned, width, "1", wave, "tile", "slot")
        .groupBy("key", "tile", "slot", "left_id", "left_n")
        .agg(F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
        .groupBy("key", "tile", expr(f"{_STRIPES}L * lowest DIV left_n AS stripe"))
        .agg(
            F.min("left_id").alias("first_id"),
            F.min("left_n").alias("shortest"),
            F.max("left_n").alias("longest"),
            expr("min(2 * lowest - left_n) AS lowest_offset"),
            expr("max(2 * highest - left_n) AS highest_offset"),
            *bitmap_aggs,
        )
    )


@stage_result
def _verify_tile_candidates(
    marked: DataFrame, earlier: DataFrame, later: DataFrame
) -> DataFrame:
    """Return each ``id`` that matches a candidate, trying the tile with the most hits first."""
    best_tiles = stage(
        marked.groupBy("id").agg(expr("max(struct(hits, tile)).tile AS tile"))
    )
    matched_ids = _matched_in_tiles(
        marked.join(best_tiles, ["id", "tile"], "left_semi"), earlier, later
    )
    remaining = marked.join(matched_ids, "id", "left_anti").join(
        best_tiles, ["id", "tile"], "left_anti"
    )
    return matched_ids.union(_matched_in_tiles(remaining, earlier, later))


@stage_result
def _matched_in_tiles(
    marked: DataFrame, earlier: DataFrame, later: DataFrame
) -> DataFrame:
    """Compare small blocks of probe strings with their combined candidates from one tile."""
    row_index = row_number().over(Window.partitionBy("tile").orderBy("id")) - 1
    marked = stage(marked.withColumn("block", floor(row_index / _SEEKERS_PER_BLOCK)))
    if marked.isEmpty():
        return marked.select("id")
    # Pin the partition count: comparisons are CPU-bound, but Spark would coalesce by data size.
    block_keys = ["tile", "block"]
    n_partitions = shuffle_partitions(marked)
    members = (
        marked.groupBy(*block_keys)
        .agg(*_merge_bitmaps())
        .join(earlier, "tile")
        .where(_is_bit_set_sql("slot"))
        .repartition(n_partitions, *block_keys)
        .groupBy(*block_keys)
        .agg(collect_list(struct("slot", "id", "n", "value")).alias("members"))
    )
    is_match = f"""member.id < id AND abs(member.n - n) <= edits AND {_is_bit_set_sql("member.slot")}
                   AND {is_within_distance_sql("member.value", "value", "edits")}"""
    return (
        marked.join(later, "id")
        .repartition(n_partitions, *block_keys)
        .join(members.hint("merge"), block_keys)
        .where(f"exists(members, member -> {is_match})")
        .select("id")
        .distinct()
    )


def _merge_bitmaps() -> list[Column]:
    return [bit_or(name).alias(name) for name in _TILE_BITS]


def _is_bit_set_sql(slot: str) -> str:
    return (
        f"getbit(array({', '.join(_TILE_BITS)})[int({slot} DIV 64)], {slot} % 64) = 1"
    )


def _find_gram_hits(listed: DataFrame, sought: DataFrame) -> DataFrame:
    # Spark estimates the grams' size from their source strings and would otherwise broadcast them.
    return sought.join(listed.hint("merge"), "key").where(_is_hit_sql()).select(*_PAIR)


def _is_hit_sql(max_position_col: str = "highest") -> str:
    """Build the length and position filter for a gram shared with an earlier string.

    The edit budget must cover the length differences before and after the gram.
    """
    return f"""(left_id < id AND abs(left_n - n) <= edits
                AND 2 * (lowest - place) <= left_n - n + edits
                AND 2 * ({max_position_col} - place) >= left_n - n - edits)"""


def _candidates(hits: DataFrame) -> DataFrame:
    """Count the ``hits`` for each candidate pair."""
    return hits.groupBy(*_PAIR).agg(count("*").alias("hits"))


@stage_result
def _verify_pairs(pairs: DataFrame, values: DataFrame, wave_chars: float) -> DataFrame:
    """Return the later ``id`` of the pairs that are within the edit budget.

    One match is enough, so each string tries its candidate with the most hits first.
    """
    pairs = stage(pairs)
    if pairs.isEmpty():
        return pairs.select("id")
    values = stage(
        filter_by_keys(
            values, pairs.selectExpr("explode(array(left_id, id)) AS id"), "id"
        )
    )
    best_pairs = stage(
        pairs.groupBy("id", "n").agg(
            expr("max(struct(hits, left_id)).left_id AS left_id")
        )
    )
    matched_ids = _compared(best_pairs, values, wave_chars)
    remaining = pairs.join(matched_ids, "id", "left_anti").join(
        best_pairs, ["left_id", "id"], "left_anti"
    )
    return matched_ids.union(_compared(stage(remaining), values, wave_chars))


def _compared(pairs: DataFrame, values: DataFrame, wave_chars: float) -> DataFrame:
    """Return the later ``id`` of matching pairs. The edit band may exceed a 64-bit word."""

    def verify_wave(wave: _Wave) -> DataFrame:
        in_wave = expr(wave.overlaps("n", "n")) & wave.takes("id")
        later = values.where(in_wave)
        length_bounds = later.selectExpr("min(n - edits)", "max(n + edits)").first()
        earlier = values.where(col("n").between(*length_bounds))
        return stage(
            pairs.where(in_wave)
            .select("left_id", "id")
            .distinct()
            .join(earlier.selectExpr("id AS left_id", "value AS left_value"), "left_id")
            # Pin the partition count: comparisons are CPU-bound, but Spark would coalesce by size.
            .repartition(shuffle_partitions(pairs), "id")
            .join(later, "id")
            .where(is_within_distance("left_value", "value", "edits"))
            .select("id")
            .distinct()
        )

    lengths = pairs.select("n").union(values.select("n"))
    return union_all(
        map(verify_wave, _plan_waves(lengths, _TEXT_WAVE_FACTOR * wave_chars))
    )


def _is_sampled_sql() -> str:
    return f"pmod(xxhash64(left_id, lowest), {_COUNTED_ONE_IN}) = 0"


def _encode_fixed_width(values: DataFrame) -> DataFrame:
    """Encode the text as UTF-32 so that substrings can be located in constant time."""
    return values.withColumn("wide", encode("value", "UTF-32"))


def _length_class_sql(length: str) -> str:
    return f"int(log({_CLASS_RATIO}D, {length}))"


def _gram_key_sql(width: int) -> str:
    return f"xxhash64(class, substr(wide, 4 * place + 1, {4 * width})) AS key"
