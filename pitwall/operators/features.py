"""The podium label and the standard model features.

Two of these features leak the outcome of the race being predicted, so a model trained on them
overstates pre-race performance. Team form uses a row-based window, so a team's second car includes
the current race; and the leader gap uses standings published after the race. ``pre_race`` has
leakage-free versions, and ``audits`` measures both leaks.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    try_divide,
)

from pitwall.conventions import (
    BACK_OF_GRID,
    FEATURES,
    FORM_WINDOW,
    LABEL,
    PODIUM_PLACES,
    RESULT_ORDER,
)
from pitwall.functions.missing import all_not_null, finite_or_null, quoted
from pitwall.functions.parsing import ANY_SPACE, parse_decimal
from pitwall.functions.racing import podium_flag, starting_position
from pitwall.operators.joins import join_group_summary, join_lookup
from pitwall.operators.master import build_entries
from pitwall.operators.parts import (
    PARTITION_COLUMN,
    choose_partition_count,
    partition_by_keys,
    partition_columns,
)
from pitwall.operators.small_tables import union_all, global_window
from pitwall.operators.timeline import TrailingAggregate, Timeline
from pitwall.session import run_concurrently
from pitwall.sources.archive import Tables
from pitwall.sources.schemas import FEATURE_ADDED_COLUMNS
from pitwall.sources.scratch import stage

DRIVER_FORM = "driver_avg_finish_last5"
TEAM_FORM = "constructor_avg_finish_last5"
CAREER_RATE = "driver_career_podium_rate"
# Intermediate values needed to compute a later season's features incrementally.
HISTORY_COLUMNS = ("best_finish", "prior_starts", "prior_podiums")

_TEAM_ENTRY_KEY = ("race_id", "constructor_id")
_ROUND_KEY = ("season", "round_no")
# Approximate memory use of a feature table row relative to a typical row.
_WIDE_ROW_FACTOR = 3
# A round that would fill more partitions than this is too large for one task.
_MAX_PARTITIONS_PER_ROUND = 2
# Fact table rows for the same result differ only in these columns, so they act as tie-breakers.
_LOOKUP_VALUES = (
    "points_driver_standing",
    "position_driver_standing",
    "wins",
    "points_constructor_standing",
    "position_constructor_standing",
    "q1_seconds",
    "q2_seconds",
    "q3_seconds",
)
_INPUTS = (
    *RESULT_ORDER,
    *_TEAM_ENTRY_KEY,
    "driver_id",
    "grid",
    "position_order",
    *_LOOKUP_VALUES,
)


def coerce_positions(rows: DataFrame) -> DataFrame:
    """Coerce ``grid`` and ``position_order`` to numbers, with null for unparseable strings.

    Numeric columns keep their type; only their non-finite values become null.
    """
    return rows.withColumns(
        {
            name: (
                parse_decimal(name, ANY_SPACE)
                if dtype == "string"
                else finite_or_null(col(name))
            )
            for name, dtype in rows.dtypes
            if name in ("grid", "position_order")
            and dtype in ("string", "float", "double")
        }
    )


def add_podium_label(rows: DataFrame, places: int = PODIUM_PLACES) -> DataFrame:
    """Add ``is_podium``, the label that the models predict."""
    return coerce_positions(rows).withColumn(LABEL, podium_flag(places=places))


def add_grid_position(rows: DataFrame, back_of_grid: int = BACK_OF_GRID) -> DataFrame:
    """Add ``grid_position``, adjusted so that a pit-lane start does not rank ahead of pole."""
    return coerce_positions(rows).withColumn(
        "grid_position", starting_position(back_of_grid)
    )


def team_best_finishes(rows: DataFrame) -> DataFrame:
    """Return the ``best_finish`` of each team in each race."""
    return (
        rows.where(all_not_null(_TEAM_ENTRY_KEY))
        .groupBy(*_TEAM_ENTRY_KEY)
        .agg(F.min("position_order").alias("best_finish"))
    )


def add_team_best_finish(rows: DataFrame) -> DataFrame:
    """Add the ``best_finish`` of each row's team in its race."""
    return join_group_summary(rows, team_best_finishes(rows), _TEAM_ENTRY_KEY)


def add_gap_to_pole(rows: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Add the gap to the best Q3 time among the race's rows, which is comparable across circuits.

    ``among`` is an optional, cheaper source of pole times with the same races and lap times.
    """
    pole_times = _aggregate_by_race(
        rows if among is None else among, F.min("q3_seconds").alias("_pole")
    )
    return _with_gap_to_pole(join_group_summary(rows, pole_times, ["race_id"]))


def add_gap_to_leader(rows: DataFrame) -> DataFrame:
    """Add the points gap to the best-placed starter in the same race's standings."""
    leader_points = _aggregate_by_race(
        rows, F.max("points_driver_standing").alias("_leader")
    )
    return _with_gap_to_leader(join_group_summary(rows, leader_points, ["race_id"]))


def add_driver_form(
    rows: DataFrame, windows: Mapping[str, int] | None = None
) -> DataFrame:
    """Add each driver's mean finish over their previous results, one column per named window.

    A null finish counts toward the window size but is excluded from the mean.
    """
    windows = windows or {DRIVER_FORM: FORM_WINDOW}
    form_aggregates = {
        name: TrailingAggregate("position_order", size)
        for name, size in windows.items()
    }
    rows = Timeline.measure(rows, "driver_id", _time_order(rows)).add_history(
        rows, form_aggregates
    )
    return _nullify_if_key_missing(rows, "driver_id", list(windows))


def add_career_podium_rate(rows: DataFrame) -> DataFrame:
    """Add each driver's prior starts, prior podiums and the resulting podium rate."""
    timeline = Timeline.measure(rows, "driver_id", _time_order(rows))
    return _with_career_rate(timeline.add_history(rows, sums=_career_increments()))


def add_constructor_form(rows: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Add ``best_finish`` and its mean over the team's previous result rows (not races)."""
    timeline = Timeline.measure(rows, "constructor_id", _time_order(rows))
    rows = join_group_summary(
        timeline.cut(rows), team_best_finishes(rows), _TEAM_ENTRY_KEY
    )
    return _with_team_form(rows, timeline, window)


def add_features(
    cleaned_df: DataFrame, window: int = FORM_WINDOW, keep_history: bool = False
) -> DataFrame:
    """Add the label and all six derived features to the cleaned fact table, keeping every row.

    The values match those of the individual ``add_`` functions. ``keep_history`` adds
    ``HISTORY_COLUMNS``.
    """
    numbered_df = number_rows(cleaned_df)
    added_columns = (*FEATURE_ADDED_COLUMNS, *(HISTORY_COLUMNS if keep_history else ()))
    return join_derived_features(
        derive_features(numbered_df, window), numbered_df, added_columns
    )


def number_rows(cleaned_df: DataFrame) -> DataFrame:
    """Add a unique row ID to the cleaned table and stage it.

    The IDs order exact duplicates consistently for drivers and teams, allow even a very large group
    of duplicates to be split into blocks, and provide a skew-free key for joining features back.
    """
    return stage(
        coerce_positions(cleaned_df).withColumn("_row", monotonically_increasing_id())
    )


def derive_features(numbered_df: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Compute the label and features from the output of ``number_rows``.

    Only the required input columns are kept. These narrow rows are shuffled twice: by team, which
    is also where the race aggregates are joined, and by driver.
    """
    inputs_df = numbered_df.select(
        "_row", *(name for name in _INPUTS if name in numbered_df.columns)
    )
    sort_columns = (*_time_order(inputs_df), "_row")
    driver_timeline, team_timeline = run_concurrently(
        inputs_df.sparkSession,
        [
            partial(Timeline.measure, inputs_df, key, sort_columns)
            for key in ("driver_id", "constructor_id")
        ],
    )

    driver_blocks = driver_timeline.cut(inputs_df)
    race_aggregates = _compute_race_aggregates(inputs_df)
    n_partitions = choose_partition_count(inputs_df, inputs_df.count())

    def with_team_history(timeline: Timeline, team_filter: Column) -> DataFrame:
        tables = [driver_blocks.where(team_filter), race_aggregates.where(team_filter)]
        if not timeline.hot_keys:
            tables = [
                partition_by_keys(table, n_partitions, "constructor_id")
                for table in tables
            ]
        return _with_team_form(
            join_group_summary(*tables, _TEAM_ENTRY_KEY), timeline, window
        ).drop(PARTITION_COLUMN)

    rows = union_all(
        with_team_history(*team_subset) for team_subset in team_timeline.apart()
    )
    form_aggregates = {DRIVER_FORM: TrailingAggregate("position_order", window)}
    rows = driver_timeline.add_history(
        rows, form_aggregates, _career_increments(), source=driver_blocks
    )
    rows = _nullify_if_key_missing(_with_career_rate(rows), "driver_id", [DRIVER_FORM])
    rows = _with_gap_to_leader(_with_gap_to_pole(rows))
    return rows.withColumns(
        {LABEL: podium_flag(), "grid_position": starting_position()}
    )


def stage_features(features_df: DataFrame) -> DataFrame:
    """Stage the columns read by diagnostics and by a time-ordered ``join_derived_features``.

    Staging allows the upstream shuffle data to be released.
    """
    required_columns = {
        "_row",
        *_ROUND_KEY,
        "grid",
        "position_order",
        *FEATURE_ADDED_COLUMNS,
        *FEATURES,
    }
    return stage(
        features_df.select(
            *(name for name in features_df.columns if name in required_columns)
        )
    )


def join_derived_features(
    features_df: DataFrame,
    numbered_df: DataFrame,
    added_columns: Collection[str] = FEATURE_ADDED_COLUMNS,
    in_time_order: bool = False,
) -> DataFrame:
    """Append ``added_columns`` from ``derive_features`` to the output of ``number_rows``.

    Names and other string columns are joined back only once, here. ``in_time_order`` sorts the
    output so that every row follows the rows included in its history.
    """
    base_columns = [
        name
        for name in numbered_df.columns
        if name != "_row" and name not in added_columns
    ]
    if in_time_order:
        narrow_df = features_df.select("_row", *_ROUND_KEY, *added_columns)
        features_df = _join_in_time_order(
            numbered_df.select("_row", *map(quoted, base_columns)), narrow_df
        )
    elif passthrough_columns := [
        quoted(name) for name in base_columns if name not in _INPUTS
    ]:
        narrow_df = features_df.select(
            "_row", *(name for name in base_columns if name in _INPUTS), *added_columns
        )
        features_df = narrow_df.join(
            numbered_df.select("_row", *passthrough_columns), "_row"
        )
    return features_df.select(*map(quoted, base_columns), *added_columns)


def feature_inputs(tables: Tables) -> DataFrame:
    """Return the fact table's rows with only the columns that features depend on."""
    return build_entries(tables).select(*_INPUTS)


def _time_order(rows: DataFrame) -> tuple[str, ...]:
    return (*RESULT_ORDER, *(name for name in _LOOKUP_VALUES if name in rows.columns))


def _join_in_time_order(numbered_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Join on ``_row`` and sort in one shuffle by range-partitioning both sides by round."""
    sort_columns = [
        asc_nulls_last(name) for name in (*_time_order(numbered_df), "_row")
    ]
    round_counts = stage(numbered_df.groupBy(*_ROUND_KEY).count())
    n_rows, max_round_size = (
        size or 1 for size in round_counts.agg(F.sum("count"), F.max("count")).first()
    )
    n_partitions = choose_partition_count(numbered_df, _WIDE_ROW_FACTOR * n_rows)
    if max_round_size > _MAX_PARTITIONS_PER_ROUND * n_rows / n_partitions:
        return stage(
            join_lookup(numbered_df, features_df.drop(*_ROUND_KEY), ["_row"])
        ).orderBy(*sort_columns)
    # The global window and the broadcast are safe because there is only one row per round.
    running_count = F.sum("count").over(
        global_window().orderBy(*map(asc_nulls_last, _ROUND_KEY))
    )
    partition_expr = ((running_count - col("count")) * n_partitions / n_rows).cast(
        "int"
    )
    round_partitions = broadcast(
        round_counts.select(*_ROUND_KEY, partition_expr.alias(PARTITION_COLUMN))
    )
    numbered_df, features_df = (
        join_group_summary(table, round_partitions, _ROUND_KEY).repartitionById(
            n_partitions, PARTITION_COLUMN
        )
        for table in (numbered_df, features_df)
    )
    return join_lookup(
        numbered_df, features_df.drop(*_ROUND_KEY), ["_row"]
    ).sortWithinPartitions(*sort_columns)


def _nullify_if_key_missing(
    rows: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Set ``columns`` to null where ``key`` is null, since those rows have no history."""
    return rows.withColumns(
        {name: expr(f"if({key} IS NULL, NULL, {name})") for name in columns}
    )


def _aggregate_by_race(rows: DataFrame, *aggregates: Column) -> DataFrame:
    return (
        rows.where("race_id IS NOT NULL")
        .groupBy(*partition_columns(rows), "race_id")
        .agg(*aggregates)
    )


def _compute_race_aggregates(rows: DataFrame) -> DataFrame:
    """Return each team's best finish per race, with the race's pole time and leader's points."""
    team_aggregates = (
        rows.where("race_id IS NOT NULL")
        .groupBy(*_TEAM_ENTRY_KEY)
        .agg(F.min("position_order").alias("best_finish"))
    )
    race_aggregates = _aggregate_by_race(
        rows,
        F.min("q3_seconds").alias("_pole"),
        F.max("points_driver_standing").alias("_leader"),
    )
    return join_group_summary(
        _nullify_if_key_missing(team_aggregates, "constructor_id", ["best_finish"]),
        race_aggregates,
        ["race_id"],
    )


def _with_gap_to_pole(rows: DataFrame) -> DataFrame:
    return rows.withColumn("q3_gap_to_pole", expr("q3_seconds - _pole")).drop("_pole")


def _with_gap_to_leader(rows: DataFrame) -> DataFrame:
    gap = expr("_leader - points_driver_standing")
    return rows.withColumn("points_gap_to_leader", gap).drop("_leader")


def _career_increments() -> dict[str, Column]:
    return {"prior_starts": lit(1), "prior_podiums": podium_flag()}


def _with_career_rate(rows: DataFrame) -> DataFrame:
    rows = _nullify_if_key_missing(rows, "driver_id", ["prior_starts", "prior_podiums"])
    return rows.withColumn(CAREER_RATE, try_divide("prior_podiums", "prior_starts"))


def _with_team_form(rows: DataFrame, team_timeline: Timeline, window: int) -> DataFrame:
    rows = team_timeline.add_history(
        rows, {TEAM_FORM: TrailingAggregate("best_finish", window)}
    )
    return _nullify_if_key_missing(rows, "constructor_id", [TEAM_FORM])
