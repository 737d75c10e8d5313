"""Aggregate reports over the fact table.

``entries`` is either the fact table or ``master.weighted_results``, whose rows are weighted by
``n_copies``. Rows with a null grouping key are excluded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    try_divide,
    when,
)

from pitwall.conventions import BACK_OF_GRID, LABEL
from pitwall.functions.racing import decade, podium_flag, starting_position
from pitwall.functions.statistics import total
from pitwall.operators.master import (
    COPIES,
    join_constructors,
    join_races,
    join_statuses,
    row_weight,
)
from pitwall.operators.small_tables import add_rank, union_all, global_window

# HyperLogLog sketches of 2^14 buckets have a standard error below 1%.
_SKETCH_LOG_SIZE = 14


def regular_starts(entries: DataFrame) -> DataFrame:
    """Add ``grid_position`` and filter to positions 1 to 20, including pit-lane starts."""
    df = entries.withColumn("grid_position", starting_position())
    return df.where(col("grid_position").between(1, BACK_OF_GRID))


def race_winners(entries: DataFrame) -> DataFrame:
    """Return the entries that won their race."""
    return entries.where("position_order = 1")


def podium_rate_by_grid(entries: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the podium rate per starting position, optionally grouped by ``group_cols``."""
    weight = row_weight(entries)
    return (
        regular_starts(entries)
        .groupBy(*group_cols, "grid_position")
        .agg(
            F.sum(weight).alias("n_starts"),
            F.sum(weight * podium_flag()).alias("n_podiums"),
        )
        .withColumn("podium_rate", expr("n_podiums / n_starts"))
    )


def class_balance(entries: DataFrame) -> DataFrame:
    """Return the count and proportion of podium and non-podium entries."""
    counts = entries.groupBy(podium_flag().alias(LABEL)).agg(
        _weighted_count(entries).alias("n")
    )
    return counts.withColumn("proportion", col("n") / F.sum("n").over(global_window()))


def count_races(
    results: DataFrame, races: DataFrame, group_col: str = "season"
) -> DataFrame:
    """Count the races that have results, grouped by season or another column of ``races``."""
    held_races = join_races(results.select("race_id").distinct(), races, [group_col])
    return (
        held_races.where(isnotnull(group_col))
        .groupBy(group_col)
        .agg(count("*").alias("n_races"))
    )


def approx_season_counts(dated_results: DataFrame) -> DataFrame:
    """Estimate distinct race, driver and team counts per season, per decade and overall.

    HyperLogLog sketches are built once per season and merged for the longer periods.
    """
    id_cols = {
        "races": "race_id",
        "drivers": "driver_id",
        "constructors": "constructor_id",
    }
    sketches = (
        dated_results.where("season IS NOT NULL")
        .groupBy("season")
        .agg(
            count("*").alias("n"),
            *(
                hll_sketch_agg(key, _SKETCH_LOG_SIZE).alias(name)
                for name, key in id_cols.items()
            ),
        )
    )
    merge_exprs = [
        total("n").alias("n_results"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
            for name in id_cols
        ),
    ]
    rollups = {
        "season": sketches.groupBy(col("season").alias("period_start")).agg(
            *merge_exprs
        ),
        "decade": sketches.groupBy(decade().alias("period_start")).agg(*merge_exprs),
        "all": sketches.agg(expr("0L AS period_start"), *merge_exprs),
    }
    return union_all(
        df.select(lit(kind).alias("period_kind"), "*") for kind, df in rollups.items()
    )


def dnf_summary(entries: DataFrame) -> DataFrame:
    """Count unclassified (DNF) entries and entries with a null finishing order."""
    counts = entries.agg(
        _weighted_count(entries).alias("total"),
        _weighted_count(entries, "finish_position IS NULL").alias("dnf_count"),
        _weighted_count(entries, "position_order IS NULL").alias("order_nulls"),
    )
    dnf_rate = try_divide("dnf_count", "total").alias("dnf_rate")
    return counts.select("total", "dnf_count", dnf_rate, "order_nulls")


def q3_coverage(entries: DataFrame) -> DataFrame:
    """Compute the fraction of each season's entries that have a Q3 qualifying time."""
    return (
        entries.where("season IS NOT NULL")
        .groupBy("season")
        .agg(
            _weighted_count(entries).alias("n_rows"),
            _weighted_count(entries, "q3_seconds IS NOT NULL").alias("n_timed"),
        )
        .withColumn("q3_coverage", expr("n_timed / n_rows"))
    )


def count_pit_lane_starts(entries: DataFrame) -> DataFrame:
    """Count the starts from the pit lane."""
    starts = entries.where("grid = 0")
    return starts.agg(_weighted_count(starts).alias("n_starts"))


def top_constructors(
    entries: DataFrame, constructors: DataFrame, k: int = 15
) -> DataFrame:
    """Return the top ``k`` teams by wins, combining teams that share a ``constructor_ref``."""
    wins = join_constructors(
        _weighted_counts_by(race_winners(entries), "constructor_id"), constructors
    )
    return most_common(wins, "constructor_ref", k).withColumnRenamed("n", "n_wins")


def top_statuses(entries: DataFrame, statuses: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent result statuses, including normal finishes."""
    return most_common(
        join_statuses(_weighted_counts_by(entries, "status_id"), statuses),
        "status_text",
        k,
    )


def top_grid_values(entries: DataFrame, k: int = 25) -> DataFrame:
    """Return the ``k`` most frequent raw ``grid`` values, where 0 means a pit-lane start."""
    return most_common(entries, "grid", k)


def most_common(entries: DataFrame, column: str, k: int) -> DataFrame:
    """Return a column's ``k`` most frequent non-null values, breaking ties by ascending value."""
    sort_order = [desc("n"), asc(column)]
    counts = (
        entries.where(isnotnull(column))
        .groupBy(column)
        .agg(_weighted_count(entries).alias("n"))
    )
    return add_rank(counts.orderBy(*sort_order).limit(k), *sort_order)


def _weighted_count(entries: DataFrame, condition: str = "true") -> Column:
    return total(when(expr(condition), row_weight(entries)))


def _weighted_counts_by(entries: DataFrame, key: str) -> DataFrame:
    """Pre-aggregate to one weighted row per key, so a lookup join processes each key only once."""
    return entries.groupBy(key).agg(_weighted_count(entries).alias(COPIES))
