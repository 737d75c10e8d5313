"""Data quality checks for implicit assumptions in joins, lap time parsing and standard features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnull, lit, when

from pitwall.conventions import FORM_WINDOW, PODIUM_PLACES, RESULT_ORDER, SESSIONS
from pitwall.functions.missing import all_not_null, without_markers
from pitwall.functions.parsing import lap_seconds
from pitwall.functions.racing import podium_flag
from pitwall.functions.statistics import pearson, total
from pitwall.operators.features import TEAM_FORM
from pitwall.operators.joins import join_group_summary
from pitwall.operators.master import LOOKUP_KEYS
from pitwall.operators.pre_race import (
    DRIVER_ROUND,
    earlier_in_season,
    in_championships,
    team_race_history,
)
from pitwall.operators.small_tables import union_all
from pitwall.operators.timeline import TrailingAggregate, Timeline
from pitwall.sources.archive import Tables

POINTS_TOLERANCE = 0.001


def audit_join_keys(tables: Tables) -> DataFrame:
    """Count unmatched results, duplicated results and unused lookup rows for each lookup table.

    Both sides are aggregated to counts per join key, so duplicate keys never cause a fan-out.
    """
    results = tables["race_results"]
    return union_all(
        _audit_lookup(results, tables[name], keys).select(
            lit(name).alias("lookup_table"), "*"
        )
        for name, keys in LOOKUP_KEYS.items()
    )


def audit_race_classification(results: DataFrame) -> DataFrame:
    """Return the races whose classification is invalid.

    A valid race has one row per driver, one driver per position and exactly three podium finishes.
    """
    results = results.where("race_id IS NOT NULL")
    race_counts = results.groupBy("race_id").agg(
        count("*").alias("n_results"),
        F.expr("count(driver_id) - count(DISTINCT driver_id) AS n_repeated_drivers"),
    )
    position_counts = results.groupBy("race_id", "position_order").agg(
        count("*").alias("n")
    )
    violation_columns = [
        "n_no_order",
        "n_out_of_range",
        "n_repeated_places",
        "n_repeated_drivers",
    ]
    return (
        join_group_summary(position_counts, race_counts, ["race_id"])
        .groupBy("race_id", "n_results", "n_repeated_drivers")
        .agg(
            F.sum(podium_flag() * col("n")).alias("n_podiums"),
            F.expr("sum(if(position_order IS NULL, n, 0)) AS n_no_order"),
            F.expr(
                "sum(if(position_order NOT BETWEEN 1 AND n_results, n, 0)) AS n_out_of_range"
            ),
            F.expr("sum(if(position_order IS NULL, 0, n - 1)) AS n_repeated_places"),
        )
        .where(f"{' + '.join(violation_columns)} > 0 OR n_podiums != {PODIUM_PLACES}")
        .select("race_id", "n_results", "n_podiums", *violation_columns)
    )


def reconcile_standings(
    standings: DataFrame, results: DataFrame, races: DataFrame
) -> DataFrame:
    """Compare published standings with the driver's cumulative points before and after the round."""
    published = in_championships(standings.where("points IS NOT NULL"), races)
    scored = in_championships(
        results.where("driver_id IS NOT NULL AND points != 0"), races
    )
    points_before = coalesce(
        F.sum("scored").over(earlier_in_season("driver_id")), lit(0.0)
    )
    running_totals = (
        scored.select(*DRIVER_ROUND, "points")
        .unionByName(published.select(*DRIVER_ROUND), allowMissingColumns=True)
        .groupBy(*DRIVER_ROUND)
        .agg(total("points").alias("scored"))
        .withColumn("points_before", points_before)
        .selectExpr(
            *DRIVER_ROUND, "points_before", "points_before + scored AS points_after"
        )
    )
    return join_group_summary(published, running_totals, DRIVER_ROUND).selectExpr(
        "race_id",
        *DRIVER_ROUND,
        "points",
        "points_before",
        "points_after",
        f"abs(points - points_before) <= {POINTS_TOLERANCE} AS matches_before",
        f"abs(points - points_after) <= {POINTS_TOLERANCE} AS matches_after",
    )


def standings_timing(reconciled: DataFrame) -> DataFrame:
    """Count the standings that match the pre-race or post-race points total, per season.

    A standing that matches only the post-race total leaks the race's outcome.
    """
    return reconciled.groupBy("season").agg(
        count("*").alias("n_standings"),
        F.expr("count_if(matches_after AND NOT matches_before) AS n_after_only"),
        F.expr("count_if(matches_before AND NOT matches_after) AS n_before_only"),
        F.expr("count_if(matches_before AND matches_after) AS n_both"),
        F.expr("count_if(NOT matches_before AND NOT matches_after) AS n_neither"),
    )


def classify_lap_times(qualifying: DataFrame) -> DataFrame:
    """Unpivot each qualifying row into one row per session, with its lap time's parse outcome."""
    n_colons = F.expr("length(raw_text) - length(replace(raw_text, ':'))")
    outcome = (
        when(without_markers("raw_text").isNull(), "missing")
        .when(isnull("seconds"), "malformed")
        .when(n_colons == 0, "bare_seconds")
        .when(n_colons == 1, "minutes_seconds")
        .otherwise("extra_colons")
    )
    return (
        qualifying.unpivot(
            ["race_id", "driver_id"], list(SESSIONS), "session_name", "raw_text"
        )
        .withColumn("seconds", lap_seconds("raw_text"))
        .withColumn("outcome", outcome)
    )


def lap_time_outcomes(classified: DataFrame) -> DataFrame:
    """Return the count and range of lap times per session and parse outcome."""
    return classified.groupBy("session_name", "outcome").agg(
        count("*").alias("n"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def suspect_lap_times(classified: DataFrame) -> DataFrame:
    """Return the lap times that fail to parse or are parsed incorrectly."""
    return classified.where("outcome IN ('malformed', 'extra_colons')").drop("seconds")


def audit_team_form_leakage(
    dated_results: DataFrame, window: int = FORM_WINDOW
) -> DataFrame:
    """Measure same-race leakage in row-based team form, per season.

    Reports how often the window includes the current race, and the effect on podium correlation.
    """
    timeline = Timeline.measure(dated_results, "constructor_id", RESULT_ORDER)
    per_race = team_race_history(dated_results, window)
    with_history = timeline.add_history(
        join_group_summary(
            timeline.cut(dated_results), per_race, ["race_id", "constructor_id"]
        ),
        recent={
            "by_rows": TrailingAggregate("best_finish", window),
            "races_seen": TrailingAggregate("race_id", window, "collect_list"),
        },
    )
    has_both = all_not_null(["by_rows", TEAM_FORM])
    by_rows = when(has_both, col("by_rows"))
    by_races = when(has_both, col(TEAM_FORM))
    return (
        with_history.where(all_not_null(["constructor_id", "season"]))
        .groupBy("season")
        .agg(
            count("*").alias("n_results"),
            F.expr("count_if(array_contains(races_seen, race_id)) AS n_leaking"),
            avg(F.abs(by_rows - by_races)).alias("mean_abs_diff"),
            pearson(by_rows, podium_flag()).alias("corr_by_rows"),
            pearson(by_races, podium_flag()).alias("corr_by_races"),
        )
    )


def require_same_keys(output: DataFrame, source: DataFrame, key: str) -> None:
    """Raise ``ValueError`` if any key's row count differs between ``output`` and ``source``."""
    deltas = output.selectExpr(key, "1 AS surplus").union(source.selectExpr(key, "-1"))
    mismatches = (
        deltas.groupBy(key).agg(F.sum("surplus").alias("surplus")).where("surplus != 0")
    )
    stats = mismatches.selectExpr("count(*) AS n", f"min({key}) AS example").first()
    if stats.n:
        raise ValueError(
            f"{stats.n} values of {key} are lost or repeated, such as {stats.example}"
        )


def _audit_lookup(
    results: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    key_counts = (
        results.selectExpr(*keys, "1 AS wanted", "0 AS offered")
        .union(lookup.selectExpr(*keys, "0", "1"))
        .groupBy(*keys)
        .agg(F.sum("wanted").alias("wanted"), F.sum("offered").alias("offered"))
        .withColumn("has_key", all_not_null(keys))
    )
    metrics = {
        "n_null_key": "if(NOT has_key, wanted, 0)",
        "n_unmatched": "if(has_key AND offered = 0, wanted, 0)",
        "n_matched_once": "if(has_key AND offered = 1, wanted, 0)",
        "n_matched_many": "if(has_key AND offered > 1, wanted, 0)",
        "n_extra_rows": "if(has_key AND offered > 1, wanted * (offered - 1), 0)",
        "n_unused": "if(has_key AND wanted > 0, 0, offered)",
    }
    return key_counts.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items())
    )
