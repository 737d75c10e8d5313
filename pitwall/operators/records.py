"""Historical statistics: careers, dominant teams, retirement causes and circuit characteristics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, row_number

from pitwall.conventions import CHAMPIONSHIP_KEY, RACE_ORDER
from pitwall.functions.missing import all_not_null
from pitwall.functions.racing import decade, podium_flag, starting_position
from pitwall.functions.statistics import pearson
from pitwall.operators.master import join_races, join_statuses
from pitwall.operators.pre_race import race_finishes
from pitwall.operators.reports import race_winners, count_races
from pitwall.operators.timeline import Timeline


def driver_careers(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return each driver's career span, races, teams, wins, podiums and longest podium streak."""
    results = results.where(all_not_null(["driver_id", "race_id"]))
    finishes = race_finishes(results, "driver_id").withColumn(
        "podium", podium_flag("best_finish")
    )
    # Gaps and islands: podiums in one streak have the same number of prior non-podium finishes.
    finishes = Timeline.measure(results, "driver_id", RACE_ORDER).add_history(
        finishes, sums={"run_no": 1 - col("podium")}
    )
    streaks = finishes.groupBy("driver_id", "run_no").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        count("*").alias("races"),
        expr("count_if(best_finish = 1) AS wins"),
        F.sum("podium").alias("podiums"),
    )
    careers = streaks.groupBy("driver_id").agg(
        F.min("first_season").alias("first_season"),
        F.max("last_season").alias("last_season"),
        F.sum("races").alias("n_races"),
        F.sum("wins").alias("n_wins"),
        F.sum("podiums").alias("n_podiums"),
        F.max("podiums").alias("longest_podium_run"),
    )
    team_counts = results.groupBy("driver_id").agg(
        count_distinct("constructor_id").alias("n_teams")
    )
    return (
        careers.join(team_counts, "driver_id")
        .join(drivers.select("driver_id", "driver_ref"), "driver_id", "left")
        .select(
            "driver_id",
            "driver_ref",
            "first_season",
            "last_season",
            "n_races",
            "n_teams",
            "n_wins",
            "n_podiums",
            "longest_podium_run",
        )
    )


def constructor_dominance(results: DataFrame, races: DataFrame) -> DataFrame:
    """Return each championship's top team by wins, its win share and consecutive seasons on top."""
    wins = race_winners(results).select("race_id", "constructor_id").distinct()
    leaders = (
        join_races(wins, races, CHAMPIONSHIP_KEY)
        .where(all_not_null([*CHAMPIONSHIP_KEY, "constructor_id"]))
        .groupBy(*CHAMPIONSHIP_KEY, "constructor_id")
        .agg(count("*").alias("wins"))
        .groupBy(*CHAMPIONSHIP_KEY)
        .agg(
            expr(
                "min_by(constructor_id, struct(-wins, constructor_id)) AS constructor_id"
            ),
            F.max("wins").alias("n_wins"),
            expr("max(wins) / sum(wins) AS win_share"),
            count("*").alias("n_winning_teams"),
        )
    )
    # With one row per season, season minus row number is constant across consecutive seasons.
    team_window = Window.partitionBy("series_id", "constructor_id").orderBy("season")
    streak_window = Window.partitionBy("series_id", "constructor_id", "reign").orderBy(
        "season"
    )
    return (
        leaders.withColumn("reign", col("season") - row_number().over(team_window))
        .withColumn("reign_length", row_number().over(streak_window).cast("bigint"))
        .drop("reign")
    )


def retirement_causes(results: DataFrame, statuses: DataFrame, k: int = 5) -> DataFrame:
    """Return each decade's top ``k`` causes of unclassified results and their share of its total."""
    status_counts = (
        results.where("finish_position IS NULL AND season IS NOT NULL")
        .groupBy(decade().alias("decade"), "status_id")
        .agg(count("*").alias("n"))
    )
    # Window partitions stay small: at most one row per status, and the status list is fixed.
    decade_window = Window.partitionBy("decade")
    rank_window = decade_window.orderBy(desc("n"), "status_text")
    return (
        join_statuses(status_counts, statuses)
        .where("status_text IS NOT NULL")
        .groupBy("decade", "status_text")
        .agg(F.sum("n").alias("n"))
        .withColumn("decade_share", col("n") / F.sum("n").over(decade_window))
        .withColumn("rank_no", row_number().over(rank_window))
        .where(col("rank_no") <= k)
    )


def circuit_grid_effect(
    results: DataFrame, races: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Return each circuit's DNF rate, win rate from pole and grid-to-finish correlation."""
    circuit_stats = (
        join_races(results, races, ["circuit_id"])
        .groupBy("circuit_id")
        .agg(
            expr("count_if(finish_position IS NULL) / count(*) AS dnf_rate"),
            expr(
                "try_divide(count_if(grid = 1 AND position_order = 1), count_if(grid = 1))"
            ).alias("pole_win_rate"),
            pearson(starting_position(), col("position_order")).alias(
                "grid_finish_corr"
            ),
        )
    )
    return (
        circuits.select("circuit_id", "circuit_name")
        .join(count_races(results, races, "circuit_id"), "circuit_id")
        .join(circuit_stats, "circuit_id")
    )
