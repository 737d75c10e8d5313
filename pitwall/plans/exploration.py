"""Exploratory analysis: table sizes, missing values, grid advantage, winners and race counts."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.conventions import SESSION_SECONDS
from pitwall.operators import profiling, reports
from pitwall.operators.master import weighted_lap_times, weighted_results, dated_results
from pitwall.operators.small_tables import from_rows, union_all
from pitwall.sources.archive import Archive
from pitwall.sources.outputs import resolve_output_folder, publish_all
from pitwall.sources.scratch import stage, temporary_stages

# Maps each report to the columns used as its item and measure in the long-format summary.
_HEADLINES = {
    "table_rows": ("table_name", "n_rows"),
    "table_columns": ("table_name", "n_cols"),
    "result_null_counts": ("column_name", "missing"),
    "podium_rate_by_grid": ("grid_position", "podium_rate"),
    "class_balance": ("is_podium", "proportion"),
    "qualifying_missing": ("column_name", "missing_rate"),
    "top_constructors": ("constructor_ref", "n_wins"),
    "races_per_season": ("season", "n_races"),
}


@temporary_stages()
def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each exploration report as a table and return a long-format summary."""
    tables = Archive(spark, data_dir).load()
    results = tables["race_results"]
    weighted = weighted_lap_times(tables, "grid", "position_order")
    entries = stage(weighted.drop("race_id", "driver_id"))
    column_counts = [(name, len(df.columns)) for name, df in tables.items()]
    published = publish_all(
        {
            "table_rows": profiling.table_shapes(tables).drop("n_cols"),
            "table_columns": from_rows(
                spark, column_counts, "table_name string, n_cols int"
            ),
            "result_null_counts": profiling.null_counts(results),
            "podium_rate_by_grid": reports.podium_rate_by_grid(entries),
            "class_balance": reports.class_balance(entries),
            "qualifying_missing": profiling.missing_rates(entries, SESSION_SECONDS),
            "top_constructors": reports.top_constructors(
                entries, tables["constructors"]
            ),
            "races_per_season": reports.count_races(results, tables["races"]),
        },
        resolve_output_folder(spark, output_dir),
    )
    return union_all(
        published[name].selectExpr(
            f"'{name}' AS report",
            f"string({item}) AS item",
            f"double({measure}) AS measure",
        )
        for name, (item, measure) in _HEADLINES.items()
    )


def result_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw results."""
    return profiling.null_counts(Archive(spark, data_dir)["race_results"])


def podium_rate_by_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the podium rate for each grid position from 1 to 20."""
    return reports.podium_rate_by_grid(weighted_results(Archive(spark, data_dir)))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of podium and non-podium entries."""
    return reports.class_balance(weighted_results(Archive(spark, data_dir)))


def qualifying_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of entries without a valid time in each qualifying session."""
    entries = weighted_lap_times(Archive(spark, data_dir))
    return profiling.missing_rates(entries, SESSION_SECONDS)


def top_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 constructors with the most race wins."""
    archive = Archive(spark, data_dir)
    return reports.top_constructors(weighted_results(archive), archive["constructors"])


def races_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct races with results in each season."""
    archive = Archive(spark, data_dir)
    return reports.count_races(archive["race_results"], archive["races"])


def approx_season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct race, driver and constructor counts per season, per decade and overall."""
    return reports.approx_season_counts(dated_results(Archive(spark, data_dir)))


def regular_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid and finishing positions of results with a grid position from 1 to 20."""
    starts = reports.regular_starts(Archive(spark, data_dir)["race_results"])
    return starts.select("result_id", "grid_position", "position_order")


def race_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning results with their driver, constructor and grid position."""
    winners = reports.race_winners(Archive(spark, data_dir)["race_results"])
    return winners.select("result_id", "race_id", "driver_id", "constructor_id", "grid")
