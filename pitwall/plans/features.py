"""The feature engineering job and entry points for each standard feature."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.conventions import FEATURES, LABEL
from pitwall.operators import correlations, diagnostics, features, profiling
from pitwall.operators.master import (
    dated_finishes,
    join_driver_standings,
    join_qualifying,
)
from pitwall.operators.splitting import model_columns
from pitwall.plans.cleaning import CLEANED_TABLE, cleaned_rows
from pitwall.sources.archive import Archive
from pitwall.sources.outputs import (
    is_csv,
    resolve_output_folder,
    publish,
    publish_all,
    read_published,
)
from pitwall.sources.scratch import stage, stage_result, temporary_stages

FEATURE_TABLE = "features.csv"
_STARTER = ("result_id", "race_id", "driver_id")


@temporary_stages()
def feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    in_time_order: bool = True,
) -> DataFrame:
    """Publish the archive's cleaned table as CSV, then run the feature job on those files."""
    output_folder = resolve_output_folder(spark, output_dir)
    cleaned = publish(cleaned_rows(spark, data_dir), output_folder, CLEANED_TABLE)
    return _run_feature_job(cleaned, output_folder, FEATURE_TABLE, in_time_order)


@temporary_stages()
def publish_features(
    spark: SparkSession,
    cleaned_path: str,
    output_dir: str,
    table_name: str = FEATURE_TABLE,
    in_time_order: bool = True,
) -> DataFrame:
    """Add the features to a stored cleaned table, and publish the result with its diagnostics.

    The table is written as Parquet unless ``table_name`` ends in ``.csv``. ``in_time_order`` sorts
    the output chronologically.
    """
    cleaned = read_published(spark, cleaned_path)
    return _run_feature_job(cleaned, output_dir, table_name, in_time_order)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features directly from the archive and select the model columns."""
    entries = features.feature_inputs(Archive(spark, data_dir))
    return model_columns(features.add_features(entries))


def load_materialized_matrix(
    spark: SparkSession, data_dir: str, features_path: str | None = None
) -> DataFrame:
    """Return a materialized feature matrix for jobs that scan it repeatedly.

    Uses the published feature table at ``features_path`` if given, otherwise the archive.
    """
    if features_path is None:
        return stage_result(feature_matrix)(spark, data_dir)
    if is_csv(features_path):
        return stage_result(
            lambda: model_columns(read_published(spark, features_path))
        )()
    return model_columns(read_published(spark, features_path))


def podium_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's finishing position and podium label."""
    labelled = features.add_podium_label(Archive(spark, data_dir)["race_results"])
    return labelled.select("result_id", "position_order", LABEL)


def grid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's raw grid value and the normalized grid position used by models."""
    with_grid = features.add_grid_position(Archive(spark, data_dir)["race_results"])
    return with_grid.select("result_id", "grid", "grid_position")


def team_best_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constructor's best finish in each race."""
    return features.team_best_finishes(Archive(spark, data_dir)["race_results"])


def results_with_team_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's finishing position and its constructor's best finish in that race."""
    df = features.add_team_best_finish(Archive(spark, data_dir)["race_results"])
    return df.select("result_id", "position_order", "best_finish")


def driver_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's rolling mean finish over the previous 3, 5 and 10 starts."""
    window_sizes = {f"avg_finish_last{size}": size for size in (3, 5, 10)}
    df = features.add_driver_form(
        dated_finishes(Archive(spark, data_dir)), window_sizes
    )
    return df.select("result_id", "driver_id", *window_sizes)


def constructor_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each constructor's rolling mean best finish over its previous five result rows."""
    df = features.add_constructor_form(dated_finishes(Archive(spark, data_dir)))
    return df.select("result_id", "constructor_id", "best_finish", features.TEAM_FORM)


def career_podium_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the driver's cumulative starts, podiums and podium rate before each result."""
    df = features.add_career_podium_rate(dated_finishes(Archive(spark, data_dir)))
    return df.select(
        "result_id", "driver_id", "prior_starts", "prior_podiums", features.CAREER_RATE
    )


def gap_to_pole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each starter's Q3 time and gap to the fastest starter in that race."""
    archive = Archive(spark, data_dir)
    joined = join_qualifying(archive["race_results"], archive["qualifying"])
    return features.add_gap_to_pole(stage(joined.select(*_STARTER, "q3_seconds")))


def gap_to_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each starter's championship points and gap to the highest total in that race."""
    archive = Archive(spark, data_dir)
    joined = join_driver_standings(archive["race_results"], archive["driver_standings"])
    return features.add_gap_to_leader(
        stage(joined.select(*_STARTER, "points_driver_standing"))
    )


def _run_feature_job(
    cleaned: DataFrame, output_folder: str, table_name: str, in_time_order: bool
) -> DataFrame:
    numbered = features.number_rows(cleaned)
    derived = features.derive_features(numbered).drop(*features.HISTORY_COLUMNS)
    derived = features.stage_features(derived) if in_time_order else stage(derived)
    outputs = {
        table_name: features.join_derived_features(
            derived, numbered, in_time_order=in_time_order
        ),
        "feature_nulls": profiling.feature_nulls(derived, FEATURES),
        "target_correlations": correlations.target_correlations(derived),
        "feature_histograms": diagnostics.feature_histograms(derived),
        "grid_histogram_by_class": diagnostics.grid_histogram_by_class(derived),
    }
    return publish_all(outputs, output_folder)[table_name]
