"""Feature table diagnostics and the temporal train/test split."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.conventions import FEATURES, FIRST_TEST_SEASON, LABEL
from pitwall.models.scaling import TrainingProfile
from pitwall.operators import correlations, diagnostics, profiling, splitting
from pitwall.operators.features import add_podium_label
from pitwall.operators.master import weighted_results, join_races
from pitwall.plans.features import feature_matrix
from pitwall.sources.archive import Archive
from pitwall.sources.outputs import resolve_output_folder, publish
from pitwall.sources.scratch import stage, stage_result, temporary_stages


def feature_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values for each feature."""
    return profiling.feature_nulls(feature_matrix(spark, data_dir), FEATURES)


def present_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the feature matrix to long format for plotting, dropping missing values."""
    return diagnostics.present_values(feature_matrix(spark, data_dir), "result_id")


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each feature with 40 equal-width bins."""
    return diagnostics.feature_histograms(_staged_matrix(spark, data_dir))


def grid_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bin histograms of starting position for podium and non-podium entries."""
    entries = weighted_results(Archive(spark, data_dir))
    return diagnostics.grid_histogram_by_class(entries)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their Pearson correlation with the podium label."""
    return correlations.target_correlations(_staged_matrix(spark, data_dir))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the features and label to identify redundant features."""
    return correlations.correlation_matrix(_staged_matrix(spark, data_dir))


@temporary_stages()
def temporal_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_season: int = FIRST_TEST_SEASON,
) -> DataFrame:
    """Publish and return the ``split`` table, partitioned into training and test sets."""
    split_df = splitting.add_split_name(
        feature_matrix(spark, data_dir), first_test_season
    )
    return publish(
        split_df,
        resolve_output_folder(spark, output_dir),
        "split",
        partition_by="split_name",
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, season range and podium rate of the training and test sets."""
    archive = Archive(spark, data_dir)
    entries = join_races(weighted_results(archive), archive["races"], ["season"])
    return splitting.split_summary(add_podium_label(entries))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features of both splits using statistics from the training set only."""
    split_df = stage(_matrix_with_split_name(spark, data_dir))
    profile = TrainingProfile.measure(split_df.where("split_name = 'train'"))
    return profile.standardize(split_df).select("split_name", "result_id", *FEATURES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train-to-test drift in each feature's missing rate and distribution."""
    return diagnostics.feature_drift(_matrix_with_split_name(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's median, quartiles and tail quantiles per split."""
    return diagnostics.approx_quantiles(_matrix_with_split_name(spark, data_dir))


@stage_result
def _staged_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_matrix(spark, data_dir).select(*FEATURES, LABEL)


def _matrix_with_split_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.add_split_name(feature_matrix(spark, data_dir))
