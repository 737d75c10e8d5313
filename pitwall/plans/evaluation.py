"""Evaluation metrics for the grid baseline, the benchmark for trained models."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.conventions import LABEL, SCORE
from pitwall.models.evaluation import evaluate
from pitwall.operators import metrics, roc
from pitwall.operators.master import dated_results
from pitwall.operators.splitting import split_by_season
from pitwall.sources.archive import Archive
from pitwall.sources.outputs import resolve_output_folder
from pitwall.sources.scratch import stage


def evaluate_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the grid baseline on the test seasons, publish all metrics and return a summary."""
    _, test_df = split_by_season(_load_scored_results_with_season(spark, data_dir))
    return evaluate(test_df, "Grid Baseline", resolve_output_folder(spark, output_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results by actual and predicted class."""
    return metrics.confusion_matrix(
        metrics.confusion_counts(_load_scored_results(spark, data_dir))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    return metrics.classification_report(
        metrics.confusion_counts(_load_scored_results(spark, data_dir))
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return roc.Ranking(_load_scored_results(spark, data_dir)).auc()


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve, dropping intermediate points that do not affect its shape."""
    return roc.Ranking(_load_scored_results(spark, data_dir)).curve()


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate 101-point ROC curve for plotting, along with its AUC."""
    return roc.approx_roc_curve(_load_scored_results(spark, data_dir))


def auc_standard_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test set AUC and estimate its standard error by resampling whole races."""
    _, test_df = split_by_season(_load_scored_results_with_season(spark, data_dir))
    return roc.auc_standard_error(stage(test_df.select("race_id", LABEL, SCORE)))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 across decision thresholds, and flag the best threshold."""
    return metrics.threshold_sweep(_load_scored_results(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted scores with observed podium rates in ten bins."""
    return metrics.calibration_table(_load_scored_results(spark, data_dir))


def metrics_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC, average precision and log loss for each season."""
    return roc.Ranking(
        _load_scored_results_with_season(spark, data_dir), by="season"
    ).quality()


def podium_pick_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the podium hit rate of each race's top three predictions, per season."""
    return metrics.podium_pick_hit_rate(
        _load_scored_results(spark, data_dir), Archive(spark, data_dir)["races"]
    )


def _load_scored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.add_grid_baseline_score(Archive(spark, data_dir)["race_results"])


def _load_scored_results_with_season(spark: SparkSession, data_dir: str) -> DataFrame:
    results = dated_results(Archive(spark, data_dir)).where("season IS NOT NULL")
    return metrics.add_grid_baseline_score(results)
