"""Streaming jobs that read the Parquet files landing in ``arrivals_dir``.

Without an ``interval``, a job processes all available files and returns its output table; rerun it
to pick up new files. With a trigger interval such as ``"1 minute"``, it keeps running. Archive
tables are read as of the start of the job.
"""

from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.archive import Archive
from pitwall.streaming import amendments, qualifying, results
from pitwall.streaming.runtime import read_arrivals


def stream_clean_master(
    spark: SparkSession,
    arrivals_dir: str,
    data_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Append incoming results to the cleaned fact table."""
    stream = read_arrivals(spark, arrivals_dir, "race_results")
    lookups = Archive(spark, data_dir)
    return results.append_clean_master(stream, lookups, output_dir, interval).wait()


def stream_podium_rate_by_grid(
    spark: SparkSession,
    arrivals_dir: str,
    data_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Update podium rates per season and grid position as results arrive."""
    stream = read_arrivals(spark, arrivals_dir, "race_results")
    races = Archive(spark, data_dir)["races"]
    return results.maintain_podium_rates(stream, races, output_dir, interval).wait()


def stream_driver_form(
    spark: SparkSession,
    arrivals_dir: str,
    data_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Update each driver's form and career podium rate, handling out-of-order results."""
    stream = read_arrivals(spark, arrivals_dir, "race_results")
    races = Archive(spark, data_dir)["races"]
    return results.maintain_driver_form(stream, races, output_dir, interval).wait()


def stream_podium_scoring(
    spark: SparkSession,
    arrivals_dir: str,
    features_path: str,
    model_path: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming results with a saved model and stored pre-race features."""
    stream = read_arrivals(spark, arrivals_dir, "race_results")
    features = spark.read.parquet(features_path)
    return results.append_predictions(
        stream, features, model_path, output_dir, interval
    ).wait()


def stream_pole_board(
    spark: SparkSession, arrivals_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Update each race's provisional pole and its margin as qualifying times arrive."""
    stream = read_arrivals(spark, arrivals_dir, "qualifying")
    return qualifying.maintain_pole_board(stream, output_dir, interval).wait()


def stream_result_upserts(
    spark: SparkSession, arrivals_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Upsert amended results, handling late, duplicate and out-of-order messages."""
    stream = read_arrivals(spark, arrivals_dir, "result_updates")
    return amendments.maintain_amended_results(stream, output_dir, interval).wait()


def stream_update_activity(
    spark: SparkSession, arrivals_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Count the rows and distinct messages per day in the result update feed."""
    stream = read_arrivals(spark, arrivals_dir, "result_updates")
    return amendments.maintain_update_activity(stream, output_dir, interval).wait()
