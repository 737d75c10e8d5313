"""Historical statistics and ratings for drivers, constructors and circuits."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import ratings, records, teammates
from pitwall.operators.master import dated_finishes, dated_results
from pitwall.sources.archive import Archive


def driver_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's career span, constructors, wins, podiums and longest podium streak."""
    archive = Archive(spark, data_dir)
    return records.driver_careers(dated_finishes(archive), archive["drivers"])


def constructor_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constructor with the most wins in each championship and its streak length."""
    archive = Archive(spark, data_dir)
    return records.constructor_dominance(archive["race_results"], archive["races"])


def retirement_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common causes of unclassified results in each decade."""
    archive = Archive(spark, data_dir)
    return records.retirement_causes(dated_results(archive), archive["statuses"])


def circuit_grid_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of grid position on race results at each circuit."""
    archive = Archive(spark, data_dir)
    return records.circuit_grid_effect(
        archive["race_results"], archive["races"], archive["circuits"]
    )


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each driver finished ahead of each teammate."""
    return teammates.head_to_head(Archive(spark, data_dir)["race_results"])


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the teammate graph's connected components, within which drivers are comparable."""
    return teammates.teammate_components(Archive(spark, data_dir)["race_results"])


def teammate_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all drivers on a common scale from their head-to-head results against teammates."""
    return ratings.strength_ratings(teammate_head_to_head(spark, data_dir))


def driver_car_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each driver's finish in an average car, and each team's with an average driver."""
    return ratings.driver_car_effects(Archive(spark, data_dir)["race_results"])
