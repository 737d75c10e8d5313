"""Data quality audits of the archive and the standard features."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import audits
from pitwall.operators.master import dated_finishes
from pitwall.sources.archive import Archive
from pitwall.sources.outputs import resolve_output_folder, publish
from pitwall.sources.scratch import stage


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results that each lookup join would leave unmatched or duplicate."""
    return audits.audit_join_keys(Archive(spark, data_dir))


def race_classification_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the races whose classification violates the podium label's assumptions."""
    return audits.audit_race_classification(Archive(spark, data_dir)["race_results"])


def standings_timing_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether standings are pre-race or post-race, and publish those matching neither."""
    archive = Archive(spark, data_dir)
    reconciled_df = stage(
        audits.reconcile_standings(
            archive["driver_standings"], archive["race_results"], archive["races"]
        )
    )
    unmatched_df = reconciled_df.where("NOT matches_before AND NOT matches_after")
    publish(
        unmatched_df, resolve_output_folder(spark, output_dir), "unexplained_standings"
    )
    return audits.standings_timing(reconciled_df)


def lap_time_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count lap time parse outcomes, and quarantine unparseable or misparsed values for repair."""
    classified_df = audits.classify_lap_times(
        Archive(spark, data_dir).as_stored("qualifying")
    )
    quarantine_df = audits.suspect_lap_times(classified_df)
    publish(
        quarantine_df, resolve_output_folder(spark, output_dir), "lap_time_quarantine"
    )
    return audits.lap_time_outcomes(classified_df)


def team_form_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure same-race leakage in team form and its effect on label correlation, per season."""
    return audits.audit_team_form_leakage(dated_finishes(Archive(spark, data_dir)))
