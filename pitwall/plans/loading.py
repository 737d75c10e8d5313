"""Jobs that load the archive and build the fact table, with an entry point for each join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from pitwall.conventions import RESULT_ORDER
from pitwall.operators import master, profiling
from pitwall.operators.timeline import Timeline
from pitwall.sources.archive import Archive, normalize_missing
from pitwall.sources.csv_records import CsvRecords
from pitwall.sources.csv_tables import bind_columns
from pitwall.sources.outputs import resolve_output_folder, publish


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nine raw tables and profile every column, failing if a table is missing."""
    return profiling.column_profile(Archive(spark, data_dir).load())


def load_csv(
    spark: SparkSession,
    csv_path: str,
    columns: str,
    output_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Load a CSV file or directory as the typed table ``loaded`` without silently dropping records.

    ``columns`` is a DDL schema, such as ``"result_id bigint, race_name string"``. Malformed records
    are written to ``csv_quarantine`` under ``quarantine_dir``, or fail the job if it is not set.
    Returns every record with its parse outcome; malformed records retain only their first field
    for identification.
    """
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(columns)
    }
    records = CsvRecords.scan(spark, csv_path)
    valid_df = bind_columns(records.rows.where("outcome = 'ok'"), records.header, types)
    if missing_columns := [name for name in types if name not in valid_df.columns]:
        raise ValueError(
            f"{csv_path} lacks the declared columns {', '.join(missing_columns)}"
        )
    if quarantine_dir is None:
        records.require_sound()
    else:
        publish(records.broken(), quarantine_dir, "csv_quarantine")
    publish(
        normalize_missing(valid_df), resolve_output_folder(spark, output_dir), "loaded"
    )
    fields = expr("if(outcome = 'ok', fields, slice(fields, 1, 1))")
    report_df = records.rows.withColumn("fields", fields)
    return normalize_missing(
        bind_columns(report_df, records.header, types, keep=["outcome"])
    )


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each raw table."""
    return profiling.table_shapes(Archive(spark, data_dir).load())


def results_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten loaded results by ``result_id``."""
    return profiling.preview(Archive(spark, data_dir)["race_results"], "result_id")


def lap_time_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each qualifying row's raw lap times and their parsed values in seconds."""
    return master.add_lap_seconds(Archive(spark, data_dir).as_stored("qualifying"))


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of results with race, driver, team, qualifying and standings data."""
    return master.build_master(Archive(spark, data_dir).load(master.MASTER_INPUTS))


def chronological_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign chronological sequence numbers to all results and publish them in that order."""
    dated = master.dated_results(Archive(spark, data_dir))
    result_keys = dated.select("result_id", "race_id", "season", "round_no")
    numbered = Timeline.number_rows(result_keys, RESULT_ORDER)
    return publish(
        numbered, resolve_output_folder(spark, output_dir), "chronological_results"
    )


def results_with_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each result to its season, round number, circuit and race name."""
    archive = Archive(spark, data_dir)
    return master.join_races(_select_result_keys(archive, "races"), archive["races"])


def results_with_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each result to its driver's reference name, nationality and date of birth."""
    archive = Archive(spark, data_dir)
    return master.join_drivers(
        _select_result_keys(archive, "drivers"), archive["drivers"]
    )


def results_with_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each result to its constructor's reference name and nationality."""
    archive = Archive(spark, data_dir)
    return master.join_constructors(
        _select_result_keys(archive, "constructors"), archive["constructors"]
    )


def results_with_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join results to qualifying times, producing one row per match."""
    archive = Archive(spark, data_dir)
    return master.join_qualifying(
        _select_result_keys(archive, "qualifying"), archive["qualifying"]
    )


def results_with_driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join results to driver standings, producing one row per match."""
    archive = Archive(spark, data_dir)
    results = _select_result_keys(archive, "driver_standings")
    return master.join_driver_standings(results, archive["driver_standings"])


def results_with_constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join results to constructor standings, producing one row per match."""
    archive = Archive(spark, data_dir)
    results = _select_result_keys(archive, "constructor_standings")
    return master.join_constructor_standings(results, archive["constructor_standings"])


def results_with_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each result to its finishing status description."""
    archive = Archive(spark, data_dir)
    return master.join_statuses(
        _select_result_keys(archive, "statuses"), archive["statuses"]
    )


def _select_result_keys(archive: Archive, lookup_table: str) -> DataFrame:
    return archive["race_results"].select(
        "result_id", *master.LOOKUP_KEYS[lookup_table]
    )
