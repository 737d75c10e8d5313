"""Schemas for the archive tables and the tables published as CSV."""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

# Result value columns included in deliveries and amendments.
RESULT_VALUE_COLUMNS: ColumnTypes = {
    "race_id": "bigint",
    "driver_id": "bigint",
    "constructor_id": "bigint",
    "grid": "bigint",
    "finish_position": "bigint",
    "position_order": "bigint",
    "points": "double",
    "status_id": "bigint",
}

RAW_TABLES: Mapping[str, ColumnTypes] = {
    "race_results": {
        "result_id": "bigint",
        "race_id": "bigint",
        "driver_id": "bigint",
        "constructor_id": "bigint",
        "car_number": "bigint",
        "grid": "bigint",
        "finish_position": "bigint",
        "position_order": "bigint",
        "points": "double",
        "laps": "bigint",
        "finish_time": "string",
        "finish_millis": "bigint",
        "fastest_lap": "bigint",
        "fastest_lap_time": "string",
        "fastest_lap_speed": "double",
        "status_id": "bigint",
    },
    "races": {
        "race_id": "bigint",
        "series_id": "bigint",
        "season": "bigint",
        "round_no": "bigint",
        "circuit_id": "bigint",
        "race_name": "string",
        "race_date": "date",
    },
    "drivers": {
        "driver_id": "bigint",
        "driver_ref": "string",
        "driver_name": "string",
        "nationality": "string",
        "dob": "string",
    },
    "constructors": {
        "constructor_id": "bigint",
        "constructor_ref": "string",
        "constructor_name": "string",
        "nationality": "string",
    },
    "qualifying": {
        "race_id": "bigint",
        "driver_id": "bigint",
        "q1": "string",
        "q2": "string",
        "q3": "string",
    },
    "driver_standings": {
        "race_id": "bigint",
        "driver_id": "bigint",
        "points": "double",
        "standing_position": "bigint",
        "wins": "bigint",
    },
    "constructor_standings": {
        "race_id": "bigint",
        "constructor_id": "bigint",
        "points": "double",
        "standing_position": "bigint",
    },
    "circuits": {"circuit_id": "bigint", "circuit_name": "string", "country": "string"},
    "statuses": {"status_id": "bigint", "status_text": "string"},
}

TABLES: Mapping[str, ColumnTypes] = {
    **RAW_TABLES,
    "result_files": {"file_id": "bigint", "file_name": "string", "csv_text": "string"},
    "result_updates": {
        "update_id": "bigint",
        "issued_at": "timestamp_ntz",
        "change_kind": "string",
        "result_id": "bigint",
        **RESULT_VALUE_COLUMNS,
    },
    "race_entries": {
        "entry_id": "bigint",
        "race_id": "bigint",
        "driver_id": "bigint",
        "constructor_id": "bigint",
        "grid": "bigint",
    },
}

# No metric depends on these columns, so a Parquet table may omit them.
OPTIONAL_COLUMNS = (
    "car_number",
    "laps",
    "finish_time",
    "finish_millis",
    "fastest_lap",
    "fastest_lap_time",
    "race_name",
    "race_date",
    "driver_name",
    "constructor_name",
    "nationality",
    "dob",
    "circuit_name",
)

# Columns the fact table adds to each result, in output order.
MASTER_ADDED_COLUMNS: ColumnTypes = {
    "season": "bigint",
    "round_no": "bigint",
    "circuit_id": "bigint",
    "race_name": "string",
    "driver_ref": "string",
    "nationality_driver": "string",
    "dob": "string",
    "constructor_ref": "string",
    "nationality_constructor": "string",
    "q1": "string",
    "q2": "string",
    "q3": "string",
    "points_driver_standing": "double",
    "position_driver_standing": "bigint",
    "wins": "bigint",
    "points_constructor_standing": "double",
    "position_constructor_standing": "bigint",
    "q1_seconds": "double",
    "q2_seconds": "double",
    "q3_seconds": "double",
}

# Columns the feature table adds to the cleaned fact table, in output order.
FEATURE_ADDED_COLUMNS: ColumnTypes = {
    "is_podium": "int",
    "grid_position": "bigint",
    "driver_avg_finish_last5": "double",
    "constructor_avg_finish_last5": "double",
    "driver_career_podium_rate": "double",
    "q3_gap_to_pole": "double",
    "points_gap_to_leader": "double",
}

PUBLISHED_COLUMNS: ColumnTypes = {
    **RAW_TABLES["race_results"],
    **MASTER_ADDED_COLUMNS,
    **FEATURE_ADDED_COLUMNS,
}

# Alternative table and column names used by public racing archives. Headers are converted
# to snake case first, so ``raceId`` and ``positionOrder`` need no entry.
TABLE_ALIASES = {"race_results": "results", "statuses": "status"}
COLUMN_ALIASES = {
    "race_results": {
        "number": "car_number",
        "position": "finish_position",
        "time": "finish_time",
        "milliseconds": "finish_millis",
    },
    "races": {
        "year": "season",
        "round": "round_no",
        "name": "race_name",
        "date": "race_date",
    },
    "constructors": {"name": "constructor_name"},
    "driver_standings": {"position": "standing_position"},
    "constructor_standings": {"position": "standing_position"},
    "circuits": {"name": "circuit_name"},
    "statuses": {"status": "status_text"},
}


def to_ddl(column_types: ColumnTypes) -> str:
    """Format column types as a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
