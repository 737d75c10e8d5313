"""DuckDB SQL reference queries for ``loading``, and fragments shared by the other SQL modules."""

from pitwall.functions.missing import MISSING_MARKERS
from pitwall.sources.schemas import RAW_TABLES

_MARKERS = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def null_if_missing(expr: str, kind: str = "string") -> str:
    """Build an expression that replaces missing-value markers and non-finite values with null."""
    checks = {"string": f"{expr} NOT IN ({_MARKERS})", "double": f"isfinite({expr})"}
    return f"CASE WHEN {checks[kind]} THEN {expr} END" if kind in checks else expr


def loaded(table: str) -> str:
    """Build a subquery that reads a raw table with missing values normalized to null."""
    columns = (
        f"{null_if_missing(name, dtype)} AS {name}"
        for name, dtype in RAW_TABLES[table].items()
    )
    return f"(SELECT {', '.join(columns)} FROM {table})"


def seconds(expr: str) -> str:
    """Build an expression that parses a lap time string into seconds."""

    def parse_part(index: int, pattern: str) -> str:
        part = rf"regexp_replace(split_part({expr}, ':', {index}), '^[\s\v]+|[\s\v]+$', '', 'g')"
        return f"if(regexp_full_match({part}, '{pattern}'), try_cast({part} AS DOUBLE), NULL)"

    value = f"""if(len(string_split({expr}, ':')) = 2,
                   {parse_part(1, INTEGER_PATTERN)} * 60 + {parse_part(2, DECIMAL_PATTERN)},
                   {parse_part(1, DECIMAL_PATTERN)})"""
    return null_if_missing(value, "double")


LOAD_REPORT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS column_type,
           count(*) AS n_rows, count(*) - count({name}) AS n_missing,
           count(DISTINCT {name}) AS n_distinct,
           {f"coalesce(sum(length({name})), 0)" if dtype == "string" else "NULL"}::BIGINT AS n_chars
    FROM (SELECT {null_if_missing(name, dtype)} AS {name} FROM {table})
    """ for table, schema in RAW_TABLES.items() for name, dtype in schema.items())

TABLE_SHAPES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows, {len(schema)} AS n_cols FROM {table}"
    for table, schema in RAW_TABLES.items()
)

RESULTS_PREVIEW = f"SELECT * FROM {loaded('race_results')} ORDER BY result_id LIMIT 10"

_SECONDS = ", ".join(
    f"{seconds(name)} AS {name}_seconds" for name in ("q1", "q2", "q3")
)
LAP_TIME_SECONDS = f"SELECT *, {_SECONDS} FROM qualifying"

_RACES_JOIN = f"""
LEFT JOIN (SELECT race_id, season, round_no, circuit_id, race_name FROM {loaded("races")})
    USING (race_id)
"""
_DRIVERS_JOIN = f"""
LEFT JOIN (SELECT driver_id, driver_ref, nationality AS nationality_driver, dob
           FROM {loaded("drivers")}) USING (driver_id)
"""
_CONSTRUCTORS_JOIN = f"""
LEFT JOIN (SELECT constructor_id, constructor_ref, nationality AS nationality_constructor
           FROM {loaded("constructors")}) USING (constructor_id)
"""
_QUALIFYING_JOIN = f"""
LEFT JOIN (SELECT *, {_SECONDS} FROM {loaded("qualifying")}) USING (race_id, driver_id)
"""
_DRIVER_STANDINGS_JOIN = f"""
LEFT JOIN (SELECT race_id, driver_id, points AS points_driver_standing,
                  standing_position AS position_driver_standing, wins
           FROM {loaded("driver_standings")}) USING (race_id, driver_id)
"""
_CONSTRUCTOR_STANDINGS_JOIN = f"""
LEFT JOIN (SELECT race_id, constructor_id, points AS points_constructor_standing,
                  standing_position AS position_constructor_standing
           FROM {loaded("constructor_standings")}) USING (race_id, constructor_id)
"""
_STATUSES_JOIN = f"LEFT JOIN {loaded('statuses')} USING (status_id)"

MASTER_TABLE = f"""
SELECT * EXCLUDE (q1_seconds, q2_seconds, q3_seconds), q1_seconds, q2_seconds, q3_seconds
FROM {loaded("race_results")}
{_RACES_JOIN} {_DRIVERS_JOIN} {_CONSTRUCTORS_JOIN} {_QUALIFYING_JOIN} {_DRIVER_STANDINGS_JOIN} {_CONSTRUCTOR_STANDINGS_JOIN}
"""

DATED_RESULTS = f"""
SELECT results.*, series_id, season, round_no, circuit_id,
       CASE WHEN position_order <= 3 THEN 1 ELSE 0 END AS is_podium,
       CASE WHEN grid = 0 THEN 20 ELSE grid END AS grid_position
FROM {loaded("race_results")} results LEFT JOIN races USING (race_id)
"""

LABELLED_MASTER = f"""
SELECT *, CASE WHEN position_order <= 3 THEN 1 ELSE 0 END AS is_podium,
       CASE WHEN grid = 0 THEN 20 ELSE grid END AS grid_position
FROM ({MASTER_TABLE})
"""

CHRONOLOGICAL_RESULTS = f"""
SELECT result_id, race_id, season, round_no,
       row_number() OVER (ORDER BY season NULLS LAST, round_no NULLS LAST, result_id) AS seq_no
FROM ({DATED_RESULTS})
"""


def _join_results(keys: str, join_clause: str) -> str:
    return f"SELECT * FROM (SELECT {keys}, result_id FROM race_results) {join_clause}"


RESULTS_WITH_RACES = _join_results("race_id", _RACES_JOIN)
RESULTS_WITH_DRIVERS = _join_results("driver_id", _DRIVERS_JOIN)
RESULTS_WITH_CONSTRUCTORS = _join_results("constructor_id", _CONSTRUCTORS_JOIN)
RESULTS_WITH_QUALIFYING = _join_results("race_id, driver_id", _QUALIFYING_JOIN)
RESULTS_WITH_DRIVER_STANDINGS = _join_results(
    "race_id, driver_id", _DRIVER_STANDINGS_JOIN
)
RESULTS_WITH_CONSTRUCTOR_STANDINGS = _join_results(
    "race_id, constructor_id", _CONSTRUCTOR_STANDINGS_JOIN
)
RESULTS_WITH_STATUSES = _join_results("status_id", _STATUSES_JOIN)
