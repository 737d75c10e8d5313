"""DuckDB SQL reference queries for the initial run of the ``maintenance`` jobs."""

from pitwall.conventions import FEATURES
from pitwall.operators.deliveries import DELIVERED_COLUMNS
from pitwall.plans.features_sql import FEATURE_TABLE, earlier
from pitwall.plans.loading_sql import DECIMAL_PATTERN, INTEGER_PATTERN, null_if_missing
from pitwall.sources.schemas import RESULT_VALUE_COLUMNS

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_VALUE_COLUMNS = ", ".join(RESULT_VALUE_COLUMNS)


def _split_csv_fields(line: str) -> str:
    return rf"""
    CASE WHEN regexp_full_match({line}, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*')
    THEN [regexp_replace(field, '^"(.*)"$', '\1')
          FOR field IN regexp_extract_all({line} || ',', '({_FIELD_PATTERN}),', 1)] END
    """


def _parse_typed_field(name: str, kind: str) -> str:
    field = f"trim(fields[list_position(names, '{name}')], ' ')"
    if kind == "double":
        pattern = DECIMAL_PATTERN
        value = null_if_missing(f"try_cast({field} AS DOUBLE)", kind)
    else:
        pattern = rf"{INTEGER_PATTERN}(\.0)?"
        value = f"try_cast(split_part({field}, '.', 1) AS BIGINT)"
    return f"CASE WHEN fits AND regexp_full_match({field}, '{pattern}') THEN {value} END AS {name}"


_RECORD_CTES = rf"""
lines AS (
    SELECT file_id, lines[1] AS header, unnest(lines) AS line,
           generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT file_id, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM result_files)
),
records AS (
    SELECT file_id, line_no, {_split_csv_fields("header")} AS names, {_split_csv_fields("line")} AS fields
    FROM lines WHERE line != '' AND line != header
)
"""

INGEST_RESULT_FILES = f"""
WITH {_RECORD_CTES},
typed AS (
    SELECT file_id, line_no, fits,
           {", ".join(_parse_typed_field(name, dtype) for name, dtype in DELIVERED_COLUMNS.items())}
    FROM (SELECT *, coalesce(len(names) = len(fields), false) AS fits FROM records)
)
SELECT file_id, line_no,
       CASE WHEN NOT fits THEN 'malformed' WHEN result_id IS NULL THEN 'no_id' ELSE 'ok' END
           AS outcome,
       result_id, {_VALUE_COLUMNS}
FROM typed
"""


def _parse_decimal(expr: str) -> str:
    trimmed = rf"regexp_replace({expr}, '^[\s\v]+|[\s\v]+$', '', 'g')"
    value = null_if_missing(f"try_cast({trimmed} AS DOUBLE)", "double")
    return (
        f"CASE WHEN regexp_full_match({trimmed}, '{DECIMAL_PATTERN}') THEN {value} END"
    )


DELIVERED_POSITIONS = f"""
WITH {_RECORD_CTES}
SELECT *, {_parse_decimal("grid_text")} AS grid, {_parse_decimal("position_order_text")} AS position_order,
       if(grid = 0, 20, grid) AS grid_position, if(position_order <= 3, 1, 0) AS is_podium
FROM (SELECT file_id, line_no, {null_if_missing("fields[list_position(names, 'grid')]")} AS grid_text,
             {null_if_missing("fields[list_position(names, 'position_order')]")} AS position_order_text
      FROM records WHERE len(names) = len(fields))
"""

LATEST_UPDATES = """
SELECT *, count(DISTINCT update_id) OVER (PARTITION BY result_id) AS n_messages
FROM result_updates
WHERE result_id IS NOT NULL AND issued_at IS NOT NULL AND change_kind IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY issued_at DESC, update_id DESC) = 1
"""

MERGE_RESULT_UPDATES = f"""
WITH winners AS ({LATEST_UPDATES})
SELECT result_id, {_VALUE_COLUMNS}, update_id FROM winners WHERE change_kind = 'upsert'
UNION ALL
SELECT result_id, {_VALUE_COLUMNS}, NULL FROM race_results ANTI JOIN winners USING (result_id)
"""


def _driver_form_query(results_sql: str) -> str:
    return f"""
    SELECT result_id, {earlier("avg(position_order)", "driver_id", 5)} AS form, true AS is_there
    FROM {results_sql} LEFT JOIN races USING (race_id)
    """


REFRESH_FORM_AFTER_UPDATES = f"""
SELECT result_id,
       CASE WHEN stale.is_there IS NULL THEN 'added' WHEN fresh.is_there IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       stale.form AS old_form, fresh.form AS new_form
FROM ({_driver_form_query("race_results")}) stale
FULL JOIN ({_driver_form_query(f"({MERGE_RESULT_UPDATES})")}) fresh USING (result_id)
WHERE change_type != 'changed' OR (old_form IS NULL) != (new_form IS NULL)
   OR abs(old_form - new_form) > 1e-9
"""

APPEND_SEASON_FEATURES = f"""
SELECT result_id, season, round_no, is_podium, {", ".join(FEATURES)}
FROM ({FEATURE_TABLE}) WHERE season IS NOT NULL
"""
