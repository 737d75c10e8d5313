"""DuckDB SQL reference queries for ``audits``."""

from pitwall.operators.master import LOOKUP_KEYS
from pitwall.plans.diagnostics_sql import correlation
from pitwall.plans.features_sql import CONSTRUCTOR_FORM, earlier
from pitwall.plans.loading_sql import DATED_RESULTS, null_if_missing, seconds
from pitwall.plans.pre_race_sql import CONSTRUCTOR_FORM_PER_RACE


def _lookup_audit(table: str, keys: list[str]) -> str:
    join_condition = " AND ".join(f"lookup.{key} = results.{key}" for key in keys)
    return f"""
    SELECT '{table}' AS lookup_table, count(*) FILTER (no_key) AS n_null_key,
           count(*) FILTER (NOT no_key AND matches = 0) AS n_unmatched,
           count(*) FILTER (matches = 1) AS n_matched_once,
           count(*) FILTER (matches > 1) AS n_matched_many,
           coalesce(sum(matches - 1) FILTER (matches > 1), 0)::BIGINT AS n_extra_rows,
           (SELECT count(*) FROM {table} lookup ANTI JOIN race_results results ON {join_condition})
               AS n_unused
    FROM (SELECT {" OR ".join(f"{key} IS NULL" for key in keys)} AS no_key,
                 (SELECT count(*) FROM {table} lookup WHERE {join_condition}) AS matches
          FROM race_results results)
    """


JOIN_KEY_AUDIT = "UNION ALL".join(
    _lookup_audit(table, keys) for table, keys in LOOKUP_KEYS.items()
)

RACE_CLASSIFICATION_AUDIT = """
SELECT race_id, count(*) AS n_results, count(*) FILTER (position_order <= 3) AS n_podiums,
       count(*) - count(position_order) AS n_no_order,
       count(*) FILTER (position_order < 1 OR position_order > field) AS n_out_of_range,
       count(position_order) - count(DISTINCT position_order) AS n_repeated_places,
       count(driver_id) - count(DISTINCT driver_id) AS n_repeated_drivers
FROM (SELECT *, count(*) OVER (PARTITION BY race_id) AS field FROM race_results)
WHERE race_id IS NOT NULL GROUP BY race_id
HAVING n_podiums != 3 OR n_no_order + n_out_of_range + n_repeated_places + n_repeated_drivers > 0
"""


def _matches_cumulative_points(comparison: str) -> str:
    return f"""abs(now.points - coalesce((
        SELECT sum(past.points) FROM dated past
        WHERE past.driver_id = now.driver_id AND past.series_id = now.series_id
          AND past.season = now.season AND past.round_no {comparison} now.round_no), 0)) <= 0.001"""


STANDINGS_TIMING_AUDIT = f"""
WITH dated AS ({DATED_RESULTS})
SELECT season, count(*) AS n_standings,
       count(*) FILTER (is_after AND NOT is_before) AS n_after_only,
       count(*) FILTER (is_before AND NOT is_after) AS n_before_only,
       count(*) FILTER (is_before AND is_after) AS n_both,
       count(*) FILTER (NOT is_before AND NOT is_after) AS n_neither
FROM (SELECT season, {_matches_cumulative_points("<")} AS is_before, {_matches_cumulative_points("<=")} AS is_after
      FROM (SELECT * FROM driver_standings JOIN races USING (race_id)) now
      WHERE isfinite(points) AND series_id IS NOT NULL AND season IS NOT NULL
        AND round_no IS NOT NULL)
GROUP BY season
"""

LAP_TIME_AUDIT = f"""
SELECT session_name,
       CASE WHEN {null_if_missing("raw_text")} IS NULL THEN 'missing'
            WHEN parsed IS NULL THEN 'malformed'
            WHEN raw_text NOT LIKE '%:%' THEN 'bare_seconds'
            WHEN raw_text NOT LIKE '%:%:%' THEN 'minutes_seconds'
            ELSE 'extra_colons' END AS outcome,
       count(*) AS n, min(parsed) AS min_seconds, max(parsed) AS max_seconds
FROM (SELECT *, {seconds("raw_text")} AS parsed
      FROM (SELECT unnest(['q1', 'q2', 'q3']) AS session_name, unnest([q1, q2, q3]) AS raw_text
            FROM qualifying))
GROUP BY ALL
"""

TEAM_FORM_LEAK_AUDIT = f"""
SELECT season, count(*) AS n_results, count(*) FILTER (list_contains(seen, race_id)) AS n_leaking,
       avg(abs(a - b)) AS mean_abs_diff,
       {correlation("if(b IS NULL, NULL, a)", "is_podium")} AS corr_by_rows,
       {correlation("if(a IS NULL, NULL, b)", "is_podium")} AS corr_by_races
FROM (SELECT *, {earlier("list(race_id)", "constructor_id", 5)} AS seen FROM ({DATED_RESULTS}))
JOIN (SELECT result_id, constructor_avg_finish_last5 AS a FROM ({CONSTRUCTOR_FORM}))
    USING (result_id)
JOIN (SELECT result_id, constructor_avg_finish_last5 AS b FROM ({CONSTRUCTOR_FORM_PER_RACE}))
    USING (result_id)
WHERE constructor_id IS NOT NULL AND season IS NOT NULL GROUP BY season
"""
