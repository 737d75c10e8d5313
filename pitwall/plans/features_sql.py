"""DuckDB SQL reference queries for ``features``. DuckDB sorts nulls last by default."""

from pitwall.conventions import FEATURES
from pitwall.plans.cleaning_sql import CLEANED_ROWS
from pitwall.plans.loading_sql import (
    DATED_RESULTS,
    RESULTS_WITH_DRIVER_STANDINGS,
    RESULTS_WITH_QUALIFYING,
)

_FULL_SORT_ORDER = """season, round_no, result_id, points_driver_standing, position_driver_standing,
    wins, points_constructor_standing, position_constructor_standing,
    q1_seconds, q2_seconds, q3_seconds, row_no"""
TEAM_BEST = """CASE WHEN race_id IS NOT NULL AND constructor_id IS NOT NULL
    THEN min(position_order) OVER (PARTITION BY race_id, constructor_id) END"""


def earlier(
    aggregate: str,
    key: str,
    n_rows: int | str,
    order: str = "season, round_no, result_id",
) -> str:
    """Build a window aggregate over the preceding rows per key, yielding null for a null key."""
    return f"""CASE WHEN {key} IS NOT NULL THEN {aggregate} OVER (
        PARTITION BY {key} ORDER BY {order} ROWS BETWEEN {n_rows} PRECEDING AND 1 PRECEDING) END"""


FEATURE_TABLE = f"""
WITH numbered AS MATERIALIZED (
    SELECT *, CASE WHEN position_order <= 3 THEN 1 ELSE 0 END AS is_podium,
           CASE WHEN grid = 0 THEN 20 ELSE grid END AS grid_position,
           {TEAM_BEST} AS best_finish, row_number() OVER () AS row_no
    FROM ({CLEANED_ROWS})
)
SELECT * EXCLUDE (best_finish, row_no),
       {earlier("avg(position_order)", "driver_id", 5, _FULL_SORT_ORDER)} AS driver_avg_finish_last5,
       {earlier("avg(best_finish)", "constructor_id", 5, _FULL_SORT_ORDER)}
           AS constructor_avg_finish_last5,
       {earlier("avg(is_podium)", "driver_id", "UNBOUNDED", _FULL_SORT_ORDER)}
           AS driver_career_podium_rate,
       q3_seconds - min(q3_seconds) OVER (PARTITION BY race_id) AS q3_gap_to_pole,
       max(points_driver_standing) OVER (PARTITION BY race_id) - points_driver_standing
           AS points_gap_to_leader
FROM numbered
"""

FEATURE_MATRIX = f"""
SELECT result_id, season, {", ".join(FEATURES)}, is_podium FROM ({FEATURE_TABLE})
"""

PODIUM_LABELS = f"SELECT result_id, position_order, is_podium FROM ({DATED_RESULTS})"

GRID_POSITIONS = f"SELECT result_id, grid, grid_position FROM ({DATED_RESULTS})"

TEAM_BEST_FINISH = """
SELECT race_id, constructor_id, min(position_order) AS best_finish FROM race_results
WHERE race_id IS NOT NULL AND constructor_id IS NOT NULL GROUP BY ALL
"""

RESULTS_WITH_TEAM_BEST = f"""
SELECT result_id, position_order, {TEAM_BEST} AS best_finish FROM race_results
"""

DRIVER_FORM = f"""
SELECT result_id, driver_id,
       {earlier("avg(position_order)", "driver_id", 3)} AS avg_finish_last3,
       {earlier("avg(position_order)", "driver_id", 5)} AS avg_finish_last5,
       {earlier("avg(position_order)", "driver_id", 10)} AS avg_finish_last10
FROM ({DATED_RESULTS})
"""

CONSTRUCTOR_FORM = f"""
SELECT result_id, constructor_id, best_finish,
       {earlier("avg(best_finish)", "constructor_id", 5)} AS constructor_avg_finish_last5
FROM (SELECT *, {TEAM_BEST} AS best_finish FROM ({DATED_RESULTS}))
"""

CAREER_PODIUM_RATE = f"""
SELECT result_id, driver_id,
       {earlier("count(*)", "driver_id", "UNBOUNDED")} AS prior_starts,
       {earlier("count(nullif(is_podium, 0))", "driver_id", "UNBOUNDED")} AS prior_podiums,
       {earlier("avg(is_podium)", "driver_id", "UNBOUNDED")} AS driver_career_podium_rate
FROM ({DATED_RESULTS})
"""

GAP_TO_POLE = f"""
SELECT result_id, race_id, driver_id, q3_seconds,
       q3_seconds - min(q3_seconds) OVER (PARTITION BY race_id) AS q3_gap_to_pole
FROM ({RESULTS_WITH_QUALIFYING})
"""

GAP_TO_LEADER = f"""
SELECT result_id, race_id, driver_id, points_driver_standing,
       max(points_driver_standing) OVER (PARTITION BY race_id) - points_driver_standing
           AS points_gap_to_leader
FROM ({RESULTS_WITH_DRIVER_STANDINGS})
"""
