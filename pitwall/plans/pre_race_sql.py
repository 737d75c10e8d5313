"""DuckDB SQL reference queries for ``pre_race``."""

from pitwall.plans.features_sql import earlier
from pitwall.plans.loading_sql import DATED_RESULTS, LAP_TIME_SECONDS, loaded


def _race_history(entity_key: str) -> str:
    order = "season, round_no, race_id"
    return f"""
    SELECT race_id, {entity_key}, {earlier("avg(best)", entity_key, 5, order)} AS form,
           {earlier("avg(if(best <= 3, 1, 0))", entity_key, "UNBOUNDED", order)} AS podium_rate
    FROM (SELECT race_id, {entity_key}, season, round_no, min(position_order) AS best
          FROM ({DATED_RESULTS}) WHERE race_id IS NOT NULL GROUP BY ALL)
    """


CONSTRUCTOR_FORM_PER_RACE = f"""
SELECT result_id, race_id, constructor_id, form AS constructor_avg_finish_last5
FROM race_results LEFT JOIN ({_race_history("constructor_id")}) USING (race_id, constructor_id)
"""

CONSTRUCTOR_SEASON_STRENGTH = f"""
SELECT *, count(*) OVER earlier AS prior_races, avg(race_points) OVER earlier AS avg_points_before
FROM (SELECT race_id, constructor_id, series_id, season, round_no,
             coalesce(sum(points), 0) AS race_points
      FROM ({DATED_RESULTS})
      WHERE constructor_id IS NOT NULL AND series_id IS NOT NULL AND season IS NOT NULL
        AND round_no IS NOT NULL
      GROUP BY ALL)
WINDOW earlier AS (PARTITION BY constructor_id, series_id, season ORDER BY round_no
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def _prior_circuit_aggregate(aggregate: str, key: str) -> str:
    return f"""(SELECT {aggregate} FROM dated past WHERE past.circuit_id = now.circuit_id
                AND past.season < now.season AND past.{key} = now.{key})"""


CIRCUIT_CONTEXT_FEATURES = f"""
WITH dated AS MATERIALIZED ({DATED_RESULTS})
SELECT result_id, circuit_id, country,
       {_prior_circuit_aggregate("count(*)", "driver_id")} AS driver_starts,
       {_prior_circuit_aggregate("avg(past.is_podium)", "driver_id")} AS driver_podium_rate,
       {_prior_circuit_aggregate("count(*)", "grid_position")} AS grid_starts,
       {_prior_circuit_aggregate("avg(past.is_podium)", "grid_position")} AS grid_podium_rate
FROM dated now LEFT JOIN {loaded("circuits")} USING (circuit_id)
"""


def _latest_points(condition: str) -> str:
    return f"""
    CASE WHEN driver_id IS NOT NULL AND series_id IS NOT NULL AND season IS NOT NULL
              AND round_no IS NOT NULL
    THEN coalesce((SELECT arg_max(past.points, (past.round_no, past.points)) FROM published past
                   WHERE past.series_id = now.series_id AND past.season = now.season
                     AND past.round_no < now.round_no AND {condition}), 0) END
    """


PRE_RACE_GAP_TO_LEADER = f"""
WITH published AS (
    SELECT * FROM driver_standings JOIN races USING (race_id) WHERE isfinite(points)
)
SELECT *, leader_points - driver_points AS points_gap_to_leader
FROM (SELECT result_id, {_latest_points("true")} AS leader_points,
             {_latest_points("past.driver_id = now.driver_id")} AS driver_points
      FROM ({DATED_RESULTS}) now)
"""

PRE_RACE_FEATURE_TABLE = f"""
SELECT result_id, race_id, driver_id, season, grid_position, q3_seconds,
       q3_seconds - min(q3_seconds) OVER (PARTITION BY race_id) AS q3_gap_to_pole, q1_seconds,
       own.form AS driver_avg_finish_last5, team.form AS constructor_avg_finish_last5,
       own.podium_rate AS driver_career_podium_rate, points_gap_to_leader, is_podium
FROM ({DATED_RESULTS})
LEFT JOIN (SELECT race_id, driver_id, min(q1_seconds) AS q1_seconds, min(q3_seconds) AS q3_seconds
           FROM ({LAP_TIME_SECONDS}) GROUP BY race_id, driver_id) USING (race_id, driver_id)
LEFT JOIN ({_race_history("driver_id")}) own USING (race_id, driver_id)
LEFT JOIN ({_race_history("constructor_id")}) team USING (race_id, constructor_id)
JOIN ({PRE_RACE_GAP_TO_LEADER}) USING (result_id)
"""

EXTENDED_FEATURE_TABLE = f"""
SELECT features.*, avg_points_before, driver_podium_rate, grid_podium_rate,
       if(position_order = 1, 1, 0) AS is_winner
FROM race_results
LEFT JOIN ({CONSTRUCTOR_SEASON_STRENGTH}) USING (race_id, constructor_id)
JOIN ({PRE_RACE_FEATURE_TABLE}) features USING (result_id)
JOIN ({CIRCUIT_CONTEXT_FEATURES}) USING (result_id)
"""
