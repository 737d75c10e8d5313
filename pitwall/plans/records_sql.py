"""DuckDB SQL equivalents of the ``records`` queries, except the ratings, which need a solver."""

from pitwall.plans.diagnostics_sql import correlation
from pitwall.plans.loading_sql import DATED_RESULTS, loaded

DRIVER_CAREER_SUMMARY = f"""
WITH starts AS (
    SELECT * FROM ({DATED_RESULTS}) WHERE driver_id IS NOT NULL AND race_id IS NOT NULL
),
careers AS (
    SELECT driver_id, min(season) AS first_season, max(season) AS last_season, count(*) AS n_races,
           count(*) FILTER (best = 1) AS n_wins, count(*) FILTER (best <= 3) AS n_podiums,
           string_agg(if(best <= 3, 'P', '-'), '' ORDER BY season, round_no, race_id) AS record
    FROM (SELECT driver_id, season, round_no, race_id, min(position_order) AS best
          FROM starts GROUP BY ALL)
    GROUP BY driver_id
)
SELECT driver_id, driver_ref, first_season, last_season, n_races, n_teams, n_wins, n_podiums,
       length(list_max(string_split(record, '-'))) AS longest_podium_run
FROM careers
JOIN (SELECT driver_id, count(DISTINCT constructor_id) AS n_teams FROM starts GROUP BY ALL)
    USING (driver_id)
LEFT JOIN {loaded("drivers")} USING (driver_id)
"""

CONSTRUCTOR_DOMINANCE = f"""
WITH leaders AS (
    SELECT series_id, season, constructor_id, count(DISTINCT race_id) AS n_wins,
           n_wins / sum(n_wins) OVER championship AS win_share,
           count(*) OVER championship AS n_winning_teams
    FROM ({DATED_RESULTS})
    WHERE position_order = 1 AND constructor_id IS NOT NULL AND series_id IS NOT NULL
      AND season IS NOT NULL
    GROUP BY series_id, season, constructor_id
    WINDOW championship AS (PARTITION BY series_id, season)
    QUALIFY row_number() OVER (championship ORDER BY n_wins DESC, constructor_id) = 1
),
takeovers AS (
    SELECT now.* FROM leaders now ANTI JOIN leaders past
        ON past.series_id = now.series_id AND past.constructor_id = now.constructor_id
       AND past.season = now.season - 1
)
SELECT *, season + 1 - (SELECT max(season) FROM takeovers
                        WHERE series_id = leaders.series_id AND season <= leaders.season)
              AS reign_length
FROM leaders
"""

RETIREMENT_CAUSES = f"""
SELECT decade, status_text, count(*) AS n, n / sum(n) OVER (PARTITION BY decade) AS decade_share,
       (row_number() OVER (PARTITION BY decade ORDER BY n DESC, status_text))::INT AS rank_no
FROM (SELECT *, (floor(season / 10) * 10)::BIGINT AS decade FROM ({DATED_RESULTS}))
JOIN {loaded("statuses")} USING (status_id)
WHERE finish_position IS NULL AND season IS NOT NULL AND status_text IS NOT NULL
GROUP BY decade, status_text QUALIFY rank_no <= 5
"""

CIRCUIT_GRID_EFFECT = f"""
SELECT circuit_id, circuit_name, count(DISTINCT race_id) AS n_races,
       avg((finish_position IS NULL)::INT) AS dnf_rate,
       avg(if(position_order = 1, 1, 0)) FILTER (grid = 1) AS pole_win_rate,
       {correlation("grid_position", "position_order")} AS grid_finish_corr
FROM ({DATED_RESULTS}) JOIN {loaded("circuits")} USING (circuit_id)
GROUP BY circuit_id, circuit_name
"""

TEAMMATE_HEAD_TO_HEAD = """
WITH finishes AS (
    SELECT race_id, constructor_id, driver_id, min(position_order) AS finish FROM race_results
    WHERE position_order IS NOT NULL GROUP BY ALL
)
SELECT a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS n_duels,
       count(*) FILTER (a.finish < b.finish) AS a_ahead,
       count(*) FILTER (a.finish > b.finish) AS b_ahead,
       count(*) FILTER (a.finish = b.finish) AS n_tied
FROM finishes a JOIN finishes b USING (race_id, constructor_id)
WHERE a.driver_id < b.driver_id GROUP BY ALL
"""

TEAMMATE_COMPONENTS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.driver_id AS one, b.driver_id AS other
    FROM race_results a JOIN race_results b USING (race_id, constructor_id)
),
reached(driver_id, origin) AS (
    SELECT driver_id, driver_id FROM race_results WHERE driver_id IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links ON one = driver_id WHERE origin < other
)
SELECT driver_id, min(origin) AS component_id,
       count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY driver_id
"""
