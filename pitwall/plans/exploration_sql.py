"""DuckDB SQL reference queries for ``exploration``."""

from pitwall.conventions import SESSION_SECONDS
from pitwall.plans.loading_sql import (
    DATED_RESULTS,
    LABELLED_MASTER,
    TABLE_SHAPES,
    loaded,
)

RESULT_NULL_COUNTS = f"""
SELECT * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {loaded("race_results")})
    ON COLUMNS(*) INTO NAME column_name VALUE missing
) WHERE missing > 0
"""

PODIUM_RATE_BY_GRID = f"""
SELECT grid_position, count(*) AS n_starts, sum(is_podium)::BIGINT AS n_podiums,
       avg(is_podium) AS podium_rate
FROM ({LABELLED_MASTER}) WHERE grid_position BETWEEN 1 AND 20 GROUP BY grid_position
"""

CLASS_BALANCE = f"""
SELECT is_podium, count(*) AS n, count(*) / sum(count(*)) OVER () AS proportion
FROM ({LABELLED_MASTER}) GROUP BY is_podium
"""

QUALIFYING_MISSING = f"WITH master AS ({LABELLED_MASTER}) " + " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, avg(({name} IS NULL)::INT) AS missing_rate FROM master"
    for name in SESSION_SECONDS
)

TOP_CONSTRUCTORS = f"""
SELECT constructor_ref, count(*) AS n_wins,
       (row_number() OVER (ORDER BY count(*) DESC, constructor_ref))::INT AS rank_no
FROM ({LABELLED_MASTER}) WHERE position_order = 1 AND constructor_ref IS NOT NULL
GROUP BY constructor_ref QUALIFY rank_no <= 15
"""

RACES_PER_SEASON = f"""
SELECT season, count(DISTINCT race_id) AS n_races
FROM ({DATED_RESULTS}) WHERE season IS NOT NULL GROUP BY season
"""

REGULAR_STARTS = f"""
SELECT result_id, grid_position, position_order
FROM ({DATED_RESULTS}) WHERE grid_position BETWEEN 1 AND 20
"""

RACE_WINNERS = """
SELECT result_id, race_id, driver_id, constructor_id, grid FROM race_results
WHERE position_order = 1
"""

EXPLORATION_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS report, {item}::VARCHAR AS item, {measure}::DOUBLE AS measure FROM ({sql})"
    for name, item, measure, sql in (
        ("table_rows", "table_name", "n_rows", TABLE_SHAPES),
        ("table_columns", "table_name", "n_cols", TABLE_SHAPES),
        ("result_null_counts", "column_name", "missing", RESULT_NULL_COUNTS),
        ("podium_rate_by_grid", "grid_position", "podium_rate", PODIUM_RATE_BY_GRID),
        ("class_balance", "is_podium", "proportion", CLASS_BALANCE),
        ("qualifying_missing", "column_name", "missing_rate", QUALIFYING_MISSING),
        ("top_constructors", "constructor_ref", "n_wins", TOP_CONSTRUCTORS),
        ("races_per_season", "season", "n_races", RACES_PER_SEASON),
    )
)
