"""DuckDB SQL reference queries for ``cleaning``."""

from pitwall.plans.loading_sql import MASTER_TABLE, loaded

CLEANED_ROWS = f"""
SELECT * EXCLUDE (car_number, finish_time, finish_millis, fastest_lap, fastest_lap_time,
                  fastest_lap_speed, q1, q2, q3)
FROM ({MASTER_TABLE})
"""

CLEAN_MASTER = CLEANED_ROWS

MASTER_MISSING_SUMMARY = f"""
WITH master AS ({MASTER_TABLE})
SELECT column_name, missing,
       round_even(missing / (SELECT count(*) FROM master) * 100 * 10, 0) / 10 AS pct,
       (row_number() OVER (ORDER BY missing DESC, column_name))::INT AS rank_no
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM master)
      ON COLUMNS(*) INTO NAME column_name VALUE missing)
WHERE missing > 0
"""

DNF_SUMMARY = f"""
SELECT count(*) AS total, count(*) - count(finish_position) AS dnf_count,
       avg((finish_position IS NULL)::INT) AS dnf_rate,
       count(*) - count(position_order) AS order_nulls
FROM ({MASTER_TABLE})
"""

TOP_STATUSES = f"""
SELECT status_text, count(*) AS n,
       (row_number() OVER (ORDER BY count(*) DESC, status_text))::INT AS rank_no
FROM ({MASTER_TABLE}) JOIN {loaded("statuses")} USING (status_id)
WHERE status_text IS NOT NULL GROUP BY status_text QUALIFY rank_no <= 20
"""

Q3_COVERAGE = f"""
SELECT season, count(*) AS n_rows, count(q3_seconds) AS n_timed,
       count(q3_seconds) / count(*) AS q3_coverage
FROM ({MASTER_TABLE}) WHERE season IS NOT NULL GROUP BY season
"""

TOP_GRID_VALUES = f"""
SELECT grid, count(*) AS n, (row_number() OVER (ORDER BY count(*) DESC, grid))::INT AS rank_no
FROM ({MASTER_TABLE}) WHERE grid IS NOT NULL GROUP BY grid QUALIFY rank_no <= 25
"""

PIT_LANE_STARTS = f"SELECT count(*) AS n_starts FROM ({MASTER_TABLE}) WHERE grid = 0"
