"""DuckDB SQL reference queries for the exact results of ``evaluation``."""

from pitwall.plans.loading_sql import DATED_RESULTS

SCORED_RESULTS = f"""
SELECT *, (32 - coalesce(grid_position, 20)::DOUBLE) / 32 + coalesce(fastest_lap_speed, 0) / 16384
              AS score
FROM ({DATED_RESULTS})
"""


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _confusion_counts(scored_sql: str, threshold: str = "0.5") -> str:
    return f"""
    SELECT count(*) FILTER (is_podium = 0 AND score <= {threshold}) AS tn,
           count(*) FILTER (is_podium = 0 AND score > {threshold}) AS fp,
           count(*) FILTER (is_podium = 1 AND score <= {threshold}) AS fn,
           count(*) FILTER (is_podium = 1 AND score > {threshold}) AS tp
    FROM ({scored_sql})
    """


def _with_mid_rank(scored_sql: str, partition_by: str = "true") -> str:
    return f"""
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank FROM ({scored_sql})
    WINDOW rising AS (PARTITION BY {partition_by} ORDER BY score)
    """


# ROC AUC as the normalized Mann-Whitney U statistic, from the mid-ranks of the podium rows.
_AUC = """(sum(mid_rank * is_podium) - sum(is_podium) * (sum(is_podium) + 1) / 2)
          / nullif(sum(is_podium) * sum(1 - is_podium), 0)"""
_TEST_ROWS = f"SELECT * FROM ({SCORED_RESULTS}) WHERE season >= 2020"

EVALUATE_MODEL = f"""
SELECT 'Grid Baseline' AS model_name, tn, fp, fn, tp,
       {_safe_divide("tn + tp", "tn + fp + fn + tp")} AS accuracy,
       {_safe_divide("tp", "tp + fp")} AS podium_precision, {_safe_divide("tp", "tp + fn")} AS podium_recall,
       {_safe_divide("2 * tp", "2 * tp + fp + fn")} AS podium_f1,
       (SELECT {_AUC} FROM ({_with_mid_rank(_TEST_ROWS)})) AS auc
FROM ({_confusion_counts(_TEST_ROWS)})
"""

CONFUSION_MATRIX = f"""
SELECT unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
       unnest([tn, fp, fn, tp]) AS n
FROM ({_confusion_counts(SCORED_RESULTS)})
"""

CLASSIFICATION_REPORT = f"""
WITH counts AS ({_confusion_counts(SCORED_RESULTS)}),
classes AS (
    SELECT line_name, {_safe_divide("hits", "called")} AS p, {_safe_divide("hits", "n")} AS r,
           {_safe_divide("2 * hits", "called + n")} AS f, n, hits
    FROM (SELECT 'No Podium' AS line_name, tn AS hits, tn + fn AS called, tn + fp AS n FROM counts
          UNION ALL SELECT 'Podium', tp, tp + fp, tp + fn FROM counts)
)
SELECT line_name, p AS precision_score, r AS recall_score, f AS f1_score, n AS support FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, {_safe_divide("sum(hits)", "sum(n)")}, sum(n)::BIGINT FROM classes
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', {_safe_divide("sum(p * n)", "sum(n)")}, {_safe_divide("sum(r * n)", "sum(n)")},
       {_safe_divide("sum(f * n)", "sum(n)")}, sum(n)::BIGINT
FROM classes
"""

ROC_AUC = f"""
SELECT count(*) FILTER (is_podium = 1) AS n_positive, count(*) FILTER (is_podium = 0) AS n_negative,
       {_AUC} AS auc
FROM ({_with_mid_rank(SCORED_RESULTS)})
"""

ROC_CURVE = f"""
WITH points AS (
    SELECT score AS threshold, (sum(sum(1 - is_podium)) OVER falling)::BIGINT AS fp,
           (sum(sum(is_podium)) OVER falling)::BIGINT AS tp
    FROM ({SCORED_RESULTS}) GROUP BY score WINDOW falling AS (ORDER BY score DESC)
),
corners AS (
    SELECT * FROM points WINDOW falling AS (ORDER BY threshold DESC)
    QUALIFY coalesce(lag(fp) OVER falling + lead(fp) OVER falling != 2 * fp
                     OR lag(tp) OVER falling + lead(tp) OVER falling != 2 * tp, true)
    UNION ALL SELECT NULL, 0, 0
)
SELECT row_number() OVER (ORDER BY fp + tp) - 1 AS point_no, threshold, fp, tp,
       fp / nullif(max(fp) OVER (), 0) AS fpr, tp / nullif(max(tp) OVER (), 0) AS tpr
FROM corners
"""

THRESHOLD_SWEEP = f"""
SELECT step_no::INT AS step_no, step_no / 32 AS threshold, tp, fp, fn,
       {_safe_divide("tp", "tp + fp")} AS precision_score, {_safe_divide("tp", "tp + fn")} AS recall_score,
       {_safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1_score,
       row_number() OVER (ORDER BY f1_score DESC, step_no) = 1 AS is_best
FROM range(33) steps(step_no), LATERAL ({_confusion_counts(SCORED_RESULTS, "step_no / 32")})
"""

CALIBRATION_TABLE = f"""
SELECT least(floor(p * 10), 9)::INT AS band, count(*) AS n, avg(p) AS mean_score,
       avg(is_podium) AS podium_rate, avg((p - is_podium) ** 2) AS brier
FROM (SELECT least(greatest(score, 0), 1) AS p, is_podium FROM ({SCORED_RESULTS})) GROUP BY band
"""

METRICS_BY_SEASON = f"""
SELECT season, count(*) AS n_rows, sum(is_podium)::BIGINT AS n_podiums, {_AUC} AS auc,
       avg(share_above) FILTER (is_podium = 1) AS average_precision,
       avg(-ln(if(is_podium = 1, p, 1 - p))) AS log_loss
FROM (SELECT *, least(greatest(score, 0.000001), 0.999999) AS p,
             avg(is_podium) OVER (PARTITION BY season ORDER BY score DESC) AS share_above
      FROM ({_with_mid_rank(SCORED_RESULTS, "season")}))
WHERE season IS NOT NULL GROUP BY season
"""

PODIUM_PICK_HIT_RATE = f"""
SELECT season, count(*) AS n_races, sum(picks)::BIGINT AS n_picks, sum(hits)::BIGINT AS n_hits,
       sum(hits) / sum(picks) AS hit_rate, count(*) FILTER (hits = 3) AS n_perfect
FROM (SELECT season, race_id, count(*) AS picks, sum(is_podium) AS hits
      FROM (SELECT * FROM ({SCORED_RESULTS}) WHERE season IS NOT NULL
            QUALIFY row_number() OVER (
                PARTITION BY race_id ORDER BY score DESC, driver_id NULLS LAST, result_id) <= 3)
      GROUP BY ALL)
GROUP BY season
"""
