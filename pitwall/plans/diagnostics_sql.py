"""DuckDB SQL reference queries for ``diagnostics``."""

from pitwall.conventions import FEATURES, LABEL
from pitwall.plans.features_sql import FEATURE_MATRIX
from pitwall.plans.loading_sql import LABELLED_MASTER


def correlation(x: str, y: str) -> str:
    """Build a SQL expression for the correlation over complete pairs, or null if undefined."""
    return f"CASE WHEN isfinite(corr({x}, {y})) THEN corr({x}, {y}) END"


def _union_per_feature(template: str) -> str:
    """Union one query per feature over ``matrix``, substituting ``{name}`` and ``{no}``."""
    queries = (
        template.format(name=name, no=index)
        for index, name in enumerate(FEATURES, start=1)
    )
    return (
        f"WITH matrix AS MATERIALIZED ({FEATURE_MATRIX}) {' UNION ALL '.join(queries)}"
    )


def _histograms(values_query: str, group_col: str, num_bins: int) -> str:
    return f"""
    WITH observed AS MATERIALIZED ({values_query}),
    ranges AS (
        SELECT {group_col}, min(value) - if(min(value) = max(value), 0.5, 0) AS a,
               max(value) + if(min(value) = max(value), 0.5, 0) AS b
        FROM observed GROUP BY {group_col}
    ),
    edges AS (
        SELECT {group_col}, bin_no::INT AS bin_no, bin_no * ((b - a) / {num_bins}) + a AS lo,
               if(bin_no = {num_bins - 1}, b, (bin_no + 1) * ((b - a) / {num_bins}) + a) AS hi
        FROM (SELECT *, unnest(range({num_bins})) AS bin_no FROM ranges)
    )
    SELECT edges.{group_col}, bin_no, lo, hi, count(value) AS n
    FROM edges LEFT JOIN observed
        ON observed.{group_col} = edges.{group_col} AND value >= lo AND (value < hi OR bin_no = {num_bins - 1})
    GROUP BY ALL
    """


FEATURE_NULLS = _union_per_feature("""
SELECT '{name}' AS feature, {no} AS feature_no, count(*) - count({name}) AS missing,
       round_even(missing / nullif(count(*), 0) * 100 * 10, 0) / 10 AS pct
FROM matrix
""")

PRESENT_FEATURE_VALUES = _union_per_feature("""
SELECT result_id, '{name}' AS feature, {name}::DOUBLE AS value FROM matrix WHERE {name} IS NOT NULL
""")

FEATURE_HISTOGRAMS = _histograms(PRESENT_FEATURE_VALUES, "feature", 40)

GRID_HISTOGRAM_BY_CLASS = _histograms(
    f"""SELECT is_podium, grid_position::DOUBLE AS value FROM ({LABELLED_MASTER})
        WHERE grid IS NOT NULL""",
    "is_podium",
    20,
)

_LABEL_CORRELATIONS = _union_per_feature(f"""
SELECT '{{name}}' AS feature, count({{name}}) AS n_pairs,
       {correlation("{name}", LABEL)} AS correlation
FROM matrix
""")

TARGET_CORRELATIONS = f"""
SELECT *, (row_number() OVER (ORDER BY correlation NULLS LAST, feature))::INT AS rank_no
FROM ({_LABEL_CORRELATIONS})
"""

FEATURE_CORRELATION_MATRIX = f"WITH matrix AS MATERIALIZED ({FEATURE_MATRIX})" + "UNION ALL".join(
    f"""
    SELECT '{col_a}' AS column_a, '{col_b}' AS column_b,
           count(*) FILTER ({col_a} IS NOT NULL AND {col_b} IS NOT NULL) AS n_pairs,
           {correlation(col_a, col_b)} AS correlation
    FROM matrix
    """ for col_a in (*FEATURES, LABEL) for col_b in (*FEATURES, LABEL)
)

TEMPORAL_SPLIT = f"""
SELECT if(season < 2020, 'train', 'test') AS split_name, *
FROM ({FEATURE_MATRIX}) WHERE season IS NOT NULL
"""

SPLIT_SUMMARY = f"""
WITH master AS ({LABELLED_MASTER})
SELECT 'train' AS split_name, count(*) AS n_rows, min(season) AS first_season,
       2019::BIGINT AS last_season, avg(is_podium) AS podium_rate
FROM master WHERE season < 2020
UNION ALL
SELECT 'test', count(*), 2020, max(season), avg(is_podium) FROM master WHERE season >= 2020
"""

_STANDARDIZED = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM train))
        / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM train) AS {name}"""
    for name in FEATURES
)

STANDARDIZE_FEATURES = f"""
WITH sides AS MATERIALIZED ({TEMPORAL_SPLIT}),
train AS (SELECT * FROM sides WHERE split_name = 'train')
SELECT split_name, result_id, {_STANDARDIZED} FROM sides
"""

FEATURE_DRIFT = _union_per_feature("""
SELECT '{name}' AS feature,
       avg(({name} IS NULL)::INT) FILTER (season < 2020) AS train_missing_rate,
       avg(({name} IS NULL)::INT) FILTER (season >= 2020) AS test_missing_rate,
       avg({name}) FILTER (season < 2020) AS train_mean,
       avg({name}) FILTER (season >= 2020) AS test_mean,
       (SELECT max(abs(gap)) FROM (
            SELECT sum(train) OVER (ORDER BY x) / nullif(sum(train) OVER (), 0)
                   - sum(1 - train) OVER (ORDER BY x) / nullif(sum(1 - train) OVER (), 0) AS gap
            FROM (SELECT round({name}, 6) AS x, (season < 2020)::INT AS train FROM matrix
                  WHERE {name} IS NOT NULL AND season IS NOT NULL)
       )) AS ks_distance
FROM matrix
""")
