"""Incremental feature computation for a new season, using the stored features of prior seasons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    expr,
    isnotnull,
    lit,
    row_number,
    try_divide,
)

from pitwall.conventions import FEATURES, FORM_WINDOW, LABEL, RESULT_ORDER
from pitwall.operators.features import CAREER_RATE, HISTORY_COLUMNS, add_features
from pitwall.operators.joins import filter_by_keys, join_group_summary
from pitwall.operators.master import NON_UNIQUE_LOOKUPS
from pitwall.sources.archive import Tables
from pitwall.sources.schemas import PUBLISHED_COLUMNS, to_ddl
from pitwall.sources.scratch import stage

STORED_COLUMNS = (
    *RESULT_ORDER,
    "race_id",
    "driver_id",
    "constructor_id",
    "position_order",
    *HISTORY_COLUMNS,
    LABEL,
    *FEATURES,
)
STORED_SCHEMA = to_ddl(
    {name: PUBLISHED_COLUMNS.get(name, "bigint") for name in STORED_COLUMNS}
)
_ENTRANTS = ("driver_id", "constructor_id")


def filter_to_season(tables: Tables, season: int) -> Tables:
    """Filter the feature input tables to one season's races before any large join."""
    races = tables["races"].where(col("season") == season)
    race_keyed_tables = ("race_results", *NON_UNIQUE_LOOKUPS)
    filtered = {
        name: tables[name].join(races, "race_id", "left_semi")
        for name in race_keyed_tables
    }
    return {"races": races, **filtered}


def build_storable_features(entries: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Build the features along with the state columns needed by later incremental runs."""
    return add_features(entries, window, keep_history=True).select(*STORED_COLUMNS)


def build_incremental_features(
    entries: DataFrame, history: DataFrame, window: int = FORM_WINDOW
) -> DataFrame:
    """Build storable features for new ``entries``, which must all follow the stored ``history``.

    History is not recomputed. The lookback window of each driver and team is seeded with its latest
    stored rows, regardless of age. Older career starts and podiums are added as count offsets.
    """
    entries = stage(entries)
    driver_history, team_history = (
        filter_by_keys(history, entries, key) for key in _ENTRANTS
    )
    driver_lookback = stage(_last_rows(driver_history, "driver_id", window))
    lookback_dfs = [
        driver_lookback.select(*RESULT_ORDER, "driver_id", "position_order"),
        _last_rows(team_history, "constructor_id", window).selectExpr(
            *RESULT_ORDER, "race_id", "constructor_id", "best_finish AS position_order"
        ),
    ]
    rows = entries.withColumn("is_new", lit(True))
    for lookback_df in lookback_dfs:
        rows = rows.unionByName(lookback_df, allowMissingColumns=True)
    rows = add_features(rows, window, keep_history=True).where("is_new")

    count_cols = ("prior_starts", "prior_podiums")
    career_offsets = driver_lookback.groupBy("driver_id").agg(
        *(F.min(name).alias(f"older_{name}") for name in count_cols)
    )
    return (
        join_group_summary(rows, career_offsets, ["driver_id"])
        .withColumns(
            {name: expr(f"{name} + coalesce(older_{name}, 0)") for name in count_cols}
        )
        .withColumn(CAREER_RATE, try_divide("prior_podiums", "prior_starts"))
        .select(*STORED_COLUMNS)
    )


def _last_rows(rows: DataFrame, key: str, n: int) -> DataFrame:
    """Return the latest ``n`` rows per key. Spark drops the rest map-side, before the shuffle."""
    descending_order = map(desc_nulls_first, (*RESULT_ORDER, "prior_starts"))
    latest_first = Window.partitionBy(key).orderBy(*descending_order)
    return (
        rows.where(isnotnull(key))
        .drop(LABEL, *FEATURES)
        .withColumn("age", row_number().over(latest_first))
        .where(col("age") <= n)
    )
