"""Teammate comparisons: head-to-head records and connected components of the teammate graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from pitwall.functions.missing import all_not_null
from pitwall.operators.components import connected_components
from pitwall.operators.joins import join_group_summary

_LINEUP_KEY = ["race_id", "constructor_id"]


def head_to_head(results: DataFrame, tile_size: int = 64) -> DataFrame:
    """Count the matchups of each teammate pair and how often each driver finished ahead.

    Entries are first deduplicated to the best finish per driver, race and team, so duplicates
    cannot fan out in the self-join or inflate the counts. Lineups with more than ``tile_size``
    drivers are salted into hash buckets (tiles), so no task pairs up an entire large lineup.
    """
    finishes = (
        results.where(all_not_null([*_LINEUP_KEY, "driver_id", "position_order"]))
        .groupBy(*_LINEUP_KEY, "driver_id")
        .agg(F.min("position_order").alias("finish"))
    )
    large_lineups = (
        finishes.groupBy(*_LINEUP_KEY)
        .agg(expr(f"int(ceil(count(finish) / {tile_size})) AS tiles"))
        .where("tiles > 1")
    )
    finishes = join_group_summary(finishes, large_lineups, _LINEUP_KEY).fillna(
        1, ["tiles"]
    )
    replicated_df = finishes.selectExpr(
        *_LINEUP_KEY,
        "driver_id AS driver_a",
        "finish AS finish_a",
        "explode(sequence(0, tiles - 1)) AS tile",
    )
    salted_df = finishes.selectExpr(
        *_LINEUP_KEY,
        "driver_id AS driver_b",
        "finish AS finish_b",
        "pmod(hash(driver_id), tiles) AS tile",
    )
    return (
        replicated_df.join(salted_df, [*_LINEUP_KEY, "tile"])
        .where("driver_a < driver_b")
        .groupBy("driver_a", "driver_b")
        .agg(
            count("*").alias("n_duels"),
            expr("count_if(finish_a < finish_b) AS a_ahead"),
            expr("count_if(finish_a > finish_b) AS b_ahead"),
            expr("count_if(finish_a = finish_b) AS n_tied"),
        )
    )


def teammate_components(results: DataFrame) -> DataFrame:
    """Assign each driver to a connected component of teammates, identified by its lowest driver ID.

    Each driver gets one edge to the lowest ID in the lineup, which avoids generating all pairs.
    """
    lineups = results.where(all_not_null([*_LINEUP_KEY, "driver_id"])).select(
        *_LINEUP_KEY, "driver_id"
    )
    min_ids = lineups.groupBy(*_LINEUP_KEY).agg(F.min("driver_id").alias("lower"))
    edges = join_group_summary(lineups, min_ids, _LINEUP_KEY).selectExpr(
        "driver_id AS node", "lower"
    )
    roots = connected_components(edges).withColumnRenamed("node", "driver_id")
    members = (
        results.select("driver_id")
        .where("driver_id IS NOT NULL")
        .distinct()
        .join(roots, "driver_id", "left")
        .selectExpr("driver_id", "coalesce(root, driver_id) AS component_id")
    )
    component_sizes = members.groupBy("component_id").agg(
        count("*").alias("component_size")
    )
    return join_group_summary(members, component_sizes, ["component_id"])
