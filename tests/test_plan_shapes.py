"""Tests for the physical plans Spark chooses when tables are too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from pitwall import Archive
from pitwall.operators import features, master
from pitwall.operators.timeline import add_file_row_numbers
from pitwall.plans import evaluation, exploration
from pitwall.plans import features as feature_plans
from pitwall.sources.schemas import RAW_TABLES
from tests.helpers import get_final_plan, session_settings


@pytest.fixture(autouse=True)
def as_if_large(spark, small_partitions):
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with session_settings(spark, thresholds):
        yield


@pytest.fixture
def hot_results(spark):
    """Return skewed race results in which half the rows share one race, driver and team."""
    exprs = {
        name: (
            f"if(id % 2 = 0, 1, hash(id, '{name}'))"
            if name.endswith("_id")
            else "hash(id)"
        )
        for name in RAW_TABLES["race_results"]
    }
    return spark.range(0, 40_000, 1, 8).selectExpr(
        *(
            f"{dtype}({exprs[name]}) AS {name}"
            for name, dtype in RAW_TABLES["race_results"].items()
        )
    )


def test_all_fact_table_joins_use_skew_join(spark, small_archive, hot_results):
    tables = Archive(spark, small_archive).load() | {"race_results": hot_results}
    assert (
        get_final_plan(master.build_master(tables)).count("SortMergeJoin(skew=true)")
        == 6
    )


def count_rows_per_task(df, condition: str) -> list[int]:
    """Count the rows matching ``condition`` in each output partition."""
    tagged_df = df.withColumn("task", spark_partition_id()).withColumn(
        "hot", F.expr(condition)
    )
    return tagged_df.toArrow().to_pandas().groupby("task").hot.sum().tolist()


@pytest.mark.parametrize(
    ("name", "join"),
    [
        ("qualifying", master.join_qualifying),
        ("driver_standings", master.join_driver_standings),
        ("constructor_standings", master.join_constructor_standings),
    ],
)
def test_hot_key_on_either_join_side_is_split_across_tasks(
    spark, hot_results, name, join
):
    def make_lookup(expr: str):
        columns = (
            f"{dtype}({expr}) AS {column}" for column, dtype in RAW_TABLES[name].items()
        )
        return spark.range(0, 30_000, 1, 8).selectExpr(*columns)

    keys = ("result_id", *master.LOOKUP_KEYS[name])
    results_df = spark.range(100).selectExpr(
        *(f"nullif(id, 50) AS {key}" for key in keys)
    )
    joined_df = join(results_df, make_lookup("if(id >= 10000 AND id % 2 = 0, 1, id)"))
    assert joined_df.count() == 10_100
    row_counts = count_rows_per_task(joined_df, "race_id <=> 1")
    assert sum(row_counts) == 10_001 > 2 * max(row_counts)
    row_counts = count_rows_per_task(
        join(hot_results, make_lookup("id")), "race_id <=> 1"
    )
    assert sum(row_counts) == 20_000 > 2 * max(row_counts)


def test_lap_time_reports_aggregate_both_sides_before_joining(
    spark, small_archive, hot_results
):
    qualifying_df = spark.range(30_000).selectExpr(
        "1L AS race_id",
        "1L AS driver_id",
        "'80' AS q1",
        "'' AS q2",
        "if(id < 5, '79', '') AS q3",
    )
    tables = {name: df.limit(0) for name, df in Archive(spark, small_archive).items()}
    tables |= {"race_results": hot_results, "qualifying": qualifying_df}
    weighted_df = master.weighted_lap_times(tables)
    hot_key_df = weighted_df.where("race_id = 1").select("q3_seconds", master.COPIES)
    assert dict(hot_key_df.collect()) == {79: 20_000 * 5, None: 20_000 * 29_995}


def test_team_best_finish_uses_skew_join_instead_of_window(hot_results):
    plan = get_final_plan(features.add_team_best_finish(hot_results))
    assert "SortMergeJoin(skew=true)" in plan
    assert "Window" not in plan


def test_count_reports_prune_lookups_to_join_keys(spark, small_archive):
    plan = get_final_plan(exploration.class_balance(spark, small_archive))
    scanned = set(
        re.findall(r"\w+(?=#)", " ".join(re.findall(r"FileScan parquet \[.*?]", plan)))
    )
    assert scanned == {"race_id", "driver_id", "constructor_id", "position_order"}


def test_top_picks_apply_window_group_limit_before_shuffle(spark, small_archive):
    plan = get_final_plan(evaluation.podium_pick_hit_rate(spark, small_archive))
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


def test_feature_windows_partition_by_block_and_avoid_python_udfs(
    spark, awkward_archive
):
    plan = get_final_plan(feature_plans.feature_matrix(spark, awkward_archive))
    for key in ("driver_id", "constructor_id"):
        assert re.search(rf"Exchange hashpartitioning\({key}#\w+, _block_{key}#", plan)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_fact_table_shuffles_results_once(spark, medium_archive):
    plan = get_final_plan(master.build_master(Archive(spark, medium_archive)))
    assert "hashpartitioning(race_id" not in plan
    assert plan.count("Exchange shufflepartitionidpassthrough") == len(
        master.MASTER_INPUTS
    )


def test_race_aggregate_join_reuses_constructor_shuffle(spark, medium_archive):
    plan = get_final_plan(feature_plans.feature_matrix(spark, medium_archive))
    assert not re.search(r"Exchange hashpartitioning\(.*coalesce\(constructor_id", plan)
    assert "Exchange hashpartitioning(constructor_id" not in plan


def test_add_file_row_numbers_avoids_shuffle(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "xxhash64(id) AS noise"
    ).write.parquet(path)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        numbered_df = add_file_row_numbers(spark.read.parquet(path))
        assert "hashpartitioning" not in get_final_plan(numbered_df)
    assert numbered_df.where("seq_no != id + 1").isEmpty()
