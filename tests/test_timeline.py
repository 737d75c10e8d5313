import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from pitwall.operators.small_tables import from_rows
from pitwall.operators.timeline import MIN_HOT_ROWS_SETTING, TrailingAggregate, Timeline
from tests.helpers import get_final_plan, session_settings, collect_tuples

SCHEMA = "key bigint, time bigint, id bigint, value bigint"
ORDER = ["time", "id"]


def make_rows(n_rows: int, hot_key: int | None) -> list[tuple]:
    """Generate skewed rows: about a third share `hot_key` and about half share a time.

    Every column except `id` can be null.
    """
    rng = random.Random(n_rows)
    return [
        (
            hot_key if rng.random() < 1 / 3 else rng.randrange(2, 40),
            rng.choice([None, 5, 5, rng.randrange(10)]),
            row_id,
            rng.choice([None, *range(5)]),
        )
        for row_id in range(n_rows)
    ]


def position(row: tuple) -> tuple:
    return tuple(part for value in row[:3] for part in (value is None, value))


def brute_force_history(rows: list[tuple]) -> list[tuple]:
    history, expected = defaultdict(list), []
    for key, _, row_id, value in sorted(rows, key=position):
        window_values = [
            prior_value for prior_value in history[key][-3:] if prior_value is not None
        ]
        mean = sum(window_values) / len(window_values) if window_values else None
        previous = history[key][-1] if history[key] else None
        expected.append(
            (row_id, mean, previous, len(history[key]), sum(filter(None, history[key])))
        )
        history[key].append(value)
    return sorted(expected)


def collect_history(timeline: Timeline, df) -> list[tuple]:
    trailing_aggs = {
        "mean": TrailingAggregate("value", 3),
        "previous": TrailingAggregate("value", 1, "first"),
    }
    running_sums = {"count": lit(1), "total": col("value")}
    return collect_tuples(
        timeline.add_history(df, trailing_aggs, running_sums).select(
            "id", *trailing_aggs, *running_sums
        ),
        "id",
    )


@pytest.mark.usefixtures("small_partitions")
@pytest.mark.parametrize("hot_key", [1, None])
def test_hot_key_is_split_into_small_blocks_with_exact_results(spark, hot_key):
    rows = make_rows(6000, hot_key)
    df = from_rows(spark, rows, SCHEMA)
    timeline = Timeline.measure(df, "key", ORDER)
    assert timeline.hot_keys == (hot_key,)

    blocks_df = timeline.cut(df)
    block_sizes_df = blocks_df.groupBy("key", timeline.block).count()
    assert block_sizes_df.agg(F.max("count")).first()[0] < len(rows) / 8
    assert collect_history(timeline, blocks_df) == brute_force_history(rows)


@search(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 59), min_size=10, max_size=80))
def test_results_are_independent_of_block_boundaries(spark, boundary_indices):
    rows = [(1 if key == 1 else None, *rest) for key, *rest in make_rows(60, 1)]
    boundaries = [position(rows[index]) for index in boundary_indices]
    rows_with_block = [
        (*row, 1 + sum(boundary <= position(row) for boundary in boundaries))
        for row in rows
    ]
    timeline = Timeline("key", ORDER, hot_keys=(1, None))
    df = from_rows(spark, rows_with_block, f"{SCHEMA}, {timeline.block} int")
    assert collect_history(timeline, df) == brute_force_history(rows)


def test_key_below_min_row_threshold_is_not_hot(spark):
    df = from_rows(spark, make_rows(600, 1), SCHEMA)
    with session_settings(spark, {MIN_HOT_ROWS_SETTING: "300"}):
        assert Timeline.measure(df, "key", ORDER).hot_keys == ()


def test_plan_without_hot_keys_has_one_shuffle_and_no_join(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("id % 50 AS key", "id AS time", "id")
    timeline = Timeline.measure(df, "key", ORDER)
    plan = get_final_plan(
        timeline.add_history(df, {"mean": TrailingAggregate("id", 5)}, {"n": lit(1)})
    )
    assert not timeline.hot_keys
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


@pytest.mark.usefixtures("small_partitions")
def test_numbered_rows_are_globally_sorted_and_use_all_partitions(spark):
    rows = make_rows(2000, 1)
    numbered_df = Timeline.number_rows(from_rows(spark, rows, SCHEMA), ["key", *ORDER])
    actual_rows = numbered_df.select("id", "seq_no", spark_partition_id()).collect()
    assert [row.id for row in actual_rows] == [
        row[2] for row in sorted(rows, key=position)
    ]
    assert [row.seq_no for row in actual_rows] == list(range(1, 2001))
    assert {row[2] for row in actual_rows} == set(range(8))
