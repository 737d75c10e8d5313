"""Streaming jobs over incoming race results."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
)

from pitwall.conventions import FEATURES, FORM_WINDOW, LABEL, RESULT_ORDER, SCORE
from pitwall.functions.missing import all_not_null
from pitwall.functions.racing import podium_flag
from pitwall.models.scoring import load_model, score
from pitwall.operators import master
from pitwall.operators.parts import choose_partition_count
from pitwall.operators.reports import podium_rate_by_grid
from pitwall.operators.small_tables import from_rows
from pitwall.session import run_concurrently
from pitwall.sources import files
from pitwall.sources.archive import Tables, normalize_missing
from pitwall.sources.scratch import stage_in_buckets
from pitwall.sources.versioned import AppendTable, KeyedTable
from pitwall.streaming.runtime import (
    RunningJob,
    Sink,
    near_to,
    relevant_to,
    sorted_for_lookups,
    start,
)

# A larger batch's keys are not broadcast, so semi-joining a lookup to them would add a shuffle.
_MAX_SMALL_BATCH_ROWS = 100_000

_PODIUM_RATES = """
    season bigint, grid_position bigint, n_starts bigint, n_podiums bigint, podium_rate double
"""
_DRIVER_FORM = """
    driver_id bigint, n_starts bigint, n_podiums bigint,
    latest array<struct<season bigint, round_no bigint, result_id bigint, position_order bigint>>,
    career_podium_rate double, last_result_id bigint, avg_finish_last5 double
"""


def append_clean_master(
    results: DataFrame, lookups: Tables, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Append incoming results to ``master_cleaned``, using the same joins as the batch job."""
    lookups = {
        name: lookups[name] for name in master.MASTER_INPUTS if name != "race_results"
    }
    lookups = _map_lookups(lookups, sorted_for_lookups)

    def build_clean_master(batch: DataFrame, tables: Tables) -> DataFrame:
        inputs = {**tables, "race_results": normalize_missing(batch)}
        return master.drop_unused(master.build_master(inputs))

    def transform_batch(batch: DataFrame) -> DataFrame:
        prune_lookup = (
            relevant_to if batch.count() <= _MAX_SMALL_BATCH_ROWS else near_to
        )
        return build_clean_master(
            batch, _map_lookups(lookups, partial(prune_lookup, batch=batch))
        )

    table_dir = files.join_path(output_dir, "master_cleaned")
    empty_results = from_rows(results.sparkSession, [], results.schema.toDDL())
    table = AppendTable(
        results.sparkSession,
        table_dir,
        build_clean_master(empty_results, lookups).schema,
    )
    return RunningJob(
        [start(results, [Sink(table, transform_batch)], interval)], table.read
    )


def maintain_podium_rates(
    results: DataFrame, races: DataFrame, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Maintain the ``podium_rates`` table, keyed by season and grid position.

    Batch counts are added to the twenty counters stored per season, so late data is never dropped.
    """
    keys = ["season", "grid_position"]
    table_dir = files.join_path(output_dir, "podium_rates")
    table = KeyedTable(results.sparkSession, table_dir, _PODIUM_RATES, keys)

    def merge_podium_counts(batch: DataFrame) -> DataFrame:
        return (
            podium_rate_by_grid(_join_race_columns(batch, races, "season"), "season")
            .unionByName(table.read())
            .groupBy(*keys)
            .agg(
                F.sum("n_starts").alias("n_starts"),
                F.sum("n_podiums").alias("n_podiums"),
                (F.sum("n_podiums") / F.sum("n_starts")).alias("podium_rate"),
            )
        )

    projected = results.select("race_id", "grid", "position_order")
    return RunningJob(
        [start(projected, [Sink(table, merge_podium_counts)], interval)], table.read
    )


def maintain_driver_form(
    results: DataFrame, races: DataFrame, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Maintain each driver's recent form and career podium rate in the ``driver_form`` table.

    Per-driver state is two counters and the five latest results in calendar order. These summaries
    can be merged in any order, and each batch is pre-aggregated into them before the shuffle.
    """
    table_dir = files.join_path(output_dir, "driver_form")
    table = KeyedTable(results.sparkSession, table_dir, _DRIVER_FORM, ["driver_id"])

    def merge_driver_form(batch: DataFrame) -> DataFrame:
        incoming = _build_driver_summaries(
            _join_race_columns(batch, races, "season", "round_no")
        )
        existing = relevant_to(table.read(), batch, ["driver_id"]).select(
            *incoming.columns
        )
        return _merge_driver_summaries(incoming.union(existing))

    projected = results.select("result_id", "race_id", "driver_id", "position_order")
    query = start(
        projected.where("driver_id IS NOT NULL"),
        [Sink(table, merge_driver_form)],
        interval,
    )
    return RunningJob([query], lambda: table.read().drop("n_podiums", "latest"))


def append_predictions(
    results: DataFrame,
    features: DataFrame,
    model_path: str,
    output_dir: str,
    interval: str | None = None,
) -> RunningJob:
    """Score incoming results using their stored features and append them to ``predictions``.

    A result without stored features is scored with missing values rather than dropped.
    """
    model = load_model(results.sparkSession, model_path)
    projected = features.select("result_id", "season", LABEL, *FEATURES)
    features = stage_in_buckets(
        projected, "result_id", choose_partition_count(projected, projected.count())
    )

    def predict(df: DataFrame) -> DataFrame:
        return score(model, df).select(
            "result_id", "season", LABEL, SCORE, "prediction"
        )

    def score_batch(batch: DataFrame) -> DataFrame:
        pruned_features = near_to(features, batch, ["result_id"])
        return predict(batch.join(pruned_features.hint("merge"), "result_id", "left"))

    table_dir = files.join_path(output_dir, "predictions")
    table = AppendTable(results.sparkSession, table_dir, predict(features).schema)
    query = start(results.select("result_id"), [Sink(table, score_batch)], interval)
    return RunningJob([query], table.read)


def _map_lookups(lookups: Tables, function: Callable[..., DataFrame]) -> Tables:
    """Apply ``function`` to each lookup table and its join ``keys`` concurrently."""
    calls = [
        partial(function, lookups[name], keys=master.LOOKUP_KEYS[name])
        for name in lookups
    ]
    return dict(zip(lookups, run_concurrently(lookups["races"].sparkSession, calls)))


def _join_race_columns(batch: DataFrame, races: DataFrame, *columns: str) -> DataFrame:
    """Inner-join the given race columns onto the batch, excluding races where any is null."""
    return batch.join(
        races.select("race_id", *columns).where(all_not_null(columns)), "race_id"
    )


def _build_driver_summaries(results: DataFrame) -> DataFrame:
    """Return one row of counters per driver, plus one row for each of their last five results."""
    counters = results.groupBy("driver_id").agg(
        count("*").alias("n_starts"), F.sum(podium_flag()).alias("n_podiums")
    )
    latest_first = Window.partitionBy("driver_id").orderBy(*map(desc, RESULT_ORDER))
    latest_results = (
        results.withColumn("age", row_number().over(latest_first))
        .where(col("age") <= FORM_WINDOW)
        .select(
            "driver_id", array(struct(*RESULT_ORDER, "position_order")).alias("latest")
        )
    )
    return counters.unionByName(latest_results, allowMissingColumns=True)


def _merge_driver_summaries(summaries: DataFrame) -> DataFrame:
    latest_first = sort_array(flatten(collect_list("latest")), asc=False)
    positions = array_compact("latest.position_order")
    position_sum = aggregate(positions, lit(0.0), lambda acc, position: acc + position)
    return (
        summaries.groupBy("driver_id")
        .agg(
            F.sum("n_starts").alias("n_starts"),
            F.sum("n_podiums").alias("n_podiums"),
            F.slice(latest_first, 1, FORM_WINDOW).alias("latest"),
        )
        .select(
            "*",
            expr("n_podiums / n_starts AS career_podium_rate"),
            expr("latest[0].result_id AS last_result_id"),
            try_divide(position_sum, array_size(positions)).alias("avg_finish_last5"),
        )
    )
