"""Tests for how much data jobs shuffle and cache."""

import threading

from pyspark.sql.functions import expr, lit

from pitwall import Archive
from pitwall.conventions import FEATURES, LABEL
from pitwall.models import selection
from pitwall.operators import features, master, parts, seasons
from pitwall.plans import cleaning_sql
from pitwall.sources.scratch import stage_in_buckets
from pitwall.streaming import results, runtime
from tests.archives import read_archive, write_table
from tests.comparison import assert_matches_sql
from tests.helpers import get_final_plan, collect_tuples


def test_replicates_lookup_to_matching_partitions_without_shuffling_key_partition_pairs(
    spark,
):
    df = spark.range(3000).selectExpr(
        "nullif(id % 40, 7) AS key", "pmod(hash(id), 200) AS _part"
    )
    lookup_df = spark.range(30).selectExpr("id AS key", "-id AS detail")
    lookup_df = lookup_df.union(lookup_df.where("key = 3"))
    result_df = parts._replicate_to_partitions(lookup_df, "key", df).select(
        "key", "_part", "detail"
    )
    assert collect_tuples(result_df) == collect_tuples(
        df.distinct().join(lookup_df, "key")
    )
    shuffles = [
        line
        for line in get_final_plan(result_df).splitlines()
        if "Exchange hash" in line
    ]
    assert shuffles and not any("_part#" in line for line in shuffles)


def test_large_batch_skips_lookup_prefiltering(
    spark, small_archive, monkeypatch, tmp_path
):
    monkeypatch.setattr(results, "_MAX_SMALL_BATCH_ROWS", 10)
    monkeypatch.setattr(results, "relevant_to", None)
    input_rows = read_archive(small_archive)["race_results"]
    write_table(tmp_path / "in" / "1.parquet", "race_results", input_rows)
    stream = runtime.read_arrivals(spark, str(tmp_path / "in"), "race_results")
    job = results.append_clean_master(
        stream, Archive(spark, small_archive), str(tmp_path / "out")
    )
    assert_matches_sql(job.wait(), cleaning_sql.CLEAN_MASTER, small_archive)


def test_bucketed_table_joins_without_shuffle_and_leaves_no_catalog_entry(spark):
    bucketed_df = stage_in_buckets(
        spark.range(5000).selectExpr("id AS key", "-id AS value"), "key", 3
    )
    batch_df = spark.range(0, 6000, 3).selectExpr("id AS wanted")
    joined_df = batch_df.join(bucketed_df.hint("merge"), expr("wanted = key"), "left")
    assert "Exchange hashpartitioning(key" not in get_final_plan(joined_df)
    assert joined_df.where("value = -wanted").count() == 1667
    assert spark.sql("SHOW TABLES LIKE 'pitwall_*'").isEmpty()


def test_models_are_fitted_sequentially_when_cache_limit_is_exceeded(
    spark, monkeypatch
):
    feature_exprs = (f"hash(id, '{name}') % 20 AS {name}" for name in FEATURES)
    label_expr = f"int(id % 5 = 0) AS {LABEL}"
    df = spark.range(0, 600, 1, 1).selectExpr(
        "2019 + id % 3 AS season", *feature_exprs, label_expr
    )
    thread_ids = set()
    original_fit = selection.fit_logistic

    def spy_fit(*args, **kwargs):
        thread_ids.add(threading.get_ident())
        return original_fit(*args, **kwargs)

    monkeypatch.setattr(selection, "fit_logistic", spy_fit)
    monkeypatch.setattr(selection, "_MAX_CACHED_ROWS_PER_CORE", 1)
    assert selection.walk_forward(df).where("model_auc IS NOT NULL").count() == 2
    assert len(thread_ids) == 1


def test_incremental_features_filter_history_to_season_entrants(
    spark, small_archive, monkeypatch
):
    df = features.feature_inputs(Archive(spark, small_archive))
    season_df = df.where("season = 2020")
    unmatched_counts = {}
    last_rows = seasons._last_rows

    def spy_last_rows(history_df, key, n):
        unmatched_counts[key] = history_df.join(
            season_df.select(key), key, "left_anti"
        ).count()
        return last_rows(history_df, key, n)

    monkeypatch.setattr(seasons, "_last_rows", spy_last_rows)
    history_cols = dict.fromkeys(features.HISTORY_COLUMNS, lit(0))
    seasons.build_incremental_features(
        season_df, df.where("season < 2020").withColumns(history_cols)
    )
    assert unmatched_counts == {"driver_id": 0, "constructor_id": 0}
