"""Tests for batch job outputs and rerun behaviour."""

from pathlib import Path

import pyarrow.parquet
import pytest

from pitwall import cli
from pitwall.plans import (
    audits,
    diagnostics,
    exploration,
    exploration_sql,
    loading,
    training,
)
from tests.archives import write_archive, write_table
from tests.comparison import assert_matches_sql
from tests.helpers import pairwise_auc, collect_tuples


def list_part_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("part-*"))


def test_exploration_rerun_overwrites_previous_output(spark, small_archive, tmp_path):
    exploration.exploration_report(spark, small_archive, str(tmp_path / "out"))
    new_archive = write_archive(
        tmp_path / "in", race_results=[{"result_id": 1, "grid": 0}]
    )
    exploration.exploration_report(spark, new_archive, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").iterdir())) == 8
    saved_df = spark.read.parquet(str(tmp_path / "out" / "podium_rate_by_grid"))
    assert_matches_sql(saved_df, exploration_sql.PODIUM_RATE_BY_GRID, new_archive)


@pytest.mark.usefixtures("small_partitions")
def test_chronological_results_are_sorted_across_part_files(
    spark, awkward_archive, tmp_path
):
    n_rows = loading.chronological_results(
        spark, awkward_archive, str(tmp_path)
    ).count()
    tables = map(pyarrow.parquet.read_table, list_part_files(tmp_path))
    seq_nos_per_file = [table["seq_no"].to_pylist() for table in tables]
    assert sum(seq_nos_per_file, []) == list(range(1, n_rows + 1))
    assert max(map(len, seq_nos_per_file)) < n_rows / 4


def test_audit_counts_match_quarantined_rows(spark, awkward_archive, tmp_path):
    outcomes_df = audits.lap_time_audit(spark, awkward_archive, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "lap_time_quarantine"))
    assert quarantine_df.columns == [
        "race_id",
        "driver_id",
        "session_name",
        "raw_text",
        "outcome",
    ]
    assert collect_tuples(quarantine_df.groupBy("session_name", "outcome").count()) == [
        row[:3]
        for row in collect_tuples(outcomes_df)
        if row[1] in ("malformed", "extra_colons")
    ]

    seasons = audits.standings_timing_audit(
        spark, awkward_archive, str(tmp_path)
    ).collect()
    unexplained_df = spark.read.parquet(str(tmp_path / "unexplained_standings"))
    assert {"points", "points_before", "points_after"} <= set(unexplained_df.columns)
    assert unexplained_df.count() == sum(season.n_neither for season in seasons) > 0


def test_temporal_split_writes_train_and_test_partitions(
    spark, small_archive, tmp_path
):
    diagnostics.temporal_split(
        spark, small_archive, str(tmp_path), first_test_season=2023
    )
    train_seasons, test_seasons = (
        set(pyarrow.parquet.read_table(path)["season"].to_pylist())
        for path in (
            tmp_path / "split" / f"split_name={split}" for split in ("train", "test")
        )
    )
    assert (max(train_seasons), test_seasons) == (2022, {2023, 2024})


def test_pre_race_picks_outperform_grid_baseline(spark, medium_archive):
    picks = training.pre_race_podium_picks(spark, medium_archive).toArrow().to_pandas()
    grid_auc = pairwise_auc(picks.is_podium, -picks.grid_position.fillna(20))
    assert pairwise_auc(picks.is_podium, picks.p_podium) > grid_auc + 0.005
    assert set(picks.groupby("race_id").is_pick.sum()) == {3}
    assert picks.season.min() == 2020


def test_cli_runs_query_and_saves_result(spark, small_archive, tmp_path, capsys):
    cli.main(["--save", str(tmp_path / "saved"), "class_balance", small_archive])
    assert "proportion" in capsys.readouterr().out
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    assert_matches_sql(saved_df, exploration_sql.CLASS_BALANCE, small_archive)


def test_cli_arguments_match_function_signatures():
    parse = cli.build_parser().parse_args
    args = parse(["add_season", "archive", "out", "2024"])
    assert (args.data_dir, args.output_dir, args.season) == ("archive", "out", 2024)
    assert (
        parse(["temporal_split", "a", "--first-test-season", "2010"]).first_test_season
        == 2010
    )
