import datetime
from types import SimpleNamespace

import pyarrow.parquet
import pytest

from pitwall import Archive
from pitwall.operators.small_tables import from_rows
from pitwall.plans import loading, loading_sql
from pitwall.session import run_concurrently
from pitwall.sources import files
from pitwall.sources.csv_tables import read_csv, write_csv
from pitwall.sources.outputs import publish, read_published
from pitwall.sources.schemas import TABLES
from pitwall.sources.scratch import (
    CHECKPOINT_SETTING,
    RollingStage,
    ensure_checkpoint_dir,
    stage,
    stage_result,
    temporary_stages,
)
from tests.archives import EDGE_CASE_TEXTS, write_archive
from tests.comparison import assert_matches_sql
from tests.helpers import collect_tuples


def test_csv_round_trip_preserves_schema_and_data(spark, tmp_path):
    rows = [
        (text, 2**62 + i, 0.1 + i / 3, text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows.append((None, -1, None, None))
    df = from_rows(
        spark, rows, "race_name string, result_id bigint, points double, dob string"
    )
    write_csv(df, str(tmp_path / "table"))
    reloaded_df = read_csv(spark, str(tmp_path / "table"))
    assert reloaded_df.dtypes == df.dtypes
    assert collect_tuples(reloaded_df, "result_id") == collect_tuples(df, "result_id")


def test_full_archive_round_trips_through_csv(spark, awkward_archive, tmp_path):
    source = Archive(spark, awkward_archive)
    for name in source:
        write_csv(
            source.as_stored(name), str(tmp_path / f"{name}.csv"), null_text=r"\N"
        )
    report = loading.load_report(spark, str(tmp_path))
    assert_matches_sql(report, loading_sql.LOAD_REPORT, awkward_archive)


def test_csv_columns_resolve_by_header_and_unknown_columns_are_preserved(
    spark, tmp_path
):
    (tmp_path / "statuses.csv").write_bytes(
        b'status_text,my.note,status_id\r\n"a ""q"" b",kept,5.0\r\n"\\N",NA,x\r\n"",,7\r\n'
    )
    statuses = Archive(spark, str(tmp_path))["statuses"]
    assert statuses.columns == ["status_text", "my.note", "status_id"]
    assert collect_tuples(statuses, "status_id") == [
        (None, None, None),
        ('a "q" b', "kept", 5),
        (None, None, 7),
    ]


def test_camel_case_columns_are_mapped_to_schema_names(spark, tmp_path):
    (tmp_path / "results.csv").write_text(
        "resultId,position,positionOrder,rank\n1,\\N,4,2\n"
    )
    (tmp_path / "races.csv").write_text(
        "raceId,year,round,name,date\n1,2009,2,Cup,2009-03-29\n"
    )
    archive = Archive(spark, str(tmp_path))
    assert archive["race_results"].first().asDict() == {
        "result_id": 1,
        "finish_position": None,
        "position_order": 4,
        "rank": "2",
    }
    assert archive["races"].columns == [
        "race_id",
        "season",
        "round_no",
        "race_name",
        "race_date",
    ]
    assert archive["races"].first().race_date == datetime.date(2009, 3, 29)


def test_parquet_columns_resolve_by_name_and_missing_column_raises(spark, tmp_path):
    path = tmp_path / "driver_standings.parquet"
    columns = {
        "wins": ["2.00"],
        "raceId": [1],
        "driverId": [2],
        "points": [3],
        "position": [4],
    }
    pyarrow.parquet.write_table(pyarrow.table(columns), path)
    standings = Archive(spark, str(tmp_path))["driver_standings"]
    assert standings.dtypes == list(TABLES["driver_standings"].items())
    assert collect_tuples(standings) == [(1, 2, 3.0, 4, 2)]

    pyarrow.parquet.write_table(pyarrow.table(columns).drop_columns("points"), path)
    with pytest.raises(ValueError, match="driver_standings.parquet lacks .* points"):
        Archive(spark, str(tmp_path)).load(["driver_standings"])


def test_missing_table_error_includes_path(spark, tmp_path):
    archive_dir = write_archive(tmp_path)
    (tmp_path / "drivers.parquet").unlink()
    for query in (loading.load_report, loading.master_table):
        with pytest.raises(FileNotFoundError, match=f"{archive_dir}/drivers.csv"):
            query(spark, archive_dir)


@pytest.mark.parametrize("name", ["report", "report.csv"])
def test_publish_overwrites_existing_table_but_not_unrelated_files(
    spark, tmp_path, name
):
    for n_rows in (3, 1):
        publish(spark.range(n_rows).toDF("result_id"), str(tmp_path), name)
    assert collect_tuples(read_published(spark, str(tmp_path / name))) == [(0,)]

    unrelated_file = tmp_path / name / "notes.txt"
    unrelated_file.write_text("not a table")
    with pytest.raises(FileExistsError, match="notes.txt"):
        publish(spark.range(2), str(tmp_path), name)
    assert unrelated_file.exists()


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    staged_df = stage(spark.range(3))
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path for path in staged_df.inputFiles()
    )
    assert staged_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_rolling_stage_retains_only_latest_table(spark):
    rolling_stage = RollingStage()
    first_df = rolling_stage.advance(spark.range(3))
    second_df = rolling_stage.advance(first_df.selectExpr("id * 2 AS id"))
    assert collect_tuples(second_df) == [(0,), (2,), (4,)]
    assert not any(files.exists(spark, path) for path in first_df.inputFiles())


def test_job_cleans_up_only_its_own_staged_tables(spark):
    def files_exist(df):
        return all(files.exists(spark, path) for path in df.inputFiles())

    @stage_result
    def run_job():
        intermediate_dfs.extend(run_concurrently(spark, [lambda: stage(existing_df)]))
        return intermediate_dfs[0]

    existing_df = stage(spark.range(3))
    intermediate_dfs = []
    original_conf = spark.conf.getAll
    with temporary_stages():
        result_df = run_job()
        assert (result_df.count(), files_exist(intermediate_dfs[0])) == (3, False)
    assert (files_exist(existing_df), files_exist(result_df)) == (True, False)
    assert spark.conf.getAll == original_conf
