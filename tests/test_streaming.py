"""Streaming recovery tests: jobs restart after the first batch is written but not committed."""

from datetime import date

import pytest
from pitwall.plans import cleaning_sql, live
from pitwall.streaming.qualifying import maintain_pole_board
from pitwall.streaming.runtime import read_arrivals
from tests.archives import make_update, read_archive, write_archive, write_table
from tests.comparison import assert_matches_sql
from tests.helpers import session_settings, collect_tuples

RACES = [
    {"race_id": race_id, "season": 2020, "round_no": 10 - race_id}
    for race_id in range(1, 9)
]


@pytest.fixture
def run_with_a_stop(spark, tmp_path):
    """Ingest two files, deleting the checkpoint commit in between so Spark replays the first."""

    def run(job, table_name, first_batch, second_batch):
        input_dir = tmp_path / "arrivals"
        output_dir = tmp_path / "out"
        write_table(input_dir / "1.parquet", table_name, first_batch)
        assert not job(str(input_dir), str(output_dir)).isEmpty()
        commit_files = [
            *output_dir.glob("*/_progress/commits/0"),
            *output_dir.glob("*/_progress/commits/.0.crc"),
        ]
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        write_table(input_dir / "2.parquet", table_name, second_batch)
        return job(str(input_dir), str(output_dir))

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run


EARLY_MESSAGES = [
    make_update(1, 20, "upsert", 1, grid=1),
    make_update(2, 20, "delete", 2, grid=2),
    make_update(3, 20, "review", 3),
]
LATE_MESSAGES = [
    EARLY_MESSAGES[0],
    make_update(4, 1, "upsert", 2, grid=4),
    make_update(5, 20, "upsert", 1, grid=5),
    make_update(6, None, "upsert", 1),
]


def test_result_upserts_ignore_stale_and_duplicate_messages(
    spark, run_with_a_stop, tmp_path
):
    def run_job(input_dir, output_dir):
        return live.stream_result_upserts(spark, input_dir, output_dir)

    result_df = run_with_a_stop(
        run_job, "result_updates", EARLY_MESSAGES, LATE_MESSAGES
    )
    assert collect_tuples(
        result_df.select("result_id", "update_id", "is_deleted", "grid", "n_messages")
    ) == [
        (1, 5, False, 5, 2),
        (2, 2, True, None, 2),
    ]
    quarantine_df = spark.read.parquet(
        *map(str, (tmp_path / "out" / "quarantine").glob("0*"))
    )
    assert collect_tuples(quarantine_df.select("update_id", "reason")) == [
        (3, "unknown change_kind"),
        (6, "no issued_at"),
    ]


def test_update_activity_deduplicates_messages_and_groups_by_stored_date(
    spark, run_with_a_stop
):
    def run_job(input_dir, output_dir):
        return live.stream_update_activity(spark, input_dir, output_dir)

    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        result_df = run_with_a_stop(
            run_job, "result_updates", EARLY_MESSAGES, LATE_MESSAGES
        )
    assert collect_tuples(result_df) == [
        (date(2024, 3, 1), 1, 1, 1, 0, 0),
        (date(2024, 3, 20), 5, 4, 2, 1, 1),
    ]


def test_streaming_fact_table_matches_batch_output(
    spark, run_with_a_stop, awkward_archive
):
    def run_job(input_dir, output_dir):
        return live.stream_clean_master(spark, input_dir, awkward_archive, output_dir)

    race_results = read_archive(awkward_archive)["race_results"]
    result_df = run_with_a_stop(
        run_job, "race_results", race_results[1::2], race_results[::2]
    )
    assert_matches_sql(result_df, cleaning_sql.CLEANED_ROWS, awkward_archive)


def test_podium_rates_aggregate_across_batches(spark, run_with_a_stop, tmp_path):
    archive = write_archive(tmp_path / "archive", races=RACES)

    def run_job(input_dir, output_dir):
        return live.stream_podium_rate_by_grid(spark, input_dir, archive, output_dir)

    def make_result(race_id, grid, finish):
        return {"race_id": race_id, "grid": grid, "position_order": finish}

    first_batch = [make_result(1, 1, 1), make_result(1, 0, 3), make_result(99, 1, 1)]
    second_batch = [make_result(2, 20, None), make_result(2, 21, 1)]
    assert collect_tuples(
        run_with_a_stop(run_job, "race_results", first_batch, second_batch)
    ) == [
        (2020, 1, 1, 1, 1.0),
        (2020, 20, 2, 1, 0.5),
    ]


def test_driver_form_uses_calendar_order_not_arrival_order(
    spark, run_with_a_stop, tmp_path
):
    archive = write_archive(tmp_path / "archive", races=RACES)

    def run_job(input_dir, output_dir):
        return live.stream_driver_form(spark, input_dir, archive, output_dir)

    finish_by_race = {1: 1, 2: None, 3: 3, 4: 4, 5: 8, 6: 2, 7: 20, 99: 1}
    race_results = [
        {
            "result_id": race_id,
            "race_id": race_id,
            "driver_id": 1,
            "position_order": finish,
        }
        for race_id, finish in finish_by_race.items()
    ]
    new_driver_result = {"result_id": 50, "race_id": 1, "driver_id": 2}
    result_df = run_with_a_stop(
        run_job,
        "race_results",
        race_results[::2],
        [*race_results[1::2], new_driver_result],
    )
    assert collect_tuples(result_df) == [(1, 7, 3 / 7, 1, 4.0), (2, 1, 0.0, 50, None)]


def make_lap(race_id, driver_id, q3) -> dict:
    return {"race_id": race_id, "driver_id": driver_id, "q3": q3}


def test_running_job_output_is_readable_between_batches(spark, tmp_path):
    write_table(tmp_path / "in" / "1.parquet", "qualifying", [make_lap(1, 1, "80")])
    stream_df = read_arrivals(spark, str(tmp_path / "in"), "qualifying")
    job = maintain_pole_board(stream_df, str(tmp_path / "out"), interval="1 second")
    try:
        job.queries[0].processAllAvailable()
        assert collect_tuples(job.read()) == [(1, 1, 80.0, 1, None)]
        assert job.queries[0].isActive
    finally:
        job.stop()
