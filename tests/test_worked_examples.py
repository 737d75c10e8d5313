"""Test reports on a small archive against hand-computed expected values.

The archive includes two races in one round, a duplicate entry, a season without races, ties,
missing values and unmatched foreign keys. Results 1 and 4 each match two lookup rows, so join
fan-out duplicates them in the fact table.
"""

from math import log, sqrt

import pytest

from pitwall.cli import discover_commands
from tests.archives import write_archive
from tests.helpers import collect_tuples


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def log_loss(*probability_numerators: int) -> float:
    return -sum(log(numerator / 32) for numerator in probability_numerators) / len(
        probability_numerators
    )


TABLES = {
    "race_results": table(
        "result_id race_id driver_id constructor_id grid finish_position position_order points "
        "status_id",
        (1, 1, 1, 1, 1, 1, 1, 10, 1),
        (2, 1, 2, 1, 2, 2, 2, 6, 1),
        (3, 1, 3, 2, 3, 3, 3, 4, 1),
        (4, 2, 1, 1, 1, 1, 1, 10, 1),
        (5, 2, 3, 2, 0, None, 4, None, 2),
        (6, 3, 1, 1, 2, None, 5, 0, 3),
        (7, 3, 3, 2, 1, 1, 1, 10, 1),
        (8, 3, 3, 2, 1, 1, 1, 10, 1),
        (9, 4, 1, 1, 2, 2, 2, 6, 1),
        (10, 5, 1, 1, 20, 1, 1, 10, 1),
        (11, 5, 2, None, 1, None, None, None, 4),
        (12, 9, None, 2, None, None, 7, 0, 2),
    ),
    "races": table(
        "race_id series_id season round_no circuit_id",
        (1, 1, 2018, 1, 1),
        (2, 1, 2019, 1, 1),
        (3, 1, 2019, 2, 2),
        (4, 1, 2019, 2, 2),
        (5, 1, 2021, 1, 1),
    ),
    "drivers": table("driver_id driver_ref", (1, "ann"), (2, "NA"), (4, "unused")),
    "constructors": table("constructor_id constructor_ref", (1, "red"), (2, "blue")),
    "circuits": table(
        "circuit_id circuit_name country", (1, "Ring", "UK"), (2, r"\N", "NA")
    ),
    "statuses": table(
        "status_id status_text",
        *enumerate(["Finished", "Engine", "Engine", "engine", ""], 1)
    ),
    "qualifying": table(
        "race_id driver_id q3", (1, 1, "80"), (1, 1, "1:20"), (8, 8, "70")
    ),
    "driver_standings": table(
        "race_id driver_id points", (2, 1, 10), (2, 1, 9), (2, 4, 12), (3, 3, 20)
    ),
}
NO_HISTORY = (0, None, 0, None)
PODIUMS_OF_2019 = [1, 0, 0, 1, 1, 1]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    archive = write_archive(tmp_path_factory.mktemp("worked"), **TABLES)
    return lambda command_name: discover_commands()[command_name](spark, archive)


def assert_close(df, expected: list[tuple]) -> None:
    assert collect_tuples(df) == [pytest.approx(row) for row in expected]


def test_feature_drift(run):
    assert_close(
        run("feature_drift").where("feature IN ('grid_position', 'q3_seconds')"),
        [
            ("grid_position", 0, 0, 35 / 11, 10.5, 9 / 22),
            ("q3_seconds", 9 / 11, 1, 80, None, None),
        ],
    )


def test_standardize_features(run):
    standardized_df = run("standardize_features").where("result_id IN (1, 10, 12)")
    assert_close(
        standardized_df.select(
            "split_name", "result_id", "grid_position", "q3_seconds", "q1_seconds"
        ),
        [
            ("test", 10, 185 / sqrt(3472), None, None),
            *[("train", 1, -24 / sqrt(3472), 0, None)] * 2,
        ],
    )


def test_top_n_breaks_ties_at_cutoff(spark, tmp_path):
    status_texts = "b a B é A c".split()
    race_results = [
        {
            "result_id": i,
            "race_id": 1,
            "driver_id": driver_id,
            "position_order": i + 1,
            "status_id": i,
        }
        for i, driver_id in enumerate([None, 3, 1, 3, 2, 4])
    ]
    statuses = table("status_id status_text", *enumerate(status_texts))
    archive = write_archive(
        tmp_path, **TABLES | {"race_results": race_results, "statuses": statuses}
    )
    causes_df = discover_commands()["retirement_causes"](spark, archive)
    assert collect_tuples(causes_df, "rank_no") == [
        (2010, status, 1, 1 / 6, rank) for rank, status in enumerate("ABabc", 1)
    ]
    assert collect_tuples(
        discover_commands()["podium_pick_hit_rate"](spark, archive)
    ) == [(2018, 1, 3, 2, 2 / 3, 0)]
