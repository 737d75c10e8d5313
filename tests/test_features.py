import pytest
from pitwall.operators import features
from pitwall.operators.features import CAREER_RATE, DRIVER_FORM, TEAM_FORM
from pitwall.operators.small_tables import from_rows
from pitwall.operators.splitting import split_by_season, split_summary
from tests.helpers import column, collect_tuples

SCHEMA = """
    result_id bigint, race_id bigint, season bigint, round_no bigint, driver_id bigint,
    constructor_id bigint, grid bigint, position_order bigint, q3_seconds double,
    points_driver_standing double
"""
# Race IDs are not chronological, team 100 has two cars, and result 6 has a null finish position.
ROWS = [
    (1, 30, 2019, 1, 1, 100, 1, 1, 80.0, 25),
    (2, 30, 2019, 1, 2, 100, 2, 4, 80.5, 12),
    (3, 30, 2019, 1, 3, 200, 0, 3, None, 15),
    (4, 10, 2019, 2, 1, 100, 3, 5, 91.25, 35),
    (5, 10, 2019, 2, 2, 100, 1, 2, 90.0, 30),
    (6, 10, 2019, 2, 3, 200, 22, None, None, None),
    (7, 20, 2020, 1, 1, 100, None, 6, None, 8),
    (8, 20, 2020, 1, 2, 100, 4, 8, None, 4),
    (9, 20, 2020, 1, 3, 200, 2, 1, None, 25),
    (10, 40, 2020, 2, 1, 100, 2, 3, 70.25, 23),
    (11, 40, 2020, 2, 2, 100, 5, 7, 71.0, 10),
    (12, 40, 2020, 2, 3, 200, 1, 2, 70.0, 43),
]
EXPECTED_FEATURES = {
    "is_podium": [1, 0, 1, 0, 1, 0, 0, 0, 1, 1, 0, 1],
    "grid_position": [1, 2, 20, 3, 1, 22, None, 4, 2, 2, 5, 1],
    DRIVER_FORM: [None, None, None, 1, 4, 3, 3, 3, 3, 4, 14 / 3, 2],
    TEAM_FORM: [None, 1, None, 1, 4 / 3, 3, 1.5, 2.4, 3, 3.4, 3.8, 2],
    CAREER_RATE: [None, None, None, 1, 0, 1, 0.5, 0.5, 0.5, 1 / 3, 1 / 3, 2 / 3],
    "q3_gap_to_pole": [0, 0.5, None, 1.25, 0, None, None, None, None, 0.25, 1, 0],
    "points_gap_to_leader": [0, 13, 10, 0, 5, None, 17, 21, 0, 20, 33, 0],
}


@pytest.fixture
def entries(spark):
    return from_rows(spark, ROWS, SCHEMA)


def test_add_features_matches_expected_values(entries):
    features_df = features.add_features(entries)
    assert features_df.columns == [*entries.columns, *EXPECTED_FEATURES]
    rows = features_df.orderBy("result_id").collect()
    assert {
        name: [row[name] for row in rows] for name in EXPECTED_FEATURES
    } == EXPECTED_FEATURES


@pytest.mark.parametrize(
    ("add", "name"),
    [
        (features.add_podium_label, "is_podium"),
        (features.add_grid_position, "grid_position"),
        (features.add_driver_form, DRIVER_FORM),
        (features.add_constructor_form, TEAM_FORM),
        (features.add_career_podium_rate, CAREER_RATE),
        (features.add_gap_to_pole, "q3_gap_to_pole"),
        (features.add_gap_to_leader, "points_gap_to_leader"),
    ],
)
def test_individual_feature_matches_expected_values(entries, add, name):
    assert column(add(entries), name) == EXPECTED_FEATURES[name]


def test_future_races_do_not_leak_into_earlier_features(spark):
    later = [
        (0, 5, 2021, 1, 1, 100, 1, 19, 1.0, 999),
        (-1, None, None, None, 2, 100, 1, 1, 1.0, 9),
    ]
    features_df = features.add_features(
        from_rows(spark, later + ROWS[::-1], SCHEMA).repartition(3)
    )
    rows = features_df.where("result_id > 0").orderBy("result_id").collect()
    assert {
        name: [row[name] for row in rows] for name in EXPECTED_FEATURES
    } == EXPECTED_FEATURES


def test_window_size_is_configurable(entries):
    last_finish = [None, None, None, 1, 4, 3, 5, 2, None, 6, 8, 1]
    assert column(features.add_features(entries, window=1), DRIVER_FORM) == last_finish


def test_string_positions_are_cast_to_numbers(spark):
    rows = [(1, "0", "3.0"), (2, "pit", "DNF"), (3, "7", "4")]
    df = from_rows(spark, rows, "result_id int, grid string, position_order string")
    df = features.add_grid_position(features.add_podium_label(df))
    assert collect_tuples(df) == [
        (1, 0, 3, 1, 20),
        (2, None, None, 0, None),
        (3, 7, 4, 0, 7),
    ]


@pytest.mark.usefixtures("small_partitions")
def test_large_duplicate_group_is_ordered_consistently_for_driver_and_team(spark):
    duplicated_df = from_rows(spark, ROWS + [ROWS[9]] * 300, SCHEMA).repartition(5)
    df = features.add_features(duplicated_df, keep_history=True).where("result_id = 10")
    rows = collect_tuples(
        df.select("prior_starts", DRIVER_FORM, TEAM_FORM), "prior_starts"
    )
    assert [row[0] for row in rows] == list(range(3, 304))
    assert rows[:3] == [(3, 4, 3.4), (4, 3.75, 3.8), (5, 3.6, 4)]
    assert {row[1:] for row in rows[5:]} == {(3, 3)}


def test_split_excludes_rows_with_null_season(spark):
    df = from_rows(
        spark, [*ROWS, (13, 99, None, None, 1, 100, 1, 1, None, None)], SCHEMA
    )
    labelled_df = features.add_podium_label(df)
    train_df, test_df = split_by_season(labelled_df)
    assert column(train_df, "result_id") == [1, 2, 3, 4, 5, 6]
    assert column(test_df, "result_id") == [7, 8, 9, 10, 11, 12]
    assert collect_tuples(split_summary(labelled_df, first_test_season=2030)) == [
        ("test", 0, 2030, None, None),
        ("train", 12, 2019, 2029, 0.5),
    ]
