import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from pitwall.operators.fixed_point import solve_fixed_point
from pitwall.operators.ratings import driver_car_effects, strength_ratings
from pitwall.operators.small_tables import from_rows
from pitwall.operators.teammates import head_to_head, teammate_components
from tests.helpers import collect_tuples

LINEUP_SCHEMA = "race_id bigint, constructor_id bigint, driver_id bigint"


def test_tiled_head_to_head_emits_each_pair_exactly_once(spark):
    finishes = {driver: driver % 7 for driver in range(30)}
    rows = [
        (1, 1, driver, finish + offset)
        for driver, finish in finishes.items()
        for offset in (0, 9)
    ]
    rows += [(1, None, 1, 1), (1, None, 2, 2), (1, 1, None, 1), (1, 1, 99, None)]
    duels_df = head_to_head(
        from_rows(spark, rows, f"{LINEUP_SCHEMA}, position_order bigint"), tile_size=4
    )
    assert collect_tuples(duels_df) == [
        (
            a,
            b,
            1,
            finishes[a] < finishes[b],
            finishes[a] > finishes[b],
            finishes[a] == finishes[b],
        )
        for a, b in combinations(finishes, 2)
    ]


def test_connected_components_handle_long_chains_and_isolated_drivers(spark):
    chain = random.Random(3).sample(range(100, 400), 300)
    rows = [
        (race, 1, driver)
        for race, pair in enumerate(pairwise(chain))
        for driver in pair
    ]
    rows += [(0, 2, driver) for driver in range(-20, 0)] * 2
    rows += [(None, 3, 50), (None, 3, 51), (1, None, 52), (1, None, 53), (1, 1, None)]
    assert collect_tuples(
        teammate_components(from_rows(spark, rows, LINEUP_SCHEMA))
    ) == [
        *((driver, -20, 20) for driver in range(-20, 0)),
        *((driver, driver, 1) for driver in range(50, 54)),
        *((driver, 100, 300) for driver in range(100, 400)),
    ]


def test_driver_car_effects_match_dense_ridge_solution_on_skewed_data(spark):
    rng = random.Random(4)
    valid_rows = [
        (rng.randrange(12), rng.randrange(4), rng.randint(1, 20)) for _ in range(900)
    ]
    valid_rows += [(0, 0, 2)] * 5000
    design = np.zeros((len(valid_rows), 16))
    for row_index, (driver, team, _) in enumerate(valid_rows):
        design[row_index, [driver, 12 + team]] = 1
    finishes = np.array([finish for *_, finish in valid_rows])
    centred = finishes - finishes.mean()
    effects = np.linalg.solve(design.T @ design + 20 * np.eye(16), design.T @ centred)

    invalid_rows = [(None, 1, 1), (77, None, 1), (78, 1, None)]
    schema = "driver_id bigint, constructor_id bigint, finish_position bigint"
    actual_rows = driver_car_effects(
        from_rows(spark, valid_rows + invalid_rows, schema)
    ).collect()
    assert len(actual_rows) == 16
    for entity_type, entity_id, n_results, expected_finish in actual_rows:
        index = entity_id if entity_type == "driver" else 12 + entity_id
        assert n_results == design[:, index].sum()
        assert expected_finish == pytest.approx(
            finishes.mean() + effects[index], abs=1e-6
        )


def test_strength_ratings_satisfy_likelihood_equations(spark):
    duels = [(1, 2, 300, 0), (2, 3, 40, 25), (1, 3, 2, 3), (3, 4, 0, 1), (8, 9, 5, 1)]
    ties_only_pair = (20, 21, 0, 0)
    schema = "driver_a bigint, driver_b bigint, a_ahead bigint, b_ahead bigint"
    ratings = strength_ratings(
        from_rows(spark, [*duels, ties_only_pair], schema)
    ).collect()
    strengths = {row.driver_id: row.strength for row in ratings}
    assert set(strengths) == {1, 2, 3, 4, 8, 9}
    for driver, n_duels, n_won, strength in ratings:
        opponents = [
            (strengths[a + b - driver], a_wins + b_wins)
            for a, b, a_wins, b_wins in duels
            if driver in (a, b)
        ]
        expected_wins = 20 * strength / (strength + 1) + sum(
            n * strength / (strength + opponent_strength)
            for opponent_strength, n in opponents
        )
        assert n_duels == sum(n for _, n in opponents)
        assert n_won + 10 == pytest.approx(expected_wins, rel=1e-6)


def test_solve_fixed_point_raises_on_non_convergence(spark):
    def divergent_update(state_df):
        return state_df.selectExpr("id", "x + 1 AS x")

    with pytest.raises(RuntimeError, match="No fixed point"):
        solve_fixed_point(
            spark.range(2), divergent_update, tolerance=1e-6, max_iterations=2
        )
