import numpy as np
import pytest

from pitwall.conventions import FEATURES, LABEL
from pitwall.models import selection
from pitwall.models.attributions import feature_contributions, feature_importance
from pitwall.models.calibration import add_calibrated_probability, calibrate
from pitwall.operators.small_tables import from_rows
from pitwall.operators.splitting import split_by_season
from pitwall.plans.features import feature_matrix
from pitwall.sources.scratch import stage


def make_training_rows() -> list[tuple]:
    """Generate training rows with nulls, duplicates and an outlier.

    The label depends on grid position and the last feature.
    """
    rng = np.random.default_rng(5)
    rows = []
    for result_id in range(6000):
        values = [
            float(rng.integers(1, 21)),
            *rng.normal(size=len(FEATURES) - 1).tolist(),
        ]
        label = int(rng.logistic() < 1 - 0.4 * values[0] + 1.5 * values[-1])
        season = [None, 1980, 1980, 2010, 2010, 2017, 2018, *range(2020, 2025)][
            result_id % 12
        ]
        values_with_nulls = [None if rng.random() < 0.03 else value for value in values]
        rows.append((result_id, season, *values_with_nulls, label))
    null_feature_rows = [
        (-1, season, *[None] * len(FEATURES), 0) for season in (2010, 2021)
    ]
    outlier_row = (-2, 2010, 20.0, 1e4, *[0.0] * 6, 0)
    return [*rows, *rows[:50], *null_feature_rows * 20, outlier_row]


@pytest.fixture(scope="module", params=["built", "sample"])
def matrix(request, spark, medium_archive):
    if request.param == "sample":
        return stage(feature_matrix(spark, medium_archive))
    feature_ddl = ", ".join(f"{name} double" for name in FEATURES)
    schema = f"result_id bigint, season bigint, {feature_ddl}, {LABEL} int"
    return stage(from_rows(spark, make_training_rows(), schema).coalesce(2))


@pytest.fixture(scope="module")
def train(matrix):
    return split_by_season(matrix)[0]


@pytest.fixture(scope="module")
def hold_out(matrix):
    return split_by_season(matrix)[1]


def local(df):
    return df.toArrow().to_pandas()


def newton_solution(data) -> np.ndarray:
    """Compute the baseline model's coefficients and intercept with Newton's method.

    The objective is class-balanced log loss with an L2 penalty on the coefficients.
    """
    values = data[list(FEATURES)].fillna(data[list(FEATURES)].mean()).to_numpy(float)
    labels = data[LABEL].to_numpy()
    design = np.column_stack(
        [(values - values.mean(0)) / values.std(0), np.ones(len(labels))]
    )
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * len(FEATURES) + [0.0])
    solution = np.zeros(len(FEATURES) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ solution))
        gradient = design.T @ (weights * (p - labels)) + penalty @ solution
        hessian = design.T * (weights * p * (1 - p)) @ design + penalty
        solution -= np.linalg.solve(hessian, gradient)
    return solution


def test_walk_forward_reports_fold_without_training_data(matrix):
    fold = selection.walk_forward(matrix.where("season = 2024")).first()
    assert (fold.test_season, fold.n_train, fold.model_auc) == (2024, 0, None)
    assert fold.grid_auc > 0.5
