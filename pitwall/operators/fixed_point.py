"""Fixed-point iteration over a DataFrame of unknowns, with the update step expressed as joins."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from pitwall.sources.scratch import RollingStage

Update = Callable[[DataFrame], DataFrame]

_HISTORY_SIZE = 20
# Rounding error keeps residuals from falling below roughly this fraction of the largest unknown.
_ROUNDING_NOISE = 1e-12


def solve_fixed_point(
    ids: DataFrame, update: Update, tolerance: float, max_iterations: int = 500
) -> DataFrame:
    """Iterate ``update`` on ``(id, x)`` from zero until all residuals are below ``tolerance``.

    Uses Anderson acceleration (Anderson, 1965): each iterate is the weighted combination of recent
    updates that minimizes the combined residual. This converges in tens of iterations where plain
    iteration can take thousands, as when a driver and team with many results always race together.
    The unknowns stay in a staged table; only the inner products of recent residuals (at most twenty
    per iteration) and the convergence metrics are collected.
    """
    state = ids.selectExpr("id", "0D AS x", "array() AS updates", "array() AS steps")
    gram_matrix = np.empty((0, 0))
    rolling_stage = RollingStage()
    for _ in range(max_iterations):
        updated_df = update(state.select("id", "x")).withColumnRenamed("x", "updated")
        history = rolling_stage.advance(
            state.join(updated_df, "id").selectExpr(
                "id",
                f"slice(array(updated) || updates, 1, {_HISTORY_SIZE}) AS updates",
                f"slice(array(updated - x) || steps, 1, {_HISTORY_SIZE}) AS steps",
            )
        )
        history_length = min(len(gram_matrix) + 1, _HISTORY_SIZE)
        max_magnitude, max_residual, *inner_products = history.selectExpr(
            "coalesce(max(abs(updates[0])), 0)",
            "coalesce(max(abs(steps[0])), 0)",
            *(f"sum(steps[0] * steps[{lag}])" for lag in range(history_length)),
        ).first()
        if max_residual < tolerance + _ROUNDING_NOISE * max_magnitude:
            return history.selectExpr("id", "updates[0] AS x")
        gram_matrix = np.pad(gram_matrix, (1, 0))[:history_length, :history_length]
        gram_matrix[0, :] = gram_matrix[:, 0] = inner_products
        weights_sql = ", ".join(
            f"{weight!r}D" for weight in _anderson_weights(gram_matrix)
        )
        terms_sql = f"zip_with(updates, array({weights_sql}), (update, weight) -> update * weight)"
        state = history.selectExpr(
            "*", f"aggregate({terms_sql}, 0D, (x, term) -> x + term) AS x"
        )
    raise RuntimeError(f"No fixed point within {max_iterations} iterations")


def _anderson_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights that sum to 1 and minimize the norm of the weighted sum of residuals."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix * np.outer(scale, scale) + 1e-12 * np.eye(len(scale))
    weights = scale * np.linalg.solve(cosines, scale)
    return (weights / weights.sum()).tolist()
