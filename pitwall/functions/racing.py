"""Row-level racing rules."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, nanvl, when

from pitwall.conventions import BACK_OF_GRID, DECISION_THRESHOLD, PODIUM_PLACES, SCORE


def podium_flag(
    finish_col: str = "position_order", places: int = PODIUM_PLACES
) -> Column:
    """Return 1 for a podium finish, otherwise 0. A null finishing position returns 0."""
    return when(col(finish_col) <= places, 1).otherwise(0)


def starting_position(back_of_grid: int = BACK_OF_GRID) -> Column:
    """Return the starting position, mapping pit-lane starts to the back of the grid."""
    grid = col("grid")
    return when(grid == 0, back_of_grid).otherwise(grid)


def score_or_null() -> Column:
    """Return the score with NaN replaced by null. All metrics rank null scores lowest."""
    return nanvl(col(SCORE).cast("double"), lit(None))


def predicted_podium(threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if the score is strictly above the threshold, otherwise 0."""
    return when(score_or_null() > threshold, 1).otherwise(0)


def decade() -> Column:
    """Round the season down to a multiple of ten."""
    return expr("season - pmod(season, 10)")
