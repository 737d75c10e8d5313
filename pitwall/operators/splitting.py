"""Temporal train/test split by season, so that training data always precedes test data.

Split after building the features, so that test rows keep their history from the training seasons.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from pitwall.conventions import FEATURES, FIRST_TEST_SEASON, LABEL
from pitwall.functions.statistics import total
from pitwall.operators.master import row_weight


def model_columns(
    df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> DataFrame:
    """Select the feature matrix columns: result ID, season, features and label."""
    return df.select("result_id", "season", *features, label)


def split_by_season(
    df: DataFrame, first_test_season: int = FIRST_TEST_SEASON
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets. Rows with a null season are excluded from both."""
    season = col("season")
    return df.where(season < first_test_season), df.where(season >= first_test_season)


def add_split_name(
    df: DataFrame, first_test_season: int = FIRST_TEST_SEASON
) -> DataFrame:
    """Tag each row as train or test in ``split_name``, dropping rows with a null season."""
    split_name = when(col("season") < first_test_season, "train").otherwise("test")
    return df.where("season IS NOT NULL").select(split_name.alias("split_name"), "*")


def split_summary(
    labelled_df: DataFrame, first_test_season: int = FIRST_TEST_SEASON
) -> DataFrame:
    """Return the row count, season range and podium rate of each split, even if it is empty.

    The two season ranges always meet at the split boundary.
    """
    season = col("season")
    boundary = lit(first_test_season).cast("bigint")
    summaries = []
    for name, in_split in (("train", season < boundary), ("test", season >= boundary)):
        weight = when(in_split, row_weight(labelled_df))
        seasons = when(in_split, season)
        season_range = (
            (F.min(seasons), boundary - 1)
            if name == "train"
            else (boundary, F.max(seasons))
        )
        summaries.append(
            struct(
                lit(name).alias("split_name"),
                total(weight).alias("n_rows"),
                season_range[0].alias("first_season"),
                season_range[1].alias("last_season"),
                (F.sum(weight * col(LABEL)) / F.sum(weight)).alias("podium_rate"),
            )
        )
    return labelled_df.agg(array(*summaries).alias("sides")).select(inline("sides"))
