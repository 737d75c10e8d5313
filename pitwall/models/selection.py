"""Model selection on time-based splits: tuning, walk-forward testing and feature ablation.

Each function fits its models concurrently and scans ``df`` many times, so pass a materialized table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, negative

from pitwall.conventions import (
    BACK_OF_GRID,
    FEATURES,
    FIRST_TEST_SEASON,
    FIRST_VALIDATION_SEASON,
    LABEL,
    SCORE,
)
from pitwall.models.boosted import BoostingSettings, fit_boosted, fit_candidates
from pitwall.models.logistic import fit_logistic
from pitwall.models.scaling import TrainingProfile
from pitwall.models.scoring import add_probability
from pitwall.operators.roc import Ranking
from pitwall.operators.small_tables import from_rows, union_all
from pitwall.operators.splitting import split_by_season
from pitwall.session import run_concurrently

# A logistic fit caches its rows, at about 80 bytes each, and reads them in every iteration.
_MAX_CACHED_ROWS_PER_CORE = 7_000_000


def tune_boosted(
    df: DataFrame,
    depths: Sequence[int] = (3, 4),
    learning_rates: Sequence[float] = (0.05, 0.1),
    settings: BoostingSettings = BoostingSettings(),
    first_validation_season: int = FIRST_VALIDATION_SEASON,
    first_test_season: int = FIRST_TEST_SEASON,
) -> tuple[DataFrame, PipelineModel]:
    """Run a grid search and return its results and the best model refitted on all training seasons.

    The last training seasons are held out for ranking the candidates and for early stopping. The
    best candidate keeps its number of trees and is the only one evaluated on the test seasons.
    """
    train, test = split_by_season(df, first_test_season)
    fit_df, validation = split_by_season(train, first_validation_season)
    validation_profile = TrainingProfile.measure(validation, features=())
    validation_profile.require_both_classes()
    param_grid = product(sorted(depths), sorted(learning_rates))
    candidates = {
        candidate_no: replace(settings, max_depth=depth, learning_rate=rate)
        for candidate_no, (depth, rate) in enumerate(param_grid, start=1)
    }
    fitted = fit_candidates(fit_df, candidates.values(), validation=validation)
    models = dict(zip(candidates, fitted))
    aucs = exact_aucs(
        {key: add_probability(model, validation) for key, model in models.items()}
    )

    best = max(candidates, key=aucs.get)
    n_trees = models[best].stages[-1].getNumTrees
    best_model = fit_boosted(train, replace(candidates[best], trees=n_trees))
    test_aucs = exact_aucs({best: add_probability(best_model, test)})
    sizes = (fit_df.count(), validation_profile.n_rows)
    rows = [
        (
            key,
            cfg.max_depth,
            cfg.learning_rate,
            *sizes,
            aucs[key],
            key == best,
            test_aucs.get(key),
        )
        for key, cfg in candidates.items()
    ]
    schema = (
        "candidate_no int, max_depth int, learning_rate double, n_fit bigint, "
        "n_validation bigint, validation_auc double, is_best boolean, test_auc double"
    )
    return from_rows(df.sparkSession, rows, schema), best_model


def walk_forward(
    df: DataFrame, first_test_season: int = FIRST_TEST_SEASON
) -> DataFrame:
    """Compare the AUC of the baseline model with that of grid position for each test season.

    The baseline is refitted on all earlier seasons each time.
    """
    sizes = dict(df.where("season IS NOT NULL").groupBy("season").count().collect())
    seasons = sorted(season for season in sizes if season >= first_test_season)
    grid_score = negative(coalesce("grid_position", lit(BACK_OF_GRID)).cast("double"))

    def score_fold(season: int) -> dict[str, DataFrame]:
        train = df.where(col("season") < season)
        test = df.where(col("season") == season)
        scored = {f"grid {season}": test.withColumn(SCORE, grid_score)}
        profile = TrainingProfile.measure(train)
        if profile.has_both_classes:
            scored[f"model {season}"] = add_probability(
                fit_logistic(train, profile=profile), test
            )
        return scored

    jobs = [partial(score_fold, season) for season in seasons]
    folds = run_concurrently(
        df.sparkSession, jobs, _max_concurrent_fits(df, sum(sizes.values()))
    )
    aucs = exact_aucs({name: scored for fold in folds for name, scored in fold.items()})
    rows = [
        (
            season,
            sum(size for train_season, size in sizes.items() if train_season < season),
            sizes[season],
            aucs.get(f"grid {season}"),
            aucs.get(f"model {season}"),
        )
        for season in seasons
    ]
    schema = "test_season bigint, n_train bigint, n_test bigint, grid_auc double, model_auc double"
    return from_rows(df.sparkSession, rows, schema)


def feature_ablation(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    first_test_season: int = FIRST_TEST_SEASON,
) -> DataFrame:
    """Measure the drop in test AUC when the baseline model is refitted without each feature."""
    train, test = split_by_season(df, first_test_season)
    profile = TrainingProfile.measure(train, features)
    feature_sets = {
        name: [other for other in features if other != name] for name in features
    }
    feature_sets["all features"] = list(features)

    def fit_and_score(feature_set: Sequence[str]) -> DataFrame:
        return add_probability(fit_logistic(train, feature_set, profile), test)

    jobs = [
        partial(fit_and_score, feature_set) for feature_set in feature_sets.values()
    ]
    scored = run_concurrently(
        df.sparkSession, jobs, _max_concurrent_fits(df, profile.n_rows)
    )
    aucs = exact_aucs(dict(zip(feature_sets, scored)))
    sizes = (profile.n_rows, test.count())
    rows = [
        (name, *sizes, aucs.get("all features"), aucs.get(name)) for name in features
    ]
    schema = "feature string, n_train bigint, n_test bigint, auc_full double, auc_without double"
    report = from_rows(df.sparkSession, rows, schema)
    return report.withColumn("auc_drop", expr("auc_full - auc_without"))


def exact_aucs(scored: Mapping) -> dict:
    """Compute the exact AUC of each named DataFrame of scores in a single grouped ranking."""
    if not scored:
        return {}
    combined = union_all(
        df.select(lit(name).alias("contender"), LABEL, SCORE)
        for name, df in scored.items()
    )
    return dict(
        Ranking(combined, by="contender").auc().select("contender", "auc").collect()
    )


def _max_concurrent_fits(df: DataFrame, n_rows: int) -> int:
    """Return how many fits of ``n_rows`` can run at once without evicting cached rows to disk."""
    max_cached_rows = (
        df.sparkSession.sparkContext.defaultParallelism * _MAX_CACHED_ROWS_PER_CORE
    )
    return max(1, max_cached_rows // max(n_rows, 1))
