"""Jobs that train, evaluate, save, compare and apply podium models.

If ``features_path`` is set, a job reads that published feature table instead of the archive.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from pitwall.conventions import (
    FEATURES,
    FIRST_TEST_SEASON,
    FIRST_VALIDATION_SEASON,
    LABEL,
    SCORE,
)
from pitwall.functions.missing import quoted
from pitwall.models import attributions, calibration, selection
from pitwall.models.boosted import BoostingSettings, fit_boosted
from pitwall.models.evaluation import evaluate, model_folder
from pitwall.models.logistic import fit_logistic, odds_ratios
from pitwall.models.scoring import (
    add_probability,
    load_model,
    number_picks,
    pick_podiums,
    save_model,
    score,
)
from pitwall.operators import pre_race
from pitwall.operators.small_tables import from_rows, union_all
from pitwall.operators.splitting import split_by_season, split_summary
from pitwall.plans.features import load_materialized_matrix
from pitwall.plans.pre_race import (
    EXTENDED_TABLE,
    extended_feature_table,
    pre_race_feature_table,
)
from pitwall.session import run_concurrently
from pitwall.sources import files
from pitwall.sources.archive import Archive, normalize_missing
from pitwall.sources.outputs import resolve_output_folder, publish, read_published
from pitwall.sources.schemas import PUBLISHED_COLUMNS, TABLES
from pitwall.sources.scratch import stage, stage_result, temporary_stages

PRE_RACE_MODEL = "pre_race_model"

_ROW = ("result_id", "season", LABEL)
_WINNER_FEATURES = (
    "grid_position",
    "constructor_avg_finish_last5",
    "driver_career_podium_rate",
    "avg_points_before",
)


def train_and_evaluate(
    features_df: DataFrame,
    fit: Callable[[DataFrame], PipelineModel],
    model_name: str,
    output_dir: str,
    first_test_season: int = FIRST_TEST_SEASON,
    label: str = LABEL,
) -> DataFrame:
    """Fit on the training seasons of a materialized feature matrix and return the scored test set.

    Writes ``model``, ``split_summary``, ``test_scores`` and the evaluation tables to the model
    folder. The outputs refer to the positive class as a podium regardless of ``label``.
    """
    folder = model_folder(output_dir, model_name)
    train_df, test_df = split_by_season(features_df, first_test_season)
    model = fit(train_df)
    label_col = col(quoted(label))

    def score_and_evaluate() -> DataFrame:
        scored_df = (
            score(model, test_df)
            .withColumn(LABEL, label_col)
            .select(*_ROW, SCORE, "prediction")
        )
        scored_df = publish(scored_df, folder, "test_scores")
        evaluate(scored_df, model_name, output_dir)
        return scored_df

    summary_df = split_summary(
        features_df.withColumn(LABEL, label_col), first_test_season
    )
    actions = [
        score_and_evaluate,
        lambda: publish(summary_df, folder, "split_summary"),
        lambda: save_model(model, folder),
    ]
    return run_concurrently(features_df.sparkSession, actions)[0]


@temporary_stages()
def logistic_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_season: int = FIRST_TEST_SEASON,
    features_path: str | None = None,
) -> DataFrame:
    """Train, evaluate and save the logistic baseline, and return the scored test set."""
    features_df = load_materialized_matrix(spark, data_dir, features_path)
    folder = resolve_output_folder(spark, output_dir)
    return train_and_evaluate(
        features_df, fit_logistic, "logistic", folder, first_test_season
    )


@temporary_stages()
def boosted_podium_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    first_test_season: int = FIRST_TEST_SEASON,
    features_path: str | None = None,
) -> DataFrame:
    """Train, evaluate and save the boosted model, and return the scored test set."""
    features_df = load_materialized_matrix(spark, data_dir, features_path)
    folder = resolve_output_folder(spark, output_dir)
    fit = partial(fit_boosted, settings=settings)
    return train_and_evaluate(features_df, fit, "boosted", folder, first_test_season)


@temporary_stages()
def train_on_table(
    spark: SparkSession,
    table_path: str,
    output_dir: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    kind: str = "logistic",
    first_test_season: int = FIRST_TEST_SEASON,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train, evaluate and save a ``logistic`` or ``boosted`` model on selected columns of a table.

    The table must have ``result_id``, ``season`` and a binary (0/1) label. The feature and label
    names are also written to ``<label>_<kind>/model_columns``. Returns the scored test set.
    """
    trainers = {
        "logistic": fit_logistic,
        "boosted": partial(fit_boosted, settings=settings),
    }
    if kind not in trainers:
        raise ValueError(f"Unknown model kind {kind}; choose {' or '.join(trainers)}")
    features_df = _read_model_columns(spark, table_path, features, label)
    model_name = f"{label}_{kind}"
    fit = partial(trainers[kind], features=features, label=label)
    scored_df = train_and_evaluate(
        features_df, fit, model_name, output_dir, first_test_season, label
    )
    model_columns_df = from_rows(
        spark, [(list(features), label)], "features array<string>, label string"
    )
    publish(model_columns_df, model_folder(output_dir, model_name), "model_columns")
    renamed_df = scored_df.withColumnsRenamed({LABEL: "label_value", SCORE: "p_label"})
    return renamed_df.select(lit(label).alias("label_name"), "*")


def train_podium_and_winner(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Publish the extended leakage-free table; train boosted podium and logistic winner models."""
    folder = resolve_output_folder(spark, output_dir)
    extended_feature_table(spark, data_dir, folder)
    train_model = partial(
        train_on_table, spark, files.join_path(folder, EXTENDED_TABLE), folder
    )
    training_jobs = [
        partial(
            train_model,
            (*FEATURES, *pre_race.CONTEXT_FEATURES),
            kind="boosted",
            settings=settings,
        ),
        partial(train_model, _WINNER_FEATURES, pre_race.WINNER),
    ]
    return union_all(run_concurrently(spark, training_jobs))


@temporary_stages()
def score_archive(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    output_dir: str | None = None,
    features_path: str | None = None,
) -> DataFrame:
    """Score the full feature table with a saved model and publish the result as ``scores``."""
    model = load_model(spark, model_path)
    features_df = load_materialized_matrix(spark, data_dir, features_path)
    return _publish_scores(model, features_df, resolve_output_folder(spark, output_dir))


@temporary_stages()
def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_path: str | None = None,
) -> DataFrame:
    """Fit and save the baseline, then reload it and score all rows.

    ``p_before_save`` holds the in-memory model's score, to verify that the round trip is lossless.
    """
    folder = resolve_output_folder(spark, output_dir)
    features_df = load_materialized_matrix(spark, data_dir, features_path)
    fitted_model = fit_logistic(split_by_season(features_df)[0])
    reloaded_model = load_model(
        spark, save_model(fitted_model, model_folder(folder, "logistic"))
    )
    features_df = add_probability(fitted_model, features_df, "p_before_save")
    return _publish_scores(reloaded_model, features_df, folder, "p_before_save")


@temporary_stages()
def logistic_coefficients(
    spark: SparkSession, data_dir: str, features_path: str | None = None
) -> DataFrame:
    """Return each feature's podium odds ratio, estimated on the training seasons."""
    train_df, _ = split_by_season(
        load_materialized_matrix(spark, data_dir, features_path)
    )
    return odds_ratios(train_df)


@stage_result
def calibrated_podium_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_path: str | None = None,
) -> DataFrame:
    """Calibrate the baseline on the validation seasons, save the model and score the test set."""
    train_df, test_df = split_by_season(
        load_materialized_matrix(spark, data_dir, features_path)
    )
    fit_df, validation_df = split_by_season(train_df, FIRST_VALIDATION_SEASON)
    model = calibration.calibrate(fit_logistic(fit_df), validation_df)
    save_model(
        model, model_folder(resolve_output_folder(spark, output_dir), "calibrated")
    )
    scored_df = calibration.add_calibrated_probability(model, test_df)
    return scored_df.select(*_ROW, "p_raw", "p_calibrated")


@temporary_stages()
def tune_boosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    features_path: str | None = None,
) -> DataFrame:
    """Tune the boosted model's depth and learning rate, then refit and save the best model."""
    folder = model_folder(resolve_output_folder(spark, output_dir), "tuned")
    features_df = load_materialized_matrix(spark, data_dir, features_path)
    candidates_df, best_model = selection.tune_boosted(features_df, settings=settings)
    save_model(best_model, folder)
    return publish(candidates_df, folder, "candidates")


@stage_result
def walk_forward_backtest(
    spark: SparkSession, data_dir: str, features_path: str | None = None
) -> DataFrame:
    """Retrain the baseline before each test season and compare it with a grid-only benchmark."""
    return selection.walk_forward(
        load_materialized_matrix(spark, data_dir, features_path)
    )


@stage_result
def feature_ablation(
    spark: SparkSession, data_dir: str, features_path: str | None = None
) -> DataFrame:
    """Measure each feature's contribution to the baseline's test AUC."""
    return selection.feature_ablation(
        load_materialized_matrix(spark, data_dir, features_path)
    )


@temporary_stages()
def boosted_feature_attributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    features_path: str | None = None,
) -> DataFrame:
    """Compute feature contributions for each test prediction, along with global feature importance.

    Loads the boosted model from ``model_path``, or trains one if no path is given.
    """
    folder = resolve_output_folder(spark, output_dir)
    train_df, test_df = split_by_season(
        load_materialized_matrix(spark, data_dir, features_path)
    )
    model = (
        fit_boosted(train_df) if model_path is None else load_model(spark, model_path)
    )
    attributions_df = attributions.feature_contributions(model, test_df)
    contributions_df = publish(attributions_df, folder, "contributions")
    importance_df = publish(
        attributions.feature_importance(contributions_df), folder, "importance"
    )
    joined_df = contributions_df.join(importance_df, "feature")
    return joined_df.select(*contributions_df.columns, "importance", "rank_no")


def prepare_pre_race_scoring(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Publish the pre-race features and the fitted baseline required for streaming inference."""
    features_df = pre_race_feature_table(spark, data_dir, output_dir)
    save_model(
        fit_logistic(split_by_season(features_df)[0]), output_dir, PRE_RACE_MODEL
    )
    return features_df


@stage_result
def pre_race_podium_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three most likely podium finishers per test race from pre-race features only."""
    train_df, test_df = split_by_season(
        stage(pre_race.pre_race_features(Archive(spark, data_dir)))
    )
    return pick_podiums(add_probability(fit_logistic(train_df), test_df))


@temporary_stages()
def predict_entries(
    spark: SparkSession,
    data_dir: str,
    entries_path: str,
    model_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank the entries for upcoming races with a saved pre-race model.

    Publishes ``predictions``. Entries with no race, or whose race already has results, are
    published as ``entries_left_out``.
    """
    model = load_model(spark, model_path)
    archive = Archive(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    raw_entries_df = read_published(spark, entries_path, TABLES["race_entries"])
    entries_df = stage(
        pre_race.explain_entries(raw_entries_df, archive["race_results"])
    )
    publish(entries_df.where("reason IS NOT NULL"), folder, "entries_left_out")
    features_df = pre_race.upcoming_features(
        entries_df.where("reason IS NULL"), archive
    )
    return publish(
        number_picks(score(model, features_df), "entry_id"), folder, "predictions"
    )


def upcoming_race_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the pre-race baseline, then predict the archive's races with no results yet."""
    folder = resolve_output_folder(spark, output_dir)
    entries_path = Archive(spark, data_dir).locate("race_entries")
    prepare_pre_race_scoring(spark, data_dir, folder)
    return predict_entries(
        spark, data_dir, entries_path, files.join_path(folder, PRE_RACE_MODEL), folder
    )


def _read_model_columns(
    spark: SparkSession, path: str, features: Sequence[str], label: str
) -> DataFrame:
    """Read the columns a model needs. Raises ``ValueError`` naming a missing or invalid column."""
    if not features or label in features:
        raise ValueError(f"Choose at least one feature, and not the label {label}")
    source_df = read_published(
        spark, path, {**dict.fromkeys(features, "double"), **PUBLISHED_COLUMNS}
    )
    columns = list(dict.fromkeys(["result_id", "season", *features]))
    if missing_columns := [
        name for name in (*columns, label) if name not in source_df.columns
    ]:
        raise ValueError(f"{path} has no column {', '.join(missing_columns)}")
    numeric_label = col(quoted(label)).try_cast("double")
    label_col = when(numeric_label.isin(0, 1), numeric_label.cast("int")).alias(label)
    features_df = stage(
        normalize_missing(source_df.select(*map(quoted, columns), label_col))
    )
    if not features_df.where(
        f"season IS NOT NULL AND {quoted(label)} IS NULL"
    ).isEmpty():
        raise ValueError(f"The label {label} has values other than 0 and 1")
    return features_df


def _publish_scores(
    model: PipelineModel, df: DataFrame, folder: str, *extra_columns: str
) -> DataFrame:
    return publish(
        score(model, df).select(*_ROW, SCORE, *extra_columns, "prediction"),
        folder,
        "scores",
    )
