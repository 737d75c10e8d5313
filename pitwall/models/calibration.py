"""Calibration of a class-weighted model's inflated scores into probabilities (Platt scaling)."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitwall.conventions import LABEL
from pitwall.models.scaling import TrainingProfile


def calibrate(model: PipelineModel, holdout: DataFrame) -> PipelineModel:
    """Return the model extended with a logistic regression fitted to its margins on holdout data.

    The slope is constrained to be non-negative, so it never reverses the order of two scores.
    """
    TrainingProfile.measure(holdout, features=()).require_both_classes()
    margin_slicer = VectorSlicer(
        inputCol="rawPrediction", outputCol="margin", indices=[1]
    )
    calibrator = LogisticRegression(
        featuresCol="margin",
        labelCol=LABEL,
        rawPredictionCol="calibrated_margin",
        probabilityCol="calibrated_probability",
        predictionCol="calibrated_prediction",
        lowerBoundsOnCoefficients=Matrices.dense(1, 1, [0.0]),
    )
    calibration_model = calibrator.fit(
        margin_slicer.transform(model.transform(holdout))
    )
    return PipelineModel([*model.stages, margin_slicer, calibration_model])


def add_calibrated_probability(
    calibrated_model: PipelineModel, df: DataFrame
) -> DataFrame:
    """Add the uncalibrated score ``p_raw`` and the calibrated probability ``p_calibrated``."""
    return calibrated_model.transform(df).select(
        *df.columns,
        vector_to_array(col("probability"))[1].alias("p_raw"),
        vector_to_array(col("calibrated_probability"))[1].alias("p_calibrated"),
    )
