"""Per-feature attributions for the boosted model's predictions.

Along a row's decision path, the expected prediction changes at every split, and the change is
attributed to the split feature. Summed over all trees, these path attributions and a common base
value add up exactly to the model's log-odds.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, pandas_udf

from pitwall.conventions import FEATURES, SCORE
from pitwall.operators.small_tables import add_rank
from pitwall.sources import files
from pitwall.sources.scratch import new_scratch_path, ship_library


def feature_contributions(
    model: PipelineModel, df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row per input row and feature, with the feature's value and ``contribution``.

    Non-feature columns pass through, alongside ``p_podium`` and the model's ``base_log_odds``.
    """
    trees = _read_trees(df.sparkSession, model.stages[-1])
    leaf_tables = [_build_leaf_table(tree, len(features)) for tree in trees]
    ship_library(df.sparkSession)

    @pandas_udf("array<double>")
    def compute_contributions(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(_sum_tree_contributions(leaf_tables, np.stack(vectors))))

    other_columns = [name for name in df.columns if name not in features]
    explained = model.transform(df).select(
        *df.columns,
        vector_to_array(col("probability"))[1].alias(SCORE),
        lit(sum(log_odds for log_odds, *_ in trees)).alias("base_log_odds"),
        compute_contributions(vector_to_array(col("features"))).alias("credit"),
    )
    args = ", ".join(
        f"'{name}', double({name}), credit[{i}]" for i, name in enumerate(features)
    )
    unpivot_expr = (
        f"stack({len(features)}, {args}) AS (feature, feature_value, contribution)"
    )
    return explained.selectExpr(*other_columns, SCORE, "base_log_odds", unpivot_expr)


def feature_importance(contributions: DataFrame) -> DataFrame:
    """Rank features by mean absolute contribution."""
    means = contributions.groupBy("feature").agg(
        expr("avg(abs(contribution)) AS importance")
    )
    return add_rank(means, desc("importance"), "feature")


def _build_leaf_table(tree: tuple, n_features: int) -> tuple[tuple, np.ndarray]:
    """Return a tree's splits and the accumulated contributions at each leaf, from left to right.

    A split is ``(feature, threshold, left leaf count, left split, right split)``.
    """
    log_odds, _, feature, threshold, children = tree
    if not children:
        return (), np.zeros((1, n_features))
    splits, contributions = zip(
        *(_build_leaf_table(child, n_features) for child in children)
    )
    for child, child_contributions in zip(children, contributions):
        child_contributions[:, feature] += child[0] - log_odds
    return (feature, threshold, len(contributions[0]), *splits), np.concatenate(
        contributions
    )


def _sum_tree_contributions(
    tables: list[tuple[tuple, np.ndarray]], matrix: np.ndarray
) -> np.ndarray:
    """Sum each row's contributions over all trees, with one leaf lookup per tree.

    Split comparisons are cached because trees share most of them.
    """
    columns = np.ascontiguousarray(matrix.T)
    total = np.zeros_like(matrix)
    index_type = np.min_scalar_type(
        max(len(contributions) for _, contributions in tables)
    ).type
    goes_right = cache(lambda feature, threshold: ~(columns[feature] <= threshold))
    for root, contributions in tables:
        leaf_indices = np.zeros(len(matrix), index_type)
        stack = [(root, True)] if root else []
        while stack:
            (feature, threshold, n_left, left, right), node_mask = stack.pop()
            right_mask = node_mask & goes_right(feature, threshold)
            leaf_indices += right_mask.view(np.uint8) * index_type(n_left)
            if left:
                stack.append((left, node_mask ^ right_mask))
            if right:
                stack.append((right, right_mask))
        total += contributions.take(leaf_indices, axis=0)
    return total


def _read_trees(spark: SparkSession, classifier: GBTClassificationModel) -> list[tuple]:
    """Return the trees as nested ``(log_odds, weight, feature, threshold, children)`` tuples.

    They are collected from the saved model, whose size depends on hyperparameters, not data volume.
    """
    path = new_scratch_path(spark)
    classifier.save(path)
    rows = (
        spark.read.parquet(files.join_path(path, "data"))
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes = {(node.treeID, node.id): node for node in rows}

    def build(tree_id: int, node_id: int, scale: float) -> tuple:
        node = nodes[tree_id, node_id]
        weight = node.impurityStats[0]
        if node.leftChild < 0:
            return scale * node.prediction, weight, 0, 0.0, ()
        children = build(tree_id, node.leftChild, scale), build(
            tree_id, node.rightChild, scale
        )
        mean = (
            sum(log_odds * child_weight for log_odds, child_weight, *_ in children)
            / weight
        )
        split = node.split
        return (
            mean,
            weight,
            split.featureIndex,
            split.leftCategoriesOrThreshold[0],
            children,
        )

    # Spark's margin is half the log-odds.
    return [
        build(tree_id, 0, 2 * weight)
        for tree_id, weight in enumerate(classifier.treeWeights)
    ]
