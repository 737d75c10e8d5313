"""Shared test utilities and brute-force reference implementations."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession

KEEP_SMALL_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def collect_tuples(df: DataFrame, *order_by: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted by the given columns (all columns by default)."""
    return [tuple(row) for row in df.orderBy(*(order_by or df.columns)).collect()]


def column(df: DataFrame, name: str, order_by: str = "result_id") -> list:
    """Collect one column's values, sorted by ``order_by``."""
    return [row[name] for row in df.orderBy(order_by).collect()]


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by AQE."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def pairwise_auc(labels, scores) -> float:
    """Compute AUC by comparing every positive (podium) row with every negative row."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(differences).mean() + 1) / 2)
