"""Helpers for small report tables whose size is bounded regardless of input volume."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a local relation from a few Python rows, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def global_window() -> WindowSpec:
    """Return an unpartitioned window. It runs in one task, so the input size must be bounded."""
    return Window.partitionBy()


def add_rank(df: DataFrame, *sort_order: Column | str) -> DataFrame:
    """Sort a DataFrame of bounded size and add a 1-based row number as ``rank_no``."""
    return df.withColumn(
        "rank_no", row_number().over(global_window().orderBy(*sort_order))
    )
