"""Publish job outputs as named tables in an output folder."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitwall.session import run_concurrently
from pitwall.sources import files
from pitwall.sources.csv_tables import read_csv, write_csv
from pitwall.sources.schemas import PUBLISHED_COLUMNS, ColumnTypes
from pitwall.sources.scratch import new_scratch_path


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch path if it is ``None``."""
    return new_scratch_path(spark) if output_dir is None else str(output_dir)


def is_csv(path: str) -> bool:
    """Return whether a table name or path has a ``.csv`` extension."""
    return files.join_path(path).endswith(".csv")


def publish(
    rows: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a table, overwriting any existing table with the same name, and read it back.

    Writes CSV if the name ends in ``.csv``. Otherwise writes Parquet, partitioned by
    ``partition_by`` if given.
    """
    spark = rows.sparkSession
    path = files.join_path(folder, name)
    if is_csv(name):
        return write_csv(rows, path)
    files.require_replaceable(spark, path)
    rows.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    published_df = spark.read.schema(rows.schema).parquet(path)
    return published_df if partition_by is None else published_df.select(*rows.columns)


def read_published(
    spark: SparkSession, path: str, csv_types: ColumnTypes = PUBLISHED_COLUMNS
) -> DataFrame:
    """Read a published table with typed columns, choosing CSV or Parquet by its extension."""
    return (
        read_csv(spark, path, csv_types) if is_csv(path) else spark.read.parquet(path)
    )


def publish_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Publish multiple tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [partial(publish, df, folder, name) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, write_actions)))
