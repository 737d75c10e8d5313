"""Co-partitioning, so that joins and aggregations with a common key column need only one shuffle.

Spark reshuffles for every join whose keys differ from those of the previous join. Here all tables
are assigned matching partition IDs based on the common column. A join or aggregation that includes
the partition ID in its keys then needs no further shuffle.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, lit, pmod, when

from pitwall.functions.missing import all_not_null, quoted
from pitwall.operators.small_tables import union_all
from pitwall.sources.scratch import stage

PARTITION_COLUMN = "_part"
# Partitions must be small enough to sort in memory. Below that limit, use one per core as long as
# each has enough rows to justify a task.
_MAX_ROWS_PER_PARTITION = 750_000
_MIN_ROWS_PER_PARTITION = 20_000
# Fraction of rows sampled to estimate key counts. Affects only row distribution.
_SAMPLE_FRACTION = 0.01


def partition_columns(*tables: DataFrame) -> list[str]:
    """Return the partition column to add to join or grouping keys, if all tables have it."""
    return (
        [PARTITION_COLUMN]
        if all(PARTITION_COLUMN in table.columns for table in tables)
        else []
    )


def choose_partition_count(rows: DataFrame, n_rows: float) -> int:
    """Choose a partition count for ``n_rows`` rows.

    The minimum is two, because Spark would reshuffle a single partition to join it.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    parallelism = min(n_cores, math.ceil(n_rows / _MIN_ROWS_PER_PARTITION))
    return max(2, parallelism, math.ceil(n_rows / _MAX_ROWS_PER_PARTITION))


def partition_id(n_partitions: int, *keys: str) -> Column:
    """Hash ``keys`` to a partition ID. Equal numbers get the same ID regardless of data type."""

    def hash_key(key: str) -> Column:
        numeric_key = col(key).try_cast("double")
        return when(numeric_key.isNull(), F.hash(key)).otherwise(F.hash(numeric_key))

    return pmod(F.hash(*map(hash_key, keys)), lit(n_partitions))


def partition_by_keys(rows: DataFrame, n_partitions: int, *keys: str) -> DataFrame:
    """Hash-partition the rows by ``keys``. The input must not contain hot keys."""
    return rows.withColumn(
        PARTITION_COLUMN, partition_id(n_partitions, *keys)
    ).repartitionById(n_partitions, PARTITION_COLUMN)


def run_copartitioned(
    transform: Callable[..., DataFrame],
    keys: Sequence[str],
    rows: DataFrame,
    lookups: Sequence[DataFrame],
    dimensions: Sequence[tuple[DataFrame, str]] = (),
    hot_key_threshold: int = 2000,
    sizing_tables: Sequence[DataFrame] = (),
) -> DataFrame:
    """Run ``transform(rows, *lookups, *dimensions)`` on inputs co-partitioned by ``keys``.

    ``transform`` may use left joins and aggregations within equal ``keys``. Rows with a null key
    must not match any lookup. ``dimensions`` are tables with their own join key, whose rows are
    replicated to the partitions that reference them. Keys with more than ``hot_key_threshold`` rows
    could overload a partition, so they bypass co-partitioning and Spark can split their joins.
    Key counts are estimated eagerly; pass ``sizing_tables`` to use cheaper tables of similar size.
    """
    keys = list(keys)
    all_keys = union_all(
        table.select(*keys) for table in sizing_tables or (rows, *lookups)
    )
    key_counts = (
        all_keys.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(*keys)
        .agg((count("*") / _SAMPLE_FRACTION).alias("_size"))
    )
    is_hot_key = all_not_null(keys) & (col("_size") > hot_key_threshold)
    n_rows, n_hot_keys = key_counts.agg(F.sum("_size"), count_if(is_hot_key)).first()
    n_partitions = choose_partition_count(rows, n_rows or 0)
    hot_key_outputs = []
    if n_hot_keys:
        # Each hot key represents thousands of rows, so there are few enough to broadcast.
        hot_keys = broadcast(stage(key_counts.where(is_hot_key).select(*keys)))

        def filter_by_hot_keys(table: DataFrame, how: str) -> DataFrame:
            return table.join(hot_keys, keys, how).select(*map(quoted, table.columns))

        hot_key_outputs.append(
            transform(
                filter_by_hot_keys(rows, "left_semi"),
                *lookups,
                *(table for table, _ in dimensions),
            )
        )
        rows, *lookups = (
            filter_by_hot_keys(table, "left_anti") for table in (rows, *lookups)
        )

    key_partition = partition_id(n_partitions, *keys)
    null_key_partition = pmod(F.hash(quoted(rows.columns[0])), lit(n_partitions))
    rows = rows.withColumn(
        PARTITION_COLUMN,
        when(all_not_null(keys), key_partition).otherwise(null_key_partition),
    )
    tables = [
        rows,
        *(
            table.where(all_not_null(keys)).withColumn(PARTITION_COLUMN, key_partition)
            for table in lookups
        ),
        *(_replicate_to_partitions(table, key, rows) for table, key in dimensions),
    ]
    partitioned_tables = (
        table.repartitionById(n_partitions, PARTITION_COLUMN) for table in tables
    )
    return union_all(
        [transform(*partitioned_tables).drop(PARTITION_COLUMN), *hot_key_outputs]
    )


def _replicate_to_partitions(
    dimension: DataFrame, key: str, rows: DataFrame
) -> DataFrame:
    """Replicate each dimension row to every partition of ``rows`` that contains its key.

    A key's partitions are shuffled as bitmasks, 64 partitions per row. Explicit (key, partition)
    pairs would grow with the number of keys times the number of partitions.
    """
    bitmask_offset = expr(f"{PARTITION_COLUMN} - {PARTITION_COLUMN} % 64 AS _first")
    partition_bitmasks = rows.groupBy(key, bitmask_offset).agg(
        expr(f"bit_or(shiftleft(1L, {PARTITION_COLUMN} % 64)) AS _bits")
    )
    return (
        partition_bitmasks.join(dimension, key)
        .withColumn(PARTITION_COLUMN, expr("explode(sequence(_first, _first + 63))"))
        .where(f"getbit(_bits, {PARTITION_COLUMN} - _first) = 1")
        .drop("_first", "_bits")
    )
