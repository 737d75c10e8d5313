"""Exact trailing aggregates and running sums that tolerate key skew.

A standard window processes all rows of a key in one task, or the whole dataset if there is no key.
A ``Timeline`` first counts rows per key, then range-partitions hot keys (those larger than an
average shuffle partition) into blocks of consecutive rows. Each block is windowed separately, using
overlap rows or sum offsets from the preceding blocks. All other keys use a standard window, so
there is no further overhead when no key is hot.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    desc_nulls_first,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from pitwall.functions.missing import quoted
from pitwall.operators.joins import join_group_summary
from pitwall.operators.parts import partition_columns
from pitwall.session import shuffle_partitions
from pitwall.sources.scratch import stage

# Keys at or below this row count are faster to window unsplit, whatever their share of the data.
MIN_HOT_ROWS_SETTING = "spark.pitwall.minHotKeyRows"
_MIN_HOT_ROWS = "50000"
# Caps the block count. A hot key exceeds one block, so this also bounds the hot keys collected.
_MAX_BLOCKS = 100_000
_UNSPLIT_BLOCK = -1


@dataclass(frozen=True)
class TrailingAggregate:
    """An aggregate of one column over up to ``rows`` preceding rows, excluding the current row."""

    column: str
    rows: int
    function: str = "avg"


@dataclass(frozen=True)
class Timeline:
    """A skew-aware window partitioned by ``key`` (global if None), sorted by ``order``, nulls last."""

    key: str | None
    order: Sequence[str]
    hot_keys: tuple = ()

    @classmethod
    def measure(
        cls, df: DataFrame, key: str | None, order: Sequence[str]
    ) -> "Timeline":
        """Eagerly detect hot keys, which have more rows than an average shuffle partition."""
        if key is None:
            return cls(key, order)
        num_partitions = min(shuffle_partitions(df), _MAX_BLOCKS)
        key_counts = df.groupBy(key).agg(count("*").alias("_size"))
        avg_partition_rows = key_counts.agg(F.sum("_size") / num_partitions).scalar()
        min_rows = int(df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, _MIN_HOT_ROWS))
        hot_keys_df = key_counts.where(
            col("_size") > greatest(avg_partition_rows, lit(min_rows))
        )
        return cls(key, order, tuple(row[key] for row in hot_keys_df.collect()))

    @property
    def block(self) -> str:
        """Name of the block ID column added by ``cut``: ascending within hot keys, otherwise -1."""
        return f"_block_{self.key or 'all'}"

    def cut(self, df: DataFrame) -> DataFrame:
        """Add the block ID column if it is not already present.

        ``add_history`` calls this automatically. Hot and regular keys are scanned separately, so
        calling it before expensive transformations avoids computing them twice. Hot-key rows are
        staged because Spark would choose different range boundaries on recomputation.
        """
        if self.block in df.columns:
            return df
        if not self._has_blocks:
            return df.withColumn(self.block, lit(_UNSPLIT_BLOCK))
        partition_args = [_MAX_BLOCKS] if shuffle_partitions(df) > _MAX_BLOCKS else []
        sort_order = map(asc_nulls_last, [*self._keys, *self.order])
        is_hot = self._is_hot()
        hot_df = df.where(is_hot).repartitionByRange(*partition_args, *sort_order)
        blocks = stage(hot_df.withColumn(self.block, spark_partition_id()))
        return blocks.unionByName(
            df.where(~is_hot).withColumn(self.block, lit(_UNSPLIT_BLOCK))
        )

    def apart(self) -> list[tuple["Timeline", Column]]:
        """Return a (timeline, filter) pair for regular keys, then one for hot keys if any exist."""
        regular = (replace(self, hot_keys=()), ~self._is_hot())
        return (
            [regular, (self, self._is_hot())] if self.hot_keys else [(self, lit(True))]
        )

    def add_history(
        self,
        df: DataFrame,
        recent: Mapping[str, TrailingAggregate] | None = None,
        sums: Mapping[str, Column] | None = None,
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Add trailing aggregates and running sums over preceding rows, using a single window.

        ``recent`` maps output columns to trailing aggregates. ``sums`` maps output columns to
        expressions summed over all preceding rows, starting from 0; these may reference columns
        from ``recent``. Null is treated like any other key.

        ``df`` need not be the DataFrame passed to ``measure``, but must have the same key and order
        columns. If it has partition columns, they must be based on that key. ``source`` is an
        optional, cheaper DataFrame with the same rows, blocks and input columns, used to compute
        the overlap rows and sum offsets of preceding blocks.
        """
        df = self.cut(df)
        if recent:
            df = self._add_recent(df, recent, df if source is None else source)
        if sums:
            partial_sums = self._sum_in_blocks(df, sums)
            df = self._carry_sums(partial_sums, df if source is None else source, sums)
        return df.drop(self.block)

    @classmethod
    def number_rows(
        cls, df: DataFrame, order: Sequence[str], output_col: str = "seq_no"
    ) -> DataFrame:
        """Add a global 1-based row number and sort the rows by it across partitions."""
        timeline = cls(None, order)
        counter = {output_col: lit(1)}
        df = timeline.cut(df)
        partitioned_df = df.repartitionById(shuffle_partitions(df), timeline.block)
        running_counts = timeline._carry_sums(
            timeline._sum_in_blocks(partitioned_df, counter), df, counter
        )
        numbered_df = running_counts.withColumn(output_col, col(output_col) + 1).drop(
            timeline.block
        )
        return numbered_df.sortWithinPartitions(output_col)

    @property
    def _keys(self) -> list[str]:
        return [] if self.key is None else [self.key]

    @property
    def _has_blocks(self) -> bool:
        return self.key is None or bool(self.hot_keys)

    def _is_hot(self) -> Column:
        if self.key is None:
            return lit(True)
        in_hot_keys = col(self.key).isin(
            [key for key in self.hot_keys if key is not None]
        )
        if None in self.hot_keys:
            return isnull(self.key) | in_hot_keys
        return isnotnull(self.key) & in_hot_keys

    def _in_order(self, *partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*partition_cols).orderBy(
            *map(asc_nulls_last, self.order)
        )

    def _add_recent(
        self, df: DataFrame, recent: Mapping[str, TrailingAggregate], source: DataFrame
    ) -> DataFrame:
        block_window = self._in_order(*partition_columns(df), *self._keys, self.block)
        agg_exprs = {
            name: call_function(spec.function, spec.column).over(
                block_window.rowsBetween(-spec.rows, -1)
            )
            for name, spec in recent.items()
        }
        if not self._has_blocks:
            return df.withColumns(agg_exprs)
        overlap_df = self._borrowed_rows(source, recent).withColumn(
            "_borrowed", lit(True)
        )
        return (
            df.unionByName(overlap_df, allowMissingColumns=True)
            .withColumns(agg_exprs)
            .where("_borrowed IS NULL")
            .drop("_borrowed")
        )

    def _borrowed_rows(
        self, df: DataFrame, recent: Mapping[str, TrailingAggregate]
    ) -> DataFrame:
        """Replicate each block's last rows into the later blocks whose windows overlap them.

        Spark applies the per-block top-N filter map-side, so few rows are shuffled.
        """
        lookback = max(spec.rows for spec in recent.values())
        input_cols = [spec.column for spec in recent.values()]
        required_cols = dict.fromkeys([*self._keys, *self.order, *input_cols])
        descending_order = map(desc_nulls_first, self.order)
        latest_first = Window.partitionBy(*self._keys, self.block).orderBy(
            *descending_order
        )
        block_tails = (
            df.where(f"{self.block} != {_UNSPLIT_BLOCK}")
            .select(
                *required_cols,
                self.block,
                row_number().over(latest_first).alias("_from_end"),
            )
            .where(f"_from_end <= {lookback}")
        )
        # If the next block is shorter than the lookback, the blocks after it need these rows too.
        target_blocks = collect_set(self.block).over(
            self._in_order(*self._keys).rowsBetween(1, lookback)
        )
        explode_expr = f"explode(array_remove(_reached, {self.block})) AS {self.block}"
        return block_tails.withColumn("_reached", target_blocks).selectExpr(
            *required_cols, explode_expr
        )

    def _sum_in_blocks(self, df: DataFrame, sums: Mapping[str, Column]) -> DataFrame:
        block_window = self._in_order(*partition_columns(df), *self._keys, self.block)
        return df.withColumns(
            {name: _exclusive_running_sum(sums[name], block_window) for name in sums}
        )

    def _carry_sums(
        self, partial_sums: DataFrame, df: DataFrame, sums: Mapping[str, Column]
    ) -> DataFrame:
        """Offset each block's running sums by the totals of the preceding blocks."""
        if not self._has_blocks:
            return partial_sums
        block_keys = [*self._keys, self.block]
        offset_window = Window.partitionBy(*self._keys).orderBy(self.block)
        offset_cols = {name: f"_carried_{name}" for name in sums}
        offsets = (
            df.where(f"{self.block} != {_UNSPLIT_BLOCK}")
            .groupBy(*block_keys)
            .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
            .select(
                *block_keys,
                *(
                    _exclusive_running_sum(name, offset_window).alias(offset_cols[name])
                    for name in sums
                ),
            )
        )
        # The broadcast is bounded: at most one row per block plus one per hot key.
        return (
            join_group_summary(partial_sums, broadcast(offsets), block_keys)
            .withColumns(
                {
                    name: expr(f"{name} + coalesce({offset_cols[name]}, 0)")
                    for name in sums
                }
            )
            .drop(*offset_cols.values())
        )


def add_file_row_numbers(scan_df: DataFrame, output_col: str = "seq_no") -> DataFrame:
    """Add a 1-based row number ordered by file path, then by position within the file.

    Each file must be read entirely by one task. The read order is reused, so rows need no sort.
    """
    row_id = monotonically_increasing_id().alias("_id")
    df = stage(scan_df.select("*", col("_metadata.file_path").alias("_file"), row_id))
    file_stats = df.groupBy("_file").agg(
        F.min("_id").alias("_first"), count("*").alias("_size")
    )
    offsets = Timeline(None, ["_file"]).add_history(
        file_stats, sums={"_before": col("_size")}
    )
    # Staging lets Spark see that the offsets are small enough to broadcast, avoiding a shuffle.
    offsets = stage(offsets.hint("rebalance"))
    numbered_df = df.join(offsets, "_file").withColumn(
        output_col, expr("_before + _id - _first + 1")
    )
    return numbered_df.select(output_col, *map(quoted, scan_df.columns))


def _exclusive_running_sum(value: Column | str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_window), lit(0))
