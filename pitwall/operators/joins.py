"""Joins that stay spread over the cluster when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from pitwall.operators.parts import partition_columns
from pitwall.session import shuffle_partitions
from pitwall.sources.scratch import stage

# A key that a lookup lists more often is dealt out in shares of about this many rows.
_ROWS_PER_SALT = 1000
# Keys are counted on this part of a lookup. That decides only how rows are spread, not which match.
_SAMPLE_FRACTION = 0.02


def join_group_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add to every row the columns of its group's summary row. A null key matches a null key.

    Aggregating and joining back replaces a window over the group, which would pass a hot group
    through one task. The null-safe comparison also gives the summary an exchange of its own.
    Adaptive execution needs that to split a hot key: it leaves a join alone if one side is an
    aggregate that reuses the join's exchange.
    """
    signs = dict.fromkeys(partition_columns(rows, summary), "=") | dict.fromkeys(
        keys, "<=>"
    )
    renamed = {key: f"_summary_{key}" for key in signs}
    same_group = " AND ".join(
        f"{key} {signs[key]} {other}" for key, other in renamed.items()
    )
    summary = _avoid_broadcast_if_copartitioned(summary, rows).withColumnsRenamed(
        renamed
    )
    return rows.join(summary, expr(same_group), "left").drop(*renamed.values())


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A left join, which needs no shuffle if both tables lie in parts."""
    return rows.join(
        _avoid_broadcast_if_copartitioned(lookup, rows),
        [*partition_columns(rows, lookup), *keys],
        "left",
    )


def filter_by_keys(rows: DataFrame, asked: DataFrame, key: str) -> DataFrame:
    """The rows whose key is asked about. Once staged, few keys are known to fit a broadcast."""
    return rows.join(stage(asked.select(key).distinct()), key, "left_semi")


def join_skewed_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """A left join to a lookup that may list one key any number of times.

    Adaptive execution splits only the left side of a left join. So the lookup's keys are counted
    now, the rows of a hot one are dealt into shares, and the rows that meet it go to every share.
    """
    if partition_columns(rows, lookup):
        return join_lookup(rows, lookup, keys)
    keys = list(keys)
    estimate = count("*") / _SAMPLE_FRACTION
    shares = least(ceil(estimate / _ROWS_PER_SALT), lit(shuffle_partitions(lookup)))
    counted = lookup.select(*keys).dropna().sample(_SAMPLE_FRACTION, seed=0)
    hot = counted.groupBy(*keys).agg(shares.alias("_shares")).where("_shares > 1")
    if hot.isEmpty():
        return rows.join(lookup, keys, "left")
    hot = stage(hot)
    n_shares = coalesce("_shares", lit(1))
    # Even identical rows get different shares. Staging keeps a retried task from dealing anew.
    share = pmod(xxhash64(monotonically_increasing_id()), n_shares)
    dealt = stage(join_group_summary(lookup, hot, keys).withColumn("_share", share))
    return (
        join_group_summary(rows, hot, keys)
        .withColumn("_share", explode(sequence(lit(0), n_shares - 1)))
        .join(dealt.withColumnRenamed("_shares", "_met"), [*keys, "_share"], "left")
        .where("_shares IS NULL OR _met IS NOT NULL")
        .drop("_share", "_shares", "_met")
    )


def _avoid_broadcast_if_copartitioned(lookup: DataFrame, rows: DataFrame) -> DataFrame:
    """A table in parts is where it is needed already, so a broadcast would only cost memory."""
    return lookup.hint("merge") if partition_columns(rows, lookup) else lookup
