"""Assign documents to shards by descending a weighted tree of regions, racks and shards.

At each level, every child is scored by a hash of the document id and the child's name, scaled by
its weight, and the highest score is selected (the straw buckets of Weil et al., "CRUSH", 2006). A
child's score is independent of its siblings, so when weights change, rows move only into or out of
the reweighted subtrees, never between two unchanged ones.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    from_json,
    lit,
    ln,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from pitwall.llm.corpus import passthrough_columns

_PLACEMENT_TYPE = "struct<region: string, rack: string, shard: int>"
_LEVEL_TYPE = "array<struct<name: string, weight: double, below: {}>>"


@dataclass(frozen=True)
class Shard:
    """A numbered shard within a region and rack. It receives rows in proportion to its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def ancestors(self) -> tuple[tuple[str, ...], ...]:
        """The tree paths of the shard's region and rack."""
        return (self.region,), (self.region, self.rack)


@dataclass(frozen=True)
class ShardTree:
    """A shard hierarchy with a weight for each ``(region,)`` and ``(region, rack)`` node."""

    shards: tuple[Shard, ...]
    weights: Mapping[tuple[str, ...], float]

    def __post_init__(self) -> None:
        if not self.shards or len({shard.number for shard in self.shards}) < len(
            self.shards
        ):
            raise ValueError("A tree needs at least one shard, and no number twice")
        weights = [*self.weights.values(), *(shard.weight for shard in self.shards)]
        if not all(0 < weight < math.inf for weight in weights):
            raise ValueError("Weights must be positive and finite")

    @classmethod
    def balanced(cls, shards: Iterable[Shard]) -> "ShardTree":
        """Build a tree that weights each region and rack by the sum of its shard weights."""
        shards = tuple(shards)
        weights = defaultdict(float)
        for shard in shards:
            for path in shard.ancestors:
                weights[path] += shard.weight
        return cls(shards, dict(weights))

    def with_shard(self, shard: Shard) -> "ShardTree":
        """Return a tree with ``shard`` added. No rows move between existing shards.

        Existing regions and racks keep their weights, so the shard receives rows only from its
        rack, from its region if the rack is new, or from all shards if the region is new. Use
        ``balanced`` to rebalance afterwards, at the cost of moving more rows.
        """
        default_weights = dict.fromkeys(shard.ancestors, shard.weight)
        return ShardTree((*self.shards, shard), {**default_weights, **self.weights})

    def place(self, key: Column) -> Column:
        """Return the ``region``, ``rack`` and ``shard`` for a key as a struct."""
        schema = _LEVEL_TYPE.format(
            _LEVEL_TYPE.format(_LEVEL_TYPE.format(_PLACEMENT_TYPE))
        )
        regions = from_json(lit(json.dumps(self._children((), self.shards))), schema)
        racks = _select_child_by_straw2(regions, key)
        return _select_child_by_straw2(_select_child_by_straw2(racks, key), key)

    def _children(self, path: tuple[str, ...], shards: Iterable[Shard]) -> list[dict]:
        if len(path) == 2:
            return [
                {
                    "name": str(shard.number),
                    "weight": shard.weight,
                    "below": {
                        "region": shard.region,
                        "rack": shard.rack,
                        "shard": shard.number,
                    },
                }
                for shard in shards
            ]
        subtrees = defaultdict(list)
        for shard in shards:
            subtrees[shard.ancestors[len(path)]].append(shard)
        return [
            {
                "name": json.dumps(child_path),
                "weight": self.weights[child_path],
                "below": self._children(child_path, child_shards),
            }
            for child_path, child_shards in subtrees.items()
        ]


def regular_shard(
    number: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> Shard:
    """Return shard ``number`` in a uniform layout that fills racks and regions sequentially."""
    region, rack = divmod(number // shards_per_rack, racks_per_region)
    return Shard(number, f"region-{region}", f"rack-{rack}")


def assign_shards(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, a contiguous zero-based index per shard.

    The shard depends only on ``doc_id`` and the tree, so duplicate texts are distributed like any
    other rows, and the text may be null, empty or of any length. Slots are ordered by a hash of the
    id, giving the same shuffled order on any cluster. They are numbered within narrow hash ranges
    and offset by the sizes of the preceding ranges, so no task holds an entire shard.

    Rows with the same id, including null, share a shard and get consecutive slots. Other columns
    pass through unless they collide with the four added columns. Empty input gives empty output.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (16 * n_partitions // len(tree.shards) + 1).bit_length()
    key = col("doc_id").cast("long")
    assigned = docs.select(
        struct("*").alias("doc"),
        tree.place(key).alias("place"),
        xxhash64(key).alias("turn"),
    ).select(
        "*", "place.shard", shiftright("turn", 64 - range_bits).alias("turn_range")
    )

    shard_window = Window.partitionBy("shard").orderBy("turn_range")
    range_sizes = assigned.groupBy("shard", "turn_range").agg(count("*").alias("size"))
    range_offsets = range_sizes.withColumn(
        "first_slot", F.sum("size").over(shard_window) - col("size")
    )
    range_window = Window.partitionBy("shard", "turn_range").orderBy("turn")
    added_cols = ["region", "rack", "shard", "slot"]
    return (
        assigned.join(range_offsets, ["shard", "turn_range"])
        .withColumn("slot", col("first_slot") + row_number().over(range_window) - 1)
        .select(*passthrough_columns(docs, "doc", added_cols), "place.*", "slot")
    )


def write_shards(docs: DataFrame, tree: ShardTree, folder: str) -> None:
    """Write a new Parquet table with one partition per shard. File names sort in slot order."""
    sort_cols = ["region", "rack", "shard", "slot"]
    sorted_docs = (
        assign_shards(docs, tree)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    sorted_docs.write.partitionBy(*sort_cols[:-1]).parquet(folder)


def _select_child_by_straw2(children: Column, key: Column) -> Column:
    """Return the ``below`` field of the child with the highest ``ln(u) / weight``.

    This selects each child with probability proportional to its weight.
    """

    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, child["name"]), 11) + 1) / 2.0**53
        straw = ln(uniform) / child["weight"]
        return struct(straw.alias("straw"), child["below"].alias("below"))

    return array_max(transform(children, score_child))["below"]
