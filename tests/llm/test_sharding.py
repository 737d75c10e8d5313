from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet
import pytest
from pyspark.sql.functions import col

from pitwall.llm.sharding import (
    Shard,
    ShardTree,
    assign_shards,
    regular_shard,
    write_shards,
)
from tests.helpers import session_settings
from tests.llm.corpora import (
    assert_passed_through,
    to_multiset,
    documents,
    make_edge_case_docs,
)

N_KEYS = 24_000
TREE = ShardTree.balanced(map(regular_shard, range(24)))
ROWS = [*((i, "the same text") for i in range(600)), *make_edge_case_docs()]


def count_shard_assignments(spark, *trees: ShardTree) -> Counter:
    """Count the keys for each combination of shard assignments across the given trees."""
    columns = [tree.place(col("id")).alias(f"tree{n}") for n, tree in enumerate(trees)]
    counts = spark.range(N_KEYS).groupBy(*columns).count().collect()
    return Counter({row[:-1]: row[-1] for row in counts})


def test_shard_sizes_are_proportional_to_weights(spark):
    shards = [
        Shard(n, *location, weight=n + 1)
        for n, location in enumerate(["ax", "ax", "ay", "bx"])
    ]
    sizes = {
        location.shard: n
        for (location,), n in count_shard_assignments(
            spark, ShardTree.balanced(shards)
        ).items()
    }
    assert sizes == pytest.approx(
        {s.number: N_KEYS * s.weight / 10 for s in shards}, rel=0.06
    )


@pytest.mark.parametrize("n_shards", [1, 6, 16, 24])
def test_adding_shard_moves_rows_only_to_new_shard(spark, n_shards):
    tree = ShardTree.balanced(map(regular_shard, range(n_shards)))
    assignments = count_shard_assignments(
        spark, tree, tree.with_shard(regular_shard(n_shards))
    )
    assert {new.shard for old, new in assignments if old != new} == {n_shards}


def test_weight_increase_moves_rows_only_to_upweighted_subtrees(spark):
    target = TREE.shards[17]
    reweighted_tree = ShardTree.balanced(
        replace(s, weight=3) if s == target else s for s in TREE.shards
    )
    moves = [
        (old, new)
        for old, new in count_shard_assignments(spark, TREE, reweighted_tree)
        if old != new
    ]
    assert moves
    for old, new in moves:
        divergence_level = next(level for level in range(3) if old[level] != new[level])
        assert (
            new[: divergence_level + 1]
            == (target.region, target.rack, target.number)[: divergence_level + 1]
        )


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    assigned = assign_shards(documents(spark, ROWS), TREE)
    assert to_multiset(assigned, "doc_id", "text") == to_multiset(ROWS)
    assert_passed_through(assigned, "shard", "slot")
    baseline = to_multiset(assigned, "doc_id", "shard", "slot")
    slots_by_shard = defaultdict(list)
    for _, shard, slot in baseline.elements():
        slots_by_shard[shard].append(slot)
    assert len(slots_by_shard) == 24
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        reassigned = assign_shards(documents(spark, ROWS[::-1]), TREE)
        assert to_multiset(reassigned, "doc_id", "shard", "slot") == baseline


def test_written_shards_are_in_slot_order(spark, tmp_path, small_partitions):
    tree = ShardTree.balanced(map(regular_shard, range(2)))
    write_shards(documents(spark, ROWS), tree, str(tmp_path / "shards"))
    n_rows = 0
    for shard_dir in (tmp_path / "shards").glob("region=*/rack=*/shard=*"):
        parts = map(pyarrow.parquet.ParquetFile, sorted(shard_dir.glob("part-*")))
        slots = [slot for part in parts for slot in part.read()["slot"].to_pylist()]
        assert slots == list(range(len(slots)))
        n_rows += len(slots)
    assert n_rows == len(ROWS)


def test_handles_empty_input_and_rejects_invalid_trees(spark):
    assert assign_shards(documents(spark, []), TREE).collect() == []
    for shards in ([], [regular_shard(1)] * 2, [Shard(0, "a", "x", 0)]):
        with pytest.raises(ValueError):
            ShardTree.balanced(shards)
