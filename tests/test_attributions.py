import numpy as np
import pytest

from pitwall.models import attributions


def random_tree(rng: np.random.Generator, depth: int, leaf_probability: float) -> tuple:
    if depth == 0 or rng.random() < leaf_probability:
        return rng.normal(), 1.0, 0, 0.0, ()
    children = tuple(random_tree(rng, depth - 1, leaf_probability) for _ in range(2))
    return rng.normal(), 1.0, int(rng.integers(3)), float(rng.integers(5)), children


@pytest.mark.parametrize(("depth", "stops"), [(0, 0), (4, 0.3), (9, 0)])
def test_leaf_table_contributions_match_tree_traversal(depth, stops):
    rng = np.random.default_rng(depth)
    trees = [random_tree(rng, depth, stops) for _ in range(8)]
    matrix = rng.integers(6, size=(200, 3)).astype(float)
    expected = np.zeros((200, 3))
    for row, contributions in zip(matrix, expected):
        for node in trees:
            while node[-1]:
                log_odds, _, feature, threshold, children = node
                node = children[int(row[feature] > threshold)]
                contributions[feature] += node[0] - log_odds
    leaf_tables = [attributions._build_leaf_table(tree, 3) for tree in trees]
    np.testing.assert_allclose(
        attributions._sum_tree_contributions(leaf_tables, matrix), expected, atol=1e-12
    )
