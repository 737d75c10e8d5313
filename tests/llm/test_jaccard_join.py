import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from pitwall.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    compute_signatures,
)
from tests.llm.corpora import (
    Docs,
    assert_passed_through,
    to_multiset,
    documents,
    make_edge_case_docs,
    generate_prose,
    words,
)


def shingles(text: str | None, n: int) -> set[tuple]:
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, bool(tokens)))
    }


def groups_by_brute_force(rows: Docs, n: int, threshold: Fraction) -> Counter:
    shingle_sets = [(doc_id, shingles(text, n)) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    eligible = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if shingle_set and doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(eligible, 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return to_multiset(
        (i, len(shingle_set), min(components[i]), len(components[i]))
        for i, shingle_set in shingle_sets
    )


def make_near_duplicate_docs() -> Docs:
    """Build a corpus of variants above and below the thresholds, chained variants and short texts."""
    rng = random.Random(3)
    texts = ["Hi", "hi", "HI there", "hi\tthere", "É", "é", "a " * 9, "a a a"]
    for seed, (n_words, n_variants) in enumerate(
        [(12, 10), (40, 30), (90, 120), (300, 30)]
    ):
        members = [words(generate_prose(seed, n_words))]
        for _ in range(n_variants):
            variant = list(rng.choice([members[0], rng.choice(members)]))
            for _ in range(rng.randint(0, 1 + n_words // 40)):
                pos = rng.randrange(len(variant))
                variant[pos : pos + rng.randint(0, 2)] = rng.choice([[], ["x"], ["y"]])
            members.append(variant)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_docs(),
        (1000, generate_prose("no id")),
        (1001, generate_prose("two of two")),
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (5, 8, 9, 10)]
)
def test_similar_sets_share_a_signature_that_bounds_their_overlap(threshold):
    rng, n_similar = random.Random(5), 0
    for _ in range(2000):
        universe = [rng.getrandbits(64) for _ in range(rng.randint(1, 90))]
        weights = [rng.random() ** 4 for _ in range(3)]
        arity = dict(
            zip(universe, sorted(rng.choices((1, 2, 3), weights, k=len(universe))))
        )
        pair = [
            [x for x in universe if rng.random() > (1 - threshold) / 2]
            for _ in range(2)
        ]
        overlap = len(set(pair[0]) & set(pair[1]))
        if overlap and overlap >= threshold * len({*pair[0], *pair[1]}):
            n_similar += 1
            left_sigs, right_sigs = (
                compute_signatures(len(s), s, [arity[x] for x in s], threshold)
                for s in pair
            )
            assert any(
                min(len(pair[0]) - left_sigs[key], len(pair[1]) - right_sigs[key])
                >= overlap
                for key in left_sigs.keys() & right_sigs.keys()
            )
    assert n_similar > 500


def test_frequent_shingles_use_bounded_number_of_composite_signatures():
    hashes = [random.Random(n).getrandbits(62) for n in range(5000)]
    assert (
        list(compute_signatures(5000, hashes, [1] * 5000, Fraction(9, 10)))
        == hashes[:501]
    )
    triples = compute_signatures(5000, hashes, [3] * 5000, Fraction(9, 10))
    assert not triples.keys() & set(hashes)
    assert len(triples) < 5000


@pytest.mark.parametrize(
    ("n_words", "threshold", "class_levels"), [(3, "0.9", (5, 10)), (5, "0.8", (1, 4))]
)
def test_groups_match_brute_force(spark, n_words, threshold, class_levels):
    rows = make_near_duplicate_docs()
    docs = documents(spark, rows)
    grouped = near_duplicate_groups(
        docs, n_words, float(threshold), class_levels, 40_000
    )
    actual = to_multiset(
        grouped, "doc_id", "n_shingles", "component_id", "component_size"
    )
    assert actual == groups_by_brute_force(rows, n_words, Fraction(threshold))
    assert_passed_through(grouped, "component_id")


def test_keeps_lowest_id_per_group_with_inclusive_threshold(spark):
    rows = [
        (3, "a b c d e"),
        (2, "a b c d"),
        (4, "a b c"),
        (5, None),
        (6, None),
        (None, "a b c"),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs, n_words=1, threshold=0.8)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated, "doc_id", "text") == to_multiset(rows[1:])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_corpus_without_words(spark, rows):
    grouped = near_duplicate_groups(documents(spark, rows))
    assert to_multiset(grouped, "n_shingles", "component_id") == to_multiset(
        (0, doc_id) for doc_id, _ in rows
    )
