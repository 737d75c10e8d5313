import time

from pitwall.llm.edit_join import is_within_distance
from pitwall.operators.small_tables import from_rows
from tests.llm.corpora import generate_prose


def test_edit_distance_is_fast_with_long_common_prefix_and_suffix(spark):
    prefix = generate_prose("head", 30_000)
    suffix = generate_prose("tail", 30_000)
    pairs = [
        (prefix + suffix, prefix + "#" * 900 + suffix, threshold)
        for threshold in (899, 900)
    ]
    df = from_rows(spark, pairs, "a string, b string, k int")
    assert df.count() == 2
    start_time = time.monotonic()
    assert df.where(is_within_distance("a", "b", "k")).select("k").collect() == [(900,)]
    assert time.monotonic() - start_time < 30


def test_edit_distance_to_prefix_or_suffix_equals_length_difference(spark):
    pairs = [
        ("aaa", "aaaaa"),
        ("é🏁b", "é🏁"),
        ("", "ab"),
        ("", ""),
        ("abab", "ab"),
        ("ab", "ab"),
    ]
    rows = [(*pair, threshold) for pair in pairs for threshold in range(3)]
    df = from_rows(spark, rows, "a string, b string, k int")
    matches = df.where(is_within_distance("a", "b", "k")).collect()
    assert sorted(matches) == sorted(
        (a, b, k) for a, b, k in rows if abs(len(a) - len(b)) <= k
    )
