"""Tests for near-duplicate search across many variants of one text. All texts are synthetic."""

import random

from pyspark.sql.functions import expr

from pitwall.llm import relative_edit_join
from pitwall.llm.relative_edit_join import later_relative_copies
from pitwall.operators.small_tables import from_rows
from tests.llm.corpora import to_multiset, generate_prose


def make_variant(rng: random.Random, text: str, n_words: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_words):
        words[pos] = "".join(rng.choices("ABCDEFGHIJKLMNÉ🏁", k=rng.randint(2, 5)))
    return " ".join(words)


def test_mostly_non_matching_variants_avoid_pair_explosion(spark, monkeypatch):
    rng = random.Random(0)
    text = generate_prose("template", 40)[:130]
    lines = {
        make_variant(rng, text, rng.choice([1, 2, 2, 2, 2, 2, 2, 2]))
        for _ in range(700)
    }
    lines |= {f"{make_variant(rng, 'a b c', 3)} {'on and ' * 18}" for _ in range(150)}
    shuffled = rng.sample(sorted(lines), len(lines))
    df = from_rows(
        spark, list(enumerate(shuffled)), "rank long, value string"
    ).repartition(4)
    input_counts = {"_candidates": 0, "_matched_in_tiles": 0}

    def track_input_rows(name: str) -> None:
        original = getattr(relative_edit_join, name)

        def spy(input_df, *args):
            input_counts[name] += input_df.count()
            return original(input_df, *args)

        monkeypatch.setattr(relative_edit_join, name, spy)

    for name in input_counts:
        track_input_rows(name)
    join_condition = (
        "earlier < rank AND levenshtein(value, other, int(length(value) DIV 20)) >= 0"
    )
    expected = to_multiset(
        df.join(df.toDF("earlier", "other"), expr(join_condition), "semi"), "rank"
    )
    assert 50 < len(expected) < len(lines) - 200
    assert to_multiset(later_relative_copies(df, 20, 3), "rank") == expected
    assert 0 < input_counts["_matched_in_tiles"] <= 2 * len(lines)
    assert input_counts["_candidates"] < 100 * len(lines)


def test_finds_single_match_in_any_tile_slot(spark):
    rng = random.Random(1)
    n_lines = relative_edit_join._TILE_SLOTS + 40
    lines = ["".join(rng.choices("abcdefghé🏁", k=70)) for _ in range(n_lines)]
    edits = [
        lambda line: f"###{line}",
        lambda line: line[3:],
        lambda line: f"##{line}##",
    ]
    lines += [edits[i % 3](line) for i, line in enumerate(lines)]
    df = from_rows(spark, list(enumerate(lines)), "rank long, value string")
    values = relative_edit_join._assign_ids(df, 20)
    hot_key_members = values.selectExpr("id AS left_id", "n AS left_n", "0L AS key")
    tiled = relative_edit_join._assign_tiles(values, hot_key_members)
    candidates = relative_edit_join._by_rarest_pieces(tiled, values, 7, 50_000)
    matches = relative_edit_join._verify_tile_candidates(candidates, tiled, values)
    assert to_multiset(matches, "id") == to_multiset(
        (n_lines + i,) for i in range(n_lines) if i % 3 < 2
    )
