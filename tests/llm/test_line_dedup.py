import random
from functools import partial
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr, least, levenshtein, lit

from pitwall.llm import edit_join, relative_edit_join
from pitwall.llm.edit_join import (
    add_segment_keys,
    banded_distance,
    is_within_distance,
    later_near_copies,
    similar_strings,
)
from pitwall.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from pitwall.llm.relative_edit_join import later_relative_copies
from pitwall.operators.small_tables import from_rows
from tests.llm.corpora import (
    assert_passed_through,
    to_multiset,
    documents,
    make_edge_case_docs,
    generate_prose,
)

LETTERS = "abcdé🏁 "
COUNT_COLUMNS = ("n_lines", "n_exact_repeats", "n_near_repeats")


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        n_deleted, n_inserted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = text[:pos] + rng.choice(LETTERS) * n_inserted + text[pos + n_deleted :]
    return text


@pytest.fixture
def candidate_counts(monkeypatch) -> list[int]:
    """Record the number of candidate pairs generated by each pass of either join."""
    counts = []

    def spy(original, *args):
        pairs = original(*args)
        counts.append(pairs.count())
        return pairs

    for module in (edit_join, relative_edit_join):
        monkeypatch.setattr(module, "_candidates", partial(spy, module._candidates))
    return counts


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_banded_distance_matches_capped_levenshtein(spark, max_edits):
    rng, pairs = random.Random(max_edits), []
    for _ in range(1500):
        text = "".join(rng.choices(LETTERS[: rng.randint(1, 7)], k=rng.randint(0, 40)))
        pairs.append(
            (text, apply_random_edits(rng, text, rng.randint(0, 2 * max_edits + 2)))
        )
    df = from_rows(spark, pairs, "a string, b string").repartition(4)
    capped = least(levenshtein("a", "b"), lit(max_edits + 1))
    assert (
        df.where(~banded_distance("a", "b", max_edits).eqNullSafe(capped)).collect()
        == []
    )


@pytest.mark.parametrize(("max_edits", "crowded_above"), [(2, 1), (3, 8)])
def test_similarity_join_matches_brute_force(spark, max_edits, crowded_above):
    rng = random.Random(1)
    templates = [
        "".join(rng.choices(LETTERS, k=length)) for length in (6, 11, 17, 18, 26)
    ]
    variants = {
        apply_random_edits(rng, text, rng.randint(0, 3))
        for text in templates
        for _ in range(35)
    }
    values = list(enumerate(sorted(text for text in variants if len(text) > max_edits)))
    distances = [
        (left_id, right_id, edit_distance(left, right))
        for (left_id, left), (right_id, right) in combinations(values, 2)
        if abs(len(left) - len(right)) <= max_edits
    ]
    expected = to_multiset(pair for pair in distances if pair[2] <= max_edits)
    df = from_rows(spark, values, "id long, value string")
    keyed = add_segment_keys(df, max_edits, max_edits + 1)
    ranked = df.withColumn("rank", col("id"))
    actual = similar_strings(
        keyed, lambda ids: ranked.join(ids, "id"), max_edits, crowded_above
    )
    assert len(expected) > 200
    assert to_multiset(actual, "*") == expected


@pytest.mark.parametrize("max_edits", [1, 2])
def test_finds_all_matches_among_strings_differing_in_one_field(spark, max_edits):
    rng = random.Random(max_edits)
    fields = [
        "".join(rng.choices("0123456é🏁", k=rng.randint(3, 6))) for _ in range(900)
    ]
    lines = {
        f"Entry {field} of the list that goes on" for field in ["", "7", *fields[:600]]
    }
    lines |= {f"The list ends at the number {field}" for field in fields[600:]}
    lines |= {
        apply_random_edits(rng, "A line that is edited anywhere", 2) for _ in range(200)
    }
    shuffled = rng.sample(sorted(lines), len(lines))
    df = from_rows(spark, list(enumerate(shuffled)), "id long, value string")
    expected = to_multiset(
        df.toDF("left_id", "a")
        .join(df.toDF("right_id", "b"), expr("left_id < right_id"))
        .withColumn("distance", levenshtein("a", "b"))
        .where(col("distance") <= max_edits),
        *("left_id", "right_id", "distance"),
    )
    keyed = add_segment_keys(df, max_edits, 20)
    ranked = df.withColumn("rank", col("id"))
    args = (keyed, lambda ids: ranked.join(ids, "id"), max_edits, 1)
    assert to_multiset(similar_strings(*args), "*") == expected
    assert to_multiset(later_near_copies(*args), "id") == to_multiset(
        {(right_id,) for _, right_id, _ in expected}
    )


@pytest.mark.parametrize("n_words", [10, 12])
def test_large_near_duplicate_group_avoids_pair_explosion(
    spark, candidate_counts, n_words
):
    line = generate_prose("copied line", n_words)
    chars = [chr(0x400 + n) for n in range(40)]
    variants = [
        line[:i] + char + line[i + 1 :] for i in range(len(line)) for char in chars
    ]
    n_outlier_edits = max(2, len(line) // 20) + 1
    outlier = "#" * n_outlier_edits + line[n_outlier_edits:]
    deduplicated = drop_repeated_lines(
        documents(spark, list(enumerate([outlier, *variants])))
    )
    assert to_multiset(deduplicated, "text") == to_multiset(
        [(outlier,), (variants[0],)]
    )
    assert sum(candidate_counts) < 20 * len(variants)


def test_lines_with_serial_numbers_avoid_pair_explosion(spark, candidate_counts):
    serials = random.Random(0).sample(range(10**9), 3000)
    lines = [
        f"Your order has been sent off under the number {serial:09}"
        for serial in serials
    ]
    assert drop_repeated_lines(documents(spark, list(enumerate(lines)))).count() > 2900
    assert sum(candidate_counts) < len(lines)


def test_removes_only_later_duplicate_lines(spark):
    footer = "All rights reserved by the makers"
    long_line = generate_prose("long line", 5000)
    cases = [
        (1, f"First\n\n{footer}\n{footer}\n", f"First\n\n{footer}\n", 3, 1, 0),
        (2, f"{footer}!!\n \nFirst\nFirsts", " \nFirsts", 3, 1, 1),
        (3, f"{footer}!!??", "", 1, 0, 1),
        (4, f">>>{footer}", f">>>{footer}", 1, 0, 0),
        (5, long_line, long_line, 1, 0, 0),
        (6, f"x{long_line}y\nend", "end", 2, 0, 1),
        *((doc_id, footer, "", 1, 1, 0) for doc_id in range(10, 300)),
    ]
    for doc_id, text in make_edge_case_docs():
        cases.append((doc_id, text, text, int(bool((text or "").strip())), 0, 0))
    cleaned = remove_repeated_lines(
        documents(spark, [case[:2] for case in reversed(cases)])
    )
    assert to_multiset(cleaned, "doc_id", "text", *COUNT_COLUMNS) == to_multiset(
        (case[0], *case[2:]) for case in cases
    )
    assert_passed_through(cleaned, "n_lines")


def test_filter_drops_only_documents_with_all_lines_removed(spark):
    docs = documents(
        spark, [(1, "a\nb"), (2, "b\n\na"), (3, "a\nc"), (4, None), (5, "\n")]
    )
    deduplicated = drop_repeated_lines(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated, "doc_id", "text") == to_multiset(
        [(1, "a\nb"), (3, "c"), (4, None), (5, "\n")]
    )


def test_handles_empty_input_and_rejects_invalid_limits(spark):
    docs = documents(spark, [])
    assert remove_repeated_lines(docs).collect() == []
    with pytest.raises(ValueError, match="min_chars"):
        remove_repeated_lines(docs, max_edits=3, min_chars=3)


def test_edit_threshold_scales_with_line_length(spark):
    rows = []
    for length in (40, 59, 60, 200, 876, 3000):
        for extra in (0, 1):
            line, n_edits = (
                generate_prose((length, extra), length)[:length],
                max(2, length // 20) + extra,
            )
            positions = {length * (2 * i + 1) // (2 * n_edits) for i in range(n_edits)}
            variant = "".join(
                "#" if i in positions else char for i, char in enumerate(line)
            )
            rows.append((len(rows), f"{line}\n{variant}", 1 - extra))
    cleaned = remove_repeated_lines(documents(spark, [row[:2] for row in rows]))
    assert to_multiset(cleaned, "doc_id", "n_near_repeats") == to_multiset(
        row[::2] for row in rows
    )


@pytest.mark.parametrize("crowded_above", [0, 10**6])
def test_relative_edit_join_matches_brute_force(spark, crowded_above):
    rng = random.Random(3)
    lines = {
        apply_random_edits(rng, text, rng.randint(0, length // 14))
        for length in (58, 61, 79, 82, 111, 121, 182, 383)
        for text in ["".join(rng.choices(LETTERS, k=length))]
        for _ in range(40)
    }
    shuffled = rng.sample(sorted(lines), len(lines))
    df = from_rows(
        spark, list(enumerate(shuffled)), "rank long, value string"
    ).repartition(4)
    near_duplicates = df.join(
        df.toDF("earlier", "other"),
        expr("earlier < rank AND levenshtein(value, other) <= length(value) DIV 20"),
        "left_semi",
    )
    expected = to_multiset(near_duplicates.where("length(value) >= 60"), "rank")
    assert 100 < len(expected) < len(lines) - 50
    assert (
        to_multiset(later_relative_copies(df, 20, 3, crowded_above), "rank") == expected
    )


def test_long_lines_with_shared_passage_avoid_pair_explosion(spark, candidate_counts):
    lines = [
        f"{generate_prose('passage', 15)} {generate_prose(i, 25)}" for i in range(1500)
    ]
    lines += [f"{generate_prose('copied line', 40)} {i:05}" for i in range(1500)]
    df = from_rows(spark, list(enumerate(lines)), "rank long, value string")
    assert to_multiset(later_relative_copies(df, 20, 3), "rank") == to_multiset(
        (i,) for i in range(1501, 3000)
    )
    assert sum(candidate_counts) < 20 * len(lines)


def test_ngram_join_runs_in_batches_and_finds_all_matches(spark, monkeypatch):
    lengths = [70] * 10 + [100] * 10 + [200] * 60
    lines = [generate_prose(i, length)[:length] for i, length in enumerate(lengths)]
    lines += [f"#{line[:40]}#{line[41:]}" for line in lines]
    batch_sizes = []
    original = relative_edit_join._meetings

    def spy(batch_df, *args):
        batch_sizes.append(batch_df.count())
        return original(batch_df, *args)

    monkeypatch.setattr(relative_edit_join, "_meetings", spy)
    monkeypatch.setattr(relative_edit_join, "_MIN_WAVE_CHARS", 13_000)
    df = from_rows(spark, list(enumerate(lines)), "rank int, value string")
    assert to_multiset(later_relative_copies(df, 20, 3), "rank") == to_multiset(
        (i,) for i in range(80, 160)
    )
    assert max(batch_sizes) < 0.6 * sum(batch_sizes)


def test_chunked_distance_check_matches_levenshtein_on_long_lines(spark):
    rng, pairs = random.Random(4), []
    for _ in range(300):
        text = "".join(
            rng.choices(LETTERS[: rng.randint(1, 7)], k=rng.randint(0, 2200))
        )
        pairs.append(
            (text, apply_random_edits(rng, text, rng.randint(0, 9)), rng.randint(0, 7))
        )
    df = from_rows(spark, pairs, "a string, b string, k int").repartition(4)
    assert (
        df.where(
            is_within_distance("a", "b", "k") != expr("levenshtein(a, b) <= k")
        ).collect()
        == []
    )


def test_unmatched_segment_count_is_distance_lower_bound_and_prunes_partial_overlaps(
    spark,
):
    rng, pairs = random.Random(5), []
    for i in range(400):
        text = generate_prose(i, 60)[: rng.randint(80, 300)]
        shifted = f"{'#' * (i % 9)}{text[i % 7 :]}"
        pairs.append((apply_random_edits(rng, shifted, rng.randint(0, 6)), text))
    df = from_rows(spark, pairs, "a string, b string").withColumn(
        "k", levenshtein("a", "b")
    )
    exceeds_limit = f"{edit_join._count_unmatched_segments_sql('a', 'b', 'k')} > k"
    assert df.where(exceeds_limit).collect() == []

    prefix = generate_prose("passage", 30)
    dissimilar_pairs = [
        (f"{prefix} {generate_prose(i, 60)}", f"{prefix} {generate_prose(~i, 60)}", 25)
        for i in range(50)
    ]
    assert (
        from_rows(spark, dissimilar_pairs, "a string, b string, k int")
        .where(exceeds_limit)
        .count()
        == 50
    )


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Record the number of text pairs compared in each round of the relative edit join."""
    counts = []
    original = relative_edit_join._compared

    def spy(pairs, *args):
        counts.append(pairs.count())
        return original(pairs, *args)

    monkeypatch.setattr(relative_edit_join, "_compared", spy)
    return counts


def test_common_phrase_skips_refined_search_and_needs_few_comparisons(
    spark, monkeypatch, comparisons
):
    rng, lines = random.Random(6), []
    for _ in range(400):
        text = "".join(rng.choices(LETTERS, k=600))
        pos = rng.randrange(600)
        lines.append(f"{text[:pos]}on the other hand,{text[pos:]}")
    df = from_rows(
        spark, list(enumerate([*lines, f"{lines[7]}!"])), "rank long, value string"
    )
    monkeypatch.setattr(relative_edit_join, "_by_rarest_pieces", None)
    assert to_multiset(later_relative_copies(df, 20, 3), "rank") == to_multiset(
        [(400,)]
    )
    assert sum(comparisons) < len(lines) / 4


def test_finds_match_when_only_intact_segment_is_common_phrase(spark, monkeypatch):
    rng = random.Random(7)
    lines = [f"on the contrary{''.join(rng.choices(LETTERS, k=45))}" for _ in range(70)]
    lines += [f"{line[:20]}#{line[21:35]}#{line[36:50]}#{line[51:]}" for line in lines]
    df = from_rows(spark, list(enumerate(lines)), "rank long, value string")
    monkeypatch.setattr(relative_edit_join, "_by_rarest_pieces", None)
    assert to_multiset(later_relative_copies(df, 20, 3), "rank") == to_multiset(
        (i,) for i in range(70, 140)
    )


def test_small_near_duplicate_group_needs_one_comparison_per_duplicate(
    spark, comparisons
):
    lines = [f"{generate_prose('copied line', 40)} {i:03}" for i in range(40)]
    df = from_rows(spark, list(enumerate(lines)), "rank long, value string")
    assert later_relative_copies(df, 20, 3).count() == sum(comparisons) == 39


def test_line_is_not_flagged_as_duplicate_of_later_line_with_common_phrase(spark):
    rng = random.Random(8)
    lines = [
        f"on the contrary{''.join(rng.choices(LETTERS, k=65))}" for _ in range(110)
    ]
    lines += [f"{line[:76]}###" for line in lines]
    df = from_rows(spark, list(enumerate(lines)), "rank long, value string")
    assert later_relative_copies(df, 20, 3).collect() == []
