import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pitwall.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    align,
    find_leaks,
    flag_contamination,
)
from pitwall.operators.small_tables import from_rows
from tests.llm.corpora import (
    assert_passed_through,
    to_multiset,
    documents,
    make_edge_case_docs,
    generate_prose,
    words,
)

ITEM = generate_prose("item", 36)
OTHER_ITEM = generate_prose("other item", 18)
SEQUENCES = st.lists(st.integers(0, 3), max_size=15)


def best_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if item_word == passage_word else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


def benchmark(spark, *items):
    return from_rows(spark, items, "item_id long, text string").selectExpr(
        "*", "0 AS words"
    )


def embed_in_prose(passage: str | list[str], n_before: int = 60) -> str:
    passage = passage if isinstance(passage, str) else " ".join(passage)
    return (
        f"{generate_prose(passage, n_before)} {passage} {generate_prose([passage], 40)}"
    )


@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_smith_waterman_reference(item, passage):
    alignment = align(np.array(item), np.array(passage))
    assert alignment.score == best_alignment_score(item, passage)
    assert alignment.score == best_alignment_score(
        item, passage[alignment.start : alignment.end]
    )


def test_flags_exact_and_fuzzy_matches_but_not_clean_text(spark):
    item_words = words(ITEM)
    contaminated_texts = [
        ITEM,
        embed_in_prose(ITEM, 20_000),
        embed_in_prose(ITEM.upper().replace(" ", ",\n“")),
        embed_in_prose(
            [word if i % 5 else "swapped" for i, word in enumerate(item_words)]
        ),
        embed_in_prose([word for i, word in enumerate(item_words) if i % 6]),
        embed_in_prose(
            [word if i % 4 else f"{word} indeed" for i, word in enumerate(item_words)]
        ),
        embed_in_prose(
            [word if i % 3 else "swapped" for i, word in enumerate(item_words)]
        ),
        embed_in_prose([word for i, word in enumerate(item_words) if i % 3]),
        embed_in_prose(
            [word if i % 2 else f"{word} indeed" for i, word in enumerate(item_words)]
        ),
        embed_in_prose(item_words[18:] + item_words[:18]),
        embed_in_prose(item_words[10:24]),
        f"{' '.join(item_words[:20])} {embed_in_prose(OTHER_ITEM)} {ITEM}",
    ]
    contaminated = [
        *enumerate(contaminated_texts),
        (None, ITEM),
        *((50, embed_in_prose(ITEM)),) * 2,
    ]
    clean = [(i, generate_prose(i)) for i in range(100, 400)]
    clean += [
        (50, embed_in_prose(item_words[:6])),
        (51, embed_in_prose(sorted(item_words))),
        *make_edge_case_docs(),
    ]
    items = benchmark(
        spark, (7, ITEM), (3, ITEM), (9, OTHER_ITEM), (1, None), (2, "the"), (4, "")
    )
    flagged = flag_contamination(documents(spark, contaminated + clean), items)
    assert to_multiset(
        flagged, "doc_id", "text", "contaminated", "item_id"
    ) == to_multiset(
        [
            *((*row, True, 3) for row in contaminated),
            *((*row, False, None) for row in clean),
        ]
    )
    assert_passed_through(flagged, "item_id")


def test_reports_offsets_for_item_present_in_every_document(spark):
    docs = documents(spark, [(i, f"{generate_prose(i, i)} {ITEM}") for i in range(80)])
    leaks = find_leaks(docs, benchmark(spark, (None, ITEM)))
    actual = to_multiset(leaks, "doc_id", "item_id", "similarity", "start", "end")
    assert actual == to_multiset((i, None, 1.0, i, i + 36) for i in range(80))


def test_short_item_requires_full_match_within_one_document(spark):
    rows = list(
        enumerate(
            ["so red green", "blue so", "red green and blue", "so red, green blue"]
        )
    )
    docs = documents(spark, rows).coalesce(1)
    items = benchmark(spark, (1, "Red green blue"))
    assert to_multiset(
        find_leaks(docs.sortWithinPartitions("doc_id"), items), "doc_id"
    ) == to_multiset([(3,)])
    with pytest.raises(ValueError, match="seed_words"):
        find_leaks(docs, items, seed_words=1)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, ITEM)]), ([(1, ITEM)], [])])
def test_empty_input_produces_no_leaks(spark, rows, items):
    flagged = flag_contamination(documents(spark, rows), benchmark(spark, *items))
    assert [row.contaminated for row in flagged.collect()] == [False] * len(rows)


@pytest.mark.parametrize("n_items", [17, 200])
def test_shared_passage_matches_every_item_containing_it(spark, n_items):
    shared_passage = generate_prose("shared passage", 60)
    items = [
        (i, f"{generate_prose([i], i % 3)} {shared_passage} {generate_prose((i,), 8)}")
        for i in range(n_items)
    ]
    rows = [
        (0, embed_in_prose(shared_passage, 500)),
        *((i, generate_prose(i)) for i in range(1, 100)),
    ]
    leaks = find_leaks(documents(spark, rows), benchmark(spark, *items))
    assert to_multiset(leaks, "doc_id", "item_id") == to_multiset(
        (0, i) for i in range(n_items)
    )
    assert leaks.where(leaks.score < 60 * MATCH).isEmpty()
