import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from pitwall.llm.corpus import sample_by_hash
from pitwall.llm.label_model import LabelModel
from pitwall.llm.quality_classifier import QualityModel
from pitwall.llm.quality_rules import RULES, apply_quality_rules, compute_text_metrics
from pitwall.llm.queries import MIN_QUALITY_SCORE, score_quality
from pitwall.llm.text_features import extract_text_features
from pitwall.operators.small_tables import from_rows
from pitwall.sources.scratch import stage
from tests.llm.corpora import (
    to_multiset,
    documents,
    junk,
    make_edge_case_docs,
    generate_prose,
    words,
)

GOOD_DOCS = [(i, generate_prose(i, 60 + i % 200)) for i in range(900)]
BAD_DOCS = [(i, junk(i)) for i in range(1000, 1300)]
BASIC_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_basic_metrics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.7, "d": 0.55}
    truth = np.where(rng.random(20_000) < 0.7, 1, -1)
    votes = [
        np.where(rng.random(len(truth)) < accuracy, truth, -truth)
        * (rng.random(len(truth)) < 0.9)
        for accuracy in accuracies.values()
    ]
    rows = np.column_stack([truth, *votes]).tolist()
    df = from_rows(spark, rows, "truth int, a int, b int, c int, d int")
    model = LabelModel.fit(df, list(accuracies))
    assert model.positive_share == pytest.approx(0.7, abs=0.02)
    for name, accuracy in accuracies.items():
        assert model.accuracy(name) == pytest.approx(accuracy, abs=0.02)
    n_correct = df.where((model.posterior() > 0.5) == (df.truth == 1)).count()
    assert n_correct > np.count_nonzero((sum(votes) >= 0) == (truth == 1)) + 500


def test_text_metrics_match_python_reference(spark):
    rng = np.random.default_rng(1)
    fragments = ["a ", "b ", "A ", "é\t", "#| ", "\n", "a\n", "\r\n", "\u00a0", "<🏁> "]
    rows = [
        (i, "".join(rng.choice(fragments[: 2 + i % 9], i % 60))) for i in range(400)
    ]
    rows += make_edge_case_docs()
    actual = to_multiset(
        compute_text_metrics(documents(spark, rows)), "doc_id", *BASIC_METRICS
    )
    assert actual == to_multiset(
        (doc_id, *compute_basic_metrics(text)) for doc_id, text in rows
    )


def test_rules_reject_junk_but_tolerate_one_weak_negative_vote(spark):
    unknown_language = [
        (i, re.sub("[aeio]", "y", generate_prose(i))) for i in range(2000, 2040)
    ]
    rows = [
        *GOOD_DOCS,
        *BAD_DOCS,
        *unknown_language,
        (3000, generate_prose("short", 49)),
        *make_edge_case_docs(),
    ]
    result = apply_quality_rules(documents(spark, rows))
    result_rows = result.documents.collect()
    assert to_multiset(
        (row.doc_id, row.base_failed) for row in result_rows
    ) == to_multiset(
        (doc_id, metrics[0] < 50 or 2 * metrics[-1] > metrics[0])
        for doc_id, metrics in (
            (doc_id, compute_basic_metrics(text)) for doc_id, text in rows
        )
    )
    kept_ids = {row.doc_id for row in result_rows if row.kept}
    assert kept_ids >= {doc_id for doc_id, _ in GOOD_DOCS + unknown_language}
    assert not kept_ids & {3000, 9001, 9002, *(doc_id for doc_id, _ in BAD_DOCS)}
    assert all(row.stop_words == -1 for row in result_rows if row.doc_id == 2000)
    assert result.model.accuracy("stop_words") < result.model.accuracy("sentences")


@pytest.mark.parametrize(
    ("rows", "n_kept"), [([], 0), (GOOD_DOCS, len(GOOD_DOCS)), (BAD_DOCS, 0)]
)
def test_rules_handle_empty_or_single_class_corpus(spark, rows, n_kept):
    result_df = apply_quality_rules(documents(spark, rows)).documents
    assert set(RULES) <= set(result_df.columns)
    assert result_df.where("kept").count() == n_kept


@pytest.mark.parametrize("n_rows", [0, 150, 5000])
def test_sample_by_hash_selects_rows_with_lowest_hashes(spark, n_rows):
    df = spark.range(n_rows)
    hash_col = xxhash64("id")
    assert sample_by_hash(df, hash_col, 100).collect() == df.orderBy(hash_col).take(100)


def test_classifier_detects_junk_and_estimates_class_prior_without_negative_labels(
    spark,
):
    trusted = extract_text_features(
        documents(spark, [(i, generate_prose([i], 60 + i % 200)) for i in range(600)])
    )
    unlabelled = stage(extract_text_features(documents(spark, GOOD_DOCS + BAD_DOCS)))
    model = QualityModel.fit(trusted, unlabelled)
    assert model.good_share == pytest.approx(0.75, abs=0.05)
    held_out_rows = [
        *((1, generate_prose(-i)) for i in range(1, 200)),
        *((0, junk(i)) for i in range(200)),
    ]
    scores = model.score(
        extract_text_features(documents(spark, held_out_rows))
    ).collect()
    assert (
        np.mean([(row.score >= MIN_QUALITY_SCORE) == row.doc_id for row in scores])
        > 0.98
    )


def test_scoring_ignores_held_out_labels_and_covers_edge_case_rows(spark):
    rows = [*GOOD_DOCS[:300], *BAD_DOCS[:80], *make_edge_case_docs()]

    def compute_scores(held_out_label: int | None) -> Counter:
        labels = [
            (i, held_out_label if is_held_out(i) else int(i < 1000))
            for i, _ in rows[:380:2]
        ]
        labels += [(None, 1), (9005, None), labels[1]]
        labels_df = from_rows(spark, labels, "doc_id long, quality int")
        return to_multiset(
            score_quality(documents(spark, rows), labels_df), "doc_id", "score"
        )

    baseline = compute_scores(1)
    assert baseline == compute_scores(None)
    assert Counter(doc_id for doc_id, _ in baseline.elements()) == Counter(
        i for i, _ in rows
    )
    assert all(0 <= score <= 1 for _, score in baseline)


@pytest.mark.parametrize("rows", [[], GOOD_DOCS[:9]])
def test_scores_default_to_half_without_trusted_text(spark, rows):
    scores = score_quality(
        documents(spark, rows), from_rows(spark, [], "doc_id long, quality int")
    )
    assert [row.score for row in scores.collect()] == [0.5] * len(rows)


def test_model_statistics_include_rows_outside_training_sample(spark):
    trusted = extract_text_features(
        documents(spark, [(i, generate_prose([i], 60 + i % 200)) for i in range(600)])
    )
    features_df = stage(extract_text_features(documents(spark, GOOD_DOCS + BAD_DOCS)))
    # Good documents appear only in the training sample, so it overestimates their proportion.
    sampled = sample_by_hash(features_df, xxhash64("text_hash", lit(0)), 400)
    unlabelled = stage(sampled.union(features_df.where("doc_id >= 1000")).distinct())
    model = QualityModel.fit(trusted, unlabelled, max_rows=400)
    ids, _, features = map(np.array, zip(*unlabelled.collect()))
    assert model.centre == pytest.approx(features.mean(axis=0), abs=1e-6)
    assert model.scale == pytest.approx(features.std(axis=0) + 0.05, abs=1e-5)
    assert model.good_share == pytest.approx(np.mean(ids < 1000), abs=0.06)
