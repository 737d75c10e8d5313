"""Detect PII with weak supervision, using built-in SQL functions.

Regex patterns generate candidate spans. Regex, gazetteer and context labelers vote on each one, and
a label model converts the votes across the corpus into probabilities. These soft labels train a
span classifier that also uses each span's shape and context words, so it can classify spans where
the labelers give little signal. Each PII kind is matched independently so that one cannot mask
another, and only the candidate spans are shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from pitwall.llm.corpus import (
    DOCUMENT_KEY,
    annotate_documents,
    let,
    sample_by_hash,
    texts,
)
from pitwall.llm.label_model import LabelModel, vote
from pitwall.llm.pii_lexicon import (
    BASE_KINDS,
    NON_PII_KEYWORDS,
    LEARNED_KINDS,
    PiiKind,
    any_of,
)
from pitwall.sources.scratch import stage_result

LABELERS = ("regex_vote", "gazetteer_vote", "context_vote")
_WORD_START = r"(?<![\p{L}\p{N}])"
_CONTEXT_CHARS = 32
_N_WEIGHTS = 4096
_TRAINING_STEPS = 300
# L2 penalty that prevents a rare context word from outweighing the labeler votes.
_REGULARIZATION = 0.5


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on the hashed features of a candidate span."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, spans: DataFrame, target: Column, max_examples: int
    ) -> "SpanClassifier":
        """Fit to soft labels, deduplicating spans by their features and sampling by hash."""
        deduplicated = spans.groupBy(_build_features().alias("features")).agg(
            avg(target).alias("target")
        )
        examples = sample_by_hash(
            deduplicated, xxhash64("features"), max_examples
        ).collect()
        if not examples:
            return cls(np.zeros(_N_WEIGHTS))
        return cls(_fit_logistic_regression(*map(np.array, zip(*examples))))

    def probability(self) -> Column:
        """Return the predicted probability that a candidate span is PII."""
        weights = from_json(lit(str(self.weights.tolist())), "array<double>")
        log_odds = aggregate(
            _build_features(), lit(0.0), lambda acc, index: acc + weights[index]
        )
        return 1 / (1 + exp(-log_odds))


def find_personal_data(
    docs: DataFrame,
    learned_kinds: Sequence[PiiKind] = LEARNED_KINDS,
    min_probability: float = 0.5,
    max_examples: int = 20_000,
) -> DataFrame:
    """Add PII ``spans``: structs of ``start``, ``end``, ``kind``, ``is_base`` and ``probability``.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start,
    then by kind in lexicon order. A base kind match is reported if and only if it is well-formed.
    A ``learned_kinds`` match is reported if it scores at least ``min_probability``, overlaps no
    base span and is not contained in another such match. For identical offsets, the match with the
    higher probability is kept. Partially overlapping matches are both kept so that they can be
    fully redacted. The label model is fitted to all candidate spans, and the classifier to at most
    ``max_examples`` distinct ones.

    Null or empty texts have no spans, and there is no limit on text length. Each row gets the spans
    of its own text, even if its id is null or duplicated. Other columns pass through, except for an
    existing ``spans`` column. Empty input yields empty output.
    """
    doc_spans = _spans_by_document(docs, learned_kinds, min_probability, max_examples)
    return annotate_documents(docs, doc_spans, spans="coalesce(found.spans, array())")


def redact(docs: DataFrame) -> DataFrame:
    """Replace each of the ``spans`` in ``text`` with ``<kind>``, merging overlapping spans."""
    gap_sql = "substr(text, done.end + 1, span.start - done.end)"
    tagged_sql = f"concat(done.text, {gap_sql}, '<', span.kind, '>')"
    redacted_sql = f"""aggregate(
        spans, struct('' AS text, 0 AS end),
        (done, span) -> struct(if(span.start < done.end, done.text, {tagged_sql}) AS text,
                               greatest(done.end, span.end) AS end),
        done -> concat(done.text, substr(text, done.end + 1)))"""
    return docs.withColumn("text", expr(redacted_sql))


@stage_result
def propose_spans(
    docs: DataFrame, learned_kinds: Sequence[PiiKind] = LEARNED_KINDS
) -> DataFrame:
    """Return every PII pattern match with its offsets, context and labeler votes."""
    kinds = (*BASE_KINDS, *learned_kinds)
    patterns = [kind.pattern for kind in BASE_KINDS]
    patterns += [f"{_WORD_START}(?:{kind.pattern})" for kind in learned_kinds]
    match_exprs = [
        _find_matches_sql(kind_no, pattern) for kind_no, pattern in enumerate(patterns)
    ]
    matches = (
        texts(docs)
        .selectExpr(*DOCUMENT_KEY, f"inline(concat({', '.join(match_exprs)}))")
        .repartition(*DOCUMENT_KEY)
        .distinct()
    )
    offset_window = Window.partitionBy(*DOCUMENT_KEY, "kind_no").orderBy("place")

    def case_by_kind(to_sql: Callable[[PiiKind], str]) -> str:
        cases = " ".join(
            f"WHEN {kind_no} THEN {to_sql(kind)}" for kind_no, kind in enumerate(kinds)
        )
        return f"CASE kind_no {cases} END"

    def preceded_by(keywords: Sequence[str]) -> str:
        return rf"before RLIKE r'(?i)(?<!\p{{L}}){any_of(keywords)}(?!\p{{L}})'"

    return (
        matches.withColumn(
            "end", F.sum(expr("gap + length(value)")).over(offset_window).cast("int")
        )
        .withColumn("start", expr("end - length(value)"))
        .selectExpr(
            "* EXCEPT (place, gap)",
            case_by_kind(lambda kind: f"'{kind.name}'") + " AS kind",
            case_by_kind(lambda kind: kind.well_formed) + " AS well_formed",
            case_by_kind(lambda kind: kind.listed) + " AS listed",
        )
        .withColumns(
            {
                "regex_vote": vote("NOT well_formed", "well_formed"),
                "gazetteer_vote": vote("NOT listed", "listed"),
                "context_vote": vote(
                    preceded_by(NON_PII_KEYWORDS),
                    case_by_kind(lambda kind: preceded_by(kind.cues)),
                ),
            }
        )
    )


@stage_result
def _spans_by_document(
    docs: DataFrame,
    learned_kinds: Sequence[PiiKind],
    min_probability: float,
    max_examples: int,
) -> DataFrame:
    candidates = propose_spans(docs, learned_kinds)
    label_model = LabelModel.fit(candidates, LABELERS)
    classifier = SpanClassifier.fit(candidates, label_model.posterior(), max_examples)
    accepted = candidates.withColumns(
        {
            "is_base": col("kind_no") < len(BASE_KINDS),
            "probability": classifier.probability(),
        }
    ).where(f"if(is_base, well_formed, probability >= {min_probability})")

    doc_window = Window.partitionBy(*DOCUMENT_KEY)
    prev_base_end = F.max(expr("if(is_base, end, 0)")).over(doc_window.orderBy("start"))
    reverse_window = doc_window.orderBy(desc("start"))
    next_base_start = F.min(expr("if(is_base, start, NULL)")).over(reverse_window)
    no_base_overlap = (prev_base_end <= col("start")) & (
        coalesce(next_base_start, "end") >= col("end")
    )
    priority_window = doc_window.orderBy(
        "start", desc("end"), desc("probability"), "kind_no"
    )
    max_prev_end = F.max("end").over(
        priority_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sorted_spans = sort_array(
        collect_list(
            struct("start", "kind_no", "end", "kind", "is_base", "probability")
        )
    )
    return (
        accepted.withColumn("is_clear", no_base_overlap)
        .where("is_base OR is_clear")
        .withColumn("covered_to", max_prev_end)
        .where("is_base OR end > coalesce(covered_to, 0)")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            transform(sorted_spans, lambda span: span.dropFields("kind_no")).alias(
                "spans"
            )
        )
    )


def _find_matches_sql(kind_no: int, pattern: str) -> str:
    """Build SQL that extracts each match and its preceding gap length, used to compute offsets."""
    structs_sql = f"""transform(matches, (value, i) -> struct(
        {kind_no} AS kind_no, i AS place, value AS value, length(gaps[i]) AS gap,
        right(gaps[i], {_CONTEXT_CHARS}) AS before,
        left(gaps[i + 1], {_CONTEXT_CHARS}) AS after))"""
    gaps_sql = f"if(size(matches) > 0, split(text, r'{pattern}'), NULL)"
    matches_sql = f"regexp_extract_all(text, r'{pattern}', 0)"
    return let("matches", matches_sql, let("gaps", gaps_sql, structs_sql))


def _build_features() -> Column:
    shape = r"regexp_replace(regexp_replace(value, r'\p{L}+', 'a'), '[0-9]+', '0')"
    features = [
        "true",
        ", ".join(LABELERS),
        *LABELERS,
        *(f"kind, {labeler}" for labeler in LABELERS),
        "kind, int(log2(length(value)))",
        f"kind, left({shape}, 12)",
        r"lower(regexp_extract(before, r'(\p{L}+)\P{L}*$'))",
        r"lower(regexp_extract(after, r'(\p{L}+)'))",
    ]
    indices = (
        f"pmod(hash({i}, {feature}), {_N_WEIGHTS})"
        for i, feature in enumerate(features)
    )
    return expr(f"array({', '.join(indices)})")


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit by Nesterov accelerated gradient descent, with step sizes from curvature bounds."""
    indices = features.ravel()
    n_features = features.shape[1]
    curvature = (
        np.bincount(indices, minlength=_N_WEIGHTS) * n_features / 4 + _REGULARIZATION
    )
    weights = lookahead = np.zeros(_N_WEIGHTS)
    for step in range(_TRAINING_STEPS):
        errors = 1 / (1 + np.exp(-lookahead[features].sum(axis=1))) - targets
        gradient = (
            np.bincount(indices, errors.repeat(n_features), _N_WEIGHTS)
            + _REGULARIZATION * lookahead
        )
        prev_weights = weights
        weights = lookahead - gradient / curvature
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
