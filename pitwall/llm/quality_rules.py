"""Filter documents by weighted votes from quality rules, rather than requiring all rules to pass.

Each rule votes based on a few text metrics, or abstains. A label model estimates each rule's
accuracy from the corpus, and its posterior determines which documents are kept. A document can
therefore fail one unreliable rule and still be kept, but not several reliable ones. All row-level
processing uses built-in SQL, and the texts are read once and never shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pitwall.llm.corpus import DOCUMENT_KEY, let, texts
from pitwall.llm.label_model import LabelModel, vote
from pitwall.sources.scratch import stage

# The most common stop words in English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with in is "
    "der die das und von zu den mit ist nicht "
    "le la les de et des un une du est "
    "el los las que y en del por con una"
).split()
# Letters, with at most one punctuation mark at either end.
_PLAIN_WORD = r"(?<!\S)\p{P}?+\p{L}[\p{L}\p{M}\x27’-]*+\p{P}?+(?!\S)"


@dataclass(frozen=True)
class Rule:
    """SQL predicates on ``compute_text_metrics`` columns for a negative or a positive vote."""

    against: str = "false"
    in_favour: str = "false"


# Thresholds follow the web text filters of Rae et al. (2021) where available.
RULES = {
    "symbols": Rule(against="n_symbols > 0.1 * n_words"),
    "word_length": Rule(against="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    "repeated_lines": Rule(against="n_dup_lines > 0.3 * n_lines"),
    "repeated_words": Rule(
        "n_repeat_words > 0.3 * n_words", "n_repeat_words <= 0.2 * n_words"
    ),
    "vocabulary": Rule(against="n_distinct_words < 3 * sqrt(n_words) - 3"),
    "capitals": Rule(against="n_capitals > 0.4 * word_chars"),
    "exclamations": Rule(against="n_exclamations > 0.2 * n_words"),
    "plain_words": Rule(
        "n_plain_words < 0.6 * n_words", "n_plain_words >= 0.8 * n_words"
    ),
    "stop_words": Rule(
        "n_stop_words < n_words DIV 25", "n_stop_words >= 0.08 * n_words"
    ),
    "sentences": Rule("n_sentences < n_words DIV 100", "n_words <= 60 * n_sentences"),
}


@dataclass(frozen=True)
class QualityRuleResults:
    """The scored ``documents`` and the label ``model`` with each rule's estimated accuracy."""

    documents: DataFrame
    model: LabelModel


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
) -> QualityRuleResults:
    """Compute text metrics, one vote per rule, ``p_quality`` and ``kept`` for each document.

    A document is flagged ``base_failed`` and always rejected if it has fewer than ``min_words``
    words or more than ``max_repeat_percent`` of them are in repeated trigrams. Otherwise it is kept
    if ``p_quality`` is at least ``min_probability``. The model is fitted to all distinct texts, so
    duplicates do not bias it.

    Returns one row per input row, regardless of id, and identical texts get identical results. Null
    or empty texts have zero words, and there is no limit on text length. Other columns are dropped;
    pass the rejected rows to ``corpus.exclude_documents`` to filter a table. Empty input yields
    empty output.
    """
    votes = {name: vote(rule.against, rule.in_favour) for name, rule in rules.items()}
    votes_df = stage(compute_text_metrics(docs)).withColumns(votes)
    model = LabelModel.fit(votes_df.select("text_hash", *rules).distinct(), list(rules))
    base_failed = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    scored_df = votes_df.withColumns(
        {"base_failed": expr(base_failed), "p_quality": model.posterior()}
    )
    passes_filter = ~col("base_failed") & (col("p_quality") >= min_probability)
    return QualityRuleResults(scored_df.withColumn("kept", passes_filter), model)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    r"""Compute per-document counts, splitting words on ASCII whitespace and lines on ``\n``.

    Blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words in any trigram that occurs at least twice in the text.
    """
    metrics = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "regexp_count(text, r'[#*$%&|<>]')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"if(size(words) < 4, 0, {_repeated_words_sql()})",
        "n_distinct_words": "size(array_distinct(words))",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_exclamations": "octet_length(text) - octet_length(replace(text, '!'))",
        "n_plain_words": f"regexp_count(text, r'{_PLAIN_WORD}')",
        "n_stop_words": f"size(filter(words, word -> word IN {tuple(STOP_WORDS)}))",
        "n_sentences": r"regexp_count(text, r'[.?!](?<![?!].)(?!\S)')",
    }
    tokenized_df = texts(docs).selectExpr(
        "*",
        r"regexp_extract_all(text, r'\S+', 0) AS words",
        r"filter(split(text, '\n'), line -> line RLIKE r'\S') AS lines",
    )
    metric_exprs = (f"bigint({sql}) AS {name}" for name, sql in metrics.items())
    return tokenized_df.selectExpr(*DOCUMENT_KEY, *metric_exprs)


def _repeated_words_sql() -> str:
    """Build SQL that counts words in repeated trigrams, sorting to make duplicates adjacent."""
    slices = ", ".join(f"slice(words, {start}, size(words) - 2)" for start in (1, 2, 3))
    trigrams = f"sort_array(arrays_zip({slices}, sequence(0, size(words) - 3)))"
    is_duplicate = " AND ".join(
        f"windows[i].`{field}` = windows[i - 1].`{field}`" for field in (2, 1, 0)
    )
    duplicate_indices = f"filter(sequence(1, size(windows) - 1), i -> {is_duplicate})"
    pair_starts = "array(windows[i - 1].`3`, windows[i].`3`)"
    starts = f"sort_array(flatten(transform({duplicate_indices}, i -> {pair_starts})))"
    word_counts = (
        "transform(starts, (start, i) -> least(get(starts, i + 1) - start, 3))"
    )
    total = f"aggregate({word_counts}, 0, (total, n) -> total + n)"
    return let("starts", let("windows", trigrams, starts), total)
