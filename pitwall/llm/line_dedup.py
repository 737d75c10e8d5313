"""Remove lines that are exact or near duplicates of an earlier line in the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    first,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from pitwall.llm.corpus import DOCUMENT_KEY, annotate_documents, let, texts
from pitwall.llm.edit_join import add_segment_keys, later_near_copies
from pitwall.llm.relative_edit_join import later_relative_copies
from pitwall.operators.joins import join_group_summary
from pitwall.sources.scratch import stage, stage_result

_HAS_WORD = r"RLIKE r'\S'"
_LINES = r"split(doc.text, '\n')"


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 20, chars_per_edit: int = 20
) -> DataFrame:
    r"""Remove each line that is within a small edit distance of an earlier line.

    A line's edit limit is one per ``chars_per_edit`` characters, or ``max_edits`` if that is
    greater. By default this is 5% of its length, with no upper bound.

    Lines are split on ``\n`` and ordered by ``doc_id``, then by position in the text. An earlier
    line counts as a match even if it is itself removed. A few edits change the meaning of a short
    line, so lines under ``min_chars`` characters must match exactly. Blank lines are always kept.

    ``text`` is replaced, and three counts are added: ``n_lines`` for non-blank input lines, and
    ``n_exact_repeats`` and ``n_near_repeats`` for those removed. No rows are removed, and empty
    input gives empty output. Null and empty texts are unchanged, and lines may have any length.
    Null ids sort first. Rows that share an id are ordered by text hash; if that is also equal, they
    are treated as one document and get the same result. Other columns pass through unless they
    share a name with one of the count columns.
    """
    cleaned_df = annotate_documents(
        docs,
        _lines_to_keep(docs, max_edits, min_chars, chars_per_edit),
        text=_remaining_text_sql(),
        n_lines=f"bigint(coalesce(array_size(filter({_LINES}, line -> line {_HAS_WORD})), 0))",
        n_exact_repeats="-coalesce(found.n_first, 0)",
        n_near_repeats="coalesce(found.n_first - array_size(found.kept), 0)",
    )
    return cleaned_df.withColumn("n_exact_repeats", expr("n_lines + n_exact_repeats"))


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 20, chars_per_edit: int = 20
) -> DataFrame:
    """Deduplicate lines as in ``remove_repeated_lines``, changing only the ``text`` column.

    Documents that lose all their non-blank lines are dropped. Null or blank documents are kept.
    """
    keep_condition = (
        f"array_size(found.kept) > 0 OR coalesce(doc.text, '') NOT {_HAS_WORD}"
    )
    retained_lines_df = _lines_to_keep(docs, max_edits, min_chars, chars_per_edit)
    return annotate_documents(
        docs, retained_lines_df, where=keep_condition, text=_remaining_text_sql()
    )


def _remaining_text_sql() -> str:
    blank_indices = (
        f"filter(sequence(0, size(lines) - 1), i -> lines[i] NOT {_HAS_WORD})"
    )
    retained_indices = (
        f"sort_array(concat(coalesce(found.kept, array()), {blank_indices}))"
    )
    return let(
        "lines",
        _LINES,
        rf"array_join(transform({retained_indices}, i -> lines[i]), '\n')",
    )


@stage_result
def _lines_to_keep(
    docs: DataFrame, max_edits: int, min_chars: int, chars_per_edit: int
) -> DataFrame:
    """Return each document's first-occurrence count (``n_first``) and retained line positions."""
    if chars_per_edit < 2:
        raise ValueError("chars_per_edit must be at least 2")
    docs = texts(docs).alias("doc")
    lines_df = docs.selectExpr(*DOCUMENT_KEY, f"posexplode({_LINES}) AS (place, value)")
    # Longer lines cannot match any line whose edit limit is only ``max_edits``.
    is_short = f"length(value) < {(max_edits + 1) * chars_per_edit + max_edits}"
    # Shuffle lines as 128-bit hashes. Partial aggregation first reduces duplicates to one per task.
    hashed_df = lines_df.where(f"value {_HAS_WORD}").withColumns(
        {
            "low_bits": xxhash64("value"),
            "high_bits": xxhash64(lit(1), "value"),
            "value": expr(f"if({is_short}, value, '')"),
        }
    )
    distinct_lines_df = stage(
        add_segment_keys(hashed_df, max_edits, min_chars)
        .groupBy("low_bits", "high_bits")
        .agg(
            F.min(struct(*DOCUMENT_KEY, "place")).alias("first"),
            first("keys").alias("keys"),
        )
        .orderBy("first")
        .select(monotonically_increasing_id().alias("id"), "first", "keys")
    )
    first_occurrences_df = distinct_lines_df.select("id", "first")

    def fetch_lines(occurrences_df: DataFrame) -> DataFrame:
        requested_df = occurrences_df.groupBy(
            *(f"first.{name}" for name in DOCUMENT_KEY)
        ).agg(collect_list(struct("id", "first")).alias("wanted"))
        lookup_sql = (
            "transform(wanted, w -> struct(w.id, lines[w.first.place], w.first))"
        )
        explode_sql = (
            f"inline_outer({let('lines', _LINES, lookup_sql)}) AS (id, value, rank)"
        )
        return (
            join_group_summary(requested_df, docs, DOCUMENT_KEY)
            .alias("doc")
            .selectExpr(explode_sql)
        )

    short_duplicates_df = later_near_copies(
        distinct_lines_df,
        lambda ids_df: fetch_lines(first_occurrences_df.join(ids_df, "id")).distinct(),
        max_edits,
    )
    values_df = fetch_lines(first_occurrences_df).where(length("value") >= min_chars)
    ranked_df = values_df.selectExpr("value", "id AS rank").distinct()
    long_duplicates_df = later_relative_copies(ranked_df, chars_per_edit, max_edits + 1)
    duplicates_df = (
        short_duplicates_df.union(long_duplicates_df)
        .distinct()
        .withColumn("goes", lit(True))
    )
    return (
        first_occurrences_df.join(duplicates_df, "id", "left")
        .select("first.*", "goes")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            count("*").alias("n_first"),
            expr("collect_list(place) FILTER (WHERE goes IS NULL) AS kept"),
        )
    )
