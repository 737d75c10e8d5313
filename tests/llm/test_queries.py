"""Validate queries on the sample corpus against reference SQL or ground-truth labels."""

import duckdb
import pyarrow.parquet as pq
import pytest

from pitwall.llm import queries, queries_sql
from tests.comparison import assert_same_rows
from tests.helpers import pairwise_auc


def table(data_dir: str, name: str):
    return pq.read_table(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.shard_assignment, queries_sql.DOCUMENT_SIZES_SQL),
        (queries.url_verdicts, queries_sql.MATCHING_URL_RULES_SQL),
        (queries.rule_verdicts, queries_sql.TEXT_METRICS_SQL),
    ],
    ids=["shards", "urls", "rules"],
)
def test_query_matches_reference_sql_on_shared_columns(
    spark, medium_archive, query, sql
):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_archive}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(
        query(spark, medium_archive).select(expected.column_names).toArrow(), expected
    )


def test_quality_scores_predict_held_out_labels(spark, medium_archive):
    scores = queries.quality_scores(spark, medium_archive).where("held_out").toArrow()
    held_out = scores.join(
        table(medium_archive, "labels"), "doc_id", join_type="inner"
    ).to_pandas()
    assert pairwise_auc(held_out.quality, held_out.score) > 0.97
    assert (held_out.predicted == held_out.quality).mean() > 0.95


def test_flags_all_verbatim_benchmark_leaks_with_few_extra_matches(
    spark, medium_archive
):
    items = table(medium_archive, "benchmark")["text"].to_pylist()
    docs = table(medium_archive, "documents").to_pylist()
    verbatim_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    leaks = queries.benchmark_leaks(spark, medium_archive).where("contaminated")
    flagged_ids = {row.doc_id for row in leaks.collect()}
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids) < 1.5 * len(verbatim_ids)
