"""Check queries against their reference SQL on an archive with skewed keys and dirty data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from pitwall.cli import discover_commands
from tests.archives import write_archive
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.helpers import KEEP_SMALL_PARTITIONS, session_settings


def _find_queries_with_sql() -> dict:
    """Map query names to ``(query, sql)`` if the sibling ``_sql`` module has a matching constant."""
    queries = {}
    for name, query in discover_commands().items():
        sql_module = f"{query.__module__}_sql"
        if find_spec(sql_module) and hasattr(import_module(sql_module), name.upper()):
            queries[name] = (query, getattr(import_module(sql_module), name.upper()))
    return queries


QUERIES_WITH_SQL = _find_queries_with_sql()


@pytest.fixture(scope="module")
def results(request, spark, awkward_archive):
    """Return futures for the selected queries, run concurrently as each mostly waits on Spark."""

    def run_query(name):
        return QUERIES_WITH_SQL[name][0](spark, awkward_archive).toArrow()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query_agrees_with_its_sql
    ]
    with session_settings(spark, KEEP_SMALL_PARTITIONS), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in selected_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_agrees_with_its_sql(name, results, awkward_archive):
    actual = results[name].result()
    assert actual.num_rows > 0
    assert_same_rows(actual, run_sql(QUERIES_WITH_SQL[name][1], awkward_archive))


@pytest.mark.parametrize(
    "name",
    [
        "load_report",
        "qualifying_missing",
        "split_summary",
        "feature_drift",
        "target_correlations",
        "classification_report",
        "roc_auc",
        "roc_curve",
        "threshold_sweep",
    ],
)
def test_fixed_shape_report_matches_sql_on_empty_archive(name, spark, tmp_path):
    query, sql = QUERIES_WITH_SQL[name]
    empty_archive = write_archive(tmp_path)
    assert_matches_sql(query(spark, empty_archive), sql, empty_archive)
