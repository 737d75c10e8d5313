"""Helpers for reading corpus tables and joining operator results back to the documents."""

from collections.abc import Container

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64

from pitwall.functions.missing import quoted
from pitwall.sources import files

# The join key includes the text hash to distinguish different texts that share an ID.
DOCUMENT_KEY = ("doc_id", "text_hash")
# Per-row overhead on top of the text size, so that empty texts are also distributed across tasks.
_ROW_BYTES = 64


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(files.join_path(corpus_dir, f"{name}.parquet"))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``, replacing null text with an empty string."""
    doc_id, text_hash = _document_key(col("doc_id"), col("text"))
    return docs.select(
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
        _text_or_empty(col("text")).alias("text"),
    )


def annotate_documents(
    docs: DataFrame, results: DataFrame, where: str = "true", **columns: str
) -> DataFrame:
    """Left join ``results`` to the documents and add or replace ``columns``.

    ``results`` must have at most one row per ``DOCUMENT_KEY``. ``columns`` and ``where`` are SQL
    expressions over ``doc.*`` and ``found.*``; the latter are null for unmatched documents.
    """
    select_exprs = {name.lower(): f"doc.{quoted(name)}" for name in docs.columns}
    select_exprs |= {name: f"{sql} AS {name}" for name, sql in columns.items()}
    return (
        _join_on_document_key(docs, results, "left")
        .where(where)
        .selectExpr(*select_exprs.values())
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti join the documents against ``rejected`` on ``DOCUMENT_KEY``, preserving all columns."""
    return _join_on_document_key(docs, rejected.select(*DOCUMENT_KEY), "left_anti")


def passthrough_columns(
    df: DataFrame, qualifier: str, added_cols: Container[str]
) -> list[str]:
    """Return the qualified column names of ``df``, excluding those replaced by ``added_cols``."""
    return [
        f"{qualifier}.{quoted(name)}"
        for name in df.columns
        if name.lower() not in added_cols
    ]


def corpus_bytes(docs: DataFrame) -> int:
    """Estimate the documents' in-memory size, for partitioning them into groups of bounded size."""
    size = coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
    return docs.agg(coalesce(F.sum(size), lit(0))).first()[0]


def sample_by_hash(df: DataFrame, hash_col: Column, n: int) -> DataFrame:
    """Sample at most ``n`` distinct rows by hash, giving the same result on any cluster.

    Prefiltering limits the shuffle to about ``2 * n`` rows; a plain top-n sends ``n`` per partition.
    """
    n_rows = df.count()
    if n_rows > 2 * n:
        df = df.where(hash_col < 2**64 * 2 * n // n_rows - 2**63)
    return df.orderBy(hash_col).limit(n)


def let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates ``value`` once and binds it to ``name`` in ``body``.

    Otherwise, Catalyst may inline a column expression into a lambda and re-evaluate it per element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def _join_on_document_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join on ``DOCUMENT_KEY``, precomputing the hash so that text is shuffled only when needed."""
    doc_id, text_hash = _document_key(col("doc.doc_id"), col("doc.text"))
    temp_col = "_" * (max(map(len, docs.columns)) + 1)
    keyed_docs = docs.alias("doc").withColumn(temp_col, text_hash)
    same_id = doc_id.eqNullSafe(col("found.doc_id"))
    same_text = col(temp_col) == col("found.text_hash")
    return keyed_docs.join(results.alias("found"), same_id & same_text, how).drop(
        temp_col
    )


def _text_or_empty(text: Column) -> Column:
    return coalesce(text.cast("string"), lit(""))


def _document_key(doc_id: Column, text: Column) -> tuple[Column, Column]:
    return doc_id.cast("long"), xxhash64(_text_or_empty(text))
