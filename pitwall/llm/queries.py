"""Queries that run each corpus operator on a corpus directory with production settings.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` Parquet tables.
Results replace large outputs with checksums so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from pitwall.llm.corpus import read_table
from pitwall.llm.decontamination import flag_contamination
from pitwall.llm.jaccard_join import near_duplicate_groups
from pitwall.llm.line_dedup import remove_repeated_lines
from pitwall.llm.packing import pack_documents
from pitwall.llm.pii import find_personal_data
from pitwall.llm.pii_lexicon import BASE_KINDS
from pitwall.llm.quality_classifier import QualityModel
from pitwall.llm.quality_rules import apply_quality_rules
from pitwall.llm.sharding import ShardTree, assign_shards, regular_shard
from pitwall.llm.text_features import extract_text_features
from pitwall.llm.token_files import write_token_files
from pitwall.llm.tokenizing import Vocabulary
from pitwall.llm.url_filter import UrlRule, filter_urls
from pitwall.sources import files
from pitwall.sources.outputs import resolve_output_folder
from pitwall.sources.scratch import stage

SEQUENCE_TOKENS = 1024
N_SHARDS = 24
MIN_QUALITY_SCORE = 0.3
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of every document piece in cost-balanced 1024-token sequences."""
    return training_pieces(read_table(spark, corpus_dir, "documents")).drop("ids")


def huffman_token_files(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus to ``token_files``, then read it back and return per-document summaries."""
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=1)
    output_path = files.join_path(
        resolve_output_folder(spark, output_dir), "token_files"
    )
    token_files = write_token_files(
        read_table(spark, corpus_dir, "documents"), vocabulary, output_path
    )
    return token_files.documents().select("doc_id", "start", "n_tokens", _ids_crc32())


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum for the base kinds."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return find_personal_data(read_table(spark, corpus_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind.name}'))) AS n_{kind.name}"
            for kind in BASE_KINDS
        ),
        f"sha2({serialize_spans('filter(spans, s -> s.is_base)')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def shard_assignment(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to 24 shards in two regions, and report their shard after adding a 25th."""
    tree = ShardTree.balanced(map(regular_shard, range(N_SHARDS)))
    expanded_tree = tree.with_shard(regular_shard(N_SHARDS))
    content = coalesce("text", lit(""))
    return assign_shards(
        read_table(spark, corpus_dir, "documents").select(
            "doc_id",
            (octet_length(content).cast("long") + 8).alias("size"),
            crc32(content).alias("text_crc32"),
            lit("key").alias("law"),
        ),
        tree,
    ).select(
        *("doc_id", "size", "text_crc32", "law", "shard", "slot"),
        expanded_tree.place(col("doc_id").cast("long"))["shard"].alias("grown_shard"),
        *("region", "rack"),
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove near-duplicate lines: those within 5%, or two edits, of an earlier line."""
    docs = read_table(spark, corpus_dir, "documents")
    return remove_repeated_lines(docs.select("doc_id", "text"))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY_SCORE}D) AS predicted",
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    groups_df = near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), 3, 0.9
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "component_size")


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host reputation.

    Pages are joined to labels on the document id in the last URL path segment. A page counts as
    good if it is labelled high quality and not toxic.
    """
    pages, labels = (
        read_table(spark, corpus_dir, name) for name in ("pages", "labels")
    )
    doc_id_sql = (
        r"try_cast(regexp_extract(url, r'/([0-9]++)(?:\.html|/)?(?:[?#]|$)') AS BIGINT)"
    )
    labelled_urls = pages.selectExpr("url", f"{doc_id_sql} AS doc_id").join(
        labels.selectExpr("doc_id", "quality = 1 AND NOT toxic <=> 1 AS is_good"),
        "doc_id",
    )
    return filter_urls(pages.select("page_id", "url"), labelled_urls, URL_RULES).drop(
        "url"
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the closest match."""
    docs, items = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, items).select(
        "doc_id", "contaminated", "item_id", "similarity"
    )


def rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's basic text metrics and whether it passes the quality rule filter."""
    return apply_quality_rules(
        read_table(spark, corpus_dir, "documents")
    ).documents.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "p_quality"),
    )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents with a classifier that uses those labelled ``quality = 1`` as positives.

    20% of the ids are held out from training so that the labels can also be used for evaluation.
    """
    features_df = stage(extract_text_features(docs))
    train_df = features_df.where(f"NOT {HELD_OUT}")
    trusted_df = train_df.join(
        labels.where("quality = 1").select("doc_id"), "doc_id", "left_semi"
    )
    return QualityModel.fit(trusted_df, train_df).score(features_df)


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents for training and return the pieces with byte-level BPE ids and a checksum."""
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=0)
    return pack_documents(docs, vocabulary, SEQUENCE_TOKENS).select(
        *("doc_id", "start", "length", _ids_crc32(), "doc_tokens"),
        *("sequence_id", "offset", "cost", "ids"),
    )


def _ids_crc32() -> Column:
    return crc32("ids").alias("ids_crc32")
