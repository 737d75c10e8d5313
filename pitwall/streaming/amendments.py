"""Streaming jobs over the amendment feed.

A message may be redelivered or arrive arbitrarily late and must still count exactly once, so no
watermark could safely evict its state. Deduplication state is therefore kept in a stored table, not
in executor memory. Duplicates within a batch are combined before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, struct, to_date, when

from pitwall.operators.amendments import (
    invalid_messages,
    rejection_reason,
    valid_messages,
    winning_messages,
)
from pitwall.sources import files
from pitwall.sources.schemas import RESULT_VALUE_COLUMNS
from pitwall.sources.versioned import AppendTable, KeyedTable
from pitwall.streaming.runtime import RunningJob, Sink, relevant_to, start

_UPDATE_KEYS = ["update_id"]
_RECEIPTS_SCHEMA = (
    "update_id bigint, issue_date date, kind string, n_received bigint, is_new boolean"
)
_ACTIVITY_AGGREGATES = {
    "n_received": "sum(n_received)",
    "n_messages": "count_if(is_new)",
    "n_upserts": "count_if(is_new AND kind = 'upsert')",
    "n_deletes": "count_if(is_new AND kind = 'delete')",
    "n_invalid": "count_if(is_new AND kind = 'invalid')",
}


def maintain_amended_results(
    updates: DataFrame, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Upsert each result's latest state into ``amended_results`` and quarantine invalid messages.

    Deleted results remain as tombstones so that an older message cannot restore them. The
    ``messages`` table holds the deduplicated valid messages, and ``quarantine`` the invalid ones.
    """
    spark = updates.sparkSession
    valid = valid_messages(updates)
    rejected = invalid_messages(updates)
    message_log = AppendTable(
        spark, files.join_path(output_dir, "messages"), updates.schema, _UPDATE_KEYS
    )
    schema = winning_messages(message_log.written_as()).schema
    table = KeyedTable(
        spark, files.join_path(output_dir, "amended_results"), schema, ["result_id"]
    )
    quarantine = AppendTable(
        spark, files.join_path(output_dir, "quarantine"), rejected.schema
    )

    def deduplicate_messages(batch: DataFrame) -> DataFrame:
        seen_keys = relevant_to(message_log.read(), batch, _UPDATE_KEYS).select(
            *_UPDATE_KEYS, lit(True).alias("is_known")
        )
        return (
            batch.distinct()
            .join(seen_keys, _UPDATE_KEYS, "left")
            .where("is_known IS NULL")
            .drop("is_known")
        )

    def merge_latest_state(messages: DataFrame) -> DataFrame:
        latest = F.max(
            struct("issued_at", "update_id", "is_deleted", *RESULT_VALUE_COLUMNS)
        )
        return (
            winning_messages(messages)
            .unionByName(relevant_to(table.read(), messages, ["result_id"]))
            .groupBy("result_id")
            .agg(latest.alias("latest"), F.sum("n_messages").alias("n_messages"))
            .select("result_id", "latest.*", "n_messages")
        )

    queries = [
        start(
            valid,
            [Sink(message_log, deduplicate_messages), Sink(table, merge_latest_state)],
            interval,
        ),
        start(rejected, [Sink(quarantine)], interval),
    ]
    output_columns = [
        "result_id",
        "update_id",
        "is_deleted",
        *RESULT_VALUE_COLUMNS,
        "n_messages",
    ]
    return RunningJob(queries, lambda: table.read().select(*output_columns))


def maintain_update_activity(
    updates: DataFrame, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Maintain daily counts of received rows and distinct messages in ``update_activity``.

    The ``receipts`` table records each message's delivery count per batch, and whether it was new.
    """
    spark = updates.sparkSession
    receipts = AppendTable(
        spark, files.join_path(output_dir, "receipts"), _RECEIPTS_SCHEMA, _UPDATE_KEYS
    )
    schema = _aggregate_daily_activity(receipts.written_as()).schema
    table = KeyedTable(
        spark, files.join_path(output_dir, "update_activity"), schema, ["issue_date"]
    )

    def build_receipts(batch: DataFrame) -> DataFrame:
        seen_keys = relevant_to(
            receipts.read().where("is_new"), batch, _UPDATE_KEYS
        ).select(*_UPDATE_KEYS, "is_new")
        delivery_counts = batch.groupBy(*batch.columns).agg(
            count("*").alias("n_received")
        )
        return delivery_counts.join(seen_keys, _UPDATE_KEYS, "left").withColumn(
            "is_new", isnull("is_new")
        )

    def merge_daily_counts(batch: DataFrame) -> DataFrame:
        daily_counts = _aggregate_daily_activity(batch).unionByName(table.read())
        return daily_counts.groupBy("issue_date").agg(
            *(F.sum(name).alias(name) for name in _ACTIVITY_AGGREGATES)
        )

    kind = when(rejection_reason().isNull(), col("change_kind")).otherwise("invalid")
    received = updates.where("issued_at IS NOT NULL").select(
        "update_id", to_date("issued_at").alias("issue_date"), kind.alias("kind")
    )
    query = start(
        received,
        [Sink(receipts, build_receipts), Sink(table, merge_daily_counts)],
        interval,
    )
    return RunningJob([query], table.read)


def _aggregate_daily_activity(receipts: DataFrame) -> DataFrame:
    agg_exprs = (expr(f"{sql} AS {name}") for name, sql in _ACTIVITY_AGGREGATES.items())
    return receipts.groupBy("issue_date").agg(*agg_exprs)
