"""Sources and exactly-once sinks for the streaming jobs.

A job stores its tables and checkpoints under one output directory. Restarting it with the same
directory resumes it: an interrupted batch is reprocessed, and a committed batch is skipped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pitwall.sources import files
from pitwall.sources.schemas import TABLES, to_ddl
from pitwall.sources.scratch import stage, temporary_stages
from pitwall.sources.versioned import VersionedTable

# Push down up to this many batch keys as an IN list; beyond that, push down only their range.
_MAX_LISTED_KEYS = 256


@dataclass(frozen=True)
class Sink:
    """A target table and the transform applied to each batch before it is committed."""

    table: VersionedTable
    rows_from: Callable[[DataFrame], DataFrame] = lambda batch: batch


@dataclass(frozen=True)
class RunningJob:
    """Handle to a started job. ``read`` always returns its table as of the last completed batch."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the job terminates, and return its table."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the job; it can be resumed later."""
        for query in self.queries:
            query.stop()


def read_arrivals(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in a directory, using an archive table's schema."""
    reader = spark.readStream.schema(to_ddl(TABLES[table]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def start(
    stream: DataFrame, sinks: Sequence[Sink], interval: str | None
) -> StreamingQuery:
    """Start a query that commits each batch to the sinks, using the batch ID as the table version.

    Each sink's output is the next sink's input. With an ``interval`` such as ``"1 minute"`` the
    query keeps running; without one it processes the available data and stops. The stream itself
    must be stateless: all state is stored in the tables.
    """

    @temporary_stages()
    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        for sink in sinks:
            if not sink.table.has_version(batch_id):
                sink.table.commit(sink.rows_from(batch))
            batch = sink.table.written_as(batch_id)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .option(
            "checkpointLocation", files.join_path(sinks[0].table.folder, "_progress")
        )
        .trigger(**trigger)
        .start()
    )


def sorted_for_lookups(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stage a table sorted by key, so ``relevant_to`` benefits from data skipping on each batch."""
    return stage(table.orderBy(*keys))


def relevant_to(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter a large table to the rows whose keys appear in the batch.

    A predicate on the first key is pushed down to the scan, which skips the non-matching parts of
    a sorted table. A semi-join does the rest, since Spark can broadcast the batch side when it is
    small enough, whereas a left join would shuffle the table.
    """
    pruned = near_to(table, batch, keys)
    return pruned.join(batch.select(*keys).distinct(), list(keys), "left_semi")


def near_to(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter like ``relevant_to`` but without the semi-join, so unmatched rows may remain."""
    key = col(keys[0])
    batch_keys = batch.select(key).dropna()
    distinct_keys = [row[0] for row in batch_keys.distinct().take(_MAX_LISTED_KEYS + 1)]
    if len(distinct_keys) <= _MAX_LISTED_KEYS:
        predicate = key.isin(distinct_keys)
    else:
        predicate = key.between(*batch_keys.agg(F.min(key), F.max(key)).first())
    return table.where(predicate)
