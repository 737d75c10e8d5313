"""Streaming job that maintains the live pole board from incoming qualifying times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by, row_number

from pitwall.functions.parsing import lap_seconds
from pitwall.sources import files
from pitwall.sources.versioned import KeyedTable
from pitwall.streaming.runtime import RunningJob, Sink, relevant_to, start

_ENTRY_KEYS = ["race_id", "driver_id"]


def best_laps(qualifying: DataFrame) -> DataFrame:
    """Return each driver's fastest Q3 time per race, as ``seconds``."""
    return (
        qualifying.select(*_ENTRY_KEYS, lap_seconds("q3").alias("seconds"))
        .where("seconds IS NOT NULL")
        .groupBy(*_ENTRY_KEYS)
        .agg(F.min("seconds").alias("seconds"))
    )


def pole_board(laps: DataFrame) -> DataFrame:
    """Summarize ``best_laps`` per race: driver count, pole time and driver, and gap to second."""
    fastest_first = Window.partitionBy("race_id").orderBy("seconds", "driver_id")
    front_row = (
        laps.withColumn("place", row_number().over(fastest_first))
        .where("place <= 2")
        .groupBy("race_id")
        .agg(
            F.min("seconds").alias("pole_seconds"),
            min_by("driver_id", "place").alias("pole_driver_id"),
            expr("max(if(place = 2, seconds, NULL)) - min(seconds) AS margin_seconds"),
        )
    )
    return (
        laps.groupBy("race_id")
        .agg(count("*").alias("n_timed"))
        .join(front_row, "race_id")
    )


def maintain_pole_board(
    qualifying: DataFrame, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Maintain the ``best_laps`` and ``pole_board`` tables, recomputing only affected races."""
    spark = qualifying.sparkSession
    laps_dir = files.join_path(output_dir, "best_laps")
    laps_table = KeyedTable(spark, laps_dir, best_laps(qualifying).schema, _ENTRY_KEYS)
    schema = pole_board(laps_table.read()).schema
    board_table = KeyedTable(
        spark, files.join_path(output_dir, "pole_board"), schema, ["race_id"]
    )

    def merge_best_laps(batch: DataFrame) -> DataFrame:
        candidate_laps = best_laps(batch).unionByName(
            relevant_to(laps_table.read(), batch, _ENTRY_KEYS)
        )
        return candidate_laps.groupBy(*_ENTRY_KEYS).agg(
            F.min("seconds").alias("seconds")
        )

    def recompute_affected_races(batch: DataFrame) -> DataFrame:
        return pole_board(relevant_to(laps_table.read(), batch, ["race_id"]))

    query = start(
        qualifying,
        [
            Sink(laps_table, merge_best_laps),
            Sink(board_table, recompute_affected_races),
        ],
        interval,
    )
    return RunningJob([query], board_table.read)
