"""The flat fact table: every result with its race, driver, team, qualifying and standings.

All joins are left joins, so no result is lost, and a key that a lookup repeats repeats the result.
Every lookup grows with the archive, so none is broadcast by hand. All are dealt out by race,
and the results cross one shuffle for all their joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, when

from pitwall.conventions import RESULT_ORDER, SESSION_SECONDS, SESSIONS
from pitwall.functions.missing import quoted
from pitwall.functions.parsing import lap_seconds
from pitwall.operators.joins import join_group_summary, join_skewed_lookup, join_lookup
from pitwall.operators.parts import run_copartitioned, partition_columns
from pitwall.operators.small_tables import union_all
from pitwall.sources.archive import Tables
from pitwall.sources.schemas import MASTER_ADDED_COLUMNS
from pitwall.sources.scratch import stage

LOOKUP_KEYS = {
    "races": ["race_id"],
    "drivers": ["driver_id"],
    "constructors": ["constructor_id"],
    "qualifying": ["race_id", "driver_id"],
    "driver_standings": ["race_id", "driver_id"],
    "constructor_standings": ["race_id", "constructor_id"],
    "statuses": ["status_id"],
}
# The lookups whose keys may repeat.
NON_UNIQUE_LOOKUPS = ("qualifying", "constructor_standings", "driver_standings")
_ENTRY_LOOKUPS = (*NON_UNIQUE_LOOKUPS, "races")
MASTER_INPUTS = (
    "race_results",
    "races",
    "drivers",
    "constructors",
    *NON_UNIQUE_LOOKUPS,
)

# Fact table columns that no report or model uses.
UNUSED_COLUMNS = (
    "car_number",
    "finish_time",
    "finish_millis",
    "fastest_lap",
    "fastest_lap_time",
    "fastest_lap_speed",
    *SESSIONS,
)

COPIES = "n_copies"


def add_lap_seconds(rows: DataFrame) -> DataFrame:
    """Add ``q1_seconds`` to ``q3_seconds``, keeping the raw text."""
    return rows.withColumns(dict(zip(SESSION_SECONDS, map(lap_seconds, SESSIONS))))


def join_races(
    rows: DataFrame,
    races: DataFrame,
    columns: Sequence[str] = ("season", "round_no", "circuit_id", "race_name"),
) -> DataFrame:
    """Add columns of each row's race."""
    return join_lookup(
        rows, races.select(*partition_columns(races), "race_id", *columns), ["race_id"]
    )


def join_drivers(rows: DataFrame, drivers: DataFrame) -> DataFrame:
    """Add each driver's handle, nationality and date of birth."""
    details = drivers.selectExpr(
        *partition_columns(drivers),
        "driver_id",
        "driver_ref",
        "nationality AS nationality_driver",
        "dob",
    )
    return join_lookup(rows, details, ["driver_id"])


def join_constructors(rows: DataFrame, constructors: DataFrame) -> DataFrame:
    """Add each team's handle and nationality."""
    details = constructors.selectExpr(
        *partition_columns(constructors),
        "constructor_id",
        "constructor_ref",
        "nationality AS nationality_constructor",
    )
    return join_lookup(rows, details, ["constructor_id"])


def join_qualifying(rows: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Add the three qualifying times, as text and in seconds.

    Parsing comes first, so that a query that drops the text never joins it.
    """
    keys = LOOKUP_KEYS["qualifying"]
    laps = qualifying.select(*partition_columns(qualifying), *keys, *SESSIONS)
    return join_skewed_lookup(rows, add_lap_seconds(laps), keys)


def join_driver_standings(rows: DataFrame, standings: DataFrame) -> DataFrame:
    """Add each driver's championship points, position and wins as published for the same race."""
    keys = LOOKUP_KEYS["driver_standings"]
    published = standings.selectExpr(
        *partition_columns(standings),
        *keys,
        "points AS points_driver_standing",
        "standing_position AS position_driver_standing",
        "wins",
    )
    return join_skewed_lookup(rows, published, keys)


def join_constructor_standings(rows: DataFrame, standings: DataFrame) -> DataFrame:
    """Add each team's championship points and position as published for the same race."""
    keys = LOOKUP_KEYS["constructor_standings"]
    published = standings.selectExpr(
        *partition_columns(standings),
        *keys,
        "points AS points_constructor_standing",
        "standing_position AS position_constructor_standing",
    )
    return join_skewed_lookup(rows, published, keys)


def join_statuses(rows: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add the text of each row's status."""
    return rows.join(statuses.select("status_id", "status_text"), "status_id", "left")


def dated_results(tables: Tables, *race_columns: str) -> DataFrame:
    """One row per result with its place in the calendar, and any further columns of its race."""
    columns = ("season", "round_no", *race_columns)
    return join_races(tables["race_results"], tables["races"], columns)


def dated_finishes(tables: Tables) -> DataFrame:
    """``dated_results`` cut to what form and career figures read, and staged for their passes."""
    entry = ("race_id", "driver_id", "constructor_id")
    return stage(dated_results(tables).select(*RESULT_ORDER, *entry, "position_order"))


def build_entries(tables: Tables) -> DataFrame:
    """The fact table's rows without the details of drivers and teams, which models do not read."""
    lookups = [tables[name] for name in _ENTRY_LOOKUPS]
    return run_copartitioned(
        _join_entries, ["race_id"], tables["race_results"], lookups
    )


def build_master(tables: Tables) -> DataFrame:
    """The fact table."""
    lookups = [tables[name] for name in _ENTRY_LOOKUPS]
    details = [
        (tables["drivers"], "driver_id"),
        (tables["constructors"], "constructor_id"),
    ]
    rows = run_copartitioned(
        _join_all, ["race_id"], tables["race_results"], lookups, details
    )
    return rows.select(
        *map(quoted, tables["race_results"].columns), *MASTER_ADDED_COLUMNS
    )


def mask_non_null_values(tables: Tables) -> Tables:
    """The fact table's inputs with their keys and gaps, and a constant for every other value.

    Their fact table has the same rows and nulls, and its shuffles carry little besides the keys.
    """
    keys = {key for name in _ENTRY_LOOKUPS for key in LOOKUP_KEYS[name]}

    def mark(name: str) -> Column:
        is_there = isnotnull(quoted(name))
        if name in SESSIONS:
            return when(lap_seconds(name).isNotNull(), "0").when(is_there, "-")
        return when(is_there, True)

    def marked(table: DataFrame) -> DataFrame:
        return table.withColumns(
            {name: mark(name) for name in table.columns if name not in keys}
        )

    return {name: marked(tables[name]) for name in MASTER_INPUTS}


def drop_unused(master: DataFrame) -> DataFrame:
    """The cleaned fact table: all rows, without those unused columns that are present."""
    return master.drop(*UNUSED_COLUMNS)


def weighted_results(tables: Tables) -> DataFrame:
    """Results with ``n_copies``, the number of fact table rows that each stands for.

    Reports that only count rows take this in place of the fact table. Each lookup shrinks to its
    repeated keys before the join, and copies are never spelled out.
    """
    rows = tables["race_results"].withColumn(COPIES, lit(1).cast("bigint"))
    rows = _count_matches(
        rows, [tables["constructor_standings"]], ["race_id", "constructor_id"]
    )
    per_driver = [tables["driver_standings"], tables["qualifying"]]
    return _count_matches(rows, per_driver, ["race_id", "driver_id"])


def weighted_lap_times(tables: Tables, *columns: str) -> DataFrame:
    """``counted_results`` cut to the keys and ``columns``, for counting which laps have a time.

    Both sides are reduced before they meet. Equal results become one row, and a driver's listings
    one row, with their best times, for each combination of sessions that are timed.
    """
    entry = LOOKUP_KEYS["qualifying"]
    laps = (
        add_lap_seconds(tables["qualifying"])
        .groupBy(*entry, *map(isnull, SESSION_SECONDS))
        .agg(
            count("*").alias("_listed"),
            *(F.min(name).alias(name) for name in SESSION_SECONDS),
        )
        .select(*entry, "_listed", *SESSION_SECONDS)
    )
    results = tables["race_results"].groupBy(*entry, "constructor_id", *columns).count()
    rows = join_group_summary(results, laps, entry).withColumn(
        COPIES, expr("count * coalesce(_listed, 1)")
    )
    rows = _count_matches(
        rows, [tables["constructor_standings"]], ["race_id", "constructor_id"]
    )
    return _count_matches(rows, [tables["driver_standings"]], entry).drop(
        "count", "_listed"
    )


def row_weight(rows: DataFrame) -> Column:
    """How often a report counts each row: ``n_copies`` times if the table has that, else once."""
    return col(COPIES) if COPIES in rows.columns else lit(1)


def _join_entries(
    results: DataFrame,
    qualifying: DataFrame,
    constructor_standings: DataFrame,
    driver_standings: DataFrame,
    races: DataFrame,
) -> DataFrame:
    """Join the lookups that are keyed by race.

    Neighbouring joins never share a key. For a crowded race, joins that did would share an
    exchange, and adaptive execution cannot split a hot key in those.
    """
    rows = join_constructor_standings(
        join_qualifying(results, qualifying), constructor_standings
    )
    return join_races(join_driver_standings(rows, driver_standings), races)


def _join_all(*tables: DataFrame) -> DataFrame:
    """Lookups that add text come last, so the text is carried through few joins."""
    *by_race, drivers, constructors = tables
    return join_constructors(
        join_drivers(_join_entries(*by_race), drivers), constructors
    )


def _count_matches(
    rows: DataFrame, lookups: Sequence[DataFrame], keys: list[str]
) -> DataFrame:
    """Multiply ``n_copies`` by the rows that left joins to all these lookups would make of one."""
    listings = union_all(
        lookup.selectExpr(*keys, f"{index} AS lookup")
        for index, lookup in enumerate(lookups)
    )
    product = " * ".join(
        f"greatest(count_if(lookup = {i}), 1)" for i in range(len(lookups))
    )
    repeated = (
        listings.groupBy(*keys)
        .agg(expr(f"{product} AS _matches"))
        .where("_matches > 1")
    )
    return (
        join_group_summary(rows, repeated, keys)
        .withColumn(COPIES, expr(f"{COPIES} * coalesce(_matches, 1)"))
        .drop("_matches")
    )
