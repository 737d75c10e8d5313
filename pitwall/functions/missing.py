"""Helpers for normalizing missing values (marker strings, NaN and infinity) to SQL null."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nanvl

# Null markers in source files. The entire field must match, including case and whitespace.
MISSING_MARKERS = (
    "",
    r"\N",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def without_markers(name: str) -> Column:
    """Replace missing-value markers in a string column with null."""
    column = quoted(name)
    markers = ", ".join(f"r'{marker}'" for marker in MISSING_MARKERS)
    return expr(f"CASE WHEN {column} NOT IN ({markers}) THEN {column} END")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    # Modulo infinity preserves finite values and maps the rest to NaN, evaluating the input once.
    return nanvl(number % math.inf, lit(None))


def all_not_null(names: Iterable[str]) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))
