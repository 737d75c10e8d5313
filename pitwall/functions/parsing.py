"""Strict parsers for string columns. Malformed input returns null instead of raising an error.

Spark's casts are too permissive (they accept ``12d`` and ``nan``), so a regex validates the input
first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr

from pitwall.functions.missing import finite_or_null, quoted

ANY_SPACE = r"\s"
# Possessive quantifiers prevent backtracking, keeping matching linear in the input length.
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def parse_integer(name: str, kind: str = "bigint") -> Column:
    """Parse an integer within the range of ``kind``, allowing space padding and a ``.0`` suffix."""
    column = quoted(name)
    return expr(rf"""CASE WHEN {column} RLIKE r'^ *+{_INTEGER}(?:\.0)? *+\z'
                  THEN try_cast(substring_index({column}, '.', 1) AS {kind}) END""")


def parse_whole_number(name: str, kind: str = "bigint") -> Column:
    """Parse a whole number within the range of ``kind``, such as ``3``, ``3.00``, ``3.`` or ``3e0``."""
    column = quoted(name)
    # The cast through a double is exact only below 2**53.
    decimal_fallback = expr(rf"""CASE WHEN {column} RLIKE r'^\s*+{_DECIMAL}\s*+\z'
                  THEN if(double({column}) % 1 = 0 AND abs(double({column})) < {2**53},
                          try_cast(double({column}) AS {kind}), NULL) END""")
    return coalesce(parse_integer(name, kind), decimal_fallback)


def parse_decimal(name: str, padding: str = " ") -> Column:
    """Parse a finite decimal such as ``4``, ``.5`` or ``1e1``, ignoring surrounding ``padding``."""
    column = quoted(name)
    pattern = rf"^{padding}*+{_DECIMAL}{padding}*+\z"
    return finite_or_null(
        expr(f"CASE WHEN {column} RLIKE r'{pattern}' THEN double({column}) END")
    )


def parse_date(name: str, kind: str = "date") -> Column:
    """Parse an ISO date or timestamp."""
    return expr(f"try_cast({quoted(name)} AS {kind})")


def lap_seconds(name: str) -> Column:
    """Parse a lap time into seconds: ``1:23.456`` and ``83.456`` both return 83.456.

    Whitespace around either part is ignored and ranges are not validated. For values with two or
    more colons, only the first part is parsed; the lap time audit reports these values.
    """
    column = quoted(name)
    first_part = f"try_cast(substring_index({column}, ':', 1) AS DOUBLE)"
    last_part = f"try_cast(substring_index({column}, ':', -1) AS DOUBLE)"
    return finite_or_null(
        expr(rf"""CASE WHEN {column} RLIKE r'^\s*+{_INTEGER}\s*+:\s*+{_DECIMAL}\s*+\z'
                      THEN {first_part} * 60 + {last_part}
                      WHEN {column} RLIKE r'^\s*+{_DECIMAL}\s*+(?:\z|:[^:]*+:)'
                      THEN {first_part} END""")
    )


def csv_fields(name: str) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting violates RFC 4180."""
    line = quoted(name)
    return expr(rf"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                  WHEN {line} RLIKE r'^{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z'
                  THEN transform(
                      regexp_extract_all(concat({line}, ','), r'({_CSV_FIELD}),', 1),
                      field -> if(startswith(field, '"'),
                                  replace(substr(field, 2, length(field) - 2), '""', '"'),
                                  field)) END""")
