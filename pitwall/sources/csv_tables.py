"""Read and write CSV tables with headers so that round trips are lossless."""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitwall.functions.missing import quoted
from pitwall.functions.parsing import parse_date, parse_decimal, parse_whole_number
from pitwall.sources import files
from pitwall.sources.csv_records import CsvRecords
from pitwall.sources.schemas import PUBLISHED_COLUMNS, ColumnTypes

# Standard CSV escapes a quote by doubling it, whereas Spark defaults to a backslash.
_DIALECT = {"header": True, "escape": '"'}
# In multiLine mode Spark reads each part file in a single task, so keep the files small.
_MAX_ROWS_PER_PART = 500_000


def write_csv(
    df: DataFrame, path: str, null_text: str = "", gzip: bool = False
) -> DataFrame:
    """Overwrite a table as CSV part files with headers, and read it back with the same schema.

    ``gzip`` compresses each part file. All readers in this library decompress them transparently.
    """
    spark = df.sparkSession
    files.require_replaceable(spark, path)
    df.write.option("maxRecordsPerFile", _MAX_ROWS_PER_PART).csv(
        path,
        mode="overwrite",
        nullValue=null_text,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        compression="gzip" if gzip else None,
        **_DIALECT,
    )
    return read_trusted_csv(spark, path, df.schema, null_text)


def read_trusted_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    null_text: str = "",
) -> DataFrame:
    """Read files written by ``write_csv``, skipping validation because their format is known."""
    return spark.read.csv(
        path, schema, mode="FAILFAST", nullValue=null_text, multiLine=True, **_DIALECT
    )


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: ColumnTypes = PUBLISHED_COLUMNS,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV file or a folder of part files, applying the declared types by header name.

    Undeclared columns pass through as strings, and values that fail to parse become null.
    Records are never dropped or padded: a malformed record or mismatched headers raise a
    ``ValueError`` that names the file. See ``csv_records`` for the parsing rules.
    """
    records = CsvRecords.scan(spark, path)
    records.require_sound()
    return bind_columns(records.rows, records.header, column_types, aliases)


def bind_columns(
    records_df: DataFrame,
    header: list[str],
    column_types: ColumnTypes,
    aliases: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``keep`` and expand ``fields`` into typed columns. Empty fields become null."""
    names = resolve_column_names(header, column_types, aliases or {}, keep)
    field_exprs = (
        f"nullif(get(fields, {i}), '') AS {quoted(name)}"
        for i, name in enumerate(names)
    )
    return parse_columns(records_df.selectExpr(*keep, *field_exprs), column_types)


def parse_columns(
    df: DataFrame,
    column_types: ColumnTypes,
    parse_integer: Callable[[str, str], Column] = parse_whole_number,
) -> DataFrame:
    """Parse string columns into their declared types, skipping missing or already typed columns."""

    def parse_column(name: str, dtype: str) -> Column:
        if dtype in ("bigint", "int"):
            return parse_integer(name, dtype)
        return parse_decimal(name) if dtype == "double" else parse_date(name, dtype)

    return df.withColumns(
        {
            name: parse_column(name, column_types[name])
            for name, dtype in df.dtypes
            if dtype == "string" and column_types.get(name, "string") != "string"
        }
    )


def resolve_column_names(
    header: list[str],
    column_types: ColumnTypes,
    aliases: Mapping[str, str],
    reserved: Sequence[str] = (),
) -> list[str]:
    """Map header names to their declared column names. An exact match always takes precedence.

    Empty, duplicate or ``reserved`` names are suffixed with their index in the header.
    """
    names = list(reserved)
    for index, name in enumerate(header):
        snake_case = re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name).lower()
        canonical_name = aliases.get(snake_case, snake_case)
        if (
            canonical_name in column_types
            and canonical_name not in header
            and canonical_name not in names
        ):
            name = canonical_name
        is_available = name and name.lower() not in map(str.lower, names)
        names.append(name if is_available else f"{name}_{index}")
    return names[len(reserved) :]
