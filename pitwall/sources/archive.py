"""Reader for the archive, a folder of named Parquet or CSV tables."""

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pitwall.functions.missing import finite_or_null, without_markers
from pitwall.session import run_concurrently
from pitwall.sources import files
from pitwall.sources.csv_tables import resolve_column_names, parse_columns, read_csv
from pitwall.sources.schemas import (
    COLUMN_ALIASES,
    OPTIONAL_COLUMNS,
    RAW_TABLES,
    TABLE_ALIASES,
    TABLES,
)

Tables = Mapping[str, DataFrame]


class Archive(Tables):
    """Mapping of table names to typed DataFrames, e.g. ``Archive(spark, folder)["races"]``.

    A table is ``<name>.parquet`` or ``<name>.csv``, either a file or a folder of part files. Tables
    are loaded lazily, with missing-value markers and non-finite numbers converted to null.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = normalize_missing(self.as_stored(name))
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)

    def locate(self, name: str) -> str:
        """Return a table's path, or raise ``FileNotFoundError`` listing the paths tried."""
        stems = [name, TABLE_ALIASES[name]] if name in TABLE_ALIASES else [name]
        candidates = [
            files.join_path(self._folder, f"{stem}.{extension}")
            for extension in ("parquet", "csv")
            for stem in stems
        ]
        for path in candidates:
            if files.exists(self._spark, path):
                return path
        raise FileNotFoundError(
            f"Input table {name} is absent; tried {', '.join(candidates)}"
        )

    def load(self, names: Iterable[str] = RAW_TABLES) -> dict[str, DataFrame]:
        """Check that all the named tables exist, then load them concurrently."""
        names = list(names)
        for name in names:
            self.locate(name)
        dfs = run_concurrently(
            self._spark, [partial(self.__getitem__, name) for name in names]
        )
        return dict(zip(names, dfs))

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its declared types, leaving string values exactly as stored."""
        column_types = TABLES[name]
        path = self.locate(name)
        aliases = COLUMN_ALIASES.get(name, {})
        if path.endswith(".csv"):
            return read_csv(self._spark, path, column_types, aliases)
        schema = _parquet_schema(
            self._spark, path, files.get_file_signature(self._spark, path)
        )
        df = self._spark.read.schema(schema).parquet(path)
        if df.dtypes == list(column_types.items()):
            return df
        df = df.toDF(*resolve_column_names(df.columns, column_types, aliases))
        missing_columns = [
            column for column in column_types if column not in df.columns
        ]
        if missing_required := [
            column for column in missing_columns if column not in OPTIONAL_COLUMNS
        ]:
            raise ValueError(
                f"{path} lacks the required columns {', '.join(missing_required)}"
            )
        df = parse_columns(df, column_types).withColumns(
            dict.fromkeys(missing_columns, lit(None))
        )
        return df.select(
            *(col(column).try_cast(dtype) for column, dtype in column_types.items())
        )


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace missing-value markers in string columns and non-finite doubles with null."""
    return df.withColumns(
        {
            name: (
                without_markers(name)
                if dtype == "string"
                else finite_or_null(col(name))
            )
            for name, dtype in df.dtypes
            if dtype in ("string", "double")
        }
    )


@lru_cache(maxsize=256)
def _parquet_schema(spark: SparkSession, path: str, stamp: str) -> StructType:
    """Infer a Parquet schema. This runs a Spark job, so it is cached until ``stamp`` changes."""
    return spark.read.parquet(path).schema
