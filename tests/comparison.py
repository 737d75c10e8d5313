"""Helpers that compare Spark results with DuckDB reference queries over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow
import pyarrow.compute
from pyspark.sql import DataFrame

from pitwall.sources.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pyarrow.Table:
    """Run DuckDB SQL with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                parquet_glob = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{parquet_glob}'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as the SQL query, ignoring row order."""
    assert_same_rows(result.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: pyarrow.Table, expected: pyarrow.Table) -> None:
    """Assert that two tables are equal ignoring row order, with a 1e-9 tolerance for floats."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pyarrow.types.is_floating(field.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"nulls of {field.name} differ"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            assert left.equals(right), f"values of {field.name} differ"


def _schema_signature(table: pyarrow.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_rows(table: pyarrow.Table) -> pyarrow.Table:
    """Sort by the non-float columns, then by the floats cast to float32 to mask rounding error."""
    exact_columns, float_columns = {}, {}
    for field, column in zip(table.schema, table.columns):
        if pyarrow.types.is_floating(field.type):
            float_columns[field.name] = column.cast(pyarrow.float32(), safe=False)
        else:
            exact_columns[field.name] = column
    sort_keys = pyarrow.table({**exact_columns, **float_columns})
    sort_order = [(name, "ascending") for name in sort_keys.column_names]
    return table.take(pyarrow.compute.sort_indices(sort_keys, sort_order))
