"""Helpers that build test archives from inline rows or by corrupting the sample archive."""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow
import pyarrow.parquet

from pitwall.sources.schemas import TABLES

Rows = dict[str, list[dict]]

_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "double": pyarrow.float64(),
    "string": pyarrow.string(),
    "date": pyarrow.date32(),
    "timestamp_ntz": pyarrow.timestamp("us"),
}

# All of the following text is synthetic test data and intentionally malformed.
EDGE_CASE_TEXTS = [
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
    "\t",
    " ",
    "#hash",
    " NA",
    "\\N ",
    "Zoë 🏁",
    "x" * 20_000,
]
_LAP_TEXTS = [
    "1:02:03.5",
    "-1:30",
    "1e2",
    "1e999",
    "\v1:2.\f",
    "1:30\n",
    "12d",
    "NA",
    " ",
    "+.5",
]
_EDGE_CASE_CSV = (
    "points,result_id,grid,grid,remark\r\n"
    '1e1,"7",+3.0,9,"a ""b"", c"\r\n'
    ".5, 8 ,3.5,,\n"
    "inf,9223372036854775807,9223372036854775808,,\n"
    "\n"
    '1,9,1,1,"never closed\n'
    "1,\t10,1,1,\n"
    "points,result_id,grid,grid,remark\n"
    "1,11"
)


def make_update(
    update_id: int, day: int | None, kind: str, result_id: int, **values
) -> dict:
    """Build an amendment issued at 23:59 on the given day of March 2024."""
    issued_at = day and datetime(2024, 3, day, 23, 59)
    keys = {"update_id": update_id, "issued_at": issued_at, "result_id": result_id}
    return {**keys, "change_kind": kind, **values}


def read_archive(archive_dir: str) -> Rows:
    """Read every table of a small archive as a list of dicts."""
    return {
        name: pyarrow.parquet.read_table(
            Path(archive_dir, f"{name}.parquet")
        ).to_pylist()
        for name in TABLES
    }


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows with an archive table's schema; omitted columns are null."""
    schema = pyarrow.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(pyarrow.Table.from_pylist(rows, schema), path)


def write_archive(archive_dir: Path, **tables: list[dict]) -> str:
    """Write an archive and return its path; omitted tables are empty."""
    for name in TABLES:
        write_table(archive_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(archive_dir)


def inject_edge_cases(tables: Rows) -> Rows:
    """Add hot keys, duplicates, nulls, non-finite numbers and edge-case strings, in place."""
    rng = random.Random(7)
    template_row = tables["qualifying"][-1]
    hot_keys = {
        "race_id": template_row["race_id"],
        "driver_id": template_row["driver_id"],
        "constructor_id": 1,
    }
    for row in tables["race_results"]:
        row.update(
            {key: value for key, value in hot_keys.items() if rng.random() < 1 / 3}
        )
    for name in ("qualifying", "driver_standings", "constructor_standings"):
        rows = tables[name]
        rows += [dict(row) for row in rng.sample(rows, 50) for _ in range(3)]

    replacements = {
        "bigint": [None],
        "date": [None],
        "double": [None, math.nan, math.inf, -math.inf, -0.0],
        "string": [None, "", "\\N", "None", *EDGE_CASE_TEXTS],
    }
    for name in set(TABLES) - {"result_files", "result_updates"}:
        rng.seed(name)
        rows = [
            row
            for row in tables[name]
            if name != "races" or row["race_id"] != hot_keys["race_id"]
        ]
        n_keys = 2 if name == "qualifying" or name.endswith("standings") else 1
        for column, dtype in list(TABLES[name].items())[n_keys:]:
            choices = _LAP_TEXTS if name == "qualifying" else replacements[dtype]
            for row in rows:
                if rng.random() < 0.05:
                    row[column] = rng.choice(choices)

    for row in tables["result_updates"]:
        if row["update_id"] % 20 == 0:
            row["points"] = math.nan
    tables["result_files"] += [
        {"file_id": -1, "file_name": "odd.csv", "csv_text": _EDGE_CASE_CSV},
        {
            "file_id": -2,
            "file_name": "bad_header.csv",
            "csv_text": 'result_id,"grid\n1,2',
        },
    ]
    return tables
