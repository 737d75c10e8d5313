"""Tests for CSV record parsing. All files are synthetic, and many are deliberately malformed."""

import csv
import io
import random

import pytest

from pitwall import Archive
from pitwall.operators.master import MASTER_INPUTS
from pitwall.plans import loading, loading_sql
from pitwall.sources.csv_records import CsvRecords
from pitwall.sources.csv_tables import read_csv, write_csv
from tests.comparison import assert_matches_sql
from tests.helpers import session_settings, collect_tuples

COLUMNS = "result_id bigint, race_name string"


def override_split_size(spark, n_bytes: int):
    settings = {"spark.sql.files.maxPartitionBytes": str(n_bytes)}
    return session_settings(spark, settings)


@pytest.mark.parametrize("split_bytes", [5, 2**27])
@pytest.mark.parametrize(
    "content",
    [
        b"result_id,grid\r\n1,2\n2,3\n3,4\n",
        b"result_id,grid\n1,2\r\n2,3\r\n3,4",
        b'\xef\xbb\xbfresult_id,grid\n1,2.00\n   \n\r\n"2","3."\n\n3,.4e1\n',
    ],
)
def test_handles_line_endings_and_blank_lines_across_splits(
    spark, tmp_path, content, split_bytes
):
    (tmp_path / "a.csv").write_bytes(content)
    with override_split_size(spark, split_bytes):
        df = read_csv(spark, str(tmp_path))
        assert (df.rdd.getNumPartitions() > 1) == (split_bytes == 5)
        assert collect_tuples(df) == [(1, 2), (2, 3), (3, 4)]


@pytest.mark.parametrize("split_bytes", [700, 2**27])
def test_records_match_stdlib_csv_reader(spark, tmp_path, split_bytes):
    rng, expected = random.Random(1), []
    fields = [
        "",
        "x",
        " é ",
        '5" wheel',
        '"a,b"',
        '"""\n"""',
        '"\r\n\r\n"',
        '",\n"tail',
        "a",
        "b",
    ]
    for name in "ab":
        rows = [",".join(rng.choices(fields, k=rng.randint(2, 3))) for _ in range(250)]
        rows[100] = '1,"' + "a long value\n" * 200 + '"'
        text = "".join(
            row + rng.choice(["\n", "\r\n", "\n\n"]) for row in ["a,b", *rows, "a,b"]
        )
        (tmp_path / f"{name}.csv").write_bytes(f"\n{text}".encode())
        expected += [row for row in csv.reader(io.StringIO(text, newline="")) if row][
            1:
        ]
    with override_split_size(spark, split_bytes):
        records = CsvRecords.scan(spark, str(tmp_path))
    assert records.header == ["a", "b"]
    assert sorted(
        map(tuple, records.rows.select("fields", "outcome").collect())
    ) == sorted((row, "ok" if len(row) == 2 else "too_many_fields") for row in expected)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ('result_id,grid\n1,"2\n2,3\n', "b.csv has a record with unclosed_quote"),
        ("result_id,grid\n1\n", "b.csv has a record with too_few_fields"),
        ("grid,result_id\n3,4\n", "headers of .* differ"),
    ],
)
def test_malformed_file_raises_descriptive_error(spark, tmp_path, content, complaint):
    (tmp_path / "a.csv").write_text("result_id,grid\n1,2\n")
    (tmp_path / "b.csv").write_text(content)
    with pytest.raises(ValueError, match=complaint):
        loading.load_csv(spark, str(tmp_path), "result_id bigint")


def test_malformed_records_are_quarantined_idempotently(spark, tmp_path):
    source = tmp_path / "in.csv"
    output_dir = str(tmp_path / "out")
    source.write_bytes(
        b'result_id,race_name\n1,"a\r\nb"\r\n2\n3,x,y\r\n4,NA\n5,"cut\n6,z\n'
    )
    for _ in range(2):
        report = loading.load_csv(spark, str(source), COLUMNS, output_dir, output_dir)
    assert collect_tuples(report, "result_id") == [
        ("ok", 1, "a\r\nb"),
        ("too_few_fields", 2, None),
        ("too_many_fields", 3, None),
        ("ok", 4, None),
        ("unclosed_quote", 5, None),
    ]
    assert collect_tuples(spark.read.parquet(f"{output_dir}/loaded")) == [
        (1, "a\r\nb"),
        (4, None),
    ]
    assert collect_tuples(spark.read.parquet(f"{output_dir}/csv_quarantine")) == [
        (f"file:{source}", "2", "too_few_fields"),
        (f"file:{source}", "3,x,y", "too_many_fields"),
        (f"file:{source}", '5,"cut\n6,z', "unclosed_quote"),
    ]


def test_fact_table_from_csv_matches_parquet(spark, awkward_archive, tmp_path):
    source = Archive(spark, awkward_archive)
    for name in MASTER_INPUTS:
        write_csv(
            source.as_stored(name), str(tmp_path / f"{name}.csv"), null_text=r"\N"
        )
    master_df = loading.master_table(spark, str(tmp_path))
    assert_matches_sql(master_df, loading_sql.MASTER_TABLE, awkward_archive)
