from pitwall.operators.small_tables import from_rows
from pitwall.sources.csv_tables import read_csv, write_csv
from tests.helpers import collect_tuples


def test_gzip_round_trip_preserves_quotes_newlines_and_nulls(spark, tmp_path):
    rows = [(1, 'a "quoted", name'), (2, "two\nlines"), (3, None), (4, " é🏁 ")]
    df = from_rows(spark, rows, "id long, name string").repartition(2)
    path = tmp_path / "t.csv"
    assert collect_tuples(write_csv(df, str(path), gzip=True)) == rows
    assert {part.suffix for part in path.glob("part-*")} == {".gz"}
    assert collect_tuples(read_csv(spark, str(path), {"id": "bigint"})) == rows
