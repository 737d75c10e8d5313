import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.functions.missing import MISSING_MARKERS, without_markers
from pitwall.functions.parsing import (
    csv_fields,
    lap_seconds,
    parse_decimal,
    parse_integer,
    parse_whole_number,
)
from pitwall.operators.features import add_grid_position, add_podium_label
from pitwall.operators.small_tables import from_rows


def parse_texts(spark, parser, texts) -> dict:
    df = from_rows(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", parser("text")).collect())


def test_parses_lap_times(spark):
    # Synthetic values; many are deliberately malformed.
    expected = {
        "1:23.456": 83.456,
        " 1:23.456\t": 83.456,
        "1: 23.5": 83.5,
        "83.456": 83.456,
        "1e2": 100,
        "5.": 5,
        "0:.5": 0.5,
        "1:75": 135,
        "-1:30": -30,
        "1:02:03.5": 1,
        "2::x": 2,
        "99999999999999999999:0": 6e21,
    }
    malformed = [
        "1.5:20",
        "1:",
        ":30",
        "",
        ".",
        "12d",
        "1_0",
        "nan",
        "inf",
        "1e999",
        "１:23",
        None,
    ]
    assert parse_texts(spark, lap_seconds, expected) == pytest.approx(expected)
    assert parse_texts(spark, lap_seconds, malformed) == dict.fromkeys(malformed)


def test_integers_are_exact_up_to_64_bits(spark):
    expected = {
        "5.0": 5,
        " +07 ": 7,
        "9007199254740993.0": 9007199254740993,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(["9223372036854775808", "5.5", "5.", "1e3", "\t5", "five", ""]),
    }
    assert parse_texts(spark, parse_integer, expected) == expected


def test_parse_decimal_accepts_only_finite_values(spark):
    expected = {".5": 0.5, " 1e1": 10.0, "-4": -4.0}
    expected |= dict.fromkeys(["NaN", "Infinity", "1e400", "2f", "0x10", "1,5"])
    assert parse_texts(spark, parse_decimal, expected) == expected


def test_missing_value_markers_require_exact_match(spark):
    non_markers = [" NA", "na", "NONE", "\\N ", "N", " "]
    assert parse_texts(spark, without_markers, MISSING_MARKERS) == dict.fromkeys(
        MISSING_MARKERS
    )
    assert parse_texts(spark, without_markers, non_markers) == {
        text: text for text in non_markers
    }


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é'), min_size=2, max_size=5), min_size=10, max_size=30
    )
)
def test_csv_fields_parses_stdlib_writer_output(spark, records):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue()

    expected = {to_csv_line(fields): fields for fields in records}
    assert parse_texts(spark, csv_fields, expected) == expected


def test_csv_fields_rejects_malformed_quoting_and_handles_long_lines(spark):
    malformed = ['1,"open', '"closed"late,2', 'in"side,2']
    assert parse_texts(spark, csv_fields, malformed) == dict.fromkeys(malformed)
    long_line = '"' + 'a""' * 100_000 + '"' + ",1" * 50_000
    assert len(parse_texts(spark, csv_fields, [long_line])[long_line]) == 50_001


def test_positions_accept_decimals_and_parse_whole_number_rejects_fractions(spark):
    expected = {
        "3.00": 3,
        "2.5": 2.5,
        "4.": 4,
        ".5": 0.5,
        "1e1": 10,
        "\t-0\v": 0,
        "9" * 20: 1e20,
    }
    expected |= dict.fromkeys(
        ["PL", "12d", "1_0", "1,5", "1e999", "nan", "", "\u00a01"]
    )
    text_df = from_rows(spark, [(text,) for text in expected], "text string")
    df = add_podium_label(
        text_df.selectExpr("text", "text AS grid", "text AS position_order")
    )
    for row in (
        add_grid_position(df).withColumn("whole", parse_whole_number("text")).collect()
    ):
        value = expected[row.text]
        assert (row.grid, row.position_order) == (value, value)
        assert row.grid_position == (20 if value == 0 else value)
        assert row.is_podium == (value is not None and value <= 3)
        assert row.whole == (value if isinstance(value, int) else None)
