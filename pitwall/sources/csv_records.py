"""Parse CSV files into records consistently, regardless of file size or input split boundaries.

A record ends at an LF or CRLF outside quotes, and blank lines between records are skipped. A quote
opens a value only at the start of a field, and is escaped by doubling inside a quoted value. Each
file's first record is its header.

Spark's built-in reader cannot do this: it either doesn't support quoted line breaks, or reads each
file in one task with a single line-ending style. This module reads lines in parallel and derives
each line's quote state from the preceding lines in its split and one summary per earlier split.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    every,
    expr,
    first,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    some,
)

from pitwall.sources import files
from pitwall.sources.scratch import stage, stage_result

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_IS_BLANK = r"text RLIKE r'^[ \t\r]*+\z'"
# Whether a line ends inside quotes, given that it starts outside or inside quotes, respectively.
_OPENS_QUOTE = rf"""contains(text, '"') AND text NOT RLIKE r'^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'"""
_QUOTE_STAYS_OPEN = (
    rf"""text NOT RLIKE r'^{_QUOTED_TEXT}"[^,]*+(?:,{_FIELD_PATTERN})*+\z'"""
)
_WITHOUT_CR = r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
_RAW_FIELDS = rf"regexp_extract_all(concat(text, ','), r'\G({_FIELD_PATTERN}),', 1)"
_FIELDS = rf"""
    CASE WHEN NOT contains(text, '"') THEN split(text, ',')
         ELSE transform(
             {_RAW_FIELDS},
             field -> if(startswith(field, '"'),
                         concat(replace(regexp_extract(field, r'^"({_QUOTED_TEXT})'), '""', '"'),
                                regexp_replace(field, r'^"{_QUOTED_TEXT}"', '')),
                         field)) END"""
_N_FIELDS = f"""if(contains(text, '"'), size({_RAW_FIELDS}),
                   octet_length(text) - octet_length(replace(text, ',', '')) + 1)"""
_SPLIT_KEYS = ["file", "split"]


@dataclass(frozen=True)
class CsvRecords:
    """A CSV table's parsed ``header`` and its data records, ``rows``.

    Each record has its ``file``, raw ``text``, unquoted ``fields`` and an ``outcome``: ``ok``,
    ``too_few_fields``, ``too_many_fields``, or ``unclosed_quote`` if a quote is still open at EOF.
    """

    header: list[str]
    rows: DataFrame
    is_known_sound: bool

    @classmethod
    def scan(cls, spark: SparkSession, path: str) -> "CsvRecords":
        """Scan a file or folder of part files. Raises ``ValueError`` unless they share a header."""
        if not files.exists(spark, path):
            raise FileNotFoundError(f"No CSV table at {path}")
        lines = spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "value AS text",
        )
        non_blank_df = lines.where(f"NOT {_IS_BLANK}").withColumn(
            "text", expr(_WITHOUT_CR)
        )
        first_line = (
            non_blank_df.where("split = 0")
            .selectExpr("text", f"{_FIELDS} AS fields")
            .first()
        )
        all_lines_valid = first_line is not None and _all_lines_are_valid_records(
            non_blank_df, *first_line
        )
        if all_lines_valid:
            header = first_line.fields
            records_df = non_blank_df.where(col("text") != first_line.text).withColumn(
                "is_open", lit(False)
            )
        else:
            records_df = _assemble_records(lines)
            header = _get_common_header(records_df.where("is_header"), path)
            records_df = records_df.where("NOT is_header")
        outcome = f"""CASE WHEN is_open THEN 'unclosed_quote'
                           WHEN size(fields) < {len(header)} THEN 'too_few_fields'
                           WHEN size(fields) > {len(header)} THEN 'too_many_fields' ELSE 'ok' END"""
        parsed_df = records_df.withColumn("fields", expr(_FIELDS))
        validated_df = parsed_df.selectExpr(
            "file", "text", "fields", f"{outcome} AS outcome"
        )
        return cls(header, validated_df, all_lines_valid)

    def broken(self) -> DataFrame:
        """Return the malformed records, with ``file``, ``raw_text`` and ``reason`` columns."""
        malformed_df = self.rows.where("outcome != 'ok'")
        return malformed_df.selectExpr("file", "text AS raw_text", "outcome AS reason")

    def require_sound(self) -> None:
        """Raise ``ValueError``, naming the file, if any record is malformed."""
        malformed_record = None if self.is_known_sound else self.broken().first()
        if malformed_record is not None:
            file, text, reason = malformed_record
            raise ValueError(f"{file} has a record with {reason}: {text[:200]!r}")


def _all_lines_are_valid_records(
    lines: DataFrame, header: str, columns: list[str]
) -> bool:
    """Check whether each line is one valid record, in which case parsing needs no shuffle."""
    first_split_filter = "FILTER (WHERE split = 0)"
    is_header = col("text") == header
    file_checks_df = (
        lines.withColumns(
            {"line_no": monotonically_increasing_id(), "is_header": is_header}
        )
        .groupBy("file")
        .agg(
            expr(
                f"""min_by(is_header, line_no) {first_split_filter} <=> true AND count_if(is_header) = 1
                    AND every(NOT ({_OPENS_QUOTE}) AND {_N_FIELDS} = {len(columns)}) AS is_sound"""
            )
        )
    )
    return file_checks_df.where("NOT is_sound").isEmpty()


@stage_result
def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records with ``file``, ``text``, ``is_open`` and ``is_header``."""
    # Materialize to pin the input splits, which Spark may choose differently on each read.
    lines = stage(
        lines.selectExpr(
            "*",
            "monotonically_increasing_id() AS line_no",
            f"{_OPENS_QUOTE} AS from_outside",
            f"{_QUOTE_STAYS_OPEN} AS from_inside",
        )
    )
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line_no")
    file_window = Window.partitionBy("file").orderBy("split")
    split_end_states_df = (
        _accumulate_quote_state(
            lines.where("from_outside OR NOT from_inside"), split_window
        )
        .groupBy(*_SPLIT_KEYS)
        .agg(
            *(
                max_by(name, "line_no").alias(name)
                for name in ("from_outside", "from_inside")
            )
        )
    )
    splits_df = (
        lines.groupBy(*_SPLIT_KEYS)
        .agg(expr(f"min(line_no) FILTER (WHERE NOT {_IS_BLANK}) AS first_no"))
        .join(split_end_states_df, _SPLIT_KEYS, "left")
        .fillna({"from_outside": False, "from_inside": True})
    )
    split_start_states_df = _accumulate_quote_state(splits_df, file_window).select(
        *_SPLIT_KEYS,
        lag("from_outside", default=False).over(file_window).alias("starts_open"),
        first("first_no", ignorenulls=True).over(file_window).alias("header_no"),
    )

    was_open = coalesce(lag("is_open").over(split_window), "starts_open")
    line_states_df = (
        _accumulate_quote_state(lines, split_window)
        .join(split_start_states_df, _SPLIT_KEYS)
        .withColumn("is_open", expr("if(starts_open, from_inside, from_outside)"))
        .withColumns({"was_open": was_open, "is_header": expr("line_no = header_no")})
        .withColumn("text", expr(f"if(is_open, text, {_WITHOUT_CR})"))
        .select(*_SPLIT_KEYS, "line_no", "text", "was_open", "is_open", "is_header")
        .transform(stage)
    )
    single_line_df = line_states_df.where(f"NOT (was_open OR is_open OR {_IS_BLANK})")
    multiline_df = _merge_multiline_records(
        line_states_df.where("was_open OR is_open"), split_window, file_window
    )
    return single_line_df.select(*multiline_df.columns).union(multiline_df)


def _merge_multiline_records(
    lines: DataFrame, split_window: WindowSpec, file_window: WindowSpec
) -> DataFrame:
    """Number the multiline records within each file and concatenate each record's lines."""
    record_count = count_if(~col("was_open"))
    split_counts_df = lines.groupBy(*_SPLIT_KEYS).agg(record_count.alias("n"))
    offsets_df = split_counts_df.select(
        *_SPLIT_KEYS, (F.sum("n").over(file_window) - col("n")).alias("earlier")
    )
    return (
        lines.join(offsets_df, _SPLIT_KEYS)
        .withColumn("record_no", col("earlier") + record_count.over(split_window))
        .groupBy("file", "record_no")
        .agg(
            expr("sort_array(collect_list(struct(split, line_no, text))) AS lines"),
            every("is_open").alias("is_open"),
            some("is_header").alias("is_header"),
        )
        .selectExpr(
            "file", r"array_join(lines.text, '\n') AS text", "is_open", "is_header"
        )
    )


def _accumulate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions cumulatively over ``window``.

    A transition preserves the state, toggles it, or sets it unconditionally. The result therefore
    depends on the last transition that set the state and the number of toggles since.
    """
    has_odd_toggles = (
        count_if(expr("from_outside AND NOT from_inside")).over(window) % 2 == 1
    )
    base_state = expr("if(from_outside = from_inside, from_outside != flipped, NULL)")
    return (
        transitions_df.withColumn("flipped", has_odd_toggles)
        .withColumn("last_set", last(base_state, ignorenulls=True).over(window))
        .withColumn("from_outside", expr("coalesce(last_set, false) != flipped"))
        .withColumn("from_inside", expr("coalesce(last_set, true) != flipped"))
    )


def _get_common_header(headers_df: DataFrame, path: str) -> list[str]:
    parsed_df = headers_df.withColumn("names", expr(_FIELDS))
    distinct_headers = (
        parsed_df.groupBy("names", "is_open").agg(F.min("file").alias("file")).take(2)
    )
    if len(distinct_headers) > 1:
        raise ValueError(
            f"The headers of {distinct_headers[0].file} and {distinct_headers[1].file} differ"
        )
    if not distinct_headers or distinct_headers[0].is_open:
        raise ValueError(
            f"{distinct_headers[0].file if distinct_headers else path} has no complete header"
        )
    return distinct_headers[0].names
