"""Strict line-by-line parsing of CSV exports, so that a malformed line never affects other lines.

Fields are comma-separated. A field is either unquoted and contains no double quotes, or fully quoted and may
contain commas and escaped (doubled) quotes. Empty fields are null and whitespace is not trimmed. Spark's CSV
reader accepts stray and unclosed quotes, exponents and padded numbers, so lines are validated against this
grammar with regular expressions instead.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    expr,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import StructType

from lagline.operators.joins import join_group_stats
from lagline.operators.ordering import SeriesSpec, with_positions
from lagline.session import materialize, repartition_small_scan
from lagline.sources.tables import write_table

STATUS_OK = "ok"

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = '[^",]*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|{_UNQUOTED_TEXT_PATTERN})'
_FIELD_CONTENT_PATTERN = f'"?((?<="){_QUOTED_TEXT_PATTERN}|{_UNQUOTED_TEXT_PATTERN})"?,'

_INTEGER_PATTERN = "-?[0-9]{1,18}"
_DECIMAL_PATTERN = "-?[0-9]+([.][0-9]+)?"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERNS = {
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?",
}


def _full_match_sql(column: str, pattern: str) -> str:
    return rf"`{column}` RLIKE r'\A{pattern}\z'"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line: ``file_name``, ``file_id``, 1-based ``line_no`` and ``raw_line``."""
    lines_df = spark.read.text(path).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS arrival",
        "value AS raw_line",
    )
    file_order_spec = SeriesSpec(
        ("file_id",), ("block", "arrival"), chunk="block", null_keys=False
    )
    numbered_df = with_positions(lines_df, file_order_spec)
    return numbered_df.selectExpr(
        "file_name", "file_id", "int(pos + 1) AS line_no", "raw_line"
    )


def with_header_check(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add ``header_fits``: whether the file's header lists ``column_names`` in order, ignoring case and punctuation."""
    expected_header = re.sub("[^a-z0-9,]", "", ",".join(column_names).lower())
    header_matches = (
        regexp_replace(lower("raw_line"), "[^a-z0-9,]", "") == expected_header
    )
    lines_df = materialize(lines_df)
    return join_group_stats(
        lines_df,
        lines_df.where("line_no = 1").select(
            "file_id", header_matches.alias("header_fits")
        ),
        ["file_id"],
    )


def split_fields(line: Column, n_fields: int) -> Column:
    """Split a line into fields without their enclosing quotes, or return null unless it has exactly ``n_fields``."""
    comma = lit(",")
    is_well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{n_fields - 1}}}\z"
    )
    regex_fields = when(
        is_well_formed,
        regexp_extract_all(concat(line, comma), lit(_FIELD_CONTENT_PATTERN), 1),
    )
    n_commas = octet_length(line) - octet_length(replace(line, comma))
    return when(line.contains('"'), regex_fields).when(
        n_commas == n_fields - 1, split(line, ",")
    )


def parse_lines(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse every non-header line, adding ``status`` and the typed columns of ``schema``.

    The status is the first match among ``bad_fields``, ``bad_time`` (missing or invalid date or timestamp),
    ``bad_number`` (neither empty nor a plain decimal) and ``ok``. Typed columns are null unless it is ``ok``. After
    :func:`with_header_check`, all lines of a file with a mismatched header are ``bad_header``.
    """
    field_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    text_exprs = [
        f"""nullif(replace(_fields[{i}], '""', '"'), '') AS `{name}`"""
        for i, name in enumerate(field_types)
    ]
    time_checks, number_checks = ["true"], ["true"]
    for name, dtype in field_types.items():
        if dtype in _TIME_PATTERNS:
            time_checks.append(
                f"try_cast(`{name}` AS {dtype}) IS NOT NULL AND {_full_match_sql(name, _TIME_PATTERNS[dtype])}"
            )
        elif dtype == "double":
            number_checks.append(
                f"(`{name}` IS NULL OR {_full_match_sql(name, _DECIMAL_PATTERN)})"
            )
        elif dtype != "string":
            raise ValueError(
                f"field {name} has the type {dtype}; only text, times and doubles can be parsed"
            )
    status_expr = f"""CASE WHEN NOT {"header_fits" if "header_fits" in lines_df.columns else "true"} THEN 'bad_header'
                      WHEN _fields IS NULL THEN 'bad_fields'
                      WHEN NOT ({" AND ".join(time_checks)}) THEN 'bad_time'
                      WHEN NOT ({" AND ".join(number_checks)}) THEN 'bad_number'
                      ELSE '{STATUS_OK}' END AS status"""
    cast_exprs = [
        f"cast(if(status = '{STATUS_OK}', `{name}`, NULL) AS {dtype}) AS `{name}`"
        for name, dtype in field_types.items()
    ]
    # Use a generator so each line is split once; with a projection, every pushed-down filter would repeat the split.
    fields = explode_outer(array(split_fields(col("raw_line"), len(field_types))))
    return (
        lines_df.where("line_no > 1")
        .withColumn("_fields", fields)
        .selectExpr("*", *text_exprs)
        .selectExpr("*", status_expr)
        .selectExpr(*lines_df.drop("header_fits").columns, "status", *cast_exprs)
    )


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines from :func:`parse_lines` as typed rows."""
    return parsed_df.where(col("status") == STATUS_OK).drop("raw_line", "status")


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines from :func:`parse_lines` unchanged, with their status as ``reason``."""
    input_columns = parsed_df.columns[: parsed_df.columns.index("status")]
    return parsed_df.where(col("status") != STATUS_OK).select(
        *input_columns, col("status").alias("reason")
    )


def parse_and_quarantine(
    lines_df: DataFrame, schema: str, output_dir: str
) -> DataFrame:
    """Parse lines once, write malformed ones to ``<output_dir>/quarantine``, and return valid and rejected rows."""
    parsed_df = parse_lines(
        repartition_small_scan(lines_df, "file_id", "line_no"), schema
    )
    parsed_df = materialize(
        parsed_df.withColumn(
            "raw_line", when(col("status") != STATUS_OK, col("raw_line"))
        )
    )
    write_table(select_rejected_lines(parsed_df), output_dir, "quarantine")
    return parsed_df


def infer_types(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Infer the type of each column in each file, and count its non-empty and empty values.

    A column is ``bigint`` if every value is an integer, ``double`` if every non-empty value is a
    plain decimal, and ``string`` otherwise. Lines with the wrong number of fields are skipped, as are files that
    failed :func:`with_header_check`.
    """
    if "header_fits" in lines_df.columns:
        lines_df = lines_df.where("header_fits")
    fields = split_fields(col("raw_line"), len(column_names))
    type_expr = f"""CASE WHEN every({_full_match_sql("text", _INTEGER_PATTERN)}) THEN 'bigint'
                        WHEN every(text = '' OR {_full_match_sql("text", _DECIMAL_PATTERN)}) THEN 'double'
                        ELSE 'string' END AS inferred_type"""
    return (
        repartition_small_scan(lines_df, "file_id", "line_no")
        .where("line_no > 1")
        .select("file_id", posexplode(fields).alias("column_name", "text"))
        .groupBy("file_id", "column_name")
        .agg(
            expr(type_expr),
            expr("count_if(text != '') AS n_values"),
            expr("count_if(text = '') AS n_empty"),
        )
        .withColumn("column_name", lit(list(column_names))[col("column_name")])
    )
