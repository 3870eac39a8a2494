"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

The reference queries in each job package are an executable specification: short, single-node, and written
independently of the Spark plans. The tests compare the results of the two.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from lagline.schemas import (
    INCIDENT_MEASURES,
    INCIDENT_TEXT_COLUMNS,
    TEMPERATURE_MEASURES,
)

DECIMAL_PATTERN = "-?[0-9]+([.][0-9]+)?"
WITHIN_FENCES = "BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9"
QUARTILE_AGGREGATES = "quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3"


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("{}", name) for name in names)


def nan_to_null_sql(columns: Iterable[str]) -> str:
    """Build a select list that replaces NaN with null in the given columns."""
    return format_each("if(isnan({}), NULL, {}) AS {}", columns)


def unpivot_sql(table: str, keys: str, measures: Iterable[str]) -> str:
    """Build a subquery that unpivots ``measures`` into a name column ``measure`` and a value column ``v``."""
    return (
        "("
        + format_each(
            f"SELECT {keys}, '{{}}' AS measure, {{}} AS v FROM {table}",
            measures,
            " UNION ALL ",
        )
        + ")"
    )


def describe_sql(relation: str, keys: str) -> str:
    """Build a subquery that computes summary and box plot statistics of ``v`` per group."""
    return f"""(
        SELECT {keys}, count(*) AS n_rows, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
            min(v) AS min_value, max(v) AS max_value, {QUARTILE_AGGREGATES},
            min(v) FILTER (inside) AS whisker_low, max(v) FILTER (inside) AS whisker_high,
            count(*) FILTER (NOT inside) AS n_outliers
        FROM (SELECT {keys}, v, v {WITHIN_FENCES} AS inside
              FROM (SELECT *, quantile_cont(v, 0.25) OVER w AS q1, quantile_cont(v, 0.75) OVER w AS q3
                    FROM {relation} WINDOW w AS (PARTITION BY {keys})))
        GROUP BY {keys})"""


def profile_sql(relation: str, column_types: Mapping[str, str]) -> str:
    """Build a query that reports each column's data type and its non-null, duplicate and missing counts."""
    return (
        f"WITH copies AS (SELECT *, count(*) AS n_copies FROM {relation} GROUP BY ALL) "
        + " UNION ALL ".join(
            f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type, (SELECT count(*) FROM {relation}) AS n_rows,
            (SELECT count({name}) FROM {relation}) AS n_non_null,
            coalesce(sum(n_copies) FILTER (n_copies > 1 AND {name} IS NOT NULL), 0)::BIGINT AS n_in_duplicates,
            count(*) AS n_distinct_rows, count(*) - count({name}) AS n_missing, n_missing > 0 AS has_nulls
        FROM copies"""
            for name, data_type in column_types.items()
        )
    )


def split_lines_sql(table: str, n_fields: int) -> str:
    """Build a subquery that splits CSV data lines with exactly ``n_fields`` fields into a list ``f`` of unquoted values."""
    return f"""(
        SELECT * EXCLUDE (parts),
            [nullif(if(p[1] = '"', replace(p[2:-3], '""', '"'), p[:-2]), '') FOR p IN parts] AS f
        FROM (SELECT *, regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),') AS parts FROM {table})
        WHERE line_no > 1 AND len(parts) = {n_fields} AND array_to_string(parts, '') = raw_line || ',')"""


def _well_formed_lines_sql(
    table: str,
    time_column: str,
    time_type: str,
    time_pattern: str,
    text_columns: tuple,
    measures: tuple,
) -> str:
    columns = (time_column, *text_columns, *measures)
    numeric_checks = " AND ".join(
        f"regexp_full_match(coalesce(f[{columns.index(name) + 1}], '0'), '{DECIMAL_PATTERN}')"
        for name in measures
    )
    column_types = (
        time_type,
        *["VARCHAR"] * len(text_columns),
        *["DOUBLE"] * len(measures),
    )
    cast_exprs = ", ".join(
        f"try_cast(f[{i + 1}] AS {column_types[i]}) AS {name}"
        for i, name in enumerate(columns)
    )
    return f"""(
        SELECT * EXCLUDE (f, raw_line), {cast_exprs} FROM {split_lines_sql(table, len(columns))}
        WHERE regexp_full_match(f[1], '{time_pattern}') AND year(try_cast(f[1] AS {time_type})) > 0 AND {numeric_checks})"""


DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = (
    DATE_PATTERN + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"
)

WELL_FORMED_INCIDENT_LINES = _well_formed_lines_sql(
    "incident_lines",
    "incident_date",
    "TIMESTAMP",
    TIMESTAMP_PATTERN,
    INCIDENT_TEXT_COLUMNS,
    INCIDENT_MEASURES,
)
WELL_FORMED_TEMPERATURE_LINES = _well_formed_lines_sql(
    "temperature_lines", "dt", "DATE", DATE_PATTERN, (), TEMPERATURE_MEASURES
)
