"""Helpers for writing test tables, running SQL over them, and comparing results."""

import math
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lagline.schemas import TABLE_SCHEMAS
from lagline.session import run_concurrently


def write_tables(data_dir, **tables) -> str:
    """Append rows to each named table in ``data_dir`` as a new Parquet part file."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        table_path = Path(data_dir) / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(
            table, table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column contains no NaN values.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for name in TABLE_SCHEMAS:
            table_path = Path(data_dir) / f"{name}.parquet"
            if table_path.exists():
                files = table_path / "*.parquet" if table_path.is_dir() else table_path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def to_sorted_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples in a canonical order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (0, "") if value is None or isinstance(value, float | list) else (1, value)
        for value in row
    ]
    return exact_keys, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and (
            actual == expected
            or all(_is_close(a, b, tolerance) for a, b in zip(actual, expected))
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows are equal, ignoring order. Floating-point values may differ by a relative ``tolerance``."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(
    df: DataFrame, data_dir, sql: str, tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of ``sql``."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} != {expected_field}"
    assert_same_rows(actual, expected, tolerance)


def check_cases_concurrently(spark, check, cases) -> None:
    """Check all cases concurrently. Jobs on small tables mostly wait, so this takes little longer than one case."""

    def run_case(case):
        try:
            check(case)
        except Exception as exc:
            exc.add_note(f"case: {case}")
            raise

    run_concurrently(spark, *(partial(run_case, case) for case in cases))


def to_pandas(source):
    """Load a Spark DataFrame, or the Parquet table at a path, into pandas."""
    return (
        source.toArrow() if isinstance(source, DataFrame) else pq.read_table(source)
    ).to_pandas()
