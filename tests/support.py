"""Shared test helpers for sample data, DuckDB queries and result comparison."""

import csv
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-7

# Disable AQE partition coalescing so that groups in small test tables still span multiple tasks.
MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet file in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings and restore them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def read_exported_rows(export_dir: str) -> list[dict[str, str]]:
    """Read the rows of the latest version of a CSV export, in file order."""
    files = sorted(max(Path(export_dir).iterdir()).glob("*.csv"))
    return [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).execute(sql)
    column_names = [column[0] for column in expected.description]
    assert df.columns == column_names
    assert_same_rows(df.collect(), expected.fetchall(), column_names)


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    assert_same_rows(df.collect(), expected, df.columns)


def assert_same_rows(
    actual: Iterable[Sequence],
    expected: Iterable[Sequence],
    column_names: Sequence[str],
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared within a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        differences = {
            name: (a, b)
            for name, a, b in zip(column_names, actual_row, expected_row, strict=True)
            if not _values_match(a, b)
        }
        assert (
            not differences
        ), f"In row {tuple(actual_row)[:3]}, (got, wanted) is {differences}"


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if (
        a is not None
        and b is not None
        and (isinstance(a, float) or isinstance(b, float))
    ):
        return math.isclose(
            a, b, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return a == b


def _sort_key(row: Sequence) -> list:
    return [
        (value is None, 0 if value is None else value)
        for value in row
        if not isinstance(value, list)
    ]
