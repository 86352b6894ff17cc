"""Helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Spark and DuckDB type names by family. The engines choose different widths for sums and counts.
_TYPE_FAMILIES = {
    "integer": r"(TINY|SMALL|BIG|HUGE)?INT(EGER)?|DECIMAL\(\d+,0\)",
    "decimal": r"DECIMAL.*",
    "text": "STRING|VARCHAR",
    "local time": "TIMESTAMP_NTZ|TIMESTAMP WITHOUT TIME ZONE",
    "list": r"ARRAY<.*|.*\[\]",
}


def normalize_column_types(columns: Iterable[tuple[str, str]]) -> list[tuple[str, str]]:
    """Return each column name with its engine-independent type family."""

    def get_type_family(name: str) -> str:
        return next(
            (
                family
                for family, regex in _TYPE_FAMILIES.items()
                if re.fullmatch(regex, name)
            ),
            name,
        )

    return [
        (column, get_type_family(type_name.upper())) for column, type_name in columns
    ]


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the Parquet tables as DuckDB views and return the normalized schema and the rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
        result = connection.sql(sql)
        types = (
            re.sub("^TIMESTAMP$", r"\g<0> WITHOUT TIME ZONE", str(t))
            for t in result.types
        )
        return normalize_column_types(zip(result.columns, types)), result.fetchall()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted by a null-safe key that tolerates rounding errors."""

    def sort_key(row: tuple) -> list:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return [
            exact_values,
            [f"{value:.6g}" for value in row if isinstance(value, float)],
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance."""
    actual, expected = (
        sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        is_equal = len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        )
        assert is_equal, f"found {row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result matches the DuckDB query's column names, type families and rows."""
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert normalize_column_types(result.dtypes) == expected_columns
    assert_same_rows(result, expected_rows)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain()
    return buffer.getvalue()


def _same_value(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
