"""Helpers for comparing results and running the reference SQL statements in DuckDB."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    result = result.select(list(columns)) if columns else result
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Return the sorted values of one column."""
    return sorted(value for (value,) in collect_rows(df, column))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(one) is type(other) and one == other


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], ordered: bool = False
) -> None:
    actual, expected = (
        list(rows) if ordered else sorted(rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(folder: Path | str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement over a folder of Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in statement:
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
                )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result: pa.Table, folder: Path | str, statement: str) -> None:
    """Assert that columns and rows match the SQL result, including row order if it ends with ``ORDER BY``."""
    columns, expected = run_sql(folder, statement)
    assert [
        name
        for name in result.column_names
        if name in columns or name != "ingestion_ts_ms"
    ] == columns
    assert_same_rows(
        collect_rows(result, *columns),
        expected,
        ordered=bool(re.search(r"\nORDER BY .*\s*\Z", statement)),
    )


@contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def record_calls(monkeypatch, module, name: str, capture: Callable) -> list:
    """Spy on a module's function and return a list that collects ``capture(result, *args)`` for each call."""
    calls, original = [], getattr(module, name)

    def spy(*args, **kwargs):
        result = original(*args, **kwargs)
        calls.append(capture(result, *args))
        return result

    monkeypatch.setattr(module, name, spy)
    return calls


def fail_after_first_call(monkeypatch, target, name: str) -> None:
    """Patch a function to run once and then raise ``InterruptedError``, simulating a killed job."""
    remaining_calls = [getattr(target, name)]

    def call_once_then_fail(*args, **kwargs):
        if not remaining_calls:
            raise InterruptedError
        return remaining_calls.pop()(*args, **kwargs)

    monkeypatch.setattr(target, name, call_once_then_fail)
