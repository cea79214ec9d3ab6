"""Helpers for comparing job results with each other and with their reference SQL."""

import importlib.util
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from gradeflow.jobs import JOBS


def get_job_sql(name: str) -> str | None:
    """Return the reference query from the job's companion `_sql` module, or None if there is none."""
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def run_sql(query: str, data_dir: str) -> list[dict]:
    # Disable spilling so that a query that exceeds the memory limit fails instead of filling the disk.
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(query).to_arrow_table().to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(rows: DataFrame | list[dict], *key: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = collect_records(rows) if isinstance(rows, DataFrame) else rows
    by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[column] for column in key): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def _is_close(actual, expected) -> bool:
    if isinstance(expected, list) and isinstance(actual, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(expected, float) and isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def _sort_key(row: dict) -> list[str]:
    exact_values = [
        value for value in row.values() if not isinstance(value, (float, list))
    ]
    return [
        str(value.timestamp() if hasattr(value, "timestamp") else value)
        for value in exact_values
    ]


def assert_same_rows(actual: DataFrame, expected: DataFrame | list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance of 1e-9."""
    actual_rows = collect_records(actual)
    expected_rows = (
        collect_records(expected) if isinstance(expected, DataFrame) else expected
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)}, expected {list(expected_row)}"
        assert _is_close(
            list(row.values()), list(expected_row.values())
        ), f"\n     got {row}\nexpected {expected_row}"
