"""Helpers for comparing results with SQL or brute-force references, and for inspecting files and query plans."""

import csv
import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame

_SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<int>": "INTEGER[]",
    "array<double>": "DOUBLE[]",
}


def get_sample_tables_dir(dataset_name: str) -> str:
    """Return the directory of a sample dataset under ``TEST_DATA_DIR``."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(data_dir, dataset_name))


def run_sql(tables_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over a directory of Parquet tables and return the result's schema and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(tables_dir).glob("*.parquet"):
            pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(pattern)).create_view(table_path.stem)
        result = connection.sql(query)
        return (
            list(zip(result.columns, map(str, result.types), strict=True)),
            result.fetchall(),
        )


def assert_matches_sql(actual_df: DataFrame, tables_dir: str, query: str) -> None:
    """Assert that the DataFrame matches the query's columns, types and rows, ignoring row order."""
    expected_schema, expected_rows = run_sql(tables_dir, query)
    assert [
        (name, _SQL_TYPES[dtype]) for name, dtype in actual_df.dtypes
    ] == expected_schema
    assert_same_rows(actual_df.collect(), expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected, strict=True):
        assert all(
            _values_equal(a, b) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"


def compute_pairwise_auc(labelled_scores: Iterable[Sequence[float]]) -> float:
    """Compute ROC AUC by brute force, comparing every positive (arrest) score with every negative score."""
    labels, scores = np.array(list(labelled_scores)).T
    return (
        float(
            np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean()
            + 1
        )
        / 2
    )


def read_single_csv_file(folder: str) -> list[list[str]]:
    """Parse the only CSV file in a directory with Python's ``csv`` module and return its rows."""
    (path,) = Path(folder).glob("*.csv")
    with path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.reader(csv_file))


def file_contents(folder: str) -> dict[Path, bytes]:
    """Snapshot every data file under a directory so that later changes can be detected."""
    return {
        path: path.read_bytes()
        for path in Path(folder).rglob("[!._]*")
        if path.is_file()
    }


class Stopped(Exception):
    """Raised to simulate a process being killed mid-run."""


def stop(*args, **kwargs) -> None:
    """Raise ``Stopped``. Substitute this for a function to inject a failure at its call site."""
    raise Stopped("Stopped by the test")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right
