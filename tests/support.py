"""Test helpers for comparing results regardless of row order or query engine."""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from trustlake.operators.groups import create_literal_df


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def tuples(rows: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in records(rows)]


def evaluate(
    spark: SparkSession, column_fn: Callable[..., Column], inputs: Sequence
) -> dict:
    """Evaluate a column function on each input (a string or tuple of strings) and return results keyed by input."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    columns = [f"text_{i}" for i in range(len(rows[0]))]
    df = create_literal_df(spark, rows, ", ".join(f"{name} string" for name in columns))
    # The shuffle stops the optimizer from evaluating the expression at planning time, so the generated code runs.
    results = tuples(
        df.repartition(1).select(
            *columns, column_fn(*map(col, columns)).alias("result")
        )
    )
    return {row[0] if len(columns) == 1 else row[:-1]: row[-1] for row in results}


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query over a directory of Parquet tables and return the rows as dicts."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
                )
        result = connection.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((name, _normalize_value(item)) for name, item in value.items())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or row lists are equal as multisets, with the same column names and column order."""
    actual, expected = (
        Counter(
            map(
                _normalize_value, records(rows) if isinstance(rows, DataFrame) else rows
            )
        )
        for rows in (actual, expected)
    )
    if actual != expected:
        unexpected = list(actual - expected)
        missing = list(expected - actual)
        raise AssertionError(
            f"{len(unexpected)} surplus: {unexpected[:2]}\n{len(missing)} missing: {missing[:2]}"
        )


@contextmanager
def started_together(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[Callable, Future]]:
    """Submit ``run(job)`` to a thread pool for every selected test that uses the requesting fixture.

    On small tables, runtime is dominated by single-threaded query planning, so running jobs concurrently saves minutes.
    """
    jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {job: pool.submit(run, job) for job in jobs}
    finally:
        pool.shutdown(cancel_futures=True)
