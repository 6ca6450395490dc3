"""Test helpers for running Spark queries and DuckDB SQL and comparing their results."""

import io
import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession

from pitchledger.scaling import limits
from pitchledger.scaling.scratch import RollingTable
from pitchledger.schema import Schema
from pitchledger.sources.tables import SCHEMAS
from tests.made_up import arrow_table

# These limits make a few hundred rows exercise the code paths normally used only for large tables.
TINY_LIMITS = {
    limits.BROADCAST_BYTES.key: "0",
    limits.HOT_KEY_ROWS.key: "1",
    limits.MAX_EDGES_PER_TASK.key: "100",
    limits.SEGMENT_MATCHES.key: "110",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
_LISTED_COLUMNS = Path(__file__).with_name("query_columns.txt").read_text()
QUERY_COLUMNS = dict(line.split(": ") for line in _LISTED_COLUMNS.splitlines())
_stdout_lock = threading.Lock()


class Stopped(Exception):
    """Raised to simulate a job failing before it completes."""


def stop(*args, **kwargs):
    """Raise Stopped. Patch this over a step to fail the job at that point."""
    raise Stopped


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_df(spark: SparkSession, rows: list[dict], schema: Schema) -> DataFrame:
    """Create a DataFrame from rows with the given schema."""
    return spark.createDataFrame(arrow_table(rows, schema))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with _stdout_lock, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def stored_plans() -> Iterator[list[str]]:
    """Capture the physical plans of all intermediate tables written within the block."""
    plans, original_advance = [], RollingTable.advance

    def advance_spy(table: RollingTable, df: DataFrame, *args) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_advance(table, df, *args)

    with mock.patch.object(RollingTable, "advance", advance_spy):
        yield plans


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, converting timestamps to naive UTC datetimes."""
    rows = df.toArrow().to_pylist()
    for name in (name for name, dtype in df.dtypes if dtype == "timestamp"):
        for row in rows:
            row[name] = row[name] and row[name].replace(tzinfo=None)
    return rows


def run_concurrently(
    steps: Iterable[Callable], run: Callable
) -> dict[Callable, Future]:
    """Call `run(step)` for each step in a thread pool, since tiny Spark jobs mostly wait."""
    with ThreadPoolExecutor(6) as executor:
        return {step: executor.submit(run, step) for step in steps}


def collect_query_rows(query: Callable, *args) -> list[dict]:
    """Collect a query's rows, checking column names, types and order if it is in QUERY_COLUMNS."""
    result_df = query(*args)
    columns = ", ".join(f"{name} {dtype}" for name, dtype in result_df.dtypes)
    assert columns == QUERY_COLUMNS.get(query.__name__, columns)
    return collect_rows(result_df)


def run_queries(spark: SparkSession, folder: str, queries: Iterable[Callable]) -> dict:
    """Return a future of each query's rows. Errors surface only in the test that reads the result."""
    return run_concurrently(
        queries, lambda query: collect_query_rows(query, spark, folder)
    )


def run_sql(folder: str, statement: str) -> list[dict]:
    """Run a DuckDB statement against the Parquet tables in a folder and return its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def select_columns(rows: Iterable[dict], *names: str) -> list[dict]:
    """Select the named columns from each row."""
    return [{name: row[name] for name in names} for row in rows]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, tolerating only float error from summation order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if not (
            actual_row.keys() == expected_row.keys()
            and all(_values_match(actual_row[n], expected_row[n]) for n in actual_row)
        ):
            assert actual_row == expected_row


def _sort_key(row: dict) -> list:
    values = [row[name] for name in sorted(row)]
    non_float_keys = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_keys + [
        f"{value + 0.0:.8e}" for value in values if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-15)
    return type(actual) is type(expected) and actual == expected
