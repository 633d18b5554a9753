"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a local DataFrame with known size statistics from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that the rows are equal, ignoring order and floating-point rounding errors."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str):
    """Assert that ``df`` has the same schema and rows as a DuckDB query over ``data_dir``."""
    result = _connect_duckdb(data_dir).sql(statement)
    types = (str(dtype).lower() for dtype in result.types)
    assert df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype))
        for name, dtype in zip(result.columns, types)
    ]
    assert_same_rows(df, result.fetchall())


def query_duckdb(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its rows."""
    return _connect_duckdb(data_dir).sql(statement).fetchall()


def _connect_duckdb(data_dir: str):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedJobFailure(Exception):
    """Raised by tests to simulate an arbitrary job failure."""


@contextmanager
def stopping(
    target: object, name: str, should_fail: Callable[..., bool]
) -> Iterator[None]:
    """Inject a failure into calls that match ``should_fail`` and assert that the block raises."""
    original = getattr(target, name)

    def maybe_fail(*args, **kwargs):
        if should_fail(*args, **kwargs):
            raise SimulatedJobFailure("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(target, name, maybe_fail)
        yield


def list_parquet_files(directory: str | Path) -> set[str]:
    """Recursively list the Parquet files under ``directory`` as relative paths."""
    paths = Path(directory).rglob("*.parquet")
    return {str(path.relative_to(directory)) for path in paths if path.is_file()}


def write_lines(path: Path, *lines: str) -> None:
    """Write a UTF-8 text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan that Spark would execute, or last executed, as text."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        repr(value) if isinstance(value, str) else _number_key(value) for value in row
    ]
    return exact_keys, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _number_key(value: object) -> str:
    if isinstance(value, float):
        return "nan" if math.isnan(value) else "float"
    return f"{value:.8f}" if hasattr(value, "as_integer_ratio") else str(value)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
