"""Helpers for building small test tables and comparing results."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trawline.sources.schemas import TABLE_SCHEMAS

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def at(seconds: float = 0, days: float = 0) -> datetime:
    return START_TIME + timedelta(days=days, seconds=seconds)


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, TABLE_SCHEMAS.get(schema, schema))
    )


def write_table(path: Path, table: str, rows) -> str:
    """Write tuples to a single Parquet file using the named input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[table]), path)
    return str(path)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def to_tuples(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable to row tuples, with lists as tuples and timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return [_normalize_value(row) for row in result]


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order. Floats are compared with a relative `tolerance`."""

    def non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(to_tuples(actual), key=non_float_key)
    expected = sorted(to_tuples(expected), key=non_float_key)
    actual_keys = set(map(non_float_key, actual))
    expected_keys = set(map(non_float_key, expected))
    assert (
        actual_keys == expected_keys
    ), f"unexpected {sorted(actual_keys - expected_keys)[:3]}, missing {sorted(expected_keys - actual_keys)[:3]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for value, target in zip(actual_row, expected_row, strict=True):
            matches = (
                math.isclose(value, target, rel_tol=tolerance)
                if isinstance(target, float)
                else value == target
            )
            assert matches, f"{actual_row} instead of {expected_row}"
