"""Helpers for building small test tables and comparing results."""

import math
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from heatledger.schemas import SCHEMAS

START = datetime(2026, 6, 30, 22, tzinfo=UTC)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(7,3)": pa.decimal128(7, 3),
}


def at_minute(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after ``START``, which is two hours before a UTC month end."""
    return START + timedelta(minutes=minutes)


def to_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow table with an input table's schema from dicts or tuples in column order."""
    fields = [column.split(" ") for column in SCHEMAS[table_name].split(", ")]
    columns = {}
    for position, (column, data_type) in enumerate(fields):
        values = [row[column if isinstance(row, dict) else position] for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(f"{value:.3f}") for value in values
            ]
        columns[column] = pa.array(values, ARROW_TYPES[data_type])
    return pa.table(columns)


def write_tables(folder: Path, **tables: list) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 0.0
):
    """Assert that the rows match, ignoring row order. Column names and order must also match."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        _normalize_and_sort(actual), _normalize_and_sort(expected)
    ):
        assert list(actual_row) == list(expected_row)
        rows_match = all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in expected_row
        )
        assert rows_match, f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def _normalize_and_sort(rows: list[dict]) -> list[dict]:
    def normalize(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    def sort_key(row: dict) -> list:
        return [(0,) if v is None or v != v else (1, v) for v in row.values()]

    return sorted(
        ({name: normalize(value) for name, value in row.items()} for row in rows),
        key=sort_key,
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
