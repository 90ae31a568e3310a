"""Helpers for building small site datasets and comparing results with DuckDB."""

import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from footfall.sources.tables import SITE_TABLES

# 2025-03-03 23:00:00 UTC, a multiple of every window length in use.
T0 = 1_741_042_800

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "array<string>": "VARCHAR[]"}


def at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after T0."""
    return datetime.fromtimestamp(T0, UTC) + timedelta(seconds=seconds)


def day(offset_days: int) -> date:
    return at(offset_days * 86_400).date()


def access_line(
    target="/a.jsp", seconds=0, host="192.0.2.1", status=200, size="10"
) -> str:
    timestamp = at(seconds).strftime("%d/%b/%Y:%H:%M:%S +0000")
    return f'{host} - - [{timestamp}] "GET {target} HTTP/1.1" {status} {size}'


def action_line(
    behavior="register", seconds=0, user="null", page="null", plate="null"
) -> str:
    return f"2025-03-03 {T0 * 1000 + round(seconds * 1000)} {user} {page} {plate} {behavior}"


def records(events, topic="t", partition=0) -> list[tuple]:
    """Build topic rows with consecutive offsets from (seconds after T0, line) pairs."""
    return [
        (topic, partition, offset, at(seconds), None, line)
        for offset, (seconds, line) in enumerate(events)
    ]


def make_arrow_table(rows, schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    columns = {
        name: pa.array([row[index] for row in rows], ARROW_TYPES.get(dtype, dtype))
        for index, (name, dtype) in enumerate(fields)
    }
    return pa.table(columns)


def write_site(folder: Path, **rows_by_table) -> str:
    """Write all raw tables to ``folder`` as Parquet. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SITE_TABLES:
        arrow_table = make_arrow_table(rows_by_table.get(table.name, []), table.schema)
        pq.write_table(arrow_table, table.path(str(folder)))
    return str(folder)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map every file under ``folder`` to its modification time in nanoseconds."""
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


def make_df(spark, rows, schema: str):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_lines_df(spark, lines):
    return make_df(spark, list(enumerate(lines)), "line_id bigint, line string")


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(tuple(row) for row in selected_df.collect())


def sql_relation(data_dir: str, sql: str):
    connection = duckdb.connect()
    for table in SITE_TABLES:
        connection.execute(f"CREATE VIEW {table.name} AS FROM '{table.path(data_dir)}'")
    return connection.sql(sql)


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _sort_rows(sql_relation(data_dir, sql).fetchall())


def assert_matches_sql(df, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB query; return the row count."""
    relation = sql_relation(data_dir, sql)
    columns = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert columns == list(zip(relation.columns, map(str, relation.types)))
    actual = collect_sorted_rows(df)
    expected = _sort_rows(relation.fetchall())
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)
    return len(actual)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)
