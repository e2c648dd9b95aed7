"""Helpers for writing small test tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from starkeep.models.sales import SALES
from starkeep.models.supply import SUPPLY
from starkeep.schema.tables import Table

TABLES = {
    table.name: table for table in (*SALES.sources, *SALES.tables, *SUPPLY.sources)
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "tinyint": pa.int8(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def write_file(path: Path, table: Table, rows: Iterable[Sequence]) -> None:
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(table.columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(directory: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for name, rows in tables.items():
        write_file(directory / f"{name}.parquet", TABLES[name], rows)
    return str(directory)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(location: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(location).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, location: str) -> None:
    """Assert that the DataFrame and the DuckDB query have the same columns, types and rows, including duplicates.

    Floating-point values are compared to 10 significant digits.
    """
    connection = connect_duckdb(location)
    connection.register("actual", df.toArrow())
    queries = ("SELECT * FROM actual", sql)
    schemas = (connection.sql(f"DESCRIBE {query}").fetchall() for query in queries)
    actual_types, expected_types = (
        [column[:2] for column in columns] for columns in schemas
    )
    assert actual_types == expected_types
    actual, expected = (
        Counter(map(_normalise_row, connection.sql(query).fetchall()))
        for query in queries
    )
    assert actual == expected


def _normalise_row(row: tuple) -> tuple:
    return tuple(
        float(f"{value:.10g}") if isinstance(value, float) else value for value in row
    )
