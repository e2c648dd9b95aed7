"""Source extracts with declared schemas, and the filtered views of them that a load reads."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starkeep.functions.dates import timestamp_literal
from starkeep.operators.constraints import has_violation_expr, violated_rules_expr
from starkeep.runtime.files import Folder
from starkeep.runtime.frames import union_by_name
from starkeep.runtime.parallel import run_concurrently
from starkeep.runtime.scratch import pin
from starkeep.schema.tables import Field, Table

SNAPSHOT_AT = "snapshot_at"
ENTERED_AT = "entered_at"

QUARANTINE = Table(
    "quarantine",
    (
        Field("table_name", "string"),
        Field("row_id", "bigint", nullable=True),
        Field("reason", "string"),
        Field("record", "string"),
    ),
)


class SourceError(Exception):
    """Raised when an extract is missing or does not match its declared schema."""


class Extracts(Mapping[str, DataFrame]):
    """Source DataFrames keyed by table name. Accepts any DataFrames with the declared columns.

    `invalid_dfs` holds precomputed rows that violate a constraint, for tables that have already been validated.
    """

    def __init__(
        self,
        tables: Iterable[Table],
        dfs: Mapping[str, DataFrame],
        invalid_dfs: Mapping[str, DataFrame] | None = None,
    ):
        self.tables = {table.name: table for table in tables if table.name in dfs}
        self._frames = dfs
        self._unstorable = invalid_dfs or {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def snapshot_times(self) -> list[datetime]:
        """Return the distinct snapshot times across all tables, oldest first."""
        times_df = self._stacked_times()
        return (
            sorted(row[0] for row in times_df.distinct().collect())
            if times_df is not None
            else []
        )

    def latest_snapshot(self) -> datetime | None:
        """Return the latest snapshot time. A table with no rows at that time counts as empty in that snapshot."""
        times_df = self._stacked_times()
        return (
            times_df.selectExpr(f"max({SNAPSHOT_AT})").collect()[0][0]
            if times_df is not None
            else None
        )

    def snapshot(self, snapshot_at: datetime | None) -> Extracts:
        """Filter to the snapshot taken at `snapshot_at`. Non-snapshot tables are left unfiltered."""
        return self._where(
            lambda table: SNAPSHOT_AT in table.columns
            and f"{SNAPSHOT_AT} = {timestamp_literal(snapshot_at)}"
        )

    def latest(self) -> Extracts:
        """Filter to the latest snapshot."""
        return self.snapshot(self.latest_snapshot())

    def as_seen_at(self, as_of: datetime) -> Extracts:
        """Return a point-in-time view: the snapshot taken at `as_of` and the other tables' rows entered by then."""
        entered_filter = f"{ENTERED_AT} <= {timestamp_literal(as_of)}"
        return self.snapshot(as_of)._where(
            lambda table: ENTERED_AT in table.columns and entered_filter
        )

    def screened(self) -> Extracts:
        """Filter out rows that violate their table's constraints."""
        return self._where(lambda table: f"{has_violation_expr(table)} IS NOT TRUE")

    def rejected(self) -> DataFrame:
        """Return the distinct rows that `screened` filters out, in the quarantine schema."""
        quarantine_dfs = []
        for name, table in self.tables.items():
            reason_expr = f"array_join(transform({violated_rules_expr(table)}, r -> r.column_name || ' ' || r.rule_name), ', ')"
            quarantine_dfs.append(
                to_quarantine_rows(
                    self._unstorable_rows(name), name, table.columns, reason_expr
                )
            )
        return union_by_name(quarantine_dfs).distinct()

    def with_rejects_found(self) -> Extracts:
        """Return the same extracts with their invalid rows materialised once, for reuse by all derived views."""
        jobs = {name: partial(pin, self._unstorable_rows(name)) for name in self}
        invalid_dfs = run_concurrently(next(iter(self.values())).sparkSession, jobs)
        return Extracts(self.tables.values(), self._frames, invalid_dfs)

    def _unstorable_rows(self, name: str) -> DataFrame:
        if name in self._unstorable:
            return self._unstorable[name]
        return (
            self[name]
            .filter(has_violation_expr(self.tables[name]))
            .select(self.tables[name].columns)
        )

    def _where(self, get_predicate: Callable[[Table], str | bool]) -> Extracts:
        predicates = {name: get_predicate(table) for name, table in self.tables.items()}

        def apply_filters(dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
            return {
                name: df.filter(predicates[name]) if predicates[name] else df
                for name, df in dfs.items()
            }

        return Extracts(
            self.tables.values(), apply_filters(self), apply_filters(self._unstorable)
        )

    def _stacked_times(self) -> DataFrame | None:
        dfs = [
            self[name].select(SNAPSHOT_AT)
            for name, table in self.tables.items()
            if SNAPSHOT_AT in table.columns
        ]
        return union_by_name(dfs) if dfs else None


def to_quarantine_rows(
    df: DataFrame, table_name: str, columns: Sequence[str], reason_expr: str
) -> DataFrame:
    """Convert rows to the quarantine schema, with the first column as the row id and all columns as JSON."""
    json_options = "map('ignoreNullFields', 'false', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        f"try_cast({columns[0]} AS bigint) AS row_id",
        f"{reason_expr} AS reason",
        f"to_json(struct({', '.join(columns)}), {json_options}) AS record",
    )


def read_extracts(
    spark: SparkSession,
    location: str,
    tables: Iterable[Table],
    names: Iterable[str] | None = None,
) -> Extracts:
    """Read `<location>/<table>.parquet` for all tables, or the named ones, with the declared schemas."""
    tables = _select_tables(tables, names)
    dfs = {
        table.name: spark.read.schema(table.ddl).parquet(
            f"{location}/{table.name}.parquet"
        )
        for table in tables
    }
    return Extracts(tables, dfs)


def read_verified_extracts(
    spark: SparkSession,
    location: str,
    tables: Iterable[Table],
    names: Iterable[str] | None = None,
    taken_at: datetime | None = None,
) -> Extracts:
    """Read extracts like `read_extracts`, validating the file schemas against the declared ones.

    Jobs that write use this because a column missing from the files would be read as null, which a
    load would interpret as every dimension member having been deleted.

    With `taken_at`, the source may be a plain export of the current state: `snapshot_at` and `entered_at`
    each default to that time if no table has the column. It is still an error if only some tables lack it.
    """
    tables, folder = _select_tables(tables, names), Folder(spark, location)
    schemas = run_concurrently(
        spark,
        {table: partial(_read_column_types, spark, folder, table) for table in tables},
    )
    return _verify_extracts(
        schemas,
        read_extracts(spark, location, [table for table in tables if schemas[table]]),
        taken_at,
    )


def read_catalog_extracts(
    spark: SparkSession,
    database: str,
    tables: Iterable[Table],
    taken_at: datetime | None = None,
) -> Extracts:
    """Read catalog tables or views and validate their schemas. See `read_verified_extracts` for `taken_at`."""
    dfs = {table: spark.table(f"{database}.{table.name}") for table in tables}
    schemas = {table: dict(df.dtypes) for table, df in dfs.items()}
    return _verify_extracts(
        schemas, {table.name: df for table, df in dfs.items()}, taken_at
    )


def _select_tables(tables: Iterable[Table], names: Iterable[str] | None) -> list[Table]:
    tables_by_name = {table.name: table for table in tables}
    return [
        tables_by_name[name] for name in (tables_by_name if names is None else names)
    ]


def _read_column_types(
    spark: SparkSession, folder: Folder, table: Table
) -> dict[str, str]:
    """Return the type of each column in a table's files, or an empty dict if the table is missing."""
    name = f"{table.name}.parquet"
    if not folder.exists(name):
        return {}
    actual_types = dict(spark.read.parquet(folder.path(name)).dtypes)
    if all(
        actual_types.get(field.name, field.type) == field.type for field in table.fields
    ):
        return actual_types
    # Partition columns have no stored type, only one that Spark infers from folder names, so use the declared type.
    partition_columns = {entry.partition("=")[0] for entry in folder.names(name)}
    return actual_types | {
        field.name: field.type
        for field in table.fields
        if field.name in partition_columns
    }


def _verify_extracts(
    schemas: Mapping[Table, Mapping[str, str]],
    dfs: Mapping[str, DataFrame],
    taken_at: datetime | None,
) -> Extracts:
    defaulted_columns = (
        {SNAPSHOT_AT, ENTERED_AT}.difference(*schemas.values()) if taken_at else set()
    )
    if message := "; ".join(
        error
        for table in schemas
        for error in _find_schema_mismatches(table, schemas[table], defaulted_columns)
    ):
        raise SourceError(message)

    def column_expr(name: str) -> str:
        return (
            f"{timestamp_literal(taken_at)} AS {name}"
            if name in defaulted_columns
            else name
        )

    return Extracts(
        schemas,
        {
            table.name: dfs[table.name].selectExpr(*map(column_expr, table.columns))
            for table in schemas
        },
    )


def _find_schema_mismatches(
    table: Table, actual_types: Mapping[str, str], defaulted_columns: set[str]
) -> list[str]:
    if not actual_types:
        return [f"{table.name} is missing"]
    return [
        f"{table.name}.{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.type}"
        for field in table.fields
        if field.name not in defaulted_columns
        and actual_types.get(field.name) != field.type
    ]
