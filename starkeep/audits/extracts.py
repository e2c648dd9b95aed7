"""Data quality checks to run on source extracts before loading."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starkeep.functions.dates import timestamp_literal
from starkeep.locations import read_sales_source
from starkeep.models.sales import (
    CUSTOMER_CATEGORIES,
    CUSTOMERS,
    ORDER_LINES,
    PEOPLE,
    SALES,
    SALES_ORDERS,
    STOCK_ITEMS,
)
from starkeep.operators.constraints import find_rule_violations
from starkeep.runtime.frames import aggregate, union_by_name
from starkeep.schema.tables import Table
from starkeep.sources.extracts import SNAPSHOT_AT


class _KeyCheck(NamedTuple):
    """A foreign key check against `parent`, or a uniqueness check if `parent` is None."""

    table: Table
    column: str
    parent: Table | None = None


_FOREIGN_KEY_CHECKS = (
    _KeyCheck(CUSTOMERS, "customer_category_id", CUSTOMER_CATEGORIES),
    _KeyCheck(SALES_ORDERS, "customer_id", CUSTOMERS),
    _KeyCheck(SALES_ORDERS, "salesperson_person_id", PEOPLE),
    _KeyCheck(ORDER_LINES, "order_id", SALES_ORDERS),
    _KeyCheck(ORDER_LINES, "stock_item_id", STOCK_ITEMS),
)
_KEY_CHECKS = (
    *_FOREIGN_KEY_CHECKS,
    *(_KeyCheck(table, table.key) for table in SALES.sources),
)


def source_column_check(spark: SparkSession, location: str) -> DataFrame:
    """Return source values in any snapshot that violate the warehouse's null, length or precision constraints."""
    source = read_sales_source(spark, location)
    violations = []
    for table in SALES.sources:
        id_exprs = (
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_id",
            f"{_snapshot_time_expr(table)} AS {SNAPSHOT_AT}",
        )
        violations.append(find_rule_violations(table, source[table.name], *id_exprs))
    return union_by_name(violations).distinct()


def source_key_check(spark: SparkSession, location: str) -> DataFrame:
    """Return `repeated` primary keys and `missing` or `unknown` foreign keys, with their row counts.

    Rows in snapshot tables are matched to parents in the same snapshot; other rows use the latest.
    Each table is read and deduplicated once, then unpivoted into foreign key references and parent
    keys, so a single aggregation finds the references with no matching parent.
    """
    source = read_sales_source(spark, location)
    latest_snapshot_at = source.latest_snapshot()
    key_counts = aggregate(
        union_by_name(
            _build_key_check_rows(table, source[table.name], latest_snapshot_at)
            for table in SALES.sources
        ),
        ["test", SNAPSHOT_AT, "key_value"],
        "sum(uses) AS row_count",
        "any(uses = 0) AS is_offered",
    )
    return key_counts.filter("NOT is_offered").selectExpr(
        f"array({', '.join(repr(check.table.name) for check in _KEY_CHECKS)})[test] AS table_name",
        f"array({', '.join(repr(check.column) for check in _KEY_CHECKS)})[test] AS column_name",
        f"IF(test >= {len(_FOREIGN_KEY_CHECKS)}, 'repeated', IF(key_value IS NULL, 'missing', 'unknown')) AS problem",
        SNAPSHOT_AT,
        "key_value",
        "row_count",
    )


def _build_key_check_rows(
    table: Table, df: DataFrame, latest_snapshot_at: datetime | None
) -> DataFrame:
    """Unpivot a table's distinct rows by key check, indexed by `test`. Parent keys have `uses` set to 0."""
    snapshot_expr = _snapshot_time_expr(table)
    columns = [table.key, *([SNAPSHOT_AT] if SNAPSHOT_AT in table.columns else [])]
    stack_rows = []
    for check_index, check in enumerate(_KEY_CHECKS):
        if check.table is table and check.parent is None:
            stack_rows.append(
                f"IF(copies > 1, {check_index}, NULL), {snapshot_expr}, {table.key}, copies"
            )
        elif check.table is table:
            columns.append(check.column)
            stack_rows.append(f"{check_index}, {snapshot_expr}, {check.column}, 1L")
        elif (
            check.parent is table and _snapshot_time_expr(check.table) == snapshot_expr
        ):
            stack_rows.append(f"{check_index}, {snapshot_expr}, {table.key}, 0L")
        elif check.parent is table:
            index_if_latest = f"IF({snapshot_expr} = {timestamp_literal(latest_snapshot_at)}, {check_index}, NULL)"
            stack_rows.append(
                f"{index_if_latest}, {timestamp_literal(None)}, {table.key}, 0L"
            )
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (test, {SNAPSHOT_AT}, key_value, uses)"
    return (
        aggregate(df, columns, "count(*) AS copies")
        .selectExpr(stack_expr)
        .filter("test IS NOT NULL")
    )


def _snapshot_time_expr(table: Table) -> str:
    return SNAPSHOT_AT if SNAPSHOT_AT in table.columns else timestamp_literal(None)
