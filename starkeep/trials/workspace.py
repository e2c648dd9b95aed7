"""Helpers for creating temporary warehouses and comparing tables before and after a job."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starkeep.locations import read_sales_tables
from starkeep.models.sales import SALES
from starkeep.runtime.scratch import new_scratch_location
from starkeep.schema.tables import Table
from starkeep.warehouse.releases import Release, Warehouse


def create_empty_warehouse(
    spark: SparkSession, tables: Iterable[Table] = SALES.tables
) -> Warehouse:
    """Create an empty warehouse under the shared checkpoint directory."""
    return Warehouse(spark, new_scratch_location(spark, "trial"), tables)


def copy_warehouse(
    spark: SparkSession, location: str, names: Iterable[str] | None = None
) -> tuple[Warehouse, Release]:
    """Return a writable copy of the named sales tables (all by default) and its initial release."""
    clone = read_sales_tables(spark, location).copy_to(
        new_scratch_location(spark, "trial"), names
    )
    return clone, clone.latest()


def with_row_state(
    before: Release, after: Release, name: str, column: str, added: str, changed: str
) -> DataFrame:
    """Return the table with a `row_state`: `added` for a new key, `changed` if `column` differs, otherwise 'kept'."""
    key = after.warehouse.tables[name].key
    joined_df = after[name].join(
        before[name].selectExpr(key, f"{column} AS earlier"), key, "left"
    )
    state_expr = f"CASE WHEN earlier IS NULL THEN '{added}' WHEN earlier <> {column} THEN '{changed}' ELSE 'kept' END"
    return joined_df.selectExpr("* EXCEPT (earlier)", f"{state_expr} AS row_state")
