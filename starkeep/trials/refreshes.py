"""Trial runs of the refresh entry point: an initial load, a single refresh and a series of refreshes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starkeep.functions.dates import format_timestamp
from starkeep.locations import join_sales_dimensions
from starkeep.models.sales import FACT_TABLE, SALES
from starkeep.models.supply import SUPPLY
from starkeep.operators.facts import star_join
from starkeep.plans.refresh import catch_up, fact_load_time_expr, refresh_warehouse
from starkeep.plans.setup import set_up_warehouse
from starkeep.runtime.frames import create_local_df
from starkeep.schema.star import LEDGER
from starkeep.sources.extracts import read_verified_extracts
from starkeep.trials.workspace import copy_warehouse, create_empty_warehouse

_VERSION_STARTS = {
    dim.table.name: f"{format_timestamp('valid_from')} AS {dim.name}_from"
    for dim in SALES.dimensions
}


def warehouse_first_load(spark: SparkSession, location: str) -> DataFrame:
    """Run the initial load from the latest snapshot and all orders and return facts joined to the four dimensions."""
    warehouse = create_empty_warehouse(spark)
    refresh_warehouse(spark, location, warehouse.location).raise_on_failure()
    columns_by_dim = {
        "dim_date": ["calendar_date"],
        "dim_customer": ["customer_name", "customer_category_name"],
        "dim_salesperson": ["employee_full_name", "employee_last_name"],
        "dim_product": ["product_name"],
    }
    dim_columns = (column for columns in columns_by_dim.values() for column in columns)
    return join_sales_dimensions(warehouse.latest(), **columns_by_dim).selectExpr(
        "order_line_id",
        "fact_sales_key",
        *dim_columns,
        "quantity",
        "unit_price",
        "sales_amount",
    )


def warehouse_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Refresh a copy of the warehouse and return the new facts with each dimension's member name and `valid_from`."""
    warehouse, before = copy_warehouse(spark, location)
    refresh_warehouse(spark, location, warehouse.location).raise_on_failure()
    after = warehouse.latest()
    columns_by_dim = {
        dim.table.name: [dim.tracked[0], _VERSION_STARTS[dim.table.name]]
        for dim in SALES.dimensions
    }
    facts_df = star_join(
        SALES,
        after.written_since(before, FACT_TABLE),
        after,
        dim_date=["calendar_date"],
        **columns_by_dim,
    )
    dim_columns = (
        column
        for dim in SALES.dimensions
        for column in (dim.tracked[0], f"{dim.name}_from")
    )
    return facts_df.selectExpr(
        "order_line_id", "fact_sales_key", "calendar_date", "sales_amount", *dim_columns
    )


def refresh_load_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Refresh a copy of the warehouse and return inserted row counts by phase and table, excluding the ledger."""
    warehouse, _ = copy_warehouse(spark, location)
    report = refresh_warehouse(spark, location, warehouse.location)
    report.raise_on_failure()
    row_counts = [
        (run.phase, name, count)
        for run in report.phases
        for name, count in run.inserted.items()
        if name != LEDGER
    ]
    return create_local_df(
        spark, row_counts, "phase string, table_name string, row_count bigint"
    )


def scheduled_refreshes(spark: SparkSession, location: str) -> DataFrame:
    """Refresh a new warehouse once per snapshot and return facts with load time and each dimension's `valid_from`."""
    warehouse = create_empty_warehouse(spark)
    set_up_warehouse(warehouse)
    for report in catch_up(
        SALES, read_verified_extracts(spark, location, SALES.sources), warehouse
    ):
        report.raise_on_failure()
    loaded_at_expr = format_timestamp(fact_load_time_expr(SALES, warehouse))
    facts_df = join_sales_dimensions(
        warehouse.latest(), **{name: [expr] for name, expr in _VERSION_STARTS.items()}
    )
    valid_from_columns = (f"{dim.name}_from" for dim in SALES.dimensions)
    return facts_df.selectExpr(
        "order_line_id",
        f"{loaded_at_expr} AS loaded_at",
        "date_key",
        "sales_amount",
        *valid_from_columns,
    )


def configured_star_load(
    spark: SparkSession, location: str, load_time: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Load the supply star schema with `refresh_warehouse` and return its facts joined to their dimensions."""
    warehouse = create_empty_warehouse(spark, SUPPLY.tables)
    refresh_warehouse(
        spark, location, warehouse.location, load_time, SUPPLY
    ).raise_on_failure()
    tables = warehouse.latest()
    columns_by_dim = {dim.table.name: dim.tracked for dim in SUPPLY.dimensions}
    facts_df = star_join(
        SUPPLY,
        tables[SUPPLY.fact.name],
        tables,
        dim_date=["calendar_date"],
        **columns_by_dim,
    )
    dim_columns = (column for columns in columns_by_dim.values() for column in columns)
    return facts_df.selectExpr(
        *SUPPLY.fact.grain_columns,
        "calendar_date",
        *dim_columns,
        "line_count",
        "total_quantity",
    )
