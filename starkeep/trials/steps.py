"""Trial runs of individual refresh steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from starkeep.functions.hashing import to_hex
from starkeep.locations import read_sales_source, read_sales_tables
from starkeep.models.sales import (
    CUSTOMER,
    DIMENSION_TABLES,
    FACT_TABLE,
    ORDER_SOURCES,
    PRODUCT,
    SALES,
    SALESPERSON,
)
from starkeep.operators.idsets import find_new_ids
from starkeep.operators.keys import consecutive_keys
from starkeep.operators.versions import VALIDITY_AS_TEXT, common_columns
from starkeep.plans.facts import load_facts
from starkeep.plans.load import SnapshotLoad, extend_calendar
from starkeep.plans.phases import PhaseReport
from starkeep.plans.refresh import run_step
from starkeep.runtime.frames import union_by_name
from starkeep.runtime.scratch import new_scratch_location
from starkeep.schema.star import CALENDAR, LEDGER, Dimension
from starkeep.sources.extracts import read_verified_extracts
from starkeep.sources.staging import stage_source
from starkeep.trials.workspace import copy_warehouse, with_row_state
from starkeep.warehouse.releases import Release


def source_staging(spark: SparkSession, location: str) -> DataFrame:
    """Stage the six extracts and return the read, duplicate, rejected and staged row counts for each table."""
    return stage_source(
        spark, location, new_scratch_location(spark, "staged"), SALES.sources
    )


def update_phase(spark: SparkSession, location: str) -> DataFrame:
    """Run only the update phase and return every version of the three dimensions, marked closed, opened or kept."""
    before, after = _run_step_on_copy(
        spark,
        location,
        SALES.member_sources,
        [*DIMENSION_TABLES, LEDGER],
        SnapshotLoad.update,
    )
    return union_by_name(
        _versions(dim, before, after).selectExpr(
            *common_columns(dim), f"{dim.key} AS surrogate_key", "*"
        )
        for dim in SALES.dimensions
    ).selectExpr(
        "dimension",
        "surrogate_key",
        "business_id",
        "member_name",
        "category_name",
        "valid_from",
        "valid_to",
        "is_current",
        "row_state",
    )


def populate_phase(spark: SparkSession, location: str) -> DataFrame:
    """Run the populate phase without a prior update and return each new row's natural key and one detail column."""
    before, after = _run_step_on_copy(
        spark, location, None, None, SnapshotLoad.populate
    )
    exprs_by_table = {
        dim.table.name: ("0", dim.business_key, dim.tracked[0])
        for dim in SALES.dimensions
    } | {
        LEDGER: ("dim_id", "business_key", to_hex("row_hash")),
        CALENDAR.name: ("0", "date_key", "string(calendar_date)"),
        FACT_TABLE: ("0", "order_line_id", "string(sales_amount)"),
    }
    return union_by_name(
        after.written_since(before, table_name).selectExpr(
            f"'{table_name}' AS table_name",
            f"tinyint({dim_id}) AS dim_id",
            f"{natural_id} AS natural_id",
            f"{detail} AS detail",
        )
        for table_name, (dim_id, natural_id, detail) in exprs_by_table.items()
    )


def customer_scd2_merge(spark: SparkSession, location: str) -> DataFrame:
    """Run an SCD2 merge of the latest snapshot for new, changed, recategorised, deleted and restored customers."""
    return _run_scd2_merge(CUSTOMER, spark, location)


def salesperson_scd2_merge(spark: SparkSession, location: str) -> DataFrame:
    """Run an SCD2 merge of the latest snapshot, expiring former salespeople and restoring reinstated ones."""
    return _run_scd2_merge(SALESPERSON, spark, location)


def product_scd2_merge(spark: SparkSession, location: str) -> DataFrame:
    """Run an SCD2 merge of the latest snapshot for new, renamed, discontinued and relisted products."""
    return _run_scd2_merge(PRODUCT, spark, location)


def ledger_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the latest member hashes into the ledger and return every row, marked inserted, updated or kept."""
    before, after = _run_step_on_copy(
        spark, location, SALES.member_sources, [LEDGER], SnapshotLoad.upsert_ledger
    )
    return with_row_state(
        before, after, LEDGER, "row_hash", added="inserted", changed="updated"
    ).selectExpr(
        "ledger_key",
        "dim_id",
        "business_key",
        f"{to_hex('row_hash')} AS row_hash",
        "logged_at",
        "row_state",
    )


def calendar_extend(spark: SparkSession, location: str) -> DataFrame:
    """Extend the date dimension from the first order date to a year after the last and return the new rows."""
    warehouse, before = copy_warehouse(spark, location, [CALENDAR.name])
    extracts = read_verified_extracts(spark, location, SALES.sources, ["sales_orders"])
    extend_calendar(SALES, extracts, warehouse).raise_on_failure()
    return warehouse.latest().written_since(before, CALENDAR.name)


def fact_incremental_load(spark: SparkSession, location: str) -> DataFrame:
    """Incrementally load order lines against the existing dimensions and return the appended facts."""
    warehouse, before = copy_warehouse(spark, location, [*DIMENSION_TABLES, FACT_TABLE])
    load_facts(
        read_verified_extracts(spark, location, SALES.sources, ORDER_SOURCES), warehouse
    ).raise_on_failure()
    return (
        warehouse.latest()
        .written_since(before, FACT_TABLE)
        .selectExpr("order_line_id", "* EXCEPT (order_line_id)")
    )


def surrogate_key_assignment(spark: SparkSession, location: str) -> DataFrame:
    """Return consecutive fact keys for the unloaded lines in ID order, starting after the highest existing key."""
    tables = read_sales_tables(spark, location)
    line_ids_df = read_sales_source(spark, location, ["order_lines"])[
        "order_lines"
    ].select("order_line_id")
    new_ids_df = find_new_ids(
        line_ids_df, tables[FACT_TABLE], "order_line_id"
    ).distinct()
    keyed_df = consecutive_keys(
        new_ids_df, "fact_sales_key", tables.highest_key(FACT_TABLE), ["order_line_id"]
    )
    return keyed_df.select("order_line_id", "fact_sales_key")


def _run_step_on_copy(
    spark: SparkSession,
    location: str,
    sources: Iterable[str] | None,
    tables: Iterable[str] | None,
    step: Callable[[SnapshotLoad], PhaseReport],
) -> tuple[Release, Release]:
    """Run `step` with the latest snapshot on a copy of `tables` and return the releases before and after."""
    warehouse, before = copy_warehouse(spark, location, tables)
    run_step(
        SALES,
        read_verified_extracts(spark, location, SALES.sources, sources),
        warehouse,
        step,
    ).raise_on_failure()
    return before, warehouse.latest()


def _run_scd2_merge(
    dimension: Dimension, spark: SparkSession, location: str
) -> DataFrame:
    tables = [dimension.table.name, LEDGER]
    before, after = _run_step_on_copy(
        spark, location, dimension.sources, tables, lambda load: load.merge(dimension)
    )
    return _versions(dimension, before, after)


def _versions(dimension: Dimension, before: Release, after: Release) -> DataFrame:
    versions_df = with_row_state(
        before,
        after,
        dimension.table.name,
        "is_current",
        added="opened",
        changed="closed",
    )
    attribute_columns = (field.name for field in dimension.attributes)
    return versions_df.selectExpr(
        dimension.key,
        dimension.business_key,
        *attribute_columns,
        *VALIDITY_AS_TEXT,
        "is_current",
        "row_state",
    )
