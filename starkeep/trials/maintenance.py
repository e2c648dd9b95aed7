"""Trial runs of backfills, repairs, restatements and summary table maintenance."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starkeep.audits.parity import compare_warehouses
from starkeep.audits.suite import validate
from starkeep.functions.dates import month_key
from starkeep.functions.hashing import to_hex
from starkeep.functions.money import total
from starkeep.locations import (
    filter_sales_by_date_range,
    read_sales_source,
    read_sales_tables,
    join_sales_dimensions,
)
from starkeep.models.sales import (
    DIMENSION_TABLES,
    FACT_TABLE,
    ORDER_LINES,
    ORDER_SOURCES,
    SALES,
)
from starkeep.operators.facts import READY
from starkeep.operators.versions import VALIDITY_AS_TEXT, union_dimension_versions
from starkeep.plans.backfill import backfill_history
from starkeep.plans.consolidation import consolidate_history, find_unchanged_chains
from starkeep.plans.facts import classify_unloaded_lines
from starkeep.plans.rebinding import rebind_facts
from starkeep.plans.recovery import recover_warehouse
from starkeep.plans.refresh import refresh_warehouse
from starkeep.plans.repair import (
    compact,
    rebuild_ledger,
    repair_dimensions,
    repair_facts,
)
from starkeep.plans.restatement import restate_facts, find_restatements
from starkeep.plans.summary import (
    MONTHLY_PRODUCT_SALES,
    merge_load,
    summarise_new_facts,
)
from starkeep.reports.history import versions_with_sales
from starkeep.runtime.frames import aggregate, union_by_name
from starkeep.runtime.parallel import run_concurrently
from starkeep.schema.star import LEDGER
from starkeep.sources.extracts import read_verified_extracts
from starkeep.trials.workspace import copy_warehouse, create_empty_warehouse
from starkeep.warehouse.releases import Release


def history_backfill(spark: SparkSession, location: str) -> DataFrame:
    """Backfill the three dimensions and the hash ledger from all snapshots at once and return every version."""
    warehouse = create_empty_warehouse(spark)
    extracts = read_verified_extracts(
        spark, location, SALES.sources, SALES.member_sources
    )
    backfill_history(SALES, extracts, warehouse).raise_on_failure()
    return union_dimension_versions(SALES.dimensions, warehouse.latest()).selectExpr(
        "dimension",
        "business_id",
        *VALIDITY_AS_TEXT,
        "is_current",
        "member_name",
        "category_name",
        "surrogate_key",
    )


def dimension_timeline_repair(spark: SparkSession, location: str) -> DataFrame:
    """Repair the validity intervals of the three dimensions and return every version with a `repaired` flag."""
    warehouse, before = copy_warehouse(spark, location)
    repair_dimensions(SALES, warehouse).raise_on_failure()
    join_keys = ["dimension", "surrogate_key"]
    validity_expr = "struct(valid_from, valid_to, is_current)"
    original_df = union_dimension_versions(SALES.dimensions, before).selectExpr(
        *join_keys, f"{validity_expr} AS stored"
    )
    joined_df = union_dimension_versions(SALES.dimensions, warehouse.latest()).join(
        original_df, join_keys
    )
    repaired_expr = f"{validity_expr} <> stored AS repaired"
    return joined_df.selectExpr(
        *join_keys, "business_id", *VALIDITY_AS_TEXT, "is_current", repaired_expr
    )


def fact_table_repair(spark: SparkSession, location: str) -> DataFrame:
    """Remove orphaned and duplicate facts and return the remaining rows."""
    warehouse, _ = copy_warehouse(spark, location)
    repair_facts(SALES, warehouse).raise_on_failure()
    return warehouse.latest()[FACT_TABLE]


def ledger_rebuild(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the hash ledger from the existing dimensions and return its rows."""
    warehouse, _ = copy_warehouse(spark, location)
    rebuild_ledger(SALES, warehouse).raise_on_failure()
    ledger_df = warehouse.latest()[LEDGER]
    return ledger_df.selectExpr(
        "dim_id", "business_key", f"{to_hex('row_hash')} AS row_hash", "logged_at"
    )


def sales_summary_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate the existing facts, upsert the order lines that are ready to load, and return the summary."""
    tables = read_sales_tables(spark, location)
    summary_store = create_empty_warehouse(spark, [MONTHLY_PRODUCT_SALES])
    initial_load_id = summarise_new_facts(summary_store, tables)
    lines_df = classify_unloaded_lines(
        read_sales_source(spark, location, ORDER_SOURCES), tables
    )
    ready_df = lines_df.filter(f"reason = '{READY}'")
    incremental_df = ready_df.selectExpr(
        "*", f"{month_key('order_date')} AS month_key", "1L AS fact_count"
    )
    merge_load(summary_store, incremental_df, initial_load_id + 1)
    return summary_store.latest()[MONTHLY_PRODUCT_SALES.name].selectExpr(
        "* EXCEPT (first_load, last_load)",
        f"""CASE WHEN last_load = {initial_load_id} THEN 'kept' WHEN first_load > {initial_load_id} THEN 'inserted'
                 ELSE 'updated' END AS row_state""",
    )


def warehouse_recovery(spark: SparkSession, location: str) -> DataFrame:
    """Repair and refresh a copy of the warehouse and return the validation results and totals for each stage."""
    warehouse, _ = copy_warehouse(spark, location)
    stages = recover_warehouse(spark, location, warehouse.location)
    snapshot = read_sales_source(spark, location).latest()
    results = run_concurrently(
        spark,
        {
            stage: partial(validate, snapshot, tables)
            for stage, tables in stages.items()
        },
    )
    checks_df = union_by_name(
        df.selectExpr(f"'{stage}' AS stage", "*") for stage, df in results.items()
    )
    sizes_df = union_by_name(
        _measure_table_sizes(tables).selectExpr(f"'{stage}' AS stage", "*")
        for stage, tables in stages.items()
    )
    return checks_df.drop("first_failure").join(sizes_df, "stage")


def warehouse_parity_check(spark: SparkSession, location: str) -> DataFrame:
    """Build a second warehouse from the source and return how its business data differs from the existing one."""
    rebuilt_warehouse = create_empty_warehouse(spark)
    refresh_warehouse(spark, location, rebuilt_warehouse.location).raise_on_failure()
    return compare_warehouses(spark, location, rebuilt_warehouse.location)


def fact_month_layout(
    spark: SparkSession,
    location: str,
    first_date_key: int = 20221115,
    last_date_key: int = 20230214,
) -> DataFrame:
    """Partition the facts by month and return monthly totals, both overall and for a star join over a date range."""
    warehouse, _ = copy_warehouse(
        spark, location, [*DIMENSION_TABLES, "dim_date", FACT_TABLE]
    )
    compact(warehouse, FACT_TABLE).raise_on_failure()
    tables = warehouse.latest()
    columns_by_dim = {parent.name: [] for parent in SALES.fact_table.parents}
    in_range_df = join_sales_dimensions(
        filter_sales_by_date_range(tables, first_date_key, last_date_key),
        **columns_by_dim,
    )
    return aggregate(
        union_by_name(
            [
                tables[FACT_TABLE],
                in_range_df.selectExpr("date_key", "sales_amount AS range_amount"),
            ]
        ),
        [f"{SALES.fact_table.partition_by} AS month_key"],
        f"count({SALES.fact.key}) AS fact_count",
        f"{total('sales_amount')} AS total_sales",
        "min(date_key) AS first_date_key",
        "max(date_key) AS last_date_key",
        "count(range_amount) AS range_facts",
        f"{total('range_amount')} AS range_sales",
    )


def fact_restatement(spark: SparkSession, location: str) -> DataFrame:
    """Restate facts from the current order lines and return the remaining rows, marked kept, corrected or held."""
    warehouse, before = copy_warehouse(spark, location, [FACT_TABLE])
    lines_df = read_verified_extracts(spark, location, [ORDER_LINES])[ORDER_LINES.name]
    restate_facts(lines_df, warehouse).raise_on_failure()
    row_states_df = find_restatements(before[FACT_TABLE], lines_df).select(
        SALES.fact.key, "row_state"
    )
    restated_df = warehouse.latest()[FACT_TABLE].join(
        row_states_df, SALES.fact.key, "left"
    )
    return restated_df.selectExpr(
        *SALES.fact_table.columns, "coalesce(row_state, 'kept') AS row_state"
    )


def dimension_history_compaction(spark: SparkSession, location: str) -> DataFrame:
    """Merge consecutive unchanged versions and return the remaining versions with fact counts and sales totals."""
    warehouse, before = copy_warehouse(spark, location)
    consolidate_history(SALES, warehouse).raise_on_failure()
    join_keys = ["dimension", "surrogate_key"]
    compacted_df = versions_with_sales(warehouse.latest()).join(
        find_unchanged_chains(SALES, before), join_keys, "left"
    )
    metric_exprs = (
        "coalesce(merged_versions, 1) AS merged_versions",
        "fact_count",
        "total_sales",
    )
    return compacted_df.selectExpr(
        *join_keys, "business_id", *VALIDITY_AS_TEXT, "is_current", *metric_exprs
    )


def fact_rebinding(spark: SparkSession, location: str) -> DataFrame:
    """Rekey facts to the dimension versions valid on their order dates and return every fact with a `moved` flag."""
    warehouse, before = copy_warehouse(
        spark, location, [*DIMENSION_TABLES, "dim_date", FACT_TABLE]
    )
    rebind_facts(SALES, warehouse).raise_on_failure()
    dim_keys_expr = f"struct({', '.join(dim.key for dim in SALES.dimensions)})"
    original_df = before[FACT_TABLE].selectExpr(
        SALES.fact.key, f"{dim_keys_expr} AS stored"
    )
    joined_df = warehouse.latest()[FACT_TABLE].join(original_df, SALES.fact.key)
    return joined_df.selectExpr(
        *SALES.fact_table.columns, f"{dim_keys_expr} <> stored AS moved"
    )


def _measure_table_sizes(tables: Release) -> DataFrame:
    versions_df = union_dimension_versions(SALES.dimensions, tables).select(
        "is_current"
    )
    return union_by_name(
        [
            versions_df,
            tables[LEDGER].select("dim_id"),
            tables[FACT_TABLE].select("sales_amount"),
        ]
    ).selectExpr(
        "count(is_current) AS versions",
        "count(dim_id) AS ledger_rows",
        "count(sales_amount) AS facts",
        f"{total('sales_amount')} AS total_sales",
    )
