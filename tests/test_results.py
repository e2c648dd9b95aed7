"""Compare each deterministic job with its reference SQL on sample data, edge cases and empty tables."""

from __future__ import annotations

import re

import pytest

from starkeep.audits import extracts, integrity, reconciliation, suite
from starkeep.audits import sql as audit_sql
from starkeep.models.sales_sql import VERSIONS_CTE
from starkeep.reports import changes, customers, history, products, sales
from starkeep.reports import sql as report_sql
from starkeep.trials import drills, maintenance, refreshes, steps, streams
from starkeep.trials import sql as trial_sql
from tests.support import assert_matches_sql, connect_duckdb, rows_of

EXACT_MATCH_CASES = [
    (extracts.source_column_check, audit_sql.SOURCE_COLUMN_CHECK),
    (extracts.source_key_check, audit_sql.SOURCE_KEY_CHECK),
    (integrity.audit_duplicate_current, audit_sql.AUDIT_DUPLICATE_CURRENT),
    (integrity.audit_duplicate_facts, audit_sql.AUDIT_DUPLICATE_FACTS),
    (integrity.audit_duplicate_ledger, audit_sql.AUDIT_DUPLICATE_LEDGER),
    (integrity.audit_invalid_intervals, audit_sql.AUDIT_INVALID_INTERVALS),
    (integrity.audit_orphans, audit_sql.AUDIT_ORPHANS),
    (integrity.audit_overlaps, audit_sql.AUDIT_OVERLAPS),
    (integrity.calendar_check, audit_sql.CALENDAR_CHECK),
    (integrity.ledger_drift, audit_sql.LEDGER_DRIFT),
    (integrity.table_counts, audit_sql.TABLE_COUNTS),
    (integrity.warehouse_value_check, audit_sql.WAREHOUSE_VALUE_CHECK),
    (reconciliation.audit_coverage, audit_sql.AUDIT_COVERAGE),
    (reconciliation.audit_eligibility, audit_sql.AUDIT_ELIGIBILITY),
    (reconciliation.fact_source_reconciliation, audit_sql.FACT_SOURCE_RECONCILIATION),
    (reconciliation.monthly_control_totals, audit_sql.MONTHLY_CONTROL_TOTALS),
    (reconciliation.unloaded_line_reasons, audit_sql.UNLOADED_LINE_REASONS),
    (suite.validation_suite, audit_sql.VALIDATION_SUITE),
    (changes.customer_hash_changes, report_sql.CUSTOMER_HASH_CHANGES),
    (changes.dimension_members, report_sql.DIMENSION_MEMBERS),
    (changes.member_change_detection, report_sql.MEMBER_CHANGE_DETECTION),
    (changes.product_hash_changes, report_sql.PRODUCT_HASH_CHANGES),
    (changes.salesperson_hash_changes, report_sql.SALESPERSON_HASH_CHANGES),
    (changes.snapshot_change_feed, report_sql.SNAPSHOT_CHANGE_FEED),
    (customers.customer_alias_groups, report_sql.CUSTOMER_ALIAS_GROUPS),
    (customers.customer_cohort_retention, report_sql.CUSTOMER_COHORT_RETENTION),
    (customers.customer_trailing_sales, report_sql.CUSTOMER_TRAILING_SALES),
    (history.current_customers, report_sql.CURRENT_CUSTOMERS),
    (history.current_key_maps, report_sql.CURRENT_KEY_MAPS),
    (history.customer_history, report_sql.CUSTOMER_HISTORY),
    (history.fact_binding_drift, report_sql.FACT_BINDING_DRIFT),
    (history.members_in_force_by_month, report_sql.MEMBERS_IN_FORCE_BY_MONTH),
    (history.order_versions_as_of, report_sql.ORDER_VERSIONS_AS_OF),
    (history.version_transitions, report_sql.VERSION_TRANSITIONS),
    (products.product_sales_concentration, report_sql.PRODUCT_SALES_CONCENTRATION),
    (products.product_year_over_year, report_sql.PRODUCT_YEAR_OVER_YEAR),
    (products.products_ordered_together, report_sql.PRODUCTS_ORDERED_TOGETHER),
    (products.top_products_by_category, report_sql.TOP_PRODUCTS_BY_CATEGORY),
    (sales.order_line_grain, report_sql.ORDER_LINE_GRAIN),
    (sales.sales_as_loaded_and_current, report_sql.SALES_AS_LOADED_AND_CURRENT),
    (sales.sales_calendar_rollup, report_sql.SALES_CALENDAR_ROLLUP),
    (sales.sales_star, report_sql.SALES_STAR),
    (sales.salesperson_quarter_ranking, report_sql.SALESPERSON_QUARTER_RANKING),
    (sales.weekly_category_sales, report_sql.WEEKLY_CATEGORY_SALES),
    (drills.refresh_rerun_check, trial_sql.REFRESH_RERUN_CHECK),
    (drills.refresh_restart, trial_sql.REFRESH_RESTART),
    (drills.warehouse_setup, trial_sql.WAREHOUSE_SETUP),
    (maintenance.dimension_history_compaction, trial_sql.DIMENSION_HISTORY_COMPACTION),
    (maintenance.fact_month_layout, trial_sql.FACT_MONTH_LAYOUT),
    (maintenance.fact_rebinding, trial_sql.FACT_REBINDING),
    (maintenance.fact_restatement, trial_sql.FACT_RESTATEMENT),
    (maintenance.warehouse_parity_check, trial_sql.WAREHOUSE_PARITY_CHECK),
    (maintenance.warehouse_recovery, trial_sql.WAREHOUSE_RECOVERY),
    (maintenance.dimension_timeline_repair, trial_sql.DIMENSION_TIMELINE_REPAIR),
    (maintenance.fact_table_repair, trial_sql.FACT_TABLE_REPAIR),
    (maintenance.ledger_rebuild, trial_sql.LEDGER_REBUILD),
    (maintenance.sales_summary_upsert, trial_sql.SALES_SUMMARY_UPSERT),
    (refreshes.configured_star_load, trial_sql.CONFIGURED_STAR_LOAD),
    (refreshes.refresh_load_metrics, trial_sql.REFRESH_LOAD_METRICS),
    (refreshes.scheduled_refreshes, trial_sql.SCHEDULED_REFRESHES),
    (steps.calendar_extend, trial_sql.CALENDAR_EXTEND),
    (steps.populate_phase, trial_sql.POPULATE_PHASE),
    (steps.source_staging, trial_sql.SOURCE_STAGING),
    (steps.surrogate_key_assignment, trial_sql.SURROGATE_KEY_ASSIGNMENT),
    (streams.stream_daily_product_sales, trial_sql.STREAM_DAILY_PRODUCT_SALES),
    (streams.stream_order_line_match, trial_sql.STREAM_ORDER_LINE_MATCH),
    (streams.stream_snapshot_history, trial_sql.STREAM_SNAPSHOT_HISTORY),
]

# Jobs that return new facts. Surrogate keys only need to be unique and greater than the existing ones.
FACT_LOAD_CASES = [
    (refreshes.warehouse_refresh, trial_sql.WAREHOUSE_REFRESH),
    (steps.fact_incremental_load, trial_sql.FACT_INCREMENTAL_LOAD),
    (streams.stream_fact_load, trial_sql.FACT_INCREMENTAL_LOAD),
]

# Jobs that return the full merged table. Existing rows must keep their surrogate keys.
MERGE_CASES = [
    (steps.customer_scd2_merge, trial_sql.CUSTOMER_SCD2_MERGE, "dim_customer"),
    (steps.salesperson_scd2_merge, trial_sql.SALESPERSON_SCD2_MERGE, "dim_salesperson"),
    (steps.product_scd2_merge, trial_sql.PRODUCT_SCD2_MERGE, "dim_product"),
    (steps.ledger_upsert, trial_sql.LEDGER_UPSERT, "hash_ledger"),
]


def build_pytest_params(cases: list[tuple]) -> list:
    return [pytest.param(*case, id=case[0].__name__) for case in cases]


@pytest.fixture(params=["sample", "odd", "empty"])
def location(request, configure) -> str:
    if request.param == "odd":
        # Disable automatic broadcast joins so the jobs take the same code paths as on a cluster.
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return request.getfixturevalue(f"{request.param}_location")


def assert_unique_above(keys: list[tuple], max_key: int) -> None:
    assert len(keys) == len(set(keys))
    assert all(key[0] > max_key for key in keys)


@pytest.mark.parametrize(("job", "sql"), build_pytest_params(EXACT_MATCH_CASES))
def test_result_matches_reference_sql(spark, location, capsys, job, sql):
    result_df = job(spark, location)
    assert_matches_sql(result_df, sql, location)
    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )


@pytest.mark.parametrize(("job", "sql"), build_pytest_params(FACT_LOAD_CASES))
def test_incremental_fact_load(spark, location, job, sql):
    result_df = job(spark, location)
    assert_matches_sql(result_df.drop("fact_sales_key"), sql, location)
    [(max_key,)] = (
        connect_duckdb(location)
        .sql("SELECT coalesce(max(fact_sales_key), 0) FROM fact_sales")
        .fetchall()
    )
    assert_unique_above(rows_of(result_df, "fact_sales_key"), max_key)


@pytest.mark.parametrize(("job", "sql", "table"), build_pytest_params(MERGE_CASES))
def test_merged_table(spark, location, job, sql, table):
    result_df = job(spark, location)
    key_col, id_col = result_df.columns[:2]
    assert_matches_sql(result_df.drop(key_col), sql, location)
    existing_rows = (
        connect_duckdb(location)
        .sql(f"SELECT {key_col}, {id_col} FROM {table} ORDER BY 1")
        .fetchall()
    )
    is_new = "row_state IN ('opened', 'inserted')"
    assert rows_of(result_df.filter(f"NOT {is_new}"), key_col, id_col) == existing_rows
    assert_unique_above(
        rows_of(result_df.filter(is_new), key_col),
        existing_rows[-1][0] if existing_rows else 0,
    )


def test_update_phase(spark, location):
    result_df = steps.update_phase(spark, location)
    assert_matches_sql(
        result_df.drop("surrogate_key"), trial_sql.UPDATE_PHASE, location
    )
    keys = rows_of(result_df, "surrogate_key", "dimension")
    assert len(keys) == len(set(keys))
    columns = "dimension, surrogate_key, business_id"
    existing_rows = (
        connect_duckdb(location)
        .sql(f"WITH {VERSIONS_CTE} SELECT {columns} FROM versions ORDER BY ALL")
        .fetchall()
    )
    assert (
        rows_of(result_df.filter("row_state <> 'opened'"), *columns.split(", "))
        == existing_rows
    )
    max_key_by_dimension = {dimension: key for dimension, key, _ in existing_rows}
    new_versions = rows_of(
        result_df.filter("row_state = 'opened'"), "dimension", "surrogate_key"
    )
    assert all(
        key > max_key_by_dimension.get(dimension, 0) for dimension, key in new_versions
    )


def test_waiting_line_retry(spark, location):
    result_df = streams.waiting_line_retry(spark, location)
    assert_matches_sql(
        result_df.drop("fact_sales_key"), trial_sql.WAITING_LINE_RETRY, location
    )
    [(max_key,)] = (
        connect_duckdb(location)
        .sql("SELECT coalesce(max(fact_sales_key), 0) FROM fact_sales")
        .fetchall()
    )
    assert_unique_above(
        rows_of(result_df.filter("reason_after IS NULL"), "fact_sales_key"), max_key
    )


def test_first_load(spark, location):
    result_df = refreshes.warehouse_first_load(spark, location)
    assert_matches_sql(
        result_df.drop("fact_sales_key"), trial_sql.WAREHOUSE_FIRST_LOAD, location
    )
    assert_unique_above(rows_of(result_df, "fact_sales_key"), 0)


def test_history_backfill(spark, location):
    result_df = maintenance.history_backfill(spark, location)
    assert_matches_sql(
        result_df.drop("surrogate_key"), trial_sql.HISTORY_BACKFILL, location
    )
    assert_unique_above(rows_of(result_df, "surrogate_key", "dimension"), 0)
