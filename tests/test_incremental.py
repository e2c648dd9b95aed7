"""Test fact-only loads and incremental maintenance of the summary table."""

from __future__ import annotations

import re

import pytest

from starkeep.locations import read_sales_source, read_sales_tables
from starkeep.models.sales import SALES
from starkeep.models.sales_sql import LINES_CTE, UNLOADED_PREDICATE
from starkeep.models.supply import SUPPLY
from starkeep.plans.facts import load_facts
from starkeep.plans.quarantine import read_quarantine
from starkeep.plans.rebinding import rebind_facts
from starkeep.plans.refresh import refresh_warehouse
from starkeep.plans.repair import compact, repair_facts
from starkeep.plans.restatement import restate_facts
from starkeep.plans.summary import MONTHLY_PRODUCT_SALES, summarise_new_facts
from starkeep.reports.sales import sales_star, sales_star_between
from starkeep.warehouse.releases import Warehouse
from tests.shop import FEBRUARY, JANUARY, make_shop_rows
from tests.support import connect_duckdb, rows_of, write_tables


@pytest.fixture
def warehouse(spark, odd_location, tmp_path) -> Warehouse:
    return read_sales_tables(spark, odd_location).copy_to(str(tmp_path / "warehouse"))


def test_fact_load_quarantines_invalid_lines_and_is_idempotent(
    spark, odd_location, warehouse
):
    source = read_sales_source(spark, odd_location)
    insert_counts = load_facts(source, warehouse).inserted
    assert insert_counts["fact_sales"] > 0
    assert insert_counts["dim_date"] > 0
    invalid_sql = f"""WITH {LINES_CTE} SELECT order_line_id FROM lines
                  WHERE {UNLOADED_PREDICATE} AND (amount IS NULL OR has_order AND order_date IS NULL) ORDER BY 1"""
    assert (
        rows_of(read_quarantine(warehouse), "row_id")
        == connect_duckdb(odd_location).sql(invalid_sql).fetchall()
    )
    assert load_facts(source, warehouse).inserted == {"fact_sales": 0, "dim_date": 0}


def test_incremental_summary_matches_full_rebuild(
    spark, odd_location, warehouse, tmp_path
):
    incremental, rebuilt = (
        Warehouse(spark, str(tmp_path / name), [MONTHLY_PRODUCT_SALES])
        for name in ("a", "b")
    )
    repair_facts(SALES, warehouse).raise_on_failure()
    summarise_new_facts(incremental, warehouse.latest())
    load_facts(read_sales_source(spark, odd_location), warehouse).raise_on_failure()
    for store in (incremental, incremental, rebuilt):
        summarise_new_facts(store, warehouse.latest())

    def read_totals(store: Warehouse) -> list[tuple]:
        return rows_of(
            store.latest()[MONTHLY_PRODUCT_SALES.name].drop("first_load", "last_load")
        )

    assert read_totals(incremental) == read_totals(rebuilt)
    assert incremental.latest().number == 2


@pytest.mark.parametrize("is_repaired", [False, True])
def test_summary_reflects_repairs_and_backfilled_dates(
    spark, odd_location, warehouse, tmp_path, is_repaired
):
    stores = [
        Warehouse(spark, str(tmp_path / name), [MONTHLY_PRODUCT_SALES])
        for name in ("following", "fresh")
    ]
    summarise_new_facts(stores[0], warehouse.latest())
    if is_repaired:
        repair_facts(SALES, warehouse).raise_on_failure()
    load_facts(read_sales_source(spark, odd_location), warehouse).raise_on_failure()
    for store in stores:
        summarise_new_facts(store, warehouse.latest())
    incremental_df, rebuilt_df = (
        store.latest()[MONTHLY_PRODUCT_SALES.name].drop("first_load", "last_load")
        for store in stores
    )
    assert rows_of(incremental_df) == rows_of(rebuilt_df)


def test_range_query_prunes_partitions_after_incremental_load(
    spark, sample_location, tmp_path
):
    warehouse = read_sales_tables(spark, sample_location).copy_to(
        str(tmp_path / "warehouse")
    )
    compact(warehouse, "fact_sales").raise_on_failure()
    load_facts(read_sales_source(spark, sample_location), warehouse).raise_on_failure()
    range_df = sales_star_between(spark, warehouse.location, 20230815, 20231010)
    scanned_months = {
        re.search(r"part=(\d+)", path)[1]
        for path in range_df.inputFiles()
        if "/fact_sales" in path
    }
    assert scanned_months == {"202308", "202309", "202310"}
    all_sales_df = sales_star(spark, warehouse.location)
    assert rows_of(range_df) == rows_of(
        all_sales_df.filter("calendar_date BETWEEN '2023-08-15' AND '2023-10-10'")
    )


def test_restatement_is_idempotent(spark, odd_location, warehouse):
    states = [warehouse.latest().stored]
    for _ in range(2):
        restate_facts(
            read_sales_source(spark, odd_location)["order_lines"], warehouse
        ).raise_on_failure()
        states.append(warehouse.latest().stored)
    assert states[0] != states[1] == states[2]


def test_refresh_loads_supply_model_idempotently(spark, odd_location, tmp_path):
    first_run, second_run = (
        refresh_warehouse(spark, odd_location, str(tmp_path), model=SUPPLY)
        for _ in range(2)
    )
    assert set(first_run.populate.inserted) == {table.name for table in SUPPLY.tables}
    assert all(first_run.populate.inserted.values())
    assert [
        (phase.code, sum(phase.inserted.values())) for phase in second_run.phases
    ] == [(0, 0), (0, 0)]


def test_rebinding_is_idempotent(warehouse):
    states = [warehouse.latest().stored]
    for _ in range(2):
        rebind_facts(SALES, warehouse).raise_on_failure()
        states.append(warehouse.latest().stored)
    assert states[0] != states[1] == states[2]


def test_customer_rename_rewrites_only_its_hash_ledger_partition(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path / "warehouse"), SALES.tables)
    partition_dirs = []
    for snapshot_ts, name in ((JANUARY, "Acme"), (FEBRUARY, "Apex")):
        source = write_tables(tmp_path / name, make_shop_rows(snapshot_ts, {1: name}))
        refresh_warehouse(spark, source, store.location).raise_on_failure()
        partition_dirs.append(store.latest().stored["hash_ledger"].folders.items())
    assert {partition for _, partition in partition_dirs[0] ^ partition_dirs[1]} == {
        "1"
    }
    assert rows_of(store.latest()["hash_ledger"], "dim_id", "logged_at") == [
        (1, FEBRUARY),
        (2, JANUARY),
        (3, JANUARY),
    ]
