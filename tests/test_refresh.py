"""Tests for row-level refresh behavior on dimension members and order lines, and for failure handling."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from starkeep.audits import codes
from starkeep.audits.integrity import ledger_drift
from starkeep.audits.rerun import rerun
from starkeep.audits.sql import AUDIT_ORPHANS
from starkeep.audits.suite import ValidationFailed, validate
from starkeep.functions.dates import END_OF_TIME
from starkeep.locations import read_sales_source, read_sales_tables
from starkeep.models.sales import SALES
from starkeep.models.sales_sql import (
    CANDIDATES_CTE,
    LINES_CTE,
    SNAPSHOT_TABLES,
    times,
    utf16_length_sql,
)
from starkeep.operators.keys import consecutive_keys
from starkeep.plans.backfill import backfill_history
from starkeep.plans.load import SnapshotLoad
from starkeep.plans.phases import PhaseFailed, run_phase
from starkeep.plans.quarantine import read_quarantine
from starkeep.plans.refresh import catch_up, refresh, refresh_warehouse
from starkeep.plans.repair import rebuild_ledger, repair_dimensions, repair_facts
from starkeep.trials.drills import (
    Interrupted,
    read_during_refresh,
    refresh_rollback,
    interrupt_after,
)
from starkeep.warehouse.releases import Draft, MissingTables, Warehouse
from tests.odd_tables import LARGEST_PRICE
from tests.shop import (
    FEBRUARY,
    JANUARY,
    MARCH,
    collect_tables,
    make_extracts,
    make_order_line,
    make_shop_rows,
)
from tests.support import connect_duckdb, rows_of, write_tables

INITIAL_CUSTOMERS = {1: "Acme", 2: "Birch", 3: "Cedar", 4: "Elm"}


def load(warehouse: Warehouse, load_time, customers, lines=(), **options):
    return refresh(
        SALES,
        make_extracts(warehouse.spark, make_shop_rows(load_time, customers, lines)),
        warehouse,
        load_time,
        **options,
    )


def concat_snapshots(*snapshots: dict[str, list]) -> dict[str, list]:
    return {
        name: [row for snapshot in snapshots for row in snapshot[name]]
        for name in snapshots[0]
    }


@pytest.fixture(scope="module")
def january(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("january")), SALES.tables)
    load(
        warehouse,
        JANUARY,
        INITIAL_CUSTOMERS,
        [make_order_line(10, 2)],
        fact_keys=consecutive_keys,
    ).raise_on_failure()
    return warehouse.latest()


@pytest.fixture
def warehouse(january, tmp_path) -> Warehouse:
    return january.copy_to(str(tmp_path / "warehouse"))


def test_tracks_scd2_history_and_facts_across_three_monthly_loads(warehouse):
    lines = [
        make_order_line(10, 2, quantity=5),
        make_order_line(11, 3),
        make_order_line(12, 2),
        make_order_line(12, 2),
        make_order_line(13, 4),
    ]
    load(
        warehouse,
        FEBRUARY,
        {0: "Dune", 1: "Acme", 2: "Birch AB"},
        lines,
        fact_keys=consecutive_keys,
    )
    report = load(
        warehouse,
        MARCH,
        {0: "Dune", 1: "Acme", 2: "Birch", 3: "Cedar"},
        lines,
        fact_keys=consecutive_keys,
    )

    tables = warehouse.latest()
    assert rows_of(tables["dim_customer"].drop("customer_category_name")) == [
        (1, 1, "Acme", JANUARY, END_OF_TIME, True),
        (2, 2, "Birch", JANUARY, FEBRUARY, False),
        (3, 3, "Cedar", JANUARY, FEBRUARY, False),
        (4, 4, "Elm", JANUARY, FEBRUARY, False),
        (5, 2, "Birch AB", FEBRUARY, MARCH, False),
        (6, 0, "Dune", FEBRUARY, END_OF_TIME, True),
        (7, 2, "Birch", MARCH, END_OF_TIME, True),
        (8, 3, "Cedar", MARCH, END_OF_TIME, True),
    ]
    ledger_rows = rows_of(
        tables["hash_ledger"].filter("dim_id = 1"), "business_key", "logged_at"
    )
    assert ledger_rows == [
        (0, FEBRUARY),
        (1, JANUARY),
        (2, MARCH),
        (3, JANUARY),
        (4, JANUARY),
    ]
    # The update to line 10 is ignored, line 11 is deferred until its customer reappears, and line 13 is never loaded.
    facts = rows_of(
        tables["fact_sales"],
        "fact_sales_key",
        "order_line_id",
        "customer_key",
        "sales_amount",
    )
    assert facts == [
        (key, *line_and_customer, Decimal("59.97"))
        for key, line_and_customer in enumerate([(10, 2), (12, 5), (11, 8)], 1)
    ]
    assert (
        report.update.inserted["dim_customer"],
        report.populate.inserted["fact_sales"],
    ) == (2, 1)


@pytest.mark.usefixtures("many_partitions")
def test_dimension_and_ledger_keys_are_consecutive_across_partitions(warehouse):
    for load_time, customer_count in ((FEBRUARY, 40), (MARCH, 60)):
        load(
            warehouse,
            load_time,
            {
                customer_id: f"Shop of {load_time:%B}"
                for customer_id in range(customer_count)
            },
        ).raise_on_failure()
    for name, row_count in (("dim_customer", 104), ("hash_ledger", 62)):
        assert [row[0] for row in rows_of(warehouse.latest()[name])] == list(
            range(1, row_count + 1)
        )


def test_unchanged_source_writes_no_rows(warehouse):
    before = warehouse.latest().stored
    load(
        warehouse, FEBRUARY, INITIAL_CUSTOMERS, [make_order_line(10, 2)]
    ).raise_on_failure()
    assert warehouse.latest().stored == before


def test_missing_ledger_row_prevents_change_detection_until_rebuild(spark, warehouse):
    draft = Draft(warehouse.latest())
    draft.overwrite("hash_ledger", draft["hash_ledger"].filter("business_key <> 2"))
    draft.publish("damage")
    snapshot_load = SnapshotLoad(
        SALES,
        make_extracts(
            spark, make_shop_rows(FEBRUARY, INITIAL_CUSTOMERS | {2: "Beech"})
        ),
        warehouse,
        FEBRUARY,
    )
    assert snapshot_load.update().inserted["dim_customer"] == 0
    rebuild_ledger(SALES, warehouse).raise_on_failure()
    assert snapshot_load.update().inserted["dim_customer"] == 1


@pytest.mark.parametrize(
    ("lines", "cause"),
    [
        (
            [make_order_line(11, 1, price=None)],
            "unit_price breaks not_null in 1 of the new rows, such as order_line_id 11",
        ),
        ([make_order_line(11, 1, price=LARGEST_PRICE)], "sales_amount breaks not_null"),
        (
            [make_order_line(11, 1), make_order_line(11, 1, quantity=4)],
            "different rows share order_line_id 11",
        ),
    ],
)
def test_failed_populate_phase_leaves_update_phase_published(warehouse, lines, cause):
    report = load(
        warehouse,
        FEBRUARY,
        INITIAL_CUSTOMERS | {0: "Dune", 1: "Acme AB"},
        lines,
        screen=False,
    )
    assert (report.update.code, report.populate.code) == (0, 1)
    assert cause in report.populate.cause
    tables = warehouse.latest()
    assert rows_of(
        tables["dim_customer"].filter("customer_id < 2"), "customer_name"
    ) == [("Acme",), ("Acme AB",)]
    assert tables["fact_sales"].count() == 1


def test_phase_fails_when_new_facts_reuse_existing_key(warehouse):
    def assign_keys_from_one(df, key, after, identity):
        return consecutive_keys(df, key, 0, identity)

    report = load(
        warehouse,
        FEBRUARY,
        INITIAL_CUSTOMERS,
        [make_order_line(11, 1)],
        fact_keys=assign_keys_from_one,
    )
    assert "fact_sales: 1 rows are new, but 0 have a key above" in report.populate.cause
    assert warehouse.latest()["fact_sales"].count() == 1


def test_phase_fails_when_rewrite_reuses_existing_key(warehouse):
    def write_duplicate_keys(draft: Draft) -> dict[str, int]:
        existing_df = draft["dim_product"]
        draft.overwrite(
            "dim_product",
            existing_df.union(
                existing_df.withColumn("sku_number", existing_df.sku_number + 1)
            ),
        )
        return {"dim_product": 1}

    assert (
        "0 have a key above"
        in run_phase("rewrite", warehouse.latest(), write_duplicate_keys).cause
    )


def test_export_without_timestamps_uses_load_time_and_loads_idempotently(
    spark, tmp_path
):
    source = str(tmp_path / "export")
    target = Warehouse(spark, str(tmp_path / "plain"), SALES.tables)
    for name, df in make_extracts(
        spark, make_shop_rows(JANUARY, {1: "Acme"}, [make_order_line(10, 1)])
    ).items():
        df.drop("snapshot_at", "entered_at").write.parquet(f"{source}/{name}.parquet")
    refresh_warehouse(spark, source, target.location, MARCH).raise_on_failure()
    loaded_tables = collect_tables(target)
    assert (
        len(loaded_tables["fact_sales"]),
        rows_of(target.latest()["dim_customer"], "valid_from"),
    ) == (1, [(MARCH,)])
    rerun_report = refresh_warehouse(spark, source, target.location)
    rerun_report.raise_on_failure()
    assert rerun_report.load_time > MARCH and collect_tables(target) == loaded_tables


@pytest.mark.parametrize(
    ("row", "cause"),
    [
        ((2, "x" * 101, 1, FEBRUARY), "customer_name breaks max_length"),
        ((1, "Other", 1, FEBRUARY), "share the id 1"),
    ],
)
def test_failed_update_phase_rolls_back_and_skips_populate(
    spark, warehouse, tmp_path, row, cause
):
    before = collect_tables(warehouse)
    rows = make_shop_rows(FEBRUARY, {1: "Acme"}, [make_order_line(11, 1)])
    rows["customers"].append(row)
    report = refresh(
        SALES, make_extracts(spark, rows), warehouse, FEBRUARY, screen=False
    )
    assert (report.update.code, report.populate) == (1, None)
    with pytest.raises(PhaseFailed, match=cause):
        report.raise_on_failure()
    assert collect_tables(warehouse) == before
    assert not list(tmp_path.rglob("*.parquet"))


def test_unreadable_extract_fails_phase_and_reports_cause(spark, warehouse, tmp_path):
    location = write_tables(
        tmp_path / "source", make_shop_rows(FEBRUARY, INITIAL_CUSTOMERS)
    )
    # Simulate corruption by replacing the Parquet file with plain text.
    (tmp_path / "source" / "order_lines.parquet").write_text(
        "this export was cut short"
    )
    report = refresh(
        SALES, read_sales_source(spark, location), warehouse, FEBRUARY, screen=False
    )
    assert (report.update.code, report.populate.code) == (0, 1)
    assert "order_lines.parquet is not a Parquet file" in report.populate.cause


def test_screening_quarantines_invalid_rows(warehouse):
    report = load(
        warehouse,
        FEBRUARY,
        {1: None, 2: "Birch"},
        [make_order_line(11, 2, None, None)] * 2 + [make_order_line(12, 2)],
    )
    report.raise_on_failure()
    assert rows_of(
        read_quarantine(warehouse), "table_name", "row_id", "reason", "run"
    ) == [
        ("customers", 1, "customer_name not_null", report.quarantine_run),
        (
            "order_lines",
            11,
            "quantity not_null, unit_price not_null",
            report.quarantine_run,
        ),
    ]
    assert rows_of(warehouse.latest()["fact_sales"], "order_line_id") == [(10,), (12,)]


def test_rejects_out_of_order_load_time(warehouse):
    assert "precedes" in load(warehouse, JANUARY.replace(year=2023), {}).update.cause


def test_missing_table_blocks_load_and_audits(spark, january, tmp_path):
    partial_warehouse = january.copy_to(
        str(tmp_path), [name for name in january if name != "hash_ledger"]
    )
    with pytest.raises(MissingTables, match="hash_ledger"):
        load(partial_warehouse, FEBRUARY, INITIAL_CUSTOMERS)
    results = rows_of(
        validate(
            make_extracts(spark, make_shop_rows(JANUARY, {})),
            partial_warehouse.latest(),
        )
    )
    assert results[0] == (codes.MISSING_TABLE, 1, False, True)
    assert {row[1:] for row in results[1:]} == {(None, None, False)}
    rebuild_ledger(SALES, partial_warehouse).raise_on_failure()
    rebuilt_df, original_df = (
        tables["hash_ledger"].drop("ledger_key")
        for tables in (partial_warehouse.latest(), january)
    )
    assert rows_of(rebuilt_df) == rows_of(original_df)


@pytest.mark.parametrize(
    "step", ["update written", "update published", "populate written"]
)
def test_catch_up_resumes_after_interruption(spark, warehouse, step):
    february_rows = make_shop_rows(
        FEBRUARY, {0: "Dune", 1: "A"}, [make_order_line(11, 0)]
    )
    source = make_extracts(
        spark,
        concat_snapshots(make_shop_rows(JANUARY, INITIAL_CUSTOMERS), february_rows),
    )
    with pytest.raises(Interrupted):
        catch_up(SALES, source, warehouse, on_step=interrupt_after(step))
    assert warehouse.latest()["fact_sales"].count() == 1

    reopened_warehouse = Warehouse(spark, warehouse.location, SALES.tables)
    assert [
        report.load_time for report in catch_up(SALES, source, reopened_warehouse)
    ] == [FEBRUARY]
    assert catch_up(SALES, source, reopened_warehouse) == []
    tables = reopened_warehouse.latest()
    new_versions_df = tables["dim_customer"].filter("customer_key > 4")
    assert rows_of(new_versions_df, "customer_key", "customer_name") == [
        (5, "A"),
        (6, "Dune"),
    ]
    assert rows_of(tables["fact_sales"], "order_line_id", "customer_key") == [
        (10, 2),
        (11, 6),
    ]


def test_refresh_rollback_continues_from_last_published_state(spark, tmp_path):
    april = MARCH.replace(month=4)
    source = concat_snapshots(
        make_shop_rows(
            JANUARY,
            {1: "Acme", 2: "Birch"},
            [
                make_order_line(10, 1),
                make_order_line(11, 3, quantity=None),
                make_order_line(12, 4),
            ],
        ),
        make_shop_rows(FEBRUARY, {1: None, 4: "Elm"}),
        make_shop_rows(MARCH, {1: "Acme AB", 3: "Cedar", 4: "Elm"}),
        make_shop_rows(april, {1: "Acme AB", 2: "Birch", 4: "Elm"}),
    )
    assert rows_of(refresh_rollback(spark, write_tables(tmp_path, source))) == [
        (JANUARY, 0, 0, 4, 4, 1),
        (FEBRUARY, 1, None, 4, 4, 1),
        (MARCH, 0, 1, 5, 3, 1),
        (april, 0, 0, 7, 5, 2),
    ]


def test_refresh_rollback_matches_row_by_row_replay(spark, sample_location):
    sql = connect_duckdb(sample_location).sql
    current_members, known_keys, loaded_line_ids, version_count, expected = (
        {},
        set(),
        set(),
        0,
        [],
    )
    for (snapshot_at,) in sql(
        f"WITH {times(*SNAPSHOT_TABLES)} SELECT snapshot_at FROM times ORDER BY 1"
    ).fetchall():
        length_check = f"{utf16_length_sql('name')} <= name_limit AND coalesce({utf16_length_sql('category')}, 0) <= 50"
        members_query = f"SELECT dim_id, business_id, name, category, {length_check} FROM candidates WHERE snapshot_at = '{snapshot_at}'"
        members = {
            row[:2]: row[2:]
            for row in sql(f"WITH {CANDIDATES_CTE} {members_query}").fetchall()
        }
        lines_query = f"""WITH {LINES_CTE} SELECT order_line_id, order_date IS NOT NULL AND amount IS NOT NULL,
                                       customer_id, salesperson_person_id, stock_item_id
                   FROM lines WHERE entered_at <= '{snapshot_at}' AND order_entered_at <= '{snapshot_at}'"""
        phase_codes = (1, None)
        changed_keys = [
            key
            for key in members
            if key in known_keys and members[key] != current_members.get(key)
        ]
        if all(members[key][-1] for key in changed_keys):
            current_members, phase_codes = {
                key: state for key, state in members.items() if key in known_keys
            }, (0, 1)
            version_count += len(changed_keys)
            lines = {
                line_id: is_valid
                for line_id, is_valid, *business_ids in sql(lines_query).fetchall()
                if line_id not in loaded_line_ids
                and all(key in members for key in enumerate(business_ids, 1))
            }
            if all(lines.values()) and all(
                members[key][-1] for key in members.keys() - known_keys
            ):
                version_count += len(members.keys() - known_keys)
                current_members, known_keys, loaded_line_ids, phase_codes = (
                    members,
                    known_keys | members.keys(),
                    loaded_line_ids | lines.keys(),
                    (0, 0),
                )
        expected.append(
            (
                snapshot_at,
                *phase_codes,
                version_count,
                len(current_members),
                len(loaded_line_ids),
            )
        )
    assert rows_of(refresh_rollback(spark, sample_location)) == expected


def test_phases_are_atomic_for_readers(spark, sample_location):
    state_by_step = {
        row[1]: row[2:] for row in rows_of(read_during_refresh(spark, sample_location))
    }
    assert (
        state_by_step["not started"]
        == state_by_step["update written"]
        != state_by_step["update published"]
    )
    assert (
        state_by_step["update published"]
        == state_by_step["populate written"]
        != state_by_step["populate published"]
    )
    # New facts join to their dimension versions and date immediately; only existing orphans drop out of the star join.
    # The refresh fills calendar gaps, but cannot resolve date keys that are not valid dates.
    orphan_count_query = f"""SELECT count(DISTINCT fact_sales_key) FROM ({AUDIT_ORPHANS})
                  WHERE key_column <> 'date_key' OR try_strptime(key_value::VARCHAR, '%Y%m%d') IS NULL"""
    *_, fact_count, star_row_count, _ = state_by_step["populate published"]
    assert [(fact_count - star_row_count,)] == connect_duckdb(sample_location).sql(
        orphan_count_query
    ).fetchall()


def test_rerun_reports_added_rows_on_copy_and_raises_on_failure(spark, january):
    source = make_extracts(
        spark, make_shop_rows(JANUARY, INITIAL_CUSTOMERS, [make_order_line(11, 1)])
    )
    assert [result.code for result in rerun(SALES, source, january, JANUARY, 2)] == [
        codes.UNSTABLE_RERUN,
        0,
    ]
    assert january.warehouse.latest().number == january.number
    invalid_model = replace(SALES, fact=replace(SALES.fact, day="no_such_column"))
    with pytest.raises(PhaseFailed):
        list(rerun(invalid_model, source, january, JANUARY, 1))


def test_validation_passes_after_load_and_strict_mode_raises_lowest_code(
    spark, january
):
    rows = make_shop_rows(JANUARY, INITIAL_CUSTOMERS)
    assert {
        row[1:]
        for row in rows_of(validate(make_extracts(spark, rows), january, strict=True))
    } == {(0, True, False)}
    rows |= {"people": [], "stock_items": [(2, "Sail", JANUARY)]}
    with pytest.raises(ValidationFailed) as exc_info:
        validate(make_extracts(spark, rows), january, strict=True)
    assert exc_info.value.code == codes.INELIGIBLE_SALESPERSON


def test_backfill_matches_incremental_refreshes(spark, odd_location, tmp_path):
    source = read_sales_source(spark, odd_location)
    incremental_warehouse, backfill_warehouse = (
        Warehouse(spark, str(tmp_path / name), SALES.tables)
        for name in ("stepwise", "at_once")
    )
    for report in catch_up(SALES, source, incremental_warehouse):
        report.raise_on_failure()
    backfill_history(SALES, source, backfill_warehouse).raise_on_failure()
    for table in (
        *(dimension.table for dimension in SALES.dimensions),
        SALES.ledger_table,
    ):
        backfilled_df, refreshed_df = (
            target.latest()[table.name].drop(table.key)
            for target in (backfill_warehouse, incremental_warehouse)
        )
        assert rows_of(backfilled_df) == rows_of(refreshed_df)
    assert (
        "already has rows" in backfill_history(SALES, source, backfill_warehouse).cause
    )


def test_repaired_warehouse_passes_integrity_audits(spark, odd_location, tmp_path):
    corrupt_tables = read_sales_tables(spark, odd_location)
    warehouse = corrupt_tables.copy_to(str(tmp_path))
    for repair in (repair_dimensions, rebuild_ledger, repair_facts, repair_facts):
        repair(SALES, warehouse).raise_on_failure()

    results_df = validate(
        read_sales_source(spark, odd_location).latest(), warehouse.latest()
    )
    assert (
        rows_of(
            results_df.filter(f"code < {codes.INELIGIBLE_SALESPERSON} AND NOT passed")
        )
        == []
    )
    assert rows_of(ledger_drift(spark, warehouse.location)) == []
    quarantine_df = read_quarantine(warehouse)
    assert rows_of(quarantine_df.select("reason").distinct()) == [
        ("duplicate",),
        ("orphan",),
    ]
    restored_df = quarantine_df.selectExpr(
        f"inline(array(from_json(record, '{SALES.fact_table.ddl}')))"
    )
    assert rows_of(warehouse.latest()["fact_sales"].union(restored_df)) == rows_of(
        corrupt_tables["fact_sales"]
    )
