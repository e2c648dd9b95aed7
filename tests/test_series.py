"""Tests that a series of refreshes does not rescan the full source archive on every run."""

from __future__ import annotations

import pytest

from starkeep.locations import read_sales_source
from starkeep.models.sales import SALES
from starkeep.plans.quarantine import read_quarantine
from starkeep.plans.refresh import catch_up
from starkeep.sources.extracts import Extracts
from starkeep.trials.drills import refresh_restart
from starkeep.warehouse.releases import Warehouse
from tests.shop import FEBRUARY, JANUARY, make_order_line, make_shop_rows
from tests.support import rows_of, write_tables


@pytest.fixture
def archive(tmp_path) -> str:
    # Inject invalid rows: each month has a customer with a null name and a new order line with a null quantity.
    lines = [
        make_order_line(10, 1),
        make_order_line(11, 1, quantity=None),
        (*make_order_line(12, 1, quantity=None)[:-1], FEBRUARY),
    ]
    january_rows = make_shop_rows(JANUARY, {1: "Acme", 2: None}, lines)
    february_rows = make_shop_rows(FEBRUARY, {1: "Apex", 3: None})
    return write_tables(
        tmp_path / "exports",
        january_rows
        | {
            name: january_rows[name] + february_rows[name]
            for name in SALES.member_sources
        },
    )


@pytest.fixture
def searches(monkeypatch) -> list[bool]:
    """Record whether each run scanned the original source files to find rejected rows."""
    source_scans = []
    original_rejected = Extracts.rejected

    def spy_rejected(extracts: Extracts):
        rejected_df = original_rejected(extracts)
        source_scans.append(
            any("/exports/" in path for path in rejected_df.inputFiles())
        )
        return rejected_df

    monkeypatch.setattr(Extracts, "rejected", spy_rejected)
    return source_scans


def test_each_run_quarantines_its_rejected_rows_without_rescanning_source(
    spark, archive, searches, tmp_path
):
    source = read_sales_source(spark, archive)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), SALES.tables)
    reports = catch_up(SALES, source, warehouse)
    assert searches == [False, False]
    for report, expected_ids in zip(reports, ([2, 11], [3, 11, 12]), strict=True):
        quarantined_rows = rows_of(
            read_quarantine(warehouse)
            .filter(f"run = '{report.quarantine_run}'")
            .drop("run")
        )
        assert [row[1] for row in quarantined_rows] == expected_ids
        assert quarantined_rows == rows_of(
            source.as_seen_at(report.load_time).rejected()
        )


def test_only_restarts_rescan_source(spark, archive, searches):
    load_counts = rows_of(
        refresh_restart(spark, archive),
        "snapshot_at",
        "opened",
        "closed",
        "facts_added",
    )
    assert load_counts == [(JANUARY, 3, 0, 1), (FEBRUARY, 1, 1, 0)]
    assert searches == [False, False, True, True]
