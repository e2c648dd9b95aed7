"""Resilience checks on your own data: verify that refreshes handle bad input, crashes, reruns and concurrent reads."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starkeep.audits.rerun import rerun_latest_snapshot
from starkeep.functions.dates import timestamp_literal
from starkeep.functions.money import total
from starkeep.models.sales import FACT_TABLE, SALES
from starkeep.operators.versions import union_dimension_versions
from starkeep.plans.phases import StepListener
from starkeep.plans.refresh import (
    catch_up,
    fact_load_time_expr,
    refresh,
    refresh_warehouse,
)
from starkeep.plans.setup import set_up_warehouse
from starkeep.reports.sales import denormalise_sales
from starkeep.runtime.frames import (
    aggregate,
    count_table_rows,
    create_local_df,
    union_by_name,
)
from starkeep.runtime.parallel import JobPool
from starkeep.runtime.scratch import checkpoint, temporary_pins
from starkeep.schema.star import CALENDAR, LEDGER
from starkeep.sources.extracts import read_verified_extracts
from starkeep.trials.workspace import copy_warehouse, create_empty_warehouse
from starkeep.warehouse.releases import Release


class Interrupted(Exception):
    """Raised to simulate a crash during a refresh. Unpublished files are not cleaned up."""


def interrupt_after(last_step: str) -> StepListener:
    """Return a listener that interrupts a refresh after the given step."""

    def listener(step: str) -> None:
        if step == last_step:
            raise Interrupted(step)

    return listener


def warehouse_setup(spark: SparkSession, location: str) -> DataFrame:
    """Run setup on an empty location, a copy without the ledger and a full copy; return the outcome per table."""
    table_names = [table.name for table in SALES.tables]
    scenarios = {
        "absent": create_empty_warehouse(spark),
        "partial": copy_warehouse(
            spark, location, [name for name in table_names if name != LEDGER]
        )[0],
        "complete": copy_warehouse(spark, location)[0],
    }
    outcomes, count_dfs = [], []
    for scenario, warehouse in scenarios.items():
        outcome, tables = set_up_warehouse(warehouse).outcome, warehouse.latest()
        outcomes += [(scenario, name, outcome, name in tables) for name in table_names]
        count_dfs.append(
            count_table_rows(tables).selectExpr(f"'{scenario}' AS scenario", "*")
        )
    report_df = create_local_df(
        spark,
        outcomes,
        "scenario string, table_name string, outcome string, present boolean",
    )
    return report_df.join(union_by_name(count_dfs), ["scenario", "table_name"], "left")


def refresh_rollback(spark: SparkSession, location: str) -> DataFrame:
    """Refresh once per snapshot without filtering invalid rows; return status codes and row counts after each run."""
    warehouse = create_empty_warehouse(spark)
    set_up_warehouse(warehouse)
    # The empty warehouse adds no rows, but provides the result schema when there are no snapshots.
    status_codes = []
    summary_dfs = [_summarise_warehouse(warehouse.latest(), None)]
    for report in catch_up(
        SALES,
        read_verified_extracts(spark, location, SALES.sources),
        warehouse,
        screen=False,
    ):
        status_codes.append(
            (
                report.load_time,
                report.update.code,
                report.populate and report.populate.code,
            )
        )
        summary_dfs.append(
            _summarise_warehouse(
                warehouse.release(report.release_number), report.load_time
            )
        )
    return aggregate(
        union_by_name(
            [
                create_local_df(
                    spark,
                    status_codes,
                    "snapshot_at timestamp_ntz, update_code int, populate_code int",
                ),
                *summary_dfs,
            ]
        ),
        ["snapshot_at"],
        "max(update_code) AS update_code",
        "max(populate_code) AS populate_code",
        "count(is_current) AS versions",
        "count_if(is_current) AS current_versions",
        "count(is_fact) AS facts",
    )


def refresh_restart(spark: SparkSession, location: str) -> DataFrame:
    """Refresh once per snapshot, interrupting and restarting the last run twice; return each run's changes.

    The first interruption is between the phases, the second after populate has written but not published.
    First attempts share a single scan for invalid rows. Restarts rely only on the source and the warehouse.
    """
    source = read_verified_extracts(spark, location, SALES.sources)
    warehouse = create_empty_warehouse(spark)
    set_up_warehouse(warehouse)
    snapshot_times = source.snapshot_times()
    with temporary_pins():
        source_with_rejects = source.with_rejects_found()
        for snapshot_at in snapshot_times:
            extracts = source_with_rejects.as_seen_at(snapshot_at)
            for step in (
                ("update published", "populate written")
                if snapshot_at == snapshot_times[-1]
                else ()
            ):
                with suppress(Interrupted):
                    refresh(
                        SALES,
                        extracts,
                        warehouse,
                        snapshot_at,
                        on_step=interrupt_after(step),
                    )
                extracts = source.as_seen_at(snapshot_at)
            refresh(SALES, extracts, warehouse, snapshot_at).raise_on_failure()

    tables = warehouse.latest()
    versions_df = union_dimension_versions(SALES.dimensions, tables)
    event_dfs = [
        create_local_df(
            spark,
            [(snapshot_at,) for snapshot_at in snapshot_times],
            "snapshot_at timestamp_ntz",
        ),
        versions_df.selectExpr("valid_from AS snapshot_at", "true AS opens"),
        versions_df.filter("NOT is_current").selectExpr(
            "valid_to AS snapshot_at", "true AS closes"
        ),
        tables[FACT_TABLE].selectExpr(
            f"{fact_load_time_expr(SALES, warehouse)} AS snapshot_at", "sales_amount"
        ),
    ]
    return aggregate(
        union_by_name(event_dfs),
        ["snapshot_at"],
        "count(opens) AS opened",
        "count(closes) AS closed",
        "count(sales_amount) AS facts_added",
        f"{total('sales_amount')} AS sales_added",
    )


def refresh_rerun_check(
    spark: SparkSession, location: str, passes: int = 3
) -> DataFrame:
    """Check idempotency by refreshing from an unchanged source; return the row counts before and after each pass.

    The first pass catches up with the source, the second restores missing ledger rows and the third adds nothing.
    """
    rows = [
        (result.number, name, count, result.after[name], count == result.after[name])
        for result in rerun_latest_snapshot(spark, location, location, passes)
        for name, count in result.before.items()
    ]
    ddl = "pass_number int, table_name string, rows_before bigint, rows_after bigint, stable boolean"
    return create_local_df(spark, rows, ddl)


def read_during_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Start a star schema query before a refresh and after each of its steps; return every reader's results.

    The queries run concurrently with the refresh. A reader that starts between a phase's write and publish
    sees the same data as the previous reader; one that starts after the publish sees all of the phase's changes.
    """
    warehouse, _ = copy_warehouse(spark, location)
    futures = []
    with JobPool(spark) as reader_pool:

        def start_reader(step: str) -> None:
            futures.append(
                reader_pool.start(
                    _star_totals, warehouse.latest(), len(futures) + 1, step
                )
            )

        start_reader("not started")
        refresh_warehouse(
            spark, location, warehouse.location, on_step=start_reader
        ).raise_on_failure()
    return union_by_name(future.result() for future in futures)


def _summarise_warehouse(tables: Release, snapshot_at: datetime | None) -> DataFrame:
    dfs = [
        union_dimension_versions(SALES.dimensions, tables).select("is_current"),
        tables[FACT_TABLE].selectExpr("true AS is_fact"),
    ]
    return union_by_name(dfs).selectExpr(
        f"{timestamp_literal(snapshot_at)} AS snapshot_at", "*"
    )


def _star_totals(tables: Release, reader_id: int, step: str) -> DataFrame:
    dfs = [
        denormalise_sales(tables).select("sales_amount"),
        union_dimension_versions(SALES.dimensions, tables).select("is_current"),
        *(
            tables[name].selectExpr(f"'{name}' AS table_name")
            for name in (FACT_TABLE, LEDGER, CALENDAR.name)
        ),
    ]
    totals_df = union_by_name(dfs).selectExpr(
        f"{reader_id} AS reader",
        f"'{step}' AS refresh_step",
        f"{tables.number} AS release_number",
        "count(is_current) AS versions",
        "count_if(is_current) AS current_versions",
        f"count_if(table_name = '{LEDGER}') AS ledger_rows",
        f"count_if(table_name = '{CALENDAR.name}') AS calendar_days",
        f"count_if(table_name = '{FACT_TABLE}') AS facts",
        "count(sales_amount) AS star_rows",
        f"{total('sales_amount')} AS star_sales",
    )
    return checkpoint(totals_df)
