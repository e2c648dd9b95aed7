"""Single entry point for warehouse setup, the initial load and subsequent refreshes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from starkeep.functions.dates import timestamp_literal
from starkeep.models.sales import SALES
from starkeep.plans.load import REFRESHED_AT, SnapshotLoad
from starkeep.plans.phases import PhaseReport
from starkeep.plans.quarantine import run_with_quarantine
from starkeep.plans.setup import set_up_warehouse
from starkeep.runtime.scratch import temporary_pins
from starkeep.schema.star import StarModel
from starkeep.sources.extracts import Extracts, read_verified_extracts
from starkeep.warehouse.releases import Warehouse


@dataclass(frozen=True)
class RefreshReport:
    """The outcome of a refresh and the latest release number when it finished.

    `populate` is None if that phase was skipped. `quarantine_run` is None if source validation was disabled.
    """

    load_time: datetime
    update: PhaseReport
    populate: PhaseReport | None
    quarantine_run: str | None
    release_number: int

    @property
    def phases(self) -> list[PhaseReport]:
        return [phase for phase in (self.update, self.populate) if phase]

    def raise_on_failure(self) -> None:
        for phase in self.phases:
            phase.raise_on_failure()


def refresh_warehouse(
    spark: SparkSession,
    source_location: str,
    warehouse_location: str,
    load_time: datetime | None = None,
    model: StarModel = SALES,
    **options,
) -> RefreshReport:
    """Load the source's latest snapshot and all its facts into a warehouse, creating it if needed.

    `load_time` defaults to the snapshot time. If the source is a plain current-state export without
    snapshot or entry timestamps, it defaults to the current time. Call this again to restart an
    interrupted run. `options` are passed to `refresh`.
    """
    source = read_verified_extracts(
        spark, source_location, model.sources, taken_at=load_time or now()
    )
    snapshot_time = source.latest_snapshot()
    warehouse = Warehouse(spark, warehouse_location, model.tables)
    return refresh(
        model,
        source.snapshot(snapshot_time),
        warehouse,
        load_time or snapshot_time or now(),
        **options,
    )


def refresh(
    model: StarModel,
    snapshot: Extracts,
    warehouse: Warehouse,
    load_time: datetime,
    screen: bool = True,
    **options,
) -> RefreshReport:
    """Set up the warehouse, run the update phase for one snapshot and, if it succeeds, run the populate phase.

    If `screen` is true, invalid rows are quarantined. Otherwise, a phase that encounters one fails and
    publishes nothing. Raises MissingTables if only some tables exist. `options` are passed to `SnapshotLoad`.
    """
    set_up_warehouse(warehouse).raise_if_refused()

    def run_phases(source: Extracts) -> tuple[PhaseReport, PhaseReport | None]:
        return SnapshotLoad(
            model, source, warehouse, load_time, **options
        ).update_then_populate()

    phase_reports, quarantine_run = (
        run_with_quarantine(warehouse, snapshot, run_phases)
        if screen
        else (run_phases(snapshot), None)
    )
    return RefreshReport(
        load_time, *phase_reports, quarantine_run, warehouse.latest().number
    )


def run_step(
    model: StarModel,
    source: Extracts,
    warehouse: Warehouse,
    step: Callable[[SnapshotLoad], PhaseReport],
) -> PhaseReport:
    """Run a single refresh step, such as `SnapshotLoad.update`, on the valid rows of the latest snapshot."""
    snapshot_time = source.latest_snapshot()

    def run(valid_source: Extracts) -> PhaseReport:
        return step(
            SnapshotLoad(model, valid_source, warehouse, snapshot_time or now())
        )

    return run_with_quarantine(warehouse, source.snapshot(snapshot_time), run)[0]


def catch_up(
    model: StarModel, archive: Extracts, warehouse: Warehouse, **options
) -> list[RefreshReport]:
    """Backfill with one refresh per snapshot, oldest first, using only the rows entered as of each snapshot.

    Completed snapshots are skipped, so an interrupted backfill resumes at the snapshot where it stopped.
    A failed refresh does not stop the backfill. `options` are passed to `refresh`.

    The archive is scanned for invalid rows once, and each refresh quarantines those visible to it.
    """
    latest_release = warehouse.latest()
    pending_times = [
        snapshot_time
        for snapshot_time in archive.snapshot_times()
        if snapshot_time >= (latest_release.load_time or snapshot_time)
        and snapshot_time.isoformat() != latest_release.notes.get(REFRESHED_AT)
    ]
    with temporary_pins():
        if len(pending_times) > 1 and options.get("screen", True):
            archive = archive.with_rejects_found()
        return [
            refresh(
                model,
                archive.as_seen_at(snapshot_time),
                warehouse,
                snapshot_time,
                **options,
            )
            for snapshot_time in pending_times
        ]


def fact_load_time_expr(model: StarModel, warehouse: Warehouse) -> str:
    """Return a SQL expression for a fact's load time. Relies on each load's keys exceeding all earlier ones."""
    load_time_by_max_key: dict[int, datetime | None] = {0: None}
    for release in map(warehouse.release, warehouse.release_numbers()):
        load_time_by_max_key.setdefault(
            release.highest_key(model.fact.name), release.load_time
        )
    when_clauses = " ".join(
        f"WHEN {model.fact.key} <= {max_key} THEN {timestamp_literal(load_time)}"
        for max_key, load_time in load_time_by_max_key.items()
    )
    return f"CASE {when_clauses} END"


def now() -> datetime:
    """Return the current time truncated to seconds, matching the precision of validity timestamps."""
    return datetime.now().replace(microsecond=0)
