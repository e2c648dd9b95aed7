"""Backfill a new warehouse from a snapshot archive."""

from __future__ import annotations

from functools import partial

from starkeep.operators.history import get_latest_hashes, build_versions_from_snapshots
from starkeep.operators.keys import interleaved_keys
from starkeep.plans.load import with_surrogate_keys
from starkeep.plans.phases import ConstraintViolation, PhaseReport, run_phase
from starkeep.plans.setup import set_up_warehouse
from starkeep.runtime.frames import union_by_name
from starkeep.runtime.parallel import run_concurrently
from starkeep.schema.star import LEDGER, Dimension, StarModel
from starkeep.sources.extracts import Extracts
from starkeep.warehouse.releases import Draft, Warehouse


def backfill_history(
    model: StarModel, archive: Extracts, warehouse: Warehouse
) -> PhaseReport:
    """Populate empty dimensions and their ledger with the history that one refresh per snapshot would produce.

    Regular refreshes can run afterwards. Rows that the warehouse cannot store are treated as absent.
    """
    set_up_warehouse(warehouse).raise_if_refused()
    snapshot_times = archive.snapshot_times()
    valid_source = archive.screened()

    def write_versions(draft: Draft, dimension: Dimension) -> int:
        table_name = dimension.table.name
        if draft.highest_key(table_name) or draft.highest_key(LEDGER):
            raise ConstraintViolation(f"{table_name} or its ledger already has rows")
        versions = build_versions_from_snapshots(
            dimension, dimension.members(valid_source), snapshot_times
        )
        return draft.append(
            table_name,
            interleaved_keys(
                versions, dimension.key, 0, ["valid_from", dimension.business_key]
            ),
        )

    def write_tables(draft: Draft) -> dict[str, int]:
        jobs = {
            dimension.table.name: partial(write_versions, draft, dimension)
            for dimension in model.dimensions
        }
        inserted_counts = run_concurrently(warehouse.spark, jobs)
        ledger_entries = union_by_name(
            get_latest_hashes(dimension, draft[dimension.table.name])
            for dimension in model.dimensions
        )
        return {
            **inserted_counts,
            LEDGER: draft.append(
                LEDGER, with_surrogate_keys(draft, LEDGER, ledger_entries)
            ),
        }

    return run_phase(
        "backfill", warehouse.latest(), write_tables, max(snapshot_times, default=None)
    )
