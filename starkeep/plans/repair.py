"""Repairs of a damaged warehouse. Each is published only if the result passes the audits it is meant to."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starkeep.audits import integrity
from starkeep.operators.intervals import repair_timeline
from starkeep.operators.joins import lookup_join
from starkeep.operators.ledger import entries_from_versions
from starkeep.plans.load import with_surrogate_keys
from starkeep.plans.phases import ConstraintViolation, PhaseReport, run_phase
from starkeep.plans.quarantine import quarantine, read_quarantine
from starkeep.runtime.frames import union_by_name
from starkeep.runtime.parallel import run_concurrently
from starkeep.runtime.scratch import pin
from starkeep.schema.star import Dimension, Frames, StarModel
from starkeep.sources.extracts import to_quarantine_rows
from starkeep.warehouse.releases import Draft, Warehouse, by_partition


def repair_dimensions(model: StarModel, warehouse: Warehouse) -> PhaseReport:
    """Rewrite damaged validity intervals. Every version keeps its key and attributes, as facts may refer to it."""

    def rewrite(draft: Draft, dimension: Dimension) -> int:
        name = dimension.table.name
        return draft.overwrite(
            name, repair_timeline(draft[name], [dimension.business_key], dimension.key)
        )

    def write(draft: Draft) -> dict[str, int]:
        draft.find_highest_keys([dim.table.name for dim in model.dimensions])
        run_concurrently(
            warehouse.spark,
            {dim.name: partial(rewrite, draft, dim) for dim in model.dimensions},
        )
        audits = (
            integrity.duplicate_current_versions,
            integrity.invalid_intervals,
            integrity.overlapping_versions,
        )
        _require_audits_pass(
            warehouse.spark,
            {audit.__name__: partial(audit, model, draft) for audit in audits},
        )
        return {}

    return run_phase("dimension repair", warehouse.latest(), write)


def repair_facts(model: StarModel, warehouse: Warehouse) -> PhaseReport:
    """Move orphaned and doubly loaded facts to the quarantine. Later loads retry lines that lose their fact."""
    table = model.fact_table

    def write(draft: Draft) -> dict[str, int]:
        run = quarantine(
            warehouse,
            to_quarantine_rows(
                find_invalid_facts(model, draft), table.name, table.columns, "fault"
            ),
        )
        removed = (
            read_quarantine(warehouse)
            .filter(f"run = '{run}'")
            .selectExpr(f"row_id AS {table.key}")
        )
        draft.overwrite(
            table.name,
            by_partition(
                table, draft[table.name].join(removed, table.key, "left_anti")
            ),
        )
        audits = {
            "repeated facts": lambda: integrity.find_duplicate_facts(
                model, draft[table.name]
            ),
            "orphaned facts": lambda: integrity.orphaned_facts(model, draft),
        }
        _require_audits_pass(warehouse.spark, audits)
        return {}

    return run_phase("fact repair", warehouse.latest(), write)


def rebuild_ledger(model: StarModel, warehouse: Warehouse) -> PhaseReport:
    """Replace the ledger by the hashes of what the dimensions hold, so that the next refresh sees true changes.

    Each id gets one row, from its current version or else its last. This also restores a lost ledger table.
    """
    table = model.ledger_table

    def write(draft: Draft) -> dict[str, int]:
        draft.ensure(table.name)
        entries = union_by_name(
            entries_from_versions(dim, draft[dim.table.name])
            for dim in model.dimensions
        )
        return {
            table.name: draft.overwrite(
                table.name, with_surrogate_keys(draft, table.name, entries)
            )
        }

    return run_phase("ledger rebuild", warehouse.latest(), write)


def compact(warehouse: Warehouse, name: str) -> PhaseReport:
    """Rewrite a table into its partitions, with few files in each, clustered by its natural key.

    This tidies up after many small loads, and gives facts that another tool wrote their monthly layout.
    The old folders stay on disk for readers and copies of earlier releases.
    """

    def write(draft: Draft) -> dict[str, int]:
        table = warehouse.tables[name]
        order = (
            [expr(table.partition_by), *table.identity]
            if table.partition_by
            else table.identity
        )
        draft.merge_folders(
            name,
            draft.stored[name].folders,
            lambda rows: rows.repartitionByRange(*order),
        )
        return {}

    return run_phase(f"{name} compaction", warehouse.latest(), write)


def find_invalid_facts(model: StarModel, tables: Frames) -> DataFrame:
    """The facts to remove, with their `fault`: orphan, or duplicate of a sound fact with a lower key."""
    facts = tables[model.fact.name]
    key = model.fact.key
    grain = model.fact.grain_columns
    orphaned = pin(integrity.orphaned_facts(model, tables).select(key).distinct())
    sound = facts.join(orphaned, key, "left_anti")
    repeated = lookup_join(
        sound, pin(integrity.find_duplicate_facts(model, sound)), grain
    )
    return union_by_name(
        [
            facts.join(orphaned, key, "left_semi").selectExpr("*", "'orphan' AS fault"),
            repeated.filter(f"{key} > first_key").selectExpr(
                *facts.columns, "'duplicate' AS fault"
            ),
        ]
    )


def _require_audits_pass(
    spark: SparkSession, audits: Mapping[str, Callable[[], DataFrame]]
) -> None:
    def count(audit: Callable[[], DataFrame]) -> int:
        return audit().count()

    found = run_concurrently(
        spark, {name: partial(count, audit) for name, audit in audits.items()}
    )
    if remaining := {name: findings for name, findings in found.items() if findings}:
        raise ConstraintViolation(
            f"the repaired tables still fail their audits: {remaining}"
        )
