"""Phases for loading a source snapshot into a warehouse."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starkeep.operators.calendar import missing_days
from starkeep.operators.changes import (
    ACTION_PREDICATES,
    select_dimension_changes,
    detect_changes,
)
from starkeep.operators.facts import build_fact_rows, find_unloaded_rows
from starkeep.operators.joins import broadcast_if_small
from starkeep.operators.keys import (
    KeyAssigner,
    interleaved_keys,
    assign_keys_by_position,
    monthly_keys,
)
from starkeep.operators.ledger import build_ledger_entries, overwrite_hashes
from starkeep.operators.versions import close_versions, open_versions
from starkeep.plans.phases import (
    SUCCESS,
    PhaseReport,
    StepListener,
    ignore_step,
    run_phase,
)
from starkeep.runtime.frames import aggregate, union_by_name
from starkeep.runtime.parallel import JobPool, run_concurrently
from starkeep.runtime.scratch import checkpoint, pin, temporary_pins
from starkeep.schema.star import (
    CALENDAR,
    CURRENT_PARTITION,
    LEDGER,
    Dimension,
    Frames,
    StarModel,
)
from starkeep.warehouse.releases import Draft, Warehouse

# Metadata key for the load time of the last refresh that completed both phases.
REFRESHED_AT = "refreshed_at"


class ChangeSet:
    """The checkpointed IDs with pending actions, and the row count for each action."""

    def __init__(self, dimensions: Sequence[Dimension], detected_changes: DataFrame):
        self.dimensions = dimensions
        member_key = ("business_key", "dim_id")
        # Rebalance so that partitions, and therefore output files, are sized for the changes, not the full snapshot.
        pending_changes = detected_changes.filter(
            "change_kind NOT IN ('unchanged', 'absent')"
        ).hint("rebalance", *member_key)
        self._rows = checkpoint(pending_changes.sortWithinPartitions(*member_key))
        count_exprs = (
            f"count_if({condition}) AS {action}"
            for action, condition in ACTION_PREDICATES.items()
        )
        self._counts = aggregate(
            self._rows, ["spark_partition_id() AS part", "dim_id"], *count_exprs
        ).collect()

    def needing(self, action: str, dimension: Dimension | None = None) -> DataFrame:
        """Return the members of `dimension` that require `action`, or by default such change rows for all dimensions."""
        df = self._rows.filter(ACTION_PREDICATES[action])
        return select_dimension_changes(dimension, df) if dimension else df

    def sizes(self, action: str, dimension: Dimension | None = None) -> Counter[int]:
        """Return the row count per partition of the DataFrame returned by `needing`."""
        partition_counts = Counter()
        for row in self._counts:
            if dimension is None or row.dim_id == dimension.dim_id:
                partition_counts[row.part] += row[action]
        return partition_counts

    def count(self, action: str, dimension: Dimension | None = None) -> int:
        return self.sizes(action, dimension).total()


@dataclass(frozen=True)
class SnapshotLoad:
    """Loads one snapshot into a warehouse, stamping every version and hash it writes with `load_time`.

    Change detection runs once and drives all writes; unchanged tables are not written. Versions and
    ledger rows get contiguous keys, while fact keys are assigned by `fact_keys`. Set
    `with_facts=False` when a streaming job loads the facts.
    """

    model: StarModel
    source: Frames
    warehouse: Warehouse
    load_time: datetime
    fact_keys: KeyAssigner = monthly_keys
    on_step: StepListener = ignore_step
    with_facts: bool = True

    def update(self) -> PhaseReport:
        """Add versions for changed and restored members, expire deleted members and update stale hashes."""
        return self._run(
            "update", lambda draft: self._update(draft, self._detect(draft))
        )

    def populate(self) -> PhaseReport:
        """Insert initial versions, missing ledger rows, missing dates and new facts, without updating any rows."""

        def populate(draft: Draft) -> dict[str, int]:
            return self._populate(
                draft, self._detect(draft), "open_unversioned", unloaded_future
            )

        with temporary_pins(), JobPool(self.warehouse.spark) as pool:
            unloaded_future = pool.start(self._find_unloaded)
            return self._run("populate", populate)

    def update_then_populate(self) -> tuple[PhaseReport, PhaseReport | None]:
        """Run both phases, publishing each separately. Populate is skipped if the update fails."""
        changes = None

        def update(draft: Draft) -> dict[str, int]:
            nonlocal changes
            changes = self._detect(draft)
            return self._update(draft, changes)

        def populate(draft: Draft) -> dict[str, int]:
            draft.notes[REFRESHED_AT] = self.load_time.isoformat()
            # The update opened versions for members already in the ledger, so only new members still need one.
            return self._populate(draft, changes, "open_new", unloaded_future)

        with temporary_pins(), JobPool(self.warehouse.spark) as pool:
            unloaded_future = pool.start(self._find_unloaded)
            update_report = self._run("update", update)
            return update_report, (
                self._run("populate", populate)
                if update_report.code == SUCCESS
                else None
            )

    def merge(self, dimension: Dimension) -> PhaseReport:
        """Apply both phases to one dimension and its ledger rows, and publish them as a single release."""

        def write(draft: Draft) -> dict[str, int]:
            changes = self._detect(draft, [dimension])
            return self._together(
                self._member_jobs(draft, changes, "open_any", edit=True, log=True)
            )

        return self._run(f"{dimension.name} merge", write)

    def upsert_ledger(self) -> PhaseReport:
        """Upsert only the ledger. Changes recorded here will not create dimension versions in later loads."""

        def write(draft: Draft) -> dict[str, int]:
            return {
                LEDGER: self._write_ledger(
                    draft, self._detect(draft, ledger_only=True), edit=True, log=True
                )
            }

        return self._run("ledger upsert", write)

    def _run(
        self, phase: str, write: Callable[[Draft], Mapping[str, int]]
    ) -> PhaseReport:
        return run_phase(
            phase, self.warehouse.latest(), write, self.load_time, self.on_step
        )

    def _together(self, jobs: Mapping[str, Callable]) -> dict:
        return run_concurrently(self.warehouse.spark, jobs)

    def _detect(
        self,
        draft: Draft,
        dimensions: Sequence[Dimension] = (),
        ledger_only: bool = False,
    ) -> ChangeSet:
        dimensions = dimensions or self.model.dimensions
        jobs = {
            "keys": partial(draft.find_highest_keys, list(draft)),
            "changes": lambda: ChangeSet(
                dimensions, detect_changes(dimensions, self.source, draft, ledger_only)
            ),
        }
        return self._together(jobs)["changes"]

    def _update(self, draft: Draft, changes: ChangeSet) -> dict[str, int]:
        return self._together(
            self._member_jobs(draft, changes, "reopen", edit=True, log=False)
        )

    def _find_unloaded(self) -> DataFrame:
        """Return the source rows that are not yet in the fact table.

        This reads no dimensions, so it can run while they are being written. The result is usually a small
        fraction of the source and worth materializing, except on the initial load, when it is the whole source.
        """
        tables = self.warehouse.latest()
        if not self.with_facts:
            return self.model.fact.rows(self.source).filter("false")
        if tables.is_empty(self.model.fact.name):
            return self.model.fact.rows(self.source)
        return pin(find_unloaded_rows(self.model, self.source, tables))

    def _populate(
        self,
        draft: Draft,
        changes: ChangeSet,
        open_action: str,
        unloaded_future: Future[DataFrame],
    ) -> dict[str, int]:
        table_name = self.model.fact.name
        with JobPool(self.warehouse.spark) as pool:
            calendar_future = pool.start(
                append_missing_days,
                draft,
                self.model,
                self.model.fact.days(self.source),
            )
            insert_counts = self._together(
                self._member_jobs(draft, changes, open_action, edit=False, log=True)
            )
            facts = with_surrogate_keys(
                draft,
                table_name,
                build_fact_rows(self.model, unloaded_future.result(), draft),
                self.fact_keys,
            )
            fact_count = draft.append(table_name, facts)
            return {
                **insert_counts,
                CALENDAR.name: calendar_future.result(),
                table_name: fact_count,
            }

    def _member_jobs(
        self, draft: Draft, changes: ChangeSet, open_action: str, edit: bool, log: bool
    ) -> dict[str, Callable]:
        """Build jobs that open versions, update existing rows if `edit`, and add new members to the ledger if `log`."""
        write_versions = partial(self._write_versions, draft, changes)
        jobs = {
            dim.table.name: partial(write_versions, dim, open_action, edit)
            for dim in changes.dimensions
        }
        return {**jobs, LEDGER: partial(self._write_ledger, draft, changes, edit, log)}

    def _write_versions(
        self,
        draft: Draft,
        changes: ChangeSet,
        dimension: Dimension,
        open_action: str,
        edit: bool,
    ) -> int:
        table_name = dimension.table.name
        partition_counts = changes.sizes(open_action, dimension)
        new_versions = open_versions(
            dimension, changes.needing(open_action, dimension), self.load_time
        )
        keyed_versions = assign_keys_by_position(
            new_versions, dimension.key, draft.highest_key(table_name), partition_counts
        )
        if edit and (close_count := changes.count("close", dimension)):
            ids_to_close = broadcast_if_small(
                changes.needing("close", dimension), close_count
            )
            draft.rewrite(
                table_name,
                [CURRENT_PARTITION],
                lambda current: close_versions(
                    dimension, current, ids_to_close, self.load_time
                ).unionByName(keyed_versions),
            )
        elif partition_counts.total():
            draft.append(table_name, keyed_versions)
        return partition_counts.total()

    def _write_ledger(
        self, draft: Draft, changes: ChangeSet, edit: bool, log: bool
    ) -> int:
        inserts = []
        if log and changes.count("log"):
            entries = build_ledger_entries(changes.needing("log"), self.load_time)
            inserts.append(
                assign_keys_by_position(
                    entries,
                    "ledger_key",
                    draft.highest_key(LEDGER),
                    changes.sizes("log"),
                )
            )
        if edit and (rehash_count := changes.count("rehash")):
            updates = broadcast_if_small(
                build_ledger_entries(changes.needing("rehash"), self.load_time),
                rehash_count,
            )
            affected_partitions = [
                str(dim.dim_id)
                for dim in changes.dimensions
                if changes.count("rehash", dim)
            ]
            draft.rewrite(
                LEDGER,
                affected_partitions,
                lambda existing: union_by_name(
                    [overwrite_hashes(existing, updates), *inserts]
                ),
            )
        elif inserts:
            draft.append(LEDGER, *inserts)
        return changes.count("log") if inserts else 0


def with_surrogate_keys(
    draft: Draft,
    table_name: str,
    df: DataFrame,
    assign_keys: KeyAssigner = interleaved_keys,
) -> DataFrame:
    """Assign surrogate keys above the target table's high-water mark."""
    table = draft.warehouse.tables[table_name]
    return assign_keys(df, table.key, draft.highest_key(table_name), table.identity)


def append_missing_days(draft: Draft, model: StarModel, df: DataFrame) -> int:
    """Extend the draft's calendar to cover the fact dates in `df`, and return the number of days added."""
    return draft.append(
        CALENDAR.name,
        missing_days(draft[CALENDAR.name], df, model.fact.day, model.date_names),
    )


def extend_calendar(
    model: StarModel, source: Frames, warehouse: Warehouse
) -> PhaseReport:
    """Add the missing calendar dates that the source requires, without modifying other tables."""

    def write(draft: Draft) -> dict[str, int]:
        return {
            CALENDAR.name: append_missing_days(draft, model, model.fact.days(source))
        }

    return run_phase("calendar", warehouse.latest(), write)
