"""SCD Type 2 history from full snapshots that may span micro-batches and arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starkeep.functions.dates import OPEN_END, timestamp_literal
from starkeep.operators.history import with_snapshot_validity
from starkeep.operators.intervals import merge_adjacent_intervals
from starkeep.schema.star import CLOSED_PARTITION, CURRENT_PARTITION, Dimension
from starkeep.schema.tables import Field, Table
from starkeep.sources.extracts import SNAPSHOT_AT, Extracts
from starkeep.streaming.batches import AVAILABLE_NOW, Trigger, publish_batches
from starkeep.warehouse.releases import Draft, Warehouse


@dataclass(frozen=True)
class SnapshotHistory:
    """The SCD Type 2 history of a dimension, built from a single streaming `source` table.

    A version is closed only when it is absent from a complete snapshot, so the latest snapshot is deferred
    until a later one starts or `seal` marks it complete. If late rows arrive for a snapshot that was already
    applied, the history is rebuilt from that snapshot onwards. Because versions can still change, they are
    identified by business key and `valid_from` instead of by a surrogate key.
    """

    dimension: Dimension
    source: Table

    @cached_property
    def history(self) -> Table:
        dim_table = self.dimension.table
        return replace(
            dim_table,
            name=f"{self.dimension.name}_history",
            fields=dim_table.fields[1:],
        )

    @cached_property
    def sightings(self) -> Table:
        state_fields = (
            field for field in self.history.fields if field.name in self._state
        )
        fields = (*state_fields, Field(SNAPSHOT_AT, "timestamp_ntz"))
        return Table(
            f"{self.dimension.name}_sightings",
            fields,
            partition_by=f"date({SNAPSHOT_AT})",
        )

    @property
    def tables(self) -> tuple[Table, Table]:
        """The tables the warehouse must be opened with."""
        return self.history, self.sightings

    def start(
        self,
        stream_df: DataFrame,
        warehouse: Warehouse,
        trigger: Trigger = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start a query that stores incoming rows and applies each snapshot once it is complete."""
        return publish_batches(
            stream_df, warehouse, self.history.name, self._receive, trigger
        )

    def seal(self, warehouse: Warehouse) -> None:
        """Mark the latest snapshot as complete and apply it. The stream must not be running."""
        draft = Draft(warehouse.latest())
        draft.ensure(self.history.name, self.sightings.name)
        self._apply(draft, _get_snapshot_times(draft, "seen"), touched=[])
        draft.publish("seal")

    @property
    def _state(self) -> list[str]:
        return [self.dimension.business_key, *self.dimension.tracked]

    def _receive(self, draft: Draft, batch_df: DataFrame) -> None:
        draft.ensure(self.history.name, self.sightings.name)
        extracts = Extracts([self.source], {self.source.name: batch_df})
        batch_times = extracts.snapshot_times()
        draft.append(self.sightings.name, self.dimension.members(extracts.screened()))
        seen_times = sorted({*_get_snapshot_times(draft, "seen"), *batch_times})
        _set_snapshot_times(draft, "seen", seen_times)
        self._apply(
            draft,
            sorted({*seen_times[:-1], *_get_snapshot_times(draft, "applied")}),
            batch_times,
        )

    def _apply(
        self,
        draft: Draft,
        complete_times: Sequence[datetime],
        touched: Sequence[datetime],
    ) -> None:
        applied_times = _get_snapshot_times(draft, "applied")
        stale_times = [
            ts for ts in complete_times if ts in touched or ts not in applied_times
        ]
        if not stale_times:
            return
        replay_times = [ts for ts in complete_times if ts >= stale_times[0]]
        snapshots_df = draft.partitions(
            self.sightings.name, {ts.date().isoformat() for ts in replay_times}
        )
        rebuild_from = timestamp_literal(stale_times[0])

        def rebuild_history(existing_df: DataFrame) -> DataFrame:
            active_df = existing_df.filter(
                f"valid_from < {rebuild_from} AND valid_to >= {rebuild_from}"
            )
            clipped_df = active_df.selectExpr(
                *self._state, "valid_from", f"{rebuild_from} AS valid_to"
            )
            merged_df = merge_adjacent_intervals(
                clipped_df.unionByName(
                    with_snapshot_validity(snapshots_df, replay_times)
                ),
                self._state,
            )
            versions_df = merged_df.selectExpr(
                "*", f"valid_to = {OPEN_END} AS is_current"
            )
            rebuilt_df = versions_df.selectExpr(
                *(field.expression for field in self.history.fields)
            )
            return existing_df.filter(f"valid_to < {rebuild_from}").union(rebuilt_df)

        has_late_data = bool(applied_times) and stale_times[0] <= applied_times[-1]
        draft.rewrite(
            self.history.name,
            [CURRENT_PARTITION, *([CLOSED_PARTITION] if has_late_data else [])],
            rebuild_history,
        )
        _set_snapshot_times(draft, "applied", complete_times)


def _get_snapshot_times(draft: Draft, status: str) -> list[datetime]:
    return [
        datetime.fromisoformat(text)
        for text in draft.notes.get(f"{status}_snapshots", [])
    ]


def _set_snapshot_times(draft: Draft, status: str, times: Sequence[datetime]) -> None:
    draft.notes[f"{status}_snapshots"] = [ts.isoformat() for ts in times]
