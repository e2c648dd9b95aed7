"""Idempotency audit: refreshing again from an unchanged source must not add rows."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from starkeep.audits import codes
from starkeep.locations import read_sales_tables
from starkeep.models.sales import SALES
from starkeep.plans.refresh import now, refresh
from starkeep.runtime.frames import count_table_rows
from starkeep.runtime.scratch import new_scratch_location
from starkeep.schema.star import StarModel
from starkeep.sources.extracts import Extracts, read_verified_extracts
from starkeep.warehouse.releases import Release

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RerunPass:
    """Fact and dimension table row counts before and after one refresh."""

    number: int
    before: Mapping[str, int]
    after: Mapping[str, int]

    @property
    def code(self) -> int:
        return 0 if self.before == self.after else codes.UNSTABLE_RERUN


def rerun(
    model: StarModel,
    snapshot: Extracts,
    tables: Release,
    load_time: datetime,
    passes: int,
) -> Iterator[RerunPass]:
    """Refresh a copy of the warehouse `passes` times. A failed refresh raises, so it is never reported as stable."""
    warehouse_copy = tables.copy_to(
        new_scratch_location(tables.warehouse.spark, "rerun")
    )
    table_names = [
        model.fact.name,
        *(dimension.table.name for dimension in model.dimensions),
    ]

    def get_row_counts() -> dict[str, int]:
        release = warehouse_copy.latest()
        return dict(
            count_table_rows({name: release[name] for name in table_names}).collect()
        )

    counts_before = get_row_counts()
    for pass_number in range(1, passes + 1):
        refresh(
            model, snapshot.screened(), warehouse_copy, load_time, screen=False
        ).raise_on_failure()
        result = RerunPass(pass_number, counts_before, get_row_counts())
        if result.code:
            log.warning(
                "%s: pass %s changed the row counts from %s to %s",
                result.code,
                pass_number,
                counts_before,
                result.after,
            )
        yield result
        counts_before = result.after


def rerun_latest_snapshot(
    spark: SparkSession, location: str, source_location: str, passes: int
) -> Iterator[RerunPass]:
    """Run the idempotency audit on a sales warehouse using its latest source snapshot."""
    source = read_verified_extracts(
        spark, source_location, SALES.sources, taken_at=now()
    )
    tables = read_sales_tables(spark, location)
    snapshot_at = source.latest_snapshot()
    load_time = max(filter(None, (snapshot_at, tables.load_time)), default=now())
    return rerun(SALES, source.snapshot(snapshot_at), tables, load_time, passes)
