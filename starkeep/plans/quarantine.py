"""Store rejected rows for later inspection."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.sql import DataFrame

from starkeep.runtime.frames import create_local_df
from starkeep.runtime.parallel import JobPool
from starkeep.sources.extracts import QUARANTINE, Extracts
from starkeep.warehouse.releases import Warehouse

Result = TypeVar("Result")


def quarantine(warehouse: Warehouse, rows: DataFrame) -> str:
    """Write quarantine rows to a new folder alongside the warehouse tables, and return the run ID.

    The folder is retained even if the job later fails, since its rows may explain the failure.
    """
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(warehouse.folder.path(f"{QUARANTINE.name}/run={run_id}"))
    return run_id


def read_quarantine(warehouse: Warehouse) -> DataFrame:
    """Return all quarantined rows, each with the `run` that rejected it."""
    ddl = f"{QUARANTINE.ddl}, run string"
    if not warehouse.folder.exists(QUARANTINE.name):
        return create_local_df(warehouse.spark, [], ddl)
    return warehouse.spark.read.schema(ddl).parquet(
        warehouse.folder.path(QUARANTINE.name)
    )


def run_with_quarantine(
    warehouse: Warehouse, source: Extracts, job: Callable[[Extracts], Result]
) -> tuple[Result, str]:
    """Run `job` on the valid source rows while quarantining the rest. Return its result and the quarantine run ID."""
    with JobPool(warehouse.spark) as pool:
        quarantine_future = pool.start(lambda: quarantine(warehouse, source.rejected()))
        return job(source.screened()), quarantine_future.result()
