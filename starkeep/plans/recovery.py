"""Recover a corrupted warehouse by running all repairs and then a refresh."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from starkeep.models.sales import SALES
from starkeep.plans.refresh import refresh_warehouse
from starkeep.plans.repair import rebuild_ledger, repair_dimensions, repair_facts
from starkeep.schema.star import StarModel
from starkeep.warehouse.releases import Release, Warehouse


def recover_warehouse(
    spark: SparkSession,
    source_location: str,
    warehouse_location: str,
    load_time: datetime | None = None,
    model: StarModel = SALES,
) -> dict[str, Release]:
    """Repair the dimension timelines, rebuild the ledger from them, quarantine invalid facts, then refresh.

    Returns the `before`, `repaired` and `refreshed` releases for auditing. A failed step publishes
    nothing and raises PhaseFailed. Every step is safe to rerun, so the whole call can be retried.
    """
    warehouse = Warehouse(spark, warehouse_location, model.tables)
    initial_release = warehouse.latest()
    for repair in (repair_dimensions, rebuild_ledger, repair_facts):
        repair(model, warehouse).raise_on_failure()
    repaired_release = warehouse.latest()
    refresh_warehouse(
        spark, source_location, warehouse_location, load_time, model
    ).raise_on_failure()
    return {
        "before": initial_release,
        "repaired": repaired_release,
        "refreshed": warehouse.latest(),
    }
