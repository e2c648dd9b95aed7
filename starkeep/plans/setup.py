"""Create the warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from starkeep.runtime.parallel import run_concurrently
from starkeep.warehouse.releases import Draft, MissingTables, Warehouse

CREATED = "created"
KEPT = "kept"
REFUSED = "refused"


@dataclass(frozen=True)
class SetupReport:
    outcome: str
    explanation: str

    def raise_if_refused(self) -> None:
        if self.outcome == REFUSED:
            raise MissingTables(self.explanation)


def set_up_warehouse(warehouse: Warehouse) -> SetupReport:
    """Create all tables if none exist; otherwise leave the warehouse unchanged.

    Setup is refused if only some tables exist. An empty ledger alongside populated dimensions, for
    example, would hide changes, so the repair requires manual intervention.
    """
    release = warehouse.latest()
    missing_tables = release.missing_tables()
    if not missing_tables:
        return SetupReport(KEPT, "all tables exist")
    if any(name in release for name in warehouse.tables):
        return SetupReport(
            REFUSED,
            f"{warehouse.location} lacks {', '.join(missing_tables)}, so nothing may be loaded; "
            "restore what is missing or start in an empty location",
        )
    draft = Draft(release)
    run_concurrently(
        warehouse.spark, {name: partial(draft.create, name) for name in missing_tables}
    )
    draft.publish("setup")
    return SetupReport(CREATED, f"created {', '.join(missing_tables)}")
