"""Property-based tests of invariants that must hold for any sequence of snapshots."""

from __future__ import annotations

from datetime import timedelta

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from starkeep.functions.dates import END_OF_TIME
from starkeep.models.sales import PRODUCT, SALES, STOCK_ITEMS
from starkeep.operators.history import build_versions_from_snapshots
from starkeep.plans.load import SnapshotLoad
from starkeep.plans.setup import set_up_warehouse
from starkeep.runtime.frames import create_local_df
from starkeep.trials.workspace import create_empty_warehouse
from tests.shop import JANUARY
from tests.support import rows_of

SNAPSHOT_STRATEGY = st.dictionaries(
    st.integers(-2, 5), st.sampled_from(["Rope", "Rope ", "rope", ""])
)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(st.lists(SNAPSHOT_STRATEGY, min_size=3, max_size=3))
def test_merge_and_backfill_produce_expected_scd2_history(spark, snapshots):
    timestamps = [JANUARY + timedelta(days) for days in range(len(snapshots))]
    rows, expired, current = [], [], {}
    for ts, snapshot in zip(timestamps, snapshots, strict=True):
        rows += [(*item, ts) for item in snapshot.items()]
        expired += [
            (*item, start, ts, False)
            for item, start in current.items()
            if item not in snapshot.items()
        ]
        current = {item: current.get(item, ts) for item in snapshot.items()}
    expected = sorted(
        expired + [(*item, start, END_OF_TIME, True) for item, start in current.items()]
    )

    warehouse = create_empty_warehouse(spark, [PRODUCT.table, SALES.ledger_table])
    set_up_warehouse(warehouse)
    for ts in timestamps:
        items_df = create_local_df(
            spark, [row for row in rows if row[-1] == ts], STOCK_ITEMS.ddl
        )
        SnapshotLoad(SALES, {"stock_items": items_df}, warehouse, ts).merge(
            PRODUCT
        ).raise_on_failure()
    versions = rows_of(warehouse.latest()["dim_product"])
    assert [version[0] for version in versions] == list(range(1, len(expected) + 1))
    assert sorted(version[1:] for version in versions) == expected

    snapshots_df = PRODUCT.members(
        {"stock_items": create_local_df(spark, rows, STOCK_ITEMS.ddl)}
    )
    assert (
        rows_of(build_versions_from_snapshots(PRODUCT, snapshots_df, timestamps))
        == expected
    )
