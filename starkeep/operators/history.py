"""Build history from a full snapshot archive in one pass, instead of one refresh per snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame

from starkeep.functions.dates import END_OF_TIME, OPEN_END, timestamp_literal
from starkeep.operators.intervals import merge_adjacent_intervals
from starkeep.operators.joins import broadcast_if_small, lookup_join
from starkeep.runtime.frames import aggregate, create_local_df
from starkeep.schema.star import Dimension


def with_snapshot_validity(
    rows: DataFrame, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Make each row valid from its snapshot until the next one, leaving the last snapshot open-ended.

    `snapshot_times` must be in ascending order.
    """
    bounds = pairwise([*snapshot_times, END_OF_TIME])
    intervals = create_local_df(
        rows.sparkSession, bounds, "snapshot_at timestamp_ntz, valid_to timestamp_ntz"
    )
    joined = lookup_join(
        rows, broadcast_if_small(intervals, len(snapshot_times)), ["snapshot_at"]
    )
    return joined.withColumnRenamed("snapshot_at", "valid_from")


def build_versions_from_snapshots(
    dimension: Dimension, members: DataFrame, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Merge consecutive snapshots in which a member is unchanged into one version, without a surrogate key."""
    intervals = merge_adjacent_intervals(
        with_snapshot_validity(members, snapshot_times),
        [dimension.business_key, *dimension.tracked],
    )
    attributes = (field.expression for field in dimension.attributes)
    return intervals.selectExpr(
        dimension.business_key,
        *attributes,
        "valid_from",
        "valid_to",
        f"valid_to = {OPEN_END} AS is_current",
    )


def get_latest_hashes(dimension: Dimension, versions: DataFrame) -> DataFrame:
    """Return each member's latest hash as a ledger row without a surrogate key.

    Assumes at most one version per member and snapshot. As in a refresh, a member that reappears
    unchanged keeps the timestamp at which its hash was first set.
    """
    hashed = versions.selectExpr(
        f"{dimension.business_key} AS business_key",
        f"{dimension.row_hash} AS row_hash",
        "valid_from AS logged_at",
    )
    window = "OVER (PARTITION BY business_key ORDER BY logged_at)"
    changes = hashed.selectExpr(
        "*", f"lag(row_hash) {window} <=> row_hash AS same"
    ).filter("NOT same")
    latest = changes.selectExpr("*", f"lead(logged_at) {window} AS replaced_at").filter(
        "replaced_at IS NULL"
    )
    return latest.selectExpr(
        f"tinyint({dimension.dim_id}) AS dim_id",
        "business_key",
        "row_hash",
        "logged_at",
    )


def detect_state_changes(
    members: DataFrame,
    member_key: Sequence[str],
    state_columns: Sequence[str],
    snapshot_times: Sequence[datetime],
) -> DataFrame:
    """Return one row per member and `snapshot_at` where `state_columns` differ from the previous snapshot.

    The `old` and `new` structs hold the before and after states, and are null where the member is absent.
    """
    intervals = merge_adjacent_intervals(
        with_snapshot_validity(members, snapshot_times), [*member_key, *state_columns]
    )
    state_struct = f"struct({', '.join(state_columns)})"
    events_expr = f"stack(2, valid_to, {state_struct}, NULL, valid_from, NULL, {state_struct}) AS (snapshot_at, old, new)"
    after_first_snapshot = f"snapshot_at > {timestamp_literal(min(snapshot_times, default=None))} AND snapshot_at <> {OPEN_END}"
    changes = intervals.selectExpr(*member_key, events_expr).filter(
        after_first_snapshot
    )
    return aggregate(
        changes, [*member_key, "snapshot_at"], "max(old) AS old", "max(new) AS new"
    )
