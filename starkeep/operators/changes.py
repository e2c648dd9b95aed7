"""Change detection: classify each business key by comparing a snapshot with the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starkeep.runtime.frames import aggregate, union_by_name
from starkeep.schema.star import LEDGER, Dimension, Frames

_CHANGE_KIND_EXPR = """CASE
    WHEN row_hash IS NULL THEN IF(has_current, 'deleted', 'absent')
    WHEN NOT is_logged THEN IF(has_version, 'ledger_lost', 'new')
    WHEN NOT has_current THEN 'restored'
    WHEN hash_differs THEN 'changed'
    ELSE 'unchanged'
END"""

# Maps each load action to the predicate that selects its rows from the detected changes.
ACTION_PREDICATES = {
    "close": "change_kind IN ('deleted', 'changed')",
    "reopen": "change_kind IN ('changed', 'restored')",
    "open_new": "change_kind = 'new'",
    "open_unversioned": "row_hash IS NOT NULL AND NOT has_version",
    "open_any": "change_kind IN ('new', 'changed', 'restored')",
    "rehash": "hash_differs",
    "log": "change_kind IN ('new', 'ledger_lost')",
}


def detect_changes(
    dimensions: Sequence[Dimension],
    snapshot: Frames,
    tables: Frames,
    ledger_only: bool = False,
) -> DataFrame:
    """Assign a `change_kind` to every `dim_id` and `business_key` in the snapshot, ledger or dimension tables.

    The snapshot must be complete, because missing keys are treated as deletes. Changes are detected
    against the ledger, never against a version's attributes. With `ledger_only`, versions are not read
    and are treated as missing. `select_dimension_changes` converts result rows back into members.

    The inputs are unioned and aggregated rather than joined. This takes one shuffle for all dimensions,
    combines duplicates from any input before the shuffle, and avoids join fan-out.
    """
    dim_ids = ", ".join(str(dimension.dim_id) for dimension in dimensions)
    ledger = tables[LEDGER].filter(f"dim_id IN ({dim_ids})")
    inputs = [
        ledger.selectExpr(
            "dim_id",
            "business_key",
            "row_hash AS logged_hash",
            "boolean(NULL) AS is_current",
        )
    ]
    for dimension in dimensions:
        key_exprs = (
            f"tinyint({dimension.dim_id}) AS dim_id",
            f"{dimension.business_key} AS business_key",
        )
        tracked_exprs = (
            f"{name} AS {alias}"
            for name, alias in _tracked_column_aliases(dimension).items()
        )
        hash_expr = f"{dimension.row_hash} AS member_hash"
        inputs.append(
            dimension.members(snapshot).selectExpr(
                *key_exprs, *tracked_exprs, hash_expr
            )
        )
        if not ledger_only:
            inputs.append(
                tables[dimension.table.name].selectExpr(*key_exprs, "is_current")
            )

    conflict_error = "raise_error(concat('different members of dimension ', dim_id, ' share the id ', business_key))"
    state_by_key = aggregate(
        union_by_name(inputs),
        ["business_key", "dim_id"],
        *(
            f"max({alias}) AS {alias}"
            for dimension in dimensions
            for alias in _tracked_column_aliases(dimension).values()
        ),
        f"IF(min(member_hash) <> max(member_hash), {conflict_error}, max(member_hash)) AS row_hash",
        "max(is_current) IS NOT NULL AS has_version",
        "max(is_current) IS TRUE AS has_current",
        "max(logged_hash) IS NOT NULL AS is_logged",
        "(min(logged_hash) <> max(member_hash) OR max(logged_hash) <> max(member_hash)) IS TRUE AS hash_differs",
    )
    return state_by_key.selectExpr("*", f"{_CHANGE_KIND_EXPR} AS change_kind")


def select_dimension_changes(dimension: Dimension, changes: DataFrame) -> DataFrame:
    """Select one dimension's rows from `changes`, restoring its business key and tracked column names."""
    tracked_exprs = (
        f"{alias} AS {name}"
        for name, alias in _tracked_column_aliases(dimension).items()
    )
    dimension_changes = changes.filter(f"dim_id = {dimension.dim_id}")
    return dimension_changes.selectExpr(
        f"business_key AS {dimension.business_key}", *tracked_exprs
    )


def _tracked_column_aliases(dimension: Dimension) -> dict[str, str]:
    return {name: f"{dimension.name}__{name}" for name in dimension.tracked}
