"""Running sums and lag values over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, expr, lag

from starkeep.runtime.frames import aggregate, max_group_size
from starkeep.runtime.scratch import pin

MAX_ROWS_PER_WINDOW = 50_000


def scan(
    rows: DataFrame,
    *,
    within: Sequence[str] = (),
    order_by: Sequence[str | Column],
    sums: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    max_rows_per_window: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Add a running sum for each entry in `sums` and a lag column for each entry in `previous`, per group.

    Running sums include the current row, so summing `1` gives a row number. Lag values are null for the
    first row of a group. `order_by` must have no ties, and summed values must not be null.

    If no group exceeds `max_rows_per_window`, this uses a regular window. Otherwise, or if `within` is
    empty, groups are range-partitioned into slices that are scanned in parallel and then combined.
    """
    sums, previous = sums or {}, previous or {}
    if within and max_group_size(rows, within) <= max_rows_per_window:
        return _scan_with_windows(rows, within, order_by, sums, previous)
    return _scan_with_slices(rows, within, order_by, sums, previous)


def _scan_with_windows(
    rows: DataFrame,
    within,
    order_by,
    sums: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    window = Window.partitionBy(*within).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns(
        {
            name: expr(f"sum({sql})").over(cumulative_window)
            for name, sql in sums.items()
        }
        | {name: lag(expr(sql)).over(window) for name, sql in previous.items()}
    )


def _scan_with_slices(
    rows: DataFrame,
    within,
    order_by,
    sums: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    group_expr = f"struct({', '.join(within)})" if within else "0"
    partitioned = rows.repartitionByRange(*within, *order_by)
    sliced = partitioned.selectExpr(
        "*", "spark_partition_id() AS _slice", f"{group_expr} AS _group"
    )
    partial_results = pin(
        _scan_with_windows(
            sliced, [*within, "_slice"], order_by, {**sums, "_place": "1"}, previous
        )
    )

    # The carry has one row per slice regardless of input size, so it is safe to broadcast.
    with_carry = partial_results.join(
        broadcast(_compute_slice_carry(partial_results, sums, previous)),
        ["_slice", "_group"],
        "left",
    )
    column_exprs = {name: f"{name} + coalesce(_carried_{name}, 0)" for name in sums}
    column_exprs |= {
        name: f"IF(_place = 1, _carried_{name}, {name})" for name in previous
    }
    result = with_carry.withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    )
    return result.drop(
        "_slice", "_group", "_place", *(f"_carried_{name}" for name in column_exprs)
    )


def _compute_slice_carry(
    partial_results: DataFrame, sums: Mapping[str, str], previous: Mapping[str, str]
) -> DataFrame:
    """Compute the sum offsets and lag values carried into each slice's first group from preceding slices."""
    struct_fields = ", ".join(
        [*sums, *(f"{sql} AS {name}" for name, sql in previous.items())]
    )
    slice_summaries = aggregate(
        partial_results,
        ["_slice"],
        "min(_group) AS first_group",
        "max(_group) AS last_group",
        f"max_by(struct({struct_fields}), struct(_group, _place)) AS last_row",
    )
    boundaries = slice_summaries.selectExpr(
        "_slice",
        "stack(2, first_group, false, NULL, last_group, true, last_row) AS (_group, is_end, last_row)",
    )
    window = "OVER (PARTITION BY _group ORDER BY _slice, is_end)"
    carry = boundaries.selectExpr(
        "_slice",
        "_group",
        "is_end",
        *(f"sum(last_row.{name}) {window} AS _carried_{name}" for name in sums),
        *(
            f"(last(last_row, true) {window}).{name} AS _carried_{name}"
            for name in previous
        ),
    )
    return carry.filter("NOT is_end").drop("is_end")
