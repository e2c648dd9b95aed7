"""Pre-publish validation that checks all constraints on a table's new rows in a single shuffle.

Every constraint is expressed as a key lookup: a unique key must match no other row, a foreign key
must match a parent row, and a row rule violation emits a key that never matches. Rows emit their
keys tagged with a check id, so one aggregation evaluates all checks without a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from starkeep.operators.idsets import bit_mask, word_index
from starkeep.runtime.frames import aggregate, union_by_name
from starkeep.schema.star import Frames
from starkeep.schema.tables import Table

# Check ids are sequential, starting with the two uniqueness checks.
_UNIQUE_KEY, _PRIMARY_KEY = 0, 1
_IS_UNIQUENESS_CHECK = f"test <= {_PRIMARY_KEY}"


class _ConstraintCheck(NamedTuple):
    fault: str
    key: Sequence[str]


class _KeyProjection(NamedTuple):
    """Key columns to emit for a check. `test` is a SQL expression for the check id, or null to skip the row."""

    test: str
    key: Sequence[str]


def insert_faults(
    table: Table, added: DataFrame, kept: DataFrame, tables: Frames
) -> list[str]:
    """Return a message, with a row count and an example, for each constraint that `added` violates.

    Existing violations in `kept` do not fail the load, but new rows must not conflict with those rows.
    A foreign key is checked only if its parent table is in `tables`.
    """
    checks, check_rows = _build_key_checks(table, added, kept, tables)
    key_columns = check_rows.columns[2:]
    if _has_integer_identity(table) and _passes_bitmap_checks(check_rows, key_columns):
        return []
    key_counts = aggregate(
        check_rows,
        ["test", *key_columns],
        "count_if(is_asking) AS asking",
        "count(*) AS holding",
    )
    violations = key_counts.filter(
        f"asking > 0 AND IF({_IS_UNIQUENESS_CHECK}, holding > 1, holding = asking)"
    )
    summary = aggregate(
        violations, ["test"], "sum(asking)", f"min(array({', '.join(key_columns)}))"
    ).collect()
    return [
        _format_violation(table, checks[check_id], row_count, example)
        for check_id, row_count, example in sorted(summary)
    ]


def _build_key_checks(
    table: Table, added: DataFrame, kept: DataFrame, tables: Frames
) -> tuple[list[_ConstraintCheck], DataFrame]:
    """Return the checks and a DataFrame of `test`, `is_asking` and keys left-padded to a common length."""
    identity = table.identity
    checks = [
        _ConstraintCheck("repeated unique key", identity),
        _ConstraintCheck("repeated key", [table.key]),
    ]

    def register_check(message: str, key: Sequence[str]) -> int:
        checks.append(_ConstraintCheck(message, key))
        return len(checks) - 1

    rule_cases = " ".join(
        f"WHEN {rule.broken_when} THEN {register_check(f'{rule.column} breaks {rule.name}', identity)}"
        for rule in table.rules
    )
    new_row_projections = [
        _KeyProjection(f"IF({table.unique_where}, {_UNIQUE_KEY}, NULL)", identity),
        _KeyProjection(f"CASE {rule_cases} END", identity),
    ]
    if identity != (table.key,):
        new_row_projections.append(_KeyProjection(str(_PRIMARY_KEY), [table.key]))
    reference_projections = [
        (kept.filter(table.unique_where), _KeyProjection(str(_UNIQUE_KEY), identity))
    ]
    for parent in table.parents:
        if parent.name in tables:
            check_id = register_check(f"key missing from {parent.name}", [parent.key])
            new_row_projections.append(
                _KeyProjection(
                    f"IF({parent.key} IS NULL, NULL, {check_id})", [parent.key]
                )
            )
            reference_projections.append(
                (tables[parent.name], _KeyProjection(str(check_id), [parent.key]))
            )

    key_type = "bigint" if _has_integer_identity(table) else "string"
    column_names = [
        "test",
        "is_asking",
        *(f"key_{index}" for index in range(len(identity))),
    ]

    def build_select_exprs(projection: _KeyProjection, is_new_row: bool) -> list[str]:
        padded_key = ["NULL"] * (len(identity) - len(projection.key)) + list(
            projection.key
        )
        return [
            projection.test,
            str(is_new_row),
            *(f"cast({column} AS {key_type})" for column in padded_key),
        ]

    check_dfs = [
        _unpivot(
            added,
            [
                build_select_exprs(projection, True)
                for projection in new_row_projections
            ],
        )
    ]
    check_dfs += [
        rows.selectExpr(*build_select_exprs(projection, False))
        for rows, projection in reference_projections
    ]
    return checks, union_by_name(rows.toDF(*column_names) for rows in check_dfs).filter(
        "test IS NOT NULL"
    )


def _unpivot(rows: DataFrame, select_lists: Sequence[Sequence[str]]) -> DataFrame:
    """Emit each row once per select list. Unlike SQL's `stack`, this allocates no objects for the values."""
    exploded = rows.selectExpr(
        "*", f"explode(sequence(0, {len(select_lists) - 1})) AS _variant"
    )
    cases = (
        " ".join(f"WHEN {index} THEN {sql}" for index, sql in enumerate(column_exprs))
        for column_exprs in zip(*select_lists)
    )
    return exploded.selectExpr(
        *(f"CASE _variant {when_clauses} END" for when_clauses in cases)
    )


def _passes_bitmap_checks(check_rows: DataFrame, key_columns: Sequence[str]) -> bool:
    """Run the checks on bitmaps of 64 keys per word. This is much cheaper, but does not identify the failing key."""
    *leading_columns, last_column = key_columns
    bitmaps = aggregate(
        check_rows,
        ["test", *leading_columns, word_index(last_column)],
        "count_if(is_asking) AS asking",
        f"bit_or(IF(is_asking, {bit_mask(last_column)}, 0)) AS asked",
        f"bit_or(IF(is_asking, 0, {bit_mask(last_column)})) AS held",
    )
    pass_condition = f"IF({_IS_UNIQUENESS_CHECK}, asking = bit_count(asked) AND (asked & held) = 0, (asked & held) = asked)"
    # With orderBy, fetching the first failure takes one job; limit alone would scan the partitions over several jobs.
    return (
        not bitmaps.filter(f"{pass_condition} IS NOT TRUE")
        .orderBy("test")
        .limit(1)
        .collect()
    )


def _has_integer_identity(table: Table) -> bool:
    return all(
        field.type.endswith("int")
        for field in table.fields
        if field.name in table.identity
    )


def _format_violation(
    table: Table, check: _ConstraintCheck, row_count: int, example: Sequence
) -> str:
    formatted_key = ", ".join(
        f"{column} {value}"
        for column, value in zip(check.key, example[-len(check.key) :], strict=True)
    )
    return f"{table.name}: {check.fault} in {row_count} of the new rows, such as {formatted_key}"
