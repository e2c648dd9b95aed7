"""Row-level, unique key and foreign key checks. Each returns its violations, so an empty result means it passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starkeep.operators.joins import exceeds_broadcast_threshold, lookup_join
from starkeep.runtime.frames import aggregate
from starkeep.runtime.scratch import pin
from starkeep.schema.tables import Table


def has_violation_expr(table: Table) -> str:
    """Build a SQL predicate that matches rows violating any of the table's row-level rules."""
    any_violation = (
        " OR ".join(f"({rule.broken_when})" for rule in table.rules) or "false"
    )
    return f"(({table.checked_where}) AND ({any_violation}))"


def violated_rules_expr(table: Table) -> str:
    """Build a SQL array of (column_name, rule_name, observed_length) structs, one per rule that a row violates."""
    violation_exprs = (
        f"IF({rule.broken_when}, struct('{rule.column}' AS column_name, '{rule.name}' AS rule_name, "
        f"bigint({rule.length}) AS observed_length), NULL)"
        for rule in table.rules
    )
    return f"array_compact(array({', '.join(violation_exprs)}))"


def find_rule_violations(table: Table, df: DataFrame, *id_exprs: str) -> DataFrame:
    """Return one row per rule violation, with `id_exprs` as leading columns that identify the invalid row."""
    return df.filter(has_violation_expr(table)).selectExpr(
        *id_exprs, f"inline({violated_rules_expr(table)})"
    )


def find_duplicates(
    df: DataFrame, key_cols: Sequence[str], *agg_exprs: str, count_as: str = "row_count"
) -> DataFrame:
    """Return duplicate keys with their row counts and any additional aggregates."""
    return aggregate(df, key_cols, f"count(*) AS {count_as}", *agg_exprs).filter(
        f"{count_as} > 1"
    )


def find_orphans(
    df: DataFrame, parent: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose foreign key has no match in the parent table. The foreign key must not be null.

    For a large parent, only distinct key values are shuffled. The few unmatched keys then select their rows by semi join.
    """
    if not exceeds_broadcast_threshold(parent):
        return lookup_join(df, parent.selectExpr(*key_cols), key_cols, "left_anti")
    unmatched_keys = (
        df.selectExpr(*key_cols)
        .distinct()
        .join(parent.selectExpr(*key_cols), list(key_cols), "left_anti")
    )
    return lookup_join(df, pin(unmatched_keys), key_cols, "left_semi")
