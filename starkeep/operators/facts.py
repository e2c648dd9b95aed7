"""Build fact rows from source data and join facts to their dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starkeep.functions.dates import date_key
from starkeep.operators.idsets import find_new_ids
from starkeep.operators.joins import exceeds_broadcast_threshold, lookup_join, unseen
from starkeep.operators.versions import get_current_key_map
from starkeep.runtime.frames import aggregate
from starkeep.schema.star import CALENDAR, Frames, StarModel

READY = "ready"


def resolve_keys(
    model: StarModel, rows: DataFrame, tables: Frames, how: str = "inner"
) -> DataFrame:
    """Add each dimension's current surrogate key, the date key and the computed measures.

    Facts reference the versions that are current at load time, not those valid on the fact date.
    An inner join drops rows that reference a member with no current version.
    """
    for dimension in model.dimensions:
        key_map = get_current_key_map(dimension, tables[dimension.table.name]).drop(
            "current_versions"
        )
        rows = lookup_join(rows, key_map, [dimension.business_key], how)
    measure_exprs = (
        measure.expression for measure in model.fact.measures if measure.formula
    )
    return rows.selectExpr(
        "*", f"{date_key(model.fact.day)} AS {CALENDAR.key}", *measure_exprs
    )


def find_unloaded_rows(model: StarModel, source: Frames, tables: Frames) -> DataFrame:
    """Return the source rows, at the fact grain, that are not in the fact table yet.

    There is no high-water mark, so skipped rows are retried on every subsequent load.
    """
    fact = model.fact
    existing_facts = tables[model.fact.name]
    if fact.grain_source is None:
        return unseen(fact.rows(source), existing_facts, fact.grain_columns)
    return fact.rows(
        {
            **source,
            fact.grain_source: find_new_ids(
                source[fact.grain_source], existing_facts, *fact.grain_columns
            ),
        }
    )


def build_fact_rows(model: StarModel, rows: DataFrame, tables: Frames) -> DataFrame:
    """Build facts, without their primary key, from the rows whose dimension members all have a current version."""
    return resolve_keys(model, rows, tables).selectExpr(*model.fact_table.columns[1:])


def add_skip_reason(rows: DataFrame, skip_conditions: Mapping[str, str]) -> DataFrame:
    """Add a `reason` column with the name of the first matching skip condition, or `ready` if none match."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in skip_conditions.items()
    )
    return rows.selectExpr("*", f"CASE {when_clauses} ELSE '{READY}' END AS reason")


def star_join(
    model: StarModel, facts: DataFrame, tables: Frames, **columns: Sequence[str]
) -> DataFrame:
    """Enrich facts with columns from the named parent tables, e.g. `dim_date=["calendar_date"]`.

    Joins use only the surrogate key, so historical facts keep their historical attributes. Facts
    whose key is missing from a named table are dropped.
    """
    parents = {parent.name: parent for parent in model.fact_table.parents}
    for name, selected_columns in columns.items():
        join_key = parents[name].key
        facts = lookup_join(
            facts, tables[name].selectExpr(join_key, *selected_columns), [join_key]
        )
    return facts


def star_join_partial_sums(
    model: StarModel,
    facts: DataFrame,
    tables: Frames,
    sums: Mapping[str, str],
    **columns: Sequence[str],
) -> DataFrame:
    """Run `star_join` for callers that then aggregate `sums`. An output row may represent many facts.

    If the last table is too large to broadcast, facts are pre-aggregated before the shuffle join.
    A hot key then contributes only one row per combination of the other columns.
    """
    *leading_tables, last_table = columns
    join_keys = {parent.name: parent.key for parent in model.fact_table.parents}
    projected = facts.selectExpr(
        *(join_keys[name] for name in columns),
        *(f"{sql} AS {name}" for name, sql in sums.items()),
    )
    joined = star_join(
        model, projected, tables, **{name: columns[name] for name in leading_tables}
    )
    if exceeds_broadcast_threshold(tables[last_table]):
        excluded_columns = {*sums, *(join_keys[name] for name in leading_tables)}
        group_columns = [
            column for column in joined.columns if column not in excluded_columns
        ]
        joined = aggregate(
            joined, group_columns, *(f"sum({name}) AS {name}" for name in sums)
        )
    return star_join(model, joined, tables, **{last_table: columns[last_table]})
