"""Repoint facts loaded against the wrong dimension version to the version in effect on the fact date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from starkeep.operators.intervals import build_daily_timeline, join_as_of
from starkeep.operators.joins import lookup_join
from starkeep.operators.versions import MEMBER_KEY
from starkeep.plans.phases import ConstraintViolation, PhaseReport, run_phase
from starkeep.plans.summary import checkpoint_with_partitions
from starkeep.runtime.frames import union_by_name
from starkeep.schema.star import CALENDAR, Frames, StarModel
from starkeep.warehouse.releases import Draft, Warehouse, by_partition


def find_rebindings(model: StarModel, tables: Frames) -> DataFrame:
    """Return the `as_of_key` for each `dimension`, `stored_key` and `date_key` whose facts reference the wrong version.

    The correct version is the same member's version in effect at the start of the day, with ties going to the
    highest key. Facts are not rebound if there is no such version, or if their stored version or date is unknown.
    """
    versions = union_by_name(
        tables[dim.table.name].selectExpr(
            f"'{dim.name}' AS dimension",
            f"{dim.business_key} AS business_id",
            f"{dim.key} AS as_of_key",
            "valid_from",
            "valid_to",
        )
        for dim in model.dimensions
    )
    stack_args = ", ".join(f"'{dim.name}', {dim.key}" for dim in model.dimensions)
    unpivot_expr = (
        f"stack({len(model.dimensions)}, {stack_args}) AS (dimension, stored_key)"
    )
    key_pairs = (
        tables[model.fact.name].selectExpr(CALENDAR.key, unpivot_expr).distinct()
    )
    with_dates = lookup_join(
        key_pairs,
        tables[CALENDAR.name].select(CALENDAR.key, "calendar_date"),
        [CALENDAR.key],
    )
    with_business_ids = lookup_join(
        with_dates,
        versions.selectExpr("as_of_key AS stored_key", *MEMBER_KEY),
        ["stored_key", "dimension"],
    )
    with_as_of_keys = join_as_of(
        with_business_ids,
        "calendar_date",
        build_daily_timeline(versions, MEMBER_KEY, "as_of_key"),
        MEMBER_KEY,
    )
    return with_as_of_keys.filter("as_of_key <> stored_key").select(
        "dimension", "stored_key", CALENDAR.key, "as_of_key"
    )


def rebind_facts(model: StarModel, warehouse: Warehouse) -> PhaseReport:
    """Atomically apply the changes from `find_rebindings`, rewriting only the affected months. This is idempotent.

    Fact keys and measures are unchanged. Nothing is published if the fact count would change, which can
    happen when a dimension or the calendar contains duplicate keys.
    """
    table = model.fact_table

    def write(draft: Draft) -> dict[str, int]:
        rebindings, affected_months = checkpoint_with_partitions(
            table, find_rebindings(model, draft)
        )

        def rebind(facts: DataFrame) -> DataFrame:
            for dim in model.dimensions:
                dim_rebindings = rebindings.filter(
                    f"dimension = '{dim.name}'"
                ).withColumnRenamed("stored_key", dim.key)
                joined = lookup_join(
                    facts, dim_rebindings, [dim.key, CALENDAR.key], "left"
                )
                facts = joined.withColumn(
                    dim.key, coalesce("as_of_key", dim.key)
                ).select(table.columns)
            return by_partition(table, facts)

        if affected_months:
            count_before = draft.partitions(table.name, affected_months).count()
            if (
                count_after := draft.rewrite(table.name, affected_months, rebind)
            ) != count_before:
                raise ConstraintViolation(
                    f"{count_before} facts would become {count_after}"
                )
        return {}

    return run_phase("fact rebinding", warehouse.latest(), write)
