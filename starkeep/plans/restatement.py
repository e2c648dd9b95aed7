"""Propagate order line updates and deletes to existing facts, which the regular load never does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from starkeep.models.sales import SALES_AMOUNT_EXPR, FACT_TABLE, SALES
from starkeep.operators.joins import lookup_join, deduplicate_by_key
from starkeep.plans.phases import PhaseReport, run_phase
from starkeep.plans.summary import checkpoint_with_partitions
from starkeep.warehouse.releases import Draft, Warehouse, by_partition

_MEASURES = ("quantity", "unit_price", "sales_amount")


def find_restatements(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the facts that differ from the current source lines, with a `row_state` and the `restated` measures.

    The state is `removed` if the line was deleted, `held` if its amount is invalid, and `corrected` otherwise.
    """
    current_lines = deduplicate_by_key(
        lines.select("order_line_id", "quantity", "unit_price"), ["order_line_id"]
    )
    current_measures = current_lines.selectExpr(
        "order_line_id",
        f"struct(quantity, unit_price, {SALES_AMOUNT_EXPR} AS sales_amount) AS restated",
    )
    row_state_expr = f"""CASE WHEN restated IS NULL THEN 'removed'
                     WHEN restated.sales_amount IS NULL THEN 'held'
                     WHEN restated <> struct({", ".join(_MEASURES)}) THEN 'corrected' END AS row_state"""
    joined = lookup_join(facts, current_measures, ["order_line_id"], "left")
    return joined.selectExpr(
        SALES.fact.key, "date_key", "restated", row_state_expr
    ).filter("row_state IS NOT NULL")


def restate_facts(lines: DataFrame, warehouse: Warehouse) -> PhaseReport:
    """Publish all corrections and deletes atomically, preserving keys and rewriting only the affected months.

    `lines` must be a full extract, because missing lines are treated as deleted.
    """
    table = SALES.fact_table

    def write(draft: Draft) -> dict[str, int]:
        changes, affected_months = checkpoint_with_partitions(
            table,
            find_restatements(draft[FACT_TABLE], lines).filter("row_state <> 'held'"),
        )

        def restate(facts: DataFrame) -> DataFrame:
            retained_facts = facts.join(
                changes.drop("date_key"), table.key, "left"
            ).filter("NOT row_state <=> 'removed'")
            corrected_measures = {
                measure: coalesce(f"restated.{measure}", measure)
                for measure in _MEASURES
            }
            return by_partition(
                table,
                retained_facts.withColumns(corrected_measures).select(table.columns),
            )

        if affected_months:
            draft.rewrite(FACT_TABLE, affected_months, restate)
        return {}

    return run_phase("restatement", warehouse.latest(), write)
