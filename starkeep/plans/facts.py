"""Load order lines incrementally between refreshes, using the existing dimensions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from starkeep.models.sales import (
    FACT_TABLE,
    SALES,
    get_order_details,
    get_order_headers,
)
from starkeep.operators.facts import READY, resolve_keys, add_skip_reason
from starkeep.operators.idsets import find_new_ids
from starkeep.operators.joins import lookup_join
from starkeep.operators.keys import monthly_keys
from starkeep.plans.load import append_missing_days, with_surrogate_keys
from starkeep.plans.phases import PhaseReport, run_phase
from starkeep.plans.quarantine import quarantine
from starkeep.runtime.parallel import run_concurrently
from starkeep.runtime.scratch import pin
from starkeep.schema.star import CALENDAR, Frames
from starkeep.sources.extracts import to_quarantine_rows
from starkeep.warehouse.releases import Draft, Warehouse

LINE_COLUMNS = ("order_line_id", "order_id", "sku_number", "quantity", "unit_price")

# Conditions that exclude a line from the fact table, in order of reporting precedence.
BLOCKING_CONDITIONS = {
    "no_order": "has_order IS NULL",
    "no_customer": "customer_key IS NULL",
    "no_salesperson": "salesperson_key IS NULL",
    "no_product": "product_key IS NULL",
    "no_date": "order_date IS NULL",
    "bad_amount": "sales_amount IS NULL",
}


def join_order_headers(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the order header columns and `has_order` to each line. All are null if no order matches."""
    return lookup_join(
        lines,
        get_order_headers(orders).selectExpr("*", "true AS has_order"),
        ["order_id"],
        "left",
    )


def classify_lines(lines: DataFrame, tables: Frames) -> DataFrame:
    """Resolve dimension keys where possible and add a `reason` saying whether each line is ready or why it is not.

    `lines` must already be deduplicated and joined to their orders with `join_order_headers`.
    """
    return add_skip_reason(
        resolve_keys(SALES, lines, tables, "left"), BLOCKING_CONDITIONS
    )


def classify_unloaded_lines(source: Frames, tables: Frames) -> DataFrame:
    """Apply `classify_lines` to every source line that is not yet in the fact table."""
    unloaded_lines = get_order_details(
        find_new_ids(source["order_lines"], tables[FACT_TABLE], "order_line_id")
    )
    return classify_lines(
        join_order_headers(unloaded_lines, source["sales_orders"]), tables
    )


def append_ready_lines(draft: Draft, classified_lines: DataFrame) -> dict[str, int]:
    """Append a fact for each ready line, and add any missing dates to the calendar if there is one."""
    ready_lines = classified_lines.filter(f"reason = '{READY}'")
    facts = ready_lines.selectExpr(*SALES.fact_table.columns[1:])
    jobs = {
        FACT_TABLE: lambda: draft.append(
            FACT_TABLE, with_surrogate_keys(draft, FACT_TABLE, facts, monthly_keys)
        )
    }
    if CALENDAR.name in draft:
        jobs[CALENDAR.name] = partial(append_missing_days, draft, SALES, ready_lines)
    return run_concurrently(draft.warehouse.spark, jobs)


def load_facts(source: Frames, warehouse: Warehouse) -> PhaseReport:
    """Append a fact for each unloaded line whose keys resolve, without modifying versions or the ledger.

    Lines with a null date or an invalid amount are quarantined. Lines with unresolved keys are
    retried on the next run.
    """

    def write(draft: Draft) -> dict[str, int]:
        classified_lines = pin(classify_unloaded_lines(source, draft))
        invalid_lines = classified_lines.filter(
            "sales_amount IS NULL OR (has_order AND order_date IS NULL)"
        )
        reason_expr = "IF(sales_amount IS NULL, 'bad_amount', 'no_date')"
        jobs = {
            "load": partial(append_ready_lines, draft, classified_lines),
            "reject": partial(
                quarantine,
                warehouse,
                to_quarantine_rows(
                    invalid_lines, "order_lines", LINE_COLUMNS, reason_expr
                ),
            ),
        }
        return run_concurrently(warehouse.spark, jobs)["load"]

    return run_phase("fact load", warehouse.latest(), write)
