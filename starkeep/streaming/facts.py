"""Streaming fact load from incoming order lines."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starkeep.functions.money import MONEY_TYPE
from starkeep.models.sales import FACT_TABLE, LINE_DETAIL_COLUMNS, SALES
from starkeep.operators.facts import READY
from starkeep.operators.joins import unseen
from starkeep.plans.facts import (
    LINE_COLUMNS,
    append_ready_lines,
    classify_lines,
    join_order_headers,
)
from starkeep.plans.phases import PhaseReport, run_phase
from starkeep.runtime.frames import union_by_name
from starkeep.runtime.parallel import run_concurrently
from starkeep.runtime.scratch import pin
from starkeep.schema.star import CURRENT_PARTITION
from starkeep.schema.tables import Field, Table
from starkeep.streaming.batches import AVAILABLE_NOW, Batch, Trigger, publish_batches
from starkeep.warehouse.releases import Draft, Warehouse

PENDING_LINES = Table(
    "waiting_lines",
    (
        Field("order_line_id", "bigint"),
        Field("order_id", "bigint", nullable=True),
        Field("sku_number", "bigint", nullable=True),
        Field("quantity", "int", nullable=True),
        Field("unit_price", MONEY_TYPE, nullable=True),
        Field("reason", "string"),
    ),
    sort_by=("order_line_id",),
)

TABLES = (*SALES.tables, PENDING_LINES)


def start_fact_stream(
    lines_df: DataFrame,
    orders_df: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append a fact for each incoming line exactly once. The warehouse must be opened with `TABLES`.

    Lines that cannot be loaded yet are stored in `waiting_lines` with the reason, for `retry_pending_lines`.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> dict[str, int]:
        draft.ensure(PENDING_LINES.name)
        batch = Batch(
            batch_df.selectExpr(*LINE_DETAIL_COLUMNS), "order_line_id", "order_id"
        )
        existing_ids_df = union_by_name(
            draft[name].select("order_line_id")
            for name in (FACT_TABLE, PENDING_LINES.name)
        )
        new_lines_df = pin(
            join_order_headers(
                batch.unseen_in(existing_ids_df, "order_line_id"),
                batch.near(orders_df, "order_id"),
            )
        )
        # Build surrogate key lookups only for the dimension members this batch references.
        member_batch = Batch(
            new_lines_df, *(dim.business_key for dim in SALES.dimensions)
        )
        current_versions = {
            dim.table.name: member_batch.near(
                draft.partitions(dim.table.name, [CURRENT_PARTITION]), dim.business_key
            )
            for dim in SALES.dimensions
        }
        return _load_or_defer_lines(
            draft, classify_lines(new_lines_df, current_versions), draft.append
        )

    return publish_batches(lines_df, warehouse, "facts", process_batch, trigger)


def retry_pending_lines(orders_df: DataFrame, warehouse: Warehouse) -> PhaseReport:
    """Load the pending lines that are now ready, e.g. after a refresh, and leave the rest pending."""

    def load_pending_lines(draft: Draft) -> dict[str, int]:
        draft.ensure(PENDING_LINES.name)
        pending_df = unseen(
            draft[PENDING_LINES.name].selectExpr(*LINE_COLUMNS),
            draft[FACT_TABLE],
            ["order_line_id"],
        )
        return _load_or_defer_lines(
            draft,
            classify_lines(join_order_headers(pending_df, orders_df), draft),
            draft.overwrite,
        )

    return run_phase("retry", warehouse.latest(), load_pending_lines)


def _load_or_defer_lines(
    draft: Draft,
    classified_df: DataFrame,
    write_pending: Callable[[str, DataFrame], int],
) -> dict[str, int]:
    classified_df = pin(classified_df)
    jobs = {
        "load": partial(append_ready_lines, draft, classified_df),
        "keep": partial(
            write_pending,
            PENDING_LINES.name,
            classified_df.filter(f"reason <> '{READY}'"),
        ),
    }
    return run_concurrently(draft.warehouse.spark, jobs)["load"]
