"""Sales totals per order date and product, updated incrementally from incoming order lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starkeep.functions.dates import month_key
from starkeep.functions.money import MONEY_TOTAL_TYPE
from starkeep.models.sales import SALES_AMOUNT_EXPR
from starkeep.operators.joins import lookup_join, deduplicate_by_key
from starkeep.plans.summary import aggregate_totals
from starkeep.runtime.parallel import run_concurrently
from starkeep.runtime.scratch import pin
from starkeep.schema.tables import Field, Table
from starkeep.streaming.batches import (
    AVAILABLE_NOW,
    Batch,
    Trigger,
    compact_folders,
    id_range_partition,
    publish_batches,
)
from starkeep.warehouse.releases import Draft, Release, Warehouse, by_partition

COUNTED_LINES = Table(
    "counted_lines",
    (Field("order_line_id", "bigint"),),
    partition_by=id_range_partition("order_line_id"),
    sort_by=("order_line_id",),
)

# Each formula defines how rows with the same key are aggregated. Read the table through `get_daily_totals`.
DAILY_PRODUCT_SALES = Table(
    "daily_product_sales",
    (
        Field("order_date", "date"),
        Field("stock_item_id", "bigint"),
        Field("line_count", "bigint", formula="sum(line_count)"),
        Field("total_quantity", "bigint", formula="sum(total_quantity)"),
        Field("total_sales", MONEY_TOTAL_TYPE, formula="sum(total_sales)"),
        Field("late_lines", "bigint", formula="sum(late_lines)"),
    ),
    unique=("order_date", "stock_item_id"),
    partition_by=month_key("order_date"),
    sort_by=("order_date", "stock_item_id"),
)

TABLES = (COUNTED_LINES, DAILY_PRODUCT_SALES)


def start_daily_totals(
    lines_df: DataFrame,
    orders_df: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Add each valid line to `daily_product_sales` exactly once. A late line updates the totals for its order date.

    The upsert is merge-on-read: each batch appends deltas to the totals, and a month's deltas are
    compacted as they accumulate. This avoids rewriting a monthly partition for a single late line.
    """
    valid_lines_df = lines_df.selectExpr(
        "order_line_id",
        "order_id",
        "stock_item_id",
        "quantity",
        f"{SALES_AMOUNT_EXPR} AS amount",
        "date(entered_at) AS entry_date",
    ).filter("stock_item_id IS NOT NULL AND amount IS NOT NULL")
    order_dates_df = orders_df.filter("order_date IS NOT NULL").select(
        "order_id", "order_date"
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.ensure(*(table.name for table in TABLES))
        batch = Batch(batch_df, "order_line_id", "order_id")
        new_lines_df = batch.unseen_in(
            batch.stored_in(draft, COUNTED_LINES.name, "order_line_id"), "order_line_id"
        )
        headers_df = deduplicate_by_key(
            batch.near(order_dates_df, "order_id"), ["order_id"]
        )
        matched_df = pin(lookup_join(new_lines_df, headers_df, ["order_id"]))
        deltas_df = matched_df.selectExpr(
            "order_date",
            "stock_item_id",
            "1 AS line_count",
            "quantity AS total_quantity",
            "amount AS total_sales",
            "int(entry_date > order_date) AS late_lines",
        )
        jobs = {
            "remember": partial(draft.append, COUNTED_LINES.name, matched_df),
            "add": partial(
                draft.append, DAILY_PRODUCT_SALES.name, _merge_daily_totals(deltas_df)
            ),
        }
        run_concurrently(warehouse.spark, jobs)
        compact_folders(draft, DAILY_PRODUCT_SALES.name, _merge_daily_totals)

    return publish_batches(valid_lines_df, warehouse, "totals", process_batch, trigger)


def get_daily_totals(tables: Release) -> DataFrame:
    """Return one row per order date and product, with all deltas merged."""
    return aggregate_totals(DAILY_PRODUCT_SALES, tables[DAILY_PRODUCT_SALES.name])


def _merge_daily_totals(rows: DataFrame) -> DataFrame:
    return by_partition(
        DAILY_PRODUCT_SALES, aggregate_totals(DAILY_PRODUCT_SALES, rows)
    )
