"""Join streams of order headers and order lines, regardless of arrival order."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starkeep.functions.money import MONEY_TYPE
from starkeep.models.sales import ORDER_LINES, SALES_ORDERS
from starkeep.operators.joins import lookup_join, deduplicate_by_key, unseen
from starkeep.runtime.frames import union_by_name
from starkeep.runtime.parallel import run_concurrently
from starkeep.runtime.scratch import pin, checkpoint_with_metrics
from starkeep.schema.tables import Field, Table
from starkeep.streaming.batches import (
    AVAILABLE_NOW,
    Batch,
    Trigger,
    id_range_partition,
    publish_batches,
)
from starkeep.warehouse.releases import Draft, Warehouse

KNOWN_HEADERS = replace(
    SALES_ORDERS,
    name="known_headers",
    partition_by=id_range_partition("order_id"),
    sort_by=("order_id",),
)
UNMATCHED_LINES = replace(
    ORDER_LINES,
    name="early_lines",
    partition_by=id_range_partition("order_id"),
    sort_by=("order_id",),
)
MATCHED_LINES = Table(
    "matched_lines",
    (
        Field("order_line_id", "bigint"),
        Field("order_id", "bigint"),
        Field("customer_id", "bigint", nullable=True),
        Field("salesperson_person_id", "bigint", nullable=True),
        Field("order_date", "date", nullable=True),
        Field("stock_item_id", "bigint", nullable=True),
        Field("quantity", "int", nullable=True),
        Field("unit_price", MONEY_TYPE, nullable=True),
        Field(
            "complete_at",
            "timestamp_ntz",
            formula="greatest(entered_at, header_entered_at)",
        ),
        Field("line_first", "boolean", formula="entered_at < header_entered_at"),
    ),
    partition_by=id_range_partition("order_line_id"),
    sort_by=("order_line_id",),
)

TABLES = (KNOWN_HEADERS, UNMATCHED_LINES, MATCHED_LINES)


def start_matching(
    orders_df: DataFrame,
    lines_df: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each line to `matched_lines` exactly once, as soon as both it and its header have arrived.

    A stream-stream join without a watermark would keep every line in state forever and put all lines of a
    large order in one task. Here a line is buffered only until it is matched, and the joins can split skewed keys.

    A batch reads only the id range partitions it touches. Pending lines are matched against the batch's
    new headers only, and their partition is rewritten only when one of its lines is matched.
    """
    combined_df = union_by_name(
        [
            orders_df.selectExpr("*", "true AS is_header"),
            lines_df.selectExpr("*", "false AS is_header"),
        ]
    )
    return publish_batches(combined_df, warehouse, "matching", _match_batch, trigger)


def _match_batch(draft: Draft, batch_df: DataFrame) -> None:
    spark = draft.warehouse.spark
    pending_table = UNMATCHED_LINES.name
    draft.ensure(*(table.name for table in TABLES))
    new_headers_df = batch_df.filter("is_header").selectExpr(*SALES_ORDERS.columns)

    def append_headers() -> None:
        # A header redelivered in a later batch is stored again and deduplicated on read.
        draft.append(
            KNOWN_HEADERS.name, deduplicate_by_key(new_headers_df, ["order_id"])
        )

    def find_ready_lines() -> tuple[DataFrame, dict]:
        header_batch = Batch(new_headers_df, "order_id")
        pending_df = header_batch.near(
            header_batch.stored_in(draft, pending_table, "order_id"), "order_id"
        )
        with_header_df = lookup_join(
            pending_df,
            new_headers_df.select("order_id").distinct(),
            ["order_id"],
            "left_semi",
        )
        return checkpoint_with_metrics(
            with_header_df,
            ranges=f"collect_set(string({UNMATCHED_LINES.partition_by}))",
        )

    ready_df, metrics = run_concurrently(
        spark, {"headers": append_headers, "lines": find_ready_lines}
    )["lines"]
    lines_df = batch_df.filter("NOT is_header AND order_id IS NOT NULL").selectExpr(
        *ORDER_LINES.columns
    )
    batch = Batch(lines_df.unionByName(ready_df), "order_line_id", "order_id")
    headers_df = deduplicate_by_key(
        batch.near(batch.stored_in(draft, KNOWN_HEADERS.name, "order_id"), "order_id"),
        ["order_id"],
    )
    unmatched_df = batch.unseen_in(
        batch.stored_in(draft, MATCHED_LINES.name, "order_line_id"), "order_line_id"
    )
    joined_df = pin(
        lookup_join(
            unmatched_df,
            headers_df.withColumnRenamed("entered_at", "header_entered_at"),
            ["order_id"],
            "left",
        )
    )

    def update_pending_lines() -> None:
        if metrics["ranges"]:
            draft.rewrite(
                pending_table,
                metrics["ranges"],
                lambda df: unseen(df, ready_df, ["order_line_id"]),
            )
        draft.append(pending_table, joined_df.filter("header_entered_at IS NULL"))

    matched_df = joined_df.filter("header_entered_at IS NOT NULL").selectExpr(
        *(f.expression for f in MATCHED_LINES.fields)
    )
    run_concurrently(
        spark,
        {
            "matched": partial(draft.append, MATCHED_LINES.name, matched_df),
            "early": update_pending_lines,
        },
    )
