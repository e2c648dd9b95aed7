"""Dry runs of the streaming jobs. Each replays full extracts in several micro-batches, with one restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.functions.dates import format_timestamp
from starkeep.locations import read_sales_source
from starkeep.models.sales import (
    DIMENSION_TABLES,
    FACT_TABLE,
    ORDER_LINES,
    PRODUCT,
    SALES,
    SALES_ORDERS,
    STOCK_ITEMS,
)
from starkeep.operators.facts import star_join
from starkeep.operators.versions import VALIDITY_AS_TEXT
from starkeep.plans.refresh import refresh_warehouse
from starkeep.streaming import facts, matching, totals
from starkeep.streaming.replay import replay
from starkeep.streaming.snapshots import SnapshotHistory
from starkeep.trials.workspace import copy_warehouse, create_empty_warehouse
from starkeep.warehouse.releases import Warehouse


def stream_fact_load(spark: SparkSession, location: str) -> DataFrame:
    """Stream the order lines into a copy of the fact table and return the appended facts."""
    clone, before = copy_warehouse(spark, location, [*DIMENSION_TABLES, FACT_TABLE])
    warehouse = Warehouse(spark, clone.location, facts.TABLES)
    orders = _read_orders(spark, location)
    replay(
        spark,
        location,
        [ORDER_LINES],
        lambda lines: facts.start_fact_stream(lines, orders, warehouse),
    )
    return (
        warehouse.latest()
        .written_since(before, FACT_TABLE)
        .selectExpr("order_line_id", "* EXCEPT (order_line_id)")
    )


def waiting_line_retry(spark: SparkSession, location: str) -> DataFrame:
    """Stream the order lines, refresh the non-fact tables, then retry the pending lines and return their outcomes."""
    clone, _ = copy_warehouse(spark, location)
    warehouse = Warehouse(spark, clone.location, facts.TABLES)
    orders = _read_orders(spark, location)
    replay(
        spark,
        location,
        [ORDER_LINES],
        lambda lines: facts.start_fact_stream(lines, orders, warehouse),
    )
    before = warehouse.latest()
    refresh_warehouse(
        spark, location, warehouse.location, with_facts=False
    ).raise_on_failure()
    facts.retry_pending_lines(orders, warehouse).raise_on_failure()

    after = warehouse.latest()
    pending_table = facts.PENDING_LINES.name
    dim_exprs = {
        dim.table.name: [f"{format_timestamp('valid_from')} AS {dim.name}_from"]
        for dim in SALES.dimensions
    }
    loaded = star_join(
        SALES, after.written_since(before, FACT_TABLE), after, **dim_exprs
    ).select(
        "order_line_id",
        "fact_sales_key",
        "date_key",
        "sales_amount",
        *(f"{dim.name}_from" for dim in SALES.dimensions),
    )
    pending_before = before[pending_table].selectExpr(
        "order_line_id", "reason AS reason_before"
    )
    pending_after = after[pending_table].selectExpr(
        "order_line_id", "reason AS reason_after"
    )
    return pending_before.join(pending_after, "order_line_id", "left").join(
        loaded, "order_line_id", "left"
    )


def stream_order_line_match(spark: SparkSession, location: str) -> DataFrame:
    """Join the order header and order line streams and return the matched lines."""
    warehouse = create_empty_warehouse(spark, matching.TABLES)
    tables = [SALES_ORDERS, ORDER_LINES]
    replay(
        spark,
        location,
        tables,
        lambda orders, lines: matching.start_matching(orders, lines, warehouse),
    )
    return warehouse.latest()[matching.MATCHED_LINES.name]


def stream_snapshot_history(spark: SparkSession, location: str) -> DataFrame:
    """Stream the stock item snapshots and return the resulting product history."""
    products = SnapshotHistory(PRODUCT, STOCK_ITEMS)
    warehouse = create_empty_warehouse(spark, products.tables)
    replay(
        spark, location, [STOCK_ITEMS], lambda items: products.start(items, warehouse)
    )
    products.seal(warehouse)
    history = warehouse.latest()[products.history.name]
    return history.selectExpr(
        "sku_number", *VALIDITY_AS_TEXT, "is_current", "product_name"
    )


def stream_daily_product_sales(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate the order line stream by order date and product and return the totals."""
    warehouse = create_empty_warehouse(spark, totals.TABLES)
    orders = _read_orders(spark, location)
    replay(
        spark,
        location,
        [ORDER_LINES],
        lambda lines: totals.start_daily_totals(lines, orders, warehouse),
    )
    return totals.get_daily_totals(warehouse.latest())


def _read_orders(spark: SparkSession, location: str) -> DataFrame:
    return read_sales_source(spark, location, [SALES_ORDERS.name])[SALES_ORDERS.name]
