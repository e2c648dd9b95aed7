"""Synthetic shop data with one salesperson and one product, for tracing individual rows through a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from starkeep.models.sales import SALES
from starkeep.runtime.frames import create_local_df
from starkeep.sources.extracts import Extracts
from starkeep.warehouse.releases import Warehouse
from tests.support import rows_of

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))
ORDER_DAY = date(2023, 12, 24)
PRICE = Decimal("19.99")


def make_order_line(
    line_id: int,
    customer_id: int,
    quantity: int | None = 3,
    price: Decimal | None = PRICE,
) -> tuple:
    """Build an order line row. Each customer has one order, whose ID equals the customer ID."""
    return line_id, customer_id, 1, quantity, price, JANUARY


def make_shop_rows(
    snapshot_ts: datetime,
    customers: Mapping[int, str | None],
    order_lines: Sequence[tuple] = (),
) -> dict[str, list]:
    return {
        "customers": [
            (customer_id, name, 1, snapshot_ts)
            for customer_id, name in customers.items()
        ],
        "customer_categories": [(1, "Retail", snapshot_ts)],
        "people": [(1, "Kim Lee", True, snapshot_ts)],
        "stock_items": [(1, "Rope", snapshot_ts)],
        "sales_orders": [
            (customer_id, customer_id, 1, ORDER_DAY, JANUARY)
            for customer_id in range(5)
        ],
        "order_lines": list(order_lines),
    }


def make_extracts(spark: SparkSession, rows: Mapping[str, Sequence[tuple]]) -> Extracts:
    source_dfs = {
        table.name: create_local_df(spark, rows[table.name], table.ddl)
        for table in SALES.sources
    }
    return Extracts(SALES.sources, source_dfs)


def collect_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {name: rows_of(df) for name, df in warehouse.latest().items()}
