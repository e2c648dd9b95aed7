"""Wholesale sales star schema: one fact per order line, by customer, salesperson, product and date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starkeep.functions.money import MONEY_TYPE, amount_overflows, line_amount
from starkeep.functions.text import last_name
from starkeep.operators.joins import lookup_join, deduplicate_by_key
from starkeep.schema.star import Dimension, Fact, Frames, StarModel
from starkeep.schema.tables import Field, Rule, Table

SALES_AMOUNT_EXPR = line_amount("quantity", "unit_price")

_SNAPSHOT_AT = Field("snapshot_at", "timestamp_ntz")
_ENTERED_AT = Field("entered_at", "timestamp_ntz")
_CUSTOMER_NAME = Field("customer_name", "string", max_length=100)
_CATEGORY_NAME = Field("customer_category_name", "string", nullable=True, max_length=50)
_PERSON_NAME_LENGTH = 50
_PRODUCT_NAME_LENGTH = 255

# Source validation rules reflect the warehouse's constraints; rows that violate one are quarantined.
CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", "bigint"),
        _CUSTOMER_NAME,
        Field("customer_category_id", "bigint", nullable=True),
        _SNAPSHOT_AT,
    ),
)
CUSTOMER_CATEGORIES = Table(
    "customer_categories",
    (Field("customer_category_id", "bigint"), _CATEGORY_NAME, _SNAPSHOT_AT),
)
PEOPLE = Table(
    "people",
    (
        Field("person_id", "bigint"),
        Field("full_name", "string", max_length=_PERSON_NAME_LENGTH),
        Field("is_salesperson", "boolean", nullable=True),
        _SNAPSHOT_AT,
    ),
    checked_where="is_salesperson",
)
STOCK_ITEMS = Table(
    "stock_items",
    (
        Field("stock_item_id", "bigint"),
        Field("stock_item_name", "string", max_length=_PRODUCT_NAME_LENGTH),
        _SNAPSHOT_AT,
    ),
)
SALES_ORDERS = Table(
    "sales_orders",
    (
        Field("order_id", "bigint"),
        Field("customer_id", "bigint", nullable=True),
        Field("salesperson_person_id", "bigint", nullable=True),
        Field("order_date", "date"),
        _ENTERED_AT,
    ),
)
ORDER_LINES = Table(
    "order_lines",
    (
        Field("order_line_id", "bigint"),
        Field("order_id", "bigint", nullable=True),
        Field("stock_item_id", "bigint", nullable=True),
        Field("quantity", "int"),
        Field("unit_price", MONEY_TYPE),
        _ENTERED_AT,
    ),
    checks=(Rule("amount", "overflow", amount_overflows("quantity", "unit_price")),),
)

ORDER_SOURCES = (SALES_ORDERS.name, ORDER_LINES.name)
LINE_DETAIL_COLUMNS = (
    "order_line_id",
    "order_id",
    "stock_item_id AS sku_number",
    "quantity",
    "unit_price",
)


def customer_members(source: Frames) -> DataFrame:
    """Denormalize the category name into customers. Customers without a matching category are excluded."""
    categories = source["customer_categories"].distinct()
    return lookup_join(
        source["customers"], categories, ["customer_category_id", "snapshot_at"]
    )


def salesperson_members(source: Frames) -> DataFrame:
    """Return the people flagged as salespeople."""
    salespeople = source["people"].filter("is_salesperson")
    return salespeople.selectExpr(
        "person_id AS salesperson_id", "full_name AS employee_full_name", "snapshot_at"
    )


def product_members(source: Frames) -> DataFrame:
    """Return stock items with columns renamed to match the product dimension."""
    items = source["stock_items"]
    return items.selectExpr(
        "stock_item_id AS sku_number", "stock_item_name AS product_name", "snapshot_at"
    )


def get_order_headers(orders: DataFrame) -> DataFrame:
    """Return deduplicated order headers with the columns that order lines inherit."""
    headers = orders.selectExpr(
        "order_id",
        "customer_id",
        "salesperson_person_id AS salesperson_id",
        "order_date",
    )
    return deduplicate_by_key(headers, ["order_id"])


def get_order_details(lines: DataFrame) -> DataFrame:
    """Return order lines deduplicated by `order_line_id`."""
    return deduplicate_by_key(lines.selectExpr(*LINE_DETAIL_COLUMNS), ["order_line_id"])


def join_lines_to_headers(source: Frames) -> DataFrame:
    """Inner-join deduplicated order lines to their headers, adding the customer, salesperson and order date."""
    return lookup_join(
        get_order_details(source["order_lines"]),
        get_order_headers(source["sales_orders"]),
        ["order_id"],
    )


def line_copies_with_headers(source: Frames) -> DataFrame:
    """Like `join_lines_to_headers`, but saves a shuffle by leaving line deduplication to the load's key assignment."""
    return lookup_join(
        source["order_lines"].selectExpr(*LINE_DETAIL_COLUMNS),
        get_order_headers(source["sales_orders"]),
        ["order_id"],
    )


CUSTOMER = Dimension(
    name="customer",
    dim_id=1,
    business_key="customer_id",
    attributes=(_CUSTOMER_NAME, _CATEGORY_NAME),
    sources=(CUSTOMERS.name, CUSTOMER_CATEGORIES.name),
    members=customer_members,
)
SALESPERSON = Dimension(
    name="salesperson",
    dim_id=2,
    business_key="salesperson_id",
    attributes=(
        Field(
            "employee_last_name",
            "string",
            nullable=True,
            max_length=_PERSON_NAME_LENGTH,
            formula=last_name("employee_full_name"),
        ),
        Field("employee_full_name", "string", max_length=_PERSON_NAME_LENGTH),
    ),
    sources=(PEOPLE.name,),
    members=salesperson_members,
)
PRODUCT = Dimension(
    name="product",
    dim_id=3,
    business_key="sku_number",
    attributes=(Field("product_name", "string", max_length=_PRODUCT_NAME_LENGTH),),
    sources=(STOCK_ITEMS.name,),
    members=product_members,
)

SALES = StarModel(
    sources=(
        CUSTOMERS,
        CUSTOMER_CATEGORIES,
        PEOPLE,
        STOCK_ITEMS,
        SALES_ORDERS,
        ORDER_LINES,
    ),
    dimensions=(CUSTOMER, SALESPERSON, PRODUCT),
    fact=Fact(
        name="fact_sales",
        grain=(Field("order_line_id", "bigint"),),
        measures=(
            Field("quantity", "int"),
            Field("unit_price", MONEY_TYPE),
            Field("sales_amount", MONEY_TYPE, formula=SALES_AMOUNT_EXPR),
        ),
        day="order_date",
        rows=line_copies_with_headers,
        days=lambda source: source["sales_orders"],
        checks=(
            Rule("sales_amount", "amount", "sales_amount <> quantity * unit_price"),
        ),
        grain_source=ORDER_LINES.name,
    ),
)

FACT_TABLE = SALES.fact.name
DIMENSION_TABLES = tuple(dimension.table.name for dimension in SALES.dimensions)
