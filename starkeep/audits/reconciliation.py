"""Audits that reconcile the warehouse with its source.

Jobs that take a `location` read the extracts from the same location as the warehouse tables unless
`source_location` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.audits import codes
from starkeep.functions.dates import month_key
from starkeep.functions.money import cast_to_total_type, total
from starkeep.locations import read_sales_source, read_sales_tables
from starkeep.models.sales import (
    SALES_AMOUNT_EXPR,
    CUSTOMER,
    FACT_TABLE,
    ORDER_SOURCES,
    PRODUCT,
    join_lines_to_headers,
    product_members,
)
from starkeep.operators.joins import lookup_join, deduplicate_by_key
from starkeep.plans.facts import classify_unloaded_lines
from starkeep.runtime.frames import aggregate, union_by_name
from starkeep.schema.star import Dimension, Frames


def ineligible_salespeople(snapshot: Frames, tables: Frames) -> DataFrame:
    """Return current salesperson versions that are ineligible in a snapshot, as `missing` or `not_salesperson`."""
    people = aggregate(
        snapshot["people"],
        ["person_id AS salesperson_id"],
        "any(is_salesperson IS TRUE) AS eligible",
    )
    current_versions = lookup_join(
        tables["dim_salesperson"].filter("is_current"),
        people,
        ["salesperson_id"],
        "left",
    )
    reason_expr = "IF(eligible IS NULL, 'missing', 'not_salesperson') AS reason"
    return current_versions.filter("eligible IS NOT TRUE").selectExpr(
        "salesperson_key", "salesperson_id", "employee_full_name", reason_expr
    )


def uncovered_members(snapshot: Frames, tables: Frames) -> DataFrame:
    """Return customers and stock items in a raw snapshot that have no current version, including invalid rows."""

    def find_uncovered(
        dimension: Dimension, source_df: DataFrame, code: int
    ) -> DataFrame:
        inputs = [
            source_df.selectExpr(
                dimension.business_key,
                f"{dimension.tracked[0]} AS source_name",
                "true AS in_source",
            ),
            tables[dimension.table.name].selectExpr(
                dimension.business_key, "is_current"
            ),
        ]
        key_summary = aggregate(
            union_by_name(inputs),
            [f"{dimension.business_key} AS business_id"],
            "max(source_name) AS source_name",
            "count(is_current) > 0 AS has_history",
            "any(in_source) AND any(is_current) IS NOT TRUE AS uncovered",
        )
        return key_summary.filter("uncovered").selectExpr(
            f"'{dimension.name}' AS dimension",
            "business_id",
            f"{code} AS code",
            "source_name",
            "has_history",
        )

    customers = find_uncovered(
        CUSTOMER, snapshot["customers"], codes.UNCOVERED_CUSTOMER
    )
    return customers.union(
        find_uncovered(PRODUCT, product_members(snapshot), codes.UNCOVERED_PRODUCT)
    )


def audit_eligibility(
    spark: SparkSession, location: str, source_location: str | None = None
) -> DataFrame:
    """Return current salesperson versions for people who are not salespeople in the latest snapshot."""
    snapshot = read_sales_source(
        spark, source_location or location, ["people"]
    ).latest()
    return ineligible_salespeople(snapshot, read_sales_tables(spark, location))


def audit_coverage(
    spark: SparkSession, location: str, source_location: str | None = None
) -> DataFrame:
    """Return customers and products in the latest snapshot that have no current version."""
    snapshot = read_sales_source(
        spark, source_location or location, ["customers", "stock_items"]
    ).latest()
    return uncovered_members(snapshot, read_sales_tables(spark, location))


def unloaded_line_reasons(
    spark: SparkSession, location: str, source_location: str | None = None
) -> DataFrame:
    """Return each unloaded source order line with the reason, since the load skips lines silently."""
    source = read_sales_source(spark, source_location or location, ORDER_SOURCES)
    unloaded_lines = classify_unloaded_lines(source, read_sales_tables(spark, location))
    return unloaded_lines.selectExpr(
        "order_line_id", "reason", "order_date", "sales_amount AS amount"
    )


def fact_source_reconciliation(
    spark: SparkSession, location: str, source_location: str | None = None
) -> DataFrame:
    """Return facts whose source line was later updated or deleted, which an insert-only load does not detect."""
    lines = read_sales_source(spark, source_location or location, ["order_lines"])[
        "order_lines"
    ]
    current_lines = deduplicate_by_key(
        lines.selectExpr(
            "order_line_id",
            "quantity AS source_quantity",
            "unit_price AS source_unit_price",
        ),
        ["order_line_id"],
    ).selectExpr("*", "true AS still_there")
    joined = lookup_join(
        read_sales_tables(spark, location)[FACT_TABLE],
        current_lines,
        ["order_line_id"],
        "left",
    )
    difference_expr = cast_to_total_type(
        "IF(still_there, source_quantity * source_unit_price, 0) - sales_amount"
    )
    return joined.filter(
        "(quantity = source_quantity AND unit_price = source_unit_price) IS NOT TRUE"
    ).selectExpr(
        "fact_sales_key",
        "order_line_id",
        "IF(still_there, 'edited', 'deleted') AS problem",
        "quantity AS fact_quantity",
        "source_quantity",
        "unit_price AS fact_unit_price",
        "source_unit_price",
        f"{difference_expr} AS sales_difference",
    )


def monthly_control_totals(
    spark: SparkSession, location: str, source_location: str | None = None
) -> DataFrame:
    """Compare source and warehouse line counts and sales by order month. Facts with unmatched dates use month 0."""
    tables = read_sales_tables(spark, location)
    valid_lines = join_lines_to_headers(
        read_sales_source(spark, source_location or location, ORDER_SOURCES).screened()
    )
    daily_totals = aggregate(
        tables[FACT_TABLE],
        ["date_key"],
        "count(*) AS facts",
        "sum(sales_amount) AS loaded",
    )
    totals_with_dates = lookup_join(
        daily_totals, tables["dim_date"], ["date_key"], "left"
    )
    inputs = [
        valid_lines.selectExpr(
            f"{month_key('order_date')} AS month_key", f"{SALES_AMOUNT_EXPR} AS amount"
        ),
        totals_with_dates.selectExpr(
            f"coalesce({month_key('calendar_date')}, 0) AS month_key", "facts", "loaded"
        ),
    ]
    return aggregate(
        union_by_name(inputs),
        ["month_key"],
        "count(amount) AS source_lines",
        f"{total('amount')} AS source_sales",
        "coalesce(sum(facts), 0) AS fact_count",
        f"{total('loaded')} AS warehouse_sales",
    ).selectExpr(
        "*",
        f"{cast_to_total_type('source_sales - warehouse_sales')} AS sales_gap",
        "source_lines = fact_count AND source_sales = warehouse_sales AS balanced",
    )
