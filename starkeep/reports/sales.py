"""Sales by day, week, category and salesperson."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from starkeep.functions.dates import date_key
from starkeep.functions.money import cast_to_total_type, safe_divide, total
from starkeep.locations import (
    filter_sales_by_date_range,
    read_sales_source,
    join_sales_partial_sums,
    read_sales_tables,
    join_sales_dimensions,
)
from starkeep.models.sales import ORDER_SOURCES, SALES, join_lines_to_headers
from starkeep.operators.facts import star_join
from starkeep.operators.joins import lookup_join
from starkeep.operators.ordered import scan
from starkeep.runtime.frames import aggregate
from starkeep.runtime.scratch import pin
from starkeep.schema.star import Frames

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def denormalise_sales(tables: Frames) -> DataFrame:
    """Join each fact to its date and to the names from the dimension versions assigned at load time."""
    return join_sales_dimensions(
        tables,
        dim_date=["calendar_date"],
        dim_salesperson=["employee_full_name"],
        dim_product=["product_name"],
        dim_customer=["customer_name"],
    ).selectExpr(
        "fact_sales_key",
        "calendar_date",
        "customer_name",
        "employee_full_name",
        "product_name",
        "quantity",
        "unit_price",
        "sales_amount",
    )


def sales_star(spark: SparkSession, location: str) -> DataFrame:
    """Return all sales with their date and their customer, salesperson and product names as of load time."""
    return denormalise_sales(read_sales_tables(spark, location))


def sales_star_between(
    spark: SparkSession, location: str, first_date_key: int, last_date_key: int
) -> DataFrame:
    """Return `sales_star` for an inclusive range of yyyymmdd keys, pruning fact partitions for other months."""
    return denormalise_sales(
        filter_sales_by_date_range(
            read_sales_tables(spark, location), first_date_key, last_date_key
        )
    )


def order_line_grain(spark: SparkSession, location: str) -> DataFrame:
    """Return the fact load's input: deduplicated order lines with the order's customer, salesperson and date key."""
    return join_lines_to_headers(
        read_sales_source(spark, location, ORDER_SOURCES)
    ).selectExpr(
        "order_line_id",
        "order_id",
        *(dim.business_key for dim in SALES.dimensions),
        f"{date_key('order_date')} AS date_key",
        *(measure.expression for measure in SALES.fact.measures),
    )


def sales_calendar_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up sales by month, quarter and year, with a grand total. Facts are pre-aggregated by day."""
    tables = read_sales_tables(spark, location)
    rollup_cols = ["year_number", "quarter_number", "month_number"]
    daily_sales = aggregate(
        tables["fact_sales"],
        ["date_key"],
        "count(*) AS facts",
        "sum(quantity) AS quantity",
        "sum(sales_amount) AS sales",
    )
    measures = [
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS grain",
        "sum(facts) AS fact_count",
        "sum(quantity) AS total_quantity",
        f"{total('sales')} AS total_sales",
        "count(*) AS sales_days",
    ]
    sales_rollup = (
        star_join(SALES, daily_sales, tables, dim_date=rollup_cols)
        .rollup(*rollup_cols)
        .agg(*map(expr, measures))
    )
    return sales_rollup.filter("sales_days > 0").selectExpr("grain", "* EXCEPT (grain)")


def weekly_category_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return sales by customer category and calendar week, pivoted by weekday."""
    sales = join_sales_partial_sums(
        read_sales_tables(spark, location),
        dim_date=["year_number", "week_number", "weekday_number"],
        dim_customer=["customer_category_name"],
    )
    return aggregate(
        sales,
        ["year_number", "week_number", "customer_category_name"],
        *(
            f"{total('sales_amount', f'weekday_number = {number}')} AS {day}"
            for number, day in enumerate(WEEKDAYS, 1)
        ),
        f"{total('sales_amount')} AS week_sales",
    )


def sales_as_loaded_and_current(spark: SparkSession, location: str) -> DataFrame:
    """Return sales by customer category as loaded, restated to current categories, and for current versions only.

    The last measure shows how much a star query undercounts when it filters on `is_current`.
    """
    tables = read_sales_tables(spark, location)
    sales_by_version = aggregate(
        tables["fact_sales"], ["customer_key"], "sum(sales_amount) AS sales"
    )
    sales_as_loaded = star_join(
        SALES,
        sales_by_version,
        tables,
        dim_customer=["customer_id", "customer_category_name", "is_current"],
    )
    current_categories = aggregate(
        tables["dim_customer"].filter("is_current"),
        ["customer_id"],
        "max(struct(customer_key, customer_category_name AS category)) AS today",
    )
    category_transitions = aggregate(
        lookup_join(sales_as_loaded, current_categories, ["customer_id"], "left"),
        [
            "customer_category_name AS loaded",
            "IF(today IS NULL, customer_category_name, today.category) AS present",
        ],
        "sum(sales) AS sales",
        "sum(IF(is_current, sales, 0)) AS current_sales",
    )
    return aggregate(
        category_transitions.selectExpr(
            "*",
            "stack(2, loaded, true, present, false) AS (customer_category_name, as_loaded)",
        ),
        ["customer_category_name"],
        f"{total('sales', 'as_loaded')} AS sales_as_loaded",
        f"{total('sales', 'NOT as_loaded')} AS sales_restated",
        f"{total('current_sales', 'as_loaded')} AS sales_current_only",
    )


def salesperson_quarter_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Rank salespeople by quarterly sales, combining each person's dimension versions under their latest name.

    Ranks are computed over each quarter's distinct totals, so any number of tied salespeople share a rank.
    """
    tables = read_sales_tables(spark, location)
    quarter_cols = ["year_number", "quarter_number"]
    sales = join_sales_partial_sums(
        tables, dim_date=quarter_cols, dim_salesperson=["salesperson_id"]
    )
    measures = ("sum(fact_count) AS fact_count", "sum(sales_amount) AS total_sales")
    totals = pin(aggregate(sales, [*quarter_cols, "salesperson_id"], *measures))
    distinct_totals = aggregate(
        totals, [*quarter_cols, "total_sales"], "count(*) AS tied"
    )
    ranks = scan(
        distinct_totals,
        within=quarter_cols,
        order_by=[desc("total_sales")],
        sums={"as_good": "tied"},
    )
    latest_names = aggregate(
        tables["dim_salesperson"],
        ["salesperson_id"],
        "max_by(employee_full_name, struct(valid_from, salesperson_key)) AS employee_full_name",
    )
    ranked = lookup_join(totals, ranks, [*quarter_cols, "total_sales"])
    with_quarter_sales = lookup_join(
        ranked,
        aggregate(totals, quarter_cols, "sum(total_sales) AS quarter_sales"),
        quarter_cols,
    )
    return lookup_join(with_quarter_sales, latest_names, ["salesperson_id"]).selectExpr(
        *quarter_cols,
        "salesperson_id",
        "employee_full_name",
        "fact_count",
        f"{cast_to_total_type('total_sales')} AS total_sales",
        "as_good - tied + 1 AS sales_rank",
        f"{safe_divide('total_sales', 'quarter_sales')} AS sales_share",
    )
