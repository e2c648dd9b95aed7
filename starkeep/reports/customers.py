"""Reports on customers over time. Customers are identified by business key, across all dimension versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.functions.dates import month_index
from starkeep.functions.money import cast_to_total_type
from starkeep.locations import (
    read_sales_source,
    join_sales_partial_sums,
    read_sales_tables,
)
from starkeep.operators.components import find_connected_components
from starkeep.operators.joins import lookup_join
from starkeep.runtime.frames import aggregate, union_by_name
from starkeep.runtime.scratch import pin
from starkeep.warehouse.releases import Release


def get_dated_purchases(tables: Release) -> DataFrame:
    """Return partially aggregated fact counts and amounts with their `customer_id` and `calendar_date`."""
    return join_sales_partial_sums(
        tables, dim_date=["calendar_date"], dim_customer=["customer_id"]
    )


def customer_trailing_sales(
    spark: SparkSession, location: str, days: int = 90
) -> DataFrame:
    """Return each customer's daily sales, sales over the trailing `days` calendar days, and lifetime sales.

    The windows run over daily totals, so the largest customer has at most one row per calendar day.
    """
    purchases_df = get_dated_purchases(read_sales_tables(spark, location))
    daily_df = aggregate(
        purchases_df, ["customer_id", "calendar_date"], "sum(sales_amount) AS sales"
    )
    customer_window = "PARTITION BY customer_id ORDER BY day"
    # Two expanding window frames each cost one addition per row; a sliding frame would be recomputed for every row.
    cumulative_df = daily_df.selectExpr(
        "*", "unix_date(calendar_date) AS day"
    ).selectExpr(
        "*",
        f"sum(sales) OVER ({customer_window} ROWS UNBOUNDED PRECEDING) AS lifetime",
        f"sum(sales) OVER ({customer_window} RANGE BETWEEN UNBOUNDED PRECEDING AND {int(days)} PRECEDING) AS expired",
        f"day - lag(day) OVER ({customer_window}) AS days_since_previous",
    )
    return cumulative_df.selectExpr(
        "customer_id",
        "calendar_date",
        f"{cast_to_total_type('sales')} AS day_sales",
        f"{cast_to_total_type('lifetime - coalesce(expired, 0)')} AS trailing_sales",
        f"{cast_to_total_type('lifetime')} AS lifetime_sales",
        "days_since_previous",
    )


def customer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by month of first purchase."""
    tables = read_sales_tables(spark, location)
    sales_df = join_sales_partial_sums(
        tables,
        dim_date=["trunc(calendar_date, 'month') AS month"],
        dim_customer=["customer_id"],
    )
    active_months_df = sales_df.select("customer_id", "month").distinct()
    cohort_counts_df = aggregate(
        active_months_df.selectExpr(
            "month", "min(month) OVER (PARTITION BY customer_id) AS cohort_month"
        ),
        [
            "cohort_month",
            f"{month_index('month')} - {month_index('cohort_month')} AS months_since",
        ],
        "count(*) AS active_customers",
    )
    # Every customer is active in the cohort's first month, so the maximum count is the cohort size.
    with_cohort_size_df = cohort_counts_df.selectExpr(
        "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
    )
    return with_cohort_size_df.selectExpr(
        "*", "active_customers / cohort_size AS retention"
    )


def find_alias_groups(names_df: DataFrame) -> DataFrame:
    """Group `customer_id` values linked by a shared `customer_name`, directly or transitively.

    Each shared name is represented by its lowest customer id. Only customers with several shared names
    create edges between these ids, so a name shared by millions does not enlarge the graph to traverse.
    """
    distinct_names_df = (
        names_df.selectExpr("customer_id", "trim(customer_name) AS name")
        .filter("name <> ''")
        .distinct()
    )
    shared_names_df = aggregate(
        distinct_names_df,
        ["name"],
        "min(customer_id) AS anchor",
        "count(*) AS carriers",
    ).filter("carriers > 1")
    anchors_df = pin(
        lookup_join(distinct_names_df, shared_names_df, ["name"]).select(
            "customer_id", "anchor"
        )
    )
    customer_nodes_df = aggregate(anchors_df, ["customer_id"], "min(anchor) AS node")
    edges_df = (
        lookup_join(anchors_df, customer_nodes_df, ["customer_id"])
        .filter("anchor > node")
        .selectExpr("anchor AS high", "node AS low")
    )

    components_df = lookup_join(
        customer_nodes_df, find_connected_components(edges_df), ["node"], "left"
    )
    groups_df = components_df.selectExpr(
        "customer_id", "coalesce(root, node) AS group_id"
    )
    with_group_size_df = lookup_join(
        groups_df,
        aggregate(groups_df, ["group_id"], "count(*) AS group_size"),
        ["group_id"],
    )
    all_customers_df = (
        names_df.select("customer_id")
        .distinct()
        .join(with_group_size_df, "customer_id", "left")
    )
    return all_customers_df.selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def customer_alias_groups(
    spark: SparkSession, location: str, source_location: str | None = None
) -> DataFrame:
    """Group potential duplicate customers that share a name in any version or snapshot."""
    warehouse_df = read_sales_tables(spark, location)["dim_customer"]
    source_df = read_sales_source(spark, source_location or location, ["customers"])[
        "customers"
    ]
    return find_alias_groups(
        union_by_name(
            df.select("customer_id", "customer_name")
            for df in (warehouse_df, source_df)
        )
    )
