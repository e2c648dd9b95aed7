"""Sales by product, across all of a product's versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from starkeep.functions.money import cast_to_total_type, safe_divide, total
from starkeep.locations import (
    read_sales_source,
    join_sales_partial_sums,
    read_sales_tables,
)
from starkeep.operators.baskets import find_frequent_pairs
from starkeep.operators.ordered import scan
from starkeep.runtime.frames import aggregate
from starkeep.runtime.scratch import checkpoint_with_metrics


def top_products_by_category(
    spark: SparkSession, location: str, top_n: int = 10
) -> DataFrame:
    """Return the best-selling products for each customer category and year.

    Spark applies the rank limit in every task before the shuffle, which avoids shuffling entire categories.
    """
    sales_df = join_sales_partial_sums(
        read_sales_tables(spark, location),
        dim_date=["year_number"],
        dim_customer=["customer_category_name"],
        dim_product=["sku_number"],
    )
    group_cols = ["year_number", "customer_category_name"]
    totals_df = aggregate(
        sales_df,
        [*group_cols, "sku_number"],
        "sum(sales_amount) AS sales",
        "sum(quantity) AS total_quantity",
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY sales DESC, sku_number) AS sales_rank"
    ranked_df = totals_df.selectExpr(
        *group_cols,
        rank_expr,
        "sku_number",
        f"{cast_to_total_type('sales')} AS total_sales",
        "total_quantity",
    )
    return ranked_df.filter(f"sales_rank <= {int(top_n)}")


def product_year_over_year(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's monthly sales with a year-over-year comparison and year-to-date total.

    The windows run over monthly totals, so best-selling products do not skew the partitions.
    """
    tables = read_sales_tables(spark, location)
    sales_df = join_sales_partial_sums(
        tables, dim_date=["year_number", "month_number"], dim_product=["sku_number"]
    )
    group_cols = ["sku_number", "year_number", "month_number"]
    product_window = "PARTITION BY sku_number ORDER BY year_number * 12 + month_number"
    with_prior_year_df = aggregate(
        sales_df, group_cols, "sum(sales_amount) AS sales"
    ).selectExpr(
        "*",
        f"max(sales) OVER ({product_window} RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS prior",
    )
    year_to_date_expr = (
        "sum(sales) OVER (PARTITION BY sku_number, year_number ORDER BY month_number)"
    )
    return with_prior_year_df.selectExpr(
        *group_cols,
        f"{cast_to_total_type('sales')} AS total_sales",
        f"{cast_to_total_type('prior')} AS prior_year_sales",
        f"IF(prior > 0, {safe_divide('sales - prior', 'prior')}, NULL) AS growth",
        f"{cast_to_total_type(year_to_date_expr)} AS year_to_date_sales",
    )


def product_sales_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Rank all products by sales, including unsold ones, with the cumulative share of total sales."""
    tables = read_sales_tables(spark, location)
    version_totals_df = aggregate(
        tables["fact_sales"],
        ["product_key"],
        "count(*) AS facts",
        "sum(sales_amount) AS sales",
    )
    product_totals_df = aggregate(
        tables["dim_product"].join(version_totals_df, "product_key", "left"),
        ["sku_number"],
        "any(is_current) AS is_listed",
        "coalesce(sum(facts), 0) AS fact_count",
        f"{total('sales')} AS total_sales",
    )
    products_df, metrics = checkpoint_with_metrics(
        product_totals_df, sales=total("total_sales")
    )
    ranked_df = scan(
        products_df,
        order_by=[desc("total_sales"), "sku_number"],
        sums={"sales_rank": "1", "running_sales": "total_sales"},
    )
    return ranked_df.selectExpr(
        "*", f"{safe_divide('running_sales', str(metrics['sales']))} AS running_share"
    )


def products_ordered_together(spark: SparkSession, location: str) -> DataFrame:
    """Return product pairs that co-occur in at least two source orders, with their lift."""
    order_lines_df = read_sales_source(spark, location, ["order_lines"])["order_lines"]
    return find_frequent_pairs(
        order_lines_df.selectExpr("order_id AS basket", "stock_item_id AS item")
    ).selectExpr(
        "item_a",
        "item_b",
        "together AS orders_together",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "lift",
    )
