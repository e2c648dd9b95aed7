"""Approximate aggregations using mergeable sketches, whose size does not depend on the data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starkeep.functions.money import MONEY_TYPE
from starkeep.locations import (
    read_sales_source,
    read_sales_tables,
    join_sales_dimensions,
)
from starkeep.models.sales import ORDER_SOURCES
from starkeep.runtime.frames import aggregate, union_by_name

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_REGISTER_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Doubles retain cent precision below this magnitude.
_EXACT_AS_DOUBLE = 10**13
# Number of intermediate tasks that merge the scan tasks' sketches before the final merge.
_MERGE_TASKS = 256


def approx_active_customers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the number of distinct customers who bought each product, per year and overall.

    Sketches are built once per product and year, then merged for the coarser grains.
    """
    sales_df = join_sales_dimensions(
        read_sales_tables(spark, location),
        dim_date=["year_number"],
        dim_customer=["customer_id"],
        dim_product=["sku_number"],
    )
    grain = ["sku_number", "year_number"]
    sketches_df = aggregate(
        sales_df,
        grain,
        "count(*) AS facts",
        f"hll_sketch_agg(customer_id, {_REGISTER_BITS}) AS buyers",
    )
    measures = [
        "elt(int(grouping_id()) + 1, 'product_year', 'product', 'year', 'total') AS grain",
        "sum(facts) AS fact_count",
        "hll_sketch_estimate(hll_union_agg(buyers)) AS customers",
    ]
    estimates_df = sketches_df.cube(*grain).agg(*map(expr, measures))
    return estimates_df.filter("fact_count > 0").selectExpr("grain", "* EXCEPT (grain)")


def estimate_amount_quantiles(
    df: DataFrame, group_cols: list[str], amount_col: str
) -> DataFrame:
    """Return each group's `fact_count` and the approximate `p50`, `p90` and `p99` of a money column.

    Every estimate is an amount that occurs in the group. The sketch uses doubles, so estimates too
    large to retain cent precision are joined back to the few large amounts to recover exact values.
    """
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    keyed_df = df.selectExpr(
        f"struct({', '.join(group_cols)}) AS _group", f"{amount_col} AS amount"
    )
    estimates_df = aggregate(
        keyed_df,
        ["_group"],
        "count(*) AS fact_count",
        f"percentile_approx(double(amount), array({probabilities}), {_QUANTILE_ACCURACY}) AS estimates",
    ).selectExpr("_group", "fact_count", "posexplode(estimates) AS (level, estimate)")
    large_amounts_df = keyed_df.filter(
        f"amount >= {_EXACT_AS_DOUBLE} OR amount <= -{_EXACT_AS_DOUBLE}"
    )
    exact_amounts_df = aggregate(
        large_amounts_df,
        ["_group", "double(amount) AS estimate"],
        "min(amount) AS exact",
    )
    quantile_expr = f"coalesce(exact, try_cast(estimate AS {MONEY_TYPE}))"
    return aggregate(
        estimates_df.join(exact_amounts_df, ["_group", "estimate"], "left"),
        ["_group", "fact_count"],
        *(
            f"max(IF(level = {i}, {quantile_expr}, NULL)) AS {name}"
            for i, name in enumerate(_QUANTILES)
        ),
    ).selectExpr("_group.*", "fact_count", *_QUANTILES)


def approx_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median and upper quantiles of order-line sales per year and customer category."""
    sales_df = join_sales_dimensions(
        read_sales_tables(spark, location),
        dim_date=["year_number"],
        dim_customer=["customer_category_name"],
    )
    return estimate_amount_quantiles(
        sales_df, ["year_number", "customer_category_name"], "sales_amount"
    )


def find_hot_keys(keys_df: DataFrame, share: float) -> DataFrame:
    """Return every `key_value` that accounts for at least `share` of the rows of its `column_name`.

    Keys below half that threshold are never returned. Frequent-item sketches are built in a single
    pass, so the raw keys are never shuffled.
    """
    max_items_tracked = math.ceil(20 / share)
    partial_sketches_df = aggregate(
        keys_df.filter("key_value IS NOT NULL").selectExpr(
            "*", f"pmod(spark_partition_id(), {_MERGE_TASKS}) AS merger"
        ),
        ["column_name", "merger"],
        "count(*) AS total_rows",
        f"approx_top_k_accumulate(key_value, {max_items_tracked}) AS sketch",
    )
    merged_sketches_df = aggregate(
        partial_sketches_df,
        ["column_name"],
        "sum(total_rows) AS total_rows",
        f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)})) AS (key_value, estimated_rows)"
    estimates_df = merged_sketches_df.selectExpr(
        "column_name", top_k_expr, "total_rows"
    )
    # Filter midway between share / 2 and share, leaving a margin larger than the sketch's error.
    return estimates_df.filter(f"estimated_rows >= {0.75 * share} * total_rows")


def approx_hot_keys(
    spark: SparkSession, location: str, share: float = 0.01
) -> DataFrame:
    """Find hot customer, salesperson and product keys in the source, which skew shuffles during a load."""
    source = read_sales_source(spark, location, ORDER_SOURCES)
    table_by_column = {
        "customer_id": "sales_orders",
        "salesperson_person_id": "sales_orders",
        "stock_item_id": "order_lines",
    }
    keys_df = union_by_name(
        source[table].selectExpr(f"'{column}' AS column_name", f"{column} AS key_value")
        for column, table in table_by_column.items()
    )
    return find_hot_keys(keys_df, share)
