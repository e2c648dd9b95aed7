"""Current, point-in-time and history reports on the SCD Type 2 customer, salesperson and product dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starkeep.functions.dates import ceil_to_date, epoch_seconds
from starkeep.functions.money import cast_to_total_type
from starkeep.locations import (
    read_sales_source,
    read_sales_tables,
    read_sales_versions,
    join_sales_dimensions,
)
from starkeep.models.sales import CUSTOMER, SALES, SALESPERSON, get_order_headers
from starkeep.operators.intervals import build_daily_timeline, join_as_of
from starkeep.operators.joins import lookup_join
from starkeep.operators.ordered import scan
from starkeep.operators.versions import (
    MEMBER_KEY,
    VALIDITY_AS_TEXT,
    union_dimension_versions,
    get_current_key_map,
    get_current_members,
    get_member_history,
)
from starkeep.runtime.frames import aggregate, union_by_name
from starkeep.schema.star import Dimension, Frames


def current_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return the current version of every customer."""
    return get_current_members(
        CUSTOMER, read_sales_tables(spark, location)["dim_customer"]
    )


def current_key_maps(spark: SparkSession, location: str) -> DataFrame:
    """Return each business key's surrogate key for new facts, and its number of current versions."""
    tables = read_sales_tables(spark, location)
    return union_by_name(
        get_current_key_map(dim, tables[dim.table.name]).selectExpr(
            f"'{dim.name}' AS dimension",
            f"{dim.business_key} AS business_id",
            f"{dim.key} AS surrogate_key",
            "current_versions",
        )
        for dim in SALES.dimensions
    )


def customer_history(
    spark: SparkSession, location: str, customer_id: int = 123
) -> DataFrame:
    """Return every version of one customer, numbered from oldest to newest."""
    return (
        get_member_history(
            CUSTOMER, read_sales_tables(spark, location)["dim_customer"], customer_id
        )
        .selectExpr(
            "version_number",
            "customer_key",
            "customer_id",
            *CUSTOMER.tracked,
            *VALIDITY_AS_TEXT,
            "is_current",
        )
        .orderBy("version_number")
    )


def version_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Compare each version with the previous one, reporting attribute changes and any validity gap or overlap."""
    with_previous_df = scan(
        read_sales_versions(spark, location).drop("is_current"),
        within=MEMBER_KEY,
        order_by=["valid_from", "valid_to", "surrogate_key"],
        sums={"version_number": "1"},
        previous={"before": "struct(valid_to, member_name, category_name)"},
    )
    gaps_df = with_previous_df.selectExpr(
        "*",
        f"{epoch_seconds('valid_from')} - {epoch_seconds('before.valid_to')} AS gap_seconds",
    )
    return gaps_df.selectExpr(
        "dimension",
        "surrogate_key",
        "business_id",
        "version_number",
        """CASE WHEN version_number = 1 THEN 'first' WHEN gap_seconds = 0 THEN 'continued'
                WHEN gap_seconds > 0 THEN 'restored' ELSE 'overlapping' END AS transition""",
        "gap_seconds",
        "IF(version_number > 1, NOT member_name <=> before.member_name, NULL) AS name_changed",
        "IF(version_number > 1, NOT category_name <=> before.category_name, NULL) AS category_changed",
    )


def members_in_force_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Count each dimension's members and versions that were valid at the start of each calendar month.

    To avoid a range join, each version emits +1 in its first month and -1 after its last. Running sums
    of the monthly deltas give the counts, so no window partition has more rows than there are months.
    """

    def ceil_to_month(timestamp_col: str) -> str:
        return f"date_add(last_day(date_sub({ceil_to_date(timestamp_col)}, 1)), 1)"

    tables = read_sales_tables(spark, location)
    intervals_df = union_dimension_versions(SALES.dimensions, tables).selectExpr(
        *MEMBER_KEY,
        f"{ceil_to_month('valid_from')} AS enters",
        f"{ceil_to_month('valid_to')} AS leaves",
    )
    deltas_df = intervals_df.filter("enters < leaves").selectExpr(
        *MEMBER_KEY, "stack(2, enters, 1, leaves, -1) AS (month_start, step)"
    )
    member_deltas_df = aggregate(
        deltas_df, [*MEMBER_KEY, "month_start"], "sum(step) AS step"
    ).selectExpr(
        "*",
        "sum(step) OVER (PARTITION BY business_id, dimension ORDER BY month_start) AS in_force",
    )
    dimension_names = ", ".join(f"'{dim.name}'" for dim in SALES.dimensions)
    months_df = tables["dim_date"].filter("day(calendar_date) = 1")
    event_dfs = [
        member_deltas_df.selectExpr(
            "dimension",
            "month_start",
            "step",
            "int(in_force > 0) - int(in_force > step) AS joined",
        ),
        months_df.selectExpr(
            f"explode(array({dimension_names})) AS dimension",
            "calendar_date AS month_start",
            "true AS shown",
        ),
    ]
    monthly_deltas_df = aggregate(
        union_by_name(event_dfs),
        ["dimension", "month_start"],
        "sum(step) AS step",
        "sum(joined) AS joined",
        "any(shown) AS shown",
    )
    cumulative_window = "OVER (PARTITION BY dimension ORDER BY month_start)"
    counts_df = monthly_deltas_df.selectExpr(
        "*",
        f"coalesce(sum(joined) {cumulative_window}, 0) AS members",
        f"coalesce(sum(step) {cumulative_window}, 0) AS versions",
    )
    return counts_df.filter("shown").selectExpr(
        "dimension", "month_start", "members", "versions"
    )


def order_versions_as_of(
    spark: SparkSession, location: str, source_location: str | None = None
) -> DataFrame:
    """Join each order to the customer and salesperson versions valid at the start of its order date."""
    tables = read_sales_tables(spark, location)
    orders_df = get_order_headers(
        read_sales_source(spark, source_location or location, ["sales_orders"])[
            "sales_orders"
        ]
    )
    dimensions = (CUSTOMER, SALESPERSON)
    for dim, timeline_df in _build_timelines(tables, dimensions).items():
        orders_df = join_as_of(orders_df, "order_date", timeline_df, [dim.business_key])
    return orders_df.drop(*(dim.business_key for dim in dimensions))


def fact_binding_drift(spark: SparkSession, location: str) -> DataFrame:
    """Find facts whose dimension version, assigned at load time, differs from the one valid on the order date.

    Each distinct (version, date) pair is checked once, and the results are joined back to the facts.
    """
    tables = read_sales_tables(spark, location)
    stack_args = ", ".join(f"'{dim.name}', {dim.key}" for dim in SALES.dimensions)
    fact_keys_df = join_sales_dimensions(tables, dim_date=["calendar_date"]).selectExpr(
        "fact_sales_key",
        "calendar_date",
        f"stack({len(SALES.dimensions)}, {stack_args}) AS (dimension, stored_key)",
    )
    join_keys = ["stored_key", "calendar_date", "dimension"]
    versions_df = union_dimension_versions(SALES.dimensions, tables)
    stored_versions_df = versions_df.selectExpr(
        "surrogate_key AS stored_key", *MEMBER_KEY, "member_name AS stored_name"
    )
    version_dates_df = lookup_join(
        fact_keys_df.select(join_keys).distinct(),
        stored_versions_df,
        ["stored_key", "dimension"],
    )
    timeline_df = build_daily_timeline(
        versions_df, MEMBER_KEY, "surrogate_key", ["member_name"]
    )
    mismatched_df = join_as_of(
        version_dates_df, "calendar_date", timeline_df, MEMBER_KEY
    ).filter("NOT surrogate_key <=> stored_key")
    mismatch_exprs = [
        "business_id",
        "surrogate_key AS as_of_key",
        "member_name <> stored_name AS name_differs",
    ]
    return lookup_join(
        fact_keys_df, mismatched_df.selectExpr(*join_keys, *mismatch_exprs), join_keys
    ).select(
        "fact_sales_key",
        "dimension",
        "business_id",
        "calendar_date",
        "stored_key",
        "as_of_key",
        "name_differs",
    )


def versions_with_sales(tables: Frames) -> DataFrame:
    """Return every version of the three dimensions, with the `fact_count` and `total_sales` of facts referencing it."""
    stack_args = ", ".join(f"{dim.key}, '{dim.name}'" for dim in SALES.dimensions)
    join_keys = ["surrogate_key", "dimension"]
    unpivot_expr = (
        f"stack({len(SALES.dimensions)}, {stack_args}) AS (surrogate_key, dimension)"
    )
    unpivoted_df = tables[SALES.fact.name].selectExpr("sales_amount", unpivot_expr)
    totals_df = aggregate(
        unpivoted_df, join_keys, "count(*) AS facts", "sum(sales_amount) AS sales"
    )
    versions_df = union_dimension_versions(SALES.dimensions, tables)
    return versions_df.join(totals_df, join_keys, "left").selectExpr(
        *versions_df.columns,
        "coalesce(facts, 0) AS fact_count",
        f"{cast_to_total_type('coalesce(sales, 0)')} AS total_sales",
    )


def _build_timelines(
    tables: Frames, dimensions: Sequence[Dimension]
) -> dict[Dimension, DataFrame]:
    """Build each dimension's daily timeline with its tracked attributes, all in a single job."""
    attribute_cols = ["member_name", "category_name"]
    timeline_df = build_daily_timeline(
        union_dimension_versions(dimensions, tables),
        MEMBER_KEY,
        "surrogate_key",
        attribute_cols,
    )
    return {
        dim: timeline_df.filter(f"dimension = '{dim.name}'").selectExpr(
            f"business_id AS {dim.business_key}",
            "from_day",
            "until_day",
            f"surrogate_key AS {dim.key}",
            *(
                f"{common_col} AS {dim_col}"
                for common_col, dim_col in zip(
                    attribute_cols, dim.tracked, strict=False
                )
            ),
        )
        for dim in dimensions
    }
