"""Test the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest

from starkeep.audits.integrity import audit_orphans
from starkeep.locations import read_sales_tables, join_sales_dimensions
from starkeep.operators import joins
from starkeep.reports import history, products, sales
from starkeep.runtime.frames import aggregate

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(
    spark, configure, plan_of, how
):
    configure(
        NO_BROADCAST_CONF
        | {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 7, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = aggregate(
        spark.range(1000).selectExpr("id div 2 AS key"), ["key"], "count(*) AS copies"
    )
    result_df = aggregate(
        joins.lookup_join(skewed_df, lookup_df, ["key"], how),
        ["key"],
        "max(hash(*)) AS digest",
    )
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_broadcast_is_forced_only_within_row_limit(spark, configure, plan_of):
    configure(NO_BROADCAST_CONF)
    limit = joins.MAX_BROADCAST_ROWS
    for row_count, strategy in (
        (limit, "BroadcastHashJoin"),
        (limit + 1, "SortMergeJoin"),
    ):
        assert strategy in plan_of(
            joins.lookup_join(
                spark.range(9),
                joins.broadcast_if_small(spark.range(9), row_count),
                ["id"],
            )
        )


def test_star_query_does_not_force_broadcast(
    spark, configure, plan_of, sample_location
):
    configure(NO_BROADCAST_CONF)
    assert "Broadcast" not in plan_of(sales.sales_star(spark, sample_location))


@pytest.mark.parametrize(
    ("limit", "is_summed_first"), [("10MB", False), ("1k", True), ("-1", True)]
)
def test_facts_are_aggregated_before_joining_large_dimension(
    spark, configure, plan_of, sample_location, limit, is_summed_first
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    plan = plan_of(products.product_year_over_year(spark, sample_location))
    assert bool(re.search(r"Keys \[3\]: \[product_key", plan)) == is_summed_first


def test_predicate_pushdown_and_column_pruning(spark, plan_of, sample_location):
    assert "EqualTo(customer_id,123)" in plan_of(
        history.customer_history(spark, sample_location)
    )
    assert "EqualTo(is_current,true)" in plan_of(
        history.current_customers(spark, sample_location)
    )
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        plan_of(sales.sales_calendar_rollup(spark, sample_location)),
    )
    assert "date_key:bigint,quantity:int,sales_amount:decimal(18,2)" in schemas


def test_key_filter_after_lookup_is_pushed_down_to_fact_scan(
    spark, plan_of, sample_location
):
    joined_df = join_sales_dimensions(
        read_sales_tables(spark, sample_location),
        dim_date=["calendar_date"],
        dim_product=["product_name"],
    )
    plan = plan_of(joined_df.filter("date_key = 20230301"))
    assert re.search(
        r"fact_sales.parquet\]\nPushedFilters: .*EqualTo\(date_key,20230301\)", plan
    )


def test_orphan_audit_scans_fact_table_once(spark, plan_of, sample_location):
    assert (
        plan_of(audit_orphans(spark, sample_location)).count("fact_sales.parquet") == 1
    )


def test_top_products_applies_partial_limit_before_shuffle(
    spark, plan_of, sample_location
):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(products.top_products_by_category(spark, sample_location)),
    )
