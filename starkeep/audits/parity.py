"""Read-only comparison of two warehouses by business content, ignoring surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.locations import read_sales_tables
from starkeep.models.sales import SALES
from starkeep.operators.joins import lookup_join
from starkeep.operators.versions import get_current_members
from starkeep.runtime.frames import (
    aggregate,
    count_table_rows,
    repartition_for_aggregation,
    union_by_name,
)
from starkeep.schema.star import CALENDAR, Frames, StarModel


def compare_warehouses(
    spark: SparkSession, stored_location: str, rebuilt_location: str
) -> DataFrame:
    """Return one row per table and natural key where two sales warehouses differ, or no rows if they match.

    Current versions are matched by business key, dates by date key and facts by order line.
    `difference` is the first applicable value of only_stored, only_rebuilt, repeated and changed.
    Changed rows also list `changed_columns`. Surrogate keys, validity intervals and ledgers are not compared.
    """
    releases = [
        read_sales_tables(spark, location)
        for location in (stored_location, rebuilt_location)
    ]
    stored, rebuilt = (to_natural_key_tables(SALES, tables) for tables in releases)
    counts = union_by_name(
        count_table_rows({name: tables[name] for name in stored}) for tables in releases
    )
    row_count_by_table = dict(
        aggregate(counts, ["table_name"], "sum(row_count)").collect()
    )
    return union_by_name(
        diff_tables(stored[name], rebuilt[name], row_count_by_table[name]).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in stored
    )


def to_natural_key_tables(model: StarModel, tables: Frames) -> dict[str, DataFrame]:
    """Return each table with its natural key first. Facts reference dimensions by business key, null if unmatched."""
    fact, facts = model.fact, tables[model.fact.name]
    for dim in model.dimensions:
        facts = lookup_join(
            facts,
            tables[dim.table.name].select(dim.key, dim.business_key),
            [dim.key],
            "left",
        )
    value_columns = [
        CALENDAR.key,
        *(field.name for field in fact.measures),
        *(dim.business_key for dim in model.dimensions),
    ]
    members = {
        dim.table.name: get_current_members(dim, tables[dim.table.name])
        for dim in model.dimensions
    }
    return members | {
        CALENDAR.name: tables[CALENDAR.name],
        fact.name: facts.select(*fact.grain_columns, *value_columns),
    }


def diff_tables(stored: DataFrame, rebuilt: DataFrame, row_count: int = 0) -> DataFrame:
    """Diff two tables keyed by their first column, using one aggregation to avoid join fan-out on duplicate keys.

    Pass the approximate combined `row_count` to keep the number of keys per task bounded as the tables grow.
    """
    natural_key, *value_columns = stored.columns
    combined = stored.selectExpr("*", "true AS is_stored").union(
        rebuilt.selectExpr("*", "false")
    )
    column_diff_exprs = ", ".join(
        f"IF(max(IF(is_stored, {name}, NULL)) <=> max(IF(is_stored, NULL, {name})), NULL, '{name}')"
        for name in sorted(value_columns)
    )
    key_summary = aggregate(
        repartition_for_aggregation(combined, [natural_key], row_count),
        [f"{natural_key} AS natural_id"],
        "count_if(is_stored) AS stored_rows",
        "count_if(NOT is_stored) AS rebuilt_rows",
        f"concat_ws(',', {column_diff_exprs}) AS differing",
    )
    difference_expr = """CASE WHEN rebuilt_rows = 0 THEN 'only_stored'
                         WHEN stored_rows = 0 THEN 'only_rebuilt'
                         WHEN stored_rows > 1 OR rebuilt_rows > 1 THEN 'repeated'
                         WHEN differing <> '' THEN 'changed' END AS difference"""
    differences = key_summary.selectExpr("*", difference_expr).filter(
        "difference IS NOT NULL"
    )
    changed_columns_expr = (
        "IF(difference = 'changed', differing, NULL) AS changed_columns"
    )
    return differences.selectExpr(
        "natural_id", "difference", "stored_rows", "rebuilt_rows", changed_columns_expr
    )
