"""Readers for the sales warehouse and its source extracts, and common views over them."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starkeep.models.sales import FACT_TABLE, SALES
from starkeep.operators.facts import star_join, star_join_partial_sums
from starkeep.operators.versions import union_dimension_versions
from starkeep.schema.star import Frames
from starkeep.sources.extracts import Extracts, read_extracts
from starkeep.warehouse.releases import Release, Warehouse


def read_sales_tables(spark: SparkSession, location: str) -> Release:
    """Read the latest published sales release. Its tables form a consistent snapshot, even during a refresh."""
    return Warehouse(spark, location, SALES.tables).latest()


def read_sales_source(
    spark: SparkSession, location: str, table_names: Iterable[str] | None = None
) -> Extracts:
    """Read the named sales extracts, or all of them by default."""
    return read_extracts(spark, location, SALES.sources, table_names)


def read_sales_versions(spark: SparkSession, location: str) -> DataFrame:
    """Read the stored customer, salesperson and product versions, unioned into a common schema."""
    return union_dimension_versions(
        SALES.dimensions, read_sales_tables(spark, location)
    )


def filter_sales_by_date_range(
    tables: Release, first_date_key: int, last_date_key: int
) -> Frames:
    """Return the tables with facts filtered to an inclusive date key range, reading only its monthly partitions."""
    date_filter = f"date_key BETWEEN {first_date_key:d} AND {last_date_key:d}"
    months = (
        tables["dim_date"]
        .filter(date_filter)
        .selectExpr(f"string({SALES.fact_table.partition_by})")
        .distinct()
    )
    return ChainMap(
        {
            FACT_TABLE: tables.partitions(
                FACT_TABLE, {row[0] for row in months.collect()}
            ).filter(date_filter)
        },
        tables,
    )


def join_sales_dimensions(tables: Frames, **columns: list[str]) -> DataFrame:
    """Inner-join the stored facts to the named dimension tables, adding the given columns from each."""
    return star_join(SALES, tables[FACT_TABLE], tables, **columns)


def join_sales_partial_sums(tables: Frames, **columns: list[str]) -> DataFrame:
    """Like `join_sales_dimensions`, but with only partial sums of `fact_count`, `quantity` and `sales_amount`.

    The caller must perform the final aggregation.
    """
    measures = {
        "fact_count": "1L",
        "quantity": "quantity",
        "sales_amount": "sales_amount",
    }
    return star_join_partial_sums(
        SALES, tables[FACT_TABLE], tables, measures, **columns
    )
