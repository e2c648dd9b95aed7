"""Helpers for building and aggregating DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# With a few dozen fixed-width aggregates per group, this many groups use tens of megabytes of memory.
ROWS_PER_TASK = 250_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate(rows: DataFrame, group_by: Sequence[str], *measures: str) -> DataFrame:
    """Group by SQL expressions and evaluate SQL aggregates."""
    return rows.groupBy(*map(expr, group_by)).agg(*map(expr, measures))


def repartition_for_aggregation(
    rows: DataFrame, group_by: Sequence[str], count: int
) -> DataFrame:
    """Repartition for an aggregation on nearly unique keys, scaling partitions with the estimated row `count`.

    Otherwise, partial aggregation would buffer a group for every row of an input split while barely reducing the data.
    """
    if count <= ROWS_PER_TASK:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(count / ROWS_PER_TASK)), *group_by
    )


def max_group_size(rows: DataFrame, group_by: Sequence[str]) -> int:
    """Return the row count of the largest group, or 0 if the input is empty."""
    return (
        aggregate(rows, group_by, "count(*) AS size")
        .selectExpr("coalesce(max(size), 0)")
        .collect()[0][0]
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a local relation from a few Python rows. It has size statistics and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def feature_vector(feature_exprs: Sequence[str]) -> Column:
    """Assemble numeric SQL expressions into a Spark ML feature vector."""
    return array_to_vector(expr(f"array({', '.join(feature_exprs)})"))


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table, including empty tables."""
    return union_by_name(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
