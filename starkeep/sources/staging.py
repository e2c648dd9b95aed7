"""Staging: clean the extracts once so that multiple loads can reuse the result."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starkeep.runtime.frames import aggregate, create_local_df, union_by_name
from starkeep.runtime.parallel import run_concurrently
from starkeep.schema.tables import Table
from starkeep.sources.extracts import (
    QUARANTINE,
    SNAPSHOT_AT,
    read_extracts,
    read_verified_extracts,
)


def stage_source(
    spark: SparkSession,
    source_location: str,
    target_location: str,
    tables: Iterable[Table],
) -> DataFrame:
    """Write each extract to staging with duplicate and invalid rows removed.

    `target_location` can then serve as the source of a load. Snapshot tables are partitioned by snapshot
    time, so a load reads only the partition it needs. Rejected rows go to `quarantine.parquet` with their reasons.

    Returns one row per table that reconciles the source row count with counts from the written files.
    """
    tables = list(tables)
    source = read_verified_extracts(spark, source_location, tables)
    valid_extracts = source.screened()
    jobs = {
        name: partial(_write_staged, df, f"{target_location}/{name}.parquet")
        for name, df in valid_extracts.items()
    }
    jobs[QUARANTINE.name] = lambda: source.rejected().write.parquet(
        f"{target_location}/{QUARANTINE.name}.parquet"
    )
    run_concurrently(spark, jobs)

    staged_extracts = read_extracts(spark, target_location, [*tables, QUARANTINE])
    indicator_dfs = [
        *(
            source[name].selectExpr(f"'{name}' AS table_name", "1 AS was_read")
            for name in source
        ),
        *(
            staged_extracts[name].selectExpr(
                f"'{name}' AS table_name", "1 AS was_staged"
            )
            for name in source
        ),
        staged_extracts[QUARANTINE.name].selectExpr("table_name", "1 AS was_rejected"),
        create_local_df(spark, [(name,) for name in source], "table_name string"),
    ]
    return aggregate(
        union_by_name(indicator_dfs),
        ["table_name"],
        "count(was_read) AS rows_read",
        "count(was_read) - count(was_rejected) - count(was_staged) AS repeats",
        "count(was_rejected) AS rejected",
        "count(was_staged) AS staged",
    )


def _write_staged(rows: DataFrame, location: str) -> None:
    # A partitioned write of an empty DataFrame produces no files, which would lose the schema.
    partition_columns = (
        [SNAPSHOT_AT] if SNAPSHOT_AT in rows.columns and not rows.isEmpty() else []
    )
    rows.distinct().write.partitionBy(*partition_columns).parquet(location)
