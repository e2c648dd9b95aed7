"""Replay stored extracts through a streaming job to backfill it or test its recovery."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from starkeep.runtime.files import Folder
from starkeep.runtime.parallel import run_concurrently
from starkeep.runtime.scratch import new_scratch_location
from starkeep.schema.tables import Table
from starkeep.sources.extracts import ENTERED_AT, SNAPSHOT_AT, read_extracts
from starkeep.streaming.batches import read_parquet_stream

# Small files keep read parallelism high even for modest batches; very large inputs get larger files.
_FILE_BYTES = 2 * 2**20
_MAX_FILES_PER_BATCH = 10_000


def replay(
    spark: SparkSession,
    location: str,
    tables: Sequence[Table],
    start_query: Callable[..., StreamingQuery],
    batches_per_run: Sequence[int] = (2, 1),
) -> None:
    """Stream all rows of the given extracts, unchanged and in their original arrival order.

    `start_query` takes one stream per table and starts a query that terminates once it has caught up. Each entry
    of `batches_per_run` is the number of micro-batches in one run; the next run must resume from the checkpoint.
    """
    source = read_extracts(spark, location, tables)
    folder = Folder(spark, new_scratch_location(spark, "replay"))
    num_batches = sum(batches_per_run)

    def split_into_files(table: Table) -> list[str]:
        size_bytes = Folder(spark, location).size(f"{table.name}.parquet")
        num_files = num_batches * min(
            _MAX_FILES_PER_BATCH,
            math.ceil((size_bytes + 1) / num_batches / _FILE_BYTES),
        )
        arrival_column = SNAPSHOT_AT if SNAPSHOT_AT in table.columns else ENTERED_AT
        # The row index breaks ties so that heavily duplicated rows can spread across range partitions.
        partitioned_df = source[table.name].repartitionByRange(
            num_files, arrival_column, table.key, "_metadata.row_index"
        )
        partitioned_df.write.parquet(folder.path(f"queue/{table.name}"))
        folder.create(f"landing/{table.name}")
        return [
            name
            for name in folder.names(f"queue/{table.name}")
            if name.endswith(".parquet")
        ]

    queued_files = run_concurrently(
        spark, {table: partial(split_into_files, table) for table in tables}
    )
    files_per_batch = {
        table: math.ceil(len(files) / num_batches)
        for table, files in queued_files.items()
    }
    for batch_count in batches_per_run:
        streams = []
        for table, files in queued_files.items():
            for name in files[: batch_count * files_per_batch[table]]:
                folder.move(
                    f"queue/{table.name}/{name}", f"landing/{table.name}/{name}"
                )
            del files[: batch_count * files_per_batch[table]]
            streams.append(
                read_parquet_stream(
                    spark,
                    folder.path(f"landing/{table.name}"),
                    table,
                    files_per_batch[table],
                )
            )
        start_query(*streams).awaitTermination()
