"""Helpers for publishing micro-batches to a warehouse and joining small batches with large tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starkeep.operators.gate import insert_faults
from starkeep.operators.idsets import (
    IDS_PER_WORD,
    build_id_bitmap,
    anti_join_bitmap,
    filter_by_bitmap_words,
    word_index,
)
from starkeep.operators.joins import (
    broadcast_if_small,
    deduplicate_by_key,
    allow_skew_split,
)
from starkeep.plans.phases import validate_inserted_rows
from starkeep.runtime.scratch import checkpoint_with_metrics, temporary_pins
from starkeep.schema.tables import Table
from starkeep.warehouse.releases import Draft, TableSet, Warehouse, by_partition

Trigger = Mapping[str, object]

AVAILABLE_NOW: Trigger = {"availableNow": True}
MAX_FOLDERS_PER_PARTITION = 8


def id_range_partition(id_expr: str) -> str:
    """Return the state table partition expression for an id. Ranges of 65,536 ids map round-robin to 256 partitions."""
    return f"(shiftright({id_expr}, 16) & 255)"


def read_parquet_stream(
    spark: SparkSession, location: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with the table's declared schema."""
    return (
        spark.readStream.schema(table.ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(location)
    )


def publish_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[Draft, DataFrame], Mapping[str, int] | None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to a draft and publishes it. Restarts resume from the checkpoint.

    `process_batch` writes the batch and returns the inserted row counts per star schema table. These rows must
    pass the same validation as in a batch load. A violation stops the query without publishing the batch.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = Draft(warehouse.latest())
        try:
            with temporary_pins():
                validate_inserted_rows(
                    draft, process_batch(draft, batch_df) or {}, _find_batch_violations
                )
            for table_name in draft:
                if draft.stored[table_name] != draft.base.stored.get(table_name):
                    compact_folders(draft, table_name)
        except Exception:
            draft.discard()
            raise
        draft.publish(f"{stream_name} batch {batch_id}")

    writer = stream_df.writeStream.foreachBatch(publish_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", warehouse.folder.path(f"_streams/{stream_name}")
    ).start()


def compact_folders(
    draft: Draft,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Compact the smallest folders of each partition that has more than `MAX_FOLDERS_PER_PARTITION`.

    Once enough folders are selected to meet the limit, the next is added only if it is no larger than their
    combined size, so old, large folders are rarely rewritten. Folders shared with another warehouse are skipped.
    """
    owned_folders = defaultdict(list)
    folders_to_merge = []
    for folder, partition in draft.stored[table_name].folders.items():
        if folder.startswith(f"{table_name}/"):
            owned_folders[partition].append(folder)
    for folders in (
        folders
        for folders in owned_folders.values()
        if len(folders) > MAX_FOLDERS_PER_PARTITION
    ):
        selected_bytes = 0
        for selected_count, (size, folder) in enumerate(
            sorted((draft.warehouse.folder.size(path), path) for path in folders)
        ):
            if (
                size > selected_bytes
                and len(folders) - selected_count < MAX_FOLDERS_PER_PARTITION
            ):
                break
            folders_to_merge.append(folder)
            selected_bytes += size
    if folders_to_merge:
        draft.merge_folders(
            table_name,
            folders_to_merge,
            transform or partial(by_partition, draft.warehouse.tables[table_name]),
        )


def _find_batch_violations(
    table: Table, added: DataFrame, kept: DataFrame, tables: Draft
) -> list[str]:
    """Run `insert_faults` against only the existing rows that share a bitmap word with the inserted rows."""
    parents = [parent for parent in table.parents if parent.name in tables]
    batch = Batch(added, table.identity[-1], *(parent.key for parent in parents))
    pruned_parent_dfs = {
        parent.name: batch.near(tables[parent.name], parent.key) for parent in parents
    }
    return insert_faults(
        table, added, batch.near(kept, table.identity[-1]), pruned_parent_dfs
    )


class Batch:
    """A small DataFrame and the bitmap word indexes of its integer keys, used to prune large tables before joins."""

    def __init__(self, rows: DataFrame, *keys: str):
        self._rows = rows
        stack_args = ", ".join(f"'{key}', {word_index(key)}" for key in keys)
        words_df = (
            rows.selectExpr(f"stack({len(keys)}, {stack_args}) AS (_key, _word)")
            .dropna()
            .distinct()
        )
        word_exprs = {key: f"IF(_key = '{key}', _word, NULL)" for key in keys}
        word_metrics = {
            key: f"array(count({word}), min({word}), max({word}))"
            for key, word in word_exprs.items()
        }
        first_id_exprs = {
            key: f"{word} * {IDS_PER_WORD}" for key, word in word_exprs.items()
        }
        partition_metrics = {
            f"{key}_ranges": f"collect_set(string({id_range_partition(expr)}))"
            for key, expr in first_id_exprs.items()
        }
        self._words, self._extents = checkpoint_with_metrics(
            words_df, **word_metrics, **partition_metrics
        )

    def stored_in(self, tables: TableSet, table_name: str, key: str) -> DataFrame:
        """Read only the partitions the batch can match, from a table partitioned by `id_range_partition(key)`."""
        return tables.partitions(table_name, self._extents[f"{key}_ranges"])

    def near(self, table: DataFrame, key: str) -> DataFrame:
        """Prune a table to the rows whose key shares a bitmap word with the batch, a superset of the exact matches.

        The range predicate enables file skipping. The table is not shuffled unless the batch is very large.
        """
        word_count, min_word, max_word = self._extents[key]
        if not word_count:
            return table.filter("false")
        words_df = broadcast_if_small(
            self._words.filter(f"_key = '{key}'").select("_word"), word_count
        )
        range_filter = f"{key} BETWEEN {min_word * IDS_PER_WORD} AND {(max_word + 1) * IDS_PER_WORD - 1}"
        return filter_by_bitmap_words(table.filter(range_filter), key, words_df)

    def unseen_in(self, table: DataFrame, key: str) -> DataFrame:
        """Return the batch rows whose key is not in the table, deduplicated by key."""
        bitmap_df = allow_skew_split(
            build_id_bitmap(self.near(table, key), key), ["_word"]
        )
        # The bitmap only contains words that occur in the batch, so the batch's word count bounds its size.
        return deduplicate_by_key(
            anti_join_bitmap(
                self._rows, key, broadcast_if_small(bitmap_df, self._extents[key][0])
            ),
            [key],
        )
