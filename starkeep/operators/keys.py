"""Distributed surrogate key generation that avoids a single-task bottleneck."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from starkeep.operators.idsets import word_index
from starkeep.operators.joins import key_conflict_error, deduplicate_by_key
from starkeep.runtime.frames import aggregate
from starkeep.runtime.scratch import checkpoint

# An assigner also drops exact duplicates, since its shuffle already co-locates them.
KeyAssigner = Callable[[DataFrame, str, int, Sequence[str]], DataFrame]

# Using many buckets per shuffle partition evens out the skew from hash collisions.
_BUCKETS_PER_PARTITION = 32
_KEYS_PER_BLOCK = 64
# Each cluster of rows is spread over 1/N of the shuffle partitions.
_PARTITIONS_PER_GROUP = 8
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def interleaved_keys(
    rows: DataFrame, key: str, after: int, natural_key: Sequence[str], cluster: str = ""
) -> DataFrame:
    """Add a unique surrogate `key` greater than `after`, in a single pass.

    Rows are hashed into buckets by `natural_key`, and blocks of keys are allocated to buckets round-robin.
    Bucket sizes vary slightly, which leaves gaps at the top of the key range. Keys depend only on the
    set of rows and the number of shuffle partitions, so they are deterministic across task retries.

    Adjacent integer ids share a bucket and therefore a file, which keeps id bitmaps small for later loads.
    Rows with the same value of the `cluster` expression go to few buckets, and therefore to few files.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = _BUCKETS_PER_PARTITION * num_partitions
    *leading_columns, last_column = natural_key
    hash_input = ", ".join(
        [
            *leading_columns,
            (
                word_index(last_column)
                if dict(rows.dtypes)[last_column] == "bigint"
                else last_column
            ),
        ]
    )
    if cluster:
        hash_input = f"{cluster}, pmod(xxhash64({hash_input}), {math.ceil(num_partitions / _PARTITIONS_PER_GROUP)})"
    window = f"OVER (PARTITION BY _lane ORDER BY {', '.join(dict.fromkeys([*natural_key, *rows.columns]))})"
    matches_previous_key = " AND ".join(
        f"lag({column}) {window} = {column}" for column in natural_key
    )
    ranked = rows.selectExpr(
        "*", f"pmod(xxhash64({hash_input}), {num_buckets}) AS _lane"
    ).selectExpr(
        "*",
        f"dense_rank() {window} - 1L AS _place",
        f"row_number() {window} > rank() {window} AS _is_copy",
        f"{matches_previous_key} AS _repeats_id",
    )
    deduplicated = ranked.filter(
        f"CASE WHEN _is_copy THEN false WHEN _repeats_id THEN {key_conflict_error(natural_key)} ELSE true END"
    )
    offset_expr = f"(_place div {_KEYS_PER_BLOCK} * {num_buckets} + _lane) * {_KEYS_PER_BLOCK} + _place % {_KEYS_PER_BLOCK}"
    return deduplicated.selectExpr(
        f"{after + 1} + {offset_expr} AS {key}", *rows.columns
    )


def monthly_keys(
    rows: DataFrame, key: str, after: int, natural_key: Sequence[str]
) -> DataFrame:
    """Apply `interleaved_keys` to facts, clustering by month in the same shuffle to match the storage layout."""
    return interleaved_keys(rows, key, after, natural_key, cluster="date_key div 100")


def consecutive_keys(
    rows: DataFrame, key: str, after: int, natural_key: Sequence[str]
) -> DataFrame:
    """Add a gap-free surrogate `key` starting at `after + 1`, in ascending `natural_key` order.

    Each range partition numbers its own rows, offset by the row count of the preceding partitions.
    Range boundaries are sampled, so the data is checkpointed before it is counted. This takes one
    more pass than `interleaved_keys`.
    """
    ordered = checkpoint(
        deduplicate_by_key(
            rows.repartitionByRange(*natural_key), natural_key
        ).sortWithinPartitions(*natural_key)
    )
    partition_sizes = dict(
        aggregate(ordered, ["spark_partition_id()"], "count(*)").collect()
    )
    return assign_keys_by_position(ordered, key, after, partition_sizes)


def assign_keys_by_position(
    rows: DataFrame, key: str, after: int, partition_sizes: Mapping[int, int]
) -> DataFrame:
    """Add a gap-free surrogate `key` starting at `after + 1`, using partition row counts to avoid a shuffle.

    `rows` must derive from a checkpoint through filters and projections only. Row positions are then
    fixed by the checkpoint files, so keys are deterministic across task retries.
    """
    preceding_sizes = (
        partition_sizes.get(partition, 0)
        for partition in range(max(partition_sizes, default=0))
    )
    start_keys = ", ".join(
        f"{start}L" for start in accumulate(preceding_sizes, initial=after + 1)
    )
    key_expr = f"array({start_keys})[int(shiftright(_place, {_ROW_BITS}))] + (_place & {2**_ROW_BITS - 1})"
    indexed = rows.selectExpr("*", "monotonically_increasing_id() AS _place")
    return indexed.selectExpr(f"{key_expr} AS {key}", "* EXCEPT (_place)")
