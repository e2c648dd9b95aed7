"""Joins and deduplication that tolerate skewed keys."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from starkeep.runtime.files import Folder
from starkeep.runtime.frames import aggregate

# Half a million rows with a few fixed-width columns produce a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def is_broadcastable(count: int) -> bool:
    """Return whether `count` narrow, fixed-width rows are within the broadcast limit."""
    return count <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if the row count is within the limit. Assumes narrow, fixed-width rows."""
    return broadcast(rows) if is_broadcastable(count) else rows


def hint_hash_join(rows: DataFrame, count: int) -> DataFrame:
    """Mark narrow rows with unique keys as the build side of a hash join, to avoid sorting the other side.

    Small inputs are broadcast. Larger ones use a shuffle hash join, where each task holds only its own partitions.
    """
    return rows.hint("broadcast" if is_broadcastable(count) else "shuffle_hash")


def exceeds_broadcast_threshold(table: DataFrame) -> bool:
    """Return whether a table's total file size exceeds the session's broadcast threshold, forcing a shuffle join."""
    spark = table.sparkSession
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.search(r"(-?\d+)([kmgt]?)", setting.lower()).groups()
    threshold_bytes = int(number) * 1024 ** " kmgt".index(unit)
    file_sizes = (Folder(spark, unquote(path)).size() for path in table.inputFiles())
    return any(total_bytes > threshold_bytes for total_bytes in accumulate(file_sizes))


def allow_skew_split(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hide any existing partitioning on `keys` from the planner, leaving the data unchanged.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join read directly
    from their own shuffles and nothing downstream relies on the join's partitioning. An aggregate on the
    join key would share its shuffle with the join and disable the split. `greatest(k, k)` equals `k`, but
    the planner cannot infer that. It adds no cost to a broadcast join.
    """
    for key in keys:
        rows = rows.withColumn(key, expr(f"greatest({key}, {key})"))
    return rows


def lookup_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table that has one row per key.

    Spark broadcasts the table if it is small enough or was hinted by `broadcast_if_small`. Otherwise it
    shuffles both sides and splits the skewed keys of `rows`. If an aggregate on the same key follows, this
    requires the forced skew join enabled by `build_session`. Later filters are still pushed down to the
    scan of `rows`.
    """
    return rows.join(allow_skew_split(lookup_table, join_keys), list(join_keys), how)


def deduplicate_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop exact duplicates, and fail if rows with the same key have different values.

    Duplicates are combined map-side before the shuffle, so they do not cause skew.
    """
    value_columns = [column for column in rows.columns if column not in key]
    value_exprs = [f"max({column}) AS {column}" for column in value_columns]
    equality_checks = [
        f"min({column}) <=> max({column}) AND count({column}) IN (0, count(*))"
        for column in value_columns
    ]
    deduplicated = aggregate(
        rows,
        key,
        *value_exprs,
        f"{' AND '.join(['count(*) > 0', *equality_checks])} AS _alike",
    )
    return deduplicated.filter(f"IF(_alike, true, {key_conflict_error(key)})").drop(
        "_alike"
    )


def key_conflict_error(key: Sequence[str]) -> str:
    """Return a SQL expression that fails the job and reports the key shared by conflicting rows."""
    key_values = ", ".join(f"string({column})" for column in key)
    return f"raise_error(concat_ws(' ', 'different rows share {', '.join(key)}', {key_values}))"


def unseen(rows: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `stored`, regardless of age. Only the stored key columns are read."""
    return rows.join(stored.selectExpr(*key).distinct(), list(key), "left_anti")
