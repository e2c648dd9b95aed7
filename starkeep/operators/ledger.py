"""Operators for the hash ledger, which stores the latest row hash of every member ever loaded."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from starkeep.functions.dates import timestamp_literal
from starkeep.functions.hashing import sha256_hex
from starkeep.operators.joins import lookup_join
from starkeep.runtime.frames import aggregate
from starkeep.schema.star import Dimension


def build_ledger_entries(changes: DataFrame, logged_at: datetime) -> DataFrame:
    """Convert detected changes to ledger rows without surrogate keys."""
    return changes.selectExpr(
        "dim_id",
        "business_key",
        "row_hash",
        f"{timestamp_literal(logged_at)} AS logged_at",
    )


def entries_from_versions(dimension: Dimension, versions: DataFrame) -> DataFrame:
    """Build one ledger row, without a surrogate key, per business key.

    Uses the current version with the highest key, or the latest version if none is current.
    """
    sort_key = f"struct(is_current, IF(is_current, NULL, struct(valid_from, valid_to)), {dimension.key})"
    state_struct = f"struct({', '.join(dimension.tracked)}, valid_from)"
    latest = aggregate(
        versions,
        [dimension.business_key],
        f"max_by({state_struct}, {sort_key}) AS state",
    )
    return latest.selectExpr(dimension.business_key, "state.*").selectExpr(
        f"tinyint({dimension.dim_id}) AS dim_id",
        f"{dimension.business_key} AS business_key",
        f"{dimension.row_hash} AS row_hash",
        "valid_from AS logged_at",
    )


def overwrite_hashes(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the ledger with `row_hash` and `logged_at` updated from `entries` wherever the hash differs."""
    updates = entries.selectExpr(
        "dim_id", "business_key", "row_hash AS new_hash", "logged_at AS new_time"
    )
    return lookup_join(ledger, updates, ["business_key", "dim_id"], "left").selectExpr(
        "ledger_key",
        "dim_id",
        "business_key",
        "coalesce(new_hash, row_hash) AS row_hash",
        "IF(new_hash <> row_hash, new_time, logged_at) AS logged_at",
    )


def find_unlogged_hashes(
    dimension: Dimension, members: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the distinct members whose hash is not in the ledger, with their `payload` and hex `row_hash`."""
    business_key = dimension.business_key
    logged = ledger.filter(f"dim_id = {dimension.dim_id}").selectExpr(
        f"business_key AS {business_key}", "row_hash"
    )
    hashed = members.selectExpr("*", f"{dimension.row_hash} AS row_hash")
    unlogged = (
        lookup_join(hashed, logged.distinct(), [business_key, "row_hash"], "left_anti")
        .drop("row_hash")
        .distinct()
    )
    return unlogged.selectExpr(
        "*", f"{dimension.payload} AS payload", f"{sha256_hex('payload')} AS row_hash"
    )
