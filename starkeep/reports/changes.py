"""Change detection reports on the source, between snapshots or since the last load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.functions.hashing import sha256_hex
from starkeep.locations import read_sales_source, read_sales_tables
from starkeep.models.sales import CUSTOMER, PRODUCT, SALES, SALESPERSON
from starkeep.operators.changes import detect_changes
from starkeep.operators.history import detect_state_changes
from starkeep.operators.ledger import find_unlogged_hashes
from starkeep.operators.versions import MEMBER_KEY, common_columns
from starkeep.runtime.frames import union_by_name
from starkeep.schema.star import LEDGER, Dimension


def customer_hash_changes(
    spark: SparkSession, location: str, source_location: str | None = None
) -> DataFrame:
    """Return customers from any snapshot whose row hash (name and category name) is not in the ledger."""
    return _hash_changes(CUSTOMER, spark, location, source_location)


def salesperson_hash_changes(
    spark: SparkSession, location: str, source_location: str | None = None
) -> DataFrame:
    """Return salespeople from any snapshot whose row hash is not in the ledger, with derived last names."""
    changes_df = _hash_changes(SALESPERSON, spark, location, source_location)
    name_cols = ("employee_full_name", "employee_last_name")
    return changes_df.select(
        "snapshot_at", "salesperson_id", *name_cols, "payload", "row_hash"
    )


def product_hash_changes(
    spark: SparkSession, location: str, source_location: str | None = None
) -> DataFrame:
    """Return products from any snapshot whose row hash is not in the ledger."""
    return _hash_changes(PRODUCT, spark, location, source_location)


def dimension_members(spark: SparkSession, location: str) -> DataFrame:
    """Return the members of all three dimensions in the latest snapshot, with their row hashes."""
    snapshot = (
        read_sales_source(spark, location, SALES.member_sources).latest().screened()
    )
    return union_by_name(
        dim.members(snapshot).selectExpr(
            *common_columns(dim), f"{sha256_hex(dim.payload)} AS row_hash"
        )
        for dim in SALES.dimensions
    ).distinct()


def member_change_detection(
    spark: SparkSession, location: str, source_location: str | None = None
) -> DataFrame:
    """Preview a refresh by classifying the change for every business key in the latest snapshot or the warehouse."""
    snapshot = (
        read_sales_source(spark, source_location or location, SALES.member_sources)
        .latest()
        .screened()
    )
    map_args = ", ".join(f"{dim.dim_id}, '{dim.name}'" for dim in SALES.dimensions)
    changes_df = detect_changes(
        SALES.dimensions, snapshot, read_sales_tables(spark, location)
    )
    return changes_df.selectExpr(
        f"map({map_args})[dim_id] AS dimension",
        "business_key AS business_id",
        "change_kind",
    )


def snapshot_change_feed(spark: SparkSession, location: str) -> DataFrame:
    """Return the member inserts, updates and deletes between consecutive snapshots.

    `category_renamed` distinguishes a category rename, which affects all its customers at once, from a
    customer changing category. Moves between categories with the same name are ignored.
    """
    archive = read_sales_source(spark, location, SALES.member_sources)
    valid_snapshots = archive.screened()
    members_df = union_by_name(
        dim.members(valid_snapshots).selectExpr(
            *common_columns(dim),
            "snapshot_at",
            *(["customer_category_id AS category_id"] if dim is CUSTOMER else []),
        )
        for dim in SALES.dimensions
    )
    changes_df = detect_state_changes(
        members_df,
        MEMBER_KEY,
        ["member_name", "category_name", "category_id"],
        archive.snapshot_times(),
    )
    same_category = "old.category_name <=> new.category_name"
    return changes_df.filter(
        f"NOT (old.member_name <=> new.member_name AND {same_category})"
    ).selectExpr(
        "dimension",
        "business_id",
        "snapshot_at",
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_kind",
        "old.member_name AS old_name",
        "new.member_name AS new_name",
        "old.category_name AS old_category",
        "new.category_name AS new_category",
        f"(old.category_id = new.category_id AND NOT {same_category}) IS TRUE AS category_renamed",
    )


def _hash_changes(
    dimension: Dimension,
    spark: SparkSession,
    location: str,
    source_location: str | None,
) -> DataFrame:
    """Return source members whose row hash is not in the ledger.

    Validation is skipped on purpose: a name that cannot be stored can still be hashed.
    """
    members_df = dimension.members(
        read_sales_source(spark, source_location or location, dimension.sources)
    )
    key_cols = ["snapshot_at", dimension.business_key]
    ledger_df = read_sales_tables(spark, location)[LEDGER]
    unlogged_df = find_unlogged_hashes(
        dimension, members_df.selectExpr(*key_cols, *dimension.tracked), ledger_df
    )
    return unlogged_df.selectExpr(
        *key_cols,
        *(field.expression for field in dimension.attributes),
        "payload",
        "row_hash",
    )
