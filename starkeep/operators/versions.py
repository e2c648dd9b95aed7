"""Open, close and query the versions of an SCD Type 2 dimension."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starkeep.functions.dates import OPEN_END, timestamp_literal, format_timestamp
from starkeep.operators.joins import lookup_join
from starkeep.operators.ordered import scan
from starkeep.runtime.frames import aggregate, union_by_name
from starkeep.schema.star import Dimension, Frames

# The columns that identify a member in a union of dimensions. The id comes first
# because Spark sorts fastest when the leading column has high cardinality.
MEMBER_KEY = ("business_id", "dimension")

VALIDITY_AS_TEXT = tuple(
    f"{format_timestamp(bound)} AS {bound}" for bound in ("valid_from", "valid_to")
)


def open_versions(
    dimension: Dimension, members: DataFrame, effective_at: datetime
) -> DataFrame:
    """Build a current version per member, valid from `effective_at`, with derived attributes but no surrogate key."""
    return members.selectExpr(
        dimension.business_key,
        *(field.expression for field in dimension.attributes),
        f"{timestamp_literal(effective_at)} AS valid_from",
        f"{OPEN_END} AS valid_to",
        "true AS is_current",
    )


def close_versions(
    dimension: Dimension,
    versions: DataFrame,
    business_keys: DataFrame,
    effective_at: datetime,
) -> DataFrame:
    """Return all versions, expiring the current ones of the given distinct `business_keys` at `effective_at`."""
    keys_to_close = business_keys.selectExpr(dimension.business_key, "true AS closing")
    flagged = lookup_join(versions, keys_to_close, [dimension.business_key], "left")
    return flagged.withColumns(
        {
            "valid_to": expr(
                f"IF(is_current AND closing, {timestamp_literal(effective_at)}, valid_to)"
            ),
            "is_current": expr("is_current AND closing IS NULL"),
        }
    ).selectExpr(*dimension.table.columns)


def get_current_members(dimension: Dimension, versions: DataFrame) -> DataFrame:
    """Return the business key and attributes of every version flagged as current."""
    attributes = (field.name for field in dimension.attributes)
    return versions.filter("is_current").selectExpr(dimension.business_key, *attributes)


def get_member_history(
    dimension: Dimension, versions: DataFrame, business_id: int
) -> DataFrame:
    """Return all versions of one member, with a `version_number` starting at 1 for the oldest."""
    member_versions = versions.filter(f"{dimension.business_key} = {int(business_id)}")
    oldest_first = ["valid_from", dimension.key]
    return scan(
        member_versions,
        within=[dimension.business_key],
        order_by=oldest_first,
        sums={"version_number": "1"},
    )


def get_current_key_map(dimension: Dimension, versions: DataFrame) -> DataFrame:
    """Map each business key to its current surrogate key, taking the highest if corrupt data has several."""
    return aggregate(
        versions.filter("is_current"),
        [dimension.business_key],
        f"max({dimension.key}) AS {dimension.key}",
        "count(*) AS current_versions",
    )


def common_columns(dimension: Dimension) -> list[str]:
    """Return select expressions that map any dimension to a common schema: id, name and, if tracked, category."""
    name, category = [*dimension.tracked, "string(NULL)"][:2]
    return [
        f"'{dimension.name}' AS dimension",
        f"{dimension.business_key} AS business_id",
        f"{name} AS member_name",
        f"{category} AS category_name",
    ]


def union_dimension_versions(
    dimensions: Iterable[Dimension], tables: Frames
) -> DataFrame:
    """Union the versions of several dimensions under a common schema, so that one job can process them all."""
    return union_by_name(
        tables[dimension.table.name].selectExpr(
            *common_columns(dimension),
            f"{dimension.key} AS surrogate_key",
            "valid_from",
            "valid_to",
            "is_current",
        )
        for dimension in dimensions
    )
