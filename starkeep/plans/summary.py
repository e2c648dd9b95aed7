"""An incrementally maintained monthly product sales summary."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame

from starkeep.functions.dates import month_key
from starkeep.functions.money import MONEY_TOTAL_TYPE
from starkeep.locations import join_sales_partial_sums
from starkeep.models.sales import FACT_TABLE, SALES
from starkeep.operators.constraints import find_orphans
from starkeep.operators.joins import lookup_join
from starkeep.runtime.frames import aggregate, union_by_name
from starkeep.runtime.scratch import checkpoint_with_metrics, temporary_pins
from starkeep.schema.tables import Field, Table
from starkeep.warehouse.releases import Draft, Release, Warehouse

# Each formula is the aggregate expression used to merge rows with the same key.
MONTHLY_PRODUCT_SALES = Table(
    "monthly_product_sales",
    (
        Field("month_key", "int"),
        Field("sku_number", "bigint"),
        Field("fact_count", "bigint", formula="sum(fact_count)"),
        Field("total_quantity", "bigint", formula="sum(total_quantity)"),
        Field("total_sales", MONEY_TOTAL_TYPE, formula="sum(total_sales)"),
        Field("first_load", "bigint", formula="min(first_load)"),
        Field("last_load", "bigint", formula="max(last_load)"),
    ),
    unique=("month_key", "sku_number"),
    partition_by="month_key",
    sort_by=("month_key", "sku_number"),
)

# Facts with no matching date or product are stored for retry, since dimension rows may arrive late.
UNMATCHED_FACTS = replace(SALES.fact_table, name="unplaced_facts", partition_by=None)

_LAST_LOAD = "last_summarised_load"
_REVISION = "summarised_revision"


def aggregate_totals(table: Table, df: DataFrame) -> DataFrame:
    """Aggregate to one row per unique key using the table's field formulas."""
    return aggregate(
        df, table.unique, *(field.expression for field in table.fields if field.formula)
    )


def checkpoint_with_partitions(
    table: Table, df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Checkpoint `df` and return it with the distinct values of the table's partition column."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        df, partitions=f"collect_set(string({table.partition_by}))"
    )
    return checkpointed_df, metrics["partitions"]


def upsert_totals(
    draft: Draft, table: Table, totals_df: DataFrame, partitions: Collection[str]
) -> None:
    """Merge new totals into the stored totals, rewriting only the affected partitions.

    Both sides have one row per key, so range partitioning is balanced. The aggregation reuses that
    partitioning, which also keeps the number of files per table partition low.
    """

    def merge(existing_df: DataFrame) -> DataFrame:
        return aggregate_totals(
            table, existing_df.unionByName(totals_df).repartitionByRange(*table.unique)
        )

    draft.ensure(table.name)
    draft.rewrite(table.name, partitions, merge)


def merge_load(warehouse: Warehouse, sales_df: DataFrame, load_number: int) -> bool:
    """Merge one load into the summary idempotently, and return whether anything was published.

    `sales_df` has the keys `month_key` and `sku_number`, and the measures `fact_count`, `quantity` and `sales_amount`.
    Load numbers must increase; the latest is published with the totals to prevent double counting.
    """
    release = warehouse.latest()
    if _LAST_LOAD in release.notes and load_number <= release.notes[_LAST_LOAD]:
        return False
    draft = Draft(release)
    with temporary_pins():
        upsert_totals(
            draft, MONTHLY_PRODUCT_SALES, *_aggregate_load_totals(sales_df, load_number)
        )
    draft.notes[_LAST_LOAD] = load_number
    draft.publish("summary")
    return True


def summarise_new_facts(warehouse: Warehouse, tables: Release) -> int:
    """Update the summary from a release, and return the load number assigned to new facts.

    Fact keys increase monotonically, so their high-water mark is the load number and older files are skipped.
    Unmatched facts are retried on every run. If stored facts have been updated or deleted since
    the last call, for example by a repair, the summary is fully rebuilt.
    """
    draft = Draft(
        Warehouse(
            warehouse.spark,
            warehouse.location,
            [MONTHLY_PRODUCT_SALES, UNMATCHED_FACTS],
        ).latest()
    )
    high_water_mark = tables.highest_key(FACT_TABLE)
    revision = tables.stored[FACT_TABLE].revision
    if draft.notes.get(_REVISION) == revision:
        facts_df = (
            tables[FACT_TABLE]
            .filter(f"{SALES.fact.key} > {draft.notes[_LAST_LOAD]}")
            .union(draft[UNMATCHED_FACTS.name])
        )
        high_water_mark = max(high_water_mark, draft.notes[_LAST_LOAD])
    else:
        facts_df = tables[FACT_TABLE]
        draft.stored = {
            name: entry
            for name, entry in draft.stored.items()
            if name not in draft.warehouse.tables
        }
    draft.notes |= {_LAST_LOAD: high_water_mark, _REVISION: revision}

    month_key_expr = f"{month_key('calendar_date')} AS month_key"
    sales_df = join_sales_partial_sums(
        ChainMap({FACT_TABLE: facts_df}, tables),
        dim_date=[month_key_expr],
        dim_product=["sku_number"],
    )
    with temporary_pins():
        totals_df, partitions = _aggregate_load_totals(sales_df, high_water_mark)
        if partitions or draft.notes != draft.base.notes:
            draft.ensure(UNMATCHED_FACTS.name)
            upsert_totals(draft, MONTHLY_PRODUCT_SALES, totals_df, partitions)
            draft.overwrite(
                UNMATCHED_FACTS.name, _find_unmatched_facts(facts_df, tables)
            )
            draft.publish("summary")
    return high_water_mark


def _aggregate_load_totals(
    sales_df: DataFrame, load_number: int
) -> tuple[DataFrame, list[str]]:
    load_df = sales_df.selectExpr(
        "month_key",
        "sku_number",
        "fact_count",
        "quantity AS total_quantity",
        "sales_amount AS total_sales",
        f"{load_number} AS first_load",
        f"{load_number} AS last_load",
    )
    return checkpoint_with_partitions(
        MONTHLY_PRODUCT_SALES, aggregate_totals(MONTHLY_PRODUCT_SALES, load_df)
    )


def _find_unmatched_facts(facts_df: DataFrame, tables: Release) -> DataFrame:
    date_keys_df = tables["dim_date"].select("date_key")
    date_matched_df = lookup_join(facts_df, date_keys_df, ["date_key"], "left_semi")
    return union_by_name(
        [
            find_orphans(facts_df, date_keys_df, ["date_key"]),
            find_orphans(date_matched_df, tables["dim_product"], ["product_key"]),
        ]
    )
