"""Merge consecutive dimension versions with identical attributes, such as those caused by a wrong ledger hash."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from starkeep.audits.integrity import orphaned_facts
from starkeep.operators.joins import lookup_join
from starkeep.operators.ordered import scan
from starkeep.operators.versions import MEMBER_KEY
from starkeep.plans.phases import ConstraintViolation, PhaseReport, run_phase
from starkeep.runtime.frames import aggregate, union_by_name
from starkeep.runtime.parallel import run_concurrently
from starkeep.runtime.scratch import pin, checkpoint_with_metrics
from starkeep.schema.star import Dimension, Frames, StarModel
from starkeep.warehouse.releases import Draft, Warehouse, by_partition


def find_unchanged_chains(model: StarModel, tables: Frames) -> DataFrame:
    """Return versions in chains of two or more, with each chain's `survivor`, `chain_from` and `merged_versions`.

    A version extends a chain if the previous version is closed, ends exactly when it starts and has the
    same attributes, and neither has an inverted interval. Chains never span gaps or overlaps.
    """
    versions = union_by_name(
        tables[dim.table.name].selectExpr(
            f"'{dim.name}' AS dimension",
            f"{dim.business_key} AS business_id",
            f"{dim.key} AS surrogate_key",
            f"array({', '.join(f'string({field.name})' for field in dim.attributes)}) AS attributes",
            "valid_from",
            "valid_to",
            "is_current",
        )
        for dim in model.dimensions
    )
    sort_columns = ["valid_from", "valid_to", "surrogate_key"]
    end_state_expr = "IF(is_current OR valid_from > valid_to, NULL, struct(valid_to AS moment, attributes))"
    with_previous = scan(
        versions,
        within=MEMBER_KEY,
        order_by=sort_columns,
        previous={"handover": end_state_expr},
    )
    extends_chain = "handover <=> struct(valid_from AS moment, attributes) AND valid_from <= valid_to"
    with_start_flags = pin(
        with_previous.selectExpr(
            *MEMBER_KEY, *sort_columns, f"int(NOT ({extends_chain})) AS starts"
        )
    )
    with_chain_ids = scan(
        with_start_flags,
        within=MEMBER_KEY,
        order_by=sort_columns,
        sums={"chain": "starts"},
    )
    chains = aggregate(
        with_chain_ids,
        [*MEMBER_KEY, "chain"],
        f"max(struct({', '.join(sort_columns)})).surrogate_key AS survivor",
        "min(valid_from) AS chain_from",
        "count(*) AS merged_versions",
    )
    chained_versions = lookup_join(
        with_chain_ids, chains.filter("merged_versions > 1"), [*MEMBER_KEY, "chain"]
    )
    return chained_versions.select(
        "dimension", "surrogate_key", "survivor", "chain_from", "merged_versions"
    )


def consolidate_history(model: StarModel, warehouse: Warehouse) -> PhaseReport:
    """Collapse each chain into its last version, backdated to the chain's start, and repoint facts to it.

    Dimensions and facts are published atomically, and only if no fact is lost or newly orphaned.
    """
    table = model.fact_table

    def write(draft: Draft) -> dict[str, int]:
        chains, metrics = checkpoint_with_metrics(
            find_unchanged_chains(model, draft), versions="count(*)"
        )
        if not metrics["versions"]:
            return {}
        rewritten_tables, facts = {}, draft[table.name]
        for dim in model.dimensions:
            dim_chains = chains.filter(f"dimension = '{dim.name}'").withColumnRenamed(
                "surrogate_key", dim.key
            )
            rewritten_tables[dim.table.name] = _merge_version_chains(
                dim, draft[dim.table.name], dim_chains
            )
            joined = lookup_join(
                facts, dim_chains.select(dim.key, "survivor"), [dim.key], "left"
            )
            facts = joined.withColumn(dim.key, coalesce("survivor", dim.key)).drop(
                "survivor"
            )
        rewritten_tables[table.name] = by_partition(table, facts)
        draft.find_highest_keys(list(rewritten_tables))
        run_concurrently(
            warehouse.spark,
            {
                name: partial(draft.overwrite, name, df)
                for name, df in rewritten_tables.items()
            },
        )

        states = {"before": draft.base, "after": draft}
        counts = run_concurrently(
            warehouse.spark,
            {
                label: partial(_count_facts_and_orphans, model, state)
                for label, state in states.items()
            },
        )
        if counts["before"] != counts["after"]:
            raise ConstraintViolation(
                f"the numbers of facts and of orphaned keys would change: {counts}"
            )
        return {}

    return run_phase("history consolidation", warehouse.latest(), write)


def _merge_version_chains(
    dimension: Dimension, versions: DataFrame, chains: DataFrame
) -> DataFrame:
    retained_versions = versions.join(chains, dimension.key, "left").filter(
        f"survivor IS NULL OR survivor = {dimension.key}"
    )
    return retained_versions.withColumn(
        "valid_from", coalesce("chain_from", "valid_from")
    )


def _count_facts_and_orphans(model: StarModel, tables: Frames) -> tuple[int, int]:
    return tables[model.fact.name].count(), orphaned_facts(model, tables).count()
