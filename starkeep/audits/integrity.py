"""Audits of the warehouse's integrity constraints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starkeep.audits import codes
from starkeep.functions.dates import OPEN_END, format_timestamp
from starkeep.functions.money import cast_to_total_type
from starkeep.locations import read_sales_tables
from starkeep.models.sales import FACT_TABLE, SALES
from starkeep.operators.calendar import get_calendar_bounds, generate_calendar
from starkeep.operators.constraints import (
    find_duplicates,
    find_orphans,
    find_rule_violations,
)
from starkeep.operators.idsets import find_duplicate_ids, find_orphan_ids
from starkeep.operators.intervals import count_overlaps, find_overlapping_pairs
from starkeep.operators.joins import (
    hint_hash_join,
    exceeds_broadcast_threshold,
    lookup_join,
)
from starkeep.operators.versions import MEMBER_KEY, union_dimension_versions
from starkeep.runtime.frames import aggregate, count_table_rows, union_by_name
from starkeep.runtime.parallel import run_concurrently
from starkeep.runtime.scratch import pin, checkpoint_with_metrics
from starkeep.schema.star import CALENDAR, LEDGER, Dimension, Frames, StarModel
from starkeep.schema.tables import Table


def duplicate_current_versions(model: StarModel, tables: Frames) -> DataFrame:
    """Return business keys with more than one current version."""
    current_versions = union_dimension_versions(model.dimensions, tables).filter(
        "is_current"
    )
    key_range_exprs = (
        "min(surrogate_key) AS lowest_key",
        "max(surrogate_key) AS highest_key",
    )
    code_expr = dimension_code_expr(model, codes.DUPLICATE_CURRENT)
    return find_duplicates(
        current_versions, MEMBER_KEY, *key_range_exprs, count_as="current_versions"
    ).selectExpr(
        "dimension",
        "business_id",
        code_expr,
        "current_versions",
        "lowest_key",
        "highest_key",
    )


def find_duplicate_facts(
    model: StarModel, facts: DataFrame, *agg_exprs: str
) -> DataFrame:
    """Return duplicate grain values with their `fact_count`, `first_key` and any additional aggregates."""
    fact = model.fact
    agg_exprs = (f"min({fact.key}) AS first_key", *agg_exprs)
    if fact.grain_source:
        return find_duplicate_ids(
            facts, *fact.grain_columns, *agg_exprs, count_as="fact_count"
        )
    return find_duplicates(facts, fact.grain_columns, *agg_exprs, count_as="fact_count")


def invalid_intervals(model: StarModel, tables: Frames) -> DataFrame:
    """Return versions that start after they end, or are current but not open-ended."""
    flagged = union_dimension_versions(model.dimensions, tables).selectExpr(
        "dimension",
        "surrogate_key",
        "business_id",
        dimension_code_expr(model, codes.INVALID_INTERVAL),
        f"{format_timestamp('valid_from')} AS valid_from",
        f"{format_timestamp('valid_to')} AS valid_to",
        "valid_from > valid_to AS is_reversed",
        f"is_current AND valid_to <> {OPEN_END} AS current_but_ended",
    )
    return flagged.filter("is_reversed OR current_but_ended")


def overlapping_versions(model: StarModel, tables: Frames) -> DataFrame:
    """Return version pairs with the same business key and overlapping validity. Adjacent intervals are allowed."""
    pairs = find_overlapping_pairs(
        union_dimension_versions(model.dimensions, tables), MEMBER_KEY, "surrogate_key"
    )
    return pairs.selectExpr(
        "dimension",
        "lower_key",
        "higher_key",
        "business_id",
        dimension_code_expr(model, codes.OVERLAP),
    )


def members_with_overlaps(model: StarModel, tables: Frames) -> DataFrame:
    """Return business keys with overlapping versions and the number of `pairs`. Stays cheap even with many pairs."""
    counts = count_overlaps(
        union_dimension_versions(model.dimensions, tables), MEMBER_KEY, "surrogate_key"
    )
    return counts.selectExpr("*", dimension_code_expr(model, codes.OVERLAP))


def orphaned_facts(model: StarModel, tables: Frames) -> DataFrame:
    """Return one row per fact and foreign key with no matching parent row. Closed versions count as matches.

    For small parent tables, all foreign keys are unpivoted and checked in a single scan of the facts.
    For large ones, each key column is read separately and checked against its parent's id set.
    """
    fact = model.fact
    parents = dict(enumerate(model.fact_table.parents, codes.ORPHAN))

    def find_orphans_for_parent(code: int, parent: Table) -> DataFrame:
        orphans = find_orphan_ids(tables[fact.name], tables[parent.name], parent.key)
        reference_exprs = (
            f"'{parent.key}' AS key_column",
            f"{code} AS code",
            f"{parent.key} AS key_value",
        )
        return orphans.selectExpr(fact.key, *reference_exprs, *fact.grain_columns)

    parent_keys = union_by_name(
        tables[p.name].selectExpr(f"{code} AS code", f"{p.key} AS key_value")
        for code, p in parents.items()
    )
    if exceeds_broadcast_threshold(parent_keys):
        jobs = {
            code: partial(find_orphans_for_parent, code, parent)
            for code, parent in parents.items()
        }
        return union_by_name(run_concurrently(parent_keys.sparkSession, jobs).values())
    stack_args = ", ".join(f"{code}, {parent.key}" for code, parent in parents.items())
    references = tables[fact.name].selectExpr(
        fact.key,
        *fact.grain_columns,
        f"stack({len(parents)}, {stack_args}) AS (code, key_value)",
    )
    key_column_cases = " ".join(
        f"WHEN {code} THEN '{parent.key}'" for code, parent in parents.items()
    )
    return find_orphans(references, parent_keys, ["key_value", "code"]).selectExpr(
        fact.key,
        f"CASE code {key_column_cases} END AS key_column",
        "code",
        "key_value",
        *fact.grain_columns,
    )


def find_duplicate_keys(model: StarModel, tables: Frames) -> DataFrame:
    """Return duplicate primary keys, which would cause join fan-out in star queries.

    Each key is reported with its `row_count`, `distinct_rows` and, for a dimension or the calendar,
    the number of `referring_facts`. Only rows with duplicate keys are compared on all columns.
    References are counted before the shuffle, so no task has to hold all the facts for a hot key.
    """

    def summarize_duplicates(table: Table) -> DataFrame:
        df = tables[table.name]
        duplicate_keys, metrics = checkpoint_with_metrics(
            find_duplicate_ids(df, table.key).select(table.key), keys="count(*)"
        )
        duplicate_rows = lookup_join(
            df,
            hint_hash_join(duplicate_keys, metrics["keys"]),
            [table.key],
            "left_semi",
        )
        distinct_rows = aggregate(duplicate_rows, table.columns, "count(*) AS copies")
        count_exprs = "sum(copies) AS row_count", "count(*) AS distinct_rows"
        return aggregate(
            distinct_rows,
            [f"'{table.name}' AS table_name", f"{table.key} AS key_value"],
            *count_exprs,
        )

    def count_references(parent: Table) -> DataFrame:
        fact_counts = aggregate(
            facts, [f"{parent.key} AS key_value"], "count(*) AS facts"
        )
        return fact_counts.selectExpr("*", f"'{parent.name}' AS table_name")

    facts = tables[model.fact.name]
    parents = model.fact_table.parents
    join_keys = ["key_value", "table_name"]
    jobs = {table.name: partial(summarize_duplicates, table) for table in model.tables}
    duplicates = pin(union_by_name(run_concurrently(facts.sparkSession, jobs).values()))
    reference_counts = union_by_name(map(count_references, parents))
    is_parent = " OR ".join(f"table_name = '{parent.name}'" for parent in parents)
    referring_facts_expr = (
        f"IF({is_parent}, coalesce(facts, 0), NULL) AS referring_facts"
    )
    return duplicates.join(reference_counts, join_keys, "left").selectExpr(
        *duplicates.columns, referring_facts_expr
    )


def find_ledger_mismatches(
    dimension: Dimension, versions: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return business keys that are missing from the dimension or the ledger, or whose hashes differ.

    The ledger is compared against the current version with the highest surrogate key.
    """
    current_hash_expr = f"IF(is_current, struct({dimension.key}, {dimension.row_hash} AS row_hash), NULL) AS version"
    inputs = [
        versions.selectExpr(
            f"{dimension.business_key} AS business_id", "is_current", current_hash_expr
        ),
        ledger.filter(f"dim_id = {dimension.dim_id}").selectExpr(
            "business_key AS business_id", "row_hash"
        ),
    ]
    key_summary = aggregate(
        union_by_name(inputs),
        ["business_id"],
        "count(is_current) AS versions",
        "count(row_hash) AS ledger_rows",
        "min(row_hash) <> max(version).row_hash OR max(row_hash) <> max(version).row_hash AS differs",
    )
    problem_expr = """CASE WHEN ledger_rows = 0 THEN 'not_logged'
                      WHEN versions = 0 THEN 'no_version'
                      WHEN differs THEN 'hash_mismatch' END AS problem"""
    classified = key_summary.selectExpr(
        f"'{dimension.name}' AS dimension",
        "business_id",
        problem_expr,
        "versions",
        "ledger_rows",
    )
    return classified.filter("problem IS NOT NULL")


def dimension_code_expr(model: StarModel, base_code: int) -> str:
    """Build a SQL expression for the `code` column, counting up from `base_code` in dimension order."""
    cases = " ".join(
        f"WHEN '{dim.name}' THEN {code}"
        for code, dim in enumerate(model.dimensions, base_code)
    )
    return f"CASE dimension {cases} END AS code"


def audit_duplicate_current(spark: SparkSession, location: str) -> DataFrame:
    """Return customers, salespeople and products with more than one current version."""
    return duplicate_current_versions(SALES, read_sales_tables(spark, location))


def audit_invalid_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Return customer, salesperson and product versions with invalid validity intervals."""
    return invalid_intervals(SALES, read_sales_tables(spark, location))


def audit_overlaps(spark: SparkSession, location: str) -> DataFrame:
    """Return pairs of customer, salesperson or product versions with overlapping validity intervals."""
    return overlapping_versions(SALES, read_sales_tables(spark, location))


def audit_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Return sales facts with a foreign key that matches no dimension version or calendar date."""
    return orphaned_facts(SALES, read_sales_tables(spark, location))


def audit_duplicate_primary_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return duplicate primary keys in the six sales tables, which an external tool may have written."""
    return find_duplicate_keys(SALES, read_sales_tables(spark, location))


def audit_duplicate_facts(spark: SparkSession, location: str) -> DataFrame:
    """Return order lines loaded more than once, with the excess sales from the later duplicates."""
    excess_sales_expr = cast_to_total_type(
        "sum(sales_amount) - min_by(sales_amount, fact_sales_key)"
    )
    return find_duplicate_facts(
        SALES,
        read_sales_tables(spark, location)[FACT_TABLE],
        f"{excess_sales_expr} AS excess_sales",
    )


def audit_duplicate_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Return dimension members with multiple ledger rows. More than one distinct hash means the rows conflict."""
    member_key_columns = ["dim_id", "business_key"]
    hash_counts = aggregate(
        read_sales_tables(spark, location)[LEDGER],
        [*member_key_columns, "row_hash"],
        "count(*) AS copies",
    )
    return aggregate(
        hash_counts,
        member_key_columns,
        "sum(copies) AS row_count",
        "count(*) AS distinct_hashes",
    ).filter("row_count > 1")


def warehouse_value_check(spark: SparkSession, location: str) -> DataFrame:
    """Return stored values that violate constraints on nulls, lengths, ledger dimension ids or fact amounts."""
    tables = read_sales_tables(spark, location)
    return union_by_name(
        find_rule_violations(
            table,
            tables[table.name],
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_key",
        )
        for table in SALES.tables
    ).drop("observed_length")


def ledger_drift(spark: SparkSession, location: str) -> DataFrame:
    """Return business keys where the ledger and dimension disagree, causing missed or spurious changes on refresh."""
    tables = read_sales_tables(spark, location)
    return union_by_name(
        find_ledger_mismatches(dim, tables[dim.table.name], tables[LEDGER])
        for dim in SALES.dimensions
    )


def calendar_check(spark: SparkSession, location: str) -> DataFrame:
    """Return dates in the calendar's range that are `missing`, `repeated` or have a `wrong` attribute."""
    calendar = read_sales_tables(spark, location)[CALENDAR.name]
    row_expr = f"struct({', '.join(CALENDAR.columns)})"
    expected = generate_calendar(
        get_calendar_bounds(calendar, "calendar_date", months_ahead=0), SALES.date_names
    )
    stored = aggregate(
        calendar, ["calendar_date"], "count(*) AS copies", f"max({row_expr}) AS stored"
    )
    joined = expected.selectExpr("calendar_date", f"{row_expr} AS expected").join(
        stored, "calendar_date", "left"
    )
    problem_expr = """CASE WHEN copies IS NULL THEN 'missing'
                      WHEN copies > 1 THEN 'repeated'
                      WHEN stored <> expected THEN 'wrong' END"""
    return joined.selectExpr("calendar_date", f"{problem_expr} AS problem").filter(
        "problem IS NOT NULL"
    )


def table_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the row count of each existing warehouse table, all as of the same point in time."""
    return count_table_rows(read_sales_tables(spark, location))
