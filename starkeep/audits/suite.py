"""Validation suite that runs all sales warehouse integrity audits and reports the results by check code."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starkeep.audits import codes, integrity, reconciliation
from starkeep.locations import read_sales_source, read_sales_tables
from starkeep.models.sales import FACT_TABLE, SALES
from starkeep.operators.constraints import find_duplicates
from starkeep.runtime.frames import aggregate, create_local_df
from starkeep.runtime.parallel import run_concurrently
from starkeep.runtime.scratch import temporary_pins
from starkeep.schema.star import LEDGER, Frames
from starkeep.warehouse.releases import Release

Audit = Callable[[], DataFrame]


class ValidationFailed(Exception):
    """Raised when strict validation finds violations. `code` is the lowest failing check code."""

    def __init__(self, code: int, violations: int):
        super().__init__(f"check {code} failed with {violations} violations")
        self.code = code


def validate(snapshot: Frames, tables: Release, strict: bool = False) -> DataFrame:
    """Return the violation count for each check code. With `strict`, raise for the lowest failing code.

    If a table is missing, all other audits are skipped and their results are null.
    """
    spark = tables.warehouse.spark
    audits = _build_audits(snapshot, tables)
    violations = {codes.MISSING_TABLE: len(tables.missing_tables())} | {
        code: None for code_range in audits for code in code_range
    }
    if not violations[codes.MISSING_TABLE]:
        for counts in run_concurrently(
            spark,
            {
                code_range: partial(_count_violations, code_range, audit)
                for code_range, audit in audits.items()
            },
        ).values():
            violations |= counts

    first_failure = min(
        (code for code, count in violations.items() if count), default=None
    )
    if strict and first_failure:
        raise ValidationFailed(first_failure, violations[first_failure])
    rows = [
        (code, count, None if count is None else count == 0, code == first_failure)
        for code, count in violations.items()
    ]
    return create_local_df(
        spark,
        rows,
        "code int, violations bigint, passed boolean, first_failure boolean",
    )


def validation_suite(
    spark: SparkSession,
    location: str,
    source_location: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check table existence, uniqueness, validity intervals, foreign keys and consistency with the latest snapshot."""
    source = read_sales_source(
        spark, source_location or location, ["customers", "people", "stock_items"]
    )
    return validate(source.latest(), read_sales_tables(spark, location), strict)


def _build_audits(snapshot: Frames, tables: Frames) -> dict[range, Audit]:
    """Map each range of check codes to the audit that reports them."""

    def code_range(start: int, length: int = 1) -> range:
        return range(start, start + length)

    num_dimensions = len(SALES.dimensions)
    return {
        code_range(codes.DUPLICATE_CURRENT, num_dimensions): partial(
            integrity.duplicate_current_versions, SALES, tables
        ),
        code_range(codes.DUPLICATE_FACT): lambda: integrity.find_duplicate_facts(
            SALES, tables[FACT_TABLE]
        ),
        code_range(codes.DUPLICATE_LEDGER_ROW): lambda: find_duplicates(
            tables[LEDGER], SALES.ledger_table.unique
        ),
        code_range(codes.INVALID_INTERVAL, num_dimensions): partial(
            integrity.invalid_intervals, SALES, tables
        ),
        code_range(codes.OVERLAP, num_dimensions): partial(
            integrity.members_with_overlaps, SALES, tables
        ),
        code_range(codes.ORPHAN, num_dimensions + 1): partial(
            integrity.orphaned_facts, SALES, tables
        ),
        code_range(codes.INELIGIBLE_SALESPERSON): partial(
            reconciliation.ineligible_salespeople, snapshot, tables
        ),
        code_range(codes.UNCOVERED_CUSTOMER, 2): partial(
            reconciliation.uncovered_members, snapshot, tables
        ),
    }


def _count_violations(run: range, audit: Audit) -> dict[int, int]:
    """Count violations for each check code in `run`. Sum the `pairs` column if present, otherwise count rows."""
    with temporary_pins():
        findings_df = audit()
        code_expr = "code" if len(run) > 1 else f"int({run.start})"
        counts_df = aggregate(
            findings_df,
            [code_expr],
            "sum(pairs)" if "pairs" in findings_df.columns else "count(*)",
        )
        return dict.fromkeys(run, 0) | dict(counts_df.collect())
