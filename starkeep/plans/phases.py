"""Run a phase atomically using the write-audit-publish pattern."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from starkeep.operators.gate import insert_faults
from starkeep.runtime.parallel import run_concurrently
from starkeep.runtime.scratch import temporary_pins
from starkeep.schema.tables import Table
from starkeep.warehouse.releases import Draft, Release

SUCCESS, FAILURE = 0, 1

# Called after each step, such as "update written" or "update published". An exception aborts the run at that step.
StepListener = Callable[[str], None]
ViolationFinder = Callable[[Table, DataFrame, DataFrame, Draft], list[str]]

log = logging.getLogger(__name__)


class ConstraintViolation(Exception):
    """Raised when rows about to be published violate a warehouse constraint."""


class PhaseFailed(Exception):
    """Raised when the caller requires a phase to succeed and it has failed."""


@dataclass(frozen=True)
class PhaseReport:
    """A phase's return code, with its inserted row count per table or the cause of its failure."""

    phase: str
    code: int
    inserted: Mapping[str, int] = field(default_factory=dict)
    cause: str | None = None

    def raise_on_failure(self) -> None:
        if self.code != SUCCESS:
            raise PhaseFailed(f"{self.phase} saved nothing: {self.cause}")


def ignore_step(step: str) -> None:
    """Default no-op step listener."""


def run_phase(
    phase: str,
    release: Release,
    write: Callable[[Draft], Mapping[str, int]],
    load_time: datetime | None = None,
    on_step: StepListener = ignore_step,
) -> PhaseReport:
    """Apply `write` to a new draft, then validate and publish it.

    `write` must return the inserted row count per table. If it fails or an inserted row violates a
    constraint, the draft is discarded and the warehouse is left unchanged.
    """
    draft = Draft(release)
    try:
        if load_time and release.load_time and load_time < release.load_time:
            raise ConstraintViolation(
                f"the load time {load_time} precedes the last one, {release.load_time}"
            )
        with temporary_pins():
            insert_counts = write(draft)
        validate_inserted_rows(draft, insert_counts)
    except (ConstraintViolation, PySparkException, Py4JJavaError) as error:
        draft.discard()
        cause = _format_root_cause(error)
        log.error("%s failed and saved nothing: %s", phase, cause)
        return PhaseReport(phase, FAILURE, cause=cause)
    on_step(f"{phase} written")
    draft.publish(phase, load_time)
    log.info("%s inserted %s", phase, insert_counts)
    on_step(f"{phase} published")
    return PhaseReport(phase, SUCCESS, insert_counts)


def validate_inserted_rows(
    draft: Draft,
    insert_counts: Mapping[str, int],
    find_violations: ViolationFinder = insert_faults,
) -> None:
    """Read back the rows reported in `insert_counts` and check row-level, unique and foreign key constraints.

    New surrogate keys must exceed all earlier ones, which rules out collisions without scanning existing keys.
    """
    jobs = {
        name: partial(_find_table_violations, draft, name, count, find_violations)
        for name, count in insert_counts.items()
        if count
    }
    if violations := [
        violation
        for table_violations in run_concurrently(draft.warehouse.spark, jobs).values()
        for violation in table_violations
    ]:
        raise ConstraintViolation("; ".join(violations))


def _find_table_violations(
    draft: Draft, name: str, count: int, find_violations: ViolationFinder
) -> list[str]:
    table = draft.warehouse.tables[name]
    if table.has_surrogate_key and draft.new_keys[name] != count:
        return [
            f"{name}: {count} rows are new, but {draft.new_keys[name]} have a key above all earlier ones"
        ]
    new_rows = draft.written_since(draft.base, name)
    existing_rows = draft.shared_with(draft.base, name)
    if name in draft.rewritten and name in draft.base:
        # The rewrite contains both existing and new rows. Identify the new ones by their higher keys.
        is_new = f"{table.key} > {draft.base.highest_key(name)}"
        new_rows = new_rows.filter(is_new)
        existing_rows = draft[name].filter(f"NOT {is_new}")
    return find_violations(table, new_rows, existing_rows, draft)


def _format_root_cause(error: Exception) -> str:
    """Return the first line of the root cause, which Spark wraps in several layers of "job failed" exceptions."""
    if not isinstance(error, Py4JJavaError):
        return str(error).partition("\n")[0]
    root_cause = error.java_exception
    while root_cause.getCause() is not None:
        root_cause = root_cause.getCause()
    return root_cause.toString().partition("\n")[0]
