"""Command-line interface. Write commands exit with 0 if everything was published, and with 1 otherwise."""

from __future__ import annotations

import argparse
import importlib
import logging
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starkeep.audits.integrity import audit_duplicate_primary_keys
from starkeep.audits.parity import compare_warehouses
from starkeep.audits.rerun import rerun_latest_snapshot
from starkeep.audits.suite import validation_suite
from starkeep.models.sales import ORDER_LINES, SALES
from starkeep.models.supply import SUPPLY
from starkeep.plans.backfill import backfill_history
from starkeep.plans.consolidation import consolidate_history
from starkeep.plans.load import SnapshotLoad
from starkeep.plans.phases import FAILURE, SUCCESS, PhaseFailed, PhaseReport
from starkeep.plans.rebinding import rebind_facts
from starkeep.plans.recovery import recover_warehouse
from starkeep.plans.refresh import catch_up, now, refresh_warehouse, run_step
from starkeep.plans.repair import (
    compact,
    rebuild_ledger,
    repair_dimensions,
    repair_facts,
)
from starkeep.plans.restatement import restate_facts
from starkeep.plans.setup import set_up_warehouse
from starkeep.reports.sales import sales_star_between
from starkeep.runtime.session import build_session
from starkeep.sources.extracts import SourceError, read_verified_extracts
from starkeep.sources.staging import stage_source
from starkeep.warehouse.releases import MissingTables, Warehouse

MODELS = {"sales": SALES, "supply": SUPPLY}
REPAIRS = {
    "dimensions": repair_dimensions,
    "ledger": rebuild_ledger,
    "facts": repair_facts,
    "history": consolidate_history,
    "bindings": rebind_facts,
}
LOAD_COMMANDS = {
    "refresh": "create the warehouse if need be, then update and populate it from the latest snapshot",
    "catch-up": "refresh once for every snapshot that the warehouse has not finished",
    "update": "only version changed and restored members and expire vanished ones",
    "populate": "only insert new members, hashes, days and facts",
    "backfill": "fill empty dimensions with the history of all snapshots in one pass",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return args.run(spark or build_session(), args)
    except (MissingTables, PhaseFailed, SourceError) as error:
        print(f"refused: {error}")
        return FAILURE


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starkeep", description="Load, check and query a dimensional warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, handler, *positional: str, has_model: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for argument in positional:
            subparser.add_argument(argument)
        if has_model:
            subparser.add_argument("--model", choices=MODELS, default="sales")
        subparser.set_defaults(run=handler)
        return subparser

    load_parsers = {
        name: add_command(name, help_text, _cmd_load, "source", "warehouse")
        for name, help_text in LOAD_COMMANDS.items()
    }
    recover_parser = add_command(
        "recover",
        "repair dimensions, ledger and facts, then refresh",
        _cmd_recover,
        "source",
        "warehouse",
    )
    for load_parser in (load_parsers["refresh"], recover_parser):
        load_parser.add_argument(
            "--load-time",
            type=datetime.fromisoformat,
            help="default: the snapshot's, else the clock's",
        )
    for name in ("refresh", "catch-up"):
        load_parsers[name].add_argument(
            "--no-screen",
            action="store_true",
            help="fail on bad rows instead of quarantining",
        )
    add_command(
        "stage",
        "write the extracts without repeats and unstorable rows",
        _cmd_stage,
        "source",
        "target",
    )
    repair_parser = add_command(
        "repair", "mend one part of a damaged warehouse", _cmd_repair, "warehouse"
    )
    repair_parser.add_argument("part", choices=REPAIRS)
    add_command(
        "compact",
        "rewrite a table into few, clustered files",
        _cmd_compact,
        "warehouse",
        "table",
    )
    add_command(
        "restate",
        "carry edited and deleted lines into facts",
        _cmd_restate,
        "source",
        "warehouse",
        has_model=False,
    )
    validate_parser = add_command(
        "validate",
        "audit the sales warehouse",
        _cmd_validate,
        "source",
        "warehouse",
        has_model=False,
    )
    validate_parser.add_argument(
        "--rerun",
        action="store_true",
        help="also check, on a copy, that a refresh adds no rows",
    )
    query_parser = add_command(
        "query",
        "run a report, audit or trial",
        _cmd_query,
        "name",
        "location",
        has_model=False,
    )
    query_parser.epilog = (
        "Example: starkeep query reports.sales.sales_star /data/warehouse"
    )
    query_parser.add_argument(
        "--source",
        help="where the extracts are, for a job that compares them with the warehouse",
    )
    sql_parser = add_command(
        "sql",
        "run a Spark SQL query on the published tables",
        _cmd_sql,
        "warehouse",
        "statement",
    )
    compare_parser = add_command(
        "compare",
        "list how two warehouses differ",
        _cmd_compare,
        "stored",
        "rebuilt",
        has_model=False,
    )
    sales_parser = add_command(
        "sales",
        "list the sales of a range of days",
        _cmd_sales,
        "warehouse",
        has_model=False,
    )
    sales_parser.add_argument("days", type=int, nargs=2, metavar="YYYYMMDD")
    for read_parser in (query_parser, sql_parser, compare_parser, sales_parser):
        read_parser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing its start",
        )
    return parser


def _cmd_load(spark: SparkSession, args: argparse.Namespace) -> int:
    model = MODELS[args.model]
    if args.command == "refresh":
        refresh_args = (args.source, args.warehouse, args.load_time, model)
        return _exit_code(
            refresh_warehouse(spark, *refresh_args, screen=not args.no_screen).phases
        )
    source = read_verified_extracts(spark, args.source, model.sources, taken_at=now())
    warehouse = _open_warehouse(spark, args)
    set_up_warehouse(warehouse).raise_if_refused()
    if args.command == "catch-up":
        runs = catch_up(model, source, warehouse, screen=not args.no_screen)
        return _exit_code(phase for run in runs for phase in run.phases)
    if args.command == "backfill":
        return _exit_code([backfill_history(model, source, warehouse)])
    step = SnapshotLoad.update if args.command == "update" else SnapshotLoad.populate
    return _exit_code([run_step(model, source, warehouse, step)])


def _cmd_stage(spark: SparkSession, args: argparse.Namespace) -> int:
    stage_source(spark, args.source, args.target, MODELS[args.model].sources).show()
    return SUCCESS


def _cmd_repair(spark: SparkSession, args: argparse.Namespace) -> int:
    return _exit_code(
        [REPAIRS[args.part](MODELS[args.model], _open_warehouse(spark, args))]
    )


def _cmd_recover(spark: SparkSession, args: argparse.Namespace) -> int:
    releases_by_stage = recover_warehouse(
        spark, args.source, args.warehouse, args.load_time, MODELS[args.model]
    )
    print(
        ", ".join(
            f"{stage}: release {release.number}"
            for stage, release in releases_by_stage.items()
        )
    )
    return SUCCESS


def _cmd_restate(spark: SparkSession, args: argparse.Namespace) -> int:
    order_lines = read_verified_extracts(
        spark, args.source, [ORDER_LINES], taken_at=now()
    )[ORDER_LINES.name]
    return _exit_code(
        [restate_facts(order_lines, Warehouse(spark, args.warehouse, SALES.tables))]
    )


def _cmd_compare(spark: SparkSession, args: argparse.Namespace) -> int:
    return _output_result(compare_warehouses(spark, args.stored, args.rebuilt), args)


def _cmd_sales(spark: SparkSession, args: argparse.Namespace) -> int:
    return _output_result(sales_star_between(spark, args.warehouse, *args.days), args)


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> int:
    return _exit_code([compact(_open_warehouse(spark, args), args.table)])


def _cmd_validate(spark: SparkSession, args: argparse.Namespace) -> int:
    results_df = validation_suite(spark, args.warehouse, args.source)
    results_df.show()
    failures = [row.code for row in results_df.filter("NOT passed").collect()]
    if (
        not failures
        and not audit_duplicate_primary_keys(spark, args.warehouse).isEmpty()
    ):
        failures = ["repeated primary keys"]
    if args.rerun and not failures:
        failures = [
            run.code
            for run in rerun_latest_snapshot(
                spark, args.warehouse, args.source, passes=1
            )
            if run.code
        ]
    print(f"failed: {failures}" if failures else "all checks passed")
    return FAILURE if failures else SUCCESS


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> int:
    module_name, _, job_name = args.name.rpartition(".")
    job = getattr(importlib.import_module(f"starkeep.{module_name}"), job_name)
    job_kwargs = {"source_location": args.source} if args.source else {}
    return _output_result(job(spark, args.location, **job_kwargs), args)


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> int:
    _open_warehouse(spark, args).latest().create_views()
    return _output_result(spark.sql(args.statement), args)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
    return SUCCESS


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, MODELS[args.model].tables)


def _exit_code(reports: Iterable[PhaseReport]) -> int:
    code = SUCCESS
    for report in reports:
        insert_summary = ", ".join(
            f"{name} +{count}" for name, count in report.inserted.items()
        )
        print(f"{report.phase}: code {report.code} {report.cause or insert_summary}")
        code = max(code, report.code)
    return code
