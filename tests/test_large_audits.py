"""Test that audits limit the data they shuffle and sort. All tables, including their defects, are synthetic."""

from __future__ import annotations

import re

import pytest

from starkeep.audits import integrity
from starkeep.audits.parity import compare_warehouses
from starkeep.locations import read_sales_tables
from starkeep.models.sales import FACT_TABLE, SALES
from starkeep.operators import intervals, joins
from starkeep.runtime import frames
from tests.support import rows_of, write_tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def write_key_only_warehouse(directory, **rows_by_table: list[tuple]) -> str:
    """Write a warehouse from partial rows, padding trailing columns with nulls.

    Tables that are not specified get a single row with key 1.
    """
    tables = {
        table.name: [
            (*row, *[None] * (len(table.columns) - len(row)))
            for row in rows_by_table.get(table.name, [(1,)])
        ]
        for table in SALES.tables
    }
    return write_tables(directory, tables)


def plan_lines(df, capsys) -> list[str]:
    df.explain()
    return capsys.readouterr().out.splitlines()


def test_duplicate_hot_key_references_are_counted_before_shuffle(
    spark, configure, capsys, monkeypatch, tmp_path
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    facts = [(key, 1, 1, 1, 1) for key in (*range(500), 7)]
    location = write_key_only_warehouse(
        tmp_path, fact_sales=facts, dim_customer=[(1, 5), (1, 6), (2, 7), (2, 7)]
    )
    duplicates_df = integrity.find_duplicate_keys(
        SALES, read_sales_tables(spark, location)
    )
    nodes = re.findall(
        r"Exchange|partial_count|FileScan parquet \[(?!table_name)",
        "".join(plan_lines(duplicates_df, capsys)),
    )
    assert {
        parent for parent, node in zip(nodes, nodes[1:]) if node.startswith("FileScan")
    } == {"partial_count"}
    assert rows_of(duplicates_df) == [
        ("dim_customer", 1, 2, 2, 501),
        ("dim_customer", 2, 2, 1, 0),
        (FACT_TABLE, 7, 2, 1, None),
    ]


def test_comparison_partition_count_scales_with_row_count(
    spark, capsys, monkeypatch, tmp_path
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 10, raising=False)
    num_partitions = spark.sparkContext.defaultParallelism + 5
    matching_rows = [
        (line_id, 1, 1, 1, 1, line_id, 3) for line_id in range(5, 5 * num_partitions)
    ]
    lines_by_side = {
        "stored": [(0, 3), (1, None), (2, 3), (2, 3), (4, 3)],
        "rebuilt": [(0, 4), (1, 3), (2, 3), (3, 3), (4, None)],
    }
    locations = (
        write_key_only_warehouse(
            tmp_path / side,
            fact_sales=[
                *matching_rows,
                *((key, 1, 1, 1, 1, *line) for key, line in enumerate(lines)),
            ],
        )
        for side, lines in lines_by_side.items()
    )
    diff_df = compare_warehouses(spark, *locations)
    assert any(
        re.search(
            rf"hashpartitioning\(order_line_id#\w+, {num_partitions}\)", plan_line
        )
        for plan_line in plan_lines(diff_df, capsys)
    )
    assert rows_of(diff_df) == [
        (FACT_TABLE, 0, "changed", 1, 1, "quantity"),
        (FACT_TABLE, 1, "changed", 1, 1, "quantity"),
        (FACT_TABLE, 2, "repeated", 2, 1, None),
        (FACT_TABLE, 3, "only_rebuilt", 0, 1, None),
        (FACT_TABLE, 4, "changed", 1, 1, "quantity"),
    ]


@pytest.mark.parametrize("words_fit", [True, False])
def test_orphan_audit_avoids_shuffle_with_broadcast_id_sets(
    spark, configure, capsys, monkeypatch, tmp_path, words_fit
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2 if words_fit else 0)
    facts = [(1, 99, 1, 1, 1, 11), (2, 100, 1, -1, 1, 12), (3, 1, 65, 1, 2, 13)]
    location = write_key_only_warehouse(
        tmp_path, fact_sales=facts, dim_customer=[(key,) for key in range(100)]
    )
    orphans_df = integrity.audit_orphans(spark, location)
    assert (
        any(
            "hashpartitioning" in plan_line
            for plan_line in plan_lines(orphans_df, capsys)
        )
        != words_fit
    )
    assert rows_of(
        orphans_df, "fact_sales_key", "key_column", "key_value", "order_line_id"
    ) == [
        (2, "customer_key", 100, 12),
        (2, "product_key", -1, 12),
        (3, "date_key", 2, 13),
        (3, "salesperson_key", 65, 13),
    ]


def test_overlap_sweep_processes_only_candidate_members(spark):
    disjoint_rows = [(key, key // 3, key % 3, key % 3 + 1) for key in range(30)]
    overlapping_rows = [
        (30, 10, 0, 9),
        (31, 10, 1, 2),
        (32, 10, 5, 6),
        (33, None, 0, 2),
        (34, None, 1, 3),
    ]
    versions_df = frames.create_local_df(
        spark,
        disjoint_rows + overlapping_rows,
        "key int, id int, valid_from int, valid_to int",
    )
    counts_df = intervals.count_overlaps(versions_df, ["id"], "key")
    assert rows_of(counts_df) == [(None, 1), (10, 2)]
    assert (
        rows_of(spark.read.parquet(*counts_df.inputFiles()), *versions_df.columns)
        == overlapping_rows
    )
