"""Streaming tests covering out-of-order rows, duplicates across micro-batches and crash recovery."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starkeep.audits.integrity import table_counts
from starkeep.functions.dates import END_OF_TIME
from starkeep.locations import read_sales_source, read_sales_tables
from starkeep.models.sales import ORDER_LINES, PRODUCT, SALES, SALES_ORDERS, STOCK_ITEMS
from starkeep.operators import joins
from starkeep.operators.versions import VALIDITY_AS_TEXT
from starkeep.plans.refresh import refresh
from starkeep.runtime.frames import create_local_df
from starkeep.schema.tables import Table
from starkeep.streaming import facts, matching, totals
from starkeep.streaming.batches import (
    MAX_FOLDERS_PER_PARTITION,
    AVAILABLE_NOW,
    Batch,
    publish_batches,
    read_parquet_stream,
)
from starkeep.streaming.snapshots import SnapshotHistory
from starkeep.trials import sql
from starkeep.warehouse.releases import Draft, Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.shop import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_extracts,
    make_order_line,
    make_shop_rows,
)
from tests.support import assert_matches_sql, rows_of, write_file

PRODUCT_HISTORY = SnapshotHistory(PRODUCT, STOCK_ITEMS)


class LandingZone:
    """Per-table source directories where tests write Parquet files as streaming input."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.files = 0

    def deliver(self, table: Table, rows: Sequence[tuple]):
        self.files += 1
        write_file(self.folder / table.name / f"{self.files}.parquet", table, rows)
        return read_parquet_stream(self.spark, str(self.folder / table.name), table)


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def run_roughly(landing, monkeypatch):
    """Return a runner that streams shuffled rows in three batches with injected failures.

    The second batch fails just before publishing and the third just after. The query is restarted after each failure.
    """
    original_publish = Draft.publish

    def fail_before_publish(*_):
        raise OSError("made-up crash")

    def fail_after_publish(*args):
        original_publish(*args)
        fail_before_publish()

    def run(start_query: Callable, *tables: Table) -> None:
        rows_by_table = generate_edge_case_tables(seed=1)
        for table in tables:
            random.Random(2).shuffle(rows_by_table[table.name])
        for batch_index, failing_publish in enumerate(
            [None, fail_before_publish, fail_after_publish]
        ):
            streams = [
                landing.deliver(table, rows_by_table[table.name][batch_index::3])
                for table in tables
            ]
            if failing_publish:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made-up crash"
                ):
                    patch.setattr(Draft, "publish", failing_publish)
                    start_query(*streams).awaitTermination()
            start_query(*streams).awaitTermination()

    return run


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_batch_key_lookup_handles_bigint_boundaries(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    min_id, max_id = -(2**63), 2**63 - 1
    batch_rows = [(row_id, None) for row_id in (min_id, min_id + 1, -1, -1, 64, max_id)]
    batch = Batch(
        create_local_df(spark, batch_rows, "id bigint, parent bigint"), "id", "parent"
    )
    stored_df = create_local_df(
        spark,
        [(row_id, 1) for row_id in (min_id, 64, 65, 999, max_id)],
        "id bigint, parent bigint",
    )
    assert rows_of(batch.unseen_in(stored_df, "id"), "id") == [(min_id + 1,), (-1,)]
    assert rows_of(batch.near(stored_df, "id"), "id") == [
        (min_id,),
        (64,),
        (65,),
        (max_id,),
    ]
    assert rows_of(batch.near(stored_df, "parent")) == []


def test_each_line_is_loaded_exactly_once_or_left_pending(
    spark, odd_location, tmp_path, run_roughly
):
    before = (
        read_sales_tables(spark, odd_location).copy_to(str(tmp_path / "store")).latest()
    )
    warehouse = Warehouse(spark, str(tmp_path / "store"), facts.TABLES)
    source = read_sales_source(spark, odd_location)
    run_roughly(
        lambda lines: facts.start_fact_stream(lines, source["sales_orders"], warehouse),
        ORDER_LINES,
    )

    after = warehouse.latest()
    new_facts_df = after.written_since(before, "fact_sales").drop("fact_sales_key")
    new_facts_df = new_facts_df.selectExpr("order_line_id", "* EXCEPT (order_line_id)")
    assert_matches_sql(new_facts_df, sql.FACT_INCREMENTAL_LOAD, odd_location)
    assert (
        after["fact_sales"].select("fact_sales_key").distinct().count()
        == after["fact_sales"].count()
    )
    assert new_facts_df.join(after["dim_date"], "date_key", "left_anti").isEmpty()
    unloaded_ids_df = (
        source["order_lines"]
        .select("order_line_id")
        .subtract(after["fact_sales"].select("order_line_id"))
    )
    assert rows_of(after["waiting_lines"], "order_line_id") == rows_of(unloaded_ids_df)


def test_retry_loads_pending_lines_for_late_arriving_customer(spark, landing, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "store"), SALES.tables)
    stream_warehouse = Warehouse(spark, warehouse.location, facts.TABLES)
    source = make_extracts(spark, make_shop_rows(JANUARY, {1: "Acme"}))
    refresh(SALES, source, warehouse, JANUARY).raise_on_failure()
    lines = landing.deliver(
        ORDER_LINES,
        [
            make_order_line(10, 1),
            make_order_line(11, 2),
            make_order_line(12, 2, price=None),
        ],
    )
    facts.start_fact_stream(
        lines, source["sales_orders"], stream_warehouse
    ).awaitTermination()

    refresh(
        SALES,
        make_extracts(spark, make_shop_rows(FEBRUARY, {2: "Birch"})),
        warehouse,
        FEBRUARY,
    ).raise_on_failure()
    facts.retry_pending_lines(
        source["sales_orders"], stream_warehouse
    ).raise_on_failure()
    assert rows_of(
        stream_warehouse.latest()["fact_sales"], "order_line_id", "customer_key"
    ) == [(10, 1), (11, 2)]
    assert rows_of(
        stream_warehouse.latest()["waiting_lines"], "order_line_id", "reason"
    ) == [(12, "bad_amount")]
    assert len(rows_of(table_counts(spark, warehouse.location))) == len(SALES.tables)


def test_lines_join_to_order_headers_exactly_once(
    spark, odd_location, tmp_path, run_roughly
):
    warehouse = Warehouse(spark, str(tmp_path / "store"), matching.TABLES)
    run_roughly(
        lambda orders, lines: matching.start_matching(orders, lines, warehouse),
        SALES_ORDERS,
        ORDER_LINES,
    )
    assert_matches_sql(
        warehouse.latest()["matched_lines"], sql.STREAM_ORDER_LINE_MATCH, odd_location
    )
    assert rows_of(warehouse.latest()["early_lines"].select("order_id").distinct()) == [
        (99,)
    ]


def test_small_batch_prunes_partitions_and_does_not_rewrite_unmatched_lines(
    spark, landing, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "store"), matching.TABLES)
    high_id = 5 << 16

    def run_batch(order_ids: Sequence[int], *lines: tuple):
        orders = landing.deliver(
            SALES_ORDERS, [(order_id, 1, 1, None, JANUARY) for order_id in order_ids]
        )
        matching.start_matching(
            orders, landing.deliver(ORDER_LINES, lines), warehouse
        ).awaitTermination()
        return warehouse.latest()

    before = run_batch(
        [1, high_id],
        make_order_line(1, 1),
        make_order_line(2, 2),
        make_order_line(high_id, high_id),
    )
    scanned_folders = set()
    original_read = warehouse.read
    monkeypatch.setattr(
        warehouse,
        "read",
        lambda name, folders: scanned_folders.update(folders)
        or original_read(name, folders),
    )
    after = run_batch([], make_order_line(high_id + 1, high_id))
    assert after.stored["early_lines"] == before.stored["early_lines"]
    assert scanned_folders and all(
        folder.endswith("part=5") for folder in scanned_folders
    )
    assert rows_of(run_batch([2])["matched_lines"], "order_line_id") == [
        (1,),
        (2,),
        (high_id,),
        (high_id + 1,),
    ]
    assert rows_of(warehouse.latest()["early_lines"]) == []


def test_folder_count_stays_bounded_across_many_batches(spark, landing, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "store"), [ORDER_LINES])
    lines = [make_order_line(line_id, 1) for line_id in range(50)]
    for line in lines:
        landing.deliver(ORDER_LINES, [line])

    def append_batch(draft: Draft, batch_df) -> None:
        draft.ensure(ORDER_LINES.name)
        draft.append(ORDER_LINES.name, batch_df)

    stream = read_parquet_stream(
        spark, str(landing.folder / ORDER_LINES.name), ORDER_LINES, files_per_batch=1
    )
    publish_batches(
        stream, warehouse, "lines", append_batch, AVAILABLE_NOW
    ).awaitTermination()
    folder_counts = [
        len(warehouse.release(number).stored[ORDER_LINES.name].folders)
        for number in warehouse.release_numbers()
    ]
    assert (len(folder_counts), max(folder_counts)) == (50, MAX_FOLDERS_PER_PARTITION)
    assert rows_of(warehouse.latest()[ORDER_LINES.name]) == lines


def test_batch_with_surrogate_key_collision_is_not_published(
    spark, odd_location, landing, tmp_path, monkeypatch
):
    before = (
        read_sales_tables(spark, odd_location).copy_to(str(tmp_path / "store")).latest()
    )
    warehouse = Warehouse(spark, str(tmp_path / "store"), facts.TABLES)
    source = read_sales_source(spark, odd_location)
    monkeypatch.setattr(
        "starkeep.plans.facts.monthly_keys",
        lambda df, key_col, *_: df.selectExpr(f"1 AS {key_col}", "*"),
    )
    lines = landing.deliver(
        ORDER_LINES, generate_edge_case_tables(seed=1)["order_lines"]
    )
    with pytest.raises(StreamingQueryException, match="0 have a key above"):
        facts.start_fact_stream(
            lines, source["sales_orders"], warehouse
        ).awaitTermination()
    assert warehouse.latest().number == before.number


def test_daily_totals_count_each_line_once(spark, odd_location, tmp_path, run_roughly):
    warehouse = Warehouse(spark, str(tmp_path / "store"), totals.TABLES)
    orders = read_sales_source(spark, odd_location)["sales_orders"]
    run_roughly(
        lambda lines: totals.start_daily_totals(lines, orders, warehouse), ORDER_LINES
    )
    assert_matches_sql(
        totals.get_daily_totals(warehouse.latest()),
        sql.STREAM_DAILY_PRODUCT_SALES,
        odd_location,
    )


def test_history_is_independent_of_arrival_order(
    spark, odd_location, tmp_path, run_roughly
):
    warehouse = Warehouse(spark, str(tmp_path / "store"), PRODUCT_HISTORY.tables)
    run_roughly(lambda items: PRODUCT_HISTORY.start(items, warehouse), STOCK_ITEMS)
    PRODUCT_HISTORY.seal(warehouse)
    history_df = warehouse.latest()["product_history"]
    history_df = history_df.selectExpr(
        "sku_number", *VALIDITY_AS_TEXT, "is_current", "product_name"
    )
    assert_matches_sql(history_df, sql.STREAM_SNAPSHOT_HISTORY, odd_location)


def test_only_complete_snapshots_expire_versions(spark, landing, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "store"), PRODUCT_HISTORY.tables)

    def ingest_and_get_history(*rows: tuple) -> list[tuple]:
        PRODUCT_HISTORY.start(
            landing.deliver(STOCK_ITEMS, rows), warehouse
        ).awaitTermination()
        return rows_of(warehouse.latest()["product_history"].drop("is_current"))

    partial_snapshot_history = ingest_and_get_history(
        (1, "Rope", JANUARY), (2, "Sail", JANUARY), (1, "Rope", MARCH)
    )
    assert partial_snapshot_history == [
        (1, "Rope", JANUARY, END_OF_TIME),
        (2, "Sail", JANUARY, END_OF_TIME),
    ]
    PRODUCT_HISTORY.seal(warehouse)
    assert ingest_and_get_history() == [
        (1, "Rope", JANUARY, END_OF_TIME),
        (2, "Sail", JANUARY, MARCH),
    ]
    # A late-arriving snapshot falls between two already applied snapshots and contains no valid rows.
    assert ingest_and_get_history((3, None, FEBRUARY)) == [
        (1, "Rope", JANUARY, FEBRUARY),
        (1, "Rope", MARCH, END_OF_TIME),
        (2, "Sail", JANUARY, FEBRUARY),
    ]
    assert ingest_and_get_history((1, "Rope", FEBRUARY)) == [
        (1, "Rope", JANUARY, END_OF_TIME),
        (2, "Sail", JANUARY, FEBRUARY),
    ]
