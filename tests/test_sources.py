from __future__ import annotations

import json
from dataclasses import replace

import pytest

from starkeep.locations import read_sales_source
from starkeep.models.sales import PEOPLE, SALES, STOCK_ITEMS
from starkeep.runtime.frames import create_local_df
from starkeep.schema.tables import Field
from starkeep.sources.extracts import (
    SourceError,
    read_catalog_extracts,
    read_verified_extracts,
)
from starkeep.sources.staging import stage_source
from tests.odd_tables import SNAPSHOTS
from tests.shop import JANUARY, make_shop_rows
from tests.support import rows_of, write_file, write_tables


def test_reports_all_schema_errors_before_staging(spark, tmp_path):
    rows = make_shop_rows(JANUARY, {1: "Acme"})
    del rows["customers"]
    write_tables(tmp_path, rows)
    write_file(
        tmp_path / "people.parquet", replace(PEOPLE, fields=PEOPLE.fields[1:]), []
    )
    wrong_type_table = replace(
        STOCK_ITEMS, fields=(Field("stock_item_id", "string"), *STOCK_ITEMS.fields[1:])
    )
    write_file(tmp_path / "stock_items.parquet", wrong_type_table, [])
    with pytest.raises(SourceError) as exc_info:
        stage_source(spark, str(tmp_path), str(tmp_path / "staged"), SALES.sources)
    assert str(exc_info.value).split("; ") == [
        "customers is missing",
        "people.person_id is missing, expected bigint",
        "stock_items.stock_item_id is string, expected bigint",
    ]
    assert not (tmp_path / "staged").exists()


def test_staged_tables_can_be_read_as_source(spark, odd_location, tmp_path):
    stage_source(spark, odd_location, str(tmp_path), SALES.sources)
    staged_extracts = read_verified_extracts(spark, str(tmp_path), SALES.sources)
    valid_extracts = read_sales_source(spark, odd_location).screened()
    for name, df in valid_extracts.items():
        assert rows_of(staged_extracts[name]) == rows_of(df.distinct())
    snapshot_df = staged_extracts.snapshot(SNAPSHOTS[1])["people"]
    assert rows_of(snapshot_df) == rows_of(
        valid_extracts.snapshot(SNAPSHOTS[1])["people"].distinct()
    )
    assert len(list((tmp_path / "people.parquet").glob("snapshot_at=*"))) == len(
        SNAPSHOTS
    )

    rejected_row = (
        spark.read.parquet(str(tmp_path / "quarantine.parquet"))
        .filter("table_name = 'sales_orders'")
        .first()
    )
    assert rejected_row.reason == "order_date not_null"
    assert (
        json.loads(rejected_row.record).items()
        >= {"order_id": rejected_row.row_id, "order_date": None}.items()
    )


def test_reads_extracts_from_catalog(spark):
    items_df = create_local_df(
        spark, [("unused", 1, "Rope", JANUARY)], f"extra string, {STOCK_ITEMS.ddl}"
    )
    items_df.createOrReplaceGlobalTempView("stock_items")
    assert rows_of(
        read_catalog_extracts(spark, "global_temp", [STOCK_ITEMS])["stock_items"]
    ) == [(1, "Rope", JANUARY)]
    items_df.drop("stock_item_name").createOrReplaceGlobalTempView("stock_items")
    with pytest.raises(SourceError, match="stock_item_name is missing"):
        read_catalog_extracts(spark, "global_temp", [STOCK_ITEMS])
