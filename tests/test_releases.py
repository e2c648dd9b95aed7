from __future__ import annotations

import shutil
from types import SimpleNamespace

import pytest

from starkeep.plans.repair import compact
from starkeep.plans.setup import set_up_warehouse
from starkeep.runtime.files import Folder
from starkeep.runtime.frames import create_local_df
from starkeep.runtime.parallel import JobPool, run_concurrently
from starkeep.runtime.scratch import (
    new_scratch_location,
    pin,
    get_checkpoint_dir,
    temporary_pins,
)
from starkeep.schema.tables import Field, Table
from starkeep.warehouse.releases import (
    Draft,
    MissingReleaseMarker,
    MissingTables,
    Warehouse,
)
from tests.support import rows_of, write_file

SALES = Table(
    "sales", (Field("key", "bigint"), Field("month", "int")), partition_by="month"
)
NOTES_TABLE = Table("notes", (Field("key", "bigint"),))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), [SALES, NOTES_TABLE])
    assert set_up_warehouse(warehouse).outcome == "created"
    return warehouse


def create_draft(warehouse: Warehouse, *rows: tuple) -> Draft:
    draft = Draft(warehouse.latest())
    assert draft.append(
        "sales", create_local_df(warehouse.spark, rows, SALES.ddl)
    ) == len(rows)
    return draft


def test_readers_have_snapshot_isolation(warehouse):
    draft = create_draft(warehouse, (1, 1))
    previous_release = warehouse.latest()
    draft.publish("first")
    assert (
        rows_of(previous_release["sales"])
        == rows_of(warehouse.release(1)["sales"])
        == []
    )
    assert rows_of(warehouse.latest()["sales"]) == [(1, 1)]


def test_latest_returns_most_recent_release(warehouse):
    for release_number in range(2, 19):
        Draft(warehouse.latest()).publish("unchanged")
        assert warehouse.latest().number == release_number


def test_missing_release_marker_raises(spark, warehouse, tmp_path):
    for _ in range(2):
        Draft(warehouse.latest()).publish("unchanged")
    shutil.copytree(
        tmp_path / "warehouse",
        tmp_path / "damaged",
        ignore=shutil.ignore_patterns("000002.json"),
    )
    with pytest.raises(MissingReleaseMarker, match="release 2"):
        Warehouse(spark, str(tmp_path / "damaged"), [SALES]).latest()


def test_concurrent_reader_never_sees_partial_release(spark, warehouse):
    def publish_releases() -> None:
        for key in range(6):
            draft = create_draft(warehouse, (key, key))
            draft.append("notes", create_local_df(spark, [(key,)], NOTES_TABLE.ddl))
            draft.publish("both")

    reader = Warehouse(spark, warehouse.location, [SALES, NOTES_TABLE])
    futures_by_release = {}
    with JobPool(spark) as pool:
        write_future = pool.start(publish_releases)
        while not write_future.done():
            release = reader.latest()
            assert not release.missing_tables()
            if release.number not in futures_by_release:
                futures_by_release[release.number] = [
                    pool.start(rows_of, release[name], "key")
                    for name in ("sales", "notes")
                ]
        write_future.result()
    assert len(futures_by_release) > 2
    for release_number, futures in futures_by_release.items():
        assert [future.result() for future in futures] == [
            [(key,) for key in range(release_number - 1)]
        ] * 2


def test_second_writer_cannot_overwrite_first(warehouse):
    first_draft = create_draft(warehouse, (1, 1))
    second_draft = create_draft(warehouse, (2, 1))
    first_draft.publish("first")
    with pytest.raises(FileExistsError):
        second_draft.publish("second")
    assert rows_of(warehouse.latest()["sales"]) == [(1, 1)]


def test_discard_removes_only_draft_files(warehouse, tmp_path):
    create_draft(warehouse, (1, 1)).publish("first")
    files = set(tmp_path.rglob("*"))
    create_draft(warehouse, (2, 1)).discard()
    assert set(tmp_path.rglob("*")) == files


def test_partition_rewrite_preserves_other_partitions_and_key_high_water_mark(
    warehouse,
):
    before = create_draft(warehouse, (1, 1), (2, 2), (9, 2)).publish("first")
    draft = Draft(before)
    assert draft.rewrite("sales", ["2"], lambda df: df.filter("key < 9")) == 1
    after = draft.publish("second")
    assert rows_of(after.shared_with(before, "sales")) == [(1, 1)]
    assert rows_of(after.written_since(before, "sales")) == [(2, 2)]
    assert warehouse.latest().highest_key("sales") == 9


def test_modifying_copy_leaves_original_parquet_files_unchanged(spark, tmp_path):
    write_file(tmp_path / "plain" / "sales.parquet", SALES, [(5, 1), (7, 2)])
    original = Warehouse(spark, str(tmp_path / "plain"), [SALES])
    copy = original.latest().copy_to(str(tmp_path / "copy"))
    draft = Draft(copy.latest())
    draft.rewrite("sales", ["2"], lambda df: df.filter("month <> 2"))
    draft.publish("emptied")
    assert rows_of(copy.latest()["sales"]) == [(5, 1)]
    assert copy.latest().highest_key("sales") == 7
    assert rows_of(original.latest()["sales"]) == [(5, 1), (7, 2)]
    assert [path.name for path in (tmp_path / "plain").iterdir()] == ["sales.parquet"]
    with pytest.raises(FileExistsError):
        original.latest().copy_to(copy.location)


def test_copy_works_across_file_systems(spark, warehouse, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.other.link./mount", tmp_path.as_uri()
    )
    copy = (
        create_draft(warehouse, (1, 1))
        .publish("first")
        .copy_to("viewfs://other/mount/copy")
    )
    assert set_up_warehouse(copy).outcome == "kept"
    create_draft(copy, (2, 1)).publish("second")
    assert rows_of(copy.latest()["sales"]) == [(1, 1), (2, 1)]


def test_warehouse_can_be_moved(spark, warehouse, tmp_path):
    create_draft(warehouse, (1, 1)).publish("first")
    new_path = shutil.move(tmp_path / "warehouse", tmp_path / "elsewhere")
    assert rows_of(Warehouse(spark, str(new_path), [SALES]).latest()["sales"]) == [
        (1, 1)
    ]


def test_setup_keeps_empty_tables_and_fails_on_missing_table(
    spark, warehouse, tmp_path
):
    raw_parquet_df = spark.read.parquet(
        f"{warehouse.location}/sales", recursiveFileLookup=True
    )
    assert raw_parquet_df.columns == SALES.columns
    assert set_up_warehouse(warehouse).outcome == "kept"
    shutil.copytree(
        tmp_path / "warehouse",
        tmp_path / "damaged",
        ignore=shutil.ignore_patterns("notes"),
    )
    partial_warehouse = Warehouse(
        spark, str(tmp_path / "damaged"), [SALES, NOTES_TABLE]
    )
    with pytest.raises(MissingTables, match="lacks notes"):
        set_up_warehouse(partial_warehouse).raise_if_refused()
    assert (
        partial_warehouse.release_numbers()
        == warehouse.release_numbers()
        == range(1, 2)
    )


def test_compaction_preserves_rows(warehouse):
    for key in range(3):
        create_draft(warehouse, (key, 1)).publish("load")
    compact(warehouse, "sales").raise_on_failure()
    assert rows_of(warehouse.latest()["sales"]) == [(0, 1), (1, 1), (2, 1)]
    assert len(warehouse.latest()["sales"].inputFiles()) == 1


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    assert new_scratch_location(spark, "trial").startswith(get_checkpoint_dir(spark))
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in pin(spark.range(3)).inputFiles()
    )


def test_temporary_pins_removes_only_files_created_in_context(spark):
    outer_df = pin(spark.range(3))
    with temporary_pins():
        files = run_concurrently(
            spark, {"in a thread": lambda: pin(outer_df).inputFiles()}
        )["in a thread"]
    assert files
    assert not any(Folder(spark, path).exists() for path in files)
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
