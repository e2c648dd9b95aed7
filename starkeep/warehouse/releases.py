"""Write-audit-publish: atomic commits across multiple Parquet tables.

A job writes only to its own folders and never modifies a published file. It commits by adding one
numbered marker file that lists the folders of every table. Readers start from the latest marker, so
they never see a partial commit or the orphaned files of a crashed job.

Assumes a single writer at a time and a file system with atomic renames.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from starkeep.runtime.files import Folder
from starkeep.runtime.frames import aggregate, create_local_df, union_by_name
from starkeep.runtime.scratch import observed
from starkeep.schema.tables import Table

_MARKER_DIR = "_releases"
_PARTITION_COLUMN = "part"
_NO_ROWS = "empty"


class MissingTables(Exception):
    """Raised when a required table is missing from the warehouse."""


class MissingReleaseMarker(MissingTables):
    """Raised when a marker is missing, so the latest release cannot be determined reliably."""


@dataclass(frozen=True)
class StoredTable:
    """Table metadata. `folders` maps each folder to its partition value, or None if it may contain any partition.

    `revision` changes whenever existing rows may have been updated or deleted, but not on append.
    """

    folders: Mapping[str, str | None]
    highest_key: int | None = None
    revision: str = ""


class Warehouse:
    """The tables at a storage location. Until the first release, they are read from `<table>.parquet` files."""

    def __init__(self, spark: SparkSession, location: str, tables: Iterable[Table]):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.location = self.folder.location
        self.tables = {table.name: table for table in tables}
        # Folders are immutable once written, so their file listings can be cached.
        self.read = lru_cache(maxsize=64)(self._read)

    def release_numbers(self) -> range:
        """Return all release numbers. They run from 1, so exponential search finds the last; a gap is an error."""

        def is_unused(number: int) -> bool:
            return not self.folder.exists(_marker_path(number))

        file_count = self.folder.count(_MARKER_DIR)
        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        next_number = bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
        )
        if file_count != next_number - 1:
            # Unrelated files or a commit since the listing cause harmless mismatches, so check the file names.
            listed = {
                int(name[:-5])
                for name in self.folder.names(_MARKER_DIR)
                if re.fullmatch(r"\d+\.json", name)
            }
            if missing := [
                n
                for n in range(1, max(listed, default=0))
                if n not in listed and is_unused(n)
            ]:
                raise MissingReleaseMarker(
                    f"{self.location} has lost the marker of release {missing[0]}; restore it"
                )
        return range(1, next_number)

    def latest(self) -> Release:
        """Return the latest release as a snapshot that later commits do not affect."""
        if numbers := self.release_numbers():
            return self.release(numbers[-1])
        paths = {name: f"{name}.parquet" for name in self.tables}
        return Release(
            self,
            {
                name: StoredTable({p: None})
                for name, p in paths.items()
                if self.folder.exists(p)
            },
        )

    def release(self, number: int) -> Release:
        """Load the release with the given number."""
        marker = json.loads(self.folder.read_text(_marker_path(number)))
        stored = {
            name: StoredTable(**entry) for name, entry in marker["tables"].items()
        }
        load_time = marker["load_time"] and datetime.fromisoformat(marker["load_time"])
        return Release(
            self, stored, number, marker["label"], load_time, marker["notes"]
        )

    def _read(self, name: str, folders: tuple[str, ...]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.tables[name].ddl)
        return self.spark.read.schema(self.tables[name].ddl).parquet(
            *map(self.folder.path, folders)
        )


class TableSet(Mapping[str, DataFrame]):
    """The declared tables that exist, keyed by name. Tables declared only by other jobs are preserved but not read."""

    def __init__(self, warehouse: Warehouse, stored: Mapping[str, StoredTable]):
        self.warehouse = warehouse
        self.stored = dict(stored)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self._entry(name).folders)

    def __contains__(self, name: object) -> bool:
        return name in self.stored and name in self.warehouse.tables

    def __iter__(self) -> Iterator[str]:
        return (name for name in self.warehouse.tables if name in self.stored)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def is_empty(self, name: str) -> bool:
        """Return whether the metadata alone shows that the table is empty."""
        return all(
            partition == _NO_ROWS for partition in self._entry(name).folders.values()
        )

    def partitions(self, name: str, partitions: Collection[str]) -> DataFrame:
        """Read only the folders that may contain rows of the given partitions."""
        return self._read(name, self._folders_holding(name, partitions))

    def written_since(self, baseline: TableSet, name: str) -> DataFrame:
        """Read the folders added since `baseline`. For an append-only table, these contain its new rows."""
        base_folders = baseline.stored[name].folders if name in baseline else {}
        return self._read(
            name,
            [
                folder
                for folder in self._entry(name).folders
                if folder not in base_folders
            ],
        )

    def shared_with(self, baseline: TableSet, name: str) -> DataFrame:
        """Read the folders that `baseline` also references."""
        base_folders = baseline.stored[name].folders if name in baseline else {}
        return self._read(
            name,
            [folder for folder in self._entry(name).folders if folder in base_folders],
        )

    def highest_key(self, name: str) -> int:
        """Return the table's high-water mark: the highest key it has ever used, or 0 if none."""
        self.find_highest_keys([name])
        return self.stored[name].highest_key

    def find_highest_keys(self, names: Collection[str]) -> None:
        """Scan externally written tables for their high-water marks; markers record those of all other tables."""
        to_scan = {
            name: self.warehouse.tables[name].key
            for name in names
            if self._entry(name).highest_key is None
        }
        if to_scan:
            key_dfs = (
                self[name].selectExpr(f"'{name}' AS name", f"{key} AS key")
                for name, key in to_scan.items()
            )
            max_keys = dict(
                aggregate(union_by_name(key_dfs), ["name"], "max(key)").collect()
            )
            self.stored |= {
                name: replace(self.stored[name], highest_key=max_keys.get(name, 0))
                for name in to_scan
            }

    def _entry(self, name: str) -> StoredTable:
        if name not in self.stored:
            raise MissingTables(f"{self.warehouse.location} has no table {name}")
        return self.stored[name]

    def _folders_holding(self, name: str, partitions: Collection[str]) -> list[str]:
        return [
            folder
            for folder, part in self._entry(name).folders.items()
            if part is None or part in partitions
        ]

    def _read(self, name: str, folders: Collection[str]) -> DataFrame:
        folder_partitions = self._entry(name).folders
        return self.warehouse.read(
            name,
            tuple(
                folder for folder in folders if folder_partitions[folder] != _NO_ROWS
            ),
        )


class Release(TableSet):
    """A published snapshot. `notes` holds metadata committed atomically with the tables, such as a load number."""

    def __init__(
        self,
        warehouse: Warehouse,
        stored: Mapping[str, StoredTable],
        number: int = 0,
        label: str = "found",
        load_time: datetime | None = None,
        notes: Mapping[str, object] | None = None,
    ):
        super().__init__(warehouse, stored)
        self.number = number
        self.label = label
        self.load_time = load_time
        self.notes = dict(notes or {})

    def missing_tables(self) -> list[str]:
        """Return the declared tables that were never created or are missing a folder."""
        exists = self.warehouse.folder.exists
        return [
            name
            for name in self.warehouse.tables
            if name not in self.stored
            or not all(map(exists, self.stored[name].folders))
        ]

    def create_views(self) -> None:
        """Register each table, as of this release, as a temporary view with the same name."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)

    def copy_to(self, location: str, names: Iterable[str] | None = None) -> Warehouse:
        """Create a writable shallow clone of some or all tables. Published files are shared, not copied."""
        clone = Warehouse(
            self.warehouse.spark, location, self.warehouse.tables.values()
        )
        draft = Draft(clone.latest())
        if draft.stored:
            raise FileExistsError(f"{location} already holds warehouse tables")
        for name in self.stored if names is None else names:
            entry = self._entry(name)
            source_folders = {
                self.warehouse.folder.path(folder): part
                for folder, part in entry.folders.items()
            }
            draft.stored[name] = replace(entry, folders=source_folders)
        draft.notes = dict(self.notes)
        draft.publish("copy", self.load_time)
        return clone


class Draft(TableSet):
    """Staged changes to a release, not yet visible to readers. Different tables may be written concurrently."""

    def __init__(self, base: Release):
        super().__init__(base.warehouse, base.stored)
        self.base = base
        self.notes = dict(base.notes)
        self.rewritten: set[str] = set()
        # Per-table count of rows written with a key above the previous high-water mark.
        self.new_keys: Counter[str] = Counter()
        self._own_folders: list[str] = []

    def find_highest_keys(self, names: Collection[str]) -> None:
        unchanged = [
            name
            for name in names
            if name in self.base and self.stored[name] == self.base.stored[name]
        ]
        self.base.find_highest_keys(unchanged)
        self.stored |= {name: self.base.stored[name] for name in unchanged}
        super().find_highest_keys(names)

    def ensure(self, *names: str) -> None:
        """Register each named table as empty if it does not exist yet, without writing files."""
        for name in names:
            self.stored.setdefault(name, StoredTable({}, highest_key=0))

    def create(self, name: str) -> None:
        """Write an empty table to Parquet so that other tools can read its schema."""
        self.ensure(name)
        folder = self._new_folder(name)
        self[name].write.parquet(self.warehouse.folder.path(folder))
        self.stored[name] = StoredTable({folder: _NO_ROWS}, highest_key=0)

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows to a table and return the number of rows written."""
        if self.warehouse.tables[name].has_surrogate_key:
            self.find_highest_keys([name])
        return self._write(name, rows, self._entry(name).folders)

    def overwrite(self, name: str, rows: DataFrame) -> int:
        """Replace all rows of a table and return the new row count."""
        self._begin_rewrite(name)
        return self._write(name, rows, {})

    def rewrite(
        self,
        name: str,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> int:
        """Overwrite the given partitions with `transform(df)`, without reading the other folders.

        `transform` must preserve rows from other partitions, which it can receive from externally written tables.
        """
        self._begin_rewrite(name)
        replaced = set(self._folders_holding(name, partitions))
        retained = {
            folder: part
            for folder, part in self.stored[name].folders.items()
            if folder not in replaced
        }
        return self._write(name, transform(self.partitions(name, partitions)), retained)

    def merge_folders(
        self,
        name: str,
        folders: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact the given folders into one per partition. `transform` must preserve their logical content."""
        retained = {
            folder: part
            for folder, part in self.stored[name].folders.items()
            if folder not in folders
        }
        self._write(name, transform(self._read(name, folders)), retained)

    def publish(self, label: str, load_time: datetime | None = None) -> Release:
        """Commit all staged changes. Raises FileExistsError if another writer has published since the base release."""
        base = self.base
        load_time = load_time or base.load_time
        marker = {
            "label": label,
            "load_time": load_time and load_time.isoformat(),
            "notes": self.notes,
            "tables": {name: asdict(entry) for name, entry in self.stored.items()},
        }
        # From here on the commit may succeed even if an error is raised, so `discard` must not delete the folders.
        self._own_folders.clear()
        self.warehouse.folder.create(_MARKER_DIR)
        self.warehouse.folder.write_new(
            _marker_path(base.number + 1), json.dumps(marker, indent=1)
        )
        return Release(
            self.warehouse, self.stored, base.number + 1, label, load_time, self.notes
        )

    def discard(self) -> None:
        """Remove the unpublished folders that this draft wrote."""
        while self._own_folders:
            self.warehouse.folder.remove(self._own_folders.pop())

    def _begin_rewrite(self, name: str) -> None:
        # Record the high-water mark before its row can be deleted, so that keys are never reused.
        self.find_highest_keys([name])
        self.rewritten.add(name)
        self.stored[name] = replace(self.stored[name], revision=uuid.uuid4().hex[:12])

    def _new_folder(self, name: str) -> str:
        folder = f"{name}/{self.base.number + 1:06d}-{uuid.uuid4().hex[:12]}"
        self._own_folders.append(folder)
        return folder

    def _write(
        self, name: str, rows: DataFrame, retained_folders: Mapping[str, str | None]
    ) -> int:
        table = self.warehouse.tables[name]
        folder = self._new_folder(name)
        part_cols = [_PARTITION_COLUMN] if table.partition_by else []
        typed_df = rows.selectExpr(
            *table.typed_columns,
            *(f"string({table.partition_by}) AS {c}" for c in part_cols),
        )
        key = table.key if table.fields[0].type == "bigint" else "0"
        highest_key = self._entry(name).highest_key
        key_metrics = {
            "highest": f"coalesce(max({key}), 0)",
            "fresh": f"count_if({key} > {highest_key or 0})",
        }
        observed_df, observation = observed(typed_df, count="count(*)", **key_metrics)
        output_df = (
            observed_df.sortWithinPartitions(*part_cols, *table.sort_by)
            if table.sort_by
            else observed_df
        )
        output_df.write.partitionBy(*part_cols).parquet(
            self.warehouse.folder.path(folder)
        )

        metrics = observation.get
        folders = dict(retained_folders)
        if metrics["count"]:
            folders |= self._partition_folders(folder) if part_cols else {folder: None}
        highest_key = (
            None if highest_key is None else max(highest_key, metrics["highest"])
        )
        self.stored[name] = replace(
            self.stored[name], folders=folders, highest_key=highest_key
        )
        self.new_keys[name] += metrics["fresh"]
        return metrics["count"]

    def _partition_folders(self, folder: str) -> dict[str, str | None]:
        children = (
            child
            for child in self.warehouse.folder.names(folder)
            if child.startswith(f"{_PARTITION_COLUMN}=")
        )
        return {f"{folder}/{child}": child.partition("=")[2] for child in children}


def by_partition(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance rows by table partition to avoid writing small files. Spark splits oversized partitions."""
    if not table.partition_by:
        return rows.hint("rebalance")
    return (
        rows.selectExpr("*", f"{table.partition_by} AS _{_PARTITION_COLUMN}")
        .hint("rebalance", f"_{_PARTITION_COLUMN}")
        .drop(f"_{_PARTITION_COLUMN}")
    )


def _marker_path(number: int) -> str:
    return f"{_MARKER_DIR}/{number:06d}.json"
