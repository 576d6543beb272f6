"""Versioned Parquet tables at one location, with atomic multi-table commits.

A location starts as unversioned `<table>.parquet` files or folders. Jobs never overwrite them: they
write new folders and then commit a small manifest, `_versions/<number>.json`, listing the folders
of each table. Readers therefore see all of a job's changes or none, a job that fails partway
leaves the tables unchanged, and a running query keeps its snapshot. Only one job may write at a time.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql_text import literals
from tallyhouse.plans.parallelism import run_concurrently, union_all
from tallyhouse.plans.staging import output_folder
from tallyhouse.schema import STORED_TABLES, Table
from tallyhouse.sources import filesystem
from tallyhouse.sources.parts import DAY, id_range_start, in_ranges, on_days

# A `notes` key with this suffix pins an earlier version that a job still reads.
_BASE_VERSION_PINS = "_base_version"


@dataclass(frozen=True)
class TableFolders:
    """A table's data folders. Day and id range partitions supersede the matching rows in `whole`."""

    whole: list[str] = field(default_factory=list)
    days: dict[str, str] = field(default_factory=dict)
    ddl: str | None = None
    ranges: dict[str, list[str]] = field(default_factory=dict)

    @property
    def all(self) -> list[str]:
        return [
            *self.whole,
            *self.days.values(),
            *(folder for folders in self.ranges.values() for folder in folders),
        ]


class UserIdRanges(NamedTuple):
    """A set of `user_id` ranges, identified by their start ids, and their full replacement rows."""

    firsts: Collection[int]
    rows: DataFrame


@dataclass(frozen=True)
class Tables:
    """An immutable snapshot of the tables at a location.

    Tables that no version has written are read from `origin`. `notes` holds small metadata values
    that jobs commit along with their tables, such as the last batch a stream applied.
    `written` lists the tables changed by this version.
    """

    spark: SparkSession
    location: str
    origin: str
    version: int = 0
    folders: Mapping[str, TableFolders] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    written: Collection[str] = ()

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> Tables:
        """Open the given version at `location`, or the latest by default. Version 0 is the unversioned files."""
        location = filesystem.qualify_path(spark, location)
        if version is None:
            version = _find_latest_version(spark, location)
        if version == 0:
            return cls(spark, location, origin=location)
        manifest = json.loads(
            filesystem.read_text(spark, _version_file_path(location, version))
        )
        folders = {
            name: TableFolders(**entry) for name, entry in manifest["tables"].items()
        }
        return cls(
            spark,
            location,
            manifest["origin"],
            version,
            folders,
            manifest["notes"],
            manifest["written"],
        )

    @classmethod
    def create(cls, spark: SparkSession, location: str) -> Tables:
        """Create an empty table for each account, ledger and wallet table missing from `location`."""
        tables = cls.open(spark, location)
        missing = {
            table.name: TableFolders()
            for table in STORED_TABLES
            if not tables.has(table)
        }
        return tables._save(missing, {}) if missing else tables

    @classmethod
    def results(cls, spark: SparkSession, output: str | None = None) -> Tables:
        """Open the result store at `output`, or in a temporary folder that lasts until the application exits."""
        return cls.open(spark, output_folder(spark, output))

    @classmethod
    def working_copy(
        cls, spark: SparkSession, source: str, output: str | None = None
    ) -> Tables:
        """Return a shallow clone of the tables at `source` that publishes its changes to `output`.

        No data is copied and `source` is never modified. If `output` already has versions, resume
        from the latest. Without `output`, changes last only until the application exits.
        """
        target = cls.results(spark, output)
        if target.version:
            return target
        return replace(
            cls.open(spark, source), location=target.location, version=0
        )._save({}, {})

    def plain_path(self, table: Table) -> str:
        """Return the table's unversioned path, which is used until a job publishes the table."""
        return f"{self.origin}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        """Return whether the table has been published or exists at its unversioned path."""
        return table.name in self.folders or filesystem.exists(
            self.spark, self.plain_path(table)
        )

    def read(
        self,
        table: Table,
        days: Collection[date] | None = None,
        ranges: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table with its declared schema, optionally pruned to the given `days` or id `ranges`."""
        folders = self._folders_of(table)
        if days is not None or folders.days:
            partitions = {
                date.fromisoformat(day): [folder]
                for day, folder in folders.days.items()
            }
            requested, key_expr, build_filter = days, DAY, on_days
        else:
            partitions = {int(start): paths for start, paths in folders.ranges.items()}
            requested, key_expr, build_filter = ranges, id_range_start(), in_ranges
        reader = self.spark.read.schema(table.ddl)
        dfs = []
        if folders.whole and requested is None:
            base_df = reader.parquet(*folders.whole)
            dfs.append(
                base_df.filter(f"{key_expr} NOT IN {literals(partitions)}")
                if partitions
                else base_df
            )
        elif folders.whole and (base_keys := set(requested) - set(partitions)):
            dfs.append(reader.parquet(*folders.whole).filter(build_filter(base_keys)))
        if paths := [
            path
            for key in (partitions if requested is None else requested)
            for path in partitions.get(key, ())
        ]:
            dfs.append(reader.parquet(*paths))
        return union_all(dfs) if dfs else create_empty_df(self.spark, table)

    def result(self, name: str) -> DataFrame:
        """Read a result table by name, using the schema it was written with."""
        folders = self.folders[name]
        return self.spark.read.schema(folders.ddl).parquet(*folders.whole)

    def publish(
        self,
        overwrite: Mapping[Table | str, DataFrame] | None = None,
        overwrite_days: Mapping[Table, DataFrame] | None = None,
        overwrite_ranges: Mapping[Table, UserIdRanges] | None = None,
        append: Mapping[Table, DataFrame] | None = None,
        filled: Mapping[str, TableFolders] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Tables:
        """Run all writes concurrently, then commit them atomically as the next version.

        `overwrite` replaces entire tables. `overwrite_days` replaces only the `create_time` dates
        present in its rows, and `overwrite_ranges` only the listed id ranges.
        `append` adds rows to tables that are not partitioned by day. `filled` registers folders
        that the caller writes separately.
        """
        overwrite_ranges = {
            table: ranges
            for table, ranges in (overwrite_ranges or {}).items()
            if ranges.firsts
        }
        write_jobs = [
            (write_fn, table, data)
            for write_fn, changes in (
                (self._overwrite, overwrite),
                (self._overwrite_days, overwrite_days),
                (self._overwrite_ranges, overwrite_ranges),
                (self._append, append),
            )
            for table, data in (changes or {}).items()
        ]

        def run_write(job) -> tuple[str, TableFolders]:
            write_fn, table, data = job
            name = table if isinstance(table, str) else table.name
            return name, write_fn(table, data, self.new_folder(name))

        updated_folders = dict(run_concurrently(self.spark, run_write, write_jobs))
        return self._save({**updated_folders, **(filled or {})}, notes or {})

    def compact(self, table: Table) -> Tables:
        """Rewrite the table into a few files, partitioned by day or id range if its key allows.

        Useful after many appends, and as a one-off for a large unversioned table with unsorted
        files, so that later jobs scan only the partitions they touch.
        """
        truncated = replace(self, folders={**self.folders, table.name: TableFolders()})
        df = self.read(table)
        if "create_time" in table.key:
            return truncated.publish(overwrite_days={table: df})
        if table.key == ("user_id",):
            range_starts = df.selectExpr(f"collect_set({id_range_start()})").first()[0]
            return truncated.publish(
                overwrite_ranges={table: UserIdRanges(range_starts, df)}
            )
        return truncated.publish({table: df.hint("rebalance")})

    def new_folder(self, name: str) -> str:
        """Return a unique folder path for the next version of table `name`."""
        return f"{self.location}/{name}/v{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def history(self) -> Iterator[Tables]:
        """Yield this version and all earlier ones, newest first."""
        yield self
        oldest_version = 0 if self.origin == self.location else 1
        for version in reversed(range(oldest_version, self.version)):
            yield Tables.open(self.spark, self.location, version)

    def reverted(
        self, snapshot: Tables, tables: Collection[Table], notes: Collection[str]
    ) -> Tables:
        """Return a copy with `tables` and `notes` rolled back to `snapshot`, as a base for the next commit."""
        table_names = {table.name for table in tables}
        return replace(
            self,
            folders=_replace_entries(snapshot.folders, table_names, self.folders),
            notes=_replace_entries(snapshot.notes, notes, self.notes),
        )

    def fingerprint(self, tables: Collection[Table]) -> str:
        """Return a hash that changes whenever a version writes any of the given tables."""
        entries_json = json.dumps([asdict(self._folders_of(table)) for table in tables])
        return hashlib.sha256(entries_json.encode()).hexdigest()

    def is_intact(self, tables: Collection[Table]) -> bool:
        """Return whether all of this version's folders for `tables` still exist after retention cleanup."""
        return all(
            filesystem.exists(self.spark, folder)
            for table in tables
            for folder in self._folders_of(table).all
        )

    def pinned(self, consumer: str) -> tuple[Tables, dict[str, int]]:
        """Return the version `consumer` started from and the `notes` entry that protects it from cleanup."""
        version = self.notes.get(consumer + _BASE_VERSION_PINS, self.version)
        return Tables.open(self.spark, self.location, version), {
            consumer + _BASE_VERSION_PINS: version
        }

    def superseded_folders(self, keep: int) -> list[str]:
        """List this location's folders that are safe to delete: unused by pinned or the latest `keep` versions."""
        if keep < 1:
            raise ValueError("keep at least the current version")
        pinned_versions = {
            version
            for key, version in self.notes.items()
            if key.endswith(_BASE_VERSION_PINS)
        }
        retained, expired = set(), set()
        for age, snapshot in enumerate(self.history()):
            for folders in snapshot.folders.values():
                (
                    retained
                    if age < keep or snapshot.version in pinned_versions
                    else expired
                ).update(folders.all)
        managed_prefixes = tuple(f"{self.location}/{name}/v" for name in self.folders)
        return sorted(
            folder
            for folder in expired - retained
            if folder.startswith(managed_prefixes)
        )

    def _folders_of(self, table: Table) -> TableFolders:
        if table.optional and not self.has(table):
            return TableFolders()
        return self.folders.get(table.name, TableFolders([self.plain_path(table)]))

    def _overwrite(
        self, table: Table | str, rows: DataFrame, folder: str
    ) -> TableFolders:
        if isinstance(table, Table):
            rows = rows.selectExpr(*table.columns)
        rows.write.parquet(folder)
        return TableFolders([folder], ddl=_schema_ddl(rows))

    def _append(self, table: Table, rows: DataFrame, folder: str) -> TableFolders:
        current = self._folders_of(table)
        if not current.ranges:
            rows.selectExpr(*table.columns).write.parquet(folder)
            return replace(current, whole=[*current.whole, folder])
        added = self._write_parts(table, rows, folder, "ids", id_range_start())
        return replace(
            current,
            whole=current.whole
            + [path for start, path in added.items() if start not in current.ranges],
            ranges={
                start: [*paths, added[start]] if start in added else paths
                for start, paths in current.ranges.items()
            },
        )

    def _overwrite_days(
        self, table: Table, rows: DataFrame, folder: str
    ) -> TableFolders:
        current = self._folders_of(table)
        return replace(
            current,
            days=current.days | self._write_parts(table, rows, folder, "day", DAY),
        )

    def _overwrite_ranges(
        self, table: Table, ranges: UserIdRanges, folder: str
    ) -> TableFolders:
        current = self._folders_of(table)
        written = self._write_parts(table, ranges.rows, folder, "ids", id_range_start())
        updated_ranges = {
            start: [written[start]] if start in written else []
            for start in map(str, ranges.firsts)
        }
        return replace(current, ranges=current.ranges | updated_ranges)

    def _write_parts(
        self, table: Table, rows: DataFrame, folder: str, key_col: str, key_expr: str
    ) -> dict[str, str]:
        """Write one subfolder per partition. Rebalancing avoids small files but splits large partitions across tasks."""
        rebalanced_df = rows.selectExpr(
            *table.columns, f"{key_expr} AS {key_col}"
        ).hint("rebalance", key_col)
        rebalanced_df.write.partitionBy(key_col).parquet(folder)
        partition_names = [
            name for name in filesystem.list_names(self.spark, folder) if "=" in name
        ]
        return {
            name.removeprefix(f"{key_col}="): f"{folder}/{name}"
            for name in partition_names
        }

    def _save(
        self, updated_folders: Mapping[str, TableFolders], notes: Mapping[str, Any]
    ) -> Tables:
        folders = {**self.folders, **updated_folders}
        notes = {**self.notes, **notes}
        entries = {name: asdict(entry) for name, entry in folders.items()}
        manifest = {
            "origin": self.origin,
            "tables": entries,
            "notes": notes,
            "written": list(updated_folders),
        }
        version = self.version + 1
        filesystem.create_text_file(
            self.spark, _version_file_path(self.location, version), json.dumps(manifest)
        )
        return replace(
            self,
            version=version,
            folders=folders,
            notes=notes,
            written=list(updated_folders),
        )


def _replace_entries(source: Mapping, keys: Collection[str], base: Mapping) -> dict:
    unchanged = {key: entry for key, entry in base.items() if key not in keys}
    return unchanged | {key: source[key] for key in keys if key in source}


def _version_file_path(location: str, version: int) -> str:
    return f"{location}/_versions/{version:08d}.json"


def _find_latest_version(spark: SparkSession, location: str) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so no full listing is needed."""

    def is_missing(version: int) -> bool:
        return not filesystem.exists(spark, _version_file_path(location, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema, built so the optimizer can eliminate joins with it."""
    columns = ", ".join(
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def publish_result(
    rows: DataFrame,
    name: str,
    output: str | None = None,
    partition_by: Collection[str] = (),
) -> DataFrame:
    """Publish one result table at `output`, replacing the previous one, and read it back."""
    results = Tables.results(rows.sparkSession, output)
    folder = results.new_folder(name)
    rows.write.parquet(folder, partitionBy=list(partition_by))
    return results.publish(
        filled={name: TableFolders([folder], ddl=_schema_ddl(rows))}
    ).result(name)


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in rows.dtypes)
