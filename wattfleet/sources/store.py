"""A folder of plain Parquet tables with atomic multi-table commits::

    meters.store/readings/day=2024-03-05/part-....parquet
    meters.store/ledger/bucket=17/part-....parquet
    meters.store/_commit/00000002.json

Loading a file adds both its readings and its ledger entry, and Spark cannot make two writes atomic. A job therefore
writes to ``_staged``, publishes a small commit marker, and only then moves the files into place. If it fails before
publishing the marker, the tables are unchanged; if it fails after, the next job to open the store completes the moves.

Files are never overwritten; replaced files are moved to ``_replaced``. A store supports one writer at a time, and a
concurrent writer fails on commit.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Literal

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from wattfleet.folders import Folder
from wattfleet.functions.times import DAY_EXPR
from wattfleet.scaling.layout import TASK_COLUMN, deal, get_task_key
from wattfleet.sources.outputs import REPLACED_FOLDER

READINGS_TABLE = "readings"
_MARKERS, _STAGED = "_commit", "_staged"

# Rows with at most this many columns cannot compress much in a shuffle, so Spark's own task sizing works for them.
_NARROW_TABLE_COLUMNS = 16


@dataclass(frozen=True)
class TableChange:
    """A pending write to a table partitioned by the column ``by``.

    Depending on ``mode``, the rows are appended, replace the whole table, or replace only their day partitions.
    The ``retired`` files are removed from the table in every mode.
    """

    table: str
    rows: DataFrame
    mode: Literal["append", "replace", "replace_days"] = "append"
    by: str | None = "day"
    retired: Collection[str] = ()


def with_day(df: DataFrame) -> DataFrame:
    return df if "day" in df.columns else df.selectExpr("*", f"{DAY_EXPR} AS day")


def collect_distinct_days(df: DataFrame) -> set[str]:
    return {
        row.day.isoformat() for row in with_day(df).select("day").distinct().collect()
    }


class Store:
    """A view of a store as of its latest commit. The store does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._marker = {"version": 0, "tables": {}, "notes": {}}
        self.refresh()

    def __contains__(self, table: str) -> bool:
        return table in self._marker["tables"]

    @property
    def notes(self) -> dict:
        """Metadata that jobs have committed along with their rows, such as a stream's ``batch_id``."""
        return self._marker["notes"]

    def refresh(self) -> None:
        """Load the latest commit marker and complete the commit if it was interrupted."""
        while (version := self._latest_version()) > self._marker["version"]:
            self._marker = (
                json.loads(
                    self.folder.read_text(_commit_marker_path(version)) or "null"
                )
                or self._marker
            )
        if version:
            self._finish()

    def partitioned_by(self, table: str) -> str | None:
        return self._entry(table)["by"]

    def days(self, table: str) -> list[str]:
        """Return the days that have data in a day-partitioned table."""
        partition_dirs = (
            name for name in self.folder.names(table) if name.startswith("day=")
        )
        return [
            name.removeprefix("day=")
            for name in partition_dirs
            if self.folder.names(f"{table}/{name}")
        ]

    def files(
        self, table: str, partitions: Collection[str] | None = None
    ) -> dict[str, int]:
        """Return a table's file paths and sizes, optionally limited to the given partitions."""
        return dict(
            file
            for folder in self._folders(table, partitions)
            for file in self._files_below(folder)
        )

    def read(
        self, table: str = READINGS_TABLE, days: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to ``days``. A column is null in rows written before it was added."""
        return self.read_files(table, self._folders(table, days))

    def read_files(self, table: str, paths: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema(table)).option(
            "basePath", f"{self.folder.path}/{table}"
        )
        return reader.parquet(*(f"{self.folder.path}/{path}" for path in paths))

    def read_or_empty(self, table: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with the given schema if it has never been written."""
        return (
            self.read(table)
            if table in self
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def commit(self, *changes: TableChange, **notes: object) -> dict[str, list[str]]:
        """Stage the changes in parallel, then commit them atomically. Return each table's new paths."""
        table_entries = {change.table: self._entry_after(change) for change in changes}
        self._refuse_foreign_data(table_entries)
        if len(table_entries) < len(changes):
            raise ValueError("A commit can change each table only once")
        staging_dir = f"{_STAGED}/{uuid.uuid4().hex}"
        version = self._marker["version"] + 1
        marker = {
            "version": version,
            "staged": staging_dir,
            "tables": self._marker["tables"] | table_entries,
        }
        marker["notes"] = self.notes | notes

        with Folder(self.spark, f"{self.folder.path}/{staging_dir}").temporary(
            kept_on_failure=True
        ):
            with ThreadPoolExecutor(max_workers=4) as pool:
                stage_change = inheritable_thread_target(self.spark)(self._stage)
                paths_by_table = dict(
                    zip(
                        table_entries,
                        pool.map(stage_change, changes, [staging_dir] * len(changes)),
                        strict=True,
                    )
                )
            moves = [
                (
                    _commit_marker_path(version - 1),
                    f"{REPLACED_FOLDER}/{_commit_marker_path(version - 1)}",
                )
            ]
            for replaced_paths, added_paths in paths_by_table.values():
                moves += [
                    (path, f"{REPLACED_FOLDER}/{version:08d}/{path}")
                    for path in replaced_paths
                ]
                moves += [(f"{staging_dir}/{path}", path) for path in added_paths]
            self.folder.create_text(f"{staging_dir}/moves", json.dumps(moves))
            self.folder.create_text(f"{staging_dir}/marker", json.dumps(marker))
            if self._latest_version() >= version:
                raise FileExistsError(
                    f"Another job has committed to {self.folder.path}"
                )
            self.folder.publish(f"{staging_dir}/marker", _commit_marker_path(version))
            self._marker = marker
            self._finish()
        return {
            table: added_paths for table, (_, added_paths) in paths_by_table.items()
        }

    def unused_folders(self) -> list[str]:
        """List folders of replaced or uncommitted files. They are safe to delete while no job is using the store."""
        return [
            f"{self.folder.path}/{parent}/{name}"
            for parent in (REPLACED_FOLDER, _STAGED)
            for name in self.folder.names(parent)
        ]

    def _latest_version(self) -> int:
        marker_names = [] if self.folder.is_file() else self.folder.names(_MARKERS)
        return max(
            (int(name.removesuffix(".json")) for name in marker_names), default=0
        )

    def _finish(self) -> None:
        """Apply the latest commit's pending file moves.

        A moved path is never reused, so any number of jobs can safely apply the moves, in any order.
        """
        moves_path = f"{self._marker['staged']}/moves"
        if self.folder.exists(moves_path):
            with ThreadPoolExecutor(max_workers=8) as pool:
                list(
                    pool.map(
                        lambda move: self.folder.move(*move),
                        json.loads(self.folder.read_text(moves_path) or "[]"),
                    )
                )
            self.folder.move(moves_path, f"{moves_path}-made")

    def _stage(
        self, change: TableChange, staging_dir: str
    ) -> tuple[set[str], list[str]]:
        """Write a change to the staging folder. Return the files it replaces and the files or folders it adds."""
        table, df = change.table, self._fitted_to_table(change)
        if change.by:
            sort_columns = [
                column for column in ("meter_id", "ts") if column in df.columns
            ]
            df = _repartition_for_write(df, change.by).sortWithinPartitions(
                change.by, *sort_columns
            )
        df.drop(TASK_COLUMN).write.parquet(
            f"{self.folder.path}/{staging_dir}/{table}",
            partitionBy=change.by,
            compression="zstd",
        )
        replaced_paths = set(change.retired)
        if table in self and change.mode != "append":
            days = [
                name.removeprefix("day=")
                for name in self.folder.names(f"{staging_dir}/{table}")
            ]
            replaced_paths.update(
                self.files(table, None if change.mode == "replace" else days)
            )
        return replaced_paths, list(self._additions(staging_dir, table))

    def _additions(self, staging_dir: str, path: str) -> Iterator[str]:
        if not self.folder.exists(path):
            yield path
            return
        for name in self.folder.names(f"{staging_dir}/{path}"):
            if not name.startswith("_"):
                yield from self._additions(staging_dir, f"{path}/{name}")

    def _fitted_to_table(self, change: TableChange) -> DataFrame:
        """Cast float and double columns to the table's precision. Raise on other type or partitioning mismatches."""
        df = with_day(change.rows) if change.by == "day" else change.rows
        if change.mode == "replace_days" and change.by != "day":
            raise ValueError(
                "Only a table that is partitioned by day can have days replaced"
            )
        if change.table not in self or change.mode == "replace":
            return df
        if change.by != self.partitioned_by(change.table):
            raise ValueError(f"Table {change.table!r} is stored with another layout")
        stored_types = {
            field.name: field.dataType.simpleString()
            for field in self._schema(change.table)
        }
        type_mismatches = {
            name: {dtype, stored_types[name]}
            for name, dtype in df.dtypes
            if stored_types.get(name, dtype) != dtype
        }
        incompatible_columns = [
            name
            for name, dtypes in type_mismatches.items()
            if dtypes != {"float", "double"}
        ]
        if incompatible_columns:
            raise TypeError(
                f"Columns {incompatible_columns} of {change.table!r} are stored with another type"
            )
        return df.withColumns(
            {
                name: expr(f"CAST({name} AS {stored_types[name]})")
                for name in type_mismatches
            }
        )

    def _entry_after(self, change: TableChange) -> dict:
        """Return the table's partition column and merged schema after the change is applied."""
        existing_fields = (
            self._entry(change.table)["columns"]
            if change.table in self and change.mode != "replace"
            else []
        )
        incoming_fields = (
            self._fitted_to_table(change).drop(TASK_COLUMN).schema.jsonValue()["fields"]
        )
        return {
            "by": change.by,
            "columns": list(
                {
                    field["name"]: field for field in existing_fields + incoming_fields
                }.values()
            ),
        }

    def _refuse_foreign_data(self, tables: Collection[str]) -> None:
        """Raise if a commit would hide the rows of a plain Parquet table or take over an untracked folder."""
        is_plain_table = self._marker["version"] == 0 and (
            self.folder.is_file()
            or any(
                name.endswith(".parquet") or "=" in name for name in self.folder.names()
            )
        )
        if is_plain_table or any(
            table not in self and self.folder.exists(table) for table in tables
        ):
            raise ValueError(
                f"{self.folder.path} holds data but is no store; convert it to a new store first"
            )

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise FileNotFoundError(f"{self.folder.path} holds no table {table!r}")
        return self._marker["tables"][table]

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson({"fields": self._entry(table)["columns"]})

    def _folders(self, table: str, partitions: Collection[str] | None) -> list[str]:
        if not self.partitioned_by(table) or partitions is None:
            return [table]
        return [
            f"{table}/{name}"
            for name in self.folder.names(table)
            if name.partition("=")[2] in partitions
        ]

    def _files_below(self, folder: str) -> Iterator[tuple[str, int]]:
        for entry in self.folder.entries(folder):
            if not entry.is_file:
                yield from self._files_below(f"{folder}/{entry.name}")
            elif entry.name.endswith(".parquet"):
                yield f"{folder}/{entry.name}", entry.size


def _repartition_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition so that a small table partition is written as one file and a large one is split across tasks."""
    is_wide_series = (
        partition_column == "day"
        and {"meter_id", "ts"} <= set(df.columns)
        and len(df.columns) > _NARROW_TABLE_COLUMNS
    )
    return (
        deal(df)
        if is_wide_series or get_task_key(df)
        else df.hint("rebalance", partition_column)
    )


def _commit_marker_path(version: int) -> str:
    return f"{_MARKERS}/{version:08d}.json"
