"""A streaming source for log files arriving in a download folder.

Spark's file source is unsuitable here: it skips some logs, and it tracks every path in driver memory. Instead, an
offset holds one checksum of file paths per *period* in which logs have arrived: hourly for the latest day, and daily
before that. A new log changes its period's checksum regardless of its modification time, and a micro-batch contains
all logs in the changed periods. That can redeliver earlier logs, so consumers must deduplicate against a ledger.

Offsets are checkpointed, so a restart does not redeliver unchanged periods, and an idle trigger starts no job.
"""

import hashlib
import posixpath
import re
import time
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from wattfleet.folders import Folder, resolve_arrow_filesystem
from wattfleet.sources.downloads import (
    LANDED_AT,
    PAGE_ENTRIES,
    LogFolder,
    folder_entries,
)

_HOUR_US = 3600 * 10**6
_MOST_TASKS = 256
_LANDINGS = pa.schema({"file_path": pa.string(), "modified_us": pa.int64()})

# Folder mtimes may have coarse resolution. A cached listing is reused only if the mtime had been unchanged for this
# many seconds when the listing was taken.
SETTLING_SECONDS = 2


def read_file_arrivals(folder: LogFolder) -> DataFrame:
    """Stream ``file_path`` and ``landed_at`` for a folder's log files, with at-least-once delivery."""
    folder.spark.dataSource.register(FileArrivalSource)
    options = {
        "root": Folder(folder.spark, folder.root).path_for_tasks,
        "log_paths": folder.log_paths,
    }
    return folder.spark.readStream.load(
        format=FileArrivalSource.name(), **options
    ).selectExpr("file_path", LANDED_AT)


class FileArrivalSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "wattfleet_landings"

    def schema(self) -> str:
        return "file_path STRING, modified_us BIGINT"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return FileArrivalReader(self.options["root"], self.options["log_paths"])


class _FolderListing(NamedTuple):
    """A cached folder listing. ``since`` is the monotonic time at which the mtime ``modified`` was first observed."""

    modified: int | None
    since: float
    is_settled: bool
    subfolders: list[str]
    checksums: Counter[int]


class FileArrivalReader(DataSourceStreamReader):
    """Stream reader that tracks one checksum per folder and hour instead of individual file paths.

    On filesystems with folder mtimes, such as mounts and HDFS, only folders whose entries have changed are relisted.
    """

    def __init__(self, root: str, log_paths: str):
        self._root = root
        self._log_paths = re.compile(log_paths)
        self._looks: dict[str, _FolderListing] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        hourly_checksums = Counter()
        period_checksums = Counter()
        for listing in self._look_around().values():
            hourly_checksums.update(listing.checksums)
        latest_day = max(hourly_checksums, default=0) // 24
        for hour in sorted(hourly_checksums):
            period_checksums[
                f"{hour}+1" if hour // 24 == latest_day else f"{hour // 24 * 24}+24"
            ] += hourly_checksums[hour]
        return {
            period: f"{checksum % 2**64:x}"
            for period, checksum in period_checksums.items()
        }

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        changed_periods = (
            map(int, period.split("+"))
            for period in end
            if end[period] != start.get(period)
        )
        changed_hours = {
            start_hour + i
            for start_hour, num_hours in changed_periods
            for i in range(num_hours)
        }
        listings = self._looks or self._look_around()
        folders = [
            folder
            for folder, listing in listings.items()
            if not changed_hours.isdisjoint(listing.checksums)
        ]
        num_partitions = min(len(folders), _MOST_TASKS) or 1
        return [
            InputPartition((folders[i::num_partitions], changed_hours))
            for i in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        folders, changed_hours = partition.value
        filesystem, base_path = resolve_arrow_filesystem(self._root)
        arrivals = (
            {"file_path": path, "modified_us": modified_us}
            for folder in folders
            for path, is_file, modified_us in self._entries(
                filesystem, base_path, folder
            )
            if is_file and modified_us // _HOUR_US in changed_hours
        )
        return (
            pa.RecordBatch.from_pylist(page, _LANDINGS)
            for page in batched(arrivals, PAGE_ENTRIES)
        )

    def _look_around(self) -> dict[str, _FolderListing]:
        filesystem, base_path = resolve_arrow_filesystem(self._root)
        listings, pending_folders = {}, [""]
        while pending_folders:
            folder = pending_folders.pop()
            listings[folder] = self._look_at(filesystem, base_path, folder)
            pending_folders += listings[folder].subfolders
        self._looks = listings
        return listings

    def _look_at(
        self, filesystem: arrow_fs.FileSystem, base_path: str, folder: str
    ) -> _FolderListing:
        has_folder_mtimes = (
            isinstance(filesystem, arrow_fs.LocalFileSystem)
            or filesystem.type_name == "hdfs"
        )
        mtime_ns = (
            filesystem.get_file_info(f"{base_path}/{folder}").mtime_ns
            if has_folder_mtimes
            else None
        )
        now = time.monotonic()
        cached = self._looks.get(folder)
        is_unchanged = (
            cached is not None and mtime_ns is not None and mtime_ns == cached.modified
        )
        if is_unchanged and cached.is_settled:
            return cached

        unchanged_since = cached.since if is_unchanged else now
        listing = _FolderListing(
            mtime_ns,
            unchanged_since,
            now - unchanged_since >= SETTLING_SECONDS,
            [],
            Counter(),
        )
        for path, is_file, modified_us in self._entries(filesystem, base_path, folder):
            if is_file:
                digest = hashlib.blake2b(path.encode(), digest_size=8).digest()
                listing.checksums[modified_us // _HOUR_US] += int.from_bytes(digest)
            else:
                listing.subfolders.append(path)
        return listing

    def _entries(
        self, filesystem: arrow_fs.FileSystem, base_path: str, folder: str
    ) -> Iterator[tuple[str, bool, int]]:
        """Yield ``(path, is_file, modified_us)`` for a folder's log files and subfolders."""
        for name, is_file, modified_us in folder_entries(
            filesystem, f"{base_path}/{folder}".rstrip("/"), timed=True
        ):
            path = posixpath.join(folder, name)
            if not is_file or self._log_paths.match(path):
                yield path, is_file, modified_us
