"""List and read log files in the download folder. File DataFrames have ``file_path``, ``landed_at`` and ``body``."""

import json
import os
import posixpath
import re
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from wattfleet.folders import Folder, resolve_arrow_filesystem
from wattfleet.functions.sql import literal
from wattfleet.functions.times import EPOCH
from wattfleet.scaling.skew import repartition_for_explode
from wattfleet.workspace import materialize, scratch_folder

LOG_SUFFIX = ".csv"
IS_LOG = rf"file_path RLIKE r'(?i)\{LOG_SUFFIX}\z'"
BASENAME = "substring_index(file_path, '/', -1)"
LANDED_AT = f"{EPOCH} + INTERVAL '0.000001' SECOND * modified_us AS landed_at"

# Maximum number of folder entries held in memory at a time.
PAGE_ENTRIES = 10_000

_WILDCARDS = {"*": "[^/]*", "?": "[^/]", "{": "(?:", "}": ")"}
_ENTRIES = "file_path STRING, is_file BOOLEAN, modified_us BIGINT"
_LEVELS_SHARED_OUT = 2

# The driver lists a remote tree breadth-first until it has found this many folders. Tasks list the rest in parallel.
_FOLDERS_TO_SHARE = 64


class LogFolder:
    """The log files matching a pattern: a file, a folder (searched recursively), or a glob of either.

    File paths are relative to the wildcard-free prefix of the pattern. Tasks list and open the files directly,
    because Spark's file scans skip empty files and names that start with ``_`` or a dot, and fail on names that
    contain a colon.
    """

    def __init__(self, spark: SparkSession, pattern: str):
        self.spark = spark
        self.pattern = Folder(spark, pattern).path
        literal_prefix = re.split(r"[*?\[{]", self.pattern)[0]
        is_folder = (
            literal_prefix == self.pattern
            and not Folder(spark, literal_prefix).is_file()
        )
        self.root = literal_prefix if is_folder else literal_prefix.rpartition("/")[0]
        # Regex for the relative log paths. It must work in both Python and Spark.
        glob_regex = _glob_to_regex(self.pattern[len(self.root) + 1 :] or "*")
        self.log_paths = rf"(?s)^(?={glob_regex}(/|$)).*(?i:\{LOG_SUFFIX})(?!.)"

    def read(self) -> DataFrame:
        """Return all log files with their contents."""
        return self.fetch(self.listing())

    def listing(self) -> DataFrame:
        """Return ``file_path`` and ``landed_at`` for all log files, without opening them.

        Folder entries are listed in pages and distributed across tasks, which recurse into subfolders and fetch
        modification times. This avoids holding the entire listing of a large flat folder in memory.
        """
        root = Folder(self.spark, self.root)
        expand_folders = partial(_expand_folders, root.path_for_tasks)
        entries = self.spark.sql(
            "SELECT '' AS file_path, false AS is_file, 0L AS modified_us"
        )
        if not is_mounted(root.path_for_tasks):
            entries = self._paged_top(root)
        for _ in range(_LEVELS_SHARED_OUT):
            entries = repartition_for_explode(
                entries.mapInArrow(partial(expand_folders, False), _ENTRIES),
                "file_path",
            )
        return (
            entries.mapInArrow(partial(expand_folders, True), _ENTRIES)
            .filter(f"is_file AND file_path RLIKE {literal(self.log_paths)}")
            .selectExpr("file_path", LANDED_AT)
        )

    def fetch(self, listing: DataFrame) -> DataFrame:
        """Read the contents of only the files in ``listing``."""
        files_to_read = repartition_for_explode(
            listing.select("file_path", "landed_at"), "file_path"
        )
        schema = "file_path STRING, landed_at TIMESTAMP_NTZ, body STRING"
        return files_to_read.mapInArrow(
            partial(_read_files, Folder(self.spark, self.root).path_for_tasks), schema
        )

    def _paged_top(self, root: Folder) -> DataFrame:
        """List the top of a remote tree. Only the Hadoop client paginates, so pages are staged as files for the tasks."""
        with scratch_folder(self.spark) as staging_folder:
            for page_no, page in enumerate(
                batched(_list_top_entries(root), PAGE_ENTRIES)
            ):
                staging_folder.create_text(
                    f"{page_no}.json", "\n".join(map(json.dumps, page))
                )
            return materialize(
                repartition_for_explode(
                    self.spark.read.json(staging_folder.path, _ENTRIES), "file_path"
                )
            )


def restore_folder(archive: DataFrame, folder: str) -> None:
    """Restore an archived download folder by writing each row's ``body`` to its ``file_path`` under ``folder``."""
    target = Folder(archive.sparkSession, folder)
    target.create()
    write_partition = partial(_write_files, target.path_for_tasks)
    archive.select("file_path", "body").mapInArrow(
        write_partition, "file_path STRING"
    ).count()


def is_mounted(folder: str) -> bool:
    return folder.startswith("file:")


def folder_entries(
    system: arrow_fs.FileSystem, folder: str, timed: bool
) -> Iterator[tuple[str, bool, int | None]]:
    """Yield ``(name, is_file, modified_us)`` for each file and subfolder.

    Mounted folders are listed lazily. Their modification times each cost an extra stat call, so they are omitted
    unless ``timed`` is set.
    """
    if not isinstance(system, arrow_fs.LocalFileSystem):
        file_infos = system.get_file_info(
            arrow_fs.FileSelector(folder, allow_not_found=True)
        )
        yield from (
            (info.base_name, info.is_file, (info.mtime_ns or 0) // 1000)
            for info in file_infos
        )
    elif os.path.isdir(folder):
        with os.scandir(folder) as entries:
            for entry in entries:
                if entry.is_file() or entry.is_dir():
                    yield entry.name, entry.is_file(), (
                        _get_mtime_us(system, entry.path) if timed else None
                    )


def _get_mtime_us(system: arrow_fs.FileSystem, path: str) -> int:
    return (system.get_file_info(path).mtime_ns or 0) // 1000


def _entry(file_path: str, is_file: bool, modified_us: int | None) -> dict:
    return {"file_path": file_path, "is_file": is_file, "modified_us": modified_us}


def _list_top_entries(root: Folder) -> Iterator[dict]:
    """List the top of a tree breadth-first, yielding its files and the subfolders that are left unexpanded."""
    pending_folders, folder_count = deque([""]), 1
    while pending_folders:
        folder = pending_folders.popleft()
        for name, is_file, _, modified_ms in root.entries(folder):
            folder_count += not is_file
            if is_file or folder_count > _FOLDERS_TO_SHARE:
                yield _entry(posixpath.join(folder, name), is_file, 1000 * modified_ms)
            else:
                pending_folders.append(posixpath.join(folder, name))


def _glob_to_regex(glob: str) -> str:
    regex_parts, brace_depth = [], 0
    for token in re.findall(r"\[[^\]]+\]|.", glob, re.DOTALL):
        brace_depth += (token == "{") - (token == "}")
        if len(token) > 1:
            regex_parts.append(token.replace("[!", "[^"))
        elif token == "," and brace_depth:
            regex_parts.append("|")
        else:
            regex_parts.append(_WILDCARDS.get(token, re.escape(token)))
    return "".join(regex_parts)


def _expand_folders(
    root: str, is_last: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder with its children and pass files through. The last pass recurses fully and fills in mtimes."""
    system, base_path = resolve_arrow_filesystem(root)

    def expand_entry(
        file_path: str, is_file: bool, modified_us: int | None
    ) -> Iterator[dict]:
        path = f"{base_path}/{file_path}".rstrip("/")
        if is_file:
            yield _entry(
                file_path,
                True,
                (
                    _get_mtime_us(system, path)
                    if is_last and not modified_us
                    else modified_us
                ),
            )
            return
        for name, *metadata in folder_entries(system, path, timed=False):
            child_path = posixpath.join(file_path, name)
            yield from (
                expand_entry(child_path, *metadata)
                if is_last
                else [_entry(child_path, *metadata)]
            )

    for batch in batches:
        for page in batched(
            (entry for row in batch.to_pylist() for entry in expand_entry(**row)),
            PAGE_ENTRIES,
        ):
            yield pa.RecordBatch.from_pylist(page, batch.schema)


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    system, base_path = resolve_arrow_filesystem(root)
    for batch in batches:
        for row_index, file_path in enumerate(batch["file_path"].to_pylist()):
            with system.open_input_stream(
                f"{base_path}/{file_path}", compression=None
            ) as stream:
                body = stream.read().decode(errors="replace")
            yield batch.slice(row_index, 1).append_column("body", pa.array([body]))


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    system, base_path = resolve_arrow_filesystem(root)
    for batch in batches:
        for file_path, body in zip(
            batch["file_path"].to_pylist(), batch["body"], strict=True
        ):
            target_path = posixpath.normpath(f"{base_path}/{file_path}")
            if not target_path.startswith(f"{base_path}/"):
                raise ValueError(f"{file_path!r} lies outside the folder")
            system.create_dir(posixpath.dirname(target_path))
            with system.open_output_stream(target_path, compression=None) as stream:
                stream.write(body.as_buffer())
        yield batch.select(["file_path"])
