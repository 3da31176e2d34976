"""Directory operations on any filesystem that Spark is configured for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class FileEntry(NamedTuple):
    name: str
    is_file: bool
    size: int
    modified_ms: int


class Folder:
    """Hadoop FileSystem wrapper for small file operations between jobs, using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_type(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    @property
    def path_for_tasks(self) -> str:
        """The path resolved through any mount table, for ``resolve_arrow_filesystem``. The directory must exist."""
        return self._system.resolvePath(self._locate("")).toString()

    def is_file(self) -> bool:
        return self._system.isFile(self._locate(""))

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._locate(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._locate(subdir))
        )

    def entries(self, subdir: str = "") -> Iterator[FileEntry]:
        """Yield the entries of a subdirectory using a paginated listing."""
        listing = self._system.listStatusIterator(self._locate(subdir))
        while listing.hasNext():
            status = listing.next()
            yield FileEntry(
                status.getPath().getName(),
                status.isFile(),
                status.getLen(),
                status.getModificationTime(),
            )

    def create(self, subdir: str = "") -> None:
        self._system.mkdirs(self._locate(subdir))

    def read_text(self, name: str) -> str | None:
        """Return a file's text, or ``None`` if it does not exist or was moved concurrently."""
        try:
            with closing(self._system.open(self._locate(name))) as stream:
                return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError:
            if self.exists(name):
                raise
            return None

    def create_text(self, name: str, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        with closing(self._system.create(self._locate(name), False)) as stream:
            stream.write(text.encode())

    def publish(self, staging_name: str, name: str) -> None:
        """Move a staged file or directory to its final name with a single rename, failing if the target exists."""
        target_path = self._locate(name)
        self._system.mkdirs(target_path.getParent())
        if self.exists(name) or not self._system.rename(
            self._locate(staging_name), target_path
        ):
            raise FileExistsError(
                f"Could not publish {self.path}/{name}: is another job writing there?"
            )

    def move(self, source: str, target: str) -> None:
        """Like ``publish``, but a no-op if another job already moved the source. Its name must never be reused."""
        try:
            if self.exists(source):
                self.publish(source, target)
        except (FileExistsError, Py4JJavaError):
            if self.exists(source):
                raise

    @contextmanager
    def temporary(self, kept_on_failure: bool = False) -> Iterator[None]:
        """Create this directory and delete it on exit. Fails if it exists, so existing data is never deleted."""
        if self.exists():
            raise FileExistsError(f"{self.path} exists already")
        self.create()
        skip_cleanup = kept_on_failure
        try:
            yield
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._system.delete(self._locate(""), True)

    def _locate(self, name: str):
        return self._path_type(f"{self.path}/{name}")


def resolve_arrow_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a ``Folder.path_for_tasks`` URI. Python workers have no JVM access."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.strip("/")
    authority, _, path = rest.strip("/").partition("/")
    filesystem, root = arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}".rstrip("/")
