"""Helpers for caching intermediate results or storing them in the shared folder set by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from wattfleet.folders import Folder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_materialized: WeakSet[DataFrame] = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="wattfleet-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, unless already materialized, so the result survives executor loss."""
    if rows not in _materialized:
        get_shared_folder(rows.sparkSession)
        rows = rows.checkpoint()
        _materialized.add(rows)
    return rows


def new_temp_path(spark: SparkSession, suffix: str) -> str:
    """Return a unique path in the shared folder, ending in ``suffix``."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/wattfleet-{uuid.uuid4().hex}-{suffix}"
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a temporary folder inside the shared folder and delete it on exit."""
    folder = Folder(spark, new_temp_path(spark, "scratch"))
    with folder.temporary():
        yield folder


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
