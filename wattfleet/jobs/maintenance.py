"""Store maintenance jobs: convert, append, upsert, deduplicate and compact."""

import posixpath
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from wattfleet.catalog import Catalog
from wattfleet.folders import Folder
from wattfleet.operators.duplicates import (
    deduplicate_with_conflict_check,
    deduplicate_readings,
    get_latest_log_lines,
    merge_corrections,
)
from wattfleet.operators.selection import cast_to_single_precision
from wattfleet.scaling.layout import PartitionLayout, deal
from wattfleet.scaling.skew import attach
from wattfleet.sources.downloads import LOG_SUFFIX, LogFolder
from wattfleet.sources.logs import parse_log_lines, extract_valid_readings, read_logs
from wattfleet.sources.store import (
    READINGS_TABLE,
    TableChange,
    Store,
    collect_distinct_days,
    with_day,
)
from wattfleet.workspace import materialize

STORE_SUFFIXES = (".store", ".parquet")


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read readings from a store or a plain Parquet table with a compatible schema. Raise ``ValueError`` otherwise."""
    store = Store(spark, path)
    if READINGS_TABLE in store:
        return store.read()
    if _get_suffix(path) in STORE_SUFFIXES and store.folder.exists():
        readings_df = spark.read.parquet(path)
        if {"seq", "meter_id", "ts"} <= set(readings_df.columns):
            return readings_df
    raise ValueError(f"{path} is no store of readings")


def read_readings(spark: SparkSession, path: str, catalog: Catalog) -> DataFrame:
    """Read a store (``.store``, ``.parquet``) or logs (``.csv``, or a folder). Suffixes are case-insensitive."""
    if _get_suffix(path) in STORE_SUFFIXES or READINGS_TABLE in Store(spark, path):
        return read_stored(spark, path)
    location = Folder(spark, path)
    if _get_suffix(path) in (LOG_SUFFIX, "") or (
        location.exists() and not location.is_file()
    ):
        # Readings are counted before they are written, so materialize the contents to read each log only once.
        return read_logs(materialize(LogFolder(spark, path).read()), catalog.logged)
    raise ValueError(f"{path} names neither logs nor a store")


def convert(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    catalog: Catalog,
    append: bool = False,
) -> Store:
    """Convert logs or a store to a store of 32-bit floats, overwriting its readings unless ``append`` is set."""
    float32_df = cast_to_single_precision(
        read_readings(spark, source_path, catalog), catalog.logged
    )
    store = Store(spark, target_path)
    store.commit(
        TableChange(READINGS_TABLE, float32_df, "append" if append else "replace")
    )
    return store


def append_logs(store: Store, files_df: DataFrame, catalog: Catalog) -> None:
    """Append all valid lines with their ``file_path``, without deduplicating. New measures are added to the schema."""
    store.commit(
        TableChange(
            READINGS_TABLE, read_logs(files_df, catalog.logged, keep=["file_path"])
        )
    )


def upsert_logs(store: Store, files_df: DataFrame, catalog: Catalog) -> None:
    """Upsert overlapping and corrected logs into the stored measures, leaving one row per meter and second.

    Only meter-days present in the logs are merged. Other rows in those day partitions are copied unchanged, and no
    other partition is read. Each stored row is shuffled once, to the task that both merges and writes it.
    """
    measures = catalog.held_by(store.read(days=())).logged
    corrections_df = extract_valid_readings(
        materialize(get_latest_log_lines(parse_log_lines(files_df, measures))), measures
    )
    affected_keys_df = (
        with_day(corrections_df)
        .selectExpr("meter_id", "day", "true AS _touched")
        .distinct()
    )
    stored_df = store.read(READINGS_TABLE, collect_distinct_days(corrections_df))
    layout = PartitionLayout.of(
        stored_df.unionByName(corrections_df, allowMissingColumns=True)
    )
    flagged_df = attach(stored_df, affected_keys_df, ["meter_id", "day"], "left").drop(
        "day"
    )
    affected_df, unaffected_df = (
        layout.deal(flagged_df.filter(condition).drop("_touched"))
        for condition in ("_touched", "_touched IS NULL")
    )
    merged_df = merge_corrections(
        deduplicate_readings(affected_df), layout.deal(corrections_df)
    )
    store.commit(
        TableChange(
            READINGS_TABLE,
            merged_df.unionByName(unaffected_df, allowMissingColumns=True),
            "replace_days",
        )
    )


def deduplicate(readings_df: DataFrame, store: Store) -> None:
    """Overwrite the readings in ``store`` with the first copy of each reading. The input may come from ``store``."""
    store.commit(
        TableChange(
            READINGS_TABLE,
            deduplicate_with_conflict_check(deal(readings_df)),
            "replace",
        )
    )


def compact(
    store: Store,
    table: str = READINGS_TABLE,
    days: Collection[str] | None = None,
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Compact the small files left by frequent appends, in the given day partitions or the whole table.

    For a table of partial aggregates, ``merge`` combines rows that share a key.
    """
    df = store.read(table, days)
    partition_by = store.partitioned_by(table)
    store.commit(
        TableChange(
            table,
            merge(df) if merge else df,
            by=partition_by,
            retired=store.files(table, days),
        )
    )


def _get_suffix(path: str) -> str:
    return posixpath.splitext(path.rstrip("/"))[1].lower()
