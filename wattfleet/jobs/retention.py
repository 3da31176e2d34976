"""Retention job: roll up readings older than a cutoff date into five-minute summaries in an archive store.

The store and the archive cannot be updated in one atomic commit. The store therefore records a batch ID (in its
``parcel`` note) and moves the expired files to that batch's staging folder. The archive commits their summaries
together with the batch ID, so no batch is applied twice. An interrupted run is completed by the next one. Only then
is the staging folder moved to the store's folder of replaced files.
"""

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame

from wattfleet.folders import Folder
from wattfleet.functions.sql import exprs, literal
from wattfleet.functions.times import bucket_start
from wattfleet.readings import READING_KEY_COLUMNS, resolve_measure_columns, project
from wattfleet.scaling.layout import TASK_COLUMN, deal, get_task_key
from wattfleet.sources.outputs import REPLACED_FOLDER
from wattfleet.sources.store import (
    READINGS_TABLE,
    TableChange,
    Store,
    collect_distinct_days,
)

SUMMARIES_TABLE = "summaries"
TRANSFERS_TABLE = "hand_overs"

BUCKET_SECONDS = 300

_STAGING_DIR = "_parcels"
_AGG_FUNCTIONS = {"n": "count", "min": "min", "mean": "avg", "max": "max"}


def archive_old_readings(store: Store, archive: Store, cutoff_date: date) -> list[str]:
    """Move readings before ``cutoff_date`` into the archive's ``summaries`` table. Newer partitions are unchanged.

    Each summary has the bucket start as ``ts``, the minimum ``seq``, ``n_rows``, and ``_n``, ``_min``, ``_mean`` and
    ``_max`` columns for every measure. Late-arriving readings are merged into their archived bucket by a later run.

    Returns the folders that no table references any more. Deleting them is left to the caller.
    """
    if pending_batch_id := store.notes.get("parcel"):
        _transfer_staged_batch(store, archive, pending_batch_id)

    if expired_days := [
        day for day in store.days(READINGS_TABLE) if day < cutoff_date.isoformat()
    ]:
        expired_files, batch_id = (
            store.files(READINGS_TABLE, expired_days),
            uuid.uuid4().hex,
        )
        store.commit(parcel=batch_id)
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(
                pool.map(
                    lambda path: store.folder.move(
                        path, f"{_STAGING_DIR}/{batch_id}/{path}"
                    ),
                    expired_files,
                )
            )
        _transfer_staged_batch(store, archive, batch_id)

    for batch_id in store.folder.names(_STAGING_DIR):
        store.folder.move(f"{_STAGING_DIR}/{batch_id}", f"{REPLACED_FOLDER}/{batch_id}")
    return store.unused_folders() + archive.unused_folders()


def summarize(readings_df: DataFrame, keep_tasks: bool = False) -> DataFrame:
    """Aggregate readings into five-minute summaries.

    ``keep_tasks`` retains the task column, so a store can write the result without another shuffle.
    """
    measures = resolve_measure_columns(readings_df)
    agg_exprs = (
        f"{func}({name}) AS {name}_{suffix}"
        for name in measures
        for suffix, func in _AGG_FUNCTIONS.items()
    )
    # A summary row is wider than a reading, so summaries dominate the partition size for meters that log infrequently.
    # They are weighted double because the task both aggregates them and sorts them for writing.
    weight_per_measure = f"greatest(n_rows, {2 * len(_AGG_FUNCTIONS)} * least(n_rows, {3600 // BUCKET_SECONDS}))"
    partitioned_df = deal(
        project(readings_df, measures), f"{len(measures) + 1} * {weight_per_measure}"
    )
    summaries_df = (
        partitioned_df.selectExpr("*", f"{bucket_start(BUCKET_SECONDS)} AS _bucket")
        .groupBy("meter_id", "_bucket", *get_task_key(partitioned_df))
        .agg(*exprs("min(seq) AS seq", "count(*) AS n_rows", *agg_exprs))
        .withColumnRenamed("_bucket", "ts")
    )
    return summaries_df if keep_tasks else summaries_df.drop(TASK_COLUMN)


def read_full_history(store: Store, archive: Store) -> DataFrame:
    """Return the union of archived summaries and raw readings (as single-row summaries), labelled by ``tier``."""
    readings_df = store.read()
    measures = resolve_measure_columns(readings_df)
    count_exprs = (f"bigint({name} IS NOT NULL) AS {name}_n" for name in measures)
    value_exprs = (
        f"{name} AS {name}_{suffix}"
        for name in measures
        for suffix in ("min", "mean", "max")
    )
    raw_df = project(readings_df, measures).selectExpr(
        *READING_KEY_COLUMNS,
        "'raw' AS tier",
        "1L AS n_rows",
        *count_exprs,
        *value_exprs,
    )
    if SUMMARIES_TABLE not in archive:
        return raw_df
    archived_df = (
        archive.read(SUMMARIES_TABLE).drop("day").selectExpr("*", "'archive' AS tier")
    )
    return raw_df.unionByName(archived_df, allowMissingColumns=True)


def _get_staging_folder(store: Store, batch_id: str) -> Folder:
    return Folder(store.spark, f"{store.folder.path}/{_STAGING_DIR}/{batch_id}")


def _transfer_staged_batch(store: Store, archive: Store, batch_id: str) -> None:
    transfer_df = store.spark.sql(f"SELECT {literal(batch_id)} AS hand_over")
    if (
        TRANSFERS_TABLE not in archive
        or archive.read(TRANSFERS_TABLE).join(transfer_df, "hand_over").isEmpty()
    ):
        summaries_df, days = _read_staged_batch(
            store, _get_staging_folder(store, batch_id)
        )
        if SUMMARIES_TABLE in archive and days.intersection(
            archive.days(SUMMARIES_TABLE)
        ):
            archived_df = archive.read(SUMMARIES_TABLE, days).drop("day")
            summaries_df = _merge_summaries(
                summaries_df.drop(TASK_COLUMN).unionByName(
                    archived_df, allowMissingColumns=True
                )
            )
        archive.commit(
            TableChange(SUMMARIES_TABLE, summaries_df, "replace_days"),
            TableChange(TRANSFERS_TABLE, transfer_df, by=None),
        )
    store.commit(parcel=None)


def _read_staged_batch(
    store: Store, staging_folder: Folder
) -> tuple[DataFrame, set[str]]:
    """Return a staged batch's summaries and days. An interrupted run may have left the batch incomplete or empty."""
    if any(name.endswith(".parquet") for name in staging_folder.names()):
        # Backward compatibility: earlier versions staged summaries instead of readings.
        summaries_df = store.spark.read.parquet(staging_folder.path)
        return summaries_df, collect_distinct_days(summaries_df)
    partition_dirs = [
        name
        for name in staging_folder.names(READINGS_TABLE)
        if staging_folder.names(f"{READINGS_TABLE}/{name}")
    ]
    readings_df = store.read(days=())
    if partition_dirs:
        readings_df = store.spark.read.schema(readings_df.schema).parquet(
            f"{staging_folder.path}/{READINGS_TABLE}"
        )
    return summarize(readings_df, keep_tasks=True), {
        name.removeprefix("day=") for name in partition_dirs
    }


def _merge_summaries(summaries_df: DataFrame) -> DataFrame:
    agg_exprs = ["min(seq) AS seq", "sum(n_rows) AS n_rows"]
    for name in (
        column.removesuffix("_mean")
        for column in summaries_df.columns
        if column.endswith("_mean")
    ):
        agg_exprs += [
            f"coalesce(sum({name}_n), 0) AS {name}_n",
            f"min({name}_min) AS {name}_min",
            f"try_divide(sum({name}_mean * {name}_n), sum({name}_n)) AS {name}_mean",
            f"max({name}_max) AS {name}_max",
        ]
    partitioned_df = deal(summaries_df)
    return partitioned_df.groupBy("meter_id", "ts", *get_task_key(partitioned_df)).agg(
        *exprs(*agg_exprs)
    )
