"""Idempotent ingestion of log files and captured polls into a store."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wattfleet.catalog import Catalog
from wattfleet.functions.sql import exprs, struct
from wattfleet.readings import READING_KEY_COLUMNS, N_VALUES_EXPR, value_column_exprs
from wattfleet.sources import ledger
from wattfleet.sources.downloads import BASENAME, IS_LOG, LogFolder
from wattfleet.sources.logs import (
    parse_log_lines,
    extract_valid_readings,
    filter_rejected_lines,
)
from wattfleet.sources.registers import build_poll_snapshots
from wattfleet.sources.rejects import (
    build_failed_poll_rejects,
    find_rejected_captures,
    quarantine_change,
)
from wattfleet.sources.repeats import not_yet_in
from wattfleet.sources.store import READINGS_TABLE, TableChange, Store
from wattfleet.sources.xml_polls import parse_distinct_polls
from wattfleet.workspace import materialize

REJECTED_LINES_TABLE = "rejected_lines"

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """The rows added by one run, read back from the store."""

    entries: DataFrame
    readings: DataFrame
    rejects: DataFrame


class IngestResult(NamedTuple):
    """The ledger entries that existed before a run, and the rows the run added."""

    already_stored: DataFrame
    added: LoadResult


def new_logs(
    listing_df: DataFrame,
    ledger_df: DataFrame,
    first_by: Sequence[str] = ("file_path",),
) -> DataFrame:
    """Return logs whose ``basename`` is not in ``ledger_df``, keeping the first per basename in ``first_by`` order."""
    return (
        listing_df.filter(IS_LOG)
        .groupBy(*exprs(f"{BASENAME} AS basename"))
        .agg(
            *exprs(f"min_by(struct(file_path, landed_at), {struct(first_by)}) AS _file")
        )
        .join(ledger_df, "basename", "left_anti")
        .selectExpr("basename", "_file.*")
    )


def ingest_logs(
    spark: SparkSession, pattern: str, store_path: str, catalog: Catalog
) -> IngestResult:
    """Append every log that matches ``pattern`` and is not yet in the ledger. Reruns are idempotent."""
    store = Store(spark, store_path)
    folder = LogFolder(spark, pattern)
    listing_df = materialize(folder.listing())
    load_result = load_logs(
        store,
        folder,
        new_logs(listing_df, ledger.find_matching_entries(store, listing_df)),
        catalog,
    )
    return IngestResult(
        ledger.read_ledger(store).join(load_result.entries, "basename", "left_anti"),
        load_result,
    )


def load_logs(
    store: Store, folder: LogFolder, new_files_df: DataFrame, catalog: Catalog
) -> LoadResult:
    """Write the ledger entries, readings and rejected lines of the files in ``new_files_df`` in a single commit."""
    new_files_df = materialize(new_files_df)
    # Files may still be arriving or growing, so read each one once and materialize its contents before writing.
    contents_df = materialize(folder.fetch(new_files_df))
    lines_df = parse_log_lines(contents_df, catalog.logged)
    readings_df = extract_valid_readings(lines_df, catalog.logged, keep=["file_path"])
    batch = LoadResult(
        ledger.build_ledger_entries(new_files_df),
        readings_df,
        filter_rejected_lines(lines_df),
    )
    if new_files_df.isEmpty():
        return batch
    log.info("Loading new log files from %s into %s", folder.pattern, store.folder.path)
    written_paths = store.commit(
        ledger.append_ledger_change(store, batch.entries),
        TableChange(READINGS_TABLE, readings_df),
        TableChange(REJECTED_LINES_TABLE, batch.rejects, by=None),
    )
    entries_df, readings_df, rejects_df = (
        store.read_files(table, paths) for table, paths in written_paths.items()
    )
    return LoadResult(
        entries_df.join(batch.entries, "basename", "left_semi").drop("bucket"),
        readings_df,
        rejects_df,
    )


def build_load_report(load_result: LoadResult) -> DataFrame:
    """Return each loaded file's ledger entry, row count, rejected line count, time range and peak power."""
    file_stats_df = load_result.readings.groupBy("file_path").agg(
        *exprs(
            "count(*) AS n_rows",
            "min(ts) AS first_ts",
            "max(ts) AS last_ts",
            "max(psys) AS psys_max",
        )
    )
    return (
        load_result.entries.join(file_stats_df, "file_path", "left")
        .join(
            load_result.rejects.groupBy("file_path").agg(
                *exprs("count(*) AS n_rejected")
            ),
            "file_path",
            "left",
        )
        .fillna(0, ["n_rows", "n_rejected"])
        .select(
            "basename",
            "file_path",
            "dt",
            "n_rows",
            "n_rejected",
            "first_ts",
            "last_ts",
            "psys_max",
        )
    )


def ingest_polls(
    register_blocks_df: DataFrame,
    xml_polls_df: DataFrame,
    store: Store,
    catalog: Catalog,
) -> None:
    """Decode register and XML captures into the store, and quarantine those that cannot be decoded.

    Polls that are already stored are filtered out before decoding, so reruns are idempotent.
    """

    def filter_new_captures(captures_df: DataFrame, transport: str) -> DataFrame:
        tagged_df = captures_df.selectExpr("*", f"'{transport}' AS transport")
        return not_yet_in(
            store, READINGS_TABLE, tagged_df, ["transport", *READING_KEY_COLUMNS]
        ).drop("transport")

    measures = catalog.logged
    snapshots_df = build_poll_snapshots(
        filter_new_captures(register_blocks_df, "register"),
        measures,
        with_integers=True,
    )
    parsed_xml_df = materialize(
        parse_distinct_polls(filter_new_captures(xml_polls_df, "xml"), measures)
    )
    decoded_df = (
        snapshots_df.selectExpr(
            "'register' AS transport", *READING_KEY_COLUMNS, "values"
        )
        .union(
            parsed_xml_df.filter("reason IS NULL").selectExpr(
                "'xml' AS transport", *READING_KEY_COLUMNS, "values"
            )
        )
        .selectExpr(
            "transport",
            *READING_KEY_COLUMNS,
            N_VALUES_EXPR,
            *value_column_exprs(measures),
        )
    )
    rejects_df = find_rejected_captures("register_blocks", register_blocks_df).union(
        build_failed_poll_rejects(parsed_xml_df)
    )
    store.commit(
        TableChange(READINGS_TABLE, decoded_df), quarantine_change(store, rejects_df)
    )
