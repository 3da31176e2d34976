"""A daily energy table, updated incrementally from new and late-arriving logs without rescanning the readings.

It consists of a ledger of processed files and mergeable meter-day summaries. A refresh is append-only: it adds one
summary for each meter-day in its files. Summaries are merged on read and during compaction.
"""

from pyspark.sql import DataFrame

from wattfleet.catalog import Catalog
from wattfleet.jobs.ingest import new_logs
from wattfleet.operators.energy import SYSTEM_COUNTER, daily_usage_sql
from wattfleet.operators.quality import IS_COMPLETE_SQL, merge_summaries, summarize_days
from wattfleet.scaling.skew import attach
from wattfleet.sources import ledger
from wattfleet.sources.logs import read_logs
from wattfleet.sources.store import TableChange, Store
from wattfleet.workspace import materialize

DAILY_ENERGY_TABLE = "daily_energy"


def backfill(store: Store, readings_df: DataFrame, entries_df: DataFrame) -> None:
    """Initialize the table from stored readings and the ledger entries of their source files."""
    daily_df = summarize_days(readings_df, [SYSTEM_COUNTER]).selectExpr(
        "*", "0L AS n_refreshed"
    )
    store.commit(
        TableChange(DAILY_ENERGY_TABLE, daily_df, "replace"),
        ledger.overwrite_ledger_change(entries_df),
    )


def refresh(store: Store, files_df: DataFrame, catalog: Catalog) -> None:
    """Append summaries of unprocessed logs. The table and ledger commit together, so no file is counted twice."""
    new_files_df = materialize(
        new_logs(files_df, ledger.find_matching_entries(store, files_df))
    )
    readings_df = read_logs(
        attach(files_df, new_files_df.select("file_path"), ["file_path"]),
        catalog.for_columns([SYSTEM_COUNTER]),
    )
    daily_df = summarize_days(readings_df, [SYSTEM_COUNTER]).selectExpr(
        "*", "n_rows AS n_refreshed"
    )
    store.commit(
        TableChange(DAILY_ENERGY_TABLE, daily_df),
        ledger.append_ledger_change(store, ledger.build_ledger_entries(new_files_df)),
    )


def read(store: Store) -> DataFrame:
    """Read the merged table. ``action`` shows whether each day was kept, inserted or updated since the backfill."""
    return merge_summaries(store.read(DAILY_ENERGY_TABLE)).selectExpr(
        "meter_id",
        "day",
        "n_rows",
        f"{IS_COMPLETE_SQL} AS complete",
        f"{daily_usage_sql(SYSTEM_COUNTER)} AS sys_kwh",
        "CASE n_refreshed WHEN 0 THEN 'kept' WHEN n_rows THEN 'inserted' ELSE 'updated' END AS action",
    )
