"""Streaming version of the daily ingest job, which watches the download folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattfleet.catalog import Catalog
from wattfleet.jobs.ingest import load_logs, new_logs
from wattfleet.sources import ledger
from wattfleet.sources.downloads import LogFolder
from wattfleet.sources.landings import read_file_arrivals
from wattfleet.sources.store import Store
from wattfleet.streaming.feeds import has_uncommitted_batch, start_store_stream
from wattfleet.workspace import materialize


def start_log_ingestion(
    spark: SparkSession,
    pattern: str,
    store_path: str,
    catalog: Catalog,
    arrivals: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that loads each log name exactly once, from the earliest file to arrive with that name.

    Arrival order is based on modification time. For folders that have lost those times, such as after a restore,
    pass ``arrivals``, a table of ``file_path`` and ``landed_at``. The stream only discovers candidate files and the
    ledger is the source of truth, so nothing is loaded twice if a micro-batch is rerun or the checkpoint is lost.
    """
    folder = LogFolder(spark, pattern)

    def load_batch(store: Store, batch_df: DataFrame, _batch_id: int) -> None:
        files_df = materialize(batch_df)
        ledger_entries = ledger.find_matching_entries(store, files_df)
        if arrivals is not None:
            joined_df = files_df.join(
                arrivals.selectExpr("file_path", "landed_at AS _known"),
                "file_path",
                "left",
            )
            files_df = joined_df.selectExpr(
                "file_path", "coalesce(_known, landed_at) AS landed_at"
            )
        load_logs(
            store,
            folder,
            new_logs(files_df, ledger_entries, first_by=["landed_at", "file_path"]),
            catalog,
        )

    file_stream_df = read_file_arrivals(folder)
    # With a Python data source, an availableNow run processes a single micro-batch, even if that is just the retry
    # of an uncommitted one. Finish that batch first so the next run picks up new files.
    if not every and has_uncommitted_batch(spark, store_path):
        start_store_stream(
            file_stream_df, store_path, load_batch, None
        ).awaitTermination()
    return start_store_stream(file_stream_df, store_path, load_batch, every)
