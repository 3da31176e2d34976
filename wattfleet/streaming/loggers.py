"""Streaming jobs that convert captured polls to log lines.

The output is a store with the ``lines`` table and one folder of text files per micro-batch under ``logs/``.
Late and duplicate polls can arrive with unbounded delay, so no watermark could safely evict them from Spark's state.
Instead, each commit records the highest ``seq`` seen as a high-water mark. Polls above it are known to be new, and
only the rest are deduplicated against the stored tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattfleet.catalog import Catalog, Measure
from wattfleet.readings import READING_KEY_COLUMNS
from wattfleet.scaling.skew import spread
from wattfleet.sources.exports import LogStyle, write_text_files
from wattfleet.sources.registers import build_poll_snapshots, filter_valid_blocks
from wattfleet.sources.rejects import (
    build_failed_poll_rejects,
    find_rejected_captures,
    quarantine_change,
)
from wattfleet.sources.repeats import DedupLookback, not_yet_in
from wattfleet.sources.store import TableChange, Store
from wattfleet.sources.xml_polls import parse_distinct_polls
from wattfleet.streaming.feeds import start_store_stream
from wattfleet.workspace import cached

LINES_TABLE = "lines"
PENDING_BLOCKS_TABLE = "waiting_blocks"
LOG_FILES_FOLDER = "logs"


def log_xml_polls(
    polls: DataFrame,
    output: str,
    catalog: Catalog,
    names: Sequence[str | int] = (),
    style: str = "plain",
    every: str | None = None,
) -> StreamingQuery:
    """Write one line per valid XML poll with the named measures (all by default), and quarantine failed polls."""
    measures = catalog.resolve(names)
    log_format = LogStyle.named(style)

    def process_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        lookback = DedupLookback.for_late(store, batch_df)
        with cached(
            parse_distinct_polls(
                lookback.not_yet_in(
                    LINES_TABLE, spread(batch_df, "seq"), READING_KEY_COLUMNS
                ),
                measures,
            )
        ) as parsed_df:
            rejects_change = quarantine_change(
                store, build_failed_poll_rejects(parsed_df), lookback
            )
            _write_log_batch(
                lookback,
                parsed_df.filter("reason IS NULL"),
                measures,
                log_format,
                batch_id,
                rejects_change,
            )

    return start_store_stream(polls, output, process_batch, every)


def log_register_polls(
    blocks: DataFrame,
    output: str,
    catalog: Catalog,
    names: Sequence[str | int] = (),
    style: str = "csv",
    every: str | None = None,
) -> StreamingQuery:
    """Write one line per register poll once its float blocks cover the named measures (all by default).

    Blocks of an incomplete poll are buffered in the store until the rest arrive. Invalid blocks are quarantined.
    """
    measures = catalog.resolve(names)
    log_format = LogStyle.named(style)

    def process_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        lookback = DedupLookback.for_late(store, batch_df)
        rejects_change = quarantine_change(
            store, find_rejected_captures("register_blocks", batch_df), lookback
        )
        available_df = incoming_df = lookback.not_yet_in(
            LINES_TABLE, filter_valid_blocks(batch_df), READING_KEY_COLUMNS
        )
        if (pending_df := lookback.stored(PENDING_BLOCKS_TABLE)) is not None:
            available_df = incoming_df.unionByName(
                pending_df.join(incoming_df, READING_KEY_COLUMNS, "left_semi")
            )
        with cached(
            build_poll_snapshots(available_df, measures).filter("n_covered > 0")
        ) as polls_df:
            is_complete = f"n_covered = {len(measures)}"
            pending_change = TableChange(
                PENDING_BLOCKS_TABLE,
                incoming_df.join(
                    polls_df.filter(f"NOT {is_complete}"),
                    READING_KEY_COLUMNS,
                    "left_semi",
                ),
            )
            _write_log_batch(
                lookback,
                polls_df.filter(is_complete),
                measures,
                log_format,
                batch_id,
                rejects_change,
                pending_change,
            )
        if pending_df is not None and store.files(PENDING_BLOCKS_TABLE, lookback.days):
            _prune_pending_blocks(store, lookback.days)

    return start_store_stream(blocks, output, process_batch, every)


def _prune_pending_blocks(store: Store, days: Sequence[str]) -> None:
    """Delete pending blocks of already logged polls once they make up at least half of the blocks for ``days``.

    The threshold limits write amplification: no more rows are rewritten than deleted.
    """
    blocks_df = store.read(PENDING_BLOCKS_TABLE, days)
    with cached(
        not_yet_in(store, LINES_TABLE, blocks_df, READING_KEY_COLUMNS)
    ) as remaining_df:
        if 2 * remaining_df.count() <= blocks_df.count():
            store.commit(
                TableChange(
                    PENDING_BLOCKS_TABLE,
                    remaining_df,
                    retired=store.files(PENDING_BLOCKS_TABLE, days),
                )
            )


def _write_log_batch(
    lookback: DedupLookback,
    polls: DataFrame,
    measures: Sequence[Measure],
    log_format: LogStyle,
    batch_id: int,
    *extra_changes: TableChange,
) -> None:
    """Write a micro-batch's text files, unless a previous attempt already did, then commit its table changes."""
    store = lookback.store
    batch_dir = f"{LOG_FILES_FOLDER}/batch-{batch_id:08d}"
    with cached(
        polls.selectExpr(*READING_KEY_COLUMNS, f"{log_format.line('values')} AS line")
    ) as lines_df:
        if not store.folder.exists(batch_dir):
            write_text_files(
                lines_df,
                f"{store.folder.path}/{batch_dir}",
                log_format.suffix,
                log_format.header(measures),
            )
        store.commit(
            TableChange(LINES_TABLE, lines_df),
            *extra_changes,
            batch_id=batch_id,
            **lookback.notes,
        )
