"""Maintain the fleet inventory: the latest configuration of each meter.

Each micro-batch appends one row per meter that reported in it. ``read_inventory`` and compaction both deduplicate
these to the latest row per meter.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattfleet.functions.sql import exprs, struct
from wattfleet.sources.devices import device_info
from wattfleet.sources.rejects import find_rejected_captures, quarantine_change
from wattfleet.sources.repeats import DedupLookback
from wattfleet.sources.store import TableChange, Store
from wattfleet.streaming.feeds import start_store_stream

INVENTORY_TABLE = "inventory"


def keep_inventory(
    reads: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert configuration reads into the ``inventory`` table. A late-arriving read can only update ``first_seen``."""

    def upsert_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = latest_per_meter(
            device_info(batch_df).selectExpr("*", "ts AS first_seen")
        )
        lookback = DedupLookback.for_late(store, batch_df)
        rejects_change = quarantine_change(
            store, find_rejected_captures("device_blocks", batch_df), lookback
        )
        store.commit(
            TableChange(INVENTORY_TABLE, latest_df, by=None),
            rejects_change,
            batch_id=batch_id,
            **lookback.notes,
        )

    return start_store_stream(reads, output, upsert_batch, every)


def read_inventory(store: Store) -> DataFrame:
    return latest_per_meter(store.read(INVENTORY_TABLE))


def latest_per_meter(known: DataFrame) -> DataFrame:
    value_columns = [
        column for column in known.columns if column not in ("meter_id", "first_seen")
    ]
    return (
        known.groupBy("meter_id")
        .agg(
            *exprs(
                f"max_by({struct(value_columns)}, struct(ts, seq)) AS _latest",
                "min(first_seen) AS first_seen",
            )
        )
        .selectExpr("meter_id", "_latest.*", "first_seen")
    )
