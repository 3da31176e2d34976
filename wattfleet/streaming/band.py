"""Incrementally maintain the power band from the live feed.

Readings are accepted no matter how late they arrive, so a streaming aggregation could never evict a bucket's state.
The output table serves as the state instead: each micro-batch appends partial aggregates (min, max, sum and count)
without reading the table, so its cost depends only on its own size. ``read_band`` and compaction both merge the
partial aggregates of each bucket.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattfleet.functions.sql import exprs
from wattfleet.functions.times import DAY_SECONDS
from wattfleet.operators.buckets import BucketRule
from wattfleet.operators.resample import compute_bucket_statistics
from wattfleet.readings import READING_KEY_COLUMNS, POWER_COLUMNS
from wattfleet.sources.store import TableChange, Store
from wattfleet.streaming.feeds import start_store_stream

BAND_TABLE = "band"
FEED_COLUMNS = (*READING_KEY_COLUMNS, *POWER_COLUMNS)

# Aggregate function that merges the partial results of each stored statistic.
_MERGE_AGGREGATES = {"min": "min", "max": "max", "sum": "sum", "count": "sum"}


def keep_band(
    readings: DataFrame,
    output: str,
    bucket_seconds: int = 300,
    measures: Sequence[str] = POWER_COLUMNS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that tracks ``n_rows`` and each measure's min, mean and max per meter and bucket in ``band``."""
    if bucket_seconds < 1 or DAY_SECONDS % bucket_seconds:
        raise ValueError("Buckets must divide a day")
    rule = BucketRule("second", bucket_seconds)
    statistics = dict.fromkeys(measures, list(_MERGE_AGGREGATES))

    def append_partial_aggregates(
        store: Store, batch_df: DataFrame, batch_id: int
    ) -> None:
        partial_aggs_df = compute_bucket_statistics(
            batch_df, rule, statistics
        ).selectExpr("*", "CAST(bucket AS DATE) AS day")
        store.commit(TableChange(BAND_TABLE, partial_aggs_df), batch_id=batch_id)

    return start_store_stream(readings, output, append_partial_aggregates, every)


def read_band(store: Store, days: Collection[str] | None = None) -> DataFrame:
    """Read the band as of the latest micro-batch, one row per meter and bucket, optionally limited to ``days``."""
    band_df = merge_parts(store.read(BAND_TABLE, days))
    measures = [
        column.removesuffix("_sum")
        for column in band_df.columns
        if column.endswith("_sum")
    ]
    return band_df.selectExpr(
        "*",
        *(f"try_divide({name}_sum, {name}_count) AS {name}_mean" for name in measures),
    )


def merge_parts(parts: DataFrame) -> DataFrame:
    stat_by_column = {column: column.rpartition("_")[2] for column in parts.columns}
    merge_exprs = (
        f"{_MERGE_AGGREGATES[stat]}({column}) AS {column}"
        for column, stat in stat_by_column.items()
        if stat in _MERGE_AGGREGATES
    )
    return parts.groupBy("meter_id", "bucket", "day").agg(
        *exprs("sum(n_rows) AS n_rows", *merge_exprs)
    )
