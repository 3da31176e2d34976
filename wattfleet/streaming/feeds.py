"""Helpers to read feeds as streams, start streaming queries, and replay stored tables through those queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattfleet.folders import Folder
from wattfleet.functions.sql import exprs
from wattfleet.functions.times import EPOCH
from wattfleet.scaling.limits import MAX_REPLAY_ROWS
from wattfleet.scaling.series import PartitionedSeries
from wattfleet.scaling.skew import attach, find_skewed_groups
from wattfleet.sources.store import Store
from wattfleet.sources.tables import SCHEMAS, read_table
from wattfleet.workspace import materialize, scratch_folder

# Starts a streaming query on a feed. Must also accept the keyword argument ``every``.
StreamJob = Callable[..., StreamingQuery]

_CHECKPOINT_FOLDER = "_checkpoint"


def read_feed(
    spark: SparkSession,
    path: str,
    table: str,
    columns: Sequence[str] = (),
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land under ``path``, using the declared schema of ``table``.

    Streams do not prune unused columns, so a job on a wide table should specify ``columns``.
    ``bytes_per_batch`` takes precedence over ``files_per_batch``. It limits how much of a backlog a single meter's
    task can receive, although a file above the limit is still processed as its own micro-batch.
    """
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(SCHEMAS[table])
            if not columns or field.name in columns
        ]
    )
    options = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}
    if bytes_per_batch:
        options["maxBytesPerTrigger"] = str(bytes_per_batch)
    elif files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return spark.readStream.schema(schema).options(**options).parquet(path)


def start_store_stream(
    stream_df: DataFrame,
    store_path: str,
    process_batch: Callable[[Store, DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, skipping batch IDs already committed."""
    store = Store(stream_df.sparkSession, store_path)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh()
        if batch_id > store.notes.get("batch_id", -1):
            process_batch(store, batch_df, batch_id)
        else:
            # Stateful operators only save their state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger)
    return writer.start(checkpointLocation=f"{store_path}/{_CHECKPOINT_FOLDER}")


def has_uncommitted_batch(spark: SparkSession, store_path: str) -> bool:
    """Return whether a store's stream stopped partway through a micro-batch, which it will rerun on restart."""
    checkpoint = Folder(spark, f"{store_path}/{_CHECKPOINT_FOLDER}")
    started_batch_ids = [
        int(name) for name in checkpoint.names("offsets") if name.isdigit()
    ]
    return bool(started_batch_ids) and not checkpoint.exists(
        f"commits/{max(started_batch_ids)}"
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: StreamJob,
    columns: Sequence[str] = (),
) -> None:
    """Replay a stored table directly from its files through a job that does not depend on arrival order."""
    # File streams require a folder or a glob; the braces form a glob that matches the table as a file or a folder.
    job(
        read_feed(spark, f"{data_dir}/{{{table}.parquet}}", table, columns)
    ).awaitTermination()


def replay_table_in_order(
    spark: SparkSession, data_dir: str, table: str, job: StreamJob
) -> None:
    """Replay a stored table in ``seq`` order through a job that keeps per-meter state.

    Such a job processes all of a meter's rows in a micro-batch in one task. If any meter has too many rows for that,
    the table is split by ``assign_replay_batches`` and fed to a single running query one batch at a time.
    """
    batched_df = assign_replay_batches(
        read_table(spark, data_dir, table), MAX_REPLAY_ROWS.of(spark)
    )
    if batched_df is None:
        replay_table(spark, data_dir, table, job)
        return
    with scratch_folder(spark) as scratch:
        partitioned_df = batched_df.selectExpr(
            "* EXCEPT (delivery)", "lpad(delivery, 9, '0') AS part"
        ).hint("rebalance", "part")
        partitioned_df.write.partitionBy("part").parquet(f"{scratch.path}/waiting")
        scratch.create("arrived")
        query = job(
            read_feed(spark, f"{scratch.path}/arrived", table), every="0 seconds"
        )
        try:
            for partition_dir in scratch.names("waiting"):
                if partition_dir.startswith("part="):
                    scratch.publish(
                        f"waiting/{partition_dir}", f"arrived/{partition_dir}"
                    )
                    query.processAllAvailable()
            # processAllAvailable() can return based on a file listing that started before the last batch was
            # published. A second call is guaranteed to see that batch.
            query.processAllAvailable()
        finally:
            query.stop()


def assign_replay_batches(captures: DataFrame, max_rows: int) -> DataFrame | None:
    """Add a ``delivery`` batch number so that each batch has at most ``max_rows`` rows per meter.

    Return ``None`` if a single batch is enough. Order only matters within a meter, so each skewed meter is split by
    its own ``seq`` ranks, whether its captures are spread out or arrive in one burst. All other meters go in the first
    batch. Duplicates of a capture stay in the same batch, even if that exceeds the limit.
    """
    skewed_meters = find_skewed_groups(captures, ["meter_id"], max_rows)
    if skewed_meters is None:
        return None
    seq_counts_df = materialize(
        attach(captures, skewed_meters, ["meter_id"], "semi")
        .groupBy("meter_id", "seq")
        .count()
    )
    captures_per_batch = max(
        max_rows // seq_counts_df.selectExpr("max(count)").first()[0], 1
    )
    # Use a constant timestamp so that each series is ordered by seq alone.
    boundaries_df = (
        PartitionedSeries.split(
            seq_counts_df.selectExpr("meter_id", "seq", f"{EPOCH} AS ts")
        )
        .numbered("rank")
        .filter(f"rank > 0 AND rank % {captures_per_batch} = 0")
        .groupBy("meter_id")
        .agg(*exprs("collect_list(seq) AS _cuts"))
    )
    batch_number_expr = (
        "size(filter(nvl(_cuts, array()), cut -> cut <= seq)) AS delivery"
    )
    return attach(captures, boundaries_df, ["meter_id"], "left").selectExpr(
        *captures.columns, batch_number_expr
    )
