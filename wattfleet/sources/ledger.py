"""A store's ingestion ledger: the ``basename``, ``file_path`` and load time ``dt`` of every loaded log file.

The ledger is partitioned by a hash of the file name, so lookups read only the relevant buckets. Each load compacts
the small files in the buckets it appends to, which keeps the file count per bucket low as loads accumulate.
"""

from collections.abc import Mapping
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from wattfleet.functions.sql import literal
from wattfleet.scaling.limits import MAX_BROADCAST_ROWS
from wattfleet.sources.downloads import BASENAME
from wattfleet.sources.store import TableChange, Store
from wattfleet.sources.tables import SCHEMAS

LEDGER_TABLE = "ledger"
NUM_BUCKETS = 32

# Log file names contain their download date. Hashing only the date limits each load to a few buckets.
_BUCKET_EXPR = rf"int(pmod(xxhash64(nvl(regexp_substr(basename, r'_\d{{4}}-\d\d-\d\d_'), basename)), {NUM_BUCKETS}))"
_FILES_PER_MERGE = 3


def read_ledger(store: Store) -> DataFrame:
    """Return all ledger entries, or an empty DataFrame for a new store."""
    return store.read_or_empty(LEDGER_TABLE, SCHEMAS["ingest_ledger"]).drop("bucket")


def find_matching_entries(store: Store, files: DataFrame) -> DataFrame:
    """Return the ledger entries whose basename matches one of ``files``.

    The basenames are broadcast to avoid shuffling the ledger, unless they exceed the broadcast row limit.
    """
    if LEDGER_TABLE not in store:
        return read_ledger(store)
    basenames = files.selectExpr(f"{BASENAME} AS basename")
    file_count, buckets = basenames.selectExpr(
        "count(*)", f"collect_set({_BUCKET_EXPR})"
    ).first()
    if file_count <= MAX_BROADCAST_ROWS.of(store.spark):
        basenames = broadcast(basenames)
    return (
        store.read(LEDGER_TABLE)
        .filter(col("bucket").isin(buckets))
        .drop("bucket")
        .join(basenames, "basename", "semi")
    )


def build_ledger_entries(files: DataFrame) -> DataFrame:
    load_time_expr = literal(datetime.now().replace(microsecond=0))
    return files.selectExpr(
        f"{BASENAME} AS basename", "file_path", f"{load_time_expr} AS dt"
    )


def overwrite_ledger_change(entries: DataFrame) -> TableChange:
    """Build a table change that overwrites the ledger with ``entries``."""
    return TableChange(LEDGER_TABLE, _with_bucket(entries), "replace", by="bucket")


def append_ledger_change(store: Store, entries: DataFrame) -> TableChange:
    """Build a table change that appends ``entries`` to the ledger and compacts small files in the affected buckets."""
    rows, files_to_compact = _with_bucket(entries), []
    if LEDGER_TABLE in store:
        for bucket in rows.selectExpr("collect_set(string(bucket))").first()[0]:
            files_to_compact += select_files_to_compact(
                store.files(LEDGER_TABLE, [bucket])
            )
        rows = rows.unionByName(store.read_files(LEDGER_TABLE, files_to_compact))
    return TableChange(LEDGER_TABLE, rows, by="bucket", retired=files_to_compact)


def select_files_to_compact(file_sizes: Mapping[str, int]) -> list[str]:
    """Select the smallest files, up to the last one that is no larger than all preceding files combined.

    This keeps write amplification low. No files are selected if fewer than ``_FILES_PER_MERGE`` qualify.
    """
    sorted_files = sorted(file_sizes, key=file_sizes.get)
    cumulative_sizes = enumerate(accumulate(map(file_sizes.get, sorted_files)), start=1)
    num_files = max(
        (
            n
            for n, total_size in cumulative_sizes
            if 2 * file_sizes[sorted_files[n - 1]] <= total_size
        ),
        default=0,
    )
    return sorted_files[:num_files] if num_files >= _FILES_PER_MERGE else []


def _with_bucket(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        "basename", "file_path", "dt", f"{_BUCKET_EXPR} AS bucket"
    )
