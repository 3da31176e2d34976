"""Size checks and skew-aware joins for tables in which one key may hold a large share of all rows."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from wattfleet.scaling.limits import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    BYTES_PER_FIELD,
    MAX_GROUP_ROWS,
    MAX_TASK_BYTES,
)
from wattfleet.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]

# Caps the size of the broadcast salt table. Any key outside the top 100,000 holds under 0.001% of the rows.
_MOST_SALTED_KEYS = 100_000


def has_skewed_groups(
    rows: DataFrame, keys: Sequence[str], max_group_size: float = math.inf
) -> bool:
    """Return whether any group has too many rows for one task. The job reads only the keys and shuffles only counts.

    ``max_group_size`` is a known upper bound on the rows per group. No job runs if it is within the limit.
    """
    return (
        max_group_size > MAX_GROUP_ROWS.of(rows.sparkSession)
        and not _over_limit(rows, keys).isEmpty()
    )


def find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], limit: int | None = None
) -> DataFrame | None:
    """Return the keys and ``count`` of groups with too many rows for one task, or ``None`` if there are none."""
    skewed_groups = materialize(_over_limit(rows, keys, limit))
    return None if skewed_groups.isEmpty() else skewed_groups


def can_broadcast(table: DataFrame) -> bool:
    """Return whether a table's row count and estimated size are within the broadcast limits."""
    row_count, size_bytes = table.select(
        count("*"), F.sum(_estimate_bytes(struct("*"), table.schema))
    ).first()
    return row_count <= MAX_BROADCAST_ROWS.of(table.sparkSession) and (
        size_bytes or 0
    ) <= MAX_BROADCAST_BYTES.of(table.sparkSession)


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with few rows per key to ``rows``, without sending a skewed key to a single task.

    The lookup is measured first. A small one is broadcast; a large one uses a sort-merge join with skewed keys salted.
    """
    lookup = materialize(lookup)
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(
        rows, lookup.hint("merge"), keys, find_skewed_groups(rows, keys), how
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    skewed_groups: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join a large lookup table with few rows per key to ``rows``, salting the keys in ``skewed_groups``.

    ``skewed_groups`` holds the skewed join keys and their row counts. Each gets one salt per task it needs, and only
    the lookup rows for those keys are replicated. The salt is a hash of the row, so a retried task partitions its
    rows the same way. Null keys never match.
    """
    keys = list(keys)
    if skewed_groups is None:
        return rows.join(lookup, keys, how)
    largest_groups = (
        skewed_groups.toDF(*keys, "count")
        .orderBy(desc("count"), *keys)
        .limit(_MOST_SALTED_KEYS)
    )
    tasks_per_key = ceil(col("count") / MAX_GROUP_ROWS.of(rows.sparkSession))
    salt_counts = broadcast(largest_groups.select(*keys, tasks_per_key.alias("_salts")))
    num_salts = coalesce("_salts", lit(1))

    # Spark cannot hash maps or variants, so rows that contain them are cast to a string first.
    hash_input = (
        "string(struct(*))"
        if any("map<" in dtype or "variant" in dtype for _, dtype in rows.dtypes)
        else "*"
    )
    row_hash = expr(f"xxhash64({hash_input})")
    has_null_key = expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    salted_rows = rows.join(salt_counts, keys, "left").withColumn(
        "_salt", when(has_null_key, row_hash).otherwise(pmod(row_hash, num_salts))
    )
    salted_lookup = lookup.join(salt_counts, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_rows.drop("_salts")
        .join(salted_lookup.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    small_fn: Transform,
    large_fn: Transform,
    limit: int | None = None,
) -> DataFrame:
    """Apply ``small_fn`` to groups that fit in one task and ``large_fn`` to the rest, then union the results.

    The rows passed to ``large_fn`` also include their group's ``count``.
    """
    skewed_groups = find_skewed_groups(rows, keys, limit)
    if skewed_groups is None:
        return small_fn(rows)
    with_counts = attach(rows, skewed_groups, keys, "left")
    return small_fn(with_counts.filter("count IS NULL").drop("count")).unionByName(
        large_fn(with_counts.filter("count IS NOT NULL"))
    )


def repartition_for_explode(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows before an explode, since Spark would otherwise pack the small input into too few tasks."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, *keys)


def repartition_by_output_size(rows: DataFrame, fields: int, *keys: str) -> DataFrame:
    """Repartition rows into enough partitions to hold their output, given its total number of ``fields``."""
    spark = rows.sparkSession
    num_partitions = math.ceil(BYTES_PER_FIELD * fields / MAX_TASK_BYTES.of(spark))
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, num_partitions), *keys
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans and streams are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, key)
    )


def _over_limit(
    rows: DataFrame, keys: Sequence[str], limit: int | None = None
) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .count()
        .filter(f"count > {limit or MAX_GROUP_ROWS.of(rows.sparkSession)}")
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in Spark's internal row format."""
    slot_bytes = lit(8).cast("long")
    match kind:
        case StringType() | BinaryType():
            return slot_bytes + coalesce(octet_length(value), lit(0))
        case StructType():
            return sum(
                (_estimate_bytes(value[field.name], field.dataType) for field in kind),
                slot_bytes,
            )
        case ArrayType():
            return coalesce(
                aggregate(
                    value,
                    slot_bytes,
                    lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
                ),
                slot_bytes,
            )
        case MapType() | VariantType():
            return _estimate_bytes(value.cast("string"), StringType())
    return slot_bytes
