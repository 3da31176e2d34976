"""Repartition wide rows by their estimated in-memory size.

Spark sizes its tasks by compressed bytes. Readings compress by 10x or more, especially when most measures are null, so
one task may end up sorting or aggregating gigabytes. This module counts the rows first, so that a larger table gets
more tasks instead of larger ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wattfleet.functions.sql import exprs, comma_join
from wattfleet.functions.times import DAY_EXPR
from wattfleet.readings import READING_KEY_COLUMNS
from wattfleet.scaling.limits import BYTES_PER_FIELD, MAX_TASK_BYTES

TASK_COLUMN = "_task"

_DAY_NUMBER_EXPR = f"nvl(unix_date({DAY_EXPR}), 0) AS _day"
_METER_HOUR_HASH_EXPR = "xxhash64(meter_id, hour(ts))"
_TASK_ASSIGNMENT_SCHEMA = pa.schema(
    {
        "_day": pa.int32(),
        "_first_task": pa.int32(),
        "_tasks": pa.int32(),
        "_is_crowded": pa.bool_(),
    }
)

# Each day adds the overhead of an output file, regardless of its row count.
_MAX_DAYS_PER_TASK = 128

# Small tables are spread across cores, but the target task size is at least this fraction of the maximum.
_MIN_TASK_FRACTION = 1 / 16


@dataclass(frozen=True)
class PartitionLayout:
    """An assignment of days to tasks. Small days share a task; large days are hash-partitioned by meter and hour.

    ``is_crowded`` is true if any meter-hour exceeds the task size limit. Such skewed days are hashed by row key instead.
    """

    places: DataFrame
    tasks: int
    is_crowded: bool

    @classmethod
    def of(cls, df: DataFrame, field_count_expr: str | None = None) -> PartitionLayout:
        """Compute the layout for ``df``. The job reads only ``meter_id`` and ``ts``, and collects one row per day.

        ``field_count_expr`` is SQL for the number of fields a task holds for a meter-hour of ``n_rows`` rows. It
        defaults to every field of every row.
        """
        spark = df.sparkSession
        size_expr = (
            f"{BYTES_PER_FIELD} * ({field_count_expr or f'n_rows * {len(df.columns)}'})"
        )
        day_sizes = (
            df.groupBy(*exprs(_DAY_NUMBER_EXPR, _METER_HOUR_HASH_EXPR))
            .agg(*exprs("count(*) AS n_rows"))
            .groupBy("_day")
            .agg(*exprs(f"sum({size_expr})", f"max({size_expr})"))
            .collect()
        )
        max_bytes = MAX_TASK_BYTES.of(spark)
        day_sizes = sorted(
            (day, size + max_bytes / _MAX_DAYS_PER_TASK, max_hour_size > max_bytes)
            for day, size, max_hour_size in day_sizes
        )
        bytes_per_core = (
            sum(size for _, size, _ in day_sizes)
            / spark.sparkContext.defaultParallelism
        )
        target_bytes = min(
            max_bytes, max(bytes_per_core, _MIN_TASK_FRACTION * max_bytes)
        )

        assignments, task_id, used_bytes = [], 0, 0
        for day, size, is_skewed in day_sizes:
            if used_bytes and used_bytes + size > target_bytes:
                task_id, used_bytes = task_id + 1, 0
            num_tasks = math.ceil(size / target_bytes)
            assignments.append(
                dict(
                    zip(
                        _TASK_ASSIGNMENT_SCHEMA.names,
                        (day, task_id, num_tasks, is_skewed),
                        strict=True,
                    )
                )
            )
            task_id = task_id + num_tasks - 1
            used_bytes = used_bytes + size
        assignments_df = spark.createDataFrame(
            pa.Table.from_pylist(assignments, _TASK_ASSIGNMENT_SCHEMA)
        )
        return cls(
            assignments_df, task_id + 1, any(is_skewed for _, _, is_skewed in day_sizes)
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition rows to their assigned tasks. Days missing from the layout are hashed across all tasks.

        Unless the layout is skewed, the result includes ``TASK_COLUMN``. Aggregations and joins within a meter-hour
        then need no further shuffle if their keys include ``get_task_key``, and neither does writing to a store.
        """
        hash_expr = f"IF(_is_crowded, xxhash64({comma_join(name for name in READING_KEY_COLUMNS if name in df.columns)}), {_METER_HOUR_HASH_EXPR})"
        partitioned_df = (
            df.selectExpr("*", _DAY_NUMBER_EXPR)
            .join(broadcast(self.places), "_day", "left")
            .selectExpr(
                "*",
                f"int(nvl(_first_task, 0) + pmod({hash_expr}, nvl(_tasks, {self.tasks}))) AS {TASK_COLUMN}",
            )
            .drop(*_TASK_ASSIGNMENT_SCHEMA.names)
            .repartitionById(self.tasks, TASK_COLUMN)
        )
        return partitioned_df.drop(TASK_COLUMN) if self.is_crowded else partitioned_df


def deal(df: DataFrame, field_count_expr: str | None = None) -> DataFrame:
    """Repartition ``df`` using its own ``PartitionLayout``, unless it already has ``TASK_COLUMN``."""
    return df if get_task_key(df) else PartitionLayout.of(df, field_count_expr).deal(df)


def get_task_key(df: DataFrame) -> list[str]:
    """Return the key that lets an aggregation or join reuse the task partitioning, or an empty list if absent."""
    return [TASK_COLUMN] if TASK_COLUMN in df.columns else []
