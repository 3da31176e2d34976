"""Exclusive prefix sums: running totals that exclude the current row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from wattfleet.scaling.limits import MAX_GROUP_ROWS
from wattfleet.scaling.skew import attach
from wattfleet.workspace import materialize

Order = Sequence[Column | str]


def exclusive_prefix_sum(
    value: Column | str, partition_by: Sequence[str], order_by: Order
) -> Column:
    """Sum ``value`` over the preceding rows of each window partition. Each partition must fit in a single task."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def with_prefix_sums(
    df: DataFrame, count: int, order_by: Order, **values: Column
) -> DataFrame:
    """Add a global exclusive prefix sum for each of ``values``. ``order_by`` must have no ties.

    If the row ``count`` is too large for a single task, the DataFrame is range-partitioned. Each partition is then
    summed by its own task and offset by the totals of the preceding partitions.
    """
    n_partitions = -(-count // MAX_GROUP_ROWS.of(df.sparkSession))
    if n_partitions <= 1:
        return df.withColumns(
            {
                name: exclusive_prefix_sum(value, [], order_by)
                for name, value in values.items()
            }
        )

    partitioned_df = materialize(
        df.repartitionByRange(n_partitions, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    totals_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets_df = totals_df.withColumns(
        {name: exclusive_prefix_sum(name, [], ["_range"]) for name in values}
    )
    sums = {
        name: col(name) + exclusive_prefix_sum(value, ["_range"], order_by)
        for name, value in values.items()
    }
    return (
        attach(partitioned_df, offsets_df, ["_range"]).withColumns(sums).drop("_range")
    )
