"""Joins between two large tables with skewed keys, such as a hub node or a large group of duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattfleet.scaling.limits import MAX_GROUP_ROWS
from wattfleet.scaling.skew import salted_join


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, skewed_keys: DataFrame | None
) -> DataFrame:
    """Left-join ``df`` with ``lookup_df``, which has few rows per ``key``, salting the ``skewed_keys`` of ``df``."""
    return salted_join(df, lookup_df, [key], skewed_keys, "left")


def find_skewed_keys(key_counts: DataFrame, key: str) -> DataFrame | None:
    """Like ``find_skewed_groups``, but for a materialized table that already has the ``count`` of each ``key``."""
    skewed_keys = key_counts.filter(
        col("count") > MAX_GROUP_ROWS.of(key_counts.sparkSession)
    ).select(key, "count")
    return None if skewed_keys.isEmpty() else skewed_keys
