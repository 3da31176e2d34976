import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import table, collect_sorted_tuples
from wattfleet.llm.joins import salted_left_join
from wattfleet.scaling.skew import find_skewed_groups


@pytest.fixture
def plain_shuffle_joins(spark):
    """Disable AQE and automatic broadcast joins so that Spark does not mitigate skew on its own."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.mark.parametrize("hot_key", [7, -1, None], ids=["listed", "unlisted", "null"])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, small_limits, plain_shuffle_joins, hot_key
):
    rows = [(n, hot_key if n % 2 else n) for n in range(8000)]
    skewed_df = table(spark, rows, {"id": pa.int64(), "key": pa.int64()})
    lookup_df = spark.range(100).selectExpr("id AS key", "string(id) AS name")

    joined_df = salted_left_join(
        skewed_df, lookup_df, "key", find_skewed_groups(skewed_df, ["key"])
    )

    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", "left")
    )
    partition_counts_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < len(rows) / 4
