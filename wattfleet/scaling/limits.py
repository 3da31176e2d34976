"""Size thresholds for choosing between a direct plan and a partitioned one. They never affect results.

Each can be overridden through its Spark configuration key.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class ConfigLimit(NamedTuple):
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.setting, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.setting} must be positive, not {value}")
        return value


# Maximum rows per group that one task sorts or buffers. Fits a day of per-second readings, even if ingested twice.
MAX_GROUP_ROWS = ConfigLimit("spark.wattfleet.groupRows", 250_000)

# Approximate maximum bytes of wide rows that a task sorts or aggregates. Null fields still take up space in memory.
MAX_TASK_BYTES = ConfigLimit("spark.wattfleet.taskBytes", 128 << 20)
BYTES_PER_FIELD = 8

# Maximum rows and bytes of a broadcast lookup table.
MAX_BROADCAST_ROWS = ConfigLimit("spark.wattfleet.broadcastRows", 500_000)
MAX_BROADCAST_BYTES = ConfigLimit("spark.wattfleet.broadcastBytes", 64 << 20)

# Maximum rows per meter in a micro-batch when replaying a table through a stateful job keyed by meter.
MAX_REPLAY_ROWS = ConfigLimit("spark.wattfleet.replayRows", 1_000_000)
