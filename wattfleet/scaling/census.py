"""Row count statistics for a readings table, computed once and shared by all size checks in a job."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wattfleet.functions.times import DAY_EXPR
from wattfleet.workspace import materialize


@dataclass(frozen=True)
class TableStats:
    """A table's total row count (``rows``), its counts per meter and day (``days``), and the maximum of those counts.

    Operators that receive these statistics do not scan the readings to compute them. The default instance represents
    unknown statistics, so each operator runs its own count.
    """

    rows: int | None = None
    most_per_day: float = math.inf
    days: DataFrame | None = None

    @classmethod
    def of(cls, readings: DataFrame) -> TableStats:
        """Compute the statistics. The job reads only ``meter_id`` and ``ts``, and shuffles only counts."""
        daily_counts = materialize(
            readings.selectExpr("meter_id", f"{DAY_EXPR} AS day")
            .groupBy("meter_id", "day")
            .count()
        )
        row_count, max_rows_per_day = daily_counts.selectExpr(
            "nvl(sum(count), 0)", "nvl(max(count), 0)"
        ).first()
        return cls(row_count, max_rows_per_day, daily_counts)
