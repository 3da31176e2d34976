"""Window operations on time series that are too long for one task.

A window partitioned by meter would sort a meter's entire history in a single task. Instead, each series is split into
consecutive blocks, normally calendar days. Windows run within each block, and only a few rows or one aggregate per
block are combined to correct the results at block boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wattfleet.functions.sql import exprs, comma_join, struct
from wattfleet.functions.times import DAY_EXPR
from wattfleet.scaling.census import TableStats
from wattfleet.scaling.limits import MAX_GROUP_ROWS
from wattfleet.scaling.skew import has_skewed_groups, apply_by_group_size
from wattfleet.workspace import materialize

BLOCK_COLUMN = "_block"
ORDER_BY = "ts, seq"

# Number of block IDs reserved per day, so that a skewed day can be split into several blocks.
_BLOCKS_PER_DAY = 1_000_000


@dataclass(frozen=True)
class PartitionedSeries:
    """One time series per value of ``keys``, ordered by ``(ts, seq)``, which must be unique within a series.

    ``rows`` includes a block ID that is non-decreasing within each series.
    """

    rows: DataFrame
    keys: Sequence[str] = ("meter_id",)
    has_seams: bool = True

    @classmethod
    def by_day(
        cls, df: DataFrame, keys: Sequence[str] = ("meter_id",)
    ) -> PartitionedSeries:
        """Partition by calendar day without checking for skew."""
        daily_df = df.selectExpr(
            "*", f"{_BLOCKS_PER_DAY}L * unix_date({DAY_EXPR}) AS {BLOCK_COLUMN}"
        )
        return cls(daily_df, keys, has_seams="day" not in keys)

    @classmethod
    def split(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("meter_id",),
        census: TableStats = TableStats(),
    ) -> PartitionedSeries:
        """Partition by calendar day, and range-partition days too large for one task into roughly equal blocks."""
        daily = cls.by_day(df, keys)
        if not has_skewed_groups(
            daily.rows, [*keys, BLOCK_COLUMN], census.most_per_day
        ):
            return daily

        def split_by_range(skewed_df: DataFrame) -> DataFrame:
            num_partitions = min(
                math.ceil(skewed_df.count() / MAX_GROUP_ROWS.of(df.sparkSession)),
                _BLOCKS_PER_DAY,
            )
            partitioned_df = skewed_df.drop("count").repartitionByRange(
                num_partitions, *keys, "ts", "seq"
            )
            # Range bounds are sampled, so materialize to ensure that every branch of the plan sees the same bounds.
            return materialize(
                partitioned_df.withColumn(
                    BLOCK_COLUMN, expr(f"{BLOCK_COLUMN} + spark_partition_id()")
                )
            )

        return cls(
            apply_by_group_size(
                daily.rows,
                [*keys, BLOCK_COLUMN],
                lambda non_skewed_df: non_skewed_df,
                split_by_range,
            ),
            keys,
        )

    @classmethod
    def one_per_second(cls, df: DataFrame) -> PartitionedSeries:
        """Deduplicate by meter and second, keeping the lowest ``seq``, so that a day always fits in one task."""
        daily = cls.by_day(df)
        if not has_skewed_groups(daily.rows, [*daily.keys, BLOCK_COLUMN]):
            is_first = f"ts IS DISTINCT FROM lag(ts) OVER ({daily.in_block}) AS _first"
            return cls(
                daily.rows.selectExpr("*", is_first).filter("_first").drop("_first")
            )
        first_value_exprs = (
            f"min_by({name}, seq) AS {name}"
            for name in df.columns
            if name not in ("meter_id", "ts")
        )
        return cls.by_day(df.groupBy("meter_id", "ts").agg(*exprs(*first_value_exprs)))

    @property
    def in_block(self) -> str:
        """The SQL window specification for a single block."""
        return (
            f"PARTITION BY {comma_join(self.keys)}, {BLOCK_COLUMN} ORDER BY {ORDER_BY}"
        )

    def look_back(
        self, max_lag: int, build_exprs: Callable[[str], Sequence[str]]
    ) -> DataFrame:
        """Add window expressions that read at most ``max_lag`` preceding rows.

        ``build_exprs`` returns the expressions for a given window specification. Only the first ``max_lag`` rows of a
        block depend on earlier blocks. They are computed in a second window that contains only the first and last
        ``max_lag`` rows of every block.
        """
        if not self.has_seams:
            return self.rows.selectExpr("*", *build_exprs(self.in_block))
        is_head = f"lag(false, {max_lag}, true) OVER ({self.in_block}) AS _head"
        is_tail = f"lead(false, {max_lag}, true) OVER ({self.in_block}) AS _tail"
        interior_df = self.rows.selectExpr(
            "*", is_head, *build_exprs(self.in_block)
        ).filter("NOT _head")
        boundary_df = (
            self.rows.selectExpr("*", is_head, is_tail)
            .filter("_head OR _tail")
            .drop("_tail")
        )
        head_df = boundary_df.selectExpr(
            "*",
            *build_exprs(f"PARTITION BY {comma_join(self.keys)} ORDER BY {ORDER_BY}"),
        ).filter("_head")
        return interior_df.union(head_df).drop("_head")

    def numbered(self, output_column: str) -> DataFrame:
        """Add a zero-based row number within each series."""
        return (
            self._with_earlier_blocks("sum", "1")
            .selectExpr(
                "*",
                f"coalesce(_earlier, 0) + row_number() OVER ({self.in_block}) - 1 AS {output_column}",
            )
            .drop("_earlier")
        )

    def latest(
        self, condition: str, columns: Sequence[str], output_column: str
    ) -> DataFrame:
        """Forward-fill a struct of ``ts``, ``seq`` and ``columns`` from the latest row that matches ``condition``."""
        match_expr = f"IF({condition}, {struct([ORDER_BY, *columns])}, NULL)"
        last_match_expr = (
            f"last({match_expr}, true) OVER ({self.in_block} ROWS UNBOUNDED PRECEDING)"
        )
        return (
            self._with_earlier_blocks("max", match_expr)
            .selectExpr(
                "*", f"coalesce({last_match_expr}, _earlier) AS {output_column}"
            )
            .drop("_earlier")
        )

    def runs(self, state_expr: str, keep: str = "true") -> PartitionedSeries:
        """Collapse consecutive rows with the same state into runs (gaps and islands), filtered by ``keep``.

        Each run has its ``state``, the ``ts`` and ``seq`` of its first row, ``last_ts``, ``n_rows`` and ``next_ts``,
        the start of the next run.
        """
        full_block_window = (
            f"{self.in_block} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        run_starts_df = (
            self.rows.selectExpr(
                *self.keys, BLOCK_COLUMN, "ts", "seq", f"{state_expr} AS state"
            )
            .selectExpr(
                "*",
                f"row_number() OVER ({self.in_block}) AS _place",
                f"lag(state) OVER ({self.in_block}) AS _state_before",
                f"lag(ts) OVER ({self.in_block}) AS _ts_before",
                f"count(*) OVER ({full_block_window}) AS _block_rows",
                f"max(ts) OVER ({full_block_window}) AS _block_end",
            )
            .filter("_place = 1 OR state IS DISTINCT FROM _state_before")
        )
        block_runs_df = run_starts_df.selectExpr(
            "*",
            f"coalesce(lead(_place) OVER ({self.in_block}), _block_rows + 1) - _place AS n_rows",
            f"coalesce(lead(_ts_before) OVER ({self.in_block}), _block_end) AS last_ts",
            f"lead(ts) OVER ({self.in_block}) AS next_ts",
        )
        return PartitionedSeries(
            self._join_at_seams(block_runs_df, keep).filter(keep), self.keys
        )

    def _join_at_seams(self, block_runs_df: DataFrame, keep: str) -> DataFrame:
        """Merge runs that span block boundaries.

        The first and last runs of every block share one window partition (``_lane``) per series. Interior runs are
        already complete and stay partitioned by block.
        """
        is_boundary = "_place = 1 OR next_ts IS NULL"
        merge_window = (
            f"PARTITION BY {comma_join(self.keys)}, _lane ORDER BY {ORDER_BY}"
        )
        return (
            block_runs_df.filter(f"{is_boundary} OR ({keep})")
            .selectExpr("*", f"IF({is_boundary}, NULL, {BLOCK_COLUMN}) AS _lane")
            .selectExpr(
                "*",
                f"_place > 1 OR state IS DISTINCT FROM lag(state) OVER ({merge_window}) AS _opens",
                f"coalesce(next_ts, lead(ts) OVER ({merge_window})) AS _next_ts",
            )
            .selectExpr(
                "*",
                f"count_if(_opens) OVER ({merge_window} ROWS UNBOUNDED PRECEDING) AS _run",
            )
            .groupBy(*self.keys, "_lane", "_run", "state")
            .agg(
                *exprs(
                    f"min({BLOCK_COLUMN}) AS {BLOCK_COLUMN}",
                    "min(ts) AS ts",
                    f"min_by(seq, {BLOCK_COLUMN}) AS seq",
                    "max(last_ts) AS last_ts",
                    "sum(n_rows) AS n_rows",
                    f"max_by(_next_ts, {BLOCK_COLUMN}) AS next_ts",
                )
            )
            .drop("_lane", "_run")
        )

    def _with_earlier_blocks(
        self, aggregate: Literal["sum", "max"], value_expr: str
    ) -> DataFrame:
        """Add ``_earlier``, the aggregate of ``value_expr`` over all preceding blocks of the series."""
        preceding_window = f"PARTITION BY {comma_join(self.keys)} ORDER BY {BLOCK_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        cumulative_df = (
            self.rows.groupBy(*self.keys, BLOCK_COLUMN)
            .agg(*exprs(f"{aggregate}({value_expr}) AS _total"))
            .selectExpr(
                *self.keys,
                BLOCK_COLUMN,
                f"{aggregate}(_total) OVER ({preceding_window}) AS _earlier",
            )
        )
        return self.rows.join(
            cumulative_df.hint("shuffle_hash"), [*self.keys, BLOCK_COLUMN]
        )
