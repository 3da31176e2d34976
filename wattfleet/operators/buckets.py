"""Time bucketing and gap filling on regular time grids."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from wattfleet.functions.sql import exprs, comma_join
from wattfleet.functions.times import (
    DAY_SECONDS,
    bucket_start,
    epoch_seconds,
    from_epoch_seconds,
    start_of_day,
)
from wattfleet.scaling.skew import attach, repartition_for_explode

UNIT_SECONDS = {"s": 1, "min": 60, "H": 3600, "D": DAY_SECONDS}
UNIT_ALIASES = {"S": "s", "T": "min", "h": "H", "ME": "M", "W": "W-SUN"}
WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")

_FIRST_MONDAY_EPOCH_DAY = 4  # 1970-01-05, in days since the epoch
_BUCKETS_PER_PAGE = 1024


@dataclass(frozen=True)
class BucketRule:
    """A resampling interval. Fixed-width buckets are labelled by their start, weeks and months by their last day."""

    unit: Literal["second", "week", "month"]
    size: int
    last_weekday: int = 0

    @classmethod
    def parse(cls, text: str) -> BucketRule:
        """Parse a pandas-style frequency string such as ``30s``, ``5min``, ``1H``, ``2D``, ``W-MON`` or ``M``."""
        count, unit = re.fullmatch(r"([0-9]*)(.*)", text, re.DOTALL).groups()
        size = int(count or 1)
        unit = UNIT_ALIASES.get(unit, unit)
        if size and unit in UNIT_SECONDS:
            return cls("second", size * UNIT_SECONDS[unit])
        if size and unit == "M":
            return cls("month", size)
        if size and unit.startswith("W-") and unit[2:] in WEEKDAYS:
            return cls("week", size, WEEKDAYS.index(unit[2:]))
        raise ValueError(f"Unknown resampling rule {text!r}")

    def number(self, ts: str) -> str:
        """Return SQL for the ordinal of the second, week or month containing ``ts``."""
        if self.unit == "second":
            return epoch_seconds(ts)
        day_expr = f"CAST({ts} AS DATE)"
        if self.unit == "week":
            return f"ceil((unix_date({day_expr}) - {_FIRST_MONDAY_EPOCH_DAY + self.last_weekday}) / 7)"
        return f"(12L * year({day_expr}) + month({day_expr}) - 1)"

    def label(self, ordinal: str) -> str:
        """Return SQL for the timestamp label of the second, week or month with the given ordinal."""
        if self.unit == "second":
            return from_epoch_seconds(ordinal)
        if self.unit == "week":
            return start_of_day(
                f"date_from_unix_date(CAST(7 * ({ordinal}) AS INT) + {_FIRST_MONDAY_EPOCH_DAY + self.last_weekday})"
            )
        return start_of_day(
            f"last_day(add_months(DATE '0001-01-01', CAST({ordinal} AS INT) - 12))"
        )

    def bucket(self, ts: str, origin: str = "0") -> str:
        """Return SQL for the label of the bucket containing ``ts``, with labels aligned to the ordinal ``origin``."""
        rounding = "floor" if self.unit == "second" else "ceil"
        return self.label(
            f"{origin} + {self.size} * {rounding}(({self.number(ts)} - {origin}) / {self.size})"
        )


def with_buckets(df: DataFrame, rule: BucketRule) -> DataFrame:
    """Add a ``bucket`` column. Widths that do not align with the calendar are anchored at each meter's first day."""
    if rule.unit == "second" and DAY_SECONDS % rule.size == 0:
        return df.selectExpr("*", f"{bucket_start(rule.size)} AS bucket")
    if rule.size == 1:
        return df.selectExpr("*", f"{rule.bucket('ts')} AS bucket")
    origins = df.groupBy("meter_id").agg(
        *exprs(f"{rule.number(start_of_day('min(ts)'))} AS _origin")
    )
    anchored_df = attach(df, origins, ["meter_id"])
    return anchored_df.selectExpr(
        "*", f"{rule.bucket('ts', '_origin')} AS bucket"
    ).drop("_origin")


def spans(df: DataFrame, column: str) -> DataFrame:
    """Return each meter's minimum and maximum of ``column`` as ``first`` and ``last``."""
    return df.groupBy("meter_id").agg(
        *exprs(f"min({column}) AS first", f"max({column}) AS last")
    )


def build_bucket_grid(bucket_spans: DataFrame, rule: BucketRule) -> DataFrame:
    """Generate one row per meter and ``bucket`` from ``first`` to ``last``, inclusive."""
    ordinal_spans = bucket_spans.selectExpr(
        "meter_id", *(f"{rule.number(bound)} AS {bound}" for bound in ("first", "last"))
    )
    return _explode_slots(ordinal_spans, ["meter_id"], rule.size).selectExpr(
        "meter_id", f"{rule.label('slot')} AS bucket"
    )


def join_onto_grid(grid: DataFrame, aggregated_df: DataFrame) -> DataFrame:
    """Left join ``aggregated_df`` onto ``grid``, returning one row per grid row with nulls where there is no match.

    The sort-merge join reuses the aggregation's shuffle. ``aggregated_df`` grows with the data, so it is never
    broadcast.
    """
    return grid.join(aggregated_df.hint("merge"), grid.columns, "left")


def fill_buckets(df: DataFrame, rule: BucketRule) -> DataFrame:
    """Add a row of nulls for every missing bucket between each meter's first and last."""
    value_columns = [
        column for column in df.columns if column not in ("meter_id", "bucket")
    ]
    ordinal_expr = rule.number("bucket")
    slots_df = df.selectExpr(
        "meter_id",
        f"pmod({ordinal_expr}, {rule.size}) AS _shift",
        f"floor({ordinal_expr} / {rule.size}) AS slot",
        *value_columns,
    )
    bucket_expr = f"{rule.label(f'slot * {rule.size} + _shift')} AS bucket"
    return fill_slots(slots_df, ["meter_id", "_shift"]).selectExpr(
        "meter_id", bucket_expr, *value_columns
    )


def fill_slots(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row of nulls for every missing integer ``slot`` between each series' first and last.

    Existing rows keep the partitioning of their upstream aggregation. Only their keys are shuffled to find the gaps.
    """
    # This always-true filter references every column. It stops column pruning from turning gap detection into a
    # second scan and aggregation, so both sides of the union reuse one shuffle.
    df = df.where("abs(hash(*) % 2) < 2")
    return df.unionByName(_find_missing_slots(df, keys), allowMissingColumns=True)


def fill_days(daily_df: DataFrame) -> DataFrame:
    """Add a row of nulls for every missing ``day`` between each meter's first and last."""
    value_columns = [
        column for column in daily_df.columns if column not in ("meter_id", "day")
    ]
    return (
        daily_df.selectExpr(
            "*", "lead(day) OVER (PARTITION BY meter_id ORDER BY day) AS _next_day"
        )
        .selectExpr(
            "*",
            "explode(sequence(0, coalesce(datediff(_next_day, day), 1) - 1)) AS _later",
        )
        .selectExpr(
            "meter_id",
            "date_add(day, _later) AS day",
            *(
                f"IF(_later = 0, {column}, NULL) AS {column}"
                for column in value_columns
            ),
        )
    )


def _find_missing_slots(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find missing slots within each fixed-size page, then between pages using only their min and max slots."""
    paged_df = repartition_for_explode(
        df.selectExpr(*keys, "slot", f"floor(slot / {_BUCKETS_PER_PAGE}) AS _page"),
        *keys,
        "_page",
    )
    pages = (
        paged_df.groupBy(*keys, "_page")
        .agg(*exprs("collect_list(slot) AS _held"))
        .selectExpr("*", "array_min(_held) AS _low", "array_max(_held) AS _high")
    )
    missing_within_pages = pages.selectExpr(
        *keys, "explode(array_except(sequence(_low, _high), _held)) AS slot"
    )
    next_page_min_expr = (
        f"lead(_low) OVER (PARTITION BY {comma_join(keys)} ORDER BY _page)"
    )
    gaps_between_pages = pages.selectExpr(
        *keys, "_high + 1 AS first", f"{next_page_min_expr} - 1 AS last"
    ).where("first <= last")
    return missing_within_pages.union(_explode_slots(gaps_between_pages, keys))


def _explode_slots(
    intervals: DataFrame, keys: Sequence[str], step: int = 1
) -> DataFrame:
    """Generate each ``slot`` from ``first`` to ``last``, repartitioning by page to parallelize long intervals."""
    page_width = _BUCKETS_PER_PAGE * step
    pages = intervals.selectExpr(
        *keys, "last", f"explode(sequence(first, last, {page_width}L)) AS _from"
    )
    slot_expr = f"explode(sequence(_from, least(_from + {page_width - 1}, last), {step}L)) AS slot"
    return repartition_for_explode(pages, *keys, "_from").selectExpr(*keys, slot_expr)
