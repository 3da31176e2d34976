"""Meter and gateway diagnostics: configuration history, clock offsets and failed polls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattfleet.catalog import Measure
from wattfleet.functions.sql import exprs, struct
from wattfleet.functions.times import DAY_EXPR, seconds_between
from wattfleet.readings import READING_KEY_COLUMNS
from wattfleet.scaling.quantiles import aggregate_with_medians
from wattfleet.scaling.series import PartitionedSeries
from wattfleet.sources.xml_polls import parse_distinct_polls, parse_valid_polls
from wattfleet.workspace import materialize

TRACKED_SETTINGS = ("firmware", "m_firmware", "m_serial", "full_scale_a")


def build_setting_history(
    devices: DataFrame, settings: Sequence[str] = TRACKED_SETTINGS
) -> DataFrame:
    """Build an SCD Type 2 history of each meter's decoded configuration, with versions numbered from 1."""
    return (
        PartitionedSeries.split(devices.select(*READING_KEY_COLUMNS, *settings))
        .runs(struct(settings))
        .numbered("_place")
        .selectExpr(
            "meter_id",
            "CAST(_place + 1 AS INT) AS version_no",
            "ts AS valid_from",
            "next_ts AS valid_to",
            "n_rows AS n_reads",
            "state.*",
        )
    )


def compute_clock_offsets(polls: DataFrame) -> DataFrame:
    """Compute daily statistics of the offset between each meter's clock and the collector's.

    The meter's clock timestamps its logs. A positive offset means that it is ahead.
    """
    offset_expr = seconds_between("ts", "device_ts")
    return aggregate_with_medians(
        materialize(
            parse_valid_polls(polls).selectExpr(
                "meter_id", f"{DAY_EXPR} AS day", f"{offset_expr} AS _offset"
            )
        ),
        ["meter_id", "day"],
        exprs(
            "count(*) AS n_polls",
            "count_if(_offset IS NULL) AS n_unreadable",
            "min(_offset) AS min_offset_s",
            "max(_offset) AS max_offset_s",
        ),
        {"median_offset_s": "_offset"},
    )


def forward_fill_failed_polls(
    polls: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Forward-fill failed polls from the latest successful one, copying the entire snapshot, including its nulls."""
    parsed_df = materialize(
        parse_distinct_polls(polls, measures).selectExpr(
            *READING_KEY_COLUMNS, "reason IS NOT NULL AS stale", "values"
        )
    )
    return (
        PartitionedSeries.split(parsed_df)
        .latest("NOT stale", ["values"], "_good")
        .selectExpr(
            *READING_KEY_COLUMNS,
            "stale",
            "_good.seq AS value_seq",
            f"{seconds_between('_good.ts', 'ts')} AS age_s",
            *(
                f"_good.values[{index}] AS {entry.measure}"
                for index, entry in enumerate(measures)
            ),
        )
    )
