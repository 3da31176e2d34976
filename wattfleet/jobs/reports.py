"""Reporting job: data quality checks and the source tables for the nine standard charts."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wattfleet.functions.sql import exprs, literal
from wattfleet.jobs.maintenance import read_stored
from wattfleet.operators import energy, histograms, quality, resample, trend
from wattfleet.readings import PHASE_POWER_COLUMNS, project
from wattfleet.sources.outputs import replace_outputs
from wattfleet.workspace import materialize

Report = Callable[[DataFrame], DataFrame]

READING_REPORTS: dict[str, Report] = {
    "power_series": lambda readings_df: project(readings_df, PHASE_POWER_COLUMNS),
    "min_max_band": resample.power_band,
    "power_day_matrix": resample.day_matrix,
    "daily_diff_histogram": histograms.daily_step_counts,
    "energy_detrended": trend.detrended,
}
DAILY_SUMMARY_REPORTS: dict[str, Report] = {
    "energy_per_day": energy.use_per_day,
    "energy_per_week": energy.use_per_week,
    "weekday_energy_profile": energy.weekday_profile,
    "weekday_energy_box": energy.weekday_box,
}
QUALITY_CHECKS: dict[str, Report] = {
    "time_extent": quality.extent,
    "day_completeness": lambda daily_df: quality.check_days(daily_df).drop(
        "n_rows", "count_status"
    ),
    "row_count_outliers": lambda daily_df: quality.filter_row_count_outliers(
        quality.check_days(daily_df)
    ),
}
REPORT_NAMES = (*READING_REPORTS, *DAILY_SUMMARY_REPORTS)


def write_reports(
    spark: SparkSession,
    store_path: str,
    output_folder: str,
    report_names: Sequence[str] = (),
) -> DataFrame:
    """Write the quality checks and the requested reports (all by default) as Parquet tables in ``output_folder``.

    Each table overwrites its previous version. Returns row counts per meter and report, taken from the written tables.
    """
    report_names = list(dict.fromkeys(report_names or REPORT_NAMES))
    unknown_reports = [name for name in report_names if name not in REPORT_NAMES]
    if unknown_reports:
        raise ValueError(
            f"Unknown reports {unknown_reports}; choose from {', '.join(REPORT_NAMES)}"
        )

    readings_df = read_stored(spark, store_path)
    counter_columns = [
        name
        for name in (*energy.PHASE_COUNTERS, energy.SYSTEM_COUNTER)
        if name in readings_df.columns
    ]
    daily_df = materialize(quality.summarize_days(readings_df, counter_columns))
    tables = {
        name: report(readings_df)
        for name, report in READING_REPORTS.items()
        if name in report_names
    }
    tables |= {
        name: report(daily_df)
        for name, report in DAILY_SUMMARY_REPORTS.items()
        if name in report_names
    }
    tables |= {name: check(daily_df) for name, check in QUALITY_CHECKS.items()}

    return _count_written_rows(replace_outputs(tables, output_folder), report_names)


def _count_written_rows(
    output: Mapping[str, DataFrame], report_names: Sequence[str]
) -> DataFrame:
    zero_counts_df = output["time_extent"].selectExpr(
        "meter_id", f"explode({literal(report_names)}) AS report", "0 AS n"
    )
    report_dfs = (
        output[name].selectExpr("meter_id", literal(name), "1") for name in report_names
    )
    return (
        reduce(DataFrame.union, report_dfs, zero_counts_df)
        .groupBy("meter_id", "report")
        .agg(*exprs("sum(n) AS n_rows"))
    )
