"""Inspection job: detailed statistics for one phase of one meter over a time range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattfleet.catalog import Catalog, column_names
from wattfleet.functions.sql import array, literal
from wattfleet.jobs.maintenance import read_stored
from wattfleet.operators.requests import DEFAULT_RULE
from wattfleet.operators.resample import downsample_to_means
from wattfleet.operators.selection import filter_by_meters, filter_by_range
from wattfleet.readings import project
from wattfleet.sources.exports import entry_labels_expr, labelled
from wattfleet.sources.outputs import replace_output, replace_outputs


def inspect_meter(
    spark: SparkSession,
    store_path: str,
    meter_id: str,
    range_text: str,
    phase: str,
    output_folder: str,
    catalog: Catalog,
    today: date | None = None,
) -> DataFrame:
    """Write three outputs for the stored measures of a phase to ``output_folder``, and return ``statistics``.

    ``statistics`` holds each measure's count, min, mean and max over the range, the timestamp of its latest value, and
    that value as a labelled ``entry``. ``series`` holds two-minute means, and ``entries`` holds the entries as text.
    """
    readings_df = filter_by_range(
        filter_by_meters(read_stored(spark, store_path), [meter_id]), range_text, today
    )
    measures = catalog.held_by(readings_df).on_phase(phase)
    if not measures:
        raise ValueError(f"{store_path} holds no measure of phase {phase}")
    measure_columns = column_names(measures)

    stats_expr = array(
        f"""struct(
            {literal(name)} AS measure, count({name}) AS n,
            min({name}) AS min_value, avg({name}) AS mean_value, max({name}) AS max_value,
            max(struct(ts, seq, {name} AS value)) FILTER (WHERE {name} IS NOT NULL) AS latest)"""
        for name in measure_columns
    )
    stats_df = (
        project(readings_df, measure_columns)
        .selectExpr(
            f"{stats_expr} AS figures", f"{entry_labels_expr(measures)} AS label"
        )
        .selectExpr("inline(arrays_zip(figures, label))")
        .selectExpr("figures.*", "label")
        .selectExpr(
            "* EXCEPT (latest, label)",
            "latest.ts AS last_ts",
            f"{labelled('latest.value', 'label')} AS entry",
        )
    )
    tables = {
        "statistics": stats_df,
        "series": downsample_to_means(readings_df, DEFAULT_RULE, measure_columns),
    }
    written_stats_df = replace_outputs(tables, output_folder)["statistics"]
    replace_output(written_stats_df.select("entry"), output_folder, "entries", "text")
    return written_stats_df
