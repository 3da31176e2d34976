"""Queries for the dashboard and its time-series service."""

from pyspark.sql import DataFrame, SparkSession

from wattfleet.jobs.inspection import inspect_meter
from wattfleet.operators import requests, statistics
from wattfleet.plans.selections import TODAY
from wattfleet.plans.sql_parts import (
    CLEAN_CTE,
    LONG_FORMAT_CTE,
    each,
    bucket_grid_cte,
    format_number_sql,
)
from wattfleet.sources import tables
from wattfleet.workspace import new_temp_path

INSPECTED_METER = "EM40417023"

_PERIOD = r"\d{4}(-\d\d(-\d\d)?)?"

_REQUESTS = rf"""
spelled AS (
    SELECT *, requested_at::DATE AS today, CASE
        WHEN range_text = 'today' THEN today::TEXT
        WHEN range_text = 'yesterday' THEN (today - 1)::TEXT
        WHEN range_text = 'dbfyesterday' THEN (today - 2)::TEXT
        WHEN range_text = 'last_week' THEN (today - 7)::TEXT || ',' || today::TEXT
        WHEN range_text ~ 'today[+-]\d{{1,4}}' THEN (today + try_cast(range_text[6:] AS INT))::TEXT
        WHEN range_text ~ '{_PERIOD}(,{_PERIOD})?' THEN range_text END AS periods,
        string_split(periods, ',')[1] AS opening, string_split(periods, ',')[-1] AS closing,
        try_cast((opening || '-01-01')[:10] AS DATE) AS starts,
        (try_cast((closing || '-01-01')[:10] AS DATE) + CASE length(closing)
            WHEN 4 THEN INTERVAL 1 YEAR WHEN 7 THEN INTERVAL 1 MONTH ELSE INTERVAL 1 DAY END)::DATE - 1 AS ends,
        regexp_extract(coalesce(nullif(resample_rule, ''), '2min'), '^(\d{{1,4}})(s|min|H|D)$', ['n', 'unit']) AS rule
    FROM series_requests
),
requests AS (
    SELECT *, list_distinct(string_split(lower(measure_list), ',')) AS measures,
        CASE WHEN coalesce(range_text, '') = '' THEN 'all' WHEN ends - starts IS NULL THEN 'invalid' ELSE 'range' END
            AS kind,
        try_cast(rule.n AS BIGINT) * CASE rule.unit WHEN 's' THEN 1 WHEN 'min' THEN 60 WHEN 'H' THEN 3600 ELSE 86400 END
            AS width,
        CASE WHEN kind = 'invalid' THEN 'invalid_range'
            WHEN coalesce(width, 0) = 0 THEN 'invalid_rule'
            WHEN coalesce(measure_list, '') = '' THEN 'no_measure'
            WHEN NOT list_has_all([{each("'#'", tables.STORED_MEASURES)}], measures) THEN 'unknown_measure'
        END AS reason
    FROM spelled
),
selected AS (
    SELECT request_id, seq, min(ts::DATE) OVER (PARTITION BY request_id)::TIMESTAMP AS origin
    FROM requests JOIN readings USING (meter_id) WHERE kind = 'all' OR ts::DATE BETWEEN starts AND ends
)"""


def time_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the time-series service for every meter's apparent, active and reactive power in 15-minute buckets."""
    return requests.query_time_series(
        tables.readings(spark, data_dir), "S1,P1,Q1", "2023,2024-03-10 12", "15min"
    )


TIME_SERIES_QUERY_SQL = f"""
WITH {CLEAN_CTE}, asked AS (FROM clean WHERE ts >= '2023-01-01' AND ts < '2024-03-10 13:00'), {bucket_grid_cte(15, "asked")}
SELECT meter_id, bucket, {each("avg(#) AS #", ["s1", "p1", "q1"])} FROM gridded GROUP BY ALL"""


def dashboard_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's series for every meter and preset: power, energy, frequency, voltages and the landing page."""
    return requests.query_preset_series(
        tables.readings(spark, data_dir), list(requests.PRESETS), today=TODAY
    )


DASHBOARD_PRESETS_SQL = f"""
WITH {CLEAN_CTE}, yesterday AS (FROM clean WHERE ts::DATE = DATE '{TODAY}' - 1)
FROM (
    WITH {bucket_grid_cte(2, "yesterday")}
    SELECT meter_id,
        unnest(['power', 'power', 'power', 'energy', 'frequency', 'voltages', 'voltages', 'voltages']) AS preset,
        unnest(['p1', 'p2', 'p3', 'kwhsys_bil', 'f', 'v1n', 'v2n', 'v3n']) AS measure, bucket,
        unnest([{each("avg(#)", "p1 p2 p3 kwhsys_bil f v1n v2n v3n".split())}]) AS mean_value
    FROM gridded GROUP BY meter_id, bucket
) UNION ALL FROM (
    WITH {bucket_grid_cte(1, "yesterday")}
    SELECT meter_id, 'landing', unnest(['p1', 'p2', 'p3']), bucket, unnest([avg(p1), avg(p2), avg(p3)])
    FROM gridded GROUP BY meter_id, bucket
)"""


def resolve_request_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the date range of each logged request and count the readings in it."""
    request_log = tables.read_table(spark, data_dir, "series_requests")
    return requests.count_selected_readings(
        request_log, tables.readings(spark, data_dir)
    )


RESOLVE_REQUEST_RANGES_SQL = f"""
WITH {_REQUESTS}
SELECT request_id, kind, IF(kind = 'range', starts, NULL) AS first_day, IF(kind = 'range', ends, NULL) AS last_day,
    IF(kind = 'invalid', NULL, count(seq)) AS n_readings
FROM requests LEFT JOIN selected USING (request_id) GROUP BY request_id, kind, starts, ends"""


def refused_series_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged requests that fail validation, with their rejection reasons."""
    return requests.get_rejected_requests(
        tables.read_table(spark, data_dir, "series_requests"), tables.STORED_MEASURES
    )


REFUSED_SERIES_REQUESTS_SQL = f"""
WITH {_REQUESTS}
SELECT request_id, meter_id, requested_at, measure_list, range_text, resample_rule, reason
FROM requests WHERE reason IS NOT NULL"""


def answer_series_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all logged time-series requests in one batch, writing rejected requests to a separate table."""
    refused_series_requests(spark, data_dir).write.parquet(
        new_temp_path(spark, "refused_requests.parquet")
    )
    return requests.answer_requests(
        tables.read_table(spark, data_dir, "series_requests"),
        tables.readings(spark, data_dir),
    )


ANSWER_SERIES_REQUESTS_SQL = f"""
WITH {LONG_FORMAT_CTE}, {_REQUESTS}
SELECT request_id, measure, origin + to_seconds(date_diff('second', origin, ts) // width * width) AS bucket,
    avg(value) AS mean_value
FROM (SELECT request_id, width, unnest(measures) AS measure FROM requests WHERE reason IS NULL)
JOIN selected USING (request_id) JOIN long USING (seq, measure) GROUP BY ALL"""


def describe_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one JSON summary per meter and measure for the statistics service."""
    return statistics.describe_as_json(tables.readings(spark, data_dir))


def inspect_meter_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time series, statistics and labelled report for phase 1 of one meter over one night."""
    store_path = tables.table_path(data_dir, "readings")
    output_path = new_temp_path(spark, "inspection")
    time_range = "2024-03-05 18:07,2024-03-06 09"
    catalog = tables.catalog(spark, data_dir)
    return inspect_meter(
        spark, store_path, INSPECTED_METER, time_range, "1", output_path, catalog
    )


INSPECT_METER_WINDOW_SQL = f"""
WITH {LONG_FORMAT_CTE},
asked AS (FROM long WHERE meter_id = '{INSPECTED_METER}' AND ts BETWEEN '2024-03-05 18:07' AND '2024-03-06 09:59:59')
SELECT measure, count(value) AS n, min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value,
    max(ts) AS last_ts, code || ' (' || descr || ')' || IF(n = 0, ' - unit: ' || coalesce(unit, 'None'),
        ':' || chr(10) || concat_ws(' ', {format_number_sql("last(value ORDER BY ts, seq)")}, unit)) AS entry
FROM measure_catalog LEFT JOIN asked USING (measure)
WHERE list_contains(phases, '1') AND measure IN ({each("'#'", tables.STORED_MEASURES)})
GROUP BY measure, code, descr, unit"""
