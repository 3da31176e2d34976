"""Streaming jobs that process all available data in a data directory's tables. Each job returns its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattfleet.functions.sql import exprs
from wattfleet.operators.resample import BAND_STATISTICS
from wattfleet.plans.sql_parts import (
    CLEAN_CTE,
    COIL_STATES_CTE,
    DEVICES_CTE,
    LOG_LINES_CTE,
    POLLS_CTE,
    SNAPSHOTS_CTE,
    each,
    format_number_sql,
)
from wattfleet.readings import POWER_COLUMNS
from wattfleet.sources import tables
from wattfleet.sources.downloads import restore_folder
from wattfleet.sources.store import READINGS_TABLE, Store
from wattfleet.streaming import band, inventory, loggers, stateful
from wattfleet.streaming.feeds import replay_table, replay_table_in_order
from wattfleet.streaming.ingest import start_log_ingestion
from wattfleet.workspace import new_temp_path, scratch_folder


def stream_ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest logs from a download folder, deduplicated by file name, and summarize the store per meter and day."""
    log_files_df = tables.log_files(spark, data_dir)
    store_path = new_temp_path(spark, "meters.store")
    with scratch_folder(spark) as folder:
        restore_folder(log_files_df, folder.path)
        start_log_ingestion(
            spark,
            folder.path,
            store_path,
            tables.catalog(spark, data_dir),
            log_files_df,
        ).awaitTermination()
    return (
        Store(spark, store_path)
        .read_or_empty(
            READINGS_TABLE,
            "file_path STRING, meter_id STRING, day DATE, ts TIMESTAMP_NTZ, psys DOUBLE",
        )
        .groupBy("meter_id", "day")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "count(DISTINCT file_path) AS n_files",
                "min(ts) AS first_ts",
                "max(ts) AS last_ts",
                "avg(psys) AS psys_mean",
            )
        )
    )


STREAM_INGEST_LOGS_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT meter_id, ts::DATE AS day, count(*) AS n_rows, count(DISTINCT file_path) AS n_files, min(ts) AS first_ts,
    max(ts) AS last_ts, avg(psys) AS psys_mean
FROM good_lines WHERE file_path IN (SELECT first(file_path ORDER BY landed_at, file_path) FROM logs GROUP BY basename)
GROUP BY ALL"""


def stream_register_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every complete register poll as one CSV line with all measures."""
    output_path = new_temp_path(spark, "register_log")
    catalog = tables.catalog(spark, data_dir)
    replay_table(
        spark,
        data_dir,
        "register_blocks",
        lambda stream_df: loggers.log_register_polls(stream_df, output_path, catalog),
    )
    return Store(spark, output_path).read(loggers.LINES_TABLE).drop("day")


STREAM_REGISTER_LOG_SQL = f"""
WITH {SNAPSHOTS_CTE}
SELECT seq, meter_id, ts, strftime(ts, '%d/%m/%Y;%H:%M:%S;')
    || array_to_string(list_transform(snapshot, lambda value: {format_number_sql("value")}), ';') AS line
FROM snapshots WHERE complete"""


def stream_xml_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the voltage, power and imported energy of every valid XML poll as one plain-text line."""
    output_path = new_temp_path(spark, "xml_log")
    catalog = tables.catalog(spark, data_dir)
    measure_names = ["0", "P∑", "kWhSYS_imp"]
    replay_table(
        spark,
        data_dir,
        "xml_polls",
        lambda stream_df: loggers.log_xml_polls(
            stream_df, output_path, catalog, measure_names
        ),
    )
    return Store(spark, output_path).read(loggers.LINES_TABLE).drop("day")


STREAM_XML_LOG_SQL = f"""
WITH {POLLS_CTE}
SELECT seq, meter_id, ts,
    concat_ws(' ', strftime(ts, '%Y-%m-%dT%H:%M:%S'), {each(format_number_sql("#"), ["v1n", "psys", "kwhsys_imp"])}) AS line
FROM polls WHERE good"""


def stream_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-limit XML polls to one every five seconds per meter, serving the cached total power in between."""
    output_path = new_temp_path(spark, "throttle")
    power_measures = tables.catalog(spark, data_dir).for_columns(["psys"])
    replay_table_in_order(
        spark,
        data_dir,
        "xml_polls",
        partial(stateful.throttle, output=output_path, measures=power_measures),
    )
    return Store(spark, output_path).read(stateful.SERVED_POLLS_TABLE).drop("day")


STREAM_THROTTLE_SQL = f"""
WITH RECURSIVE {POLLS_CTE},
arrivals AS MATERIALIZED (
    SELECT seq, meter_id, ts, good, psys, row_number() OVER (PARTITION BY meter_id ORDER BY seq) AS place FROM polls
),
walk AS (
    SELECT meter_id, place, seq, ts, true AS accepted, ts AS accepted_ts, IF(good, seq, NULL) AS value_seq
    FROM arrivals WHERE place = 1
    UNION ALL
    SELECT poll.meter_id, poll.place, poll.seq, poll.ts, poll.ts >= walk.accepted_ts + INTERVAL 5 SECOND AS taken,
        IF(taken, poll.ts, walk.accepted_ts), IF(taken AND poll.good, poll.seq, walk.value_seq)
    FROM walk JOIN arrivals AS poll ON poll.meter_id = walk.meter_id AND poll.place = walk.place + 1
)
SELECT walk.seq, walk.meter_id, walk.ts, accepted, value_seq, psys
FROM walk LEFT JOIN arrivals ON arrivals.seq = value_seq WHERE walk.ts >= accepted_ts"""


def stream_min_max_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the five-minute min/mean/max power band from the readings stream."""
    output_path = new_temp_path(spark, "band")
    replay_table(
        spark,
        data_dir,
        "readings",
        lambda stream_df: band.keep_band(stream_df, output_path),
        band.FEED_COLUMNS,
    )
    stat_columns = (
        f"{measure}_{statistic}"
        for measure in POWER_COLUMNS
        for statistic in BAND_STATISTICS
    )
    return band.read_band(Store(spark, output_path)).selectExpr(
        "meter_id", "bucket", "n_rows", *stat_columns
    )


STREAM_MIN_MAX_BAND_SQL = f"""
WITH {CLEAN_CTE}
SELECT meter_id, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket, count(*) AS n_rows,
    {each("min(#) AS #_min, avg(#) AS #_mean, max(#) AS #_max", POWER_COLUMNS)}
FROM clean GROUP BY ALL"""


def stream_alarm_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one event when an alarm is raised and one when it clears."""
    output_path = new_temp_path(spark, "alarms")
    coils = tables.read_coils(spark, data_dir)
    replay_table_in_order(
        spark,
        data_dir,
        "coil_frames",
        partial(stateful.notify_transitions, output=output_path, coils=coils),
    )
    return Store(spark, output_path).read(stateful.TRANSITIONS_TABLE).drop("day")


STREAM_ALARM_TRANSITIONS_SQL = f"""
WITH {COIL_STATES_CTE},
counted AS (FROM coil_states QUALIFY ts = max(ts) OVER (PARTITION BY meter_id, code ORDER BY seq))
SELECT seq, meter_id, ts, code, IF(is_on, 'raised', 'cleared') AS transition
FROM counted QUALIFY is_on != lag(is_on, 1, false) OVER (PARTITION BY meter_id, code ORDER BY seq)"""


def stream_device_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a fleet inventory with each meter's latest configuration."""
    output_path = new_temp_path(spark, "inventory")
    replay_table(
        spark,
        data_dir,
        "device_blocks",
        lambda stream_df: inventory.keep_inventory(stream_df, output_path),
    )
    output_columns = (
        "meter_id",
        "seq",
        "ts",
        "first_seen",
        "model_code",
        "firmware",
        "m_serial",
        "tariff",
        "phase_error",
    )
    return inventory.read_inventory(Store(spark, output_path)).select(*output_columns)


STREAM_DEVICE_INVENTORY_SQL = f"""
WITH {DEVICES_CTE}
SELECT meter_id, seq, ts, min(ts) OVER (PARTITION BY meter_id) AS first_seen, words[6] AS model_code, firmware,
    m_serial, words[12] AS tariff, words[14] = 1 AS phase_error
FROM devices QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC, seq DESC) = 1"""
