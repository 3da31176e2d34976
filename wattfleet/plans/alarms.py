"""Queries for alarms reported by meter alarm bits or derived from readings."""

from pyspark.sql import DataFrame, SparkSession

from wattfleet.operators import alarms
from wattfleet.plans.sql_parts import (
    CLEAN_CTE,
    COIL_STATES_CTE,
    DEVICES_CTE,
    LONG_FORMAT_CTE,
)
from wattfleet.sources import tables
from wattfleet.sources.devices import device_info


def active_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning for each alarm bit that is set."""
    return alarms.get_active_warnings(
        tables.read_table(spark, data_dir, "coil_frames"),
        tables.read_coils(spark, data_dir),
    )


ACTIVE_ALARMS_SQL = f"""
WITH {COIL_STATES_CTE}
SELECT seq, meter_id, ts, code, printf('Warning: Coil %s (%s) is ON!', code, descr) AS message
FROM coil_states WHERE is_on"""


def threshold_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive voltage, current and frequency alarms from the readings, assuming a rating of 230 V and 80 A."""
    return alarms.find_limit_violations(tables.readings(spark, data_dir))


THRESHOLD_ALARMS_SQL = f"""
WITH {LONG_FORMAT_CTE}
SELECT seq, meter_id, ts, CASE
    WHEN measure IN ('v1n', 'v2n', 'v3n') THEN
        CASE WHEN value > 276 THEN 'OV' WHEN value < 184 THEN 'UV' END || measure[2]
    WHEN measure IN ('v12', 'v23', 'v31') THEN
        CASE WHEN value > 276 * sqrt(3) THEN 'OV' WHEN value < 184 * sqrt(3) THEN 'UV' END || measure[2:]
    WHEN measure IN ('a1', 'a2', 'a3', 'an') AND abs(value) > 80 THEN 'OI' || upper(measure[2])
    WHEN measure = 'asys' AND abs(value) > 80 THEN 'OI∑'
    WHEN measure = 'f' AND value NOT BETWEEN 45 AND 65 THEN 'F' END AS code, measure, value
FROM long WHERE code IS NOT NULL"""


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, duration and clear time of each alarm episode."""
    return alarms.find_alarm_episodes(
        tables.read_table(spark, data_dir, "coil_frames"),
        tables.read_coils(spark, data_dir),
    )


ALARM_EPISODES_SQL = f"""
WITH {COIL_STATES_CTE},
islands AS (
    SELECT *, count(*) FILTER (NOT is_on) OVER series AS island, lead(ts) OVER series AS next_ts
    FROM coil_states WINDOW series AS (PARTITION BY meter_id, code ORDER BY ts, seq)
)
SELECT meter_id, code, first(seq ORDER BY ts, seq) AS start_seq, min(ts) AS start_ts, max(ts) AS last_on_ts,
    last(next_ts ORDER BY ts, seq) AS cleared_ts, count(*) AS n_frames,
    date_diff('second', start_ts, cleared_ts) AS duration_s
FROM islands WHERE is_on GROUP BY meter_id, code, island"""


def alarm_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each active alarm to the latest value of the measure it monitors, with a five-minute tolerance."""
    frames = tables.read_table(spark, data_dir, "coil_frames")
    return alarms.with_latest_reading(
        frames, tables.read_coils(spark, data_dir), tables.readings(spark, data_dir)
    )


ALARM_CONTEXT_SQL = f"""
WITH {LONG_FORMAT_CTE}, {COIL_STATES_CTE}, alarm AS (FROM coil_states WHERE is_on AND measure IS NOT NULL)
SELECT alarm.seq, alarm.meter_id, alarm.ts, code, alarm.measure, long.seq AS reading_seq,
    date_diff('second', long.ts, alarm.ts) AS age_s, value
FROM alarm LEFT JOIN long ON long.meter_id = alarm.meter_id AND long.measure = alarm.measure
    AND long.ts BETWEEN alarm.ts - INTERVAL 300 SECOND AND alarm.ts
QUALIFY row_number() OVER (PARTITION BY alarm.seq, code ORDER BY long.ts DESC, long.seq DESC) = 1"""


def overcurrent_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per meter and day that exceed the full-scale current configured at the time of the reading."""
    devices = device_info(tables.read_table(spark, data_dir, "device_blocks"))
    return alarms.count_daily_overcurrent(tables.readings(spark, data_dir), devices)


OVERCURRENT_BY_RATING_SQL = f"""
WITH {CLEAN_CTE}, {DEVICES_CTE},
ratings AS (SELECT meter_id, ts, arg_max(full_scale_a, seq) AS rating FROM devices GROUP BY ALL),
currents AS (SELECT meter_id, ts, greatest(abs(a1), abs(a2), abs(a3)) AS amps FROM clean WHERE amps IS NOT NULL)
SELECT meter_id, currents.ts::DATE AS day, count(*) AS n_readings, count(*) - count(rating) AS n_unrated,
    count(*) FILTER (amps > rating) AS n_over, max(amps / rating) AS peak_ratio
FROM currents ASOF LEFT JOIN ratings USING (meter_id, ts) GROUP BY ALL"""
