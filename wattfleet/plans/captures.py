"""Queries that decode captured gateway responses and extract device information from them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wattfleet.jobs.ingest import ingest_polls
from wattfleet.operators import gateways
from wattfleet.plans.sql_parts import (
    COIL_STATES_CTE,
    DEVICES_CTE,
    METER_WINDOW_SPEC,
    IS_KNOWN_CONFIG_SQL,
    POLLS_CTE,
    REGISTER_VALUES_CTE,
    SNAPSHOTS_CTE,
    each,
)
from wattfleet.readings import READING_KEY_COLUMNS
from wattfleet.sources import coils, devices, registers, tables, xml_polls
from wattfleet.sources.rejects import REJECTED_CAPTURES_TABLE, find_rejected_captures
from wattfleet.sources.store import TableChange, Store
from wattfleet.workspace import new_temp_path


def decode_ieee_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each block of float registers into one row per measure."""
    blocks = tables.read_table(spark, data_dir, "register_blocks")
    return registers.decode_float_values(
        blocks, tables.catalog(spark, data_dir).measures
    )


DECODE_IEEE_BLOCKS_SQL = (
    f"WITH {REGISTER_VALUES_CTE} SELECT * EXCLUDE (api_no) FROM floats"
)


def decode_int_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each block or single read of fixed-point registers into one row per measure."""
    blocks = tables.read_table(spark, data_dir, "register_blocks")
    return registers.decode_integer_values(
        blocks, tables.catalog(spark, data_dir).measures
    )


DECODE_INT_BLOCKS_SQL = (
    f"WITH {REGISTER_VALUES_CTE} SELECT * EXCLUDE (api_no) FROM integers"
)


def assemble_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the float blocks of each poll into one snapshot of all logged measures, in catalog order."""
    measures = tables.catalog(spark, data_dir).logged
    return (
        registers.build_poll_snapshots(
            tables.read_table(spark, data_dir, "register_blocks"), measures
        )
        .filter("n_covered > 0")
        .selectExpr(
            *READING_KEY_COLUMNS,
            "n_covered",
            f"n_covered = {len(measures)} AS complete",
            "values AS snapshot",
        )
    )


ASSEMBLE_SNAPSHOTS_SQL = f"WITH {SNAPSHOTS_CTE} FROM snapshots"


def decode_xml_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the serial number, device timestamp and all measure values from each valid XML poll."""
    polls = tables.xml_polls(spark, data_dir)
    return xml_polls.extract_xml_values(polls, tables.catalog(spark, data_dir).measures)


DECODE_XML_READINGS_SQL = f"WITH {POLLS_CTE} SELECT * EXCLUDE (api_no) FROM xml_values"


def decode_device_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the serial numbers, model, versions and settings from each valid configuration read."""
    return devices.device_info(
        tables.read_table(spark, data_dir, "device_blocks")
    ).drop("model_code")


DECODE_DEVICE_INFO_SQL = f"""
WITH {DEVICES_CTE}
SELECT seq, meter_id, ts, serial, m_serial, IF(words[6] <= 6, 6, 80) AS model_amps,
    IF(words[6] = 12, 1, 3) AS model_phases,
    CASE WHEN words[6] IN (3, 8) THEN 4 WHEN words[6] IN (6, 10) THEN 3 ELSE 2 END AS model_wires,
    words[7] = 0 AS resettable, words[7] = 2 AS certified, firmware, hardware, m_firmware, m_hardware,
    words[12] AS tariff, words[13] = 1 AS secondary, words[14] = 1 AS phase_error, full_scale_a,
    ['3P4W', '3P3W', '1P'][words[19]] AS wiring
FROM devices"""


def decode_partial_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the status bit of each partial counter from each valid configuration read."""
    device_blocks = tables.read_table(spark, data_dir, "device_blocks")
    return devices.decode_partial_counter_status(
        device_blocks, tables.catalog(spark, data_dir).in_group("partial")
    )


DECODE_PARTIAL_STATUS_SQL = f"""
WITH {DEVICES_CTE}
SELECT seq, meter_id, ts, bit_no, measure, (words[24] >> bit_no) % 2 = 1 AS is_set
FROM (SELECT *, unnest(range(10))::INT AS bit_no FROM devices) JOIN measure_catalog ON api_no = 150 + bit_no"""


def decode_coils(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the state of every named alarm from each valid coil frame."""
    return coils.decode_coil_states(
        tables.read_table(spark, data_dir, "coil_frames"),
        tables.read_coils(spark, data_dir),
    )


DECODE_COILS_SQL = f"WITH {COIL_STATES_CTE} SELECT * EXCLUDE (measure) FROM coil_states"


def quarantine_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write undecodable responses to a quarantine table and return them with their rejection reasons."""
    source_tables = ("register_blocks", "device_blocks", "coil_frames", "xml_polls")
    rejected_dfs = (
        find_rejected_captures(name, tables.read_table(spark, data_dir, name))
        for name in source_tables
    )
    store = Store(spark, new_temp_path(spark, "quarantine.store"))
    store.commit(
        TableChange(
            REJECTED_CAPTURES_TABLE,
            reduce(DataFrame.union, rejected_dfs),
            "replace",
            by=None,
        )
    )
    return store.read(REJECTED_CAPTURES_TABLE).drop("raw")


QUARANTINE_PAYLOADS_SQL = f"""
WITH {POLLS_CTE}, replies AS (
    {each("SELECT *, '#' AS source_table FROM #", ["register_blocks", "device_blocks"], " UNION ALL ")}
    UNION ALL BY NAME
    SELECT * EXCLUDE (bits), 'coil_frames' AS source_table, -1 AS start_addr, 40 AS num_words, bits::INT[] AS words
    FROM coil_frames
)
SELECT DISTINCT source_table, seq, start_addr, meter_id, ts, CASE
    WHEN function_code IS NULL THEN 'no_reply'
    WHEN function_code >= 128 THEN 'error_code'
    WHEN num_words > 255 THEN 'too_many_words'
    WHEN words IS NULL OR len(words) != num_words THEN 'wrong_length'
    WHEN source_table = 'device_blocks' AND (start_addr != 1280 OR num_words != 33) THEN 'wrong_block'
    WHEN source_table = 'device_blocks' AND NOT ({IS_KNOWN_CONFIG_SQL}) THEN 'unknown_value' END AS reason
FROM replies WHERE reason IS NOT NULL
UNION ALL
SELECT 'xml_polls', seq, -1, meter_id, ts,
    CASE WHEN payload IS NULL THEN 'no_reply' WHEN well_formed THEN 'wrong_count' ELSE 'bad_xml' END
FROM polls WHERE NOT good"""


def polls_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest register and XML captures into one wide-format store and read back a subset of the measures."""
    store = Store(spark, new_temp_path(spark, "polls.store"))
    blocks = tables.read_table(spark, data_dir, "register_blocks")
    polls = tables.xml_polls(spark, data_dir)
    ingest_polls(blocks, polls, store, tables.catalog(spark, data_dir))
    return store.read().select(
        "transport", *READING_KEY_COLUMNS, "n_values", "v1n", "q1", "psys", "kwhsys_imp"
    )


POLLS_TO_STORE_SQL = f"""
WITH {REGISTER_VALUES_CTE}, {POLLS_CTE},
winners AS (
    FROM (FROM floats UNION ALL BY NAME FROM integers) WHERE api_no <= 164
    QUALIFY row_number() OVER (PARTITION BY seq, meter_id, ts, api_no ORDER BY start_addr) = 1
)
SELECT transport, seq, meter_id, ts, count(value)::INT AS n_values,
    {each("max(value) FILTER (measure = '#') AS #", ["v1n", "q1", "psys", "kwhsys_imp"])}
FROM (
    SELECT 'register' AS transport, seq, meter_id, ts, measure, value
    FROM (SELECT DISTINCT seq, meter_id, ts FROM sound) LEFT JOIN winners USING (seq, meter_id, ts)
    UNION ALL SELECT 'xml', seq, meter_id, ts, measure, value FROM xml_values WHERE api_no <= 164
) GROUP BY transport, seq, meter_id, ts"""


def hold_last_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill failed XML polls from the last valid snapshot and flag them as stale."""
    measures = tables.catalog(spark, data_dir).for_columns(
        ["v1n", "psys", "kwhsys_imp"]
    )
    return gateways.forward_fill_failed_polls(
        tables.xml_polls(spark, data_dir), measures
    )


HOLD_LAST_GOOD_SQL = f"""
WITH {POLLS_CTE},
linked AS (SELECT *, last_value(IF(good, seq, NULL) IGNORE NULLS) OVER ({METER_WINDOW_SPEC}) AS value_seq FROM polls)
SELECT linked.seq, linked.meter_id, linked.ts, NOT linked.good AS stale, value_seq,
    date_diff('second', held.ts, linked.ts) AS age_s, held.v1n, held.psys, held.kwhsys_imp
FROM linked LEFT JOIN polls AS held ON held.seq = value_seq"""


def device_config_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each meter's firmware, module and full-scale current, with validity periods."""
    return gateways.build_setting_history(
        devices.device_info(tables.read_table(spark, data_dir, "device_blocks"))
    )


DEVICE_CONFIG_HISTORY_SQL = f"""
WITH {DEVICES_CTE},
states AS (SELECT *, [firmware, m_firmware, m_serial, full_scale_a::TEXT] AS state FROM devices),
changes AS (SELECT *, state IS DISTINCT FROM lag(state) OVER ({METER_WINDOW_SPEC}) AS changed FROM states),
versions AS (SELECT *, sum(changed::INT) OVER ({METER_WINDOW_SPEC})::INT AS version_no FROM changes)
SELECT meter_id, version_no, min(ts) AS valid_from,
    lead(min(ts)) OVER (PARTITION BY meter_id ORDER BY version_no) AS valid_to, count(*) AS n_reads,
    firmware, m_firmware, m_serial, full_scale_a
FROM versions GROUP BY meter_id, version_no, firmware, m_firmware, m_serial, full_scale_a"""


def device_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics of the offset between each meter's clock and the collector's clock."""
    return gateways.compute_clock_offsets(tables.xml_polls(spark, data_dir))


DEVICE_CLOCK_DRIFT_SQL = f"""
WITH {POLLS_CTE}
SELECT meter_id, ts::DATE AS day, count(*) AS n_polls, count(*) - count(drift) AS n_unreadable,
    min(drift) AS min_offset_s, max(drift) AS max_offset_s, median(drift) AS median_offset_s
FROM (SELECT *, date_diff('second', ts, device_ts) AS drift FROM polls WHERE good) GROUP BY ALL"""
