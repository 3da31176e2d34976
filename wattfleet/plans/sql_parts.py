"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB queries."""

from collections.abc import Iterable

from wattfleet.sources.tables import STORED_MEASURES


def each(template: str, names: Iterable[object], separator: str = ", ") -> str:
    """Substitute each name for ``#`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("#", str(name)) for name in names)


def parse_number_sql(text_expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({text_expr}, '-?[0-9]+(\.[0-9]+)?') THEN try_cast({text_expr} AS DOUBLE) END"


def format_number_sql(value_expr: str) -> str:
    return f"coalesce(printf('%.3f', {value_expr}), '')"


def bucket_grid_cte(minutes: int, source: str = "clean") -> str:
    """Build the ``gridded`` CTE: the rows of ``source`` with their time bucket, plus a null row per empty bucket."""
    return f"""
bucketed AS (SELECT *, time_bucket(INTERVAL {minutes} MINUTE, ts) AS bucket FROM {source}),
gridded AS (
    SELECT * FROM (
        SELECT meter_id, unnest(generate_series(min(bucket), max(bucket), INTERVAL {minutes} MINUTE)) AS bucket
        FROM bucketed GROUP BY meter_id
    ) LEFT JOIN bucketed USING (meter_id, bucket)
)"""


CLEAN_CTE = f"""
clean AS (SELECT seq, meter_id, ts, {each("CASE WHEN isfinite(#) THEN # END AS #", STORED_MEASURES)} FROM readings)"""

LONG_FORMAT_CTE = f"""{CLEAN_CTE},
cells AS (SELECT * FROM clean UNPIVOT INCLUDE NULLS (value FOR measure IN ({each("#", STORED_MEASURES)}))),
long AS (SELECT * FROM cells WHERE value IS NOT NULL)"""

METER_WINDOW_SPEC = "PARTITION BY meter_id ORDER BY ts, seq"

HAS_EARLY_SQL = "coalesce(bool_or(ts::TIME <= TIME '00:10:00'), false)"
HAS_LATE_SQL = (
    "coalesce(bool_or(ts::TIME BETWEEN TIME '23:50:00' AND TIME '23:55:59'), false)"
)
IS_COMPLETE_SQL = f"({HAS_EARLY_SQL} AND {HAS_LATE_SQL})"


def day_grid_cte(source: str = "clean") -> str:
    """Build the ``dated`` CTE: the rows of ``source`` with their day, plus a null row per day without data."""
    return f"""
days AS (
    SELECT meter_id, unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM {source} GROUP BY meter_id
),
dated AS (SELECT * FROM days LEFT JOIN (SELECT *, ts::DATE AS day FROM {source}) USING (meter_id, day))"""


LOG_LINES_CTE = rf"""
logs AS (
    SELECT file_path, landed_at, string_split(file_path, '/')[-1] AS basename,
        regexp_split_to_array(body, '\r?\n') AS lines, string_split(lines[1], ';') AS header
    FROM log_files WHERE lower(file_path) LIKE '%.csv'
),
split_lines AS (
    SELECT *, string_split(line, ';') AS fields,
        fields[list_position(header, 'Date')] AS date_text, fields[list_position(header, 'Time')] AS time_text,
        CASE WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d\d\d\d')
            THEN try_strptime(date_text, '%d/%m/%Y') END AS on_date,
        CASE WHEN regexp_full_match(time_text, '\d\d?:\d\d?:\d\d?')
            THEN try_strptime(time_text, '%H:%M:%S')::TIME END AS at_time
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM logs)
    WHERE line_no > 1 AND line != ''
),
checked_lines AS (
    SELECT *, on_date::DATE + at_time AS ts,
        coalesce(nullif(fields[list_position(header, 'SN')], ''), string_split(basename, '_')[1]) AS meter_id,
        CASE WHEN len(fields) != len(header) THEN 'field_count'
            WHEN on_date IS NULL THEN 'bad_date' WHEN at_time IS NULL THEN 'bad_time' END AS reason
    FROM split_lines
),
good_lines AS (
    SELECT *, list_transform(fields, lambda field: {parse_number_sql("field")}) AS numbers,
        {each("numbers[list_position(header, '#')] AS #", "V1N P1 PSYS F kWh1_imp kWh2_imp kWh3_imp".split())},
        {each("numbers[list_position(header, '#')] AS #", ["kWhSYS_imp", "kWh1_exp"])},
        numbers[list_position(header, 'kWh SYS_exp')] AS kwhsys_exp
    FROM checked_lines WHERE reason IS NULL
),
new_logs AS (
    SELECT basename, min(file_path) AS file_path FROM logs
    WHERE basename NOT IN (SELECT basename FROM ingest_ledger) GROUP BY basename
)"""

IS_VALID_BLOCK_SQL = (
    "function_code < 128 AND num_words <= 255 AND len(words) = num_words"
)
IS_KNOWN_CONFIG_SQL = """words[6] IN (3, 6, 8, 10, 12) AND words[7] IN (0, 1, 2) AND words[12] IN (1, 2) AND words[13] IN (0, 1)
    AND words[14] IN (0, 1) AND words[18] IN (0, 1, 2) AND words[19] IN (1, 2, 3)"""

REGISTER_VALUES_CTE = f"""
sound AS (SELECT DISTINCT *, start_addr::BIGINT + num_words AS end_addr FROM register_blocks WHERE {IS_VALID_BLOCK_SQL}),
float_bits AS (
    SELECT seq, meter_id, ts, start_addr, measure, api_no,
        words[ieee_addr - start_addr + 1]::BIGINT * 65536 + words[ieee_addr - start_addr + 2] AS bits,
        bits // 8388608 % 256 AS exponent, bits % 8388608 / 8388608 AS fraction
    FROM sound JOIN measure_catalog ON ieee_addr >= start_addr AND ieee_addr + 2 <= end_addr
),
floats AS (
    SELECT seq, meter_id, ts, start_addr, measure, api_no, pow(-1, bits // 2147483648) * CASE
        WHEN exponent = 0 THEN fraction * pow(2, -126)
        WHEN exponent < 255 THEN (1 + fraction) * pow(2, exponent - 127) END AS value
    FROM float_bits
),
integer_bits AS (
    SELECT *, (1::BIGINT << (16 * int_words - 1)) AS top_bit, list_reduce(
        words[int_addr - start_addr + 1 : int_addr - start_addr + int_words]::BIGINT[],
        lambda high, low: high * 65536 + low) AS bits
    FROM sound JOIN measure_catalog ON int_addr >= start_addr AND int_addr + int_words <= end_addr
),
integers AS (
    SELECT seq, meter_id, ts, start_addr, measure, api_no,
        CASE WHEN is_signed AND bits >= top_bit THEN -(bits % top_bit) ELSE bits END AS raw_value,
        raw_value / int_divisor AS value
    FROM integer_bits
)"""

SNAPSHOTS_CTE = f"""{REGISTER_VALUES_CTE},
covered AS (
    SELECT * FROM floats QUALIFY row_number() OVER (PARTITION BY seq, meter_id, ts, api_no ORDER BY start_addr) = 1
),
snapshots AS (
    SELECT seq, meter_id, ts, count(measure)::INT AS n_covered, count(measure) = 165 AS complete,
        list(value ORDER BY api_no) AS snapshot
    FROM (SELECT *, unnest(range(165)) AS api_no FROM (SELECT DISTINCT seq, meter_id, ts FROM covered))
    LEFT JOIN covered USING (seq, meter_id, ts, api_no) GROUP BY seq, meter_id, ts
)"""

_WORDS_TO_TEXT_TEMPLATE = "array_to_string(list_transform(words[#], lambda word: chr(word // 256) || chr(word % 256)), '')"

DEVICES_CTE = f"""
devices AS (
    SELECT DISTINCT seq, meter_id, ts, words,
        {each(_WORDS_TO_TEXT_TEMPLATE, ["1:5"])} AS serial, {each(_WORDS_TO_TEXT_TEMPLATE, ["25:29"])} AS m_serial,
        printf('%.2f', words[8] / 100) AS firmware, printf('%.2f', words[9] / 100) AS hardware,
        printf('%.2f', words[32] / 100) AS m_firmware, printf('%.2f', words[33] / 100) AS m_hardware,
        [1, 5, 80][words[18] + 1] AS full_scale_a
    FROM device_blocks WHERE {IS_VALID_BLOCK_SQL} AND start_addr = 1280 AND num_words = 33 AND {IS_KNOWN_CONFIG_SQL}
)"""

COIL_STATES_CTE = """
frames AS (SELECT DISTINCT * FROM coil_frames WHERE function_code < 128 AND len(bits) = 40),
coil_states AS (
    SELECT seq, meter_id, ts, code, descr, measure, is_on
    FROM (SELECT *, unnest(bits) AS is_on, generate_subscripts(bits, 1) - 1 AS bit_no FROM frames)
    JOIN coil_catalog USING (bit_no)
)"""


def xml_element_sql(name_expr: str) -> str:
    """Return SQL that extracts the text of the XML element named by the SQL expression ``name_expr``."""
    return f"string_split(string_split(payload, '<' || {name_expr} || '>')[2], '<')[1]"


# DuckDB has no XML parser, so a payload is treated as well-formed if it ends with its root element's closing tag.
POLLS_CTE = rf"""
polls AS (
    SELECT *, ends_with(rtrim(payload, e' \r\n'), '</' || regexp_extract(payload, '<(\w+)', 1) || '>') AS well_formed,
        coalesce(well_formed AND {xml_element_sql("'paracnt'")} = '167', false) AS good,
        try_strptime({xml_element_sql("'datet'")}, '%d/%m/%Y %H:%M:%S') AS device_ts,
        {parse_number_sql(xml_element_sql("'param0'"))} AS v1n, {parse_number_sql(xml_element_sql("'param19'"))} AS psys,
        {parse_number_sql(xml_element_sql("'param33'"))} AS kwhsys_imp
    FROM (SELECT DISTINCT * FROM xml_polls)
),
xml_values AS (
    SELECT seq, meter_id, ts, nullif({xml_element_sql("'sn'")}, '') AS serial, device_ts, measure, api_no,
        {parse_number_sql(xml_element_sql("'param' || api_no"))} AS value
    FROM (SELECT *, unnest(range(167)) AS api_no FROM polls WHERE good) JOIN measure_catalog USING (api_no)
)"""
