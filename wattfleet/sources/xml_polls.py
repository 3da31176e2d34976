"""Parse captured web polls: one XML document per poll, with the value of measure number N in ``<paramN>``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wattfleet.catalog import Measure
from wattfleet.functions.sql import array, comma_join, literal, pushdown_barrier
from wattfleet.functions.times import parse_day_first_timestamp
from wattfleet.functions.values import number
from wattfleet.readings import READING_KEY_COLUMNS, catalog_lookup_exprs

PARAMETER_COUNT = 167

# Spark's parser stops at the end of the root element. This pattern checks that only whitespace, comments and
# processing instructions follow it, as well-formed XML requires.
_XML_MISC_PATTERN = r"(?:\s|<\?.*?\?>|<!--.*?-->)*+"
_DOCTYPE_PATTERN = r"(?:<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*)?>)?+"
_ATTRIBUTES_PATTERN = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_SINGLE_ROOT_PATTERN = rf"(?s)^{_XML_MISC_PATTERN}{_DOCTYPE_PATTERN}{_XML_MISC_PATTERN}<([^\s/>]++){_ATTRIBUTES_PATTERN}(?>(?<=/)>|.*?</\1\s*>){_XML_MISC_PATTERN}\z"


def parse_polls(polls: DataFrame, measures: Sequence[Measure] = ()) -> DataFrame:
    """Parse each poll into ``serial``, ``device_ts``, ``values`` and a failure ``reason`` (null if valid).

    ``values`` has one element per requested measure. Other measures are not extracted from the document.
    """
    param_tags = [f"param{measure.api_no}" for measure in measures]
    fields = dict.fromkeys(["sn", "paracnt", "datet", *param_tags, "_unparsed"])
    schema = comma_join(f"{field} STRING" for field in fields)
    options = "map('ignoreSurroundingSpaces', 'false', 'columnNameOfCorruptRecord', '_unparsed')"
    reason_expr = f"""CASE
        WHEN payload IS NULL THEN 'no_reply'
        WHEN _reply IS NULL OR _reply._unparsed IS NOT NULL OR payload NOT RLIKE {literal(_SINGLE_ROOT_PATTERN)} THEN 'bad_xml'
        WHEN try_cast(_reply.paracnt AS INT) IS DISTINCT FROM {PARAMETER_COUNT} THEN 'wrong_count'
    END"""
    date_expr, time_expr = (
        f"get(split(_reply.datet, ' ', 2), {index})" for index in range(2)
    )
    raw_values_expr = (
        f"CAST({array(f'_reply.{tag}' for tag in param_tags)} AS ARRAY<STRING>)"
    )
    return polls.selectExpr(
        "*",
        pushdown_barrier(f"from_xml(payload, '{schema}', {options})") + " AS _reply",
    ).selectExpr(
        *READING_KEY_COLUMNS,
        "payload",
        f"{reason_expr} AS reason",
        "nullif(_reply.sn, '') AS serial",
        f"{parse_day_first_timestamp(date_expr, time_expr)} AS device_ts",
        f"transform({raw_values_expr}, text -> {number('text')}) AS values",
    )


def parse_distinct_polls(
    polls: DataFrame, measures: Sequence[Measure] = ()
) -> DataFrame:
    """Parse and deduplicate polls. Only failed polls keep their payload, which reduces the shuffle size."""
    failed_payload = expr("IF(reason IS NULL, NULL, payload)")
    return (
        parse_polls(polls, measures)
        .withColumn("payload", failed_payload)
        .dropDuplicates(READING_KEY_COLUMNS)
    )


def parse_valid_polls(polls: DataFrame, measures: Sequence[Measure] = ()) -> DataFrame:
    return (
        parse_polls(polls, measures)
        .filter("reason IS NULL")
        .drop("payload", "reason")
        .dropDuplicates(READING_KEY_COLUMNS)
    )


def extract_xml_values(polls: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Return one row per valid poll and measure."""
    return (
        parse_valid_polls(polls, measures)
        .selectExpr("*", "posexplode(values) AS (place, value)")
        .selectExpr(
            *READING_KEY_COLUMNS,
            "serial",
            "device_ts",
            *catalog_lookup_exprs(measures, "measure"),
            "value",
        )
    )
