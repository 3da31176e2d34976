"""Readers for the tables in a data folder, each stored as ``<name>.parquet``. Explicit schemas avoid inference."""

from pyspark.sql import DataFrame, SparkSession

from wattfleet.catalog import MEASURE_SCHEMA, Catalog, Coil, coils_from_table
from wattfleet.scaling.skew import spread

# Measure columns stored in a data folder's readings table.
STORED_MEASURES = """
    v1n v2n v3n v12 v23 v31 vsys
    a1 a2 a3 an asys
    pf1 pf2 pf3 pfsys
    p1 p2 p3 psys
    s1 s2 s3 ssys
    q1 q2 q3 qsys
    f phase_seq
    kwh1_imp kwh2_imp kwh3_imp kwhsys_imp kwhsys_exp
    kvah1_l_imp kvah2_l_imp kvah3_l_imp kvahsys_l_imp
    kvah1_c_imp kvah2_c_imp kvah3_c_imp kvahsys_c_imp
    kwhsys_t1_imp kwhsys_t2_imp kwhsys_par_imp kwhsys_bil
""".split()

_ENVELOPE_SCHEMA = "seq BIGINT, meter_id STRING, ts TIMESTAMP_NTZ"
_REGISTER_READ_SCHEMA = f"{_ENVELOPE_SCHEMA}, function_code INT, start_addr INT, num_words INT, words ARRAY<INT>"

SCHEMAS = {
    "readings": f"{_ENVELOPE_SCHEMA}, "
    + ", ".join(f"{measure} DOUBLE" for measure in STORED_MEASURES),
    "log_files": "file_path STRING, landed_at TIMESTAMP_NTZ, body STRING",
    "ingest_ledger": "basename STRING, file_path STRING, dt TIMESTAMP_NTZ",
    "register_blocks": _REGISTER_READ_SCHEMA,
    "device_blocks": _REGISTER_READ_SCHEMA,
    "xml_polls": f"{_ENVELOPE_SCHEMA}, payload STRING",
    "coil_frames": f"{_ENVELOPE_SCHEMA}, function_code INT, bits ARRAY<BOOLEAN>",
    "series_requests": """
        request_id BIGINT, meter_id STRING, requested_at TIMESTAMP_NTZ,
        measure_list STRING, range_text STRING, resample_rule STRING""",
    "measure_catalog": MEASURE_SCHEMA,
    "coil_catalog": "code STRING, bit_no BIGINT, descr STRING, measure STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "log_files"), "file_path")


def xml_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "xml_polls"), "seq")


def catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog.from_table(read_table(spark, data_dir, "measure_catalog"))


def read_coils(spark: SparkSession, data_dir: str) -> list[Coil]:
    return coils_from_table(read_table(spark, data_dir, "coil_catalog"))
