"""Queries for ingesting log files into a store and maintaining that store."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattfleet.functions.sql import exprs
from wattfleet.functions.values import finite_or_null
from wattfleet.jobs import audit, daily_table, ingest, maintenance, retention
from wattfleet.operators.energy import PHASE_COUNTERS, use_per_day
from wattfleet.operators.quality import summarize_days
from wattfleet.plans.sql_parts import (
    CLEAN_CTE,
    IS_COMPLETE_SQL,
    LOG_LINES_CTE,
    each,
    day_grid_cte,
)
from wattfleet.sources import ledger, tables
from wattfleet.sources.downloads import LogFolder, restore_folder
from wattfleet.sources.logs import parse_log_lines, read_logs, filter_rejected_lines
from wattfleet.sources.store import READINGS_TABLE, TableChange, Store
from wattfleet.workspace import materialize, new_temp_path, scratch_folder

CUT_OFF = date(2024, 3, 1)


def read_meter_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a folder of logs, each with its own header, and return selected typed measures and a value count per row."""
    folder = new_temp_path(spark, "downloads")
    restore_folder(tables.log_files(spark, data_dir), folder)
    measures = tables.catalog(spark, data_dir).logged
    readings = read_logs(
        LogFolder(spark, folder).read(), measures, keep=["file_path", "n_values"]
    )
    return readings.select(
        "file_path",
        "meter_id",
        "ts",
        "v1n",
        "p1",
        "psys",
        "kwh1_imp",
        "kwhsys_exp",
        "n_values",
    )


READ_METER_CSV_SQL = f"""
WITH {LOG_LINES_CTE},
coded AS (SELECT *, (SELECT list(csv_code) FROM measure_catalog WHERE api_no <= 164) AS codes FROM good_lines)
SELECT file_path, meter_id, ts, {each("# AS #", ["v1n", "p1", "psys", "kwh1_imp", "kwhsys_exp"])},
    list_count(list_transform(codes, lambda code: numbers[list_position(header, code)]))::INT AS n_values
FROM coded"""


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed log lines to a quarantine table with their file path, line number and rejection reason."""
    store = _create_store(spark)
    rejected_lines = filter_rejected_lines(
        parse_log_lines(tables.log_files(spark, data_dir))
    )
    store.commit(TableChange(ingest.REJECTED_LINES_TABLE, rejected_lines, by=None))
    return store.read(ingest.REJECTED_LINES_TABLE)


QUARANTINE_LOG_LINES_SQL = f"""
WITH {LOG_LINES_CTE} SELECT file_path, line_no, reason, line FROM checked_lines WHERE reason IS NOT NULL"""


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log files not yet recorded in the ingest ledger, deduplicated by basename."""
    return ingest.new_logs(
        tables.log_files(spark, data_dir),
        tables.read_table(spark, data_dir, "ingest_ledger"),
    )


NEW_FILES_SQL = f"WITH {LOG_LINES_CTE} SELECT basename, file_path, landed_at FROM new_logs JOIN log_files USING (file_path)"


def ingest_log_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest on logs whose basename is not in the ledger and return a per-file load report."""
    store = _create_store(spark)
    store.commit(
        ledger.overwrite_ledger_change(
            tables.read_table(spark, data_dir, "ingest_ledger")
        )
    )
    with _unpack_log_archive(spark, data_dir) as folder:
        ingest_result = ingest.ingest_logs(
            spark, folder, store.folder.path, tables.catalog(spark, data_dir)
        )
    return ingest.build_load_report(ingest_result.added)


# Covers every column of the load report except the load timestamp.
FILES_ADDED_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT basename, file_path, coalesce(n_rows, 0) AS n_rows, coalesce(n_rejected, 0) AS n_rejected,
    first_ts, last_ts, psys_max
FROM new_logs
LEFT JOIN (
    SELECT file_path, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, max(psys) AS psys_max
    FROM good_lines GROUP BY file_path
) USING (file_path)
LEFT JOIN (SELECT file_path, count(reason) AS n_rejected FROM checked_lines GROUP BY file_path) USING (file_path)"""


def convert_logs_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a folder of logs into a new store of 32-bit floats and read back selected measures."""
    with _unpack_log_archive(spark, data_dir) as folder:
        store = maintenance.convert(
            spark,
            folder,
            new_temp_path(spark, "logs.store"),
            tables.catalog(spark, data_dir),
        )
    return store.read().select(
        "meter_id", "ts", "day", "v1n", "p1", "f", "kwhsys_imp", "kwhsys_exp"
    )


CONVERT_LOGS_TO_STORE_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT meter_id, ts, ts::DATE AS day, {each("#::FLOAT AS #", ["v1n", "p1", "f", "kwhsys_imp", "kwhsys_exp"])}
FROM good_lines"""


def append_logs_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all logs to a readings store, including duplicates and new measures, and return counts per meter and day."""
    store = _create_store(spark)
    store.commit(TableChange(READINGS_TABLE, tables.readings(spark, data_dir)))
    maintenance.append_logs(
        store, tables.log_files(spark, data_dir), tables.catalog(spark, data_dir)
    )
    count_exprs = [
        f"count({finite_or_null(name)}) AS n_{name}"
        for name in ("p1", "kwhsys_exp", "kwh1_exp")
    ]
    return (
        store.read()
        .groupBy("meter_id", "day")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "count(file_path) AS n_added",
                "count(DISTINCT ts) AS n_times",
                *count_exprs,
            )
        )
    )


APPEND_LOGS_TO_STORE_SQL = f"""
WITH {CLEAN_CTE}, {LOG_LINES_CTE}
SELECT meter_id, ts::DATE AS day, count(*) AS n_rows, count(file_path) AS n_added, count(DISTINCT ts) AS n_times,
    {each("count(#) AS n_#", ["p1", "kwhsys_exp", "kwh1_exp"])}
FROM (FROM clean UNION ALL BY NAME SELECT file_path, meter_id, ts, p1, kwhsys_exp, kwh1_exp FROM good_lines)
GROUP BY ALL"""


def upsert_logs_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert overlapping and corrected logs into a deduplicated readings store."""
    store = _create_store(spark)
    maintenance.deduplicate(tables.readings(spark, data_dir), store)
    maintenance.upsert_logs(
        store, tables.log_files(spark, data_dir), tables.catalog(spark, data_dir)
    )
    return store.read().selectExpr(
        "meter_id",
        "ts",
        "coalesce(action, 'kept') AS action",
        "v1n",
        "p1",
        "psys",
        "kwhsys_imp",
    )


UPSERT_LOGS_INTO_STORE_SQL = f"""
WITH {CLEAN_CTE}, {LOG_LINES_CTE},
target AS (FROM clean QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY seq) = 1),
source AS (
    FROM good_lines
    QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1
)
SELECT meter_id, ts,
    CASE WHEN seq IS NULL THEN 'inserted' WHEN file_path IS NULL THEN 'kept' ELSE 'matched' END AS action,
    {each("coalesce(source.#, target.#) AS #", ["v1n", "p1", "psys", "kwhsys_imp"])}
FROM target FULL JOIN source USING (meter_id, ts)"""


def dedupe_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by meter and timestamp, flagging duplicates with conflicting values."""
    store = _create_store(spark)
    maintenance.deduplicate(tables.readings(spark, data_dir), store)
    return store.read().select(
        "meter_id", "ts", "seq", "n_copies", "conflicting", "p1", "psys", "kwhsys_imp"
    )


DEDUPE_STORE_SQL = f"""
WITH {CLEAN_CTE}
SELECT meter_id, ts, seq, n_copies, conflicting, p1, psys, kwhsys_imp
FROM clean JOIN (
    SELECT min(seq) AS seq, count(*) AS n_copies,
        count(DISTINCT [{each("#", tables.STORED_MEASURES)}]) > 1 AS conflicting
    FROM clean GROUP BY meter_id, ts
) USING (seq)"""


def logs_to_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy per phase directly from logs, without using a store or masking incomplete days."""
    counters = tables.catalog(spark, data_dir).for_columns(PHASE_COUNTERS)
    with _unpack_log_archive(spark, data_dir) as folder:
        daily_summary = materialize(
            summarize_days(
                read_logs(LogFolder(spark, folder).read(), counters),
                list(PHASE_COUNTERS),
            )
        )
    return use_per_day(daily_summary, mask=False)


LOGS_TO_DAILY_ENERGY_SQL = f"""
WITH {LOG_LINES_CTE}, {day_grid_cte("good_lines")}
SELECT meter_id, day, {IS_COMPLETE_SQL} AS complete, {each("(max(kwh#_imp) - min(kwh#_imp)) / 1000 AS l#_kwh", "123")},
    l1_kwh + l2_kwh + l3_kwh AS all_kwh
FROM dated GROUP BY meter_id, day"""


def refresh_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily energy table from the readings, then incrementally refresh the meter-days in new logs."""
    store = _create_store(spark)
    daily_table.backfill(
        store,
        tables.readings(spark, data_dir),
        tables.read_table(spark, data_dir, "ingest_ledger"),
    )
    daily_table.refresh(
        store, tables.log_files(spark, data_dir), tables.catalog(spark, data_dir)
    )
    return daily_table.read(store)


REFRESH_DAILY_ENERGY_SQL = f"""
WITH {CLEAN_CTE}, {LOG_LINES_CTE}
SELECT meter_id, ts::DATE AS day, count(*) AS n_rows, {IS_COMPLETE_SQL} AS complete,
    CASE WHEN complete THEN (max(kwhsys_imp) - min(kwhsys_imp)) / 1000 END AS sys_kwh,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS action
FROM (
    SELECT meter_id, ts, kwhsys_imp, false AS is_new FROM clean
    UNION ALL SELECT meter_id, ts, kwhsys_imp, true FROM good_lines SEMI JOIN new_logs USING (file_path)
) GROUP BY meter_id, day"""


def audit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logs with the store and ledger before cleanup: loaded, incomplete, unrecorded, pending or gone."""
    store = _create_store(spark)
    ledger_change = ledger.overwrite_ledger_change(
        tables.read_table(spark, data_dir, "ingest_ledger")
    )
    store.commit(
        TableChange(
            READINGS_TABLE,
            tables.readings(spark, data_dir).select("seq", "meter_id", "ts", "psys"),
        ),
        ledger_change,
    )
    with _unpack_log_archive(spark, data_dir) as folder:
        return audit.audit_logs(
            spark, folder, store.folder.path, tables.catalog(spark, data_dir)
        )


AUDIT_INGEST_SQL = f"""
WITH {CLEAN_CTE}, {LOG_LINES_CTE},
checked AS (
    SELECT basename, meter_id, ts,
        EXISTS (FROM clean WHERE clean.meter_id = logged.meter_id AND clean.ts = logged.ts) AS is_stored,
        psys IS NOT NULL AND NOT EXISTS (
            FROM clean WHERE clean.meter_id = logged.meter_id AND clean.ts = logged.ts
                AND abs(clean.psys - logged.psys) <= 0.001) AS differs
    FROM good_lines AS logged
),
tallies AS (
    SELECT basename, 1 AS points, (NOT is_stored)::INT AS missing, bool_or(is_stored AND differs)::INT AS differing
    FROM checked GROUP BY basename, meter_id, ts, is_stored
    UNION ALL BY NAME SELECT basename, 1 AS copies FROM logs
    UNION ALL BY NAME SELECT basename, 1 AS entries FROM ingest_ledger
)
SELECT basename, CASE WHEN n_copies = 0 THEN 'gone' WHEN n_entries > 0 AND n_missing > 0 THEN 'incomplete'
    WHEN n_entries > 0 THEN 'loaded' WHEN n_points > 0 AND n_missing = 0 THEN 'unrecorded' ELSE 'pending' END AS status,
    * EXCLUDE (basename)
FROM (
    SELECT basename, {each("coalesce(sum(#), 0)::BIGINT AS n_#", "copies entries points missing differing".split())}
    FROM tallies GROUP BY basename
)"""


def age_out_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move readings before March 2024 to a downsampled archive and return both the raw and archive tiers."""
    store = _create_store(spark)
    archive = Store(spark, new_temp_path(spark, "archive.store"))
    store.commit(TableChange(READINGS_TABLE, tables.readings(spark, data_dir)))
    retention.archive_old_readings(store, archive, CUT_OFF)
    stat_columns = (
        "psys_n",
        "psys_min",
        "psys_mean",
        "psys_max",
        "kwhsys_imp_min",
        "kwhsys_imp_max",
    )
    return retention.read_full_history(store, archive).select(
        "seq", "meter_id", "tier", "ts", "n_rows", *stat_columns
    )


AGE_OUT_STORE_SQL = f"""
WITH {CLEAN_CTE}, tiers AS (SELECT *, IF(ts < DATE '{CUT_OFF}', 'archive', 'raw') AS tier FROM clean)
SELECT min(seq) AS seq, meter_id, tier, IF(tier = 'raw', ts, time_bucket(INTERVAL 5 MINUTE, ts)) AS ts,
    count(*) AS n_rows, count(psys) AS psys_n, min(psys) AS psys_min, avg(psys) AS psys_mean, max(psys) AS psys_max,
    min(kwhsys_imp) AS kwhsys_imp_min, max(kwhsys_imp) AS kwhsys_imp_max
FROM tiers GROUP BY 2, 3, 4, IF(tier = 'raw', seq, NULL)"""


def _create_store(spark: SparkSession) -> Store:
    return Store(spark, new_temp_path(spark, "meters.store"))


@contextmanager
def _unpack_log_archive(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Unpack the log archive in ``data_dir`` into a temporary folder that is removed on exit, and yield its path."""
    with scratch_folder(spark) as folder:
        restore_folder(tables.log_files(spark, data_dir), folder.path)
        yield folder.path
