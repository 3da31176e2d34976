"""Tests for partitioning wide rows across tasks by in-memory size. All readings and logs are synthetic."""

from collections import Counter
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    at,
    replicate_for_meters,
    limited,
    rows,
    make_meter_readings,
    table,
    write_files,
)
from wattfleet.jobs import ingest, maintenance, retention
from wattfleet.scaling.layout import PartitionLayout
from wattfleet.scaling.limits import BYTES_PER_FIELD, MAX_TASK_BYTES
from wattfleet.sources.store import READINGS_TABLE, TableChange, Store
from wattfleet.sources.tables import STORED_MEASURES
from wattfleet.streaming.ingest import start_log_ingestion

SMALL_TASK_BYTES = 50_000


@pytest.fixture
def store(spark, tmp_path) -> Iterator[Store]:
    with limited(spark, MAX_TASK_BYTES, SMALL_TASK_BYTES):
        yield Store(spark, str(tmp_path / "meters.store"))


def make_wide_readings(spark, seconds, num_meters: int = 1):
    """Build readings with 20 measure columns, each set to the row's ``seq``."""
    measure_values = dict.fromkeys(STORED_MEASURES[:20], range(len(seconds)))
    return replicate_for_meters(
        make_meter_readings(
            spark, [at(second) for second in seconds], **measure_values
        ),
        num_meters,
    )


def get_max_task_bytes(store: Store, table_name: str = READINGS_TABLE) -> int:
    """Estimate the in-memory size in bytes of the table's largest file, whose rows were sorted by a single task."""
    table_df = store.read(table_name)
    max_rows = max(
        pq.read_metadata(path.removeprefix("file://")).num_rows
        for path in table_df.inputFiles()
    )
    return max_rows * len(table_df.columns) * BYTES_PER_FIELD


def test_summaries_are_computed_and_merged_in_bounded_tasks(spark, store, tmp_path):
    readings_df = make_wide_readings(spark, range(0, 86_400, 3600), 25)
    archive = Store(spark, str(tmp_path / "archive.store"))
    summaries_df = retention.summarize(readings_df)
    rows_per_partition = Counter(rows(summaries_df, "spark_partition_id()"))
    assert (
        max(rows_per_partition.values()) * len(summaries_df.columns) * BYTES_PER_FIELD
        < 2 * SMALL_TASK_BYTES
    )

    for _ in range(2):
        store.commit(TableChange(READINGS_TABLE, readings_df))
        retention.archive_old_readings(store, archive, at(days=1).date())
        assert (
            get_max_task_bytes(archive, retention.SUMMARIES_TABLE)
            < 2 * SMALL_TASK_BYTES
        )
    archived_df = archive.read(retention.SUMMARIES_TABLE)
    assert sorted(archived_df.columns) == sorted([*summaries_df.columns, "day"])
    expected = sorted(
        (f"M{meter}", at(3600 * hour), 2, hour)
        for meter in range(25)
        for hour in range(24)
    )
    assert rows(archived_df, "meter_id", "ts", "n_rows", "p1_mean") == expected


def test_skewed_timestamp_is_written_by_multiple_tasks(spark, store):
    store.commit(TableChange(READINGS_TABLE, make_wide_readings(spark, [7] * 2000)))
    assert get_max_task_bytes(store) < 2 * SMALL_TASK_BYTES
    assert rows(store.read(), "p1") == [(seq,) for seq in range(2000)]


def test_repartitioning_keeps_rows_missing_from_layout_statistics(spark):
    readings_df = make_meter_readings(spark, [at(), at(days=1), None], p1=[1, 2, 3])
    assert rows(
        PartitionLayout.of(readings_df.filter("p1 = 1")).deal(readings_df),
        *readings_df.columns,
    ) == rows(readings_df)


@pytest.fixture
def logs(tmp_path) -> str:
    log_text = "\n".join(
        ["Date;Time;PSYS", *(f"8/3/2024;{hour}:00:00;{hour}" for hour in range(24))]
    )
    return write_files(
        tmp_path / "logs", {f"M{meter}_1.csv": log_text for meter in range(10)}
    )


def assert_loaded_in_bounded_tasks(store: Store) -> None:
    store.refresh()
    assert get_max_task_bytes(store) < 2 * SMALL_TASK_BYTES
    expected = [
        (f"M{meter}", at(3600 * hour), hour)
        for meter in range(10)
        for hour in range(24)
    ]
    assert rows(store.read(), "meter_id", "ts", "psys") == expected


def test_narrow_logs_are_converted_in_bounded_tasks(spark, catalog, store, logs):
    maintenance.convert(spark, logs, store.folder.path, catalog)
    assert_loaded_in_bounded_tasks(store)


def test_log_backlog_is_streamed_in_bounded_tasks(spark, catalog, store, logs):
    start_log_ingestion(spark, logs, store.folder.path, catalog).awaitTermination()
    assert_loaded_in_bounded_tasks(store)


def test_daily_logs_are_ingested_in_bounded_tasks(spark, catalog, store, logs):
    ingest.ingest_logs(spark, logs, store.folder.path, catalog)
    assert_loaded_in_bounded_tasks(store)


@pytest.fixture
def committed_plans(monkeypatch, capsys) -> list[str]:
    plans, original_commit = [], Store.commit

    def explain_and_commit(store: Store, change: TableChange):
        change.rows.explain()
        plans.append(capsys.readouterr().out)
        return original_commit(store, change)

    monkeypatch.setattr(Store, "commit", explain_and_commit)
    return plans


def test_deduplicate_runs_in_bounded_tasks_without_extra_shuffle(
    spark, store, committed_plans
):
    maintenance.deduplicate(
        make_wide_readings(spark, [*range(0, 86_400, 3600)] * 2, 50), store
    )
    assert "Exchange hashpartitioning" not in committed_plans[-1]
    assert get_max_task_bytes(store) < 2 * SMALL_TASK_BYTES
    expected = sorted(
        (f"M{meter}", at(3600 * hour), hour, 2, True)
        for meter in range(50)
        for hour in range(24)
    )
    assert (
        rows(store.read(), "meter_id", "ts", "p1", "n_copies", "conflicting")
        == expected
    )


def test_deduplicate_keeps_one_row_when_duplicates_span_multiple_tasks(spark, store):
    maintenance.deduplicate(make_wide_readings(spark, [7] * 2000 + [8]), store)
    assert rows(store.read(), "ts", "p1", "n_copies") == [
        (at(7), 0, 2000),
        (at(8), 2000, 1),
    ]


def make_correction_logs(spark):
    return table(
        spark,
        "log_files",
        [("M0_1.csv", at(), "Date;Time;P1\n8/3/2024;0:00:00;70\n8/3/2024;5:00:01;80")],
    )


def test_upsert_runs_in_bounded_tasks_without_extra_shuffle(
    spark, catalog, store, committed_plans
):
    store.commit(
        TableChange(
            READINGS_TABLE, make_wide_readings(spark, range(0, 86_400, 3600), 50)
        )
    )
    maintenance.upsert_logs(store, make_correction_logs(spark), catalog)
    assert "Exchange hashpartitioning" not in committed_plans[-1]
    assert get_max_task_bytes(store) < 2 * SMALL_TASK_BYTES
    expected = {
        (f"M{meter}", at(3600 * hour)): hour
        for meter in range(50)
        for hour in range(24)
    }
    expected |= {("M0", at()): 70, ("M0", at(18_001)): 80}
    assert rows(store.read(), "meter_id", "ts", "p1") == sorted(
        (*key, value) for key, value in expected.items()
    )


def test_upsert_matches_duplicates_spanning_multiple_tasks(spark, catalog, store):
    store.commit(TableChange(READINGS_TABLE, make_wide_readings(spark, [0] * 2000)))
    maintenance.upsert_logs(store, make_correction_logs(spark), catalog)
    assert rows(store.read(), "p1", "p2", "action") == [
        (70, 0, "matched"),
        (80, None, "inserted"),
    ]
