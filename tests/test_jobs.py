"""Tests for the batch jobs: idempotent reruns, failure recovery and input validation."""

import pytest

from tests.builders import (
    NAN,
    at,
    replicate_for_meters,
    rows,
    count_rows_on_disk,
    make_meter_readings,
    table,
    write_files,
)
from wattfleet.folders import Folder
from wattfleet.jobs import (
    audit,
    daily_table,
    ingest,
    inspection,
    maintenance,
    reports,
    retention,
)
from wattfleet.scaling.layout import TASK_COLUMN
from wattfleet.sources import ledger
from wattfleet.sources.store import READINGS_TABLE, TableChange, Store


def make_log_text(*lines: str, header: str = "Date;Time;PSYS") -> str:
    return "\n".join([header, *lines])


def stop(*_arguments, **_options) -> None:
    raise RuntimeError("stopped")


def test_ingest_loads_each_basename_once_after_failure(
    spark, catalog, tmp_path, monkeypatch
):
    logs_dir = write_files(
        tmp_path / "logs",
        {"a/A_1.csv": make_log_text("8/3/2024;0:00:01;1", "cut"), "a/A_2.csv": ""},
    )
    write_files(tmp_path / "logs", {"b/A_1.csv": make_log_text("8/3/2024;0:00:01;99")})
    store_path = str(tmp_path / "meters.store")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(Folder, "publish", stop)
        ingest.ingest_logs(spark, logs_dir, store_path, catalog)
    first_run = ingest.ingest_logs(spark, logs_dir, store_path, catalog)
    assert rows(first_run.already_stored) == []
    assert rows(ingest.build_load_report(first_run.added).drop("basename", "dt")) == [
        ("a/A_1.csv", 1, 1, at(1), at(1), 1),
        ("a/A_2.csv", 0, 0, None, None, None),
    ]

    write_files(
        tmp_path / "logs",
        {
            "a/A_3.csv": make_log_text("9/3/2024;0:00:00;3"),
            "0/A_2.csv": make_log_text("8/3/2024;0:00:02;99"),
        },
    )
    second_run = ingest.ingest_logs(spark, logs_dir, store_path, catalog)
    assert rows(second_run.already_stored, "basename") == [("A_1.csv",), ("A_2.csv",)]
    assert rows(second_run.added.entries, "basename") == [("A_3.csv",)]
    assert (
        rows(ingest.ingest_logs(spark, logs_dir, store_path, catalog).added.entries)
        == []
    )
    assert rows(Store(spark, store_path).read(), "psys") == [(1,), (3,)]
    assert rows(Store(spark, store_path).read(ingest.REJECTED_LINES_TABLE)) == [
        ("a/A_1.csv", 3, "field_count", "cut")
    ]


def test_convert_overwrites_unless_append_is_set(spark, catalog, tmp_path):
    write_files(tmp_path, {"A_1.CSV": make_log_text("8/3/2024;0:00:01;20000001.3")})
    source_path, first_path, second_path = (
        str(tmp_path / name) for name in ("A_1.CSV", "first.STORE", "second.store")
    )
    maintenance.convert(spark, source_path, first_path, catalog)
    assert (
        rows(
            maintenance.convert(
                spark, source_path, first_path, catalog, append=True
            ).read(),
            "psys",
        )
        == [(20000002,)] * 2
    )
    assert (
        rows(
            maintenance.convert(spark, first_path, second_path, catalog).read(), "psys"
        )
        == [(20000002,)] * 2
    )
    overwritten_df = maintenance.convert(
        spark, source_path, second_path, catalog
    ).read()
    assert rows(overwritten_df, "psys") == [(20000002,)]
    assert [dtype for _, dtype in overwritten_df.dtypes].count("float") == 165
    with pytest.raises(ValueError, match="neither logs nor a store"):
        maintenance.convert(spark, str(tmp_path / "notes.txt"), second_path, catalog)


def test_convert_rejects_append_to_plain_parquet_table(spark, catalog, tmp_path):
    logs_dir = write_files(
        tmp_path / "logs", {"A_1.csv": make_log_text("8/3/2024;0:00:01;1")}
    )
    parquet_path = str(tmp_path / "r.parquet")
    make_meter_readings(spark, [at(1), at(2), at(3)]).write.parquet(parquet_path)
    with pytest.raises(ValueError, match="is no store"):
        maintenance.convert(spark, logs_dir, parquet_path, catalog, append=True)
    assert maintenance.read_stored(spark, parquet_path).count() == 3


def test_read_readings_accepts_dot_in_log_folder_name(spark, catalog, tmp_path):
    logs_dir = write_files(
        tmp_path / "logs.2024", {"A_1.csv": make_log_text("8/3/2024;0:00:01;1")}
    )
    assert rows(maintenance.read_readings(spark, logs_dir, catalog), "psys") == [(1,)]


def test_log_modified_during_ingest_is_read_once(spark, catalog, tmp_path, monkeypatch):
    logs_dir = write_files(
        tmp_path / "logs", {"A_1.csv": make_log_text("8/3/2024;0:0")}
    )
    original_commit = Store.commit

    def extend_log_and_commit(*args):
        write_files(tmp_path / "logs", {"A_1.csv": make_log_text("8/3/2024;0:00:01;1")})
        return original_commit(*args)

    monkeypatch.setattr(Store, "commit", extend_log_and_commit)
    added = ingest.ingest_logs(
        spark, logs_dir, str(tmp_path / "meters.store"), catalog
    ).added
    assert rows(ingest.build_load_report(added), "n_rows", "n_rejected") == [(0, 1)]


def test_upsert_leaves_other_meters_unchanged(spark, catalog, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(
        TableChange(
            READINGS_TABLE,
            replicate_for_meters(
                make_meter_readings(spark, [at(1), at(1)], psys=[1, 2]), 2
            ),
        )
    )
    maintenance.upsert_logs(
        store,
        table(
            spark,
            "log_files",
            [("M0_1.csv", at(), make_log_text("8/3/2024;0:00:01;7"))],
        ),
        catalog,
    )
    assert rows(store.read(), "meter_id", "psys") == [("M0", 7), ("M1", 1), ("M1", 2)]


def test_upsert_rewrites_only_affected_day_partition(spark, catalog, tmp_path):
    store = Store(spark, str(tmp_path / "meters.store"))
    store.commit(
        TableChange(
            READINGS_TABLE,
            replicate_for_meters(
                make_meter_readings(
                    spark, [at(1, day) for day in range(10)], psys=[1] * 10
                ),
                100,
            ),
        )
    )
    maintenance.upsert_logs(
        store,
        table(
            spark,
            "log_files",
            [("M7_1.csv", at(), make_log_text("8/3/2024;0:00:01;7"))],
        ),
        catalog,
    )
    assert count_rows_on_disk(tmp_path) == 1100
    assert rows(store.read(), "count(*)", "sum(psys)") == [(1000, 1006)]


def test_upsert_keeps_stored_values_missing_from_corrections(spark, catalog, tmp_path):
    store = Store(spark, str(tmp_path))
    stored_df = make_meter_readings(
        spark,
        [at(1), at(1), at(2), at(days=1)],
        p1=[1, 50, NAN, 4],
        psys=[10, 50, 20, 40],
    )
    store.commit(TableChange(READINGS_TABLE, stored_df))
    header = "Date;Time;P1;PSYS"
    files_df = table(
        spark,
        "log_files",
        [
            (
                "z/A_1.csv",
                at(0),
                make_log_text(
                    "8/3/2024;0:00:01;70;70", "8/3/2024;0:00:03;3;30", header=header
                ),
            ),
            (
                "a/A_2.csv",
                at(9),
                make_log_text(
                    "8/3/2024;0:00:01;80;80", "8/3/2024;0:00:01;---;11", header=header
                ),
            ),
        ],
    )
    maintenance.upsert_logs(store, files_df, catalog)
    expected_rows = [
        (at(1), 1, 11),
        (at(2), None, 20),
        (at(3), 3, 30),
        (at(days=1), 4, 40),
    ]
    expected_actions = ["matched", None, "inserted", None]
    assert rows(store.read(), "ts", "p1", "psys", "action") == [
        (*row, action) for row, action in zip(expected_rows, expected_actions)
    ]
    maintenance.upsert_logs(store, files_df, catalog)
    assert rows(store.read(), "ts", "p1", "psys") == expected_rows


def test_upsert_preserves_float32_column_type(spark, catalog, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(
        TableChange(
            READINGS_TABLE,
            make_meter_readings(spark, [at(1)]).selectExpr(
                "*", "CAST(1 AS FLOAT) AS psys"
            ),
        )
    )
    maintenance.upsert_logs(
        store,
        table(
            spark,
            "log_files",
            [("A_1.csv", at(), make_log_text("8/3/2024;0:00:02;2.5"))],
        ),
        catalog,
    )
    assert dict(store.read().dtypes)["psys"] == "float"
    assert rows(store.read(), "psys") == [(1,), (2.5,)]


def test_deduplicate_keeps_first_row_without_merging_values(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    readings_df = make_meter_readings(
        spark,
        [at(1), at(1), at(2), at(2), at(3)],
        p1=[None, 5, NAN, None, 3],
        f=[50] * 5,
    )
    maintenance.deduplicate(readings_df, store)
    assert rows(store.read(), "seq", "n_copies", "conflicting", "p1") == [
        (0, 2, True, None),
        (2, 2, False, None),
        (4, 1, False, 3),
    ]
    maintenance.deduplicate(store.read(), store)
    assert rows(store.read(), "seq", "n_copies") == [(0, 1), (2, 1), (4, 1)]


def test_refresh_does_not_double_count_files(spark, catalog, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path))
    readings_df = make_meter_readings(spark, [at(0), at(days=-1)], kwhsys_imp=[1000, 0])
    daily_table.backfill(
        store,
        readings_df,
        table(spark, "ingest_ledger", [("A_0.csv", "gone/A_0.csv", at())]),
    )
    late_log = make_log_text(
        "8/3/2024;23:52:00;3500", "9/3/2024;0:00:00;3600", header="Date;Time;kWhSYS_imp"
    )
    files_df = table(
        spark,
        "log_files",
        [(path, at(), late_log) for path in ("A_0.csv", "a/A_1.csv", "b/A_1.csv")],
    )

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(Folder, "publish", stop)
        daily_table.refresh(store, files_df, catalog)
    for _ in range(2):
        daily_table.refresh(Store(spark, str(tmp_path)), files_df, catalog)
    assert [row[2:] for row in rows(daily_table.read(Store(spark, str(tmp_path))))] == [
        (1, False, None, "kept"),
        (2, True, 2.5, "updated"),
        (1, False, None, "inserted"),
    ]


def test_refresh_writes_only_affected_meter_days(spark, catalog, tmp_path):
    store = Store(spark, str(tmp_path))
    daily_table.backfill(
        store,
        replicate_for_meters(
            make_meter_readings(spark, [at()], kwhsys_imp=[1000]), 1000
        ),
        table(spark, "ingest_ledger", []),
    )
    late_log = make_log_text("8/3/2024;23:52:00;3500", header="Date;Time;kWhSYS_imp")
    daily_table.refresh(
        store, table(spark, "log_files", [("M7_1.csv", at(), late_log)]), catalog
    )
    assert count_rows_on_disk(tmp_path, daily_table.DAILY_ENERGY_TABLE) == 1001
    assert rows(
        daily_table.read(store).filter("action != 'kept'"), "meter_id", "sys_kwh"
    ) == [("M7", 2.5)]


def test_audit_reports_each_log_status(spark, catalog, tmp_path):
    store = Store(spark, str(tmp_path / "meters.store"))
    ledger_df = table(
        spark,
        "ingest_ledger",
        [(f"A_{name}.csv", "old", at()) for name in ("all", "all", "part", "gone")],
    )
    stored_df = make_meter_readings(
        spark, [at(1), at(1), at(2), at(3)], psys=[5, 10.0009, NAN, 30]
    )
    store.commit(
        TableChange(READINGS_TABLE, stored_df),
        ledger.overwrite_ledger_change(ledger_df),
    )
    logs = {
        "A_all.csv": make_log_text("8/3/2024;0:00:01;10", "8/3/2024;0:00:02;---"),
        "_old/A_all.csv": make_log_text(
            "8/3/2024;0:00:01;10", "8/3/2024;0:00:03;30.002"
        ),
        "A_part.csv": make_log_text("8/3/2024;0:00:02;20", "8/3/2024;0:00:04;40"),
        "A_quiet.csv": make_log_text("8/3/2024;0:00:03;30"),
        "A_new.csv": make_log_text("8/3/2024;0:00:05;50"),
        "A_empty.csv": "",
    }
    assert rows(
        audit.audit_logs(
            spark, write_files(tmp_path / "logs", logs), store.folder.path, catalog
        )
    ) == [
        ("A_all.csv", "loaded", 2, 2, 3, 0, 1),
        ("A_empty.csv", "pending", 1, 0, 0, 0, 0),
        ("A_gone.csv", "gone", 0, 1, 0, 0, 0),
        ("A_new.csv", "pending", 1, 0, 1, 1, 0),
        ("A_part.csv", "incomplete", 1, 1, 2, 1, 1),
        ("A_quiet.csv", "unrecorded", 1, 0, 1, 0, 0),
    ]


@pytest.mark.parametrize("commits_before_stop", [0, 1, 2])
def test_retention_recovers_from_failure_and_merges_late_readings(
    spark, tmp_path, monkeypatch, commits_before_stop
):
    def open_stores() -> list[Store]:
        return [
            Store(spark, str(tmp_path / name))
            for name in ("meters.store", "archive.store")
        ]

    open_stores()[0].commit(
        TableChange(
            READINGS_TABLE,
            make_meter_readings(spark, [at(0), at(299), at(days=1)], p1=[10, NAN, 7]),
        )
    )
    retained_files = open_stores()[0].read(days={"2024-03-09"}).inputFiles()
    cutoff_date = at(days=1).date()
    side_effects = iter([Store.commit] * commits_before_stop + [stop])
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(
            Store, "commit", lambda *args, **kwargs: next(side_effects)(*args, **kwargs)
        )
        retention.archive_old_readings(*open_stores(), cutoff_date)
    open_stores()[0].commit(
        TableChange(
            READINGS_TABLE, make_meter_readings(spark, [at(5), at(6)], p1=[40, 40])
        )
    )
    for _ in range(2):
        retention.archive_old_readings(*open_stores(), cutoff_date)

    assert rows(
        retention.read_full_history(*open_stores()),
        "tier",
        "ts",
        "n_rows",
        "p1_n",
        "p1_min",
        "p1_mean",
        "p1_max",
    ) == [
        ("archive", at(0), 4, 3, 10, 30, 40),
        ("raw", at(days=1), 1, 1, 7, 7, 7),
    ]
    assert open_stores()[0].read().inputFiles() == retained_files


def test_retention_handles_nulls_and_duplicates_and_reuses_summary_partitioning(
    spark, tmp_path, monkeypatch
):
    store, archive = (
        Store(spark, str(tmp_path / name)) for name in ("meters.store", "archive.store")
    )
    readings_df = make_meter_readings(spark, [at(0), at(1), None], p1=[1, NAN, 3])
    null_meter_df = make_meter_readings(spark, [at(0)], None, p1=[5])
    store.commit(
        TableChange(READINGS_TABLE, readings_df.union(readings_df).union(null_meter_df))
    )
    original_commit = Store.commit
    committed_changes = []
    monkeypatch.setattr(
        Store,
        "commit",
        lambda self, *changes, **kwargs: committed_changes.extend(changes)
        or original_commit(self, *changes, **kwargs),
    )
    retention.archive_old_readings(store, archive, at(days=1).date())

    assert [
        TASK_COLUMN in change.rows.columns
        for change in committed_changes
        if change.table == retention.SUMMARIES_TABLE
    ] == [True]
    assert rows(
        retention.read_full_history(store, archive),
        "tier",
        "meter_id",
        "ts",
        "n_rows",
        "p1_mean",
    ) == [
        ("archive", None, at(0), 1, 5),
        ("archive", "A", at(0), 4, 1),
        *[("raw", "A", None, 1, 3)] * 2,
    ]


@pytest.mark.parametrize("parcel_holds", ["nothing", "one file", "summaries"])
def test_retention_resumes_batch_staged_by_interrupted_run(
    spark, tmp_path, parcel_holds
):
    store, archive = (
        Store(spark, str(tmp_path / name)) for name in ("meters.store", "archive.store")
    )
    first_df = make_meter_readings(spark, [at(0)], p1=[10])
    second_df = make_meter_readings(spark, [at(1)], p1=[30])
    if parcel_holds == "summaries":
        retention.summarize(first_df).write.parquet(
            f"{store.folder.path}/_parcels/left"
        )
    else:
        store.commit(TableChange(READINGS_TABLE, first_df))
    store.commit(TableChange(READINGS_TABLE, second_df), parcel="left")
    if parcel_holds == "one file":
        staged_file = min(store.files(READINGS_TABLE))
        store.folder.move(staged_file, f"_parcels/left/{staged_file}")
    retention.archive_old_readings(store, archive, at(days=1).date())
    assert rows(
        retention.read_full_history(store, archive), "tier", "n_rows", "p1_mean"
    ) == [("archive", 2, 20)]


def test_retention_moves_files_without_copying_and_returns_deletable_folders(
    spark, tmp_path
):
    store, archive = (
        Store(spark, str(tmp_path / name)) for name in ("meters.store", "archive.store")
    )
    store.commit(
        TableChange(
            READINGS_TABLE,
            replicate_for_meters(
                make_meter_readings(spark, [at(0), at(1), at(days=1)], p1=[1, 2, 3]), 10
            ),
        )
    )
    deletable_folders = retention.archive_old_readings(
        store, archive, at(days=1).date()
    )

    assert (
        count_rows_on_disk(tmp_path, "meters.store") == 30
        and count_rows_on_disk(tmp_path, "meters.store", READINGS_TABLE) == 10
    )
    assert (
        sum(
            count_rows_on_disk(folder.removeprefix("file:"))
            for folder in deletable_folders
        )
        == 20
    )
    assert store.days(READINGS_TABLE) == ["2024-03-09"]


def test_inspection_filters_by_meter_phase_and_time_range(spark, catalog, tmp_path):
    store = Store(spark, str(tmp_path / "meters.store"))
    output_dir = tmp_path / "look"
    timestamps = [at(59), at(60), at(3599), at(3599), at(3600)]
    store.commit(
        TableChange(
            READINGS_TABLE,
            replicate_for_meters(
                make_meter_readings(
                    spark, timestamps, p1=[99, 1, 2, 6, 99], pf1=[NAN] * 5, p2=[0] * 5
                ),
                2,
            ),
        )
    )

    def run_inspection(range_text: str, phase: str):
        return inspection.inspect_meter(
            spark, store.folder.path, "M1", range_text, phase, str(output_dir), catalog
        )

    [power_row, power_factor_row] = rows(
        run_inspection("2024-03-08 00:01,2024-03-08 00", "1")
    )
    assert power_row[:-1] == ("p1", 3, 1, 3, 6, at(3599)) and power_row[-1].endswith(
        "):\n6.000 W"
    )
    assert power_factor_row[:-1] == (
        "pf1",
        0,
        None,
        None,
        None,
        None,
    ) and power_factor_row[-1].endswith(" - unit: None")
    assert spark.read.parquet(str(output_dir / "series")).count() == 30
    assert power_row[-1] in "".join(
        file.read_text() for file in output_dir.glob("entries/*.txt")
    )
    for range_text, phase in [
        ("2024-03-08 24", "1"),
        ("2024-03-08 1", "1"),
        ("2024", "4"),
    ]:
        with pytest.raises(ValueError):
            run_inspection(range_text, phase)


def test_write_reports_always_runs_quality_checks_and_overwrites_output(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "meters.store"))
    output_dir = str(tmp_path / "new" / "reports")
    for run_number in (1, 2):
        store.commit(
            TableChange(
                READINGS_TABLE,
                make_meter_readings(
                    spark, [at()], p1=[1], p2=[2], p3=[3], kwhsys_bil=[None]
                ),
            )
        )
        row_counts_df = reports.write_reports(
            spark, store.folder.path, output_dir, ["power_series", "energy_detrended"]
        )
        assert rows(row_counts_df) == [
            ("A", "energy_detrended", 0),
            ("A", "power_series", run_number),
        ]
        assert spark.read.parquet(f"{output_dir}/power_series").count() == run_number
    assert set(Folder(spark, output_dir).names()) == {
        "power_series",
        "energy_detrended",
        *reports.QUALITY_CHECKS,
        "_replaced",
    }

    with pytest.raises(ValueError, match="Unknown reports"):
        reports.write_reports(spark, store.folder.path, output_dir, ["pie_chart"])
    with pytest.raises(ValueError, match="no store"):
        reports.write_reports(
            spark,
            write_files(tmp_path / "logs", {"A_1.csv": make_log_text()}),
            output_dir,
        )
