from pathlib import Path

import pytest

from tests.builders import at, rows, count_rows_on_disk, make_meter_readings
from wattfleet.folders import Folder
from wattfleet.jobs.maintenance import compact
from wattfleet.sources.store import READINGS_TABLE, TableChange, Store
from wattfleet.workspace import (
    SHARED_FOLDER_CONF_KEY,
    new_temp_path,
    scratch_folder,
    get_shared_folder,
)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    store = Store(spark, str(tmp_path / "meters.store"))
    store.commit(
        TableChange(
            READINGS_TABLE, make_meter_readings(spark, [at(), at(days=1)], p1=[1, 2])
        )
    )
    return store


def test_append_evolves_schema_and_preserves_existing_rows(spark, store):
    store.commit(
        TableChange(READINGS_TABLE, make_meter_readings(spark, [at()], p2=[3]))
    )
    assert rows(Store(spark, store.folder.path).read(), "p1", "p2") == [
        (None, 3),
        (1, None),
        (2, None),
    ]


def test_replace_days_does_not_rewrite_other_partitions(spark, store):
    other_day_files = store.read(days={"2024-03-09"}).inputFiles()
    store.commit(
        TableChange(
            READINGS_TABLE, make_meter_readings(spark, [at(5)], p1=[7]), "replace_days"
        )
    )
    assert rows(store.read(), "ts", "p1") == [(at(5), 7), (at(days=1), 2)]
    assert store.read(days={"2024-03-09"}).inputFiles() == other_day_files
    assert (
        sum(
            count_rows_on_disk(folder.removeprefix("file:"))
            for folder in store.unused_folders()
        )
        == 1
    )


def test_compaction_preserves_rows_and_reduces_file_count(spark, store):
    for power in (3, 4, 5):
        store.commit(
            TableChange(READINGS_TABLE, make_meter_readings(spark, [at()], p1=[power]))
        )
    compact(store, days={"2024-03-08"})
    compacted_df = Store(spark, store.folder.path).read()
    assert rows(compacted_df, "p1") == [(1,), (2,), (3,), (4,), (5,)]
    assert len(compacted_df.inputFiles()) == 2


def test_commit_size_and_read_planning_do_not_grow_with_history(
    spark, store, tmp_path, tasks_started
):
    commit_file_sizes = []
    for power in range(7):
        store.commit(
            TableChange(READINGS_TABLE, make_meter_readings(spark, [at()], p1=[power]))
        )
        commit_file_sizes += [
            path.stat().st_size for path in tmp_path.glob("*/_commit/*.json")
        ]
    assert len(commit_file_sizes) == 7 and len(set(commit_file_sizes)) == 1
    assert tasks_started(lambda: Store(spark, store.folder.path).read()) == 0
    assert Store(spark, store.folder.path).read().count() == 9


def test_table_is_readable_as_plain_parquet(spark, store):
    for power, mode in ((3, "replace_days"), (4, "append")):
        store.commit(
            TableChange(
                READINGS_TABLE, make_meter_readings(spark, [at()], p1=[power]), mode
            )
        )
    assert rows(spark.read.parquet(f"{store.folder.path}/{READINGS_TABLE}"), "p1") == [
        (2,),
        (3,),
        (4,),
    ]


@pytest.mark.parametrize("moves_made", range(6))
def test_commit_interrupted_after_marker_is_recovered_on_reopen(
    spark, store, monkeypatch, moves_made
):
    def simulate_crash(*_args) -> None:
        raise RuntimeError("stopped")

    successful_moves = iter([Folder.move] * moves_made)
    readings_change = TableChange(
        READINGS_TABLE,
        make_meter_readings(spark, [at(), at(days=5)], p1=[3, 4]),
        "replace_days",
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(
            Folder, "move", lambda *args: next(successful_moves, simulate_crash)(*args)
        )
        store.commit(
            readings_change,
            TableChange("receipts", spark.range(1), by=None),
            batch_id=7,
        )
    reopened_store = Store(spark, store.folder.path)
    assert rows(reopened_store.read(), "p1") == [(2,), (3,), (4,)]
    assert rows(reopened_store.read("receipts")) == [(0,)] and reopened_store.notes == {
        "batch_id": 7
    }


def test_replace_with_no_rows_leaves_empty_table(spark, store):
    store.commit(
        TableChange(READINGS_TABLE, make_meter_readings(spark, [], f=[]), "replace")
    )
    assert store.read().columns == ["seq", "meter_id", "ts", "f", "day"]
    assert rows(store.read()) == []


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    failing_df = spark.range(1).selectExpr(
        "CAST(raise_error('lost') AS STRING) AS basename"
    )
    with pytest.raises(Exception, match="lost"):
        store.commit(
            TableChange(READINGS_TABLE, make_meter_readings(spark, [at()], p1=[9])),
            TableChange("ledger", failing_df, by=None),
        )
    reopened_store = Store(spark, store.folder.path)
    assert rows(reopened_store.read(), "p1") == [(1,), (2,)]
    assert "ledger" not in reopened_store


def test_concurrent_writer_fails_on_commit_conflict(spark, store):
    concurrent_writer = Store(spark, store.folder.path)
    store.commit(
        TableChange(READINGS_TABLE, make_meter_readings(spark, [at()], p1=[3]))
    )
    store.commit()
    with pytest.raises(FileExistsError):
        concurrent_writer.commit(
            TableChange(READINGS_TABLE, make_meter_readings(spark, [at()], p1=[4]))
        )
    assert rows(Store(spark, store.folder.path).read(), "p1") == [(1,), (2,), (3,)]


def test_rejects_column_type_change(spark, store):
    with pytest.raises(TypeError, match="p1"):
        store.commit(
            TableChange(
                READINGS_TABLE,
                make_meter_readings(spark, [at()]).selectExpr("*", "'text' AS p1"),
            )
        )


def test_partitioning_changes_only_on_full_replace(spark, store):
    store.commit(
        TableChange(
            "inventory", make_meter_readings(spark, [at(), at(days=1)]), by=None
        )
    )
    with pytest.raises(ValueError, match="another layout"):
        store.commit(TableChange("inventory", make_meter_readings(spark, [at()])))
    compact(store, "inventory", days={"2024-03-08"})
    assert rows(store.read("inventory")) == [(0, "A", at()), (1, "A", at(days=1))]
    for partition_by in ("day", None):
        store.commit(
            TableChange(
                "inventory",
                make_meter_readings(spark, [at(5)]),
                "replace",
                partition_by,
            )
        )
        assert rows(store.read("inventory"), "ts") == [(at(5),)]


def test_scratch_space_is_under_shared_folder_and_cleaned_up(spark):
    assert new_temp_path(spark, "x").startswith(
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or get_shared_folder(spark)
    )
    with scratch_folder(spark) as folder:
        folder.create_text("note", "text")
    assert not folder.exists()


def test_temporary_folder_rejects_existing_path(spark, tmp_path: Path):
    with pytest.raises(FileExistsError), Folder(spark, str(tmp_path)).temporary():
        pass
    assert tmp_path.exists()
