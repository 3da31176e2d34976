import math
from datetime import date, timedelta

from tests.builders import at, rows, table
from wattfleet.sources import ledger
from wattfleet.sources.store import Store


def files(spark, paths):
    return table(spark, "file_path STRING", [(path,) for path in paths])


def test_lookup_task_count_stays_stable_as_loads_accumulate(
    spark, tmp_path, tasks_started
):
    store = Store(spark, str(tmp_path))
    basenames = [f"M{load_number}_2024-03-08_00-00-00.csv" for load_number in range(40)]
    lookup_df = files(spark, [f"moved/{basenames[0]}", "M_2024-03-08_01-00-00.csv"])
    task_counts = {}
    for load_number, name in enumerate(basenames, start=1):
        store.commit(
            ledger.append_ledger_change(
                store, ledger.build_ledger_entries(files(spark, [name]))
            )
        )
        if load_number in (2, len(basenames)):
            task_counts[load_number] = tasks_started(
                lambda: ledger.find_matching_entries(
                    Store(spark, str(tmp_path)), lookup_df
                ).collect()
            )

    assert task_counts[len(basenames)] <= task_counts[2] + 1
    assert rows(ledger.find_matching_entries(store, lookup_df), "basename") == [
        (basenames[0],)
    ]
    assert rows(ledger.read_ledger(store), "basename") == sorted(
        (name,) for name in basenames
    )


def test_lookup_prunes_unrelated_buckets(spark, tmp_path):
    basenames = [
        f"M{meter}_{date(2023, 1, 1) + timedelta(day)}_06-00-00.csv"
        for meter in range(3)
        for day in range(300)
    ]
    store = Store(spark, str(tmp_path))
    store.commit(
        ledger.overwrite_ledger_change(
            table(
                spark,
                "ingest_ledger",
                [(name, name, at()) for name in [*basenames, "odd.csv"]],
            )
        )
    )
    lookup_names = [*basenames[::300], "odd.csv"]
    required_buckets = {
        f"bucket={bucket}"
        for name, bucket in rows(store.read("ledger"), "basename", "bucket")
        if name in lookup_names
    }
    assert (
        len(required_buckets) <= 2 and len(store.files("ledger")) == ledger.NUM_BUCKETS
    )

    # Deliberately corrupt all other buckets so that reading any of them would fail.
    for path in tmp_path.glob("ledger/*/*.parquet"):
        if path.parent.name not in required_buckets:
            path.write_text("broken")
    assert rows(
        ledger.find_matching_entries(store, files(spark, lookup_names)), "basename"
    ) == [(name,) for name in sorted(lookup_names)]


def test_compaction_bounds_file_count_and_write_amplification():
    file_sizes = {}
    total_rewritten = 0
    num_loads = 5000
    for load_number in range(num_loads):
        compacted_size = sum(
            file_sizes.pop(name) for name in ledger.select_files_to_compact(file_sizes)
        )
        file_sizes[str(load_number)], total_rewritten = (
            compacted_size + 1,
            total_rewritten + compacted_size,
        )
        assert len(file_sizes) <= math.log2(num_loads) + 3
    assert total_rewritten <= num_loads * math.log2(num_loads)
