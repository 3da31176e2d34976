"""Tests for the streaming jobs, with input split into batches and a restart between batches."""

import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    NAN,
    make_arrow_table,
    at,
    make_register_block,
    make_device_config_block,
    replicate_for_meters,
    floats_to_words,
    make_coil_frame,
    limited,
    rows,
    count_rows_on_disk,
    make_meter_readings,
    table,
    write_files,
    make_xml_payload,
)
from tests.compare import assert_same_rows, run_sql
from wattfleet.catalog import to_broadcast_df
from wattfleet.jobs.ingest import REJECTED_LINES_TABLE, new_logs
from wattfleet.jobs.maintenance import compact
from wattfleet.plans import streams
from wattfleet.scaling.limits import MAX_REPLAY_ROWS
from wattfleet.sources import landings
from wattfleet.sources.ledger import LEDGER_TABLE
from wattfleet.sources.rejects import REJECTED_CAPTURES_TABLE
from wattfleet.sources.store import Store
from wattfleet.standard import build_standard_coils
from wattfleet.streaming import band, ingest, inventory, loggers, stateful
from wattfleet.streaming.feeds import read_feed, assign_replay_batches


class StreamHarness:
    """Manages the input and output directories of a streaming job under test."""

    def __init__(self, spark, base_dir: Path, kind: str):
        self.spark, self.kind = spark, kind
        self.inbox = base_dir / "inbox"
        self.output = str(base_dir / "output")
        self.inbox.mkdir()

    def deliver(self, captures) -> None:
        captures = (
            make_arrow_table(self.kind, captures)
            if isinstance(captures, list)
            else captures.toArrow()
        )
        pq.write_table(captures, self.inbox / f"{len(os.listdir(self.inbox))}.parquet")

    def run(self, job, *args, **kwargs) -> None:
        job(
            read_feed(self.spark, str(self.inbox), self.kind),
            self.output,
            *args,
            **kwargs,
        ).awaitTermination()

    def lose_last_acknowledgement(self) -> None:
        """Simulate a crash between a micro-batch's write and its checkpoint commit, so the batch is replayed."""
        commits_dir = Path(self.output, "_checkpoint", "commits")
        last_commit = max(path.name for path in commits_dir.glob("[0-9]*"))
        for name in (last_commit, f".{last_commit}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    @property
    def store(self) -> Store:
        return Store(self.spark, self.output)

    def read(self, table_name: str):
        return self.store.read(table_name)

    def log_files(self) -> list[list[str]]:
        return [
            path.read_bytes().decode().splitlines()
            for path in sorted(Path(self.output).glob("logs/batch-*/A_*"))
        ]


def poll_reply(seq: int) -> tuple:
    return (make_xml_payload({19: seq}),)


def flickering_reply(seq: int) -> tuple:
    return make_coil_frame(seq, 0, *([] if seq % 2 else [1]))[3:]


def test_throttle_preserves_state_across_restarts(spark, catalog, tmp_path):
    seconds_and_payloads = [
        (0, None),
        (4, make_xml_payload({19: 1})),
        (6, make_xml_payload({19: 2})),
        (10, make_xml_payload({19: 3})),
        (5, make_xml_payload({19: 4})),
    ]
    seconds_and_payloads += [
        (11, ""),
        (11, make_xml_payload({19: 5})),
        (16, make_xml_payload({19: "---"})),
        (17, make_xml_payload({19: 6})),
    ]
    polls = [
        (seq, "A", at(second), payload)
        for seq, (second, payload) in enumerate(seconds_and_payloads)
    ]
    harness = StreamHarness(spark, tmp_path, "xml_polls")
    for batch in (polls[2::-1] * 2, polls[2:8], polls[8:]):
        harness.deliver(batch)
        harness.run(stateful.throttle, catalog.resolve(["P∑"]))
    assert rows(
        harness.read(stateful.SERVED_POLLS_TABLE),
        "seq",
        "accepted",
        "value_seq",
        "psys",
    ) == [
        (0, True, None, None),
        (1, False, None, None),
        (2, True, 2, 2),
        (3, False, 2, 2),
        (5, True, 2, 2),
        (6, False, 2, 2),
        (7, True, 7, None),
        (8, False, 7, None),
    ]


def test_transitions_are_emitted_exactly_once_across_restarts(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "coil_frames")
    harness.deliver(
        [
            make_coil_frame(1, 10, 1, 14),
            make_coil_frame(2, 20, 1),
            make_coil_frame(3, 99, length=39),
        ]
    )
    harness.run(stateful.notify_transitions, build_standard_coils())
    harness.lose_last_acknowledgement()
    harness.deliver(
        [
            make_coil_frame(1, 10, 1, 14),
            make_coil_frame(4, 19),
            make_coil_frame(5, 20, 2),
            make_coil_frame(6, 30, 1, 2),
        ]
    )
    harness.run(stateful.notify_transitions, build_standard_coils())
    assert rows(
        harness.read(stateful.TRANSITIONS_TABLE), "seq", "code", "transition"
    ) == [
        (1, "OV1", "raised"),
        (5, "OV1", "cleared"),
        (5, "OV2", "raised"),
        (6, "OV1", "raised"),
    ]


def test_out_of_order_capture_is_rejected(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "coil_frames")
    for batch in (
        [make_coil_frame(5, 50)],
        [make_coil_frame(2, 20, 1), make_coil_frame(6, 60, 2)],
    ):
        harness.deliver(batch)
        harness.run(stateful.notify_transitions, build_standard_coils())
    assert rows(harness.read(stateful.TRANSITIONS_TABLE), "seq", "code") == [(6, "OV2")]
    assert rows(harness.read(REJECTED_CAPTURES_TABLE), "seq", "reason", "raw") == [
        (2, "out_of_order", '{"mask":2}')
    ]


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "coil_frames")
    for file_index in range(4):
        harness.deliver(
            [
                (seq, "A", at(seq), *flickering_reply(seq))
                for seq in range(10 * file_index, 10 * file_index + 10)
            ]
        )
        os.utime(
            harness.inbox / f"{file_index}.parquet", (1 + file_index, 1 + file_index)
        )
    max_bytes = 2 * max(path.stat().st_size for path in harness.inbox.iterdir())
    frames_df = read_feed(
        spark,
        str(harness.inbox),
        harness.kind,
        files_per_batch=1000,
        bytes_per_batch=max_bytes,
    )
    query = stateful.notify_transitions(
        frames_df, harness.output, build_standard_coils()
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [20, 20]
    expected = [(seq, "cleared" if seq % 2 else "raised") for seq in range(40)]
    assert (
        rows(harness.read(stateful.TRANSITIONS_TABLE), "seq", "transition") == expected
    )


def test_high_volume_meter_is_replayed_in_small_batches(spark, tmp_path):
    rng = np.random.default_rng(0)
    frames = [
        make_coil_frame(seq, seq + int(rng.integers(-3, 3)), *rng.integers(0, 4, 2))
        for seq in range(90)
    ]
    pq.write_table(
        make_arrow_table("coil_frames", frames[::-1] + frames[::9]),
        tmp_path / "coil_frames.parquet",
    )
    pq.write_table(
        make_arrow_table("coil_catalog", build_standard_coils()),
        tmp_path / "coil_catalog.parquet",
    )
    with limited(spark, MAX_REPLAY_ROWS, 40):
        actual_df = streams.stream_alarm_transitions(spark, str(tmp_path))
    assert_same_rows(actual_df, run_sql(tmp_path, streams.STREAM_ALARM_TRANSITIONS_SQL))
    assert len(actual_df.inputFiles()) >= 3


@pytest.mark.parametrize("name", ["stream_throttle", "stream_alarm_transitions"])
def test_single_meter_burst_respects_batch_row_limit(
    spark, catalog, tmp_path, monkeypatch, name
):
    headers = [
        (seq, "A" if seq < 60 else f"M{seq % 50}", at(3 * seq)) for seq in range(600)
    ]
    polls, frames = (
        [(*header, *make_reply(header[0])) for header in headers]
        for make_reply in (poll_reply, flickering_reply)
    )
    for kind, records in {
        "xml_polls": polls,
        "coil_frames": frames,
        "coil_catalog": build_standard_coils(),
    }.items():
        pq.write_table(make_arrow_table(kind, records), tmp_path / f"{kind}.parquet")
    to_broadcast_df(spark, catalog.measures).write.parquet(
        str(tmp_path / "measure_catalog.parquet")
    )
    burst_row_counts = []
    original_commit = Store.commit

    def spy_commit(store, result, **kwargs):
        burst_row_counts.append(result.rows.where("meter_id = 'A'").count())
        return original_commit(store, result, **kwargs)

    monkeypatch.setattr(Store, "commit", spy_commit)
    with limited(spark, MAX_REPLAY_ROWS, 20):
        actual_df = getattr(streams, name)(spark, str(tmp_path))
    assert burst_row_counts == [20, 20, 20]
    assert_same_rows(
        actual_df, run_sql(tmp_path, getattr(streams, f"{name.upper()}_SQL"))
    )


def test_replay_batches_split_by_per_meter_rank_and_keep_duplicates_together(
    spark, either_plan
):
    seqs_by_meter = {
        "early": range(1000),
        "spread": range(1000, 10**6, 3331),
        "quiet": range(5, 10**6, 10**5),
    }
    captures = [
        (seq, meter)
        for meter, seqs in seqs_by_meter.items()
        for seq in [*seqs, *seqs[::7]]
    ]
    batched_pdf = assign_replay_batches(
        table(spark, "seq BIGINT, meter_id STRING", captures), 100
    ).toPandas()

    assert len(batched_pdf) == len(captures)
    assert batched_pdf.groupby(["meter_id", "delivery"]).size().max() <= 100
    assert batched_pdf.groupby(["meter_id", "seq"])["delivery"].nunique().max() == 1
    assert (
        batched_pdf.sort_values("seq")
        .groupby("meter_id")["delivery"]
        .is_monotonic_increasing.all()
    )


def test_late_reading_updates_its_bucket_without_double_counting(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "readings")
    harness.deliver(
        make_meter_readings(
            spark, [at(0), at(1), at(300), at(days=30)], p1=[10, NAN, 1, None]
        )
    )
    harness.run(band.keep_band)
    harness.lose_last_acknowledgement()
    harness.deliver(make_meter_readings(spark, [at(299), at(299)], p1=[40, 40]))
    harness.run(band.keep_band)
    assert rows(
        band.read_band(harness.store), "bucket", "n_rows", "p1_min", "p1_mean", "p1_max"
    ) == [
        (at(0), 4, 10, 30, 40),
        (at(300), 1, 1, 1, 1),
        (at(days=30), 1, None, None, None),
    ]


def test_late_device_block_does_not_overwrite_newer_config(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "device_blocks")
    invalid_block = make_device_config_block(3, 99, {5: 7})
    same_second_blocks = [
        make_device_config_block(1, 50, {7: 100}),
        make_device_config_block(2, 50, {7: 101}),
    ]
    for batch in (
        [*same_second_blocks, invalid_block],
        [make_device_config_block(4, 10), invalid_block],
    ):
        harness.deliver(batch)
        harness.run(inventory.keep_inventory)
    assert rows(
        inventory.read_inventory(harness.store), "seq", "first_seen", "firmware"
    ) == [(2, at(10), "1.01")]
    assert rows(harness.read(REJECTED_CAPTURES_TABLE), "seq", "reason") == [
        (3, "unknown_value")
    ]


def test_single_reading_appends_one_row_to_large_band_table(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "readings")
    for batch in (
        replicate_for_meters(make_meter_readings(spark, [at()], p1=[10]), 1000),
        make_meter_readings(spark, [at(1)], "M7", p1=[30]),
    ):
        harness.deliver(batch)
        harness.run(band.keep_band)
    assert count_rows_on_disk(harness.output, band.BAND_TABLE) == 1001

    compact(harness.store, band.BAND_TABLE, merge=band.merge_parts)
    assert harness.read(band.BAND_TABLE).count() == 1000
    assert rows(
        band.read_band(harness.store).where("n_rows > 1"), "meter_id", "p1_mean"
    ) == [("M7", 20)]


def test_single_device_block_appends_one_row_to_large_inventory_table(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "device_blocks")
    for batch_seqs in (range(1000), [1007]):
        harness.deliver(
            [
                (seq, f"M{seq % 1000}", *make_device_config_block(seq)[2:])
                for seq in batch_seqs
            ]
        )
        harness.run(inventory.keep_inventory)
    assert count_rows_on_disk(harness.output, inventory.INVENTORY_TABLE) == 1001
    assert inventory.read_inventory(harness.store).count() == 1000


def test_poll_is_logged_once_when_its_last_block_arrives(spark, catalog, tmp_path):
    first_block = make_register_block(1, 0x1000, floats_to_words(230.0625))
    second_block = make_register_block(1, 0x1026, floats_to_words(NAN))
    complete_poll = [
        make_register_block(2, 0x1000, floats_to_words(-0.0), 5),
        make_register_block(2, 0x1026, floats_to_words(7), 5),
    ]
    harness = StreamHarness(spark, tmp_path, "register_blocks")
    for batch in (
        [first_block, *complete_poll, make_register_block(3, 0x1000, [], code=0x84)],
        [second_block, complete_poll[0]],
        [first_block, second_block],
    ):
        harness.deliver(batch)
        harness.run(loggers.log_register_polls, catalog, ["V1", "P∑"])
    assert harness.log_files() == [
        ["Date;Time;V1N;PSYS", "08/03/2024;00:00:05;-0.000;7.000"],
        ["Date;Time;V1N;PSYS", "08/03/2024;00:00:00;230.062;"],
    ]
    assert rows(harness.read(loggers.LINES_TABLE), "seq") == [(1,), (2,)]
    assert rows(harness.read(REJECTED_CAPTURES_TABLE), "seq", "reason") == [
        (3, "error_code")
    ]
    assert rows(harness.read(loggers.PENDING_BLOCKS_TABLE)) == []


@pytest.mark.parametrize("kind", ["xml_polls", "register_blocks"])
def test_only_late_polls_trigger_a_deduplication_lookup(
    spark, catalog, tmp_path, monkeypatch, kind
):
    def make_polls(*seqs: int) -> list[tuple]:
        """Build one poll per sequence number; multiples of five are failed polls."""
        if kind == "xml_polls":
            return [
                (seq, "A", at(seq), make_xml_payload({0: 230}) if seq % 5 else None)
                for seq in seqs
            ]
        return [
            make_register_block(
                seq, 0x1000, floats_to_words(230), seq, 4 if seq % 5 else 0x84
            )
            for seq in seqs
        ]

    harness = StreamHarness(spark, tmp_path, kind)
    read_calls = []
    original_read = Store.read
    job = loggers.log_xml_polls if kind == "xml_polls" else loggers.log_register_polls
    monkeypatch.setattr(
        Store,
        "read",
        lambda store, *args: read_calls.append(args) or original_read(store, *args),
    )
    for batch in (make_polls(1, 4, 5), make_polls(6, 6, 10), []):
        harness.deliver(batch)
        harness.run(job, catalog, ["V1"])
    assert read_calls == []

    harness.deliver(make_polls(1, 2, 5, 10, 11))
    harness.run(job, catalog, ["V1"])
    assert (loggers.LINES_TABLE, ["2024-03-08"]) in read_calls
    assert rows(harness.read(loggers.LINES_TABLE), "seq") == [
        (1,),
        (2,),
        (4,),
        (6,),
        (11,),
    ]
    assert rows(harness.read(REJECTED_CAPTURES_TABLE), "seq") == [(5,), (10,)]


def test_crash_between_file_write_and_table_commit_does_not_duplicate_lines(
    spark, catalog, tmp_path, monkeypatch
):
    def fail_commit(*_args, **_kwargs) -> None:
        raise RuntimeError("stopped")

    harness = StreamHarness(spark, tmp_path, "xml_polls")
    harness.deliver(
        [(1, "A", at(9), make_xml_payload({0: 230})), (2, "A", at(10), None)]
    )
    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(Store, "commit", fail_commit)
        harness.run(loggers.log_xml_polls, catalog, ["0", "P∑"])
    harness.deliver(
        [
            (1, "A", at(9), make_xml_payload({0: 230})),
            (3, "A", at(days=-40), make_xml_payload({19: "1.0005"})),
        ]
    )
    harness.run(loggers.log_xml_polls, catalog, ["0", "P∑"])
    assert harness.log_files() == [
        ["Date&Time V1 P∑", "2024-03-08T00:00:09 230.000 "],
        ["Date&Time V1 P∑", "2024-01-28T00:00:00  1.000"],
    ]
    assert rows(harness.read(loggers.LINES_TABLE), "seq") == [(1,), (3,)]
    with pytest.raises(ValueError, match="Unknown measure"):
        harness.run(loggers.log_xml_polls, catalog, ["P4"])
    with pytest.raises(ValueError, match="Unknown log style"):
        harness.run(loggers.log_xml_polls, catalog, style="json")


def test_ingestion_deduplicates_by_file_name_keeping_first_arrival(
    spark, catalog, tmp_path
):
    def write_log(mtime: int, name: str, *powers: object) -> None:
        lines = ["Date;Time;PSYS", *(f"8/3/2024;0:00:00;{power}" for power in powers)]
        write_files(tmp_path / "logs", {name: "\n".join(lines) if powers else ""})
        os.utime(tmp_path / "logs" / name, (mtime, mtime))

    def run_ingestion() -> None:
        ingest.start_log_ingestion(
            spark, str(tmp_path / "logs"), str(tmp_path / "store"), catalog
        ).awaitTermination()

    write_log(10**9, "z/A_1.csv", 1, "1;1")
    write_log(10**9 + 1, "z/A_2.csv")
    write_log(10**9 + 2, "a/A_2.csv", 99)
    write_log(10**9 + 3, "a/A_1.csv", 99, 99)
    run_ingestion()
    write_log(1000, "late/A_3.csv", 3)
    run_ingestion()
    store = Store(spark, str(tmp_path / "store"))
    assert rows(store.read(), "psys") == [(1,), (3,)]
    assert rows(store.read(LEDGER_TABLE), "file_path") == [
        ("late/A_3.csv",),
        ("z/A_1.csv",),
        ("z/A_2.csv",),
    ]
    assert rows(store.read(REJECTED_LINES_TABLE), "line_no") == [(3,)]


def set_log_mtimes(log_dir: Path, mtime_hours: dict[str, int]) -> None:
    write_files(
        log_dir, dict.fromkeys(mtime_hours, "Date;Time;PSYS\n8/3/2024;0:00:00;1")
    )
    for name, hour in mtime_hours.items():
        os.utime(log_dir / name, (3600 * hour, 3600 * hour))


def test_idle_log_stream_runs_no_spark_jobs_and_restart_compares_only_changes(
    spark, catalog, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, tmp_path, "log_files")
    compared_counts = []

    def spy_new_logs(files_df, ledger_df, **kwargs):
        compared_counts.append((files_df.count(), ledger_df.count()))
        return new_logs(files_df, ledger_df, **kwargs)

    def start_ingestion(trigger_interval: str | None = None):
        return ingest.start_log_ingestion(
            spark, str(harness.inbox), harness.output, catalog, every=trigger_interval
        )

    monkeypatch.setattr(ingest, "new_logs", spy_new_logs)
    initial_logs = {f"A_{day}.csv": 24 * day for day in range(1, 21)}
    set_log_mtimes(harness.inbox, initial_logs)
    start_ingestion().awaitTermination()

    idle_query = start_ingestion("0 seconds")
    for _ in range(3):
        idle_query.processAllAvailable()
    idle_query.stop()
    assert (
        spark.sparkContext.statusTracker().getJobIdsForGroup(str(idle_query.runId))
        == []
    )

    set_log_mtimes(
        harness.inbox, {"backdated/B_1.csv": 24 * 3 + 5, "again/A_7.csv": 24 * 20 + 1}
    )
    start_ingestion().awaitTermination()
    assert compared_counts == [(20, 0), (3, 2)]

    harness.lose_last_acknowledgement()
    set_log_mtimes(harness.inbox, {"C_1.csv": 24 * 40})
    start_ingestion().awaitTermination()
    assert rows(harness.store.read(), "file_path") == [
        (n,) for n in sorted([*initial_logs, "backdated/B_1.csv", "C_1.csv"])
    ]


def test_log_source_lists_only_modified_directories(tmp_path, monkeypatch):
    listed_dirs = []
    original_folder_entries = landings.folder_entries

    def spy_folder_entries(filesystem, folder, timed):
        listed_dirs.append(Path(folder).name)
        return original_folder_entries(filesystem, folder, timed)

    monkeypatch.setattr(landings, "folder_entries", spy_folder_entries)
    monkeypatch.setattr(landings, "SETTLING_SECONDS", 0)
    set_log_mtimes(tmp_path, {"a/A_1.csv": 1, "b/B_1.csv": 2, "b/B_1.log": 3})
    os.utime(tmp_path / "b", (0, 0))
    reader = landings.FileArrivalReader(f"file:{tmp_path}", r".*\.csv")
    start_offset = reader.latestOffset()
    listed_dirs.clear()
    assert reader.latestOffset() == start_offset and listed_dirs == []

    set_log_mtimes(tmp_path, {"b/B_2.csv": 3})
    [partition] = reader.partitions(start_offset, reader.latestOffset())
    assert listed_dirs == ["b"]
    assert [
        path.as_py() for batch in reader.read(partition) for path in batch["file_path"]
    ] == ["b/B_2.csv"]
