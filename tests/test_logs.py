"""Tests for reading and writing log files. The malformed lines are synthetic, written to exercise the parser."""

import os
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from tests.builders import (
    INF,
    at,
    readings_from_pandas,
    to_sorted_pandas,
    make_edge_case_readings,
    rows,
    make_meter_readings,
    table,
    write_files,
)
from wattfleet.catalog import to_broadcast_df
from wattfleet.folders import Folder
from wattfleet.plans import all_queries
from wattfleet.sources import downloads
from wattfleet.sources.downloads import LogFolder, restore_folder
from wattfleet.sources.exports import (
    LogStyle,
    format_log_lines,
    format_report_entries,
    write_text_files,
)
from wattfleet.sources.logs import parse_log_lines, read_logs, filter_rejected_lines

FOLDER_CONTENTS = {
    "top_1.csv": "x",
    "a/empty_1.csv": "",
    "a/old copies/deep_1.CSV": "∑",
    "a/other_1.csv.tmp": "x",
    "b/100%_1.csv": "x",
}


def files(spark, contents_by_path: dict[str, str]):
    return table(
        spark,
        "log_files",
        [(path, at(), body) for path, body in contents_by_path.items()],
    )


def test_each_file_is_parsed_with_its_own_header(spark, catalog):
    logs = {
        "x/A_1.csv": (
            "SN;Date;Time;V1N;P1;kWh SYS_exp\r\nS;03/02/2024;00:00:04;231.250;nan;12.5\r\n;3/2/2024;7:5:9;1;2;\r\n"
        ),
        "x/B_1.CSV": "P1;Time;p1;P1;Date;ACTUAL_TARIFF_(EC)\n-5;23:59:59;6;7;29/02/2024;01",
        "x/C_1.log": "Date;Time;P1\n03/02/2024;00:00:04;1\n",
        "x/D_1.csv": "",
        "x/E_1.csv": "Date;Time;P1\n",
    }
    readings_df = read_logs(files(spark, logs), catalog.logged, keep=["n_values"])
    assert len(readings_df.columns) == 4 + 165
    assert rows(
        readings_df, "meter_id", "ts", "v1n", "p1", "kwhsys_exp", "n_values"
    ) == [
        ("A", datetime(2024, 2, 3, 7, 5, 9), 1, 2, None, 2),
        ("B", datetime(2024, 2, 29, 23, 59, 59), None, -5, None, 1),
        ("S", datetime(2024, 2, 3, 0, 0, 4), 231.25, None, 12.5, 2),
    ]


def test_malformed_lines_are_rejected_with_first_matching_reason(spark):
    lines = ["Date;Time;P1", "", "31/02/2024;25:00:00", "Date;Time;P1"]
    lines += ["1/1/2024;24:00:00;1", "1/1/2024;1:00:00;1;", " "]
    logs = {
        "A_1.csv": "\n".join(lines),
        "B_1.csv": "Date;P1\n1/1/2024;5",
        "C_1.csv": "1/1/2024;1:00:00\n1/1/2024;1:00:05",
    }
    assert rows(
        filter_rejected_lines(parse_log_lines(files(spark, logs))),
        "file_path",
        "line_no",
        "reason",
    ) == [
        ("A_1.csv", 3, "field_count"),
        ("A_1.csv", 4, "bad_date"),
        ("A_1.csv", 5, "bad_time"),
        ("A_1.csv", 6, "field_count"),
        ("A_1.csv", 7, "field_count"),
        ("B_1.csv", 2, "bad_time"),
        ("C_1.csv", 2, "bad_date"),
    ]


def test_restore_folder_round_trips_log_files(spark, tmp_path):
    restore_folder(files(spark, FOLDER_CONTENTS), str(tmp_path))
    folder = LogFolder(spark, str(tmp_path))
    expected = sorted(
        (path, body)
        for path, body in FOLDER_CONTENTS.items()
        if path.lower().endswith(".csv")
    )
    assert rows(folder.read(), "file_path", "body") == expected


@pytest.mark.parametrize(
    "name",
    [
        "read_meter_csv",
        "convert_logs_to_store",
        "logs_to_daily_energy",
        "ingest_log_folder",
        "stream_ingest_logs",
    ],
)
def test_logs_with_hidden_or_special_character_paths_are_not_skipped(
    spark, catalog, tmp_path, name
):
    paths = ["_old/A_1.csv", ".sync/C_1.csv", "a/_D_1.csv", "B_12:00.csv"]
    files_df = files(spark, dict.fromkeys(paths, "Date;Time;PSYS\n8/3/2024;0:00:01;1"))
    files_df.write.parquet(str(tmp_path / "log_files.parquet"))
    table(spark, "ingest_ledger", []).write.parquet(
        str(tmp_path / "ingest_ledger.parquet")
    )
    to_broadcast_df(spark, catalog.measures).write.parquet(
        str(tmp_path / "measure_catalog.parquet")
    )
    assert all_queries()[name](spark, str(tmp_path)).count() == len(paths)


def test_restore_folder_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="lies outside the folder"):
        restore_folder(files(spark, {"../A_1.csv": "x"}), str(tmp_path / "inner"))
    assert not (tmp_path / "A_1.csv").exists()


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("*.csv", ["top_1.csv"]),
        ("b/100%_1.csv", ["100%_1.csv"]),
        ("{b,c}/*_?.csv", ["b/100%_1.csv"]),
        ("[a]/old*", ["a/old copies/deep_1.CSV"]),
    ],
)
def test_glob_pattern_selects_matching_logs(spark, tmp_path, pattern, expected):
    folder = LogFolder(spark, f"{write_files(tmp_path, FOLDER_CONTENTS)}/{pattern}")
    assert rows(folder.read(), "file_path") == [(path,) for path in expected]


@pytest.mark.parametrize("is_mounted", [True, False], ids=["mounted", "remote"])
def test_flat_folder_listing_is_paginated_across_tasks(
    spark, tmp_path, monkeypatch, is_mounted
):
    paths = [
        *(f"A_{i}.csv" for i in range(400)),
        *(f"m{i}/x/y/B_1.csv" for i in range(80)),
    ]
    write_files(tmp_path, dict.fromkeys([*paths, "_hidden.csv", "cut.csv\n"], ""))
    os.utime(tmp_path / paths[0], (1.5, 1.5))
    pages = []
    original_create_text = Folder.create_text
    monkeypatch.setattr(
        Folder,
        "create_text",
        lambda *args: pages.append(args[-1]) or original_create_text(*args),
    )
    monkeypatch.setattr(downloads, "is_mounted", lambda _: is_mounted)
    monkeypatch.setattr(downloads, "PAGE_ENTRIES", 50)

    listing = rows(
        LogFolder(spark, str(tmp_path)).listing(),
        "file_path",
        "landed_at",
        "spark_partition_id()",
    )
    assert [path for path, _, _ in listing] == sorted([*paths, "_hidden.csv"])
    assert listing[0][1] == datetime(1970, 1, 1, 0, 0, 1, 500_000)
    assert (
        max(Counter(partition_id for _, _, partition_id in listing).values())
        < len(paths) / 4
    )
    assert (
        all(len(page.splitlines()) <= 50 for page in pages)
        and bool(pages) != is_mounted
    )


def test_exported_logs_round_trip(spark, catalog, tmp_path, either_plan):
    readings_pdf = make_edge_case_readings()
    measures = catalog.resolve(["P1", "kWh SYS_exp"])
    log_format = LogStyle.named("csv")
    lines_df = format_log_lines(
        readings_from_pandas(spark, readings_pdf), measures, log_format
    )
    write_text_files(
        lines_df, str(tmp_path / "logs"), log_format.suffix, log_format.header(measures)
    )

    def file_sort_key(path):
        meter_and_time, first_seq = path.stem.split(".")
        return meter_and_time, int(first_seq)

    lines_by_file = [
        path.read_text().splitlines()
        for path in sorted((tmp_path / "logs").glob("*.csv"), key=file_sort_key)
    ]
    assert {file_lines[0] for file_lines in lines_by_file} == {
        "Date;Time;P1;kWh SYS_exp"
    }
    assert [
        line for file_lines in lines_by_file for line in file_lines[1:]
    ] == to_sorted_pandas(lines_df)["line"].tolist()

    loaded_pdf = to_sorted_pandas(
        read_logs(LogFolder(spark, str(tmp_path / "logs")).read(), measures),
        "meter_id",
        "ts",
        "p1",
    )
    expected_pdf = readings_pdf.sort_values(["meter_id", "ts", "p1"])
    for column in ("meter_id", "ts", "p1"):
        np.testing.assert_array_equal(loaded_pdf[column], expected_pdf[column])


def test_exported_meter_id_round_trips_or_is_rejected(spark, catalog, tmp_path):
    measures = catalog.resolve(["P1"])
    log_format = LogStyle.named("csv")

    def export(meter_id: str, folder: str) -> None:
        lines_df = format_log_lines(
            make_meter_readings(spark, [at()], meter_id, p1=[1]), measures, log_format
        )
        write_text_files(
            lines_df,
            str(tmp_path / folder),
            log_format.suffix,
            log_format.header(measures),
        )

    export("A%B", "logs")
    assert rows(
        read_logs(LogFolder(spark, str(tmp_path / "logs")).read(), measures), "meter_id"
    ) == [("A%B",)]
    with pytest.raises(Exception, match="cannot carry the meter id EM_7"):
        export("EM_7", "refused")
    assert not (tmp_path / "refused").exists()


def test_large_day_is_split_by_lines_per_file(spark, tmp_path, either_plan):
    lines_df = make_meter_readings(spark, [at(i // 2) for i in range(130)]).selectExpr(
        "*", "string(seq) AS line"
    )
    write_text_files(lines_df, str(tmp_path / "logs"), ".txt", lines_per_file=60)
    assert {
        path.name: len(path.read_text().split())
        for path in (tmp_path / "logs").iterdir()
    } == {
        "A_2024-03-08_00-00-00.0.txt": 60,
        "A_2024-03-08_00-00-30.60.txt": 60,
        "A_2024-03-08_00-01-00.120.txt": 10,
    }


def test_file_spanning_multiple_arrow_batches_is_written_completely(spark, tmp_path):
    lines_df = spark.range(25_000).selectExpr(
        "id AS seq",
        "IF(id < 24000, 'A', 'B') AS meter_id",
        "TIMESTAMP_NTZ '2024-03-08' AS ts",
        "string(id) AS line",
    )
    write_text_files(lines_df, str(tmp_path / "logs"), ".txt")
    lines_by_file = [
        path.read_text().split() for path in sorted((tmp_path / "logs").iterdir())
    ]
    assert lines_by_file == [
        list(map(str, range(24_000))),
        list(map(str, range(24_000, 25_000))),
    ]


def test_plain_format_header_uses_symbolic_codes(spark, catalog, tmp_path):
    measures = catalog.resolve(["V1", "P∑", "+kWh∑"])
    log_format = LogStyle.named("plain")
    lines_df = format_log_lines(
        make_meter_readings(
            spark, [at(4)], "../A", v1n=[231.25], psys=[INF], kwhsys_imp=[-0.0001]
        ),
        measures,
        log_format,
    )
    write_text_files(
        lines_df, str(tmp_path / "logs"), log_format.suffix, log_format.header(measures)
    )
    output_path = tmp_path / "logs" / "..%2FA_2024-03-08_00-00-04.0.log"
    assert (
        output_path.read_bytes().decode()
        == "Date&Time V1 P∑ +kWh∑\n2024-03-08T00:00:04 231.250  -0.000\n"
    )
    with pytest.raises(FileExistsError):
        write_text_files(lines_df, str(tmp_path / "logs"), log_format.suffix)


def test_report_entries_label_each_value(spark, catalog):
    measures = [
        measure._replace(descr="text") for measure in catalog.resolve(["P∑", "PF∑"])
    ]
    entries_df = format_report_entries(
        make_meter_readings(
            spark, [at(0), at(1)], psys=[980, None], pfsys=[0.0625, INF]
        ),
        measures,
    )
    assert rows(entries_df, "seq", "entries") == [
        (0, ["P∑ (text):\n980.000 W", "PF∑ (text):\n0.062"]),
        (1, ["P∑ (text) - unit: W", "PF∑ (text) - unit: None"]),
    ]
